"""DuckDB reference queries for the ``consumers`` plans."""

from tallyweir.plans.inputs_sql import (
    INPUT_CTES,
    PUBLISHED_CTE,
    UPDATES_CTE,
    window_bounds_sql,
    counters,
)

_RESULT = "client_name, window_start, window_stop, by3, by5, by15, record_time"
_TIMED = "client_name IS NOT NULL AND record_time IS NOT NULL AND NOT is_delete"

CLIENT_TOTALS = """count(*) AS windows, CAST(sum(by3) AS BIGINT) AS by3,
    CAST(sum(by5) AS BIGINT) AS by5, CAST(sum(by15) AS BIGINT) AS by15"""

OUTPUT_TABLE_BUILD = (
    f"WITH {UPDATES_CTE} SELECT {_RESULT}, partition_no, offset_no FROM live"
)

OUTPUT_LATEST_PER_CLIENT = f"""
WITH {UPDATES_CTE}
SELECT {_RESULT} FROM updates WHERE {_TIMED}
QUALIFY row_number() OVER (
    PARTITION BY client_name ORDER BY record_time DESC, offset_no DESC, partition_no DESC) = 1"""

OUTPUT_HISTORY = f"""
WITH {UPDATES_CTE}
SELECT partition_no, offset_no,
    row_number() OVER (PARTITION BY client_name ORDER BY record_time, offset_no, partition_no)
        AS seq_no,
    {_RESULT}
FROM updates WHERE {_TIMED}"""

OUTPUT_DELTAS = f"""
WITH {UPDATES_CTE}
SELECT partition_no, offset_no, client_name, window_start, window_stop,
    CAST(by3 AS BIGINT) - lag(by3, 1, 0) OVER in_key AS d_by3,
    CAST(by5 AS BIGINT) - lag(by5, 1, 0) OVER in_key AS d_by5,
    CAST(by15 AS BIGINT) - lag(by15, 1, 0) OVER in_key AS d_by15, is_delete
FROM keyed
WINDOW in_key AS (
    PARTITION BY client_name, window_start, window_stop ORDER BY partition_no, offset_no)"""

OUTPUT_AUDIT = f"""
WITH kinds AS (
    SELECT *, CASE WHEN is_delete THEN 'delete' WHEN least(d_by3, d_by5, d_by15) < 0 THEN 'rewind'
        WHEN d_by3 + d_by5 + d_by15 = 0 THEN 'same' WHEN d_by3 + d_by5 + d_by15 = 1 THEN 'step'
        ELSE 'jump' END AS kind
    FROM ({OUTPUT_DELTAS}))
SELECT client_name, count(*) FILTER (kind = 'delete') AS deletes,
    count(*) FILTER (kind = 'rewind') AS rewinds, count(*) FILTER (kind = 'same') AS unchanged,
    count(*) FILTER (kind = 'step') AS single_steps, count(*) FILTER (kind = 'jump') AS jumps,
    count(DISTINCT (window_start, window_stop)) AS windows,
    count(DISTINCT (window_start, window_stop)) FILTER (kind IN ('rewind', 'jump'))
        AS broken_windows
FROM kinds GROUP BY client_name"""

OUTPUT_DAILY_SNAPSHOTS = f"""
WITH {UPDATES_CTE},
states AS (
    SELECT * FROM keyed
    JOIN (SELECT DISTINCT log_date AS snapshot_date FROM keyed) ON log_date <= snapshot_date
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, client_name, window_start, window_stop
        ORDER BY partition_no DESC, offset_no DESC) = 1)
SELECT snapshot_date, client_name, {CLIENT_TOTALS} FROM states WHERE NOT is_delete GROUP BY ALL"""

OUTPUT_RECONCILE = f"""
WITH {INPUT_CTES}, {PUBLISHED_CTE},
recount AS (
    SELECT client_name, {window_bounds_sql()}, {counters()}
    FROM judged WHERE NOT late GROUP BY client_name, start_us)
SELECT client_name, window_start, window_stop, r.by3, r.by5, r.by15,
    p.by3 AS pub_by3, p.by5 AS pub_by5, p.by15 AS pub_by15,
    CASE WHEN p.by3 IS NULL THEN 'missing' WHEN r.by3 IS NULL THEN 'extra'
        WHEN p.by3 <= r.by3 AND p.by5 <= r.by5 AND p.by15 <= r.by15 THEN 'short'
        WHEN p.by3 >= r.by3 AND p.by5 >= r.by5 AND p.by15 >= r.by15 THEN 'over'
        ELSE 'mixed' END AS status
FROM recount r FULL JOIN live p USING (client_name, window_start, window_stop)
WHERE (r.by3 = p.by3 AND r.by5 = p.by5 AND r.by15 = p.by15) IS NOT TRUE"""
