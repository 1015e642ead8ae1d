"""DuckDB SQL reference queries for the ``tallies`` plans."""

from tallyweir.plans.formats_sql import JSON_DECODE
from tallyweir.plans.inputs_sql import (
    INPUT_CTES,
    LABEL_SQL,
    STAGE_CTES,
    window_bounds_sql,
    changelog_sql,
    counters,
    hopping_windows_sql,
)

TALLY_TUMBLING = f"""
WITH {INPUT_CTES}
SELECT client_name, {window_bounds_sql()}, {counters()}, make_timestamp(max(event_us)) AS record_time
FROM countable GROUP BY client_name, start_us"""

TALLY_BACKFILL = f"""
WITH {INPUT_CTES}
SELECT client_name, {window_bounds_sql()}, {counters()}, CAST(make_timestamp(start_us) AS DATE) AS window_date
FROM countable GROUP BY client_name, start_us"""

JSON_INPUT = f"""
records AS (
    SELECT *, CASE WHEN event_ms BETWEEN 0 AND 253370764799999 THEN event_ms * 1000 END AS event_us
    FROM ({JSON_DECODE})),
{STAGE_CTES}"""

JSON_TALLY_JOB = f"""
WITH {JSON_INPUT}
SELECT client_name, {window_bounds_sql()}, {counters()} FROM countable GROUP BY client_name, start_us"""

TALLY_HOPPING = f"""
WITH {INPUT_CTES}
SELECT client_name, {window_bounds_sql(50_000_000)}, {counters()}, make_timestamp(max(event_us)) AS record_time
FROM {hopping_windows_sql("countable", 50_000_000, 20_000_000)} GROUP BY client_name, start_us"""

TALLY_TRAILING_HOUR = f"""
WITH {INPUT_CTES}
SELECT client_name, {window_bounds_sql(3_600_000_000)}, {counters()}
FROM {hopping_windows_sql("countable", 3_600_000_000, 60_000_000)} GROUP BY client_name, start_us"""

TALLY_SUBSECOND = f"""
WITH {INPUT_CTES}
SELECT client_name, {window_bounds_sql(500_000)}, {counters()}, make_timestamp(max(event_us)) AS record_time
FROM {hopping_windows_sql("countable", 500_000, 500_000)} GROUP BY client_name, start_us"""

TALLY_KEEP_UNMATCHED = f"""
WITH {INPUT_CTES}
SELECT client_name, {window_bounds_sql()}, {counters()},
    CAST(count(*) FILTER (item_type = 'None') AS INTEGER) AS unmatched
FROM usable GROUP BY client_name, start_us"""

EVENTS_DAILY_TALLY = f"""
WITH records AS (
    SELECT 'client-' || user_id AS client_name, TRY_CAST(floor(value) AS INTEGER) AS num_value,
        epoch_us(ts) // 86400000000 * 86400000000 AS start_us
    FROM events WHERE user_id IS NOT NULL AND epoch_us(ts) >= 0)
SELECT client_name, {window_bounds_sql(86_400_000_000)}, {counters()}
FROM (SELECT *, {LABEL_SQL} AS item_type FROM records)
WHERE item_type <> 'None' GROUP BY client_name, start_us"""

TALLY_CHANGELOG = (
    f"WITH {INPUT_CTES} {changelog_sql('countable', 'partition_no, offset_no')}"
)

CHANGELOG_COMPACT = TALLY_TUMBLING

TALLY_DEDUPLICATED = f"""
WITH {INPUT_CTES},
distinct_events AS (
    SELECT client_name, start_us, item_type, count(*) AS deliveries,
        count(DISTINCT (partition_no, offset_no)) AS positions
    FROM countable GROUP BY client_name, start_us, item_type, num_value, event_us)
SELECT client_name, {window_bounds_sql()}, {counters()},
    CAST(sum(deliveries - positions) AS BIGINT) AS redelivered,
    CAST(sum(positions - 1) AS BIGINT) AS resent
FROM distinct_events GROUP BY client_name, start_us"""

TALLY_RULE_SETS = f"""
WITH {INPUT_CTES},
verdicts AS (
    SELECT rule_set, num_value, first(item_type ORDER BY rule_rank, rule_id) AS item_type
    FROM (SELECT DISTINCT num_value FROM usable)
    JOIN label_rules ON CAST(num_value AS BIGINT) % nullif(divisor, 0) = 0
    WHERE rule_rank IS NOT NULL AND item_type IS NOT NULL
    GROUP BY rule_set, num_value)
SELECT rule_set, client_name, make_timestamp(start_us) AS window_start, verdicts.item_type,
    count(*) AS events
FROM usable JOIN verdicts USING (num_value) GROUP BY ALL"""


def _duration_us_sql(column: str) -> str:
    pattern = "^ *([0-9]+) *(ms|s|m|h|d|(?:millisecond|second|minute|hour|day)s?)? *$"
    digits, unit = (
        f"regexp_extract(coalesce({column}, '20s'), '{pattern}', {n})" for n in (1, 2)
    )
    return f"""TRY_CAST({digits} AS DOUBLE) * CASE
        WHEN {unit} IN ('', 'ms', 'millisecond', 'milliseconds') THEN 1e3
        WHEN {unit} LIKE 's%' THEN 1e6 WHEN {unit} LIKE 'm%' THEN 60e6
        WHEN {unit} LIKE 'h%' THEN 3600e6 ELSE 86400e6 END"""


TALLY_BY_DEPLOYMENT = f"""
WITH {INPUT_CTES},
accepted AS MATERIALIZED (
    SELECT app_id, TRY_CAST({_duration_us_sql("window_size")} AS BIGINT) AS size_us,
        TRY_CAST({_duration_us_sql("window_step")} AS BIGINT) AS step_us
    FROM deployments
    WHERE 0 < step_us AND step_us <= size_us AND size_us <= 365 * 86400000000)
SELECT app_id, client_name, {window_bounds_sql("size_us")}, {counters()}
FROM {hopping_windows_sql("countable, accepted", "size_us", "step_us")}
GROUP BY app_id, client_name, start_us, size_us"""

TALLY_RESUME_COMMITTED = f"""
WITH {INPUT_CTES},
ranges AS (
    SELECT partition_no, min(offset_no) AS least, max(offset_no) AS most FROM records GROUP BY ALL),
latest AS (
    SELECT app_id, partition_no, last(next_offset ORDER BY committed_at, commit_id) AS committed
    FROM offset_commits GROUP BY ALL),
starts AS (
    SELECT app_id, partition_no,
        CASE WHEN committed BETWEEN least AND most + 1 THEN committed
            WHEN reset_offset = 'earliest' THEN least END AS from_offset
    FROM (SELECT * FROM deployments, ranges) LEFT JOIN latest USING (app_id, partition_no))
SELECT app_id, client_name, {window_bounds_sql()}, {counters()}
FROM countable JOIN starts USING (partition_no)
WHERE offset_no >= from_offset GROUP BY app_id, client_name, start_us"""

TALLY_INCREMENTAL_MERGE = f"""
WITH {INPUT_CTES}
SELECT client_name, {window_bounds_sql()}, {counters()},
    min(log_date) AS first_load, max(log_date) AS last_load
FROM countable GROUP BY client_name, start_us"""

TALLY_REPLAY_ON_TIME = f"""
WITH {INPUT_CTES}
SELECT client_name, {window_bounds_sql()}, {counters(where="NOT late")}, count(*) FILTER (late) AS dropped
FROM judged GROUP BY client_name, start_us HAVING bool_or(NOT late)"""

LATE_RECORDS = f"""
WITH {INPUT_CTES},
pushers AS (
    SELECT partition_no, event_us AS stream_us, min(offset_no) AS pushed_by_offset,
        arg_min(client_name, offset_no) AS pushed_by_client
    FROM countable GROUP BY ALL)
SELECT partition_no, offset_no, client_name, num_value, make_timestamp(event_us) AS event_time,
    make_timestamp(start_us) AS window_start, make_timestamp(stream_us) AS stream_time,
    pushed_by_offset, pushed_by_client
FROM judged JOIN pushers USING (partition_no, stream_us) WHERE late"""

LATE_CAUSES = f"""
SELECT pushed_by_client, count(*) AS late_rows,
    count(nullif(client_name, pushed_by_client)) AS foreign_rows,
    count(DISTINCT nullif(client_name, pushed_by_client)) AS other_clients,
    max(stream_time) AS stream_time
FROM ({LATE_RECORDS}) GROUP BY pushed_by_client"""

LATE_REPAIR_MERGE = f"""
WITH {INPUT_CTES}
SELECT client_name, make_timestamp(start_us) AS window_start, {counters()},
    count(*) FILTER (late) AS added,
    CASE WHEN bool_and(late) THEN 'insert' ELSE 'update' END AS change_type
FROM judged GROUP BY client_name, start_us HAVING bool_or(late)"""

GRACE_SWEEP = f"""
WITH {INPUT_CTES},
graces AS (SELECT unnest([0, 20, 60, 600, 3600, 21600, 86380]) AS grace_seconds),
cells AS (
    SELECT grace_seconds, client_name, count(*) AS events,
        count(*) FILTER (start_us + (20 + CAST(grace_seconds AS BIGINT)) * 1000000 <= stream_us)
            AS dropped
    FROM timed, graces GROUP BY grace_seconds, client_name, start_us)
SELECT grace_seconds, CAST(coalesce(sum(events - dropped), 0) AS BIGINT) AS kept_rows,
    CAST(coalesce(sum(dropped), 0) AS BIGINT) AS dropped_rows,
    count(*) FILTER (dropped > 0) AS windows_hit,
    count(*) FILTER (dropped = events) AS windows_lost,
    count(DISTINCT client_name) FILTER (dropped > 0) AS clients_hit
FROM graces LEFT JOIN cells USING (grace_seconds) GROUP BY grace_seconds"""

RECORD_FUNNEL = f"""
WITH {INPUT_CTES},
staged AS (
    SELECT partition_no, log_date, CASE WHEN late THEN 'late' ELSE 'counted' END AS stage
    FROM judged
    UNION ALL
    SELECT partition_no, log_date,
        CASE WHEN event_us IS NULL OR event_us < 0 THEN 'invalid'
            WHEN client_name IS NULL OR client_name = 'None' THEN 'no_client'
            WHEN item_type = 'None' THEN 'unmatched' END
    FROM labelled)
SELECT partition_no, log_date, count(stage) AS rows_in,
    count(*) FILTER (stage = 'invalid') AS invalid,
    count(*) FILTER (stage = 'no_client') AS no_client,
    count(*) FILTER (stage = 'unmatched') AS unmatched, count(*) FILTER (stage = 'late') AS late,
    count(*) FILTER (stage = 'counted') AS counted
FROM staged GROUP BY partition_no, log_date"""
