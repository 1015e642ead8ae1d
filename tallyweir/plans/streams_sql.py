"""DuckDB reference queries for the final ``streams`` results that do not depend on batch size."""

from tallyweir.plans.consumers_sql import CLIENT_TOTALS
from tallyweir.plans.inputs_sql import (
    DELAY_MS_SQL,
    INPUT_CTES,
    RECORDS_SQL,
    STAGE_CTES,
    UPDATES_CTE,
    window_bounds_sql,
    changelog_sql,
    counters,
    hopping_windows_sql,
)
from tallyweir.plans.reports_sql import CELLS
from tallyweir.plans.tallies_sql import JSON_INPUT, TALLY_TUMBLING

_LAST_UPDATES = f"""
SELECT client_name, {window_bounds_sql()}, {counters()}, make_timestamp(max(event_us)) AS record_time,
    count(*) AS updates
FROM judged WHERE NOT late GROUP BY client_name, start_us"""

TALLY_SERVICE = f"WITH {INPUT_CTES} {_LAST_UPDATES}"

GUARDED_TALLY_SERVICE = f"""
WITH records AS (SELECT * FROM ({RECORDS_SQL}) WHERE {DELAY_MS_SQL} >= -3600000), {STAGE_CTES}
{_LAST_UPDATES}"""

JSON_TALLY_SERVICE = f"WITH {JSON_INPUT} {_LAST_UPDATES}"

LABEL_TALLY_SERVICE = f"""
WITH accepted AS (
    SELECT partition_no, offset_no, appended_at, msg_key.client_name AS client_name,
        payload.item_type AS item_type, epoch_us(record_time) AS event_us,
        epoch_us(record_time) // 20000000 * 20000000 AS start_us
    FROM label_log
    WHERE client_name IS NOT NULL AND event_us >= 0 AND item_type IN ('by3', 'by5', 'by15', 'None'))
SELECT * EXCLUDE (partition_no, offset_no, record_time)
FROM ({changelog_sql("accepted", "appended_at, partition_no, offset_no")})"""

STREAM_CHANGELOG = f"WITH {INPUT_CTES} {changelog_sql('countable', 'appended_us, partition_no, offset_no')}"

TALLY_TABLE_UPSERT = TALLY_TUMBLING

TALLY_START_LATEST = f"""
WITH {INPUT_CTES},
skipped AS (
    SELECT partition_no, max(offset_no) AS last_skipped
    FROM records WHERE log_date < DATE '2025-03-30' GROUP BY partition_no)
SELECT client_name, {window_bounds_sql()}, {counters()}
FROM countable LEFT JOIN skipped USING (partition_no)
WHERE last_skipped IS NULL OR offset_no > last_skipped GROUP BY client_name, start_us"""

TALLY_STATE_RESTORE = f"""
WITH {INPUT_CTES}, {UPDATES_CTE},
counted AS (
    SELECT client_name, {window_bounds_sql()}, {counters()} FROM countable GROUP BY client_name, start_us)
SELECT client_name, window_start, window_stop,
    coalesce(live.by3, 0) + coalesce(counted.by3, 0) AS by3,
    coalesce(live.by5, 0) + coalesce(counted.by5, 0) AS by5,
    coalesce(live.by15, 0) + coalesce(counted.by15, 0) AS by15,
    CASE WHEN live.by3 IS NULL THEN 'new' WHEN counted.by3 IS NULL THEN 'restored' ELSE 'both' END
        AS origin
FROM live FULL JOIN counted USING (client_name, window_start, window_stop)"""

STREAM_HOPPING_ON_TIME = f"""
WITH {INPUT_CTES}
SELECT client_name, {window_bounds_sql(60_000_000)}, {counters()}
FROM {hopping_windows_sql("timed", 60_000_000, 20_000_000)}
WHERE start_us + 86400000000 > stream_us GROUP BY client_name, start_us"""

STREAM_REDELIVERY_SAFE_TALLY = f"""
WITH {INPUT_CTES}
SELECT client_name, {window_bounds_sql()}, {counters()}
FROM (SELECT DISTINCT * FROM countable) GROUP BY client_name, start_us"""

STREAM_WINDOW_STATE = f"""
WITH {INPUT_CTES}
SELECT partition_no, client_name, make_timestamp(start_us) AS window_start, {counters()},
    make_timestamp(clock_us) AS stream_time
FROM (SELECT *, max(event_us) OVER (PARTITION BY partition_no) AS clock_us FROM countable)
WHERE start_us + 86400000000 > clock_us GROUP BY partition_no, client_name, start_us, clock_us"""

STREAM_WINDOW_EXPIRY = f"""
WITH {INPUT_CTES},
counted AS (
    SELECT partition_no, client_name, start_us, start_us + 86400000000 AS stream_us, {counters()}
    FROM judged WHERE NOT late GROUP BY partition_no, client_name, start_us),
advances AS (
    SELECT partition_no, stream_us, min(offset_no) AS expired_by_offset,
        make_timestamp(arg_min(appended_us, offset_no)) AS expired_at
    FROM timed GROUP BY ALL)
SELECT c.partition_no, client_name, make_timestamp(start_us) AS window_start, by3, by5, by15,
    expired_by_offset, expired_at
FROM counted c ASOF JOIN advances a
    ON c.partition_no = a.partition_no AND c.stream_us <= a.stream_us"""

STREAM_PUBLISH_DEADLINE = f"""
WITH {INPUT_CTES},
numbered AS (
    SELECT client_name, {window_bounds_sql()}, appended_us AS arrived_us,
        row_number() OVER (PARTITION BY client_name, start_us ORDER BY appended_us) AS update_no
    FROM judged WHERE NOT late)
SELECT client_name, window_start, window_stop, update_no, make_timestamp(arrived_us) AS arrived_at,
    make_timestamp(min(epoch_us(appended_at))) AS published_at
FROM numbered LEFT JOIN published_log
    ON msg_key.client_name = client_name
    AND msg_key.window_start = window_start AND msg_key.window_stop = window_stop
    AND list_sum([payload.by3, payload.by5, payload.by15]) >= update_no
GROUP BY client_name, window_start, window_stop, update_no, arrived_us
HAVING (min(epoch_us(appended_at)) <= arrived_us + 30000000) IS NOT TRUE"""

STREAM_BURST_ALERTS = f"""
WITH {INPUT_CTES},
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY client_name, start_us ORDER BY appended_us, partition_no, offset_no) AS place
    FROM countable)
SELECT client_name, make_timestamp(start_us) AS window_start,
    arg_max(partition_no, place) AS partition_no, arg_max(offset_no, place) AS offset_no,
    make_timestamp(max(appended_us)) AS appended_at, {counters()}
FROM numbered WHERE place <= 25 GROUP BY client_name, start_us HAVING count(*) = 25"""

STREAM_CLIENT_SILENCE = f"""
WITH {INPUT_CTES},
successive AS (
    SELECT *, lead(event_us) OVER (PARTITION BY client_name ORDER BY event_us) AS next_us
    FROM (SELECT DISTINCT client_name, event_us FROM usable))
SELECT client_name, make_timestamp(event_us) AS last_seen, make_timestamp(next_us) AS resumed_at
FROM successive
WHERE coalesce(next_us, (SELECT max(appended_us) FROM records)) - event_us > 600000000"""

STREAM_HOURLY_PEAKS = f"""
WITH {CELLS}
SELECT date_trunc('hour', window_start) AS hour_start, count(*) AS cells,
    CAST(sum(events) AS BIGINT) AS events, max(events) AS peak_events,
    first(window_start ORDER BY events DESC, window_start, client_name) AS peak_window_start,
    first(client_name ORDER BY events DESC, window_start, client_name) AS peak_client
FROM cells GROUP BY hour_start"""

STREAM_OUTPUT_TOTALS = f"""
WITH {UPDATES_CTE}
SELECT client_name, {CLIENT_TOTALS} FROM live GROUP BY client_name"""

# Exact values for the counts that ``stream_heavy_clients`` estimates.
DAILY_ROWS = f"""
WITH {INPUT_CTES}
SELECT log_date, client_name, count(*) FROM records WHERE client_name <> 'None' GROUP BY ALL"""

# Per window: whether it has closed, and its counts excluding and including late records.
WATERMARK_BOUNDS = f"""
WITH {INPUT_CTES},
arrivals AS (
    SELECT *, start_us + 86400000000 <= max(event_us) OVER () AS closed,
        start_us + 86400000000 <= max(event_us) OVER (ORDER BY appended_us, partition_no, offset_no)
            AS overdue
    FROM countable)
SELECT client_name, {window_bounds_sql()}, closed, {counters(where="NOT overdue")}, {counters()}
FROM arrivals GROUP BY client_name, start_us, closed"""
