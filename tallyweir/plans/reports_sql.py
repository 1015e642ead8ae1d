"""DuckDB reference queries for the ``reports`` results, excluding the estimates."""

from tallyweir.plans.inputs_sql import DELAY_MS_SQL, INPUT_CTES, counters

CELLS = f"""
{INPUT_CTES},
cells AS (
    SELECT client_name, start_us, make_timestamp(start_us) AS window_start, {counters("BIGINT")},
        count(*) AS events
    FROM countable GROUP BY client_name, start_us)"""

_SUMS = ", ".join(
    f"CAST(sum({label}) AS BIGINT) AS {label}" for label in ("by3", "by5", "by15")
)

TALLY_ROLLUP = f"""
WITH {CELLS}
SELECT grain, client_name, date_trunc(grain, window_start) AS period_start, {_SUMS},
    count(*) AS windows, max(events) AS peak
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM cells) GROUP BY ALL"""

FLEET_WINDOW_TOTALS = f"""
WITH {CELLS}
SELECT window_start, {_SUMS}, count(*) AS active_clients,
    first(client_name ORDER BY events DESC, client_name) AS top_client, max(events) AS top_events
FROM cells GROUP BY window_start"""

TALLY_GAP_FILL = f"""
WITH {CELLS},
spaced AS (
    SELECT *, lead(start_us) OVER (PARTITION BY client_name ORDER BY start_us) AS next_us
    FROM cells)
SELECT client_name, window_start, CAST(by3 AS INTEGER) AS by3, CAST(by5 AS INTEGER) AS by5,
    CAST(by15 AS INTEGER) AS by15, false AS is_gap
FROM cells
UNION ALL
SELECT client_name, make_timestamp(unnest(range(start_us + 20000000, next_us, 20000000))),
    0, 0, 0, true
FROM spaced WHERE next_us - start_us <= 16 * 20000000"""

CLIENT_RUNNING_TOTALS = f"""
WITH {CELLS}
SELECT cell.client_name, cell.window_start, cell.events,
    cell.events - coalesce(prior.events, 0) AS events_change,
    CAST(sum(cell.by3) OVER series AS BIGINT) AS cum_by3,
    CAST(sum(cell.by5) OVER series AS BIGINT) AS cum_by5,
    CAST(sum(cell.by15) OVER series AS BIGINT) AS cum_by15
FROM cells cell LEFT JOIN cells prior
    ON prior.client_name = cell.client_name AND prior.start_us = cell.start_us - 20000000
WINDOW series AS (PARTITION BY cell.client_name ORDER BY cell.start_us)"""

CLIENT_RATE_BASELINE = f"""
WITH RECURSIVE {CELLS},
series AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY client_name ORDER BY start_us) AS step FROM cells),
smoothed AS (
    SELECT client_name, window_start, step, events, CAST(NULL AS DOUBLE) AS baseline
    FROM series WHERE step = 1
    UNION ALL
    SELECT series.client_name, series.window_start, series.step, series.events,
        coalesce(0.8 * prior.baseline + 0.2 * prior.events, prior.events)
    FROM smoothed prior
    JOIN series ON series.client_name = prior.client_name AND series.step = prior.step + 1)
SELECT client_name, window_start, events, baseline, events / baseline AS ratio FROM smoothed"""

TOP_CLIENTS_HOURLY = f"""
WITH {INPUT_CTES},
hours AS (
    SELECT date_trunc('hour', make_timestamp(event_us)) AS hour_start, item_type, client_name,
        count(*) AS events
    FROM countable GROUP BY ALL)
SELECT hour_start, item_type,
    CAST(row_number() OVER (PARTITION BY hour_start, item_type ORDER BY events DESC, client_name)
        AS INTEGER) AS place,
    client_name, events
FROM hours QUALIFY place <= 3"""

CLIENT_SESSIONS = f"""
WITH {INPUT_CTES},
paused AS (
    SELECT *, event_us - lag(event_us) OVER (PARTITION BY client_name ORDER BY event_us) AS pause_us
    FROM usable),
numbered AS (
    SELECT *, count(*) FILTER (pause_us > 60000000)
        OVER (PARTITION BY client_name ORDER BY event_us) AS spell
    FROM paused)
SELECT client_name, make_timestamp(min(event_us)) AS session_start,
    make_timestamp(max(event_us)) AS session_end, count(*) AS events, {counters("BIGINT")}
FROM numbered GROUP BY client_name, spell"""

PARTITION_AUDIT = """
WITH marked AS (
    SELECT partition_no, offset_no, nullif(client_name, 'None') AS client,
        offset_no - lag(offset_no) OVER (PARTITION BY partition_no ORDER BY offset_no) AS stride,
        min(partition_no) OVER same_name <> max(partition_no) OVER same_name AS is_split
    FROM input_log WINDOW same_name AS (PARTITION BY client_name))
SELECT partition_no, count(*) AS rows_in, count(DISTINCT offset_no) AS distinct_offsets,
    min(offset_no) AS first_offset, max(offset_no) AS last_offset,
    count(*) FILTER (stride > 1) AS gaps,
    max(offset_no) - min(offset_no) + 1 - count(DISTINCT offset_no) AS missing_offsets,
    count(*) / (SELECT count(*) FROM input_log) AS row_share,
    count(DISTINCT client) AS active_clients,
    count(DISTINCT client) FILTER (is_split) AS split_clients
FROM marked GROUP BY partition_no"""

CONSUMER_LAG = """
WITH ends AS (
    SELECT DISTINCT partition_no, appended_at,
        max(offset_no) OVER (PARTITION BY partition_no ORDER BY appended_at) + 1 AS end_offset
    FROM input_log),
ranks AS (
    SELECT DISTINCT partition_no, offset_no,
        dense_rank() OVER (PARTITION BY partition_no ORDER BY offset_no) AS place
    FROM input_log)
SELECT commit_id, app_id, saved.partition_no, end_offset,
    greatest(coalesce(written.place, 0) - coalesce(done.place, 0), 0) AS lag_records,
    coalesce(next_offset < lag(next_offset) OVER (
        PARTITION BY app_id, saved.partition_no ORDER BY committed_at, commit_id), false) AS rewound
FROM offset_commits saved
ASOF LEFT JOIN ends ON ends.partition_no = saved.partition_no AND committed_at >= appended_at
ASOF LEFT JOIN ranks done ON done.partition_no = saved.partition_no AND next_offset > done.offset_no
LEFT JOIN ranks written
    ON written.partition_no = saved.partition_no AND written.offset_no = end_offset - 1"""

PRODUCER_CONFORMANCE = f"""
WITH {INPUT_CTES},
runs AS (
    SELECT run_id, client_name, epoch_us(started_at) AS started_us,
        coalesce(max_value, 300) AS max_value,
        CAST(coalesce(max_delay_ms, 3000) AS BIGINT) * 1000 AS max_delay_us
    FROM producer_starts
    QUALIFY run_id = max(run_id) OVER (PARTITION BY client_name, started_at)),
assigned AS (
    SELECT runs.*, num_value, event_us,
        event_us - lag(event_us) OVER (PARTITION BY run_id ORDER BY event_us) AS pause_us
    FROM usable ASOF JOIN runs ON usable.client_name = runs.client_name AND event_us >= started_us)
SELECT run_id, count(event_us) AS events,
    count(*) FILTER (num_value < 0 OR num_value >= assigned.max_value) AS out_of_range,
    count(*) FILTER (pause_us > 0 AND pause_us >= max_delay_us) AS long_pauses,
    make_timestamp(max(event_us)) AS last_event_time
FROM producer_starts LEFT JOIN assigned USING (run_id) GROUP BY run_id"""

LABEL_MIX_TEST = f"""
WITH {INPUT_CTES},
mix AS (
    SELECT client_name, {counters("BIGINT")}, count(*) FILTER (item_type = 'None') AS unmatched,
        count(*) AS n
    FROM labelled WHERE client_name <> 'None' AND num_value IS NOT NULL GROUP BY client_name),
tested AS (
    SELECT *, pow(by3 - n * 80 / 300, 2) / (n * 80 / 300)
        + pow(by5 - n * 40 / 300, 2) / (n * 40 / 300)
        + pow(by15 - n * 20 / 300, 2) / (n * 20 / 300)
        + pow(unmatched - n * 160 / 300, 2) / (n * 160 / 300) AS statistic
    FROM mix)
SELECT client_name, by3, by5, by15, unmatched,
    CASE WHEN statistic < 1e-12 THEN 0 ELSE statistic END AS chi_square,
    n >= 75 AND statistic > 16.266 AS suspect
FROM tested"""

CLIENT_CLOCK_SKEW = f"""
WITH {INPUT_CTES},
delays AS (
    SELECT client_name, {DELAY_MS_SQL} AS delay,
        event_us < max(event_us) OVER (PARTITION BY client_name, partition_no ORDER BY offset_no)
            AS overtaken
    FROM usable)
SELECT client_name, count(*) AS events, min(delay) AS min_delay_ms,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_ms, max(delay) AS max_delay_ms,
    count(*) FILTER (overtaken) AS out_of_order
FROM delays GROUP BY client_name"""

MIRRORED_CLIENT_GROUPS = f"""
WITH RECURSIVE {INPUT_CTES},
seen AS (SELECT DISTINCT client_name, num_value, event_us FROM usable),
linked AS MATERIALIZED (
    SELECT one.client_name, other.client_name AS partner
    FROM seen one JOIN seen other USING (num_value, event_us)
    WHERE one.client_name <> other.client_name GROUP BY ALL HAVING count(*) >= 10),
reachable AS (
    SELECT client_name, client_name AS member FROM linked
    UNION
    SELECT reachable.client_name, partner FROM reachable JOIN linked ON linked.client_name = member)
SELECT client_name, min(member) AS group_name, count(*) AS group_size, links
FROM reachable
JOIN (SELECT client_name, count(*) AS links FROM linked GROUP BY ALL) USING (client_name)
GROUP BY client_name, links"""

# Exact values for the counts that ``approx_active_clients`` estimates.
EXACT_ACTIVE_CLIENTS = f"""
WITH {INPUT_CTES},
grains (grain, width) AS (VALUES ('hour', 3600000000), ('day', 86400000000), ('all', 1e18::BIGINT))
SELECT grain, make_timestamp(event_us // width * width), count(*), count(DISTINCT client_name)
FROM countable, grains GROUP BY ALL"""

# Each day's sorted delays, from which ``approx_delay_quantiles`` selects its quantiles.
SORTED_DELAYS = f"""
WITH {INPUT_CTES}
SELECT log_date, list_sort(list({DELAY_MS_SQL})) FROM usable GROUP BY ALL"""

OPEN_WINDOW_TIMELINE = f"""
WITH {INPUT_CTES},
kept AS (
    SELECT DISTINCT unnest([60, 3600, 86380]) AS grace_seconds, partition_no, offset_no,
        client_name, start_us, stream_us,
        max(appended_us) OVER (PARTITION BY partition_no ORDER BY offset_no) AS log_us
    FROM timed),
openings AS (
    SELECT grace_seconds, partition_no, min(offset_no) AS offset_no,
        start_us + (20 + CAST(grace_seconds AS BIGINT)) * 1000000 AS closes_us
    FROM kept GROUP BY grace_seconds, partition_no, client_name, start_us
    HAVING min(stream_us) < closes_us),
advances AS (SELECT partition_no, stream_us, min(offset_no) AS offset_no FROM timed GROUP BY ALL),
changes AS (
    SELECT grace_seconds, partition_no, offset_no, 1 AS opened, 0 AS closed FROM openings
    UNION ALL
    SELECT grace_seconds, o.partition_no, a.offset_no, 0, 1
    FROM openings o ASOF JOIN advances a
        ON o.partition_no = a.partition_no AND closes_us <= stream_us),
steps AS (
    SELECT grace_seconds, partition_no, offset_no, log_us,
        coalesce(sum(opened), 0) AS opened, coalesce(sum(closed), 0) AS closed
    FROM kept LEFT JOIN changes USING (grace_seconds, partition_no, offset_no) GROUP BY ALL),
levels AS (
    SELECT *, CAST(sum(opened - closed) OVER (
        PARTITION BY grace_seconds, partition_no ORDER BY offset_no) AS BIGINT) AS level
    FROM steps)
SELECT grace_seconds, partition_no, date_trunc('hour', make_timestamp(log_us)) AS hour_start,
    CAST(sum(opened) AS BIGINT) AS opened, CAST(sum(closed) AS BIGINT) AS closed,
    arg_max(level, offset_no) AS open_windows, max(level) AS peak_open
FROM levels GROUP BY ALL"""
