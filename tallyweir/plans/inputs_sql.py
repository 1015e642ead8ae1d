"""Shared SQL fragments for the reference queries. Intermediate times are epoch microseconds."""


def utc_text_sql(micros: str) -> str:
    """Return SQL that formats a window bound as a UTC string in the output format."""
    return (
        f"replace(strftime(make_timestamp(CAST({micros} AS BIGINT)), '%Y-%m-%dT%H:%M:%S.%gZ'),"
        " '.000Z', 'Z')"
    )


def window_bounds_sql(size_us: int | str = 20_000_000) -> str:
    """Return SQL for the formatted bounds of the window that starts at ``start_us``."""
    start = utc_text_sql("start_us")
    stop = utc_text_sql(f"start_us + {size_us}")
    return f"{start} AS window_start, {stop} AS window_stop"


def counters(sql_type: str = "INTEGER", where: str = "true", over: str = "") -> str:
    """Return SQL that counts rows by label."""
    return ", ".join(
        f"CAST(count(*) FILTER (item_type = '{label}' AND {where}) {over} AS {sql_type}) AS {label}"
        for label in ("by3", "by5", "by15")
    )


def micros_to_millis_sql(micros: str) -> str:
    """Return SQL that floors microseconds to milliseconds, including for pre-epoch times."""
    return f"(({micros}) - (({micros}) % 1000 + 1000) % 1000) // 1000"


def hopping_windows_sql(source: str, size_us: int | str, step_us: int | str) -> str:
    """Return SQL that explodes each ``source`` row into one row per matching hopping window."""
    return f"""(
        SELECT * FROM (
            SELECT * EXCLUDE (start_us), unnest(range(
                event_us // {step_us} * {step_us}, event_us - {size_us}, -{step_us})) AS start_us
            FROM {source})
        WHERE start_us >= 0)"""


LABEL_SQL = """CASE WHEN num_value % 15 = 0 THEN 'by15' WHEN num_value % 5 = 0 THEN 'by5'
    WHEN num_value % 3 = 0 THEN 'by3' ELSE 'None' END"""

# CTEs for the pipeline stages. They require an upstream relation named ``records``.
STAGE_CTES = f"""
labelled AS (SELECT *, {LABEL_SQL} AS item_type FROM records),
usable AS (
    SELECT *, event_us // 20000000 * 20000000 AS start_us
    FROM labelled WHERE client_name <> 'None' AND event_us >= 0),
countable AS (SELECT * FROM usable WHERE item_type <> 'None'),
timed AS (
    SELECT *, max(event_us) OVER (PARTITION BY partition_no ORDER BY offset_no) AS stream_us
    FROM countable),
judged AS (SELECT *, start_us + 86400000000 <= stream_us AS late FROM timed)"""

RECORDS_SQL = """
SELECT partition_no, offset_no, client_name, epoch_us(appended_at) AS appended_us,
    CAST(make_timestamp(epoch_us(appended_at)) AS DATE) AS log_date,
    payload IS NOT NULL AS has_payload,
    payload.num_value AS num_value, epoch_us(payload.event_time) AS event_us
FROM input_log"""

INPUT_CTES = f"records AS ({RECORDS_SQL}), {STAGE_CTES}"

UPDATES_CTE = """
updates AS (
    SELECT DISTINCT partition_no, offset_no,
        CAST(make_timestamp(epoch_us(appended_at)) AS DATE) AS log_date,
        make_timestamp(epoch_us(record_time)) AS record_time,
        msg_key.client_name AS client_name,
        msg_key.window_start AS window_start, msg_key.window_stop AS window_stop,
        coalesce(payload.by3, 0) AS by3, coalesce(payload.by5, 0) AS by5,
        coalesce(payload.by15, 0) AS by15, payload IS NULL AS is_delete
    FROM output_log),
keyed AS (
    SELECT * FROM updates
    WHERE client_name IS NOT NULL AND window_start IS NOT NULL AND window_stop IS NOT NULL),
live AS (
    SELECT * FROM keyed
    QUALIFY NOT is_delete AND row_number() OVER (
        PARTITION BY client_name, window_start, window_stop
        ORDER BY partition_no DESC, offset_no DESC) = 1)"""

# The same CTEs over the updates produced from ``input_log``.
PUBLISHED_CTE = UPDATES_CTE.replace("output_log", "published_log")

DELAY_MS_SQL = (
    f"{micros_to_millis_sql('appended_us')} - {micros_to_millis_sql('event_us')}"
)


def changelog_sql(source: str, order_by: str) -> str:
    """Return SQL for the running counts per client and window, including the current row."""
    return f"""
    SELECT partition_no, offset_no, client_name, {window_bounds_sql()}, {counters(over="OVER so_far")},
        update_no, make_timestamp(max(event_us) OVER so_far) AS record_time
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY client_name, start_us ORDER BY {order_by}) AS update_no
        FROM {source})
    WINDOW so_far AS (PARTITION BY client_name, start_us ORDER BY update_no)"""
