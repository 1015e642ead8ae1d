"""DuckDB reference queries for the ``formats`` plans that can be expressed in SQL."""

from tallyweir.plans.inputs_sql import INPUT_CTES, micros_to_millis_sql

INPUT_CLASSIFY = f"""
WITH {INPUT_CTES}
SELECT partition_no, offset_no, client_name, num_value, {micros_to_millis_sql("event_us")} AS event_ms, item_type,
    coalesce(client_name <> 'None', false) AS has_client
FROM labelled"""

INPUT_FILTER = f"""
WITH {INPUT_CTES}
SELECT partition_no, offset_no, make_timestamp(appended_us) AS appended_at, client_name,
    make_timestamp(event_us) AS event_time, item_type
FROM countable"""

INPUT_QUARANTINE = f"""
WITH {INPUT_CTES}
SELECT partition_no, offset_no, make_timestamp(appended_us) AS appended_at, client_name, num_value,
    make_timestamp(event_us) AS event_time,
    CASE WHEN NOT has_payload THEN 'no_payload' WHEN event_us IS NULL THEN 'no_event_time'
        ELSE 'before_epoch' END AS reason
FROM records WHERE event_us IS NULL OR event_us < 0"""

LABEL_LOG_CLEAN = """
SELECT partition_no, offset_no, msg_key.client_name AS client_name, payload.item_type AS item_type,
    make_timestamp(epoch_us(record_time)) AS record_time
FROM label_log WHERE payload.item_type IN ('by3', 'by5', 'by15')"""

JSON_DECODE = """
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(key_json) THEN key_json ELSE 'null' END AS k,
        CASE WHEN json_valid(value_json) THEN value_json ELSE 'null' END AS v
    FROM json_log),
members AS (
    SELECT *,
        CASE WHEN json_type(k, '$.name') = 'VARCHAR'
            THEN json_extract_string(k, '$.name') END AS name,
        CASE WHEN json_type(v, '$.value') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(v, '$.value') AS INTEGER) END AS number,
        CASE WHEN json_type(v, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(v, '$.timestamp') AS BIGINT) END AS millis
    FROM parsed)
SELECT partition_no, offset_no, name AS client_name,
    CASE WHEN millis IS NOT NULL THEN number END AS num_value,
    CASE WHEN number IS NOT NULL THEN millis END AS event_ms,
    CASE WHEN key_json IS NULL THEN 'missing' WHEN json_type(k) <> 'OBJECT' THEN 'malformed'
        WHEN name IS NULL THEN 'bad_field' ELSE 'ok' END AS key_status,
    CASE WHEN value_json IS NULL THEN 'missing' WHEN json_type(v) <> 'OBJECT' THEN 'malformed'
        WHEN number IS NULL OR millis IS NULL THEN 'bad_field' ELSE 'ok' END AS value_status
FROM members"""

JSON_EXPORT = f"""
WITH {INPUT_CTES}
SELECT partition_no, offset_no, client_name, has_payload, num_value,
    make_timestamp({micros_to_millis_sql("event_us")} * 1000) AS event_time
FROM records"""

# The producers for which load is generated, with their effective settings.
VALID_PRODUCERS = """
SELECT run_id, started_at, coalesce(max_value, 300) AS top, coalesce(max_delay_ms, 3000) AS pause
FROM producer_starts WHERE top > 0 AND pause > 0"""
