"""Explicit schemas for the logs and tables that jobs read. Schema inference is never used.

A log is a partitioned sequence of records: ``partition_no`` and ``offset_no`` identify a record's
position, and ``appended_at`` is its log append time. These three columns are never null. Rows
with the same position are duplicate deliveries of one record.
"""

POSITION_COLUMNS = ("partition_no", "offset_no")
ARRIVAL_ORDER = ("appended_at", *POSITION_COLUMNS)
LOG_COLUMNS = (*POSITION_COLUMNS, "appended_at")

_BASE_LOG_SCHEMA = "partition_no bigint, offset_no bigint, appended_at timestamp"

INPUT_LOG = f"{_BASE_LOG_SCHEMA}, client_name string, payload struct<num_value: int, event_time: timestamp>"

WIRE_LOG = f"{_BASE_LOG_SCHEMA}, key_bytes binary, value_bytes binary"

JSON_LOG = f"{_BASE_LOG_SCHEMA}, key_json string, value_json string"

LABEL_LOG = f"""
    {_BASE_LOG_SCHEMA}, record_time timestamp,
    msg_key struct<client_name: string>,
    payload struct<item_type: string>"""

OUTPUT_LOG = f"""
    {_BASE_LOG_SCHEMA}, record_time timestamp,
    msg_key struct<client_name: string, window_start: string, window_stop: string>,
    payload struct<by3: int, by5: int, by15: int>"""

PRODUCER_STARTS = """
    run_id bigint, client_name string, started_at timestamp,
    max_value int, max_delay_ms int, faulty boolean"""

OFFSET_COMMITS = """
    commit_id bigint, app_id string, partition_no bigint,
    next_offset bigint, committed_at timestamp"""

DEPLOYMENTS = (
    "app_id string, window_size string, window_step string, reset_offset string"
)

LABEL_RULES = (
    "rule_id bigint, rule_set string, rule_rank int, divisor int, item_type string"
)

EVENTS = (
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double"
)

TABLES = {
    "input_log": INPUT_LOG,
    "wire_log": WIRE_LOG,
    "json_log": JSON_LOG,
    "label_log": LABEL_LOG,
    "output_log": OUTPUT_LOG,
    "published_log": OUTPUT_LOG,
    "producer_starts": PRODUCER_STARTS,
    "offset_commits": OFFSET_COMMITS,
    "deployments": DEPLOYMENTS,
    "label_rules": LABEL_RULES,
    "events": EVENTS,
}
