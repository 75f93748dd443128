"""Explicit input schemas. Schema inference is never used for inputs."""

from typing import NamedTuple


class MessageField(NamedTuple):
    key: str
    column: str
    type: str


# Trade message fields: JSON key, table column and type. Three keys differ from another key only
# by case, so they map to distinct column names.
MESSAGE_FIELDS = (
    MessageField("e", "e", "string"),
    MessageField("E", "e_time", "bigint"),
    MessageField("s", "s", "string"),
    MessageField("t", "t", "bigint"),
    MessageField("p", "p", "string"),
    MessageField("q", "q", "string"),
    MessageField("b", "b", "bigint"),
    MessageField("a", "a", "bigint"),
    MessageField("T", "t_time", "bigint"),
    MessageField("m", "m", "boolean"),
    MessageField("M", "m_ignore", "boolean"),
)
MESSAGE_COLUMNS = tuple(field.column for field in MESSAGE_FIELDS)
MESSAGE_SCHEMA = ", ".join(f"{field.column} {field.type}" for field in MESSAGE_FIELDS)

# Zero-padded partition columns for the UTC hour in which a record landed.
LANDING_PARTITION_COLUMNS = ("year", "month", "day", "hour")
LANDING_PARTITION_SCHEMA = ", ".join(
    f"{column} string" for column in LANDING_PARTITION_COLUMNS
)

RAW_TRADES_SCHEMA = (
    f"{MESSAGE_SCHEMA}, {LANDING_PARTITION_SCHEMA}, arrival_ts timestamp"
)
STREAM_RECORDS_SCHEMA = (
    "sequence_number bigint, data binary, partition_key string, arrival_ts timestamp"
)
ARCHIVE_OBJECTS_SCHEMA = "object_key string, written_at timestamp, body string"
HEALTH_METRICS_SCHEMA = "metric string, resource string, ts timestamp, value double"
SERVING_SNAPSHOT_SCHEMA = "key string, value string"
REFRESH_RUNS_SCHEMA = "run_id bigint, started_at timestamp, status string"
ALARM_RULES_SCHEMA = (
    "alarm_name string, metric string, resource string, period_seconds int, "
    "statistic string, comparison string, threshold double"
)

INPUT_TABLE_SCHEMAS = {
    "raw_trades": RAW_TRADES_SCHEMA,
    "stream_records": STREAM_RECORDS_SCHEMA,
    "archive_objects": ARCHIVE_OBJECTS_SCHEMA,
    "health_metrics": HEALTH_METRICS_SCHEMA,
    "serving_snapshot": SERVING_SNAPSHOT_SCHEMA,
    "refresh_runs": REFRESH_RUNS_SCHEMA,
    "alarm_rules": ALARM_RULES_SCHEMA,
}
