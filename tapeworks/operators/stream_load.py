"""Throughput and health metrics for the stream, computed from its records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    greatest,
    lit,
    octet_length,
    try_divide,
    unix_millis,
)

from tapeworks.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    floor_to_multiple,
    period_start,
)
from tapeworks.operators.alarms import AlarmRule
from tapeworks.operators.codec import decode_messages, record_error

# Per-shard write limits of a provisioned stream.
MAX_SHARD_RECORDS_PER_SECOND = 1000
MAX_SHARD_BYTES_PER_SECOND = 1 << 20

LATE_AFTER_MS = MINUTE

# Feed health alarms. Some late events and invalid payloads are normal, so thresholds are percentages.
EVENT_LAG_RULE = AlarmRule(
    "event_lag", "late_event_pct", 60, "avg", "above", 50.0, True
)
BAD_PAYLOADS_RULE = AlarmRule(
    "bad_payloads", "valid_payload_pct", 300, "avg", "below", 90.0, True
)
FEED_RULES = (EVENT_LAG_RULE, BAD_PAYLOADS_RULE)


def compute_health_metrics(records: DataFrame, resource: str) -> DataFrame:
    """Compute four health metrics per arrival minute, in the schema used by alarms such as ``FEED_RULES``.

    ``incoming_records`` is the record count and ``valid_payload_pct`` is the percentage that passes
    validation. Among records with an event time, ``late_event_pct`` is the percentage that arrived
    more than a minute after it, and ``max_event_lag_ms`` is the maximum lag.
    """
    arrival_ms = unix_millis("arrival_ts")
    lag_ms = arrival_ms - col("e_time").cast("double")
    metrics = {
        "incoming_records": count("*"),
        "valid_payload_pct": 100 * count_if(record_error().isNull()) / count("*"),
        "late_event_pct": try_divide(
            100 * count_if(lag_ms > LATE_AFTER_MS), count(lag_ms)
        ),
        "max_event_lag_ms": F.max(lag_ms),
    }
    return (
        decode_messages(records)
        .groupBy(period_start(arrival_ms, MINUTE).alias("ts"))
        .agg(
            *(agg_expr.cast("double").alias(name) for name, agg_expr in metrics.items())
        )
        .unpivot("ts", list(metrics), "metric", "value")
        .filter(col("value").isNotNull())
        .select("metric", lit(resource).alias("resource"), "ts", "value")
    )


def estimate_shard_demand(
    records: DataFrame,
    max_shard_records: int = MAX_SHARD_RECORDS_PER_SECOND,
    max_shard_bytes: int = MAX_SHARD_BYTES_PER_SECOND,
) -> DataFrame:
    """Return the peak per-second throughput and required shard count for each arrival hour.

    The shard count assumes evenly distributed load. ``peak_key_records`` is the highest per-second
    record count for a single partition key; adding shards does not relieve a hot key.
    """
    load_per_key = records.groupBy(
        floor_to_multiple(unix_millis("arrival_ts"), SECOND).alias("second_ms"),
        "partition_key",
    ).agg(count("*").alias("records"), F.sum(octet_length("data")).alias("bytes"))
    load_per_second = load_per_key.groupBy("second_ms").agg(
        F.sum("records").alias("records"),
        F.sum("bytes").alias("bytes"),
        F.max("records").alias("key_records"),
    )
    peak_shard_demand = greatest(
        F.max("records") / max_shard_records, F.max("bytes") / max_shard_bytes
    )
    return load_per_second.groupBy(
        period_start(col("second_ms"), HOUR).alias("arrival_hour")
    ).agg(
        F.sum("records").alias("record_count"),
        F.sum("bytes").alias("payload_bytes"),
        F.max("records").alias("peak_records"),
        F.max("bytes").alias("peak_bytes"),
        F.max("key_records").alias("peak_key_records"),
        ceil(peak_shard_demand).alias("shards_needed"),
    )
