"""Source freshness checks: the age of the latest raw trade, now or at the start of past refresh runs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lag,
    lit,
    unix_micros,
    unix_millis,
    when,
)

from tapeworks.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    as_utc,
    valid_epoch_ms,
    floor_to_multiple,
    truncate_to_second,
)
from tapeworks.operators.ordered import with_preceding_max
from tapeworks.operators.relational import broadcast_if_small

# Staleness thresholds for the raw table, in seconds.
WARN_AFTER_SECONDS = 1800
ERROR_AFTER_SECONDS = 3600


def freshness_at(raw: DataFrame, as_of_times: Sequence[datetime]) -> DataFrame:
    """Check the latest event time in all of ``raw`` against each as-of time. An empty table gets status ``error``."""
    latest = raw.agg(F.max(valid_epoch_ms(col("e_time"))).alias("newest_ms"))
    as_of = explode(array(*(lit(as_utc(ts)) for ts in as_of_times))).alias("as_of")
    return latest.select("newest_ms", as_of).select(
        "as_of", *_freshness_columns(col("as_of"), "status")
    )


def freshness_at_runs(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Check freshness at the start of each run, using only the rows that had arrived before it.

    Each row is bucketed by the next run start within its arrival minute, or else by the end of
    that minute, so only one maximum per bucket has to be sorted.
    """
    starts = runs.select(unix_micros("started_at").alias("start_us")).distinct()
    starts = starts.withColumn(
        "minute_us", floor_to_multiple(col("start_us"), MINUTE * 1000)
    )
    previous_start = lag("start_us").over(
        Window.partitionBy("minute_us").orderBy("start_us")
    )
    intervals = starts.withColumn("from_us", coalesce(previous_start, "minute_us"))

    arrival = unix_micros("arrival_ts")
    minute = floor_to_multiple(arrival, MINUTE * 1000)
    in_interval = (
        (minute == col("minute_us"))
        & (arrival >= col("from_us"))
        & (arrival < col("start_us"))
    )
    bucket_end = coalesce("start_us", minute + MINUTE * 1000) - 1
    bucketed = raw.join(broadcast_if_small(intervals), in_interval, "left").select(
        bucket_end.alias("instant_us"), valid_epoch_ms(col("e_time")).alias("e_time")
    )

    timeline = (
        bucketed.unionByName(
            starts.select(col("start_us").alias("instant_us")), allowMissingColumns=True
        )
        .groupBy("instant_us")
        .agg(F.max("e_time").alias("e_time"))
    )
    day = floor_to_multiple(col("instant_us"), DAY * 1000)
    running_max = with_preceding_max(
        timeline, [], "instant_us", day, "newest_ms", col("e_time")
    )
    runs_with_latest = runs.join(
        running_max, unix_micros("started_at") == col("instant_us")
    )
    return runs_with_latest.select(
        "run_id", "started_at", *_freshness_columns(col("started_at"), "freshness")
    )


def _freshness_columns(as_of: Column, status_col: str) -> list[Column]:
    latest = col("newest_ms")
    age = (
        (
            floor_to_multiple(unix_millis(as_of), SECOND)
            - floor_to_multiple(latest, SECOND)
        )
        / SECOND
    ).cast("bigint")
    status = when(age <= WARN_AFTER_SECONDS, "pass").when(
        age <= ERROR_AFTER_SECONDS, "warn"
    )
    return [
        truncate_to_second(latest).alias("max_loaded_at"),
        age.alias("age_seconds"),
        status.otherwise("error").alias(status_col),
    ]
