"""Sessionize each symbol's ticks into bursts, split wherever inactivity exceeds a given gap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_interval,
    session_window,
    timestamp_millis,
    unix_millis,
)

from tapeworks.functions.times import SECOND, floor_to_multiple

GAP_MS = 30 * SECOND

BURSTS_SCHEMA = (
    "symbol string, burst_start timestamp, burst_end timestamp, tick_count bigint, "
    "low_price double, high_price double"
)
BURST_COLUMNS = (
    "symbol",
    "burst_start",
    "burst_end",
    "tick_count",
    "low_price",
    "high_price",
)


def burst_fragments(ticks: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Pre-aggregate ticks per symbol and ``gap_ms`` bucket. Ticks in one bucket always belong to the same burst."""
    trade_time = col("trade_time_ms")
    return (
        ticks.groupBy("symbol", floor_to_multiple(trade_time, gap_ms).alias("slot"))
        .agg(
            timestamp_millis(F.min(trade_time)).alias("burst_start"),
            timestamp_millis(F.max(trade_time)).alias("burst_end"),
            count("*").alias("tick_count"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
        .drop("slot")
    )


def merge_fragments(fragments: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Merge fragments or bursts that overlap or are at most ``gap_ms`` apart.

    Each symbol contributes at most one or two rows per bucket regardless of volume, which limits skew.
    """
    duration_ms = unix_millis("burst_end") - unix_millis("burst_start")
    # The extra half millisecond keeps rows exactly gap_ms apart in the same session.
    session_gap = make_interval(
        secs=((duration_ms + gap_ms + 0.5) / SECOND).cast("decimal(18, 4)")
    )
    return (
        fragments.groupBy("symbol", session_window("burst_start", session_gap))
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("tick_count").alias("tick_count"),
            F.min("low_price").alias("low_price"),
            F.max("high_price").alias("high_price"),
        )
        .select(*BURST_COLUMNS)
    )


def burst_changes(
    existing: DataFrame, ticks: DataFrame, gap_ms: int = GAP_MS
) -> DataFrame:
    """Return the bursts produced by new ticks (``is_new``) and the ``existing`` bursts they replace."""
    merged = merge_fragments(
        burst_fragments(ticks, gap_ms).unionByName(existing), gap_ms
    )
    signed = merged.withColumn("sign", lit(1)).unionByName(
        existing.withColumn("sign", lit(-1))
    )
    changes = (
        signed.groupBy(*BURST_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
        .filter(col("sign") != 0)
    )
    return changes.select(*BURST_COLUMNS, (col("sign") > 0).alias("is_new"))
