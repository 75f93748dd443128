"""Reconstruct the streaming job's output and dropped late data in batch, from record arrival times.

The streaming job does not record the ticks it drops. Here each trigger interval of arrival time is
treated as one micro-batch, whose watermark trails the latest tick time of all earlier batches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    timestamp_millis,
    unix_millis,
    unix_seconds,
    when,
)

from tapeworks.functions.times import DAY, SECOND, floor_to_multiple, period_start
from tapeworks.operators.ordered import with_preceding_max, with_row_index
from tapeworks.operators.relational import salted_join
from tapeworks.operators.ticks import (
    LATENESS_MS,
    WINDOW_MS,
    decode_tick_fields,
    with_tick_columns,
)
from tapeworks.sources.scratch import materialize

TRIGGER_MS = 10 * SECOND


def late_ticks(records: DataFrame) -> DataFrame:
    """Return ticks that arrived after their window expired, and how far each was behind the watermark."""
    batched = materialize(
        _assign_batches(records).select(
            "sequence_number", "batch_start", "symbol", "tick_time"
        )
    )
    batches = batched.groupBy("batch_start").agg(
        count("*").alias("record_count"), F.max("tick_time").alias("newest_tick")
    )
    watermarked = salted_join(
        batched, materialize(_with_watermark(batches)), ["batch_start"], "record_count"
    )
    seconds_behind = unix_seconds("watermark") - unix_seconds("tick_time")
    return watermarked.filter(_has_expired(_window_of_tick())).select(
        "sequence_number",
        "symbol",
        "tick_time",
        "watermark",
        seconds_behind.alias("seconds_behind"),
    )


def update_log(records: DataFrame) -> DataFrame:
    """Return every published update: a window's running count and average price after each batch that updates it."""
    window_totals = materialize(_aggregate_by_symbol_window(records))
    accepted = window_totals.join(
        _with_watermark(_latest_tick_per_batch(window_totals)), "batch_start"
    ).filter(col("window_start").isNotNull() & ~_has_expired(col("window_start")))
    cumulative_window = Window.partitionBy("symbol", "window_start").orderBy(
        "batch_start"
    )
    running_count = F.sum("ticks").over(cumulative_window)
    return accepted.select(
        "batch_start",
        "symbol",
        "window_start",
        running_count.alias("tick_count"),
        (F.sum("price_sum").over(cumulative_window) / running_count).alias("avg_price"),
    )


def batch_statistics(records: DataFrame) -> DataFrame:
    """Count the input records, valid ticks, dropped late ticks and output rows of each micro-batch."""
    window_totals = _aggregate_by_window(records)
    batches = _latest_tick_per_batch(window_totals)
    is_late = _has_expired(col("window_start"))
    counts = (
        window_totals.join(_with_watermark(batches), "batch_start")
        .groupBy("batch_start")
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("ticks").alias("tick_count"),
            F.sum(when(is_late, col("ticks")).otherwise(0)).alias("late_count"),
            F.sum(when(is_late, 0).otherwise(col("symbols"))).alias("row_count"),
        )
    )
    batch_ids = with_row_index(
        batches.select("batch_start"), [], "batch_start", _day_of_batch(), "batch_id"
    )
    return counts.join(batch_ids, "batch_start").select("batch_id", *counts.columns)


def dropped_ticks_by_allowed_lateness(
    records: DataFrame, allowed_lateness_seconds: Sequence[int]
) -> DataFrame:
    """Count the ticks that the streaming job would drop for each allowed lateness value."""
    window_totals = _aggregate_by_window(records).filter(col("ticks") > 0)
    allowed_lateness = explode(
        lit(sorted(set(allowed_lateness_seconds))).cast("array<bigint>")
    )
    shifted_start = timestamp_millis(
        unix_millis("window_start") + col("allowance_seconds") * SECOND
    )
    late = F.sum(when(_has_expired(shifted_start), col("ticks")).otherwise(0))
    return (
        window_totals.join(
            _with_watermark(_latest_tick_per_batch(window_totals), lateness_ms=0),
            "batch_start",
        )
        .withColumn("allowance_seconds", allowed_lateness)
        .groupBy("allowance_seconds")
        .agg(
            F.sum("ticks").alias("tick_count"),
            late.alias("late_count"),
            (late / F.sum("ticks")).alias("late_share"),
        )
    )


def _assign_batches(records: DataFrame) -> DataFrame:
    """Assign each record to a micro-batch. Tick columns are null for records that are not valid ticks."""
    is_tick = col("is_valid") & col("tick_time").isNotNull()
    return with_tick_columns(decode_tick_fields(records)).select(
        "sequence_number",
        period_start(unix_millis("arrival_ts"), TRIGGER_MS).alias("batch_start"),
        *(
            when(is_tick, col(name)).alias(name)
            for name in ("symbol", "price", "tick_time")
        ),
    )


def _aggregate_by_symbol_window(records: DataFrame) -> DataFrame:
    """Aggregate records to one row per batch, symbol and window."""
    return (
        _assign_batches(records)
        .groupBy("batch_start", "symbol", _window_of_tick().alias("window_start"))
        .agg(
            count("*").alias("records"),
            count("tick_time").alias("ticks"),
            F.sum("price").alias("price_sum"),
            F.max("tick_time").alias("last_tick"),
        )
    )


def _aggregate_by_window(records: DataFrame) -> DataFrame:
    """Materialize one row per batch and window, so payloads are parsed once and large batches reduce to few rows."""
    totals = (
        _aggregate_by_symbol_window(records)
        .groupBy("batch_start", "window_start")
        .agg(
            F.sum("records").alias("records"),
            F.sum("ticks").alias("ticks"),
            count("symbol").alias("symbols"),
            F.max("last_tick").alias("last_tick"),
        )
    )
    return materialize(totals)


def _latest_tick_per_batch(window_totals: DataFrame) -> DataFrame:
    return window_totals.groupBy("batch_start").agg(
        F.max("last_tick").alias("newest_tick")
    )


def _with_watermark(batches: DataFrame, lateness_ms: int = LATENESS_MS) -> DataFrame:
    watermark = timestamp_millis(unix_millis("newest_tick") - lateness_ms)
    return with_preceding_max(
        batches, [], "batch_start", _day_of_batch(), "watermark", watermark
    )


def _has_expired(window_start: Column) -> Column:
    window_end = unix_millis(window_start) + WINDOW_MS
    return coalesce(window_end <= unix_millis("watermark"), lit(False))


def _window_of_tick() -> Column:
    return period_start(unix_millis("tick_time"), WINDOW_MS)


def _day_of_batch() -> Column:
    return floor_to_multiple(unix_millis("batch_start"), DAY)
