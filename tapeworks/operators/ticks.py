"""Tick parsing and windowed price averages for the live pipeline, in batch or streaming mode."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
    window,
)

from tapeworks.functions.numbers import is_positive_finite, to_number
from tapeworks.functions.times import SECOND, floor_to_multiple, truncate_to_second
from tapeworks.operators.codec import decode_messages
from tapeworks.operators.relational import evaluate_once

WINDOW_MS = 10 * SECOND
LATENESS_MS = 10 * SECOND

AVERAGES_SCHEMA = "symbol string, window_start timestamp, window_end timestamp, tick_count bigint, avg_price double"
AVERAGE_COLUMNS = ("symbol", "window_start", "window_end", "tick_count", "avg_price")

# Exceeds the number of milliseconds between the minimum timestamp and the Unix epoch.
_WINDOW_ORIGIN_OFFSET_MS = 10**16


def decode_tick_fields(records: DataFrame) -> DataFrame:
    """Decode only the three message fields that the live pipeline reads."""
    return decode_messages(records, columns=("s", "p", "t_time"))


def with_tick_columns(messages: DataFrame) -> DataFrame:
    """Add the tick columns to every message. The live pipeline uses trade time, not event time."""
    with_price = evaluate_once(messages, price=to_number(col("p")))
    return with_price.withColumns(
        {
            "symbol": col("s"),
            "trade_time_ms": col("t_time"),
            "tick_time": truncate_to_second(col("t_time")),
            "is_valid": col("s").isNotNull() & col("price").isNotNull(),
        }
    )


def parse_live_ticks(messages: DataFrame) -> DataFrame:
    """Return ticks with a symbol, a timestamp and a numeric price. Zero, negative and NaN prices are kept."""
    return with_tick_columns(messages).filter(
        col("is_valid") & col("tick_time").isNotNull()
    )


def parse_valid_ticks(messages: DataFrame) -> DataFrame:
    """Return the ticks from :func:`parse_live_ticks` whose price is positive and finite."""
    return parse_live_ticks(messages).filter(is_positive_finite(col("price")))


def window_averages(ticks: DataFrame, width_ms: int = WINDOW_MS) -> DataFrame:
    """Compute the unweighted average price per symbol and epoch-aligned window in batch mode."""
    start_ms = col("start_ms")
    return (
        ticks.groupBy(
            "symbol",
            floor_to_multiple(col("trade_time_ms"), width_ms).alias("start_ms"),
        )
        .agg(count("*").alias("tick_count"), avg("price").alias("avg_price"))
        .withColumns(
            {
                "window_start": timestamp_millis(start_ms),
                "window_end": timestamp_millis(start_ms + width_ms),
            }
        )
        .select(*AVERAGE_COLUMNS)
    )


def watermarked_averages(
    ticks: DataFrame,
    width_ms: int = WINDOW_MS,
    slide_ms: int | None = None,
    lateness_ms: int = LATENESS_MS,
) -> DataFrame:
    """Compute streaming price averages over tumbling windows, or sliding windows if ``slide_ms`` is set.

    A single watermark for all symbols trails the latest tick by ``lateness_ms``. Windows that end
    at or before the watermark are evicted from state and accept no more ticks.

    Spark's watermark starts at the Unix epoch and would drop earlier ticks, even from a backlog.
    The aggregation therefore uses timestamps offset by a multiple of the slide interval. To avoid
    timestamp overflow, the offset millisecond values are stored as microseconds.
    """
    slide_ms = slide_ms or width_ms
    offset_ms = _WINDOW_ORIGIN_OFFSET_MS - _WINDOW_ORIGIN_OFFSET_MS % slide_ms

    def restore_timestamp(col_name: str) -> Column:
        return timestamp_millis(unix_micros(col_name) - offset_ms)

    return (
        ticks.select(
            "symbol",
            "price",
            timestamp_micros(unix_millis("tick_time") + offset_ms).alias("state_time"),
        )
        .withWatermark("state_time", f"{lateness_ms} microseconds")
        .groupBy(
            "symbol",
            window(
                "state_time", f"{width_ms} microseconds", f"{slide_ms} microseconds"
            ),
        )
        .agg(count("*").alias("tick_count"), avg("price").alias("avg_price"))
        .withColumns(
            {
                "window_start": restore_timestamp("window.start"),
                "window_end": restore_timestamp("window.end"),
            }
        )
        .select(*AVERAGE_COLUMNS)
    )
