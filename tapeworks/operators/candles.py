"""OHLC candles whose open and close are the first and last prices in trade order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    sequence,
    struct,
    timestamp_millis,
    when,
)

from tapeworks.functions.times import DAY, MINUTE, floor_to_multiple
from tapeworks.operators.summary import trade_hour

_ORDERED_PRICE_TYPE = "struct<time: timestamp, trade_id: bigint, price: double>"
CANDLE_KEY = ("symbol", "trade_hour")
HOURLY_CANDLES_SCHEMA = (
    f"symbol string, trade_hour timestamp, trade_count bigint, first_trade {_ORDERED_PRICE_TYPE}, "
    f"last_trade {_ORDERED_PRICE_TYPE}, high_price_usd double, low_price_usd double, "
    "total_quantity double, total_volume_usd double, open_price_usd double, close_price_usd double"
)
CANDLE_COLUMNS = (
    *CANDLE_KEY,
    "trade_count",
    "open_price_usd",
    "high_price_usd",
    "low_price_usd",
    "close_price_usd",
    "total_quantity",
)


def ordered_price(time_col: str) -> Column:
    """Wrap a trade's price in a struct that sorts by time, trade id (nulls first) and price.

    Its min and max give the open and close, and Spark can partially aggregate both before the shuffle.
    """
    price = col("price_usd")
    return when(
        price.isNotNull(),
        struct(col(time_col).alias("time"), "trade_id", price.alias("price")),
    )


def hourly_candles(trades: DataFrame) -> DataFrame:
    """Build one candle per symbol and hour, keeping the first and last trade so candles can be merged."""
    aggregated = trades.groupBy("symbol", trade_hour()).agg(
        count("*").alias("trade_count"),
        F.min(ordered_price("event_timestamp")).alias("first_trade"),
        F.max(ordered_price("event_timestamp")).alias("last_trade"),
        F.max("price_usd").alias("high_price_usd"),
        F.min("price_usd").alias("low_price_usd"),
        F.sum("quantity").alias("total_quantity"),
        F.sum(col("price_usd") * col("quantity")).alias("total_volume_usd"),
    )
    return _with_open_and_close(aggregated)


def combine_candles(candles: DataFrame) -> DataFrame:
    """Merge :func:`hourly_candles` that were computed from different trades."""
    aggregated = candles.groupBy(*CANDLE_KEY).agg(
        F.sum("trade_count").alias("trade_count"),
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
        F.max("high_price_usd").alias("high_price_usd"),
        F.min("low_price_usd").alias("low_price_usd"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("total_volume_usd").alias("total_volume_usd"),
    )
    return _with_open_and_close(aggregated)


def closing_prices(trades: DataFrame, interval_ms: int) -> DataFrame:
    """Return ``(symbol, start_ms, close)`` for each interval in which a symbol has trades."""
    grouped = trades.groupBy(
        "symbol", floor_to_multiple(col("e_time"), interval_ms).alias("start_ms")
    )
    return grouped.agg(F.max(ordered_price("e_time"))["price"].alias("close"))


def forward_filled_candles(
    trades: DataFrame, interval_ms: int = 5 * MINUTE
) -> DataFrame:
    """Build candles from a symbol's first trade of each day to midnight, forward-filling gaps with the last close."""
    if DAY % interval_ms:
        raise ValueError("the candle width must divide a day")
    start = col("start_ms")
    candles = trades.groupBy(
        "symbol", floor_to_multiple(col("e_time"), interval_ms).alias("start_ms")
    ).agg(
        F.min(ordered_price("e_time"))["price"].alias("open_price"),
        F.max("price_usd").alias("high_price"),
        F.min("price_usd").alias("low_price"),
        F.max(ordered_price("e_time"))["price"].alias("close_price"),
        count("*").alias("trade_count"),
        F.sum("quantity").alias("total_quantity"),
    )
    day = floor_to_multiple(start, DAY)
    next_start = lead(start).over(Window.partitionBy("symbol", day).orderBy(start))
    fill_ranges = candles.withColumn(
        "last_ms", coalesce(next_start, day + DAY) - interval_ms
    )
    slots = fill_ranges.withColumn(
        "slot_ms", explode(sequence(start, "last_ms", lit(interval_ms)))
    )

    def fill_if_empty(name: str, fill_value: Column) -> Column:
        return (
            when(col("slot_ms") == start, col(name)).otherwise(fill_value).alias(name)
        )

    return slots.select(
        "symbol",
        timestamp_millis("slot_ms").alias("candle_start"),
        *(
            fill_if_empty(name, col("close_price"))
            for name in ("open_price", "high_price", "low_price")
        ),
        "close_price",
        fill_if_empty("trade_count", lit(0)),
        fill_if_empty("total_quantity", lit(0.0)),
    )


def _with_open_and_close(candles: DataFrame) -> DataFrame:
    return candles.withColumns(
        {
            "open_price_usd": col("first_trade.price"),
            "close_price_usd": col("last_trade.price"),
        }
    )
