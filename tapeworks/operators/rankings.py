"""Top-N rankings. Each ranks within small slices first, so no task processes a whole hour or symbol."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc,
    pmod,
    row_number,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from tapeworks.functions.times import utc_date
from tapeworks.operators.summary import trade_hour

_SLICES_PER_HOUR = 32


def top_symbols(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each hour's top symbols by traded value, with their share of that hour's total volume."""
    sort_cols = [desc("total_volume_usd"), "symbol"]
    slice_window = Window.partitionBy("trade_hour", "slice")
    hour_window = Window.partitionBy("trade_hour")
    candidates = (
        trades.groupBy(trade_hour(), "symbol")
        .agg(
            count("*").alias("trade_count"),
            F.sum("trade_value_usd").alias("total_volume_usd"),
        )
        .withColumn("slice", pmod(xxhash64("symbol"), _SLICES_PER_HOUR))
        .withColumn("slice_rank", row_number().over(slice_window.orderBy(*sort_cols)))
        .withColumn("slice_volume", F.sum("total_volume_usd").over(slice_window))
        .filter(col("slice_rank") <= top_n)
    )
    market_volume = F.sum(when(col("slice_rank") == 1, col("slice_volume"))).over(
        hour_window
    )
    return candidates.select(
        "trade_hour",
        row_number().over(hour_window.orderBy(*sort_cols)).alias("volume_rank"),
        "symbol",
        "trade_count",
        "total_volume_usd",
        try_divide("total_volume_usd", market_volume).alias("market_share"),
    ).filter(col("volume_rank") <= top_n)


def top_trades(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the largest trades by value per symbol and day, with exact duplicates removed.

    Spark pushes the rank limit below the shuffle, so only each input partition's top rows are shuffled.
    """
    detail_cols = ["trade_id", "e_time", "price_usd", "quantity", "trade_value_usd"]
    sort_cols = [desc("trade_value_usd"), "e_time", "trade_id", "price_usd", "quantity"]
    slice_window = Window.partitionBy("symbol", "event_date", "slice").orderBy(
        *sort_cols
    )
    day_window = Window.partitionBy("symbol", "event_date").orderBy(*sort_cols)
    return (
        trades.withColumns(
            {"event_date": utc_date(col("e_time")), "slice": spark_partition_id()}
        )
        .withColumn("slice_rank", dense_rank().over(slice_window))
        .filter(col("slice_rank") <= top_n)
        .select("symbol", "event_date", *detail_cols)
        .distinct()
        .select(
            "symbol",
            "event_date",
            row_number().over(day_window).alias("value_rank"),
            *detail_cols
        )
        .filter(col("value_rank") <= top_n)
    )
