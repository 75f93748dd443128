"""Trade markouts: price movement after buys and sells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    shiftright,
    struct,
    try_add,
    try_divide,
)

from tapeworks.functions.times import SECOND, valid_epoch_ms, utc_date
from tapeworks.operators.candles import ordered_price
from tapeworks.operators.ordered import with_preceding_max
from tapeworks.operators.trades import trade_side
from tapeworks.sources.scratch import materialize

# Each symbol's timeline is sorted in blocks of 2**20 ms (about 17 minutes).
_BLOCK_BITS = 20


def markouts(
    trades: DataFrame, horizons_seconds: Sequence[int] = (10, 60, 300)
) -> DataFrame:
    """Compute the ratio of value at the horizon price to traded value per symbol, day, side and horizon.

    The horizon price comes from the symbol's last trade at or before the horizon, across day boundaries.
    Trades are pre-aggregated by millisecond. Prices and price lookups are then unioned into one
    timeline, which reduces the as-of join to a running maximum.
    """
    trade_time = col("t_time")
    is_sell = col("is_buyer_maker")
    totals_per_ms = materialize(
        trades.filter(trade_time.isNotNull())
        .groupBy("symbol", trade_time, is_sell)
        .agg(
            F.max(ordered_price("t_time")).alias("last"),
            count("*").alias("trades"),
            F.sum("quantity").alias("quantity"),
            F.sum("trade_value_usd").alias("volume"),
        )
    )
    prices = totals_per_ms.select(
        "symbol", "last", trade_time.alias("moment"), lit(False).alias("asks")
    )
    lookup_time = coalesce(
        try_add(trade_time, col("horizon_seconds").cast("bigint") * SECOND),
        lit(2**63 - 1),
    )
    lookups = (
        totals_per_ms.filter(is_sell.isNotNull())
        .drop("last")
        .withColumn("horizon_seconds", explode(lit(list(horizons_seconds))))
        .withColumns({"moment": lookup_time, "asks": lit(True)})
    )
    timeline = prices.unionByName(lookups, allowMissingColumns=True).withColumn(
        "turn", struct("moment", "asks")
    )
    block = shiftright("moment", _BLOCK_BITS)
    return (
        with_preceding_max(timeline, ["symbol"], "turn", block, "later", col("last"))
        .filter("asks")
        .withColumns(
            {
                "trade_date": utc_date(valid_epoch_ms(trade_time)),
                "trade_side": trade_side(is_sell),
            }
        )
        .groupBy("symbol", "trade_date", "trade_side", "horizon_seconds")
        .agg(
            F.sum("trades").alias("trade_count"),
            F.sum("volume").alias("volume_usd"),
            try_divide(
                F.sum(col("later.price") * col("quantity")), F.sum("volume")
            ).alias("markout_ratio"),
        )
    )
