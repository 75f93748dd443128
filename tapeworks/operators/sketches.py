"""Approximate aggregates using mergeable sketches, whose size is independent of a symbol's trade count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from tapeworks.functions.numbers import is_positive_finite
from tapeworks.functions.times import utc_date

# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2000
# With 2 ** 14 HyperLogLog registers, a distinct count has a standard error of 0.8 percent.
_DISTINCT_PRECISION = 14
# With this many counters, the frequency error is at most 0.2 percent of the row count.
_FREQUENCY_COUNTERS = 1500


def estimate_value_quantiles(trades: DataFrame) -> DataFrame:
    """Return the exact min and max and the approximate p50, p90 and p99 trade value per symbol."""
    value = col("trade_value_usd")
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        value, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return trades.groupBy("symbol").agg(
        count("*").alias("trade_count"),
        F.min(value).alias("min_value"),
        *(
            estimates[index].alias(f"p{percentile}_value")
            for index, percentile in enumerate(percentiles)
        ),
        F.max(value).alias("max_value"),
    )


def estimate_distinct_orders(messages: DataFrame) -> DataFrame:
    """Estimate distinct buy and sell orders per symbol and day, and for ``all`` days by merging sketches."""
    daily_sketches = (
        messages.filter(col("s").isNotNull())
        .groupBy(col("s").alias("symbol"), utc_date(col("e_time")).alias("day"))
        .agg(
            count("*").alias("trades"),
            hll_sketch_agg("b", _DISTINCT_PRECISION).alias("buys"),
            hll_sketch_agg("a", _DISTINCT_PRECISION).alias("sells"),
        )
    )
    period_sketches = daily_sketches.withColumn(
        "period", explode(array(col("day").cast("string"), lit("all")))
    )
    return period_sketches.groupBy("symbol", "period").agg(
        F.sum("trades").alias("trade_count"),
        hll_sketch_estimate(hll_union_agg("buys")).alias("buy_orders"),
        hll_sketch_estimate(hll_union_agg("sells")).alias("sell_orders"),
    )


def estimate_frequent_sizes(trades: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return the quantities whose estimated share of a symbol's trades is at least ``min_share``."""
    if not 0.005 <= min_share <= 1:
        raise ValueError("min_share must lie between 0.005 and 1")
    # Upper bound on how many quantities can reach min_share, allowing for the sketch's error.
    max_items = int(2 / min_share)
    top_quantities = call_function(
        "approx_top_k", col("quantity"), lit(max_items), lit(_FREQUENCY_COUNTERS)
    )
    return (
        trades.filter(col("symbol").isNotNull() & is_positive_finite(col("quantity")))
        .groupBy("symbol")
        .agg(top_quantities.alias("frequent"), count("*").alias("symbol_trades"))
        .select(
            "symbol",
            inline("frequent").alias("quantity", "estimated_count"),
            "symbol_trades",
        )
        .filter(col("estimated_count") >= col("symbol_trades") * min_share)
    )
