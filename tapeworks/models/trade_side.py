"""Infer the taker side of trades from price movement."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    shiftright,
    signum,
    try_subtract,
    when,
)

from tapeworks.functions.times import MINUTE, epoch_ms
from tapeworks.operators.candles import ordered_price
from tapeworks.operators.ordered import with_previous_row
from tapeworks.operators.relational import salted_join
from tapeworks.operators.trades import BUY, SELL
from tapeworks.sources.scratch import materialize

_EVENT_TIME_KEY = ["symbol", "e_time"]
# Event times are sorted in blocks of 2**22 ms (about 70 minutes).
_BLOCK_BITS = 22


def infer_sides(trades: DataFrame, train_before: datetime) -> DataFrame:
    """Predict the side of every trade outside the training set (labelled trades before ``train_before``).

    A sell order's fills start at the bid, below the previous price, and walk down the book within
    one millisecond; a buy order's do the opposite. The model estimates the sell probability of each
    price pattern from the training set. It uses only counts, so it is deterministic.
    """
    is_sell = col("is_buyer_maker")
    is_training = is_sell.isNotNull() & (col("e_time") < epoch_ms(train_before))
    patterns = materialize(
        _price_patterns(trades.withColumn("label", when(is_training, is_sell)))
    )

    # There are at most 27 patterns. Laplace smoothing adds one sell and one buy to each.
    model = patterns.groupBy("pattern").agg(
        ((F.sum("sells") + 1) / (F.sum("examples") + 2)).alias("sell_probability")
    )
    to_score = trades.filter(~is_training).select(
        *_EVENT_TIME_KEY, "trade_id", "is_buyer_maker"
    )
    features = salted_join(
        to_score,
        patterns.select(*_EVENT_TIME_KEY, "trades", "pattern"),
        _EVENT_TIME_KEY,
        "trades",
    )
    return features.join(broadcast(model), "pattern").select(
        "symbol",
        "trade_id",
        "e_time",
        when(is_sell, SELL).when(~is_sell, BUY).alias("known_side"),
        "sell_probability",
        when(col("sell_probability") >= 0.5, SELL)
        .otherwise(BUY)
        .alias("predicted_side"),
    )


def _price_patterns(trades: DataFrame) -> DataFrame:
    """Compute the price pattern, trade count and label counts per symbol and millisecond."""
    per_ms = trades.groupBy(*_EVENT_TIME_KEY).agg(
        F.min(ordered_price("e_time"))["price"].alias("first_price"),
        F.max(ordered_price("e_time"))["price"].alias("last_price"),
        count("*").alias("trades"),
        count("label").alias("examples"),
        count_if("label").alias("sells"),
    )
    with_prev = with_previous_row(
        per_ms, ["symbol"], "e_time", shiftright("e_time", _BLOCK_BITS), ["first_price"]
    )

    gap_ms = try_subtract("e_time", "previous.e_time")
    pattern = concat_ws(
        " ",
        signum(col("last_price") - col("first_price")).cast("int"),
        coalesce(
            signum(col("first_price") - col("previous.first_price")).cast("int"), lit(0)
        ),
        when(gap_ms <= MINUTE, "recent")
        .when(gap_ms <= 10 * MINUTE, "earlier")
        .otherwise("long_ago"),
    )
    return with_prev.select(
        *_EVENT_TIME_KEY, "trades", "examples", "sells", pattern.alias("pattern")
    )
