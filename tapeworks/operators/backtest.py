"""Backtest a moving-average crossover strategy over each symbol's full history."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    inline,
    lag,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from tapeworks.functions.numbers import log_ratio
from tapeworks.functions.times import DAY, MINUTE, floor_to_multiple
from tapeworks.operators.candles import closing_prices
from tapeworks.operators.ordered import with_row_index

# The fast average must exceed the slow one by this factor, so that rounding error cannot open a position.
ENTRY_THRESHOLD_RATIO = 1.000000001

_RULE_KEY = ["symbol", "fast_closes", "slow_closes"]


def crossover_backtest(
    trades: DataFrame,
    fast: Sequence[int] = (5, 10),
    slow: Sequence[int] = (20, 50),
    block_size: int = 10_000,
) -> DataFrame:
    """Compute entries, final equity, worst trough-to-peak ratio and buy-and-hold equity per symbol and window pair.

    The strategy is long from one minute close to the next if the average of the last ``fast``
    closes is above that of the last ``slow`` closes. Blocks of closes are backtested in parallel
    using log returns, and the per-block summaries are then combined in order.
    """
    returns = _compute_step_growth(
        _overlapping_blocks(trades, max(*fast, *slow) + 1, block_size), fast, slow
    )
    block_window = Window.partitionBy(*_RULE_KEY, "block").orderBy("position")
    log_equity = col("level")
    block_stats = (
        returns.withColumn("level", F.sum("growth").over(block_window))
        .withColumn("fall", log_equity - F.max(log_equity).over(block_window))
        .groupBy(*_RULE_KEY, "block")
        .agg(
            count_if("enters").alias("entries"),
            max_by(log_equity, "position").alias("growth"),
            F.max(log_equity).alias("high"),
            F.min(log_equity).alias("low"),
            F.min("fall").alias("fall"),
            min_by("close", "position").alias("first_close"),
            max_by("close", "position").alias("last_close"),
        )
    )
    prior_blocks = (
        Window.partitionBy(*_RULE_KEY)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening = col("opening")
    return (
        block_stats.withColumn(
            "opening", coalesce(F.sum("growth").over(prior_blocks), lit(0.0))
        )
        .withColumn(
            "fall",
            least(
                "fall",
                opening + col("low") - F.max(opening + col("high")).over(prior_blocks),
            ),
        )
        .groupBy(*_RULE_KEY)
        .agg(
            F.sum("entries").alias("entries"),
            exp(F.sum("growth")).alias("final_equity"),
            exp(F.min("fall")).alias("trough_ratio"),
            (max_by("last_close", "block") / min_by("first_close", "block")).alias(
                "hold_equity"
            ),
        )
    )


def _overlapping_blocks(trades: DataFrame, lookback: int, block_size: int) -> DataFrame:
    """Index the closes and assign each to its own ``block`` and any that starts within ``lookback`` rows after it."""
    day = floor_to_multiple(col("start_ms"), DAY)
    closes = with_row_index(
        closing_prices(trades, MINUTE), ["symbol"], "start_ms", day, "position"
    )
    first_block, last_block = (
        floor_to_multiple(col("position") + offset, block_size)
        for offset in (0, lookback)
    )
    return closes.withColumn(
        "block", explode(sequence(first_block, last_block, lit(block_size)))
    )


def _compute_step_growth(
    closes: DataFrame, fast: Sequence[int], slow: Sequence[int]
) -> DataFrame:
    """Compute the log return (``growth``) and position entry flag (``enters``) for each rule and close."""
    window = Window.partitionBy("symbol", "block").orderBy("position")
    means = {
        f"mean_{length}": avg("close").over(window.rowsBetween(1 - length, 0))
        for length in {*fast, *slow}
    }
    log_return = log_ratio(col("close"), lag("close").over(window))

    def evaluate_rule(short: int, long: int) -> Column:
        signal = (col("position") >= long - 1) & (
            col(f"mean_{short}") > ENTRY_THRESHOLD_RATIO * col(f"mean_{long}")
        )
        is_invested, was_invested = (
            lag(signal, offset, False).over(window) for offset in (1, 2)
        )
        return struct(
            lit(short).alias("fast_closes"),
            lit(long).alias("slow_closes"),
            when(is_invested, log_return).otherwise(0.0).alias("growth"),
            (is_invested & ~was_invested).alias("enters"),
        )

    return (
        closes.withColumns(means)
        .withColumn(
            "rules",
            array(*(evaluate_rule(*lengths) for lengths in product(fast, slow))),
        )
        .filter(col("position") >= col("block"))
        .select("symbol", "block", "position", "close", inline("rules"))
    )
