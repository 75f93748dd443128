"""Risk measures from closing prices: returns, volatility and market beta."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    floor,
    lag,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tapeworks.functions.numbers import log_ratio
from tapeworks.functions.times import DAY, HOUR, MINUTE, floor_to_multiple, utc_date
from tapeworks.operators.candles import closing_prices
from tapeworks.operators.ordered import (
    order_statistics,
    percentile_rank,
    with_previous_row,
)

MIN_RETURNS = 10


def daily_volatility(trades: DataFrame) -> DataFrame:
    """Compute each symbol's daily realized volatility and maximum drawdown from minute closes.

    The drawdown is reported as ``trough_ratio``, the lowest ratio of the close to its running peak.
    """
    close = col("close")
    day_window = Window.partitionBy("symbol", "event_date").orderBy("start_ms")
    minute_returns = (
        closing_prices(trades, MINUTE)
        .withColumn("event_date", utc_date(col("start_ms")))
        .withColumns(
            {
                "previous": lag(close).over(day_window),
                "of_peak": close / F.max(close).over(day_window),
            }
        )
        .withColumn("change", log_ratio(close, col("previous")))
    )
    return minute_returns.groupBy("symbol", "event_date").agg(
        F.count("*").alias("traded_minutes"),
        sqrt(F.sum(col("change") * col("change"))).alias("volatility"),
        F.min("of_peak").alias("trough_ratio"),
    )


def hourly_returns(trades: DataFrame) -> DataFrame:
    """Return ``(symbol, hour_ms, log_return)`` for each hourly close relative to the symbol's previous one."""
    block = floor_to_multiple(col("start_ms"), 30 * DAY)
    closes = with_previous_row(
        closing_prices(trades, HOUR), ["symbol"], "start_ms", block, ["close"]
    )
    log_return = log_ratio(col("close"), col("previous.close"))
    returns = closes.select(
        "symbol", col("start_ms").alias("hour_ms"), log_return.alias("log_return")
    )
    return returns.filter(col("log_return").isNotNull())


def market_beta(returns: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Regress each symbol's hourly returns on the market return, the exact median across all symbols.

    ``returns`` is read more than once.
    """
    median_bounds = order_statistics(
        returns,
        ["hour_ms"],
        "log_return",
        lower=percentile_rank(50),
        upper=lambda count: floor(count / 2) + 1,
    )
    market_returns = median_bounds.select(
        "hour_ms", ((col("lower") + col("upper")) / 2).alias("market")
    )
    symbol_return = col("log_return")
    market_return = col("market")
    # Floating-point error can give a constant series nonzero variance, so compare min and max instead.
    market_varies = F.min(market_return) < F.max(market_return)
    symbol_varies = F.min(symbol_return) < F.max(symbol_return)
    covariance = covar_pop(symbol_return, market_return)
    beta = try_divide(covariance, var_pop(market_return))
    r_squared = beta * try_divide(covariance, var_pop(symbol_return))
    return (
        returns.join(market_returns, "hour_ms")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("return_count"),
            when(market_varies, beta).alias("beta"),
            when(market_varies & symbol_varies, r_squared).alias("r_squared"),
        )
        .filter(col("return_count") >= min_returns)
    )
