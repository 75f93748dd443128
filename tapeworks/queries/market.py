"""Market analytics and models over the raw trade history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapeworks.functions.times import as_utc
from tapeworks.models.activity import forecast_activity
from tapeworks.models.baselines import score_trading_hours
from tapeworks.models.profiles import trading_profiles
from tapeworks.models.trade_side import infer_sides
from tapeworks.operators import candles, orders, price_series, rankings, risk, sketches
from tapeworks.operators.backtest import crossover_backtest
from tapeworks.operators.markouts import markouts
from tapeworks.operators.peers import find_correlated_peers
from tapeworks.operators.summary import calendar_rollup
from tapeworks.operators.ticks import parse_valid_ticks, window_averages
from tapeworks.operators.trades import (
    parse_trades_with_epoch_time,
    parse_loadable_trades,
    market_trades,
    with_trade_columns,
    parse_valued_trades,
    filter_valid_event_time,
)
from tapeworks.operators.value_bars import build_value_bars
from tapeworks.sources.datasets import read_table
from tapeworks.sources.scratch import materialize

TRAIN_BEFORE = datetime(2025, 1, 1)


def hourly_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly OHLC candles, taking open and close from the first and last trade."""
    trades = parse_loadable_trades(
        filter_valid_event_time(_read_raw_trades(spark, data_dir))
    )
    return candles.hourly_candles(trades).select(*candles.CANDLE_COLUMNS)


def gap_filled_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-minute candles for charts, forward-filling the price in intervals with no trades."""
    return candles.forward_filled_candles(_read_trades(spark, data_dir))


def traded_value_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars that close every 10,000 USD traded, so high- and low-volume periods are comparable."""
    return build_value_bars(
        parse_trades_with_epoch_time(_read_raw_trades(spark, data_dir))
    )


def daily_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each symbol's trades by day and by month, with trade-weighted averages."""
    return calendar_rollup(_read_trades(spark, data_dir))


def rolling_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten-second rolling average price for every second in which a symbol trades."""
    return price_series.rolling_average(_read_ticks(spark, data_dir))


def running_daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running daily VWAP and cumulative buy and sell quantities, by minute."""
    return price_series.running_vwap(_read_trades(spark, data_dir))


def smoothed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each symbol's ten-second averages."""
    return price_series.exponential_smoothing(
        window_averages(_read_ticks(spark, data_dir))
    )


def trade_vs_served_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the latest completed window average available for serving at trade time."""
    return price_series.join_served_price(_read_ticks(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades priced above twice or below half the median for their symbol and hour."""
    return price_series.find_price_outliers(
        with_trade_columns(filter_valid_event_time(_read_raw_trades(spark, data_dir)))
    )


def top_symbols_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten symbols per hour by traded value, with their market share."""
    return rankings.top_symbols(_read_trades(spark, data_dir))


def largest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest trades by value per symbol and day."""
    return rankings.top_trades(_read_trades(spark, data_dir))


def taker_order_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each taker order by aggregating its fills."""
    return orders.aggregate_taker_orders(_read_trades(spark, data_dir))


def linked_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of orders that traded with each other, directly or through partial fills."""
    return orders.find_linked_order_groups(_read_raw_trades(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily volatility and maximum drawdown from one-minute closes."""
    return risk.daily_volatility(_read_trades(spark, data_dir))


def symbol_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's market beta from hourly returns."""
    return risk.market_beta(_materialize_hourly_returns(spark, data_dir))


def backtest_average_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest four moving-average crossover strategies per symbol against buy-and-hold."""
    return crossover_backtest(_read_trades(spark, data_dir))


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price markouts for buys and sells at ten-second, one-minute and five-minute horizons."""
    return markouts(parse_valued_trades(_read_raw_trades(spark, data_dir)))


def approx_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's most correlated peer by hourly returns, using an approximate search."""
    return find_correlated_peers(_materialize_hourly_returns(spark, data_dir))


def approx_trade_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of trade value per symbol."""
    return sketches.estimate_value_quantiles(
        parse_valued_trades(_read_raw_trades(spark, data_dir))
    )


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buy and sell order counts per symbol, by day and overall."""
    return sketches.estimate_distinct_orders(
        filter_valid_event_time(_read_raw_trades(spark, data_dir))
    )


def approx_common_trade_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's most frequent trade sizes, such as round lots and algorithmic order slices."""
    return sketches.estimate_frequent_sizes(
        with_trade_columns(_read_raw_trades(spark, data_dir))
    )


def hourly_activity_forecast(
    spark: SparkSession, data_dir: str, day: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Forecast each symbol's trade count one hour ahead on ``day``, training on earlier days."""
    return forecast_activity(
        filter_valid_event_time(_read_raw_trades(spark, data_dir)), as_utc(day).date()
    )


def infer_trade_side(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict the taker side of unlabelled and held-out trades from price moves."""
    return infer_sides(
        parse_trades_with_epoch_time(_read_raw_trades(spark, data_dir)), train_before
    )


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four trading profiles by activity, trade size and price range."""
    return trading_profiles(parse_valued_trades(_read_raw_trades(spark, data_dir)))


def unusual_trading_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each symbol and hour, relative to the symbol's baseline."""
    return score_trading_hours(_read_trades(spark, data_dir))


def _read_raw_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_trades")


def _read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_trades(_read_raw_trades(spark, data_dir))


def _read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_valid_ticks(_read_raw_trades(spark, data_dir))


def _materialize_hourly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(risk.hourly_returns(_read_trades(spark, data_dir)))
