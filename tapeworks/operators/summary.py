"""Hourly, daily and monthly trade aggregates per symbol."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_if,
    least,
    lit,
    stack,
    trunc,
    unix_millis,
    when,
)

from tapeworks.functions.keys import surrogate_key
from tapeworks.functions.times import (
    HOUR,
    floor_to_multiple,
    period_start,
    utc_date,
    format_utc_timestamp,
)

SUMMARY_SCHEMA = (
    "summary_id string, symbol string, trade_hour timestamp, trade_count bigint, "
    "total_quantity double, total_volume_usd double, avg_price_usd double, low_price_usd double, "
    "high_price_usd double, open_price_usd double, close_price_usd double, price_range_usd double, "
    "buy_quantity double, sell_quantity double, buy_ratio double"
)
SUMMARY_COLUMNS = tuple(field.split()[0] for field in SUMMARY_SCHEMA.split(", "))
SYMBOL_HOUR_KEY = ["symbol", "trade_hour"]

# Relative tolerance for floating-point sums, which vary with summation order.
_ROUNDING_TOLERANCE = 1e-9


def trade_hour() -> Column:
    """Truncate a trade's ``event_timestamp`` to the UTC hour."""
    return period_start(unix_millis("event_timestamp"), HOUR).alias("trade_hour")


def summary_id() -> Column:
    """Build the surrogate key from ``symbol`` and ``trade_hour``, formatted with microsecond precision."""
    hour_text = concat(format_utc_timestamp(col("trade_hour")), lit(".000000"))
    return surrogate_key(col("symbol"), hour_text).alias("summary_id")


def side_quantity_aggregates() -> list[Column]:
    """Return aggregates for buy and sell quantity. Trades with a null ``is_buyer_maker`` count toward neither."""
    is_sell = col("is_buyer_maker")
    quantity = col("quantity")
    return [
        F.sum(when(~is_sell, quantity).otherwise(0.0)).alias("buy_quantity"),
        F.sum(when(is_sell, quantity).otherwise(0.0)).alias("sell_quantity"),
    ]


def hourly_summary(facts: DataFrame) -> DataFrame:
    """Compute the summary columns and ``trade_month`` per symbol and hour in a single shuffle.

    Open and close are approximated by the low and the high; see ``operators.candles`` for exact
    values. Trades without an event time are grouped under a null hour.
    """
    aggregated = facts.groupBy("symbol", trade_hour()).agg(
        count("*").alias("trade_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("trade_value_usd").alias("total_volume_usd"),
        avg("price_usd").alias("avg_price_usd"),
        F.min("price_usd").alias("low_price_usd"),
        F.max("price_usd").alias("high_price_usd"),
        *side_quantity_aggregates(),
    )
    low = col("low_price_usd")
    high = col("high_price_usd")
    total_quantity = col("total_quantity")
    return aggregated.withColumns(
        {
            "summary_id": summary_id(),
            "open_price_usd": low,
            "close_price_usd": high,
            "price_range_usd": high - low,
            "buy_ratio": when(
                total_quantity > 0, col("buy_quantity") / total_quantity
            ).otherwise(0.0),
            "trade_month": trunc(utc_date(unix_millis("trade_hour")), "month"),
        }
    ).select(*SUMMARY_COLUMNS, "trade_month")


def find_changed_hours(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the ``(symbol, trade_hour, trade_month)`` keys on which two summaries differ.

    A key matches only if each summary has exactly one row for it and the rows are equal within the
    rounding tolerance.
    """
    combined = stored.select(*recomputed.columns, lit(-1).alias("side")).union(
        recomputed.withColumn("side", lit(1))
    )
    is_match = (
        (count("*") == 2)
        & (F.sum("side") == 0)
        & (F.min("trade_count") == F.max("trade_count"))
    )
    for name in (name for name, dtype in recomputed.dtypes if dtype == "double"):
        low, high = F.min(name), F.max(name)
        is_close = (low == high) | (
            high - low <= _ROUNDING_TOLERANCE * least(F.abs(low), F.abs(high))
        )
        is_match &= (count(name) == 0) | ((count(name) == 2) & is_close)
    return (
        combined.groupBy(*SYMBOL_HOUR_KEY, "trade_month")
        .agg(is_match.alias("agrees"))
        .filter(~col("agrees"))
        .drop("agrees")
    )


def find_summary_drift(summary: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile a stored summary against the facts and return the mismatched symbol-hours.

    ``finding`` is ``missing`` (no summary row), ``orphan`` (no facts), ``repeated`` (duplicate
    summary rows) or ``miscounted`` (trade counts differ).
    """
    summary_rows = summary.select(
        "symbol", "trade_hour", "trade_count", lit(False).alias("is_fact")
    )
    fact_rows = facts.select(
        "symbol", trade_hour(), lit(0).alias("trade_count"), lit(True).alias("is_fact")
    )
    hourly_counts = (
        summary_rows.union(fact_rows)
        .groupBy("symbol", "trade_hour")
        .agg(
            count_if(~col("is_fact")).alias("summary_rows"),
            F.sum("trade_count").alias("summarised_trades"),
            count_if("is_fact").alias("fact_trades"),
        )
    )
    finding = (
        when(col("summary_rows") == 0, "missing")
        .when(col("fact_trades") == 0, "orphan")
        .when(col("summary_rows") > 1, "repeated")
        .when(col("summarised_trades") != col("fact_trades"), "miscounted")
    )
    return hourly_counts.withColumn("finding", finding).filter(
        col("finding").isNotNull()
    )


def calendar_rollup(trades: DataFrame) -> DataFrame:
    """Compute daily and monthly totals per symbol, rolling up hourly sums so averages remain per trade."""
    hourly_totals = trades.groupBy(
        "symbol", floor_to_multiple(col("e_time"), HOUR).alias("hour_ms")
    ).agg(
        count("*").alias("trades"),
        F.sum("quantity").alias("quantity"),
        F.sum("trade_value_usd").alias("volume"),
        F.sum("price_usd").alias("price_sum"),
        F.min("price_usd").alias("low"),
        F.max("price_usd").alias("high"),
        *side_quantity_aggregates(),
    )
    day = utc_date(col("hour_ms"))
    periods = stack(lit(2), lit("day"), day, lit("month"), trunc(day, "month"))
    return (
        hourly_totals.select("*", periods.alias("grain", "period_start"))
        .groupBy("grain", "symbol", "period_start")
        .agg(
            F.sum("trades").alias("trade_count"),
            count("*").alias("active_hours"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("volume").alias("total_volume_usd"),
            (F.sum("price_sum") / F.sum("trades")).alias("avg_price_usd"),
            (F.sum("volume") / F.sum("quantity")).alias("vwap_usd"),
            F.min("low").alias("low_price_usd"),
            F.max("high").alias("high_price_usd"),
            (F.sum("buy_quantity") / F.sum("quantity")).alias("buy_ratio"),
        )
    )
