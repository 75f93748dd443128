"""Reconstruct orders from the trades that filled them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, timestamp_millis, when

from tapeworks.operators.components import component_sizes
from tapeworks.operators.trades import trade_side


def aggregate_taker_orders(trades: DataFrame) -> DataFrame:
    """Aggregate trades into one row per taker order, with its fill count, size, VWAP and price range."""
    is_sell = col("is_buyer_maker")
    taker_order_id = when(is_sell, col("a")).when(~is_sell, col("b"))
    maker_order_id = when(is_sell, col("b")).otherwise(col("a"))
    return (
        trades.filter(taker_order_id.isNotNull())
        .groupBy(
            "symbol",
            trade_side(is_sell).alias("trade_side"),
            taker_order_id.alias("order_id"),
        )
        .agg(
            count("*").alias("fill_count"),
            count_distinct(maker_order_id).alias("maker_orders"),
            F.sum("quantity").alias("total_quantity"),
            (F.sum("trade_value_usd") / F.sum("quantity")).alias("vwap_usd"),
            F.min("price_usd").alias("low_price_usd"),
            F.max("price_usd").alias("high_price_usd"),
            timestamp_millis(F.min("e_time")).alias("first_fill"),
        )
    )


def find_linked_order_groups(messages: DataFrame) -> DataFrame:
    """Find each symbol's connected components of orders, where an edge is a trade between two orders."""
    edges = (
        messages.select("s", "b", "a")
        .dropna()
        .distinct()
        .toDF("symbol", "left", "right")
    )
    return component_sizes(edges).toDF(
        "symbol", "group_id", "order_count", "match_count"
    )
