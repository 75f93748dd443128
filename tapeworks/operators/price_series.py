"""Rolling, cumulative and smoothed price series per symbol, and comparisons of trades against them."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    size,
    struct,
    timestamp_millis,
    try_divide,
    unix_millis,
    when,
)

from tapeworks.functions.numbers import is_finite
from tapeworks.functions.times import DAY, HOUR, MINUTE, SECOND, floor_to_multiple
from tapeworks.operators.ordered import (
    order_statistics,
    percentile_rank,
    with_previous_row,
)
from tapeworks.operators.relational import salted_join, drop_null_keys
from tapeworks.operators.summary import side_quantity_aggregates, trade_hour
from tapeworks.operators.ticks import WINDOW_MS, window_averages
from tapeworks.sources.scratch import materialize

# The natural logarithm of the smallest positive double, below which a weight underflows to zero.
_LOG_UNDERFLOW = -745.2
# Log of the smallest decay factor allowed within one smoothing block, so that dividing by it is safe.
_LOG_BLOCK_DECAY = -250.0
# Prices below 1 are scaled by this factor before summing, so that small weights do not cause underflow.
_SCALE_FACTOR = 2.0**500


def rolling_average(ticks: DataFrame, span_seconds: int = 10) -> DataFrame:
    """Compute the trailing mean price over ``span_seconds`` at each second in which a symbol trades.

    Windows are partitioned by symbol and hour. Each hour's last seconds are replicated into the next hour.
    """
    lookback_ms = (span_seconds - 1) * SECOND
    if not 0 <= lookback_ms <= HOUR:
        raise ValueError("the span must lie between a second and an hour")
    second_ms = col("second_ms")
    totals_per_second = ticks.groupBy(
        "symbol", unix_millis("tick_time").alias("second_ms")
    ).agg(count("*").alias("ticks"), F.sum("price").alias("price_sum"))
    source_hour = floor_to_multiple(second_ms, HOUR)
    target_hours = sequence(
        source_hour, floor_to_multiple(second_ms + lookback_ms, HOUR), lit(HOUR)
    )
    rolling_window = (
        Window.partitionBy("symbol", "hour_ms")
        .orderBy(second_ms)
        .rangeBetween(-lookback_ms, 0)
    )
    return (
        totals_per_second.withColumn("hour_ms", explode(target_hours))
        .withColumns(
            {
                "tick_count": F.sum("ticks").over(rolling_window),
                "span_sum": F.sum("price_sum").over(rolling_window),
            }
        )
        .filter(col("hour_ms") == source_hour)
        .select(
            "symbol",
            timestamp_millis(second_ms).alias("trade_second"),
            "tick_count",
            (col("span_sum") / col("tick_count")).alias("avg_price"),
        )
    )


def running_vwap(trades: DataFrame) -> DataFrame:
    """Compute cumulative totals and VWAP since midnight at each minute in which a symbol trades."""
    totals_per_minute = trades.groupBy(
        "symbol", floor_to_multiple(col("e_time"), MINUTE).alias("minute_ms")
    ).agg(
        F.sum("quantity").alias("quantity"),
        F.sum("trade_value_usd").alias("volume"),
        *side_quantity_aggregates()
    )
    day_window = Window.partitionBy(
        "symbol", floor_to_multiple(col("minute_ms"), DAY)
    ).orderBy("minute_ms")
    cum_quantity = F.sum("quantity").over(day_window)
    cum_volume = F.sum("volume").over(day_window)
    return totals_per_minute.select(
        "symbol",
        timestamp_millis("minute_ms").alias("trade_minute"),
        cum_quantity.alias("cum_quantity"),
        cum_volume.alias("cum_volume_usd"),
        (cum_volume / cum_quantity).alias("vwap_usd"),
        F.sum("buy_quantity").over(day_window).alias("cum_buy_quantity"),
        F.sum("sell_quantity").over(day_window).alias("cum_sell_quantity"),
    )


def exponential_smoothing(averages: DataFrame, weight: float = 0.1) -> DataFrame:
    """Add ``smoothed_price``, the exponential moving average with smoothing factor ``weight``.

    The recurrence is linear, so a block of windows maps its initial value to ``decay ** steps * value +
    gain``. Blocks are solved in parallel with a running sum, and only their two coefficients are then
    combined sequentially. Each series is initialized with its first average.
    """
    if not 0 < weight < 1:
        raise ValueError("the weight must lie strictly between 0 and 1")
    decay = 1 - weight
    windows_per_block = min(int(_LOG_BLOCK_DECAY / math.log(decay)), DAY // WINDOW_MS)
    step, price = col("step"), col("avg_price")

    block_window = Window.partitionBy("symbol", "block").orderBy("window_start")
    scale = F.pow(decay, windows_per_block - step)

    def compute_gain(prices: Column) -> Column:
        return (
            F.sum(weight * coalesce(prices, lit(0.0)) * scale).over(block_window)
            / scale
        )

    with_block = averages.withColumn(
        "block",
        floor_to_multiple(unix_millis("window_start"), windows_per_block * WINDOW_MS),
    )
    with_gain = (
        drop_null_keys(with_block, "symbol", "block")
        .withColumn("step", row_number().over(block_window))
        .withColumn(
            "gain",
            compute_gain(when(price >= 1, price))
            + compute_gain(when(price < 1, price * _SCALE_FACTOR)) / _SCALE_FACTOR,
        )
    )
    block_coefficients = with_gain.groupBy("symbol", "block").agg(
        F.max(step).alias("steps"),
        max_by("gain", step).alias("gain"),
        min_by(price, step).alias("first"),
    )

    # Limit the lookback to skip blocks old enough that their weight underflows to zero.
    lookback_steps = math.ceil(_LOG_UNDERFLOW / math.log(decay)) + windows_per_block
    symbol_window = Window.partitionBy("symbol")
    lookback_window = symbol_window.orderBy("steps_so_far").rangeBetween(
        -lookback_steps, -1
    )
    preceding_blocks = col("earlier")
    initial_value = aggregate(
        preceding_blocks,
        coalesce(get(preceding_blocks, 0)["first"], col("first")),
        lambda acc, block: F.pow(decay, block["steps"]) * acc + block["gain"],
    )
    initial_states = (
        block_coefficients.withColumn(
            "steps_so_far", F.sum("steps").over(symbol_window.orderBy("block"))
        )
        .withColumn(
            "earlier",
            collect_list(struct("steps", "gain", "first")).over(lookback_window),
        )
        .select(
            "symbol",
            "block",
            initial_value.alias("before"),
            (size(preceding_blocks) == 0).alias("opens_series"),
        )
    )
    smoothed_price = when(col("opens_series") & (step == 1), price).otherwise(
        F.pow(decay, step) * col("before") + col("gain")
    )
    joined = with_gain.join(initial_states, ["symbol", "block"])
    return joined.select(
        "symbol", "window_start", "avg_price", smoothed_price.alias("smoothed_price")
    )


def join_served_price(ticks: DataFrame) -> DataFrame:
    """Join each tick to its symbol's latest completed window average, with no staleness limit.

    That average comes from the last non-empty window before the tick's own, so the as-of join reduces
    to a lag over windows followed by an equi-join.
    """
    day_block = floor_to_multiple(unix_millis("window_end"), DAY)
    averages = window_averages(ticks).drop("window_start")
    served_prices = with_previous_row(
        averages, ["symbol"], "window_end", day_block, ["avg_price"]
    ).select(
        "symbol",
        unix_millis("window_end").alias("own_end_ms"),
        "tick_count",
        col("previous.window_end").alias("window_end"),
        col("previous.avg_price").alias("served_price"),
    )
    tick_window_end = floor_to_multiple(col("trade_time_ms"), WINDOW_MS) + WINDOW_MS
    keyed_ticks = ticks.select(
        "symbol", "t", "t_time", "price", tick_window_end.alias("own_end_ms")
    )
    return salted_join(
        keyed_ticks, materialize(served_prices), ["symbol", "own_end_ms"], "tick_count"
    ).select(
        "symbol",
        col("t").alias("trade_id"),
        "t_time",
        col("price").alias("price_usd"),
        "window_end",
        "served_price",
        try_divide("price", "served_price").alias("price_ratio"),
    )


def find_price_outliers(
    trades: DataFrame, factor: float = 2.0, min_trades: int = 5
) -> DataFrame:
    """Return trades priced more than ``factor`` times above or below their symbol's exact hourly median."""
    price = col("price_usd")
    median = col("median_price")
    keys = ["symbol", "trade_hour"]
    valid_trades = trades.filter(col("symbol").isNotNull() & is_finite(price)).select(
        "symbol", trade_hour(), "trade_id", "e_time", "price_usd"
    )
    medians = order_statistics(
        valid_trades, keys, "price_usd", median_price=percentile_rank(50)
    )
    valid_medians = medians.filter((col("row_count") >= min_trades) & (median > 0))
    trades_with_median = salted_join(
        valid_trades, materialize(valid_medians), keys, "row_count"
    )
    outliers = trades_with_median.filter(
        (price > median * factor) | (price < median / factor)
    )
    return outliers.select(*valid_trades.columns, "median_price")
