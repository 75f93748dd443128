"""Forecast each symbol's trade count one hour ahead."""

import math
from datetime import date, datetime, time

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    explode,
    expm1,
    greatest,
    lag,
    lit,
    log1p,
    map_from_entries,
    sequence,
    sin,
    struct,
    timestamp_millis,
    try_element_at,
    when,
)

from tapeworks.functions.times import DAY, HOUR, epoch_ms, floor_to_multiple
from tapeworks.sources.scratch import materialize

# Prior weight per feature. The fit shrinks towards these, and falls back to them without training data.
_PRIOR_WEIGHTS = {
    "constant": 0.0,
    "last_hour": 0.2,
    "last_four_hours": 0.3,
    "last_day": 0.5,
    "daily_sine": 0.0,
    "daily_cosine": 0.0,
}
_RIDGE_PENALTY = 10.0


def forecast_activity(messages: DataFrame, day: date) -> DataFrame:
    """Forecast hourly trade counts on ``day`` for every symbol seen before that day.

    A single ridge regression across all symbols predicts ln(1 + count) from the symbol's recent log counts
    and the time of day. It is trained on earlier days only, and each forecast uses only earlier hours.
    """
    day_ms = epoch_ms(datetime.combine(day, time.min))
    examples = materialize(_hourly_examples(messages, day_ms))
    weights = _fit_ridge(examples.filter(col("day_ms") < day_ms))
    log_prediction = sum(weight * col(name) for name, weight in weights.items())
    return examples.filter(col("day_ms") == day_ms).select(
        "symbol",
        timestamp_millis("hour_ms").alias("trade_hour"),
        "actual_count",
        "previous_count",
        expm1(greatest(log_prediction, lit(0.0))).alias("predicted_count"),
    )


def _hourly_examples(messages: DataFrame, forecast_day_ms: int) -> DataFrame:
    """Build hourly features for the forecast day and for every day that follows a day with trades.

    Each such day is grouped with the previous day, so a window partition never exceeds 48 rows.
    """
    hourly_counts = (
        messages.filter(col("s").isNotNull() & (col("e_time") < forecast_day_ms + DAY))
        .groupBy(
            col("s").alias("symbol"),
            floor_to_multiple(col("e_time"), HOUR).alias("hour_ms"),
        )
        .agg(count("*").alias("trades"))
    )
    hour, day = col("hour_ms"), col("day_ms")
    trade_day = floor_to_multiple(hour, DAY)
    recent_entry = when(hour >= day - DAY, struct("hour_ms", "trades"))
    hourly_grid = (
        hourly_counts.withColumn(
            "day_ms",
            explode(
                array_distinct(array(trade_day, trade_day + DAY, lit(forecast_day_ms)))
            ),
        )
        .filter(day <= forecast_day_ms)
        .groupBy("symbol", "day_ms")
        .agg(
            F.min(hour).alias("first_ms"),
            map_from_entries(collect_list(recent_entry)).alias("counts"),
        )
        .filter(col("first_ms") < day)
        .withColumn(
            "hour_ms", explode(sequence(day - DAY, day + DAY - HOUR, lit(HOUR)))
        )
        .select(
            "symbol",
            day,
            hour,
            coalesce(try_element_at("counts", hour), lit(0)).alias("actual_count"),
        )
        .withColumn("level", log1p("actual_count"))
    )

    window_spec = Window.partitionBy("symbol", "day_ms").orderBy("hour_ms")
    trailing_day_avg = avg("level").over(window_spec.rowsBetween(-24, -1))
    # Daily seasonality is multiplicative, so its effect on ln(1 + count) shrinks for small counts.
    amplitude = -expm1(-trailing_day_avg)
    angle = (hour - day) * (2 * math.pi / DAY)
    return hourly_grid.withColumns(
        {
            "previous_count": lag("actual_count").over(window_spec),
            "constant": lit(1.0),
            "last_hour": lag("level").over(window_spec),
            "last_four_hours": avg("level").over(window_spec.rowsBetween(-4, -1)),
            "last_day": trailing_day_avg,
            "daily_sine": amplitude * sin(angle),
            "daily_cosine": amplitude * cos(angle),
        }
    ).filter(hour >= day)


def _fit_ridge(examples: DataFrame) -> dict[str, float]:
    """Fit ridge weights by solving the normal equations, whose sums Spark computes in one pass."""
    features = list(_PRIOR_WEIGHTS)
    prior = np.array(list(_PRIOR_WEIGHTS.values()))
    cross_products = [
        F.sum(col(row) * col(column))
        for row in features
        for column in (*features, "level")
    ]
    sums = np.array(
        [total or 0.0 for total in examples.agg(*cross_products).first()]
    ).reshape(len(features), -1)
    weights = np.linalg.solve(
        sums[:, :-1] + _RIDGE_PENALTY * np.eye(len(features)),
        sums[:, -1] + _RIDGE_PENALTY * prior,
    )
    # Round for reproducibility: the last digits depend on the order in which partitions are summed.
    return dict(zip(features, weights.round(6).tolist(), strict=True))
