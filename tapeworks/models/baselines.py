"""Anomaly detection baselines learned from quartiles, which are robust to the outliers being detected."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    map_from_entries,
    signum,
    struct,
    try_element_at,
    when,
)

from tapeworks.functions.numbers import is_finite
from tapeworks.operators.alarms import STANDARD_RULES, AlarmRule, filter_valid_samples
from tapeworks.operators.ordered import order_statistics, percentile_rank
from tapeworks.operators.relational import salted_join
from tapeworks.operators.summary import hourly_summary
from tapeworks.sources.scratch import materialize

_QUARTILES = {
    "q1": percentile_rank(25),
    "median": percentile_rank(50),
    "q3": percentile_rank(75),
}
# The interquartile range (IQR) of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349
# Minimum spread per measure, so a low-variance symbol is not flagged for minor fluctuations.
_MIN_SPREAD = {"volume": 0.25, "range": 0.5, "buy_ratio": 0.15}
# Price ranges below 0.1% are treated as flat.
_FLAT_RANGE = 0.001


def score_trading_hours(
    trades: DataFrame, threshold: float = 3.5, min_hours: int = 8
) -> DataFrame:
    """Score each symbol-hour by how far its volume, price range and buy ratio deviate from the baseline.

    Each ``*_score`` is a signed robust z-score around the symbol's median, with volume and range on a log
    scale. ``score`` is the largest absolute z-score and ``main_reason`` names its measure. ``is_unusual``
    is true when ``score`` exceeds ``threshold`` and the symbol has at least ``min_hours`` of history.
    """
    hourly_df = materialize(
        hourly_summary(trades).select(
            "symbol",
            "trade_hour",
            "trade_count",
            "total_volume_usd",
            (col("price_range_usd") / col("low_price_usd")).alias("relative_range"),
            "buy_ratio",
        )
    )
    measures = {
        "volume": log("total_volume_usd"),
        "range": log(col("relative_range") + _FLAT_RANGE),
        "buy_ratio": col("buy_ratio"),
    }
    unpivoted_df = hourly_df.withColumns(measures).unpivot(
        "symbol", list(measures), "measure", "reading"
    )
    quartiles = order_statistics(
        unpivoted_df.filter(is_finite(col("reading"))),
        ["symbol", "measure"],
        "reading",
        **_QUARTILES,
    )
    baseline_stats = struct(
        "median", ((col("q3") - col("q1")) / _IQR_PER_SIGMA).alias("spread")
    )
    baselines = quartiles.groupBy("symbol").agg(
        F.max("row_count").alias("history_hours"),
        map_from_entries(collect_list(struct("measure", baseline_stats))).alias(
            "normal"
        ),
    )

    def robust_z_score(name: str) -> Column:
        baseline = try_element_at("normal", lit(name))
        return (measures[name] - baseline["median"]) / greatest(
            baseline["spread"], lit(_MIN_SPREAD[name])
        )

    max_deviation = greatest(
        *(
            struct(F.abs(f"{name}_score").alias("score"), lit(name).alias("reason"))
            for name in measures
        )
    )
    return (
        hourly_df.join(baselines, "symbol")
        .withColumns({f"{name}_score": robust_z_score(name) for name in measures})
        .withColumns(
            {"score": max_deviation["score"], "main_reason": max_deviation["reason"]}
        )
        .withColumn(
            "is_unusual",
            (col("score") > threshold) & (col("history_hours") >= min_hours),
        )
        .drop("normal")
    )


def learn_thresholds(
    metrics: DataFrame,
    iqr_multiplier: float = 1.5,
    rules: Sequence[AlarmRule] = STANDARD_RULES,
) -> DataFrame:
    """Learn a baseline band per metric and resource, and backtest it against the fixed alarm threshold.

    The band extends ``iqr_multiplier`` IQRs beyond the quartiles (Tukey fences), on a log scale to handle
    skewed metrics such as lag. ``early_warnings`` counts the samples that fall outside the band in the
    direction of the fixed threshold without breaching it.
    """
    keys = ["metric", "resource"]
    value = col("value")
    samples = filter_valid_samples(metrics).select(*keys, "value")
    q1, q3 = col("q1"), col("q3")
    margin = (_signed_log1p(q3) - _signed_log1p(q1)) * iqr_multiplier
    bands = order_statistics(samples, keys, "value", **_QUARTILES).select(
        *keys,
        col("row_count").alias("sample_count"),
        col("median").alias("typical_value"),
        when(q1 < q3, _signed_expm1(_signed_log1p(q1) - margin))
        .otherwise(q1)
        .alias("lower_limit"),
        when(q1 < q3, _signed_expm1(_signed_log1p(q3) + margin))
        .otherwise(q3)
        .alias("upper_limit"),
    )

    def get_fixed_threshold(comparison: str) -> Column:
        matching_rules = [rule for rule in rules if rule.comparison == comparison]
        thresholds = (
            when(col("metric") == rule.metric, rule.threshold)
            for rule in matching_rules
        )
        return coalesce(*thresholds, lit(None).cast("double"))

    fixed_upper = get_fixed_threshold("above")
    fixed_lower = get_fixed_threshold("below")
    above_band = value > col("upper_limit")
    below_band = value < col("lower_limit")
    return (
        salted_join(samples, materialize(bands), keys, "sample_count")
        .groupBy(
            *bands.columns, coalesce(fixed_upper, fixed_lower).alias("fixed_limit")
        )
        .agg(
            count_if(above_band | below_band).alias("outside_band"),
            count_if((value > fixed_upper) | (value < fixed_lower)).alias(
                "beyond_fixed_limit"
            ),
            count_if(
                (above_band & (value <= fixed_upper))
                | (below_band & (value >= fixed_lower))
            ).alias("early_warnings"),
        )
    )


def _signed_log1p(value: Column) -> Column:
    return signum(value) * log1p(F.abs(value))


def _signed_expm1(value: Column) -> Column:
    return signum(value) * expm1(F.abs(value))
