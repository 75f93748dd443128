"""Threshold alarms over health metrics: period states, notifications and incidents."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)

from tapeworks.functions.numbers import is_finite
from tapeworks.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    floor_to_multiple,
    period_start,
)
from tapeworks.operators.ordered import (
    with_preceding_max,
    with_row_index,
    with_previous_row,
)
from tapeworks.operators.relational import broadcast_if_small

ALARM = "ALARM"
OK = "OK"


@dataclass(frozen=True)
class AlarmRule:
    """A rule that is breached when a period's ``statistic`` is ``above`` or ``below`` a threshold."""

    alarm: str
    metric: str
    period_seconds: int
    statistic: str
    comparison: str
    threshold: float
    notifies_recovery: bool


# Standard alarms. Arguments: name, metric, period, statistic, comparison, threshold, notify on recovery.
LAG = AlarmRule("lag", "consumer_lag_ms", 60, "max", "above", 60_000.0, True)
DELIVERY = AlarmRule(
    "delivery", "delivery_success_pct", 300, "avg", "below", 100.0, True
)
TASK_FAILURE = AlarmRule(
    "task_failure", "failed_tasks", 300, "sum", "above", 0.0, False
)
RUN_FAILURE = AlarmRule("run_failure", "failed_runs", 300, "sum", "above", 0.0, False)
STANDARD_RULES = (LAG, DELIVERY, TASK_FAILURE, RUN_FAILURE)

SERIES = ("alarm", "resource")
PERIOD_KEY = (*SERIES, "period_start")
PERIOD_TOTALS_SCHEMA = (
    "alarm string, resource string, period_start timestamp, statistic string, comparison string, "
    "threshold double, samples bigint, total double, lowest double, highest double"
)

_CONDITION_COLUMNS = ("statistic", "comparison", "threshold")
_STATISTICS = ("min", "max", "sum", "avg", "count")
_COMPARISONS = ("above", "below")
_DELAYED_AFTER_MS = MINUTE


def filter_valid_samples(metrics: DataFrame) -> DataFrame:
    return metrics.filter(col("resource").isNotNull() & is_finite(col("value")))


def match_rules(
    metrics: DataFrame, rules: Sequence[AlarmRule] = STANDARD_RULES
) -> DataFrame:
    """Match samples to rules defined in code, without a join. Each rule must use a different metric."""
    if len({rule.metric for rule in rules}) < len(rules):
        raise ValueError("rules that share a metric must be given as a table")

    def rule_field(name: str) -> Column:
        return coalesce(
            *(when(col("metric") == rule.metric, getattr(rule, name)) for rule in rules)
        )

    monitored = filter_valid_samples(metrics).filter(
        col("metric").isin([rule.metric for rule in rules])
    )
    return monitored.withColumns(
        {
            name: rule_field(name)
            for name in ("alarm", "period_seconds", *_CONDITION_COLUMNS)
        }
    )


def match_rule_table(metrics: DataFrame, rules: DataFrame) -> DataFrame:
    """Join samples to the valid rules in a table. A rule with a null resource applies to all resources."""
    valid_rules = rules.filter(
        col("statistic").isin(*_STATISTICS)
        & col("comparison").isin(*_COMPARISONS)
        & (col("period_seconds") >= 1)
    ).withColumnsRenamed({"alarm_name": "alarm", "resource": "scope"})
    in_scope = col("scope").isNull() | (col("scope") == col("resource"))
    return (
        filter_valid_samples(metrics)
        .join(broadcast_if_small(valid_rules), "metric")
        .filter(in_scope)
    )


def period_totals(matched: DataFrame) -> DataFrame:
    """Compute the count, sum, min and max of samples per alarm, resource and epoch-aligned period."""
    start = period_start(
        unix_millis("ts"), col("period_seconds").cast("bigint") * SECOND
    )
    return matched.groupBy(
        *SERIES, start.alias("period_start"), *_CONDITION_COLUMNS
    ).agg(
        count("*").alias("samples"),
        F.sum("value").alias("total"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )


def combine_totals(totals: DataFrame) -> DataFrame:
    """Merge :func:`period_totals` that were computed from different samples."""
    return totals.groupBy(*PERIOD_KEY, *_CONDITION_COLUMNS).agg(
        F.sum("samples").alias("samples"),
        F.sum("total").alias("total"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )


def evaluate_periods(totals: DataFrame) -> DataFrame:
    """Add each period's ``value`` and ``state``. A value equal to the threshold is OK."""
    statistic = col("statistic")
    value = col("value")
    threshold = col("threshold")
    statistic_value = (
        when(statistic == "min", col("lowest"))
        .when(statistic == "max", col("highest"))
        .when(statistic == "sum", col("total"))
        .when(statistic == "avg", col("total") / col("samples"))
        .when(statistic == "count", col("samples").cast("double"))
    )
    is_breaching = when(col("comparison") == "above", value > threshold).otherwise(
        value < threshold
    )
    return totals.withColumn("value", statistic_value).withColumn(
        "state", when(is_breaching, ALARM).otherwise(OK)
    )


def alarm_states(
    metrics: DataFrame, rules: Sequence[AlarmRule] = STANDARD_RULES
) -> DataFrame:
    """Evaluate rules defined in code for each period. Periods without samples produce no row."""
    return evaluate_periods(period_totals(match_rules(metrics, rules)))


def notifications(
    states: DataFrame, rules: Sequence[AlarmRule] = STANDARD_RULES
) -> DataFrame:
    """Return transitions to ALARM, and to OK for rules that notify on recovery. Every series starts as OK."""
    with_prev = with_previous_row(
        states, SERIES, "period_start", _day_of_period(), ["state"]
    )
    state_changed = col("state") != coalesce("previous.state", lit(OK))
    notifies_recovery = col("alarm").isin(
        [rule.alarm for rule in rules if rule.notifies_recovery]
    )
    to_notify = with_prev.filter(
        state_changed & ((col("state") == ALARM) | notifies_recovery)
    )
    return to_notify.select(*PERIOD_KEY, "state", "value")


def incidents(states: DataFrame) -> DataFrame:
    """Group consecutive breaching periods into incidents. The next OK period closes one; missing data does not."""
    is_breaching = col("state") == ALARM
    start = col("period_start")
    breach_value = when(is_breaching, col("value"))
    # An incident's periods and its closing period share the same preceding OK period, so group by that.
    with_last_healthy = with_preceding_max(
        states,
        SERIES,
        "period_start",
        _day_of_period(),
        "last_healthy",
        when(~is_breaching, start),
    )
    return (
        with_last_healthy.groupBy(*SERIES, "comparison", "last_healthy")
        .agg(
            F.min(when(is_breaching, start)).alias("opened_at"),
            F.min(when(~is_breaching, start)).alias("closed_at"),
            count_if(is_breaching).alias("breaching_periods"),
            when(col("comparison") == "below", F.min(breach_value))
            .otherwise(F.max(breach_value))
            .alias("worst_value"),
        )
        .filter(col("breaching_periods") > 0)
        .drop("comparison", "last_healthy")
    )


def lag_impact(metrics: DataFrame, trades: DataFrame) -> DataFrame:
    """Summarize trading activity during each run of consecutive minutes in which a consumer lagged.

    Trades are pre-aggregated to one row per minute, which turns a range join into a small equi-join.
    """
    lagging = (
        alarm_states(metrics, [LAG])
        .filter(col("state") == ALARM)
        .select("resource", "period_start")
    )
    indexed = with_row_index(
        lagging, ["resource"], "period_start", _day_of_period(), "position"
    )
    # Gaps and islands: the minute minus its row index is constant across consecutive minutes.
    run_key = (unix_millis("period_start") - col("position") * MINUTE).alias("run")

    is_delayed = col("arrival_ts") > timestamp_millis(col("e_time") + _DELAYED_AFTER_MS)
    minute_totals = trades.groupBy(
        period_start(col("e_time"), MINUTE).alias("period_start")
    ).agg(
        count("*").alias("trades"),
        F.sum("trade_value_usd").alias("volume"),
        count_if(is_delayed).alias("delayed"),
    )
    return (
        indexed.join(minute_totals, "period_start", "left")
        .groupBy("resource", run_key)
        .agg(
            F.min("period_start").alias("lag_start"),
            timestamp_millis(unix_millis(F.max("period_start")) + MINUTE).alias(
                "lag_end"
            ),
            coalesce(F.sum("trades"), lit(0)).alias("trade_count"),
            coalesce(F.sum("volume"), lit(0.0)).alias("volume_usd"),
            coalesce(F.sum("delayed"), lit(0)).alias("delayed_trades"),
        )
        .drop("run")
    )


def _day_of_period() -> Column:
    return floor_to_multiple(unix_millis("period_start"), DAY)
