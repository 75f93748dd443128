"""Alarm queries over stream, delivery and job health metrics."""

from pyspark.sql import DataFrame, SparkSession

from tapeworks.models.baselines import learn_thresholds
from tapeworks.operators import alarms, stream_load
from tapeworks.operators.trades import market_trades
from tapeworks.sources.datasets import read_table, stream_table
from tapeworks.sources.scratch import scratch_path
from tapeworks.streaming.alarm_status import (
    STATUS_COLUMNS,
    start_alarm_status,
    status_table,
)

_STATE_COLUMNS = ("resource", "period_start", "value", "state")


def lag_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum lag per consumer and minute, and whether it exceeds one minute."""
    return _evaluate_alarm_states(spark, data_dir, alarms.LAG)


def delivery_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean success rate per delivery and five-minute period, and whether it is below 100."""
    return _evaluate_alarm_states(spark, data_dir, alarms.DELIVERY)


def task_failure_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed task count per streaming job and five-minute period, and whether it is nonzero."""
    return _evaluate_alarm_states(spark, data_dir, alarms.TASK_FAILURE)


def run_failure_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed run count per batch job and five-minute period, and whether it is nonzero."""
    return _evaluate_alarm_states(spark, data_dir, alarms.RUN_FAILURE)


def rule_alarm_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of each user-defined alarm for every period that has samples."""
    matched = alarms.match_rule_table(
        _read_metrics(spark, data_dir), read_table(spark, data_dir, "alarm_rules")
    )
    states = alarms.evaluate_periods(alarms.period_totals(matched))
    return states.withColumnRenamed("alarm", "alarm_name").select(
        "alarm_name", *_STATE_COLUMNS
    )


def alarm_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state transitions of the standard alarms that trigger a notification."""
    return alarms.notifications(alarms.alarm_states(_read_metrics(spark, data_dir)))


def alarm_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents of the standard alarms, each with its start, end and worst metric value."""
    return alarms.incidents(alarms.alarm_states(_read_metrics(spark, data_dir)))


def lag_trade_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and late-arriving trading activity while each consumer was lagging."""
    trades = market_trades(read_table(spark, data_dir, "raw_trades"))
    return alarms.lag_impact(_read_metrics(spark, data_dir), trades)


def stream_alarm_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the metrics as a stream and return the current state of the standard alarms."""
    root = scratch_path(spark, "alarm-status")
    status = status_table(spark, f"{root}/status")
    metrics = stream_table(spark, data_dir, "health_metrics")
    start_alarm_status(
        metrics, status, f"{root}/checkpoint", every=None
    ).awaitTermination()
    return status.read().select(*STATUS_COLUMNS)


def learned_alarm_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a baseline range per metric and resource, to warn before the static threshold is breached."""
    return learn_thresholds(_read_metrics(spark, data_dir))


def stream_health_metrics(
    spark: SparkSession, data_dir: str, resource: str = "record-stream"
) -> DataFrame:
    """Compute health metrics directly from the record stream, for alarms without a metrics service."""
    return stream_load.compute_health_metrics(
        read_table(spark, data_dir, "stream_records"), resource
    )


def stream_shard_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record stream's peak throughput per hour and the number of shards it requires."""
    return stream_load.estimate_shard_demand(
        read_table(spark, data_dir, "stream_records")
    )


def _read_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "health_metrics")


def _evaluate_alarm_states(
    spark: SparkSession, data_dir: str, rule: alarms.AlarmRule
) -> DataFrame:
    return alarms.alarm_states(_read_metrics(spark, data_dir), [rule]).select(
        *_STATE_COLUMNS
    )
