"""Maintain the current state of each alarm and resource from the metric stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tapeworks.functions.times import format_utc_hour
from tapeworks.operators.alarms import (
    ALARM,
    PERIOD_KEY,
    PERIOD_TOTALS_SCHEMA,
    SERIES,
    STANDARD_RULES,
    AlarmRule,
    combine_totals,
    evaluate_periods,
    match_rules,
    period_totals,
)
from tapeworks.sources.change_log import ChangeLog
from tapeworks.sources.tables import ParquetTable
from tapeworks.streaming.runtime import ChangeJournal, start_batches

CHECK_INTERVAL = "60 seconds"

STATUS_COLUMNS = (*PERIOD_KEY, "value", "state", "breaching_periods")
_STATUS_SCHEMA = "resource string, period_start timestamp, value double, state string, breaching_periods bigint"


def status_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(spark, path, f"{_STATUS_SCHEMA}, alarm string", "alarm")


def start_alarm_status(
    metrics: DataFrame,
    table: ParquetTable,
    checkpoint: str,
    every: str | None = CHECK_INTERVAL,
    rules: Sequence[AlarmRule] = STANDARD_RULES,
) -> StreamingQuery:
    """Start a query that tracks the latest period and the breaching period count for each series.

    Late samples are never dropped, so past period totals are stored in a table under the checkpoint
    directory. Each micro-batch reads only the hourly partitions it has samples for and writes only changed periods.
    """
    spark = metrics.sparkSession
    periods_table = ChangeLog(
        spark,
        f"{checkpoint}/periods",
        f"{PERIOD_TOTALS_SCHEMA}, hour string",
        "hour",
        PERIOD_KEY,
    )
    period_journal = ChangeJournal(spark, checkpoint, "periods")
    status_journal = ChangeJournal(spark, checkpoint, "status")

    def process_batch(samples_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = _with_hour_partition(period_totals(samples_df))
        old_totals_df = periods_table.matching(batch_totals_df)
        new_totals_df = period_journal.decide(
            batch_id,
            _with_hour_partition(
                combine_totals(batch_totals_df.unionByName(old_totals_df))
            ),
        )
        status_df = status_journal.decide(
            batch_id,
            _update_status(
                table.matching(new_totals_df, SERIES), old_totals_df, new_totals_df
            ),
        )
        periods_table.upsert(new_totals_df)
        table.upsert(status_df, SERIES)

    return start_batches(match_rules(metrics, rules), process_batch, checkpoint, every)


def _update_status(
    status_df: DataFrame, old_totals_df: DataFrame, new_totals_df: DataFrame
) -> DataFrame:
    """Return ``status_df`` updated for the periods that changed from ``old_totals_df`` to ``new_totals_df``."""

    def to_deltas(totals_df: DataFrame, sign: int) -> DataFrame:
        breach_delta = when(col("state") == ALARM, sign).otherwise(0).cast("bigint")
        evaluated_df = evaluate_periods(totals_df).withColumn(
            "breaching_periods", breach_delta
        )
        return evaluated_df.select(*STATUS_COLUMNS, lit(sign).alias("recency"))

    combined_df = (
        to_deltas(new_totals_df, 1)
        .union(to_deltas(old_totals_df, -1))
        .unionByName(status_df.withColumn("recency", lit(0)))
    )
    latest_period = F.max(struct("period_start", "recency", "value", "state")).alias(
        "newest"
    )
    return (
        combined_df.groupBy(*SERIES)
        .agg(latest_period, F.sum("breaching_periods").alias("breaching_periods"))
        .select(
            *SERIES,
            "newest.period_start",
            "newest.value",
            "newest.state",
            "breaching_periods",
        )
    )


def _with_hour_partition(totals_df: DataFrame) -> DataFrame:
    return totals_df.withColumn("hour", format_utc_hour(col("period_start")))
