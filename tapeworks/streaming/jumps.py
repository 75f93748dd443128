"""Alert on sudden changes in the live ten-second average price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, unix_millis, when
from pyspark.sql.streaming import StreamingQuery

from tapeworks.functions.times import DAY, floor_to_multiple, utc_date
from tapeworks.operators.ordered import with_previous_row
from tapeworks.operators.relational import last_row_per_key
from tapeworks.operators.ticks import (
    LATENESS_MS,
    WINDOW_MS,
    decode_tick_fields,
    parse_valid_ticks,
    watermarked_averages,
)
from tapeworks.sources.change_log import ChangeLog
from tapeworks.sources.snapshots import SnapshotTable
from tapeworks.streaming.prices import PUBLISH_INTERVAL
from tapeworks.streaming.runtime import start_batches

# Alert when the ratio of a window's average price to the previous window's is outside these bounds.
NORMAL_RATIO_BOUNDS = (0.99, 1.01)

_WINDOW_KEY = ["symbol", "window_end"]
_WINDOW_SCHEMA = "symbol string, window_end timestamp, avg_price double"
_ALERT_SCHEMA = f"{_WINDOW_SCHEMA}, previous_window_end timestamp, previous_avg_price double, price_ratio double"


def alerts_table(spark: SparkSession, path: str) -> ChangeLog:
    return ChangeLog(
        spark, path, f"{_ALERT_SCHEMA}, alert_date date", "alert_date", _WINDOW_KEY
    )


def start_jump_alerts(
    records: DataFrame,
    alerts: ChangeLog,
    checkpoint: str,
    every: str | None = PUBLISH_INTERVAL,
) -> StreamingQuery:
    """Maintain one alert for each window whose average price jumped from the symbol's previous window.

    An alert is raised while its window is still open and retracted if later ticks reverse the jump.
    A state table under the checkpoint directory holds each symbol's open windows and its last closed
    window for comparison. Each batch writes only new, updated or retracted alerts. Alerts are written
    before the state, so a replay produces the same changes, or none if the batch had fully committed.
    """
    state_table = SnapshotTable(
        records.sparkSession,
        f"{checkpoint}/windows",
        f"{_WINDOW_SCHEMA}, batch_id bigint",
    )

    def process_batch(averages_df: DataFrame, batch_id: int) -> None:
        updates_df = averages_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        old_state_df = _evict_expired_windows(state_table.read(), batch_id)
        new_state_df = updates_df.unionByName(
            old_state_df.join(updates_df, _WINDOW_KEY, "left_anti")
        )
        alerts.upsert(_diff_alerts(old_state_df, new_state_df))
        state_table.write(new_state_df)

    averages_df = watermarked_averages(parse_valid_ticks(decode_tick_fields(records)))
    return start_batches(
        averages_df.select(*_WINDOW_KEY, "avg_price"), process_batch, checkpoint, every
    )


def _evict_expired_windows(windows_df: DataFrame, batch_id: int) -> DataFrame:
    """Evict the windows that expired before this batch, except the latest one for each symbol.

    Rows from an earlier attempt at the same batch do not advance the watermark.
    """
    max_end_ms = F.max(when(col("batch_id") < batch_id, unix_millis("window_end")))
    watermark_ms = windows_df.select(max_end_ms - WINDOW_MS - LATENESS_MS).scalar()
    is_closed = coalesce(unix_millis("window_end") <= watermark_ms, lit(False))
    return windows_df.filter(~is_closed).union(
        last_row_per_key(windows_df.filter(is_closed), ["symbol"], ["window_end"])
    )


def _diff_alerts(old_state_df: DataFrame, new_state_df: DataFrame) -> DataFrame:
    """Return the alerts that differ between two window states, with retractions flagged ``is_deleted``."""
    combined_df = old_state_df.withColumn("is_after", lit(False)).unionByName(
        new_state_df.withColumn("is_after", lit(True))
    )
    end_ms = unix_millis("window_end")
    is_after = col("is_after")
    ratio = col("avg_price") / col("previous.avg_price")
    alert = struct(
        "avg_price",
        col("previous.window_end").alias("previous_window_end"),
        col("previous.avg_price").alias("previous_avg_price"),
        ratio.alias("price_ratio"),
    )
    return (
        with_previous_row(
            combined_df,
            ["symbol", "is_after"],
            "window_end",
            floor_to_multiple(end_ms, DAY),
            ["avg_price"],
        )
        .filter(~ratio.between(*NORMAL_RATIO_BOUNDS))
        .groupBy(*_WINDOW_KEY)
        .agg(
            F.max(when(~is_after, alert)).alias("old"),
            F.max(when(is_after, alert)).alias("new"),
        )
        .filter(~col("new").eqNullSafe(col("old")))
        .select(
            *_WINDOW_KEY,
            "new.*",
            utc_date(end_ms).alias("alert_date"),
            col("new").isNull().alias("is_deleted"),
        )
    )
