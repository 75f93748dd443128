"""Incrementally maintain hourly candles from the record stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tapeworks.functions.times import format_utc_hour
from tapeworks.operators.candles import (
    CANDLE_KEY,
    HOURLY_CANDLES_SCHEMA,
    combine_candles,
    hourly_candles,
)
from tapeworks.operators.codec import decode_messages
from tapeworks.operators.trades import market_trades
from tapeworks.sources.change_log import ChangeLog
from tapeworks.streaming.runtime import ChangeJournal, start_batches

UPDATE_INTERVAL = "60 seconds"


def candles_table(spark: SparkSession, path: str) -> ChangeLog:
    return ChangeLog(
        spark,
        path,
        f"{HOURLY_CANDLES_SCHEMA}, candle_hour string",
        "candle_hour",
        CANDLE_KEY,
    )


def start_candles(
    records: DataFrame,
    table: ChangeLog,
    checkpoint: str,
    every: str | None = UPDATE_INTERVAL,
) -> StreamingQuery:
    """Merge each micro-batch into the stored candles. There is no watermark, so late trades are never dropped."""
    journal = ChangeJournal(records.sparkSession, checkpoint, "candles")

    def process_batch(trades_df: DataFrame, batch_id: int) -> None:
        batch_candles_df = _with_hour_partition(hourly_candles(trades_df))
        merged_df = combine_candles(
            batch_candles_df.unionByName(table.matching(batch_candles_df))
        )
        table.upsert(journal.decide(batch_id, _with_hour_partition(merged_df)))

    trades_df = market_trades(decode_messages(records))
    projected_df = trades_df.select(
        "symbol", "trade_id", "event_timestamp", "price_usd", "quantity"
    )
    return start_batches(projected_df, process_batch, checkpoint, every)


def _with_hour_partition(candles_df: DataFrame) -> DataFrame:
    return candles_df.withColumn("candle_hour", format_utc_hour(col("trade_hour")))
