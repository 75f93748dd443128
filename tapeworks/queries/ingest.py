"""Trade ingestion queries: publishing, decoding, landing and reading the raw archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, octet_length

from tapeworks.operators.codec import decode_messages, encode_records
from tapeworks.operators.ticks import decode_tick_fields, with_tick_columns
from tapeworks.plans.compaction import compact_files
from tapeworks.plans.replay import replay_bucket
from tapeworks.schemas import (
    LANDING_PARTITION_COLUMNS,
    MESSAGE_COLUMNS,
    STREAM_RECORDS_SCHEMA,
)
from tapeworks.sources import archive
from tapeworks.sources.datasets import (
    read_table,
    restore_archive,
    restore_bucket,
    stream_table,
)
from tapeworks.sources.parquet import read_parquet
from tapeworks.sources.records import publish_records
from tapeworks.sources.scratch import scratch_path
from tapeworks.streaming.landing import read_errors, start_landing, start_routing

NEW_YEAR_HOUR_RANGE = (datetime(2024, 12, 31, 18), datetime(2025, 1, 1, 6))


def publish_trade_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all raw trades to a stream directory, then read back and decode the records."""
    records_path = scratch_path(spark, "records")
    publish_records(
        encode_records(read_table(spark, data_dir, "raw_trades")), records_path
    )
    published = read_parquet(spark, records_path, STREAM_RECORDS_SCHEMA)
    return decode_messages(published).select("partition_key", "data", *MESSAGE_COLUMNS)


def decode_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stream record into its eleven typed fields, and flag corrupt payloads."""
    decoded = decode_messages(read_table(spark, data_dir, "stream_records"))
    return decoded.select("sequence_number", *MESSAGE_COLUMNS, "is_corrupt")


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stream record into the fields used by the live pipeline: symbol, price and trade time."""
    ticks = with_tick_columns(
        decode_tick_fields(read_table(spark, data_dir, "stream_records"))
    )
    return ticks.select(
        "sequence_number",
        "symbol",
        "p",
        "trade_time_ms",
        "price",
        "tick_time",
        "is_valid",
    )


def land_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the record stream partitioned by arrival hour, and return record and byte counts per partition."""
    root = scratch_path(spark, "landing")
    records = stream_table(spark, data_dir, "stream_records")
    start_landing(
        records, f"{root}/archive", f"{root}/checkpoint", every=None
    ).awaitTermination()
    return (
        archive.read_lines(spark, f"{root}/archive")
        .groupBy(*LANDING_PARTITION_COLUMNS)
        .agg(
            count("*").alias("record_count"),
            count_distinct("line").alias("distinct_payloads"),
            F.sum(octet_length("line")).alias("payload_bytes"),
        )
    )


def route_stream_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the record stream into valid and failed records, and return the failed ones."""
    root = scratch_path(spark, "routing")
    records = stream_table(spark, data_dir, "stream_records")
    start_routing(
        records, f"{root}/records", f"{root}/checkpoint", every=None
    ).awaitTermination()
    errors = read_errors(spark, f"{root}/records")
    return errors.select(
        "sequence_number", "error_type", "data", *LANDING_PARTITION_COLUMNS
    )


def read_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered trade files and register them for SQL queries as ``archived_trades``."""
    return archive.register_raw_table(spark, restore_archive(spark, data_dir))


def read_archive_hours(
    spark: SparkSession, data_dir: str, hours: archive.HourRange = NEW_YEAR_HOUR_RANGE
) -> DataFrame:
    """Read the delivered trade files for the given landing hours, pruning all other partitions."""
    return archive.read_raw_table(spark, restore_archive(spark, data_dir), hours)


def compact_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the delivered trade files into fewer line-delimited files, and return a per-hour report."""
    objects = archive.filter_trade_objects(
        read_table(spark, data_dir, "archive_objects")
    )
    return compact_files(
        archive.with_landing_partition(objects),
        scratch_path(spark, "compacted"),
        archive.Framing.JOINED,
    )


def replay_archive_to_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all delivered messages, including failed deliveries, and return the sink's records."""
    root = scratch_path(spark, "replay")
    replay_bucket(
        spark, restore_bucket(spark, data_dir), f"{root}/records", f"{root}/quarantine"
    )
    published = read_parquet(spark, f"{root}/records", STREAM_RECORDS_SCHEMA)
    return decode_messages(published, columns=["e_time"]).select(
        "partition_key", "data", "e_time"
    )
