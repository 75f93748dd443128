"""Readers for the input tables in a data directory, each stored as ``<name>.parquet`` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapeworks.schemas import INPUT_TABLE_SCHEMAS
from tapeworks.sources.archive import restore_objects, filter_trade_objects
from tapeworks.sources.files import literal_glob
from tapeworks.sources.scratch import scratch_path


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(INPUT_TABLE_SCHEMAS[table_name]).parquet(
        _table_path(data_dir, table_name)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the table as a stream whose first micro-batch contains all existing rows."""
    return spark.readStream.schema(INPUT_TABLE_SCHEMAS[table_name]).parquet(
        literal_glob(_table_path(data_dir, table_name))
    )


def restore_archive(spark: SparkSession, data_dir: str) -> str:
    """Write the trade files in ``archive_objects`` to a scratch archive and return its path."""
    archive_path = scratch_path(spark, "archive")
    restore_objects(
        filter_trade_objects(read_table(spark, data_dir, "archive_objects")),
        archive_path,
    )
    return archive_path


def restore_bucket(spark: SparkSession, data_dir: str) -> str:
    """Write all ``archive_objects`` to a scratch bucket with raw and error prefixes, and return its path."""
    bucket_path = scratch_path(spark, "bucket")
    objects = read_table(spark, data_dir, "archive_objects")
    is_failed_delivery = col("object_key").startswith("errors/")
    restore_objects(objects.filter(~is_failed_delivery), f"{bucket_path}/raw/trades")
    restore_objects(objects.filter(is_failed_delivery), f"{bucket_path}/errors")
    return bucket_path


def _table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"
