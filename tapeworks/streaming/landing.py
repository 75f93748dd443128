"""Write the record stream to landing files with exactly-once semantics."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tapeworks.functions.messages import replace_line_breaks
from tapeworks.functions.times import partition_columns
from tapeworks.operators.codec import validate_records
from tapeworks.schemas import (
    LANDING_PARTITION_SCHEMA,
    LANDING_PARTITION_COLUMNS,
    STREAM_RECORDS_SCHEMA,
)
from tapeworks.sources.archive import (
    LINES_PER_FILE,
    write_line_framing_marker,
    write_lines,
)
from tapeworks.sources.files import Folder
from tapeworks.sources.parquet import read_parquet
from tapeworks.streaming.runtime import ChangeJournal, read_query_id, start_query

FLUSH_INTERVAL = "60 seconds"

_LANDED_FILES_GLOB = "/".join(
    [*(f"{column}=*" for column in LANDING_PARTITION_COLUMNS), "part-*"]
)

_GOOD_ROUTE = "good"
_ERROR_ROUTE = "errors"


def start_landing(
    records: DataFrame,
    archive: str,
    checkpoint: str,
    every: str | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Start a query that archives raw payloads, one per line, partitioned by arrival hour.

    Each batch is written to a staging directory, and its completed files are then moved into the
    hourly partitions. A replay moves any remaining files. The archive has no file sink metadata
    log, so reading one day does not list files from other days.
    """
    spark = records.sparkSession
    if (Folder(spark, archive) / "_spark_metadata").exists():
        raise ValueError(
            f"the file log in {archive} would hide new files; compact it into a new archive first"
        )
    write_line_framing_marker(spark, archive)

    @cache
    def get_journal() -> ChangeJournal:
        return ChangeJournal(
            spark, f"{archive}/_landing", read_query_id(spark, checkpoint)
        )

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        staging_dir = get_journal().entry(
            batch_id, lambda path: write_lines(lines_df, path, "append", LINES_PER_FILE)
        )
        staging_dir.hand_over(_LANDED_FILES_GLOB, Folder(spark, archive))

    hourly_df = records.withColumns(partition_columns(col("arrival_ts")))
    writer = hourly_df.select(
        replace_line_breaks(col("data")).alias("value"), *LANDING_PARTITION_COLUMNS
    ).writeStream.foreachBatch(process_batch)
    return start_query(spark, writer, checkpoint, every)


def start_routing(
    records: DataFrame, output: str, checkpoint: str, every: str | None = FLUSH_INTERVAL
) -> StreamingQuery:
    """Route records to ``route=good`` or ``route=errors``, partitioned by hour and error type.

    Both routes share one sink, so each record is parsed once and committed to exactly one of them.
    """
    routed_df = validate_records(records).withColumns(
        {
            "route": when(col("error_type").isNull(), _GOOD_ROUTE).otherwise(
                _ERROR_ROUTE
            ),
            "error_type": coalesce("error_type", lit("none")),
            **partition_columns(col("arrival_ts")),
        }
    )
    writer = routed_df.writeStream.format("parquet").partitionBy(
        "route", *LANDING_PARTITION_COLUMNS, "error_type"
    )
    return start_query(
        records.sparkSession, writer.option("path", output), checkpoint, every
    )


def read_errors(
    spark: SparkSession, output: str, records: str = STREAM_RECORDS_SCHEMA
) -> DataFrame:
    """Read the records that failed validation in :func:`start_routing`. ``records`` is their DDL schema."""
    return _read_route(spark, output, records, _ERROR_ROUTE)


def read_good_records(
    spark: SparkSession, output: str, records: str = STREAM_RECORDS_SCHEMA
) -> DataFrame:
    """Read the records that passed validation in :func:`start_routing`."""
    return _read_route(spark, output, records, _GOOD_ROUTE).drop("error_type")


def _read_route(
    spark: SparkSession, output: str, records: str, route: str
) -> DataFrame:
    routed_df = read_parquet(
        spark,
        output,
        f"{records}, route string, {LANDING_PARTITION_SCHEMA}, error_type string",
    )
    return routed_df.filter(col("route") == route).drop("route")
