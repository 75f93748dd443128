"""Read and publish stream records: payloads with a partition key, sequence number and arrival time."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    lpad,
    monotonically_increasing_id,
    shiftleft,
)

from tapeworks.schemas import STREAM_RECORDS_SCHEMA
from tapeworks.sources.files import Folder
from tapeworks.sources.parquet import use_write_defaults

# Kafka offsets are unique only within a partition, so the partition ID is packed into the higher bits.
_OFFSET_BITS = 48
# Maximum number of digits in a Kinesis sequence number.
_KINESIS_DIGITS = 129


def read_record_stream(
    spark: SparkSession,
    location: str,
    source_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the stream, starting from the earliest available record.

    ``location`` is a directory of files in ``source_format``, a topic if the format is ``kafka``, or
    a stream name if it is ``kinesis``. ``options`` are passed to the Spark source. Kafka and Kinesis
    require their connector on the classpath.
    """
    reader = spark.readStream.format(source_format)
    options = options or {}
    if source_format == "kafka":
        return from_kafka(
            reader.options(subscribe=location, startingOffsets="earliest")
            .options(**options)
            .load()
        )
    if source_format == "kinesis":
        reader = reader.options(streamName=location, startingPosition="TRIM_HORIZON")
        return from_kinesis(reader.options(**options).load())
    return reader.schema(STREAM_RECORDS_SCHEMA).options(**options).load(location)


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the stream record schema."""
    partition_bits = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS)
    return df.select(
        (partition_bits + col("offset")).alias("sequence_number"),
        coalesce("value", lit(b"")).alias("data"),
        coalesce(col("key").cast("string"), lit("")).alias("partition_key"),
        col("timestamp").alias("arrival_ts"),
    )


def from_kinesis(df: DataFrame) -> DataFrame:
    """Convert Kinesis rows to stream records.

    Sequence numbers exceed 64 bits, so they remain strings, zero-padded to preserve their sort order.
    """
    return df.select(
        lpad("sequenceNumber", _KINESIS_DIGITS, "0").alias("sequence_number"),
        "data",
        col("partitionKey").alias("partition_key"),
        col("approximateArrivalTimestamp").alias("arrival_ts"),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert records to the schema expected by Spark's Kafka sink."""
    return records.select(
        col("partition_key").cast("binary").alias("key"), col("data").alias("value")
    )


def to_kinesis(records: DataFrame) -> DataFrame:
    """Convert records to the schema expected by the Kinesis sink."""
    return records.select(col("partition_key").alias("partitionKey"), "data")


def publish_records(
    records: DataFrame,
    location: str,
    sink_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Append ``(partition_key, data)`` records to any Spark sink. Write errors propagate to the caller.

    See :func:`read_record_stream` for ``location``, formats and ``options``. Kafka and Kinesis assign
    their own sequence numbers and arrival timestamps; for other sinks, this function adds them.
    """
    options = options or {}
    if sink_format == "kafka":
        output_df = to_kafka(records)
        destination_options = {"topic": location}
    elif sink_format == "kinesis":
        output_df = to_kinesis(records)
        destination_options = {"streamName": location}
    else:
        output_df = _with_sequence_numbers(
            records,
            _next_sequence_number(records.sparkSession, location, sink_format, options),
        )
        destination_options = {"path": location}
    with use_write_defaults(records.sparkSession):
        output_df.write.format(sink_format).options(**destination_options).options(
            **options
        ).mode("append").save()


def _next_sequence_number(
    spark: SparkSession, path: str, file_format: str, options: Mapping[str, str]
) -> int:
    if not Folder(spark, path).exists():
        return 0
    published_df = (
        spark.read.format(file_format)
        .schema(STREAM_RECORDS_SCHEMA)
        .options(**options)
        .load(path)
    )
    return published_df.agg(coalesce(F.max("sequence_number") + 1, lit(0))).first()[0]


def _with_sequence_numbers(records: DataFrame, first_sequence_number: int) -> DataFrame:
    """Add increasing, non-consecutive sequence numbers. A missing ``arrival_ts`` column defaults to the current time."""
    arrival_ts = (
        col("arrival_ts") if "arrival_ts" in records.columns else current_timestamp()
    )
    return records.select(
        (monotonically_increasing_id() + first_sequence_number).alias(
            "sequence_number"
        ),
        "data",
        "partition_key",
        arrival_ts.alias("arrival_ts"),
    )
