"""Replay delivered files to recover history that is past the stream's retention period."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, expr

from tapeworks.functions.messages import begins_with_object
from tapeworks.operators.codec import (
    explode_payloads,
    decode_messages,
    with_partition_key,
)
from tapeworks.sources.archive import read_objects
from tapeworks.sources.parquet import write_parquet
from tapeworks.sources.records import publish_records


def replay_bucket(
    spark: SparkSession,
    bucket: str,
    sink: str,
    quarantine_path: str,
    sink_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Republish, unchanged, each payload in the archived and failed deliveries that begins with a JSON object.

    All other payloads are written with their source file and position to ``quarantine_path``, which
    must not exist yet. The quarantine is written first, so nothing is published if that write fails.
    Write errors propagate. ``sink``, ``sink_format`` and ``options`` are passed to :func:`publish_records`.
    """
    payloads = explode_payloads(read_objects(spark, bucket), "body")
    is_message = expr(begins_with_object("payload"))
    write_parquet(payloads.filter(~is_message), quarantine_path, mode="errorifexists")
    messages = decode_messages(payloads.filter(is_message), "payload", ["e_time"])
    records = with_partition_key(
        messages.withColumn("data", col("payload").cast("binary"))
    )
    publish_records(records, sink, sink_format, options)
