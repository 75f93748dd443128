"""The raw archive: text files of JSON payloads, partitioned by ``year=/month=/day=/hour=``."""

from collections.abc import Iterator
from datetime import datetime, timedelta
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    decode,
    encode,
    explode,
    least,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    url_decode,
)

from tapeworks.functions.times import as_utc, partition_date
from tapeworks.operators.codec import explode_payloads, decode_messages, strip_payloads
from tapeworks.schemas import (
    LANDING_PARTITION_SCHEMA,
    LANDING_PARTITION_COLUMNS,
    MESSAGE_COLUMNS,
)
from tapeworks.sources.files import Folder, count_input_files
from tapeworks.sources.parquet import empty_dataframe

HourRange = tuple[datetime, datetime]
"""A half-open range ``[start, end)`` that selects landing hours by their start time."""

HOUR_PARTITION_PATTERN = r"year=(\d{4})/month=(\d\d)/day=(\d\d)/hour=(\d\d)/"
_TRADE_OBJECT_KEY_PATTERN = rf"^raw/trades/{HOUR_PARTITION_PATTERN}[^/]+\z"
_FILE_SCHEMA = f"value string, {LANDING_PARTITION_SCHEMA}"
_LINE_FRAMING_MARKER = "_one_payload_per_line"
# This encoding maps each byte to one character, so arbitrary bytes can be split as text losslessly.
_BYTE_PRESERVING_CHARSET = "ISO-8859-1"

# About 50 MB. Each landed file is read as a single value, so its size must stay bounded during a backlog.
LINES_PER_FILE = 250_000


class Framing(Enum):
    """How payloads are delimited within an archive's files."""

    LINES = "lines"
    """Each line is exactly one payload, byte for byte, regardless of content. Written by the landing job."""

    JOINED = "joined"
    """Payloads may also be concatenated without a delimiter, as written by a delivery service."""


def write_line_framing_marker(spark: SparkSession, archive_path: str) -> None:
    """Write the marker that declares an archive's framing as ``LINES``."""
    (Folder(spark, archive_path) / _LINE_FRAMING_MARKER).create()


def read_declared_framing(spark: SparkSession, archive_path: str) -> Framing:
    """Return the framing declared by the archive's writer, defaulting to ``JOINED``."""
    return (
        Framing.LINES
        if (Folder(spark, archive_path) / _LINE_FRAMING_MARKER).exists()
        else Framing.JOINED
    )


def read_lines(
    spark: SparkSession,
    archive_path: str,
    hour_range: HourRange | None = None,
    framing: Framing | None = None,
) -> DataFrame:
    """Read each ``line`` of the archive, with its partition columns and ``arrival_ts``.

    ``arrival_ts`` is the file's modification time, capped at the end of its partition's hour because
    files may have been copied or compacted. Partitions are discovered on every call, and those outside
    ``hour_range`` are not listed. Here and in the readers below, ``framing`` overrides the declared framing.
    """
    # Spark's line reader would drop a byte-order mark from the first payload of each file.
    is_line_framed = (
        framing or read_declared_framing(spark, archive_path)
    ) is Framing.LINES
    text_df = _read_text(spark, archive_path, hour_range, whole_files=is_line_framed)
    hour_end = concat(partition_date(), lit("T"), "hour", lit(":59:59.999999Z"))
    arrival_ts = least("written_at", hour_end.try_cast("timestamp")).alias("arrival_ts")
    timestamped_df = text_df.select("value", *LANDING_PARTITION_COLUMNS, arrival_ts)
    return (
        split_lines(timestamped_df, "value") if is_line_framed else timestamped_df
    ).withColumnRenamed("value", "line")


def split_lines(files: DataFrame, body_column: str) -> DataFrame:
    """Explode a column of whole-file contents into one row per line, preserving each line's bytes."""
    text = decode(col(body_column).cast("binary"), _BYTE_PRESERVING_CHARSET)
    trimmed_text = regexp_replace(text, r"\n\z", "")
    lines = files.filter(col(body_column) != "").withColumn(
        body_column, explode(split(trimmed_text, "\n"))
    )
    return lines.withColumn(
        body_column, encode(body_column, _BYTE_PRESERVING_CHARSET).cast("string")
    )


def read_files(
    spark: SparkSession, archive_path: str, hour_range: HourRange | None = None
) -> DataFrame:
    """Read each archive file as a single ``body`` value, with its partition columns."""
    return _read_text(spark, archive_path, hour_range, whole_files=True).select(
        col("value").alias("body"), *LANDING_PARTITION_COLUMNS
    )


def read_messages(
    spark: SparkSession,
    archive_path: str,
    hour_range: HourRange | None = None,
    framing: Framing | None = None,
) -> DataFrame:
    """Read one row per archived payload, with the raw trade columns, ``payload`` and ``is_corrupt``."""
    framing = framing or read_declared_framing(spark, archive_path)
    lines = read_lines(spark, archive_path, hour_range, framing)
    if framing is Framing.LINES:
        payloads = strip_payloads(lines.withColumnRenamed("line", "payload"))
    else:
        payloads = explode_payloads(lines, "line").drop("position")
    return decode_messages(payloads, "payload")


def read_raw_table(
    spark: SparkSession,
    archive_path: str,
    hour_range: HourRange | None = None,
    framing: Framing | None = None,
) -> DataFrame:
    """Read the archive as message fields and partition columns. Malformed payloads are read as nulls."""
    return read_messages(spark, archive_path, hour_range, framing).select(
        *MESSAGE_COLUMNS, *LANDING_PARTITION_COLUMNS
    )


def register_raw_table(
    spark: SparkSession, archive_path: str, view_name: str = "archived_trades"
) -> DataFrame:
    """Register the archive as a temporary view. ``REFRESH TABLE`` picks up new partitions."""
    read_raw_table(spark, archive_path).createOrReplaceTempView(view_name)
    return spark.table(view_name)


def read_objects(spark: SparkSession, root_path: str) -> DataFrame:
    """Read every file under ``root_path`` as ``(object_key, written_at, body)``, keyed by relative path."""
    qualified_root = Folder(spark, root_path).qualified().rstrip("/")
    files = spark.read.text(root_path, wholetext=True, recursiveFileLookup=True)
    file_path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return files.select(
        substr(file_path, lit(len(qualified_root) + 2)).alias("object_key"),
        col("_metadata.file_modification_time").alias("written_at"),
        col("value").alias("body"),
    )


def with_landing_partition(objects: DataFrame) -> DataFrame:
    """Add landing partition columns parsed from each object key, or nulls if the key has no partition path."""
    return objects.withColumns(
        {
            column: nullif(
                regexp_extract("object_key", HOUR_PARTITION_PATTERN, group), lit("")
            )
            for group, column in enumerate(LANDING_PARTITION_COLUMNS, start=1)
        }
    )


def filter_trade_objects(objects: DataFrame) -> DataFrame:
    """Keep a delivery bucket's archived trade files, excluding failed deliveries and unrelated objects."""
    return objects.filter(col("object_key").rlike(_TRADE_OBJECT_KEY_PATTERN))


def restore_objects(objects: DataFrame, archive_path: str) -> None:
    """Append the bodies of delivered objects, unchanged, to an archive's hourly partitions."""
    write_lines(
        rebalance_by_hour(
            with_landing_partition(objects).select("body", *LANDING_PARTITION_COLUMNS)
        ),
        archive_path,
        "append",
    )


def rebalance_by_hour(df: DataFrame) -> DataFrame:
    """Rebalance by landing hour for writing: a small partition goes to one task and a skewed one is split by size."""
    return df.hint("rebalance", *LANDING_PARTITION_COLUMNS)


def write_lines(
    lines: DataFrame, archive_path: str, mode: str, lines_per_file: int = 0
) -> None:
    """Write one text column to hourly partitions. Overwrite mode replaces only the partitions in ``lines``."""
    writer = lines.write.mode(mode).options(
        partitionOverwriteMode="dynamic", maxRecordsPerFile=lines_per_file
    )
    writer.partitionBy(*LANDING_PARTITION_COLUMNS).text(archive_path)


def partition_inventory(
    spark: SparkSession, archive_path: str, hour_range: HourRange | None = None
) -> DataFrame:
    """Count files, lines and bytes (excluding line endings) in each non-empty hourly partition."""
    return (
        _read_text(spark, archive_path, hour_range)
        .groupBy(*LANDING_PARTITION_COLUMNS)
        .agg(
            count("*").alias("line_count"),
            F.sum(octet_length("value")).alias("line_bytes"),
            count_distinct("file_name").alias("file_count"),
        )
    )


def _read_text(
    spark: SparkSession,
    archive_path: str,
    hour_range: HourRange | None,
    whole_files: bool = False,
) -> DataFrame:
    paths = _existing_paths(spark, archive_path, hour_range)
    reader = spark.read.schema(_FILE_SCHEMA).option("basePath", archive_path)
    text_df = reader.text(paths, wholetext=whole_files) if paths else None
    # With no input files, Spark would treat the partition columns as extra data columns of the text source.
    if text_df is None or count_input_files(text_df) == 0:
        return empty_dataframe(
            spark, f"{_FILE_SCHEMA}, file_name string, written_at timestamp"
        )
    if hour_range is not None:
        start, end = (f"{_ceil_to_hour(bound):%Y%m%d%H}" for bound in hour_range)
        text_df = text_df.filter(
            (concat(*LANDING_PARTITION_COLUMNS) >= start)
            & (concat(*LANDING_PARTITION_COLUMNS) < end)
        )
    return text_df.select(
        "*",
        "_metadata.file_name",
        col("_metadata.file_modification_time").alias("written_at"),
    )


def _existing_paths(
    spark: SparkSession, archive_path: str, hour_range: HourRange | None
) -> list[str]:
    root = Folder(spark, archive_path)
    if not root.exists():
        raise FileNotFoundError(f"there is no archive at {archive_path}")
    if hour_range is None:
        return [archive_path]
    partition_dirs = (
        root / partition_path
        for partition_path in _covering_partition_paths(hour_range)
    )
    return [
        partition_dir.path for partition_dir in partition_dirs if partition_dir.exists()
    ]


def _covering_partition_paths(hour_range: HourRange) -> Iterator[str]:
    """Yield the minimal set of day and hour partition paths that exactly covers ``hour_range``."""
    current_hour, end = map(_ceil_to_hour, hour_range)
    while current_hour < end:
        day_path = f"{current_hour:year=%Y/month=%m/day=%d}"
        if current_hour.hour == 0 and end - current_hour >= timedelta(days=1):
            yield day_path
            current_hour += timedelta(days=1)
        else:
            yield f"{day_path}/hour={current_hour:%H}"
            current_hour += timedelta(hours=1)


def _ceil_to_hour(moment: datetime) -> datetime:
    moment = as_utc(moment)
    hour_start = moment.replace(minute=0, second=0, microsecond=0)
    return hour_start if hour_start == moment else hour_start + timedelta(hours=1)
