"""Compact the archive's many small files of concatenated payloads into fewer line-delimited files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tapeworks.operators.codec import explode_payloads
from tapeworks.schemas import LANDING_PARTITION_COLUMNS
from tapeworks.sources.archive import (
    LINES_PER_FILE,
    Framing,
    HourRange,
    rebalance_by_hour,
    write_line_framing_marker,
    read_declared_framing,
    partition_inventory,
    read_files,
    split_lines,
    write_lines,
)
from tapeworks.sources.files import Folder


def compact_archive(
    spark: SparkSession,
    archive: str,
    target: str,
    hours: HourRange | None = None,
    framing: Framing | None = None,
) -> DataFrame:
    """Run :func:`compact_files` on ``archive``, optionally limited to ``hours``. ``target`` must not overlap it."""
    source_path, target_path = (
        Folder(spark, path).qualified().rstrip("/") + "/" for path in (archive, target)
    )
    if source_path.startswith(target_path) or target_path.startswith(source_path):
        raise ValueError(
            "the target must not overlap the archive that is being compacted"
        )
    return compact_files(
        read_files(spark, archive, hours),
        target,
        framing or read_declared_framing(spark, archive),
        hours,
    )


def compact_files(
    files: DataFrame, target: str, framing: Framing, hours: HourRange | None = None
) -> DataFrame:
    """Write each payload in ``files``, including malformed ones, as one line in the ``target`` archive.

    Each input row holds a file's ``body`` and partition columns, and must fall within ``hours`` if
    given. Reading the target yields the same messages as reading the source with ``framing``. A rerun
    overwrites the hourly partitions it writes. Returns, per source partition, the source file count
    and the target's line, byte and file counts.
    """
    # Rebalance whole files before splitting them, so a partition's file count never increases.
    rebalanced = rebalance_by_hour(files.select("body", *LANDING_PARTITION_COLUMNS))
    if framing is Framing.LINES:
        write_line_framing_marker(files.sparkSession, target)
        write_lines(
            split_lines(rebalanced, "body"), target, "overwrite", LINES_PER_FILE
        )
    else:
        write_lines(
            explode_payloads(rebalanced, "body").select(
                "payload", *LANDING_PARTITION_COLUMNS
            ),
            target,
            "overwrite",
        )

    source_stats = files.groupBy(*LANDING_PARTITION_COLUMNS).agg(
        count("*").alias("source_files")
    )
    target_stats = partition_inventory(
        files.sparkSession, target, hours
    ).withColumnRenamed("file_count", "output_files")
    return source_stats.join(
        target_stats, list(LANDING_PARTITION_COLUMNS), "left"
    ).fillna(0)
