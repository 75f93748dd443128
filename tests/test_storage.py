"""Tests for Parquet tables, change logs, snapshots and scratch directories."""

import shutil
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    lit,
    raise_error,
    spark_partition_id,
    upper,
    when,
    xxhash64,
)

from tapeworks.session import scoped_settings
from tapeworks.sources.change_log import ChangeLog
from tapeworks.sources.datasets import stream_table
from tapeworks.sources.files import Folder
from tapeworks.sources.parquet import write_concurrently
from tapeworks.sources.scratch import materialize, scratch_path, working_tables
from tapeworks.sources.snapshots import SnapshotTable
from tapeworks.sources.tables import ParquetTable
from tapeworks.streaming.runtime import start_batches
from tests.comparison import rows_of
from tests.made_up import create_dataframe, trade

SCHEMA = "id bigint, value string, day date"
MONDAY = date(2024, 12, 30)
TUESDAY = date(2024, 12, 31)
WRITE_ERRORS = (Py4JJavaError, PySparkException)


@pytest.fixture
def table(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "table"), SCHEMA, "day")
    table.append(
        create_dataframe(
            spark, [(1, "a", MONDAY), (2, "b", TUESDAY), (3, "c", None)], SCHEMA
        )
    )
    return table


def inject_write_failure(df):
    return df.withColumn(
        "value",
        when(spark_partition_id() >= 0, raise_error("disk full")).cast("string"),
    )


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    df = ParquetTable(spark, str(tmp_path / "new"), SCHEMA, "day").read()
    assert (df.columns, df.count()) == (["id", "value", "day"], 0)


def test_replace_clears_partitions_without_new_rows(spark, table):
    table.replace(create_dataframe(spark, [(4, "d", TUESDAY)], SCHEMA))
    assert (
        rows_of(table.read())
        == rows_of(spark.read.parquet(table.path))
        == [(4, "d", TUESDAY)]
    )


def test_failed_replace_preserves_existing_rows(spark, table):
    with pytest.raises(WRITE_ERRORS, match="disk full"):
        table.replace(inject_write_failure(table.read()))
    assert table.read().count() == 3


def test_upsert_rewrites_only_affected_partitions(spark, table):
    monday_files = table.read(["2024-12-30"]).inputFiles()
    for _ in range(2):
        table.upsert(
            create_dataframe(
                spark, [(2, "changed", TUESDAY), (5, "new", TUESDAY)], SCHEMA
            ),
            ["id"],
        )
    assert rows_of(table.read().drop("day")) == [
        (1, "a"),
        (2, "changed"),
        (3, "c"),
        (5, "new"),
    ]
    assert table.read(["2024-12-30"]).inputFiles() == monday_files


def test_upsert_recovers_from_crash_between_delete_and_rename(
    spark, table, monkeypatch
):
    def delete_partition_then_fail(self, _df, _partitions):
        shutil.rmtree(f"{self.path}/day={TUESDAY}")
        raise OSError("power cut")

    new_row_df = create_dataframe(spark, [(5, "new", TUESDAY)], SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(ParquetTable, "replace", delete_partition_then_fail)
        table.upsert(new_row_df, ["id"])
    table.upsert(new_row_df, ["id"])
    table.upsert(create_dataframe(spark, [(5, "newer", TUESDAY)], SCHEMA), ["id"])
    table.recover()
    assert rows_of(spark.read.parquet(table.path).drop("day")) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (5, "newer"),
    ]

    shutil.rmtree(f"{table.path}/day={TUESDAY}")
    table.recover()
    assert (
        str(TUESDAY) not in table.partitions()
    ), "a partition expired on purpose must stay away"


def test_compaction_preserves_rows_in_one_sorted_file(spark, table):
    table.append(
        create_dataframe(
            spark, [(9, "z", TUESDAY), (0, "y", TUESDAY), (0, "y", TUESDAY)], SCHEMA
        ).repartition(3)
    )
    rows_before = rows_of(table.read())
    table.compact([str(TUESDAY), "2030-01-01"], order=["id"])
    tuesday_df = table.read([str(TUESDAY)])
    assert rows_of(table.read()) == rows_before
    assert len(tuesday_df.inputFiles()) == 1 and [
        row.id for row in tuesday_df.collect()
    ] == [0, 0, 2, 9]


def test_multi_file_compaction_sorts_within_and_across_files(spark, table):
    unsorted_df = spark.range(20_000, numPartitions=7).select(
        xxhash64("id").alias("id"), lit("v").alias("value")
    )
    table.append(unsorted_df.withColumn("day", lit(TUESDAY)))
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table.compact([str(TUESDAY)], order=["id"])
    ids_per_file = sorted(
        pq.read_table(file)["id"].to_pylist()
        for file in Path(table.path).glob(f"day={TUESDAY}/*.parquet")
    )
    ids = [value for file_ids in ids_per_file for value in file_ids]
    assert len(ids_per_file) > 1 and len(ids) == 20_001 and ids == sorted(ids)


def test_change_log_appends_only_changes_and_compacts_to_current_rows(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path), SCHEMA, "day", ["id"])
    log.upsert(
        create_dataframe(spark, [(n, "old", MONDAY) for n in range(100)], SCHEMA)
    )
    changes_df = create_dataframe(
        spark,
        [(0, None, MONDAY, True), (1, "new", MONDAY, False)],
        f"{SCHEMA}, is_deleted boolean",
    )
    for _ in range(2):
        ChangeLog(spark, str(tmp_path), SCHEMA, "day", ["id"]).upsert(changes_df)
    expected = [(1, "new", MONDAY), *((n, "old", MONDAY) for n in range(2, 100))]
    assert rows_of(log.read()) == expected and log.files.read().count() == 104
    assert rows_of(log.matching(changes_df)) == expected[:1]
    log.compact([str(MONDAY)])
    assert rows_of(log.read()) == expected and log.files.read().count() == 99


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark) as store:
        table_dir = Path(urlparse(store(spark.range(3)).inputFiles()[0]).path).parent
        assert table_dir.exists()
    assert not table_dir.exists()


def test_schema_evolution_keeps_added_columns_after_narrower_writes(spark, table):
    table.append(
        create_dataframe(spark, [(4, "d", TUESDAY, 9)], f"{SCHEMA}, extra int")
    )
    table.upsert(create_dataframe(spark, [(2, "changed", TUESDAY)], SCHEMA), ["id"])
    reopened_table = ParquetTable(spark, table.path, SCHEMA, "day")
    assert rows_of(reopened_table.read().select("id", "extra")) == [
        (1, None),
        (2, None),
        (3, None),
        (4, 9),
    ]


def test_append_rejects_column_type_change(spark, table):
    with pytest.raises(ValueError, match="stores value as string"):
        table.append(
            create_dataframe(
                spark, [(4, 1.5, MONDAY)], "id bigint, value double, day date"
            )
        )


def test_failed_snapshot_write_preserves_previous_version(spark, tmp_path):
    snapshots = SnapshotTable(spark, str(tmp_path), "value string")
    snapshots.write(create_dataframe(spark, [("first",)], "value string"))
    with pytest.raises(WRITE_ERRORS, match="disk full"):
        snapshots.write(inject_write_failure(snapshots.read()))
    assert rows_of(snapshots.read()) == [("first",)]
    snapshots.write(snapshots.read().select(upper("value").alias("value")))
    assert rows_of(snapshots.read()) == [("FIRST",)]


def test_snapshot_writer_expires_only_its_own_versions(spark, tmp_path):
    df = create_dataframe(spark, [("x",)], "value string")
    SnapshotTable(spark, str(tmp_path), "value string").write(df)
    second_writer = SnapshotTable(spark, str(tmp_path), "value string", versions_kept=1)
    for _ in range(3):
        second_writer.write(df)
    assert sorted(int(path.name[-3:]) for path in tmp_path.iterdir()) == [0, 3]


def test_create_child_fails_if_directory_exists(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).create_child("theirs")


def test_scratch_tables_are_written_under_checkpoint_dir(spark, tmp_path):
    with scoped_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with scoped_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
    assert (
        Path(spark.conf.get("spark.checkpoint.dir"))
        in Path(scratch_path(spark, "any")).parents
    )


def test_stream_table_reads_directory_without_changing_session_conf(
    spark, feed, tmp_path
):
    feed.deliver(trade(1, 0))
    feed.deliver(trade(2, 0))
    original_conf = spark.conf.getAll
    batch_counts = []
    stream_df = stream_table(spark, str(tmp_path), "stream_records")
    checkpoint = str(tmp_path / "checkpoint")
    start_batches(
        stream_df,
        lambda batch_df, _: batch_counts.append(batch_df.count()),
        checkpoint,
        None,
    ).awaitTermination()
    assert batch_counts == [2]
    assert spark.conf.getAll == original_conf


def test_concurrent_writes_finish_before_error_is_raised(spark, table, tmp_path):
    other_table = ParquetTable(spark, str(tmp_path / "other"), SCHEMA, "day")
    original_conf = spark.conf.getAll
    with pytest.raises(WRITE_ERRORS, match="disk full"):
        write_concurrently(
            spark,
            lambda: table.replace(inject_write_failure(table.read())),
            lambda: other_table.append(table.read()),
        )
    assert rows_of(other_table.read()) == rows_of(table.read()) != []
    assert spark.conf.getAll == original_conf
