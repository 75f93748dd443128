"""Tests for registering tables in the catalog once and reading them by name from another session."""

from pathlib import Path

from tapeworks.functions.times import DAY
from tapeworks.plans.catalog import register_tables
from tapeworks.plans.refresh import land_then_refresh
from tapeworks.plans.warehouse import Warehouse
from tapeworks.sources.archive import write_line_framing_marker, read_raw_table
from tapeworks.sources.datasets import restore_archive
from tests.comparison import assert_same_rows, rows_of
from tests.made_up import at, trade


def test_reader_session_sees_partitions_loaded_after_first_read(spark, feed, tmp_path):
    archive = str(tmp_path / "an archive")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    write_line_framing_marker(spark, archive)
    register_tables(spark, "growing", archive, warehouse)
    reader_session = spark.newSession()

    def get_row_counts() -> list[int]:
        table_names = ("raw", "staging", "facts", "summary", "quarantine")
        return [reader_session.table(f"growing.{name}").count() for name in table_names]

    assert get_row_counts() == [0] * 5
    for day in (1, 40):
        feed.deliver(trade(day, day * DAY), trade(0, day * DAY, "n/a"))
        land_then_refresh(
            feed.stream(),
            archive,
            str(tmp_path / "checkpoint"),
            warehouse,
            as_of=at(day * DAY),
        )
    assert get_row_counts() == [4, 1, 2, 2, 2]
    assert_same_rows(reader_session.table("growing.facts"), warehouse.facts.read())
    assert rows_of(
        reader_session.sql("SELECT t FROM growing.raw WHERE month = '02' AND p = '10'")
    ) == [(40,)]

    original_files = set(Path(tmp_path).rglob("*"))
    register_tables(spark, "growing", archive, warehouse)
    assert set(Path(tmp_path).rglob("*")) == original_files


def test_registered_raw_table_matches_direct_read(spark, odd_data, tmp_path):
    archive = restore_archive(spark, odd_data)
    register_tables(spark, "delivered", archive, Warehouse(spark, str(tmp_path)))
    catalog_df = spark.newSession().table("delivered.raw")
    direct_df = read_raw_table(spark, archive)
    assert catalog_df.dtypes == direct_df.dtypes
    assert_same_rows(catalog_df, direct_df)
