"""Tests that the duplicate lookup prunes date partitions without missing duplicates, even after the table changes."""

import random
from datetime import date, timedelta
from pathlib import Path

import pytest

from tapeworks.sources.id_ranges import find_duplicate_candidates
from tapeworks.sources.tables import ParquetTable
from tests.comparison import rows_of
from tests.made_up import create_dataframe

SCHEMA = "symbol string, trade_id bigint, event_date date"


def day(number: int) -> date:
    return date(2025, 1, 1) + timedelta(days=number - 1)


@pytest.fixture
def facts(spark, tmp_path):
    """Create a fact table with six daily partitions and two symbols whose trade IDs grow at very different rates."""
    table = ParquetTable(spark, str(tmp_path / "facts"), SCHEMA, "event_date")
    id_steps = {"BUSY": 1_000_000, "QUIET": 10}
    rows = [
        (symbol, n * step + offset, day(n))
        for symbol, step in id_steps.items()
        for n in range(1, 7)
        for offset in (0, 5)
    ]
    table.append(create_dataframe(spark, rows, SCHEMA).coalesce(1))
    return table


def get_scanned_days(facts, *incoming_rows) -> set[int]:
    files = find_duplicate_candidates(
        facts, create_dataframe(facts.spark, incoming_rows, SCHEMA)
    ).inputFiles()
    return {int(Path(file).parent.name[-2:]) for file in files}


def test_scans_only_partitions_with_matching_date_or_id_range(spark, facts):
    assert get_scanned_days(
        facts, ("BUSY", 6_000_009, day(6)), ("QUIET", 70, day(7)), ("NEW", 10, day(7))
    ) == {6}
    assert get_scanned_days(facts, ("QUIET", 25, day(6))) == {2, 6}
    assert spark.read.parquet(facts.path).count() == 24


def test_old_resent_trade_adds_only_its_own_partition_to_scan(facts):
    assert get_scanned_days(
        facts, ("QUIET", 15, day(6)), ("QUIET", 66, day(6)), ("QUIET", 67, day(6))
    ) == {1, 6}
    assert get_scanned_days(
        facts, ("BUSY", 2_000_000, day(2)), ("BUSY", 6_000_009, day(6))
    ) == {2, 6}


def test_unchanged_partitions_are_indexed_once(facts):
    get_scanned_days(facts, ("QUIET", 70, day(7)))
    index_files = set(Path(facts.path, "_id_ranges").rglob("*.parquet"))
    get_scanned_days(facts, ("QUIET", 71, day(7)))
    assert len(index_files) == 6 and index_files == set(
        Path(facts.path, "_id_ranges").rglob("*.parquet")
    )


def test_scans_partitions_modified_after_indexing(spark, facts):
    incoming_row = ("QUIET", 99, day(9))
    assert get_scanned_days(facts, incoming_row) == set()
    facts.append(create_dataframe(spark, [("QUIET", 99, day(1))], SCHEMA))
    facts.replace_partitions(create_dataframe(spark, [("QUIET", 99, day(3))], SCHEMA))
    assert get_scanned_days(facts, incoming_row) == {1, 3}


def test_finds_all_duplicates_when_ids_are_unordered(spark, tmp_path):
    rng = random.Random(12)
    ids = [None, -(2**63), 2**63 - 1, *range(40)]
    stored_rows = [
        (rng.choice("ABC"), rng.choice(ids), rng.choice([None, *map(day, range(12))]))
        for _ in range(60)
    ]
    facts = ParquetTable(spark, str(tmp_path), SCHEMA, "event_date")
    facts.append(create_dataframe(spark, stored_rows, SCHEMA).coalesce(1))
    for _ in range(3):
        keys = {row[:2] for row in rng.sample(stored_rows, 2) if row[1] is not None}
        candidates = rows_of(
            find_duplicate_candidates(
                facts,
                create_dataframe(spark, [(*key, day(20)) for key in keys], SCHEMA),
            )
        )
        assert [row for row in candidates if row[:2] in keys] == rows_of(
            row for row in stored_rows if row[:2] in keys
        )
