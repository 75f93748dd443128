"""Tests for landing, reading and compacting the raw archive. The malformed payloads are synthetic."""

import os
from codecs import BOM_UTF8
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tapeworks.functions.times import DAY, HOUR
from tapeworks.plans.compaction import compact_archive
from tapeworks.queries.ingest import compact_raw_archive
from tapeworks.queries.sql import load_shared_subquery
from tapeworks.sources.archive import (
    Framing,
    read_lines,
    read_objects,
    read_raw_table,
    register_raw_table,
)
from tapeworks.sources.files import Folder
from tapeworks.streaming.landing import (
    read_errors,
    read_good_records,
    start_landing,
    start_routing,
)
from tests.comparison import assert_same_rows, rows_of, run_sql
from tests.made_up import BASE_TIME_MS, at


def write_archive_file(archive: Path, hour: int, name: str, text: str) -> None:
    partition_dir = archive / f"{at(hour * HOUR):year=%Y/month=%m/day=%d/hour=%H}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / name).write_text(text)


def test_landing_preserves_raw_bytes_across_restarts(spark, feed, tmp_path):
    archive = tmp_path / "archive"
    for batch in (
        [
            (1, b"\xff\xfe not UTF-8", "k", at(-1)),
            (2, b"", "k", at(0)),
            (3, b"a\r\nb", "k", at(0)),
        ],
        [(4, b"", "k", at(1))],
        [(5, BOM_UTF8 + b"{}", "k", at(HOUR)), (6, BOM_UTF8 + b"{}", "k", at(HOUR))],
        [],
    ):
        feed.deliver_rows(batch)
        start_landing(
            feed.stream(), str(archive), str(tmp_path / "checkpoint"), every=None
        ).awaitTermination()
    write_archive_file(
        next(archive.glob("_landing/journal/*")) / "batch-9-failed",
        0,
        "part-0",
        "never committed",
    )

    def read_landed_lines(hours=None):
        return read_lines(spark, str(archive), hours).select(
            col("line").cast("binary"), "day", "hour"
        )

    hour_zero_rows = [(b"", "01", "00"), (b"", "01", "00"), (b"a  b", "01", "00")]
    assert_same_rows(
        read_landed_lines(),
        [
            *hour_zero_rows,
            (b"\xff\xfe not UTF-8", "31", "23"),
            *[(BOM_UTF8 + b"{}", "01", "01")] * 2,
        ],
    )
    assert_same_rows(read_landed_lines((at(0), at(HOUR))), hour_zero_rows)


@pytest.mark.parametrize("moved", ["none", "day=01", "day=*"])
def test_batch_interrupted_during_file_move_lands_exactly_once(
    spark, feed, tmp_path, monkeypatch, moved
):
    archive = str(tmp_path / "archive")
    original_hand_over = Folder.hand_over

    def run_landing():
        start_landing(
            feed.stream(), archive, str(tmp_path / "checkpoint"), every=None
        ).awaitTermination()

    def move_then_fail(self, pattern, target):
        original_hand_over(self, pattern.replace("day=*", moved), target)
        raise OSError("power cut")

    feed.deliver_rows([(1, b"a", "k", at(0)), (2, b"b", "k", at(DAY))])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Folder, "hand_over", move_then_fail)
        run_landing()
    run_landing()
    assert rows_of(read_lines(spark, archive).select("line")) == [("a",), ("b",)]
    (input_file,) = read_lines(spark, archive, (at(DAY), at(2 * DAY))).inputFiles()
    assert "/archive/year=2025/month=01/day=02/hour=00/part-" in input_file


def test_landing_with_new_checkpoint_appends_to_archive(spark, feed, tmp_path):
    feed.deliver_rows([(1, b"a", "k", at(0))])
    for checkpoint in ("first", "second"):
        start_landing(
            feed.stream(), str(tmp_path / "archive"), str(tmp_path / checkpoint), None
        ).awaitTermination()
    assert read_lines(spark, str(tmp_path / "archive")).count() == 2


def test_compacting_landed_archive_preserves_messages(spark, feed, tmp_path):
    archive = str(tmp_path / "archive")
    target = str(tmp_path / "target")
    payloads = [b'{"s":"A"}{"s":"B"}', b'{"s":"C","note":"} {"}', b"", b" \xff "]
    feed.deliver_rows(
        (sequence_number, payload, "k", at(0))
        for sequence_number, payload in enumerate(payloads)
    )
    start_landing(
        feed.stream(), archive, str(tmp_path / "checkpoint"), every=None
    ).awaitTermination()
    compact_archive(spark, archive, target)
    for path in (archive, target):
        assert rows_of(read_raw_table(spark, path).select("s")) == [
            (None,),
            ("A",),
            ("C",),
        ]
        assert_same_rows(
            read_lines(spark, path).select(col("line").cast("binary")), zip(payloads)
        )
    assert ("B",) in rows_of(
        read_raw_table(spark, target, framing=Framing.JOINED).select("s")
    )


def test_routing_writes_each_record_to_one_route_across_restarts(spark, feed, tmp_path):
    output = tmp_path / "routed"
    for batch in (
        [(1, b"{}", "k", at(0)), (2, b"{", "k", at(0))],
        [(3, b'{"p":"n/a"}', "k", at(HOUR))],
    ):
        feed.deliver_rows(batch)
        start_routing(
            feed.stream(), str(output), str(tmp_path / "checkpoint"), every=None
        ).awaitTermination()

    errors_df = read_errors(spark, str(output)).select(
        "sequence_number", "error_type", "hour"
    )
    assert rows_of(errors_df) == [(2, "malformed_json", "00"), (3, "bad_number", "01")]
    assert rows_of(
        read_good_records(spark, str(output)).select("sequence_number", "data")
    ) == [(1, b"{}")]
    assert (
        output / "route=errors/year=2025/month=01/day=01/hour=01/error_type=bad_number"
    ).is_dir()


def test_hour_range_prunes_other_partitions(spark, tmp_path):
    for hour in (-27, -26, -25, -24, -1, 0, 1, 2):
        write_archive_file(tmp_path, hour, "file", f'{{"t":{hour}}}')
    raw_df = read_raw_table(spark, str(tmp_path), (at(-26.5 * HOUR), at(2 * HOUR)))
    assert [t for (t,) in rows_of(raw_df.select("t"))] == [-26, -25, -24, -1, 0, 1]
    assert len(raw_df.inputFiles()) == 6
    assert read_raw_table(spark, str(tmp_path), (at(5 * HOUR), at(99 * HOUR))).isEmpty()


def test_arrival_time_is_clamped_to_partition_hour(spark, tmp_path):
    write_archive_file(tmp_path, 0, "file", "{}")
    assert rows_of(read_lines(spark, str(tmp_path)).select("arrival_ts")) == [
        (at(HOUR - 0.001),)
    ]
    os.utime(next(tmp_path.rglob("file")), (BASE_TIME_MS / 1000 + 5,) * 2)
    assert rows_of(read_lines(spark, str(tmp_path)).select("arrival_ts")) == [
        (at(5000),)
    ]


def test_archive_without_files_reads_as_empty(spark, feed, tmp_path):
    streamed_archive = tmp_path / "streamed"
    delivered_archive = tmp_path / "delivered"
    start_landing(
        feed.stream(), str(streamed_archive), str(tmp_path / "checkpoint"), every=None
    ).awaitTermination()
    (delivered_archive / "year=2025/month=01/day=01/hour=00").mkdir(parents=True)
    for archive in (streamed_archive, delivered_archive):
        assert read_raw_table(spark, str(archive)).isEmpty()
        assert read_raw_table(spark, str(archive), (at(0), at(HOUR))).isEmpty()
        assert compact_archive(spark, str(archive), str(tmp_path / "target")).isEmpty()


def test_missing_archive_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_raw_table(spark, str(tmp_path / "mistyped"), (at(0), at(HOUR)))


def test_sql_discovers_new_partitions_without_registration(spark, tmp_path):
    write_archive_file(tmp_path, 0, "file", '{"t":1}{"t":2}')
    assert register_raw_table(spark, str(tmp_path), "landed").count() == 2
    write_archive_file(tmp_path, 30, "file", '{"t":3}')
    spark.sql("REFRESH TABLE landed")
    assert rows_of(spark.sql("SELECT t, day, hour FROM landed WHERE t > 1")) == [
        (2, "01", "00"),
        (3, "02", "06"),
    ]


def test_object_key_is_relative_file_path(spark, tmp_path):
    write_archive_file(tmp_path / "a bucket", 0, "one+two three", "body")
    objects_df = read_objects(spark, str(tmp_path / "a bucket")).select(
        "object_key", "body"
    )
    assert rows_of(objects_df) == [
        ("year=2025/month=01/day=01/hour=00/one+two three", "body")
    ]


def test_compaction_is_idempotent_and_leaves_source_unchanged(spark, tmp_path):
    source = tmp_path / "source"
    target = str(tmp_path / "target")
    for index in range(5):
        write_archive_file(
            source, 0, f"file-{index}", f'{{"t":{index}}}{{"t":{index}}}\r\n {{"cut'
        )
    write_archive_file(source, 1, "blank", " \n")
    original_files = {
        path: path.read_bytes() for path in source.rglob("*") if path.is_file()
    }

    for _ in range(2):
        report_df = compact_archive(spark, str(source), target).drop(
            "year", "month", "day"
        )
        assert rows_of(report_df) == [("00", 5, 15, 95, 1), ("01", 1, 0, 0, 0)]
    assert_same_rows(read_raw_table(spark, target), read_raw_table(spark, str(source)))
    assert original_files == {
        path: path.read_bytes() for path in source.rglob("*") if path.is_file()
    }


def test_compacting_hour_range_preserves_other_partitions(spark, tmp_path):
    source = tmp_path / "source"
    target = str(tmp_path / "target")
    for hour in (-1, 0, 1):
        write_archive_file(source, hour, "file", f'{{"t":{hour}}}')
    for hour in (-1, 1):
        report_df = compact_archive(
            spark, str(source), target, (at(hour * HOUR), at((hour + 1) * HOUR))
        )
        assert rows_of(report_df.select("source_files", "line_count")) == [(1, 1)]
    assert rows_of(read_raw_table(spark, target).select("t")) == [(-1,), (1,)]


@pytest.mark.parametrize(
    "target", ["source", "source/inside", "source/../source/", "."]
)
def test_compaction_rejects_target_overlapping_source(spark, tmp_path, target):
    with pytest.raises(ValueError, match="overlap"):
        compact_archive(spark, str(tmp_path / "source"), f"{tmp_path}/{target}")


def test_compaction_report_reconciles_with_source_payloads(spark, odd_data):
    report_rows = compact_raw_archive(spark, odd_data).collect()
    expected_sql = f"""
        SELECT files.year, files.month, files.day, files.hour, count(DISTINCT object_key),
               count(payload), CAST(coalesce(sum(strlen(payload)), 0) AS BIGINT)
        FROM ({load_shared_subquery("archive_files")}) AS files
        LEFT JOIN ({load_shared_subquery("archive_pieces")}) USING (object_key)
        WHERE files.is_trade_file GROUP BY ALL"""
    assert_same_rows([row[:-1] for row in report_rows], run_sql(odd_data, expected_sql))
    assert all(
        min(row.line_count, 1) <= row.output_files <= row.source_files
        for row in report_rows
    )
