"""Tests that WARC archives round-trip at any split size. All pages and corrupt records are synthetic."""

import gzip
import io
import random
from datetime import datetime, timezone

import pytest
from pyspark.errors import PythonException

from tapeworks.llm.warc import extract_pages, read_warc, write_warc
from tapeworks.llm.warc_format import (
    DamagedArchiveError,
    encode_record,
    records_starting_in,
)
from tests.comparison import rows_of
from tests.llm.corpora import (
    EPIC,
    PAGES_SCHEMA,
    STORY,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import create_dataframe


def encode_gzip_member(block: bytes, level: int = 6) -> bytes:
    return encode_record({"WARC-Type": "resource"}, block, level)


def read_in_ranges(archive: bytes, split_size: int) -> list[bytes]:
    size = len(archive)
    ranges = (
        (start, min(start + split_size, size)) for start in range(0, size, split_size)
    )
    return [
        record.block
        for byte_range in ranges
        for record in records_starting_in(io.BytesIO(archive), size, *byte_range)
    ]


@pytest.mark.parametrize("split", [1, 2, 61, 1000, 10**6])
def test_reads_each_record_once_when_payloads_resemble_records(split):
    nested_archive = encode_gzip_member(b"inner") + encode_gzip_member(b"archive")
    random_bytes = random.Random(1).randbytes(300)
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        gzip.compress(b"WARC/1.1 or not"),
        nested_archive,
        b"\r\n\r\n",
        random_bytes,
    ]
    archive = b"".join(
        encode_gzip_member(block, level) for level in (0, 6) for block in blocks
    )
    assert read_in_ranges(archive, split) == blocks * 2


def test_does_not_yield_records_from_large_nested_archive():
    rng = random.Random(2)
    blocks = [
        b"first",
        b"".join(encode_gzip_member(rng.randbytes(3000)) for _ in range(70)),
        b"last",
    ]
    assert (
        read_in_ranges(
            b"".join(encode_gzip_member(block, 0) for block in blocks), 20_000
        )
        == blocks
    )


@pytest.mark.parametrize("split", [9000, 100_000, 10**6])
def test_detects_corruption_in_any_record(split):
    rng = random.Random(3)
    members = [encode_gzip_member(rng.randbytes(20_000)) for _ in range(12)]
    for index, member in enumerate(members):
        for corrupt_member in (
            b"\x00" + member[1:],
            member[:-9],
            member + b"stray bytes",
        ):
            with pytest.raises(DamagedArchiveError):
                read_in_ranges(
                    b"".join([*members[:index], corrupt_member, *members[index + 1 :]]),
                    split,
                )


def test_pages_round_trip_at_any_split_size(spark, tmp_path):
    pages = [
        (n, f"https://example.org/{n}", generate_text(n % 150, 40 + n % 150))
        for n in range(200)
    ]
    archive_dir = tmp_path / "an archive"
    files_df = write_warc(
        create_dataframe(spark, pages, PAGES_SCHEMA),
        str(archive_dir),
        captured_at=datetime(2025, 1, 2, tzinfo=timezone.utc),
    )
    assert sum(row.bytes for row in files_df.collect()) == sum(
        path.stat().st_size for path in archive_dir.iterdir()
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.iterdir()
    )
    assert (
        decompressed.startswith(b"WARC/1.1\r\n")
        and decompressed.count(b"WARC-Date: 2025-01-02T00:00:00Z\r\n") == 200
    )

    expected = [
        (n, url, html.encode(), None) if n < 150 else (n, url, b"", n - 150)
        for n, url, html in pages
    ]
    for split_size in (7001, 1 << 20):
        result_df = extract_pages(read_warc(spark, str(archive_dir), split_size))
        assert (
            rows_of(result_df.select("page_id", "url", "payload", "refers_to"))
            == expected
        )


def test_reads_third_party_archive_and_reports_corrupt_file_name(spark, tmp_path):
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    headers = {"warc-type": "warcinfo", "Note": "two\r\n lines"}
    (tmp_path / "theirs.warc.gz").write_bytes(encode_record(headers, b"x", 9))
    (record,) = read_warc(spark, str(tmp_path)).collect()
    assert (
        record.offset,
        record.headers["note"],
        record.http_headers,
        record.payload,
    ) == (0, "two lines", {}, b"x")
    (tmp_path / "cut.warc.gz").write_bytes(encode_gzip_member(b"block")[:-3])
    with pytest.raises(
        PythonException, match="cut.warc.gz: no whole WARC record at byte 0"
    ):
        read_warc(spark, str(tmp_path)).collect()


def test_rejects_existing_output_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_warc(create_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path))


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (-1, "a\r\nb é", STORY),
        (-1, "a\r\nb é", STORY),
        (2, None, STORY),
        (3, "", None),
        (4, "u", ""),
    ]
    pages_df = with_conflicting_columns(
        create_dataframe(
            spark, [*rows, (5, "u", EPIC), (5, "u", ""), (None, "u", "x")], PAGES_SCHEMA
        )
    )
    write_warc(pages_df, str(tmp_path / "archive"))
    result_df = extract_pages(read_warc(spark, str(tmp_path / "archive"), 200_000))
    assert rows_of(
        result_df.select("page_id", "url", "payload_bytes", "record_type", "refers_to")
    ) == [
        (-1, "a%0D%0Ab%20%C3%A9", len(STORY.encode()), "response", None),
        (2, "urn:tapeworks:page:2", len(STORY.encode()), "revisit", -1),
        (3, "urn:tapeworks:page:3", 0, "response", None),
        (4, "u", 0, "response", None),
        (5, "u", len(EPIC.encode()), "response", None),
    ]


def test_handles_empty_input(spark, tmp_path):
    assert (
        write_warc(
            create_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path / "archive")
        ).collect()
        == []
    )
    assert read_warc(spark, str(tmp_path / "archive")).collect() == []
