"""Write web pages as compressed WARC archives, and read archives of any size in byte-range splits.

Tasks access the files through Arrow file systems: a shared mount, HDFS, S3 or Google Cloud Storage.
"""

import hashlib
import io
import math
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    regexp_extract,
    regexp_substr,
    sequence,
    sha2,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tapeworks.llm.documents import deduplicate_by_id
from tapeworks.llm.text import null_to_empty
from tapeworks.llm.warc_format import (
    DamagedArchiveError,
    Record,
    decode_message,
    encode_message,
    encode_record,
    records_starting_in,
)
from tapeworks.operators.relational import salted_join
from tapeworks.sources.files import OwnedFolder
from tapeworks.sources.scratch import materialize

_RECORD_ID_TEMPLATE = "<urn:tapeworks:page:{}>"
# The profile that the WARC standard defines for a revisit with an unchanged payload.
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    compression_level: int = 4,
) -> DataFrame:
    """Write ``(page_id, url, html)`` rows to a new folder and return ``(file, records, bytes)`` per WARC file.

    The payload is the full HTML in UTF-8, or empty for null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest id is a response and the others are revisits that
    refer to it. Files are renamed into place once complete, and a retried task overwrites its own output.

    A null or empty URL falls back to the record id, and invalid URI characters are percent-encoded. Rows
    with a null id are dropped and the rest are deduplicated by id. Other columns are ignored. Empty input
    produces an empty folder.
    """
    output_dir = OwnedFolder(pages.sparkSession, folder).qualified()
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id", "html")
    payloads = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (page.as_py() for batch in batches for page in batch.to_struct_array())
        gzip_members = (
            encode_record(*_build_page_record(date=date, **row), compression_level)
            for row in rows
        )
        if first := next(gzip_members, None):
            yield pa.RecordBatch.from_pylist(
                [_write_file(output_dir, chain([first], gzip_members))]
            )

    records = payloads.join(
        _find_revisits(payloads, min_revisit_bytes), "page_id", "left"
    ).sortWithinPartitions("page_id")
    return materialize(
        records.mapInArrow(write_partition, "file string, records bigint, bytes bigint")
    )


def read_warc(spark: SparkSession, path: str, split_bytes: int = 16 << 20) -> DataFrame:
    """Read ``(file, offset, headers, http_headers, payload)`` from all ``*.warc.gz`` records under ``path``.

    Files are divided into splits of ``split_bytes`` without an index. Each task scans its split for the gzip
    magic bytes, syncs to the first offset that decodes as records, and reads those that start in the split.
    Header names are lowercased. For non-HTTP records, the entire block is the payload. Empty files and
    folders produce no rows, and a corrupt file fails the job rather than silently dropping records.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup="true"
    )
    files = materialize(
        reader.load(path).select("path", "length").where(col("length") > 0)
    )
    num_tasks = math.ceil((files.agg(F.sum("length")).first()[0] or 0) / split_bytes)
    return (
        files.withColumn(
            "start", explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
        )
        .withColumn("stop", least(col("start") + split_bytes, "length"))
        .repartition(max(num_tasks, spark.sparkContext.defaultParallelism))
        .mapInArrow(_read_ranges, from_arrow_schema(_RECORD_SCHEMA))
    )


def extract_pages(records: DataFrame) -> DataFrame:
    """Select the response and revisit records from :func:`read_warc` and extract their fields as columns.

    ``payload_bytes`` and ``payload_digest`` (SHA-256) describe the full payload. They are computed for a
    response and read from the headers for a revisit, whose own ``payload`` is empty. ``page_id`` and
    ``refers_to`` are null for archives not written by :func:`write_warc`.
    """
    headers = col("headers")
    is_response = headers["warc-type"] == "response"
    declared_bytes = col("http_headers")["content-length"].try_cast("bigint")
    declared_digest = regexp_substr(
        headers["warc-payload-digest"], lit("(?<=^sha256:)[0-9a-f]{64}$")
    )
    return records.where(headers["warc-type"].isin("response", "revisit")).select(
        _parse_page_id(headers["warc-record-id"]).alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        "payload",
        when(is_response, octet_length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        when(is_response, sha2("payload", 256))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        _parse_page_id(headers["warc-refers-to"]).alias("refers_to"),
    )


def _parse_page_id(record_id: Column) -> Column:
    return regexp_extract(
        record_id, _RECORD_ID_TEMPLATE.format(r"(-?\d+)"), 1
    ).try_cast("bigint")


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``(page_id, refers_to)`` for each page that duplicates the payload of a page with a smaller id."""
    large_payloads = payloads.where(octet_length("payload") >= min_bytes)
    digests = materialize(
        large_payloads.select("page_id", sha2("payload", 256).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), count("*").alias("copies")
    )
    duplicates = salted_join(
        digests, materialize(groups.where(col("copies") > 1)), ["digest"], "copies"
    )
    return materialize(
        duplicates.where(col("page_id") != col("refers_to")).select(
            "page_id", "refers_to"
        )
    )


def _build_page_record(
    page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str
) -> tuple[dict, bytes]:
    record_id = _RECORD_ID_TEMPLATE.format(page_id)
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or record_id.strip("<>"), safe=_URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        headers |= {
            "WARC-Profile": _SAME_PAYLOAD_PROFILE,
            "WARC-Refers-To": _RECORD_ID_TEMPLATE.format(refers_to),
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return headers, encode_message(
        "HTTP/1.1 200 OK", http_headers, payload if refers_to is None else b""
    )


def _write_file(folder: str, gzip_members: Iterator[bytes]) -> dict:
    task_context = TaskContext.get()
    file_system, fs_path = _resolve_hadoop_path(folder)
    name = f"part-{task_context.partitionId():06}.warc.gz"
    temp_path = f"{fs_path}/_attempt-{task_context.taskAttemptId()}"
    record_count = bytes_written = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as output:
        for member in gzip_members:
            record_count, bytes_written = (
                record_count + 1,
                bytes_written + output.write(member),
            )
    file_system.move(temp_path, f"{fs_path}/{name}")
    return {"file": f"{folder}/{name}", "records": record_count, "bytes": bytes_written}


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        for record in _read_range(**split):
            rows.append(_record_to_row(split["path"], record))
            buffered_bytes += len(record.block) + record.end - record.offset
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_range(path: str, length: int, start: int, stop: int) -> Iterator[Record]:
    file_system, fs_path = _resolve_hadoop_path(path)
    with io.BufferedReader(
        file_system.open_input_file(fs_path), _BUFFER_BYTES
    ) as archive:
        try:
            yield from records_starting_in(archive, length, start, stop)
        except DamagedArchiveError as error:
            raise DamagedArchiveError(f"{path}: {error}") from error


def _record_to_row(path: str, record: Record) -> dict:
    is_http = record.headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        decode_message(record.block) if is_http else ({}, record.block)
    )
    return dict(
        zip(
            _RECORD_SCHEMA.names,
            (path, record.offset, record.headers, http_headers, payload),
            strict=True,
        )
    )


def _resolve_hadoop_path(hadoop_path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop path, which is unescaped and uses ``s3a`` for S3."""
    scheme, _, rest = hadoop_path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
