"""Find hashes that occur in more than one document, for inputs with roughly one hash per word.

One row per hash would make the shuffle several times larger than the text. Hashes are instead
shuffled as packed arrays, one row per document batch and hash bucket. The map and reduce sides apply
the same reduction: an occurrence is resolved as soon as its key is seen in a document with a smaller
id. This limits skew, because a hot key reaches its bucket from only one document per batch.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, shiftright

from tapeworks.llm.word_arrays import mix64, run_bounds, slice_batches

# Sizes are upper bounds; typical prose reaches about a third of them.
KEYS_PER_BUCKET = 4_000_000

_MERGE_BATCH_KEYS = 500_000
_MATCHES_PER_BATCH = 50_000
# Occurrence states: the key has been seen in no other document, only in later ones, or in an earlier one.
_ALONE, _FIRST, _LATER = 0, 1, 2
_FIELDS = {"key": np.uint64, "doc_id": np.int64, "position": np.int32, "state": np.int8}
_PACKED_SCHEMA = ", ".join(["bucket int", *(f"{name} binary" for name in _FIELDS)])
_MATCHES_SCHEMA = "doc_id bigint, is_first boolean, key bigint, position int"

_Columns = dict[str, np.ndarray]


class Occurrences(NamedTuple):
    """Key occurrences in documents. ``route`` hashes the same words as ``key`` and determines the bucket."""

    key: np.ndarray
    route: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray


def word_count_upper_bound(docs: DataFrame) -> int:
    """Return an upper bound on the total word count of all texts."""
    return docs.agg(F.sum(shiftright(octet_length("text") + 1, 1))).first()[0] or 0


def find_shared_keys(
    docs: DataFrame, extract: Callable[[pa.RecordBatch], Occurrences], max_keys: int
) -> DataFrame:
    """Return ``(doc_id, is_first, key, position)`` for occurrences whose key also appears in another document.

    ``is_first`` is true if no document with a smaller id has the key. ``max_keys`` is an upper bound on
    the total number of keys that ``extract`` returns, and determines the number of buckets.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = num_partitions * max(
        math.ceil(max_keys / KEYS_PER_BUCKET / num_partitions), 2
    )

    def extract_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield _pack(extract(batch), num_buckets)

    # An occurrence's bucket depends on its batch, so sort to keep batches deterministic across task retries.
    packs = docs.sortWithinPartitions("doc_id").mapInArrow(
        extract_and_pack, _PACKED_SCHEMA
    )
    # Assign buckets to partitions round-robin. With so few per partition, hash partitioning would cause heavy skew.
    return (
        packs.repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_find_shared_in_bucket, _MATCHES_SCHEMA)
    )


def _pack(occurrences: Occurrences, num_buckets: int) -> pa.RecordBatch:
    columns = occurrences._asdict() | {
        "state": np.full(len(occurrences.key), _ALONE, np.int8)
    }
    columns["state"] = _classify_occurrences(columns)
    # Resolved occurrences need not be co-located with their key, so distribute them by document id.
    partition_key = np.where(
        columns["state"] == _LATER,
        occurrences.doc_id.view(np.uint64),
        occurrences.route,
    )
    bucket = (mix64(partition_key) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket, kind="stable")
    bounds = run_bounds(bucket[order])
    packed = {
        name: _as_binary(columns[name].astype(dtype, copy=False)[order], bounds)
        for name, dtype in _FIELDS.items()
    }
    return pa.record_batch(
        {"bucket": bucket[order[bounds[:-1]]].astype(np.int32), **packed}
    )


def _find_shared_in_bucket(packs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer each key's occurrences in the earliest document seen so far, and stream out the rest."""
    pending = {name: np.empty(0, dtype) for name, dtype in _FIELDS.items()}
    for chunk in _unpack(packs):
        pending = {
            name: np.concatenate([pending[name], chunk[name]]) for name in _FIELDS
        }
        pending["state"] = _classify_occurrences(pending)
        yield from _build_match_batches(pending, _LATER)
        is_unresolved = pending["state"] != _LATER
        pending = {name: values[is_unresolved] for name, values in pending.items()}
    yield from _build_match_batches(pending, _FIRST)


def _unpack(packs: Iterator[pa.RecordBatch]) -> Iterator[_Columns]:
    buffers = {name: bytearray() for name in _FIELDS}
    for batch in packs:
        for packed_row in zip(*(batch[name] for name in _FIELDS), strict=True):
            for buffer, values in zip(buffers.values(), packed_row, strict=True):
                buffer += values.as_buffer()
            if len(buffers["state"]) >= _MERGE_BATCH_KEYS:
                yield {
                    name: np.frombuffer(buffers[name], dtype)
                    for name, dtype in _FIELDS.items()
                }
                buffers = {name: bytearray() for name in _FIELDS}
    yield {name: np.frombuffer(buffers[name], dtype) for name, dtype in _FIELDS.items()}


def _classify_occurrences(columns: _Columns) -> np.ndarray:
    """Return each occurrence's updated state, based on its previous state and the other rows in ``columns``."""
    order = np.argsort(columns["key"])
    run_lengths = np.diff(run_bounds(columns["key"][order]))
    duplicate_indices = order[np.repeat(run_lengths > 1, run_lengths)]
    doc_ids = columns["doc_id"][duplicate_indices]
    bounds = run_bounds(columns["key"][duplicate_indices])
    min_ids, max_ids = (
        np.repeat(ufunc.reduceat(doc_ids, bounds[:-1]), np.diff(bounds))
        for ufunc in (np.minimum, np.maximum)
    )
    state = columns["state"].copy()
    state[duplicate_indices] = np.maximum(
        state[duplicate_indices],
        np.select([doc_ids > min_ids, doc_ids < max_ids], [_LATER, _FIRST], _ALONE),
    )
    return state


def _build_match_batches(columns: _Columns, state: int) -> list[pa.RecordBatch]:
    indices = np.flatnonzero(columns["state"] == state)
    # Sort by document id for better compression.
    indices = indices[np.argsort(columns["doc_id"][indices])]
    return pa.table(
        {
            "doc_id": columns["doc_id"][indices],
            "is_first": np.full(len(indices), state == _FIRST),
            "key": columns["key"][indices].view(np.int64),
            "position": columns["position"][indices],
        }
    ).to_batches(_MATCHES_PER_BATCH)


def _as_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )
