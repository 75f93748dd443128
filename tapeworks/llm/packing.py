"""Batch sequences by length, using bucket boundaries that minimize padding."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tapeworks.llm.documents import with_seeded_offset
from tapeworks.llm.word_arrays import limit_arrow_batch_size
from tapeworks.operators.relational import salted_join, repeat_rows
from tapeworks.sources.scratch import materialize, working_tables

_SEQUENCE_COLUMNS = ["doc_id", "doc_tokens", "copy", "token_start"]


@dataclass(frozen=True)
class BatchShape:
    """The longest sequence, how many padded lengths there may be, and the padded tokens of one batch."""

    max_length: int = 4096
    buckets: int = 16
    token_budget: int = 65_536

    def __post_init__(self):
        if not (0 < self.max_length <= self.token_budget and self.buckets > 0):
            raise ValueError(
                f"{self} needs a bucket, and room in a batch for the longest sequence"
            )


def pack_into_batches(
    docs: DataFrame, length: Column, shape: BatchShape = BatchShape(), seed: int = 0
) -> DataFrame:
    """Assign all tokens of every row to batches. ``length`` is the row's token count.

    Returns one row per sequence. A sequence covers ``n_tokens`` of the ``doc_tokens`` in ``doc_id``,
    beginning at ``token_start``, and needs ``padding`` tokens to reach ``bucket_length``. Its ``batch_id``
    and ``slot`` are zero-based and contiguous, and only the last batch of a bucket can be partial.
    The seed determines the order within each bucket, including ties.

    Long documents are split into several sequences rather than truncated. A null or empty text yields
    one row with no tokens and no batch. Rows with null or duplicate ids are packed too, and ``copy``
    numbers rows with the same id and length. Other columns are ignored. Empty input produces empty output.
    """
    with limit_arrow_batch_size(docs.sparkSession):
        sequences = materialize(_split_into_sequences(docs, length, shape.max_length))
    assigned = _assign_batch_slots(
        sequences.filter(col("n_tokens") > 0), _SEQUENCE_COLUMNS, shape, seed
    )
    return assigned.unionByName(
        sequences.filter(col("n_tokens") == 0), allowMissingColumns=True
    )


def token_batches(
    docs: DataFrame,
    tokens: Column,
    pad_id: int,
    shape: BatchShape = BatchShape(),
    seed: int = 0,
) -> DataFrame:
    """Build padded training batches, one per output row. ``tokens`` is the input row's token ids.

    Returns ``(batch_id, bucket_length, doc_ids, token_starts, lengths, input_ids)``. The four arrays have
    one entry per slot, and each ``input_ids`` entry is padded to ``bucket_length`` with ``pad_id``.
    Row size is bounded by the token budget. Buckets and batch sizes match :func:`pack_into_batches`.

    Null and empty token arrays are skipped, and long ones are split into several sequences. Rows with
    null or duplicate ids are packed too, and the seed breaks ties. Other columns are ignored.
    Empty input produces empty output.
    """
    with working_tables(docs.sparkSession) as store, limit_arrow_batch_size(
        docs.sparkSession
    ):
        unique_sequences = store(_deduplicate_sequences(docs, tokens, shape.max_length))
        sequences = store(
            repeat_rows(unique_sequences.drop("tokens"), col("count"), "copy").drop(
                "count"
            )
        )
        assigned = _assign_batch_slots(sequences, ["piece", "copy"], shape, seed)
        padded = concat(
            "tokens", array_repeat(lit(pad_id), col("padding").cast("int"))
        ).alias("input_ids")
        fields = {
            "doc_ids": "piece.doc_id",
            "token_starts": "piece.token_start",
            "lengths": "n_tokens",
        }
        slot = struct(
            "slot", *(col(field).alias(name) for name, field in fields.items()), padded
        )
        return materialize(
            salted_join(assigned, unique_sequences.drop("n_tokens"), ["piece"], "count")
            .repartition("batch_id")
            .groupBy("batch_id", "bucket_length")
            .agg(sort_array(collect_list(slot)).alias("slots"))
            .select(
                "batch_id",
                "bucket_length",
                *(f"slots.{name}" for name in (*fields, "input_ids")),
            )
        )


def optimal_boundaries(histogram: Mapping[int, int], max_buckets: int) -> list[int]:
    """Return up to ``max_buckets`` ascending bucket lengths that minimize total padding.

    Uses dynamic programming: ``min_cost[k, j]`` is the minimum padded token count for the ``j`` shortest
    lengths in at most ``k`` buckets. The last bucket starts after some ``i`` of those lengths and pads
    the rest to the ``j``-th.
    """
    lengths = sorted(histogram)
    cumulative_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths)], dtype=np.float64
    )
    min_cost = np.full((max_buckets + 1, len(lengths) + 1), np.inf)
    min_cost[:, 0] = 0
    best_start = np.zeros(min_cost.shape, np.int64)
    for end, length in enumerate(lengths, 1):
        costs = min_cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        min_cost[1:, end], best_start[1:, end] = costs.min(axis=1), costs.argmin(axis=1)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = best_start[max_buckets + 1 - len(boundaries), end]
    return boundaries[::-1]


def _assign_batch_slots(
    sequences: DataFrame, id_columns: Sequence[str], shape: BatchShape, seed: int
) -> DataFrame:
    """Add ``bucket_length``, ``padding``, ``batch_id`` and ``slot`` to materialized, non-empty sequences."""
    # Safe to collect: the histogram has at most one row per length up to max_length.
    histogram = dict(sequences.groupBy("n_tokens").count().collect())

    bucket, first_batch, prev_boundary = (
        lit(None).cast("struct<bucket_length: bigint, first_batch: bigint>"),
        0,
        0,
    )
    for boundary in optimal_boundaries(histogram, shape.buckets):
        fields = struct(
            lit(boundary).alias("bucket_length"), lit(first_batch).alias("first_batch")
        )
        bucket = when(col("n_tokens") > prev_boundary, fields).otherwise(bucket)
        num_sequences = sum(
            count
            for size, count in histogram.items()
            if prev_boundary < size <= boundary
        )
        first_batch, prev_boundary = (
            first_batch - (-num_sequences // (shape.token_budget // boundary)),
            boundary,
        )

    bucketed = sequences.withColumn("bucket", bucket).select(
        *sequences.columns, "bucket.*"
    )
    batch_size = f"({shape.token_budget} div bucket_length)"
    return with_seeded_offset(
        bucketed, ["bucket_length"], id_columns, seed, "turn"
    ).select(
        *sequences.columns,
        "bucket_length",
        (col("bucket_length") - col("n_tokens")).alias("padding"),
        expr(f"first_batch + turn div {batch_size}").alias("batch_id"),
        expr(f"turn % {batch_size}").alias("slot"),
    )


def _deduplicate_sequences(
    docs: DataFrame, tokens: Column, max_length: int
) -> DataFrame:
    """Split rows into sequences and collapse duplicates, returning ``(piece, n_tokens, count, tokens)``."""

    def slice_sequence(start: Column) -> Column:
        chunk = F.slice("ids", start + 1, max_length)
        return struct(start.cast("bigint").alias("token_start"), chunk.alias("tokens"))

    starts = when(
        F.size("ids") > 0, sequence(lit(0), F.size("ids") - 1, lit(max_length))
    )
    sequences = docs.select("doc_id", tokens.alias("ids")).select(
        "doc_id", inline(transform(starts, slice_sequence))
    )
    sequence_key = struct(
        "doc_id", "token_start", xxhash64("tokens").alias("digest")
    ).alias("piece")
    sequence_counts = sequences.groupBy(sequences.columns).count()
    return sequence_counts.select(
        sequence_key,
        F.size("tokens").cast("bigint").alias("n_tokens"),
        "count",
        "tokens",
    )


def _split_into_sequences(
    docs: DataFrame, length: Column, max_length: int
) -> DataFrame:
    doc_lengths = docs.select(
        "doc_id", greatest(length.cast("bigint"), lit(0)).alias("doc_tokens")
    )
    copies = repeat_rows(
        doc_lengths.groupBy("doc_id", "doc_tokens").count(), col("count"), "copy"
    )
    starts = sequence(lit(0), greatest(col("doc_tokens") - 1, lit(0)), lit(max_length))
    n_tokens = least(col("doc_tokens") - col("token_start"), lit(max_length))
    return copies.withColumn("token_start", explode(starts)).select(
        *_SEQUENCE_COLUMNS, n_tokens.alias("n_tokens")
    )
