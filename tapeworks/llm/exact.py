"""Exact deduplication that avoids shuffling the most frequently duplicated texts.

Per-partition Misra-Gries summaries are merged (Agarwal et al., "Mergeable summaries", 2012) into a
fixed-size candidate list that contains every frequent digest. An exact count verifies each candidate and
selects the id to keep. These heavy hitters are broadcast, and all other digests use a regular aggregation.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, sha2, struct

from tapeworks.llm.documents import join_results, deduplicate_by_id, with_fields
from tapeworks.llm.text import null_to_empty
from tapeworks.sources.scratch import materialize

_DIGEST = "text_sha256"


def mark_exact_duplicates(docs: DataFrame, counters: int = 4096) -> DataFrame:
    """Add ``text_sha256``, ``keep_id`` (the largest id among identical texts), ``group_size`` and ``kept``.

    Filtering on ``kept`` removes duplicates of frequent texts map-side, in the tasks that read them.
    ``counters`` limits the size of every summary and broadcast, and does not affect the result.

    Texts are compared in full without normalization, and null is treated as an empty string. Rows with a
    null id are dropped and duplicate ids are reduced to one row. Added columns replace those with the same
    name, and other columns pass through, including nulls. Empty input gives empty output.
    """
    hashed_docs = with_fields(
        deduplicate_by_id(docs), struct(sha2(null_to_empty("text"), 256).alias(_DIGEST))
    )
    digests = materialize(hashed_docs.select("doc_id", _DIGEST))
    frequent_digests = broadcast(materialize(find_frequent_digests(digests, counters)))

    def exclude_frequent(df: DataFrame) -> DataFrame:
        return df.join(frequent_digests, _DIGEST, "left_anti")

    frequent_docs = join_results(hashed_docs, frequent_digests, _DIGEST, "inner")
    infrequent_docs = join_results(
        exclude_frequent(hashed_docs),
        _aggregate_by_digest(exclude_frequent(digests)),
        _DIGEST,
        "inner",
    )
    return frequent_docs.union(infrequent_docs).withColumn(
        "kept", col("doc_id") == col("keep_id")
    )


def find_frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Return ``(text_sha256, keep_id, group_size)`` for duplicate digests in over ``1 / (counters + 1)`` of rows."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = pa.table(
            {_DIGEST: pa.array([], pa.string()), "weight": pa.array([], pa.int64())}
        )
        for batch in batches:
            batch_weights = pa.table(
                [batch[_DIGEST], np.ones(len(batch), np.int64)], schema=summary.schema
            )
            summary = _reduce_misra_gries(
                pa.concat_tables([summary, batch_weights]), counters
            )
        yield from summary.to_batches()

    candidates = (
        digests.select(_DIGEST)
        .mapInArrow(summarize_partition, f"{_DIGEST} string, weight bigint")
        .groupBy(_DIGEST)
        .agg(F.sum("weight").alias("weight"))
        .orderBy(desc("weight"), _DIGEST)
        .limit(counters)
    )
    exact_counts = _aggregate_by_digest(
        digests.join(broadcast(candidates), _DIGEST, "left_semi")
    )
    return exact_counts.filter(
        col("group_size") > max(digests.count() // (counters + 1), 1)
    )


def _reduce_misra_gries(weighted_digests: pa.Table, counters: int) -> pa.Table:
    """Sum the weights per digest, then decrement all of them equally until at most ``counters`` remain positive."""
    totals = weighted_digests.group_by(_DIGEST, use_threads=False).aggregate(
        [("weight", "sum")]
    )
    weights = totals["weight_sum"].to_numpy()
    if len(weights) > counters:
        weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
    return pa.table([totals[_DIGEST], weights], schema=weighted_digests.schema).filter(
        weights > 0
    )


def _aggregate_by_digest(digests: DataFrame) -> DataFrame:
    return digests.groupBy(_DIGEST).agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
