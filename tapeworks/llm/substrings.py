"""Remove passages duplicated from an earlier document, using difference-cover anchors to find them.

A difference cover modulo ``period`` is a set of residues whose pairwise differences take every value.
For any two positions, some common shift below the period therefore maps both to cover positions. So
two identical windows of ``window`` words contain, at the same offset, an anchor of
``window - period + 1`` words that starts on a cover position in both documents.

Only anchors are hashed across the whole corpus, about one per five words. Each anchor shared by two
documents is then extended to the full windows that contain it, and those are matched in a second pass.
Documents are never compared pairwise, so the cost of a passage is linear in its number of copies.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)

from tapeworks.llm.documents import join_results, deduplicate_by_id, with_fields
from tapeworks.llm.shared_keys import (
    Occurrences,
    find_shared_keys,
    word_count_upper_bound,
)
from tapeworks.llm.text import let
from tapeworks.llm.word_arrays import (
    Words,
    combine_hashes,
    expand_runs,
    slice_batches,
    limit_arrow_batch_size,
    window_hashes,
)
from tapeworks.sources.scratch import materialize


@dataclass(frozen=True)
class DifferenceCover:
    """A set of residues whose pairwise differences cover every value modulo ``period``."""

    period: int = 31
    residues: tuple[int, ...] = (0, 1, 3, 8, 12, 18)

    def __post_init__(self):
        if (
            len({(a - b) % self.period for a in self.residues for b in self.residues})
            < self.period
        ):
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}"
            )

    def holds(self, positions: np.ndarray) -> np.ndarray:
        return np.isin(np.arange(self.period), np.mod(self.residues, self.period))[
            positions % self.period
        ]


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs under a smaller ``doc_id``.

    Windows are matched against the original input. Adds ``removed_spans`` (zero-based word indices,
    ``start`` inclusive and ``stop`` exclusive), ``n_words`` (before removal) and ``n_removed``. Each span
    is removed with its trailing whitespace. Other whitespace and repeats within one document are kept.

    Null, empty and short texts are unchanged, and long texts are not truncated. Rows with a null id are
    dropped and the rest are deduplicated by id. Added columns overwrite existing ones of the same name,
    and other columns pass through, including nulls. Empty input produces empty output.
    """
    docs = deduplicate_by_id(docs)
    # Anchor extension and span removal both join this projection by id, so Spark reuses one shuffle.
    texts = docs.select("doc_id", "text")
    spans_df = join_results(
        docs,
        texts.join(repeated_spans(texts, window, cover), "doc_id", "left"),
        how="inner",
    )
    spans_df = spans_df.withColumn("removed_spans", coalesce("removed_spans", array()))
    remove_spans_udf = arrow_udf(
        _remove_spans, "text string, n_words bigint, n_removed bigint"
    )
    return with_fields(spans_df, remove_spans_udf("text", "removed_spans"))


def repeated_spans(docs: DataFrame, window: int, cover: DifferenceCover) -> DataFrame:
    """Return ``(doc_id, removed_spans)`` for documents with a duplicated window. Input ids must be unique."""
    if window < cover.period:
        raise ValueError(
            f"a window of {window} words needs a cover whose period is no longer"
        )
    max_anchors = math.ceil(
        word_count_upper_bound(docs) * len(cover.residues) / cover.period
    )
    anchors = find_shared_keys(
        docs, lambda batch: _extract_anchors(batch, window, cover), max_anchors
    )
    with limit_arrow_batch_size(docs.sparkSession):
        anchors = materialize(anchors.select("doc_id", "position"))
    candidate_docs = docs.join(_positions_by_document(anchors), "doc_id")
    max_windows = cover.period * anchors.count()
    windows = find_shared_keys(
        candidate_docs, lambda batch: _extend_anchors(batch, window, cover), max_windows
    )
    spans = let(sort_array("positions"), lambda starts: _merge_spans(starts, window))
    return _positions_by_document(windows.filter(~col("is_first"))).select(
        "doc_id", spans.alias("removed_spans")
    )


def _extract_anchors(
    batch: pa.RecordBatch, window: int, cover: DifferenceCover
) -> Occurrences:
    words = Words(batch["text"])
    width = window - cover.period + 1
    row_idx, position = expand_runs(
        np.where(words.counts >= window, words.counts - width + 1, 0)
    )
    in_cover = cover.holds(position)
    row_idx = row_idx[in_cover]
    position = position[in_cover]
    keys = window_hashes(words.hashes(), words.first[row_idx] + position, width)
    return Occurrences(keys, keys, batch["doc_id"].to_numpy()[row_idx], position)


def _extend_anchors(
    batch: pa.RecordBatch, window: int, cover: DifferenceCover
) -> Occurrences:
    """Return the windows that contain one of the shared anchors in the ``positions`` column."""
    words = Words(batch["text"])
    anchors = batch["positions"]
    anchor_starts = (
        np.repeat(words.first, anchors.value_lengths().to_numpy())
        + anchors.flatten().to_numpy()
    )
    anchor_prefix_sum = np.cumsum(
        np.bincount(anchor_starts + 1, minlength=len(words.starts) + 1)
    )

    row_idx, position = expand_runs(np.maximum(words.counts - window + 1, 0))
    start = words.first[row_idx] + position
    has_anchor = anchor_prefix_sum[start + cover.period] > anchor_prefix_sum[start]
    row_idx = row_idx[has_anchor]
    position = position[has_anchor]
    start = start[has_anchor]

    # The key and routing hashes are independent, so the effective hash width grows with the bucket count.
    hashes, half = words.hashes(), window // 2
    left = window_hashes(hashes, start, half)
    right = window_hashes(hashes, start + half, window - half)
    return Occurrences(
        combine_hashes(left, right),
        combine_hashes(right, left),
        batch["doc_id"].to_numpy()[row_idx],
        position,
    )


def _positions_by_document(matches: DataFrame) -> DataFrame:
    return (
        matches.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("position").alias("positions"))
    )


def _merge_spans(starts: Column, window: int) -> Column:
    """Merge overlapping or adjacent windows into spans. ``starts`` must be in ascending order."""
    first_starts = F.filter(
        starts,
        lambda start, i: coalesce(start - get(starts, i - 1) > window, lit(True)),
    )
    last_starts = F.filter(
        starts,
        lambda start, i: coalesce(get(starts, i + 1) - start > window, lit(True)),
    )
    return zip_with(
        first_starts,
        last_starts,
        lambda a, b: struct(a.alias("start"), (b + window).alias("stop")),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        list(
            map(
                _remove_spans_from_slice,
                slice_batches([pa.record_batch({"text": texts, "spans": spans})]),
            )
        )
    )


def _remove_spans_from_slice(batch: pa.RecordBatch) -> pa.StructArray:
    words = Words(batch["text"])
    texts = batch["text"].cast(pa.binary()).to_pylist()
    n_removed = np.zeros(len(batch), np.int64)
    text_offset = 1
    for row_idx, spans in enumerate(batch["spans"].to_pylist()):
        text = texts[row_idx] or b""
        if spans:
            word_starts = np.append(
                words.starts[words.first[row_idx] :][: words.counts[row_idx]]
                - text_offset,
                len(text),
            )
            bounds = [
                0,
                *(
                    word_starts[span[field]]
                    for span in spans
                    for field in ("start", "stop")
                ),
                len(text),
            ]
            texts[row_idx] = b"".join(
                text[begin:end]
                for begin, end in zip(bounds[::2], bounds[1::2], strict=True)
            )
            n_removed[row_idx] = sum(span["stop"] - span["start"] for span in spans)
        text_offset += len(text) + 1
    cleaned_texts = pa.array(texts, pa.binary()).view(pa.string())
    return pa.StructArray.from_arrays(
        [cleaned_texts, words.counts, n_removed], ["text", "n_words", "n_removed"]
    )
