"""Vectorized word splitting and hashing over Arrow text batches, for operators that hash every word."""

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tapeworks.session import get_unset_defaults, scoped_settings

# Splitting text allocates about twenty times its size in temporary arrays.
_SLICE_BYTES = 2 << 20
_SPACE = 0x20
# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class Words:
    """Flat index of the words in a batch. Text ``i`` has ``counts[i]`` words, starting at index ``first[i]``."""

    def __init__(self, texts: pa.Array, lower_ascii: bool = False):
        texts = texts.fill_null("")
        texts = (pc.ascii_lower(texts) if lower_ascii else texts).cast(
            pa.large_binary()
        )
        # Delimit texts with a space, and pad the end so an eight-byte read of the last word stays in bounds.
        self.data = np.frombuffer(
            b" ".join([b"", *texts.to_pylist(), b" " * 8]), np.uint8
        )
        is_whitespace = (self.data == _SPACE) | (
            self.data - np.uint8(0x09) <= 0x0D - 0x09
        )
        word_bounds = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = word_bounds[::2].copy()
        self.lengths = word_bounds[1::2] - word_bounds[::2]
        text_bounds = np.searchsorted(
            self.starts, counts_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        )
        self.first = text_bounds[:-1]
        self.counts = np.diff(text_bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed by summing the hashes of its eight-byte chunks."""
        hashes = self._chunk_hashes(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        long_word_idx, chunk_idx = expand_runs((self.lengths[long_words] - 1) >> 3)
        word_idx = long_words[long_word_idx]
        offset = 8 * chunk_idx + 8
        np.add.at(
            hashes,
            word_idx,
            self._chunk_hashes(
                self.starts[word_idx] + offset, self.lengths[word_idx] - offset
            ),
        )
        return hashes

    def _chunk_hashes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
        return combine_hashes(
            remaining_bytes.view(np.uint64), mix64(uint64_view[starts] << excess_bits)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    return mix64(left * _GAMMA + right)


def window_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Hash the window of ``width`` words at each start index."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes ^= hashes >> np.uint64(29)
        hashes *= _GAMMA
        hashes += word_hashes[offset:][starts]
    return hashes


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - counts_to_offsets(counts)[run_idx]


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at the slice size, reducing memory use in both the JVM and Python."""
    settings = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_SLICE_BYTES)}
    return scoped_settings(spark, get_unset_defaults(spark, settings))


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with a few megabytes of ``text`` each, or more if a single text is longer."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        bounds = run_bounds(counts_to_offsets(sizes)[:-1] // _SLICE_BYTES)
        for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
            yield batch.slice(start, stop - start)
