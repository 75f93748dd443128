"""Tokenize text and count tokens with a byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tapeworks.llm.word_arrays import counts_to_offsets, slice_batches

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# GPT-2 style pre-tokenization pattern, applied before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The regex engine pushes a backtracking entry per repetition and fails at a million. Chunking gives the same matches.
_CHUNKED_SPLIT_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)", r"(?:\s{4096})*\s+(?!\S)")

_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_BYTES = 32
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def read_ranks(vocabulary: str | None = None) -> dict[bytes, int]:
    """Read BPE merge ranks from a ``.tiktoken`` file, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
    path = (
        Path(vocabulary)
        if vocabulary
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }


def token_count(text: Column | str, vocabulary: str | None = None) -> Column:
    """Return the exact token count of each full text, or 0 for null. Only the driver needs the vocabulary file."""
    ranks = read_ranks(vocabulary)

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = _TokenCountCache(ranks)
        for texts in batches:
            slices = slice_batches([pa.record_batch({"text": texts})])
            yield pa.concat_arrays(
                [_count_tokens(batch_slice["text"], cache) for batch_slice in slices]
            )

    return arrow_udf(count, "bigint")(text)


def token_ids(text: Column | str, vocabulary: str | None = None) -> Column:
    """Return the ids of the tokens counted by :func:`token_count`. Special tokens are encoded as ordinary text."""
    ranks = read_ranks(vocabulary)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(ranks)
        for texts in batches:
            decoded = (
                text.decode(errors="replace")
                for text in texts.fill_null("").cast(pa.binary()).to_pylist()
            )
            yield pa.array(
                [
                    np.array(encoding.encode_ordinary(text), np.int32)
                    for text in decoded
                ],
                _TOKEN_IDS_TYPE,
            )

    return arrow_udf(encode, "array<int>")(text)


def _encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks",
        pat_str=_CHUNKED_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


class _TokenCountCache(dict[bytes, int]):
    """Token counts per piece of text, cached because most words recur."""

    def __init__(self, ranks: dict[bytes, int]):
        self._encoding = _encoding(ranks)

    def __missing__(self, piece: bytes) -> int:
        n_tokens = len(self._encoding.encode_ordinary(piece.decode(errors="replace")))
        if len(self) < _MAX_CACHED_PIECES and len(piece) <= _MAX_CACHED_PIECE_BYTES:
            self[piece] = n_tokens
        return n_tokens


def _count_tokens(texts: pa.Array, cache: _TokenCountCache) -> pa.Array:
    """Sum token counts per piece, splitting where a space follows visible ASCII, a boundary no token crosses."""
    texts = texts.fill_null("").cast(pa.large_binary())
    data = b"".join(texts.to_pylist())
    text_starts = counts_to_offsets(pc.binary_length(texts).to_numpy())
    codes = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (codes[1:] == ord(" ")) & (codes[:-1] >= ord("!")) & (codes[:-1] <= ord("~"))
    )
    is_boundary[text_starts] = True
    bounds = np.flatnonzero(is_boundary)

    pieces = pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )
    encoded = pieces.dictionary_encode()
    counts = np.fromiter(
        map(cache.__getitem__, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.int64,
    )
    return pa.array(
        np.diff(
            counts_to_offsets(counts[encoded.indices.to_numpy()])[
                np.searchsorted(bounds, text_starts)
            ]
        )
    )
