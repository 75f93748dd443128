"""Tests for token counting, length bucket boundaries and batch packing."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence, when

from tapeworks.llm.packing import (
    BatchShape,
    optimal_boundaries,
    pack_into_batches,
    token_batches,
)
from tapeworks.llm.queries import length_bucket_packing, read_corpus
from tapeworks.llm.text import word_count
from tapeworks.llm.tokens import SPLIT_PATTERN, read_ranks, token_count, token_ids
from tests.comparison import rows_of
from tests.llm.corpora import documents
from tests.made_up import create_dataframe


@pytest.fixture(scope="module")
def encode(tokenizer):
    encoding = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(), special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def count_tokens(encode):
    return lambda text: len(encode(text))


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimise_padding(histogram, max_buckets):
    def padded_size(boundaries):
        return sum(
            count * min(b for b in boundaries if b >= length)
            for length, count in histogram.items()
        )

    actual = optimal_boundaries(histogram, max_buckets)
    candidates = (
        (*lower_boundaries, max(histogram))
        for size in range(max_buckets)
        for lower_boundaries in combinations(histogram, size)
    )
    assert len(actual) <= max_buckets and actual == sorted(set(actual))
    assert padded_size(actual) == min(map(padded_size, candidates))


def test_chunked_token_count_matches_full_text_tokenisation(spark, count_tokens):
    rng = random.Random(3)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "'s",
        "'",
        "it",
        "é",
        " ",
        "　",
        "12",
        ".",
        "\U0001f600",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)),
    ]
    counts_df = documents(spark, texts).select("doc_id", token_count("text"))
    assert [count for _, count in rows_of(counts_df)] == list(map(count_tokens, texts))


def test_tokenises_whitespace_runs_of_any_length(spark, encode):
    lengths = (1, 2, 4095, 4096, 4097, 4098, 8192, 8193)
    texts = [
        f"x{whitespace * length}{suffix}"
        for whitespace in " \n　"
        for length in lengths
        for suffix in ("", "y")
    ]
    long_run_ids = encode("x") + encode("\n\n") * 600_000 + encode("\ny")
    docs_df = documents(spark, [*texts, "x" + "\n" * 1_200_001 + "y"])
    actual = rows_of(docs_df.select("doc_id", token_count("text"), token_ids("text")))
    assert actual == [
        (doc_id, len(ids), ids)
        for doc_id, ids in enumerate([*map(encode, texts), long_run_ids])
    ]


def test_token_batches_contain_each_edge_case_token_exactly_once(awkward, encode):
    shape = BatchShape(max_length=500, buckets=3, token_budget=2000)
    pad_id = -1
    actual_chunks = Counter()
    batch_sizes = []
    for batch_id, bucket_length, *array_columns in rows_of(
        token_batches(awkward, token_ids("text"), pad_id, shape)
    ):
        batch_sizes.append((batch_id, bucket_length, len(array_columns[0])))
        for doc_id, start, length, ids in zip(*array_columns, strict=True):
            assert ids[length:] == [pad_id] * (bucket_length - length)
            actual_chunks[doc_id, start, tuple(ids[:length])] += 1

    encoded_rows = [
        (doc_id, encode(text))
        for doc_id, text in rows_of(awkward.select("doc_id", "text"))
    ]
    expected_chunks = (
        (doc_id, start, tuple(ids[start : start + 500]))
        for doc_id, ids in encoded_rows
        for start in range(0, len(ids), 500)
    )
    assert actual_chunks == Counter(expected_chunks)
    packed_df = pack_into_batches(awkward, token_count("text"), shape).filter(
        "n_tokens > 0"
    )
    assert batch_sizes == rows_of(
        packed_df.groupBy("batch_id", "bucket_length").count()
    )


def test_token_batches_depend_on_seed_but_not_partitioning(spark):
    ids_column = when(col("id") > 0, sequence(lit(0), col("id") % 7))
    docs_df = spark.range(200).select(
        when(col("id") % 3 > 0, col("id")).alias("doc_id"), ids_column.alias("ids")
    )

    def collect_batches(df, seed):
        return rows_of(token_batches(df, col("ids"), -1, BatchShape(4, 2, 16), seed))

    assert (
        collect_batches(docs_df, 0)
        == collect_batches(docs_df.repartition(3), 0)
        != collect_batches(docs_df, 1)
    )


def test_query_packs_each_token_exactly_once(spark, odd_corpus, count_tokens):
    packed_df = length_bucket_packing(spark, odd_corpus)
    token_positions = defaultdict(list)
    for doc_id, start, num_tokens in rows_of(
        packed_df.select("doc_id", "token_start", "n_tokens")
    ):
        token_positions[doc_id] += range(start, start + num_tokens)
    doc_rows = rows_of(read_corpus(spark, odd_corpus).select("doc_id", "text"))
    assert token_positions == {
        doc_id: list(range(count_tokens(text))) for doc_id, text in doc_rows
    }


def test_batches_fill_token_budget_and_are_deterministic_per_seed(spark):
    rng = random.Random(4)
    docs_df = create_dataframe(
        spark,
        [(n, 20 if n % 3 == 0 else rng.randrange(1, 150)) for n in range(900)],
        "doc_id bigint, n int",
    )
    shape = BatchShape(max_length=64, buckets=4, token_budget=300)
    packed_rows = pack_into_batches(docs_df, col("n"), shape).collect()
    boundaries = optimal_boundaries(Counter(row.n_tokens for row in packed_rows), 4)

    slots_by_batch = defaultdict(list)
    for row in packed_rows:
        assert (
            row.bucket_length
            == row.n_tokens + row.padding
            == min(b for b in boundaries if b >= row.n_tokens)
        )
        slots_by_batch[row.batch_id, row.bucket_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in slots_by_batch) == list(
        range(len(slots_by_batch))
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_batch.values()
    )
    free_slot_counts = [
        300 // length - len(slots) for (_, length), slots in slots_by_batch.items()
    ]
    assert min(free_slot_counts) == 0 and sum(map(bool, free_slot_counts)) <= 4

    def repack(seed):
        return rows_of(pack_into_batches(docs_df.repartition(3), col("n"), shape, seed))

    assert repack(0) == rows_of(packed_rows) != repack(1)


def test_rejects_token_budget_below_max_length():
    with pytest.raises(ValueError, match="longest sequence"):
        BatchShape(max_length=100, token_budget=99)


def test_edge_case_rows(awkward):
    grouped = pack_into_batches(awkward, word_count("text")).groupBy(
        "doc_id", "doc_tokens", "copy"
    )
    assert rows_of(grouped.agg(F.sum("n_tokens"), F.count("batch_id"))) == [
        (None, 80, 0, 80, 1),
        (1, 80, 0, 80, 1),
        (1, 80, 1, 80, 1),
        (2, 80, 0, 80, 1),
        (3, 3, 0, 3, 1),
        (3, 80, 0, 80, 1),
        *((doc_id, 0, 0, 0, 0) for doc_id in (4, 5, 6)),
        (7, 120_000, 0, 120_000, 30),
    ]


def test_empty_input(no_documents, tokenizer):
    assert pack_into_batches(no_documents, token_count("text")).collect() == []
    assert token_batches(no_documents, token_ids("text"), pad_id=0).collect() == []
