"""Tests that exact deduplication handles heavy hitters and infrequent texts consistently."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tapeworks.llm.exact import find_frequent_digests, mark_exact_duplicates
from tests.comparison import rows_of
from tests.llm.corpora import documents

SKEWED_TEXTS = (
    ["hot"] * 340
    + ["warm"] * 101
    + ["tepid"] * 100
    + [f"cold {n % 400}" for n in range(459)]
)
random.Random(1).shuffle(SKEWED_TEXTS)


def test_finds_exactly_the_digests_above_frequency_threshold(spark, small_batches):
    digests_df = (
        documents(spark, SKEWED_TEXTS)
        .select("doc_id", col("text").alias("text_sha256"))
        .repartition(5)
    )
    max_ids = {text: doc_id for doc_id, text in enumerate(SKEWED_TEXTS)}
    assert rows_of(find_frequent_digests(digests_df, counters=9)) == [
        ("hot", max_ids["hot"], 340),
        ("warm", max_ids["warm"], 101),
    ]


@pytest.mark.parametrize("counters", [1, 9, 5000])
def test_result_is_independent_of_number_of_counters(spark, counters):
    max_ids = {text: doc_id for doc_id, text in enumerate(SKEWED_TEXTS)}
    group_sizes = Counter(SKEWED_TEXTS)
    marked_df = mark_exact_duplicates(documents(spark, SKEWED_TEXTS), counters).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    assert rows_of(marked_df) == [
        (n, max_ids[text], group_sizes[text], n == max_ids[text])
        for n, text in enumerate(SKEWED_TEXTS)
    ]


def test_edge_case_rows(awkward):
    assert rows_of(
        mark_exact_duplicates(awkward).select(
            "doc_id", "keep_id", "group_size", "kept", "source", "row"
        )
    ) == [
        (1, 2, 2, False, "web", "mine"),
        (2, 2, 2, True, None, "mine"),
        (3, 3, 1, True, "web", "mine"),
        (4, 5, 2, False, None, "mine"),
        (5, 5, 2, True, "", "mine"),
        (6, 6, 1, True, "web", "mine"),
        (7, 7, 1, True, "books", "mine"),
    ]


def test_empty_input(no_documents):
    assert mark_exact_duplicates(no_documents).collect() == []
