"""Tests that the prefix-filtered Jaccard join matches a brute-force all-pairs comparison."""

from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from tapeworks.llm.jaccard import (
    SimilarityConfig,
    optimal_prefix_matches,
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpora import documents, apply_random_edits, generate_text


def reference_similar_pairs(texts, similarity):
    shingle_size = similarity.shingle_words
    first_id_by_shingles = {}
    for doc_id, words in enumerate(map(str.split, texts)):
        shingles = frozenset(
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        )
        first_id_by_shingles.setdefault(shingles, doc_id)
    scored_pairs = (
        (a, b, len(x & y) / len(x | y))
        for (x, a), (y, b) in combinations(first_id_by_shingles.items(), 2)
    )
    return [pair for pair in scored_pairs if pair[2] >= similarity.threshold]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(1, 0.5, 1), SimilarityConfig(2, 0.6, 9)],
)
def test_similar_pairs_match_brute_force(spark, similarity):
    texts = [
        apply_random_edits(generate_text(n % 8, 8 + 14 * (n % 8)), n, n % 7)
        for n in range(240)
    ]
    pairs_df, members_df = jaccard_links(documents(spark, texts), similarity)
    expected = reference_similar_pairs(texts, similarity)
    assert_same_rows(pairs_df, expected)
    assert (
        members_df.count() == len(texts)
        and min(jaccard for *_, jaccard in expected) == similarity.threshold
    )


def test_transitively_similar_documents_form_one_component(spark):
    words = generate_text(1, 700).split()
    offsets = [*range(0, 300, 10), *range(320, 600, 10)]
    texts = [" ".join(words[offset : offset + 100]) for offset in reversed(offsets)]
    components = rows_of(jaccard_components(documents(spark, texts)))
    assert components == [(n, 96, 0 if n < 28 else 28) for n in range(len(texts))]


def test_prefix_is_extended_unless_next_shingles_are_frequent(spark):
    def prefix_matches(doc_frequencies):
        return optimal_prefix_matches(lit(doc_frequencies), lit(75), SimilarityConfig())

    match_columns = [
        prefix_matches([2] * 100),
        prefix_matches([2] * 27 + [9000] * 73),
        prefix_matches([2] * 26 + [9000] * 74),
    ]
    assert tuple(spark.range(1).select(match_columns).first()) == (4, 2, 1)


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)


def test_edge_case_rows(awkward):
    deduplicated_df = drop_near_duplicates(awkward)
    assert deduplicated_df.columns == awkward.columns
    assert rows_of(deduplicated_df.select("doc_id", "component_id")) == [
        (doc_id, "mine") for doc_id in (1, 3, 4, 5, 6, 7)
    ]


def test_empty_input(no_documents):
    assert jaccard_components(no_documents).collect() == []
