"""Tests that substring deduplication detects repeated passages at any alignment and removes the exact spans."""

import pytest

from tapeworks.llm.queries import read_corpus
from tapeworks.llm.substrings import DifferenceCover, remove_repeated_passages
from tapeworks.session import scoped_settings
from tests.comparison import rows_of
from tests.llm.corpora import EPIC, OTHER_STORY, STORY, documents, generate_text


def test_detects_window_length_passage_at_every_offset_pair(spark):
    period = DifferenceCover().period
    texts = []
    expected = []
    for pair_index in range(period * period):
        first_offset, second_offset = divmod(pair_index, period)
        for length in (49, 50):
            passage = generate_text(2 * pair_index + length, length)
            texts += [
                f"{'a ' * first_offset}{passage}",
                f"{'b ' * second_offset}{passage} end",
            ]
            expected += [
                [],
                (
                    [{"start": second_offset, "stop": second_offset + 50}]
                    if length == 50
                    else []
                ),
            ]
    spans_df = remove_repeated_passages(documents(spark, texts)).select(
        "doc_id", "removed_spans"
    )
    assert [spans for _, spans in rows_of(spans_df)] == expected


def test_merges_spans_and_preserves_remaining_whitespace(spark):
    texts = [
        "a b c d  e f g h",
        " x\ty a b c d e f g h\n\nz\n",
        "a b c q b c d e",
        "b c d q a b c d\n",
    ]
    deduplicated_df = remove_repeated_passages(
        documents(spark, texts), window=4, cover=DifferenceCover(3, (0, 1))
    )
    assert rows_of(
        deduplicated_df.select("doc_id", "text", "n_words", "n_removed")
    ) == [
        (0, texts[0], 8, 0),
        (1, " x\ty z\n", 11, 8),
        (2, "a b c q ", 8, 4),
        (3, "b c d q ", 8, 4),
    ]


def test_shuffles_text_column_only_once(spark, odd_corpus, capsys):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = remove_repeated_passages(read_corpus(spark, odd_corpus))
        deduplicated_df.collect()
    deduplicated_df.explain()
    assert (
        capsys.readouterr().out.partition("== Initial Plan ==")[0].count("text:string")
        == 1
    )


def test_rejects_invalid_or_oversized_difference_cover(spark):
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(7, (0, 1, 2))
    with pytest.raises(ValueError, match="no longer"):
        remove_repeated_passages(documents(spark, ["a"]), window=30)


def test_handles_edge_case_rows(awkward):
    deduplicated_df = remove_repeated_passages(awkward)
    assert rows_of(
        deduplicated_df.select("doc_id", "text", "n_words", "n_removed", "`a.b`")
    ) == [
        (1, STORY, 80, 0, "mine"),
        (2, "", 80, 80, "mine"),
        (3, OTHER_STORY, 80, 0, "mine"),
        (4, None, 0, 0, "mine"),
        (5, "", 0, 0, "mine"),
        (6, " \n\t", 0, 0, "mine"),
        (7, EPIC, 120_000, 0, "mine"),
    ]


def test_handles_empty_input(no_documents):
    assert remove_repeated_passages(no_documents).collect() == []
