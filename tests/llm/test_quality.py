"""Tests for text statistics and per-host boilerplate removal."""

from pyspark.sql.functions import array, col, inline

from tapeworks.llm.quality import (
    QualityThresholds,
    apply_quality_rules,
    text_statistics,
)
from tests.comparison import rows_of
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EPIC,
    OTHER_STORY,
    STORY,
    documents,
    generate_text,
)
from tests.made_up import create_dataframe


def test_text_statistics_match_hand_computed_values(spark):
    texts = ["a b c x a b c", "la la la la", "<é> #1\n<é> #1\n \n \n\U0001f600", "a b"]
    stats_df = documents(spark, texts).select(
        "doc_id", inline(array(text_statistics(col("text"))))
    )
    assert rows_of(stats_df) == [
        (0, 7, 7, 0, 0, 6),
        (1, 4, 8, 0, 0, 4),
        (2, 5, 11, 6, 1, 0),
        (3, 2, 2, 0, 0, 0),
    ]


def test_removes_line_only_if_repeated_in_enough_distinct_texts_per_host(spark):
    def make_page(doc_id, source, body):
        return (
            doc_id,
            f"{body}\n{'Page' if doc_id % 2 else ' PAGE '} {len(body)} of our site",
            "en",
            source,
            0,
        )

    rows = [
        *(make_page(n, None, generate_text(n, 60)) for n in range(5)),
        *(make_page(n, "on the limit", generate_text(n, 60)) for n in range(5, 9)),
        *(make_page(n, "copies", generate_text(9, 60)) for n in range(10, 30, 2)),
    ]
    result_df = apply_quality_rules(
        create_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    ).select("doc_id", "text", "removed_lines", "kept")
    assert rows_of(result_df) == [
        (n, generate_text(n, 60), [1], True) if n < 5 else (n, text, [], True)
        for n, text, *_ in rows
    ]


def test_keeps_repeated_line_within_host_share_threshold(spark):
    texts = [
        generate_text(n, 3) + "\nrare" * (n < 10) + "\ncommon" * (n < 11)
        for n in range(100)
    ]
    result_df = apply_quality_rules(
        documents(spark, texts), limits=QualityThresholds(max_line_host_share=0.1)
    )
    assert [text for _, text in rows_of(result_df.select("doc_id", "text"))] == [
        t.removesuffix("\ncommon") for t in texts
    ]


def test_flags_document_as_depleted_when_over_half_its_words_are_removed(spark):
    texts = [
        f"{generate_text(99, 40)}\n{generate_text(body_words, body_words)}"
        for body_words in (39, 40, 41, 42, 9)
    ]
    result_df = apply_quality_rules(documents(spark, texts)).select(
        "doc_id", "base_failed", "depleted", "kept"
    )
    expected = [(False, True, False), *[(False, False, True)] * 3, (True, True, False)]
    assert [row[1:] for row in rows_of(result_df)] == expected


def test_handles_edge_case_rows(awkward):
    assert rows_of(
        apply_quality_rules(awkward).select("doc_id", "text", "n_words", "kept", "size")
    ) == [
        (1, STORY, 80, True, "mine"),
        (2, STORY, 80, True, "mine"),
        (3, OTHER_STORY, 80, True, "mine"),
        (4, None, 0, False, "mine"),
        (5, "", 0, False, "mine"),
        (6, " \n\t", 0, False, "mine"),
        (7, EPIC, 120_000, True, "mine"),
    ]


def test_handles_empty_input(no_documents):
    assert apply_quality_rules(no_documents).collect() == []
