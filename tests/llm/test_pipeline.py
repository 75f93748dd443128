"""Tests for the corpus pipeline, in which each stage consumes the previous stage's output."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col

from corpus_pipeline import STAGES, run, run_with_checkpoints
from tapeworks.sources.scratch import materialize
from tests.comparison import rows_of
from tests.llm.corpora import DOCUMENTS_SCHEMA, apply_random_edits, generate_text
from tests.made_up import create_arrow_table, create_dataframe

pytestmark = pytest.mark.usefixtures("tokenizer")

CLEAN_TEXTS = [generate_text(n, 200) for n in range(30)]
ROWS = [
    *(
        (
            n,
            f"{text}\nFiled under {generate_text(-n, 1)} by the desk",
            "en",
            "abc"[n % 3],
            0,
        )
        for n, text in enumerate(CLEAN_TEXTS)
    ),
    (30, "too short", "en", "a", 0),
    (31, "spam " * 100, "en", "a", 0),
    (32, CLEAN_TEXTS[1], "en", "a", 0),
    (33, apply_random_edits(CLEAN_TEXTS[2], 1, 2), "en", "a", 0),
]


def test_stage_outputs_are_correct_and_match_end_to_end_run(spark, tmp_path):
    stage_dfs = [create_dataframe(spark, ROWS, DOCUMENTS_SCHEMA)]
    for _, stage in STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))
    docs_df, filtered_df, cleaned_df, deduplicated_df, mixed_df, packed_df = stage_dfs

    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    assert rows_of(filtered_df.select("doc_id", "text")) == [
        row[:2] for row in ROWS if row[0] not in (30, 31)
    ]
    expected_texts = [ROWS[0][1], *CLEAN_TEXTS[1:]]
    assert [text for _, text in rows_of(cleaned_df.select("doc_id", "text"))] == [
        *expected_texts,
        ROWS[32][1],
        ROWS[33][1],
    ]
    assert rows_of(deduplicated_df.select("doc_id", "text", "n_chars")) == [
        (n, text, len(text)) for n, text in enumerate(expected_texts)
    ]
    assert Counter(row.source for row in mixed_df.collect()) == {
        "a": 5,
        "b": 10,
        "c": 15,
    }
    assert rows_of(packed_df.select("doc_id")) == rows_of(mixed_df.select("doc_id"))

    pq.write_table(
        create_arrow_table(ROWS, DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    assert rows_of(run(spark, str(tmp_path))) == rows_of(packed_df)
    checkpointed_dfs = run_with_checkpoints(
        spark, str(tmp_path), str(tmp_path / "stages")
    )
    assert list(map(rows_of, checkpointed_dfs.values())) == list(
        map(rows_of, stage_dfs[1:])
    )


def test_checkpointed_run_resumes_after_failure_and_recomputes_downstream_stages(
    spark, tmp_path, monkeypatch
):
    pq.write_table(
        create_arrow_table(ROWS, DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    started_stages = []

    def make_filter_stage(name, condition):
        def stage(spark, docs_df, sf_dir):
            started_stages.append(name)
            return docs_df.filter(condition)

        return name, stage

    def run_filters(first_condition, second_condition):
        monkeypatch.setattr(
            "corpus_pipeline.STAGES",
            [
                make_filter_stage("first", first_condition),
                make_filter_stage("second", second_condition),
            ],
        )
        return rows_of(
            run_with_checkpoints(spark, str(tmp_path), str(tmp_path / "stages"))[
                "second"
            ].select("doc_id")
        )

    with pytest.raises(Exception, match="made-up fault"):
        run_filters(
            "doc_id < 3", assert_true(col("doc_id") < 2, "made-up fault").isNull()
        )
    assert (
        run_filters("doc_id < 3", "doc_id > 0")
        == run_filters("doc_id < 3", "doc_id > 0")
        == [(1,), (2,)]
    )
    assert started_stages == ["first", "second", "second"]

    next(tmp_path.glob("stages/first/*/_SUCCESS")).unlink()
    assert run_filters("doc_id < 2", "doc_id > 0") == [(1,)]


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [1, 2, 3, 7]),
        ("line_dedup", [1, 2, 3, 4, 5, 6, 7]),
        ("jaccard_join", [1, 3, 4, 5, 6, 7]),
        ("source_mix", [1, 1, 1, 2, 2, 2, 3, 3, 3, 7]),
        ("packing", [None, 1, 1, 2, 3, 3, 4, 5, 6, 7]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, awkward, name, ids):
    result_df = dict(STAGES)[name](spark, awkward, "")
    docs_df = result_df.filter("token_start = 0") if name == "packing" else result_df
    assert rows_of(docs_df.select("doc_id")) == [(doc_id,) for doc_id in ids]


def test_empty_input(spark, tmp_path):
    pq.write_table(
        create_arrow_table([], DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    assert run(spark, str(tmp_path)).collect() == []
