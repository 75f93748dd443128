"""Check that corpus queries with a SQL equivalent return exactly the same results as the reference SQL."""

import pytest

from tapeworks.llm import queries
from tapeworks.llm.sql import statement
from tests.comparison import assert_same_table
from tests.llm.corpora import run_corpus_sql

QUERY_NAMES = [
    "substring_dedup",
    "quality_rules",
    "jaccard_join",
    "exact_dedup",
    "warc_round_trip",
]


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_reference_sql_on_sample_data(spark, sample_data, name):
    data_dir = str(sample_data / "sf0.01")
    assert_same_table(
        getattr(queries, name)(spark, data_dir),
        run_corpus_sql(data_dir, statement(name)),
    )


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_reference_sql_on_edge_case_corpus(
    spark, odd_corpus, small_batches, name
):
    assert_same_table(
        getattr(queries, name)(spark, odd_corpus),
        run_corpus_sql(odd_corpus, statement(name)),
    )
