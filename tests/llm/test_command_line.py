"""Tests for the corpus query CLI."""

import pytest

from tapeworks.llm.__main__ import main
from tapeworks.llm.queries import read_corpus


def test_query_writes_result_to_output_path(spark, odd_corpus, tmp_path):
    main(
        ["exact_dedup", "--data-dir", odd_corpus, "--output", str(tmp_path / "result")],
        spark,
    )
    assert (
        spark.read.parquet(str(tmp_path / "result")).count()
        == read_corpus(spark, odd_corpus).count()
    )


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    descriptions = capsys.readouterr().out.rpartition("\n\n")[2].splitlines()
    assert len(descriptions) == 10 and descriptions[0].startswith(
        "balanced_sharding: Each document"
    )
