"""Tests for deduplication by document ID: which row is kept and which rows are shuffled."""

from tapeworks.llm.documents import deduplicate_by_id
from tapeworks.session import scoped_settings
from tests.comparison import rows_of
from tests.made_up import create_dataframe

ROWS = [
    ("b", 1, "x"),
    ("a", 1, "z"),
    (None, 1, "z"),
    ("c", 2, "x"),
    ("c", 2, "y"),
    ("d", 3, None),
    ("e", None, "x"),
]
SCHEMA = "text string, doc_id bigint, source string"


def test_keeps_max_text_per_id_and_breaks_ties_on_other_columns(spark):
    for rows in (ROWS, ROWS[::-1] * 2):
        assert rows_of(deduplicate_by_id(create_dataframe(spark, rows, SCHEMA))) == [
            ("b", 1, "x"),
            ("c", 2, "y"),
            ("d", 3, None),
        ]


def test_rows_with_unique_ids_are_not_shuffled(spark, capsys):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicate_by_id(create_dataframe(spark, ROWS, SCHEMA)).explain()
    unshuffled_plan, shuffled_plan = capsys.readouterr().out.split(
        "Exchange hashpartitioning"
    )
    assert (
        "LeftAnti, BuildRight" in unshuffled_plan
        and "LeftSemi, BuildRight" in shuffled_plan
    )
