"""Test document generators. All text is synthetic, including the deliberate edge cases."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.made_up import create_arrow_table, create_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"

# Names that collide with the operators' output or intermediate columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "kept",
        "KEEP_ID",
        "size",
        "count",
        "words",
        "removed_lines",
        "removed_spans",
        "positions",
        "templates",
    ),
    *(
        "text_sha256",
        "component_id",
        "shard",
        "epoch",
        "key",
        "license",
        "notices",
        "row",
        "host",
        "a.b",
        "c`d",
    ),
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds have no word sequences in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé雲", k=rng.randint(3, 11)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [
                [],
                ["the"],
                [generate_text(rng.randrange(10**9), 1)],
                ["of", words[index]],
            ]
        )
    return " ".join(words)


def document_rows(
    texts: Iterable[str | None], source: str | None = "web"
) -> list[tuple]:
    return [
        (doc_id, text, "en", source, text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_dataframe(spark, document_rows(texts), DOCUMENTS_SCHEMA)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    extra_columns = [lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return docs_df.select(
        "*", *extra_columns, create_map(lit("unordered"), lit(1)).alias("tags")
    )


STORY = generate_text(1, 80)
OTHER_STORY = "zz " + generate_text(2, 79)
EPIC = generate_text(3, 120_000)


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of edge-case documents.

    ID 1 has duplicate rows, 2 has the same text as 1, 3 has two different texts, 4 to 6 have null
    or blank text, 7 is very large, and one row has a null ID.
    """
    rows = [
        (1, STORY, "en", "web", 1),
        (1, STORY, "en", "web", 1),
        (2, STORY, None, None, None),
        (3, OTHER_STORY, "en", "web", 1),
        (3, "a lesser text", "en", "web", 1),
        (4, None, None, None, None),
        (5, "", "en", "", 0),
        (6, " \n\t", "en", "web", 3),
        (7, EPIC, "en", "books", 1),
        (None, generate_text(4, 80), "en", "web", 1),
    ]
    return with_conflicting_columns(create_dataframe(spark, rows, DOCUMENTS_SCHEMA))


def write_edge_case_corpus(output_dir: Path) -> str:
    """Write a corpus with shuffled IDs, exact and near duplicates, shared passages and lines, unusual whitespace and nulls."""
    rng = random.Random(5)
    shared_passage = generate_text(10, 130)
    base_text = generate_text(11, 100)
    texts = [
        *(
            None,
            "",
            " \t\r\n",
            "one",
            "ONE",
            "É",
            "é",
            "a b c d",
            "a\tb\x0bc\x0cd",
            "a b c d e",
            "a b c\x1fd",
        ),
        *(
            "\U0001f600 \x00 #*$%&|<>",
            "x\x00",
            "x",
            "la " * 49,
            "la " * 50,
            "la " * 400,
            "tick tock " * 90,
        ),
        *(
            " ".join(
                [
                    generate_text(n, n % 37),
                    *shared_passage.split()[n % 9 :][: 47 + n % 7],
                    str(n),
                ]
            )
            for n in range(100, 140)
        ),
        *(apply_random_edits(base_text, n, n % 6) for n in range(60)),
        *(
            f"{generate_text(n, 30 + n % 50)}\nPage  {n} of ALL\r\n\nsame\nsame\n{shared_passage * (n % 2)}"
            for n in range(200, 240)
        ),
        *[generate_text(12, 70)] * 30,
        base_text.upper().replace(" ", " \n "),
        f"{generate_text(13, 60)} {generate_text(13, 60)}",
        f"{generate_text(14, 9000)} {shared_passage} {generate_text(15, 9000)}",
    ]
    doc_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), len(texts) - 2)]
    rng.shuffle(doc_ids)
    sources = rng.choices(["hot", "hot", "hot", "b", None], k=len(texts))
    doc_rows = [
        (doc_id, text, None, source, 0)
        for doc_id, text, source in zip(doc_ids, texts, sources, strict=True)
    ]
    page_rows = [(doc_id, source, text) for doc_id, text, _, source, _ in doc_rows]
    page_rows += [
        (1000 + n, "https://example.org/", "é" * 49 + "xx"[: 1 + n % 2])
        for n in range(4)
    ]
    pq.write_table(
        create_arrow_table(doc_rows, DOCUMENTS_SCHEMA), output_dir / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table(page_rows, PAGES_SCHEMA), output_dir / "pages.parquet"
    )
    return str(output_dir)


def run_corpus_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()
