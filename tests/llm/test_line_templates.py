"""Tests for removing lines that match recurring templates. All names and addresses are fictional."""

import math
import re
from collections import Counter, defaultdict

import pytest

from tapeworks.llm.line_templates import TemplateTreeConfig, drop_template_lines
from tapeworks.llm.queries import line_dedup, read_corpus
from tapeworks.llm.text import WORD_PATTERN
from tests.comparison import rows_of
from tests.llm.corpora import EPIC, OTHER_STORY, STORY, documents, generate_text


def reference_line_dedup(texts):
    """Yield the expected ``line_dedup`` rows, computing every line's template without pruning infrequent leaves."""

    def get_token_keys(line):
        tokens = [
            "<*>" if re.search("[0-9@/]", word) else word
            for word in re.findall(WORD_PATTERN, line)
        ]
        return [
            (len(tokens), *tokens[:2], position, token)
            for position, token in enumerate(tokens)
        ]

    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    support = Counter(
        key
        for lines in lines_by_doc.values()
        for line in lines
        for key in get_token_keys(line)
    )

    def extract_template(line):
        token_keys = get_token_keys(line)
        if all(key[-1] == "<*>" for key in token_keys):
            return None
        baseline_support = sorted((support[key] for key in token_keys), reverse=True)[
            math.ceil(len(token_keys) * 70 / 100) - 1
        ]
        return " ".join(
            key[-1] if 2 * support[key] > baseline_support else "<*>"
            for key in token_keys
        )

    templates_by_doc = {
        doc_id: list(map(extract_template, lines))
        for doc_id, lines in lines_by_doc.items()
    }
    texts_by_template = defaultdict(set)
    for doc_id, templates in templates_by_doc.items():
        for template in filter(None, templates):
            texts_by_template[template].add(texts[doc_id])
    for doc_id, templates in templates_by_doc.items():
        removed_lines = [
            index
            for index, template in enumerate(templates)
            if len(texts_by_template[template]) >= 10
        ]
        cleaned_text = "\n".join(
            line
            for index, line in enumerate(lines_by_doc[doc_id])
            if index not in removed_lines
        )
        yield doc_id, cleaned_text if removed_lines else texts[doc_id], removed_lines, [
            templates[index] for index in removed_lines
        ]


@pytest.mark.parametrize("corpus", ["sample", "odd"])
def test_query_matches_reference_implementation(spark, sample_data, odd_corpus, corpus):
    data_dir = odd_corpus if corpus == "odd" else str(sample_data / "sf0.01")
    expected = list(
        reference_line_dedup(
            dict(rows_of(read_corpus(spark, data_dir).select("doc_id", "text")))
        )
    )
    assert rows_of(line_dedup(spark, data_dir)) == expected
    assert any(removed_lines for _, _, removed_lines, _ in expected)


def test_masks_variable_fields_and_separates_templates_in_same_leaf(spark):
    def build_page(n):
        unique_line = f"Posted by {generate_text(n, 6)}"
        byline = f"Posted by {generate_text(n % 5, 1)} on 2024-03-{n} in the forum"
        anonymous_byline = f"Posted by a member who wishes to {generate_text(n, 1)}"
        return unique_line, "\n".join(
            [
                byline,
                unique_line,
                *[anonymous_byline] * (n < 10),
                *["Thanks for reading"] * (n < 9),
            ]
        )

    unique_lines, texts = zip(*map(build_page, range(40)), strict=True)
    cleaned_rows = rows_of(
        drop_template_lines(documents(spark, texts)).select(
            "doc_id", "text", "templates"
        )
    )
    assert [text for _, text, _ in cleaned_rows] == [
        line + "\nThanks for reading" * (n < 9) for n, line in enumerate(unique_lines)
    ]
    assert cleaned_rows[0][2] == [
        "Posted by <*> on <*> in the forum",
        "Posted by a member who wishes to <*>",
    ]


def test_keep_first_preserves_template_in_first_document_and_its_duplicates(spark):
    texts = ["see page 1\n\n7", "see page 2\n\n7", "see page 1\n\n7", "see page 3"]
    cleaned_df = drop_template_lines(
        documents(spark, texts), TemplateTreeConfig(min_documents=2), keep_first=True
    )
    assert [text for _, text in rows_of(cleaned_df.select("doc_id", "text"))] == [
        texts[0],
        "\n7",
        texts[0],
        "",
    ]


def test_edge_case_rows(awkward):
    cleaned_df = drop_template_lines(
        awkward, TemplateTreeConfig(min_documents=2)
    ).select("doc_id", "text", "templates", "key")
    expected_texts = [STORY, STORY, OTHER_STORY, None, "", " \n\t", EPIC]
    assert rows_of(cleaned_df) == [
        (doc_id, text, [], "mine") for doc_id, text in enumerate(expected_texts, 1)
    ]


def test_empty_input(no_documents):
    assert drop_template_lines(no_documents).collect() == []
