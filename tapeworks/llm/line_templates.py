"""Remove boilerplate lines whose template recurs across documents, such as "Posted by <*> on <*>".

Lines are routed through a fixed-depth parse tree (He et al., "Drain", 2017): first by token count,
then by each leading token. Drain then merges the lines in a leaf sequentially. This implementation
infers variable fields from token frequencies instead, so the result is order-independent and a skewed
leaf, such as one holding a third of all lines, is spread across many tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    element_at,
    exists,
    greatest,
    inline,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tapeworks.llm.documents import join_results, deduplicate_by_id, hint_shuffle_hash
from tapeworks.llm.text import let, lines, remove_lines, words
from tapeworks.operators.relational import evaluate_once, salted_join
from tapeworks.sources.scratch import Materializer, materialize, working_tables

WILDCARD = "<*>"

# Tokens containing a digit, at sign or slash are treated as variables: numbers, dates, addresses or paths.
_VARIABLE_TOKEN_PATTERN = "[0-9@/]"
_VARIANT_KEY = ["leaf", "variant"]


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parse tree depth, minimum percentage of constant tokens and minimum document frequency for a template."""

    leading_tokens: int = 2
    min_constant_percent: int = 70
    min_documents: int = 10


def drop_template_lines(
    docs: DataFrame,
    config: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines from ``text`` whose template occurs in at least ``min_documents`` distinct documents.

    Documents are counted by distinct text, so exact duplicates do not cause each other to be emptied. With
    ``keep_first``, a template's lines are kept in the text with the smallest id. Adds ``removed_lines``
    (zero-based line numbers) and the ``templates`` of those lines.

    Null and empty texts, blank lines and lines containing only numbers or addresses are left unchanged.
    Long texts and lines are not truncated, and a text with every line removed becomes empty. Rows with a
    null id are dropped and duplicate ids are counted once. Added columns overwrite existing columns of the
    same name; other columns pass through, including nulls. Empty input produces empty output.
    """
    docs = deduplicate_by_id(docs)
    texts = docs.select("doc_id", "text")
    with working_tables(docs.sparkSession) as store:
        leaf_lines = store(_assign_leaves(texts, config))
        variants = store(
            _infer_templates(
                store(_candidate_variants(leaf_lines, texts, config, store)),
                config,
                store,
            )
        )
        matched = salted_join(
            leaf_lines, variants.drop("template"), _VARIANT_KEY, "occurrences"
        )
        matched = store(
            matched.select("doc_id", "text_hash", "number", "leaf", "template_hash")
        )
        lines_to_remove = salted_join(
            matched,
            store(_find_recurring_templates(matched, variants, config)),
            ["leaf", "template_hash"],
            "lines",
        )
        if keep_first:
            lines_to_remove = lines_to_remove.filter(
                col("text_hash") != col("first_text")
            )
        removals = materialize(
            lines_to_remove.groupBy("doc_id")
            .agg(sort_array(collect_list(struct("number", "template"))).alias("lost"))
            .select(
                "doc_id",
                col("lost.number").alias("removed_lines"),
                col("lost.template").alias("templates"),
            )
        )
    array_columns = {
        name: coalesce(name, array()) for name in ("removed_lines", "templates")
    }
    cleaned_text = remove_lines(col("text"), col("removed_lines"))
    return join_results(docs, hint_shuffle_hash(removals)).withColumns(
        {"text": cleaned_text, **array_columns}
    )


def _mask_variable_tokens(tokens: Column) -> Column:
    return transform(
        tokens,
        lambda token: when(token.rlike(_VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(
            token
        ),
    )


def _assign_leaves(texts: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Assign each line a parse tree ``leaf`` and a ``variant``, the hash of all its tokens."""
    exploded = evaluate_once(texts, text_hash=xxhash64("text")).select(
        "doc_id", "text_hash", posexplode(lines("text")).alias("number", "line")
    )
    leaf = xxhash64(
        size("tokens"),
        _mask_variable_tokens(F.slice("tokens", 1, config.leading_tokens)),
    )
    return (
        evaluate_once(exploded, tokens=words("line"))
        .filter(size("tokens") > 0)
        .select(
            "doc_id",
            "text_hash",
            "number",
            leaf.alias("leaf"),
            xxhash64("tokens").alias("variant"),
        )
    )


def _candidate_variants(
    leaf_lines: DataFrame,
    texts: DataFrame,
    config: TemplateTreeConfig,
    store: Materializer,
) -> DataFrame:
    """Return the masked ``tokens`` of each variant whose leaf occurs in at least ``min_documents`` documents."""
    leaf_counts = leaf_lines.groupBy("leaf").agg(
        count_distinct("text_hash").alias("documents"), count("*").alias("lines")
    )
    frequent_leaves = store(
        leaf_counts.filter(col("documents") >= config.min_documents)
    )
    examples = (
        salted_join(leaf_lines, frequent_leaves, ["leaf"], "lines")
        .groupBy(*_VARIANT_KEY)
        .agg(
            count("*").alias("occurrences"),
            F.min(struct("doc_id", "number")).alias("example"),
        )
        .groupBy("example.doc_id")
        .agg(
            collect_list(struct(*_VARIANT_KEY, "occurrences", "example.number")).alias(
                "wanted"
            )
        )
    )

    def add_tokens(doc_lines: Column) -> Column:
        return transform(
            "wanted",
            lambda line: line.withField(
                "tokens", _mask_variable_tokens(words(doc_lines[line["number"]]))
            ),
        )

    return (
        texts.join(hint_shuffle_hash(examples), "doc_id")
        .select(inline(let(lines("text"), add_tokens)))
        .drop("number")
    )


def _infer_templates(
    variants: DataFrame, config: TemplateTreeConfig, store: Materializer
) -> DataFrame:
    """Infer each variant's ``template`` from token support: how many lines in its leaf have a token at that position."""
    token_key = ["leaf", "place", "token"]
    tokens = variants.select(
        *_VARIANT_KEY, "occurrences", posexplode("tokens").alias("place", "token")
    )
    token_support = store(
        tokens.groupBy(*token_key).agg(
            F.sum("occurrences").alias("support"), count("*").alias("variants")
        )
    )
    with_support = (
        salted_join(tokens, token_support, token_key, "variants")
        .groupBy(*_VARIANT_KEY, "occurrences")
        .agg(
            sort_array(collect_list(struct("place", "token", "support"))).alias("cells")
        )
        .filter(exists("cells.token", lambda token: token != WILDCARD))
    )
    with_template = evaluate_once(
        with_support,
        template=let(
            col("cells"), lambda token_stats: _build_template(token_stats, config)
        ),
    )
    return with_template.drop("cells").withColumn("template_hash", xxhash64("template"))


def _build_template(token_stats: Column, config: TemplateTreeConfig) -> Column:
    """Keep the highest-support tokens as constants, and mask tokens with at most half the lowest support among them."""
    num_constants = greatest(
        ceil(size(token_stats) * config.min_constant_percent / 100), lit(1)
    ).cast("int")
    constant_support = element_at(
        sort_array(token_stats["support"], asc=False), num_constants
    )

    def mask_rare_tokens(base_support: Column) -> Column:
        return transform(
            token_stats,
            lambda stat: when(
                2 * stat["support"] > base_support, stat["token"]
            ).otherwise(WILDCARD),
        )

    return concat_ws(" ", let(constant_support, mask_rare_tokens))


def _find_recurring_templates(
    matched: DataFrame, variants: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    return (
        matched.groupBy("leaf", "template_hash")
        .agg(
            count_distinct("text_hash").alias("documents"),
            count("*").alias("lines"),
            min_by("text_hash", "doc_id").alias("first_text"),
        )
        .filter(col("documents") >= config.min_documents)
        .join(
            variants.select("leaf", "template_hash", "template").distinct(),
            ["leaf", "template_hash"],
        )
    )
