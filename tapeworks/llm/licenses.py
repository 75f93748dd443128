"""Detect license notices with a paragraph classifier and confirm them against templates.

A multinomial logistic regression on binary unigram and bigram features assigns each paragraph to a
license family or to ``unknown``, the class for all other text. It is fitted on a bounded sample. Its
few thousand weights are then inlined in a column expression, so scanning the corpus needs no shuffle.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    exp,
    explode,
    flatten,
    from_json,
    lit,
    log,
    lower,
    map_from_arrays,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tapeworks.llm import license_notices
from tapeworks.llm.documents import with_fields
from tapeworks.llm.license_notices import UNKNOWN
from tapeworks.llm.text import let, ngram_hashes, null_to_empty
from tapeworks.sources.scratch import working_tables

_VARIANTS_PER_TEXT = 4
_HOLDOUT_MODULUS = 5
_TEMPERATURES = (0.5, 0.6, 0.7, 0.85, 1.0, 1.2, 1.5, 2.0, 3.0)
_UNKNOWN_SHIFTS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class LicenseClassifier:
    """Linear model with one weight per license family and hashed n-gram. The first family is ``unknown``."""

    families: list[str]
    intercepts: list[float]
    ngrams: list[int]
    weights: list[list[float]]

    def logits(self, ngrams: Column) -> Column:
        """Return the logit of each family for a paragraph's :func:`paragraph_ngrams`."""
        # Map lookups are linear scans, so the most frequent n-grams come first.
        weights = map_from_arrays(
            _array_literal(self.ngrams, "bigint"),
            _array_literal(self.weights, "array<double>"),
        )
        return aggregate(
            _filter_to_vocabulary(ngrams, self.ngrams),
            _array_literal(self.intercepts, "double"),
            lambda scores, ngram: zip_with(
                scores, weights[ngram], lambda score, weight: score + weight
            ),
        )


def fit_license_classifier(
    docs: DataFrame,
    labelled_texts: Sequence[tuple[str, str]] | None = None,
    sample_paragraphs: int = 2000,
    separator: str = "\n",
    seed: int = 0,
) -> LicenseClassifier:
    """Fit a classifier on labelled ``(family, text)`` pairs, by default those of the common licenses.

    Up to ``sample_paragraphs`` paragraphs are sampled from ``docs`` as background text. They serve as
    ``unknown`` examples, and are prepended to labelled texts so the model learns to ignore context. If the
    corpus is empty, only the labelled texts are used. A fifth of the examples is held out for calibration.
    """
    labelled_texts = (
        license_notices.labelled_texts() if labelled_texts is None else labelled_texts
    )
    families = [UNKNOWN, *sorted({family for family, _ in labelled_texts} - {UNKNOWN})]
    rows = [
        {"label": families.index(family), "text": text}
        for family, text in labelled_texts
    ]
    labelled = docs.sparkSession.range(1, numPartitions=1).select(
        posexplode(_array_literal(rows, "struct<label: int, text: string>")).alias(
            "wording", "row"
        )
    )
    with working_tables(docs.sparkSession) as store:
        background = store(_sample_paragraphs(docs, sample_paragraphs, separator, seed))
        examples = store(
            _build_training_examples(
                store(labelled.select("wording", "row.*")), background, seed
            )
        )
        vectorizer = CountVectorizer(
            inputCol="terms", outputCol="features", binary=True
        ).fit(examples)
        lr_model = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=50
        ).fit(vectorizer.transform(examples.filter(~col("held_out"))))
        ngrams = list(map(int, vectorizer.vocabulary))
        weights = lr_model.coefficientMatrix.toArray().T.tolist()
        model = LicenseClassifier(
            families, lr_model.interceptVector.toArray().tolist(), ngrams, weights
        )
        return _calibrate(model, examples.filter("held_out"))


def scan_licenses(
    docs: DataFrame,
    classifier: LicenseClassifier,
    templates: Mapping[str, Sequence[str]] | None = None,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
    separator: str = "\n",
) -> DataFrame:
    """Classify every paragraph, and add ``notices``, ``licenses`` and ``license`` to each row.

    ``notices`` lists each ``paragraph`` (zero-based index) whose predicted ``family`` reaches
    ``min_probability``; all others are treated as unknown. A notice's ``similarity`` is the largest fraction
    of n-grams it contains from any one template of that family, and it is ``confirmed`` if this reaches
    ``min_similarity``. ``licenses`` is the sorted list of confirmed families. ``license`` is the family of
    the most probable confirmed notice (ties go to the name that sorts last), or ``unknown`` if there is none.

    Null and empty texts have no notices. Long texts are not truncated. Rows are classified on their text
    alone, so null and duplicate ids pass through. Added columns overwrite existing columns of the same
    name. Empty input produces empty output.
    """
    families = _array_literal(classifier.families, "string")
    template_ngrams = _template_ngrams(
        docs, classifier.families, templates or license_notices.templates()
    )

    def build_notice(ngrams: Column, probs: Column, paragraph_idx: Column) -> Column:
        best_idx = (array_position(probs, array_max(probs)) - 1).cast("int")
        similarity = _max_containment(template_ngrams[best_idx], ngrams)
        notice = struct(
            paragraph_idx.alias("paragraph"),
            families[best_idx].alias("family"),
            array_max(probs).alias("probability"),
            similarity.alias("similarity"),
            (similarity >= min_similarity).alias("confirmed"),
        )
        return when((best_idx > 0) & (array_max(probs) >= min_probability), notice)

    def classify(text: Column, paragraph_idx: Column) -> Column:
        return let(
            paragraph_ngrams(text),
            lambda ngrams: let(
                _softmax(classifier.logits(ngrams)),
                lambda probs: build_notice(ngrams, probs, paragraph_idx),
            ),
        )

    notices = array_compact(
        transform(split(null_to_empty("text"), separator), classify)
    )
    return with_fields(docs, let(notices, _summarise_licenses))


def paragraph_ngrams(text: Column) -> Column:
    """Return unigram and bigram hashes of a text's lowercased alphanumeric tokens."""
    tokens = regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)
    return let(
        tokens,
        lambda token_array: concat(
            ngram_hashes(token_array, 1), ngram_hashes(token_array, 2)
        ),
    )


def _summarise_licenses(notices: Column) -> Column:
    confirmed = F.filter(notices, lambda notice: notice["confirmed"])
    scored_families = transform(
        confirmed,
        lambda notice: struct(notice["probability"], notice["family"].alias("family")),
    )
    return struct(
        coalesce(array_max(scored_families)["family"], lit(UNKNOWN)).alias("license"),
        sort_array(array_distinct(confirmed["family"])).alias("licenses"),
        notices.alias("notices"),
    )


def _sample_paragraphs(
    docs: DataFrame, sample_size: int, separator: str, seed: int
) -> DataFrame:
    """Sample one paragraph each from up to ``sample_size`` texts as ``(number, context)``, excluding known notices."""
    sample_hash = pmod(xxhash64(lit(seed), "text"), lit(1 << 53))
    paragraph = let(
        split("text", separator),
        lambda paragraphs: paragraphs[(sample_hash % size(paragraphs)).cast("int")],
    )
    templates = license_notices.templates()
    containment = _max_containment(
        flatten(_template_ngrams(docs, list(templates), templates)), col("ngrams")
    )
    return (
        docs.filter(
            col("text").isNotNull()
            & (sample_hash / (1 << 53) < 2 * sample_size / max(docs.count(), 1))
        )
        .select(sample_hash.alias("draw"), paragraph.alias("context"))
        .distinct()
        .orderBy("draw")
        .limit(sample_size)
        .transform(
            with_fields, struct(paragraph_ngrams(col("context")).alias("ngrams"))
        )
        .filter(containment < 1)
        .select(
            (row_number().over(Window.orderBy("draw")) - 1).alias("number"), "context"
        )
    )


def _build_training_examples(
    labelled: DataFrame, background: DataFrame, seed: int
) -> DataFrame:
    """Build ``(label, ngrams, terms, held_out)`` from labelled texts, with and without context, and background text."""
    vocabulary = [
        row[0]
        for row in labelled.select(explode(paragraph_ngrams(col("text"))))
        .distinct()
        .collect()
    ]
    variant_hash = xxhash64(lit(seed), "wording", "variant")
    context_idx = when(
        col("variant") % 2 == 1, pmod(variant_hash, lit(max(background.count(), 1)))
    )
    augmented = (
        labelled.withColumn(
            "variant", explode(sequence(lit(1), lit(_VARIANTS_PER_TEXT)))
        )
        .join(background, context_idx == col("number"), "left")
        .select(
            "label",
            concat_ws(" ", "context", "text").alias("text"),
            xxhash64(variant_hash).alias("draw"),
        )
    )
    negatives = background.select(lit(0), "context", xxhash64(lit(seed), "number"))
    return (
        augmented.union(negatives)
        .withColumn(
            "ngrams", _filter_to_vocabulary(paragraph_ngrams(col("text")), vocabulary)
        )
        .withColumn("terms", col("ngrams").cast("array<string>"))
        .withColumn("held_out", col("draw") % _HOLDOUT_MODULUS == 0)
        .drop("text")
        .repartition(1)
        .sortWithinPartitions("draw")
    )


def _calibrate(model: LicenseClassifier, held_out: DataFrame) -> LicenseClassifier:
    """Apply the temperature and ``unknown`` logit shift that maximize the held-out log-likelihood."""
    shifted = transform(
        "logits",
        lambda score, family_idx: when(family_idx == 0, score + col("shift")).otherwise(
            score
        ),
    )
    scaled = transform(shifted, lambda score: score / col("temperature"))
    best_params = (
        held_out.select("label", model.logits(col("ngrams")).alias("logits"))
        .withColumn("temperature", explode(lit(list(_TEMPERATURES))))
        .withColumn("shift", explode(lit(list(_UNKNOWN_SHIFTS))))
        .groupBy("temperature", "shift")
        .agg(F.sum(log(_softmax(scaled)[col("label")])).alias("likelihood"))
        .orderBy(desc("likelihood"), "temperature", "shift")
        .first()
    )
    temperature, shift = best_params[:2] if best_params else (1.0, 0.0)
    return replace(
        model,
        intercepts=[
            value / temperature
            for value in (model.intercepts[0] + shift, *model.intercepts[1:])
        ],
        weights=[[weight / temperature for weight in row] for row in model.weights],
    )


def _template_ngrams(
    docs: DataFrame, families: Sequence[str], templates: Mapping[str, Sequence[str]]
) -> Column:
    """Return an array literal of the distinct n-grams in each template, grouped by family."""
    texts = _array_literal(
        [list(templates.get(family, ())) for family in families], "array<string>"
    )
    hashed = transform(
        texts,
        lambda family_texts: transform(
            family_texts, lambda text: array_distinct(paragraph_ngrams(text))
        ),
    )
    return _array_literal(
        docs.sparkSession.range(1, numPartitions=1).select(hashed).first()[0],
        "array<array<bigint>>",
    )


def _max_containment(templates: Column, ngrams: Column) -> Column:
    scores = transform(
        templates,
        lambda template: try_divide(
            size(array_intersect(ngrams, template)), size(template)
        ),
    )
    return coalesce(array_max(scores), lit(0.0))


def _softmax(logits: Column) -> Column:
    def normalise(exp_scores: Column) -> Column:
        total = aggregate(exp_scores, lit(0.0), lambda acc, value: acc + value)
        return let(
            total,
            lambda denominator: transform(
                exp_scores, lambda value: value / denominator
            ),
        )

    def exponentiate(scores: Column) -> Column:
        return let(
            array_max(scores),
            lambda max_score: transform(scores, lambda score: exp(score - max_score)),
        )

    return let(let(logits, exponentiate), normalise)


def _filter_to_vocabulary(ngrams: Column, vocabulary: Sequence[int]) -> Column:
    return array_distinct(F.filter(ngrams, lambda ngram: ngram.isin(*vocabulary)))


def _array_literal(values: Sequence, element_type: str) -> Column:
    """Build an arbitrarily nested array that the optimizer constant-folds into a single literal."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
