"""Paragraph-level licence notice detection using only Spark built-in functions and MLlib.

Each paragraph is represented by its set of in-vocabulary word unigrams and bigrams. A multinomial
logistic regression classifies it as no notice, an unknown licence or one of the known families.
Probabilities are calibrated on held-out examples. A family is only reported if the paragraph also
contains most of one of that family's templates.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise, product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.functions.evaluation import with_columns_no_pushdown
from wattvane.llm.corpus import select_id_and_text
from wattvane.llm.license_texts import (
    NO_NOTICE,
    NON_LICENSE_TEXTS,
    TEMPLATES,
    UNKNOWN,
    UNKNOWN_NOTICES,
)
from wattvane.session import cached

# A newline ends a paragraph after a sentence or before a line with no words. Others are line wraps.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|[^\p{L}\p{N}\n]*\n)"
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"
_NUM_VARIANTS = 60
_NUM_CALIBRATION_VARIANTS = 12
_WORD_CHANGE_PERCENTS = [0, 10, 10, 20, 30]
_TEMPERATURES = (0.4, 0.5, 0.6, 0.7, 0.85, 1.0, 1.2, 1.5, 2.0, 3.0)
_UNKNOWN_SHIFTS = (-1.0, -0.5, 0.0, 0.5, 1.0, 1.5, 2.0, 3.0)


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated class coefficients and family templates. Size is bounded by the training texts."""

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: Mapping[str, Sequence[str]]


def fit_license_model(
    spark: SparkSession,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    unknown_notices: Sequence[str] = UNKNOWN_NOTICES,
    negative_texts: Sequence[str] = NON_LICENSE_TEXTS,
) -> LicenseModel:
    """Train the classifier on the given texts, augmented with word dropout and non-licence text.

    Some variants of each text, and all variants of every fourth unknown notice, are held out to fit
    the temperature and the unknown class prior, so that class is calibrated on unseen licences.
    """
    texts_by_class = {
        NO_NOTICE: ["", *negative_texts],
        UNKNOWN: unknown_notices,
        **templates,
    }
    seeds = [
        {
            "label": label,
            "text": text,
            "unseen": class_name == UNKNOWN and index % 4 == 3,
        }
        for label, (class_name, texts) in enumerate(texts_by_class.items())
        for index, text in enumerate(texts)
    ]
    seeds = _create_literal_df(spark, seeds, "label INT, text STRING, unseen BOOLEAN")
    with cached(_augment_seeds(seeds, negative_texts)) as examples:
        training = examples.where(~F.col("held_out"))
        vectoriser = CountVectorizer(
            inputCol="grams", outputCol="features", binary=True, minDF=3
        )
        vectoriser = vectoriser.fit(training)
        classifier = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=40
        ).fit(vectoriser.transform(training))
        held_out = classifier.transform(
            vectoriser.transform(examples.where("held_out"))
        )
        temperature, shift = _fit_calibration(
            held_out, list(texts_by_class).index(UNKNOWN)
        )

    intercepts = classifier.interceptVector.toArray() / temperature
    intercepts[list(texts_by_class).index(UNKNOWN)] += shift
    weights = (classifier.coefficientMatrix.toArray().T / temperature).tolist()
    return LicenseModel(
        list(texts_by_class),
        intercepts.tolist(),
        dict(zip(vectoriser.vocabulary, weights)),
        templates,
    )


def split_paragraphs(docs: DataFrame) -> DataFrame:
    """Split documents into rows of ``doc_id``, ``paragraph_no`` (zero-based) and ``paragraph``."""
    paragraphs = F.posexplode(F.split("text", _PARAGRAPH_BREAK_PATTERN)).alias(
        "paragraph_no", "paragraph"
    )
    return select_id_and_text(docs).select("doc_id", paragraphs)


def find_notices(
    docs: DataFrame, model: LicenseModel, min_match: float = 0.6
) -> DataFrame:
    """Return one row per paragraph whose probability of being a licence notice exceeds 0.5.

    Returns ``doc_id``, ``paragraph_no``, the ``predicted`` class with its ``probability``, and
    ``template_match``: the highest fraction of a template's bigrams found in the paragraph, across
    that family's templates. ``family`` is the prediction if its probability is at least 0.5 and the
    match is at least ``min_match``, otherwise ``unknown``. Unconfirmed paragraphs are only returned
    if they mention a licence.
    """
    scored = _class_probabilities(split_paragraphs(docs), model)
    notices = scored.where(F.col("chances")[model.classes.index(NO_NOTICE)] < 0.5)
    probability = F.array_max("chances")
    predicted = F.element_at(
        F.lit(model.classes), F.array_position("chances", probability).cast("int")
    )
    notices = notices.withColumns({"predicted": predicted, "probability": probability})

    bigrams = {
        family: list(map(_word_bigrams, texts))
        for family, texts in model.templates.items()
    }
    family_templates = F.try_element_at(
        _nested_literal(bigrams, "MAP<STRING, ARRAY<ARRAY<STRING>>>"), "predicted"
    )
    overlaps = F.transform(
        family_templates, lambda t: F.size(F.array_intersect(t, "grams")) / F.size(t)
    )
    notices = notices.withColumn(
        "template_match", F.coalesce(F.array_max(overlaps), F.lit(0.0))
    )
    is_confirmed = (F.col("probability") >= 0.5) & (
        F.col("template_match") >= min_match
    )
    mentions_license = F.exists("grams", lambda ngram: ngram.startswith("licen"))
    family = F.when(is_confirmed, F.col("predicted")).otherwise(UNKNOWN).alias("family")
    return notices.where(is_confirmed | mentions_license).select(
        "doc_id", "paragraph_no", family, "predicted", "probability", "template_match"
    )


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return ``doc_id``, ``families``, ``n_notices`` and the top-ranked notice for each row.

    Results of ``find_notices`` are ranked confirmed first, then by probability, with ties going to
    the earliest paragraph. ``family`` is ``none`` for documents without a notice, including those
    with null or empty text or a null id. Texts are never truncated. Rows with the same id are
    scanned as one document, but each produces an output row. Other columns are ignored, and empty
    input produces empty output.
    """
    notices = find_notices(docs, model)
    rank_key = F.struct(
        F.col("family") != UNKNOWN, F.round("probability", 9), -F.col("paragraph_no")
    )
    notices_by_doc = notices.groupBy("doc_id").agg(
        F.max_by(F.struct(*notices.columns[1:]), rank_key).alias("lead"),
        F.sort_array(F.collect_set("family")).alias("families"),
        F.count("*").alias("n_notices"),
    )
    return (
        select_id_and_text(docs)
        .join(notices_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("lead.family", F.lit(NO_NOTICE)).alias("family"),
            F.coalesce("families", F.array()).alias("families"),
            F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
            "lead.paragraph_no",
            "lead.probability",
            "lead.template_match",
        )
    )


def _class_probabilities(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """Compute each paragraph's in-vocabulary ``grams`` and class probabilities (``chances``).

    Paragraphs with no such n-grams are dropped: a zero vector is not a notice and matches no
    template.
    """
    vocab_rows = [
        {"gram": ngram, "number": index} for index, ngram in enumerate(model.weights)
    ]
    vocabulary = _create_literal_df(
        paragraphs.sparkSession, vocab_rows, "gram STRING, number INT"
    )
    words = paragraphs.select(
        "doc_id", "paragraph_no", _tokenise(F.col("paragraph")).alias("words")
    )
    bigram = F.concat("word", F.lit(" "), F.get("words", F.col("place") + 1))
    features = (
        words.select("*", F.posexplode("words").alias("place", "word"))
        .select(
            "doc_id", "paragraph_no", F.explode(F.array("word", bigram)).alias("gram")
        )
        .join(F.broadcast(vocabulary), "gram")
        .groupBy("doc_id", "paragraph_no")
        .agg(F.sort_array(F.collect_set("number")).alias("features"))
    )
    weights = _nested_literal(list(model.weights.values()), "ARRAY<ARRAY<DOUBLE>>")
    logits = F.aggregate(
        "features",
        F.lit(model.intercepts),
        lambda acc, index: F.zip_with(acc, weights[index], lambda a, b: a + b),
    )
    ngrams = _nested_literal(list(model.weights), "ARRAY<STRING>")
    scored = with_columns_no_pushdown(features, {"logits": logits})
    return _with_softmax(scored).withColumn(
        "grams", F.transform("features", lambda i: ngrams[i])
    )


def _with_softmax(df: DataFrame) -> DataFrame:
    """Add the softmax of ``logits`` as ``chances``."""
    exp_logits = F.transform(
        "logits", lambda logit: F.exp(logit - F.array_max("logits"))
    )
    df = with_columns_no_pushdown(df, {"odds": exp_logits})
    df = with_columns_no_pushdown(
        df, {"total": F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)}
    )
    return df.withColumn("chances", F.transform("odds", lambda x: x / F.col("total")))


def _augment_seeds(seeds: DataFrame, negative_texts: Sequence[str]) -> DataFrame:
    """Generate variants of each seed with word dropout, appending non-licence text to about half.

    Every sixth variant keeps only a few isolated words and is labelled as a negative example.
    """
    variants = seeds.withColumn(
        "variant", F.explode(F.sequence(F.lit(0), F.lit(_NUM_VARIANTS - 1)))
    )

    def hash_bucket(salt: Column | int, n_buckets: int) -> Column:
        return F.pmod(F.hash("text", "variant", F.lit(salt)), F.lit(n_buckets))

    suffix = F.get(
        _nested_literal(list(negative_texts), "ARRAY<STRING>"),
        hash_bucket(-1, 2 * len(negative_texts) + 1),
    )
    dropout_percent = F.get(
        F.lit(_WORD_CHANGE_PERCENTS), F.col("variant") % len(_WORD_CHANGE_PERCENTS)
    )
    words = F.transform(
        F.concat(
            _tokenise(F.col("text")),
            F.array(F.lit(None)),
            _tokenise(F.coalesce(suffix, F.lit(""))),
        ),
        lambda word, i: F.when(hash_bucket(i, 100) >= dropout_percent, word),
    )
    variants = with_columns_no_pushdown(variants, {"words": words})
    bigrams = F.transform(
        "words", lambda word, i: F.concat(word, F.lit(" "), F.get("words", i + 1))
    )
    is_held_out = F.col("unseen") | (F.col("variant") < _NUM_CALIBRATION_VARIANTS)
    is_negative = F.col("variant") % 6 == 5
    sampled_words = F.filter("words", lambda word: hash_bucket(word, 4) == 0)
    ngrams = F.array_compact(
        F.when(is_negative, sampled_words).otherwise(F.concat("words", bigrams))
    )
    label = F.when(is_negative, 0).otherwise(F.col("label"))
    return variants.select(
        label.alias("label"), ngrams.alias("grams"), is_held_out.alias("held_out")
    )


def _fit_calibration(held_out: DataFrame, unknown_index: int) -> tuple[float, float]:
    """Grid-search the temperature and unknown-class logit shift to minimise held-out log loss."""
    grid = [
        {"temperature": t, "shift": s}
        for t, s in product(_TEMPERATURES, _UNKNOWN_SHIFTS)
    ]
    trials = held_out.select(
        "label",
        vector_to_array("rawPrediction").alias("raw"),
        F.inline(
            _nested_literal(grid, "ARRAY<STRUCT<temperature DOUBLE, shift DOUBLE>>")
        ),
    )
    logits = F.transform(
        "raw",
        lambda z, i: z / F.col("temperature")
        + (i == unknown_index).cast("int") * F.col("shift"),
    )
    trials = _with_softmax(with_columns_no_pushdown(trials, {"logits": logits}))
    losses = trials.groupBy("temperature", "shift").agg(
        F.avg(-F.log(F.get("chances", F.col("label")))).alias("loss")
    )
    return losses.orderBy("loss", "temperature", "shift").first()[:2]


def _tokenise(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _WORD_SEPARATOR_PATTERN), "")


def _word_bigrams(template: str) -> list[str]:
    """Return a template's distinct word bigrams, or the word itself for a one-word template."""
    words = re.findall(r"[^\W_]+", template.lower())
    return sorted({" ".join(pair) for pair in pairwise(words)}) or words


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal from JSON, which takes one JVM call instead of one per element."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.inline(_nested_literal(rows, f"ARRAY<STRUCT<{schema}>>"))
    )
