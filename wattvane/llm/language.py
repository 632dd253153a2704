"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of character 1- to 3-grams. Texts are
clustered within each language, since a single mean would fall between its writing styles. The
centroid with the highest cosine similarity determines the language. A text is rejected if that
similarity is far below the typical score for texts of the same language and length.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattvane.llm.batches import (
    code_points,
    to_list_array,
    map_characters,
    offsets,
    split_text_batches,
    to_numpy,
)
from wattvane.llm.corpus import (
    select_id_and_text,
    sample_per_class,
    aggregate_slot_counts,
)
from wattvane.operators.joins import broadcast_if_small
from wattvane.session import repartition_for_compute
from wattvane.storage import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_SLICE_BYTES = 256 * 1024
_WINDOW_CHARS = 1024**2
_KMEANS_ITERATIONS = 8
# The rejection threshold is clamped to these fractions of the mean score, regardless of variance.
_THRESHOLD_QUANTILES = (0.2, 0.5)
# Odd hash multipliers that mix the three characters of an n-gram across 32 bits.
_BEFORE, _MIDDLE, _AFTER = map(np.uint32, (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D))
_SPACE = ord(" ")
_LETTER_FLAG = 1 << 21


class Grams(NamedTuple):
    """Sparse n-gram vectors for ``n_texts`` texts in COO format, sorted by row and bucket."""

    n_texts: int
    row: np.ndarray
    bucket: np.ndarray
    value: np.ndarray

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum the given per-entry values for each text."""
        return np.bincount(self.row, entries, self.n_texts)

    def normalised(self, idf: np.ndarray) -> "Grams":
        """Convert counts to L2-normalised TF-IDF weights."""
        weight = np.sqrt(self.value, dtype=np.float32) * idf[self.bucket]
        return self._replace(
            value=weight / np.sqrt(self.sums(np.square(weight)))[self.row]
        )

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return cosine similarities between normalised texts (rows) and centroids (columns)."""
        bounds = np.searchsorted(self.row, np.arange(self.n_texts + 1))
        value = self.value.astype(np.float32)
        return np.stack(
            [
                value[a:b] @ centroids.take(self.bucket[a:b], 0)
                for a, b in zip(bounds, bounds[1:])
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and centroids. Centroid column ``i`` (256 KB) belongs to ``languages[i]``."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray


def identify_languages(
    docs: DataFrame,
    training_filter: Column,
    *,
    centroids_per_language: int = 4,
    sample_per_language: int = 2000,
    max_deviations: float = 5.0,
) -> DataFrame:
    """Train on the ``lang`` labels of rows matching ``training_filter`` and classify all rows.

    Returns ``doc_id``, ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` for each row.
    A row is rejected if it scores ``max_deviations`` standard deviations below the language's
    training texts with a similar number of distinct n-grams. These statistics and the IDF use all
    training rows; centroids are fitted on at most ``sample_per_language`` rows per language.

    A ``text`` that is null or has no letters is labelled ``und``, scored 0 and rejected, as is
    every text when there is no training data. Rows with a null ``lang`` are excluded from training.
    Texts are never truncated, ties go to the language that sorts first, and duplicate rows get
    identical results. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_id_and_text(
        docs, F.when(training_filter, F.col("lang").cast("string")).alias("lang")
    )
    model = fit_language_model(
        texts.dropna(subset="lang"), centroids_per_language, sample_per_language
    )
    scored = materialize(predict_language(texts, model))
    thresholds = broadcast_if_small(
        _compute_rejection_thresholds(scored, max_deviations)
    )
    is_rejected = F.col("score") <= F.coalesce("limit", F.lit(0.0))
    return scored.join(thresholds, ["lang_pred", "band"], "left").select(
        "doc_id", "lang_pred", "score", is_rejected.alias("rejected")
    )


def fit_language_model(
    labelled: DataFrame, n_centroids: int, sample_size: int
) -> LanguageModel:
    """Fit IDF on all (``doc_id``, ``text``, ``lang``) rows and cluster a sample per language."""
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"a model of more than {MAX_LANGUAGES} languages is too large to broadcast"
        )
    idf = _inverse_document_frequencies(labelled.select("text"))

    def fit_centroids(sample: pa.Table) -> pa.Table:
        batches = split_text_batches(
            sample.sort_by("doc_id").to_batches(), _SLICE_BYTES
        )
        vectors = [count_ngrams(batch["text"])[0].normalised(idf) for batch in batches]
        centroids = _spherical_kmeans(vectors, n_centroids)
        languages = pa.array([sample["lang"][0].as_py()] * len(centroids), pa.string())
        weights = to_list_array(centroids.ravel(), np.full(len(centroids), _BUCKETS))
        return pa.table({"lang": languages, "weights": weights})

    with_letters = labelled.where(F.col("text").rlike(r"\p{L}"))
    sample = repartition_for_compute(
        sample_per_class(with_letters, "lang", sample_size), "lang"
    )
    fitted = sample.groupBy("lang").applyInArrow(
        fit_centroids, "lang STRING, weights ARRAY<FLOAT>"
    )
    fitted = fitted.toArrow().sort_by("lang")
    if not len(fitted):
        return LanguageModel(idf, [UNDETERMINED], np.zeros((_BUCKETS, 1), np.float32))
    centroids = to_numpy(fitted["weights"].combine_chunks().flatten()).reshape(
        -1, _BUCKETS
    )
    return LanguageModel(
        idf, fitted["lang"].to_pylist(), np.ascontiguousarray(centroids.T)
    )


def predict_language(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with ``lang_pred``, ``score`` and ``band`` (n-gram count bit length)."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def classify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([*broadcast_model.value.languages, UNDETERMINED])
        for batch in split_text_batches(batches, _SLICE_BYTES):
            ngrams, has_letter = count_ngrams(batch["text"])
            cosines = ngrams.normalised(broadcast_model.value.idf).cosines(
                broadcast_model.value.centroids
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang": batch["lang"],
                    "lang_pred": labels.take(
                        np.where(has_letter, cosines.argmax(1), len(labels) - 1)
                    ),
                    "score": np.clip(cosines.max(1) * has_letter, 0, 1).astype(
                        np.float64
                    ),
                    "band": np.frexp(np.bincount(ngrams.row, minlength=len(batch)))[1],
                }
            )

    schema = "doc_id LONG, lang STRING, lang_pred STRING, score DOUBLE, band INT"
    return df.mapInArrow(classify, schema)


def count_ngrams(texts: pa.Array) -> tuple[Grams, np.ndarray]:
    """Return hashed n-gram counts for a batch of texts and a mask of texts containing a letter.

    Text is lowercased, and characters other than letters and combining marks become spaces. Each
    n-gram spans at most one word and its surrounding spaces.
    """
    codepoints, lengths = code_points(texts)
    bounds = offsets(lengths)
    chars = np.insert(
        map_characters(codepoints, _normalise_character),
        np.append(bounds, bounds[-1]),
        _SPACE,
    )
    has_letter = np.maximum.reduceat(chars, offsets(lengths + 1)[:-1]) >= _LETTER_FLAG
    row_bits = np.repeat(
        np.arange(len(lengths), dtype=np.uint32) << _BUCKET_BITS, lengths + 1
    )

    keys, counts = _count_window_ngrams(chars, row_bits, 0)
    for start in range(_WINDOW_CHARS, len(row_bits), _WINDOW_CHARS):
        window_keys, window_counts = _count_window_ngrams(chars, row_bits, start)
        keys, inverse = np.unique(np.append(keys, window_keys), return_inverse=True)
        counts = np.bincount(inverse, np.append(counts, window_counts))
    row, bucket = np.divmod(keys.astype(np.int64), _BUCKETS)
    return Grams(len(lengths), row, bucket, counts), has_letter


def _normalise_character(character: str) -> int:
    if character.isalpha():
        return _LETTER_FLAG | ord(character.lower()[0])
    return ord(character) if category(character).startswith("M") else _SPACE


def _count_window_ngrams(
    chars: np.ndarray, row_bits: np.ndarray, start: int
) -> tuple[np.ndarray, ...]:
    row_bits = row_bits[start : start + _WINDOW_CHARS]
    before, middle, after = (
        chars[start + shift :][: len(row_bits)] for shift in range(3)
    )
    in_word = middle != _SPACE
    unigrams = middle * _MIDDLE
    bigrams = (unigrams ^ (unigrams >> 15)) * _BEFORE + before * _AFTER
    trigrams = (bigrams ^ (bigrams >> 15)) * _MIDDLE + after * _BEFORE
    orders = (
        (unigrams, in_word),
        (bigrams, in_word | (before != _SPACE)),
        (trigrams, in_word),
    )
    keys = [
        (row_bits | (hashes >> (32 - _BUCKET_BITS)))[valid] for hashes, valid in orders
    ]
    return np.unique(np.concatenate(keys), return_counts=True)


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Compute smoothed IDF per hash bucket. An extra bucket accumulates the document count."""

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_BUCKETS + 1, np.int64)
        for batch in split_text_batches(batches, _SLICE_BYTES):
            totals[:-1] += np.bincount(
                count_ngrams(batch["text"])[0].bucket, minlength=_BUCKETS
            )
            totals[-1] += len(batch)
        yield pa.record_batch({"slot": totals.nonzero()[0], "n": totals[totals > 0]})

    totals = aggregate_slot_counts(texts, count_doc_frequencies, _BUCKETS + 1)
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _spherical_kmeans(batches: list[Grams], n_centroids: int) -> np.ndarray:
    """Fit up to ``n_centroids`` unit centroids (rows) to normalised texts; drop empty clusters."""
    starts = offsets([batch.n_texts for batch in batches])
    assignments = [np.arange(a, b) % n_centroids for a, b in zip(starts, starts[1:])]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((n_centroids, _BUCKETS))
        for batch, cluster_ids in zip(batches, assignments):
            np.add.at(
                sums.ravel(),
                cluster_ids[batch.row] * _BUCKETS + batch.bucket,
                batch.value,
            )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = (sums / np.where(norms > 0, norms, 1)).astype(np.float32)
        centroids_t = np.ascontiguousarray(centroids.T)
        assignments = [batch.cosines(centroids_t).argmax(axis=1) for batch in batches]
    return centroids[norms[:, 0] > 0]


def _compute_rejection_thresholds(
    scored: DataFrame, max_deviations: float
) -> DataFrame:
    """Compute the ``limit`` per language and band, using the nearest band with training data."""
    mean = F.avg("score")
    lower, upper = (fraction * mean for fraction in _THRESHOLD_QUANTILES)
    threshold = F.least(
        F.greatest(mean - max_deviations * F.stddev("score"), lower), upper
    )
    observed = (
        scored.where(F.col("lang") == F.col("lang_pred"))
        .groupBy("lang_pred", F.col("band").alias("seen"))
        .agg(threshold.alias("limit"))
    )
    bands = observed.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(_BUCKET_BITS + 1)))
    )
    # Cosine similarity to a dense centroid scales with the square root of a text's n-gram count.
    scale = F.pow(2.0, F.least(F.col("band") - F.col("seen"), F.lit(0)) / 2)
    band_distance = F.struct(F.abs(F.col("band") - F.col("seen")), "seen")
    return bands.groupBy("lang_pred", "band").agg(
        F.min_by(F.col("limit") * scale, band_distance).alias("limit")
    )
