"""Deobfuscate texts and score them for toxicity.

The model is a logistic regression on the length of the deobfuscated text and its counts of a small
set of *cues*. A cue is a word or word prefix, so a stem covers its inflections. Cues are learned
from labelled documents, with near-duplicates downweighted to count as one example. This keeps
benign words in a heavily duplicated toxic text from becoming cues.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattvane.llm.batches import (
    code_points,
    flatten_lists,
    to_list_array,
    offsets,
    run_indices,
    concat_ranges,
    splitmix64,
    split_text_batches,
)
from wattvane.llm.corpus import select_id_and_text, sample_per_class
from wattvane.llm.cue_regression import CueCounts, CueRegression
from wattvane.llm.deobfuscation import fit_character_model, deobfuscate_texts
from wattvane.llm.shingles import compute_shingle_sets, split_words
from wattvane.operators.joins import broadcast_if_small
from wattvane.storage import materialize

_SLICE_BYTES = 1024**2
_SHORTEST_CUE, _LONGEST_CUE = 3, 15
# The low bits of a cue's hash store its length.
_LENGTH_BITS = 4
# Minimum ratio of a candidate cue's frequency in toxic texts to its frequency in clean texts.
_MIN_LIFT = 3
# Near-duplicate labelled texts are detected by fingerprints: their bottom-k word shingle hashes.
_MARKS, _MARK_WORDS = 5, 5


@dataclass(frozen=True)
class ToxicityModel:
    """The character model for deobfuscation, the cue hashes and the fitted regression."""

    characters: np.ndarray
    cues: np.ndarray
    regression: CueRegression


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_per_label: int = 10_000,
    max_candidates: int = 16_384,
) -> ToxicityModel:
    """Fit a model on the ``docs`` whose ``toxic`` label is 0 or 1. Other labels are ignored.

    The character model is fitted on all documents. The regression is fitted on at most
    ``sample_per_label`` documents per label, reweighted to the original class distribution, and
    selects from up to ``max_candidates`` cues. A document with both labels counts as toxic. With
    no toxic examples, no cues are learned and every text scores below 0.5.
    """
    texts = select_id_and_text(docs)
    char_model = fit_character_model(texts)
    char_model_bc = docs.sparkSession.sparkContext.broadcast(char_model)

    def deobfuscate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            text = deobfuscate_texts(batch["text"], char_model_bc.value)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": text, "toxic": batch["toxic"]}
            )

    valid_labels = materialize(
        labels.select("doc_id", F.col("toxic").try_cast("int"))
        .where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
    )
    totals = np.array(
        valid_labels.agg(*(F.count_if(F.col("toxic") == y) for y in (0, 1))).first()
    )
    sampled_labels = broadcast_if_small(
        sample_per_class(valid_labels, "toxic", sample_per_label)
    )
    sample = texts.join(sampled_labels, "doc_id").dropDuplicates(["doc_id"])
    sample = materialize(
        sample.mapInArrow(deobfuscate, "doc_id LONG, text STRING, toxic INT")
    )

    sample_sizes = np.clip(totals, 1, sample_per_label)
    cues = _select_candidate_cues(sample, *sample_sizes.tolist(), max_candidates)
    counts, toxic, sample_weights = _build_training_matrix(sample, cues)
    lengths = cues % (1 << _LENGTH_BITS)
    class_weights = np.maximum(totals, 1) / sample_sizes
    selected, regression = CueRegression.fit(
        counts, toxic, sample_weights, lengths, class_weights
    )
    return ToxicityModel(char_model, cues[selected], regression)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep_restored: bool = False
) -> DataFrame:
    """Score each row for toxicity, returning ``doc_id``, ``score`` (0 to 1) and ``n_cues``.

    Set ``keep_restored`` to include the deobfuscated text as ``restored``. Null text is scored as
    empty, and texts are never truncated. Duplicate rows get identical results, null ids are
    preserved, and other columns are ignored. Empty input returns no rows.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    schema = (
        "doc_id LONG, score DOUBLE, n_cues LONG" + ", restored STRING" * keep_restored
    )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            text = deobfuscate_texts(batch["text"], model_bc.value.characters)
            counts = _count_cues(text, model_bc.value.cues)
            columns = {
                "doc_id": batch["doc_id"],
                "score": model_bc.value.regression.probabilities(counts),
                "n_cues": np.bincount(counts.row, counts.uses, len(batch)).astype(
                    np.int64
                ),
            }
            yield pa.record_batch(
                columns | ({"restored": text} if keep_restored else {})
            )

    return select_id_and_text(docs).mapInArrow(score_partition, schema)


def _hash_word_prefixes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Append a space to each word and return the word index and hash of every cue-length prefix."""
    chars, lengths = code_points(words)
    chars = np.insert(chars, offsets(lengths)[1:], ord(" "))
    starts = offsets(lengths + 1)
    word_idx = np.arange(len(words))
    hashes = np.zeros(len(words), np.uint64)
    prefixes = []
    for length in range(1, _LONGEST_CUE + 1):
        is_long_enough = lengths[word_idx] + 1 >= length
        word_idx = word_idx[is_long_enough]
        hashes = splitmix64(
            hashes[is_long_enough] + chars[starts[word_idx] + length - 1]
        )
        if length >= _SHORTEST_CUE:
            prefixes.append((word_idx, hashes.view(np.int64) << _LENGTH_BITS | length))
    return tuple(map(np.concatenate, zip(*prefixes)))


def _count_cues(texts: pa.Array, cues: np.ndarray) -> CueCounts:
    words, codes, n_words = split_words(texts)
    word_idx, hashes = _hash_word_prefixes(words)
    cue_idx = pc.index_in(hashes, pa.array(cues, pa.int64())).fill_null(-1).to_numpy()
    word_idx = word_idx[cue_idx >= 0]
    cue_idx = cue_idx[cue_idx >= 0]
    cue_idx = cue_idx[np.argsort(word_idx, kind="stable")]
    cues_per_word = np.bincount(word_idx, minlength=len(words))

    match_idx = np.flatnonzero(cues_per_word[codes])
    matches = codes[match_idx]
    row_idx = np.repeat(
        np.searchsorted(offsets(n_words), match_idx, "right") - 1,
        cues_per_word[matches],
    )
    cue_idx = cue_idx[
        concat_ranges(offsets(cues_per_word)[matches], cues_per_word[matches])
    ]
    keys, term_freqs = np.unique(row_idx * len(cues) + cue_idx, return_counts=True)
    return CueCounts(*np.divmod(keys, max(len(cues), 1)), term_freqs, n_words)


def _select_candidate_cues(
    sample: DataFrame, n_clean: int, n_toxic: int, limit: int
) -> np.ndarray:
    """Return up to ``limit`` cues most strongly associated with the sample's toxic texts."""

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            cues = pc.unique(
                _hash_word_prefixes(split_words(batch["text"])[0])[1]
            ).to_numpy()
            counts = _count_cues(batch["text"], cues)
            is_toxic = batch["toxic"].to_numpy()[counts.row] == 1
            toxic_counts, clean_counts = (
                np.bincount(counts.column[mask], minlength=len(cues))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {"cue": cues, "toxic": toxic_counts, "clean": clean_counts}
            )

    doc_freqs = (
        sample.mapInArrow(count_doc_freqs, "cue LONG, toxic LONG, clean LONG")
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    lift = (F.col("toxic") / n_toxic) / ((F.col("clean") + 0.5) / n_clean)
    candidates = doc_freqs.where((F.col("toxic") > 1) & (lift >= _MIN_LIFT))
    top_cues = candidates.orderBy((F.col("toxic") * F.log(lift)).desc(), "cue").limit(
        limit
    )
    return top_cues.toArrow()["cue"].to_numpy()


def _build_training_matrix(
    sample: DataFrame, cues: np.ndarray
) -> tuple[CueCounts, np.ndarray, np.ndarray]:
    """Return cue counts, labels and sample weights that downweight near-duplicates."""

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            counts = _count_cues(batch["text"], cues)
            cues_per_doc = np.bincount(counts.row, minlength=len(batch))
            features = {
                "n_words": counts.n_words,
                "columns": to_list_array(counts.column.astype(np.int32), cues_per_doc),
                "uses": to_list_array(counts.uses.astype(np.int32), cues_per_doc),
                "marks": to_list_array(*_compute_fingerprints(batch["text"])),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "toxic": batch["toxic"], **features}
            )

    schema = """doc_id LONG, toxic INT, n_words LONG,
        columns ARRAY<INT>, uses ARRAY<INT>, marks ARRAY<LONG>"""
    table = sample.mapInArrow(extract_features, schema).toArrow().sort_by("doc_id")
    cue_idx, cues_per_doc = flatten_lists(table["columns"].combine_chunks())
    term_freqs, _ = flatten_lists(table["uses"].combine_chunks())
    counts = CueCounts(
        run_indices(cues_per_doc), cue_idx, term_freqs, table["n_words"].to_numpy()
    )
    sample_weights = _near_duplicate_weights(
        *flatten_lists(table["marks"].combine_chunks())
    )
    return counts, table["toxic"].to_numpy(), sample_weights


def _compute_fingerprints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, n_shingles = compute_shingle_sets(texts, _MARK_WORDS)
    n_fingerprints = np.minimum(n_shingles, _MARKS)
    return (
        hashes[concat_ranges(offsets(n_shingles)[:-1], n_fingerprints)],
        n_fingerprints,
    )


def _near_duplicate_weights(fingerprints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Weight each text by the inverse of the median document frequency of its fingerprints."""
    _, inverse, doc_freqs = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    sorted_freqs = doc_freqs[inverse][
        np.lexsort((doc_freqs[inverse], run_indices(sizes)))
    ]
    weights = np.ones(len(sizes))
    weights[sizes > 0] = 1 / sorted_freqs[(offsets(sizes)[:-1] + sizes // 2)[sizes > 0]]
    return weights
