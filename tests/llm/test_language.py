"""Tests for language identification on synthetic languages and out-of-distribution text."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    generate_text,
    table,
    with_conflicting_columns,
)
from wattvane.llm import language
from wattvane.llm.language import count_ngrams, identify_languages


def test_ngram_counts_are_independent_of_window_size_and_batching(monkeypatch):
    texts = ["Abc, ÄBC abc", "", "12 ...", "x"]
    batch_counts, has_letter = count_ngrams(pa.array(texts))
    monkeypatch.setattr(language, "_WINDOW_CHARS", 3)

    assert has_letter.tolist() == [True, False, False, True]
    for row, text in enumerate(texts):
        row_counts, _ = count_ngrams(pa.array([text.lower()]))
        assert (
            row_counts.bucket.tolist()
            == batch_counts.bucket[batch_counts.row == row].tolist()
        )
        assert (
            row_counts.value.tolist()
            == batch_counts.value[batch_counts.row == row].tolist()
        )
        assert row_counts.value.sum() == sum(
            3 * len(word) + 1 for word in re.findall(r"[^\W\d]+", text)
        )


def test_classifies_held_out_texts_and_rejects_unknown_languages(spark):
    rng = random.Random(0)

    def generate_sample(lang: str, num_words: int) -> str:
        # One language uses two scripts, so it needs more than one centroid.
        use_alt_script = lang == "aa" and rng.random() < 0.3
        return generate_text(rng, num_words, lang).translate(
            {c: c + 0x3CF for c in range(97, 123) if use_alt_script}
        )

    labels = rng.choices(list(SYLLABLES), k=700)
    rows = [
        (doc_id, generate_sample(lang, rng.randrange(4, 200)), lang)
        for doc_id, lang in enumerate(labels)
    ]
    # Deliberately mislabel the held-out rows to catch label leakage into training.
    rows = rows[:500] + [(doc_id, text, "zz") for doc_id, text, _ in rows[500:]]
    unknown_language_texts = [
        "ελληνικό κείμενο χωρίς νόημα " * 9,
        "字漢",
        "jjx dfj yyd xjd fdy djy " * 20,
    ]
    texts_without_letters = [None, "", "12 + 34 ?!"]
    rows += [(1000 + i, text, None) for i, text in enumerate(unknown_language_texts)]
    rows += [(-1 - i, text, "aa") for i, text in enumerate(texts_without_letters)]
    rows += [
        (2000, f"{generate_text(rng, 500, 'bb')} {generate_text(rng, 300_000, 'cc')}")
    ] * 2
    docs_df = with_conflicting_columns(
        table(spark, [*rows, (None, "sch ung ber")], DOCUMENTS_SCHEMA),
        "score band rank",
    )

    predictions = identify_languages(
        docs_df, F.col("doc_id") < 500, sample_per_language=100
    ).collect()

    predictions_by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == len(rows) + 1 and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert [predictions_by_id[doc_id].lang_pred for doc_id in range(700)] == labels
    assert (predictions_by_id[2000].lang_pred, predictions_by_id[None].lang_pred) == (
        "cc",
        "bb",
    )
    assert [predictions_by_id[-1 - i][1:] for i in range(3)] == [("und", 0.0, True)] * 3
    assert {row.doc_id for row in predictions if row.rejected} == {
        -1,
        -2,
        -3,
        1000,
        1001,
        1002,
    }
    assert predictions_by_id[1001].lang_pred in SYLLABLES


def test_language_is_undetermined_without_training_data(spark):
    assert (
        identify_languages(table(spark, [], DOCUMENTS_SCHEMA), F.lit(True)).collect()
        == []
    )
    unlabelled_df = table(spark, [(1, "tari nomi")], DOCUMENTS_SCHEMA)
    assert identify_languages(unlabelled_df, F.lit(True)).collect() == [
        (1, "und", 0.0, True)
    ]
