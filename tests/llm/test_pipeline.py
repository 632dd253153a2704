"""End-to-end pipeline tests on a synthetic corpus with known cases for each stage."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    INSULTS,
    SYLLABLES,
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)
from wattvane.storage import materialize

CLEAN = range(300)
TOXIC = range(300, 380)
COPIES = range(400, 420)
NO_LANGUAGE = range(500, 504)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory, tokenizer_dir) -> str:
    rng = random.Random(0)
    corpus_path = tmp_path_factory.mktemp("corpus")
    rows = []
    for doc_id in [*CLEAN, *TOXIC]:
        lang = rng.choice(list(SYLLABLES))
        source = rng.choice(["web"] * 8 + ["books", None])
        text = generate_text(
            rng, 20_000 if doc_id == 50 else rng.randrange(100, 300), lang
        )
        insults = " ".join(rng.choices(INSULTS, k=3)) if doc_id in TOXIC else ""
        rows.append((doc_id, f"{text} {insults}", lang if doc_id % 9 else None, source))
    rows += [
        (doc_id, replace_random_words(rng, rows[doc_id % 4][1], doc_id % 2))
        for doc_id in COPIES
    ]
    rows += [
        *zip(NO_LANGUAGE, [None, "", "1 2 3", "κείμενο χωρίς νόημα"]),
        rows[9],
        (None, "tari"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "score kept count rejected rate"
    )
    docs_df.write.parquet(f"{corpus_path}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(100, 370)]
    table(spark, labels, "doc_id LONG, toxic INT").write.parquet(
        f"{corpus_path}/labels.parquet"
    )
    return str(corpus_path)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    docs_df, doc_counts_by_stage = (
        spark.read.parquet(f"{corpus_dir}/documents.parquet"),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert tuple(docs_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        doc_counts_by_stage[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )

    assert doc_counts_by_stage["language_id"] == Counter([*CLEAN, *TOXIC, *COPIES, 9])
    assert doc_counts_by_stage["toxicity"] == Counter([*CLEAN, *COPIES, 9])
    assert doc_counts_by_stage["near_dedup"] == Counter(CLEAN)
    assert (
        doc_counts_by_stage["source_mixing"].keys() < set(CLEAN)
        and max(doc_counts_by_stage["source_mixing"].values()) > 2
    )

    pieces = corpus_pipeline.run(spark, corpus_dir).collect()
    assert (
        Counter(piece.doc_id for piece in pieces if piece.start == 0)
        == doc_counts_by_stage["source_mixing"]
    )
    assert all(len(piece.token_ids) == 4 * piece.length for piece in pieces)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, corpus_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, table(spark, [], DOCUMENTS_SCHEMA), corpus_dir).collect() == []


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus_dir, tmp_path, monkeypatch
):
    calls = []

    def make_filter_stage(condition: str):
        def stage(spark, docs_df, sf_dir):
            calls.append(condition)
            return materialize(docs_df).where(condition)

        return stage

    first_filter = "doc_id < 5"
    failing_filter = "raise_error('made-up failure') = doc_id"
    second_filter = "doc_id > 2"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            ("a", make_filter_stage(first_filter)),
            ("b", make_filter_stage(failing_filter)),
        ],
    )
    with pytest.raises(Exception, match="made-up failure"):
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    corpus_pipeline.STAGES[1] = ("b", make_filter_stage(second_filter))

    for _ in range(2):
        result_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
        assert sorted(row.doc_id for row in result_df.collect()) == [3, 4]
    assert calls == [first_filter, failing_filter, second_filter]
