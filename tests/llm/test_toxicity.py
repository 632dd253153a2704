"""Tests for deobfuscation and toxicity scoring. Texts are synthetic and deliberately corrupted."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    INSULTS,
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)
from wattvane.llm.deobfuscation import deobfuscate_texts, viterbi
from wattvane.llm.toxicity import fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id LONG, toxic INT"


def generate_toxic_text(rng: random.Random, insults) -> str:
    tokens = words(rng, rng.randrange(20, 150))
    for insult in rng.choices(insults, k=3):
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def copied_text() -> str:
    return generate_text(random.Random(5), 80, "bb")


@pytest.fixture(scope="module")
def model(spark, copied_text):
    rng = random.Random(0)
    toxic_texts = [generate_toxic_text(rng, INSULTS) for _ in range(150)]
    toxic_texts += [
        f"{replace_random_words(rng, copied_text, 2)} idiot loser" for _ in range(60)
    ]
    clean_texts = [generate_text(rng, rng.randrange(5, 150)) for _ in range(600)] + [
        None,
        "",
    ]
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ]
    labels += [(None, 1), (300, None), (301, 7), (99_999, 1), labels[0]]
    docs_df = with_conflicting_columns(
        table(spark, enumerate(toxic_texts + clean_texts), DOCUMENTS_SCHEMA),
        "toxic rank",
    )
    return fit_toxicity(
        docs_df, table(spark, labels, LABELS_SCHEMA), sample_per_label=400
    )


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("1d10t", "idiot"),
        ("L0$ER!!", "loser"),
        ("worthle$$,", "worthless"),
        ("stuuuuupid", "stupid"),
        ("trrash", "trash"),
        ("st*pid", "stupid"),
        ("tari s t u p i d nomi", "tari stupid nomi"),
        ("t.r.@.s.h", "trash"),
        ("w_o_r_t_h_l_e_5_5", "worthless"),
        ("l o s e r i d i o t", "loser idiot"),
        ("किताब", "किताब"),
        ("1 d 1 0 0 0 t", "idiot"),
        ("idiot/loser", "idiot loser"),
        ("Tari, nomi\nkalo 2024 ...", "tari nomi kalo 2024"),
        ("", ""),
    ],
)
def test_restores_obfuscated_text(model, written, meant):
    texts = pa.array(["a b", written, "c"])
    assert deobfuscate_texts(texts, model.characters).to_pylist() == ["a b", meant, "c"]


def test_viterbi_finds_minimum_cost_path():
    rng = np.random.default_rng(0)
    transition_costs = rng.uniform(0, 3, 32**4)
    candidates = rng.choice(np.array([0, *b" abc"], np.uint32), (40, 6, 3))
    emission_costs = rng.uniform(0, 2, candidates.shape)

    def compute_path_cost(lattice_idx: int, path) -> float:
        total, state = 0.0, 0
        for position, candidate in enumerate(path):
            total += emission_costs[lattice_idx, position][
                candidates[lattice_idx, position] == candidate
            ].min()
        for symbol in (
            int(candidate) % 32 for candidate in [*path, ord(" ")] if candidate
        ):
            total += transition_costs[state * 32 + symbol] if state or symbol else 0
            state = (state * 32 + symbol) % 32**3 if symbol else 0
        return total

    decoded_paths = viterbi(
        candidates.reshape(-1, 3),
        emission_costs.reshape(-1, 3),
        np.arange(240) % 6 == 0,
        transition_costs,
    )

    for lattice_idx, path in enumerate(decoded_paths.reshape(40, 6)):
        min_cost = min(
            compute_path_cost(lattice_idx, candidate_path)
            for candidate_path in product(*candidates[lattice_idx])
        )
        assert compute_path_cost(lattice_idx, path) == pytest.approx(min_cost, abs=2e-3)


def test_classifies_unseen_plain_and_obfuscated_texts(spark, model, copied_text):
    rng = random.Random(1)
    obfuscated_insults = ["1d!0t", "l o s e r", "stuuupiiid", "w0rthl3$$", "t-r-a-s-h"]
    toxic_texts = [
        generate_toxic_text(rng, insults)
        for insults in (INSULTS, obfuscated_insults)
        for _ in range(50)
    ]
    toxic_texts.append(f"{generate_text(rng, 200_000)} idiot l0ser trash")
    clean_texts = [generate_text(rng, rng.randrange(1, 400)) for _ in range(100)]
    clean_texts += [
        copied_text,
        None,
        "",
        "?! 123",
        "字" * 999,
        "a1" * 50_000,
        generate_text(rng, 200_000),
    ]
    rows = [*enumerate(toxic_texts + clean_texts), (None, "tari"), (0, toxic_texts[0])]

    scores_df = score_toxicity(
        with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA), "score"),
        model,
        True,
    )

    results = scores_df.collect()
    assert len(results) == len(rows) and all(0 <= row.score <= 1 for row in results)
    assert sorted(row.doc_id for row in results if row.score >= 0.5) == [
        0,
        *range(len(toxic_texts)),
    ]
    assert [row.restored for row in results if row.doc_id is None] == ["tari"]


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    empty_df = table(spark, [], DOCUMENTS_SCHEMA)
    model = fit_toxicity(empty_df, table(spark, [], LABELS_SCHEMA))
    assert score_toxicity(empty_df, model).collect() == []
    assert (
        score_toxicity(table(spark, [(1, "1diot")], DOCUMENTS_SCHEMA), model)
        .first()
        .score
        < 0.5
    )
