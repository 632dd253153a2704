"""Tests that sequence packing emits every token exactly once with bounded padding."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    generate_text,
    table,
    with_conflicting_columns,
)
from wattvane.llm import tokens
from wattvane.llm.packing import (
    TOKEN,
    BestFitPacker,
    Piece,
    pack_documents,
    explode_sequence_pieces,
)

FRAGMENTS = [*"ab1é'.,!< \n\t\r\x1c\x85\xa0 　字😀", "'s", "  ", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request, tokenizer_dir):
    tokenizer_path = Path(tokenizer_dir, request.param)
    return tokens.BatchEncoder(
        tokenizer_path.read_text(encoding="utf-8")
    ), Tokenizer.from_file(str(tokenizer_path))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=1)
)
def test_batch_encoder_matches_reference_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [row_ids.tolist() for row_ids in np.split(ids, offsets[1:-1])] == expected


def test_full_cache_does_not_change_token_ids(both_encoders, monkeypatch):
    encoder, tokenizer = both_encoders
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 500)
    for seed in range(5):
        text = generate_text(random.Random(seed), 300)
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def pack_lengths(packer: BestFitPacker, lengths: list[int]) -> list[list[int]]:
    closed_windows = []
    for doc_id, length in enumerate(lengths):
        closed_windows += packer.place(
            Piece(doc_id, 0, length, np.zeros(length, TOKEN))
        )
        assert len(packer.windows) <= packer.max_open
    return [
        [len(piece.ids) for piece in window.pieces]
        for window in [*closed_windows, *packer.close()]
    ]


def test_packer_selects_best_fit_window_and_evicts_fullest():
    assert pack_lengths(BestFitPacker(10, 2, 10), [6, 7, 2, 5, 4]) == [
        [7, 2],
        [6, 4],
        [5],
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 70)), st.integers(1, 4), st.integers(0, 5))
def test_only_last_window_may_exceed_max_padding(lengths, max_open, max_padding):
    sizes = [
        sum(window)
        for window in pack_lengths(BestFitPacker(32, max_open, max_padding), lengths)
    ]
    assert sum(sizes) == sum(lengths) and all(0 < size <= 32 for size in sizes)
    assert all(size >= 32 - max_padding for size in sizes[:-1])


def test_packing_round_trip_preserves_all_tokens(spark, tokenizer_dir):
    tokenizer_path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    rng = random.Random(0)
    docs = [
        (doc_id, generate_text(rng, rng.randrange(90), "cc")) for doc_id in range(400)
    ]
    docs += [
        (400, None),
        (401, ""),
        (None, "no id"),
        (402, generate_text(rng, 30_000)),
        docs[7],
        docs[7],
    ]
    docs_df = with_conflicting_columns(
        table(spark, docs, DOCUMENTS_SCHEMA, partitions=6), "merge pieces token_ids"
    )

    sequences_df = pack_documents(
        docs_df, tokenizer_path, end_id=1, pad_id=9, max_tokens=250, open_windows=5
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), position, token) for position, token in enumerate(ids)
        )
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in explode_sequence_pieces(sequences_df).collect()
        for position, token in enumerate(
            np.frombuffer(piece.token_ids, TOKEN).tolist(), piece.start
        )
    )
    results = sequences_df.collect()
    assert (
        len({row.sequence_id for row in results})
        == len(results)
        < 1.02 * expected.total() / 250
    )
    for row in results:
        end_offsets = np.cumsum([piece.length for piece in row.pieces]).tolist()
        assert [0, *end_offsets] == [
            *(piece.offset for piece in row.pieces),
            row.n_tokens,
        ]
        padding = np.frombuffer(row.token_ids, TOKEN)[row.n_tokens :].tolist()
        assert padding == [9] * (
            0 if row.n_tokens.bit_count() == 1 else 250 - row.n_tokens
        )


def test_empty_input_returns_no_sequences(spark, tokenizer_dir):
    tokenizer_path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    assert (
        pack_documents(
            table(spark, [], DOCUMENTS_SCHEMA), tokenizer_path, end_id=1
        ).collect()
        == []
    )
