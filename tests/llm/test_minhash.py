"""Tests for MinHash near-duplicate detection against exact all-pairs Jaccard similarity."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    reference_components,
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from wattvane.llm import minhash
from wattvane.llm.minhash import find_near_duplicates
from wattvane.llm.shingles import compute_shingle_sets


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_duplicates(docs: list[tuple], width: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in docs}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = reference_components(shingle_sets, edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, _ in docs
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAéÉ \t\n\x0b\x1c\xa0", max_size=24), min_size=1),
    st.integers(1, 5),
)
def test_shingle_counts_match_reference(texts, width):
    _, sizes = compute_shingle_sets(pa.array(["skipped", *texts])[1:], width)
    assert sizes.tolist() == [len(shingles(text, width)) for text in texts]


@pytest.mark.parametrize(("width", "block_rows"), [(2, 40), (5, 1024)])
def test_duplicate_groups_match_brute_force(spark, width, block_rows):
    rng = random.Random(width)
    base_text = generate_text(rng, 120)
    shared_passage = generate_text(rng, 60)
    long_text = generate_text(rng, 60_000)
    texts = [
        replace_random_words(rng, base_text, rng.randrange(12)) for _ in range(200)
    ]
    texts += [
        f"{shared_passage} {generate_text(rng, rng.randrange(30))}" for _ in range(120)
    ]
    texts += [generate_text(rng, rng.randrange(1, 200)) for _ in range(60)]
    texts += [
        replace_random_words(rng, text, min(rng.randrange(8), text.count(" ")))
        for text in texts[-60:]
    ]
    for _ in range(15):
        texts.append(
            replace_random_words(
                rng, texts[-1] if len(texts) > 440 else generate_text(rng, 150), 3
            )
        )
    texts += [
        None,
        "",
        " \n",
        "One",
        "oNE ",
        "É",
        "é",
        "a b",
        "b a",
        "a a a a a a",
        "a a a a a a a",
    ]
    docs = list(zip(rng.sample(range(-50, 5000), len(texts)), texts))
    expected = brute_force_duplicates(docs + docs[:3], width)
    # Both variants differ from the long text only at the end: one by a word, one by half its length.
    long_docs = [
        (6000, long_text),
        (6001, f"{long_text} end"),
        (6002, f"{long_text} {generate_text(rng, 60_000, 'bb')}"),
    ]

    docs_df = with_conflicting_columns(
        table(spark, docs + docs[:3] + long_docs, DOCUMENTS_SCHEMA),
        "id group kept weight",
    )

    result_df = find_near_duplicates(
        docs_df, shingle_words=width, block_rows=block_rows
    )
    assert_same_rows(result_df, expected + brute_force_duplicates(long_docs, width))


def test_matches_pairs_at_similarity_threshold_but_not_below(spark):
    docs = [(None, "w0_0 w0_1")]
    expected = [(None, None)]
    for pair_id in range(400):
        num_shingles, is_duplicate = 5 * (pair_id % 100 + 1), pair_id < 300
        words = [f"w{pair_id}_{position}" for position in range(num_shingles + 1)]
        prefix = words[: num_shingles * 4 // 5 + is_duplicate]
        docs += [(2 * pair_id, " ".join(words)), (2 * pair_id + 1, " ".join(prefix))]
        expected += [
            (2 * pair_id, 2 * pair_id),
            (2 * pair_id + 1, 2 * pair_id + (not is_duplicate)),
        ]

    result_df = find_near_duplicates(
        table(spark, docs, DOCUMENTS_SCHEMA), shingle_words=2
    )

    assert_same_rows(result_df.select("doc_id", "component_id"), expected)


def test_prunes_candidates_that_only_share_a_passage(spark, monkeypatch):
    rng = random.Random(0)
    shared_passage = generate_text(rng, 100)
    docs = [
        (
            doc_id,
            " ".join(
                [
                    shared_passage,
                    *(f"w{doc_id}_{position}" for position in range(30 + doc_id % 9)),
                ]
            ),
        )
        for doc_id in range(3000)
    ]
    docs += [(3000, f"{docs[5][1]} and more"), (3001, shared_passage)]
    candidate_counts = {}
    original_spanning_links = minhash.spanning_links

    def spy_spanning_links(members_df, group_col, *args):
        candidate_counts[group_col] = members_df.count()
        return original_spanning_links(members_df, group_col, *args)

    monkeypatch.setattr(minhash, "spanning_links", spy_spanning_links)
    result_df = find_near_duplicates(
        table(spark, docs, DOCUMENTS_SCHEMA), block_rows=100
    )

    assert result_df.where("NOT kept").select("doc_id", "component_id").collect() == [
        (3000, 5)
    ]
    assert candidate_counts["cluster"] < 10


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [], DOCUMENTS_SCHEMA)).collect() == []
