"""Test embedding deduplication and nearest-neighbour search against brute force on synthetic data."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import reference_components, table, with_conflicting_columns
from tests.support import assert_same_rows
from wattvane.llm.cap_filters import CapFilters
from wattvane.llm.centroid_graph import CentroidGraph
from wattvane.llm.embedding_dedup import find_embedding_duplicates
from wattvane.llm.neighbours import build_index, measure_recall, search
from wattvane.llm.vectors import normalize_rows

EMBEDDINGS_SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>, label INT"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, -math.inf],
]


def test_decode_returns_exactly_the_filters_meeting_the_threshold():
    rng = np.random.default_rng(0)
    filters = CapFilters(
        rng.standard_normal((1, 2, 8, 512)).astype(np.float32), threshold=5.2
    )
    vectors = normalize_rows(rng.standard_normal((30, 8)))

    rows, filter_ids = filters.decode(vectors)

    for row, vector in enumerate(vectors):
        scores = np.add.outer(*(vector @ filters.words[0])).ravel()
        min_score = min(filters.threshold, np.sort(scores)[-6])
        assert (
            sorted(filter_ids[rows == row])
            == np.flatnonzero(scores >= min_score).tolist()
        )


@pytest.mark.parametrize(("width", "block_rows"), [(64, 40), (3, 512)])
def test_link_counts_and_duplicate_groups_match_brute_force(spark, width, block_rows):
    rng = np.random.default_rng(width)

    def rotate(vectors: np.ndarray, cosine: np.ndarray | float) -> np.ndarray:
        noise = rng.standard_normal(vectors.shape)
        orthogonal = normalize_rows(
            noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
        )
        return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal

    base_vectors = normalize_rows(rng.standard_normal((300, width)))
    cluster = rotate(
        np.repeat(base_vectors[:1], 250, axis=0), rng.uniform(0.97, 1, (250, 1))
    )
    parts = [
        base_vectors,
        rotate(base_vectors[:150], 0.98001),
        rotate(base_vectors[150:], 0.97999),
        cluster,
    ]
    matrix = np.vstack([*parts, cluster[:10], 4 * cluster[:10]]).astype(np.float32)
    labels = [int(row % 10 == 9) + 2 * (row == 301) for row in range(len(matrix))]
    ids = rng.permutation(len(matrix)).tolist()
    edge_cases = [
        (2000 + i, vector, 0) for i, vector in enumerate(INVALID_EMBEDDINGS * 2)
    ]
    edge_cases += [
        (3000, matrix[0].tolist()),
        (3001, matrix[0].tolist()),
        (None, matrix[0].tolist(), 0),
    ]
    embeddings = table(
        spark, [*zip(ids, matrix.tolist(), labels), *edge_cases], EMBEDDINGS_SCHEMA
    )

    actual = find_embedding_duplicates(
        with_conflicting_columns(embeddings, "id group n_links"), block_rows=block_rows
    )

    unit_vectors = normalize_rows(matrix.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & np.equal.outer(labels, labels)
    component_ids = reference_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    expected = [
        (i, int(n) - 1, component_ids[i], component_ids[i] == i)
        for i, n in zip(ids, adjacency.sum(axis=1))
    ]
    assert_same_rows(
        actual, expected + [(row[0], 0, row[0], True) for row in edge_cases]
    )


def test_repeated_rows_and_zero_padded_vectors_are_duplicates(spark):
    rows = [(5, [1.0, 2.0], 0), (5, [1.0, 2.0], 0), (4, [1.0, 2.0, 0.0], 0)]
    actual = find_embedding_duplicates(table(spark, rows, EMBEDDINGS_SCHEMA))
    assert_same_rows(actual, [(5, 2, 4, False), (5, 2, 4, False), (4, 2, 4, True)])


def exact_neighbours(matrix: np.ndarray, query_id: int) -> list[tuple]:
    distances = np.sqrt(np.square(matrix - matrix[query_id]).sum(axis=1))
    nearest_ids = [
        int(vec_id)
        for vec_id in np.argsort(distances, kind="stable")
        if vec_id != query_id
    ][:10]
    return [
        (query_id, rank, vec_id, distances[vec_id])
        for rank, vec_id in enumerate(nearest_ids, 1)
    ]


def test_recall_is_high_and_scores_are_exact(spark):
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((4500, 24)).astype(np.float32).astype(float)
    matrix[::3] = matrix[0]
    embeddings = with_conflicting_columns(
        table(spark, enumerate(matrix.tolist()), EMBEDDINGS_SCHEMA), "lists spare rank"
    )
    index = build_index(embeddings, sample_size=2000)

    actual = search(
        index, embeddings.where(F.col("vec_id") % 20 == 0), block_rows=50
    ).collect()

    expected = [
        hit for row in range(0, 4500, 20) for hit in exact_neighbours(matrix, row)
    ]
    actual_pairs = {(hit.query_id, hit.vec_id) for hit in actual}
    assert len(actual_pairs) == len(expected) and index.rows.count() == 4500
    assert (
        np.mean(
            [
                (query_id, vec_id) in actual_pairs
                for query_id, _, vec_id, _ in expected
                if query_id % 3
            ]
        )
        > 0.95
    )
    duplicate_query_hits = [
        [tuple(hit) for hit in hits if hit[0] % 3 == 0] for hits in (actual, expected)
    ]
    assert_same_rows(*duplicate_query_hits)
    for hit in actual:
        assert hit.score == pytest.approx(
            math.dist(matrix[hit.query_id], matrix[hit.vec_id]), 1e-14
        )


def test_measured_recall_matches_brute_force(spark):
    matrix = (
        np.random.default_rng(0)
        .standard_normal((3000, 24))
        .astype(np.float32)
        .astype(float)
    )
    embeddings = table(
        spark,
        [*enumerate(matrix.tolist()), *enumerate(INVALID_EMBEDDINGS, 5000)],
        EMBEDDINGS_SCHEMA,
    )
    index = build_index(embeddings, recall=0.3, max_replicas=1)
    queries = embeddings.where("vec_id % 50 = 0")

    measured = measure_recall(index, queries, block_rows=40)

    actual_pairs = {
        (hit.query_id, hit.vec_id) for hit in search(index, queries).collect()
    }
    expected = [
        (
            row,
            10,
            sum(
                (row, vec_id) in actual_pairs
                for _, _, vec_id, _ in exact_neighbours(matrix, row)
            )
            / 10,
        )
        for row in range(0, 3000, 50)
    ]
    assert min(recall for _, _, recall in expected) < 1
    assert_same_rows(measured, expected)


def test_clustered_data_yields_balanced_lists_and_few_probes_per_query():
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((40, 16))
    sample = centres[rng.integers(40, size=12_000)] + 0.1 * rng.standard_normal(
        (12_000, 16)
    )

    graph = CentroidGraph.fit(sample, n_lists=300, max_replicas=4, k=10, recall=0.99)

    assignments = graph.assign(sample)
    probe_mask = graph.select(sample[:100], min_lists=11)
    assert np.bincount(assignments[:, 0]).max() < 4 * 40
    assert 1 < (assignments >= 0).sum(axis=1).mean() <= 4
    assert (
        probe_mask.mean() < 0.1
        and probe_mask[np.arange(100), assignments[:100, 0]].all()
    )


def test_search_on_small_table_returns_each_valid_neighbour_once(spark):
    rows = [
        (0, [3.0, 4.0]),
        (2, [3.0]),
        (1, [3.0, 8.0]),
        (1, [3.0, 8.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings = table(
        spark, [*rows, rows[0], *enumerate(INVALID_EMBEDDINGS, 10)], EMBEDDINGS_SCHEMA
    )
    actual = search(
        build_index(embeddings), embeddings.where("vec_id = 0 OR vec_id >= 10")
    )
    assert_same_rows(actual, [(0, 1, 1, 4.0), (0, 2, 2, 4.0)])


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], EMBEDDINGS_SCHEMA)
    assert find_embedding_duplicates(empty_df).collect() == []
    assert (
        search(
            build_index(empty_df), table(spark, [(1, [1.0, 2.0])], EMBEDDINGS_SCHEMA)
        ).collect()
        == []
    )
