"""Test connected components and pairwise matching within groups against brute force."""

import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from tests.llm.made_up import reference_components, table
from wattvane.llm.blocking import spanning_links, assign_tiles
from wattvane.llm.components import union_components


def test_labels_components_of_path_star_and_random_graphs_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 4)
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(-20, 100)] + [
        (1999, i) for i in range(1000, 1500)
    ]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(130)
    ]

    actual = union_components(table(session, edges * 2, "a LONG, b LONG")).collect()

    assert sorted(actual) == sorted(
        reference_components({node for edge in edges for node in edge}, edges).items()
    )


def test_each_pair_is_compared_in_exactly_one_tile_unless_both_are_settled(spark):
    members = [(7, i, 1, i % 3 == 0) for i in range(40)]
    tiled = assign_tiles(
        table(spark, members, "group LONG, id LONG, weight LONG, settled BOOLEAN"),
        "group",
        6,
    )

    candidate_pairs = [
        (a.id, b.id)
        for a, b in combinations(sorted(tiled.collect(), key=lambda row: row.id), 2)
        if (a.low, a.high) == (b.low, b.high)
        and (a.block != b.block or a.low == a.high)
    ]

    assert sorted(candidate_pairs) == [
        (a, b) for a, b in combinations(range(40), 2) if a % 3 or b % 3
    ]


def make_proximity_test_factory(comparison_counter):
    def make_predicate(batch):
        positions = batch["place"].to_numpy()

        def is_close(a, b):
            comparison_counter.add(len(a))
            return np.abs(positions[a] - positions[b]) <= 1

        return is_close

    return make_predicate


def test_spanning_links_preserve_connectivity_in_large_group(spark):
    rng = random.Random(2)
    positions = [rng.random() for _ in range(150)] + [
        rng.uniform(-60, 60) for _ in range(150)
    ]
    members = [(1, i, 1, position) for i, position in enumerate(positions)]
    df = table(spark, members, "group LONG, id LONG, weight LONG, place DOUBLE")

    actual_edges = spanning_links(
        df, "group", make_proximity_test_factory(spark.sparkContext.accumulator(0)), 25
    ).collect()

    all_edges = [
        (a, b)
        for a, b in combinations(range(300), 2)
        if abs(positions[a] - positions[b]) <= 1
    ]
    assert reference_components(range(300), actual_edges) == reference_components(
        range(300), all_edges
    )


def test_large_clique_needs_linear_number_of_comparisons_and_edges(spark):
    df = spark.range(20_000).withColumns(
        {"group": F.lit(1).cast("long"), "weight": F.lit(1), "place": F.lit(0.5)}
    )
    comparison_counter = spark.sparkContext.accumulator(0)

    edges = spanning_links(
        df, "group", make_proximity_test_factory(comparison_counter), 500
    )

    assert edges.count() < 22_000 and comparison_counter.value < 25_000
    assert union_components(edges).groupBy("component_id").count().collect() == [
        (0, 20_000)
    ]
