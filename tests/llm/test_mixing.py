"""Tests that Poisson sampling reaches the target source weights regardless of partitioning."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import DOCUMENTS_SCHEMA, table, with_conflicting_columns
from tests.support import assert_same_rows
from wattvane.llm.mixing import mix_sources, poisson_table, compute_source_rates


@pytest.mark.parametrize("rate", [1e-9, 0.3, 1.0, 17.5, 900.0, 250_000.0])
def test_poisson_table_matches_cdf(rate):
    min_count, cdf = poisson_table(rate)
    counts = range(min_count, min_count + len(cdf))
    pmf = [math.exp(n * math.log(rate) - rate - math.lgamma(n + 1)) for n in counts]
    assert cdf == pytest.approx(np.cumsum(pmf), abs=1e-8)


def test_computes_sampling_rates_from_source_sizes_and_weights(spark):
    rows = [
        (1, "x" * 900, None, "big"),
        (2, "é" * 100, None, None),
        (3, None, None, "blank"),
    ]
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA)
    expected_default_rates = [
        ("big", 900, 0.75, 750 / 900),
        (None, 100, 0.25, 2.5),
        ("blank", 0, 0.0, 0.0),
    ]
    assert_same_rows(compute_source_rates(docs_df), expected_default_rates)
    custom_rates_df = compute_source_rates(
        docs_df, {None: 3, "blank": 5, "absent": 1}, epochs=2
    )
    assert_same_rows(
        custom_rates_df.select("source", "rate"),
        [("big", 0.0), (None, 20.0), ("blank", 0.0)],
    )
    with pytest.raises(ValueError):
        compute_source_rates(docs_df, {"big": -1})


def test_mixture_matches_target_weights_and_is_shuffled(spark):
    sources = ["web"] * 40_000 + ["books"] * 9500 + [None] * 500
    docs_df = table(
        spark,
        [(doc_id, "ten chars.", None, source) for doc_id, source in enumerate(sources)],
        DOCUMENTS_SCHEMA,
    )
    rates_df = compute_source_rates(docs_df, {"web": 0.4, "books": 0.38, None: 0.22})

    mixed_rows = mix_sources(docs_df, rates_df).collect()

    source_fractions = {
        source: n / 50_000
        for source, n in Counter(row.source for row in mixed_rows).items()
    }
    assert source_fractions == pytest.approx(
        {"web": 0.4, "books": 0.38, None: 0.22}, abs=0.01
    )
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert all(
        copy_counts[row.doc_id] == row.n_copies > row.copy_no for row in mixed_rows
    )
    book_copy_histogram = Counter(
        copy_counts[doc_id] for doc_id in range(40_000, 49_500)
    )
    for n in range(5):
        assert book_copy_histogram[n] / 9500 == pytest.approx(
            2**n / math.e**2 / math.factorial(n), abs=0.02
        )
    assert (
        abs(
            np.corrcoef([row.doc_id for row in mixed_rows], range(len(mixed_rows)))[
                0, 1
            ]
        )
        < 0.05
    )
    assert sum(a.doc_id == b.doc_id for a, b in zip(mixed_rows, mixed_rows[1:])) < 20
    assert mix_sources(docs_df.repartition(7), rates_df).collect() == mixed_rows
    assert mix_sources(docs_df, rates_df, seed=1).collect() != mixed_rows


def test_samples_edge_case_rows_and_preserves_extra_columns(spark):
    rows = [(1, "x" * 500_000, None, "s"), (2, None, None, "s"), (None, "", None, "s")]
    docs_df = with_conflicting_columns(
        table(spark, [*rows, rows[1]], DOCUMENTS_SCHEMA), "doc draw least rate COPY_NO"
    )

    mixed_df = mix_sources(docs_df, compute_source_rates(docs_df, epochs=12))

    added_columns = ["rate", "n_copies", "copy_no", "shuffle_key"]
    assert mixed_df.columns == [*docs_df.columns[:-2], *added_columns]
    doc_counts = mixed_df.groupBy("doc_id", "n_copies", "draw").count().collect()
    assert {row.doc_id: row["count"] / row.n_copies for row in doc_counts} == {
        1: 1,
        2: 2,
        None: 1,
    }
    assert {row.draw for row in doc_counts} == {"clash"}


def test_empty_input_returns_no_rows(spark):
    docs_df = table(spark, [], DOCUMENTS_SCHEMA)
    assert mix_sources(docs_df, compute_source_rates(docs_df)).collect() == []


def test_skewed_doc_id_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs_df = table(
        session, [(7, "again", None, "web")] * 8000, DOCUMENTS_SCHEMA, partitions=8
    )

    mixed_df = mix_sources(
        docs_df, table(session, [("web", 2.0)], "source STRING, rate DOUBLE")
    )

    partition_sizes = Counter(
        row[0] for row in mixed_df.select(F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 8000 * mixed_df.first().n_copies
    assert max(partition_sizes.values()) < 8000
