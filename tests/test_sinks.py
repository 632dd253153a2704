"""Test the table sinks and their write helpers."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from wattvane import storage
from wattvane.session import run_concurrently
from wattvane.sinks.current import CurrentTable
from wattvane.sinks.tables import Table, UpsertTable


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "k STRING, v LONG")


def test_append_is_idempotent_per_batch(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(rows(("a", 1)), batch=0)
    assert_same_rows(table.append(rows(("a", 2)), batch=0), [("a", 1)])
    table.append(rows(("b", 3)))
    assert_same_rows(spark.read.parquet(str(tmp_path)), [("a", 1, 0), ("b", 3, 1)])


def test_failed_write_leaves_table_unchanged(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(rows(("a", 1)))
    with pytest.raises(Exception, match="made-up failure"):
        table.append(
            rows(("b", 2)).withColumn(
                "v", F.raise_error("made-up failure").cast("long")
            )
        )
    assert_same_rows(Table(spark, str(tmp_path)).read(), [("a", 1)])


def test_insert_new_skips_existing_keys(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path), key=["k"], prune_by="k")
    table.insert_new(rows(("a", 1), ("c", 1)))
    assert_same_rows(table.insert_new(rows(("b", 2), ("c", 2))), [("b", 2)])
    assert_same_rows(table.insert_new(rows()), [])
    assert_same_rows(table.read(), [("a", 1), ("b", 2), ("c", 1)])


def test_merge_writes_only_affected_keys(spark, rows, tmp_path):
    def sum_by_key(df):
        return df.groupBy("k").agg(F.sum("v").alias("v"))

    table = UpsertTable(spark, str(tmp_path), key=["k"], prune_by="k")
    table.merge(rows(("a", 1), ("b", 1), ("b", 1)), sum_by_key)
    assert_same_rows(
        table.merge(rows(("b", 5), ("c", 5)), sum_by_key), [("b", 7), ("c", 5)]
    )
    table.merge(rows(("b", 1)), sum_by_key)
    assert_same_rows(table.read(), [("a", 1), ("b", 8), ("c", 5)])


@pytest.mark.parametrize(
    "changes", [[], [(None, 2)], [("b", 2)], [("b", 2), (None, 2)]]
)
def test_upsert_preserves_unmatched_and_null_keys(spark, rows, tmp_path, changes):
    initial_rows = [("a", 1), ("c", 1), (None, 1)]
    table = UpsertTable(spark, str(tmp_path), key=["k"], prune_by="k")
    table.append(rows(*initial_rows))
    table.append(rows(*changes))
    assert_same_rows(table.read(), initial_rows + changes)


def test_materialize_writes_to_checkpoint_directory(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert all(
        str(tmp_path) in file
        for file in storage.materialize(session.range(3)).inputFiles()
    )


def test_lookup_reads_few_files_across_many_batches(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr("wattvane.sinks.tables._PARTS_PER_SUMMARY", 3)
    table = UpsertTable(spark, str(tmp_path), key=["k"], prune_by="k")
    for batch in range(11):
        table.append(rows(("all", batch), (f"only {batch}", batch)).coalesce(1))

    reopened = UpsertTable(spark, str(tmp_path), key=["k"], prune_by="k")
    matched_df = reopened.matching(
        rows(("all", 0), ("only 0", 0), ("only 5", 0)), ["k"]
    )

    assert_same_rows(matched_df, [("all", 10), ("only 0", 0), ("only 5", 5)])
    assert len(matched_df.inputFiles()) == 3
    assert (
        reopened.read().count() == 12
        and spark.read.parquet(str(tmp_path)).count() == 22
    )


def test_timestamps_have_parquet_statistics_in_default_session(spark, tmp_path):
    session = spark.newSession()
    Table(session, str(tmp_path)).append(
        session.range(1, 9, 1, 1).select(F.timestamp_seconds("id").alias("t"))
    )
    (file,) = tmp_path.glob("batch=0/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).statistics.has_min_max


def test_insert_new_rejects_out_of_order_id_for_existing_key(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path), key=["k"])
    table.insert_new(rows(("a", 5)), first_by="v")
    assert_same_rows(
        table.insert_new(rows(("a", 5), ("b", 1)), first_by="v"), [("b", 1)]
    )
    with pytest.raises(Exception, match="v 4 arrived after 5"):
        table.insert_new(rows(("a", 4)), first_by="v")


def test_current_table_exposes_one_row_per_key_to_parquet_readers(
    spark, rows, tmp_path
):
    table = CurrentTable(spark, str(tmp_path), ["k"], period=F.left("k", F.lit(1)))

    def assert_parquet_rows(*expected):
        assert_same_rows(
            spark.read.parquet(str(tmp_path)).drop("period"), list(expected)
        )

    table.upsert(rows(("a1", 1), ("a2", 1), ("b1", 1), ("c1", 1)))
    original_files = list(tmp_path.glob("period=c/*"))
    table.upsert(rows(("a1", 2)), judged=rows(("a1", 0), ("b1", 0)))
    assert_parquet_rows(("a1", 2), ("a2", 1), ("c1", 1))
    table.replace(rows(("c1", 1), ("d1", None)))
    assert_parquet_rows(("c1", 1), ("d1", None))
    assert list(tmp_path.glob("period=c/*")) == original_files
    table.replace(rows())
    assert_parquet_rows()


def test_run_concurrently_completes_other_actions_on_failure(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
