"""Tests for the built-in jobs on sample data against reference SQL, held-out labels and exact search."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, run_sql
from wattvane.llm import queries
from wattvane.llm.corpus import read_corpus_table
from wattvane.statements import has_statement, render_statement


@pytest.mark.parametrize(
    "query", [job for job in queries.JOBS if has_statement(job.__name__)]
)
def test_job_matches_reference_sql(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    expected = run_sql(sample_dir, render_statement(query.__name__))
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    predictions_df = (
        queries.document_languages(spark, sample_dir)
        .where("held_out")
        .join(docs_df, "doc_id")
    )
    (accuracy,) = predictions_df.agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    ).first()
    assert accuracy > 0.97


def test_toxicity_false_positive_rate_and_recall_on_held_out_documents(
    spark, sample_dir
):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    predictions_df = (
        queries.toxicity_scores(spark, sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        predictions_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[0] < 0.03 and positive_rate_by_label[1] > 0.75


def test_nearest_neighbour_index_has_high_recall(spark, sample_dir):
    (recall,) = queries.neighbour_recall(spark, sample_dir).agg(F.avg("recall")).first()
    assert recall > 0.95
