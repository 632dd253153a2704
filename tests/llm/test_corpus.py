"""Tests for the Parquet reader batch size used for document text."""

import pytest
from pyspark.sql import functions as F

from wattvane.llm.corpus import select_id_and_text

BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"


@pytest.fixture
def session(spark):
    """Yield the Spark session with the batch size unset, as it is before any text operator runs."""
    spark.conf.unset(BATCH_SIZE_KEY)
    yield spark
    spark.conf.unset(BATCH_SIZE_KEY)


@pytest.mark.parametrize(("own_size", "n_batches"), [(None, 8), (512, 2)])
def test_reads_text_in_small_batches_unless_overridden(
    session, tmp_path, own_size, n_batches
):
    path = str(tmp_path / "documents")
    if own_size:
        session.conf.set(BATCH_SIZE_KEY, own_size)
    docs = session.range(1024, numPartitions=1).toDF("doc_id")
    docs.withColumn("text", F.col("doc_id").cast("string")).write.parquet(path)

    texts = select_id_and_text(session.read.parquet(path))

    assert texts.collect() == [(doc_id, str(doc_id)) for doc_id in range(1024)]
    plan_node = texts._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "ColumnarToRow":
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("numInputBatches").value() == n_batches
