"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame`` applied to the full output of the
previous stage; ``sf_dir`` is the directory of the corpus tables. All but the last return exactly
the columns of ``documents``, dropping any others. Every stage returns no rows for empty input.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.llm.corpus import is_held_out, read_corpus_table
from wattvane.llm.language import identify_languages
from wattvane.llm.minhash import find_near_duplicates
from wattvane.llm.mixing import mix_sources, compute_source_rates
from wattvane.llm.queries import build_packing_report, build_toxicity_report
from wattvane.operators.dedup import first_per_key
from wattvane.operators.joins import broadcast_if_small
from wattvane.storage import (
    exists,
    materialize,
    rename,
    temporary_folder,
    temporary_tables,
)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that do not match any of the languages labelled in the corpus.

    Rows with a null id are dropped, as are texts that are null, empty or contain no letters. A null
    ``lang`` is allowed, and duplicate rows are either all kept or all dropped.
    """
    return _exclude_documents(
        docs, identify_languages(docs, ~is_held_out()).where("rejected")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5, using a model trained on ``labels``.

    Null and empty texts are scored like any text with no toxicity signals. Rows with a null id are
    dropped, and duplicate rows are either all kept or all dropped.
    """
    report = build_toxicity_report(docs, read_corpus_table(spark, sf_dir, "labels"))
    return _exclude_documents(docs, report.where(F.col("predicted") == 1))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Texts that are null or contain no words never count as near-duplicates. Rows with a null id are
    dropped. Rows that share an id are deduplicated to the first, ordered by the other columns.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    id_counts = find_near_duplicates(docs).groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(id_counts.where(~F.col("kept") | (F.col("count") > 1)))
    same_id_docs = docs.join(
        broadcast_if_small(duplicate_ids.where("kept")), "doc_id", "left_semi"
    )
    return _exclude_documents(docs, duplicate_ids).union(
        first_per_key(same_id_docs, ["doc_id"], *DOCUMENT_COLUMNS)
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample and shuffle documents, weighting each source by the square root of its size.

    Each sampled copy is a separate row with the original id. Rows with a null source are treated
    as a single source, and sources with no text are dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mix_sources(docs, compute_source_rates(docs)).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2,048-token sequences; return one row per segment.

    A null or empty text yields only the end-of-document token. Long texts span multiple sequences.
    """
    return build_packing_report(docs, keep_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each as Parquet on shared storage.

    Each result is committed atomically to ``output`` under the stage name, and the stage's
    temporary tables are dropped immediately. A rerun with the same ``output`` and input resumes
    after the last completed stage. Without ``output``, results last until the application exits.
    """
    output = output or temporary_folder(spark, "pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_path = f"{output}/{name}"
        if not exists(spark, result_path):
            attempt_path = f"{output}/_attempts/{name}-{uuid.uuid4().hex}"
            with temporary_tables():
                stage(spark, docs, sf_dir).write.parquet(attempt_path)
            rename(spark, attempt_path, result_path)
        docs = spark.read.parquet(result_path)
    return docs


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    docs_with_id = docs.select(*DOCUMENT_COLUMNS).dropna(subset="doc_id")
    return docs_with_id.join(
        broadcast_if_small(rejected.select("doc_id")), "doc_id", "left_anti"
    )
