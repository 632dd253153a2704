"""Jobs of the form ``(spark, data_dir) -> DataFrame`` that run each operator on a corpus table."""

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.llm import chat, licenses, mixing, neighbours, packing, toxicity, warc
from wattvane.llm.corpus import is_held_out, read_corpus_table
from wattvane.llm.embedding_dedup import find_embedding_duplicates
from wattvane.llm.language import identify_languages
from wattvane.llm.minhash import find_near_duplicates
from wattvane.storage import scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
QUERY_SAMPLE_INTERVAL = 100


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back and index the records."""
    chunks = warc.pages_to_chunks(
        read_corpus_table(spark, data_dir, "pages"), datetime.now(UTC)
    )
    archives = warc.write_archives(chunks, output or scratch_folder(spark, "warc"))
    return warc.build_record_index(warc.read_chunks(archives)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "n_chunks",
        "digest_matches",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's position."""
    return build_packing_report(read_corpus_table(spark, data_dir, "documents"))


def build_packing_report(
    docs: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = False
) -> DataFrame:
    """Pack documents and return each piece's position with a checksum of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable. Set ``keep_ids`` to
    include the ``token_ids`` column.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    sequences = packing.pack_documents(docs, tokenizer_file, end_id=END_OF_DOCUMENT)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    pieces = packing.explode_sequence_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )
    return pieces if keep_ids else pieces.drop("token_ids")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, mixing.compute_source_rates(docs))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% word-bigram similarity and flag one representative per cluster."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=2
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labels outside the held-out fold and score every document for toxicity."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return build_toxicity_report(docs, read_corpus_table(spark, data_dir, "labels"))


def build_toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a toxicity model and score ``docs``. ``predicted`` is 1 when ``score >= 0.5``."""
    scores = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, labels.where(~is_held_out()))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "n_cues"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on documents outside the held-out fold and predict every document's language."""
    preds = identify_languages(
        read_corpus_table(spark, data_dir, "documents"), ~is_held_out()
    )
    return preds.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's embeddings at 0.98 cosine similarity and flag one per cluster."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence families from the notices in each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return licenses.scan_licenses(docs, licenses.fit_license_model(spark))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 10 nearest neighbours of every 100th id."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return neighbours.search(neighbours.build_index(embeddings), queries)


def neighbour_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the index's recall@10 for every 100th id."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return neighbours.measure_recall(neighbours.build_index(embeddings), queries)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation as training text, with a loss mask over the assistant turns."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return chat.format_conversations(turns.withColumn("record_no", F.col("turn")))


JOBS = (
    warc_round_trip,
    document_languages,
    toxicity_scores,
    document_licenses,
    near_duplicate_documents,
    near_duplicate_embeddings,
    nearest_embeddings,
    neighbour_recall,
    formatted_conversations,
    source_mixture,
    packed_pieces,
)
