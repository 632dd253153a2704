"""Read and write WARC archives as a table of chunks, so no record has to fit in memory.

A chunk table has one row per ``record_id`` and ``chunk_no``, with a bounded slice of the payload
in ``data``. The record's ``header`` (its WARC fields, as text) and ``http_head`` are repeated on
each row, and ``is_last`` marks the final chunk. A record with no payload has one empty chunk.

``pages_to_chunks`` builds a chunk table from web pages, ``write_archives`` streams it into WARC 1.1
files, and ``read_chunks`` streams any WARC files back, hashing each payload incrementally.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattvane import storage
from wattvane.functions.evaluation import with_columns_no_pushdown
from wattvane.operators.joins import broadcast_if_small, lookup_join
from wattvane.session import repartition_for_compute

CHUNK_BYTES = 64 * 1024
ARCHIVE_BYTES = 256 * 1024**2

_BATCH_BYTES = 4 * 1024**2
_MAX_HEAD_BYTES = 16 * 1024**2
_GZIP_LEVEL = 4
_GZIP_MAGIC = b"\x1f\x8b"
_RECORD_END = b"\r\n\r\n"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK_COLUMNS = ("record_id", "chunk_no", "is_last", "header", "http_head", "data")
_READ_CHUNKS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "header": pa.string(),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
    }
)


def pages_to_chunks(
    pages: DataFrame,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build a chunk table with one WARC record per row of ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a response record, and the rest become revisit records that store no payload.

    Null html becomes an empty payload and a null url becomes ``about:blank``. A null id is omitted
    from the header and sorts below any other id. Duplicate rows are written again with the same
    record id. Other columns are ignored, and empty input produces no chunks.
    """
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = _with_record_ids(pages, warc_date)
    revisits = _find_revisits(records, min_revisit_bytes)
    records = _with_headers(
        records.join(broadcast_if_small(revisits), "record_id", "left"), warc_date
    )

    last_chunk_no = F.greatest(F.ceil(F.length("payload") / chunk_bytes) - 1, F.lit(0))
    chunks = records.withColumn("last", last_chunk_no).withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), "last"))
    )
    chunk_start = (F.col("chunk_no") * chunk_bytes + 1).cast("int")
    return chunks.withColumns(
        {
            "is_last": F.col("chunk_no") == F.col("last"),
            "data": F.substring("payload", chunk_start, F.lit(chunk_bytes)),
        }
    ).select(*_CHUNK_COLUMNS)


def _with_record_ids(pages: DataFrame, warc_date: str) -> DataFrame:
    """Derive each page's payload and a deterministic record id, stable across task retries."""
    uri = F.coalesce("url", F.lit("about:blank"))
    for character in "\r\n\t ":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select("page_id", uri.alias("uri"), payload.alias("payload"))
    # Compare payloads by SHA-256, since anyone can publish two pages with a SHA-1 collision.
    records = with_columns_no_pushdown(records, {"content": F.sha2("payload", 256)})
    record_hash = F.sha2(
        F.concat_ws(" ", "page_id", "uri", "content", F.lit(warc_date)), 256
    )
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
    return records.withColumn("record_id", record_id)


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Map each record with a duplicate payload to its ``original``, without shuffling payloads."""
    record_keys = storage.materialize(
        records.where(F.length("payload") >= min_bytes).drop("payload")
    )
    originals = (
        record_keys.groupBy("content")
        .agg(
            F.max(F.struct("page_id", "record_id", "uri")).alias("original"),
            F.count("*").alias("n"),
        )
        .where(F.col("n") > 1)
    )
    return (
        lookup_join(record_keys, originals, ["content"])
        .where(F.col("record_id") != F.col("original.record_id"))
        .select("record_id", "original")
        .distinct()
    )


def _with_headers(records: DataFrame, warc_date: str) -> DataFrame:
    is_revisit = F.col("original").isNotNull()
    records = records.withColumns(
        {
            "sha1": F.sha1("payload"),
            "http_head": F.format_string(_HTTP_HEAD, F.length("payload")).cast(
                "binary"
            ),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        }
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("http_head").cast("long") + F.length("payload"),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))
    return records.select("record_id", header.alias("header"), "http_head", "payload")


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to base32, mapping every 10 hex digits to 8 characters."""
    parts = [
        F.lpad(F.conv(F.substring(sha1, pos, 10), 16, 32), 8, "0")
        for pos in range(1, 41, 10)
    ]
    return F.translate(
        F.concat(*parts),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def write_archives(
    chunks: DataFrame, output_dir: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write a chunk table as ``.warc.gz`` files with one gzip member per record.

    A record's chunks must be contiguous and ordered within one partition, as produced by
    ``pages_to_chunks`` and ``read_chunks``; otherwise the write raises. A task rolls over to a new
    file once the current one reaches ``archive_bytes``.

    Returns the manifest (``path``, ``n_records``, ``n_bytes``), which is also saved as ``manifest``
    under ``output_dir``. Each task attempt uses unique file names, and the manifest lists only
    files from attempts that Spark committed.
    """
    spark = chunks.sparkSession
    output_uri = storage.qualify_path(spark, output_dir)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch[i : i + 64].to_pylist()
            for batch in batches
            for i in range(0, len(batch), 64)
        )
        file_system, root = FileSystem.from_uri(output_uri)
        first_chunk = next(rows, None)
        while first_chunk is not None:
            file_system.create_dir(root)
            file_name = f"{uuid.uuid4().hex}.warc.gz"
            n_records = 0
            with file_system.open_output_stream(
                f"{root}/{file_name}", None, _BATCH_BYTES
            ) as file:
                while first_chunk is not None and file.tell() < archive_bytes:
                    _write_record(file, first_chunk, rows)
                    first_chunk, n_records = next(rows, None), n_records + 1
                n_bytes = file.tell()
            path = f"{output_uri}/{file_name}"
            yield pa.record_batch(
                {"path": [path], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    schema = "path STRING, n_records LONG, n_bytes LONG"
    chunks.select(*_CHUNK_COLUMNS).mapInArrow(write_partition, schema).write.parquet(
        f"{output_dir}/manifest"
    )
    return spark.read.schema(schema).parquet(f"{output_dir}/manifest")


def _write_record(
    file: BinaryIO, first_chunk: dict, remaining_chunks: Iterator[dict]
) -> None:
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)
    file.write(
        compressor.compress(first_chunk["header"].encode() + first_chunk["http_head"])
    )
    for expected_chunk_no, chunk in enumerate(chain([first_chunk], remaining_chunks)):
        if (chunk["record_id"], chunk["chunk_no"]) != (
            first_chunk["record_id"],
            expected_chunk_no,
        ):
            break
        file.write(compressor.compress(chunk["data"]))
        if chunk["is_last"]:
            file.write(compressor.compress(_RECORD_END) + compressor.flush())
            return
    raise ValueError(
        f"the chunks of record {first_chunk['record_id']} are incomplete or out of order"
    )


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read a chunk table from the plain or gzipped WARC files at the URIs in the ``path`` column.

    Each row also has its source ``archive``, and the cumulative length and base32 SHA-1 of the
    payload through that chunk, as ``bytes_so_far`` and ``digest_so_far``. A task buffers only a few
    megabytes, regardless of record size. Null paths and empty files produce no rows; a corrupt
    file raises.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for chunk in _read_archive_chunks(uri, chunk_bytes):
                rows.append(chunk)
                buffered_bytes += (
                    len(chunk["header"]) + len(chunk["http_head"]) + len(chunk["data"])
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _READ_CHUNKS_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _READ_CHUNKS_SCHEMA)

    paths = repartition_for_compute(archives.select("path").dropna())
    return paths.mapInArrow(read_partition, from_arrow_schema(_READ_CHUNKS_SCHEMA))


def _read_archive_chunks(uri: str, chunk_bytes: int) -> Iterator[dict]:
    file_system, path = FileSystem.from_uri(uri)
    with io.BufferedReader(
        file_system.open_input_stream(path, None), _BATCH_BYTES
    ) as file:
        stream = (
            gzip.GzipFile(fileobj=file)
            if file.peek(2).startswith(_GZIP_MAGIC)
            else file
        )
        try:
            while header := _read_header(stream, _MAX_HEAD_BYTES).decode(
                errors="replace"
            ):
                for chunk in _read_record_chunks(stream, header, chunk_bytes):
                    yield {"archive": uri, **chunk}
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            raise ValueError(f"{uri} is damaged: {error}") from error


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the next blank line, consuming at most ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _read_record_chunks(
    stream: BinaryIO, header: str, chunk_bytes: int
) -> Iterator[dict]:
    fields = {
        name.lower(): value.strip()
        for name, value in re.findall(r"\n([\w-]+):(.*)", header)
    }
    if not header.startswith("WARC/") or not fields.get("content-length", "").isdigit():
        raise ValueError("a record has no WARC header with a length")
    remaining = int(fields["content-length"])
    is_http = fields.get("content-type", "").startswith("application/http")
    http_head = (
        _read_header(stream, min(remaining, _MAX_HEAD_BYTES)) if is_http else b""
    )
    payload_bytes = remaining = remaining - len(http_head)
    digest = hashlib.sha1(usedforsecurity=False)
    for chunk_no in count():
        data = stream.read(min(remaining, chunk_bytes))
        remaining -= len(data)
        if (remaining and not data) or (
            not remaining and stream.read(len(_RECORD_END)) != _RECORD_END
        ):
            raise ValueError("a record does not end where its length says")
        digest.update(data)
        yield {
            "record_id": fields.get("warc-record-id"),
            "chunk_no": chunk_no,
            "is_last": not remaining,
            "header": header,
            "http_head": http_head,
            "data": data,
            "bytes_so_far": payload_bytes - remaining,
            "digest_so_far": base64.b32encode(digest.digest()).decode(),
        }
        if not remaining:
            return


def header_field(name: str) -> Column:
    """Extract a WARC field from the ``header`` column, or null if it is missing or empty."""
    value = F.regexp_extract("header", rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Index ``read_chunks`` output as one row per record, with its full payload size and digest.

    Both are computed from the payload rather than copied from the header. A revisit inherits them
    from its original record, whose page id is in ``refers_to``; they are null if that record is
    not in ``chunks``. ``digest_matches`` indicates whether the header declares the same digest.
    """
    records = storage.materialize(
        chunks.where("is_last").select(
            "archive",
            "record_id",
            header_field("WARC-Page-ID").try_cast("long").alias("page_id"),
            header_field("WARC-Type").alias("record_type"),
            header_field("WARC-Target-URI").alias("url"),
            header_field("WARC-Refers-To").alias("original_id"),
            header_field("WARC-Payload-Digest").alias("declared"),
            (F.col("chunk_no") + 1).alias("n_chunks"),
            F.col("bytes_so_far").alias("payload_bytes"),
            F.col("digest_so_far").alias("payload_digest"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    payload_cols = ("payload_bytes", "payload_digest")
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        *payload_cols,
    ).distinct()
    revisits = records.where(is_revisit).drop(*payload_cols)
    resolved_revisits = lookup_join(revisits, originals, ["original_id"], "left")
    digest_matches = F.col("declared") == F.concat(F.lit("sha1:"), "payload_digest")
    return (
        non_revisits.unionByName(resolved_revisits, allowMissingColumns=True)
        .withColumn("digest_matches", digest_matches)
        .drop("original_id", "declared")
    )
