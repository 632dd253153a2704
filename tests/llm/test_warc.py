"""Tests that pages round-trip byte for byte through chunked WARC writes and reads."""

import base64
import gzip
import hashlib
import random
import zlib

import pytest
from pyspark.errors import PythonException

from tests.llm.made_up import generate_text, table, with_conflicting_columns
from tests.support import assert_same_rows, at
from wattvane.llm import warc

PAGES_SCHEMA = "page_id LONG, url STRING, html STRING"
CAPTURED_AT = at("2030-01-02T03:04:05")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def create_paths_df(spark, *paths):
    return table(spark, [(path.as_uri(),) for path in paths] + [(None,)], "path STRING")


def test_round_trip_deduplicates_payloads_and_preserves_all_pages(spark, tmp_path):
    long_text = generate_text(random.Random(0), 50_000, "cc")
    # Synthetic payload that mimics a WARC record boundary.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    pages = [
        (1, "https://a.example/", long_text),
        (2, "https://b.example/\r\nWARC-Type: revisit", fake_boundary),
        (3, None, None),
        (4, "https://c.example/é", ""),
        (5, "https://d.example/", long_text),
        (-6, "https://e.example/", long_text),
        (None, "https://f.example/", fake_boundary),
    ]
    pages += [pages[0], pages[4]]
    pages_df = with_conflicting_columns(
        table(spark, pages, PAGES_SCHEMA), "payload record_id header"
    )

    chunks_df = warc.pages_to_chunks(pages_df, CAPTURED_AT, chunk_bytes=10_001)
    round_trip_df = warc.read_chunks(
        warc.write_archives(chunks_df, str(tmp_path), 1000), chunk_bytes=4096
    )

    revisit_targets = {1: 5, -6: 5, 3: 4, None: 2}
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        record_type = "revisit" if page_id in revisit_targets else "response"
        expected.append(
            (
                page_id,
                len(payload),
                digest(payload),
                record_type,
                revisit_targets.get(page_id),
                True,
            )
        )
    columns = "page_id payload_bytes payload_digest record_type refers_to digest_matches".split()
    assert_same_rows(warc.build_record_index(round_trip_df).select(columns), expected)

    reassembled = b""
    page_chunks_df = (
        round_trip_df.where(warc.header_field("warc-page-id") == "5")
        .drop("archive")
        .distinct()
    )
    for chunk in page_chunks_df.orderBy("chunk_no").collect():
        reassembled += chunk.data
        assert len(chunk.data) <= 4096
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(reassembled),
            digest(reassembled),
        )
    assert reassembled == long_text.encode()


def test_writes_one_gzip_member_per_record_and_no_revisits_for_small_payloads(
    spark, tmp_path
):
    pages_df = table(spark, [(1, "u", "é"), (2, "u", "é")], PAGES_SCHEMA)
    chunks_df = warc.pages_to_chunks(
        pages_df, CAPTURED_AT, min_revisit_bytes=3
    ).coalesce(1)
    warc.write_archives(chunks_df, str(tmp_path))

    (archive_path,) = tmp_path.glob("*.warc.gz")
    remaining = archive_path.read_bytes()
    for _ in range(2):
        decompressor = zlib.decompressobj(wbits=31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        remaining = decompressor.unused_data
        assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert b"WARC-Date: 2030-01-02T03:04:05Z" in header
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
        assert block.endswith("Content-Length: 2\r\n\r\né\r\n\r\n".encode())
    assert remaining == b""


def test_third_party_archives_round_trip(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nwarc-record-id: <urn:x>\r\ncontent-length: 5\r\n"
    record += b"\r\n\x00\xff\r\n\x01\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(record)
    (tmp_path / "empty.warc").touch()

    chunks_df = warc.read_chunks(
        create_paths_df(spark, *tmp_path.iterdir()), chunk_bytes=2
    )
    warc.write_archives(chunks_df, str(tmp_path / "copy"))

    assert [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("copy/*.gz")
    ] == [record]


def test_raises_on_truncated_archive_or_missing_chunks(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort")
    with pytest.raises(PythonException, match="cut.warc is damaged"):
        warc.read_chunks(create_paths_df(spark, tmp_path / "cut.warc")).collect()

    chunks_df = warc.pages_to_chunks(
        table(spark, [(1, "u", "abcdef")], PAGES_SCHEMA), CAPTURED_AT, chunk_bytes=2
    )
    with pytest.raises(Exception, match="incomplete or out of order"):
        warc.write_archives(chunks_df.where("chunk_no != 1"), str(tmp_path / "out"))


def test_empty_input_returns_no_records(spark, tmp_path):
    archives_df = warc.write_archives(
        warc.pages_to_chunks(table(spark, [], PAGES_SCHEMA), CAPTURED_AT), str(tmp_path)
    )
    assert warc.build_record_index(warc.read_chunks(archives_df)).collect() == []
