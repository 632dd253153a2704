"""Tests for framed Avro serialization and its producer and consumer jobs. All messages are synthetic."""

import json
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, read_input_table, parametrize_job
from tests.wire import (
    ADDRESS_LAYOUT,
    PRICE_LAYOUT,
    encode_avro_long,
    encode_framed_avro,
    unframed,
)
from wattvane.functions.avro import from_framed_avro, to_framed_avro

RECORD_SCHEMA = "name STRING, xs ARRAY<DOUBLE>, inner STRUCT<f FLOAT, d DOUBLE>"
RECORDS = [
    ("", [], (0.0, -0.0)),
    ("ø😀", [1.5, -2.0], (0.25, 1e300)),
    ("x" * 63, [float(n) for n in range(64)], (-7.5, 0.1)),
    ("x" * 64, [3.0], (1.0, 2.0)),
    ("æ" * 20_000, [], (1.0, 2.0)),
]


def encode(spark, records) -> list:
    df = spark.createDataFrame(records, RECORD_SCHEMA).coalesce(1)
    return [row[0] for row in df.select(to_framed_avro(F.struct("*"), 7)).collect()]


def decode(spark, values) -> list:
    df = spark.createDataFrame([(value,) for value in values], "value BINARY").coalesce(
        1
    )
    record_col = from_framed_avro(F.col("value"), 7, StructType.fromDDL(RECORD_SCHEMA))
    return [row[0] for row in df.select(record_col).collect()]


def test_records_round_trip(spark):
    assert decode(spark, encode(spark, RECORDS)) == RECORDS


def test_encoding_is_compatible_with_apache_avro(spark):
    avro = spark._jvm.org.apache.avro
    inner_fields = [{"name": "f", "type": "float"}, {"name": "d", "type": "double"}]
    fields = [
        {"name": "name", "type": "string"},
        {"name": "xs", "type": {"type": "array", "items": "double"}},
        {
            "name": "inner",
            "type": {"type": "record", "name": "Inner", "fields": inner_fields},
        },
    ]
    schema = avro.Schema.Parser().parse(
        json.dumps({"type": "record", "name": "R", "fields": fields})
    )

    for value, (name, xs, (f, d)) in zip(encode(spark, RECORDS), RECORDS):
        decoder = avro.io.DecoderFactory.get().binaryDecoder(bytes(value[5:]), None)
        decoded = avro.generic.GenericDatumReader(schema).read(None, decoder)
        assert value[:5] == b"\0\0\0\0\7" and decoder.isEnd()
        assert json.loads(decoded.toString()) == {
            "name": name,
            "xs": xs,
            "inner": {"f": f, "d": d},
        }


def test_records_containing_nulls_encode_to_null(spark):
    valid_inner = (1.0, 2.0)
    records_with_nulls = [
        (None, [], valid_inner),
        ("a", None, valid_inner),
        ("a", [None], valid_inner),
        ("a", [], None),
    ]
    assert encode(spark, [*records_with_nulls, ("a", [], (None, 2.0))]) == [None] * 5


def test_corrupt_values_decode_to_null_without_affecting_other_rows(spark):
    (valid_value,) = encode(spark, RECORDS[1:2])
    header = valid_value[:5]
    corrupt_values = [valid_value[:length] for length in range(len(valid_value))] + [
        None,
        valid_value + b"\0",
        b"\0\0\0\0\1" + valid_value[5:],
        valid_value.replace("ø".encode(), b"\xff\xfe"),
        header + encode_avro_long(-1) + valid_value[6:],
        header + encode_avro_long(2**62) + valid_value[6:],
        header + b"\0" + encode_avro_long(-(2**63)) + b"\0" * 20,
        header + b"\xff" * 40,
    ]
    assert decode(spark, [valid_value, *corrupt_values, valid_value]) == [
        RECORDS[1],
        *[None] * len(corrupt_values),
        RECORDS[1],
    ]
    assert decode(spark, [None]) == [None]


def test_decodes_multi_block_arrays(spark):
    plain_block = encode_avro_long(1) + struct.pack("<d", 1.0)
    size_prefixed_block = (
        encode_avro_long(-2) + encode_avro_long(16) + struct.pack("<2d", 2.0, 3.0)
    )
    value = (
        b"\0\0\0\0\7\0"
        + plain_block
        + size_prefixed_block
        + b"\0"
        + struct.pack("<fd", 4.0, 5.0)
    )
    assert decode(spark, [value] * 2) == [("", [1.0, 2.0, 3.0], (4.0, 5.0))] * 2


def test_rejects_unsupported_schema_before_reading(spark):
    with pytest.raises(TypeError, match="record.when"):
        from_framed_avro(F.col("value"), 1, StructType.fromDDL("`when` DATE"))


def read_topic_messages(data_dir: str, topic: str) -> list[dict]:
    """Return a topic's messages in arrival order."""
    sort_keys = [
        (name, "ascending") for name in ("appended_at", "partition_no", "msg_offset")
    ]
    messages = (
        read_input_table(data_dir, "topic_messages").sort_by(sort_keys).to_pylist()
    )
    return [message for message in messages if message["topic"] == topic]


@parametrize_job("price_message_encode")
def test_price_message_encode(spark, run, data_dir):
    expected = []
    stored_rows = (
        read_input_table(data_dir, "spot_prices").drop("received_at").to_pylist()
    )
    for seq, *record in map(dict.values, stored_rows):
        if all(abs(price) <= float(np.finfo(np.float32).max) for price in record[3:]):
            expected.append(
                (
                    seq,
                    f"{record[0]}_{record[2]}",
                    encode_framed_avro(1, PRICE_LAYOUT, record),
                )
            )
    assert_same_rows(
        run.result, [(seq, key, value.hex().upper()) for seq, key, value in expected]
    )
    published_df = spark.read.parquet(f"{run.output}/topics/price_records").select(
        "msg_key", "msg_value"
    )
    assert_same_rows(
        published_df, [(key.encode(), value) for _, key, value in expected]
    )
    assert (
        spark.read.parquet(f"{run.output}/rejects").count()
        == len(stored_rows) - len(expected)
        > 0
    )


@parametrize_job("price_topic_to_table")
def test_price_topic_to_table(spark, run, data_dir):
    decoded = {
        (message["partition_no"], message["msg_offset"]): unframed(
            1, PRICE_LAYOUT, value
        )
        for message in read_topic_messages(data_dir, "price_records")
        if (value := message["msg_value"]) is not None
    }
    assert_same_rows(
        run.result,
        [
            (*partition_offset, *record)
            for partition_offset, record in decoded.items()
            if record
        ],
    )
    dead_letter_df = spark.read.parquet(f"{run.output}/undecodable").select(
        "partition_no", "msg_offset"
    )
    assert_same_rows(
        dead_letter_df,
        [
            partition_offset
            for partition_offset, record in decoded.items()
            if not record
        ],
    )


@parametrize_job("price_topic_reconcile")
def test_price_topic_reconcile(run, data_dir):
    table_prices, topic_prices = {}, {}
    for row in read_input_table(data_dir, "spot_prices").sort_by("seq").to_pylist():
        price_eur = float(np.float32(row["spot_price_eur"]))
        table_prices.setdefault((row["hour_utc"], row["price_area"]), price_eur)
    for message in read_topic_messages(data_dir, "price_records"):
        if record := unframed(1, PRICE_LAYOUT, message["msg_value"]):
            topic_prices.setdefault((record[0], record[2]), record[4])

    discrepancies = {
        "unpublished": table_prices.keys() - topic_prices.keys(),
        "unstored": topic_prices.keys() - table_prices.keys(),
        "different": [
            k
            for k in table_prices.keys() & topic_prices.keys()
            if str(table_prices[k]) != str(topic_prices[k])
        ],
    }
    expected = [
        (*k, status, table_prices.get(k), topic_prices.get(k))
        for status in discrepancies
        for k in discrepancies[status]
    ]
    assert_same_rows(run.result, expected)


@parametrize_job("forecast_download_queue")
def test_forecast_download_queue(run, data_dir):
    files = (
        read_input_table(data_dir, "forecast_files")
        .select(["file_name", "http_status"])
        .drop_null()
    )
    seen_files = set(files["file_name"].to_pylist())
    expected = []
    for message in read_topic_messages(data_dir, "forecast_urls"):
        file_name = (message["msg_key"] or b"").decode(errors="ignore")
        record = unframed(2, ADDRESS_LAYOUT, message["msg_value"])
        if (
            record
            and file_name.encode() == message["msg_key"]
            and file_name not in seen_files
        ):
            url, bbox, *timestamps = record
            expected.append((file_name, url, *timestamps, *[*bbox, *[None] * 4][:4]))
            seen_files.add(file_name)

    assert expected
    assert_same_rows(run.result, expected)
