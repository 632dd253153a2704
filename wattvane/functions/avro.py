"""Encode and decode framed Avro: a zero magic byte, a four-byte schema ID and one binary record.

Records are Spark structs of strings, floats, doubles, arrays of floats or doubles, and nested
structs; all fields are required. Arrow batches are processed one field at a time with vectorized
operations. Spark's own Avro functions need an extra package and accept values with trailing bytes.
"""

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    StringType,
    StructType,
)

_MAX_VARINT_BYTES = 10
# Matches well-formed UTF-8 byte sequences, as defined in RFC 3629.
_UTF8_PATTERN = (
    r"\A(?:[\x00-\x7F]|(?:[\xC2-\xDF]|\xE0[\xA0-\xBF]|\xED[\x80-\x9F]"
    r"|(?:[\xE1-\xEC\xEE\xEF]|\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF])"
    r"[\x80-\xBF])*\z"
)
_EMPTY_BYTES = pa.scalar(b"", pa.large_binary())
_END_OF_ARRAY = pa.scalar(b"\0", pa.large_binary())


def check_record_schema(schema: DataType, field_path: str = "record") -> None:
    """Raise ``TypeError`` if the schema contains a type that the codec does not support."""
    if isinstance(schema, StructType) and schema.fields:
        for field in schema:
            check_record_schema(field.dataType, f"{field_path}.{field.name}")
        return
    value_type = schema.elementType if isinstance(schema, ArrayType) else schema
    if not isinstance(schema, StringType) and not isinstance(
        value_type, FloatType | DoubleType
    ):
        raise TypeError(
            f"{field_path} has the unsupported type {schema.simpleString()}"
        )


def is_encodable(value: Column, schema: DataType) -> Column:
    """Return whether a value of a supported schema is non-null at every nesting level."""
    if isinstance(schema, StructType):
        return reduce(
            and_, (is_encodable(value[field.name], field.dataType) for field in schema)
        )
    if isinstance(schema, ArrayType):
        return F.forall(value, lambda item: item.isNotNull()).eqNullSafe(True)
    return value.isNotNull()


def to_framed_avro(record: Column, schema_id: int) -> Column:
    """Encode a struct column as framed Avro, returning null for records that contain a null."""

    @F.arrow_udf("binary")
    def encode(records: pa.Array) -> pa.Array:
        return _encode(records).cast(pa.binary())

    return F.concat(F.lit(_encode_header(schema_id)), encode(record))


def from_framed_avro(value: Column, schema_id: int, schema: StructType) -> Column:
    """Decode framed Avro, returning null unless the value is exactly one record with this schema ID."""
    check_record_schema(schema)
    record_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def decode(payloads: pa.Array) -> pa.Array:
        decoder = _BatchDecoder(payloads)
        records = decoder.read(record_type)
        return pc.if_else(
            decoder.sound & (decoder.position == decoder.end), records, None
        )

    header = _encode_header(schema_id)
    payload = F.when(
        F.startswith(value, F.lit(header)), F.substr(value, F.lit(len(header) + 1))
    )
    # Mark the UDF nondeterministic so Spark does not evaluate it again in a pushed-down filter.
    return decode.asNondeterministic()(payload)


def _encode_header(schema_id: int) -> bytes:
    return b"\0" + schema_id.to_bytes(4, "big")


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def _to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(_sizes_to_offsets(sizes)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def _concat_binary(*parts: pa.Array | pa.Scalar) -> pa.Array:
    return pc.binary_join_element_wise(*parts, _EMPTY_BYTES)


def _encode_varints(counts: pa.Array) -> pa.Array:
    zigzag = counts.fill_null(0).to_numpy().astype(np.int64) << 1
    shifted = zigzag[:, None] >> np.arange(0, 35, 7)
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    data = (shifted & 0x7F) | np.where(shifted > 0x7F, 0x80, 0)
    return _to_binary_array(data[byte_mask].astype(np.uint8), byte_mask.sum(axis=1))


def _encode(values: pa.Array) -> pa.Array:
    if pa.types.is_struct(values.type):
        return _concat_binary(*map(_encode, values.flatten()))
    if pa.types.is_floating(values.type):
        return values.view(pa.binary(values.type.byte_width)).cast(pa.large_binary())
    if pa.types.is_list(values.type):
        counts = values.value_lengths()
        items = pa.ListArray.from_arrays(values.offsets, _encode(values.values))
        block = _concat_binary(
            _encode_varints(counts), pc.binary_join(items, _EMPTY_BYTES), _END_OF_ARRAY
        )
        return pc.if_else(pc.greater(counts, 0), block, _END_OF_ARRAY)
    return _concat_binary(
        _encode_varints(pc.binary_length(values)), values.cast(pa.large_binary())
    )


class _BatchDecoder:
    """Vectorized decoder with one cursor per message. ``sound`` flags messages with no error yet."""

    def __init__(self, payloads: pa.Array):
        packed = _concat_binary(payloads.cast(pa.large_binary()).fill_null(b""))
        offsets = np.frombuffer(packed.buffers()[1], np.int64, len(packed) + 1)
        self.data = np.frombuffer(packed.buffers()[2], np.uint8)
        self.position = offsets[:-1].copy()
        self.end = offsets[1:]
        self.sound = np.ones(len(packed), bool)

    def read(self, data_type: pa.DataType) -> pa.Array:
        if pa.types.is_struct(data_type):
            return pa.StructArray.from_arrays(
                [self.read(f.type) for f in data_type], fields=list(data_type)
            )
        if pa.types.is_list(data_type):
            return self._array(data_type)
        if pa.types.is_floating(data_type):
            data, _ = self._take(np.ones_like(self.position), data_type.byte_width)
            values = np.zeros(len(self.sound), data_type.to_pandas_dtype())
            values[self.sound] = data.view(values.dtype)
            return pa.array(values)
        return self._string()

    def _take(
        self, counts: np.ndarray, byte_width: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Read ``counts`` items per message; return the concatenated bytes and per-message sizes."""
        self.sound &= (counts >= 0) & (
            counts <= (self.end - self.position) // byte_width
        )
        sizes = np.where(self.sound, counts, 0) * byte_width
        offsets = _sizes_to_offsets(sizes)
        byte_indices = np.repeat(self.position - offsets[:-1], sizes) + np.arange(
            offsets[-1]
        )
        self.position += sizes
        return self.data[byte_indices], sizes

    def _long(self, mask: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(mask), np.uint64)
        active = mask.copy()
        for byte_index in range(_MAX_VARINT_BYTES):
            if not active.any():
                break
            data, _ = self._take(active.astype(np.int64))
            active &= self.sound
            zigzag[active] |= (data & 0x7F).astype(np.uint64) << np.uint64(
                7 * byte_index
            )
            active[active] = data > 0x7F
        self.sound &= ~active
        values = (zigzag >> 1).astype(np.int64) ^ -(zigzag & 1).astype(np.int64)
        return np.where(self.sound, values, 0)

    def _string(self) -> pa.Array:
        raw_strings = _to_binary_array(*self._take(self._long(self.sound)))
        try:
            return raw_strings.cast(pa.string())
        except pa.ArrowInvalid:
            self.sound &= pc.match_substring_regex(raw_strings, _UTF8_PATTERN).to_numpy(
                zero_copy_only=False
            )
            return pc.if_else(self.sound, raw_strings, _EMPTY_BYTES).cast(pa.string())

    def _array(self, list_type: pa.ListType) -> pa.Array:
        """Read Avro array blocks until an empty one. A negative count is followed by a byte size."""
        item_type = list_type.value_type
        blocks = []
        block_row_indices = []
        active = self.sound.copy()
        while not blocks or active.any():
            counts = self._long(active)
            self._long(counts < 0)
            data, sizes = self._take(np.abs(counts), item_type.byte_width)
            blocks.append(data.view(item_type.to_pandas_dtype()))
            block_row_indices.append(
                np.repeat(np.arange(len(sizes)), sizes // item_type.byte_width)
            )
            active = sizes > 0
        row_indices = np.concatenate(block_row_indices)
        items = np.concatenate(blocks)[np.argsort(row_indices, kind="stable")]
        offsets = _sizes_to_offsets(
            np.bincount(row_indices, minlength=len(self.sound))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, items, type=list_type)
