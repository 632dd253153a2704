"""Record-at-a-time reference implementations of the binary formats, used to verify the library."""

import io
import struct
import warnings
import zipfile
from collections.abc import Iterator, Sequence

PRICE_LAYOUT = ("string", "string", "string", "float", "float")
ADDRESS_LAYOUT = ("string", "doubles", "string", "string", "string")


def encode_avro_long(value: int) -> bytes:
    """Encode an integer as a zigzag varint."""
    remaining = (value << 1) ^ (value >> 63)
    encoded = b""
    while remaining > 0x7F:
        remaining, encoded = remaining >> 7, encoded + bytes([remaining & 0x7F | 0x80])
    return encoded + bytes([remaining])


def encode_framed_avro(
    schema_id: int, layout: Sequence[str], values: Sequence
) -> bytes:
    """Encode the values as a single framed Avro record."""
    encoded = struct.pack(">xI", schema_id)
    for field_type, value in zip(layout, values, strict=True):
        if field_type == "string":
            encoded += encode_avro_long(len(value.encode())) + value.encode()
        elif field_type == "float":
            encoded += struct.pack("<f", value)
        else:
            block = (
                encode_avro_long(len(value)) + struct.pack(f"<{len(value)}d", *value)
                if value
                else b""
            )
            encoded += block + b"\0"
    return encoded


def unframed(
    schema_id: int, layout: Sequence[str], message: bytes | None
) -> list | None:
    """Decode a message's field values, or return ``None`` unless it is exactly one framed record."""
    stream = io.BytesIO(message or b"")

    def read_bytes(size: int) -> bytes:
        if not 0 <= size <= len(message or b"") - stream.tell():
            raise ValueError("cut short")
        return stream.read(size)

    def read_long() -> int:
        zigzag, shift = 0, 0
        while (byte := read_bytes(1)[0]) > 0x7F:
            zigzag = zigzag | (byte & 0x7F) << shift
            shift = shift + 7
        zigzag |= byte << shift
        return zigzag >> 1 ^ -(zigzag & 1)

    def read_double_array() -> list[float]:
        items = []
        while count := read_long():
            if count < 0:
                read_long()
            items += [
                item for (item,) in struct.iter_unpack("<d", read_bytes(8 * abs(count)))
            ]
        return items

    readers = {
        "string": lambda: read_bytes(read_long()).decode(),
        "float": lambda: struct.unpack("<f", read_bytes(4))[0],
        "double": lambda: struct.unpack("<d", read_bytes(8))[0],
        "doubles": read_double_array,
    }
    try:
        header = read_bytes(5)
        values = [readers[field_type]() for field_type in layout]
    except ValueError:
        return None
    return (
        values
        if header == struct.pack(">xI", schema_id) and not stream.read()
        else None
    )


def build_zip(*members: tuple[str, bytes]) -> bytes:
    """Build a ZIP archive in memory, allowing duplicate member names."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def extract_zip_members(row: dict) -> list[tuple[str, bytes]]:
    """Return an archive's files, or an empty list if the download failed or any part is corrupt."""
    if row["http_status"] != 200:
        return []
    try:
        archive = zipfile.ZipFile(io.BytesIO(row["zip_bytes"]))
        return [
            (m.filename, archive.read(m)) for m in archive.infolist() if not m.is_dir()
        ]
    except zipfile.BadZipFile:
        return []


def numbered_lines(content: bytes) -> Iterator[tuple[int, str]]:
    """Yield the non-empty lines of an archive member with their 1-based line numbers."""
    for line_number, raw_line in enumerate(
        content.decode(errors="replace").split("\n"), 1
    ):
        if line := raw_line.removesuffix("\r"):
            yield line_number, line
