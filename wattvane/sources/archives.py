"""Extract text from ZIP archives on the executors.

Python only decompresses members into blocks of complete lines. The blocks are then repartitioned
across the cluster, so even a single very large archive is split and parsed by many tasks.
"""

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattvane.session import repartition_for_compute

BLOCK_BYTES = 256 * 1024
_BLOCKS_PER_BATCH = 64

_BLOCK_SCHEMA = pa.schema(
    [
        ("archive_id", pa.int64()),
        ("archive_name", pa.string()),
        ("problem", pa.string()),
        ("member_name", pa.string()),
        ("superseded", pa.bool_()),
        ("first_line_no", pa.int64()),
        ("text", pa.string()),
    ]
)

# Exceptions raised by zipfile and its codecs for corrupt, encrypted or unsupported content.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def unpack_archives(archives: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Extract ZIP archives into blocks of text.

    Expects the columns ``archive_id``, ``archive_name``, ``http_status`` and ``zip_bytes``.
    An archive that is missing or cannot be fully extracted yields one row with the error in
    ``problem``. ``superseded`` flags a member that a later one of the same name would overwrite.
    """

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            {"archive_id": archive_id.as_py(), "archive_name": name.as_py(), **block}
            for batch in batches
            for archive_id, name, content in zip(*batch.columns)
            for block in _extract_blocks(content.as_py(), block_bytes)
        )
        for chunk in batched(blocks, _BLOCKS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), _BLOCK_SCHEMA)

    content = F.when(F.col("http_status") == 200, F.col("zip_bytes")).alias("content")
    repartitioned_df = repartition_for_compute(
        archives.select("archive_id", "archive_name", content), "archive_id"
    )
    blocks = repartitioned_df.mapInArrow(
        unpack_partition, from_arrow_schema(_BLOCK_SCHEMA)
    )
    return repartition_for_compute(blocks, "archive_id", "member_name", "first_line_no")


def archive_lines(blocks: DataFrame, keep_problems: bool = False) -> DataFrame:
    """Split text blocks into non-empty lines, with 1-based line numbers within each member.

    With ``keep_problems``, also keep the error row and ``problem`` of each failed archive.
    """
    explode = F.posexplode_outer if keep_problems else F.posexplode
    exploded_df = blocks.select(
        "*", explode(F.split("text", "\n")).alias("index", "piece")
    )
    raw_line = F.col("piece")
    line = F.when(
        raw_line.endswith("\r"), F.left(raw_line, F.length(raw_line) - 1)
    ).otherwise(raw_line)
    lines = exploded_df.select(
        "archive_id",
        "member_name",
        (F.col("first_line_no") + F.col("index")).alias("line_no"),
        "archive_name",
        line.alias("line"),
        "problem",
    )
    if keep_problems:
        return lines.where((F.col("line") != "") | F.col("problem").isNotNull())
    return lines.where(F.col("line") != "").drop("problem")


def archive_problems(blocks: DataFrame) -> DataFrame:
    """Return the missing or corrupt archives with their failure reasons."""
    return blocks.select("archive_id", "archive_name", "problem").dropna(
        subset="problem"
    )


def _extract_blocks(content: bytes | None, block_bytes: int) -> Iterator[dict]:
    if content is None:
        yield {"problem": "missing"}
        return
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [member for member in archive.infolist() if not member.is_dir()]
        # Checksums are only verified at the end of a member, so read all members before yielding.
        for member in members:
            with archive.open(member) as stream:
                while stream.read(block_bytes):
                    pass
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield {"problem": f"corrupt: {error}"}
        return

    for member in members:
        line_no = 1
        with archive.open(member) as stream:
            while block := stream.read(block_bytes) + stream.readline():
                yield {
                    "member_name": member.filename,
                    "superseded": archive.getinfo(member.filename) is not member,
                    "first_line_no": line_no,
                    "text": block.decode(errors="replace"),
                }
                line_no += block.count(b"\n")
