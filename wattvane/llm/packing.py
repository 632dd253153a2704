"""Pack tokenised documents into training sequences with online, bounded-space best-fit packing.

Each task keeps a fixed number of sequence buffers open and adds each piece to the one that fits
best. When none has enough capacity, the fullest is flushed. Buffers still open at the end of a task
are merged with the leftovers of other tasks, so only those few tokens are shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate, batched, chain, count
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattvane.llm.batches import split_text_batches
from wattvane.llm.corpus import select_id_and_text
from wattvane.llm.tokens import BatchEncoder
from wattvane.storage import materialize

TOKEN = np.dtype("<u4")

_SLICE_BYTES = 5 * 1024**2
_SEQUENCES_PER_BATCH = 256
# Number of tasks whose leftovers share a merge group. This bounds memory use per merge.
_TASKS_PER_MERGE = 4
# Low bits of a sequence id reserved for the counter. The high bits identify the task or merge.
_COUNTER_BITS = 32
_PIECE_TYPE = pa.struct(
    dict.fromkeys(("doc_id", "start", "length", "doc_tokens", "offset"), pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
        "merge": pa.int32(),
    }
)


@dataclass(frozen=True)
class Piece:
    """A contiguous span of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder, which may be empty."""
        return (
            Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:length]),
            Piece(self.doc_id, self.start + length, self.doc_tokens, self.ids[length:]),
        )


@dataclass
class SequenceBuffer:
    """A sequence being packed. ``room`` is its remaining capacity in tokens."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def take(self, piece: Piece) -> Piece:
        """Append as much of a piece as fits and return the remainder."""
        head, remainder = piece.cut(self.room)
        self.pieces.append(head)
        self.room -= len(head.ids)
        return remainder


@dataclass
class BestFitPacker:
    """Best-fit bin packer with up to ``max_open`` open buffers, sorted from fullest to emptiest."""

    max_tokens: int
    max_open: int
    max_padding: int
    windows: list[SequenceBuffer] = field(default_factory=list)

    def place(self, piece: Piece) -> Iterator[SequenceBuffer]:
        """Pack a piece and yield any buffers flushed as a result."""
        by_capacity = attrgetter("room")
        while len(piece.ids):
            best_fit_idx = bisect_left(self.windows, len(piece.ids), key=by_capacity)
            if best_fit_idx < len(self.windows):
                buffer = self.windows.pop(best_fit_idx)
            elif len(self.windows) < self.max_open or len(piece.ids) >= self.max_tokens:
                buffer = SequenceBuffer(self.max_tokens)
            else:
                buffer = self.windows.pop(0)
                if buffer.room <= self.max_padding:
                    yield buffer
                    continue
            piece = buffer.take(piece)
            if buffer.room:
                insort(self.windows, buffer, key=by_capacity)
            else:
                yield buffer

    def close(self) -> Iterator[SequenceBuffer]:
        """Flush the open buffers, fullest first, filling each with pieces from the emptiest."""
        while self.windows:
            buffer = self.windows.pop(0)
            while self.windows and buffer.room > self.max_padding:
                source_buffer = self.windows[-1]
                piece = source_buffer.pieces.pop()
                source_buffer.room += len(piece.ids)
                if len((remainder := buffer.take(piece)).ids):
                    source_buffer.take(remainder)
                if not source_buffer.pieces:
                    self.windows.pop()
            yield buffer


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    pad_id: int = 0,
    max_tokens: int = 2048,
    open_windows: int = 64,
    max_padding: int = 8,
) -> DataFrame:
    """Tokenise the ``text`` of each ``doc_id``, append ``end_id`` and pack into sequences.

    Returns ``sequence_id``, ``n_tokens``, ``token_ids`` (little-endian uint32) and ``pieces``,
    which records each token span's position in its document and in the sequence. Sequences are
    padded to ``max_tokens`` unless their length is a power of two. A document is split only if it
    is longer than a sequence, or to avoid emitting a sequence with more than ``max_padding``
    unused slots. Only the last sequence of each merge group may exceed that limit.

    Null or empty text is encoded as just ``end_id``. Duplicate rows and null ids are preserved.
    Ties between buffers go to the least recently used. Other columns are ignored, and empty input
    returns no rows.
    """
    if max_tokens < 1 or open_windows < 1:
        raise ValueError("packing needs at least one window of at least one token")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # A worker deserialises a broadcast once, so the encoder's cache is reused across tasks.
    encoder_bc = docs.sparkSession.sparkContext.broadcast(BatchEncoder(tokenizer_json))

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        packer = BestFitPacker(max_tokens, open_windows, max_padding)
        seq_ids = count(2 * partition_id << _COUNTER_BITS)
        for batch in split_text_batches(batches, _SLICE_BYTES):
            documents = _tokenize_documents(batch, encoder_bc.value, end_id)
            yield from _to_record_batches(
                chain.from_iterable(map(packer.place, documents)), seq_ids
            )
        yield from _to_record_batches(
            packer.windows, seq_ids, merge=partition_id // _TASKS_PER_MERGE
        )

    def merge_leftovers(leftovers: pa.Table) -> pa.Table:
        packer = BestFitPacker(max_tokens, open_windows, max_padding)
        seq_ids = count(2 * leftovers["merge"][0].as_py() + 1 << _COUNTER_BITS)
        flushed = chain.from_iterable(
            map(packer.place, _unpack_sequences(leftovers.sort_by("sequence_id")))
        )
        return pa.Table.from_batches(
            _to_record_batches(chain(flushed, packer.close()), seq_ids),
            _SEQUENCE_SCHEMA,
        )

    schema = from_arrow_schema(_SEQUENCE_SCHEMA)
    packed = materialize(select_id_and_text(docs).mapInArrow(pack_partition, schema))
    is_open = F.col("merge").isNotNull()
    merged = (
        packed.where(is_open).groupBy("merge").applyInArrow(merge_leftovers, schema)
    )
    return _pad_sequences(
        packed.where(~is_open).unionByName(merged), max_tokens, pad_id
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, each with its slice of ``token_ids``."""
    pieces = sequences.select("sequence_id", "token_ids", F.inline("pieces"))
    start, length = (
        (F.col(name) * TOKEN.itemsize).cast("int") for name in ("offset", "length")
    )
    return pieces.withColumn("token_ids", F.substring("token_ids", start + 1, length))


def _tokenize_documents(
    batch: pa.RecordBatch, encoder: BatchEncoder, end_id: int
) -> Iterator[Piece]:
    ids, doc_offsets = encoder.encode(batch["text"])
    end_token = np.array([end_id], TOKEN)
    for doc_id, start, end in zip(
        batch["doc_id"].to_pylist(), doc_offsets, doc_offsets[1:]
    ):
        token_ids = np.concatenate([ids[start:end], end_token], dtype=TOKEN)
        yield Piece(doc_id, 0, len(token_ids), token_ids)


def _unpack_sequences(sequences: pa.Table) -> Iterator[Piece]:
    for row in sequences.to_pylist():
        ids = np.frombuffer(row["token_ids"], TOKEN)
        for piece in row["pieces"]:
            piece_token_ids = ids[piece["offset"] :][: piece["length"]]
            yield Piece(
                piece["doc_id"], piece["start"], piece["doc_tokens"], piece_token_ids
            )


def _to_record_batches(
    buffers: Iterable[SequenceBuffer], seq_ids: Iterator[int], merge: int | None = None
) -> Iterator[pa.RecordBatch]:
    def to_row(buffer: SequenceBuffer) -> dict:
        piece_offsets = accumulate(
            (len(piece.ids) for piece in buffer.pieces), initial=0
        )
        return {
            "sequence_id": next(seq_ids),
            "token_ids": b"".join(piece.ids for piece in buffer.pieces),
            "pieces": [
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
                for piece, offset in zip(buffer.pieces, piece_offsets)
            ],
            "merge": merge,
        }

    for rows in batched(map(to_row, buffers), _SEQUENCES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)


def _pad_sequences(sequences: DataFrame, max_tokens: int, pad_id: int) -> DataFrame:
    n_tokens = (F.length("token_ids") / TOKEN.itemsize).cast("long")
    pad_bytes = F.lit(np.array(pad_id, TOKEN).tobytes())
    padded = F.rpad("token_ids", max_tokens * TOKEN.itemsize, pad_bytes)
    token_ids = F.when(F.bit_count(n_tokens) == 1, F.col("token_ids")).otherwise(padded)
    return sequences.select(
        "sequence_id",
        n_tokens.alias("n_tokens"),
        token_ids.alias("token_ids"),
        "pieces",
    )
