"""NumPy and Arrow helpers for processing size-limited batches in Python workers."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

# Estimated per-row overhead, so that rows with empty text also count towards the batch size.
ROW_BYTES = 64
MAX_ARROW_BATCH_BYTES = 4 * 1024**2
SCAN_BATCH_ROWS = 128

GroupFunction = Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]]


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_weight``; an oversized item gets its own slice."""
    cumulative_weights = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cumulative_weights):
        prefix_weight = cumulative_weights[start - 1] if start else 0
        stop = max(
            start + 1,
            int(
                np.searchsorted(cumulative_weights, prefix_weight + max_weight, "right")
            ),
        )
        yield slice(start, stop)
        start = stop


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Three copies of each batch are held outside the JVM heap, where Spark cannot spill them.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, MAX_ARROW_BATCH_BYTES)


def limit_scan_batches(spark: SparkSession) -> None:
    """Limit the Parquet reader batch size, unless the session already sets one.

    By default, Spark decodes 4,096 strings of any length into one array that grows by doubling and
    cannot be spilled. The JVM expands its heap to fit these arrays and rarely releases the memory.
    """
    config_key = "spark.sql.parquet.columnarReaderBatchSize"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, SCAN_BATCH_ROWS)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_bytes`` of ``text`` each. Oversized rows are kept intact."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES, max_bytes
        ):
            yield batch[row_slice]
    # The worker is reused across tasks and would otherwise retain its peak memory allocation.
    pa.default_memory_pool().release_unused()


def to_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array to NumPy, copying only if the memory layouts differ."""
    return values.to_numpy(zero_copy_only=False)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given consecutive run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    run_offsets = offsets(lengths)
    return np.repeat(starts - run_offsets[:-1], lengths) + np.arange(run_offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any key changes."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and list lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of a list array with no null lists."""
    return to_numpy(lists.flatten()), lists.value_lengths().to_numpy().astype(np.int64)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a non-null string or binary array."""
    values = values.cast(pa.large_binary())
    _, byte_offsets, data = values.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[values.offset :][
        : len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[byte_offsets[0] : byte_offsets[-1]],
        byte_offsets - byte_offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and string lengths of a non-null string array."""
    utf32_bytes = str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(texts).to_numpy().astype(
        np.int64
    )


def map_characters(
    char_codes: np.ndarray, function: Callable[[str], int]
) -> np.ndarray:
    """Map ``function`` over code points, calling it once per distinct character."""
    is_present = np.zeros(int(char_codes.max(initial=0)) + 1, bool)
    is_present[char_codes] = True
    lookup_table = np.zeros(len(is_present), np.uint32)
    lookup_table[is_present] = [
        function(chr(code)) for code in np.flatnonzero(is_present)
    ]
    return lookup_table[char_codes]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    hashes = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: GroupFunction,
    schema: str,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply ``function`` like ``applyInArrow``, but batched to suit millions of small groups.

    ``function`` receives complete groups, each sorted by ``order_by``, and each row's group index
    within the batch. ``keys`` must be non-null integer columns. The caller must limit group size.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_group = None
        for batch in batches:
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            group_ids = (
                np.cumsum(run_start_mask(*(batch[key].to_numpy() for key in keys))) - 1
            )
            last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
            if last_group_start:
                yield from function(
                    batch[:last_group_start], group_ids[:last_group_start]
                )
            pending_group = batch[last_group_start:]
        if pending_group is not None:
            yield from function(pending_group, np.zeros(len(pending_group), np.int64))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )
