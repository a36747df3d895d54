"""Utilities for processing text with NumPy in size-bounded Arrow batches, plus array helpers."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from tillcast.llm.columns import coalesce_empty

# Intermediate arrays use roughly 30 times as much memory as the input text.
MAX_BATCH_BYTES = 2 << 20


def sanitized_text() -> Column:
    """Return the `text` column as non-null, valid UTF-8, which is what tasks expect."""
    return F.make_valid_utf8(coalesce_empty()).alias("text")


def split_batches_by_size(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split into non-empty batches of at most `MAX_BATCH_BYTES` of `text` plus one extra row."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, stop in pairwise(
            [*find_run_starts(end_offsets // MAX_BATCH_BYTES), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def release_memory() -> None:
    """Return unused memory to the OS, as idle Spark workers would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow`, releasing memory after each task."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Run `applyInArrow`, releasing memory after each group. Groups must be of bounded size."""

    def apply(group: pa.Table) -> pa.Table:
        result = func(group)
        release_memory()
        return result

    return df.groupBy(key).applyInArrow(apply, schema)


def apply_text_udf(
    func_factory: Callable[[], Callable[..., pa.Array]],
    return_type: pa.DataType,
    *extra_cols: Column
) -> Column:
    """Compute one value per row from `text` and `extra_cols` with an Arrow UDF.

    `func_factory` runs once per task and returns a function that takes one Arrow array per column.
    """

    def process_batches(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in split_batches_by_size(
            map(pa.RecordBatch.from_struct_array, struct_arrays)
        ):
            func = func or func_factory()
            yield func(*batch.columns)

    @F.arrow_udf(from_arrow_type(return_type))
    def compute(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from process_batches(struct_arrays)
        release_memory()

    return compute(F.struct(sanitized_text(), *extra_cols))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_utf8_buffers(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of `to_utf8_buffers`."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)
    )


def make_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting `values` at the offsets in `bounds`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each position between the first and last offset in `bounds`."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def byte_to_char_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Count the characters that start before each byte offset in UTF-8 `data`."""
    counts = np.zeros(len(data) + 1, np.int32)
    np.cumsum((data & 0xC0) != 0x80, out=counts[1:])
    return counts[byte_offsets].astype(np.int64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to an unsigned 64-bit value with the SplitMix64 output function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
