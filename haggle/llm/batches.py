"""Helpers for running Python UDFs over text columns in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Tuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from haggle.functions.expressions import register_pickle_by_value

register_pickle_by_value(__name__)

SLICE_BYTES = 2 * 2**20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def to_valid_utf8(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD and nulls with empty strings before passing text to Python."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(size)`` for each size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array that has no nulls."""
    _, offsets, data = values.buffers()
    width = 8 if values.type in (pa.large_string(), pa.large_binary()) else 4
    offsets = np.frombuffer(
        offsets, f"i{width}", len(values) + 1, width * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the bytes. The inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_slices(values: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or binary array into slices of about ``target_bytes``, keeping each value whole."""
    slice_ids = (
        sizes_to_offsets(pc.binary_length(values).to_numpy())[:-1] // target_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(values)]))


def apply_batch_udf(
    init_fn: Callable[[], Callable],
    return_type: pa.DataType,
    text: Column | str,
    *extra_cols: Column,
) -> Column:
    """Apply an Arrow UDF to whole texts and any extra columns, a few megabytes at a time.

    ``init_fn`` runs once per Python worker and returns a function that maps Arrow arrays to a result array.
    Spark and Python each hold several copies of a batch, so this also lowers the session's Arrow batch size
    limit, unless it is already set.
    """
    spark = SparkSession.active()
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 2 * SLICE_BYTES)
    # Use a broadcast as a per-worker cache: a worker keeps its copy across the tasks that use it, then releases it.
    worker_cache = spark.sparkContext.broadcast([])

    def process_batches(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        if not worker_cache.value:
            worker_cache.value.append(init_fn())
        (batch_fn,) = worker_cache.value
        for columns in batches:
            for row_slice in iter_slices(columns[0]):
                yield batch_fn(*(column[row_slice] for column in columns))
                pa.default_memory_pool().release_unused()

    def process_text_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return process_batches(zip(batches))

    # The UDF is deterministic. The flag only stops Catalyst from duplicating the call during predicate pushdown.
    udf = F.arrow_udf(
        process_batches if extra_cols else process_text_batches,
        from_arrow_type(return_type),
    ).asNondeterministic()
    return udf(to_valid_utf8(text), *extra_cols)


def apply_row_udf(
    row_fn: Callable, return_type: pa.DataType, text: Column | str, *extra_cols: Column
) -> Column:
    """Apply ``row_fn`` to each document's Python values using ``apply_batch_udf``."""

    def map_rows(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(row_fn, *(column.to_pylist() for column in columns))), return_type
        )

    return apply_batch_udf(lambda: map_rows, return_type, text, *extra_cols)
