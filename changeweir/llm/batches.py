"""Compute new columns from Arrow batches inside Spark tasks, with bounded memory use."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema

from changeweir.frames import to_struct_type
from changeweir.llm.columns import with_struct_fields

# Maximum text bytes or list elements a task processes at once. A larger row gets its own chunk.
MAX_CHUNK_SIZE = 4 << 20


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Sequence],
    schema: str,
    slab_size: int = MAX_CHUNK_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to Arrow arrays of the ``inputs``.

    There is no shuffle, and only the input columns are sent to Python. Batches are split into
    chunks of up to ``slab_size``, measured on the first input, which must be a text or list column.
    """
    output_schema = to_struct_type(schema)
    fields = list(to_arrow_schema(output_schema))

    @arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in split_by_size(_sizes(batch.field(0)), slab_size):
                columns = compute(*batch[row_slice].flatten())
                arrays = [
                    _to_arrow_array(column, f.type)
                    for column, f in zip(columns, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
                pa.default_memory_pool().release_unused()

    input_struct = struct(
        *[column.alias(f"input_{n}") for n, column in enumerate(inputs)]
    )
    return with_struct_fields(df, compute_udf(input_struct), output_schema.names)


def _sizes(values: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy() + 1


def _to_arrow_array(column, data_type: pa.DataType) -> pa.Array:
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. An oversized item gets its own."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into a single array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of the integers in each segment, or 0 for an empty segment."""
    return np.diff(sizes_to_offsets(values)[offsets])


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and the offsets of each list, treating null lists as empty."""
    return lists.flatten(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )
