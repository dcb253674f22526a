"""Helpers for vectorized text processing on Arrow batches inside tasks, a few megabytes at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Maximum bytes of text per slice. A slice may exceed this by one string of any length.
SLICE_BYTES = 2 * 2**20


def slice_bounds(texts: pa.Array) -> list[tuple[int, int]]:
    """Return the start and end indices of each slice of `texts`."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    return list(
        pairwise([*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)])
    )


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of `batches`, keeping working memory independent of the batch size."""
    for batch in batches:
        for start, end in slice_bounds(batch[column]):
            yield batch[start:end]


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Replace the non-null `column` with the columns in `schema`, which `func` computes with one value per row."""
    output_schema = StructType([*df.drop(column).schema, *StructType.fromDDL(schema)])
    names = output_schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches, column):
            yield pa.record_batch(
                [*batch.drop_columns(column).columns, *func(batch[column])], names=names
            )

    return df.mapInArrow(map_batches, output_schema)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose row `i` is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert `matrix` to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rebuild a binary array from the output of `flatten_bytes` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
