"""Arrow helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column
from pyspark.sql import functions as F


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column end to end as UTF-8 bytes, and where each ends.

    A null text is empty.
    """
    column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets[1:] - offsets[0]


def texts(column: pa.Array) -> Iterator[bytes]:
    """The texts of a column as UTF-8 bytes, a null one as empty bytes."""
    data, ends = text_bytes(column)
    whole, start = data.tobytes(), 0
    for end in ends.tolist():
        yield whole[start:end]
        start = end


def rows_of(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Batches of at most ``most`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, most):
            yield batch.slice(start, most)


def joined(batches: Iterable[pa.RecordBatch], column: int, least: int) -> Iterator[pa.RecordBatch]:
    """Batches joined until a column has ``least`` bytes of text, the last perhaps with fewer."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += pa.compute.sum(pa.compute.binary_length(batch.column(column))).as_py() or 0
        if size >= least:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def bytes_of(batches: Iterable[pa.RecordBatch], column: int, most: int) -> Iterator[pa.RecordBatch]:
    """Batches with at most ``most`` bytes of text in a column, or a single row."""
    for batch in batches:
        ends = np.cumsum(pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, end - start)
            start = end


def row_key(*columns: str | Column) -> Column:
    """A 64-bit key of a row's id and text.  Rows equal in both share it."""
    return F.xxhash64(*columns)
