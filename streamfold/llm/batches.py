"""Arrow batches of texts: bounded slices, and the raw UTF-8 bytes behind a text column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Text bytes handled at once inside a task; a longer single text is handled alone.
SLICE_BYTES = 1 << 20


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split a batch so that each part holds about ``limit`` bytes of ``column`` at most."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column one after another, and where each text starts and ends.

    Null counts as an empty text.
    """
    column = column.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def map_slices(
    df: DataFrame, text: str, fn: Callable[[], Callable[[pa.RecordBatch], dict]], schema: str
) -> DataFrame:
    """Apply a per-slice function to every row of ``df``.

    ``fn`` is called once per task, so that it can prepare a model there, and
    returns a function from a slice to its output columns.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = fn()
        for batch in batches:
            for part in text_slices(batch, text):
                out = apply(part)
                yield pa.RecordBatch.from_arrays(
                    [_array(out[f.name], f.type) for f in target], schema=target
                )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def _array(values, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
