"""Adding a column computed from texts in Arrow batches, in bounded pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.session import ship_package

#: Text handled at once in a Python worker; a single longer text is handled alone.
CHUNK_BYTES = 4 << 20


def text_chunks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of at most ``CHUNK_BYTES`` of text, one row at least."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(lengths, dtype=np.int64) // CHUNK_BYTES
    starts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for lo, hi in zip(starts, starts[1:]):
        yield batch.slice(lo, hi - lo)


def with_text_column(df: DataFrame, text: str, into: str, kind: T.DataType,
                     make: Callable[[], Callable[[list[str]], pa.Array]]) -> DataFrame:
    """``df`` with the column ``into`` of type ``kind``, computed from the column ``text``.

    ``make`` runs once in each task and returns a function from a list of texts
    (null counts as empty) to one Arrow value for each.  A column of that name
    is replaced, as ``withColumn`` does; all others pass through unchanged.
    """
    ship_package(df.sparkSession)
    df = df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() != into.lower() or c == text])
    names = [*df.columns, into]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in text_chunks(batch, text):
                texts = [x or "" for x in part.column(text).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, compute(texts)], names=names)

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(into, kind)]))
