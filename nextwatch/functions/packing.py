"""Lists of numbers as bytes, which pass between Spark and Python tasks many times faster than arrays do."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def pack(lists: pa.ListArray) -> pa.BinaryArray:
    """The numbers of each list as bytes; null for a null list."""
    values = lists.flatten().to_numpy()
    ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(), dtype=np.int64) * values.itemsize
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])
    return pc.if_else(lists.is_valid(), packed, pa.scalar(None, pa.binary()))


def unpack(packed: pa.BinaryArray, dtype: type[np.integer]) -> pa.ListArray:
    """The lists given to :func:`pack`; an empty one for null."""
    packed = packed.fill_null(b"")
    if not len(packed):
        return pa.array([], pa.list_(pa.from_numpy_dtype(dtype)))
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int32)[packed.offset:packed.offset + len(packed) + 1]
    values = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return pa.ListArray.from_arrays(pa.array((offsets - offsets[0]) // np.dtype(dtype).itemsize, pa.int32()), pa.array(values.view(dtype)))


def with_packed(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """``df`` with further columns: for each item of ``columns``, the lists of the column of that name, packed."""
    columns = dict(columns)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *[pack(batch[c]) for c in columns.values()]], [*batch.schema.names, *columns])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields] + [f"`{c}` binary" for c in columns])
    return df.mapInArrow(add, schema)
