"""Helpers for running NumPy code over a DataFrame's text in Arrow batches of a few megabytes."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from corkboard.llm.columns import named

# Bounds per-task memory: intermediate arrays use tens of bytes per byte of text.
SLICE_BYTES = 1 << 20

# Each batch has several off-heap copies, so Spark's 64 MB default would cost hundreds of MB per executor.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


class _PickleByValue:
    """Wrapper that serializes an object and its class's code with cloudpickle, and unpickles as that object."""

    def __init__(self, content):
        self.content = content

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.content),)


def share(spark: SparkSession, value) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker loads it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary())
    values = values.fill_null(b"") if values.null_count else values
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at the given element offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices whose last column holds about ``SLICE_BYTES``."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch.columns[-1]).fill_null(0).to_numpy(), dtype=np.int64
        )
        split_points = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
        yield from (
            batch.slice(start, end - start)
            for start, end in pairwise([0, *split_points, len(batch)])
            if end > start
        )


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a ``func`` that yields lists of columns (Arrow arrays, NumPy arrays or Python lists).

    Sets the session's Arrow batch size if it is unset. The setting is not restored because evaluation is lazy.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = filter(None, func(batches))
        yield from (
            pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
            for columns in results
        )
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame, func: Callable[..., Sequence], schema: StructType | str
) -> DataFrame:
    """Apply ``func``, which takes and returns columns, to each slice of ``df``. The text must be the last column."""
    return map_batches(
        df,
        lambda batches: (
            func(*batch_slice.columns) for batch_slice in _slice_batches(batches)
        ),
        schema,
    )


def derive_columns(
    df: DataFrame,
    keep: Sequence[str],
    inputs: Sequence[Column],
    func: Callable[..., Sequence],
    derived_ddl: str,
) -> DataFrame:
    """Return the ``keep`` columns plus those declared in ``derived_ddl``, which ``func`` computes from ``inputs``."""
    derived_schema = StructType.fromDDL(derived_ddl)
    passthrough_cols = [
        named(name) for name in keep if name.lower() not in derived_schema.names
    ]
    passthrough_fields = [
        StructField(field.name, field.dataType)
        for field in df.select(*passthrough_cols).schema
    ]
    num_passthrough = len(passthrough_cols)
    aliased_df = df.select(
        *(
            column.alias(f"c{i}")
            for i, column in enumerate([*passthrough_cols, *inputs])
        )
    )
    schema = StructType([*passthrough_fields, *derived_schema])
    return map_slices(
        aliased_df,
        lambda *columns: [
            *columns[:num_passthrough],
            *func(*columns[num_passthrough:]),
        ],
        schema,
    )
