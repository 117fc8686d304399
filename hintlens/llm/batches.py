"""Helpers for processing the Arrow batches that Spark passes to Python tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Target bytes of text per kernel call. A single text that exceeds this is not split.
SLICE_BYTES = 4 << 20

TextKernel = Callable[[pa.Array], pa.Array]


def slice_by_size(sizes: np.ndarray, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices whose ``sizes`` sum to roughly ``target_size``."""
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def slice_texts(texts: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split non-null ``texts`` into slices of roughly ``target_size`` bytes."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), target_size)


def readable(text: Column | str) -> Column:
    """Sanitize ``text`` for kernels: replace invalid UTF-8 and convert nulls to empty strings."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_texts(
    text: Column | str,
    kernel_factory: Callable[[], TextKernel],
    return_type: str,
    target_size: int = SLICE_BYTES,
) -> Column:
    """Apply a kernel to slices of the ``text`` column, calling ``kernel_factory`` once per task."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for texts in batches:
            for row_slice in slice_texts(texts, target_size):
                yield kernel(texts[row_slice])

    # Kernels are deterministic. The flag only stops a downstream filter from re-evaluating the UDF.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()(readable(text))


def broadcast_kernel(
    spark: SparkSession, kernel: TextKernel
) -> Callable[[], TextKernel]:
    """Broadcast a kernel and its already size-checked model, and return a kernel factory.

    Uses cloudpickle because Spark's broadcast pickling omits code, which executors may not have.
    """
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(kernel))
    return lambda: cloudpickle.loads(broadcast.value)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by the integer ``key`` so that no group spans multiple batches."""
    buffered = None
    for batch in filter(len, batches):
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        keys = buffered[key].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield buffered[:last_group_start]
            buffered = buffered[last_group_start:]
    if buffered is not None:
        yield buffered


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment ``lengths`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of a non-null string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``values`` at ``offsets``, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def struct_array(**fields) -> pa.StructArray:
    """Build a struct array from named field arrays."""
    return pa.record_batch(fields).to_struct_array()
