"""Utilities for Python code that runs inside Spark tasks."""

import io
import zipfile
from collections.abc import Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from storepulse.folders import write_bytes
from storepulse.scratch import create_scratch_dir

# Number of bytes a task processes at a time. Intermediate arrays use tens of times as much memory.
MAX_SLICE_BYTES = 2 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_library_shipped_to = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors, wherever it is installed, and default to small Arrow batches."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, MAX_SLICE_BYTES * 3 // 4)
    if spark.sparkContext in _library_shipped_to:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    # If the library was loaded from an archive, --py-files has already distributed it to the executors.
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        scratch_dir = create_scratch_dir(spark)
        zip_path = f"{scratch_dir}/{scratch_dir.rpartition('/')[2]}.zip"
        write_bytes(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
    _library_shipped_to.add(spark.sparkContext)


def slice_by_size(
    sizes: np.ndarray, max_size: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive items totaling at most `max_size`. An oversized item gets its own slice."""
    end_offsets, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + max_size, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of `data` between consecutive offsets."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def enumerate_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given consecutive group sizes."""
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(sizes)[group_indices],
    )
