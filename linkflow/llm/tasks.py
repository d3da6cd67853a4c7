"""Utilities for running NumPy code in Spark tasks on size-bounded chunks of a partition."""

from __future__ import annotations

import ctypes
import functools
import gc
import io
import platform
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkflow.llm.arrays import lengths_to_offsets, iter_bounded_slices
from linkflow.llm.documents import text_bytes
from linkflow.plans.scratch import changed_setting, get_scratch_root
from linkflow.sources.locations import StoragePath

# Keep chunks small: intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 1024 * 1024

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, Any]

_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. ``func`` must yield mappings from column name to array or list."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        _freeze_loaded_modules()
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_free_memory()

    return df.mapInArrow(process_partition, schema)


def per_text(
    spark: SparkSession, func: Callable[..., Columns], schema: str, *extra_cols: Column
) -> Column:
    """Return a struct column computed from each row's ``text`` by an Arrow UDF.

    ``func`` receives a list of texts as bytes, followed by one list for each of ``extra_cols``.
    """
    ship_package(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute(*arrays: pa.Array) -> pa.Array:
        chunks = iter_bounded_slices(
            pc.binary_length(arrays[0]).to_numpy(), CHUNK_BYTES
        )
        results = (
            func(*(array[chunk].to_pylist() for array in arrays)) for chunk in chunks
        )
        return pa.concat_arrays(
            [
                _to_record_batch(columns, arrow_schema).to_struct_array()
                for columns in results
            ]
        )

    # Mark the UDF nondeterministic so the optimizer cannot copy it into a filter and evaluate it twice.
    return arrow_udf(compute, StructType.fromDDL(schema)).asNondeterministic()(
        text_bytes(), *extra_cols
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at a few chunks, since both the JVM and Python hold each batch in memory."""
    return changed_setting(spark, BATCH_BYTES_CONFIG_KEY, str(4 * CHUNK_BYTES))


def split_batches(
    batches: Batches, column: str, max_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches so that each holds at most ``max_bytes`` of a binary column, or a single oversized row."""
    for batch in batches:
        for chunk in iter_bounded_slices(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[chunk]


def rebatch_by_group(batches: Batches, column: str) -> Batches:
    """Rebatch input sorted by ``column`` so that rows with the same key are in the same batch."""
    pending = []
    for batch in batches:
        keys = batch[column].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][column][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def to_binary_column(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Convert an array's raw bytes to a binary column, starting a new row at each index in ``starts``."""
    byte_offsets = np.append(starts, len(values)).astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def flatten_binary_column(column: pa.Array, dtype: np.dtype | type | str) -> np.ndarray:
    """Concatenate the rows of a binary column into one flat array of ``dtype``."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def binary_column_offsets(column: pa.Array, dtype: np.dtype | type) -> np.ndarray:
    """Return each row's start offset in the output of :func:`flatten_binary_column`, plus the final end offset."""
    return (
        lengths_to_offsets(pc.binary_length(column).to_numpy())
        // np.dtype(dtype).itemsize
    )


def sum_over_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[np.ndarray]], size: int
) -> np.ndarray:
    """Sum the ``size``-element arrays that ``func`` yields, pre-aggregating within each task before the shuffle."""

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        total = sum((term.ravel() for term in func(batches)), np.zeros(size))
        nonzero_indices = np.flatnonzero(total)
        yield {"index": nonzero_indices, "value": total[nonzero_indices]}

    sums = (
        map_batches(df, sum_partition, "index long, value double")
        .groupBy("index")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(size)
    total[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    return total


def sum_over_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``func`` over all batches of a materialized table.

    The input is coalesced so that the number of partial sums scales with cluster size rather than data size.
    """
    coalesced_df = df.coalesce(2 * df.sparkSession.sparkContext.defaultParallelism)
    return sum_over_partitions(coalesced_df, lambda batches: map(func, batches), size)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values: Any, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in schema], schema=schema
    )


@functools.cache
def _freeze_loaded_modules() -> None:
    """Freeze existing objects so the worker's garbage collection after each task does not rescan pandas and Arrow."""
    gc.collect()
    gc.freeze()


def _release_free_memory() -> None:
    """Return unused memory to the OS. A reused Python worker would otherwise hold its peak memory in later stages."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not have to be installed on them."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    with _lock:
        # If the package is not a directory, it came from a --py-files archive that the executors already have.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.write(source, source.relative_to(package_dir.parent))
        staging_dir = StoragePath(spark, get_scratch_root(spark)).folder_until_exit(
            "code"
        )
        staging_dir.publish("linkflow-tasks.zip", zip_buffer.getvalue())
        sc.addPyFile((staging_dir / "linkflow-tasks.zip").uri)
        _shipped_app_ids.add(sc.applicationId)
