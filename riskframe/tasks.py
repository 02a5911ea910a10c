"""Utilities for running NumPy code in Spark tasks: shipping the library and converting arrays to and from Arrow."""

import gc
import io
import pickle
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby, pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from riskframe.sources.storage import unique_temp_path, full_uri, write_bytes

Batches = Iterator[pa.RecordBatch]

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    package_dir = Path(__file__).parent
    with _ship_lock:
        app_id = spark.sparkContext.applicationId
        if app_id in _shipped_app_ids or not package_dir.is_dir():
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{unique_temp_path(spark, 'library')}/{package_dir.name}.zip"
        write_bytes(spark, path, archive.getvalue())
        spark.sparkContext.addPyFile(full_uri(spark, path))
        _shipped_app_ids.add(app_id)


@cache
def _parse_ddl(ddl: str) -> DataType:
    return DataType.fromDDL(ddl)


@cache
def _init_worker() -> None:
    """Tune garbage collection and memory allocation once per Python worker to reduce the overhead of short tasks."""
    # PySpark runs garbage collection after every task. Freeze existing objects so it skips the imported modules.
    gc.freeze()
    # Freeing a block this large raises glibc's mmap threshold, so temporary arrays reuse heap memory.
    np.empty(30 << 20, np.uint8)


def _with_worker_init(function: Callable) -> Callable:
    def wrapper(*args):
        _init_worker()
        return function(*args)

    return wrapper


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], ddl: str
) -> DataFrame:
    """Ship the library to the executors and apply ``function`` with ``mapInArrow``."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(_with_worker_init(function), _parse_ddl(f"struct<{ddl}>"))


def map_groups(
    groups: GroupedData, function: Callable[[pa.Table], pa.Table], ddl: str
) -> DataFrame:
    """Ship the library to the executors and apply ``function`` to each group with ``applyInArrow``.

    Each group is loaded into memory, so the caller must bound the group size.
    """
    ship_library(groups.session)
    wrapped = _with_worker_init(function)
    return groups.applyInArrow(
        lambda group: wrapped(group), _parse_ddl(f"struct<{ddl}>")
    )


def map_cogroups(
    left: GroupedData,
    right: GroupedData,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    ddl: str,
) -> DataFrame:
    """Like :func:`map_groups`, but for two DataFrames cogrouped by key."""
    ship_library(left.session)
    wrapped = _with_worker_init(function)
    return left.cogroup(right).applyInArrow(
        lambda lhs, rhs: wrapped(lhs, rhs), _parse_ddl(f"struct<{ddl}>")
    )


def make_arrow_udf(
    spark: SparkSession, function: Callable[..., pa.Array], ddl: str
) -> Callable[..., Column]:
    """Create a vectorized UDF that calls ``function`` on Arrow arrays."""
    ship_library(spark)
    return F.arrow_udf(_with_worker_init(function), _parse_ddl(ddl))


def coalesce_batches(batches: Batches, min_rows: float) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_rows`` rows. The last table may be smaller."""
    buffered, n_buffered_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        if (n_buffered_rows := n_buffered_rows + len(batch)) >= min_rows:
            yield pa.Table.from_batches(buffered)
            buffered, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.Table.from_batches(buffered)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. Inverse of :func:`to_matrix`."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into one binary value, which is much cheaper for Spark to transfer than a list."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(
        matrix.shape[1] * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def unpack_matrix(rows: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Unpack binary rows into a matrix. Inverse of :func:`pack_matrix`."""
    return np.frombuffer(b"".join(rows.to_numpy(zero_copy_only=False)), dtype).reshape(
        len(rows), -1
    )


def serialize_payload(content: Any, **keys: int) -> pa.RecordBatch:
    """Pickle ``content`` into a single-row batch with bigint ``keys``, for passing arrays between stages of a job."""
    columns = {name: pa.array([int(key)], pa.int64()) for name, key in keys.items()}
    return pa.record_batch(
        {
            **columns,
            "content": pa.array([pickle.dumps(content, protocol=5)], pa.binary()),
        }
    )


def deserialize_payloads(
    batches: Iterable[pa.RecordBatch | pa.Table], column: str = "content"
) -> Iterator[Any]:
    """Lazily unpickle the payloads in ``batches``."""
    for batch in batches:
        for payload in batch[column]:
            yield pickle.loads(payload.as_buffer())


def pack_records_by_key(keys: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Return one row per bigint ``key``, with its fixed-size records concatenated in the binary ``content`` column."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys.take(order), return_index=True)
    offsets = (np.append(starts, len(keys)) * records.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(records.take(order).view(np.uint8)),
    ]
    return pa.record_batch(
        {
            "key": unique_keys,
            "content": pa.Array.from_buffers(pa.binary(), len(unique_keys), buffers),
        }
    )


def unpack_records(batches: Batches, dtype: np.dtype) -> np.ndarray:
    """Unpack the output of :func:`pack_records_by_key` into a single array of records."""
    return np.frombuffer(
        b"".join(
            packed for batch in batches for packed in batch["content"].to_pylist()
        ),
        dtype,
    )


def iter_key_slices(sorted_keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(key, slice)`` for each distinct key in a sorted integer array."""
    starts = np.flatnonzero(np.diff(sorted_keys, prepend=sorted_keys[:1] - 1))
    for start, stop in pairwise([*starts, len(sorted_keys)]):
        yield int(sorted_keys[start]), slice(start, stop)


def iter_key_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(key, indices)`` for each distinct key in an integer array."""
    order = np.argsort(keys, kind="stable")
    return ((key, order[span]) for key, span in iter_key_slices(keys[order]))


def sorted_groups(batches: Batches, key: str) -> Iterator[tuple[int, Batches]]:
    """Yield the groups of a partition sorted by ``key``. Groups are streamed, so they need not fit in memory."""
    keyed_batches = (
        (value, batch[span])
        for batch in batches
        for value, span in iter_key_slices(batch[key].to_numpy())
    )
    for value, group in groupby(keyed_batches, key=lambda pair: pair[0]):
        yield value, (batch for _, batch in group)


def repartition_and_sort_groups(
    rows: DataFrame, n_partitions: int, key: str, *sort_columns: str
) -> DataFrame:
    """Repartition by ``key`` modulo ``n_partitions`` to spread groups evenly, then sort for :func:`sorted_groups`."""
    partition_id = F.expr(f"int(pmod({key}, {n_partitions}))")
    return rows.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        key, *sort_columns
    )
