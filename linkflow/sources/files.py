"""Distributed listing, reading and writing of individually named files.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and its writers generate their
own file names. A site needs those files and exact output names, so tasks access files directly via ``pyarrow.fs``.
Listing and reading are separate steps: callers filter or compute the names first and fetch only what they need.
"""

from __future__ import annotations

import errno
import itertools
import os
import posixpath
import re
import sys
import uuid
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from linkflow.functions.numbers import coalesce_zero
from linkflow.plans.scratch import stage_and_measure
from linkflow.sources.listing import ENTRY_COLUMNS, ENTRY_SCHEMA, list_in_pages
from linkflow.sources.locations import StoragePath

# Enable for object store trees with very many directories, provided each directory's listing fits in one task.
LIST_IN_TASKS_SETTING = "spark.linkflow.listInTasks"

FILES_PER_TASK = 4096
BYTES_PER_TASK = 512 * 1024 * 1024
FOLDERS_PER_TASK = 64
NAMES_PER_BATCH = 10_000
BATCH_BYTES = 4 * 1024 * 1024

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# File systems where a file becomes visible only after its upload completes.
ATOMIC_UPLOAD_FILESYSTEMS = {"s3", "gcs"}

# Pickle this module's task functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_task_count(
    spark: SparkSession, items: int, per_task: int = FILES_PER_TASK
) -> int:
    """Return the task count for ``items``: enough to use every core, with at most ``per_task`` items per task."""
    return max(
        1, min(items, spark.sparkContext.defaultParallelism), -(-items // per_task)
    )


def list_files(
    spark: SparkSession, root: str, folder: str = "", recursive: bool = True
) -> DataFrame:
    """Return the ``object_name`` (relative to ``root``) and ``size_bytes`` of every file in ``folder``.

    ``folder`` must be empty or end in "/". The tree is traversed breadth-first without opening any files.
    Directories on a mounted disk are distributed across the cluster and listed in batches. Other file systems
    use the paginated listing in :mod:`linkflow.sources.listing`.
    The result is repartitioned by file count and total size to limit the load on each downstream read task.
    """
    root_path = StoragePath(spark, root)
    in_tasks = (
        root_path.uri.startswith("file:")
        or spark.conf.get(LIST_IN_TASKS_SETTING, "false").lower() == "true"
    )

    def list_entries(dirs_df: DataFrame) -> DataFrame:
        if in_tasks:
            return dirs_df.mapInArrow(
                partial(_list_folders, root_path.resolved().uri), ENTRY_SCHEMA
            )
        return list_in_pages(dirs_df, root_path.resolved())

    dirs_df, is_file = spark.range(1, numPartitions=1).select(
        lit(folder).alias("object_name")
    ), ~col("is_folder")
    level_dfs, file_count, file_bytes = [], 0, 0
    while True:
        entries_df, metrics = stage_and_measure(
            list_entries(dirs_df),
            folders=count_if("is_folder"),
            files=count_if(is_file),
            bytes=coalesce_zero(F.sum(when(is_file, col("size_bytes")))),
        )
        level_dfs.append(entries_df.filter(is_file).select("object_name", "size_bytes"))
        file_count = file_count + metrics["files"]
        file_bytes = file_bytes + metrics["bytes"]
        if not (recursive and metrics["folders"]):
            num_tasks = max(
                compute_task_count(spark, file_count),
                min(file_count, file_bytes // BYTES_PER_TASK),
            )
            return reduce(DataFrame.union, level_dfs).repartition(
                num_tasks, "object_name"
            )
        num_tasks = compute_task_count(spark, metrics["folders"], FOLDERS_PER_TASK)
        dirs_df = (
            entries_df.filter("is_folder")
            .select("object_name")
            .repartition(num_tasks, "object_name")
        )


def read_files(
    names: DataFrame,
    root: str,
    extract_pattern: str | None = None,
    missing_ok: bool = False,
) -> DataFrame:
    """Return the ``object_name`` and ``body`` of the named files under ``root``.

    A missing file fails the job. With ``missing_ok`` it is skipped, and the caller is responsible for reporting it.

    Callers that only search the bodies for an ASCII regex can pass it as ``extract_pattern``. Each file is
    still scanned in full, but only the concatenated matches are returned to Spark.
    """
    pattern = (
        None if extract_pattern is None else re.compile(extract_pattern.encode("ascii"))
    )
    read_partition = partial(
        _read_files,
        StoragePath(names.sparkSession, root).resolved().uri,
        pattern,
        missing_ok,
    )
    return names.select("object_name").mapInArrow(
        read_partition, "object_name string, body binary"
    )


def read_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read every file under ``root`` into an object table."""
    return read_files(list_files(spark, root), root)


def write_files(objects: DataFrame, root: str) -> int:
    """Write each ``body`` to the file ``object_name`` under ``root`` and return the number of files.

    Each file is replaced atomically, so a task retry or rerun never leaves it partially written.
    """
    root_path = StoragePath(objects.sparkSession, root)
    root_path.make_folder()
    write_partition = partial(_write_files, root_path.resolved().uri)
    counts_df = objects.select("object_name", "body").mapInArrow(
        write_partition, "files long"
    )
    return counts_df.agg(F.sum("files")).first()[0] or 0


def _resolve_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return arrow_fs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}")


def _list_folders(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(uri)
    for batch in batches:
        for folder in batch["object_name"].to_pylist():
            for entries in itertools.batched(
                _entries(fs, posixpath.join(root, folder)), NAMES_PER_BATCH
            ):
                names, folder_flags, sizes = map(list, zip(*entries))
                paths = [
                    folder + name + ("/" if is_folder else "")
                    for name, is_folder in zip(names, folder_flags)
                ]
                yield pa.record_batch([paths, folder_flags, sizes], ENTRY_COLUMNS)


def _entries(fs: arrow_fs.FileSystem, folder: str) -> Iterator[tuple[str, bool, int]]:
    """Yield ``(name, is_folder, size)`` for each entry. Arrow lists eagerly, so mounted disks use ``os.scandir``."""
    if isinstance(fs, arrow_fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (
                (entry.name, entry.is_dir(), entry.stat().st_size) for entry in entries
            )
    else:
        entries = fs.get_file_info(arrow_fs.FileSelector(folder))
        yield from (
            (
                entry.base_name,
                entry.type == arrow_fs.FileType.Directory,
                entry.size or 0,
            )
            for entry in entries
        )


def _read_files(
    uri: str,
    pattern: re.Pattern | None,
    missing_ok: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(uri)
    for batch in batches:
        names, bodies, buffered_bytes = [], [], 0
        for name in batch["object_name"].to_pylist():
            path = f"{root}/{name}"
            try:
                with fs.open_input_file(path) as file:
                    body = file.read()
            except OSError as error:
                if missing_ok and (
                    error.errno == errno.ENAMETOOLONG
                    or not fs.get_file_info(path).is_file
                ):
                    continue
                raise
            if pattern is not None:
                body = b"".join([match[0] for match in pattern.finditer(body)])
            names.append(name)
            bodies.append(body)
            buffered_bytes += len(body)
            if buffered_bytes >= BATCH_BYTES:
                yield pa.record_batch({"object_name": names, "body": bodies})
                names, bodies, buffered_bytes = [], [], 0
        if names:
            yield pa.record_batch({"object_name": names, "body": bodies})


def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(uri)
    created_folders = {root}
    for batch in batches:
        for name, body in zip(batch["object_name"].to_pylist(), batch["body"]):
            if {"", ".", ".."}.intersection(name.split("/")):
                raise ValueError(
                    f"{name!r} would be written under another name or outside {uri}"
                )
            target = f"{root}/{name}"
            folder = posixpath.dirname(target)
            if folder not in created_folders:
                fs.create_dir(folder)
                created_folders.add(folder)
            write_path = (
                target
                if fs.type_name in ATOMIC_UPLOAD_FILESYSTEMS
                else f"{folder}/.{uuid.uuid4().hex}.part"
            )
            with fs.open_output_stream(write_path, compression=None) as file:
                file.write(body.as_buffer())
            if write_path != target:
                fs.move(write_path, target)
        yield pa.record_batch({"files": [batch.num_rows]})
