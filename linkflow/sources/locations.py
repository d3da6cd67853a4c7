"""Lightweight file operations on any Spark-accessible storage, using the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class StoragePath:
    """A path or URI, resolved with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self}/{name}")

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def resolved(self) -> StoragePath:
        """Resolve symlinks and mount table entries. A nonexistent path is returned unchanged."""
        return (
            StoragePath(self._spark, self._fs.resolvePath(self._path).toString())
            if self.exists()
            else self
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it does not exist."""
        return (
            sorted(
                entry.getPath().getName() for entry in self._fs.listStatus(self._path)
            )
            if self.exists()
            else []
        )

    def entries(self) -> Iterator[tuple[str, bool, int]]:
        """Yield ``(name, is_folder, size)`` for each entry in this directory, fetching listing pages lazily."""
        listing = self._fs.listStatusIterator(self._path)
        while listing.hasNext():
            entry = listing.next()
            yield entry.getPath().getName(), entry.isDirectory(), entry.getLen()

    def parquet_rows(self) -> int:
        """Return the row count from this Parquet file's footer."""
        jvm = self._spark._jvm
        hadoop_conf = self._fs.getConf()
        input_file = getattr(
            jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        ).fromPath(self._path, hadoop_conf)
        # Without explicit options, the reader would reload Hadoop's configuration files for every footer.
        options = (
            getattr(jvm, "org.apache.parquet.HadoopReadOptions")
            .builder(hadoop_conf)
            .build()
        )
        reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file, options
        )
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def folder_until_exit(self, prefix: str) -> StoragePath:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._new_folder(prefix)
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[StoragePath]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        temp_dir = self._new_folder(prefix)
        try:
            yield temp_dir
        finally:
            temp_dir.remove()

    def unused_name(self, prefix: str) -> TemporaryPath:
        """Return a unique temporary path under this directory without creating it."""
        return TemporaryPath(self._spark, f"{self}/{prefix}-{uuid.uuid4().hex}")

    def move_to(self, target: StoragePath) -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Atomically create the file ``name`` in this directory."""
        temp_path = self / f".{name}.{uuid.uuid4().hex}"
        target = self / name
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if target.exists() or not self._fs.rename(temp_path._path, target._path):
            raise FileExistsError(f"{target} was written by another job")

    def _new_folder(self, prefix: str) -> TemporaryPath:
        temp_dir = self.unused_name(prefix)
        temp_dir.make_folder()
        return temp_dir


class TemporaryPath(StoragePath):
    """A path generated by the current run. Only these paths support deletion."""

    def remove(self) -> None:
        self._fs.delete(self._path, True)
