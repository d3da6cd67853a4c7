"""Exactly-once appends of labelled batches to plain Parquet or text directories."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from linkflow.sources.locations import StoragePath

# Staging and commit marker directories. Spark's readers skip them because of the leading underscore.
DRAFTS, RECEIPTS = "_drafts", "_receipts"


@dataclass(frozen=True)
class IdempotentFolderSink:
    """A sink whose appends can be retried after any interruption without duplicating or losing rows.

    Each batch is written to a hidden staging directory. A commit marker then records that directory, and its files
    are moved into the output directory. A retry finds the marker and moves only the remaining files.
    """

    path: str
    schema: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def add(self, df: DataFrame, label: str) -> None:
        """Append ``df`` unless a batch with this ``label`` has already been committed."""
        root = StoragePath(df.sparkSession, self.path)
        if (root / "_spark_metadata").exists():
            raise ValueError(
                f"{self.path} belongs to a stream, so its readers would not see a batch"
            )
        commit_marker = root / RECEIPTS / label
        if commit_marker.exists():
            _move_part_files(root / DRAFTS / commit_marker.read_text(), root)
            return
        staging_dir = (root / DRAFTS).unused_name(label)
        df.write.save(str(staging_dir), self.file_format, **self.options)
        (root / RECEIPTS).publish_text(label, staging_dir.name)
        _move_part_files(staging_dir, root)
        staging_dir.remove()

    def labels(self, spark: SparkSession) -> list[str]:
        """Return the labels of all committed batches."""
        return [
            name
            for name in (StoragePath(spark, self.path) / RECEIPTS).names()
            if not name.startswith(".")
        ]

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(self.path, self.file_format, self.schema)


def create_text_sink(path: str, column: str) -> IdempotentFolderSink:
    return IdempotentFolderSink(path, f"{column} string", "text")


def _move_part_files(staging_dir: StoragePath, target_dir: StoragePath) -> None:
    for name in staging_dir.names():
        if name.startswith("part-"):
            (staging_dir / name).move_to(target_dir / name)
