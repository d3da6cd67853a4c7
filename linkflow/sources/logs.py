"""JSON Lines logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkflow.sources.locations import StoragePath
from linkflow.sources.store import Store


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory of text files as one ``log_line`` row per line."""
    return spark.read.text(path, lineSep="\n").toDF("log_line")


class AuditLog:
    """A directory-backed, append-only log. Appends always create new files, so writers cannot corrupt existing lines.

    The streaming job writes to ``live_folder``. Batch jobs append to the tables in ``archive``: ``imported`` holds
    the numbered lines of a legacy log, and ``lines`` holds those written while processing backlogs.
    """

    IMPORTED = "imported"
    LINES = "lines"

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")
        self.live_folder = f"{self._path}/live"

    @property
    def archive(self) -> Store:
        return Store(self._spark, f"{self._path}/archive")

    def import_lines(self, lines_df: DataFrame) -> None:
        """Import ``line_no`` and ``log_line`` rows from a legacy log, skipping line numbers already imported."""
        archive = self.archive
        if self.IMPORTED in archive:
            lines_df = lines_df.join(
                archive.read(self.IMPORTED).select("line_no"), "line_no", "anti"
            )
        with archive.commit() as txn:
            txn.append(self.IMPORTED, lines_df.select("line_no", "log_line"))

    def read(self) -> DataFrame:
        """Return every committed ``log_line``, with its ``line_no`` if it was imported with one."""
        archive = self.archive
        source_dfs = [
            archive.read(name)
            for name in (self.IMPORTED, self.LINES)
            if name in archive
        ]
        if StoragePath(self._spark, self.live_folder).exists():
            source_dfs.append(read_lines(self._spark, self.live_folder))
        empty_df = self._spark.range(0).select(
            col("id").alias("line_no"), lit("").alias("log_line")
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            source_dfs,
            empty_df,
        )
