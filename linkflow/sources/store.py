"""A store for result tables with atomic multi-table commits.

Overwriting a Parquet directory deletes the old table before the new one exists. The store instead writes every change
to new directories, then records the current ones in a small versioned manifest. If a job stops before that commit,
the previous tables remain readable. Nothing is ever deleted: :meth:`Store.unused_folders` reports what
a retention policy can remove. A store supports only one writer at a time.

Tables maintained by upserts are partitioned by a hash or time column of their key, so small lookups and updates
touch only the relevant partitions. The hash partition count scales with table size, so accessing a key reads one small
partition even as the table grows. The directories in the manifest are plain Parquet containing only the current rows.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from linkflow.plans.scratch import scratch_scope, stage, stage_and_measure
from linkflow.plans.sizes import total_bytes
from linkflow.plans.skew import skew_aware_join
from linkflow.sources.locations import StoragePath
from linkflow.sources.parquet import WRITE_OPTIONS

MANIFESTS_DIR = "manifests"
PARTITION_COLUMN = "_part"
PARTITION_COUNT_PLACEHOLDER = "{parts}"

# Target uncompressed size of a hash partition. Smaller partitions favor small batches; larger ones favor full scans.
PARTITION_BYTES_SETTING = "spark.linkflow.partBytes"
DEFAULT_PARTITION_BYTES = 512 * 1024

# The upper bounds keep the manifest small. Once MAX_PARTS is reached, partitions grow in size instead.
MIN_PARTS, MAX_PARTS = 8, 65_536
MAX_FOLDERS_PER_PARTITION = 4


def partition_by_hash(*columns: str) -> str:
    """Return a SQL layout expression for evenly sized hash partitions whose count scales with table size."""
    return f"pmod(xxhash64({', '.join(columns)}), {PARTITION_COUNT_PLACEHOLDER})"


def partition_by_period(column: str, interval: timedelta = timedelta(days=1)) -> str:
    """Return a SQL layout expression with one partition per time interval, so older partitions stop changing."""
    return f"floor(unix_seconds({column}) / {interval // timedelta(seconds=1)})"


class Store:
    """The named tables in a directory, as of the latest commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._manifests = StoragePath(spark, self.path) / MANIFESTS_DIR
        manifest_names = [
            name for name in self._manifests.names() if name.endswith(".json")
        ]
        self._manifest = {"version": 0, "note": {}, "tables": {}}
        if manifest_names:
            self._manifest = json.loads(
                (self._manifests / manifest_names[-1]).read_text()
            )
        if any(table.get("upserts") for table in self._manifest["tables"].values()):
            raise ValueError(
                f"{self.path} holds unmerged changes in an older format; build it anew in another folder"
            )

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["tables"]

    @property
    def note(self) -> dict[str, Any]:
        """Metadata recorded with the latest commit, such as the micro-batch it covers."""
        return self._manifest["note"]

    def read(
        self,
        name: str,
        matching: DataFrame | None = None,
        since: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current rows of a table.

        Tables maintained by upserts support partition pruning. ``matching`` holds key columns and filters the table
        with a semi join. ``since`` limits the read to the partition of its earliest row and all later partitions.
        Each must include the columns used in the table's layout. Pruned partitions are not opened.
        """
        if name not in self:
            raise FileNotFoundError(
                f"no table {name!r} has been committed in {self.path}"
            )
        table = self._manifest["tables"][name]
        if since is not None and "layout" in table:
            min_partition = since.agg(F.min(_part(table))).first()[0]
            table = _prune_partitions(
                table, lambda part: min_partition is not None and part >= min_partition
            )
        if matching is not None and "layout" in table:
            partition_ids = _collect_partition_ids(matching, table)
            table = _prune_partitions(table, partition_ids.__contains__)
        return self._read(table, matching)

    @contextmanager
    def commit(self, **metadata: Any) -> Iterator[Transaction]:
        """Open a multi-table transaction that commits atomically, with ``metadata``, if the block exits normally."""
        version = self._manifest["version"] + 1
        txn = Transaction(self, version, copy.deepcopy(self._manifest["tables"]))
        yield txn
        manifest = {"version": version, "note": metadata, "tables": txn.tables}
        self._manifests.publish_text(f"{version:012d}.json", json.dumps(manifest))
        self._manifest = manifest

    def unused_folders(self) -> list[str]:
        """Return directories orphaned by table rewrites or interrupted jobs. Call only while no job is writing."""
        tables = self._manifest["tables"]
        used = {folder for table in tables.values() for folder in table["folders"]}
        root = StoragePath(self.spark, self.path)
        unused, active_dirs = [], {
            folder.partition(f"/{PARTITION_COLUMN}=")[0] for folder in used
        }
        for data_dir in (
            f"{name}/{folder}" for name in tables for folder in (root / name).names()
        ):
            unused += (
                sorted(set(self._part_folders(data_dir)) - used)
                if data_dir in active_dirs
                else [data_dir]
            )
        return [f"{self.path}/{folder}" for folder in unused]

    def _part_folders(self, folder: str) -> list[str]:
        names = StoragePath(self.spark, f"{self.path}/{folder}").names()
        return [
            f"{folder}/{name}"
            for name in names
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]

    def _read(
        self, table: dict[str, Any], matching: DataFrame | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(table["schema"])
        df = self.spark.read.load(
            [f"{self.path}/{folder}" for folder in table["folders"]],
            table["format"],
            schema,
        )
        if matching is not None and table["folders"]:
            remaining_key_cols = [
                name for name in table.get("key", ()) if name not in matching.columns
            ]
            df = skew_aware_join(
                df,
                matching.distinct(),
                matching.columns,
                "semi",
                spread_by=remaining_key_cols,
            )
        return df.select(*schema.names)


class Transaction:
    """The pending writes of a single commit."""

    def __init__(self, store: Store, version: int, tables: dict[str, Any]):
        self._store = store
        self.version = version
        self.tables = tables

    def replace(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame backed by the written files."""
        self.tables[name] = {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "folders": [self._write(name, df, file_format)],
        }
        return self._store._read(self.tables[name])

    def append(self, name: str, df: DataFrame, file_format: str = "parquet") -> None:
        """Append ``df`` to the table, creating the table if it does not exist."""
        if name in self.tables:
            self.tables[name]["folders"].append(
                self._write(name, df, self.tables[name]["format"])
            )
        else:
            self.replace(name, df, file_format)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        remove: DataFrame | None = None,
        layout: str | None = None,
    ) -> None:
        """Delete the rows whose keys are in ``remove``, then upsert ``df`` on ``key``.

        Only the partitions for these keys are read. Those with updated or deleted rows, or too many directories, are
        rewritten; the rest get an additional directory. The first upsert sets the partition ``layout``, which must
        depend only on the key and defaults to a hash of it. A hash-partitioned table is repartitioned whenever it
        doubles in size.
        """
        spark = self._store.spark
        with scratch_scope(spark):
            if "layout" not in self.tables.get(name, {}):
                # An existing unpartitioned table must be partitioned before the merge.
                base_df = (
                    self._store._read(self.tables[name]) if name in self.tables else df
                )
                staged_df, metrics = stage_and_measure(
                    base_df, bytes=total_bytes(base_df)
                )
                spec = {
                    "schema": base_df.schema.jsonValue(),
                    "key": list(key),
                    "layout": layout or partition_by_hash(*key),
                }
                self.tables[name] = {"format": "parquet", **spec, **metrics}
                self._divide(name, staged_df)
                if base_df is df:
                    return
            self._merge(name, df, key, remove)
        table = self.tables[name]
        if (
            PARTITION_COUNT_PLACEHOLDER in table["layout"]
            and _compute_partition_count(spark, table) >= 2 * table["parts"]
        ):
            self._divide(name, self._store._read(table))

    def _merge(
        self, name: str, df: DataFrame, key: Sequence[str], remove: DataFrame | None
    ) -> None:
        table = self.tables[name]
        new_df, metrics = stage_and_measure(
            df.dropDuplicates(list(key)), bytes=total_bytes(df)
        )
        keys_df = (
            new_df.select(*key)
            if remove is None
            else new_df.select(*key).union(stage(remove.select(*key)))
        )
        join_condition = [
            col(f"old.`{column}`").eqNullSafe(col(f"new.`{column}`")) for column in key
        ]

        def join_existing(partition_ids: set[int], how: str) -> DataFrame:
            existing_df = self._store._read(
                _prune_partitions(table, partition_ids.__contains__)
            )
            return existing_df.alias("old").join(
                keys_df.alias("new"), join_condition, how
            )

        affected = _collect_partition_ids(keys_df, table)
        dir_counts = Counter(map(_parse_partition_id, table["folders"]))
        removed_bytes = dict(
            join_existing(affected, "semi")
            .groupBy(_part(table))
            .agg(total_bytes(df))
            .collect()
        )
        to_rewrite = {
            part
            for part in affected
            if part in removed_bytes or dir_counts[part] >= MAX_FOLDERS_PER_PARTITION
        }
        new_folders = self._write_parts(
            name, join_existing(to_rewrite, "anti").unionByName(new_df)
        )
        table["folders"] = (
            _prune_partitions(table, lambda part: part not in to_rewrite)["folders"]
            + new_folders
        )
        table["bytes"] = (
            table.get("bytes", 0) + metrics["bytes"] - sum(removed_bytes.values())
        )

    def _divide(self, name: str, df: DataFrame) -> None:
        table = self.tables[name]
        table["parts"] = _compute_partition_count(self._store.spark, table)
        table["folders"] = self._write_parts(name, df)

    def _write_parts(self, name: str, df: DataFrame) -> list[str]:
        partitioned_df = df.withColumn(PARTITION_COLUMN, _part(self.tables[name])).hint(
            "rebalance", PARTITION_COLUMN
        )
        return self._store._part_folders(
            self._write(name, partitioned_df, divided_by=PARTITION_COLUMN)
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        divided_by: str | None = None,
    ) -> str:
        folder = f"{name}/{self.version:012d}-{uuid.uuid4().hex[:8]}"
        df.write.save(
            f"{self._store.path}/{folder}",
            file_format,
            partitionBy=divided_by,
            **WRITE_OPTIONS,
        )
        return folder


def _compute_partition_count(spark: SparkSession, table: dict[str, Any]) -> int:
    partition_bytes = int(
        spark.conf.get(PARTITION_BYTES_SETTING, str(DEFAULT_PARTITION_BYTES))
    )
    return min(max(table["bytes"] // partition_bytes, MIN_PARTS), MAX_PARTS)


def _part(table: dict[str, Any]) -> Column:
    return expr(
        table["layout"].replace(PARTITION_COUNT_PLACEHOLDER, str(table.get("parts")))
    )


def _collect_partition_ids(df: DataFrame, table: dict[str, Any]) -> set[int]:
    return {part for (part,) in df.select(_part(table)).distinct().collect()}


def _parse_partition_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _prune_partitions(
    table: dict[str, Any], predicate: Callable[[int], bool]
) -> dict[str, Any]:
    """Return the table metadata with only the directories whose partition ID satisfies ``predicate``."""
    return table | {
        "folders": [
            folder
            for folder in table["folders"]
            if predicate(_parse_partition_id(folder))
        ]
    }
