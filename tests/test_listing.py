"""Tests for listing and reading remote file systems, and for syncing a folder with a table."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest
from linkflow.sources import files
from linkflow.sources.tables import SITE_OBJECTS
from tests.support import collect_sorted_rows, settings

FILE_TREE = {
    ".hidden": b"x",
    "_draft": b"\xff\r\n",
    "a/empty": b"",
    "a/b c/menü%20.html": b"plain",
    "d/e/f/g": b"deep",
}


@pytest.fixture
def remote(spark, tmp_path) -> str:
    """Return the URI of ``tmp_path`` mounted in Hadoop ViewFs, a file system that Arrow does not support."""
    mount_table = f"mounts-{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./site", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/site"


def write_file_tree(root: Path, contents_by_name: dict[str, bytes]) -> None:
    for name, body in contents_by_name.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(body)


@pytest.mark.parametrize("in_tasks", ["false", "true"])
def test_remote_read_preserves_names_sizes_and_contents(
    spark, tmp_path, remote, in_tasks
):
    with settings(spark, {files.LIST_IN_TASKS_SETTING: in_tasks}):
        assert collect_sorted_rows(files.list_files(spark, remote)) == []
        write_file_tree(tmp_path, FILE_TREE)
        listing_df = files.list_files(spark, remote)
    assert collect_sorted_rows(listing_df) == sorted(
        (name, len(body)) for name, body in FILE_TREE.items()
    )
    assert collect_sorted_rows(files.read_files(listing_df, remote)) == sorted(
        FILE_TREE.items()
    )


def test_listing_partition_count_scales_with_total_file_size(
    spark, tmp_path, monkeypatch
):
    write_file_tree(tmp_path, {str(i): bytes(1000) for i in range(40)})
    monkeypatch.setattr(files, "BYTES_PER_TASK", 2000)
    assert files.list_files(spark, str(tmp_path)).rdd.getNumPartitions() == 20
