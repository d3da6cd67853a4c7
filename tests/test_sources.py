"""Tests for file sources, the table store and topics."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from linkflow.sources.files import (
    NAMES_PER_BATCH,
    _list_folders,
    list_files,
    read_files,
    read_tree,
    write_files,
)
from linkflow.sources.store import (
    MAX_FOLDERS_PER_PARTITION,
    PARTITION_BYTES_SETTING,
    Store,
)
from linkflow.sources.tables import SITE_OBJECTS
from linkflow.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.support import START_TIME, create_df, collect_sorted_rows, settings

KEY_VALUE_SCHEMA = "key long, value string"


def test_file_round_trip_preserves_names_and_contents(spark, tmp_path):
    root = tmp_path / "my site%20"
    objects = [
        (".hidden", b"x"),
        ("_draft.html", b"\xff\r\n"),
        ("a/b/menü 1.gz", b"plain"),
        ("a/empty", b""),
    ]
    assert write_files(create_df(spark, objects, SITE_OBJECTS.schema), str(root)) == 4
    assert (root / "a/b/menü 1.gz").read_bytes() == b"plain"
    assert collect_sorted_rows(read_tree(spark, str(root))) == objects


@pytest.mark.parametrize("name", ["../x", "a//x"])
def test_write_files_rejects_path_traversal_and_non_canonical_names(
    spark, tmp_path, name
):
    with pytest.raises(PySparkException, match="outside"):
        write_files(
            create_df(spark, [(name, b"")], SITE_OBJECTS.schema), str(tmp_path / "site")
        )


def test_file_deleted_after_listing_fails_read_unless_missing_ok(spark, tmp_path):
    for name in "abc":
        (tmp_path / name).write_text(name)
    listing_df = list_files(spark, str(tmp_path))
    (tmp_path / "b").unlink()
    with pytest.raises(PySparkException, match="FileNotFoundError"):
        read_files(listing_df, str(tmp_path)).collect()
    assert read_files(listing_df, str(tmp_path), missing_ok=True).count() == 2


def test_large_flat_folder_is_listed_in_batches(spark, tmp_path):
    names = {f"_{i}" for i in range(NAMES_PER_BATCH + 5)}
    for name in names:
        (tmp_path / name).touch()
    batches = _list_folders(tmp_path.as_uri(), [pa.record_batch({"object_name": [""]})])
    assert [batch.num_rows for batch in batches] == [NAMES_PER_BATCH, 5]
    assert {
        row.object_name for row in list_files(spark, str(tmp_path)).collect()
    } == names


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.commit(step=1) as txn:
        txn.replace("a", spark.range(2))
    with pytest.raises(PySparkException), store.commit(step=2) as txn:
        txn.replace("a", spark.range(5))
        txn.append("b", spark.range(1).select(raise_error("stopped").cast("int")))

    reopened = Store(spark, str(tmp_path))
    assert (
        collect_sorted_rows(reopened.read("a")),
        reopened.note,
        "b" in reopened,
    ) == ([(0,), (1,)], {"step": 1}, False)
    assert [
        folder for folder in reopened.unused_folders() if "/a/000000000002" in folder
    ]
    assert not [
        folder for folder in reopened.unused_folders() if "/a/000000000001" in folder
    ]


def test_concurrent_writer_commit_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    with first_writer.commit():
        pass
    with pytest.raises(FileExistsError), second_writer.commit():
        pass


def test_data_files_contain_only_current_rows_after_each_upsert(spark, tmp_path):
    store, expected = Store(spark, str(tmp_path)), {}
    batches = [
        ({1: "a", 2: "b"}, []),
        ({2: "c", 3: None}, [1, 2]),
        ({1: "d"}, [9]),
        ({}, [2]),
        ({4: "e"}, []),
    ]
    for upserts, deleted_keys in batches:
        with store.commit() as txn:
            txn.upsert(
                "t",
                create_df(spark, upserts.items(), KEY_VALUE_SCHEMA),
                ["key"],
                create_df(spark, zip(deleted_keys), "key long"),
            )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        assert collect_sorted_rows(Store(spark, str(tmp_path)).read("t")) == sorted(
            expected.items()
        )
        assert collect_sorted_rows(
            spark.read.parquet(*store.read("t").inputFiles())
        ) == sorted(expected.items())
    assert collect_sorted_rows(
        store.read("t", matching=create_df(spark, zip([1, 2, 4]), "key long"))
    ) == [(1, "d"), (4, "e")]
    unused_folders = store.unused_folders()
    assert not [
        file
        for file in store.read("t").inputFiles()
        for folder in unused_folders
        if f"{folder}/" in file
    ]


def test_upsert_write_amplification_does_not_grow_with_table_size(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    rewritten_counts = []

    def upsert_range(start: int, end: int, value: str) -> int:
        with store.commit() as txn:
            txn.upsert(
                "t",
                spark.range(start, end).toDF("key").withColumn("value", lit(value)),
                ["key"],
            )
        return sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob(f"t/{txn.version:012d}-*/*/part-*")
        )

    with settings(spark, {PARTITION_BYTES_SETTING: "10000"}):
        for start, end in ((0, 10_000), (10_000, 80_000)):
            upsert_range(start, end, "old")
            rewritten_counts.append(upsert_range(0, 5, f"new {end}"))
    assert rewritten_counts[1] < 1.5 * rewritten_counts[0] < 4000
    assert collect_sorted_rows(store.read("t").groupBy("value").count()) == [
        ("new 80000", 5),
        ("old", 79_995),
    ]
    assert collect_sorted_rows(
        store.read("t", matching=create_df(spark, zip([4, 5]), "key long"))
    ) == [(4, "new 80000"), (5, "old")]


def test_insert_only_partition_stays_within_folder_limit(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    keys = range(MAX_FOLDERS_PER_PARTITION + 2)
    for key in keys:
        with store.commit() as txn:
            txn.upsert(
                "t",
                create_df(spark, [(key, "x")], KEY_VALUE_SCHEMA),
                ["key"],
                layout="key div 100",
            )
        assert len(store.read("t").inputFiles()) <= MAX_FOLDERS_PER_PARTITION
    assert collect_sorted_rows(store.read("t")) == [(key, "x") for key in keys]


def test_legacy_store_with_unmerged_upserts_is_rejected(spark, tmp_path):
    with Store(spark, str(tmp_path)).commit() as txn:
        txn.tables["t"] = {"folders": [], "upserts": ["t/changes/_part=0"]}
    with pytest.raises(ValueError, match="older format"):
        Store(spark, str(tmp_path))


def test_open_topic_parses_kafka_uris_and_folder_paths():
    assert open_topic("kafka://one:9092,two:9092/denials") == KafkaTopic(
        "one:9092,two:9092", "denials"
    )
    assert open_topic("/data/denials") == FolderTopic("/data/denials")


def test_messages_round_trip_through_kafka_records(spark):
    records_df = KafkaTopic.to_records(
        create_df(spark, [(7, b"{}"), (None, None)], "message_id long, payload binary")
    )
    kafka_columns = {
        "key": col("key").cast("binary"),
        "partition": lit(0),
        "offset": lit(1),
        "timestamp": lit(START_TIME),
    }
    keyed, unkeyed = (
        KafkaTopic.from_records(records_df.withColumns(kafka_columns))
        .toArrow()
        .to_pylist()
    )
    assert keyed == {"message_id": 7, "published_at": START_TIME, "payload": b"{}"}
    assert unkeyed["message_id"] is not None and unkeyed["payload"] == b""


def test_upsert_after_full_overwrite(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    keys_df = create_df(spark, zip([1, 2]), "key long")
    with store.commit() as txn:
        txn.replace(
            "t", create_df(spark, [(1, "a"), (2, "b"), (3, "c")], KEY_VALUE_SCHEMA)
        )
    assert collect_sorted_rows(store.read("t", matching=keys_df)) == [
        (1, "a"),
        (2, "b"),
    ]
    with store.commit() as txn:
        txn.upsert("t", create_df(spark, [(2, "new")], KEY_VALUE_SCHEMA), ["key"])
    assert collect_sorted_rows(store.read("t", matching=keys_df)) == [
        (1, "a"),
        (2, "new"),
    ]
