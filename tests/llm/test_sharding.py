"""Test shard assignment against the optimum computed by dynamic programming."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from linkflow.llm import sharding
from linkflow.llm.sharding import (
    assign_shards,
    find_minimax_cuts,
    assign_slots,
    write_shards,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_docs_df,
    make_edge_case_documents,
    add_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows


def optimal_max_shard_size(sizes: list[int], n_shards: int) -> int:
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(n_shards - 1):
        best = np.array(
            [
                np.maximum(best[: i + 1], end - prefix_sums[: i + 1]).min()
                for i, end in enumerate(prefix_sums)
            ]
        )
    return best[-1]


def assert_valid_sharding(rows: list, n_shards: int) -> None:
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert [row.group for row in rows] == sorted(row.group for row in rows)
    assert len({(row.text or "", row.shard) for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    assert all(
        row["size"] == len((row.text or "").encode()) + 1 and 0 <= row.shard < n_shards
        for row in rows
    )
    shard_sizes = []
    for _, shard_rows in itertools.groupby(rows, lambda row: row.shard):
        shard_rows = list(shard_rows)
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        shard_sizes.append(sum(row["size"] for row in shard_rows))
    group_sizes = [
        sum(row["size"] for row in group_rows)
        for _, group_rows in itertools.groupby(rows, lambda row: row.group)
    ]
    assert max(shard_sizes) == optimal_max_shard_size(group_sizes, n_shards)


@pytest.mark.parametrize(("seed", "n_shards"), [(0, 16), (1, 16), (2, 5), (3, 1)])
def test_refines_coarse_summary_to_exact_optimum(spark, monkeypatch, seed, n_shards):
    for name, value in {"FIRST_BITS": 3, "SPLIT_BITS": 3, "NEIGHBOURS": 2}.items():
        monkeypatch.setattr(sharding, name, value)
    rng = random.Random(seed)
    sizes = [int(rng.paretovariate(1.1 + seed) * 10**seed) for _ in range(1500)]
    prefix_sums = list(itertools.accumulate(sizes))
    cuts = find_minimax_cuts(
        create_df(spark, zip(prefix_sums), "end long"), prefix_sums[-1], n_shards
    )
    assert (
        len(cuts) == n_shards - 1
        and cuts == sorted(cuts)
        and set(cuts) <= {0, *prefix_sums}
    )
    assert np.diff([0, *cuts, prefix_sums[-1]]).max() == optimal_max_shard_size(
        sizes, n_shards
    )


def test_edge_case_rows_and_fewer_groups_than_shards(spark):
    docs = add_conflicting_columns(
        create_docs_df(spark, make_edge_case_documents()),
        "size",
        "shard",
        "slot",
        "group",
    )
    rows = assign_slots(assign_shards(docs)).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        make_edge_case_documents()
    )
    assert_valid_sharding(rows, 16)
    assert_conflicting_columns_preserved(rows)


def test_skewed_group_is_not_split_and_no_shard_is_empty(spark, as_if_large):
    docs = create_docs_df(
        spark,
        [
            (doc_id, "copy" if doc_id % 3 == 0 else f"{doc_id:04d}")
            for doc_id in range(3000)
        ],
    )
    sharded_df = assign_slots(assign_shards(docs))
    assert_valid_sharding(sharded_df.collect(), 16)
    assert sharded_df.select("shard").distinct().count() == 16
    assert collect_sorted_rows(
        assign_slots(assign_shards(docs.repartition(7)))
    ) == collect_sorted_rows(sharded_df)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(
        create_docs_df(spark, [(doc_id, "x" * (doc_id % 37)) for doc_id in range(200)]),
        3,
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert written_ids == [
        row[2]
        for row in collect_sorted_rows(
            assign_slots(sharded_df).select("shard", "slot", "doc_id")
        )
    ]


def test_empty_table(spark):
    assert assign_slots(assign_shards(create_docs_df(spark, []))).count() == 0
