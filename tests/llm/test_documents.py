"""Test joining results and labels back to documents when one duplicated row heavily skews the table."""

from __future__ import annotations

import pytest

from linkflow.llm.documents import join_by_key, key_columns
from linkflow.llm.samples import join_labels
from linkflow.plans.scratch import stage
from tests.llm.support import LABELS_SCHEMA, create_docs_df
from tests.support import create_df, collect_sorted_rows, shuffled_by

SKEWED_IDS = [0] * 20_000 + list(range(1, 100))


@pytest.fixture(scope="module")
def docs(spark):
    return stage(
        create_docs_df(spark, [(doc_id, f"text {doc_id}") for doc_id in SKEWED_IDS])
    )


@pytest.mark.parametrize(
    ("how", "kept"), [("left", (0, 1)), ("semi", (0,)), ("anti", (1,))]
)
def test_join_by_key_does_not_shuffle_skewed_rows(spark, docs, as_if_large, how, kept):
    joined_df = join_by_key(
        docs,
        stage(docs.filter("doc_id % 2 = 0").select(*key_columns()).distinct()),
        how,
    )
    with shuffled_by(spark) as shuffle_metrics:
        assert collect_sorted_rows(joined_df.select("row.doc_id")) == [
            (doc_id,) for doc_id in SKEWED_IDS if doc_id % 2 in kept
        ]
    assert shuffle_metrics["rows"] < 1000


def test_join_labels_does_not_shuffle_skewed_rows(spark, docs, as_if_large):
    joined_df = join_labels(docs, create_df(spark, [(0, 1), (7, 0)], LABELS_SCHEMA))
    with shuffled_by(spark) as shuffle_metrics:
        assert collect_sorted_rows(joined_df.select("doc_id", "label")) == [
            (0, 1)
        ] * 20_000 + [(7, 0)]
    assert shuffle_metrics["rows"] < 1000
