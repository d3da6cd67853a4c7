"""Tests for toxicity scoring. The "insults" are nonsense words made up for these tests."""

from __future__ import annotations

import random

import pytest
from pytest import approx

from linkflow.llm.samples import SampleLimits, sample_by_label
from linkflow.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.support import (
    LABELS_SCHEMA,
    assert_conflicting_columns_preserved,
    create_docs_df,
    generate_words,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

INSULTS = ("zorkish", "zorkling", "zorkface", "zorked", "qwex")


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_words(seed, 120)
    for _ in range(2):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def network(spark):
    rows = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id)
                if doc_id % 4 == 0
                else generate_text(doc_id, 120)
            ),
        )
        for doc_id in range(100, 500)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1, 1),
        (2, None),
        (6, 0),
        (6, 0),
    ]
    return fit_toxicity_model(
        add_conflicting_columns(
            create_docs_df(spark, rows + make_edge_case_documents())
        ),
        create_df(spark, labels, LABELS_SCHEMA),
    )


def test_classifies_held_out_texts(spark, network):
    rows = [
        (
            doc_id,
            generate_toxic_text(doc_id) if doc_id % 2 else generate_text(doc_id, 400),
        )
        for doc_id in range(1000, 1100)
    ]
    scored_df = score_toxicity(create_docs_df(spark, rows), network)
    assert collect_sorted_rows(scored_df.select("doc_id", "predicted")) == [
        (doc_id, doc_id % 2) for doc_id, _ in rows
    ]


def test_detects_insult_variants_at_any_position_in_long_text(network):
    words = generate_words("long", 30_000)
    texts = [
        [*words[:position], "QWEX!!", "(zorkish)", *words[position:]]
        for position in (0, 23, 24, 15_001, 30_000)
    ]
    scores = network.scores(
        [" ".join(text).encode() for text in [*texts, ["zorkness", "zorkness"], words]]
    )
    assert (scores[:-1] > 0.5).all() and scores[-1] < 0.5


def test_edge_case_rows_are_scored_once_without_shuffle(spark, network):
    docs_df = add_conflicting_columns(
        create_docs_df(spark, make_edge_case_documents()), "score", "predicted"
    )
    scored_df = score_toxicity(docs_df, network)
    rows = scored_df.collect()
    assert [(row.doc_id, row.text) for row in rows] == make_edge_case_documents()
    assert [row.score for row in rows[:3]] == [0, 0, 0] and rows[5].score == approx(
        rows[6].score, rel=1e-4
    )
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in rows)
    assert_conflicting_columns_preserved(rows)
    assert (
        "Exchange" not in get_executed_plan(scored_df)
        and get_executed_plan(scored_df.filter("predicted = 0")).count("EvalPython")
        == 1
    )
    assert drop_toxic(docs_df, network).collect() == docs_df.collect()
    assert score_toxicity(create_docs_df(spark, []), network).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_predicts_non_toxic_when_training_class_is_missing(spark, labels):
    docs_df = create_docs_df(spark, [(1, generate_toxic_text(1))])
    assert (
        score_toxicity(
            docs_df,
            fit_toxicity_model(docs_df, create_df(spark, labels, LABELS_SCHEMA)),
        )
        .first()
        .predicted
        == 0
    )


def test_training_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs_df = create_docs_df(
        spark, [(doc_id, f"{doc_id % 150:010d}") for doc_id in range(300)]
    )
    labels_df = create_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(300)], LABELS_SCHEMA
    )
    clean, toxic = sample_by_label(
        docs_df, labels_df, SampleLimits(texts=30, total_bytes=205)
    )
    assert len(set(clean)) == len(set(toxic)) == 20 and all(
        int(text) % 2 for text in toxic
    )
    assert sample_by_label(
        docs_df.repartition(7), labels_df, SampleLimits(texts=5)
    ) == [clean[:5], toxic[:5]]
