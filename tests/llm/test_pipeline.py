"""Test the pipeline end to end on a corpus with one injected case per stage. The toxic term is synthetic."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from linkflow.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from linkflow.plans.scratch import stage
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    write_corpus,
)


def write_synthetic_corpus(output_dir) -> str:
    texts = [
        (doc_id, generate_text(doc_id, 80) + " qwex zorkish" * (doc_id % 4 == 0))
        for doc_id in range(100, 200)
    ]
    texts += [
        (200, generate_text(101, 80).replace("b", "B")),
        (201, f"{generate_text('own', 90)} {generate_text(102, 60)}"),
        (202, f"{generate_text(103, 80)} {generate_text(105, 80)}"),
        (203, f"{generate_text('around', 70)} {generate_text('item', 25)}"),
        *make_edge_case_documents(),
    ]
    documents = [
        (doc_id, text, None, "made up", text and len(text) or None)
        for doc_id, text in texts
    ]
    labels = [(doc_id, None, int(doc_id % 4 == 0)) for doc_id in range(100, 180)]
    return write_corpus(
        output_dir,
        {
            DOCUMENTS: documents,
            LABELS: labels,
            BENCHMARK: [(1, generate_text("item", 25))],
        },
    )


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    data_dir = write_synthetic_corpus(tmp_path)
    docs, dropped_ids = (
        add_conflicting_columns(
            DOCUMENTS.load(spark, data_dir), "score", "passages", "n_words", "leaks"
        ),
        [],
    )
    for _, transform in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, stage(transform(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        dropped_ids.append(
            Counter(row.doc_id for row in input_docs.collect())
            - Counter(row.doc_id for row in docs.collect())
        )
    assert dropped_ids == [
        Counter(range(100, 200, 4)),
        Counter([2, 3, 6, None, 200]),
        Counter([202]),
        Counter([203]),
    ]

    retained_rows = docs.collect()
    assert_conflicting_columns_preserved(retained_rows)
    (trimmed_row,) = (row for row in retained_rows if row.doc_id == 201)
    assert (trimmed_row.text, trimmed_row.n_chars, trimmed_row.passages) == (
        generate_text("own", 90) + " ",
        len(trimmed_row.text),
        "passages",
    )
    packed_rows = corpus_pipeline.run(spark, data_dir).filter("start = 0").collect()
    assert Counter(row.doc_id for row in packed_rows) == Counter(
        row.doc_id for row in retained_rows
    )


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {})).count() == 0
