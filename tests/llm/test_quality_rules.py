"""Test line labelling against brute-force enumeration and the quality rules against a pure Python reference."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from linkflow.llm.arrays import lengths_to_offsets
from linkflow.llm.chain_field import LinearChainCRF
from linkflow.llm.quality_rules import (
    apply_quality_rules,
    examples_from_pages,
    fit_from_markup_and_labels,
    fit_line_labeller,
    label_page_lines,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_docs_df,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import create_df

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def score_all_label_sequences(
    crf: LinearChainCRF, features: np.ndarray
) -> dict[tuple, float]:
    return {
        labels: features @ crf.weights @ labels
        + sum(crf.transitions[transition] for transition in itertools.pairwise(labels))
        for labels in itertools.product((0, 1), repeat=len(features))
    }


def make_menu_lines(seed: object) -> list[str]:
    return [generate_text((seed, line), 3).replace(" ", " | ") for line in range(3)]


def make_article_lines(seed: object, lines: int = 4) -> list[str]:
    return [generate_text((seed, line), 25) + "." for line in range(lines)]


@pytest.fixture(scope="module")
def labeller(spark):
    def make_page(seed: int) -> str:
        nav_html, article_html = (
            "".join(f"<p>{line}</p>" for line in lines)
            for lines in (make_menu_lines(seed), make_article_lines(seed))
        )
        return f"<nav>{nav_html}</nav><article>{article_html}</article><footer>{generate_text(seed, 2)} | x</footer>"

    pages_df = create_df(
        spark,
        [(None,), ("no markup",), *((make_page(seed),) for seed in range(40))],
        "html string",
    )
    return fit_line_labeller([*examples_from_pages(pages_df), [], [(b" ", True)]])


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = [1, 7, 0, 2, 9]
    crf = LinearChainCRF(rng.normal(size=3), 2 * rng.normal(size=(2, 2)))
    chains = [rng.normal(size=(length, 3)) for length in lengths]
    best_labels = []
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0
    for scores in (
        score_all_label_sequences(crf, chain) for chain in chains if len(chain)
    ):
        probabilities = (
            np.exp(list(scores.values())) / np.exp(list(scores.values())).sum()
        )
        log_partition += np.logaddexp.reduce(list(scores.values()))
        best_labels += max(scores, key=scores.get)
        marginals += list(probabilities @ np.array(list(scores)))
        for labels, probability in zip(scores, probabilities):
            np.add.at(
                transition_counts, (list(labels[:-1]), list(labels[1:])), probability
            )

    assert (
        crf.decode(np.vstack(chains), lengths_to_offsets(lengths)).tolist()
        == best_labels
    )
    actual = crf.expectations(
        np.vstack(chains), np.concatenate([np.arange(length) for length in lengths])
    )
    assert (
        actual[0] == approx(marginals)
        and actual[1] == approx(transition_counts)
        and actual[2] == approx(log_partition)
    )


def test_labels_page_lines_from_markup():
    page = b'<title>t</title><script>"<main>"</script><nav><li>Home</nav>unmarked<MAIN id=1><p>a <b>b</b><br>&lt;c'
    page += b"<aside>More</aside>d</main></main>end"
    assert label_page_lines(page) == [
        (b"Home", False),
        (b"a b", True),
        (b"<c", True),
        (b"More", False),
        (b"d", True),
    ]


def test_rejects_documents_with_low_content_share(spark, labeller):
    mostly_content = [
        *make_menu_lines("a"),
        "",
        *make_article_lines("a"),
        *make_menu_lines("b"),
    ]
    mostly_menus = [
        *(line for seed in range(9) for line in make_menu_lines(("c", seed))),
        *make_article_lines("c", lines=1),
    ]
    docs = create_docs_df(
        spark, [(1, "\n".join(mostly_content)), (2, "\n".join(mostly_menus))]
    )
    accepted_row, rejected_row = apply_quality_rules(docs, labeller).collect()
    assert accepted_row.kept and accepted_row.boilerplate_lines == [0, 1, 2, 8, 9, 10]
    assert accepted_row.content == "\n".join(["", *make_article_lines("a")])
    assert accepted_row.content_share == approx(
        len("".join(split_words(accepted_row.content))) / accepted_row.word_chars
    )
    assert (
        0 < rejected_row.content_share < 0.5
        and not rejected_row.base_failed
        and not rejected_row.kept
    )


def test_base_counts_match_reference_on_edge_case_and_random_rows(spark, labeller):
    rng, fragments = random.Random(1), ["a ", "a ", "b\n", "a\r\n", "\n", "#é< ", " "]
    rows = make_edge_case_documents() + [
        (100 + i, "".join(rng.choices(fragments, k=rng.randrange(90))))
        for i in range(200)
    ]
    boundary_text = " ".join(
        [
            generate_text("twice", 15),
            generate_text("between", 70),
            generate_text("twice", 15),
        ]
    )
    rows += [
        (1000, generate_text(0, 19)),
        (1001, generate_text(0, 20)),
        (1002, boundary_text),
        (1003, boundary_text.replace(" ", "", 20)),
    ]
    result_df = apply_quality_rules(
        add_conflicting_columns(create_docs_df(spark, rows), "n_words", "kept"),
        labeller,
    )
    actual = result_df.collect()
    assert [(row.doc_id, *(row[name] for name in BASE_COLUMNS)) for row in actual] == [
        (doc_id, *reference_base_counts(text)) for doc_id, text in rows
    ]
    assert not any(row.kept for row in actual if row.base_failed)
    assert_conflicting_columns_preserved(actual)
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("EvalPython") == 1
    )


def test_untrained_labeller_treats_every_line_as_content(spark):
    untrained = fit_from_markup_and_labels([], [])
    text = "\n".join(make_menu_lines(1))
    assert (
        apply_quality_rules(create_docs_df(spark, [(1, text)]), untrained)
        .first()
        .content
        == text
    )
    assert (
        apply_quality_rules(create_docs_df(spark, [(1, None)]), untrained)
        .first()
        .content
        == ""
    )
    assert apply_quality_rules(create_docs_df(spark, []), untrained).count() == 0
