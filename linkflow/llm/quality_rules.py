"""Quality filtering: a CRF labels each line as content or boilerplate, and texts are filtered by content share."""

from __future__ import annotations

import html
import itertools
import random
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linkflow.llm.arrays import lengths_to_offsets, repeated, segment_sums
from linkflow.llm.chain_field import SEGMENT_LENGTH, LinearChainCRF
from linkflow.llm.documents import with_struct_fields
from linkflow.llm.samples import SampleLimits, sample_by_label, sample_texts
from linkflow.llm.tasks import Columns, per_text
from linkflow.llm.texts import (
    ByteClass,
    count_character_classes,
    repeated_ngram_mask,
    find_line_spans,
    find_word_spans,
)

REPEAT_NGRAM_SIZE = 8
EXAMPLE_BATCH_SIZE = 200
SPLICED_LINES = 3

# Lowercase phrases that indicate a legal notice. A match is only a feature with a learned weight, not a hard rule.
BOILERPLATE_MARKERS = (
    "©",
    "all rights reserved",
    "cookie",
    "copyright",
    "license",
    "privacy policy",
    "terms of use",
)

# A training example: one text as a sequence of (line, is_content) pairs.
Example = Sequence[tuple[bytes, bool]]

_INVISIBLE_HTML = re.compile(
    rb"<!--.*?(?:-->|\Z)|<(head|script|style)\b.*?(?:</\1\s*>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_SECTION_TAG = re.compile(
    rb"<(/?)(?:(article|main)|aside|footer|header|nav)\b[^<>]*>", re.IGNORECASE
)
_BLOCK_TAG = re.compile(
    rb"</?(?:br|div|h[1-6]|li|p|section|tr)\b[^<>]*>", re.IGNORECASE
)
_TAG = re.compile(rb"<[^<>]*>")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds on a text's word count, percentage of words in repeated n-grams, and content share."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_content_share: float = 0.5


def examples_from_pages(
    pages: DataFrame, limits: SampleLimits = SampleLimits(500)
) -> list[Example]:
    """Build examples labelled by markup from a bounded sample of pages whose ``html`` has <article> or <main>."""
    pages_with_main = pages.select(col("html").alias("text")).filter(
        col("text").rlike(r"(?i)<(article|main)\b")
    )
    return [label_page_lines(page) for page in sample_texts(pages_with_main, limits)]


def examples_from_labels(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits(1000)
) -> list[Example]:
    """Build examples from a bounded sample of documents. Each line inherits its document's ``label`` (1 is content)."""
    by_label = enumerate(sample_by_label(docs, labels, limits))
    return [
        [(line, bool(label)) for line in text.split(b"\n")]
        for label, texts in by_label
        for text in texts
    ]


def label_page_lines(page: bytes) -> Example:
    """Label lines in <article> or <main> as content, and in <aside>, <footer>, <header> or <nav> as boilerplate."""
    parts, section_stack, lines = (
        _SECTION_TAG.split(_INVISIBLE_HTML.sub(b"", page)),
        [],
        [],
    )
    for closing_slash, content_tag, markup in itertools.batched(parts[1:], 3):
        section_stack = (
            section_stack[:-1] if closing_slash else [*section_stack, bool(content_tag)]
        )
        if section_stack:
            text = html.unescape(
                _TAG.sub(b"", _BLOCK_TAG.sub(b"\n", markup)).decode(errors="replace")
            )
            lines += [
                (line, section_stack[-1])
                for line in text.encode().split(b"\n")
                if line.strip()
            ]
    return lines


def fit_line_labeller(
    examples: Iterable[Example], segment_length: int = SEGMENT_LENGTH
) -> LinearChainCRF:
    """Train the line labeller. Lines must not contain line feeds. With no examples, it labels every line as content."""
    return LinearChainCRF.fit(
        *_build_training_set(examples), piece_length=segment_length
    )


def fit_from_markup_and_labels(
    page_examples: Sequence[Example],
    doc_examples: Sequence[Example],
    segment_length: int = SEGMENT_LENGTH,
) -> LinearChainCRF:
    """Train on both sources: page markup identifies menus and footers, and document labels identify low-quality text.

    A page's main section can also be low quality, so its lines count as content only if a model trained on the
    document labels alone agrees.
    """
    doc_examples, (features, labels, lengths) = _splice_examples(
        doc_examples
    ), _build_training_set(page_examples)
    relabelled = (
        features,
        labels
        & fit_line_labeller(doc_examples).decode(features, lengths_to_offsets(lengths)),
        lengths,
    )
    return LinearChainCRF.fit(
        *map(np.concatenate, zip(relabelled, _build_training_set(doc_examples))),
        piece_length=segment_length,
    )


def apply_quality_rules(
    docs: DataFrame, labeller: LinearChainCRF, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Label the lines of each text and flag whether to keep it. Rows are evaluated independently, with no shuffle.

    Adds these columns:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines``
      (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in 8-grams that occur more than once);
    - ``n_lines`` (non-blank lines), ``boilerplate_lines`` (zero-based line numbers, counting blank lines),
      ``content`` (the text with boilerplate removed) and ``content_share`` (its fraction of ``word_chars``);
    - ``base_failed`` if the text is too short or too repetitive, and ``kept`` if it is neither and has enough content.

    A null, empty or blank text has all counts 0 and is not kept. Lines and n-grams are compared by 64-bit hashes.
    """

    def compute_metrics(texts: list[bytes]) -> Columns:
        stats = _LineStats(texts)
        is_boilerplate = ~labeller.decode(stats.features(), stats.bounds)
        boilerplate_lines = pa.ListArray.from_arrays(
            lengths_to_offsets(stats.per_text(is_boilerplate)),
            stats.numbers[is_boilerplate],
        )
        word_chars = stats.per_text(stats.n_characters)
        return {
            "n_words": stats.per_text(stats.n_words),
            "word_chars": word_chars,
            "n_symbols": stats.per_text(stats.characters[:, ByteClass.SYMBOL]),
            "n_dup_lines": stats.per_text(stats.is_duplicate),
            "n_repeat_words": stats.per_text(stats.n_repeat_words),
            "n_lines": np.diff(stats.bounds),
            "boilerplate_lines": boilerplate_lines,
            "content": [
                _remove_lines(text, set(dropped))
                for text, dropped in zip(texts, boilerplate_lines.to_pylist())
            ],
            "content_share": stats.per_text(stats.n_characters * ~is_boilerplate)
            / np.maximum(word_chars, 1),
        }

    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "n_lines long, boilerplate_lines array<int>, content string, content_share double"
    )
    n_words = col("n_words")
    failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return with_struct_fields(
        docs, per_text(docs.sparkSession, compute_metrics, schema)
    ).withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (col("content_share") >= rules.min_content_share),
        }
    )


class _LineStats:
    """Statistics for each non-blank line in a batch of texts."""

    def __init__(self, texts: Sequence[bytes]):
        words = find_word_spans(texts)
        lines = find_line_spans(texts)
        word_offsets = np.append(
            np.searchsorted(words.starts, lines.starts), len(words)
        )
        non_blank = np.flatnonzero(np.diff(word_offsets))
        self.bounds = np.searchsorted(non_blank, lines.bounds)
        self.numbers = non_blank - lines.bounds[lines.owners[non_blank]]
        self.characters = count_character_classes(lines)[non_blank]
        self.n_characters = self.characters.sum(axis=1)
        self.is_duplicate = repeated(lines.hashes, lines.owners)[non_blank]

        self.n_words = np.diff(word_offsets)[non_blank]
        repeats_previous_word = words.hashes == np.roll(words.hashes, 1)
        repeats_previous_word[word_offsets[non_blank]] = False
        self.n_stutters = segment_sums(repeats_previous_word, word_offsets)[non_blank]
        self.n_repeat_words = segment_sums(
            repeated_ngram_mask(words, REPEAT_NGRAM_SIZE), word_offsets
        )[non_blank]
        self.ends_sentence = np.isin(
            words.bytes_at(words.ends[word_offsets[non_blank + 1] - 1] - 1),
            list(b'.!?"'),
        )

        lowercased = lines.joined.lower()
        marker_offsets = [
            match.start()
            for marker in BOILERPLATE_MARKERS
            for match in re.finditer(re.escape(marker.encode()), lowercased)
        ]
        self.has_notice = np.isin(
            non_blank, np.searchsorted(lines.ends, marker_offsets)
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return segment_sums(values, self.bounds)

    def features(self) -> np.ndarray:
        """Return one feature row per line. Most features are binary, since what matters is whether a value is unusual."""
        byte_classes = [
            ByteClass.UPPER,
            ByteClass.DIGIT,
            ByteClass.SYMBOL,
            ByteClass.STOP,
            ByteClass.OTHER,
        ]
        counts_per_word = self.characters[:, byte_classes] / self.n_words[:, None]
        return np.column_stack(
            [
                np.ones(len(self.n_words)),
                *(self.n_words <= max_words for max_words in (1, 3, 8, 16, 40)),
                *(counts_per_word > threshold for threshold in (0.25, 0.5, 1.5)),
                self.n_characters > 20 * self.n_words,
                self.ends_sentence,
                self.has_notice,
                self.is_duplicate,
                self.n_stutters / self.n_words,
                self.n_repeat_words / self.n_words,
            ]
        )


def _splice_examples(examples: Sequence[Example]) -> list[Example]:
    """Shuffle short chunks of lines into new examples, so the model does not learn that a text has only one label."""
    chunks = [
        chunk
        for example in examples
        for chunk in itertools.batched(example, SPLICED_LINES)
    ]
    random.Random(0).shuffle(chunks)
    return [
        [line for chunk in batch for line in chunk]
        for batch in itertools.batched(chunks, SPLICED_LINES)
    ]


def _build_training_set(
    examples: Iterable[Example],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and labels of the non-blank lines, and the number of such lines per example."""
    examples = [
        [(line, is_content) for line, is_content in example if line.strip()]
        for example in examples
    ]
    texts = [b"\n".join(line for line, _ in example) for example in examples]
    feature_batches = [
        _LineStats(texts[start : start + EXAMPLE_BATCH_SIZE]).features()
        for start in range(0, len(texts) + 1, EXAMPLE_BATCH_SIZE)
    ]
    labels = np.array(
        [is_content for example in examples for _, is_content in example], int
    )
    return (
        np.vstack(feature_batches),
        labels,
        np.array([len(example) for example in examples], int),
    )


def _remove_lines(text: bytes, line_numbers: set[int]) -> str:
    if line_numbers:
        text = b"\n".join(
            line
            for line_number, line in enumerate(text.split(b"\n"))
            if line_number not in line_numbers
        )
    return text.decode(errors="replace")
