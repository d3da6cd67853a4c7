"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkflow.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from linkflow.sources.tables import Table
from tests.support import create_arrow_table, create_df

DOCS_SCHEMA = "doc_id long, text string"
LABELS_SCHEMA = "doc_id long, label int"
SYLLABLES = ("ba", "de", "fi", "go", "lu", "ma", "né", "po", "ri", "sa", "tu", "vo")

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "doc",
        "digest",
        "added",
        "cut",
        "start",
        "end",
        "length",
        "words",
        "hash",
        "fingerprint",
        "root",
    ),
    *(
        "label",
        "count",
        "lot",
        "given",
        "updated",
        "address",
        "at",
        "_salt",
        "_value",
        "_slice",
        "a.b",
        "two words",
    ),
)


def generate_words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed: object, word_count: int) -> str:
    return " ".join(generate_words(seed, word_count))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents covering nulls, duplicate IDs and rows, blank and very long texts, and unusual characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "One"),
        (5, "ÉCOLE École x \x1c y z 漢字 😀 \x00 a\x00 a <|endoftext|>"),
        (6, generate_text("repeated row", 70)),
        (6, generate_text("repeated row", 70)),
        (7, generate_text("same id", 60)),
        (7, generate_text("other text", 60)),
        (None, generate_text("no id", 55)),
        (None, None),
        (-8, "x" * 1_200_000),
        (9, "\n".join(generate_text(line, 40) for line in range(500))),
        (2**62, "la " * 300),
    ]


def create_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, DOCS_SCHEMA)


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with internal columns, each with its own name as its value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_names))
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_corpus(data_dir: Path, tables: dict[Table, list[tuple]]) -> str:
    """Write ``tables`` to ``data_dir`` and return its path. All other corpus tables are written empty."""
    for table in {DOCUMENTS, LABELS, BENCHMARK, PAGES, EMBEDDINGS, *tables}:
        pq.write_table(
            create_arrow_table(tables.get(table, []), table.schema),
            table.path_in(str(data_dir)),
        )
    return str(data_dir)
