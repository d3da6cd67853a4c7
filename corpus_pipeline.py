"""Pipeline from raw documents to packed training sequences, built from five :mod:`linkflow.llm` stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with the labels and the benchmark.
All stages but the last preserve the input columns. Edge cases follow the package conventions: null text is treated
as empty, empty input produces empty output, and extra columns pass through unchanged.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from linkflow.llm import decontamination, packing, passages, queries, simhash, toxicity
from linkflow.llm.tables import BENCHMARK, DOCUMENTS
from linkflow.plans.scratch import (
    zstd_compression,
    release_staged,
    eager_shuffle_cleanup,
    stage_result,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop those scoring 0.5 or more. Empty texts are kept."""
    labels = queries.load_training_labels(spark, sf_dir, "toxic", queries.TOXICITY_FOLD)
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity_model(docs, labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group. Exact duplicates form one group, as do texts with no words."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document, update ``n_chars``, and drop documents that lose all their words."""
    deduped_df = passages.remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").alias("given"))
    )
    is_modified = col("removed_words") > 0
    updated_row = col("given").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", when(is_modified, length("text")).otherwise(col("given.n_chars"))
        )
    filtered_df = deduped_df.filter(
        ~is_modified | (col("removed_words") < col("n_words"))
    )
    return filtered_df.select(updated_row.alias("updated")).select("updated.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, BENCHMARK.load(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece, with its token ``ids``, a position in a 2048-token sequence.

    :func:`linkflow.llm.packing.build_sequences` converts the result to one padded row per sequence.
    """
    return packing.assign_pieces_to_sequences(queries.build_tokenized_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = DOCUMENTS.load(spark, sf_dir)
    previous_dfs = []
    with eager_shuffle_cleanup(spark), zstd_compression(spark):
        for _, stage_fn in STAGES:
            docs = stage_result(spark, partial(stage_fn, spark, docs, sf_dir))
            release_staged(*previous_dfs)
            previous_dfs = [docs]
    return docs
