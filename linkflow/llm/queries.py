"""The corpus operators with their production settings, each a function of ``(spark, data_dir)``.

The data directory contains the tables of :mod:`linkflow.llm.tables` as ``NAME.parquet``. Queries that train a model
exclude one fold of the documents from training and flag it as ``held_out``, so the model can be evaluated on it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, broadcast, col, crc32, lit, sha2, size

from linkflow.llm import (
    decontamination,
    language_model,
    packing,
    quality_rules,
    sharding,
    simhash,
)
from linkflow.llm.centroids import cluster_vectors, checked_sum
from linkflow.llm.collocations import mine_collocations
from linkflow.llm.documents import in_fold, text_bytes
from linkflow.llm.quality_classifier import fit_quality_model, score_quality
from linkflow.llm.sentence_pieces import encode_documents
from linkflow.llm.tables import (
    BENCHMARK,
    CAPTURES,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
    URL_LISTS,
)
from linkflow.llm.toxicity import fit_toxicity_model, score_toxicity
from linkflow.llm.url_lists import screen_captures

TOKENIZER_NAME = "byte_bpe_50k.json"
END_ID = 1
PIECE_MODEL_NAME = "piece_bpe_32k.model"

# The held-out fold of each model, as (fold index, number of folds).
LANGUAGE_FOLD = (0, 10)
QUALITY_FOLD = (1, 3)
TOXICITY_FOLD = (0, 5)


def screened_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each crawl capture against the URL list entries in effect at its fetch time."""
    return screen_captures(
        CAPTURES.load(spark, data_dir), URL_LISTS.load(spark, data_dir)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log10 probability of each text under a recurrent language model and under a unigram baseline."""
    return language_model.score_documents(
        _load_texts(spark, data_dir), in_fold(*LANGUAGE_FOLD)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that each text is labelled high quality."""
    docs = _load_texts(spark, data_dir)
    held_out = in_fold(*QUALITY_FOLD)
    model = fit_quality_model(
        docs, load_training_labels(spark, data_dir, "quality", QUALITY_FOLD)
    )
    return _select_predictions(score_quality(docs, model), held_out)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    return simhash.find_near_duplicate_groups(
        _load_texts(spark, data_dir), shingle_words=3, max_distance=2
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's counts, boilerplate lines and filter result. The labeller trains on page markup and labels."""
    docs = _load_texts(spark, data_dir)
    labels = load_training_labels(spark, data_dir, "quality", QUALITY_FOLD)
    page_examples = quality_rules.examples_from_pages(PAGES.load(spark, data_dir))
    labeller = quality_rules.fit_from_markup_and_labels(
        page_examples, quality_rules.examples_from_labels(docs, labels)
    )
    return quality_rules.apply_quality_rules(docs, labeller).drop("text", "content")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's toxicity from 0 to 1. Training is class-balanced, so scores are not calibrated probabilities."""
    docs = _load_texts(spark, data_dir)
    held_out = in_fold(*TOXICITY_FOLD)
    model = fit_toxicity_model(
        docs, load_training_labels(spark, data_dir, "toxic", TOXICITY_FOLD)
    )
    return _select_predictions(score_toxicity(docs, model), held_out)


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards. The strategy (``law``) balances bytes, so shards do not grow."""
    sharded = sharding.assign_shards(_load_texts(spark, data_dir), n_shards=16)
    return sharding.assign_slots(
        sharded.withColumn("text_crc32", crc32(text_bytes())).drop("text")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that contain a benchmark item, and report the position of the match."""
    return decontamination.flag_contamination(
        _load_texts(spark, data_dir), BENCHMARK.load(spark, data_dir)
    ).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2048-token sequences."""
    return packing.assign_pieces_to_sequences(
        build_tokenized_pieces(_load_texts(spark, data_dir)).drop("ids")
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 2000 strongest collocations of two to five words that occur at least 100 times."""
    return mine_collocations(DOCUMENTS.load(spark, data_dir))


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each text's SentencePiece token count, with checksums of the token ids and of the decoded text."""
    model_path = _resolve_tokenizer_path(PIECE_MODEL_NAME, tokenizer_dir)
    return encode_documents(
        _load_texts(spark, data_dir), model_path, with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's k-means cluster (k=16, three iterations), with distances and a centroid checksum."""
    clustering = cluster_vectors(EMBEDDINGS.load(spark, data_dir))
    cluster_stats = clustering.clusters.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        lit(clustering.clusters.agg(checked_sum("inertia")).first()[0])
        .cast("long")
        .alias("inertia"),
        sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    joined = clustering.assignments.join(broadcast(cluster_stats), "cluster")
    return joined.select(*clustering.assignments.columns, *cluster_stats.columns[1:])


def build_tokenized_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split ``docs`` into pieces with token ``ids`` and their checksum. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    pieces = packing.split_into_pieces(
        docs, _resolve_tokenizer_path(TOKENIZER_NAME, tokenizer_dir), END_ID
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def load_training_labels(
    spark: SparkSession,
    data_dir: str,
    label_column: str,
    held_out_fold: tuple[int, int],
) -> DataFrame:
    """Load ``label_column`` from the labels table as ``label``, excluding the held-out fold."""
    return (
        LABELS.load(spark, data_dir)
        .filter(~in_fold(*held_out_fold))
        .select("doc_id", col(label_column).alias("label"))
    )


def _resolve_tokenizer_path(file_name: str, tokenizer_dir: str | None) -> str:
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{file_name}"


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return DOCUMENTS.load(spark, data_dir).select("doc_id", "text")


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
