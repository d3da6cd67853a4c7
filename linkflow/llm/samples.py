"""Training data helpers: join documents to their labels and collect bounded samples of whole texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length

from linkflow.llm.documents import text_bytes, text_digest
from linkflow.plans.scratch import scratch_scope, stage
from linkflow.plans.skew import skew_aware_join


def join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join ``df`` on ``doc_id`` to the rows with a ``label`` of 0 or 1. Conflicting labels resolve to 1."""
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    return skew_aware_join(
        df.filter(col("doc_id").isNotNull()), valid_labels, "doc_id", spread_by=None
    )


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of texts and total bytes to sample for one class of a training set."""

    texts: int = 2000
    total_bytes: int = 12 * 1024 * 1024


def sample_texts(docs: DataFrame, limits: SampleLimits) -> list[bytes]:
    """Sample distinct whole texts by hash, so the result does not depend on partitioning or row order."""
    return _collect_sampled_texts(
        docs, [_sample_digests(docs.select(*_digest_and_size_columns()), limits)]
    )[0]


def sample_by_label(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> list[list[bytes]]:
    """Like :func:`sample_texts`, but stratified by label: return one sample for label 0 and one for label 1."""
    with scratch_scope(docs.sparkSession):
        text_sizes = stage(
            join_labels(docs.select("doc_id", *_digest_and_size_columns()), labels)
        )
        return _collect_sampled_texts(
            docs,
            [
                _sample_digests(text_sizes.filter(col("label") == label), limits)
                for label in (0, 1)
            ],
        )


def _digest_and_size_columns() -> list[Column]:
    return [text_digest(), length(text_bytes()).alias("bytes")]


def _sample_digests(text_sizes: DataFrame, limits: SampleLimits) -> list[int]:
    digests, remaining_bytes = [], limits.total_bytes
    for digest, n_bytes in (
        text_sizes.select("digest", "bytes")
        .distinct()
        .orderBy("digest")
        .limit(limits.texts)
        .collect()
    ):
        if n_bytes <= remaining_bytes:
            digests.append(digest)
            remaining_bytes -= n_bytes
    return digests


def _collect_sampled_texts(
    docs: DataFrame, samples: Sequence[list[int]]
) -> list[list[bytes]]:
    digests = pa.array([digest for sample in samples for digest in sample], pa.int64())
    digests_df = broadcast(
        docs.sparkSession.createDataFrame(pa.table({"digest": digests}))
    )
    sampled_df = docs.select(text_digest(), text_bytes().alias("text")).join(
        digests_df, "digest", "semi"
    )
    text_by_digest = dict(sampled_df.distinct().collect())
    return [[bytes(text_by_digest[digest]) for digest in sample] for sample in samples]
