"""Toxic document detection using a recurrent network that scores every sliding window of each text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from linkflow.llm.samples import SampleLimits, sample_by_label
from linkflow.llm.tasks import per_text
from linkflow.llm.toxicity_network import ToxicityNetwork, ToxicitySettings

DEFAULT_THRESHOLD = 0.5


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SampleLimits(),
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityNetwork:
    """Train on the documents that have a row in ``labels`` (``doc_id`` and ``label``, where 1 means toxic).

    ``sample_limits`` caps the sample of full texts per class, which also bounds the model size. Texts are
    deduplicated, and null labels or ids are ignored. If either class is missing, the model flags nothing as toxic.
    """
    return ToxicityNetwork.fit(*sample_by_label(docs, labels, sample_limits), settings)


def score_toxicity(docs: DataFrame, network: ToxicityNetwork) -> DataFrame:
    """Add ``score``, the highest toxicity probability of any window, and ``predicted``, 1 if ``score >= 0.5``.

    Rows are scored independently, with no shuffle. Null texts and texts without words score 0.
    """
    scored_df = docs.withColumn("score", _build_score_column(docs, network))
    return scored_df.withColumn(
        "predicted", (col("score") >= DEFAULT_THRESHOLD).cast("int")
    )


def drop_toxic(
    docs: DataFrame, network: ToxicityNetwork, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return docs.filter(_build_score_column(docs, network) < threshold)


def _build_score_column(docs: DataFrame, network: ToxicityNetwork) -> Column:
    broadcast_network = docs.sparkSession.sparkContext.broadcast(network)
    return per_text(
        docs.sparkSession,
        lambda texts: {"score": broadcast_network.value.scores(texts)},
        "score double",
    )["score"]
