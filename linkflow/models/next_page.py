"""Predict which files a visitor will request next, for prefetching.

The model is a Markov chain with a prior. A candidate's score is its observed transition count plus pseudocounts
based on the page's links and on site-wide popularity. The prior dominates for rarely visited pages, and the
observed counts dominate for high-traffic pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, desc, explode, lit, when

from linkflow.functions.numbers import coalesce_zero, safe_divide
from linkflow.functions.times import to_utc_date
from linkflow.operators.sessions import count_file_links
from linkflow.plans.ordered import top_k_per_group
from linkflow.plans.scratch import stage, stage_and_measure
from linkflow.plans.skew import skew_aware_join


def is_before_holdout(requests: DataFrame, days: int = 7) -> Column:
    """Return a predicate for rows whose ``ts`` precedes the holdout period, the last ``days`` UTC days of ``requests``."""
    last_day = requests.agg(to_utc_date(F.max("ts"))).first()[0]
    return to_utc_date("ts") <= date_sub(lit(last_day).cast("date"), days)


def suggest_next_files(
    transitions: DataFrame, links: DataFrame, k: int = 3, prior_weight: float = 10.0
) -> DataFrame:
    """Return the top ``k`` ``next_file`` values, with ``place`` and ``score``, for each ``from_file`` in ``transitions``.

    ``links`` holds the links between stored pages. ``prior_weight`` is the total pseudocount. It is split between
    links and popularity according to the observed fraction of transitions that followed a link.
    """
    transition_counts = transitions.groupBy("from_file", "to_file").agg(
        count("*").alias("moves")
    )
    edges, totals = stage_and_measure(
        transition_counts.join(
            count_file_links(links), ["from_file", "to_file"], "full"
        ).fillna(0, ["moves", "links"]),
        moves=coalesce_zero(F.sum("moves")),
        followed=safe_divide(
            F.sum(when(col("links") > 0, col("moves"))), F.sum("moves")
        ),
    )
    sources = edges.groupBy("from_file").agg(
        F.sum("moves").alias("leaving"), F.sum("links").alias("out_links")
    )
    sources = stage(sources.filter(col("leaving") > 0))
    popularity = edges.groupBy("to_file").agg(
        safe_divide(F.sum("moves"), lit(totals["moves"])).alias("popularity")
    )

    # A candidate with no transition or link from the source is scored by popularity alone, so only the top few can rank.
    popular_files = [
        row.to_file
        for row in popularity.orderBy(desc("popularity"), "to_file").take(k + 1)
    ]
    fallback = sources.select(
        "from_file", explode(lit(popular_files).cast("array<string>")).alias("to_file")
    )
    candidates = edges.join(fallback, ["from_file", "to_file"], "full").filter(
        col("from_file") != col("to_file")
    )
    candidates = stage(candidates.fillna(0, ["moves", "links"]))
    enriched = skew_aware_join(candidates, sources, "from_file", spread_by=["to_file"])
    enriched = skew_aware_join(
        enriched, popularity, "to_file", spread_by=["from_file"], keys_like=candidates
    )

    prior = totals["followed"] * safe_divide("links", "out_links") + (
        1 - totals["followed"]
    ) * col("popularity")
    scored = enriched.withColumn("score", col("moves") + prior_weight * prior)
    top_candidates = top_k_per_group(
        scored, ["from_file"], [desc("score"), desc("popularity"), "to_file"], k
    )
    return top_candidates.select(
        "from_file", "place", col("to_file").alias("next_file"), "score"
    )
