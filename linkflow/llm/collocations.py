"""Collocation mining: find phrases whose parts co-occur far more often than expected by chance."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from linkflow.functions.numbers import draw
from linkflow.llm.phrase_counts import CountingLimits, count_phrases
from linkflow.plans.ordered import top_k_per_group
from linkflow.plans.scratch import stage
from linkflow.plans.sizes import choose_partition_count
from linkflow.plans.skew import skew_aware_join

# DuckDB SQL equivalent of :func:`mine_collocations` on the ``documents`` table with the default rules.
COLLOCATIONS_SQL = r"""
WITH lowered AS (
    SELECT lang, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
),
pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM (SELECT lang, unnest(regexp_split_to_array(text, '[.,;:!?\n-\r]')) AS piece FROM lowered)
),
counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest([words[i + 1 : i + size] FOR i IN range(len(words) - size + 1)]) AS words
          FROM pieces, range(1, 6) sizes(size))
    GROUP BY lang, words
),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang),
candidates AS MATERIALIZED (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a FROM counts WHERE len(words) > 1 AND f >= 100
),
scored AS (
    SELECT c.lang, phrase, a, head.f AS l, rest.f AS r, n,
           (1000 * a::HUGEINT * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM candidates c JOIN totals USING (lang) JOIN range(1, 5) cuts(k) ON k < len(c.words)
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    WHERE NOT EXISTS (
        FROM candidates longer WHERE longer.lang = c.lang AND longer.a >= c.a AND longer.phrase <> c.phrase
        AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' ')
    )
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""


@dataclass(frozen=True)
class CollocationRules:
    """Thresholds for selecting the ``top`` collocations per language.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. A candidate is dropped as a
    fragment if a single longer candidate accounts for at least ``nested_percent`` percent of its occurrences.
    """

    min_count: int = 100
    max_words: int = 5
    nested_percent: int = 100
    top: int = 2000


def mine_collocations(
    docs: DataFrame,
    rules: CollocationRules = CollocationRules(),
    limits: CountingLimits = CountingLimits(),
) -> DataFrame:
    """Return the top collocations per ``lang`` in ``docs``. See :func:`rank_collocations` for the output columns.

    A null language is treated as ``und``, and null or empty text has no words. Texts are not truncated, and duplicate
    rows are each counted. Other columns are ignored, and empty input gives an empty result.
    """
    return rank_collocations(
        count_phrases(docs, rules.min_count, rules.max_words, limits), rules
    )


def rank_collocations(
    counts: DataFrame, rules: CollocationRules = CollocationRules()
) -> DataFrame:
    """Score the materialized output of :func:`~linkflow.llm.phrase_counts.count_phrases` and rank it per ``lang``.

    A ``phrase`` occurs ``a`` times among ``n`` words. For each two-way split, the left and right parts occur ``l`` and
    ``r`` times, giving the ``score`` floor(1000 a n / (l r)) in exact arithmetic. The lowest-scoring split is used,
    with ties going to the earliest. ``rank`` starts at 1 and orders by score descending, then ``a`` descending, then
    phrase in byte order.
    """
    n_words = size("words")
    frequencies = stage(counts.select("lang", _part(1, n_words).alias("part"), "count"))
    candidates = _drop_fragments(
        counts.filter((n_words > 1) & (col("count") >= rules.min_count)), rules
    )

    k = col("k")
    split_parts = posexplode(array(_part(1, k), _part(k + 1, n_words))).alias(
        "side", "part"
    )
    splits = candidates.withColumn("k", explode(sequence(lit(1), n_words - 1)))
    parts = stage(splits.select("lang", "phrase", "a", "n", "k", split_parts))
    side_counts = (
        F.max(when(col("side") == side, col("count"))).alias(name)
        for side, name in enumerate("lr")
    )
    with_counts = skew_aware_join(
        parts, frequencies, ["lang", "part"], spread_by=["phrase"]
    ).repartition("lang", "phrase")
    split_counts = with_counts.groupBy("lang", "phrase", "a", "n", "k").agg(
        *side_counts
    )

    score = expr(
        "(1000 * CAST(a AS DECIMAL(38)) * n) div (CAST(l AS DECIMAL(38)) * r)"
    ).alias("score")
    min_splits = split_counts.groupBy("lang", "phrase", "a", "n").agg(
        F.min(struct(score, "k", "l", "r")).alias("cut")
    )
    scored = min_splits.select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )

    # Spark only pushes a rank limit below a window for small k, so first take the top k per salted bucket.
    order = [desc("score"), desc("a"), "phrase"]
    salted = scored.withColumn("heat", draw(choose_partition_count(counts), "phrase"))
    ranked = top_k_per_group(
        top_k_per_group(salted, ["lang", "heat"], order, rules.top),
        ["lang"],
        order,
        rules.top,
    )
    return ranked.select(
        "lang", col("place").cast("long").alias("rank"), *scored.columns[1:]
    )


def _part(start: Column | int, length: Column) -> Column:
    return array_join(F.slice("words", start, length), " ")


def _drop_fragments(candidates: DataFrame, rules: CollocationRules) -> DataFrame:
    """Drop candidates that are fragments of a longer candidate.

    A phrase is never more frequent than its subphrases, so only candidates one word longer need to be checked.
    """
    n_words = size("words")
    subphrase = explode(array(_part(1, n_words - 1), _part(2, n_words))).alias("phrase")
    extensions = candidates.filter(n_words > 2).select("lang", subphrase, "count")
    max_extension_counts = extensions.groupBy("lang", "phrase").agg(
        F.max("count").alias("longer")
    )
    phrases = candidates.select(
        "lang", _part(1, n_words).alias("phrase"), "words", col("count").alias("a"), "n"
    )
    joined = phrases.join(
        max_extension_counts.hint("merge"), ["lang", "phrase"], "left"
    )
    return joined.filter(
        col("longer").isNull() | (100 * col("longer") < rules.nested_percent * col("a"))
    )
