"""Point-in-time filtering of crawled pages against URL lists as of fetch time, using only built-in expressions.

A list is a changelog of timestamped entries (``list_name``, ``pattern``, ``action``, ``effective_at``,
``expires_at``). A pattern is a host, which also matches its subdomains, optionally followed by complete path segments.
The action is ``block``, ``allow`` (an exception within that list) or ``remove``, which deletes the pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    least,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring_index,
    timestamp_micros,
    trim,
    unhex,
    unix_micros,
    when,
)

from linkflow.llm.documents import unpack
from linkflow.plans.ordered import with_last_non_null
from linkflow.plans.scratch import stage, stage_and_measure, stage_result
from linkflow.plans.skew import skew_aware_join

# In ascending order of precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

# Matches an optional scheme and user, the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
_NO_EXPIRY = 2**63 - 1

# DuckDB equivalent of :func:`screen_captures`, over the ``captures`` and ``url_lists`` tables.
SCREENED_CAPTURES_SQL = f"""
WITH parts AS (
    SELECT url, list_filter(string_split(lower(regexp_extract(url, '{_URL_PATTERN}', 1)), '.'), lambda x: x <> '') AS labels,
           list_filter(string_split(regexp_extract(url, '{_URL_PATTERN}', 2), '/'), lambda x: x <> '') AS segments
    FROM (SELECT url FROM captures UNION SELECT pattern FROM url_lists)
), entries AS (
    SELECT coalesce(list_name, '') AS list_name, labels, segments, lower(trim(action)) AS action,
           effective_at AS valid_from, expires_at
    FROM url_lists JOIN parts ON url = pattern
), winners AS (
    SELECT * FROM entries
    WHERE len(labels) > 0 AND valid_from IS NOT NULL AND action IN {ACTIONS}
    QUALIFY row_number() OVER (
        PARTITION BY list_name, labels, segments, valid_from
        ORDER BY list_position({list(ACTIONS)}, action) DESC, expires_at DESC NULLS FIRST) = 1
), intervals AS (
    SELECT *, least(expires_at, lead(valid_from) OVER successive) AS valid_to FROM winners
    WINDOW successive AS (PARTITION BY list_name, labels, segments ORDER BY valid_from)
), by_list AS (
    SELECT url, fetched_at, i.*, [len(i.labels), len(i.segments)] AS depth
    FROM captures JOIN parts p USING (url) JOIN intervals i
      ON p.labels[-len(i.labels):] = i.labels AND p.segments[:len(i.segments)] = i.segments
    WHERE action <> 'remove' AND valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)
    QUALIFY row_number() OVER (PARTITION BY url, fetched_at, list_name ORDER BY depth DESC) = 1
), deciding AS (
    SELECT *, array_to_string(labels, '.') || rtrim('/' || array_to_string(segments, '/'), '/') AS rule FROM by_list
    QUALIFY row_number() OVER (
        PARTITION BY url, fetched_at ORDER BY action = 'block' DESC, depth DESC, list_name DESC) = 1
)
SELECT c.*, coalesce(action = 'block', false) AS blocked, list_name, rule, action, valid_from, valid_to
FROM captures c LEFT JOIN deciding USING (url, fetched_at)
"""


def compute_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each entry's validity interval: ``list_name``, ``rule``, ``action``, ``valid_from`` and ``valid_to``.

    ``rule`` is the normalized pattern. An entry is valid from ``effective_at`` (inclusive) until its ``expires_at`` or
    the next entry for the same rule and list (exclusive); ``valid_to`` is null if neither exists. Entries with the
    same timestamp are deduplicated by action (block over allow over remove), then by latest expiry. Entries without
    a host, a timestamp or a known action are ignored, and a null list name is treated as "".
    """
    action = lower(trim("action"))
    normalized_df = entries.select(
        coalesce("list_name", lit("")).alias("list_name"),
        _format_rule(*_split_host_and_path("pattern")).alias("rule"),
        unix_micros(col("effective_at").cast("timestamp")).alias("start"),
        array_position(lit(list(ACTIONS)), action).alias("strictness"),
        coalesce(
            unix_micros(col("expires_at").cast("timestamp")), lit(_NO_EXPIRY)
        ).alias("expiry"),
        action.alias("action"),
    )
    deduplicated_df = stage(
        normalized_df.filter(
            col("rule").rlike("^[^/]")
            & col("start").isNotNull()
            & (col("strictness") > 0)
        )
        .groupBy("list_name", "rule", "start")
        .agg(F.max(struct("strictness", "expiry", "action")).alias("entry"))
        .withColumn("backwards", -col("start"))
    )
    end = least("entry.expiry", "next_start")
    return (
        with_last_non_null(
            deduplicated_df,
            ["list_name", "rule"],
            ["backwards"],
            col("start"),
            "next_start",
            all_hot=True,
        )
        .filter((col("entry.action") != "remove") & (col("start") < end))
        .select(
            "list_name",
            "rule",
            "entry.action",
            timestamp_micros("start").alias("valid_from"),
            timestamp_micros(nullif(end, lit(_NO_EXPIRY))).alias("valid_to"),
        )
    )


def screen_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Evaluate each capture (``url``, ``fetched_at``) against the entries that were valid at fetch time.

    Within a list, the most specific rule applies: longest host first, then longest path. A capture is ``blocked`` if
    any list blocks it. The deciding rule's ``list_name``, ``rule``, ``action``, ``valid_from`` and ``valid_to`` are
    also added, and are null if no rule matched, e.g. for a null URL or timestamp. Only paths are case-sensitive.
    Schemes, ports, query strings and fragments are ignored. Returns one row per input row.
    """
    keyed_df = captures.select(
        struct("*").alias("row"),
        unhex(sha2(coalesce("url", lit("")), 256)).alias("address"),
        coalesce(
            unix_micros(col("fetched_at").cast("timestamp")), lit(-_NO_EXPIRY)
        ).alias("at"),
    )
    verdicts_df = stage_result(
        captures.sparkSession,
        lambda: _verdicts(keyed_df.select("address", "at", "row.url"), entries),
    )
    joined_df = skew_aware_join(
        keyed_df, verdicts_df, ["address", "at"], "left", spread_by=None
    )
    return unpack(
        joined_df.select(
            "row",
            col("verdict.action").eqNullSafe("block").alias("blocked"),
            "verdict.*",
        )
    )


def _verdicts(captures: DataFrame, entries: DataFrame) -> DataFrame:
    n_labels = size(split(substring_index("rule", "/", 1), r"\."))
    n_segments = regexp_count("rule", lit("/"))
    intervals_df, max_depths = stage_and_measure(
        compute_validity_intervals(entries),
        labels=F.max(n_labels),
        segments=F.max(n_segments),
    )
    candidates_df = _expand_candidate_rules(
        captures, max_depths["labels"] or 0, max_depths["segments"] or 0
    )
    rule_lists_df = stage(intervals_df.select("rule", "list_name").distinct())
    matched_df = skew_aware_join(
        candidates_df, rule_lists_df, "rule", spread_by=["address", "at"]
    )

    # As-of join: for each list and rule, match a capture to the latest interval starting at or before its fetch time.
    interval_starts_df = intervals_df.select(
        "list_name",
        "rule",
        unix_micros("valid_from").alias("at"),
        struct(*intervals_df.columns).alias("interval"),
    )
    timeline_df = stage(
        interval_starts_df.unionByName(matched_df, allowMissingColumns=True)
    )
    as_of_df = with_last_non_null(
        timeline_df,
        ["list_name", "rule"],
        ["at", "address"],
        col("interval"),
        "verdict",
        all_hot=True,
    )
    end = coalesce(unix_micros("verdict.valid_to"), lit(_NO_EXPIRY))
    active_df = as_of_df.dropna(subset=["address", "verdict"]).filter(col("at") < end)

    most_specific_df = active_df.groupBy("address", "at", "list_name").agg(
        F.max(struct(n_labels, n_segments, "verdict")).alias("best")
    )
    strictest = F.max(struct(col("best.verdict.action") == "block", "best"))
    return most_specific_df.groupBy("address", "at").agg(
        strictest["best"]["verdict"].alias("verdict")
    )


def _expand_candidate_rules(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each capture into every rule that could match it, up to the maximum rule depth in any list."""
    labels, segments = _split_host_and_path("url")
    parsed_df = captures.select(
        "address", "at", labels.alias("labels"), segments.alias("segments")
    )

    def explode_depths(col_name: str, min_depth: int, max_depth: int) -> Column:
        capped_depth = least(size(col_name), lit(max_depth))
        return explode(
            when(capped_depth >= min_depth, sequence(lit(min_depth), capped_depth))
        )

    host = F.slice("labels", -col("n_labels"), "n_labels")
    path = F.slice("segments", 1, "n_segments")
    return (
        parsed_df.withColumn("n_labels", explode_depths("labels", 1, max_labels))
        .withColumn("n_segments", explode_depths("segments", 0, max_segments))
        .select("address", "at", _format_rule(host, path).alias("rule"))
    )


def _split_host_and_path(url_col: str) -> tuple[Column, Column]:
    host = lower(regexp_extract(url_col, _URL_PATTERN, 1))
    path = regexp_extract(url_col, _URL_PATTERN, 2)
    return array_remove(split(host, r"\."), ""), array_remove(split(path, "/"), "")


def _format_rule(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)
