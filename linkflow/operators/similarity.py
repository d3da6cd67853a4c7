"""Exact neighbourhood similarity between pages, avoiding the all-pairs blowup around high-degree pages."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from linkflow.functions.numbers import draw, floor_div, coalesce_zero, safe_divide
from linkflow.operators.graph import LinkGraph, with_endpoint_labels, reverse_links
from linkflow.plans.blocks import PARCELS, opened, post
from linkflow.plans.ordered import with_running_total, top_k_per_group
from linkflow.plans.scratch import stage, stage_and_measure
from linkflow.plans.sizes import is_small, choose_partition_count
from linkflow.plans.skew import skew_aware_join

# Source pages with up to this many targets form the base tier; each further tier raises the limit by a factor of 4.
MAX_BASE_TIER_TARGETS = 512
# Approximate block size for comparing the targets of a hub (such as a site map), and the number of queries per batch.
TARGETS_PER_BLOCK = 8192
QUERY_BATCH_SIZE = 128
# Pairs from base-tier adjacency lists are counted in blocks of about PAIRS_PER_BLOCK. A page that appears in more than
# LISTS_PER_ASKER lists is a hot key, so its pairs are counted with a distributed aggregation instead.
PAIRS_PER_BLOCK = 2**21
LISTS_PER_ASKER = 2**13
# Pages with identical link sets are expanded into pairs in blocks of about this many pages.
COPIES_PER_BLOCK = 256

_SET_HASHES = ("hash_1", "hash_2")


def link_triangles(graph: LinkGraph) -> DataFrame:
    """Return each page's number of ``neighbours`` and ``triangles``, and its local ``clustering`` coefficient.

    Every edge is oriented from its lower-degree to its higher-degree endpoint (Schank and Wagner, 2005). No
    adjacency list then exceeds ``sqrt(2 * edges)`` entries, and that of the highest-degree page is empty.
    """
    edges = stage(graph.neighbour_pairs())
    degrees = stage(
        edges.select(explode(array("src", "dst")).alias("page_id"))
        .groupBy("page_id")
        .count()
    )
    src_first = col("src_label") <= col("dst_label")
    oriented_edges = stage(
        with_endpoint_labels(edges, degrees).select(
            when(src_first, col("src")).otherwise(col("dst")).alias("src"),
            when(src_first, col("dst")).otherwise(col("src")).alias("dst"),
        )
    )
    adjacency = stage(
        oriented_edges.groupBy("src").agg(collect_list("dst").alias("busier"))
    )
    third_vertex = explode(array_intersect("src_label", "dst_label")).alias("third")
    triangles = with_endpoint_labels(oriented_edges, adjacency).select(
        "src", "dst", third_vertex
    )
    triangle_counts = (
        triangles.select(explode(array("src", "dst", "third")).alias("page_id"))
        .groupBy("page_id")
        .agg(F.count("*").alias("triangles"))
    )
    counts = graph.pages.join(degrees, "page_id", "left").join(
        triangle_counts, "page_id", "left"
    )
    counts = counts.select(
        "page_id",
        coalesce_zero("count").alias("neighbours"),
        coalesce_zero("triangles").alias("triangles"),
    )
    max_triangles = col("neighbours") / 2 * (col("neighbours") - 1)
    return counts.withColumn("clustering", safe_divide("triangles", max_triangles))


def related_pages(
    graph: LinkGraph, k: int = 5, ordinary_targets: int = MAX_BASE_TIER_TARGETS
) -> DataFrame:
    """Return the top ``k`` related pages for each page by co-citation count (``shared``); ties go to the lower id.

    The result is exact, but avoids enumerating all pairs of targets of a hub such as a site map. Source pages
    are bucketed into tiers by out-degree. At each tier, targets that have the same sources in this tier and
    above form an equivalence class. One representative is the query page (``asker``) for the whole class, and
    only the ``k + 1`` lowest ids can appear in any result. A hub thus costs pairs of classes, not of pages.
    Those pairs are not shuffled either: tasks compare blocks of classes as bitsets and emit only the top matches.
    A class is not queried at all if its pages already have ``k`` candidates that its hubs cannot match.
    A base-tier page sends its encoded adjacency list to each of its targets, where pairs are counted and ranked.

    A pair's count at a tier covers that tier and those above. It is therefore complete at the lowest tier in
    which the two share a source, and the maximum over all tiers is the true count.
    """
    links = _with_source_tier(stage(graph.distinct_links()), ordinary_targets)
    members = _group_equivalent_targets(links)
    representatives = stage(top_k_per_group(members, ["tier", "class"], ["dst"], k + 1))

    # A target linked from very many hubs would need too long a bitset, so its pairs are enumerated directly.
    in_blocks = (col("tier") > 0) & (col("class.sources") <= ordinary_targets)
    flagged_targets = representatives.withColumns(
        {"asks": col("place") == 1, "in_blocks": in_blocks}
    )
    both_directions = array(
        struct(
            col("a").alias("asker"),
            col("b").alias("related_id"),
            col("a_asks").alias("asks"),
        ),
        struct(
            col("b").alias("asker"),
            col("a").alias("related_id"),
            (col("b_asks") & (col("a") != col("b"))).alias("asks"),
        ),
    )
    with_hot_flag = flagged_targets.withColumn(
        "is_busy", col("class.sources") > LISTS_PER_ASKER
    ).drop("class", "place")
    citations = stage(
        skew_aware_join(links, with_hot_flag, ["dst", "tier"], spread_by=["src"])
    )
    hub_target_citations = citations.filter(
        (col("tier") > 0) | (col("above.sources") > 0)
    )
    pair_counts = (
        _count_shared_by_min_tier(links, hub_target_citations)
        .select("tier", "shared", inline(both_directions))
        .filter("asks")
    )
    pair_counts = pair_counts.drop("asks").unionByName(
        _count_shared_in_base_tier(citations.filter(col("tier") == 0), k + 1)
    )
    rank_order = [desc("shared"), "related_id"]
    pairwise_matches = stage(
        top_k_per_group(pair_counts, ["asker", "tier"], rank_order, k + 1)
    )
    block_matches = _top_candidates_in_blocks(
        links,
        _prune_query_classes(
            flagged_targets.filter("in_blocks"), members, pairwise_matches, k
        ),
        k + 1,
    )
    all_matches = pairwise_matches.drop("place").unionByName(block_matches).distinct()
    top_matches = top_k_per_group(
        all_matches, ["asker", "tier"], rank_order, k + 1
    ).drop("place")

    query_pages = representatives.filter(col("place") == 1).select(
        col("dst").alias("asker"), "tier", "class"
    )
    member_matches = skew_aware_join(
        members,
        stage(top_matches.join(query_pages, ["asker", "tier"])),
        ["tier", "class"],
        spread_by=["dst"],
    )
    candidates = (
        member_matches.filter(col("dst") != col("related_id"))
        .groupBy(col("dst").alias("page_id"), "related_id")
        .agg(F.max("shared").alias("shared"))
    )
    return top_k_per_group(candidates, ["page_id"], rank_order, k).select(
        "page_id", "place", "related_id", "shared"
    )


def link_set_copies(links: DataFrame, min_targets: int = 5) -> DataFrame:
    """Group the pages with at least ``min_targets`` distinct ``links`` by their exact set of targets.

    Returns each ``page_id`` with its number of ``targets``, the lowest page id with the same set (``original``)
    and the group size (``copies``). The output has one row per page regardless of the number of duplicates.
    """
    link_sets = links.groupBy(col("src").alias("page_id")).agg(
        F.count("*").alias("targets"), *_set_hashes("dst")
    )
    link_sets = stage(link_sets.filter(col("targets") >= min_targets))
    fingerprint_cols = ["targets", *_SET_HASHES]
    groups = link_sets.groupBy(*fingerprint_cols).agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    )
    return skew_aware_join(
        link_sets, groups, fingerprint_cols, spread_by=["page_id"]
    ).select("page_id", "targets", "original", "copies")


def similar_link_sets(
    graph: LinkGraph, threshold: float = 0.8, min_targets: int = 5
) -> DataFrame:
    """Return all pairs ``page_a < page_b`` whose target sets have a Jaccard ``similarity`` of at least ``threshold``.

    Identical sets are deduplicated before comparison and expanded into pairs only in the output, in blocks
    distributed across the cluster. When there are many duplicates, prefer :func:`link_set_copies`.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must lie in (0, 1], got {threshold}")
    links = stage(graph.distinct_links())
    copies = stage(link_set_copies(links, min_targets))
    originals = copies.filter(col("page_id") == col("original"))
    sizes = originals.select(col("page_id").alias("src"), col("targets").alias("size"))
    near_matches = _find_similar_sets(
        stage(skew_aware_join(links, sizes, "src", spread_by=["dst"])),
        Fraction(str(threshold)),
    )
    exact_matches = originals.filter(col("copies") > 1).select(
        "page_id", "original", lit(1.0)
    )
    matches = stage(near_matches.union(exact_matches))

    num_blocks = ceil(col("copies") / COPIES_PER_BLOCK)
    block_ids = originals.select(
        "page_id", explode(sequence(lit(0), num_blocks - 1))
    ).toDF("b", "block")
    left_pages = copies.select(
        col("original").alias("a"), col("page_id").alias("first")
    )
    right_pages = copies.select(
        col("original").alias("b"),
        draw(num_blocks, "page_id").alias("block"),
        "page_id",
    )
    replicated_left = skew_aware_join(
        left_pages,
        skew_aware_join(matches, block_ids, "b", spread_by=["a"]),
        "a",
        spread_by=["first"],
    )
    pairs = replicated_left.repartition(
        choose_partition_count(copies), "b", "block"
    ).join(right_pages, ["b", "block"])
    return pairs.filter(
        (col("a") != col("b")) | (col("first") < col("page_id"))
    ).select(
        least("first", "page_id").alias("page_a"),
        greatest("first", "page_id").alias("page_b"),
        "similarity",
    )


def _set_hashes(id_col: str) -> list[Column]:
    """Return two aggregates that form an order-independent, mergeable 128-bit fingerprint of a set of distinct ids."""
    return [bit_xor(xxhash64(lit(name), id_col)).alias(name) for name in _SET_HASHES]


def _count_common_targets(
    pairs: DataFrame, links: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add to distinct ``pairs`` the number of targets that ``a`` and ``b`` have in ``common``.

    Each target of ``a`` is looked up among those of ``b``, so ``a`` should be the smaller set and must not be empty.
    The columns in ``within`` are additional join keys between pairs and links.
    """
    a_targets = skew_aware_join(
        pairs,
        links.select(col("src").alias("a"), *within, "dst"),
        ["a", *within],
        spread_by=["b"],
    )
    b_targets = links.select(
        col("src").alias("b"), *within, "dst", lit(1).alias("held")
    )
    joined = skew_aware_join(
        a_targets, b_targets, ["b", *within, "dst"], "left", spread_by=["a"]
    )
    return joined.groupBy(*pairs.columns).agg(F.count("held").alias("common"))


def _with_source_tier(links: DataFrame, ordinary_targets: int) -> DataFrame:
    """Add to each link the out-degree ``tier`` of its source."""
    tier = greatest(lit(0), ceil(log(4.0, F.count("*") / ordinary_targets))).cast("int")
    return stage(
        skew_aware_join(
            links,
            links.groupBy("src").agg(tier.alias("tier")),
            "src",
            spread_by=["dst"],
        )
    )


def _group_equivalent_targets(links: DataFrame) -> DataFrame:
    """Return, per target and source tier, the equivalence ``class`` and the count and hashes of the sources ``above``."""
    per_tier = links.groupBy("dst", "tier").agg(
        F.count("*").alias("sources"), *_set_hashes("src")
    )
    tier_window = Window.partitionBy("dst").orderBy(desc("tier"))

    def fingerprint_sources(window: WindowSpec) -> Column:
        hashes = (
            coalesce_zero(bit_xor(name).over(window)).alias(name)
            for name in _SET_HASHES
        )
        return struct(
            coalesce_zero(F.sum("sources").over(window)).alias("sources"), *hashes
        )

    above = fingerprint_sources(tier_window.rowsBetween(Window.unboundedPreceding, -1))
    return stage(
        per_tier.select(
            "dst",
            "tier",
            fingerprint_sources(tier_window).alias("class"),
            above.alias("above"),
        )
    )


def _prune_query_classes(
    flagged_targets: DataFrame, members: DataFrame, pairwise_matches: DataFrame, k: int
) -> DataFrame:
    """Clear the query flag (``asks``) of classes with too few sources to improve the top matches of any member."""
    page_cutoffs = (
        pairwise_matches.filter(col("place") == k + 1)
        .groupBy(col("asker").alias("dst"))
        .agg(F.max("shared").alias("bar"))
    )
    class_cutoffs = (
        members.join(page_cutoffs, "dst", "left")
        .groupBy("tier", "class")
        .agg(F.min(coalesce_zero("bar")).alias("bar"))
    )
    is_query = col("asks") & (col("class.sources") >= col("bar"))
    return stage(
        flagged_targets.join(class_cutoffs, ["tier", "class"]).select(
            "dst", "tier", is_query.alias("asks")
        )
    )


def _top_candidates_in_blocks(
    links: DataFrame, flagged_targets: DataFrame, keep: int
) -> DataFrame:
    """Return the top ``keep`` candidates per query page and block of hub targets, by sources ``shared`` from its tier up."""

    def compare_blocks(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("dst")
        ids = candidates["dst"].to_numpy()
        source_lists = [
            side["sources"].combine_chunks() for side in (queries, candidates)
        ]
        common_sources = np.intersect1d(
            *(list_array.flatten().to_numpy() for list_array in source_lists)
        )

        def build_bitsets(list_array: pa.ListArray) -> np.ndarray:
            sources = list_array.flatten().to_numpy()
            row_idx = list_array.value_parent_indices().to_numpy()
            is_common = np.isin(sources, common_sources)
            word, bit = np.divmod(
                np.searchsorted(common_sources, sources[is_common]), 64
            )
            words = np.zeros(
                (len(common_sources) // 64 + 1, len(list_array)), np.uint64
            )
            np.bitwise_or.at(
                words, (word, row_idx[is_common]), np.uint64(1) << bit.astype(np.uint64)
            )
            return words

        (query_bitsets, candidate_bitsets), limit = map(
            build_bitsets, source_lists
        ), min(keep, len(ids))
        top_keys = np.empty((len(queries), limit), np.int64)
        for start in range(0, len(queries) if limit else 0, QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            shared = np.zeros((len(top_keys[batch]), len(ids)), np.int64)
            for query_words, candidate_words in zip(
                query_bitsets[:, batch], candidate_bitsets
            ):
                shared += np.bitwise_count(query_words[:, None] & candidate_words)
            # A single packed sort key orders by count descending, then by id ascending.
            top_keys[batch] = np.partition(
                np.arange(len(ids)) - (shared << 32), limit - 1
            )[:, :limit]
        column_mapping = {"asker": "dst", "tier": "tier"}
        query_cols = {
            name: np.repeat(queries[column].to_numpy(), limit)
            for name, column in column_mapping.items()
        }
        return pa.table(
            {
                **query_cols,
                "related_id": ids[top_keys.ravel() % 2**32],
                "shared": -(top_keys.ravel() >> 32),
            }
        )

    hub_links = links.filter(col("tier") > 0)
    target_sources = skew_aware_join(
        hub_links.withColumnRenamed("tier", "source_tier"),
        flagged_targets,
        "dst",
        spread_by=["src"],
    )
    sources_by_target = (
        target_sources.filter("source_tier >= tier")
        .groupBy(*flagged_targets.columns)
        .agg(collect_list("src").alias("sources"))
    )
    citations = stage(
        skew_aware_join(
            hub_links, stage(sources_by_target), ["dst", "tier"], spread_by=["src"]
        )
    )

    def count_blocks(count: Column) -> Column:
        return ceil(count / TARGETS_PER_BLOCK)

    grid_sizes = citations.groupBy("src").agg(
        count_blocks(count_if("asks")).alias("rows"),
        count_blocks(F.count("*")).alias("columns"),
    )
    with_grid = skew_aware_join(
        citations, stage(grid_sizes.filter(col("rows") > 0)), "src", spread_by=["dst"]
    )

    def group_by_grid_cell(
        side: DataFrame, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        replicated = side.withColumn(
            replicate_axis, explode(sequence(lit(0), col(replicate_axis) - 1))
        )
        replicated = replicated.withColumn(hash_axis, draw(col(hash_axis), "dst")).toDF(
            *side.columns
        )
        return replicated.repartition(
            choose_partition_count(citations), "src", "rows", "columns"
        ).groupBy("src", "rows", "columns")

    cogrouped = group_by_grid_cell(with_grid.filter("asks"), "rows", "columns").cogroup(
        group_by_grid_cell(with_grid, "columns", "rows")
    )
    return cogrouped.applyInArrow(
        compare_blocks, "asker long, tier int, related_id long, shared long"
    )


def _count_shared_in_base_tier(citations: DataFrame, keep: int) -> DataFrame:
    """Return at least the top ``keep`` matches per query page among pairs that can share only base-tier sources.

    These are the pairs in which at least one page has no source in a higher tier (``is_plain``).
    """
    is_base_only = col("above.sources") == 0
    query_id = col("dst").alias("asker")
    adjacency, metrics = stage_and_measure(
        citations.select(
            "src", "dst", "asks", "is_busy", is_base_only.alias("is_plain")
        )
        .repartition(choose_partition_count(citations), "src")
        .groupBy("src")
        .agg(
            sort_array(
                collect_list(struct(query_id, "asks", "is_busy", "is_plain"))
            ).alias("targets")
        )
        .drop("src"),
        pairs=coalesce_zero(F.sum(F.size("targets").cast("long") * F.size("targets"))),
    )
    pairs_per_chunk = PAIRS_PER_BLOCK
    num_blocks = metrics["pairs"] // PAIRS_PER_BLOCK + 1

    def encode_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = batch["targets"].flatten().flatten()
            ids, is_query, is_hot, base_only = (
                field.to_numpy(zero_copy_only=False) for field in fields
            )
            ids = ids.astype(np.int64)
            blocks = batch["blocks"].flatten().to_numpy()
            lengths = batch["targets"].value_lengths().to_numpy()
            sizes = np.repeat(lengths, lengths)
            starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
            query_idx = np.flatnonzero(is_query & ~is_hot)
            query_idx = query_idx[np.argsort(blocks[query_idx], kind="stable")]
            chunk_ids = (
                blocks[query_idx] + np.cumsum(sizes[query_idx]) // pairs_per_chunk
            )
            for chunk in np.split(
                query_idx, np.flatnonzero(np.diff(chunk_ids, prepend=-1))
            )[1:]:
                row_idx = np.repeat(np.arange(len(chunk)), sizes[chunk])
                candidate_idx = (
                    np.arange(len(row_idx))
                    + (starts[chunk] - np.cumsum(sizes[chunk]) + sizes[chunk])[row_idx]
                )
                is_eligible = base_only[candidate_idx] | base_only[chunk][row_idx]
                counts = np.bincount(row_idx[is_eligible], minlength=len(chunk))
                deltas = np.diff(ids[candidate_idx[is_eligible]], prepend=0)
                yield from post(
                    0, {int(blocks[chunk[0]]): [ids[chunk], counts, deltas]}
                ).to_batches()

    def count_top_pairs(messages: pa.Table) -> pa.Table:
        decoded = (
            (query_ids, counts, np.cumsum(deltas))
            for _, (query_ids, counts, deltas) in opened(messages)
        )
        query_ids, counts, candidate_ids = map(np.concatenate, zip(*decoded))
        (query_ids, query_idx), (candidate_ids, candidate_idx) = (
            np.unique(ids, return_inverse=True) for ids in (query_ids, candidate_ids)
        )
        pair_keys, shared = np.unique(
            np.repeat(query_idx, counts) << 32 | candidate_idx, return_counts=True
        )
        query_idx = pair_keys >> 32
        ranks = (
            np.arange(len(pair_keys))
            - np.searchsorted(query_idx, np.arange(len(query_ids)))[query_idx]
        )
        top_idx = np.argsort((query_idx << 32) - shared, kind="stable")[ranks < keep]
        related_ids = candidate_ids[pair_keys[top_idx] % 2**32]
        return pa.table(
            {
                "asker": query_ids[query_idx[top_idx]],
                "related_id": related_ids,
                "shared": shared[top_idx],
            }
        )

    with_blocks = adjacency.withColumn(
        "blocks", transform("targets.asker", lambda page: draw(num_blocks, page))
    )
    messages = with_blocks.mapInArrow(encode_messages, PARCELS).repartitionById(
        num_blocks, "block"
    )
    block_counts = messages.groupBy("block").applyInArrow(
        count_top_pairs, "asker long, related_id long, shared long"
    )
    hot_key_counts = (
        adjacency.select(
            inline(F.filter("targets", lambda page: page["asks"] & page["is_busy"])),
            "targets",
        )
        .select("asker", "is_plain", explode("targets").alias("other"))
        .filter("is_plain OR other.is_plain")
        .groupBy("asker", col("other.asker").alias("related_id"))
        .agg(F.count("*").alias("shared"))
    )
    return block_counts.unionByName(hot_key_counts).withColumn("tier", lit(0))


def _count_shared_by_min_tier(links: DataFrame, citations: DataFrame) -> DataFrame:
    """For representatives ``a`` and ``b`` with a common source in a tier, count the sources ``shared`` from that tier up.

    Pairs in which both pages are compared ``in_blocks`` are skipped.
    """
    partner_flags = when(col("in_blocks") | (col("tier") == 0), lit([False])).otherwise(
        lit([False, True])
    )
    left = citations.select(
        "src", "tier", "dst", "above", "asks", explode(partner_flags)
    )
    left = left.toDF("src", "tier", "a", "a_above", "a_asks", "in_blocks")
    right = citations.select("src", "dst", "above", "asks", "in_blocks").toDF(
        "src", "b", "b_above", "b_asks", "in_blocks"
    )
    if is_small(citations):
        # A table small enough to be read by one task can still produce millions of pairs.
        left = left.repartition(choose_partition_count(citations), "a")
    # Generate each pair once, with the page that has fewer higher-tier sources as ``a``.
    a_sources_above = col("a_above.sources")
    b_sources_above = col("b_above.sources")
    is_ordered = (a_sources_above < b_sources_above) | (
        (a_sources_above == b_sources_above) & (col("a") <= col("b"))
    )
    has_query = col("a_asks") | col("b_asks")
    cocitations = skew_aware_join(
        left, right, ["src", "in_blocks"], spread_by=["a"]
    ).filter(is_ordered & has_query)
    pair_cols = ["a", "b", "tier", "a_asks", "b_asks"]

    # Usually ``a`` has no higher-tier sources, or the same ones as ``b``. Only the remaining pairs need a lookup.
    is_overlap_known = (a_sources_above == 0) | (col("a_above") == col("b_above"))
    complete_counts = (
        cocitations.filter(is_overlap_known)
        .groupBy(*pair_cols)
        .agg((F.count("*") + F.max(a_sources_above)).alias("shared"))
    )
    partial_counts = stage(
        cocitations.filter(~is_overlap_known)
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("shared"))
    )
    higher_tier_links = links.filter(col("tier") > 0).withColumn(
        "tier", explode(sequence(lit(0), col("tier") - 1))
    )
    with_overlap = _count_common_targets(
        partial_counts, reverse_links(higher_tier_links), within=["tier"]
    )
    return complete_counts.unionByName(
        with_overlap.select(*pair_cols, (col("shared") + col("common")).alias("shared"))
    )


def _find_similar_sets(links: DataFrame, threshold: Fraction) -> DataFrame:
    """Return similar pairs ``a``, ``b`` of distinct sets and their ``similarity``, given links with their set ``size``.

    Uses prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008). With targets sorted by ascending frequency,
    two similar sets must share a target early enough in both to still reach the required overlap. The filter runs on
    distinct (target, size, position) keys before pages are paired, so links common to every page yield no candidates.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator

    def meets_threshold(overlap: Column, size_a: Column, size_b: Column) -> Column:
        return overlap * (numerator + denominator) >= (size_a + size_b) * numerator

    frequencies = links.groupBy("dst").agg(F.count("*").alias("popularity"))
    ranked = skew_aware_join(links, frequencies, "dst", spread_by=["src"])
    ranked = with_running_total(ranked, ["src"], ["popularity", "dst"], lit(1), "rarer")
    size, suffix_length = col("size"), col("room")
    with_suffix_length = ranked.select(
        "src", "dst", "size", (size - col("rarer")).alias("room")
    )
    prefixes = with_suffix_length.filter(
        suffix_length * denominator >= size * numerator
    )

    # The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    bit = call_function("shiftleft", lit(1).cast("long"), draw(64, "dst").cast("int"))
    bitmaps = links.groupBy("src").agg(bit_xor(bit).alias("bitmap"))
    prefixes = stage(
        skew_aware_join(prefixes, bitmaps, "src", spread_by=["dst"], keys_like=links)
    )

    def select_join_side(df: DataFrame, name: str) -> DataFrame:
        selected = df.select("src", "dst", "size", "room", "bitmap")
        return selected.toDF(
            name, "dst", f"size_{name}", f"room_{name}", f"bitmap_{name}"
        )

    smaller = select_join_side(
        prefixes.filter(meets_threshold(suffix_length, size, size)), "a"
    )
    larger = select_join_side(prefixes, "b")
    size_a, size_b = col("size_a"), col("size_b")
    join_keys_a = ["dst", "size_a", "room_a"]
    join_keys_b = ["dst", "size_b", "room_b"]
    compatible_keys = (
        smaller.select(*join_keys_a)
        .distinct()
        .join(larger.select(*join_keys_b).distinct(), "dst")
        .filter(
            (size_a <= size_b)
            & meets_threshold(least("room_a", "room_b"), size_a, size_b)
        )
    )
    probes = stage(
        skew_aware_join(smaller, compatible_keys, join_keys_a, spread_by=["a"])
    )
    hamming_distance = bit_count(col("bitmap_a").bitwiseXOR(col("bitmap_b")))
    candidates = stage(
        skew_aware_join(probes, larger, join_keys_b, spread_by=["a"])
        .filter((size_a < size_b) | (col("a") < col("b")))
        .filter(
            meets_threshold(
                floor_div(size_a + size_b - hamming_distance, 2), size_a, size_b
            )
        )
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )
    common = col("common")
    verified = _count_common_targets(candidates, links).filter(
        meets_threshold(common, size_a, size_b)
    )
    return verified.select(
        "a", "b", (common / (size_a + size_b - common)).alias("similarity")
    )
