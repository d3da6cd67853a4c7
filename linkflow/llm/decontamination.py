"""Detect benchmark contamination in a corpus with sliding-window SimHash, using only built-in Spark expressions.

Benchmark items are bucketed into length classes. For each class, a window slightly shorter than its items slides over
each document one word at a time, so detection does not depend on where a copy starts. All item windows are indexed by
fingerprint block (multi-index hashing; Norouzi, Punjani and Fleet, 2012), so a join finds every pair of windows within
the Hamming radius. Each pair gives the item's offset in the document, and a passage of the item's length is then
verified by shingle similarity. Documents that share no shingle with any item have similarity 0 everywhere, so they are
filtered out before fingerprinting.

The corpus is never shuffled: the index is broadcast, over several passes if needed. For a small benchmark, the index
also contains the Hamming neighbours of each block. For a large one it does not, so each pass fits many more items, and
the neighbours are expanded on the corpus side instead. Both strategies find the same pairs.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_remove,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from linkflow.functions.numbers import draw
from linkflow.llm.documents import KEY_COLUMNS, join_by_key, key_columns, unpack
from linkflow.plans.scratch import stage, stage_result
from linkflow.plans.skew import skew_aware_join, prefilter

NUM_BLOCKS = 4
BLOCK_BITS = 16

# Longer items are split into overlapping parts for indexing, but are still verified as a whole.
MAX_PART_WORDS = 64

# (window width in words, window count of the shortest item) per class. More windows improve recall on edited copies.
LENGTH_CLASSES = (
    *((width, 1) for width in range(1, 9)),
    *((10, 2), (12, 3), (15, 3), (18, 4), (22, 5), (27, 6), (33, 7), (40, 8), (49, 9)),
)

# Approximate cost of a pass with corpus-side neighbour expansion, relative to one with index-side expansion.
LOOKUP_PASS_COST = 3

_MAX_PART_WINDOWS = MAX_PART_WORDS - LENGTH_CLASSES[-2][0]
_LEAKS_SCHEMA = "array<struct<start: int, end: int, item_id: long, similarity: double>>"


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for contamination detection.

    Windows within Hamming distance ``radius`` are candidates, confirmed as leaks if their shingle similarity is at
    least ``min_similarity``. Each pass over the corpus broadcasts at most ``max_index_rows`` rows of about 60 bytes
    each; this limit does not affect the result.
    """

    radius: int = 7
    shingle_words: int = 5
    min_similarity: float = 0.8
    max_index_rows: int = 500_000

    def __post_init__(self) -> None:
        if (
            not 0 <= self.radius < 4 * NUM_BLOCKS
            or self.shingle_words < 1
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                "need a radius from 0 to 15, shingles of a word or more, and a similarity in (0, 1]"
            )
        if self.max_index_rows < _MAX_PART_WINDOWS * NUM_BLOCKS * len(self.flips):
            raise ValueError("max_index_rows must hold at least one item")

    @property
    def flips(self) -> list[int]:
        """XOR masks to probe. For any two fingerprints within the radius, some block differs by one of these masks."""
        return [
            mask
            for mask in range(2**BLOCK_BITS)
            if mask.bit_count() <= self.radius // NUM_BLOCKS
        ]


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of matches against ``benchmark`` (``item_id``, ``text``).

    Each leak has the word offsets ``start`` and ``end``, the ``item_id`` and the ``similarity``. Only the best match
    per item is reported, with ties going to the earliest. Items of any length are compared as a whole, so a partial
    quote matches only if it reaches ``min_similarity``. Words are lowercased runs of letters and digits, so exact
    copies are always found regardless of case, punctuation and whitespace. An edited copy is found if at least one of
    its windows is within the Hamming radius.

    Texts and items that are null or have no words never match. Items with the same words are deduplicated, keeping the
    lowest id. Even one-word items are matched, so filter out items too short to indicate contamination.
    """
    doc_leaks = _find_leaks(docs, benchmark, rules)
    leaks = coalesce("leaks", array().cast(_LEAKS_SCHEMA)).alias("leaks")
    is_contaminated = col("leaks").isNotNull().alias("contaminated")
    return unpack(
        join_by_key(docs, doc_leaks, "left").select("row", is_contaminated, leaks)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag, leaving the rest unchanged."""
    return join_by_key(
        docs, _find_leaks(docs, benchmark, rules).select(*KEY_COLUMNS), "anti"
    ).select("row.*")


def extract_normalized_words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of Unicode letters, marks and digits."""
    return array_remove(
        split(lower(coalesce(text, lit(""))), r"[^a-z\p{L}\p{M}\p{N}]+"), ""
    )


def with_fingerprint(windows: DataFrame, max_width: int) -> DataFrame:
    """Add a SimHash ``fingerprint``: the bitwise majority of ``width`` (at most 63) ``hashes`` beginning at ``start``.

    All 64 bit positions are counted in parallel by layers of carry-save adders, each of which reduces three operands
    of one weight to a sum of that weight and a carry of the next. Unlike a loop over the array, which Spark would
    interpret, this compiles to a few hundred bitwise operations.
    """
    # Initialize the counter to 63 minus half the width, so that it carries into weight 64 exactly on a majority.
    operands_by_weight = [
        [f"if((width & {2 << power}) = 0, -1L, 0L)"] for power in range(6)
    ] + [[]]
    operands_by_weight[0] += [
        f"if(width > {offset}, coalesce(get(hashes, start + {offset}), 0L), 0L)"
        for offset in range(max_width)
    ]
    df = windows
    aliases = (f"word_{i}" for i in itertools.count())
    while len(operands_by_weight) > 1:
        layer = [
            {next(aliases): expr for expr in exprs}
            for exprs in _build_adder_layer(operands_by_weight)
        ]
        columns = (
            f"{expr} AS {alias}" for exprs in layer for alias, expr in exprs.items()
        )
        df, operands_by_weight = df.selectExpr(*windows.columns, *columns), [
            list(exprs) for exprs in layer
        ]
    return df.selectExpr(
        *windows.columns, f"{' | '.join(operands_by_weight[0])} AS fingerprint"
    )


def shingle_similarity(left: Column, right: Column) -> Column:
    """Compute the Dice coefficient of two shingle multisets, weighting each shingle by its character length."""

    def total_weight(shingles: Column) -> Column:
        return length(array_join(shingles, ""))

    def count_occurrences(shingles: Column, shingle: Column) -> Column:
        return F.size(shingles) - F.size(array_remove(shingles, shingle))

    def add_overlap(acc: Column, shingle: Column) -> Column:
        return acc + length(shingle) * least(
            count_occurrences(left, shingle), count_occurrences(right, shingle)
        )

    return (
        2
        * aggregate(array_intersect(left, right), lit(0.0), add_overlap)
        / (total_weight(left) + total_weight(right))
    )


def _build_adder_layer(operands_by_weight: list[list[str]]) -> list[list[str]]:
    """Build the SQL expressions for one carry-save adder layer, dropping the lowest weight once it cannot carry."""
    outputs = [[] for _ in operands_by_weight[:-1]] + [list(operands_by_weight[-1])]
    for weight, operands in enumerate(operands_by_weight[:-1]):
        for inputs in itertools.batched(
            [*operands, "0L"] if (weight, len(operands)) == (0, 2) else operands, 3
        ):
            if len(inputs) < 3:
                outputs[weight] += inputs
            else:
                outputs[weight].append("{} ^ {} ^ {}".format(*inputs))
                outputs[weight + 1].append(
                    "({0} & {1}) | ({2} & ({0} | {1}))".format(*inputs)
                )
    return outputs if len(outputs[0]) > 1 else outputs[1:]


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    def compute_leaks() -> DataFrame:
        items = stage(_prepare_benchmark_items(benchmark))
        parts = stage(_split_items_into_parts(items))
        texts = docs.select(*key_columns(), "text")
        passes = (
            _find_candidates(texts, shard, n_blocks, rules)
            for shard, n_blocks in _plan_index_passes(parts, rules)
        )
        candidates = reduce(DataFrame.union, map(stage, passes))
        match = struct("start", "end", "item_id", "similarity")
        best_match = max_by(match, struct("similarity", -col("start"), "end")).alias(
            "leak"
        )
        leaks = (
            _verify_candidates(candidates, items, rules)
            .groupBy(*KEY_COLUMNS, "item")
            .agg(best_match)
        )
        return leaks.groupBy(*KEY_COLUMNS).agg(
            sort_array(collect_list("leak")).alias("leaks")
        )

    return stage_result(docs.sparkSession, compute_leaks)


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate the items, and give each a surrogate key and the window ``width`` of its length class."""
    tokenized = benchmark.select(
        col("item_id").cast("long"), extract_normalized_words("text").alias("words")
    )
    n_words = F.size("words")
    items = (
        tokenized.filter(n_words > 0)
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
    )
    width = coalesce(
        *(
            when(n_words >= size + n_windows - 1, size)
            for size, n_windows in reversed(LENGTH_CLASSES)
        )
    )
    return items.withColumns({"item": monotonically_increasing_id(), "width": width})


def _split_items_into_parts(items: DataFrame) -> DataFrame:
    """Split items into overlapping parts that cover each window exactly once.

    ``length`` is the word count of the whole item, and ``skipped`` is the part's word offset within it.
    """
    max_offset = when(
        F.size("words") > MAX_PART_WORDS, F.size("words") - col("width")
    ).otherwise(0)
    with_offsets = items.withColumn(
        "skipped",
        explode(sequence(lit(0), max_offset, MAX_PART_WORDS - col("width") + 1)),
    )
    words = F.slice("words", col("skipped") + 1, MAX_PART_WORDS).alias("words")
    return with_offsets.select(
        "item", "width", F.size("words").alias("length"), "skipped", words
    )


def _plan_index_passes(
    parts: DataFrame, rules: ContaminationRules
) -> list[tuple[DataFrame, int]]:
    """Shard the parts so that each index has at most ``max_index_rows`` rows. Return (shard, block count) pairs."""
    n_blocks = F.sum((F.size("words") - col("width") + 1) * NUM_BLOCKS)
    n_passes, max_blocks = 1, rules.max_index_rows // len(rules.flips)
    while True:
        shard_sizes = (
            parts.groupBy(draw(n_passes, "words").alias("share"))
            .agg(n_blocks)
            .collect()
        )
        if sum(size for _, size in shard_sizes) > LOOKUP_PASS_COST * max_blocks:
            max_blocks = rules.max_index_rows
        largest_size = max((size for _, size in shard_sizes), default=0)
        if largest_size <= max_blocks:
            return [
                (parts.filter(draw(n_passes, "words") == shard), size)
                for shard, size in shard_sizes
            ] or [(parts, 0)]
        n_passes = n_passes * largest_size // max_blocks + 1


def _explode_fingerprint_blocks(windows: DataFrame, max_width: int) -> DataFrame:
    """Return one row per ``fingerprint`` block, with a join ``key`` packing the window width, block index and bits."""
    key_expr = f"shiftleft(width * {NUM_BLOCKS} + block, {BLOCK_BITS}) | bits"
    blocks = (
        shiftright("fingerprint", BLOCK_BITS * block).bitwiseAND(2**BLOCK_BITS - 1)
        for block in range(NUM_BLOCKS)
    )
    exploded = with_fingerprint(windows, max_width).select(
        "*", posexplode(array(*blocks)).alias("block", "bits")
    )
    return exploded.withColumn("key", F.expr(key_expr))


def _expand_neighbor_keys(blocks: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Replicate each block under every ``key`` within the per-block Hamming radius."""
    with_masks = blocks.withColumn("flip", explode(lit(rules.flips)))
    return with_masks.withColumn("key", col("key").bitwiseXOR(col("flip")))


def _with_word_hashes(texts: DataFrame) -> DataFrame:
    return texts.withColumn("hashes", transform("words", lambda word: xxhash64(word)))


def _starts() -> Column:
    last_start = F.size("words") - col("width")
    return explode(when(last_start >= 0, sequence(lit(0), last_start)))


def _prefilter_by_shingle(
    texts: DataFrame, parts: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return the ``words`` of texts that share a shingle with a part, as every leak must. Allows false positives."""

    def explode_shingles(df: DataFrame) -> DataFrame:
        words = (
            F.expr(f"if(width > {offset}, get(words, start + {offset}), null)")
            for offset in range(rules.shingle_words)
        )
        return df.withColumn("start", _starts()).withColumn("shingle", xxhash64(*words))

    items = parts.withColumn("width", least(F.size("words"), lit(rules.shingle_words)))
    widths = [row.width for row in items.select("width").distinct().collect()] or [1]
    words = extract_normalized_words("text").alias("words")
    doc_shingles = explode_shingles(
        texts.select(*KEY_COLUMNS, words).withColumn("width", explode(lit(widths)))
    )
    matched = doc_shingles.join(
        broadcast(explode_shingles(items).select("shingle").distinct()),
        "shingle",
        "semi",
    )
    return prefilter(texts, stage(matched.select(*KEY_COLUMNS).distinct())).select(
        *KEY_COLUMNS, words
    )


def _find_candidates(
    texts: DataFrame, parts: DataFrame, n_blocks: int, rules: ContaminationRules
) -> DataFrame:
    """Find item-length passages that contain a window within the Hamming radius of the corresponding item window."""
    widths = {row.width for row in parts.select("width").distinct().collect()} or {1}
    hashed = _with_word_hashes(_prefilter_by_shingle(texts, parts, rules))
    windows = hashed.withColumn("width", explode(lit(sorted(widths)))).withColumn(
        "start", _starts()
    )
    doc_blocks = _explode_fingerprint_blocks(windows, max(widths))
    item_blocks = _explode_fingerprint_blocks(
        _with_word_hashes(parts).withColumn("start", _starts()), max(widths)
    )
    if n_blocks * len(rules.flips) <= rules.max_index_rows:
        item_blocks = _expand_neighbor_keys(item_blocks, rules)
    else:
        doc_blocks = _expand_neighbor_keys(doc_blocks, rules)

    index = item_blocks.select(
        "key",
        col("fingerprint").alias("item_fingerprint"),
        (col("skipped") + col("start")).alias("offset"),
        "length",
        "item",
    )
    hamming_distance = bit_count(col("fingerprint").bitwiseXOR(col("item_fingerprint")))
    matches = doc_blocks.join(broadcast(stage(index)), "key").filter(
        hamming_distance <= rules.radius
    )

    item_start = col("start") - col("offset")
    start = greatest(item_start, lit(0))
    end = least(item_start + col("length"), F.size("words"))
    passage = array_join(F.slice("words", start + 1, end - start), " ")
    return matches.select(
        *KEY_COLUMNS,
        "item",
        start.alias("start"),
        end.alias("end"),
        passage.alias("passage"),
    ).distinct()


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, rules: ContaminationRules
) -> DataFrame:
    def build_shingles(column: str) -> Column:
        starts = sequence(
            lit(1), greatest(F.size(column) - rules.shingle_words + 1, lit(1))
        )
        return transform(
            starts,
            lambda start: array_join(F.slice(column, start, rules.shingle_words), " "),
        )

    joined = skew_aware_join(
        candidates, items, "item", spread_by=KEY_COLUMNS
    ).withColumn("passage", split("passage", " "))
    # Wrap both shingle lists in a single-element array so they are evaluated once, however often they are referenced.
    shingle_pair = array(
        struct(
            build_shingles("passage").alias("found"),
            build_shingles("words").alias("item"),
        )
    )
    similarity = explode(
        transform(
            shingle_pair, lambda pair: shingle_similarity(pair["found"], pair["item"])
        )
    )
    return joined.withColumn("similarity", similarity).filter(
        col("similarity") >= rules.min_similarity
    )
