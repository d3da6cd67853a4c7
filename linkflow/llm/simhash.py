"""Near-duplicate detection with SimHash (Charikar, 2002), matching fingerprints by Hamming distance."""

from __future__ import annotations

import itertools

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lower, lpad, struct

from linkflow.llm.components import find_connected_components
from linkflow.llm.documents import KEY_COLUMNS, key_to_doc_id, join_by_key, key_columns
from linkflow.llm.pigeonhole import FINGERPRINT_BITS, unpack_bits, find_spanning_edges
from linkflow.llm.tasks import per_text
from linkflow.plans.scratch import eager_shuffle_cleanup, stage, stage_result
from linkflow.plans.skew import skew_aware_join, with_group_totals

HASH_SEED = 42

# The largest batch whose per-bit counts cannot overflow a uint16.
SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. Repeated shingles each
    count. A shorter text is a single shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bit_counts += unpack_bits(hashes[start : start + SHINGLE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (the lowest id in
    the group, or null if all ids are null) and ``component_size`` in rows. The search is exact, so no match is missed.
    Null, empty and blank texts have fingerprint 0 and are matched like any other. Fingerprints are deduplicated
    before the search, so a large group of exact duplicates costs no more than one text.
    """
    return _group_by_fingerprint(docs, shingle_words, max_distance).select(
        key_to_doc_id(col("doc")).alias("doc_id"),
        lower(lpad(F.hex("fingerprint"), FINGERPRINT_BITS // 4, "0")).alias(
            "fingerprint"
        ),
        key_to_doc_id(col("first.doc")).alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one unmodified row with the lowest id from each near-duplicate group."""
    canonical_keys = (
        _group_by_fingerprint(docs, shingle_words, max_distance)
        .select("first.*")
        .distinct()
    )
    return (
        join_by_key(docs, stage(canonical_keys), "semi")
        .dropDuplicates(list(KEY_COLUMNS))
        .select("row.*")
    )


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            "shingles need at least one word, and the distance must be from 0 to 63"
        )
    spark = docs.sparkSession
    simhash_struct = per_text(
        spark,
        lambda texts: {"bits": [fingerprint(text, shingle_words) for text in texts]},
        "bits long",
    )

    def assign_components() -> DataFrame:
        fingerprints = stage(
            docs.select(*key_columns(), simhash_struct["bits"].alias("fingerprint"))
        )
        components = find_connected_components(
            find_spanning_edges(
                stage(fingerprints.select("fingerprint").distinct()), max_distance
            )
        )
        joined = skew_aware_join(
            fingerprints,
            components.toDF("fingerprint", "root"),
            "fingerprint",
            "left",
            spread_by=["doc"],
        )
        return joined.withColumn("root", coalesce("root", "fingerprint"))

    with eager_shuffle_cleanup(spark):
        members = stage_result(spark, assign_components)
    return with_group_totals(
        members, "root", first=F.min(struct(*KEY_COLUMNS)), component_size=count("*")
    )
