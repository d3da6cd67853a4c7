"""Exact counts of all frequent phrases in a corpus, per language.

1. Count words by their byte representation and assign them ids.
2. Each task counts the longest phrase starting at each word in a :mod:`.hat_trie`. Shorter phrases are prefixes of
   these and need no entries. When the trie is full, its largest subtrees are spilled as sorted runs.
3. Range-partition the runs into *prefix partitions* with roughly equal numbers of keys, so that a hot prefix is
   spread across many tasks.
4. Each partition merges its runs and sums the counts for every prefix. It emits only the frequent phrases and those
   at its boundaries, whose partial counts may need to be combined with those of an adjacent partition.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    log2,
    posexplode,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    xxhash64,
)

from linkflow.llm.arrays import lengths_to_offsets, from_byte_planes, to_byte_planes
from linkflow.llm.documents import text_bytes
from linkflow.llm.hat_trie import HatTrie, KeyFormat, SortedRun, hash_keys, merge_runs
from linkflow.llm.tasks import (
    Batches,
    Columns,
    split_batches,
    map_batches,
    to_binary_column,
)
from linkflow.plans.scratch import (
    eager_shuffle_cleanup,
    stage,
    stage_and_measure,
    stage_result,
)
from linkflow.plans.sizes import choose_partition_count
from linkflow.plans.skew import skew_aware_join

UNDETERMINED_LANGUAGE = "und"

# Phrases never span a phrase delimiter. Word delimiters only separate words.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_DELIMITERS = b" \t"

# Words and keys sampled per prefix partition to compute range boundaries. These affect only load balancing.
SAMPLED_WORDS = 20_000
SAMPLED_KEYS = 64

_IS_WORD_BYTE = bytes(
    byte not in PHRASE_DELIMITERS + WORD_DELIMITERS for byte in range(256)
)
_IS_PHRASE_DELIMITER = bytes(byte in PHRASE_DELIMITERS for byte in range(256))
_CODE_FLAG = 2**62
_BLOCK_SCHEMA = "part int, first binary, entries binary"


@dataclass(frozen=True)
class CountingLimits:
    """Per-task memory limits. None of them affects the result.

    The ``short_ids`` most frequent words are broadcast. A container bursts at ``container_keys`` and a trie spills
    at ``trie_keys``. Runs are shuffled in blocks of ``block_keys``, and each pass merges up to ``fan_in`` runs.
    """

    short_ids: int = 2**20
    container_keys: int = 2**15
    trie_keys: int = 2**20
    block_keys: int = 2**10
    fan_in: int = 2**9

    def __post_init__(self) -> None:
        if (
            min(self.container_keys, self.trie_keys, self.fan_in) < 2
            or self.block_keys < 1
        ):
            raise ValueError(
                "a container, a trie and a merge must take at least two items, and a block one"
            )


def count_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    limits: CountingLimits = CountingLimits(),
) -> DataFrame:
    """Count the phrases of 1 to ``max_words`` words that occur at least ``min_count`` times within a ``lang``.

    Returns ``lang``, ``words``, ``count`` and ``n``, the total word count for that language. ASCII letters are
    lowercased, and occurrences may overlap. A null language becomes ``und``, a null or empty text has no words, and
    duplicate rows are each counted. Ids and other columns are ignored, and empty input gives an empty result.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError(
            "need a least count of one or more, and phrases of two words or more"
        )
    spark = docs.sparkSession
    lang = coalesce(col("lang").cast("string"), lit(UNDETERMINED_LANGUAGE)).cast(
        "binary"
    )
    texts = docs.select(lang.alias("lang"), text_bytes().alias("text"))

    def compute_counts() -> DataFrame:
        word_counts, metrics = stage_and_measure(
            _count_words(texts), words=F.sum("count")
        )
        frequent_words, salt = _encode_frequent_words(word_counts, min_count)
        vocabulary = spark.sparkContext.broadcast(
            _Vocabulary.build(frequent_words, salt, max_words, limits.short_ids)
        )
        n_words = metrics["words"] or 1
        blocks = _merge_ahead(
            _build_spill_blocks(texts, vocabulary, n_words, limits),
            vocabulary,
            n_words,
            limits,
        )
        phrases = _decode_phrases(
            stage(_count_frequent_prefixes(blocks, vocabulary, min_count, limits)),
            frequent_words,
        )
        all_phrases = stage(
            phrases.unionByName(
                frequent_words.select("lang", array("word").alias("words"), "count")
            )
        )
        lang_totals = stage(word_counts.groupBy("lang").agg(F.sum("count").alias("n")))
        with_totals = skew_aware_join(
            all_phrases, lang_totals, "lang", spread_by=["words"]
        )
        return with_totals.select(
            col("lang").cast("string"), col("words").cast("array<string>"), "count", "n"
        )

    with eager_shuffle_cleanup(spark):
        return stage_result(spark, compute_counts)


def _group_by_language(batches: Batches) -> Iterator[tuple[bytes, pa.RecordBatch]]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        lang_indices = languages.indices.to_numpy()
        order = np.argsort(lang_indices, kind="stable")
        offsets = lengths_to_offsets(np.bincount(lang_indices))
        for lang, start, end in zip(
            languages.dictionary.to_pylist(), offsets, offsets[1:]
        ):
            yield lang, batch.take(order[start:end])


def _split_words(batch: pa.RecordBatch) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize the texts into words, flagging the last word before each phrase delimiter or end of text."""
    joined = b"\n".join([*batch["text"].to_pylist(), b""]).lower()
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(joined.translate(_IS_WORD_BYTE), bool), prepend=False)
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    word_bytes = np.frombuffer(
        joined.translate(None, PHRASE_DELIMITERS + WORD_DELIMITERS), np.uint8
    )
    follows_delimiter = np.zeros(len(starts) + 1, bool)
    follows_delimiter[
        np.searchsorted(
            starts,
            np.flatnonzero(np.frombuffer(joined.translate(_IS_PHRASE_DELIMITER), bool)),
        )
    ] = True
    return (
        to_binary_column(
            word_bytes, lengths_to_offsets(ends - starts)[:-1]
        ).dictionary_encode(),
        follows_delimiter[1:],
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        words, _ = _split_words(batch)
        return pa.table(
            {"word": words.dictionary, "count": np.bincount(words.indices.to_numpy())}
        )

    def count_partition(batches: Batches) -> Iterator[Columns]:
        for lang, batch in _group_by_language(batches):
            batch_counts = pa.concat_tables(
                map(count_batch, split_batches([batch], "text"))
            )
            aggregated = batch_counts.group_by("word", use_threads=False).aggregate(
                [("count", "sum")]
            )
            for chunk in aggregated.to_batches():
                yield {
                    "lang": pa.repeat(lang, len(chunk)),
                    "word": chunk["word"],
                    "count": chunk["count_sum"],
                }

    partial_counts = map_batches(
        texts, count_partition, "lang binary, word binary, count long"
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))


def _encode_frequent_words(words: DataFrame, min_count: int) -> tuple[DataFrame, bytes]:
    """Return the frequent words, each with a collision-free hash ``code``, and the salt used for the hash."""
    for attempt in itertools.count():
        salt = str(attempt).encode()
        code = shiftrightunsigned(xxhash64(lit(salt), "lang", "word"), 2) + _CODE_FLAG
        code_stats = words.groupBy(code).agg(
            count("*").alias("words"), F.max("count").alias("most")
        )
        if (
            code_stats.where((col("words") > 1) & (col("most") >= min_count)).count()
            == 0
        ):
            return (
                stage(words.where(col("count") >= min_count).withColumn("code", code)),
                salt,
            )


@dataclass(frozen=True)
class _Vocabulary:
    """Maps words to ids. The most frequent words, listed in ``codes``, are numbered from 1; others use their code.

    If ``is_complete`` is true, unlisted words are too rare to be in a frequent phrase and act as phrase delimiters.
    """

    codes: np.ndarray
    is_complete: bool
    salt: bytes
    key_format: KeyFormat

    @classmethod
    def build(
        cls, frequent_words: DataFrame, salt: bytes, max_words: int, limit: int
    ) -> _Vocabulary:
        count_bin = floor(4 * log2("count"))
        histogram = sorted(
            frequent_words.groupBy(count_bin).count().collect(), reverse=True
        )
        top_bins = [
            row[0]
            for row, total in zip(histogram, np.cumsum([row[1] for row in histogram]))
            if total <= limit
        ]
        top_words = (
            frequent_words.where(count_bin >= min(top_bins, default=math.inf))
            .select("code", "count")
            .toArrow()
        )
        codes = top_words.sort_by([("count", "descending")])["code"].to_numpy()
        is_complete = len(top_bins) == len(histogram)
        return cls(
            codes, is_complete, salt, KeyFormat(max_words, 4 if is_complete else 8)
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.codes)

    def keys_in(self, batches: Batches) -> Iterator[np.ndarray]:
        """Yield packed keys for the longest phrase starting at each word, skipping single-word phrases."""
        width = self.key_format.words
        for lang, batch in _group_by_language(batches):
            for words, is_last in map(_split_words, split_batches([batch], "text")):
                padded_ids = np.zeros(len(words) + is_last.sum() + width, np.int64)
                padded_ids[lengths_to_offsets(1 + is_last)[:-1]] = self._ids(
                    lang, words.dictionary
                )[words.indices.to_numpy()]
                windows = sliding_window_view(padded_ids, width)
                phrases = windows[(windows[:, 0] > 0) & (windows[:, 1] > 0)]
                for pos in range(3, width):
                    phrases[:, pos] *= phrases[:, pos - 1] > 0
                yield self.key_format.pack(phrases)

    def codes_of(self, ids: np.ndarray) -> np.ndarray:
        return np.where(
            ids < _CODE_FLAG, np.append(0, self.codes).take(ids, mode="clip"), ids
        )

    def _ids(self, lang: bytes, words: pa.Array) -> np.ndarray:
        # Match Spark's multi-column xxhash64: each column's hash seeds the next, starting from 42.
        seed = xxhash.xxh64_intdigest(lang, xxhash.xxh64_intdigest(self.salt, 42))
        hashes = map(
            xxhash.xxh64_intdigest,
            words.to_numpy(zero_copy_only=False),
            itertools.repeat(seed),
        )
        codes = (np.fromiter(hashes, np.uint64, len(words)) >> 2).view(
            np.int64
        ) + _CODE_FLAG
        short_ids = self._index.get_indexer(codes) + 1
        return (
            short_ids if self.is_complete else np.where(short_ids > 0, short_ids, codes)
        )


def _compute_range_boundaries(
    texts: DataFrame, vocabulary: Broadcast, n_words: int, n_partitions: int
) -> np.ndarray:
    """Return the lower-bound key of every prefix partition except the first."""

    def sample_keys(batches: Batches) -> Iterator[Columns]:
        for keys in vocabulary.value.keys_in(batches):
            sampled_keys = keys[hash_keys(keys) % SAMPLED_KEYS == 0]
            yield {"key": to_binary_column(sampled_keys, np.arange(len(sampled_keys)))}

    sample_df = map_batches(
        texts.sample(min(1.0, SAMPLED_WORDS * n_partitions / n_words), seed=0),
        sample_keys,
        "key binary",
    )
    sample_rows = (
        sample_df.distinct()
        .orderBy(xxhash64("key"))
        .limit(SAMPLED_KEYS * n_partitions)
        .collect()
    )
    keys = np.sort(
        np.frombuffer(
            b"".join(row.key for row in sample_rows), vocabulary.value.key_format.dtype
        )
    )
    return (
        keys[np.arange(1, n_partitions) * len(keys) // n_partitions]
        if len(keys)
        else keys
    )


def _build_spill_blocks(
    texts: DataFrame, vocabulary: Broadcast, n_words: int, limits: CountingLimits
) -> DataFrame:
    """Return the sorted runs of all tries as blocks, with one prefix partition per Spark partition."""
    n_partitions = choose_partition_count(texts)
    boundaries = _compute_range_boundaries(texts, vocabulary, n_words, n_partitions)

    def spill_runs(batches: Batches) -> Iterator[SortedRun]:
        trie = HatTrie(vocabulary.value.key_format, limits.container_keys)
        for keys in vocabulary.value.keys_in(batches):
            for start in range(0, len(keys), limits.trie_keys // 2):
                trie.add(keys[start : start + limits.trie_keys // 2])
                if len(trie) > limits.trie_keys:
                    yield from trie.spill(keep=limits.trie_keys // 2)
        yield from trie.spill()

    blocks = map_batches(
        texts,
        lambda batches: _serialize_runs(spill_runs(batches), boundaries, limits),
        _BLOCK_SCHEMA,
    )
    return blocks.repartitionById(n_partitions, "part")


def _merge_ahead(
    blocks: DataFrame, vocabulary: Broadcast, n_words: int, limits: CountingLimits
) -> DataFrame:
    """Pre-merge runs within each partition until the final merge can buffer one block per overlapping run."""
    key_format = vocabulary.value.key_format
    buffer_size = limits.fan_in * limits.block_keys

    def merge_partition(batches: Batches) -> Iterator[Columns]:
        merged_runs = merge_runs(
            _deserialize_runs(batches, key_format), buffer_size, most_held=buffer_size
        )
        return _serialize_runs(merged_runs, np.empty(0, key_format.dtype), limits)

    n_runs = 2 * n_words // limits.trie_keys
    while n_runs > limits.fan_in:
        blocks = map_batches(
            blocks.sortWithinPartitions("first"), merge_partition, _BLOCK_SCHEMA
        )
        n_runs = n_runs // limits.fan_in
    return blocks


def _serialize_runs(
    runs: Iterable[SortedRun], boundaries: np.ndarray, limits: CountingLimits
) -> Iterator[Columns]:
    for run in runs:
        n_keys, entries = len(run.keys), np.rec.fromarrays(
            run, names=SortedRun._fields
        ).view(np.ndarray)
        block_offsets = np.unique(
            [
                *np.searchsorted(run.keys, boundaries),
                *range(0, n_keys, limits.block_keys),
                n_keys,
            ]
        )
        first_keys = run.keys[block_offsets[:-1]]
        yield {
            "part": np.searchsorted(boundaries, first_keys, "right"),
            "first": to_binary_column(first_keys, np.arange(len(first_keys))),
            "entries": [
                to_byte_planes(entries[start:end])
                for start, end in itertools.pairwise(block_offsets)
            ],
        }


def _deserialize_runs(batches: Batches, key_format: KeyFormat) -> Iterator[SortedRun]:
    entry_dtype = np.dtype([("keys", key_format.dtype), ("counts", np.int64)])
    for batch in batches:
        for block in batch["entries"]:
            entries = from_byte_planes([block.as_py()], entry_dtype)
            yield SortedRun(entries["keys"], entries["counts"])


def _count_frequent_prefixes(
    blocks: DataFrame, vocabulary: Broadcast, min_count: int, limits: CountingLimits
) -> DataFrame:
    """Return the ``codes`` and ``count`` of each frequent phrase of at least two words."""
    key_format = vocabulary.value.key_format

    def aggregate_prefixes(batches: Batches) -> Iterator[Columns]:
        for keys, counts in merge_runs(
            _deserialize_runs(batches, key_format), limits.fan_in * limits.block_keys
        ):
            ids = key_format.unpack(keys)
            is_new_prefix = np.append(True, ids[1:, 0] != ids[:-1, 0])
            for last_pos in range(1, key_format.words):
                is_new_prefix[1:] |= ids[1:, last_pos] != ids[:-1, last_pos]
                starts = np.flatnonzero(is_new_prefix)
                totals = np.add.reduceat(counts, starts)
                emit_mask = totals >= min_count
                emit_mask[[0, -1]] = True
                emit_mask &= ids[starts, last_pos] > 0
                codes = vocabulary.value.codes_of(
                    ids[starts[emit_mask], : last_pos + 1].astype(np.int64)
                )
                code_lists = pa.ListArray.from_arrays(
                    np.arange(len(codes) + 1) * (last_pos + 1), codes.ravel()
                )
                yield {"codes": code_lists, "count": totals[emit_mask]}

    partial_counts = map_batches(
        blocks.sortWithinPartitions("first"),
        aggregate_prefixes,
        "codes array<long>, count long",
    )
    return (
        partial_counts.groupBy("codes")
        .agg(F.sum("count").alias("count"))
        .where(col("count") >= min_count)
    )


def _decode_phrases(phrases: DataFrame, frequent_words: DataFrame) -> DataFrame:
    exploded = phrases.select("*", posexplode("codes").alias("place", "code"))
    with_words = skew_aware_join(
        exploded, frequent_words.drop("count"), "code", spread_by=["codes"]
    )
    words = sort_array(collect_list(struct("place", "word")))["word"].alias("words")
    # Rare words with colliding codes can look frequent. They have no match in the join, so drop their phrases.
    decoded = (
        with_words.groupBy("codes", "lang", "count")
        .agg(words)
        .where(size("words") == size("codes"))
    )
    return decoded.select("lang", "words", "count")
