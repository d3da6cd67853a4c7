"""Score documents with a GRU language model trained on the corpus itself.

A token is a word (with A-Z lowercased) or an end-of-document marker. The network's vocabulary consists of *units*:
each frequent word has a dedicated unit, and all other words are hashed into shared units (*pools*) by their first
two bytes. The probability of a token is

    P(class | state) * P(unit | class, state) * P(word | unit),

where the last factor is the word's smoothed relative frequency within its unit. This keeps the network at a fixed
size, while every word in the corpus has its own count in a distributed table. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
)

from linkflow.functions.numbers import draw, coalesce_zero
from linkflow.llm.arrays import lengths_to_offsets, mix64, segment_sums
from linkflow.llm.documents import text_bytes
from linkflow.llm.language_network import END_UNIT, LanguageNetwork
from linkflow.llm.recurrent import Adam
from linkflow.llm.tasks import (
    Batches,
    Columns,
    split_batches,
    map_batches,
    sum_over_partitions,
)
from linkflow.llm.texts import find_word_spans
from linkflow.plans.scratch import eager_shuffle_cleanup, stage
from linkflow.plans.skew import skew_aware_join

END_WORD = 0
SMOOTHING = 0.1

NUM_RANDOM_BUCKETS = 2**40
UNIT_CHUNK_BYTES = 16 * 1024 * 1024
COUNT_CHUNK_BYTES = 16 * 1024 * 1024

_DOC_TOTALS_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_sent long, log_sent double, log_masses double"


@dataclass(frozen=True)
class LanguageModelSettings:
    """Network size and training hyperparameters.

    There are ``classes * class_size`` units, of which ``pools`` are shared by the rarer words. Each model replica
    trains on about ``shard_tokens`` tokens, with backpropagation truncated to ``window`` steps. The counts of at most
    ``broadcast_words`` words are broadcast, and the rest are looked up with a join; this does not affect the results.

    Training has one phase per entry of ``warm_up_tokens`` and a final phase for the remaining tokens. Replicas are
    averaged after each phase. The early phases are short, because averaging only works once the replicas share a
    hidden state representation. Phase k uses a learning rate of ``learning_rate`` / k. The schedule is the same for
    every corpus; a small corpus just finishes earlier.
    """

    classes: int = 24
    class_size: int = 24
    pools: int = 192
    embedding_size: int = 8
    state_size: int = 16
    window: int = 16
    learning_rate: float = 0.02
    epochs: int = 1
    warm_up_tokens: tuple[int, ...] = (1_000_000, 12_000_000)
    shard_tokens: int = 2_000_000
    broadcast_words: int = 2**19
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.pools < self.classes * self.class_size <= 2**16:
            raise ValueError(
                "there must be at least one pool, more units than pools, and at most 65536 units"
            )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    settings: LanguageModelSettings = LanguageModelSettings(),
) -> DataFrame:
    """Train on all documents that are not ``held_out``, and score every row of ``docs``.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (the log10 probability under a smoothed unigram model), ``score`` (the log10 probability under the
    full model, with the hidden state carried across the whole document) and ``perplexity``.

    An empty or null text is a single end token. A null ``held_out`` is treated as false. Duplicate rows are counted
    and scored separately. If there are no training documents, the model stays untrained. Scores do not depend on
    the input partitioning.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(False)).alias("held_out"),
        text_bytes().alias("text"),
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        word_counts = stage(
            _count_words(texts.where(~col("held_out")).select("text"), settings.pools)
        )
        lexicon = _Lexicon.build(word_counts, settings)
        encoded = stage(
            _encode_documents(texts, lexicon).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        network = _train(encoded.where(~col("held_out")), lexicon, settings)

    non_broadcast_words = encoded.select("row", explode("unsent").alias("word"))
    joined_totals = (
        skew_aware_join(
            non_broadcast_words,
            word_counts.select("word", "count"),
            "word",
            spread_by=["row"],
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("n_joined"),
            F.sum(log10(col("count") + SMOOTHING)).alias("log_joined"),
        )
    )
    n_known = col("n_sent") + coalesce_zero("n_joined")
    log_counts = (
        col("log_sent")
        + coalesce_zero("log_joined")
        + (col("n_tokens") - n_known) * math.log10(SMOOTHING)
    )
    score = col("log_units") + log_counts - col("log_masses")
    log_total = math.log10(lexicon.tokens + SMOOTHING * (lexicon.distinct + 1))
    return skew_aware_join(
        _predict(encoded, network), stage(joined_totals), "row", "left", spread_by=()
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        n_known.alias("n_known"),
        lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )


@dataclass(frozen=True)
class _Lexicon:
    """A bounded vocabulary for broadcasting: the most frequent ``words``, and the unit id of each word and pool."""

    tokens: int
    distinct: int
    words: pd.Index
    counts: np.ndarray
    word_units: np.ndarray
    pool_units: np.ndarray
    masses: np.ndarray

    @classmethod
    def build(cls, word_counts: DataFrame, settings: LanguageModelSettings) -> _Lexicon:
        n_word_units = settings.classes * settings.class_size - settings.pools
        masses = np.concatenate(
            [np.zeros(n_word_units), np.full(settings.pools, SMOOTHING)]
        )
        pool_totals = (
            word_counts.groupBy("pool")
            .agg(F.sum("count").alias("tokens"), F.count("*").alias("words"))
            .collect()
        )
        for pool, n_tokens, n_words in pool_totals:
            masses[n_word_units + pool] += n_tokens + SMOOTHING * n_words

        top_rows = (
            word_counts.orderBy(col("word") != END_WORD, desc("count"), "word")
            .limit(n_word_units)
            .collect()
        )
        masses[END_UNIT] = SMOOTHING
        for rank, (_, pool, count) in enumerate(top_rows):
            masses[rank] = count + SMOOTHING
            masses[n_word_units + pool] -= masses[rank]

        # After the end unit, assign ids by descending frequency so that each class has units of similar frequency.
        order = np.concatenate([[END_UNIT], 1 + np.argsort(-masses[1:], kind="stable")])
        unit_ids = np.argsort(order).astype(np.uint16)
        top_words = pd.DataFrame(
            [(word, count) for word, _, count in top_rows] or [(END_WORD, 0)],
            columns=["word", "count"],
        )
        vocab = pd.concat(
            [top_words, _select_frequent_words(word_counts, settings.broadcast_words)]
        ).drop_duplicates("word")
        return cls(
            tokens=sum(row.tokens for row in pool_totals),
            distinct=sum(row.words for row in pool_totals),
            words=pd.Index(vocab["word"].to_numpy()),
            counts=vocab["count"].to_numpy(),
            word_units=unit_ids[: len(top_words)],
            pool_units=unit_ids[n_word_units:],
            masses=masses[order],
        )


def _select_frequent_words(word_counts: DataFrame, limit: int) -> pd.DataFrame:
    """Return at most ``limit`` frequent words, using a count threshold so that no task has to rank them all."""
    count_bucket = floor(4 * log2("count"))
    min_bucket = math.inf
    for bucket, n_words in sorted(
        word_counts.groupBy(count_bucket).count().collect(), reverse=True
    ):
        limit -= n_words
        if limit >= 0:
            min_bucket = bucket
    return (
        word_counts.where(count_bucket >= min_bucket)
        .select("word", "count")
        .toArrow()
        .to_pandas()
    )


def _tokenize(
    batch: pa.RecordBatch, n_pools: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's hash, each token's pool id, and the document offsets."""
    words = find_word_spans([text.lower() for text in batch["text"].to_pylist()])
    pool_by_prefix = (mix64(np.arange(2**16)) % np.uint64(n_pools)).astype(np.int32)
    first_byte = words.bytes_at(words.starts)
    second_byte = words.bytes_at(np.minimum(words.starts + 1, words.ends - 1))
    pool_ids = pool_by_prefix[first_byte << 8 | second_byte]
    doc_ends = words.bounds[1:]
    hashes = np.insert(words.hashes.view(np.int64), doc_ends, END_WORD)
    return (
        hashes,
        np.insert(pool_ids, doc_ends, 0),
        lengths_to_offsets(words.counts + 1),
    )


def _count_words(texts: DataFrame, n_pools: int) -> DataFrame:
    def count_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, "text", COUNT_CHUNK_BYTES):
            tokenized_chunks = [
                _tokenize(chunk, n_pools)[:2]
                for chunk in split_batches([batch], "text")
            ]
            hashes, pool_ids = map(np.concatenate, zip(*tokenized_chunks))
            codes, words = pd.factorize(hashes, size_hint=len(hashes) // 8)
            word_pools = np.empty(len(words), np.int32)
            word_pools[codes] = pool_ids
            yield {"word": words, "pool": word_pools, "count": np.bincount(codes)}

    partial_counts = map_batches(
        texts, count_batches, "word long, pool int, count long"
    )
    return partial_counts.groupBy("word", "pool").agg(F.sum("count").alias("count"))


def _encode_documents(texts: DataFrame, lexicon: _Lexicon) -> DataFrame:
    """Encode each document as unit ids, with totals for its broadcast words and the remaining words in ``unsent``."""
    broadcast_lexicon = texts.sparkSession.sparkContext.broadcast(lexicon)

    def encode_batches(batches: Batches) -> Iterator[Columns]:
        vocab = broadcast_lexicon.value
        log_counts = np.log10(vocab.counts + SMOOTHING)
        log_masses = np.log10(np.maximum(vocab.masses, SMOOTHING))
        for batch in split_batches(batches, "text"):
            hashes, pool_ids, offsets = _tokenize(batch, len(vocab.pool_units))
            word_indices = vocab.words.get_indexer(hashes)
            has_unit = (word_indices >= 0) & (word_indices < len(vocab.word_units))
            units = np.where(
                has_unit,
                vocab.word_units.take(word_indices, mode="clip"),
                vocab.pool_units[pool_ids],
            )
            is_broadcast = (word_indices >= 0) & (vocab.tokens > 0)
            n_broadcast = segment_sums(is_broadcast, offsets)
            yield {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "units": [
                    units[start:end].tobytes()
                    for start, end in zip(offsets, offsets[1:])
                ],
                "n_tokens": np.diff(offsets),
                "n_sent": n_broadcast,
                "log_sent": segment_sums(
                    log_counts[word_indices] * is_broadcast, offsets
                ),
                "log_masses": segment_sums(log_masses[units], offsets),
                "unsent": pa.ListArray.from_arrays(
                    offsets - lengths_to_offsets(n_broadcast), hashes[~is_broadcast]
                ),
            }

    return map_batches(
        texts, encode_batches, f"{_DOC_TOTALS_SCHEMA}, units binary, unsent array<long>"
    )


def _train(
    encoded: DataFrame, lexicon: _Lexicon, settings: LanguageModelSettings
) -> LanguageNetwork:
    """Train the network, assigning documents pseudorandomly to phases and shards. Each is used once per epoch."""
    masses = lexicon.masses.reshape(settings.classes, settings.class_size)
    network = LanguageNetwork.from_frequencies(
        masses,
        settings.embedding_size,
        settings.state_size,
        settings.window,
        settings.seed,
    )
    phase_ends = [
        *(
            int(end)
            for end in np.cumsum(settings.warm_up_tokens)
            if end < lexicon.tokens
        ),
        lexicon.tokens,
    ]
    for epoch in range(settings.epochs if lexicon.tokens else 0):
        bucketed = encoded.select(
            draw(
                NUM_RANDOM_BUCKETS, lit(settings.seed + epoch), "doc_id", "units"
            ).alias("lot"),
            "units",
        )
        for phase, (start, end) in enumerate(zip([0, *phase_ends], phase_ends)):
            phase_docs = bucketed.where(
                col("lot").between(
                    NUM_RANDOM_BUCKETS * start // lexicon.tokens,
                    NUM_RANDOM_BUCKETS * end // lexicon.tokens - 1,
                )
            )
            n_shards = math.ceil((end - start) / settings.shard_tokens)
            shards = phase_docs.repartitionById(
                n_shards, (col("lot") % n_shards).cast("int")
            ).sortWithinPartitions("lot")
            network = _train_and_average(
                network, shards, settings.learning_rate / (1 + phase)
            )
    return network


def _train_and_average(
    network: LanguageNetwork, shards: DataFrame, learning_rate: float
) -> LanguageNetwork:
    """Train one replica per partition and average the replicas, weighted by token count (McDonald et al., 2010)."""

    def train_partition(batches: Batches) -> Iterator[np.ndarray]:
        replica = network.with_vector(network.as_vector())
        n_tokens = 0
        optimizer = Adam(replica.weights)
        for stream in _iter_token_streams(batches):
            replica.train(stream, optimizer, learning_rate)
            n_tokens += len(stream)
        yield np.append(replica.as_vector(), 1) * n_tokens

    weighted_sum = sum_over_partitions(
        shards, train_partition, len(network.as_vector()) + 1
    )
    return (
        network.with_vector(weighted_sum[:-1] / weighted_sum[-1])
        if weighted_sum[-1]
        else network
    )


def _iter_token_streams(batches: Batches) -> Iterator[np.ndarray]:
    """Yield a shard's concatenated documents in chunks that do not depend on batch boundaries."""
    buffer = bytearray()
    for batch in batches:
        for units in batch["units"].to_pylist():
            buffer += units
            if len(buffer) >= UNIT_CHUNK_BYTES:
                yield np.frombuffer(buffer, np.uint16)
                buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, np.uint16)


def _predict(encoded: DataFrame, network: LanguageNetwork) -> DataFrame:
    def predict_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, "units", UNIT_CHUNK_BYTES):
            log_probs = network.log_likelihoods(
                [
                    np.frombuffer(units, np.uint16)
                    for units in batch["units"].to_pylist()
                ]
            )
            yield {
                **dict(zip(batch.schema.names, batch.columns)),
                "log_units": log_probs / math.log(10),
            }

    return map_batches(
        encoded.drop("unsent"),
        predict_batches,
        f"{_DOC_TOTALS_SCHEMA}, row long, log_units double",
    )
