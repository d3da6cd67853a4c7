"""Pack tokenized documents into training sequences with Harmonic bin packing (Lee and Lee, 1985).

A piece longer than 1/(k+1) of a sequence and at most 1/k belongs to size class k, and each sequence of that class
holds exactly k pieces. A worker therefore only needs the number of preceding pieces in each class to fill its
sequences independently of other workers. The last class holds all smaller pieces, concatenated.

Harmonic packing of whole documents wastes about a fifth of the capacity. To reduce this, a document that would
leave too much of its slot empty is first split into pieces that exactly fill the slots of the next classes.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    element_at,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    raise_error,
    repeat,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from linkflow.functions.numbers import floor_div
from linkflow.llm.documents import text_bytes, unpack
from linkflow.llm.tasks import Batches, Columns, split_batches, map_batches
from linkflow.llm.tokenization import ID_BYTES, load_encoder, pack_ids
from linkflow.plans.ordered import with_running_total
from linkflow.plans.scratch import zstd_compression, stage, stage_result
from linkflow.plans.skew import skew_aware_join
from linkflow.sources.locations import StoragePath

# Larger chunks have a lower share of distinct words to tokenize, but each byte of text takes 20 bytes of memory.
TEXT_CHUNK_BYTES = 3 * 1024 * 1024


@dataclass(frozen=True)
class PackingRules:
    """Packing parameters: ``capacity`` ids per sequence, ``classes`` size classes, ``max_slack`` unused ids per slot."""

    capacity: int = 2048
    classes: int = 12
    max_slack: int = 32

    def __post_init__(self) -> None:
        if not 2 <= self.classes <= self.capacity or self.max_slack < 0:
            raise ValueError(
                "need from two classes to as many as the capacity, and a slack of 0 or more"
            )

    def piece_lengths(self, n_ids: int) -> list[int]:
        """Return the lengths of the pieces that a document of ``n_ids`` token ids is split into."""
        lengths = [self.capacity] * (n_ids // self.capacity)
        remaining = n_ids % self.capacity
        while remaining:
            pieces_per_sequence = self.capacity // remaining
            fits = (
                pieces_per_sequence >= self.classes
                or self.capacity // pieces_per_sequence - remaining <= self.max_slack
            )
            lengths.append(
                remaining if fits else self.capacity // (pieces_per_sequence + 1)
            )
            remaining -= lengths[-1]
        return lengths


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    pad_id: int,
    rules: PackingRules = PackingRules(),
) -> DataFrame:
    """Run :func:`split_into_pieces`, :func:`assign_pieces_to_sequences` and :func:`build_sequences` on ``docs``."""
    return build_sequences(
        assign_pieces_to_sequences(
            split_into_pieces(docs, tokenizer_file, end_id, rules), rules
        ),
        pad_id,
        rules,
    )


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    rules: PackingRules = PackingRules(),
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the token ids into pieces.

    Returns ``doc_id``, ``start`` (the piece's token offset in the document), ``length``, ``doc_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers). ``tokenizer_file`` is a ``tokenizers`` JSON file at any path that Spark
    can read. A null or empty text produces only the end id. Duplicate rows are packed separately.
    """
    spark = docs.sparkSession
    end_bytes = pack_ids([end_id])
    broadcast_tokenizer = spark.sparkContext.broadcast(
        StoragePath(spark, tokenizer_file).read_text()
    )

    def split_document(ids: bytes) -> list[tuple[int, int, int, bytes]]:
        n_tokens = len(ids) // ID_BYTES
        spans = itertools.pairwise(
            itertools.accumulate(rules.piece_lengths(n_tokens), initial=0)
        )
        return [
            (start, end - start, n_tokens, ids[ID_BYTES * start : ID_BYTES * end])
            for start, end in spans
        ]

    def tokenize_and_split(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, "text", TEXT_CHUNK_BYTES):
            encoded = load_encoder(broadcast_tokenizer.value)(batch["text"].to_pylist())
            yield {
                "doc_id": batch["doc_id"],
                "pieces": [split_document(ids + end_bytes) for ids in encoded],
            }

    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    schema = "doc_id long, pieces array<struct<start: long, length: long, doc_tokens: long, ids: binary>>"
    return map_batches(texts, tokenize_and_split, schema).select(
        "doc_id", inline("pieces")
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, rules: PackingRules = PackingRules()
) -> DataFrame:
    """Add ``size_class``, ``sequence_id`` and ``offset`` to pieces with a ``doc_id``, ``start`` and ``length``.

    Sequence ids are contiguous from 0, as are the token positions within each sequence. Pieces are ordered by a hash
    of ``doc_id``, ``start`` and ``length``, which randomizes the document order independently of the partitioning.
    Ties are broken by ``ids_crc32`` or ``ids`` if present; otherwise tied pieces are interchangeable. At most one
    sequence per class is left partially filled. Only the lengths are sorted; other columns are joined back at the end.
    """
    length = col("length").cast("long")
    validated_length = when(length.between(1, rules.capacity), length).otherwise(
        raise_error("a piece fits no sequence")
    )
    size_class = least(
        floor_div(lit(rules.capacity), validated_length), lit(rules.classes)
    ).cast("int")
    sort_hash = xxhash64("doc_id", "start", "length").alias("lot")
    piece_id = monotonically_increasing_id().alias("piece")
    sort_keys = (
        sort_hash,
        F.hash(
            "length", *sorted({"ids_crc32", "ids"}.intersection(pieces.columns))
        ).alias("tie"),
        piece_id,
    )
    with zstd_compression(pieces.sparkSession):
        classified = stage(
            pieces.select(
                struct("*").alias("row"),
                length,
                size_class.alias("size_class"),
                *sort_keys,
            )
        )
    layout = stage_result(
        pieces.sparkSession, lambda: _compute_layout(classified.drop("row"), rules)
    )
    return unpack(
        skew_aware_join(
            classified.select("row", "piece"), layout, "piece", spread_by=()
        ).drop("piece")
    )


def build_sequences(
    assigned_pieces: DataFrame, pad_id: int, rules: PackingRules = PackingRules()
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, the ``ids``, and their provenance in ``pieces``.

    The ids are padded to the capacity, unless the token count is a power of two.
    """
    piece = struct("offset", "doc_id", "start", "length", "ids")
    n_tokens = col("n_tokens")
    n_padding = (
        when(bit_count(n_tokens) == 1, 0)
        .otherwise(rules.capacity - n_tokens)
        .cast("int")
    )
    padding = unhex(repeat(lit(pack_ids([pad_id]).hex()), n_padding))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(piece)).alias("pieces"),
        )
        .withColumn("ids", concat(ids, padding))
        .withColumn("pieces", transform("pieces", lambda x: x.dropFields("ids")))
    )


def _compute_layout(classified: DataFrame, rules: PackingRules) -> DataFrame:
    # A class k sequence is full after k pieces. In the last class, it is full once the longest piece might not fit.
    load = when(col("size_class") < rules.classes, 1).otherwise(col("length"))
    load_limits = [
        *range(1, rules.classes),
        rules.capacity - rules.capacity // rules.classes + 1,
    ]
    with_load = stage(
        with_running_total(
            classified,
            ["size_class"],
            ["lot", "tie", "piece"],
            load,
            "load_before",
            all_hot=True,
        )
    )
    max_load_before = dict(with_load.groupBy("size_class").max("load_before").collect())
    n_sequences = [
        max_load_before.get(size_class, -1) // limit + 1
        for size_class, limit in enumerate(load_limits, 1)
    ]

    first_sequence_ids = list(itertools.accumulate(n_sequences, initial=0))
    sequence_id = _lookup_by_size_class(first_sequence_ids) + floor_div(
        col("load_before"), _lookup_by_size_class(load_limits)
    )
    offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("load_before")
    ) - col("length")
    with_sequence_id = with_load.withColumn("sequence_id", sequence_id)
    return with_sequence_id.select(
        "piece", "size_class", "sequence_id", offset.alias("offset")
    )


def _lookup_by_size_class(values: list[int]) -> Column:
    return element_at(lit(values).cast("array<long>"), col("size_class"))
