"""Document keys, and helpers for joining results back to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, nullif, xxhash64

from linkflow.plans.skew import skew_aware_join, prefilter

# Non-null composite key that identifies and orders documents: the id and a hash of the text.
KEY_COLUMNS = ("doc", "digest")
NULL_ID_SENTINEL = 2**63 - 1


def text_bytes(column: str = "text") -> Column:
    """Encode the text as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def text_digest() -> Column:
    return xxhash64(text_bytes()).alias("digest")


def key_columns() -> list[Column]:
    return [
        coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)).alias("doc"),
        text_digest(),
    ]


def key_to_doc_id(doc_key: Column) -> Column:
    """Convert the ``doc`` key column back to ``doc_id``, mapping the sentinel to null."""
    return nullif(doc_key, lit(NULL_ID_SENTINEL))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for a null id."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold, lit(False)
    )


def join_by_key(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join documents to a materialized table with one row per key, nesting their columns in a ``row`` struct.

    Left and anti joins are assumed to match few documents, so those that definitely have no match bypass the shuffle.
    Heavily duplicated rows (hot keys) also bypass it.
    """
    keyed_docs = docs.select(F.struct("*").alias("row"), *key_columns())
    keys = lookup_df.select(*KEY_COLUMNS)
    if how == "semi":
        return skew_aware_join(keyed_docs, lookup_df, KEY_COLUMNS, how, spread_by=None)
    joined = skew_aware_join(
        prefilter(keyed_docs, keys),
        lookup_df,
        KEY_COLUMNS,
        how,
        spread_by=None,
        keys_like=keyed_docs,
    )
    return joined.unionByName(
        prefilter(keyed_docs, keys, "anti"), allowMissingColumns=True
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, evaluating it once. Existing columns with the same name are replaced."""
    nested = df.select(F.struct("*").alias("row"), struct.alias("added"))
    return unpack(nested.select("row", "added.*"))


def unpack(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct into columns. Top-level columns replace fields with the same name."""
    added_columns = [name for name in df.columns if name != "row"]
    retained_fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in retained_fields), *added_columns
    )
