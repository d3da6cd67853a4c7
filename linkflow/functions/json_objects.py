"""Strict parsing and serialization of one JSON object per column value.

On its own, ``from_json`` accepts trailing text after the object and cannot distinguish a missing key from a null
value, or ``"12"`` from ``12``. It also rounds and reformats numbers. These differences matter for logs and events.

One Spark parser limitation remains: JSON nested about 1,000 levels deep is treated as invalid.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    json_object_keys,
    lit,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    to_json,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_STRING_TOKEN_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+")'
_STRING_TAG = "s"

# Group 1 captures the text before the next number outside a string; group 2, that number if it is in value position.
_NEXT_NUMBER_PATTERN = (
    r'(?s)\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,\]}])"
)
# Cheap pre-check for numbers that might not round-trip through the parser unchanged.
_LOSSY_NUMBER_PATTERN = r'(?:"\s*+:|[,\[])\s*+(?:-0|-?\d{19}|-?\d++[.eE])'


@dataclass(frozen=True)
class JsonObject:
    """Accessor for the top-level fields of ``source``. Keys are case-sensitive, and the last duplicate key wins."""

    source: Column
    members: Column
    mark: Column

    @property
    def valid(self) -> Column:
        """Whether the input is exactly one well-formed JSON object."""
        return self.members.isNotNull()

    @property
    def key_count(self) -> Column:
        return size(json_object_keys(self.source))

    def text(self, key: str, if_absent: Column | None = None) -> Column:
        """Return a field as text: strings as is, JSON null as null, anything else as compact JSON with verbatim numbers."""
        field, (open_delim, close_delim), quote = (
            self.members[key],
            _build_number_delimiters(self.mark),
            lit('"'),
        )
        delimiters = (
            concat(quote, open_delim),
            concat(close_delim, quote),
            open_delim,
            close_delim,
        )
        value = when(
            field.contains(self.mark), reduce(replace, delimiters, field)
        ).otherwise(field)
        if if_absent is None:
            return value
        is_absent = self.valid & ~array_contains(json_object_keys(self.source), key)
        return coalesce(value, when(is_absent, if_absent))


@dataclass(frozen=True)
class TypedJsonObject:
    """Type-aware accessor for a JSON object whose strings were tagged before parsing to distinguish them."""

    tagged: JsonObject

    @property
    def valid(self) -> Column:
        """Whether the input is exactly one well-formed JSON object."""
        return self.tagged.valid

    def string(self, key: str) -> Column:
        """Return the field if it is a JSON string, otherwise null."""
        value = self.tagged.text(_STRING_TAG + key)
        return when(
            value.startswith(_STRING_TAG), substr(value, lit(len(_STRING_TAG) + 1))
        )

    def integer(self, key: str) -> Column:
        """Return the field if it is a JSON integer that fits in 64 bits, otherwise null."""
        value = self.tagged.text(_STRING_TAG + key)
        return when(value.rlike(r"\A-?\d+\z"), value.try_cast("long"))


def parse_objects(
    df: DataFrame, text: Column, keys: Sequence[str]
) -> tuple[DataFrame, JsonObject]:
    """Parse the fields ``keys`` from ``text``. The returned accessor must be used with the returned DataFrame."""
    hashed_df = df.withColumn("_text", text).withColumn(
        "_mark", xxhash64("_text").cast("string")
    )

    # Quote numbers so they are parsed as strings. The delimiters include the input's hash to avoid colliding with it.
    open_delim, close_delim = _build_number_delimiters(col("_mark"))
    quoted_text = regexp_replace(
        "_text",
        _NEXT_NUMBER_PATTERN,
        concat(lit('$1"'), open_delim, lit("$2"), close_delim, lit('"')),
    )
    has_lossy_number = col("_text").rlike(_LOSSY_NUMBER_PATTERN)
    hashed_df = hashed_df.withColumn(
        "_text", when(has_lossy_number, quoted_text).otherwise(col("_text"))
    )

    # Parse the input as an array element between two sentinels. The sentinels contain the input's hash, so it
    # cannot close or reopen the array by injecting sentinels of its own.
    sentinel = lit('{"_mark":"'), "_mark", lit('"}')
    envelope = concat(
        lit('{"items":['), *sentinel, lit(","), "_text", lit(","), *sentinel, lit("]}")
    )
    fields_ddl = ", ".join(f"`{key}`: string" for key in ("_mark", *keys))
    parse_expr = from_json(
        envelope,
        f"items array<struct<{fields_ddl}>>, error string",
        _STRICT_JSON_OPTIONS,
    )

    # Exploding a one-element array stops Catalyst from inlining from_json into every filter and field that uses it.
    parsed_df = hashed_df.withColumn("_json", explode(array(parse_expr)))
    first, payload, last = (get("_json.items", index) for index in range(3))
    is_valid = (
        col("_json.error").isNull()
        & (first["_mark"] == col("_mark"))
        & (last["_mark"] == col("_mark"))
    )
    parsed_df = parsed_df.withColumn("_json", when(is_valid, payload))
    return parsed_df, JsonObject(col("_text"), col("_json"), col("_mark"))


def flag_valid_json(df: DataFrame, text: Column, output_col: str) -> DataFrame:
    """Add a boolean ``output_col`` indicating whether ``text`` is exactly one well-formed JSON value of any type."""
    # Only a single value parses in both wrappers: extra fields break the array, and extra elements break the object.
    flagged_df = df.withColumn(output_col, lit(True))
    for prefix, suffix in (('{"value":', "}"), ('{"value":[', "]}")):
        parsed_df, wrapper = parse_objects(
            flagged_df, concat(lit(prefix), text, lit(suffix)), []
        )
        flagged_df = parsed_df.withColumn(
            output_col, col(output_col) & wrapper.valid
        ).select(*flagged_df.columns)
    return flagged_df


def parse_typed_objects(
    df: DataFrame, text: Column, keys: Sequence[str]
) -> tuple[DataFrame, TypedJsonObject]:
    """Like :func:`parse_objects`, for callers that need to check a field's JSON type."""
    tagged_text = regexp_replace(text, _STRING_TOKEN_PATTERN, f'"{_STRING_TAG}$1')
    parsed_df, tagged_object = parse_objects(
        df, tagged_text, [_STRING_TAG + key for key in keys]
    )
    return parsed_df, TypedJsonObject(tagged_object)


def to_json_line(*cols: Column | str) -> Column:
    """Serialize columns as a single-line JSON object, including null fields."""
    return to_json(struct(*cols), {"ignoreNullFields": "false"})


def _build_number_delimiters(marker: Column) -> tuple[Column, Column]:
    return concat(lit("<"), marker, lit("(")), concat(lit(")"), marker, lit(">"))
