"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, make_valid_utf8

# Unicode whitespace and the separators U+001C to U+001F, in code point order.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def coalesce_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD instead of failing."""
    return make_valid_utf8(data.cast("string"))


def escape_regex(text: str) -> str:
    """Escape ``text`` for use as a literal in a Java regular expression."""
    return "".join(
        f"\\{char}" if char.isascii() and not char.isalnum() else char for char in text
    )
