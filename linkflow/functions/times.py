"""UTC time expressions that do not depend on the session's time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from linkflow.functions.numbers import floor_div

# Timestamp format for all logs and events: second or microsecond precision, always in UTC.
ISO_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{6})?\+00:00\z"


def to_microseconds(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def period_index(ts: Column | str, duration: timedelta) -> Column:
    """Return the number of complete periods of length ``duration`` between the Unix epoch and ``ts``."""
    return floor_div(unix_micros(ts), to_microseconds(duration))


def period_start(ts: Column | str, duration: timedelta) -> Column:
    """Truncate ``ts`` to the start of its epoch-aligned period of length ``duration``."""
    return timestamp_micros(period_index(ts, duration) * to_microseconds(duration))


def to_utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(ts, timedelta(days=1)).cast("int"))


def format_iso_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00``, omitting the fractional seconds if zero."""
    # ``date_format`` would use the session time zone, so add the seconds to a TIMESTAMP_NTZ epoch instead.
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    datetime_str = timestamp_add("SECOND", unix_seconds(ts), epoch).cast("string")
    micros = pmod(unix_micros(ts), lit(1_000_000))
    fraction_str = when(micros == 0, "").otherwise(
        concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    )
    return concat(
        replace(datetime_str, lit(" "), lit("T")), fraction_str, lit("+00:00")
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ``text`` as a timestamp. Return null unless it matches ``ISO_PATTERN`` and is a valid date and time."""
    return when(text.rlike(ISO_PATTERN), text.try_cast("timestamp"))
