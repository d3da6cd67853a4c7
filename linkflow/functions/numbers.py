"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    floor,
    lit,
    log10,
    pmod,
    try_divide,
    xxhash64,
)


def coalesce_zero(col: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(col, lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return coalesce_zero(try_divide(numerator, denominator))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide using integer arithmetic; ``floor(a / b)`` loses precision beyond 2**53."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def score_sort_key(score: Column | str, digits: int = 9) -> Column:
    """Build a sort key that treats positive scores as tied if they match to ``digits`` significant digits.

    Floating-point sums depend on the order of addition, so scores that should be equal can differ in
    their last bits from run to run. Sorting on this key lets a second column break such ties deterministically.
    """
    exponent = floor(log10(score))
    leading_digits = floor(
        try_divide(score, F.pow(10.0, exponent - (digits - 1))) + 0.5
    )
    values_per_decade = 9 * 10 ** (digits - 1)
    return exponent * values_per_decade + leading_digits


def draw(bound: Column | int, *key_cols: Column | str) -> Column:
    """Return a deterministic pseudo-random integer in ``[0, bound)`` by hashing ``key_cols``.

    Unlike ``rand``, the result is stable across partitionings and task retries.
    """
    return pmod(xxhash64(*key_cols), lit(bound))
