"""Parsers for numbers, install labels and prices, and arithmetic helpers for reports."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions import ColumnOrName, as_column
from storepulse.functions.text import trimmed

# Spark's cast alone would also accept "4d", "0x1p3" and "inf".
_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_ABBREVIATED_COUNT_PATTERN = r"\A\d++(?:\.\d++)?[KMB]?\z"
_COUNT_LIMIT = float(2**63)

# Multipliers for the suffixes of abbreviated install labels.
MAGNITUDES = {"K": 1e3, "M": 1e6, "B": 1e9}


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinity with null. Relies on Spark ordering NaN above infinity."""
    number = as_column(number)
    return F.when(F.abs(number) < float("inf"), number)


def to_number(text: ColumnOrName) -> Column:
    """Parse a decimal string such as `+4`, `.5` or `5e0` as a double, returning null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def truncate_to_long(number: ColumnOrName) -> Column:
    """Truncate a double toward zero, returning null if it overflows a 64-bit integer."""
    number = as_column(number)
    return F.when(F.abs(number) < _COUNT_LIMIT, number.try_cast("bigint"))


def to_count(text: ColumnOrName) -> Column:
    """Parse a decimal string as a long, truncating toward zero. Integers are cast directly to avoid precision loss."""
    text = as_column(text)
    count = F.coalesce(
        text.try_cast("bigint"), truncate_to_long(text.try_cast("double"))
    )
    return F.when(text.rlike(_NUMBER_PATTERN), count)


def zero_if_null(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def lenient_installs(label: ColumnOrName) -> Column:
    """Parse an install label such as `10,000+` or `2.5M`, falling back to extracting its digits."""
    # Upper-cases the suffix; the comma and the plus sign have no replacement and are dropped.
    normalized = F.translate(trimmed(label), "kmb,+", "KMB")
    amount = F.rtrim(normalized, F.lit("".join(MAGNITUDES))).try_cast("double")
    factors = [
        F.when(normalized.endswith(suffix), factor)
        for suffix, factor in MAGNITUDES.items()
    ]
    scaled = truncate_to_long(amount * F.coalesce(*factors, F.lit(1.0)))
    digits = F.regexp_replace(normalized, "[^0-9]", "").try_cast("bigint")
    return F.when(normalized.rlike(_ABBREVIATED_COUNT_PATTERN), scaled).otherwise(
        digits
    )


def strict_installs(label: ColumnOrName) -> Column:
    """Parse an install label after removing commas and plus signs, returning 0 if it is not numeric."""
    return zero_if_null(to_count(F.translate(label, ",+", "")))


def strict_price(text: ColumnOrName) -> Column:
    """Parse a price after removing dollar signs, returning 0 if it is not numeric."""
    return zero_if_null(to_number(F.translate(text, "$", "")))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, rounded half to even to two decimal places.

    Scaling before a single division preserves exact rounding ties, so 1 / 32 gives 3.12.
    """
    return F.rint(F.try_divide(numerator * 10_000, denominator)) / 100


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)
