"""Thresholds and validation rules for star ratings and rating histograms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions import ColumnOrName, as_column
from storepulse.functions.numbers import sum_columns

STARS = (1, 2, 3, 4, 5)
LOW_RATING = 2
HIGH_RATING = 4


def is_valid(score: ColumnOrName) -> Column:
    """Return whether the score is within the star rating range. Fractional scores such as 3.5 are valid."""
    return as_column(score).between(STARS[0], STARS[-1])


def is_low(score: ColumnOrName) -> Column:
    """Return whether the score is two stars or fewer."""
    return as_column(score) <= LOW_RATING


def is_high(score: ColumnOrName) -> Column:
    """Return whether the score is four stars or more."""
    return as_column(score) >= HIGH_RATING


def is_valid_histogram(histogram: ColumnOrName) -> Column:
    """Return whether the array has exactly one non-negative count per star, or null for null input."""
    all_counts_valid = F.forall(
        histogram, lambda count: count.isNotNull() & (count >= 0)
    )
    return (F.array_size(histogram) == len(STARS)) & all_counts_valid


def histogram_total(histogram: ColumnOrName) -> Column:
    """Sum the counts in a valid histogram, using decimals to prevent overflow."""
    return sum_columns(
        F.get(histogram, index).cast("decimal(20,0)") for index in range(len(STARS))
    )
