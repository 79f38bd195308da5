"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions import ColumnOrName, as_column
from storepulse.functions.times import period_index
from storepulse.scratch import materialize

_MAX_COALESCE_PARTITIONS = 1_000_000
_BLOOM_FILTER_MAX_WORDS = 1 << 20


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str] | Column | list[Column],
    how: str = "left",
) -> DataFrame:
    """Join `df`, whose keys may be heavily skewed, to a lookup table with few rows per key.

    No broadcast is forced: Spark broadcasts `lookup_df` only if it is small enough, and otherwise shuffles
    both sides and splits the skewed partitions of `df`. This skew join optimization requires both sides to
    come directly from a shuffle, which a table just grouped by the join key does not. `coalesce` with a very
    high partition count moves no data, but makes Spark discard the known partitioning.
    """
    return df.join(lookup_df.coalesce(_MAX_COALESCE_PARTITIONS), on, how)


def join_within_interval(
    events: DataFrame,
    time_column: str,
    intervals: DataFrame,
    start: ColumnOrName,
    duration: timedelta,
    on: str,
) -> DataFrame:
    """Join each event to the intervals with the same key that contain its timestamp. The end is exclusive.

    Time is bucketed into periods of `duration`, so each interval spans two. Joining on key and period
    compares an event only with nearby intervals rather than with every interval for its key.
    """
    start, end = as_column(start), as_column(start) + duration
    periods = F.sequence(period_index(start, duration), period_index(end, duration))
    candidates = lookup(
        events.withColumn("_period", period_index(time_column, duration)),
        intervals.withColumn("_period", F.explode(periods)),
        [on, "_period"],
        "inner",
    )
    return candidates.filter(
        (F.col(time_column) >= start) & (F.col(time_column) < end)
    ).drop("_period")


def assign_surrogate_ids(df: DataFrame, column: str, id_column: str) -> DataFrame:
    """Map each distinct value of `column` to an arbitrary 64-bit ID that is cheaper to join on.

    The result is materialized because the IDs are nondeterministic.
    """
    return materialize(
        df.select(column)
        .distinct()
        .withColumn(id_column, F.monotonically_increasing_id())
    )


def semi_join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key occurs in `lookup_df`, using null-safe equality."""
    lookup_keys = lookup_df.select(
        *(F.col(key).alias(f"_wanted_{key}") for key in keys)
    )
    join_conditions = [F.col(key).eqNullSafe(F.col(f"_wanted_{key}")) for key in keys]
    return lookup(df, lookup_keys, join_conditions, "left_semi")


def prefilter_with_bloom(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` whose key is in `keys_df`, plus some false positives, without shuffling `df`.

    The Bloom filter is capped at 2 ** 20 words, so it can be broadcast regardless of the number of keys.
    The false positive rate stays below 10% for up to about ten million keys.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(_BLOOM_FILTER_MAX_WORDS))
    first_bit, second_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (0, 6)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bloom_filter),
        [word_index == F.col("_word"), F.col("_bits").bitwiseAND(mask) == mask],
        "left_semi",
    )
