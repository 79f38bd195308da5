"""Deduplication and top-N selection by key. Null keys are treated as a single group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import ColumnOrName
from storepulse.operators.joins import semi_join_null_safe


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first `n` rows per key according to `order_by`, numbered from 1 in `rank_column`.

    Spark applies the limit to each input partition before the shuffle (a partial `WindowGroupLimit`),
    so even a heavily skewed key shuffles at most `n` rows per partition.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_column, F.row_number().over(window)).filter(
        F.col(rank_column) <= n
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName] = ("line_no",)
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`. `dropDuplicates` would keep an arbitrary row."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row counts in `copies`."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias("copies")).filter(F.col("copies") > 1)
    )


def find_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicated key, including the first occurrence."""
    return semi_join_null_safe(df, find_duplicate_keys(df, keys), keys)
