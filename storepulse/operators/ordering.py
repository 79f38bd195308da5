"""Ordered window operations over a whole table, or over groups too large for one task.

Spark processes each window partition in a single task. These operators instead split the rows into range
partitions of similar size, apply the window within each, and carry one row of context between partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import ColumnOrName
from storepulse.scratch import materialize

MAX_SMALL_GROUP_ROWS = 20_000

_KEY_COUNT_THRESHOLD = 1000
_RANGE_COLUMN = "_range"


def _assign_range_partitions(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a zero-based range partition ID. Boundaries are sampled rows, so only the last partition can be empty.

    The result is materialized because recomputing it could sample different boundaries.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            _RANGE_COLUMN, F.spark_partition_id()
        )
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[ColumnOrName], amount: Column, output_column: str
) -> DataFrame:
    """Add the cumulative sum of the integer `amount`, ordered by `order_by` and including the current row."""
    partitioned = _assign_range_partitions(df, order_by)
    # Collects only one row per shuffle partition, regardless of table size.
    totals = dict(partitioned.groupBy(_RANGE_COLUMN).agg(F.sum(amount)).collect())
    ordered_totals = (totals.get(index) or 0 for index in range(max(totals, default=0)))
    partition_offset = F.lit(list(accumulate(ordered_totals, initial=0)))[
        F.col(_RANGE_COLUMN)
    ]
    window = (
        Window.partitionBy(_RANGE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.withColumn(
        output_column, partition_offset + F.sum(amount).over(window)
    ).drop(_RANGE_COLUMN)


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_column: str
) -> DataFrame:
    """Add a global row number starting at 1, ordered by `order_by`, with no gaps or duplicates."""
    return with_running_total(df, order_by, F.lit(1), output_column)


def _find_skewed_keys(df: DataFrame, key: str, small_group: int) -> DataFrame:
    """Return the keys estimated to exceed `small_group` rows. Sampling error affects only performance."""
    fraction = min(1.0, 100 / small_group)
    sample_counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    return sample_counts.filter(F.col("count") > small_group * fraction).select(key)


def _with_lag(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], values: Column
) -> DataFrame:
    return df.withColumn(
        "previous",
        F.lag(values).over(Window.partitionBy(*partition_by).orderBy(*order_by)),
    )


def _with_lag_across_ranges(
    df: DataFrame, key: str, order_by: Sequence[str], values: Column
) -> DataFrame:
    partitioned = _assign_range_partitions(df, [key, *order_by])
    # Copy each partition's last row into the next partition, where it sorts first and supplies the lag value.
    boundary_rows = (
        partitioned.groupBy(_RANGE_COLUMN)
        .agg(F.max_by(F.struct(*df.columns), F.struct(key, *order_by)).alias("last"))
        .select(
            "last.*",
            (F.col(_RANGE_COLUMN) + 1).alias(_RANGE_COLUMN),
            F.lit(True).alias("_lent"),
        )
    )
    combined = partitioned.withColumn("_lent", F.lit(False)).unionByName(boundary_rows)
    return (
        _with_lag(combined, [key, _RANGE_COLUMN], order_by, values)
        .filter(~F.col("_lent"))
        .drop(_RANGE_COLUMN, "_lent")
    )


def with_previous_row(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    small_group: int = MAX_SMALL_GROUP_ROWS,
) -> DataFrame:
    """Add `previous`, a struct of the preceding row with the same `key`, or null for the key's first row.

    The key must be non-null, and `order_by` must be unique within it. Keys with more than about `small_group` rows
    are range-partitioned. If there are few such keys, the rest use a regular window, which is cheaper.
    """
    values = F.struct(*(column for column in df.columns if column != key))
    skewed_keys = [
        row[key]
        for row in _find_skewed_keys(df, key, small_group).take(
            _KEY_COUNT_THRESHOLD + 1
        )
    ]
    if not skewed_keys:
        return _with_lag(df, [key], order_by, values)
    if len(skewed_keys) > _KEY_COUNT_THRESHOLD:
        return _with_lag_across_ranges(df, key, order_by, values)
    is_skewed = F.col(key).isin(skewed_keys)
    unskewed_df = _with_lag(df.filter(~is_skewed), [key], order_by, values)
    return unskewed_df.unionByName(
        _with_lag_across_ranges(df.filter(is_skewed), key, order_by, values)
    )
