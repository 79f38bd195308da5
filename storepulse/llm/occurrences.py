"""Find the first occurrence of every hash with a single range-partitioned sort. Uses only built-in Spark functions.

Rows are partitioned on both hash and document to avoid skew: a hash found in a third of the corpus is spread over a
third of the tasks. Only hashes on a range boundary can span partitions, so only those need a second aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.documents import shuffle_partitions
from storepulse.scratch import materialize

_SAMPLED_DOCUMENTS_PER_RANGE = 50


def sample_for_partitioning(documents: DataFrame) -> DataFrame:
    """Sample enough documents to estimate balanced range bounds. The sample affects partitioning, never results."""
    sample_size = _SAMPLED_DOCUMENTS_PER_RANGE * shuffle_partitions(documents)
    return documents.sample(min(1.0, sample_size / max(documents.count(), 1)), seed=0)


def compute_range_bounds(
    sample: DataFrame, sort_cols: Sequence[str]
) -> list[tuple[int, ...]]:
    """Return the upper bounds of equal-sized ranges over the integer `sort_cols`, at most one per shuffle partition."""
    partitioned = (
        sample.select(*sort_cols)
        .dropna()
        .repartitionByRange(shuffle_partitions(sample), *sort_cols)
    )
    bounds = partitioned.groupBy(F.spark_partition_id()).agg(
        F.max(F.struct(*sort_cols)).alias("end")
    )
    return sorted(tuple(row["end"]) for row in bounds.collect())


def integer_array(values: Sequence[int]) -> Column:
    """Build a constant array column. Passing the values as a single string avoids one JVM call per element."""
    return (
        F.split(F.lit(",".join(map(str, values))), ",") if values else F.array()
    ).cast("array<long>")


def with_range_id(
    df: DataFrame, sort_cols: Sequence[str], bounds: Sequence[tuple[int, ...]]
) -> DataFrame:
    """Add `range`, the number of `bounds` that sort before the row, using binary search."""
    bound_arrays = [integer_array(values) for values in zip(*bounds)]
    df = df.withColumn("range", F.lit(0))
    for power in reversed(range(len(bounds).bit_length())):
        probe = F.col("range") + ((1 << power) - 1)
        is_after = F.lit(False)
        for column, values in zip(reversed(sort_cols), reversed(bound_arrays)):
            bound = F.get(values, probe)
            is_after = (F.col(column) > bound) | ((F.col(column) == bound) & is_after)
        df = df.withColumn(
            "range", F.when(is_after, probe + 1).otherwise(F.col("range"))
        )
    return df


def find_duplicate_occurrences(
    occurrences: DataFrame,
    sample: DataFrame,
    key_cols: Sequence[str],
    position_cols: Sequence[str],
    min_documents: int,
) -> DataFrame:
    """Return all but the first occurrence of each key that appears in at least `min_documents` documents.

    `key_cols` are the hash columns. `position_cols` order a key's occurrences and start with the document column. None
    may contain nulls. `sample` holds the occurrences in the documents chosen by `sample_for_partitioning`. The result
    has `position_cols` and `first`, a struct of the same columns for the first occurrence.
    """
    document = F.col(position_cols[0])
    position = F.struct(*position_cols)
    sort_cols = [key_cols[0], position_cols[0]]
    bounds = compute_range_bounds(sample, sort_cols)[:-1]
    boundary_hashes = integer_array([bound[0] for bound in bounds])
    on_boundary = [
        F.col(key_cols[0]).eqNullSafe(F.get(boundary_hashes, F.col("range") - offset))
        for offset in (0, 1)
    ]
    # The hash comes first because Spark sorts fastest on the leading column, and `range` is constant within a task.
    hash_window = Window.partitionBy(*key_cols, "range")
    ordered_window = hash_window.orderBy(*position_cols)

    candidates = materialize(
        with_range_id(occurrences, sort_cols, bounds)
        .repartitionById(len(bounds) + 1, "range")
        .withColumns(
            {
                "first": F.first(position).over(
                    ordered_window.rowsBetween(
                        Window.unboundedPreceding, Window.currentRow
                    )
                ),
                "new_document": document != F.lag(document).over(ordered_window),
                "may_continue": on_boundary[0] | on_boundary[1],
            }
        )
        .filter(F.col("may_continue") | (position != F.col("first")))
        .withColumn("documents", 1 + F.count_if("new_document").over(hash_window))
        .filter(F.col("may_continue") | (F.col("documents") >= min_documents))
        .select(
            *position_cols,
            "first",
            "new_document",
            F.when(F.col("may_continue"), F.struct(*key_cols)).alias("open_key")
        )
    )
    boundary_rows = candidates.filter(F.isnotnull("open_key")).drop("first")
    is_new_document = F.coalesce("new_document", F.lit(True))
    first_occurrences = (
        boundary_rows.groupBy("open_key")
        .agg(
            F.min(position).alias("first"),
            F.count_if(is_new_document).alias("documents"),
        )
        .filter(F.col("documents") >= min_documents)
    )
    # Safe to broadcast: at most one row per range.
    boundary_duplicates = boundary_rows.join(
        F.broadcast(first_occurrences), "open_key"
    ).filter(position != F.col("first"))
    return (
        candidates.filter(F.isnull("open_key"))
        .select(*position_cols, "first")
        .union(boundary_duplicates.select(*position_cols, "first"))
    )
