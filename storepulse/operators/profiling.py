"""Profile raw data and reconcile review counts across cleaning rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.numbers import zero_if_null
from storepulse.functions.text import is_blank, null_if_token
from storepulse.operators import strict
from storepulse.operators.catalog import listed_app_ids
from storepulse.operators.dedupe import keep_first
from storepulse.operators.review_log import filter_has_app_id
from storepulse.scratch import materialize


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each column as a string: null, blank and distinct counts, maximum length and most frequent value.

    A single scan computes value counts for all columns, and every metric is derived exactly from those counts.
    """
    string_df = df.select(*(F.col(name).cast("string") for name in columns))
    value_counts = (
        string_df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # A zero count per column keeps the columns of an empty table in the result.
    zero_counts = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(columns))), F.lit(None), F.lit(0)
    )
    value, count = F.col("value"), F.col("count")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rarity"), value))
    )
    return (
        value_counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("total_rows"),
            zero_if_null(F.sum(F.when(value.isNull(), count))).alias("null_values"),
            zero_if_null(F.sum(F.when(is_blank(value), count))).alias("blank_values"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_count"),
        )
    )


def match_columns(drifted_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Compare the value distribution of each string column in `drifted_df` with each one in `reference_df`.

    `overlap` is the histogram intersection: the sum over the `shared_values` of the smaller relative frequency.
    A pair is `proposed` as a rename if its overlap exceeds that of every other pair involving either column.
    Nulls and null tokens are ignored.
    """

    def compute_distribution(df: DataFrame, side: str) -> DataFrame:
        values = df.unpivot([], df.columns, side, "value").filter(
            null_if_token("value").isNotNull()
        )
        counts = materialize(values.groupBy(side, "value").count())
        # Small enough to broadcast: one row per column.
        totals = F.broadcast(counts.groupBy(side).agg(F.sum("count").alias("total")))
        return counts.join(totals, side).select(
            side, "value", (F.col("count") / F.col("total")).alias(f"{side}_share")
        )

    sides = ["drifted_column", "usual_column"]
    shared_values = compute_distribution(drifted_df, sides[0]).join(
        compute_distribution(reference_df, sides[1]), "value"
    )
    all_pairs = drifted_df.sparkSession.range(0, 1, 1, 1)
    for side, df in zip(sides, (drifted_df, reference_df)):
        all_pairs = all_pairs.withColumn(side, F.explode(F.lit(df.columns)))
    pairs = (
        shared_values.select(
            *sides,
            F.least(*(f"{side}_share" for side in sides))
            .cast("decimal(30,28)")
            .alias("share"),
        )
        .union(all_pairs.select(*sides, F.lit(None)))
        .groupBy(*sides)
        # Decimal sums do not depend on row order, so identical columns tie.
        .agg(
            F.count("share").alias("shared_values"),
            zero_if_null(F.sum("share").cast("double")).alias("overlap"),
        )
    )
    overlap_ranks = (
        F.count("*").over(
            Window.partitionBy(side).orderBy(F.round("overlap", 14).desc())
        )
        for side in sides
    )
    return pairs.withColumn(
        "proposed", (F.col("overlap") > 0) & (F.greatest(*overlap_ranks) == 1)
    )


def reconcile_counts(raw_reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Compare per-app review counts and average scores under the lenient, strict and warehouse rules."""
    by_review = (
        filter_has_app_id(raw_reviews)
        .groupBy("app_id", "reviewId")
        .agg(
            F.count("*").alias("rows"),
            F.count("score").alias("scores"),
            F.sum("score").alias("score_sum"),
        )
    )
    raw_stats = by_review.groupBy("app_id").agg(
        F.sum("rows").alias("raw_rows"),
        zero_if_null(F.sum(F.when(F.col("reviewId").isNotNull(), F.col("rows")))).alias(
            "lenient_reviews"
        ),
        F.try_divide(F.sum("score_sum"), F.sum("scores")).alias("lenient_avg"),
        F.count("reviewId").alias("distinct_reviews"),
    )
    strict_stats = (
        strict.validate_reviews(keep_first(raw_reviews, ["reviewId"]))
        .filter(F.col("outcome") == strict.ACCEPTED)
        .groupBy("app_id")
        .agg(
            F.count("reviewId").alias("strict_reviews"),
            F.avg("score").alias("strict_avg"),
        )
    )
    return (
        raw_stats.join(strict_stats, "app_id", "left")
        .join(
            listed_app_ids(apps).withColumn("is_listed", F.lit(True)), "app_id", "left"
        )
        .select(
            "app_id",
            "raw_rows",
            "lenient_reviews",
            "lenient_avg",
            zero_if_null("strict_reviews").alias("strict_reviews"),
            "strict_avg",
            zero_if_null(F.when(F.col("is_listed"), F.col("distinct_reviews"))).alias(
                "warehouse_reviews"
            ),
        )
    )
