"""Approximate aggregations using sketches: fixed-size summaries built per task and merged by Spark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.times import month_start
from storepulse.operators.catalog import with_category
from storepulse.operators.ordering import with_row_number
from storepulse.operators.review_log import (
    filter_valid_time,
    filter_has_app_id,
    filter_identified_users,
    with_review_time,
)

# 2^14 buckets give HyperLogLog and theta sketches a standard error of about 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_reach_sketches(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Count review rows from identified users and build a mergeable HLL sketch of the users per category and month."""
    return (
        with_category(filter_valid_time(filter_identified_users(reviews)), apps)
        .groupBy("category_id", month_start("review_at").alias("month"))
        .agg(
            F.count("*").alias("review_rows"),
            F.hll_sketch_agg("userName", SKETCH_BITS).alias("sketch"),
        )
    )


def roll_up_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per category and month, per category and overall from `build_reach_sketches` output."""
    return (
        sketches.rollup("category_id", "month")
        .agg(
            F.lit(["month", "category", "all"])[F.bit_count(F.grouping_id())].alias(
                "grain"
            ),
            F.sum("review_rows").alias("review_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reviewers"),
        )
        .select("grain", "category_id", "month", "review_rows", "reviewers")
    )


def audience_overlap(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the reviewer sets for each pair of categories.

    The self-join uses one sketch per category rather than user-level rows.
    """
    # Use two extra bits of precision because an intersection is estimated from only part of each sketch.
    sketch_bits = SKETCH_BITS + 2
    category_sketches = (
        with_category(filter_identified_users(reviews), apps)
        .groupBy("category_id")
        .agg(F.theta_sketch_agg("userName", sketch_bits))
    ).toDF("category_a", "sketch_a")
    left = with_row_number(category_sketches, ["category_a"], "number")
    right = left.filter(F.col("number") > 1).select(
        F.col("category_a").alias("category_b"),
        F.col("sketch_a").alias("sketch_b"),
        F.explode(F.sequence(F.lit(1), F.col("number") - 1)).alias("number"),
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", sketch_bits)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    return left.join(right, "number").select(
        "category_a",
        "category_b",
        union_size.alias("either_reviewers"),
        F.least(intersection_size, union_size).alias("shared_reviewers"),
    )


def review_quantiles(reviews: DataFrame) -> DataFrame:
    """Compute approximate quantiles of thumbs-up count, text length and ingestion delay in seconds for each app."""
    measures = {
        "thumbs": F.col("thumbsUpCount"),
        "length": F.length("content").cast("bigint"),
        "delay": F.floor(
            (F.unix_micros("landed_at") - F.unix_micros("review_at")) / 1_000_000
        ),
    }
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("value_count"),
            F.percentile_approx(
                name, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        for name in measures
    ]
    quantile_columns = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        with_review_time(filter_has_app_id(reviews))
        .withColumns(measures)
        .groupBy("app_id")
        .agg(F.array(*summaries).alias("summaries"))
        .select("app_id", F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .select("app_id", "measure", "value_count", *quantile_columns)
    )
