"""Strict cleaning of CSV review deliveries: rows with an invalid score or timestamp are excluded from KPIs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions import ratings
from storepulse.functions.numbers import zero_if_null
from storepulse.functions.times import delivery_timestamp
from storepulse.operators.columns import (
    TIME_TYPES,
    as_count,
    as_number,
    null_out_tokens,
    rename_columns,
    require_columns,
    with_pushdown_barrier,
)
from storepulse.operators.dedupe import keep_first
from storepulse.schemas import REVIEW_COLUMNS

ACCEPTED = "accepted"
BAD_SCORE = "bad_score"
BAD_TIME = "bad_time"

# Maps one upstream source's drifted column names to the standard names.
DRIFTED_COLUMN_MAPPING = {
    "appId": "app_id",
    "appTitle": "app_name",
    "review_id": "reviewId",
    "username": "userName",
    "rating": "score",
    "review_text": "content",
    "likes": "thumbsUpCount",
    "review_time": "at",
}


def standardize_columns(
    delivery: DataFrame, column_mapping: Mapping[str, str] = DRIFTED_COLUMN_MAPPING
) -> DataFrame:
    """Rename columns to the standard names. Raise if a required column is missing after applying `column_mapping`."""
    renamed_df = rename_columns(delivery, column_mapping)
    require_columns(renamed_df, REVIEW_COLUMNS)
    return renamed_df


def standardize_and_union(
    parts: Iterable[DataFrame],
    column_mapping: Mapping[str, str] = DRIFTED_COLUMN_MAPPING,
) -> DataFrame:
    """Standardize the column names of delivery parts that each have their own header, then union them by name."""
    renamed_parts = (standardize_columns(part, column_mapping) for part in parts)
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), renamed_parts
    )


def deduplicate_reviews(delivery: DataFrame) -> DataFrame:
    """Keep the first row for each review id, valid or not. Null tokens in the id columns become null."""
    return keep_first(null_out_tokens(delivery, ["reviewId", "app_id"]), ["reviewId"])


def validate_reviews(
    delivery: DataFrame, extra_time_formats: Sequence[str] = ()
) -> DataFrame:
    """Add `parsed_score`, `parsed_at` and the `outcome`: the first rule the row fails, or accepted.

    Raw values are preserved so that rejected rows can be reported back to their source.
    """
    if isinstance(delivery.schema["at"].dataType, TIME_TYPES):
        parsed_at = F.col("at").cast("timestamp")
    else:
        parsed_at = delivery_timestamp("at", extra_time_formats)
    time_outcome = F.when(F.col("parsed_at").isNull(), BAD_TIME).otherwise(ACCEPTED)
    parsed_df = with_pushdown_barrier(
        delivery, parsed_score=as_number(delivery, "score"), parsed_at=parsed_at
    )
    return parsed_df.withColumn(
        "outcome",
        F.when(ratings.is_valid("parsed_score"), time_outcome).otherwise(BAD_SCORE),
    )


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return accepted rows with typed columns. Missing content becomes "" and unparseable thumbs-up counts become 0."""
    accepted_df = null_out_tokens(
        validated_df.filter(F.col("outcome") == ACCEPTED), REVIEW_COLUMNS
    )
    typed_cols = {
        "score": F.col("parsed_score"),
        "content": F.coalesce("content", F.lit("")),
        "thumbsUpCount": zero_if_null(as_count(accepted_df, "thumbsUpCount")),
        "at": F.col("parsed_at"),
    }
    return accepted_df.withColumns(typed_cols).drop(
        "parsed_score", "parsed_at", "outcome"
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return rejected rows with their raw values and `outcome`."""
    return validated_df.filter(F.col("outcome") != ACCEPTED).drop(
        "parsed_score", "parsed_at"
    )


def clean_reviews(delivery: DataFrame) -> DataFrame:
    """Return a delivery's valid rows with typed columns. Columns beyond the standard eight pass through."""
    return get_accepted_rows(validate_reviews(delivery))


def build_outcome_count_exprs() -> dict[str, Column]:
    """Build aggregate expressions, keyed by metric name, that count validated rows by outcome."""
    outcome_by_metric = {
        "bad_scores": BAD_SCORE,
        "bad_times": BAD_TIME,
        "kept": ACCEPTED,
    }
    return {
        name: F.count_if(F.col("outcome") == outcome)
        for name, outcome in outcome_by_metric.items()
    }


def audit_by_file(delivery: DataFrame) -> DataFrame:
    """Count the rows `loaded` per file, and how many were duplicates, failed each rule or were accepted.

    The duplicate count is loaded rows minus deduplicated rows, which avoids shuffling all rows of a
    heavily duplicated id to a single task.
    """
    count_exprs = build_outcome_count_exprs()
    loaded_counts = delivery.groupBy("file_name").agg(F.count("*").alias("loaded"))
    outcome_counts = (
        validate_reviews(deduplicate_reviews(delivery))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("first_copies"),
            *(expr.alias(name) for name, expr in count_exprs.items()),
        )
    )
    return loaded_counts.join(outcome_counts, "file_name", "left").select(
        "file_name",
        "loaded",
        (F.col("loaded") - zero_if_null("first_copies")).alias("duplicates"),
        *(zero_if_null(name).alias(name) for name in count_exprs),
    )


def get_latest_across_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the latest valid version of each review across typed feeds, with its number of valid `copies`.

    `feeds` is keyed by name, highest priority first. Timestamp ties are broken by feed priority, then by
    higher score, then by content and app id, so the result does not depend on row order.
    """
    candidates = (
        feed_df.filter(
            F.col("reviewId").isNotNull()
            & F.col("at").isNotNull()
            & ratings.is_valid("score")
        ).select(
            "reviewId",
            F.struct(
                (-F.unix_micros("at")).alias("age"),
                F.lit(feed_rank).alias("distrust"),
                (-F.col("score")).alias("negated_score"),
                F.coalesce("content", F.lit("")).alias("content"),
                F.col("app_id").isNull().alias("lacks_app"),
                "app_id",
            ).alias("version"),
        )
        for feed_rank, feed_df in enumerate(feeds.values())
    )
    return (
        reduce(DataFrame.unionByName, candidates)
        .groupBy("reviewId")
        .agg(F.min("version").alias("best"), F.count("*").alias("copies"))
        .select(
            "reviewId",
            F.lit(list(feeds))[F.col("best.distrust")].alias("feed"),
            "best.app_id",
            (-F.col("best.negated_score")).alias("score"),
            "best.content",
            F.timestamp_micros(-F.col("best.age")).alias("at"),
            "copies",
        )
    )
