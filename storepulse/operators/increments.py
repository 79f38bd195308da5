"""Operators that determine which rows an incremental load must write, given the stored data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from storepulse.functions import ColumnOrName
from storepulse.functions.numbers import sum_columns, zero_if_null
from storepulse.operators.catalog import listed_app_ids
from storepulse.operators.dedupe import keep_first
from storepulse.operators.joins import lookup, prefilter_with_bloom
from storepulse.operators.review_log import (
    filter_valid_time,
    filter_has_app_id,
    with_review_time,
)
from storepulse.scratch import materialize, release


def landed_before(cutoff: str | None) -> Column:
    """Return whether a row landed before the UTC time `cutoff`. Always true if `cutoff` is None."""
    return (
        F.lit(True)
        if cutoff is None
        else F.col("landed_at") < F.lit(cutoff).cast("timestamp")
    )


def get_max_timestamp(df: DataFrame, time_column: ColumnOrName) -> Column | None:
    """Return the maximum timestamp as a literal for predicate pushdown, or None if there are no timestamps.

    The value is collected as epoch microseconds to avoid local time zone conversion.
    """
    micros = df.agg(F.unix_micros(F.max(time_column))).first()[0]
    return None if micros is None else F.timestamp_micros(F.lit(micros))


def get_high_water_mark(staged_reviews: DataFrame, fact: DataFrame) -> Column | None:
    """Return the latest timestamp of the staged reviews already in the fact table, or None if there is none.

    The fact table stores only the review date, so the timestamp must come from staging. The tables usually overlap
    little, so each is Bloom-filtered by the other's keys before the shuffle.
    """
    staged = staged_reviews.select(F.col("review_key").alias("review_id"), "review_at")
    loaded_keys = materialize(
        prefilter_with_bloom(fact.select("review_id"), staged.select("review_id"))
    )
    max_times = (
        prefilter_with_bloom(staged, loaded_keys)
        .groupBy("review_id")
        .agg(F.max("review_at").alias("review_at"))
    )
    high_water_mark = get_max_timestamp(
        lookup(loaded_keys, max_times, "review_id", "inner"), "review_at"
    )
    release(loaded_keys)
    return high_water_mark


def find_unloaded_reviews(staged_reviews: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the staged rows whose review is not in the fact table.

    Missing keys are computed first, so the text of nearly all loaded reviews is dropped before any shuffle.
    """
    loaded_keys = fact.select(F.col("review_id").alias("review_key")).distinct()
    missing_keys = materialize(
        staged_reviews.select("review_key")
        .distinct()
        .join(loaded_keys, "review_key", "left_anti")
    )
    return lookup(
        prefilter_with_bloom(staged_reviews, missing_keys),
        missing_keys,
        "review_key",
        "left_semi",
    )


def get_newer_versions(
    incoming: DataFrame, stored: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest incoming row per key by `version_columns`, unless the stored row is at least as recent.

    `stored` must have one row per key. The matching stored row, if any, is added as the `replaces` struct.
    """
    latest = keep_first(incoming, [key], [F.desc(name) for name in version_columns])
    existing = stored.select(
        key,
        F.struct(*(name for name in stored.columns if name != key)).alias("replaces"),
    )
    is_newer = F.struct(*version_columns) > F.struct(
        *(f"replaces.{name}" for name in version_columns)
    )
    return latest.join(existing, key, "left").filter(
        F.col("replaces").isNull() | is_newer
    )


def add_to_totals(
    increments: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Return updated totals for the keys in `increments`. Both tables must have unique, non-null keys.

    The stored totals are added as the `replaces` struct, which is null for a new key.
    """
    joined = increments.join(
        stored.select(*keys, F.struct(*measures).alias("replaces")), list(keys), "left"
    )
    return joined.withColumns(
        {name: F.col(name) + zero_if_null(f"replaces.{name}") for name in measures}
    )


def get_log_position(log: DataFrame, previous_position: Row | None = None) -> Column:
    """Return an append-only log's position as a struct of its `last_line` and a `checksum` of all its lines.

    Raises ValueError if the lines up to `previous_position` have changed, which invalidates totals based on them.
    """
    line_hash = F.xxhash64("line_no", "reviewId")
    prefix_line_hash = F.when(
        F.col("line_no") <= F.lit(previous_position and previous_position.last_line),
        line_hash,
    )
    last_line, checksum, prefix_checksum = log.agg(
        F.max("line_no"), F.bit_xor(line_hash), F.bit_xor(prefix_line_hash)
    ).first()
    if previous_position and prefix_checksum != previous_position.checksum:
        raise ValueError(
            f"The log has changed at or before line {previous_position.last_line}; rebuild in a new output folder."
        )
    return F.struct(
        F.lit(last_line).cast("long").alias("last_line"),
        F.lit(checksum).cast("long").alias("checksum"),
    )


def compute_daily_totals(reviews: DataFrame) -> DataFrame:
    """Compute daily app metrics as additive totals that can be updated incrementally."""
    return (
        filter_valid_time(filter_has_app_id(reviews))
        .groupBy("app_id", F.to_date("review_at").alias("date"))
        .agg(
            F.count("reviewId").alias("daily_reviews"),
            F.count("score").alias("scores"),
            zero_if_null(F.sum("score")).alias("score_sum"),
        )
    )


def restate_daily_totals(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Add `incoming` totals from `compute_daily_totals` to the stored ones, keeping the old values in `replaces`."""
    return add_to_totals(
        incoming, stored, ["app_id", "date"], ["daily_reviews", "scores", "score_sum"]
    )


def describe_restatement(restated: DataFrame) -> DataFrame:
    """Return the old and new review count and mean score for each affected app and date."""
    return restated.select(
        "app_id",
        "date",
        F.when(F.col("replaces").isNull(), "inserted")
        .otherwise("restated")
        .alias("action"),
        F.col("replaces.daily_reviews").alias("old_reviews"),
        F.try_divide("replaces.score_sum", "replaces.scores").alias("old_avg_score"),
        "daily_reviews",
        F.try_divide("score_sum", "scores").alias("daily_avg_score"),
    )


def find_skipped_reviews(
    raw_reviews: DataFrame, apps: DataFrame, cutoffs: Sequence[str]
) -> DataFrame:
    """Return the reviews of listed apps missed by high-water-mark loads at `cutoffs` and by one final load.

    The log is aggregated once to one row per review, summarizing what is visible to each load. The loads are
    then replayed on that table, at the cost of one narrow scan each.
    """
    reviews = with_review_time(raw_reviews.filter(F.col("reviewId").isNotNull()))
    reviews = lookup(
        reviews, listed_app_ids(apps).withColumn("is_due", F.lit(True)), "app_id"
    )
    is_eligible = F.col("is_due")
    review_at = F.col("review_at")
    load_filters = [landed_before(cutoff) for cutoff in (*cutoffs, None)]
    load_summaries = [
        F.struct(
            F.max(F.when(is_visible, review_at)).alias("latest"),
            F.max(F.when(is_visible & is_eligible, review_at)).alias("latest_due"),
            F.bool_or(is_visible & is_eligible).alias("is_due"),
        ).alias(f"load_{index}")
        for index, is_visible in enumerate(load_filters)
    ]
    first_eligible = F.min_by(
        F.struct("app_id", "review_at", "landed_at"),
        F.when(is_eligible, F.col("line_no")),
    )
    eligible = materialize(
        reviews.groupBy("reviewId")
        .agg(first_eligible.alias("first"), *load_summaries)
        .dropna(subset="first")
    )

    is_loaded = F.lit(False)
    for index in range(len(load_filters)):
        summary = F.col(f"load_{index}")
        high_water_mark = (
            get_max_timestamp(eligible.filter(is_loaded), summary["latest"])
            if index
            else None
        )
        is_selected = (
            summary["is_due"]
            if high_water_mark is None
            else summary["latest_due"] > high_water_mark
        )
        is_loaded = is_loaded | is_selected.eqNullSafe(True)

    first_run = (
        sum_columns((~is_visible).cast("int") for is_visible in load_filters) + 1
    )
    return (
        eligible.filter(~is_loaded)
        .select("reviewId", "first.*")
        .withColumn("first_run", first_run)
    )
