"""Streaming jobs that incrementally maintain aggregate tables. Each micro-batch writes only changed rows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions import ratings
from storepulse.functions.numbers import sum_columns
from storepulse.functions.times import week_start
from storepulse.operators import bursts, catalog, increments, metrics, sentiment
from storepulse.operators.review_log import (
    filter_valid_time,
    filter_has_app_id,
    filter_valid_score,
)
from storepulse.scratch import cached
from storepulse.sources import feeds, typed
from storepulse.sources.keyed_table import BatchId
from storepulse.sources.output import OutputStore
from storepulse.streaming.runner import (
    append_to_files,
    run_available_now,
    for_each_batch,
    upsert_changes,
)


def stream_app_kpis(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the per-app KPI table as reviews arrive."""
    output = OutputStore(spark, output_dir)
    kpis = metrics.app_kpis(typed.read_review_stream(spark, input_dir, files_per_batch))
    table = output.keyed_table("live_app_kpis", kpis.schema, ["app_id"])
    run_available_now(upsert_changes(kpis, output, table))
    return table.read()


def stream_daily_metrics_late(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    late_after_days: int = 7,
) -> DataFrame:
    """Update daily app metrics, routing reviews more than `late_after_days` days late to `late_reviews`.

    Lateness compares each row's landing time with its event time, not a watermark, so arrival order has no effect.
    """
    output = OutputStore(spark, output_dir)
    reviews = filter_valid_time(
        filter_has_app_id(
            feeds.UNORDERED_REVIEWS.stream(spark, input_dir, files_per_batch)
        )
    )
    is_late = F.col("landed_at") > F.col("review_at") + timedelta(days=late_after_days)
    daily_metrics = reviews.groupBy("app_id", F.to_date("review_at").alias("date")).agg(
        F.count(F.when(~is_late, F.col("reviewId"))).alias("daily_reviews"),
        F.avg(F.when(~is_late, F.col("score"))).alias("daily_avg_score"),
        F.count_if(is_late).alias("late_rows"),
    )
    table = output.keyed_table(
        "live_daily_metrics", daily_metrics.schema, ["app_id", "date"]
    )
    run_available_now(
        upsert_changes(daily_metrics, output, table),
        append_to_files(reviews.filter(is_late), output, "late_reviews"),
    )
    return table.read()


def stream_low_rating_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    min_reviews: int = 5,
) -> DataFrame:
    """Alert when most of an app's ratings in a 24-hour sliding window are low, and retract if that no longer holds."""
    output = OutputStore(spark, output_dir)
    window_stats = (
        filter_valid_time(
            filter_valid_score(
                filter_has_app_id(
                    feeds.UNORDERED_REVIEWS.stream(spark, input_dir, files_per_batch)
                )
            )
        )
        .groupBy("app_id", F.window("review_at", "24 hours", "6 hours"))
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(ratings.is_low("score")).alias("low_reviews"),
            F.avg("score").alias("avg_score"),
        )
        # Counts only increase, so a window still below `min_reviews` has no alert to retract.
        .filter(F.col("reviews") >= min_reviews)
        .select(
            "app_id",
            F.col("window.start").alias("period_start"),
            F.col("window.end").alias("period_end"),
            "reviews",
            "low_reviews",
            "avg_score",
        )
    )
    alerts_table = output.keyed_table(
        "low_rating_alerts", window_stats.schema, ["app_id", "period_start"]
    )
    run_available_now(
        upsert_changes(
            window_stats,
            output,
            alerts_table,
            remove=F.col("low_reviews") * 2 <= F.col("reviews"),
        )
    )
    return alerts_table.read()


def stream_contradiction_rates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming reviews and maintain weekly counts of sentiment/rating contradictions per category.

    Each micro-batch is pre-aggregated by app before the catalog join, which a streaming aggregation would not allow.
    """
    output = OutputStore(spark, output_dir)
    apps = feeds.APPS.read(spark, input_dir)
    reviews = filter_valid_time(
        filter_valid_score(
            feeds.UNORDERED_REVIEWS.stream(spark, input_dir, files_per_batch)
        )
    )
    flagged_reviews = sentiment.flag_contradictions(
        sentiment.score_sentiment(reviews)
    ).select("app_id", week_start("review_at").alias("week_start"), "contradiction")
    keys = ["category_id", "week_start"]
    count_columns = ["reviews", "contradictions"]
    schema = (
        "category_id string, week_start date, reviews bigint, contradictions bigint"
    )
    table = output.keyed_table("weekly_contradictions", schema, keys)

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        app_counts = batch_df.groupBy("app_id", "week_start").agg(
            F.count("*").alias("reviews"),
            F.count_if("contradiction").alias("contradictions"),
        )
        deltas = (
            catalog.with_category(app_counts, apps)
            .groupBy(*keys)
            .agg(*(F.sum(name).alias(name) for name in count_columns))
        )
        table.upsert(
            increments.add_to_totals(deltas, table.read(), keys, count_columns),
            batch_id,
        )

    run_available_now(for_each_batch(flagged_reviews, output, table.name, upsert_batch))
    return table.read()


def _compute_star_count_deltas(new_versions: DataFrame) -> DataFrame:
    """Compute per-app star count deltas: +1 for each new review version and -1 for the version it replaces."""
    signed_ratings = F.array(
        F.struct("app_id", "score", F.lit(1).alias("vote")),
        F.struct("replaces.app_id", "replaces.score", F.lit(-1).alias("vote")),
    )
    delta_columns = [
        F.sum(F.when(F.col("score") == stars, F.col("vote")).otherwise(0)).alias(name)
        for stars, name in zip(ratings.STARS, metrics.STAR_COLUMNS)
    ]
    return (
        filter_valid_score(
            filter_has_app_id(new_versions.select(F.inline(signed_ratings)))
        )
        .groupBy("app_id")
        .agg(*delta_columns)
    )


def stream_latest_ratings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each app's star histogram, retracting the previous rating when a review is edited."""
    output = OutputStore(spark, output_dir)
    reviews = (
        feeds.REVIEWS.stream(spark, input_dir, files_per_batch)
        .filter(F.col("reviewId").isNotNull())
        .select("reviewId", "line_no", "app_id", "score")
    )
    versions_schema = reviews.withColumn(
        "replaces", F.struct("line_no", "app_id", "score")
    ).schema
    versions_table = output.keyed_table(
        "live_review_versions", versions_schema, ["reviewId"]
    )
    histogram_schema = ", ".join(
        [
            "app_id string",
            *(f"{name} bigint" for name in (*metrics.STAR_COLUMNS, "reviews")),
        ]
    )
    histogram_table = output.keyed_table(
        "live_star_histograms", histogram_schema, ["app_id"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        # Deltas come from the committed versions, so retrying after a failure between the two writes is safe.
        existing_versions = versions_table.matching(batch_df).drop("replaces")
        new_versions = increments.get_newer_versions(
            batch_df, existing_versions, "reviewId", ["line_no"]
        )
        deltas = _compute_star_count_deltas(
            versions_table.upsert(new_versions, batch_id, is_new=F.isnull("replaces"))
        )
        totals = increments.add_to_totals(
            deltas, histogram_table.matching(deltas), ["app_id"], metrics.STAR_COLUMNS
        )
        updated_histograms = totals.withColumn(
            "reviews", sum_columns(map(F.col, metrics.STAR_COLUMNS))
        )
        histogram_table.upsert(
            updated_histograms, batch_id, remove=F.col("reviews") == 0
        )

    run_available_now(
        for_each_batch(reviews, output, histogram_table.name, upsert_batch)
    )
    return histogram_table.read().withColumn(
        "avg_score", metrics.mean_from_star_counts()
    )


def stream_complaint_bursts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    gap_hours: int = 6,
    min_complaints: int = 3,
) -> DataFrame:
    """Sessionize each app's incoming low ratings into bursts with a start time, end time and complaint count.

    Bursts below `min_complaints` are also stored, because a late-arriving review can extend or merge them.
    """
    output = OutputStore(spark, output_dir)
    gap = timedelta(hours=gap_hours)
    reviews = filter_valid_score(
        filter_has_app_id(
            feeds.UNORDERED_REVIEWS.stream(spark, input_dir, files_per_batch)
        )
    )
    complaints = filter_valid_time(reviews.filter(ratings.is_low("score"))).select(
        "app_id", "review_at", "thumbsUpCount"
    )
    table = output.keyed_table(
        "complaint_bursts",
        bursts.aggregate_partial_bursts(complaints, gap).schema,
        ["app_id", "first_at"],
    )

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(bursts.aggregate_partial_bursts(batch_df, gap)) as new_bursts:
            existing_bursts = table.read().join(new_bursts, "app_id", "left_semi")
            table.upsert(
                bursts.merge_bursts(new_bursts, existing_bursts, gap),
                batch_id,
                remove=F.col("absorbed"),
            )

    run_available_now(for_each_batch(complaints, output, table.name, upsert_batch))
    return table.read().filter(F.col("complaints") >= min_complaints)
