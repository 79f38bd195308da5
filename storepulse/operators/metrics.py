"""KPIs and dashboard tables computed from typed reviews.

Reviews are always aggregated before any join or window, so data skew from a heavily reviewed app
affects only the first pass.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import ratings
from storepulse.functions.numbers import sum_columns, zero_if_null, percent
from storepulse.operators.ordering import with_row_number
from storepulse.operators.review_log import filter_has_app_id, filter_valid_score

ROLLING_WINDOW_DAYS = 14
STAR_COLUMNS = tuple(f"stars_{stars}" for stars in ratings.STARS)


def app_kpis(reviews: DataFrame) -> DataFrame:
    """Compute each app's non-null review ID count, score mean and range, thumbs-up total, and review time range."""
    return (
        filter_has_app_id(reviews)
        .groupBy("app_id")
        .agg(
            F.count("reviewId").alias("total_reviews"),
            F.avg("score").alias("avg_score"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            zero_if_null(F.sum("thumbsUpCount")).alias("total_thumbs_up"),
            F.min("at").alias("first_review_date"),
            F.max("at").alias("last_review_date"),
        )
    )


def compute_daily_app_metrics(reviews: DataFrame) -> DataFrame:
    """Compute the non-null review ID count and mean score per app and review date."""
    return (
        filter_has_app_id(reviews)
        .filter(F.col("at").isNotNull())
        .groupBy("app_id", F.to_date("at").alias("date"))
        .agg(
            F.count("reviewId").alias("daily_reviews"),
            F.avg("score").alias("daily_avg_score"),
        )
    )


def compute_low_rating_kpis(clean_reviews: DataFrame) -> DataFrame:
    """Compute each app's review count, mean rating, low-rating percentage and time range for a cleaned batch."""
    return (
        filter_has_app_id(clean_reviews)
        .groupBy("app_id")
        .agg(
            F.count("reviewId").alias("num_reviews"),
            F.avg("score").alias("avg_rating"),
            percent(F.count_if(ratings.is_low("score")), F.count("*")).alias(
                "pct_low_rating"
            ),
            F.min("at").alias("first_review"),
            F.max("at").alias("last_review"),
        )
    )


def compute_daily_metrics(clean_reviews: DataFrame) -> DataFrame:
    """Compute the daily review count and mean rating across all apps for a cleaned batch."""
    return clean_reviews.groupBy(F.to_date("at").alias("date")).agg(
        F.count("reviewId").alias("daily_reviews"),
        F.avg("score").alias("daily_avg_rating"),
    )


def compute_star_counts(reviews: DataFrame) -> DataFrame:
    """Count each app's reviews by score (`stars_1` to `stars_5`) and in total (`reviews`)."""
    star_counts = [
        F.count_if(F.col("score") == stars).alias(name)
        for stars, name in zip(ratings.STARS, STAR_COLUMNS)
    ]
    return (
        filter_valid_score(filter_has_app_id(reviews))
        .groupBy("app_id")
        .agg(*star_counts, F.count("*").alias("reviews"))
    )


def mean_from_star_counts() -> Column:
    """Return the mean score from the `compute_star_counts` columns, or null if there are no reviews."""
    return F.try_divide(
        sum_columns(
            F.col(name) * stars for stars, name in zip(ratings.STARS, STAR_COLUMNS)
        ),
        "reviews",
    )


def median_from_star_counts() -> Column:
    """Return the exact median score from the `compute_star_counts` columns, or null if there are no reviews."""
    cumulative_counts = [
        sum_columns(map(F.col, STAR_COLUMNS[:stars])) for stars in ratings.STARS[:-1]
    ]

    def score_at(position: Column) -> Column:
        return (
            sum_columns((count < position).cast("int") for count in cumulative_counts)
            + 1
        )

    midpoint = (F.col("reviews") + 1) / 2
    return F.when(
        F.col("reviews") > 0,
        (score_at(F.floor(midpoint)) + score_at(F.ceil(midpoint))) / 2,
    )


def rolling_score(
    daily_metrics: DataFrame, days: int = ROLLING_WINDOW_DAYS, min_days: int = 1
) -> DataFrame:
    """Add the rolling average of daily mean scores over an app's last `days` review dates, ignoring calendar gaps.

    The result is null unless at least `min_days` of those dates have a score. An app has at most one row per
    calendar day, which bounds the window partition size.
    """
    window = Window.partitionBy("app_id").orderBy("date").rowsBetween(1 - days, 0)
    has_min_days = F.count("daily_avg_score").over(window) >= min_days
    return daily_metrics.withColumn(
        "rolling_score", F.when(has_min_days, F.avg("daily_avg_score").over(window))
    )


def build_app_leaderboard(kpis: DataFrame) -> DataFrame:
    """Rank apps by mean score, adding `place` as the first column. Apps without a score rank last."""
    ranked = with_row_number(
        kpis, [F.desc_nulls_last("avg_score"), F.asc("app_id")], "place"
    )
    return ranked.select("place", *kpis.columns)


def get_top_apps(kpis: DataFrame, count: int = 1) -> DataFrame:
    """Return the KPIs of the `count` most reviewed apps."""
    return kpis.orderBy(F.desc("total_reviews"), "app_id").limit(count)


def compute_top_app_trend(kpis: DataFrame, daily_metrics: DataFrame) -> DataFrame:
    """Return the daily metrics and rolling score of the most reviewed app, sorted by date."""
    top_app = F.broadcast(get_top_apps(kpis, 1).select("app_id"))
    return (
        rolling_score(daily_metrics.join(top_app, "app_id", "left_semi"))
        .select(
            "app_id",
            "title",
            "date",
            "daily_reviews",
            "daily_avg_score",
            "rolling_score",
        )
        .sortWithinPartitions("date")
    )


def summarize_recent_activity(daily_metrics: DataFrame) -> DataFrame:
    """Return each app's number of days with reviews, last review date, and rolling score on that date."""
    return (
        rolling_score(daily_metrics)
        .groupBy("app_id")
        .agg(
            F.count("*").alias("active_days"),
            F.max("date").alias("last_day"),
            F.max_by("rolling_score", "date").alias("rolling_score"),
        )
    )
