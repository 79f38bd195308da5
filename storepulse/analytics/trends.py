"""Time-series analytics for app ratings and review volume.

Reviews are pre-aggregated by day, week or month, so per-app window size is bounded by the number of periods.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from storepulse.functions.numbers import finite_or_null, zero_if_null
from storepulse.functions.sentiment import DEFAULT_LEXICON, normalize_text
from storepulse.functions.times import month_start, week_start
from storepulse.operators import history, metrics
from storepulse.operators.catalog import with_category
from storepulse.operators.joins import lookup, join_within_interval
from storepulse.operators.ordering import with_previous_row
from storepulse.operators.review_log import (
    get_latest_versions,
    filter_valid_time,
    filter_has_app_id,
    filter_valid_score,
)
from storepulse.scratch import materialize

_VERSION_PATTERN = r"\A\d{1,9}+(?:\.\d{1,9}+)*+\z"


def _score_totals(reviews: DataFrame, period: Column) -> DataFrame:
    grouped = filter_valid_time(filter_has_app_id(reviews)).groupBy("app_id", period)
    return grouped.agg(
        F.count("score").alias("reviews"),
        F.sum(F.col("score").cast("double")).alias("score_sum"),
    )


def _daily_totals(reviews: DataFrame) -> DataFrame:
    return _score_totals(reviews, F.to_date("review_at").alias("date"))


def _calendar_day_window(start: int, end: int) -> WindowSpec:
    return (
        Window.partitionBy("app_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(start, end)
    )


def _mean_score(window: WindowSpec | None = None) -> Column:
    if window is None:
        return F.try_divide("score_sum", "reviews")
    return F.try_divide(F.sum("score_sum").over(window), F.sum("reviews").over(window))


def rolling_scores(
    reviews: DataFrame, days: int = metrics.ROLLING_WINDOW_DAYS
) -> DataFrame:
    """Compute each app's daily mean score and rolling means over `days` days with reviews and `days` calendar days."""
    daily = _daily_totals(reviews).withColumn("daily_avg_score", _mean_score())
    calendar_score = _mean_score(_calendar_day_window(1 - days, 0)).alias(
        "calendar_score"
    )
    smoothed = metrics.rolling_score(daily, days)
    return smoothed.select(
        "app_id", "date", "daily_avg_score", "rolling_score", calendar_score
    )


def weekly_series(reviews: DataFrame) -> DataFrame:
    """Build a weekly series from each app's first review to its last, forward-filling running totals across gaps."""
    app_window = Window.partitionBy("app_id").orderBy("week")
    cumulative_window = app_window.rowsBetween(Window.unboundedPreceding, 0)
    fill_end_week = F.coalesce(F.date_sub(F.lead("week").over(app_window), 7), "week")
    weekly = _score_totals(
        filter_valid_score(reviews), week_start("review_at").alias("week")
    ).withColumns(
        {
            "carried_score": _mean_score(),
            "total_reviews": F.sum("reviews").over(cumulative_window),
            "lifetime_score": _mean_score(cumulative_window),
            "weeks_covered": F.sequence(
                "week", fill_end_week, F.lit(timedelta(days=7))
            ),
        }
    )
    has_reviews = F.col("week_start") == F.col("week")
    return weekly.withColumn("week_start", F.explode("weeks_covered")).select(
        "app_id",
        "week_start",
        zero_if_null(F.when(has_reviews, F.col("reviews"))).alias("reviews"),
        F.when(has_reviews, F.col("carried_score")).alias("avg_score"),
        "carried_score",
        "total_reviews",
        "lifetime_score",
    )


def detect_review_spikes(
    reviews: DataFrame, baseline_days: int = 28, factor: int = 4, min_reviews: int = 5
) -> DataFrame:
    """Return days when an app's review count exceeds `factor` times its daily mean over the prior `baseline_days`.

    An app's first `baseline_days` are excluded because their baseline is incomplete.
    """
    baseline_window = _calendar_day_window(-baseline_days, -1)
    first_date = F.min("date").over(_calendar_day_window(Window.unboundedPreceding, 0))
    is_spike = (F.col("reviews") >= min_reviews) & (
        F.col("reviews") * baseline_days > F.col("prior_reviews") * factor
    )
    return (
        _daily_totals(filter_valid_score(get_latest_versions(reviews)))
        .select(
            "app_id",
            "date",
            "reviews",
            _mean_score().alias("avg_score"),
            zero_if_null(F.sum("reviews").over(baseline_window)).alias("prior_reviews"),
            _mean_score(baseline_window).alias("prior_avg_score"),
            F.date_diff("date", first_date).alias("age"),
        )
        .filter(is_spike & (F.col("age") >= baseline_days))
        .drop("age")
    )


def keyword_trends(
    reviews: DataFrame, keywords: Sequence[str] = DEFAULT_LEXICON.negative
) -> DataFrame:
    """Compute the count, share, mean score and prior-month count of matching reviews per app, month and keyword."""
    # The empty-string sentinel matches every review, so one pass counts both mentions and total reviews.
    is_total = F.col("keyword") == ""
    monthly = (
        filter_valid_time(filter_has_app_id(reviews))
        .select(
            "app_id",
            month_start("review_at").alias("month"),
            "score",
            normalize_text("content").alias("text"),
        )
        .withColumn("keyword", F.explode(F.lit(list(dict.fromkeys(["", *keywords])))))
        .filter(F.col("text").contains(F.col("keyword")))
        .groupBy("app_id", "month", "keyword")
        .agg(F.count("*").alias("mentions"), F.avg("score").alias("avg_score"))
    )
    total_reviews = F.max(F.when(is_total, F.col("mentions"))).over(
        Window.partitionBy("app_id", "month")
    )
    month_index = F.year("month") * 12 + F.month("month")
    previous_month_window = (
        Window.partitionBy("app_id", "keyword")
        .orderBy(month_index)
        .rangeBetween(-1, -1)
    )
    return (
        monthly.repartition("app_id")
        .select(
            "app_id",
            "month",
            "keyword",
            "mentions",
            (F.col("mentions") / total_reviews).alias("mention_share"),
            "avg_score",
            zero_if_null(F.sum("mentions").over(previous_month_window)).alias(
                "previous_mentions"
            ),
        )
        .filter(~is_total)
    )


def version_rating_changes(reviews: DataFrame) -> DataFrame:
    """Compare each app version's rating with the previous version's. Versions sort numerically (1.9 before 1.10)."""
    version_stats = (
        filter_valid_score(filter_has_app_id(get_latest_versions(reviews)))
        .filter(F.col("reviewCreatedVersion").rlike(_VERSION_PATTERN))
        .groupBy("app_id", F.col("reviewCreatedVersion").alias("version"))
        .agg(F.count("*").alias("reviews"), F.avg("score").alias("avg_score"))
        .withColumn("numbers", F.split("version", r"\.").cast("array<int>"))
    )
    return with_previous_row(version_stats, "app_id", ["numbers", "version"]).select(
        "app_id",
        "version",
        "reviews",
        "avg_score",
        F.col("previous.version").alias("previous_version"),
        (F.col("avg_score") - F.col("previous.avg_score")).alias("score_shift"),
    )


def price_change_impact(
    reviews: DataFrame, crawls: DataFrame, span: timedelta = timedelta(days=30)
) -> DataFrame:
    """Compute an app's review count and mean score within `span` before and after each price change in `crawls`."""
    price_changes = materialize(
        history.deduplicate_crawls(crawls)
        .filter(finite_or_null("price").isNotNull())
        .select(
            "app_id",
            F.col("crawled_at").alias("changed_at"),
            F.lag("price")
            .over(Window.partitionBy("app_id").orderBy("crawled_at"))
            .alias("old_price"),
            F.col("price").alias("new_price"),
        )
        .filter(F.col("old_price") != F.col("new_price"))
    )
    changed_at = F.col("changed_at")
    review_at = F.col("review_at")
    reviews_in_range = join_within_interval(
        filter_valid_time(filter_valid_score(reviews)),
        "review_at",
        price_changes,
        changed_at - span,
        2 * span,
        on="app_id",
    )
    score_before = F.when(review_at < changed_at, F.col("score"))
    score_after = F.when(review_at >= changed_at, F.col("score"))
    impact = reviews_in_range.groupBy("app_id", "changed_at").agg(
        F.count(score_before).alias("reviews_before"),
        F.avg(score_before).alias("avg_before"),
        F.count(score_after).alias("reviews_after"),
        F.avg(score_after).alias("avg_after"),
    )
    return price_changes.join(impact, ["app_id", "changed_at"], "left").fillna(
        0, ["reviews_before", "reviews_after"]
    )


def edit_transitions(reviews: DataFrame) -> DataFrame:
    """Compute the edit count, distinct review count and mean hours between versions for each score transition."""
    # Content is only compared for equality, so shuffle its hash instead of the full text.
    versions = filter_valid_time(
        filter_valid_score(reviews.filter(F.col("reviewId").isNotNull()))
    ).select(
        "reviewId",
        F.unix_micros("review_at").alias("micros"),
        "line_no",
        "score",
        F.unhex(F.sha2("content", 256)).alias("digest"),
    )
    has_changed = (F.col("score") != F.col("previous.score")) | ~F.col(
        "digest"
    ).eqNullSafe(F.col("previous.digest"))
    elapsed_hours = (F.col("micros") - F.col("previous.micros")) / (
        timedelta(hours=1) / timedelta(microseconds=1)
    )
    return (
        with_previous_row(versions, "reviewId", ["micros", "line_no"])
        .filter(F.col("previous").isNotNull() & has_changed)
        .groupBy(
            F.col("previous.score").alias("old_score"),
            F.col("score").alias("new_score"),
        )
        .agg(
            F.count("*").alias("edits"),
            F.count_distinct("reviewId").alias("reviews"),
            F.avg(elapsed_hours).alias("avg_hours"),
        )
    )


def rating_change_drivers(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Decompose each category's month-over-month change in mean rating into per-app contributions.

    `rating_effect` is the contribution from a change in the app's rating, and `mix_effect` from a change in its
    share of reviews. Together they sum to the total change. The category must have reviews in both months.
    """
    monthly_app_totals = (
        filter_valid_time(
            filter_valid_score(filter_has_app_id(get_latest_versions(reviews)))
        )
        .groupBy("app_id", month_start("review_at").alias("month"))
        .agg(F.count("*").alias("reviews"), F.sum("score").alias("stars"))
    )
    # Emit each month twice: as the new period in its own comparison and as the old period in the next month's.
    exploded = with_category(monthly_app_totals, apps).withColumn(
        "age", F.explode(F.lit([0, 1]))
    )
    agg_exprs = {
        f"{period}_{name}": zero_if_null(
            F.sum(F.when(F.col("age") == month_offset, F.col(name)))
        )
        for month_offset, period in enumerate(("new", "old"))
        for name in ("reviews", "stars")
    }
    month_over_month = materialize(
        exploded.groupBy(
            "category_id", F.add_months("month", "age").alias("month"), "app_id"
        ).agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    group_keys = ["category_id", "month"]
    category_totals = month_over_month.groupBy(*group_keys).agg(
        *(F.sum(name).alias(f"all_{name}") for name in agg_exprs)
    )
    measures = lookup(
        month_over_month,
        category_totals.filter("all_old_reviews > 0 AND all_new_reviews > 0"),
        group_keys,
        "inner",
    ).select(
        *group_keys,
        "app_id",
        *(
            (F.col(f"{period}_reviews") / F.col(f"all_{period}_reviews")).alias(
                f"{period}_share"
            )
            for period in ("old", "new")
        ),
        *(
            F.try_divide(f"{period}_stars", f"{period}_reviews").alias(
                f"{period}_score"
            )
            for period in ("old", "new")
        ),
        (F.col("all_old_stars") / F.col("all_old_reviews")).alias("old_mean"),
    )
    share_delta = F.col("new_share") - F.col("old_share")
    score_deviation = F.coalesce("old_score", "new_score") - F.col("old_mean")
    rating_effect = zero_if_null(
        F.col("new_share") * (F.col("new_score") - F.col("old_score"))
    )
    return measures.withColumns(
        {"rating_effect": rating_effect, "mix_effect": share_delta * score_deviation}
    ).drop("old_mean")
