"""Review metrics by category, developer and tag.

Reviews are pre-aggregated by app before joining the catalog, so heavily reviewed apps do not skew the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import ratings
from storepulse.functions.numbers import zero_if_null
from storepulse.functions.times import is_weekend
from storepulse.operators import metrics
from storepulse.operators.catalog import deduplicate_apps, category_id
from storepulse.operators.dedupe import top_n_per_group
from storepulse.operators.review_log import (
    get_latest_versions,
    filter_valid_time,
    filter_valid_score,
)

# Grain labels, indexed by how many of the four grouping columns are rolled up.
_GRAINS = ["month", "quarter", "year", "category", "all"]


def calendar_rollup(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Roll up reviews of catalog apps by category, year, quarter and month, with subtotals and a grand total."""
    calendar_columns = [
        date_fn("review_at").alias(date_fn.__name__)
        for date_fn in (F.year, F.quarter, F.month)
    ]
    return (
        filter_valid_time(filter_valid_score(get_latest_versions(reviews)))
        .groupBy("app_id", *calendar_columns)
        .agg(
            F.count("*").alias("rows"),
            F.sum("score").alias("score_sum"),
            F.sum("thumbsUpCount").alias("thumbs"),
        )
        .join(deduplicate_apps(apps).select("app_id", category_id()), "app_id")
        .rollup("category_id", "year", "quarter", "month")
        .agg(
            F.lit(_GRAINS)[F.bit_count(F.grouping_id())].alias("grain"),
            F.sum("rows").alias("reviews"),
            F.count_distinct("app_id").alias("apps"),
            (F.sum("score_sum") / F.sum("rows")).alias("avg_rating"),
            zero_if_null(F.sum("thumbs")).alias("thumbs_up"),
        )
        .select(
            "grain",
            "category_id",
            "year",
            "quarter",
            "month",
            "reviews",
            "apps",
            "avg_rating",
            "thumbs_up",
        )
    )


def weekend_paid_cube(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Aggregate ratings of catalog apps in a cube over category, pricing and day type (weekday or weekend)."""
    day_type = (
        F.when(is_weekend("review_at"), "weekend")
        .otherwise("weekday")
        .alias("day_type")
    )
    pricing = (
        F.when(F.col("free"), "free")
        .when(~F.col("free"), "paid")
        .otherwise("unknown")
        .alias("pricing")
    )
    return (
        filter_valid_time(filter_valid_score(get_latest_versions(reviews)))
        .groupBy("app_id", day_type)
        .agg(
            F.count("*").alias("rows"),
            F.sum("score").alias("score_sum"),
            F.count_if(ratings.is_low("score")).alias("low"),
        )
        .join(deduplicate_apps(apps).select("app_id", category_id(), pricing), "app_id")
        .cube("category_id", "pricing", "day_type")
        .agg(
            F.sum("rows").alias("reviews"),
            (F.sum("score_sum") / F.sum("rows")).alias("avg_rating"),
            (F.sum("low") / F.sum("rows")).alias("low_share"),
        )
    )


def top_apps_by_category(
    reviews: DataFrame, apps: DataFrame, count: int = 3
) -> DataFrame:
    """Return the `count` most reviewed apps per category, with their share of the category's reviews."""
    app_totals = (
        reviews.filter(F.col("reviewId").isNotNull())
        .groupBy("app_id")
        .agg(F.count("*").alias("total_reviews"))
        .join(deduplicate_apps(apps).select("app_id", "title", category_id()), "app_id")
    )
    category_totals = app_totals.groupBy("category_id").agg(
        F.sum("total_reviews").alias("category_reviews")
    )
    category_share = (F.col("total_reviews") / F.col("category_reviews")).alias(
        "category_share"
    )
    return (
        top_n_per_group(
            app_totals, ["category_id"], [F.desc("total_reviews"), "app_id"], count
        )
        .join(category_totals, "category_id")
        .select(
            "category_id", "place", "app_id", "title", "total_reviews", category_share
        )
    )


def developer_scorecard(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Summarize each developer's apps, installs, reviews, mean and exact median rating, and most reviewed app."""
    top_app_sort_key = F.when(
        F.col("reviews") > 0, F.struct((-F.col("reviews")).alias("quietness"), "app_id")
    )
    return (
        deduplicate_apps(apps)
        .filter(F.col("developer").isNotNull())
        .join(
            metrics.compute_star_counts(get_latest_versions(reviews)), "app_id", "left"
        )
        .groupBy("developer")
        .agg(
            F.count("*").alias("apps"),
            F.count_if(~F.col("free")).alias("paid_apps"),
            zero_if_null(F.sum("realInstalls")).alias("installs"),
            F.min(top_app_sort_key)["app_id"].alias("top_app_id"),
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in (*metrics.STAR_COLUMNS, "reviews")
            ),
        )
        .select(
            "developer",
            "apps",
            "paid_apps",
            "installs",
            "reviews",
            metrics.mean_from_star_counts().alias("avg_rating"),
            metrics.median_from_star_counts().alias("median_rating"),
            "top_app_id",
        )
    )


def compare_rating_histograms(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Compare the distributions of store ratings and written reviews, with one row per reviewed app and star."""
    store_histograms = (
        deduplicate_apps(apps)
        .select(
            "app_id",
            "histogram",
            ratings.histogram_total("histogram").cast("double").alias("store_total"),
        )
        .filter(ratings.is_valid_histogram("histogram") & (F.col("store_total") > 0))
    )
    star_structs = [
        F.struct(
            F.lit(stars).alias("stars"),
            F.get("histogram", index).alias("store_ratings"),
            F.col(count_column).alias("reviews"),
            (F.get("histogram", index) / F.col("store_total")).alias("store_share"),
            (F.col(count_column) / F.col("reviews")).alias("review_share"),
        )
        for index, (stars, count_column) in enumerate(
            zip(ratings.STARS, metrics.STAR_COLUMNS)
        )
    ]
    joined = metrics.compute_star_counts(get_latest_versions(reviews)).join(
        store_histograms, "app_id"
    )
    return joined.select("app_id", F.inline(F.array(*star_structs)))


def tag_kpis(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Compute app, reviewed app and review counts and the mean score for each tag in `categories.name`."""
    app_totals = (
        filter_valid_score(reviews)
        .groupBy("app_id")
        .agg(F.count("*").alias("rows"), F.sum("score").alias("score_sum"))
    )
    return (
        deduplicate_apps(apps)
        .join(app_totals, "app_id", "left")
        .withColumn("tag", F.explode(F.array_distinct("categories.name")))
        .filter(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(
            F.count("*").alias("apps"),
            F.count("rows").alias("reviewed_apps"),
            zero_if_null(F.sum("rows")).alias("reviews"),
            (F.sum("score_sum") / F.sum("rows")).alias("avg_score"),
        )
    )
