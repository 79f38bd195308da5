"""Warehouse models: two staging views, four dimensions and the review fact table.

Staging does not clean or deduplicate. Bad data is meant to reach the data tests, and a value that
cannot be cast to its type fails the job. `compat=True` reproduces two bugs of legacy warehouses with this schema,
for comparing tables during a migration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from storepulse.functions.text import surrogate_key
from storepulse.functions.times import date_key, is_weekend
from storepulse.operators.columns import as_utc_time, existing_columns
from storepulse.operators.dedupe import keep_first
from storepulse.operators.joins import lookup

# Source metadata for staged rows. These columns order and version rows, and are not published.
LINEAGE_COLUMNS = ("line_no", "landed_at")

# Review attributes passed through to the fact table. No key, dimension or test depends on them.
REVIEW_DETAIL_COLUMNS = ("thumbs_up_count", "review_text", "review_version")


def to_warehouse_decimal(col_name: str) -> Column:
    """Cast a column to the warehouse decimal type, rounding half up to three decimal places."""
    return F.col(col_name).cast("decimal(18,3)")


def _round_to_int(df: DataFrame, col_name: str) -> Column:
    if isinstance(df.schema[col_name].dataType, IntegralType):
        return F.col(col_name).cast("int")
    return F.round(F.col(col_name).cast("double")).cast("int")


def stage_apps(raw_apps: DataFrame, compat: bool = False) -> DataFrame:
    """Map apps with a non-null id to the warehouse schema. With `compat`, `is_paid` holds the value of `free`."""
    is_free = F.col("free").cast("boolean")
    return raw_apps.filter(F.col("appId").isNotNull()).select(
        surrogate_key("appId").alias("app_key"),
        F.col("appId").alias("app_id"),
        F.col("title").alias("app_name"),
        F.col("developer").alias("developer_name"),
        F.col("developerId").alias("developer_id"),
        F.col("developerEmail").alias("developer_email"),
        F.col("developerWebsite").alias("developer_website"),
        F.col("genre").alias("category_name"),
        F.col("genreId").alias("category_id"),
        to_warehouse_decimal("price").alias("price"),
        (is_free if compat else ~is_free).alias("is_paid"),
        "installs",
        to_warehouse_decimal("score").alias("catalog_rating"),
        _round_to_int(raw_apps, "ratings").alias("ratings_count"),
        *existing_columns(raw_apps, LINEAGE_COLUMNS),
    )


def stage_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Map reviews with a non-null id to the warehouse schema."""
    return raw_reviews.filter(F.col("reviewId").isNotNull()).select(
        surrogate_key("reviewId").alias("review_key"),
        F.col("reviewId").alias("review_id"),
        "app_id",
        "app_name",
        _round_to_int(raw_reviews, "score").alias("rating"),
        _round_to_int(raw_reviews, "thumbsUpCount").alias("thumbs_up_count"),
        F.col("content").alias("review_text"),
        F.col("reviewCreatedVersion").alias("review_version"),
        as_utc_time(raw_reviews, "at").alias("review_at"),
        *existing_columns(raw_reviews, LINEAGE_COLUMNS),
    )


def build_dim_categories(staged_apps: DataFrame) -> DataFrame:
    """Build one row per category id and name. An id with two names yields a duplicate key, which the tests report."""
    categories = (
        staged_apps.filter(F.col("category_id").isNotNull())
        .select("category_id", "category_name")
        .distinct()
    )
    return categories.select(surrogate_key("category_id").alias("category_key"), "*")


def build_dim_developers(staged_apps: DataFrame, compat: bool = False) -> DataFrame:
    """Build one row per developer name, with contact details from its first app. With `compat`, one row per app."""
    developer_cols = ["developer_name", "developer_website", "developer_email"]
    apps_with_developer = staged_apps.filter(F.col("developer_name").isNotNull())
    if compat:
        return apps_with_developer.select(
            F.col("app_key").alias("developer_key"), *developer_cols
        ).distinct()
    first_apps = keep_first(
        apps_with_developer,
        ["developer_name"],
        existing_columns(apps_with_developer, ["app_id", "line_no"]),
    )
    return first_apps.select(
        surrogate_key("developer_name").alias("developer_key"), *developer_cols
    )


def build_dim_date(staged_reviews: DataFrame) -> DataFrame:
    """Build one row per review date. `day_of_week` runs from 0 on Sunday to 6 on Saturday."""
    dates = (
        staged_reviews.select(F.to_date("review_at").alias("date")).dropna().distinct()
    )
    return dates.select(
        date_key("date").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.quarter("date").alias("quarter"),
        (F.dayofweek("date") - 1).alias("day_of_week"),
        is_weekend("date").alias("is_weekend"),
    )


def dim_apps(
    staged_apps: DataFrame, categories: DataFrame, developers: DataFrame | None = None
) -> DataFrame:
    """Build the app dimension with developer and category keys. Duplicate category ids fan out the join.

    The developer key is derived from the name, so `developers` is needed only if it was built with `compat`.
    """
    if developers is None:
        apps = staged_apps.withColumn("developer_key", surrogate_key("developer_name"))
    else:
        apps = lookup(
            staged_apps,
            developers.select("developer_name", "developer_key"),
            "developer_name",
        )
    return lookup(
        apps, categories.select("category_id", "category_key"), "category_id"
    ).select(
        "app_key",
        "app_id",
        "app_name",
        "developer_key",
        "category_key",
        "price",
        "is_paid",
        "installs",
        "catalog_rating",
        "ratings_count",
    )


def get_app_keys(staged_apps: DataFrame) -> DataFrame:
    """Return the fact table's app and developer keys, taken from the earliest record of each app."""
    return keep_first(staged_apps, ["app_id"]).select(
        "app_id", "app_key", surrogate_key("developer_name").alias("developer_key")
    )


def fact_reviews(
    staged_reviews: DataFrame, apps: DataFrame, *extra_app_cols: str
) -> DataFrame:
    """Build one fact row per review and matching row of `apps`. The inner join drops reviews of unlisted apps.

    The date key is derived from the timestamp and the developer key comes from `apps`, so one join is enough.
    `extra_app_cols` names additional columns of `apps` to keep.
    """
    app_keys = apps.select("app_id", "app_key", "developer_key", *extra_app_cols)
    return lookup(staged_reviews, app_keys, "app_id", "inner").select(
        F.col("review_key").alias("review_id"),
        "app_key",
        "developer_key",
        date_key("review_at").alias("date_key"),
        "rating",
        *existing_columns(staged_reviews, [*REVIEW_DETAIL_COLUMNS, *LINEAGE_COLUMNS]),
        *extra_app_cols,
    )
