"""Flatten the store's paginated review responses into log records and check for missing pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.numbers import zero_if_null
from storepulse.operators.catalog import deduplicate_apps
from storepulse.operators.joins import lookup


def get_app_names(apps: DataFrame) -> DataFrame:
    """Return the `app_name` used to tag each listed app's reviews, or null if its title is empty."""
    return deduplicate_apps(apps).select(
        "app_id", F.nullif("title", F.lit("")).alias("app_name")
    )


def explode_review_pages(pages: DataFrame, app_names: DataFrame) -> DataFrame:
    """Explode the pages of the apps in `app_names` into one row per review, with its page, position (`place`) and app.

    These columns override any review field with the same name.
    """
    field_names = pages.schema["reviews"].dataType.elementType.names
    review_cols = (
        F.col("review")[name].alias(name)
        for name in field_names
        if name not in ("page_id", "place", *app_names.columns)
    )
    return (
        lookup(
            pages.select("page_id", "app_id", "reviews"), app_names, "app_id", "inner"
        )
        .select(
            "page_id",
            "app_id",
            "app_name",
            F.posexplode("reviews").alias("index", "review"),
        )
        .filter(F.col("review").isNotNull())
        .select(
            "page_id",
            (F.col("index") + 1).alias("place"),
            "app_id",
            "app_name",
            *review_cols
        )
    )


def audit_fetches(pages: DataFrame) -> DataFrame:
    """Summarize each paginated fetch of an app: pages received, pages missing, and whether it reached the last page."""
    fetch_keys = ["fetch_id", "app_id"]
    distinct_pages = pages.groupBy(*fetch_keys, "page_no", "page_id").agg(
        F.count("*").alias("deliveries"),
        F.max(zero_if_null(F.array_size(F.array_compact("reviews")))).alias("reviews"),
        F.bool_or(F.col("next_token").isNull()).alias("is_end"),
    )
    received_page_count = F.count_distinct(
        F.when(F.col("page_no") >= 1, F.col("page_no"))
    )
    return (
        distinct_pages.groupBy(*fetch_keys)
        .agg(
            F.count("*").alias("pages"),
            F.sum(F.col("deliveries") - 1).alias("repeated_deliveries"),
            F.max("page_no").alias("last_page"),
            (F.greatest(F.max("page_no"), F.lit(0)) - received_page_count).alias(
                "missing_pages"
            ),
            F.sum("reviews").alias("review_count"),
            F.max(F.when(F.col("is_end"), F.col("page_no")))
            .eqNullSafe(F.max("page_no"))
            .alias("finished"),
        )
        .withColumn("complete", F.col("finished") & (F.col("missing_pages") == 0))
    )
