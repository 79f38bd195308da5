"""App catalog deduplication, upserts and review enrichment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions import ratings
from storepulse.functions.numbers import (
    finite_or_null,
    lenient_installs,
    zero_if_null,
    strict_installs,
    strict_price,
)
from storepulse.operators import csv_lines
from storepulse.operators.columns import (
    as_count,
    as_number,
    existing_columns,
    require_columns,
)
from storepulse.operators.dedupe import find_duplicate_rows, keep_first
from storepulse.operators.joins import lookup
from storepulse.schemas import CATALOG_COLUMNS

UNKNOWN_CATEGORY = "unknown"

# Columns compared to detect a listing change. Scores and counts are excluded because they change constantly.
LISTING_COLUMNS = ("title", "developer", "genre", "price")


def deduplicate_apps(apps: DataFrame) -> DataFrame:
    """Keep the row with the lowest `line_no` per app, and rename `appId` to `app_id` to match the reviews."""
    return keep_first(
        apps.filter(F.col("appId").isNotNull()), ["appId"]
    ).withColumnRenamed("appId", "app_id")


def listed_app_ids(apps: DataFrame) -> DataFrame:
    """Return the catalog's distinct non-null ids as `app_id`."""
    return (
        apps.filter(F.col("appId").isNotNull())
        .select(F.col("appId").alias("app_id"))
        .distinct()
    )


def category_id() -> Column:
    """Return `genreId` as `category_id`, defaulting to `UNKNOWN_CATEGORY` when null."""
    return F.coalesce("genreId", F.lit(UNKNOWN_CATEGORY)).alias("category_id")


def with_category(df: DataFrame, apps: DataFrame) -> DataFrame:
    """Add the `category_id` of each row's app. Apps missing from the catalog get `UNKNOWN_CATEGORY`."""
    genres = deduplicate_apps(apps).select("app_id", "genreId")
    return lookup(df, genres, "app_id").select(*df.columns, category_id())


def attach_title(metrics: DataFrame, apps: DataFrame) -> DataFrame:
    """Add each app's `title`. Duplicate ids in `apps` produce one row per match."""
    return lookup(
        metrics, apps.select(F.col("appId").alias("app_id"), "title"), "app_id"
    )


def orphan_app_ids(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Return the reviewed app ids (including null) missing from the catalog, with their `review_rows` counts."""
    review_counts = reviews.groupBy("app_id").agg(F.count("*").alias("review_rows"))
    return review_counts.join(listed_app_ids(apps), "app_id", "left_anti")


def compare_orphans(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare `orphan_app_ids` for the same reviews before and after a catalog change, giving each id a `status`."""
    combined = before.withColumn("is_after", F.lit(False)).union(
        after.withColumn("is_after", F.lit(True))
    )
    status = (
        F.when(F.min("is_after"), "newly_orphaned")
        .when(F.max("is_after"), "still_orphaned")
        .otherwise("resolved")
    )
    return combined.groupBy("app_id").agg(
        status.alias("status"), F.max("review_rows").alias("review_rows")
    )


def enrich_reviews(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Join reviews to the catalog, flagging rows with no resulting title as `unmatched`.

    The review score is renamed to `score_x` and the app score to `score_y`.
    """
    joined = lookup(
        reviews.withColumnRenamed("score", "score_x"),
        apps.select(*CATALOG_COLUMNS).withColumnRenamed("score", "score_y"),
        F.col("app_id") == F.col("appId"),
    )
    return joined.withColumn("unmatched", F.col("title").isNull())


def unmatched_app_ids(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Return the app ids that `enrich_reviews` flags as unmatched: orphans and apps with a null title."""
    return orphan_app_ids(reviews, apps.filter(F.col("title").isNotNull()))


def clean_apps(records: DataFrame) -> DataFrame:
    """Clean catalog records with strict parsing. Invalid scores become null; invalid counts and prices become 0."""
    require_columns(records, ["score", "ratings", "installs", "price"])
    numeric_columns = {
        "score": as_number(records, "score"),
        "ratings": zero_if_null(as_count(records, "ratings")),
        "installs": strict_installs(F.col("installs").cast("string")),
        "price": strict_price(F.col("price").cast("string")),
    }
    return records.withColumns(numeric_columns).select(
        *existing_columns(records, CATALOG_COLUMNS)
    )


def parse_catalog_update(parsed_lines: DataFrame) -> DataFrame:
    """Build a clean catalog from an update (see `csv_lines.parse_lines`), keeping the first valid record per id."""
    return clean_apps(keep_first(csv_lines.get_valid_records(parsed_lines), ["appId"]))


def validate_catalog_update(parsed_lines: DataFrame) -> DataFrame:
    """Return one row per update line and `finding`: malformed line, duplicate id, or retained record with no score."""
    records = csv_lines.get_valid_records(parsed_lines)

    def to_findings(df: DataFrame, finding: Column) -> DataFrame:
        return df.select(
            "line_no", finding.alias("finding"), "appId", "title", "developer"
        )

    return (
        to_findings(parsed_lines.filter(F.col("problem").isNotNull()), F.col("problem"))
        .unionByName(
            to_findings(find_duplicate_rows(records, ["appId"]), F.lit("repeated_id"))
        )
        .unionByName(
            to_findings(
                missing_score_apps(keep_first(records, ["appId"])),
                F.lit("missing_score"),
            )
        )
    )


def missing_score_apps(records: DataFrame) -> DataFrame:
    """Return the records with a null score. Unparseable scores do not count as missing."""
    return records.filter(F.col("score").isNull())


def describe_upsert(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert `new` into `old` and return the resulting catalog with the `action` taken for each app."""
    values = F.struct(*CATALOG_COLUMNS[1:])
    joined = old.select("appId", values.alias("old")).join(
        new.select("appId", values.alias("new")), "appId", "full"
    )
    old_listing, new_listing = (
        F.struct(*(f"{side}.{name}" for name in LISTING_COLUMNS))
        for side in ("old", "new")
    )
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "kept")
        .when(old_listing.eqNullSafe(new_listing), "refreshed")
        .otherwise("changed")
    )
    return joined.select(
        "appId", F.coalesce("new", "old").alias("now"), action.alias("action")
    ).select("appId", "now.*", "action")


def install_counts(raw_apps: DataFrame) -> DataFrame:
    """Return each raw `installs` label with its leniently and strictly parsed counts."""
    return raw_apps.select(
        "line_no",
        "appId",
        "installs",
        lenient_installs("installs").alias("installs_lenient"),
        strict_installs("installs").alias("installs_strict"),
    )


def field_conflicts(raw_apps: DataFrame) -> DataFrame:
    """Check redundant fields for consistency, returning one row per record and `conflict`."""
    has_price = zero_if_null(finite_or_null("price")) > 0
    has_valid_histogram = ratings.is_valid_histogram("histogram")
    rules = {
        "installs_below_minimum": F.col("realInstalls") < F.col("minInstalls"),
        "free_with_price": F.col("free") & has_price,
        "paid_without_price": ~F.col("free") & ~has_price,
        "bad_histogram": ~has_valid_histogram,
        "histogram_total": has_valid_histogram
        & (ratings.histogram_total("histogram") != F.col("ratings")),
    }
    conflicts = F.array(*(F.when(condition, name) for name, condition in rules.items()))
    return raw_apps.select(
        "line_no", F.explode(conflicts).alias("conflict"), "appId"
    ).dropna(subset="conflict")
