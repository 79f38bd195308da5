"""App listing history across crawls: SCD Type 2 versions, change events and as-of joins.

Crawls are first deduplicated by app, so a window partitioned by app holds at most one row per crawl.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.text import surrogate_key
from storepulse.operators.catalog import LISTING_COLUMNS
from storepulse.operators.dedupe import keep_first
from storepulse.operators.joins import lookup
from storepulse.operators.ordering import with_row_number
from storepulse.operators.review_log import with_review_time
from storepulse.operators.star_schema import to_warehouse_decimal
from storepulse.scratch import materialize

# A change in any of these columns creates a new app version. Untracked columns keep the version's initial values.
TRACKED_COLUMNS = ("app_name", "developer_name", "category_name", "price")
VERSION_COLUMNS = ("app_key", "app_id", *TRACKED_COLUMNS, "is_paid", "catalog_rating")


def deduplicate_crawls(crawls: DataFrame) -> DataFrame:
    """Keep the earliest line per app and crawl, and rename `appId` to `app_id`."""
    crawls_with_id = crawls.filter(F.col("appId").isNotNull()).withColumnRenamed(
        "appId", "app_id"
    )
    return keep_first(crawls_with_id, ["app_id", "crawled_at"])


def build_crawl_snapshots(crawls: DataFrame) -> DataFrame:
    """Map deduplicated crawls to the warehouse schema, using the crawl time as `valid_from`."""
    return deduplicate_crawls(crawls).select(
        surrogate_key("app_id").alias("app_key"),
        "app_id",
        F.col("title").alias("app_name"),
        F.col("developer").alias("developer_name"),
        F.col("genre").alias("category_name"),
        to_warehouse_decimal("price").alias("price"),
        (~F.col("free")).alias("is_paid"),
        to_warehouse_decimal("score").alias("catalog_rating"),
        F.col("crawled_at").alias("valid_from"),
    )


def build_scd2_versions(
    snapshots: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Keep the snapshots where a tracked column changed, and add `valid_to`: the next change time, or null.

    `snapshots` must have at most one row per key and `valid_from`. Comparisons are null-safe.
    """
    key_window = Window.partitionBy(key).orderBy("valid_from")
    tracked_values = F.struct(*tracked_columns)
    return (
        snapshots.withColumn(
            "_unchanged",
            tracked_values.eqNullSafe(F.lag(tracked_values).over(key_window)),
        )
        .filter(~F.col("_unchanged"))
        .drop("_unchanged")
        .withColumn("valid_to", F.lead("valid_from").over(key_window))
    )


def merge_snapshots(
    snapshots: DataFrame, history: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return the new and closed versions to upsert into the SCD Type 2 `history` on key and `valid_from`.

    Multiple snapshot times are merged in one pass, with the same result as merging them sequentially. A key
    missing from a snapshot stays open. Snapshots at or before the start of a key's current version are ignored,
    which makes the merge idempotent.
    """
    current_versions = (
        history.filter(F.col("valid_to").isNull())
        .drop("valid_to")
        .join(snapshots, key, "left_semi")
    )
    timeline = current_versions.withColumn("_stored", F.lit(True)).unionByName(
        snapshots.withColumn("_stored", F.lit(False))
    )
    is_stored = F.col("_stored")
    valid_from = F.col("valid_from")
    current_start = F.max(F.when(is_stored, valid_from)).over(Window.partitionBy(key))
    timeline = timeline.withColumn(
        "_counts", is_stored | current_start.isNull() | (valid_from > current_start)
    ).filter("_counts")
    changed = build_scd2_versions(timeline, key, tracked_columns).filter(
        ~is_stored | F.col("valid_to").isNotNull()
    )
    return changed.select(*history.columns)


def build_snapshot_index(snapshots: DataFrame, key: str) -> DataFrame:
    """Return each snapshot's `valid_from` and a `checksum` of its keys, which identifies it on later runs."""
    return snapshots.groupBy("valid_from").agg(
        F.bit_xor(F.xxhash64(key)).alias("checksum")
    )


def with_current_flag(history: DataFrame) -> DataFrame:
    """Add `is_current`, true for each key's open version."""
    return history.withColumn("is_current", F.col("valid_to").isNull())


def detect_listing_changes(listings: DataFrame) -> DataFrame:
    """Return one row per crawled listing that differs from the app's previous listing."""
    app_window = Window.partitionBy("app_id").orderBy("crawled_at")
    changed_fields = [
        F.when(~F.col(name).eqNullSafe(F.col(f"old.{name}")), name)
        for name in LISTING_COLUMNS
    ]
    return (
        listings.withColumn(
            "old", F.lag(F.struct("crawled_at", *LISTING_COLUMNS)).over(app_window)
        )
        .select(
            "app_id",
            F.col("crawled_at").alias("changed_at"),
            F.col("old.crawled_at").alias("previous_at"),
            F.concat_ws(",", *changed_fields).alias("changed_fields"),
            F.col("old.title").alias("old_title"),
            F.col("title").alias("new_title"),
            F.col("old.price").alias("old_price"),
            F.col("price").alias("new_price"),
        )
        .filter(F.col("previous_at").isNotNull() & (F.col("changed_fields") != ""))
    )


def compute_catalog_churn(crawls: DataFrame) -> DataFrame:
    """Count each crawl's total, new and returning apps, and the apps missing since the previous crawl."""
    app_crawls = crawls.filter(F.col("appId").isNotNull()).select("appId", "crawled_at")
    numbered_crawls = with_row_number(
        app_crawls.select("crawled_at").distinct(), ["crawled_at"], "crawl"
    )
    app_window = Window.partitionBy("appId").orderBy("crawl")
    crawl_number = F.col("crawl")
    counts = (
        lookup(app_crawls.distinct(), numbered_crawls, "crawled_at")
        .withColumns(
            {
                "before": F.lag(crawl_number).over(app_window),
                "after": F.lead(crawl_number).over(app_window),
            }
        )
        .groupBy("crawled_at", "crawl")
        .agg(
            F.count("*").alias("apps"),
            F.count_if(F.col("before").isNull()).alias("new_apps"),
            F.count_if(F.col("before") < crawl_number - 1).alias("returned_apps"),
            F.count_if(~F.col("after").eqNullSafe(crawl_number + 1)).alias(
                "not_in_next"
            ),
        )
        .transform(materialize)
    )
    missing_counts = counts.select(
        (crawl_number + 1).alias("crawl"), F.col("not_in_next").alias("missing_apps")
    )
    return (
        counts.join(missing_counts, "crawl", "left")
        .drop("crawl", "not_in_next")
        .fillna(0, "missing_apps")
    )


def join_listing_as_of_review(raw_reviews: DataFrame, crawls: DataFrame) -> DataFrame:
    """Join each review to its app's latest crawled listing as of the review time.

    Consecutive identical listings are first collapsed into validity intervals, so a review is compared with its
    app's few versions rather than with every crawl.
    """
    snapshots = deduplicate_crawls(crawls).select(
        F.col("app_id").alias("listed_id"),
        *LISTING_COLUMNS,
        F.col("crawled_at").alias("valid_from"),
    )
    as_of_conditions = [
        F.col("app_id") == F.col("listed_id"),
        F.col("review_at") >= F.col("valid_from"),
        F.col("valid_to").isNull() | (F.col("review_at") < F.col("valid_to")),
    ]
    return lookup(
        with_review_time(raw_reviews),
        build_scd2_versions(snapshots, "listed_id", LISTING_COLUMNS),
        as_of_conditions,
    ).select(
        "line_no",
        "reviewId",
        "app_id",
        "review_at",
        F.col("listed_id").isNotNull().alias("listed"),
        F.col("title").alias("app_name"),
        F.col("developer").alias("developer_name"),
        F.col("genre").alias("category_name"),
        "price",
    )
