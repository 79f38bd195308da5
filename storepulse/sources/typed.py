"""Read apps and reviews from raw files or their Parquet archive, with lenient type coercion.

JSON Lines files bypass the feed's schema, which would fail on text in a numeric field and hide which
keys are actually present in a file.
"""

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import json_lines, lenient
from storepulse.operators.joins import lookup
from storepulse.scratch import materialize
from storepulse.sources.feeds import APPS, UNORDERED_REVIEWS, JsonFeed


def read_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read `raw_apps` as a typed catalog, including `line_no`."""
    if APPS.is_archived(spark, input_dir):
        return lenient.apps_catalog(APPS.read(spark, input_dir))
    lines = APPS.read_unparsed(spark, input_dir)
    file_audit = materialize(
        json_lines.audit_files(lines, lenient.APP_SOURCE_FIELDS, file=["path"])
    )
    return lenient.build_apps_catalog_from_files(
        json_lines.parse_lines_strict(lookup(lines, file_audit, "path"))
    )


def read_reviews(
    spark: SparkSession, input_dir: str, feed: JsonFeed = UNORDERED_REVIEWS
) -> DataFrame:
    """Read `raw_reviews` as typed reviews, including `line_no` if `feed` declares it."""
    if feed.is_archived(spark, input_dir):
        return lenient.build_apps_reviews(feed.read(spark, input_dir))
    return lenient.build_apps_reviews_from_files(
        json_lines.parse_lines_strict(feed.read_unparsed(spark, input_dir))
    )


def read_review_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read typed reviews as a stream."""
    if UNORDERED_REVIEWS.is_archived(spark, input_dir):
        return lenient.build_apps_reviews(
            UNORDERED_REVIEWS.stream(spark, input_dir, files_per_batch)
        )
    lines = UNORDERED_REVIEWS.stream_unparsed(spark, input_dir, files_per_batch)
    return lenient.build_apps_reviews_from_files(json_lines.parse_lines_strict(lines))
