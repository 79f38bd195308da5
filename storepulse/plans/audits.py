"""Data quality checks to run on the raw feeds before loading them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import catalog, history, json_lines, pages, profiling, strict
from storepulse.schemas import REVIEW_COLUMNS
from storepulse.sources import feeds
from storepulse.sources.output import OutputStore


def _read_json_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    apps = feeds.APP_FILES.read(spark, input_dir).select(
        F.lit("apps").alias("feed"), "*"
    )
    reviews = feeds.REVIEW_FILES.read(spark, input_dir).select(
        F.lit("reviews").alias("feed"), "*"
    )
    return apps.unionByName(reviews)


def infer_json_schema(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer the schema of the raw JSON feeds, and report missing fields and mixed types."""
    return json_lines.describe_fields(_read_json_lines(spark, input_dir), by="feed")


def json_schema_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find raw JSON files whose fields differ from their feed's schema and would silently load as nulls."""
    return json_lines.detect_schema_drift(_read_json_lines(spark, input_dir), by="feed")


def json_file_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check every raw JSON-lines file, and quarantine the malformed lines that would abort its load."""
    output = OutputStore(spark, output_dir)
    lines = _read_json_lines(spark, input_dir)
    file_keys = ("feed", "file_name")
    audit = output.write_parquet(
        "json_file_audit/files", json_lines.audit_files(lines, file=file_keys)
    )
    unloadable_files = output.write_parquet(
        "json_file_audit/unloadable_files",
        json_lines.find_unloadable_files(audit, file_keys),
    )
    output.write_parquet(
        "json_file_audit/quarantine",
        json_lines.malformed_lines(lines, unloadable_files, file_keys),
    )
    output.report("json_file_audit", tables=output.row_counts)
    return audit


def normalize_installs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse install labels such as `10,000+` or `2.5M` into counts, using both the lenient and strict rules."""
    return catalog.install_counts(feeds.APPS.read(spark, input_dir))


def catalog_field_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find app records whose redundant install, price and rating fields disagree."""
    return catalog.field_conflicts(feeds.APPS.read(spark, input_dir))


def catalog_churn(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the apps added and removed in each crawl, since the app history does not close records of removed apps."""
    return history.compute_catalog_churn(feeds.CRAWLS.read(spark, input_dir))


def raw_review_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each source field of the review log for missing, blank, distinct and oversized values."""
    reviews = feeds.UNORDERED_REVIEWS.read(spark, input_dir).drop("landed_at")
    return profiling.profile_columns(reviews, reviews.columns)


def match_drifted_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Propose a column mapping for a review delivery with schema drift, based only on its values."""
    reference_df = strict.standardize_and_union(
        feeds.REVIEW_DELIVERY.read_by_header(spark, input_dir)
    ).select(*REVIEW_COLUMNS)
    return profiling.match_columns(
        feeds.DRIFTED_DELIVERY.read(spark, input_dir), reference_df
    )


def page_chain_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find paginated fetches that are missing pages or ended early, so that those apps can be fetched again."""
    return pages.audit_fetches(feeds.PAGES.read(spark, input_dir))


def review_count_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile per-app review counts from the same log across the lenient, strict and warehouse rules."""
    return profiling.reconcile_counts(
        feeds.REVIEWS.read(spark, input_dir), feeds.APPS.read(spark, input_dir)
    )
