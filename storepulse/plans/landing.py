"""Land data fetched from the app store as raw JSON Lines.

The output directory of these jobs is a valid input directory for the jobs that read `raw_apps` and `raw_reviews`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import json_lines, pages, whole_records
from storepulse.scratch import materialize, materialize_with_metrics
from storepulse.session import run_concurrently
from storepulse.sources import feeds, jsonl, versions
from storepulse.sources.output import OutputStore
from storepulse.streaming.runner import append_to_files, run_available_now


def land_app_metadata(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write fetched app records, including nested and undeclared fields, to the raw JSON Lines catalog.

    An empty fetch is far more likely a failure than an empty store, so it does not overwrite the existing catalog.
    """
    output = OutputStore(spark, output_dir)
    apps = feeds.APPS.with_all_fields(spark, input_dir).read(spark, input_dir)
    landed_apps = apps if apps.isEmpty() else output.write_jsonl(feeds.APPS.name, apps)
    output.report(
        "land_app_metadata", records_saved=output.row_counts.get(feeds.APPS.name, 0)
    )
    return landed_apps


def _resolve_review_log_path(output: OutputStore, new_ingest: bool) -> str:
    table_path = output.path(feeds.REVIEWS.name)
    resume_version = (
        None if new_ingest else versions.get_current_version(output.spark, table_path)
    )
    return f"{feeds.REVIEWS.name}/{resume_version or versions.get_next_version(output.spark, table_path)}"


def land_review_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    new_ingest: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append incoming review pages to the raw review log, tagging each review with its app.

    Each run resumes from the last checkpoint, so pages are landed exactly once, even after a crash. With
    `new_ingest`, the job instead starts a new, empty log version that supersedes the previous one for readers.
    """
    output = OutputStore(spark, output_dir)
    log_path = _resolve_review_log_path(output, new_ingest)
    app_names = materialize(pages.get_app_names(feeds.APPS.read(spark, input_dir)))
    page_stream = feeds.PAGES.with_all_fields(spark, input_dir).stream(
        spark, input_dir, files_per_batch
    )
    reviews = jsonl.sanitize_for_json(
        pages.explode_review_pages(page_stream, app_names)
    )
    observed_reviews = reviews.observe("landed", F.count("*").alias("reviews"))
    batches = run_available_now(
        append_to_files(
            observed_reviews, output, log_path, "json", **jsonl.WRITE_OPTIONS
        )
    )
    landed_count = sum(
        metrics["reviews"]
        for batch in batches
        for metrics in batch["observedMetrics"].values()
    )
    output.report("land_review_pages", log=log_path, reviews_landed=landed_count)
    return jsonl.read_jsonl(spark, output.path(log_path), reviews.schema)


def land_whole_records(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    new_ingest: bool = True,
) -> DataFrame:
    """Land JSON Lines records, preserving every field regardless of its name or type.

    Lines that are not a single JSON object are skipped and counted. Apps overwrite the existing catalog. Reviews are
    tagged with their app's title and written to a new log, or appended to the current one if `new_ingest` is False.
    Both are stored under `whole_records`, a valid input directory for other jobs. Returns the landed records.
    """
    output = OutputStore(spark, output_dir)
    catalog_path, log_path = (
        f"whole_records/{feed.name}" for feed in (feeds.APPS, feeds.REVIEWS)
    )

    def parse_feed(feed: feeds.Feed) -> tuple[DataFrame, dict]:
        lines = json_lines.parse_lines(feed.read(spark, input_dir)).select(
            "line_no", "record"
        )
        lines, counts = materialize_with_metrics(
            lines, saved=F.count("record"), skipped=F.count_if(F.isnull("record"))
        )
        return lines.filter(F.isnotnull("record")), counts

    (apps, app_counts), (reviews, review_counts) = run_concurrently(
        spark,
        lambda: parse_feed(feeds.APP_FILES),
        lambda: parse_feed(feeds.REVIEW_FILES),
    )
    append_reviews = (
        whole_records.serialize_reviews(reviews, apps).write.mode("append").text
    )
    run_concurrently(
        spark,
        lambda: output.replace(
            catalog_path, whole_records.serialize_apps(apps).write.text
        ),
        lambda: (
            output.replace(log_path, append_reviews)
            if new_ingest or not output.has(log_path)
            else append_reviews(output.location(log_path))
        ),
    )
    output.report("land_whole_records", apps=app_counts, reviews=review_counts)

    def read_landed_records(feed_name: str, table: str) -> DataFrame:
        lines = spark.read.text(output.location(table)).toDF("line")
        return whole_records.parse_landed_lines(lines).select(
            F.lit(feed_name).alias("feed"), "*"
        )

    return read_landed_records("apps", catalog_path).union(
        read_landed_records("reviews", log_path)
    )
