"""Process review and catalog CSV deliveries using strict validation rules.

Every job is a full refresh of its own tables, which are stored under the job's name in the output directory.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.functions.text import null_if_token
from storepulse.operators import catalog, csv_lines, metrics, sentiment, strict
from storepulse.operators.columns import existing_columns
from storepulse.operators.dedupe import keep_first
from storepulse.plans.stages import run_stages
from storepulse.scratch import materialize, materialize_with_metrics, release
from storepulse.session import run_concurrently
from storepulse.sources import csv_files, feeds, typed
from storepulse.sources.output import OutputStore, log

CLEAN_BATCH = "refresh_review_batch/clean_reviews"

# A materialized, validated delivery and its row count per validation outcome.
_ValidationResult = tuple[DataFrame, dict[str, int]]


def _read_review_delivery(spark: SparkSession, input_dir: str) -> DataFrame:
    return strict.standardize_and_union(
        feeds.REVIEW_DELIVERY.read_by_header(spark, input_dir)
    )


def _build_clean_batch(spark: SparkSession, input_dir: str) -> DataFrame:
    clean_reviews = strict.clean_reviews(
        strict.deduplicate_reviews(_read_review_delivery(spark, input_dir))
    )
    return clean_reviews.select("line_no", *schemas.REVIEW_COLUMNS)


def _read_clean_batch(output: OutputStore) -> DataFrame:
    return output.read_csv(CLEAN_BATCH, schemas.NUMBERED_REVIEWS)


def _read_catalog_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return csv_lines.parse_lines(
        feeds.CATALOG_UPDATE.read(spark, input_dir), schemas.CATALOG_COLUMNS
    )


def _validate_delivery(
    delivery: DataFrame, extra_time_formats: Sequence[str] = ()
) -> _ValidationResult:
    """Parse and validate a delivery, materialize it for reuse downstream, and count the rows per outcome."""
    # Downstream tables use only the parsed score and timestamp.
    validated = strict.validate_reviews(delivery, extra_time_formats).drop(
        "score", "at"
    )
    return materialize_with_metrics(validated, **strict.build_outcome_count_exprs())


def _build_review_tables(validated: DataFrame) -> dict[str, DataFrame]:
    clean_reviews = strict.get_accepted_rows(validated).select(
        *existing_columns(validated, ["line_no"]), *schemas.REVIEW_COLUMNS
    )
    return {
        "clean_reviews": clean_reviews,
        "app_kpis": metrics.compute_low_rating_kpis(clean_reviews),
        "daily_metrics": metrics.compute_daily_metrics(clean_reviews),
    }


def _publish_job_outputs(
    output: OutputStore,
    job: str,
    tables: Mapping[str, DataFrame],
    materialized_source: DataFrame | None = None,
    **stats,
) -> dict[str, DataFrame]:
    """Write a job's tables and then its report, and return the written tables.

    The first entry in `tables` is the main table. If given, `materialized_source` is released after the table writes.
    """

    def make_writer(name: str) -> Callable[[], DataFrame]:
        return lambda: output.write_csv(f"{job}/{name}", tables[name])

    written_tables = dict(
        zip(tables, run_concurrently(output.spark, *map(make_writer, tables)))
    )
    if materialized_source is not None:
        release(materialized_source)
    row_counts = {name: output.row_counts[f"{job}/{name}"] for name in tables}
    stats.setdefault("rows_written", next(iter(row_counts.values())))
    output.report(job, **stats, tables=row_counts)
    return written_tables


def refresh_review_batch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    shared: _ValidationResult | None = None,
) -> DataFrame:
    """Refresh the clean reviews and their KPIs from a new delivery, and list app IDs missing from the catalog.

    Deduplication precedes validation, so a review whose first occurrence is invalid is dropped even if a later one
    is valid. Orphan reviews are kept. The orphan check is skipped if the input directory has no catalog.

    `refresh_all_deliveries` passes the already validated delivery as `shared`.
    """
    if shared:
        delivery, delivery_counts = shared
        rows_loaded = sum(delivery_counts.values())
        validated, counts = materialize_with_metrics(
            strict.deduplicate_reviews(delivery), **strict.build_outcome_count_exprs()
        )
    else:
        delivery = _read_review_delivery(spark, input_dir)
        rows_loaded, (validated, counts) = run_concurrently(
            spark,
            delivery.count,
            lambda: _validate_delivery(strict.deduplicate_reviews(delivery)),
        )
    tables = _build_review_tables(validated)
    if feeds.APPS.exists(spark, input_dir):
        tables["orphan_app_ids"] = catalog.orphan_app_ids(
            validated, feeds.APPS.read(spark, input_dir)
        )
    stats = {
        "rows_loaded": rows_loaded,
        "duplicates": rows_loaded - sum(counts.values()),
        **counts,
    }
    return _publish_job_outputs(
        OutputStore(spark, output_dir),
        "refresh_review_batch",
        tables,
        validated,
        **stats,
    )["clean_reviews"]


def refresh_drifted_batch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    new_names: Mapping[str, str] = strict.DRIFTED_COLUMN_MAPPING,
    extra_time_formats: Sequence[str] = (),
) -> DataFrame:
    """Refresh clean reviews and KPIs from a delivery with schema drift (columns renamed upstream)."""
    source_dfs = feeds.DRIFTED_DELIVERY.read_by_header(spark, input_dir)
    validated, counts = _validate_delivery(
        strict.standardize_and_union(source_dfs, new_names), extra_time_formats
    )
    column_mapping = {
        name: new_names.get(name, name) for df in source_dfs for name in df.columns
    }
    stats = {"columns": column_mapping, "rows_loaded": sum(counts.values()), **counts}
    written_tables = _publish_job_outputs(
        OutputStore(spark, output_dir),
        "refresh_drifted_batch",
        _build_review_tables(validated),
        validated,
        **stats,
    )
    return written_tables["clean_reviews"]


def refresh_dirty_batch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    shared: _ValidationResult | None = None,
) -> DataFrame:
    """Clean a dirty delivery without deduplicating it, and publish per-app KPIs from its valid rows.

    A delivery with no valid rows leaves the existing KPIs unchanged.

    `refresh_all_deliveries` passes the validated delivery as `shared`. This job is its last consumer and releases it.
    """
    validated, counts = shared or _validate_delivery(
        _read_review_delivery(spark, input_dir)
    )
    tables = _build_review_tables(validated)
    to_publish = (
        tables if counts["kept"] else {"clean_reviews": tables["clean_reviews"]}
    )
    stats = {"rows_loaded": sum(counts.values()), **counts}
    written_tables = _publish_job_outputs(
        OutputStore(spark, output_dir),
        "refresh_dirty_batch",
        to_publish,
        validated,
        **stats,
    )
    return written_tables.get("app_kpis", tables["app_kpis"].limit(0))


def refresh_catalog(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the app catalog from a CSV update, and report the update's data quality issues.

    If clean batch reviews are already stored or can be built from the input directory, also list their app IDs
    that have no title in the new catalog.
    """
    output = OutputStore(spark, output_dir)
    is_accepted = F.col("problem").isNull()
    parsed_lines, stats = materialize_with_metrics(
        _read_catalog_lines(spark, input_dir), rows_loaded=F.count_if(is_accepted)
    )
    apps = catalog.parse_catalog_update(parsed_lines)
    tables = {
        "apps_catalog": apps,
        "rejected_lines": csv_lines.rejected(parsed_lines),
        "findings": catalog.validate_catalog_update(parsed_lines),
    }
    if output.has(CLEAN_BATCH):
        tables["unmatched_app_ids"] = catalog.unmatched_app_ids(
            _read_clean_batch(output), apps
        )
    elif feeds.REVIEW_DELIVERY.exists(spark, input_dir):
        tables["unmatched_app_ids"] = catalog.unmatched_app_ids(
            _build_clean_batch(spark, input_dir), apps
        )
    return _publish_job_outputs(
        output, "refresh_catalog", tables, parsed_lines, **stats
    )["apps_catalog"]


def sentiment_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    refresh: bool | None = None,
    classifier: sentiment.Classifier = sentiment.score_sentiment,
) -> DataFrame:
    """Score the stored clean reviews and publish, per app, how often text sentiment contradicts the star rating.

    If no clean reviews are stored, the delivery in the input directory is cleaned first; the job fails if that is
    also missing. Set `refresh` to True to force this cleaning step or False to skip it.

    Any `classifier`, such as a loaded `SentimentModel`, can replace the default keyword-based one.
    """
    output = OutputStore(spark, output_dir)
    if refresh is None:
        refresh = not output.has(CLEAN_BATCH) and feeds.REVIEW_DELIVERY.exists(
            spark, input_dir
        )
    if refresh:
        refresh_review_batch(spark, input_dir, output.folder)
    clean_reviews = _read_clean_batch(output)
    flagged = sentiment.flag_contradictions(
        classifier(clean_reviews).select(*clean_reviews.columns, "sentiment")
    )
    scored = output.write_csv("sentiment_report/reviews_with_sentiment", flagged)
    tables = {
        "contradiction_kpis": sentiment.compute_contradiction_kpis(scored),
        "contradictory_reviews": sentiment.get_contradictory_reviews(scored),
    }
    row_count = output.row_counts["sentiment_report/reviews_with_sentiment"]
    return _publish_job_outputs(
        output,
        "sentiment_report",
        tables,
        rows_loaded=row_count,
        rows_written=row_count,
    )["contradiction_kpis"]


def load_review_csv_folder(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load review CSV files with mixed headers, quarantining malformed files instead of failing.

    Duplicates are kept. Returns one row per file with its `header` type, `rejected` flag and load statistics.
    """
    output = OutputStore(spark, output_dir)
    job = "load_review_csv_folder"
    folder = feeds.REVIEW_DELIVERY.file_folder(spark, input_dir)
    source_files = csv_files.read_csv_files(spark, folder)
    layouts = source_files.layouts(strict.DRIFTED_COLUMN_MAPPING) or [
        [schemas.REVIEW_COLUMNS]
    ]
    source_dfs = [
        source_files.table(header, ["file_name"], equivalent_headers)
        for header, *equivalent_headers in layouts
    ]
    validated, counts = _validate_delivery(strict.standardize_and_union(source_dfs))
    clean_reviews = strict.get_accepted_rows(validated).select(
        "file_name", *schemas.REVIEW_COLUMNS
    )
    output.replace(
        f"{job}/quarantine",
        lambda path: csv_files.copy_files(
            spark, folder, source_files.malformed(), path
        ),
    )
    tables = {
        "clean_reviews": clean_reviews,
        "rejected_files": source_files.malformed(),
    }
    for file in _publish_job_outputs(output, job, tables, **counts)[
        "rejected_files"
    ].toLocalIterator():
        log.error(
            "Rejected the malformed CSV file %s: %s", file.file_name, file.problem
        )

    is_accepted = F.col("outcome") == strict.ACCEPTED
    file_stats = validated.groupBy("file_name").agg(
        F.count("*").alias("loaded"),
        F.count_if(is_accepted).alias("kept"),
        F.sum(F.when(is_accepted, F.length(null_if_token("content")))).alias(
            "content_chars"
        ),
        F.avg(F.when(is_accepted, F.col("parsed_score"))).alias("avg_rating"),
    )
    is_drifted = F.arrays_overlap("header", F.lit(list(strict.DRIFTED_COLUMN_MAPPING)))
    file_status = source_files.files.select(
        "file_name",
        F.when(is_drifted, "drifted").otherwise("usual").alias("header"),
        F.isnotnull("problem").alias("rejected"),
    )
    return file_status.join(file_stats, "file_name", "left").fillna(
        0, ["loaded", "kept", "content_chars"]
    )


def refresh_all_deliveries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    start_at: str | None = None,
) -> DataFrame:
    """Process all CSV deliveries in order and return the number of rows each job loaded and wrote.

    Jobs before `start_at` are skipped, and their stored tables and reports are reused.
    """
    output = OutputStore(spark, output_dir)
    # Two jobs share this delivery, so read and validate it lazily and at most once.
    get_validated_delivery = cache(
        lambda: _validate_delivery(_read_review_delivery(spark, input_dir))
    )
    jobs = {
        "refresh_review_batch": lambda: refresh_review_batch(
            spark, input_dir, output.folder, shared=get_validated_delivery()
        ),
        "refresh_drifted_batch": lambda: refresh_drifted_batch(
            spark, input_dir, output.folder
        ),
        "refresh_dirty_batch": lambda: refresh_dirty_batch(
            spark, input_dir, output.folder, shared=get_validated_delivery()
        ),
        "refresh_catalog": lambda: refresh_catalog(spark, input_dir, output.folder),
        "sentiment_report": lambda: sentiment_report(
            spark, input_dir, output.folder, refresh=False
        ),
    }
    run_stages(jobs, start_at)
    reports = output.read_reports(list(jobs), "rows_loaded bigint, rows_written bigint")
    return reports.select(
        F.array_position(F.lit(list(jobs)), F.col("job")).cast("int").alias("step"), "*"
    )


def batch_daily_metrics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cleaned delivery's daily review count and mean rating across all apps."""
    daily_metrics = metrics.compute_daily_metrics(_build_clean_batch(spark, input_dir))
    return OutputStore(spark, output_dir).write_csv(
        "batch_daily_metrics", daily_metrics
    )


def cleaning_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each delivered file's review rows by outcome: duplicate, invalid score, invalid timestamp or accepted."""
    return strict.audit_by_file(_read_review_delivery(spark, input_dir))


def orphan_app_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the app IDs in the review delivery that are missing from the catalog."""
    reviews = strict.deduplicate_reviews(_read_review_delivery(spark, input_dir))
    return catalog.orphan_app_ids(reviews, feeds.APPS.read(spark, input_dir))


def recheck_orphans_after_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which of the delivery's app IDs are resolved, newly orphaned or still orphaned after a catalog update."""
    output = OutputStore(spark, output_dir)
    table = "recheck_orphans_after_refresh/apps_catalog"
    reviews = materialize(
        strict.deduplicate_reviews(_read_review_delivery(spark, input_dir)).select(
            "app_id"
        )
    )
    old_catalog = output.write_parquet(
        table, typed.read_catalog(spark, input_dir).drop("line_no")
    )
    orphans_before = materialize(catalog.orphan_app_ids(reviews, old_catalog))
    new_catalog = output.write_parquet(
        table, catalog.parse_catalog_update(_read_catalog_lines(spark, input_dir))
    )
    return catalog.compare_orphans(
        orphans_before, catalog.orphan_app_ids(reviews, new_catalog)
    )


def contradictory_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the clean batch reviews whose text sentiment contradicts their star rating, for manual inspection."""
    scored = sentiment.score_sentiment(_build_clean_batch(spark, input_dir))
    return sentiment.get_contradictory_reviews(sentiment.flag_contradictions(scored))


def catalog_update_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the malformed lines, duplicate app IDs and missing scores in the catalog update."""
    return catalog.validate_catalog_update(
        materialize(_read_catalog_lines(spark, input_dir).drop("line"))
    )


def enrich_reviews(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the clean batch reviews to the updated catalog, and list the app IDs with no matching title."""
    output = OutputStore(spark, output_dir)
    apps = catalog.parse_catalog_update(_read_catalog_lines(spark, input_dir))
    reviews = _build_clean_batch(spark, input_dir)
    enriched = output.write_parquet(
        "enrich_reviews/reviews", catalog.enrich_reviews(reviews, apps)
    )
    unmatched = (
        enriched.filter("unmatched")
        .groupBy("app_id")
        .agg(F.count("*").alias("review_rows"))
    )
    output.write_csv("enrich_reviews/unmatched_app_ids", unmatched)
    output.report("enrich_reviews", tables=output.row_counts)
    return enriched


def unmatched_app_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the app IDs in the clean reviews that have no title in the catalog update, without applying it."""
    apps = catalog.parse_catalog_update(_read_catalog_lines(spark, input_dir))
    return catalog.unmatched_app_ids(_build_clean_batch(spark, input_dir), apps)


def upsert_catalog_update(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the update into the stored catalog, keeping the apps it omits, and return each app's change type.

    On the first run, the target catalog is initialized from the raw app records.
    """
    has_id = F.col("appId").isNotNull()
    update = catalog.parse_catalog_update(_read_catalog_lines(spark, input_dir)).filter(
        has_id
    )
    table = OutputStore(spark, output_dir).keyed_table(
        "merged_catalog", update.schema, ["appId"]
    )
    if not table.exists():
        table.replace(
            keep_first(typed.read_catalog(spark, input_dir).filter(has_id), ["appId"])
        )
    old_catalog = table.read()
    return catalog.describe_upsert(old_catalog, table.upsert(update))


def unify_review_feeds(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the review log and both CSV feeds into one table of each review's latest valid version."""
    feeds_by_priority = {
        "log": typed.read_reviews(spark, input_dir),
        "batch": strict.clean_reviews(_read_review_delivery(spark, input_dir)),
        "drift": strict.clean_reviews(
            strict.standardize_and_union(
                feeds.DRIFTED_DELIVERY.read_by_header(spark, input_dir)
            )
        ),
    }
    return OutputStore(spark, output_dir).write_parquet(
        "unified_reviews", strict.get_latest_across_feeds(feeds_by_priority)
    )
