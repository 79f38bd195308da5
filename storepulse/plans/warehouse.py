"""Build, load and test the star schema.

Staging models are views, dimensions are rebuilt on every run, and the fact table and app history are keyed
tables that persist across runs.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.functions.times import (
    date_key,
    date_of_key,
    iso_text,
    date_key_to_month,
)
from storepulse.operators import archive, checks, history, increments, star_schema
from storepulse.operators.checks import NotNull, Relationship, Unique
from storepulse.operators.dedupe import keep_first
from storepulse.operators.joins import lookup
from storepulse.operators.review_log import with_review_time
from storepulse.scratch import materialize
from storepulse.session import run_concurrently
from storepulse.sources import feeds
from storepulse.sources.keyed_table import PARTITION_COLUMN, KeyedTable
from storepulse.sources.output import OutputStore

MODEL_KEYS = {
    "stage_apps": "app_key",
    "stage_reviews": "review_key",
    "dim_categories": "category_key",
    "dim_developers": "developer_key",
    "dim_date": "date_key",
    "dim_apps": "app_key",
    "fact_reviews": "review_id",
    "dim_apps_scd": "app_key",
}

# Non-nullable columns of each tested model. Each model's key is also tested for uniqueness.
REQUIRED_COLUMNS = {
    "stage_apps": ("app_key", "app_id", "app_name", "catalog_rating"),
    "stage_reviews": ("review_key", "review_id", "rating", "app_id"),
    "dim_apps": ("app_key", "app_id"),
    "dim_categories": ("category_key", "category_name"),
    "dim_developers": ("developer_key",),
    "dim_date": ("date_key",),
    "fact_reviews": ("review_id", "rating", "app_key", "date_key"),
}

DATA_TESTS = (
    *(
        NotNull(model, column)
        for model, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ),
    *(Unique(model, MODEL_KEYS[model]) for model in REQUIRED_COLUMNS),
    Relationship("stage_reviews", "app_id", parent="stage_apps"),
    Relationship("fact_reviews", "app_key", parent="dim_apps"),
    Relationship("fact_reviews", "date_key", parent="dim_date"),
)

# Staging tests that raw data can fail, mapped to the violation names reported to the feed's owner.
STAGING_RULES = {
    NotNull("stage_apps", "app_name"): "null_app_name",
    NotNull("stage_apps", "catalog_rating"): "null_catalog_rating",
    Unique("stage_apps", "app_id"): "repeated_key",
    NotNull("stage_reviews", "rating"): "null_rating",
    NotNull("stage_reviews", "app_id"): "null_app_id",
    Unique("stage_reviews", "review_id"): "repeated_key",
    Relationship("stage_reviews", "app_id", parent="stage_apps"): "unknown_app",
}

# UTC cutoffs for the catch-up batches that a new fact table or archive loads before the remaining rows.
LOAD_CUTOFFS = ("2025-01-01", "2025-07-01")


def _load_staged_apps(
    spark: SparkSession, input_dir: str, compat: bool = False
) -> DataFrame:
    return star_schema.stage_apps(feeds.APPS.read(spark, input_dir), compat)


def _load_staged_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    return star_schema.stage_reviews(feeds.UNORDERED_REVIEWS.read(spark, input_dir))


def _build_app_dimension(staged_apps: DataFrame) -> DataFrame:
    return star_schema.dim_apps(
        staged_apps, star_schema.build_dim_categories(staged_apps)
    )


def _materialize_app_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Materialize the app key lookup so Spark has accurate size statistics to choose a broadcast or shuffle join."""
    return materialize(
        _build_app_dimension(_load_staged_apps(spark, input_dir)).select(
            "app_id", "app_key", "developer_key"
        )
    )


def _publish_view(name: str, staged_df: DataFrame) -> DataFrame:
    view_df = staged_df.drop(*star_schema.LINEAGE_COLUMNS)
    view_df.createOrReplaceTempView(name)
    return view_df


def _materialize_without_details(staged_reviews: DataFrame) -> DataFrame:
    """Materialize the review columns used by the date dimension and data tests, so the log is parsed only once."""
    return materialize(
        staged_reviews.drop(
            "app_name", *star_schema.REVIEW_DETAIL_COLUMNS, *star_schema.LINEAGE_COLUMNS
        )
    )


def _get_fact_table(output: OutputStore) -> KeyedTable:
    return output.keyed_table(
        "fact_reviews",
        schemas.FACT_REVIEWS,
        ["review_id"],
        partition=date_key_to_month("date_key"),
    )


def _filter_after_high_water_mark(
    fact_table: KeyedTable, staged_reviews: DataFrame
) -> DataFrame | None:
    """Return the staged rows after the fact table's high-water mark, or None if there is no mark.

    The mark almost always falls on or after the fact table's latest date, so one scan of the log from that date
    onward yields both the mark and the result. Falls back to the full log if those rows contain no loaded review.
    """

    def filter_new_reviews(df: DataFrame) -> DataFrame | None:
        high_water_mark = increments.get_high_water_mark(df, fact_table.read())
        return (
            None
            if high_water_mark is None
            else df.filter(F.col("review_at") > high_water_mark)
        )

    if (latest_month := fact_table.last_partition()) is not None:
        latest_date = (
            fact_table.read(F.col(PARTITION_COLUMN) == latest_month)
            .agg(date_of_key(F.max("date_key")))
            .scalar()
        )
        if (
            new_reviews := filter_new_reviews(
                materialize(
                    staged_reviews.filter(F.to_date("review_at") >= latest_date)
                )
            )
        ) is not None:
            return new_reviews
    return filter_new_reviews(staged_reviews) if fact_table.exists() else None


def _load_fact_increment(
    fact_table: KeyedTable,
    staged_reviews: DataFrame,
    apps: DataFrame,
    batch: int | None = None,
) -> None:
    new_reviews = _filter_after_high_water_mark(
        fact_table,
        staged_reviews.drop("review_id", "app_name", *star_schema.LINEAGE_COLUMNS),
    )
    # No loaded review has a row after the high-water mark, so every row after it belongs to a new review.
    is_new = new_reviews is not None
    fact_table.upsert(
        star_schema.fact_reviews(new_reviews if is_new else staged_reviews, apps),
        batch,
        is_new=is_new,
    )


def _run_incremental_loads(
    fact_table: KeyedTable,
    staged_reviews: DataFrame,
    apps: DataFrame,
    cutoffs: Sequence[str],
) -> None:
    for batch_id, cutoff in enumerate(cutoffs):
        if not fact_table.has_batch(batch_id):
            _load_fact_increment(
                fact_table,
                staged_reviews.filter(increments.landed_before(cutoff)),
                apps,
                batch_id,
            )
    _load_fact_increment(fact_table, staged_reviews, apps)


def _update_history(output: OutputStore, name: str, snapshots: DataFrame) -> DataFrame:
    """Merge new snapshots into the SCD Type 2 history `name`, then publish it with a current-version flag.

    Snapshots must arrive in chronological order: a new snapshot older than one already merged raises ValueError.
    """
    versions_table = output.keyed_table(
        f"{name}_versions", schemas.APP_HISTORY, ["app_id", "valid_from"]
    )
    new_index = history.build_snapshot_index(snapshots, "app_id")
    index_table = output.keyed_table(
        f"{name}_snapshots", new_index.schema, new_index.columns
    )
    if index_table.exists():
        new_index = materialize(
            new_index.join(index_table.read(), new_index.columns, "left_anti")
        )
        is_late = (
            F.col("valid_from") < index_table.read().agg(F.max("valid_from")).scalar()
        )
        if late := new_index.filter(is_late).select(iso_text("valid_from")).first():
            raise ValueError(
                f"{name} already holds later snapshots than the new one of {late[0]}; rebuild it."
            )
        snapshots = lookup(snapshots, new_index, "valid_from", "left_semi")
    versions_table.upsert(
        history.merge_snapshots(
            snapshots, versions_table.read(), "app_id", history.TRACKED_COLUMNS
        )
    )
    # The merge is idempotent, so it is safe to rerun if the job stops before the snapshot index is updated.
    _, published_df = run_concurrently(
        output.spark,
        lambda: index_table.append(new_index),
        lambda: output.write_parquet(
            name, history.with_current_flag(versions_table.read())
        ),
    )
    return published_df


def stage_apps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the `stage_apps` view: raw app records with a surrogate key and standardized names and types."""
    return _publish_view("stage_apps", _load_staged_apps(spark, input_dir))


def stage_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the `stage_reviews` view: raw reviews with a surrogate key and standardized names and types."""
    return _publish_view("stage_reviews", _load_staged_reviews(spark, input_dir))


def dim_categories(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the category dimension."""
    categories = star_schema.build_dim_categories(_load_staged_apps(spark, input_dir))
    return OutputStore(spark, output_dir).write_parquet("dim_categories", categories)


def dim_developers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the developer dimension, one row per developer with contact details."""
    developers = star_schema.build_dim_developers(_load_staged_apps(spark, input_dir))
    return OutputStore(spark, output_dir).write_parquet("dim_developers", developers)


def dim_date(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the date dimension from the review dates."""
    dates = star_schema.build_dim_date(_load_staged_reviews(spark, input_dir))
    return OutputStore(spark, output_dir).write_parquet("dim_date", dates)


def dim_apps(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the app dimension, with foreign keys to the developer and category dimensions."""
    return OutputStore(spark, output_dir).write_parquet(
        "dim_apps", _build_app_dimension(_load_staged_apps(spark, input_dir))
    )


def fact_reviews(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fully refresh the review fact table, with foreign keys to the app, developer and date dimensions."""
    fact_df = star_schema.fact_reviews(
        _load_staged_reviews(spark, input_dir), _materialize_app_keys(spark, input_dir)
    )
    return _get_fact_table(OutputStore(spark, output_dir)).replace(fact_df)


def fact_reviews_incremental(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally load the reviews written after the fact table's high-water mark.

    First runs a one-time catch-up batch per cutoff, limited to the rows that landed before it. This strategy
    skips late-arriving reviews and edits. Use `incremental_load_gaps` to find the skipped reviews and
    `backfill_fact_gaps` to load them, or use `fact_reviews_merge`, which handles both cases.
    """
    fact_table = _get_fact_table(OutputStore(spark, output_dir))
    _run_incremental_loads(
        fact_table,
        _load_staged_reviews(spark, input_dir),
        _materialize_app_keys(spark, input_dir),
        cutoffs,
    )
    return fact_table.read()


def backfill_fact_gaps(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = LOAD_CUTOFFS,
) -> DataFrame:
    """Run the incremental fact load, backfill the reviews it skipped, and return the backfilled rows."""
    fact_table = _get_fact_table(OutputStore(spark, output_dir))
    reviews = _load_staged_reviews(spark, input_dir)
    apps = _materialize_app_keys(spark, input_dir)
    _run_incremental_loads(fact_table, reviews, apps, cutoffs)
    return fact_table.append(
        star_schema.fact_reviews(
            increments.find_unloaded_reviews(reviews, fact_table.read()), apps
        )
    )


def fact_reviews_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = LOAD_CUTOFFS,
    landed_since: str | None = None,
) -> DataFrame:
    """Upsert newly landed reviews into a fact table, including late-arriving reviews and edits.

    Rows from `landed_since` onward are loaded in batches bounded by `cutoffs`. An incoming row replaces an existing
    one only if it landed later, so batches can overlap, be replayed or run out of order.
    """
    version_columns = ["landed_at", "line_no"]
    schema = f"{schemas.FACT_REVIEWS}, landed_at timestamp, line_no bigint"
    fact_table = OutputStore(spark, output_dir).keyed_table(
        "fact_reviews_merged", schema, ["review_id"]
    )
    apps = materialize(star_schema.get_app_keys(_load_staged_apps(spark, input_dir)))
    pending_df = star_schema.stage_reviews(feeds.REVIEWS.read(spark, input_dir))
    if landed_since:
        pending_df = pending_df.filter(~increments.landed_before(landed_since))
    for cutoff in (*cutoffs, None):
        batch_df = pending_df.filter(increments.landed_before(cutoff))
        incoming_df = star_schema.fact_reviews(batch_df, apps)
        existing_df = fact_table.matching(
            batch_df.selectExpr("review_key AS review_id")
        ).select("review_id", *version_columns)
        fact_table.upsert(
            increments.get_newer_versions(
                incoming_df, existing_df, "review_id", version_columns
            ),
            is_new=F.isnull("replaces"),
        )
        pending_df = pending_df.filter(~increments.landed_before(cutoff))
    return fact_table.read().drop(*version_columns)


def incremental_load_gaps(
    spark: SparkSession, input_dir: str, cutoffs: Sequence[str] = LOAD_CUTOFFS
) -> DataFrame:
    """Find the reviews that `fact_reviews_incremental` silently skips, so they can be backfilled."""
    return increments.find_skipped_reviews(
        feeds.REVIEWS.read(spark, input_dir), feeds.APPS.read(spark, input_dir), cutoffs
    )


def archive_review_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = LOAD_CUTOFFS,
) -> DataFrame:
    """Append new log rows, including late-arriving reviews, to a typed archive partitioned by review month.

    A new archive first catches up with one run per cutoff. Each run reconciles the archive's row count with its
    source and fails on a mismatch. Returns a summary of each month.
    """
    review_log = with_review_time(feeds.REVIEWS.read(spark, input_dir))
    schema = review_log.withColumn("run", F.lit(1)).schema
    month = date_key_to_month(date_key("review_at"))
    table = OutputStore(spark, output_dir).keyed_table(
        "review_archive", schema, ["line_no"], partition=month
    )
    last_run = table.read().agg(F.max("run")).first()[0] or 0
    for run, cutoff in enumerate((*cutoffs[last_run:], None), last_run + 1):
        source_df = review_log.filter(increments.landed_before(cutoff))
        unarchived_df = (
            archive.find_unarchived_rows(source_df, table.read())
            if table.exists()
            else source_df
        )
        if not unarchived_df.isEmpty():
            table.append(unarchived_df.withColumn("run", F.lit(run)))
        if (archived_count := table.read().count()) != (
            expected_count := source_df.count()
        ):
            raise ValueError(
                f"After run {run} the archive holds {archived_count} rows, but the log has {expected_count}."
            )
    return archive.describe_months(table.read())


def app_history_snapshot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge catalog crawls into the SCD Type 2 history of each app's name, developer, category and price.

    Each crawl is a separate snapshot, but all new snapshots are merged in one pass. The job fails if a crawl
    arrives after a more recent one has been merged.
    """
    snapshots = materialize(
        history.build_crawl_snapshots(feeds.CRAWLS.read(spark, input_dir))
    )
    return _update_history(OutputStore(spark, output_dir), "app_history", snapshots)


def reviews_as_of_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each review to its app's title, developer, category and price as of the review time."""
    return history.join_listing_as_of_review(
        feeds.REVIEWS.read(spark, input_dir), feeds.CRAWLS.read(spark, input_dir)
    )


def restate_daily_metrics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_cutoff: str = "2025-11-01",
) -> DataFrame:
    """Merge newly landed reviews into the stored daily app metrics and return the restated days.

    A new table is initialized from the rows that landed before `first_cutoff`. Each write records the processed
    log position in `covers`, so a run aggregates only unprocessed lines, regardless of when they landed, and
    upserts only the affected days.
    """
    table = OutputStore(spark, output_dir).keyed_table(
        "daily_totals", schemas.DAILY_TOTALS, ["app_id", "date"]
    )
    reviews = feeds.REVIEWS.read(spark, input_dir)
    checkpoint_order = F.struct("covers.last_line", F.isnull("covers.landed_before"))

    def get_latest_checkpoint() -> Row | None:
        return table.read().agg(F.max_by("covers", checkpoint_order)).first()[0]

    def compute_totals(df: DataFrame, landed_before: str | None = None) -> DataFrame:
        new_checkpoint = log_position.withField(
            "landed_before", F.lit(landed_before).cast("string")
        )
        return increments.compute_daily_totals(
            df.filter(increments.landed_before(landed_before))
        ).withColumn("covers", new_checkpoint)

    checkpoint = get_latest_checkpoint()
    log_position = increments.get_log_position(reviews, checkpoint)
    if not table.exists():
        table.replace(
            compute_totals(reviews, first_cutoff).withColumn("replaces", F.lit(None))
        )
        checkpoint = get_latest_checkpoint()
    if checkpoint:
        is_processed = (
            F.col("line_no") <= checkpoint.last_line
        ) & increments.landed_before(checkpoint.landed_before)
        reviews = reviews.filter(~is_processed)
    incoming_totals = materialize(compute_totals(reviews))
    restated_totals = increments.restate_daily_totals(
        incoming_totals, table.matching(incoming_totals)
    )
    return increments.describe_restatement(
        table.upsert(restated_totals, is_new=F.isnull("replaces"))
    )


def quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the warehouse models from raw data and run the data tests, without publishing the models."""

    def build_app_models() -> tuple[DataFrame, DataFrame]:
        staged_df = materialize(_load_staged_apps(spark, input_dir))
        return staged_df, materialize(_build_app_dimension(staged_df))

    (staged_apps, apps), staged_reviews = run_concurrently(
        spark,
        build_app_models,
        lambda: _materialize_without_details(_load_staged_reviews(spark, input_dir)),
    )
    # An app with n rows fans each of its reviews out to n fact rows. These can differ only in the developer
    # key, which is not tested, so carry a row count instead of generating the duplicates.
    app_row_counts = apps.groupBy("app_id", "app_key").agg(
        F.lit(None).alias("developer_key"), F.count("*").alias(checks.COPIES_COLUMN)
    )
    models = {
        "stage_apps": staged_apps,
        "stage_reviews": staged_reviews,
        "dim_categories": star_schema.build_dim_categories(staged_apps),
        "dim_developers": star_schema.build_dim_developers(staged_apps),
        "dim_date": star_schema.build_dim_date(staged_reviews),
        "dim_apps": apps,
        "fact_reviews": star_schema.fact_reviews(
            staged_reviews, app_row_counts, checks.COPIES_COLUMN
        ).drop("developer_key"),
    }
    return checks.quality_report(models, DATA_TESTS)


def staging_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trace each staging test failure to its source line, so the feed can be fixed."""
    models = {
        "stage_apps": _load_staged_apps(spark, input_dir),
        "stage_reviews": star_schema.stage_reviews(
            feeds.REVIEWS.read(spark, input_dir)
        ),
    }
    return checks.trace_violations(
        models, STAGING_RULES, {"stage_apps": "app_id", "stage_reviews": "review_id"}
    )


def warehouse_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: str | None = None,
    compat: bool = False,
) -> DataFrame:
    """Build and test the full star schema, and return the size of each model.

    Independent models are built concurrently. The fact table gets a full load first and high-water mark loads
    afterwards. The catalog is snapshotted into the history at `as_of`, which defaults to the current time.
    Test results are written to the `quality_report` table; failed tests neither drop rows nor fail the job.
    """
    output = OutputStore(spark, output_dir)
    staged_apps, staged_reviews = _load_staged_apps(
        spark, input_dir, compat
    ), _load_staged_reviews(spark, input_dir)
    _publish_view("stage_apps", staged_apps)
    _publish_view("stage_reviews", staged_reviews)
    staged_apps = materialize(staged_apps)
    models = {"stage_apps": staged_apps}

    def write_model(name: str, df: DataFrame) -> DataFrame:
        models[name] = output.write_parquet(name, df)
        return models[name]

    def build_apps_and_fact() -> None:
        categories, developers = run_concurrently(
            spark,
            lambda: write_model(
                "dim_categories", star_schema.build_dim_categories(staged_apps)
            ),
            lambda: write_model(
                "dim_developers", star_schema.build_dim_developers(staged_apps, compat)
            ),
        )
        apps = write_model(
            "dim_apps",
            star_schema.dim_apps(
                staged_apps, categories, developers if compat else None
            ),
        )
        fact_table = _get_fact_table(output)
        _load_fact_increment(fact_table, staged_reviews, apps)
        models["fact_reviews"] = fact_table.read()

    def snapshot_apps() -> None:
        snapshot_time = (
            F.lit(as_of or datetime.now(UTC).isoformat())
            .cast("timestamp")
            .alias("valid_from")
        )
        snapshot = keep_first(staged_apps, ["app_id"]).select(
            *history.VERSION_COLUMNS, snapshot_time
        )
        models["dim_apps_scd"] = _update_history(output, "dim_apps_scd", snapshot)

    def build_date_dimension() -> None:
        models["stage_reviews"] = _materialize_without_details(staged_reviews)
        write_model("dim_date", star_schema.build_dim_date(models["stage_reviews"]))

    run_concurrently(spark, build_apps_and_fact, snapshot_apps, build_date_dimension)
    test_results = output.write_parquet(
        "quality_report", checks.quality_report(models, DATA_TESTS)
    )
    failed_tests = [
        row.asDict()
        for row in test_results.filter(~F.col("passed")).drop("passed").collect()
    ]
    output.report(
        "warehouse_build", tests_run=len(DATA_TESTS), tests_failed=failed_tests
    )
    return checks.model_sizes(models, MODEL_KEYS)
