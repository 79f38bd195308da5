"""Build KPIs and dashboard tables from raw apps and reviews, using lenient parsing rules."""

from pyspark.sql import DataFrame, SparkSession

from storepulse import schemas
from storepulse.functions.numbers import zero_if_null
from storepulse.operators import metrics
from storepulse.operators.catalog import attach_title
from storepulse.operators.dedupe import keep_first
from storepulse.plans.landing import land_app_metadata, land_review_pages
from storepulse.plans.stages import run_stages
from storepulse.session import run_concurrently
from storepulse.sources import feeds, typed
from storepulse.sources.output import OutputStore

TYPED_CATALOG = "typed/apps_catalog"
TYPED_REVIEWS = "typed/apps_reviews"
APP_KPIS = "app_kpis"
DAILY_METRICS = "daily_app_metrics"
LEADERBOARD = "dashboard/app_leaderboard"
TREND = "dashboard/top_app_trend"
SUMMARY = "dashboard/app_summary"

LEADERBOARD_COLUMNS = ("app_id", "title", "avg_score", "total_reviews")


def apps_catalog(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw app records to the typed catalog table without dropping any rows."""
    return OutputStore(spark, output_dir).write_parquet(
        TYPED_CATALOG, typed.read_catalog(spark, input_dir)
    )


def apps_reviews(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw review log to the typed reviews table without dropping any rows."""
    return OutputStore(spark, output_dir).write_parquet(
        TYPED_REVIEWS, typed.read_reviews(spark, input_dir)
    )


def _write_typed_tables(input_dir: str, output: OutputStore) -> list[DataFrame]:
    return run_concurrently(
        output.spark,
        lambda: apps_catalog(output.spark, input_dir, output.folder),
        lambda: apps_reviews(output.spark, input_dir, output.folder),
    )


def app_kpis(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each app's title, review count, score mean and range, thumbs-up count and review date range."""
    output = OutputStore(spark, output_dir)
    catalog, reviews = _write_typed_tables(input_dir, output)
    return output.write_csv(APP_KPIS, attach_title(metrics.app_kpis(reviews), catalog))


def daily_app_metrics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the review count and mean score per app and day, with the app's title."""
    output = OutputStore(spark, output_dir)
    catalog, reviews = _write_typed_tables(input_dir, output)
    return output.write_csv(
        DAILY_METRICS, attach_title(metrics.compute_daily_app_metrics(reviews), catalog)
    )


def app_leaderboard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank all reviewed apps by mean score, with their review volume."""
    reviews = typed.read_reviews(spark, input_dir)
    kpis = attach_title(
        metrics.app_kpis(reviews),
        keep_first(typed.read_catalog(spark, input_dir), ["appId"]),
    )
    return metrics.build_app_leaderboard(kpis.select(*LEADERBOARD_COLUMNS))


def top_apps(spark: SparkSession, input_dir: str, count: int = 10) -> DataFrame:
    """Return the KPIs of the most reviewed apps."""
    reviews = typed.read_reviews(spark, input_dir)
    apps = keep_first(typed.read_catalog(spark, input_dir), ["appId"])
    return metrics.get_top_apps(attach_title(metrics.app_kpis(reviews), apps), count)


def top_app_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the smoothed daily rating of the most reviewed app."""
    reviews = typed.read_reviews(spark, input_dir)
    apps = keep_first(typed.read_catalog(spark, input_dir), ["appId"])
    return metrics.compute_top_app_trend(
        metrics.app_kpis(reviews),
        attach_title(metrics.compute_daily_app_metrics(reviews), apps),
    )


def _land_raw_feeds(input_dir: str, output: OutputStore) -> None:
    run_concurrently(
        output.spark,
        lambda: land_app_metadata(output.spark, input_dir, output.folder),
        lambda: land_review_pages(output.spark, input_dir, output.folder),
    )


def _write_metrics(output: OutputStore) -> None:
    catalog = keep_first(
        output.read_parquet(TYPED_CATALOG, schemas.TYPED_CATALOG), ["appId"]
    )
    reviews = output.read_parquet(TYPED_REVIEWS, schemas.TYPED_REVIEWS)
    run_concurrently(
        output.spark,
        lambda: output.write_csv(
            APP_KPIS, attach_title(metrics.app_kpis(reviews), catalog)
        ),
        lambda: output.write_csv(
            DAILY_METRICS,
            attach_title(metrics.compute_daily_app_metrics(reviews), catalog),
        ),
    )


def _publish_dashboard_tables(output: OutputStore) -> None:
    kpis = output.read_csv(APP_KPIS, schemas.APP_KPIS)
    daily_metrics = output.read_csv(DAILY_METRICS, schemas.DAILY_APP_METRICS)

    def publish_leaderboard_and_summary() -> None:
        dashboard_kpis = kpis.select(
            "app_id", "title", "total_reviews", "avg_score", "total_thumbs_up"
        )
        ranked = metrics.build_app_leaderboard(dashboard_kpis)
        summary = ranked.join(
            metrics.summarize_recent_activity(daily_metrics), "app_id", "left"
        ).select(
            *ranked.columns,
            zero_if_null("active_days").alias("active_days"),
            "last_day",
            "rolling_score"
        )
        run_concurrently(
            output.spark,
            lambda: output.write_csv(
                LEADERBOARD,
                ranked.select("place", *LEADERBOARD_COLUMNS).orderBy("place"),
            ),
            lambda: output.write_csv(SUMMARY, summary),
        )

    run_concurrently(
        output.spark,
        publish_leaderboard_and_summary,
        lambda: output.write_csv(
            TREND, metrics.compute_top_app_trend(kpis, daily_metrics)
        ),
    )


def pages_to_dashboard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    start_at: str = "land",
) -> DataFrame:
    """Run the end-to-end pipeline from fetched apps and review pages to the dashboard tables.

    The stages are `land`, `type`, `measure` and `publish`. Each reads only the previous stage's persisted output,
    so `start_at` can resume a run from any of them. Returns the published summary of every reviewed app.
    """
    output = OutputStore(spark, output_dir)
    if start_at == "land" and feeds.APPS.read(spark, input_dir).isEmpty():
        output.report("pages_to_dashboard", stopped="There are no app records.")
        return spark.createDataFrame([], schemas.APP_SUMMARY)
    stages = {
        "land": lambda: _land_raw_feeds(input_dir, output),
        "type": lambda: _write_typed_tables(output.folder, output),
        "measure": lambda: _write_metrics(output),
        "publish": lambda: _publish_dashboard_tables(output),
    }
    run_stages(stages, start_at)
    output.report("pages_to_dashboard", started_at=start_at, tables=output.row_counts)
    return output.read_csv(SUMMARY, schemas.APP_SUMMARY)
