"""Transform raw JSON Lines files into typed tables, and export typed tables as CSV.

A file with a malformed line was probably truncated or mixed with another, so the entire file is rejected and reported.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.operators import json_lines, lenient, metrics
from storepulse.operators.catalog import attach_title
from storepulse.operators.columns import null_out_tokens
from storepulse.operators.joins import lookup
from storepulse.plans.dashboard import APP_KPIS, DAILY_METRICS
from storepulse.plans.stages import run_stages
from storepulse.scratch import materialize
from storepulse.session import repartition_small_scan, run_concurrently
from storepulse.sources import feeds, typed
from storepulse.sources.csv import read_csv
from storepulse.sources.output import OutputStore


def transform_app_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform JSON Lines app files with varying schemas into the typed catalog."""
    output = OutputStore(spark, output_dir)
    lines = feeds.APP_FILES.read(spark, input_dir)
    audit = materialize(json_lines.audit_files(lines, lenient.APP_SOURCE_FIELDS))
    rejected_files = output.write_csv(
        "rejected_app_files", json_lines.find_unloadable_files(audit)
    )
    records = json_lines.parse_loadable_records(
        lookup(lines, audit, "file_name"), rejected_files
    )
    catalog = output.write_csv(
        "apps_catalog", lenient.build_apps_catalog_from_files(records)
    )
    output.report("transform_app_files", tables=output.row_counts)
    return catalog


def transform_review_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform JSON Lines review files into typed reviews, with UTC timestamps and invalid values set to null."""
    output = OutputStore(spark, output_dir)
    lines = feeds.REVIEW_FILES.read(spark, input_dir)
    rejected_files = output.write_csv(
        "rejected_review_files",
        json_lines.find_unloadable_files(json_lines.audit_files(lines)),
    )
    records = json_lines.parse_loadable_records(lines, rejected_files)
    reviews = output.write_csv(
        "apps_reviews", lenient.build_apps_reviews_from_files(records)
    )
    output.report("transform_review_files", tables=output.row_counts)
    return reviews


def json_files_to_kpis(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    start_at: str = "type",
) -> DataFrame:
    """Publish app KPIs and daily metrics from dirty JSON Lines files without failing on invalid values.

    The `type` stage writes the typed catalog and reviews. The `measure` stage reads only those, so `start_at` can
    resume a run from it. Returns the union of both published tables, distinguished by the `grain` column.
    """
    output = OutputStore(spark, output_dir)

    def write_typed_tables() -> None:
        run_concurrently(
            spark,
            lambda: transform_app_files(spark, input_dir, output.folder),
            lambda: transform_review_files(spark, input_dir, output.folder),
        )

    def write_metrics() -> None:
        catalog = null_out_tokens(
            output.read_csv("apps_catalog", schemas.TYPED_CATALOG),
            schemas.CATALOG_COLUMNS,
        )
        reviews = null_out_tokens(
            output.read_csv("apps_reviews", schemas.NUMBERED_REVIEWS),
            schemas.REVIEW_COLUMNS,
        )
        run_concurrently(
            spark,
            lambda: output.write_csv(
                APP_KPIS, attach_title(metrics.app_kpis(reviews), catalog)
            ),
            lambda: output.write_csv(
                DAILY_METRICS,
                attach_title(metrics.compute_daily_app_metrics(reviews), catalog),
            ),
        )

    run_stages({"type": write_typed_tables, "measure": write_metrics}, start_at)
    output.report("json_files_to_kpis", started_at=start_at, tables=output.row_counts)
    daily_metrics = output.read_csv(
        DAILY_METRICS, schemas.DAILY_APP_METRICS
    ).selectExpr(
        "'day' AS grain",
        "app_id",
        "date",
        "title",
        "daily_reviews AS reviews",
        "daily_avg_score AS avg_score",
    )
    app_kpis = output.read_csv(APP_KPIS, schemas.APP_KPIS).withColumnRenamed(
        "total_reviews", "reviews"
    )
    return daily_metrics.unionByName(
        app_kpis.withColumn("grain", F.lit("app")), allowMissingColumns=True
    )


def reviews_csv_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the typed reviews as CSV and read them back as a downstream consumer would.

    Free text is preserved exactly, except that null tokens such as `NULL` are read back as null.
    """
    output = OutputStore(spark, output_dir)
    output.write_csv(
        "reviews_export",
        repartition_small_scan(typed.read_reviews(spark, input_dir, feeds.REVIEWS)),
    )
    return read_csv(spark, output.location("reviews_export"), schemas.NUMBERED_REVIEWS)
