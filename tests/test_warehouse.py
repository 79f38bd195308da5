"""Test the star schema across runs: incremental fact loads, SCD history, restatements and data quality checks."""

import os
import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.jobs import equivalent_sql
from storepulse.operators import checks, increments, star_schema
from storepulse.operators.archive import find_unarchived_rows
from storepulse.plans import warehouse
from storepulse.sources import feeds
from storepulse.sources.keyed_table import KeyedTable
from tests.awkward_data import CRAWL_TIMES, generate_edge_case_feeds
from tests.comparing import assert_rows, assert_same_table, get_sorted_rows, run_sql
from tests.running import get_total_shuffle_bytes, get_shuffle_row_counts
from tests.tables import make_feed_df, make_df, read_latest_report, write_feeds

APP = {
    "appId": "a",
    "title": "Alpha",
    "developer": "Dev",
    "genre": "Tools",
    "genreId": "TOOLS",
    "score": 4.830139,
    "free": True,
}


def make_review(review_id, hour, text=None, day=1):
    return {
        "reviewId": review_id,
        "app_id": "a",
        "score": 5,
        "content": text or review_id,
        "at": f"2025-03-{day:02d}T{hour:02d}:00:00",
    }


def collect_review_texts(fact_df):
    return [text for (text,) in get_sorted_rows(fact_df, "review_text")]


def test_staging_creates_view_with_warehouse_types(spark, input_dir):
    warehouse.stage_apps(
        spark, write_feeds(input_dir, raw_apps=[APP, {"title": "No id"}])
    )
    assert_rows(
        spark.sql("SELECT is_paid, catalog_rating FROM stage_apps"),
        [(False, Decimal("4.830"))],
    )


@pytest.mark.parametrize("too_large", [{"ratings": 2**31}, {"price": 1e15}])
def test_staging_fails_on_numeric_overflow(spark, input_dir, too_large):
    with pytest.raises(Exception, match="CAST_OVERFLOW|NUMERIC_VALUE_OUT_OF_RANGE"):
        warehouse.stage_apps(
            spark, write_feeds(input_dir, raw_apps=[APP | too_large])
        ).collect()


def test_compat_mode_inverts_is_paid_and_keys_developers_by_app(spark):
    staged_df = star_schema.stage_apps(
        make_feed_df(spark, "raw_apps", [APP, APP | {"appId": "b"}]), compat=True
    )
    categories_df = star_schema.build_dim_categories(staged_df)
    developers_df = star_schema.build_dim_developers(staged_df, compat=True)
    assert (
        get_sorted_rows(
            star_schema.dim_apps(staged_df, categories_df, developers_df), "is_paid"
        )
        == [(True,)] * 4
    )
    assert (
        star_schema.build_dim_developers(staged_df).count(),
        star_schema.dim_apps(staged_df, categories_df).count(),
    ) == (1, 2)


def test_compat_build_duplicates_reviews_and_fails_quality_checks(
    spark, input_dir, output_dir
):
    write_feeds(
        input_dir,
        raw_apps=[APP, APP | {"appId": "b"}],
        raw_reviews=[make_review("r1", 10)],
    )
    assert ("fact_reviews", 2, 1) in get_sorted_rows(
        warehouse.warehouse_build(spark, input_dir, output_dir, compat=True)
    )
    failed_tests = read_latest_report(output_dir, "warehouse_build")["tests_failed"]
    assert sorted(test["model"] for test in failed_tests) == [
        "dim_apps",
        "fact_reviews",
    ]


@pytest.mark.parametrize(
    ("edits", "by_mark", "by_merge"),
    [
        ([], ["r1", "r4"], ["r1", "r2", "r3", "r4"]),
        ([make_review("r1", 12, "edited")], ["r1"], ["edited", "r2", "r3", "r4"]),
    ],
)
def test_watermark_skips_late_reviews_and_edits_but_merge_upserts_them(
    spark, input_dir, output_dir, edits, by_mark, by_merge
):
    def run_loads():
        jobs = (warehouse.fact_reviews_incremental, warehouse.fact_reviews_merge)
        return [
            collect_review_texts(job(spark, input_dir, output_dir, cutoffs=()))
            for job in jobs
        ]

    write_feeds(input_dir, raw_apps=[APP], raw_reviews=[make_review("r1", 10)])
    run_loads()
    write_feeds(
        input_dir,
        raw_reviews=[
            make_review("r2", 9),
            make_review("r3", 10),
            make_review("r4", 11),
            *edits,
        ],
    )
    assert run_loads() == [by_mark, by_merge]
    assert run_loads() == [by_mark, by_merge]


def test_load_without_watermark_ingests_all_rows_without_duplicates(
    spark, input_dir, output_dir
):
    write_feeds(
        input_dir,
        raw_apps=[APP],
        raw_reviews=[make_review("undated", 0) | {"at": None}],
    )
    warehouse.fact_reviews_incremental(spark, input_dir, output_dir, cutoffs=())
    write_feeds(input_dir, raw_reviews=[make_review("dated", 9)])
    assert collect_review_texts(
        warehouse.fact_reviews_incremental(spark, input_dir, output_dir)
    ) == ["dated", "undated"]


def test_watermark_is_found_when_latest_stored_review_is_missing_from_staging(
    spark, tmp_path, output_dir
):
    retained_review = make_review("kept", 10, day=1)
    first_dir = write_feeds(
        tmp_path / "first",
        raw_apps=[APP],
        raw_reviews=[retained_review, make_review("lost", 10, day=9)],
    )
    second_dir = write_feeds(
        tmp_path / "second",
        raw_apps=[APP],
        raw_reviews=[
            retained_review,
            make_review("before", 9),
            make_review("after", 11),
        ],
    )
    warehouse.fact_reviews(spark, first_dir, output_dir)
    assert collect_review_texts(
        warehouse.fact_reviews_incremental(spark, second_dir, output_dir)
    ) == ["after", "kept", "lost"]


def test_merge_result_is_independent_of_batching_and_order(
    spark, awkward_dir, output_dir
):
    warehouse.fact_reviews_merge(
        spark, awkward_dir, output_dir, cutoffs=(), landed_since="2025-06-15"
    )
    backfilled_df = warehouse.fact_reviews_merge(
        spark, awkward_dir, output_dir, cutoffs=["2025-01-20"]
    )
    assert_same_table(
        backfilled_df, warehouse.fact_reviews_merge(spark, awkward_dir, cutoffs=())
    )


def test_only_tracked_column_changes_create_scd_version(spark, input_dir, output_dir):
    first_ts = datetime(2025, 1, 1)
    second_ts = datetime(2025, 2, 1)

    def run_snapshot(crawled_at, **apps):
        crawl = [
            {"crawled_at": crawled_at, "appId": app_id, "price": price, "score": score}
            for app_id, (price, score) in apps.items()
        ]
        history_df = warehouse.app_history_snapshot(
            spark, write_feeds(input_dir, app_crawls=crawl), output_dir
        )
        return get_sorted_rows(
            history_df,
            "app_id",
            "price",
            "catalog_rating",
            "valid_from",
            "valid_to",
            "is_current",
        )

    run_snapshot(first_ts, a=(1.0, 4.0), b=(None, 4.0), c=(1.0, 4.0))
    expected = [
        ("a", 1, 4, first_ts, second_ts, False),
        ("a", 2, 3, second_ts, None, True),
        ("b", None, 4, first_ts, None, True),
        ("c", 1, 4, first_ts, None, True),
        ("d", 1, 5, second_ts, None, True),
    ]
    for _ in range(2):
        assert (
            run_snapshot(second_ts, a=(2.0, 3.0), b=(None, 1.0), d=(1.0, 5.0))
            == expected
        )


def test_merging_crawls_incrementally_matches_single_batch(
    spark, awkward_dir, tmp_path, output_dir
):
    crawls = generate_edge_case_feeds(seed=1)["app_crawls"]
    for i, crawled_at in enumerate(CRAWL_TIMES):
        crawl_dir = write_feeds(
            tmp_path / str(i),
            app_crawls=[row for row in crawls if row["crawled_at"] == crawled_at],
        )
        history_df = warehouse.app_history_snapshot(spark, crawl_dir, output_dir)
    assert_same_table(history_df, warehouse.app_history_snapshot(spark, awkward_dir))


def test_restatement_matches_full_rebuild_and_counts_late_arrivals_once(
    spark, input_dir, output_dir
):
    late_fields = {"landed_at": datetime(2025, 11, 1), "score": 1}
    write_feeds(
        input_dir,
        raw_reviews=[
            make_review("r1", 9),
            make_review("r2", 9, day=2),
            make_review("r3", 9) | late_fields,
            make_review("r4", 9, day=3) | late_fields,
        ],
    )
    assert_rows(
        warehouse.restate_daily_metrics(spark, input_dir, output_dir),
        [
            ("a", date(2025, 3, 1), "restated", 1, 5.0, 2, 3.0),
            ("a", date(2025, 3, 3), "inserted", None, None, 1, 1.0),
        ],
    )
    assert warehouse.restate_daily_metrics(spark, input_dir, output_dir).isEmpty()
    write_feeds(
        input_dir,
        raw_reviews=[make_review("r5", 9) | {"landed_at": datetime(2025, 12, 1)}],
    )
    restated_df = warehouse.restate_daily_metrics(spark, input_dir, output_dir)
    assert get_sorted_rows(restated_df, "old_reviews", "daily_reviews") == [(2, 3)]
    tied_and_earlier_arrivals = [
        make_review("r6", 9) | {"landed_at": datetime(2025, month, 1)}
        for month in (12, 1)
    ]
    restated_df = warehouse.restate_daily_metrics(
        spark, write_feeds(input_dir, raw_reviews=tied_and_earlier_arrivals), output_dir
    )
    assert get_sorted_rows(restated_df, "old_reviews", "daily_reviews") == [(3, 5)]

    stored_df = KeyedTable(
        spark, f"{output_dir}/daily_totals", schemas.DAILY_TOTALS, ["app_id", "date"]
    ).read()
    assert_same_table(
        stored_df.drop("covers", "replaces"),
        increments.compute_daily_totals(feeds.REVIEWS.read(spark, input_dir)),
    )


def test_restatement_rejects_log_changes_at_or_before_last_processed_line(
    spark, input_dir, output_dir
):
    write_feeds(input_dir, raw_reviews=[make_review("r", 9) | {"line_no": 5}])
    warehouse.restate_daily_metrics(spark, input_dir, output_dir)
    with pytest.raises(ValueError, match="changed at or before line 5"):
        warehouse.restate_daily_metrics(
            spark, write_feeds(input_dir, raw_reviews=[make_review("s", 9)]), output_dir
        )


def test_build_does_not_affect_crawl_history_in_same_output_dir(spark, output_dir):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    warehouse.warehouse_build(spark, data_dir, output_dir)
    history_df = warehouse.app_history_snapshot(spark, data_dir, output_dir)
    assert_same_table(
        history_df, run_sql(equivalent_sql(warehouse.app_history_snapshot), data_dir)
    )


def test_snapshot_rejects_out_of_order_crawl(spark, input_dir, output_dir):
    def merge_crawl(month):
        write_feeds(
            input_dir,
            app_crawls=[{"crawled_at": datetime(2025, month, 1), "appId": "a"}],
        )
        return warehouse.app_history_snapshot(spark, input_dir, output_dir)

    assert merge_crawl(1).count() == merge_crawl(3).count() == 1
    with pytest.raises(ValueError, match="new one of 2025-02-01"):
        merge_crawl(2)


def find_scans_reading_column(plans, column):
    """Return the FileScan nodes in the query plans that read the given column."""
    return [
        scan
        for plan in plans
        for scan in re.findall(r'tooltip="(FileScan .*)', plan)
        if f"{column}#" in scan
    ]


def test_quality_report_scans_each_feed_once(spark, awkward_dir, executed_plans):
    plans = executed_plans(lambda: warehouse.quality_report(spark, awkward_dir))
    assert (
        len(find_scans_reading_column(plans, "reviewId"))
        == len(find_scans_reading_column(plans, "appId"))
        == 1
    )


def test_incremental_load_scans_log_once_and_prunes_partitions_for_max_date(
    spark, input_dir, output_dir, executed_plans
):
    def run_load(*reviews, **other_feeds):
        data_dir = write_feeds(input_dir, raw_reviews=reviews, **other_feeds)
        return warehouse.fact_reviews_incremental(
            spark, data_dir, output_dir, cutoffs=()
        ).select("review_text")

    run_load(
        make_review("january", 9) | {"at": "2025-01-05"},
        make_review("march", 9),
        raw_apps=[APP],
    )
    plans = executed_plans(lambda: run_load(make_review("new", 10)))
    assert len(find_scans_reading_column(plans, "reviewId")) == 1
    (max_date_scan,) = set(find_scans_reading_column(plans, "date_key"))
    assert re.search(r"PartitionFilters: [^]]*= 202503", max_date_scan)


def make_long_reviews(count, length):
    # Use random hex digits as synthetic review text so that shuffle compression cannot hide its size.
    rng = Random(0)
    return [
        make_review(f"r{i}", 10, rng.randbytes(length // 2).hex()) for i in range(count)
    ]


def test_backfill_does_not_shuffle_already_loaded_review_text(
    spark, input_dir, output_dir, as_if_large, executed_plans
):
    write_feeds(input_dir, raw_apps=[APP], raw_reviews=make_long_reviews(1000, 4000))
    warehouse.fact_reviews(spark, input_dir, output_dir)
    late_reviews = [
        make_review("late", 8),
        make_review("late", 9, "edited"),
        make_review("unlisted", 9) | {"app_id": "b"},
    ]
    write_feeds(input_dir, raw_reviews=late_reviews)

    def run_backfill():
        inserted_df = warehouse.backfill_fact_gaps(
            spark, input_dir, output_dir, cutoffs=()
        )
        assert sorted(collect_review_texts(inserted_df)) == ["edited", "late"]
        return inserted_df

    assert 0 < get_total_shuffle_bytes(executed_plans(run_backfill)) < 1000 * 4000 / 4


def test_archive_stores_each_line_once_and_does_not_rewrite_other_partitions(
    spark, input_dir, output_dir
):
    def archive_reviews(*reviews):
        return warehouse.archive_review_log(
            spark, write_feeds(input_dir, raw_reviews=reviews), output_dir
        )

    def get_partition_mtimes(month):
        return {
            file: file.stat().st_mtime_ns
            for file in Path(output_dir).rglob(f"_partition={month}/*.parquet")
        }

    old_review = make_review("old", 9) | {
        "at": "2024-05-05",
        "landed_at": datetime(2024, 6, 1),
    }
    initial_summary = [
        (date(2024, 5, 1), 1, 1, 3, 1, 1, 1),
        (date(2025, 3, 1), 2, 1, 2, 2, 3, 2),
        (None, 1, 0, 0, 4, 4, 2),
    ]
    assert_rows(
        archive_reviews(old_review, make_review("é", 9), make_review("é", 10), {}),
        initial_summary,
    )
    march_mtimes = get_partition_mtimes(202503)
    assert_rows(archive_reviews(), initial_summary)
    assert_rows(
        archive_reviews(old_review),
        [(date(2024, 5, 1), 2, 1, 6, 1, 5, 3), *initial_summary[1:]],
    )
    assert march_mtimes and get_partition_mtimes(202503) == march_mtimes


def test_find_unarchived_rows_does_not_shuffle_archived_rows(
    spark, as_if_large, executed_plans
):
    log_df = spark.range(1, 64_001).selectExpr("id AS line_no", "string(id) AS content")
    plans = executed_plans(
        lambda: find_unarchived_rows(log_df, log_df.filter("line_no <= 63000"))
    )
    assert max(get_shuffle_row_counts(plans)) < 1100


def test_find_unarchived_rows_handles_boundary_and_null_line_numbers(spark):
    line_numbers = [
        -(2**63),
        -65,
        -64,
        -1,
        0,
        1,
        62,
        63,
        64,
        127,
        2**32,
        2**32 + 31,
        2**63 - 2,
        2**63 - 1,
    ]
    log_df = make_df(
        spark, "line_no bigint", [(line_no,) for line_no in [*line_numbers, None] * 2]
    )
    for archived_lines, new_lines in [
        (line_numbers[::2], line_numbers[1::2]),
        (line_numbers[1::2], line_numbers[::2]),
    ]:
        archive_df = make_df(
            spark,
            "line_no bigint",
            [(line_no,) for line_no in [*archived_lines, 5, None]],
        )
        assert_rows(
            find_unarchived_rows(log_df, archive_df),
            [(line_no,) for line_no in [*new_lines, None] * 2],
        )


def test_build_is_idempotent_and_loads_new_data_incrementally(
    spark, tmp_path, output_dir
):
    def run_build(data_dir):
        return dict(
            get_sorted_rows(
                warehouse.warehouse_build(spark, data_dir, output_dir),
                "model",
                "row_count",
            )
        )

    first_dir = write_feeds(
        tmp_path / "first", raw_apps=[APP], raw_reviews=[make_review("r1", 10)]
    )
    assert (
        run_build(first_dir)
        == run_build(first_dir)
        == dict.fromkeys(warehouse.MODEL_KEYS, 1)
    )
    assert read_latest_report(output_dir, "warehouse_build") == {
        "job": "warehouse_build",
        "tests_run": 28,
        "tests_failed": [],
    }

    reviews = [make_review("r1", 10), make_review("too late", 9), make_review("r2", 11)]
    row_counts = run_build(
        write_feeds(
            tmp_path / "second", raw_apps=[APP | {"title": None}], raw_reviews=reviews
        )
    )
    assert (
        row_counts["stage_reviews"],
        row_counts["fact_reviews"],
        row_counts["dim_apps"],
        row_counts["dim_apps_scd"],
    ) == (3, 2, 1, 2)
    assert read_latest_report(output_dir, "warehouse_build")["tests_failed"] == [
        {
            "model": "stage_apps",
            "column_name": "app_name",
            "check_name": "not_null",
            "failures": 1,
        }
    ]


def test_checks_count_failures_and_return_violating_rows(spark):
    child_df = make_df(
        spark, "id int, owner int", [(1, 7), (1, 8), (1, 8), (None, None), (None, 7)]
    )
    models = {
        "child": child_df,
        "parent": make_df(spark, "key int", [(7,), (7,), (None,)]),
    }
    suite = [
        checks.NotNull("child", "id"),
        checks.NotNull("parent", "key"),
        checks.Unique("child", "id"),
        checks.Unique("child", "owner"),
        checks.Relationship("child", "owner", parent="parent", parent_column="key"),
    ]
    report_df = (
        checks.quality_report(models, suite).filter(~F.col("passed")).drop("passed")
    )
    assert_rows(
        report_df,
        [
            (check.model, check.column, check.name, count)
            for check, count in zip(suite, [2, 1, 1, 2, 2])
        ],
    )
    assert [check.violations(models).count() for check in suite] == [2, 1, 3, 4, 2]


def test_quality_report_counts_failures_without_materializing_fact_table(
    spark, input_dir
):
    unrated_reviews = [
        make_review(f"r{i}", 10) | {"score": None} for i in range(100_000)
    ]
    report_df = warehouse.quality_report(
        spark,
        write_feeds(input_dir, raw_apps=[APP] * 50_000, raw_reviews=unrated_reviews),
    )
    failed_df = report_df.filter("model = 'fact_reviews' AND NOT passed")
    assert get_sorted_rows(failed_df, "column_name", "failures") == [
        ("rating", 5_000_000_000),
        ("review_id", 100_000),
    ]
