"""Tests for the delivery jobs on raw CSV input. All files are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from storepulse.operators import catalog, strict
from storepulse.plans import deliveries
from storepulse.sources import feeds
from storepulse.sources.csv_files import MalformedFileError
from storepulse.sources.output import MissingTableError
from tests.comparing import assert_rows, assert_same_table, get_sorted_rows
from tests.running import get_scan_row_counts
from tests.tables import (
    make_df,
    get_latest_version_dir,
    read_published_csv,
    read_latest_report,
    read_data_files_text,
    write_feeds,
    write_file,
)

HEADER = "app_id,app_name,reviewId,userName,score,content,thumbsUpCount,at\n"

NEW_BATCH = f"""{HEADER}\
a1,Alpha,r1,u1,5,"Great
notes",3,2025-02-01 09:00:00
a1,Alpha,r2,u2,2,Slow to open,1,2025-02-01 10:00:00
a1,Alpha,r2,u2,4,Second copy,9,2025-02-01 11:00:00
a1,Alpha,r3,u3,4,"Nice, mostly",0,2025-02-02 09:00:00
a2,Beta,r4,u4,1,Crashes daily,7,2025-02-02 10:00:00
a2,Beta,r5,u5,3,Good but slow,0,2025-02-02 11:00:00
a3,Gamma,r6,u6,1,Love it,2,2025-02-03 09:00:00
a3,Gamma,r7,u7,4,Does the job,0,2025-02-03 10:00:00
a7,Eta,r8,u8,3,Average,0,2025-02-03 11:00:00
a9,Iota,r9,u9,2,Too expensive,4,2025-02-03 12:00:00
"""

DRIFTED_ROWS = "a1,Alpha,r11,u1,5,Perfect,2,2025/02/05 08:00\na2,Beta,r12,u2,2,Sync issue,0,2025/02/05 09:30\n"
DRIFTED_BATCH = f"appId,appTitle,review_id,username,rating,review_text,likes,review_time\n{DRIFTED_ROWS}"

DIRTY_BATCH = f"""{HEADER}\
a1,Alpha,r21,u1,five,Word score,0,2025-02-06 08:00:00
a1,Alpha,r22,u2,-1,Negative score,0,2025-02-06 09:00:00
a1,Alpha,r23,u3,,Missing score,0,2025-02-06 10:00:00
a2,Beta,r24,u4,0,Fails both rules,0,never
a2,Beta,r25,u5,4,Unreadable time,0,not_a_date
a2,Beta,r26,u6,3,NULL,1,2025-02-06 11:00:00
a3,Gamma,r27,u7,5,No thumbs,NULL,2025-02-06 12:00:00
a3,Gamma,r28,u8,1,Lower bound,2,2025-02-06T13:00:00
a3,Gamma,r29,u9,3.5,Fraction,2.9,2025/02/06 14:00
a1,Alpha,r30,u10,4,Ordinary,5,2025-02-07 08:00:00
"""

CATALOG_UPDATE = """\
appId,title,developer,score,ratings,installs,genre,price
a1,Alpha,Dev A,4.5,100,"10,000+",Tools,0
a2,Beta,Dev B,3.9,50,500+,Tools,$2.99
a1,Alpha Two,Dev A,4.6,120,"20,000+",Tools,0
a3,Gamma,"Dev C, Inc.",,10,100+,Education,0
a9,Iota,Dev I, Inc.,4.0,5,10+,Tools,0
a4,Delta,Dev D,4.1,many,1M+,Tools,Free
a5,Epsilon,Dev E,junk,7,50+,Education,0
a6,Zeta,Dev F,4.8,9,1000
a7,,Dev G,3.0,1,10+,Tools,0
a8,Theta,Dev H,2.5,2,10+,Tools,1.50
"""

EXPECTED_BATCH_COUNTS = [
    (1, "refresh_review_batch", 10, 9),
    (2, "refresh_drifted_batch", 2, 2),
    (3, "refresh_dirty_batch", 10, 10),
    (4, "refresh_catalog", 9, 8),
    (5, "sentiment_report", 9, 9),
]


def column(output_dir, table, *names):
    return sorted(
        tuple(record[name] for name in names)
        for record in read_published_csv(output_dir, table)
    )


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    """Return an input directory with all deliveries and a catalog of apps a1 to a6."""
    input_dir = write_feeds(
        tmp_path_factory.mktemp("delivered"),
        raw_apps=[{"appId": f"a{n}"} for n in range(1, 7)],
    )
    write_file(input_dir, "review_batches/batch.csv", NEW_BATCH)
    write_file(input_dir, "drifted_reviews/batch.csv", DRIFTED_BATCH)
    write_file(input_dir, "catalog_update_lines/update.csv", CATALOG_UPDATE)
    return input_dir


@pytest.fixture(scope="module")
def refreshed(spark, delivered, tmp_path_factory):
    """Process all deliveries and return the output directory."""
    output_dir = str(tmp_path_factory.mktemp("refreshed"))
    assert_rows(
        deliveries.refresh_all_deliveries(spark, delivered, output_dir),
        EXPECTED_BATCH_COUNTS,
    )
    return output_dir


def test_new_batch_keeps_first_duplicate_and_orphan_reviews(refreshed):
    assert ("r2", "2.0") in column(
        refreshed, "refresh_review_batch/clean_reviews", "reviewId", "score"
    )
    assert column(refreshed, "refresh_review_batch/orphan_app_ids", "app_id") == [
        ("a7",),
        ("a9",),
    ]
    kpis = column(
        refreshed,
        "refresh_review_batch/app_kpis",
        "app_id",
        "num_reviews",
        "pct_low_rating",
    )
    assert kpis[0] == ("a1", "3", "33.33")
    assert column(refreshed, "refresh_review_batch/daily_metrics", "daily_reviews") == [
        ("2",),
        ("3",),
        ("4",),
    ]
    assert read_latest_report(refreshed, "refresh_review_batch")["duplicates"] == 1


def test_catalog_refresh_cleans_apps_and_reports_quality_issues(refreshed):
    apps = {
        app["appId"]: app
        for app in read_published_csv(refreshed, "refresh_catalog/apps_catalog")
    }
    assert (apps["a1"]["title"], apps["a1"]["installs"], apps["a2"]["price"]) == (
        "Alpha",
        "10000",
        "2.99",
    )
    assert (apps["a4"]["ratings"], apps["a4"]["installs"], apps["a4"]["price"]) == (
        "0",
        "0",
        "0.0",
    )
    assert column(refreshed, "refresh_catalog/findings", "finding", "title") == [
        ("missing_score", "Gamma"),
        ("repeated_id", "Alpha"),
        ("repeated_id", "Alpha Two"),
        ("too_many_fields", ""),
    ]
    assert column(refreshed, "refresh_catalog/rejected_lines", "line") == [
        ("a9,Iota,Dev I, Inc.,4.0,5,10+,Tools,0",)
    ]
    assert column(refreshed, "refresh_catalog/unmatched_app_ids", "app_id") == [
        ("a7",),
        ("a9",),
    ]


def test_sentiment_report_lists_contradictions(refreshed):
    assert column(
        refreshed, "sentiment_report/contradictory_reviews", "content", "score"
    ) == [("Love it", "1.0")]
    assert ("a3", "50.0") in column(
        refreshed, "sentiment_report/contradiction_kpis", "app_id", "contradiction_rate"
    )


def test_resumed_run_reuses_upstream_outputs(spark, refreshed, input_dir):
    write_file(input_dir, "catalog_update_lines/update.csv", CATALOG_UPDATE)
    assert_rows(
        deliveries.refresh_all_deliveries(
            spark, input_dir, refreshed, start_at="refresh_catalog"
        ),
        EXPECTED_BATCH_COUNTS,
    )


@pytest.mark.parametrize("start_at", [None, "refresh_dirty_batch"])
def test_refresh_all_scans_delivery_once_and_matches_standalone_outputs(
    spark, awkward_dir, output_dir, executed_plans, use_settings, start_at
):
    use_settings({"spark.sql.maxMetadataStringLength": "10000"})

    def read_outputs(job):
        report = read_latest_report(output_dir, job)
        return report, [
            sorted(read_published_csv(output_dir, f"{job}/{table}"), key=str)
            for table in report["tables"]
        ]

    jobs = ["refresh_review_batch", "refresh_drifted_batch", "refresh_dirty_batch"]
    for job in jobs:
        getattr(deliveries, job)(spark, awkward_dir, output_dir)
    standalone_outputs = [read_outputs(job) for job in jobs]
    plans = executed_plans(
        lambda: deliveries.refresh_all_deliveries(
            spark, awkward_dir, output_dir, start_at
        )
    )
    assert [read_outputs(job) for job in jobs] == standalone_outputs
    assert len(get_scan_row_counts(plans, "review_batches.parquet")) == 1


def test_sentiment_report_raises_without_clean_reviews(spark, delivered, output_dir):
    with pytest.raises(MissingTableError, match="refresh_review_batch/clean_reviews"):
        deliveries.sentiment_report(spark, delivered, output_dir, refresh=False)


def test_sentiment_report_requires_reviews_and_prefers_stored_clean_reviews(
    spark, refreshed, input_dir, output_dir
):
    with pytest.raises(MissingTableError, match="refresh_review_batch/clean_reviews"):
        deliveries.sentiment_report(spark, input_dir, output_dir)
    write_file(input_dir, "review_batches/batch.csv", HEADER)
    assert deliveries.sentiment_report(spark, input_dir, refreshed).count() == 5


@pytest.mark.parametrize(
    "job", [deliveries.cleaning_audit, deliveries.refresh_dirty_batch]
)
def test_delivery_with_malformed_file_raises(spark, input_dir, job):
    write_file(
        input_dir,
        "review_batches/batch.csv",
        DIRTY_BATCH.replace("Word score", '"Word score'),
    )
    with pytest.raises(MalformedFileError, match="batch.csv"):
        job(spark, input_dir)


def test_delivery_accepts_mixed_standard_and_drifted_headers(spark, input_dir):
    write_file(input_dir, "review_batches/1.csv", HEADER + DRIFTED_ROWS.splitlines()[0])
    write_file(input_dir, "review_batches/2.csv", DRIFTED_BATCH)
    assert_rows(
        deliveries.cleaning_audit(spark, input_dir),
        [("1.csv", 1, 0, 0, 0, 1), ("2.csv", 2, 1, 0, 0, 1)],
    )


def test_folder_load_quarantines_malformed_files_and_loads_valid_files(
    spark, input_dir, output_dir, caplog
):
    malformed_csv = DRIFTED_BATCH.replace("08:00\n", "08:00,").replace("\n", "\r\n")
    for name, text in {
        "1.csv": DIRTY_BATCH,
        "2.csv": DRIFTED_BATCH,
        "3.csv": malformed_csv,
    }.items():
        write_file(input_dir, f"review_batches/{name}", text)
    assert_rows(
        deliveries.load_review_csv_folder(spark, input_dir, output_dir),
        [
            ("1.csv", "usual", False, 10, 5, 36, 3.3),
            ("2.csv", "drifted", False, 2, 2, 17, 3.5),
            ("3.csv", "drifted", True, 0, 0, 0, None),
        ],
    )
    assert (
        read_data_files_text(
            get_latest_version_dir(output_dir, "load_review_csv_folder/quarantine")
            / "file_name=3.csv"
        )
        == malformed_csv
    )
    assert (
        len(read_published_csv(output_dir, "load_review_csv_folder/clean_reviews")) == 7
    )
    assert "3.csv: too_many_fields" in caplog.text


def test_folder_load_does_not_rescan_valid_files_per_header_or_for_quarantine(
    spark, input_dir, executed_plans
):
    file_contents = {
        "1.csv": HEADER + DRIFTED_ROWS * 250,
        "2.csv": DRIFTED_BATCH + DRIFTED_ROWS * 249,
        "3.csv": f'{HEADER}"',
    }
    for name, text in file_contents.items():
        write_file(input_dir, f"review_batches/{name}", text)
    plans = executed_plans(lambda: deliveries.load_review_csv_folder(spark, input_dir))
    assert sum(get_scan_row_counts(plans, "Scan text")) < 1010
    assert (
        sum(
            row_count >= 1000
            for row_count in get_scan_row_counts(plans, "Scan parquet")
        )
        == 5
    )


def test_folder_load_handles_nulls_duplicates_and_reordered_columns(
    spark, input_dir, output_dir
):
    file_contents = {
        "copies.csv": DRIFTED_BATCH + DRIFTED_ROWS,
        "header only.csv": HEADER,
        "invalid.csv": f"{HEADER},,,,,,,\na1\n",
        "nulls.csv": f"{HEADER},,,,4,NULL,,2025/02/05 08:00\n,,,,1,,,2025/02/05 08:00\n,,,,5,Bad time,,\n",
        "reordered.csv": HEADER.replace("score,content", "content,rating")
        + "a1,,r1,,Fine,3,,2025/02/05 08:00\n",
    }
    for name, text in file_contents.items():
        write_file(input_dir, f"review_batches/{name}", text)
    assert_rows(
        deliveries.load_review_csv_folder(spark, input_dir, output_dir),
        [
            ("copies.csv", "drifted", False, 4, 4, 34, 3.5),
            ("header only.csv", "usual", False, 0, 0, 0, None),
            ("invalid.csv", "usual", False, 2, 0, 0, None),
            ("nulls.csv", "usual", False, 3, 2, 0, 2.5),
            ("reordered.csv", "drifted", False, 1, 1, 4, 3.0),
        ],
    )
    assert not list(
        get_latest_version_dir(output_dir, "load_review_csv_folder/quarantine").glob(
            "file_name=*"
        )
    )


def test_orphan_recheck_reports_resolved_new_and_remaining_orphans(spark, input_dir):
    write_feeds(
        input_dir,
        raw_apps=[{"appId": "kept"}, {"appId": "dropped"}, {}],
        catalog_update_lines=[{"line": "kept"}, {"line": "added"}, {"line": ",No id"}],
        review_batches=[
            {"reviewId": review_id, "app_id": app_id}
            for review_id, app_id in zip(
                "abcdeff",
                ["kept", "dropped", "added", "added", "NULL", "never", "added"],
            )
        ],
    )
    assert_rows(
        deliveries.recheck_orphans_after_refresh(spark, input_dir),
        [
            ("added", "resolved", 2),
            ("dropped", "newly_orphaned", 1),
            ("never", "still_orphaned", 1),
            (None, "still_orphaned", 1),
        ],
    )


def test_sentiment_report_accepts_custom_classifier(spark, delivered):
    kpis_df = deliveries.sentiment_report(
        spark,
        delivered,
        classifier=lambda df: df.withColumn("sentiment", F.lit("negative")),
    )
    assert dict(get_sorted_rows(kpis_df, "app_id", "contradiction_count"))["a1"] == 2


def test_drifted_and_standard_headers_produce_same_rows(
    spark, refreshed, input_dir, output_dir
):
    write_file(input_dir, "drifted_reviews/batch.csv", HEADER + DRIFTED_ROWS)
    deliveries.refresh_drifted_batch(spark, input_dir, output_dir)
    table = "refresh_drifted_batch/clean_reviews"
    assert read_published_csv(output_dir, table) == read_published_csv(refreshed, table)
    assert (
        read_latest_report(refreshed, "refresh_drifted_batch")["columns"]["likes"]
        == "thumbsUpCount"
    )


@pytest.mark.parametrize(
    ("header", "message"),
    [
        (HEADER.replace("score", "stars"), "Missing columns"),
        (HEADER.replace("userName", "rating"), "more than one column"),
    ],
)
def test_unknown_or_ambiguous_schema_drift_raises(spark, input_dir, header, message):
    write_file(input_dir, "drifted_reviews/batch.csv", header + DRIFTED_ROWS)
    with pytest.raises(ValueError, match=message):
        deliveries.refresh_drifted_batch(spark, input_dir)


def test_invalid_rows_are_counted_and_excluded_from_kpis(spark, input_dir, output_dir):
    write_file(input_dir, "review_batches/batch.csv", DIRTY_BATCH)
    deliveries.refresh_dirty_batch(spark, input_dir, output_dir)
    report = read_latest_report(output_dir, "refresh_dirty_batch")
    assert [
        report[metric] for metric in ("rows_loaded", "bad_scores", "bad_times", "kept")
    ] == [10, 4, 1, 5]
    assert column(
        output_dir,
        "refresh_dirty_batch/clean_reviews",
        "reviewId",
        "content",
        "thumbsUpCount",
    )[:4] == [
        ("r26", "", "1"),
        ("r27", "No thumbs", "0"),
        ("r28", "Lower bound", "2"),
        ("r29", "Fraction", "2"),
    ]
    kpis = read_published_csv(output_dir, "refresh_dirty_batch/app_kpis")

    write_file(
        input_dir, "review_batches/batch.csv", f"{HEADER}a1,Alpha,r1,u1,five,,0,never\n"
    )
    assert deliveries.refresh_dirty_batch(spark, input_dir, output_dir).isEmpty()
    assert read_published_csv(output_dir, "refresh_dirty_batch/clean_reviews") == []
    assert read_published_csv(output_dir, "refresh_dirty_batch/app_kpis") == kpis


def test_deduplication_across_files_runs_before_validation(spark, input_dir):
    write_file(
        input_dir,
        "review_batches/2.csv",
        f"{HEADER}a1,Alpha,r1,u1,4,A much longer file,0,2025-02-06 08:00:00\n",
    )
    write_file(
        input_dir,
        "review_batches/1.csv",
        f"{HEADER}a1,Alpha,r1,u1,five,,0,2025-02-06 08:00:00\n",
    )
    assert deliveries.refresh_review_batch(spark, input_dir).isEmpty()
    assert_rows(
        deliveries.cleaning_audit(spark, input_dir),
        [("1.csv", 1, 0, 1, 0, 0), ("2.csv", 1, 1, 0, 0, 0)],
    )


def test_clean_reviews_is_idempotent(spark, awkward_dir):
    clean_df = strict.clean_reviews(feeds.REVIEW_DELIVERY.read(spark, awkward_dir))
    assert_same_table(strict.clean_reviews(clean_df), clean_df)


def test_clean_apps_requires_only_numeric_columns(spark):
    apps_df = make_df(
        spark,
        "extra int, price string, installs string, ratings double, score int",
        [(0, "$1", "5+", 2.9, 4)],
    )
    assert_rows(catalog.clean_apps(apps_df), [(4.0, 2, 5, 1.0)])
    with pytest.raises(ValueError, match="ratings"):
        catalog.clean_apps(apps_df.drop("ratings"))


def test_catalog_upsert_is_idempotent(spark, input_dir, output_dir):
    existing_apps = [
        {"appId": "a0", "title": "Left out"},
        {
            "appId": "a1",
            "title": "Alpha",
            "developer": "Dev A",
            "genre": "Tools",
            "free": True,
            "price": 9.0,
        },
        {"appId": "a2", "title": "Old name"},
    ]
    write_file(
        write_feeds(input_dir, raw_apps=existing_apps),
        "catalog_update_lines/update.csv",
        CATALOG_UPDATE,
    )
    first_run_df = deliveries.upsert_catalog_update(spark, input_dir, output_dir)
    second_run_df = deliveries.upsert_catalog_update(spark, input_dir, output_dir)
    assert get_sorted_rows(first_run_df, "appId", "action")[:4] == [
        ("a0", "kept"),
        ("a1", "refreshed"),
        ("a2", "changed"),
        ("a3", "inserted"),
    ]
    assert set(get_sorted_rows(second_run_df, "action")) == {("kept",), ("refreshed",)}
    assert_same_table(second_run_df.drop("action"), first_run_df.drop("action"))


def test_latest_across_feeds_orders_by_timestamp_then_feed_priority(spark):
    schema = (
        "reviewId string, app_id string, score double, content string, at timestamp"
    )
    early = datetime(2025, 1, 1)
    late = datetime(2025, 1, 2)
    primary_df = make_df(
        spark,
        schema,
        [
            ("r1", "a", 1.0, None, late),
            ("r2", "a", 1.0, "old", early),
            ("r2", "a", 9.0, "bad", late),
        ],
    )
    secondary_df = make_df(
        spark, schema, [("r1", "a", 5.0, "tie", late), ("r2", None, 2.0, "new", late)]
    )
    assert_rows(
        strict.get_latest_across_feeds({"trusted": primary_df, "other": secondary_df}),
        [
            ("r1", "trusted", "a", 1.0, "", late, 2),
            ("r2", "other", None, 2.0, "new", late, 2),
        ],
    )
