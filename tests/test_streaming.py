"""Test that streaming jobs produce the same tables regardless of micro-batch boundaries, failures and restarts."""

import os
import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from storepulse.jobs import JOBS, equivalent_sql
from storepulse.sources.keyed_table import KeyedTable
from storepulse.streaming import aggregates, logs
from tests.awkward_data import generate_edge_case_feeds
from tests.comparing import assert_rows, assert_same_table, get_sorted_rows, run_sql
from tests.running import run_jobs
from tests.tables import write_feeds, write_file

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")] + [
    "land_review_pages"
]
STREAMED_FEEDS = [
    "raw_reviews",
    "review_pages",
    "app_crawls",
    "review_batches",
    "drifted_reviews",
]


def write_feed_slices(input_dir, start_fraction, end_fraction):
    """Write the rows of each streamed edge-case feed that fall between two fractions of its length."""
    feeds = generate_edge_case_feeds(seed=1)
    if start_fraction == 0:
        write_feeds(input_dir, raw_apps=feeds["raw_apps"])
    for name in STREAMED_FEEDS:
        rows = feeds[name]
        write_feeds(
            input_dir,
            **{
                name: rows[
                    int(start_fraction * len(rows)) : int(end_fraction * len(rows))
                ]
            },
        )


def simulate_crash_before_commit(output_dir):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(output_dir, "checkpoints").rglob("commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def after_interruptions(spark, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("arriving"))
    output_dir = str(tmp_path_factory.mktemp("streamed"))
    write_feed_slices(input_dir, 0, 0.3)
    write_feed_slices(input_dir, 0.3, 0.7)
    for first_run in run_jobs(
        spark, input_dir, STREAMING_JOBS, output_dir=output_dir, files_per_batch=1
    ).values():
        first_run.result()
    simulate_crash_before_commit(output_dir)
    write_feed_slices(input_dir, 0.7, 1)
    return run_jobs(spark, input_dir, STREAMING_JOBS, output_dir=output_dir)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_output_matches_batch_sql_after_restarts_and_replays(
    after_interruptions, awkward_dir, name
):
    assert_same_table(
        after_interruptions[name].result(),
        run_sql(equivalent_sql(JOBS[name]), awkward_dir),
    )


@pytest.mark.parametrize(
    ("name", "second_table"),
    [
        ("stream_latest_ratings", "live_star_histograms"),
        ("stream_app_changes", "last_sightings"),
    ],
)
def test_batch_retry_is_idempotent_after_failure_between_upserts(
    spark, awkward_dir, output_dir, monkeypatch, name, second_table
):
    original_upsert = KeyedTable.upsert

    def failing_upsert(table, *args, **kwargs):
        if table.path.endswith(second_table):
            raise OSError("disk full")
        return original_upsert(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        JOBS[name](spark, awkward_dir, output_dir)
    assert_same_table(
        JOBS[name](spark, awkward_dir, output_dir),
        run_sql(equivalent_sql(JOBS[name]), awkward_dir),
    )


def make_ratings(score, *hours, **fields):
    return [
        {"app_id": "a", "score": score, "at": f"2025-01-01T{hour:02d}:00:00", **fields}
        for hour in hours
    ]


def test_late_high_ratings_retract_low_rating_alerts(spark, input_dir, output_dir):
    for score, expected_alerts in [(1, 4), (5, 0)]:
        write_feeds(input_dir, raw_reviews=make_ratings(score, 1, 2, 3, 4, 5))
        assert (
            aggregates.stream_low_rating_alerts(spark, input_dir, output_dir).count()
            == expected_alerts
        )


def test_late_complaints_extend_and_merge_bursts(spark, input_dir, output_dir):
    def ingest_and_get_bursts(*hours):
        bursts_df = aggregates.stream_complaint_bursts(
            spark,
            write_feeds(input_dir, raw_reviews=make_ratings(1, *hours)),
            output_dir,
        )
        return sorted(
            (first_at.hour, last_at.hour, count)
            for first_at, last_at, count in get_sorted_rows(
                bursts_df, "first_at", "last_at", "complaints"
            )
        )

    assert ingest_and_get_bursts(2, 3, 15, 16, 17) == [(15, 17, 3)]
    assert ingest_and_get_bursts(1) == [(1, 3, 3), (15, 17, 3)]
    assert ingest_and_get_bursts(9) == [(1, 17, 7)]


def test_review_update_retracts_rating_from_previous_app(spark, input_dir, output_dir):
    write_feeds(input_dir, raw_reviews=make_ratings(5, 1, reviewId="r", line_no=1))
    write_feeds(
        input_dir, raw_reviews=make_ratings(2, 1, reviewId="r", line_no=9, app_id="b")
    )
    write_feeds(input_dir, raw_reviews=make_ratings(4, 1, reviewId="r", line_no=5))
    histograms_df = aggregates.stream_latest_ratings(
        spark, input_dir, output_dir, files_per_batch=1
    )
    assert_rows(histograms_df, [("b", 0, 1, 0, 0, 0, 1, 2.0)])


def test_new_file_with_old_modification_time_is_not_skipped(
    spark, input_dir, output_dir
):
    aggregates.stream_app_kpis(
        spark, write_feeds(input_dir, raw_reviews=make_ratings(5, 1)), output_dir
    )
    write_feeds(input_dir, raw_reviews=make_ratings(1, 1))
    old_mtime = datetime(2020, 1, 1).timestamp()
    os.utime(
        max(Path(input_dir, "raw_reviews.parquet").iterdir()), (old_mtime, old_mtime)
    )
    assert get_sorted_rows(
        aggregates.stream_app_kpis(spark, input_dir, output_dir), "avg_score"
    ) == [(3.0,)]


def test_late_rows_are_written_to_separate_table(spark, input_dir, output_dir):
    lines = [
        f'{{"reviewId": "{review_id}", "app_id": "a", "at": "2025-01-01", "landed_at": "2025-01-08T00:00:0{second}Z"}}\n'
        for second, review_id in enumerate(["just in time", "late"])
    ]
    write_file(input_dir, "raw_reviews/log.jsonl", "".join(lines))
    daily_df = aggregates.stream_daily_metrics_late(spark, input_dir, output_dir)
    assert get_sorted_rows(daily_df, "daily_reviews", "late_rows") == [(1, 1)]
    assert get_sorted_rows(
        spark.read.parquet(f"{output_dir}/late_reviews"), "reviewId"
    ) == [("late",)]


def test_order_dependent_stream_fails_on_records_without_line_no(spark, input_dir):
    write_file(input_dir, "raw_reviews/log.jsonl", '{"reviewId": "r"}\n')
    with pytest.raises(StreamingQueryException, match="needs a line_no"):
        logs.stream_dedupe_reviews(spark, input_dir)


def test_incoming_csv_files_are_cleaned_or_quarantined_with_raw_values(
    spark, input_dir, output_dir
):
    standard_csv = "app_id,app_name,reviewId,userName,score,content,thumbsUpCount,at\nNULL,A,r1,u,four,x,0,never\n"
    drifted_csv = (
        "appId,appTitle,review_id,username,rating,review_text,likes,review_time\n"
        'a,A,r2,u,4,"x\ny",lots,2025/01/01 09:00\n'
    )
    for feed in ("review_batches", "drifted_reviews"):
        Path(input_dir, feed).mkdir(parents=True)
    assert logs.stream_clean_feeds(spark, input_dir, output_dir).isEmpty()

    write_file(input_dir, "review_batches/[1] first.csv", standard_csv)
    write_file(input_dir, "review_batches/2.csv", drifted_csv)
    write_file(input_dir, "drifted_reviews/1.csv", drifted_csv)
    # These malformed files are synthetic test data.
    write_file(
        input_dir,
        "drifted_reviews/unclosed.csv",
        standard_csv.replace("never", '"never'),
    )
    write_file(
        input_dir,
        "drifted_reviews/long.csv",
        standard_csv.replace("never", "never,more"),
    )
    assert_rows(
        logs.stream_clean_feeds(spark, input_dir, output_dir),
        [
            ("batch", None, "bad_score", 1, None),
            ("batch", "a", "accepted", 1, 4.0),
            ("drift", "a", "accepted", 1, 4.0),
            ("drift", None, "broken_quoting", 1, None),
            ("drift", None, "too_many_fields", 1, None),
        ],
    )
    accepted_table = KeyedTable(
        spark,
        f"{output_dir}/accepted_reviews",
        "content string, thumbsUpCount bigint",
        [],
    )
    assert_rows(accepted_table.read(), [("x\ny", 0)] * 2)
    quarantine_schema = "file_name string, app_id string, score string, at string"
    assert_rows(
        KeyedTable(
            spark, f"{output_dir}/quarantined_reviews", quarantine_schema, []
        ).read(),
        [
            ("[1] first.csv", "NULL", "four", "never"),
            ("unclosed.csv", None, None, None),
            ("long.csv", None, None, None),
        ],
    )


def test_batches_after_checkpoint_reset_are_not_treated_as_replays(
    spark, input_dir, output_dir
):
    logs.stream_dedupe_reviews(
        spark, write_feeds(input_dir, raw_reviews=[{"reviewId": "old"}]), output_dir
    )
    shutil.rmtree(f"{output_dir}/checkpoints")
    result_df = logs.stream_dedupe_reviews(
        spark, write_feeds(input_dir, raw_reviews=[{"reviewId": "new"}]), output_dir
    )
    assert get_sorted_rows(result_df, "reviewId") == [("new",), ("old",)]
