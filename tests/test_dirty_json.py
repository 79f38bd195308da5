"""Tests for the lenient jobs on raw JSON Lines input. All dirty records are synthetic."""

from datetime import date

import pytest

from storepulse.plans import dashboard, transform
from storepulse.streaming import aggregates
from tests.comparing import assert_rows, get_sorted_rows
from tests.tables import read_published_csv, write_file

APP_FILES = {
    "1.jsonl": '{"app_id": "a", "title": 1.10, "minInstalls": 500, "installs": "1,000+", "score": "n/a"}\n',
    "2.jsonl": '\n{"appId": 1e3, "title": "Says \\"2.0\\"", "developer": -5.0, "installs": "2.5M", "free": "maybe"}\n',
}
REVIEWS = (
    '{"app_id": "a", "reviewId": 1.10, "score": "five", "content": 5.0, "thumbsUpCount": "2", "at": "2025-01-01"}\n'
    '{"app_id": "a", "reviewId": "NULL", "score": "4", "content": "1.10 \\\\", "userName": 1E+3, "at": 7}\n'
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("dirty")
    for apps_feed, reviews_feed in (
        ("raw_apps", "raw_reviews"),
        ("app_json_lines", "review_json_lines"),
    ):
        write_file(input_dir, f"{reviews_feed}/1.jsonl", REVIEWS)
        for name, text in APP_FILES.items():
            write_file(input_dir, f"{apps_feed}/{name}", text)
    write_file(input_dir, "review_json_lines/cut off.jsonl", REVIEWS[:-9])
    return str(input_dir)


@pytest.mark.parametrize("job", [dashboard.apps_catalog, transform.transform_app_files])
def test_fallback_keys_are_resolved_per_app_file(spark, folder, job):
    catalog_df = job(spark, folder).select(
        "appId", "title", "developer", "installs", "score"
    )
    assert_rows(
        catalog_df,
        [
            ("a", "1.10", None, 500, None),
            ("1e3", 'Says "2.0"', "-5.0", 2_500_000, None),
        ],
    )


@pytest.mark.parametrize(
    "job", [dashboard.apps_reviews, transform.transform_review_files]
)
def test_invalid_numbers_become_null_and_string_fields_preserve_numeric_literals(
    spark, folder, job
):
    reviews_df = job(spark, folder).select("reviewId", "score", "content", "userName")
    assert_rows(
        reviews_df, [("1.10", None, "5.0", None), ("NULL", 4.0, "1.10 \\", "1E+3")]
    )


@pytest.mark.parametrize(
    "job", [dashboard.app_kpis, dashboard.top_apps, aggregates.stream_app_kpis]
)
def test_computes_kpis_from_dirty_files(spark, folder, job):
    assert get_sorted_rows(
        job(spark, folder), "app_id", "total_reviews", "avg_score", "total_thumbs_up"
    ) == [("a", 2, 4.0, 2)]


def test_lenient_read_raises_on_malformed_line(spark, input_dir):
    write_file(input_dir, "raw_reviews/1.jsonl", '{"app_id": "a"},{"app_id": "b"}\n')
    with pytest.raises(Exception, match="Malformed line"):
        dashboard.apps_reviews(spark, input_dir)


def test_json_to_kpis_pipeline_resumes_without_input_files(spark, folder, output_dir):
    expected = [
        ("app", None, "1.10", 1, 4.0),
        ("day", date(2025, 1, 1), "1.10", 1, None),
    ]
    for input_dir, stage in ((folder, "type"), ("no input is needed", "measure")):
        kpis_df = transform.json_files_to_kpis(
            spark, input_dir, output_dir, start_at=stage
        )
        assert_rows(
            kpis_df.select("grain", "date", "title", "reviews", "avg_score"), expected
        )
    assert len(read_published_csv(output_dir, "rejected_review_files")) == 1
