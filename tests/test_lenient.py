"""Test lenient type casting and the downstream KPIs. All malformed lines here are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest

from storepulse.operators import lenient, metrics
from storepulse.plans.audits import infer_json_schema, json_file_audit
from storepulse.plans.dashboard import app_kpis
from storepulse.plans.transform import transform_app_files, transform_review_files
from tests.comparing import assert_rows, get_sorted_rows
from tests.tables import (
    make_df,
    read_published_csv,
    read_published_parquet,
    read_latest_report,
    write_feeds,
    write_file,
)


@pytest.mark.parametrize(
    ("schema", "raw", "expected"),
    [
        (
            "appId string, realInstalls bigint, minInstalls bigint",
            ("a", None, 100),
            ("a", None, None),
        ),
        (
            "app_id string, minInstalls bigint, installs string",
            ("a", 100, "5+"),
            ("a", 100, None),
        ),
        ("installs string, free boolean", ("2.5M", True), (None, 2_500_000, None)),
        (
            "installs double, free boolean, price double",
            (-7.9, True, 2.0),
            (None, -7, 0.0),
        ),
        ("free boolean, price string", (None, "2.5"), (None, None, 2.5)),
    ],
)
def test_source_columns_are_resolved_from_input_schema(spark, schema, raw, expected):
    assert get_sorted_rows(
        lenient.apps_catalog(make_df(spark, schema, [raw])),
        "appId",
        "installs",
        "price",
    ) == [expected]


def test_source_columns_are_resolved_per_file_and_malformed_files_are_rejected(
    spark, input_dir, output_dir
):
    files = {
        "1.jsonl": '{"appId": "a", "minInstalls": 5, "free": true}\n\n{"realInstalls": null, "price": "2"}\n',
        "2.jsonl": '{"app_id": "b", "installs": "1K+", "free": true}\n',
        "3.jsonl": '{"appId": "c"}\n{"appId": "d"}{"appId": "e"}\n',
    }
    for name, text in files.items():
        write_file(input_dir, f"app_json_lines/{name}", text)
    catalog_df = transform_app_files(spark, input_dir, output_dir)

    assert_rows(
        catalog_df.select("line_no", "appId", "installs", "price"),
        [(1, "a", None, 0.0), (3, None, None, 2.0), (4, "b", 1000, None)],
    )
    assert read_published_csv(output_dir, "rejected_app_files") == [
        {"file_name": "3.jsonl", "malformed_lines": "1", "first_bad_line": "6"}
    ]
    assert read_latest_report(output_dir, "transform_app_files")["tables"] == {
        "apps_catalog": 3,
        "rejected_app_files": 1,
    }
    assert {
        file.name: file.read_text()
        for file in Path(input_dir, "app_json_lines").iterdir()
    } == files


def test_review_fields_are_cast_and_duplicate_json_key_keeps_last_value(
    spark, input_dir
):
    line = (
        '{"reviewId": 7, "Score": 1, "score": 2, "score": "9", "thumbsUpCount": -2.7,'
        ' "content": "é", "at": "2025-01-02"}'
    )
    reviews_df = transform_review_files(
        spark, write_feeds(input_dir, review_json_lines=[{"line": line}])
    )
    assert_rows(
        reviews_df, [(1, None, None, "7", None, 9.0, "é", -2, datetime(2025, 1, 2))]
    )


def test_malformed_lines_are_quarantined_unchanged(spark, input_dir, output_dir):
    lines = [
        {"line": line} for line in ("{}", " ", ' {"cut": ', '{"a": NaN}', '{"a": 1,}')
    ]
    audit_df = json_file_audit(
        spark,
        write_feeds(input_dir, app_json_lines=lines, review_json_lines=lines[:1]),
        output_dir,
    )
    assert_rows(
        audit_df,
        [
            ("apps", "only-file", 5, 1, 1, 3, 3, False),
            ("reviews", "only-file", 1, 0, 1, 0, None, True),
        ],
    )
    quarantine_df = read_published_parquet(output_dir, "json_file_audit/quarantine")
    assert_rows(
        quarantine_df,
        [
            ("apps", line_no, "only-file", lines[line_no - 1]["line"])
            for line_no in (3, 4, 5)
        ],
    )


def test_infers_long_or_double_from_numeric_literal_format(spark, input_dir):
    line = (
        '{"point": 1.0, "exponent": 1e2, "a.b": null,'
        f' "huge": {10**25}, "vast": {10**45}, "huge_point": {10**25}.0}}'
    )
    fields_df = infer_json_schema(
        spark,
        write_feeds(input_dir, app_json_lines=[{"line": line}], review_json_lines=[]),
    )
    assert dict(get_sorted_rows(fields_df, "field", "kinds")) == {
        "point": "double",
        "exponent": "double",
        "huge": "long",
        "vast": "long",
        "huge_point": "double",
        "a.b": "",
    }


def test_app_kpis_count_only_reviews_with_ids_but_average_all_scores(
    spark, input_dir, output_dir
):
    reviews = [
        {
            "app_id": "a",
            "reviewId": "r1",
            "score": 5,
            "at": "2025-01-01T10:00:00+01:00",
        },
        {"app_id": "a", "score": 0},
        {"reviewId": "r2", "score": 3},
    ]
    app_kpis(
        spark,
        write_feeds(
            input_dir, raw_reviews=reviews, raw_apps=[{"appId": "a", "title": "Alpha"}]
        ),
        output_dir,
    )
    assert read_published_csv(output_dir, "app_kpis") == [
        {
            "app_id": "a",
            "total_reviews": "1",
            "avg_score": "2.5",
            "min_score": "0.0",
            "max_score": "5.0",
            "total_thumbs_up": "0",
            "first_review_date": "2025-01-01 09:00:00+00:00",
            "last_review_date": "2025-01-01 09:00:00+00:00",
            "title": "Alpha",
        }
    ]
    assert len(read_published_parquet(output_dir, "typed/apps_reviews")) == 3


def test_rolling_score_uses_row_based_window_and_ignores_null_scores(spark):
    rows = [
        ("a", date(2025, month, 1), mean)
        for month, mean in enumerate([5.0, None, 1.0, 2.0], 1)
    ]
    daily_df = make_df(spark, "app_id string, date date, daily_avg_score double", rows)

    def get_rolling_scores(**options):
        return [
            row.rolling_score
            for row in metrics.rolling_score(daily_df, **options)
            .orderBy("date")
            .collect()
        ]

    assert get_rolling_scores(days=3) == [5.0, 5.0, 3.0, 1.5]
    assert get_rolling_scores(days=3, min_days=2) == [None, None, 3.0, 1.5]
