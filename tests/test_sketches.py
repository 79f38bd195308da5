"""Test that sketch estimates match exact results within their error bounds."""

import math
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from storepulse.analytics import sketches
from storepulse.operators.review_log import with_review_time
from storepulse.plans import insights
from storepulse.sources import feeds
from tests.comparing import get_sorted_rows
from tests.tables import make_feed_df


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def log(spark, folder):
    """Return the review log as dictionaries, each with its parsed timestamp and app category."""
    apps = feeds.APPS.read(spark, folder).orderBy("line_no", ascending=False).collect()
    genre_by_app = {app.appId: app.genreId for app in apps if app.appId is not None}
    reviews = with_review_time(feeds.REVIEWS.read(spark, folder)).toArrow().to_pylist()
    return [
        row | {"category": genre_by_app.get(row["app_id"]) or "unknown"}
        for row in reviews
    ]


def filter_non_anonymous_reviews(reviews):
    return [row for row in reviews if row["userName"] not in (None, "", "Anonymous")]


def test_approx_reach_is_within_tolerance_at_every_grain(spark, folder, log):
    users_by_group = defaultdict(list)
    for row in filter_non_anonymous_reviews(log):
        if row["review_at"]:
            month = row["review_at"].date().replace(day=1)
            for group in [
                ("month", row["category"], month),
                ("category", row["category"], None),
                ("all", None, None),
            ]:
                users_by_group[group].append(row["userName"])
    expected = {
        group: (len(names), pytest.approx(len(set(names)), rel=0.05, abs=2))
        for group, names in users_by_group.items()
    }
    assert {
        row[:3]: row[3:]
        for row in get_sorted_rows(insights.approx_reviewer_reach(spark, folder))
    } == expected


def test_approx_overlap_is_within_tolerance_for_every_category_pair(spark, folder, log):
    audiences = defaultdict(set)
    for row in filter_non_anonymous_reviews(log):
        audiences[row["category"]].add(row["userName"])
    expected = {}
    for first, second in combinations(sorted(audiences), 2):
        union_size = len(audiences[first] | audiences[second])
        intersection_size = len(audiences[first] & audiences[second])
        expected[first, second] = pytest.approx(
            (union_size, intersection_size), abs=max(2, 0.03 * union_size)
        )
    assert {
        row[:2]: row[2:]
        for row in get_sorted_rows(insights.approx_audience_overlap(spark, folder))
    } == expected


def test_estimates_are_within_tolerance_when_cardinality_exceeds_sketch_size(spark):
    apps_df = make_feed_df(
        spark, "raw_apps", [{"appId": name, "genreId": name} for name in "ab"]
    )
    reviews_df = spark.range(600_000).selectExpr(
        "if(id < 300000, 'a', 'b') AS app_id",
        "string(id % 500000) AS userName",
        "'2025-01-01' AS at",
    )
    overlap = sketches.audience_overlap(reviews_df, apps_df).first()
    assert overlap[2:] == pytest.approx((500_000, 100_000), abs=15_000)
    overall_reach = (
        sketches.roll_up_reach(sketches.build_reach_sketches(reviews_df, apps_df))
        .filter("grain = 'all'")
        .first()
    )
    assert overall_reach.reviewers == pytest.approx(500_000, rel=0.05)


def test_approx_quantile_rank_error_is_within_one_percent(spark, folder, log):
    values_by_group = defaultdict(list)
    for row in log:
        measures = {
            "thumbs": row["thumbsUpCount"],
            "length": None if row["content"] is None else len(row["content"]),
            "delay": row["review_at"]
            and (row["landed_at"] - row["review_at"]) // timedelta(seconds=1),
        }
        for name, value in measures.items():
            if value is not None and row["app_id"] is not None:
                values_by_group[row["app_id"], name].append(value)

    estimates = get_sorted_rows(insights.approx_review_quantiles(spark, folder))
    assert {row[:2]: row[2] for row in estimates} == {
        group: len(group_values) for group, group_values in values_by_group.items()
    }
    for app, name, count, *quantiles in estimates:
        sorted_values = sorted(values_by_group[app, name])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            max_rank = math.ceil((probability + 0.01) * count)
            assert estimate in sorted_values[min_rank - 1 : max_rank]
