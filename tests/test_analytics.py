"""Tests for analytics on small, hand-computed cases with non-default parameters."""

from datetime import date, datetime, timedelta

from storepulse.analytics import market, networks, reading, trends
from storepulse.functions.sentiment import Lexicon
from storepulse.operators import history, json_lines, pages, sentiment
from tests.comparing import assert_rows, get_sorted_rows
from tests.tables import make_feed_df, make_df


def make_review_log(spark, *reviews):
    """Create a raw reviews DataFrame. Rows default to app `a` and a unique review ID."""
    rows = [
        {"app_id": "a", "reviewId": f"r{i}", **review}
        for i, review in enumerate(reviews)
    ]
    return make_feed_df(spark, "raw_reviews", rows)


def make_review_on_day(day, score=5, **fields):
    return {"at": f"2025-01-{day:02d}", "score": score, **fields}


def test_empty_weeks_forward_fill_score(spark):
    assert_rows(
        trends.weekly_series(
            make_review_log(
                spark,
                make_review_on_day(12, 4),
                make_review_on_day(20, 1),
                make_review_on_day(26, 1),
            )
        ).drop("app_id"),
        [
            (date(2025, 1, 6), 1, 4.0, 4.0, 1, 4.0),
            (date(2025, 1, 13), 0, None, 4.0, 1, 4.0),
            (date(2025, 1, 20), 2, 1.0, 1.0, 3, 2.0),
        ],
    )


def test_spike_must_exceed_complete_baseline(spark):
    reviews_df = make_review_log(
        spark,
        *[make_review_on_day(1)] * 4,
        *[make_review_on_day(3)] * 4,
        *[make_review_on_day(5)] * 5,
    )
    spikes_df = trends.detect_review_spikes(
        reviews_df, baseline_days=2, factor=2, min_reviews=3
    )
    assert get_sorted_rows(spikes_df, "date", "reviews", "prior_reviews") == [
        (date(2025, 1, 5), 5, 4)
    ]


def test_versions_are_sorted_numerically(spark):
    scores = {"1.10": 2, "1.9": 5, "1": 4, "beta": 1}
    changes_df = trends.version_rating_changes(
        make_review_log(
            spark,
            *(
                make_review_on_day(1, score, reviewCreatedVersion=version)
                for version, score in scores.items()
            ),
        )
    )
    assert_rows(
        changes_df.select("version", "previous_version", "score_shift"),
        [("1", None, None), ("1.9", "1", 1.0), ("1.10", "1.9", -3.0)],
    )


def test_price_change_windows_include_start_and_exclude_end(spark):
    prices = {1: 1.0, 5: None, 10: 2.0}
    crawls = [
        {"appId": "a", "crawled_at": datetime(2025, 1, day), "price": price}
        for day, price in prices.items()
    ]
    reviews_df = make_review_log(
        spark,
        make_review_on_day(7, 1),
        make_review_on_day(8, 2),
        make_review_on_day(10, 3),
        make_review_on_day(12, 4),
    )
    impact_df = trends.price_change_impact(
        reviews_df, make_feed_df(spark, "app_crawls", crawls), timedelta(days=2)
    )
    assert_rows(impact_df, [("a", datetime(2025, 1, 10), 1.0, 2.0, 1, 2.0, 1, 3.0)])


def test_duplicate_delivery_is_not_counted_as_edit(spark):
    versions = [
        make_review_on_day(3, 2, content="worse"),
        make_review_on_day(1, 5),
        make_review_on_day(1, 5),
        make_review_on_day(4, 2, content="Worse"),
    ]
    edits_df = trends.edit_transitions(
        make_review_log(spark, *({**version, "reviewId": "r"} for version in versions))
    )
    assert_rows(edits_df, [(5, 2, 1, 1, 48.0), (2, 2, 1, 1, 24.0)])


def test_median_is_interpolated_for_even_count(spark):
    developers = {"a": "Dev", "b": "Dev", "c": "Unreviewed"}
    apps_df = make_feed_df(
        spark,
        "raw_apps",
        [{"appId": app_id, "developer": name} for app_id, name in developers.items()],
    )
    scorecard_df = market.developer_scorecard(
        make_review_log(
            spark,
            make_review_on_day(1, 1),
            make_review_on_day(1, 2),
            *[make_review_on_day(1, 5, app_id="b")] * 2,
        ),
        apps_df,
    )
    assert_rows(
        scorecard_df.select("developer", "reviews", "median_rating", "top_app_id"),
        [("Dev", 4, 3.5, "a"), ("Unreviewed", 0, None, None)],
    )


def test_sample_weights_sum_to_non_blank_review_count(spark):
    reviews_df = make_review_log(
        spark,
        *[make_review_on_day(1, content="text")] * 5,
        make_review_on_day(1, 1, content="text"),
        make_review_on_day(1, content=" "),
    )
    assert sorted(
        get_sorted_rows(reading.stratified_review_sample(reviews_df, count=2), "weight")
    ) == [(1.0,), (2.5,), (2.5,)]


def test_publishers_are_linked_transitively_by_contacts_of_same_type(spark):
    contacts = {"A": ("x", None), "B": (" X ", "y"), "C": ("", "Y"), "D": ("", "x")}
    apps = [
        {"developer": name, "developerEmail": email, "developerWebsite": website}
        for name, (email, website) in contacts.items()
    ]
    groups_df = networks.find_publisher_groups(make_feed_df(spark, "raw_apps", apps))
    assert dict(get_sorted_rows(groups_df, "developer", "group_name")) == {
        "A": "A",
        "B": "A",
        "C": "A",
        "D": "D",
    }


def test_sentiment_accepts_custom_lexicon_and_scans_full_text(spark):
    reviews_df = make_review_log(
        spark, {"content": "great"}, {"content": "... " * 20_000 + "SCHLECHT"}
    )
    scored_df = sentiment.score_sentiment(
        reviews_df, Lexicon(positive=[], negative=["schlecht"])
    )
    assert get_sorted_rows(scored_df, "line_no", "sentiment") == [
        (1, "neutral"),
        (2, "negative"),
    ]


def test_complete_fetch_requires_all_pages_and_end_of_pagination(spark):
    pages_by_fetch = {1: [(1, "t"), (2, None)], 2: [(1, "t"), (3, None)], 3: [(1, "")]}
    rows = [
        {
            "page_id": 10 * fetch_id + page_no,
            "fetch_id": fetch_id,
            "app_id": "a",
            "page_no": page_no,
            "next_token": token,
        }
        for fetch_id, fetch_pages in pages_by_fetch.items()
        for page_no, token in fetch_pages
    ]
    audit_df = pages.audit_fetches(make_feed_df(spark, "review_pages", rows + rows[:1]))
    assert_rows(
        audit_df.select(
            "fetch_id", "repeated_deliveries", "missing_pages", "finished", "complete"
        ),
        [(1, 1, 0, True, True), (2, 0, 1, True, False), (3, 0, 0, False, False)],
    )


def test_churn_distinguishes_new_and_returning_apps(spark):
    app_ids_by_month = {1: "ab", 2: "aac", 3: "b"}
    crawls = [
        {"appId": app_id, "crawled_at": datetime(2025, month, 1)}
        for month, app_ids in app_ids_by_month.items()
        for app_id in app_ids
    ]
    churn_df = history.compute_catalog_churn(make_feed_df(spark, "app_crawls", crawls))
    assert [row[1:] for row in get_sorted_rows(churn_df)] == [
        (2, 2, 0, 0),
        (2, 1, 0, 1),
        (1, 0, 1, 2),
    ]


def test_schema_drift_reports_renamed_field_as_missing_and_extra(spark):
    lines = [
        ("f", "1", '{"id": 1}'),
        ("f", "2", '{"id": null}'),
        ("f", "3", '{"ID": 1}'),
        ("f", "4", ""),
    ]
    drift_df = json_lines.detect_schema_drift(
        make_df(spark, "feed string, file_name string, line string", lines), "feed"
    )
    assert_rows(
        drift_df,
        [
            ("f", "3", "id", "missing_field", 2 / 3),
            ("f", "3", "ID", "extra_field", 1 / 3),
        ],
    )
