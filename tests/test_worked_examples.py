"""Test jobs on small datasets against manually calculated results."""

from datetime import date, datetime
from hashlib import md5

import pytest

from storepulse.plans import audits, dashboard, deliveries, insights, warehouse
from storepulse.streaming import aggregates, logs
from tests.comparing import assert_rows, get_sorted_rows
from tests.tables import write_feeds

SATURDAY = "2025-03-01"
SUNDAY = "2025-03-02"
MONDAY = "2025-03-03"
APRIL = "2025-04-01"


def records(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def make_tags(*names):
    return [name and {"name": name} for name in names]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Write feeds with three apps (one duplicated) and eight review rows covering an edit, nulls and an unknown app."""
    apps = records(
        "appId title genreId free score histogram categories",
        (
            "a",
            "Alpha",
            "TOOLS",
            True,
            4.0,
            [1, 0, 0, 0, 3],
            make_tags("Notes", "Notes", None, "Sync"),
        ),
        ("b", "Beta", "TOOLS", False, None, [0, 0, 0, 0, 0], make_tags("Notes")),
        ("a", "Later", "GAMES", False, 4.0, None, make_tags("Other")),
        ("c", None, None, None, 3.0, [1, 2], make_tags("Lonely")),
    )
    reviews = records(
        "reviewId app_id score content thumbsUpCount at",
        ("r1", "a", 5, "Great", 2, f"{SATURDAY}T10:00:00"),
        ("r2", "a", 1, "Crash, crash and a BUG", None, f"{SUNDAY} 23:59:59"),
        ("r1", "a", 2, "Love it", 7, f"{SUNDAY}T23:00:00-02:00"),
        ("r3", "b", 4, "crashes", 1, f"{APRIL}T00:00:00"),
        (None, "a", None, "crash", 0, APRIL),
        ("r4", "c", 0, " ", 0, f"{MONDAY}T08:00:00"),
        ("r5", "x", 3, None, 0, f"{MONDAY}T08:00:00"),
        ("r6", None, None, "Great", 0, "never"),
    )
    labels = records(
        "line_no sentiment",
        (1, "positive"),
        (2, "negative"),
        (3, "negative"),
        (7, "neutral"),
        (8, None),
    )
    return write_feeds(
        tmp_path_factory.mktemp("store"),
        raw_apps=apps,
        raw_reviews=reviews,
        sentiment_labels=labels,
    )


def test_dim_date_encodes_sunday_as_zero(spark, store):
    assert_rows(
        warehouse.dim_date(spark, store).select(
            "date_key", "quarter", "day_of_week", "is_weekend"
        ),
        [
            (20250301, 1, 6, True),
            (20250302, 1, 0, True),
            (20250303, 1, 1, False),
            (20250401, 2, 2, False),
        ],
    )


def test_top_apps_break_ties_by_id(spark, store):
    top_apps_df = dashboard.top_apps(spark, store, count=2).select(
        "app_id", "title", "total_reviews"
    )
    assert_rows(top_apps_df, [("a", "Alpha", 3), ("b", "Beta", 1)])


def test_top_apps_by_category(spark, store):
    assert_rows(
        insights.top_apps_by_category(spark, store),
        [
            ("TOOLS", 1, "a", "Alpha", 3, 0.75),
            ("TOOLS", 2, "b", "Beta", 1, 0.25),
            ("unknown", 1, "c", None, 1, 1.0),
        ],
    )


def test_calendar_rollup_counts_latest_review_versions_for_catalog_apps(spark, store):
    grand_totals = (3, 2, 7 / 3, 8)
    assert_rows(
        insights.category_calendar_rollup(spark, store),
        [
            ("month", "TOOLS", 2025, 1, 3, 2, 1, 1.5, 7),
            ("month", "TOOLS", 2025, 2, 4, 1, 1, 4.0, 1),
            ("quarter", "TOOLS", 2025, 1, None, 2, 1, 1.5, 7),
            ("quarter", "TOOLS", 2025, 2, None, 1, 1, 4.0, 1),
            ("year", "TOOLS", 2025, None, None, *grand_totals),
            ("category", "TOOLS", None, None, None, *grand_totals),
            ("all", None, None, None, None, *grand_totals),
        ],
    )


def test_cube_classifies_weekends_in_utc(spark, store):
    cells = [
        ("free", "weekend", 1, 1.0, 1.0),
        ("free", "weekday", 1, 2.0, 1.0),
        ("paid", "weekday", 1, 4.0, 0.0),
        ("free", None, 2, 1.5, 1.0),
        ("paid", None, 1, 4.0, 0.0),
        (None, "weekend", 1, 1.0, 1.0),
        (None, "weekday", 2, 3.0, 0.5),
        (None, None, 3, 7 / 3, 2 / 3),
    ]
    expected = [(category, *cell) for category in ("TOOLS", None) for cell in cells]
    assert_rows(insights.weekend_paid_cube(spark, store), expected)


def test_histogram_gap_requires_valid_histogram_with_ratings(spark, store):
    star_metrics = [
        (1, 1, 0.25, 0.5),
        (0, 1, 0.0, 0.5),
        (0, 0, 0.0, 0.0),
        (0, 0, 0.0, 0.0),
        (3, 0, 0.75, 0.0),
    ]
    assert_rows(
        insights.store_histogram_gap(spark, store),
        [("a", star, *row) for star, row in enumerate(star_metrics, 1)],
    )


def test_tag_kpis_count_each_review_once_per_app_tag(spark, store):
    expected = [
        ("Notes", 2, 2, 4, 3.0),
        ("Sync", 1, 1, 3, 8 / 3),
        ("Lonely", 1, 0, 0, None),
    ]
    assert_rows(insights.category_tag_kpis(spark, store), expected)


def test_keyword_trends_count_rows_not_occurrences(spark, store):
    march, april = date(2025, 3, 1), date(2025, 4, 1)
    assert_rows(
        insights.complaint_keyword_trends(spark, store),
        [
            ("a", march, "bug", 1, 1 / 3, 1.0, 0),
            ("a", march, "crash", 1, 1 / 3, 1.0, 0),
            ("a", april, "crash", 1, 1.0, None, 1),
            ("b", april, "crash", 1, 1.0, 4.0, 0),
        ],
    )


def test_confusion_matrix_has_all_nine_cells(spark, store):
    nonzero_cells = {
        ("positive", "positive"): (1, 1.0, 0.5),
        ("negative", "positive"): (1, 0.5, 0.5),
        ("negative", "negative"): (1, 0.5, 1.0),
        ("neutral", "neutral"): (1, 1.0, 1.0),
    }
    classes = ("positive", "neutral", "negative")
    expected = [
        (label, prediction, *nonzero_cells.get((label, prediction), (0, 0.0, 0.0)))
        for label in classes
        for prediction in classes
    ]
    assert_rows(insights.keyword_sentiment_confusion(spark, store), expected)


def test_reconciliation_compares_review_counts_across_three_rule_sets(spark, store):
    assert_rows(
        audits.review_count_reconciliation(spark, store),
        [
            ("a", 4, 3, 8 / 3, 2, 3.0, 2),
            ("b", 1, 1, 4.0, 1, 4.0, 1),
            ("c", 1, 1, 0.0, 0, None, 1),
            ("x", 1, 1, 3.0, 1, 3.0, 0),
        ],
    )


def test_profile_breaks_top_value_ties_lexicographically(spark, store):
    assert_rows(
        audits.raw_review_profile(spark, store).filter(
            "column_name IN ('content', 'score', 'userName')"
        ),
        [
            ("content", 8, 1, 1, 6, 22, "Great", 2),
            ("score", 8, 2, 0, 6, 1, "0", 1),
            ("userName", 8, 8, 0, 0, None, None, None),
        ],
    )


def test_staging_violations_list_every_row_with_duplicate_key(spark, store):
    app_violations = [
        (1, "repeated_key", "a"),
        (2, "null_catalog_rating", "b"),
        (3, "repeated_key", "a"),
    ]
    app_violations += [(4, "null_app_name", "c")]
    review_violations = [
        (1, "repeated_key", "r1"),
        (3, "repeated_key", "r1"),
        (7, "unknown_app", "r5"),
    ]
    review_violations += [(8, "null_rating", "r6"), (8, "null_app_id", "r6")]
    expected = [("stage_apps", *row) for row in app_violations] + [
        ("stage_reviews", *row) for row in review_violations
    ]
    assert_rows(warehouse.staging_violations(spark, store), expected)


def test_contradiction_rate_weeks_start_on_monday(spark, store):
    assert_rows(
        aggregates.stream_contradiction_rates(spark, store),
        [
            ("TOOLS", date(2025, 2, 24), 2, 0),
            ("TOOLS", date(2025, 3, 3), 1, 1),
            ("TOOLS", date(2025, 3, 31), 1, 1),
            ("unknown", date(2025, 3, 3), 1, 0),
        ],
    )


def test_rating_and_mix_effects_sum_to_total_rating_change(spark, input_dir):
    ratings = [
        ("a", 4, MONDAY),
        ("b", 2, MONDAY),
        *[("a", 5, APRIL)] * 3,
        ("c", 1, APRIL),
        ("a", 1, "2025-06-01"),
    ]
    reviews = records(
        "reviewId app_id score at", *((str(i), *row) for i, row in enumerate(ratings))
    )
    write_feeds(input_dir, raw_apps=[], raw_reviews=reviews)
    # The mean rating rises from 3 in March to 4 in April.
    assert_rows(
        insights.rating_change_drivers(spark, input_dir).drop("category_id", "month"),
        [
            ("a", 0.5, 0.75, 4.0, 5.0, 0.75, 0.25),
            ("b", 0.5, 0.0, 2.0, None, 0.0, 0.5),
            ("c", 0.0, 0.25, None, 1.0, 0.0, -0.5),
        ],
    )


def test_drifted_columns_match_by_value_overlap_and_ties_are_not_proposed(
    spark, input_dir
):
    baseline_rows = records(
        "score app_id app_name",
        ("5", "x", "x"),
        ("5", "NULL", None),
        ("1", None, None),
        ("2", None, None),
    )
    write_feeds(
        input_dir,
        review_batches=baseline_rows,
        drifted_reviews=records("likes appId", ("5", "x"), ("1", "X")),
    )
    assert_rows(
        audits.match_drifted_columns(spark, input_dir).filter(
            "overlap > 0 OR proposed"
        ),
        [
            ("likes", "score", 2, 0.75, True),
            ("appId", "app_id", 1, 0.5, False),
            ("appId", "app_name", 1, 0.5, False),
        ],
    )


def test_skipped_reviews_are_found_and_backfilled(spark, input_dir):
    first_ts = datetime(2024, 12, 31)
    second_ts = datetime(2025, 1, 1)
    third_ts = datetime(2025, 7, 1)
    reviews = records(
        "reviewId app_id at landed_at",
        ("sets the mark", "a", "2024-12-30", first_ts),
        ("on the mark", "a", "2024-12-30", second_ts),
        ("past the mark", "a", "2025-01-01", second_ts),
        ("unlisted", "x", "2024-01-01", second_ts),
        ("undated", "a", None, third_ts),
    )
    write_feeds(input_dir, raw_apps=[{"appId": "a"}], raw_reviews=reviews)
    assert_rows(
        warehouse.incremental_load_gaps(spark, input_dir),
        [
            ("on the mark", "a", datetime(2024, 12, 30), second_ts, 2),
            ("undated", "a", None, third_ts, 3),
        ],
    )
    assert_rows(
        warehouse.backfill_fact_gaps(spark, input_dir).select("review_id", "date_key"),
        [
            (md5(b"on the mark").hexdigest(), 20241230),
            (md5(b"undated").hexdigest(), None),
        ],
    )


def test_catalog_conflicts_ignore_nulls_except_missing_price(spark, input_dir):
    apps = records(
        "free price realInstalls minInstalls ratings histogram",
        (True, 0.0, 10, 10, 5, [1, 1, 1, 1, 1]),
        (True, 0.5, 9, 10, 6, [1, 1, 1, 1, 1]),
        (False, float("nan"), None, 10, 6, [1, 1, 1, 1, -1]),
        (None, 2.0, 1, None, None, [1, 1, 1, 1, 1]),
    )
    assert get_sorted_rows(
        audits.catalog_field_conflicts(
            spark, write_feeds(input_dir, raw_apps=apps)
        ).drop("appId")
    ) == [
        (2, "free_with_price"),
        (2, "histogram_total"),
        (2, "installs_below_minimum"),
        (3, "bad_histogram"),
        (3, "paid_without_price"),
    ]


def test_review_is_unmatched_when_app_title_or_join_key_is_missing(spark, input_dir):
    review_rows = [
        (str(i), app_id, "4", "2025-1-2 3:4:5")
        for i, app_id in enumerate(["a", "b", "NULL", "A"])
    ]
    update_lines = records(
        "line", ("a,Alpha,Dev,3.5",), ("a,Later",), ("b,,Dev,2",), (",No id",)
    )
    write_feeds(
        input_dir,
        review_batches=records("reviewId app_id score at", *review_rows),
        catalog_update_lines=update_lines,
    )
    assert_rows(
        deliveries.enrich_reviews(spark, input_dir).select(
            "app_id", "title", "score_y", "unmatched"
        ),
        [
            ("a", "Alpha", 3.5, False),
            ("b", None, 2.0, True),
            (None, None, None, True),
            ("A", None, None, True),
        ],
    )


def test_most_helpful_reviews_rank_latest_versions_by_thumbs_then_id(spark, input_dir):
    votes = [
        ("e", 1, 99),
        ("d", 2, -1),
        ("c", 1, None),
        ("b", 2, 0),
        ("a", 1, 4),
        ("e", 5, 1),
        ("f", 3, 50),
    ]
    write_feeds(
        input_dir,
        raw_reviews=records(
            "reviewId score thumbsUpCount app_id", *((*row, "x") for row in votes)
        ),
    )
    assert_rows(
        insights.most_helpful_reviews(spark, input_dir).select(
            "side", "place", "reviewId", "thumbs"
        ),
        [
            ("critical", 1, "a", 4),
            ("critical", 2, "b", 0),
            ("critical", 3, "c", 0),
            ("favourable", 1, "e", 1),
        ],
    )


def test_frequent_phrases_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, input_dir
):
    unique_words = " ".join(
        str(i).translate(str.maketrans("0123456789", "bcdfghjklm")) for i in range(2990)
    )
    review_rows = [
        (1, "Too SLOW"),
        (1, unique_words),
        *[(2, "too... slow!")] * 5,
        *[(1, "no sync")] * 5,
        (3, "no sync"),
        (1, None),
    ]
    write_feeds(input_dir, raw_reviews=records("score content", *review_rows))
    assert_rows(
        insights.approx_complaint_phrases(spark, input_dir), [("too slow", 6, 3000)]
    )


def test_learned_keywords_require_ten_reviews_and_break_ties_by_word(spark, input_dir):
    review_rows = (
        [(5, "neat, NEAT and app")] * 10
        + [(1, "meh app")] * 9
        + [(2, "meh app rare"), (3, "meh"), (4, None)]
    )
    assert_rows(
        insights.learn_sentiment_keywords(
            spark,
            write_feeds(input_dir, raw_reviews=records("score content", *review_rows)),
        ),
        [
            ("positive", 1, "and", 10, 0, 11.0),
            ("positive", 2, "neat", 10, 0, 11.0),
            ("negative", 1, "meh", 0, 10, 1 / 11),
        ],
    )


def test_calendar_score_is_weighted_by_review_count_with_thirteen_day_lookback(
    spark, input_dir
):
    day_scores = [("01", 5), ("01", 5), ("14", 2), ("15", 4), ("30", None)]
    write_feeds(
        input_dir,
        raw_reviews=[
            {"app_id": "a", "at": f"2025-01-{day}", "score": score}
            for day, score in day_scores
        ],
    )
    assert_rows(
        insights.rolling_app_scores(spark, input_dir).drop("app_id", "date"),
        [(5.0, 5.0, 5.0), (2.0, 3.5, 4.0), (4.0, 11 / 3, 3.0), (None, 11 / 3, None)],
    )


JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 1) for month in (1, 2, 3))
CRAWLS = records(
    "crawled_at appId title price score",
    (JANUARY, "a", "Old", 1.0, 4.0),
    (FEBRUARY, "a", "Old", 1.0, 3.0),
    (FEBRUARY, "a", "Second copy", 1.0, None),
    (MARCH, "a", None, 2.0, 2.0),
    (MARCH, "b", "First seen", 0.0, 5.0),
)
REVIEWS_AROUND_CRAWLS = [
    {"app_id": "a", "score": 5, "at": at}
    for at in ("2024-12-31", "2025-02-07T23:59:59", "2025-02-08", SATURDAY, None)
]


def test_as_of_join_treats_listing_as_valid_from_crawl_time(spark, input_dir):
    write_feeds(input_dir, app_crawls=CRAWLS, raw_reviews=REVIEWS_AROUND_CRAWLS)
    assert_rows(
        warehouse.reviews_as_of_history(spark, input_dir).select(
            "line_no", "listed", "app_name", "price"
        ),
        [
            (1, False, None, None),
            (2, True, "Old", 1.0),
            (3, True, "Old", 1.0),
            (4, True, None, 2.0),
            (5, False, None, None),
        ],
    )


def test_crawl_joins_reviews_in_next_seven_days_regardless_of_arrival_order(
    spark, input_dir
):
    write_feeds(input_dir, app_crawls=CRAWLS[:2], raw_reviews=[])
    write_feeds(input_dir, app_crawls=[], raw_reviews=REVIEWS_AROUND_CRAWLS)
    write_feeds(input_dir, app_crawls=CRAWLS[2:])
    joined_df = logs.stream_reviews_after_crawl(spark, input_dir, files_per_batch=1)
    assert_rows(
        joined_df.select("crawl_line", "review_line", "store_score"),
        [(2, 2, 3.0), (3, 2, None), (4, 4, 2.0)],
    )


def test_change_stream_emits_events_only_for_changed_listings(spark, input_dir):
    write_feeds(write_feeds(input_dir, app_crawls=CRAWLS[:2]), app_crawls=CRAWLS[2:])
    events_df = logs.stream_app_changes(spark, input_dir, files_per_batch=1)
    assert_rows(
        events_df, [("a", MARCH, FEBRUARY, "title,price", "Old", None, 1.0, 2.0)]
    )


def test_deduplication_keeps_first_record_even_with_invalid_score_or_null_id(
    spark, input_dir
):
    write_feeds(
        input_dir, raw_reviews=records("reviewId score", ("r", 0), ("r", 5), (None, 1))
    )
    write_feeds(
        input_dir, raw_reviews=records("reviewId score", (None, 2), ("R", 3), ("r", 4))
    )
    deduplicated_df = logs.stream_dedupe_reviews(spark, input_dir, files_per_batch=1)
    assert_rows(
        deduplicated_df.select("line_no", "reviewId", "score"),
        [(1, "r", 0), (3, None, 1), (5, "R", 3)],
    )
