"""Test that models outperform naive baselines on held-out data and handle sparse or edge-case input."""

import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.learning import forecast, niches, recommend, segments, topics
from storepulse.learning.text_models import SentimentModel
from storepulse.operators.dedupe import keep_first
from storepulse.operators.review_log import (
    get_latest_versions,
    filter_valid_time,
    filter_valid_score,
    filter_identified_users,
)
from storepulse.plans import deliveries, predictions
from storepulse.sources import feeds
from tests.comparing import assert_rows, assert_same_table, get_sorted_rows
from tests.running import (
    get_final_plan,
    get_total_shuffle_bytes,
    get_shuffle_row_counts,
)
from tests.tables import (
    make_feed_df,
    make_df,
    get_latest_version_dir,
    read_latest_report,
    write_feeds,
)


def test_sentiment_model_beats_majority_baseline_and_can_be_reloaded(
    spark, sample_dir, output_dir
):
    labels = dict(get_sorted_rows(feeds.LABELS.read(spark, sample_dir)))
    classified = predictions.learned_sentiment(spark, sample_dir, output_dir).collect()
    held_out = [row for row in classified if row.split == "test"]
    assert {row.line_no for row in held_out} == {
        line for line, label in labels.items() if label and line % 5 == 0
    }

    error_count = sum(row.sentiment != labels[row.line_no] for row in held_out)
    assert error_count <= 0.5 * sum(
        labels[row.line_no] != "positive" for row in held_out
    )
    assert read_latest_report(output_dir, "learned_sentiment")[
        "accuracy"
    ] == pytest.approx(1 - error_count / len(held_out))

    expected = [
        ("The editor is really good", "positive"),
        ("The editor is not good", "negative"),
        (" ", "neutral"),
        (None, "neutral"),
    ]
    texts_df = make_df(spark, "content string", [(text,) for text, _ in expected])
    model = SentimentModel.load(
        str(get_latest_version_dir(output_dir, "sentiment_model"))
    )
    assert_rows(model(texts_df), expected)
    kpis_df = deliveries.sentiment_report(spark, sample_dir, classifier=model)
    assert not kpis_df.where("contradiction_count > 0").isEmpty()


@pytest.mark.parametrize(
    ("label", "learned"),
    [("NEGATIVE", "neutral"), ("negative", "negative"), ("positive", "positive")],
)
def test_sentiment_with_zero_or_one_valid_label(spark, input_dir, label, learned):
    write_feeds(
        input_dir,
        raw_reviews=[{"content": "some text"}, {"content": "..."}],
        sentiment_labels=[{"sentiment": label}],
    )
    assert (
        get_sorted_rows(predictions.learned_sentiment(spark, input_dir), "sentiment")
        == [(learned,)] * 2
    )


def test_predicted_scores_beat_training_mean_baseline(spark, sample_dir):
    train_df = filter_valid_time(
        filter_valid_score(get_latest_versions(feeds.REVIEWS.read(spark, sample_dir)))
    ).where("review_at < '2025-07-01'")
    train_mean = train_df.agg(F.avg("score")).first()[0]
    scores, predicted = np.array(
        get_sorted_rows(
            filter_valid_score(predictions.predict_score_from_text(spark, sample_dir)),
            "score",
            "predicted_score",
        )
    ).T
    assert np.linalg.norm(predicted - scores) <= 0.85 * np.linalg.norm(
        train_mean - scores
    )


def test_predicted_scores_stay_in_range_and_flag_mismatches(spark, awkward_dir):
    rows = predictions.predict_score_from_text(spark, awkward_dir).collect()
    assert len({row.reviewId for row in rows}) == len(rows) > 0
    for row in rows:
        assert 1 <= row.predicted_score <= 5
        assert row.mismatch is (
            row.score in range(1, 6) and abs(row.score - row.predicted_score) >= 2
        )


@pytest.mark.parametrize(("earlier_score", "predicted"), [(None, 3.0), (2, 2.0)])
def test_score_prediction_with_zero_or_one_training_example(
    spark, input_dir, earlier_score, predicted
):
    reviews = [
        {"reviewId": "old", "score": earlier_score, "at": "2025-06-30"},
        {"reviewId": "new", "score": 5, "at": "2025-07-01"},
    ]
    assert_rows(
        predictions.predict_score_from_text(
            spark, write_feeds(input_dir, raw_reviews=reviews)
        ),
        [("new", None, 5, predicted, True)],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_segments_are_compact_and_apps_are_assigned_to_nearest_centroid(
    spark, request, folder
):
    apps = predictions.app_segments(spark, request.getfixturevalue(folder)).toPandas()
    features = apps[list(segments.SHARE_COLUMNS)]
    centroids = features.groupby(apps.segment).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert apps.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(apps)), apps.segment - 1]
    )
    assert (apps.distance**2).sum() <= 0.5 * (
        (features - features.mean()) ** 2
    ).to_numpy().sum()
    assert (distances.argmin(axis=1) + 1 == apps.segment).mean() >= 0.95
    assert (centroids @ np.arange(1, 6)).is_monotonic_decreasing


@pytest.mark.parametrize(
    "scores", [{"a": 5}, {"a": 5, "b": 5}, {"a": 5, "b": 5, "c": 1}]
)
def test_fewer_distinct_rating_distributions_than_segments(spark, scores):
    reviews_df = make_feed_df(
        spark,
        "raw_reviews",
        [{"app_id": app, "score": score} for app, score in scores.items()] * 10,
    )
    expected = [(app, 1 if score == 5 else 2, 0.0) for app, score in scores.items()]
    assert_rows(
        segments.segment_by_star_shares(reviews_df).select(
            "app_id", "segment", "distance"
        ),
        expected,
    )


def test_forecast_beats_prior_year_mean_without_data_leakage(spark, large_sample_dir):
    forecast_df = predictions.forecast_review_volume(spark, large_sample_dir)
    actual, baseline, predicted = np.array(
        get_sorted_rows(forecast_df, "actual", "baseline", "forecast")
    ).T
    assert np.abs(predicted - actual).sum() < 0.75 * np.abs(baseline - actual).sum()

    history_df = (
        filter_valid_time(feeds.REVIEWS.read(spark, large_sample_dir))
        .where("review_at < '2025-11-03'")
        .drop("review_at")
    )
    history_only_forecast_df = forecast.forecast_weekly_volume(
        history_df, feeds.APPS.read(spark, large_sample_dir), "2025-11-03"
    )
    assert_same_table(
        history_only_forecast_df.drop("actual"), forecast_df.drop("actual")
    )


def test_forecast_follows_trend_and_ignores_outlier(spark):
    monday = date(2025, 11, 3)
    volumes = {week: 53 + week for week in range(-52, 1)} | {-3: 900}
    reviews = [
        {"app_id": "a", "at": str(monday + timedelta(weeks=week))}
        for week, count in volumes.items()
        for _ in range(count)
    ]
    reviews += [
        {"app_id": "long gone", "at": "2001-01-01"},
        {"app_id": "b", "at": str(monday)},
    ]
    apps_df = make_feed_df(
        spark,
        "raw_apps",
        [{"appId": "a", "genreId": "GROWING"}, {"appId": "b", "genreId": "NO_HISTORY"}],
    )
    forecast_df = forecast.forecast_weekly_volume(
        make_feed_df(spark, "raw_reviews", reviews),
        apps_df,
        str(monday),
        weeks=2,
        damping=1,
    )

    baseline = sum(count for week, count in volumes.items() if week < 0) / 52
    next_monday = monday + timedelta(weeks=1)
    expected_growing = [
        ("GROWING", monday, 53, baseline, 53.0),
        ("GROWING", next_monday, 0, baseline, 54.0),
    ]
    assert_rows(
        forecast_df,
        [
            *expected_growing,
            ("unknown", monday, 0, 0.0, 0.0),
            ("unknown", next_monday, 0, 0.0, 0.0),
        ],
    )


def test_synthetic_complaint_topics_are_recovered(spark):
    rng = Random(0)
    topic_words = {
        "a": ["battery", "drains", "hot", "charge"],
        "b": ["login", "password", "locked", "account"],
    }
    texts = [
        (app, 1, f"The {' and '.join(rng.sample(words, 3))}")
        for app, words in topic_words.items()
        for _ in range(60)
    ]
    texts += [("a", 5, "login password"), ("a", 1, None), ("c", 1, "👎")]
    reviews = [
        {"reviewId": str(n), "app_id": app, "score": score, "content": text}
        for n, (app, score, text) in enumerate(texts)
    ]
    dominant_topics_df = topics.complaint_topics(
        make_feed_df(spark, "raw_reviews", reviews), topics=2, words_shown=4
    ).where("share > 0.8")
    actual = {
        row.app_id: (sorted((row.top_words or "").split()), row.complaints)
        for row in dominant_topics_df.collect()
    }
    assert actual == {
        "a": (sorted(topic_words["a"]), 61),
        "b": (sorted(topic_words["b"]), 60),
        "c": ([], 1),
    }


def test_small_app_topic_is_retained_despite_many_more_frequent_terms(spark):
    frequent_terms = " ".join(map("".join, product("bcdfgjkqvxz", repeat=4)))
    texts = [("large", frequent_terms)] * 6 + [("small", "battery drains")] * 5
    reviews = [
        {"reviewId": str(n), "app_id": app, "score": 1, "content": text}
        for n, (app, text) in enumerate(texts)
    ]
    topic_shares_df = topics.complaint_topics(
        make_feed_df(spark, "raw_reviews", reviews)
    )
    assert get_sorted_rows(
        topic_shares_df.where("app_id = 'small'"), "top_words", "complaints", "share"
    ) == [("battery drains", 5, 1.0)]


def test_topic_shares_sum_to_one_per_app(spark, awkward_dir):
    totals = [
        total
        for _, total in predictions.complaint_topics(spark, awkward_dir)
        .groupBy("app_id")
        .sum("share")
        .collect()
    ]
    assert totals and totals == pytest.approx([1] * len(totals))


def test_recommendations_penalize_low_scores_and_use_all_user_ratings(spark):
    ratings = [
        (user, app, 5)
        for user in range(40)
        for app in (f"first {user % 2}", f"own {user}", f"second {user % 2}")
    ]
    ratings += [(user, "hated", 1) for user in range(40)]
    ratings += [
        ("even", "first 0", 5),
        ("odd", "first 1", 4),
        ("undecided", "first 0", None),
    ]
    catalog_ids = ["hated", "first 0", "first 1", "second 0", "second 1", "unrated"]
    ratings += [("insatiable", app, 3) for app in catalog_ids[:-1]]
    reviews = [
        {"userName": str(user), "app_id": app, "score": score}
        for user, app, score in ratings
    ]
    apps_df = make_feed_df(spark, "raw_apps", [{"appId": app} for app in catalog_ids])
    actual = defaultdict(list)
    for row in sorted(
        recommend.recommend(
            make_feed_df(spark, "raw_reviews", reviews), apps_df, count=3
        ).collect()
    ):
        actual[row.userName].append(row.app_id)

    assert (actual["even"][0], actual["odd"][0], actual["insatiable"]) == (
        "second 0",
        "second 1",
        ["unrated"],
    )
    assert sorted(actual["undecided"]) == ["first 1", "second 0", "second 1"]
    assert not any("hated" in app_ids for app_ids in actual.values())


@pytest.mark.parametrize("apps_per_user", [50, 400])
def test_candidate_count_scales_linearly_with_ratings(spark, apps_per_user):
    preferences_df = spark.range(20_000).selectExpr(
        f"string(id DIV {apps_per_user}) AS userName",
        "string(id * 7 % 997) AS app_id",
        "double(1) AS liking",
    )
    catalog_df = preferences_df.select("app_id").distinct()
    for niche in (F.col("app_id"), F.lit("all in one")):
        assert (
            recommend.generate_candidates(
                preferences_df, catalog_df.withColumn("niche", niche), catalog_df, 10
            ).count()
            <= 2.4 * 20_000
        )


def test_find_niches_iterations_do_not_shuffle_user_names(
    spark, as_if_large, executed_plans
):
    rng = Random(0)
    names = [rng.randbytes(1000).hex() for _ in range(500)]
    rows = [(name, f"app {app}") for name in names for app in rng.sample(range(40), 2)]
    interactions_df = make_df(spark, "userName string, app_id string", rows)
    plans = executed_plans(lambda: niches.find_niches(interactions_df, passes=3))
    assert 0 < get_total_shuffle_bytes(plans) < 2.5 * sum(len(name) for name, _ in rows)


def test_candidates_are_not_shuffled_as_individual_rows(spark, executed_plans):
    reviews = [
        {"userName": f"user {i}", "app_id": f"app {i % 40}", "score": 5}
        for i in range(500)
    ]
    apps_df = make_feed_df(
        spark, "raw_apps", [{"appId": f"app {i}"} for i in range(40)]
    )
    plans = executed_plans(
        lambda: recommend.recommend(
            make_feed_df(spark, "raw_reviews", reviews), apps_df
        )
    )
    assert max(get_shuffle_row_counts(plans)) <= 3 * len(reviews)


def test_candidates_skip_reviewed_apps_for_any_history_size(spark, monkeypatch):
    monkeypatch.setattr(recommend, "_RATINGS_PER_TASK", 10)
    apps = [f"app {i:03d}" for i in range(120)]
    history_sizes = [1, 22, 23, 32, 64, 115]
    rows = [(str(size), app, 1.0) for size in history_sizes for app in apps[:size]]
    preferences_df = make_df(
        spark, "userName string, app_id string, liking double", rows
    )
    catalog_df = make_df(spark, "app_id string", [(app,) for app in apps])
    candidates_df = recommend.generate_candidates(
        preferences_df,
        catalog_df.withColumn("niche", F.lit("all in one")),
        catalog_df,
        10,
    )
    num_partitions = max(spark.sparkContext.defaultParallelism, len(rows) // 10)
    assert_rows(
        candidates_df.drop("strength"),
        [(str(size), app) for size in history_sizes for app in apps[size : size + 10]],
    )
    assert (
        re.findall(
            r"Exchange hashpartitioning\(.*page.*, (\d+)\)",
            get_final_plan(candidates_df),
        )
        == [str(num_partitions)] * 2
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = Random(0)
    ratings = [
        (
            f"user {rng.randrange(40)}",
            f"app {int(rng.triangular(0, 40, 0))}",
            rng.choice([1, 3, 5, 5, None]),
        )
        for _ in range(250)
    ]
    catalog_ids = [f"app {i}" for i in range(2, 45)]
    reviews_df = make_feed_df(
        spark,
        "raw_reviews",
        [
            {"userName": user, "app_id": app, "score": score}
            for user, app, score in ratings
        ],
    )
    niche_by_app = dict(
        niches.find_niches(recommend.compute_user_preferences(reviews_df)).collect()
    )
    prefs_by_user = defaultdict(dict)
    app_totals = Counter()
    for user, app, score in ratings:
        prefs_by_user[user][app] = (
            (score - 3) / 2 if score else prefs_by_user[user].get(app, 0)
        )
    for prefs in prefs_by_user.values():
        app_totals.update(prefs)
    niche_volumes = Counter(
        niche_by_app[app] for prefs in prefs_by_user.values() for app in prefs
    )

    def compute_strength(prefs, app):
        shared_volumes = [
            niche_volumes[niche_by_app[reviewed_app]]
            for reviewed_app in prefs
            if niche_by_app[reviewed_app] == niche_by_app.get(app)
        ]
        return max(
            app_totals[app] / (volume + recommend.SHRINKAGE)
            for volume in [niche_volumes.total(), *shared_volumes]
        )

    expected = [
        (user, rank, app, -neg_strength)
        for user, prefs in prefs_by_user.items()
        for rank, (neg_strength, app) in zip(
            (1, 2, 3),
            sorted(
                (-compute_strength(prefs, a), a) for a in catalog_ids if a not in prefs
            ),
        )
    ]
    apps_df = make_feed_df(spark, "raw_apps", [{"appId": app} for app in catalog_ids])
    assert_rows(recommend.recommend(reviews_df, apps_df, count=3), expected)


def test_recommendations_beat_popularity_baseline_on_held_out_apps(spark, sample_dir):
    reviews_df = filter_identified_users(feeds.REVIEWS.read(spark, sample_dir))
    positive_df = reviews_df.where(
        "score >= 4 AND app_id IS NOT NULL AND pmod(hash(userName), 3) = 0"
    )
    held_out_df = keep_first(positive_df, ["userName"], [F.hash("line_no")]).select(
        "userName", "app_id"
    )
    train_df = reviews_df.join(held_out_df, ["userName", "app_id"], "left_anti")
    recommended = set(
        get_sorted_rows(
            recommend.recommend(train_df, feeds.APPS.read(spark, sample_dir)),
            "userName",
            "app_id",
        )
    )

    train_pairs = set(
        get_sorted_rows(train_df.dropna(subset="app_id"), "userName", "app_id")
    )
    counts_by_user = Counter(user for user, _ in recommended)
    assert (
        counts_by_user == dict.fromkeys((user for user, _ in train_pairs), 10)
        and not recommended & train_pairs
    )

    popular_apps = [
        app for app, _ in Counter(app for _, app in sorted(train_pairs)).most_common()
    ]
    test_pairs = [
        (user, app)
        for user, app in get_sorted_rows(held_out_df)
        if user in counts_by_user
    ]
    baseline_hits = sum(
        app
        in [other for other in popular_apps if (user, other) not in train_pairs][:10]
        for user, app in test_pairs
    )
    assert len(recommended.intersection(test_pairs)) > 1.15 * baseline_hits
