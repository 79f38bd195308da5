"""Analytics jobs over the raw feeds. See `storepulse.analytics` for the logic and additional parameters."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.analytics import market, networks, reading, sketches, trends
from storepulse.operators import sentiment
from storepulse.sources.feeds import APPS, CRAWLS, LABELS, REVIEWS, UNORDERED_REVIEWS
from storepulse.sources.output import OutputStore


def score_review_sentiment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each logged review's sentiment by keywords, and flag contradictions with its star rating."""
    flagged = sentiment.flag_contradictions(
        sentiment.score_sentiment(REVIEWS.read(spark, input_dir))
    )
    return flagged.select(
        "line_no",
        "app_id",
        "score",
        "positive_hits",
        "negative_hits",
        "sentiment",
        "contradiction",
    )


def keyword_sentiment_confusion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the confusion matrix of keyword-based sentiment against human labels."""
    scored = sentiment.score_sentiment(REVIEWS.read(spark, input_dir))
    return sentiment.compute_confusion_matrix(scored, LABELS.read(spark, input_dir))


def complaint_keyword_trends(spark: SparkSession, input_dir: str) -> DataFrame:
    """Track monthly complaint keyword mentions per app, with the scores of the matching reviews."""
    return trends.keyword_trends(UNORDERED_REVIEWS.read(spark, input_dir))


def rolling_app_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each app's rolling average rating over its last 14 days with reviews and over 14 calendar days."""
    return trends.rolling_scores(UNORDERED_REVIEWS.read(spark, input_dir))


def weekly_series_filled(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a gap-filled weekly time series per app, with its running total and lifetime rating."""
    return trends.weekly_series(UNORDERED_REVIEWS.read(spark, input_dir))


def review_spike_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect spikes in each app's daily review volume, such as after an outage or a campaign."""
    return trends.detect_review_spikes(REVIEWS.read(spark, input_dir))


def release_rating_shift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each app version's rating with the previous version's, to find regressions and improvements."""
    return trends.version_rating_changes(REVIEWS.read(spark, input_dir))


def rating_change_drivers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decompose each category's monthly rating change into per-app rating and review mix effects."""
    return trends.rating_change_drivers(
        REVIEWS.read(spark, input_dir), APPS.read(spark, input_dir)
    )


def price_change_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare review volume and rating in the 30 days before and after each price change."""
    return trends.price_change_impact(
        UNORDERED_REVIEWS.read(spark, input_dir), CRAWLS.read(spark, input_dir)
    )


def review_edit_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize star rating transitions and time to edit for edited reviews."""
    return trends.edit_transitions(REVIEWS.read(spark, input_dir))


def most_helpful_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each app's three most upvoted critical reviews and three most upvoted favourable ones."""
    return reading.most_helpful(REVIEWS.read(spark, input_dir))


def sample_reviews_for_reading(spark: SparkSession, input_dir: str) -> DataFrame:
    """Draw a reproducible, weighted sample of reviews, stratified by app and star rating."""
    return reading.stratified_review_sample(REVIEWS.read(spark, input_dir))


def approx_complaint_phrases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the most frequent bigrams in low-rated reviews, which the keyword list may miss."""
    return reading.frequent_complaint_bigrams(UNORDERED_REVIEWS.read(spark, input_dir))


def learn_sentiment_keywords(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive new positive and negative keyword lists from the star ratings."""
    return reading.discriminative_words(UNORDERED_REVIEWS.read(spark, input_dir))


def category_calendar_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report reviews and ratings by category, year, quarter and month, with subtotals and a grand total."""
    return market.calendar_rollup(
        REVIEWS.read(spark, input_dir), APPS.read(spark, input_dir)
    )


def weekend_paid_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare ratings of paid and free apps on weekends and weekdays, by category and with every subtotal."""
    return market.weekend_paid_cube(
        REVIEWS.read(spark, input_dir), APPS.read(spark, input_dir)
    )


def top_apps_by_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the three most reviewed apps in each category and their share of its reviews."""
    return market.top_apps_by_category(
        UNORDERED_REVIEWS.read(spark, input_dir), APPS.read(spark, input_dir)
    )


def developer_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each developer's portfolio: apps, installs, reviews, ratings and the most reviewed app."""
    return market.developer_scorecard(
        REVIEWS.read(spark, input_dir), APPS.read(spark, input_dir)
    )


def store_histogram_gap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the rating distribution of written reviews with the store's histogram, to measure selection bias."""
    return market.compare_rating_histograms(
        REVIEWS.read(spark, input_dir), APPS.read(spark, input_dir)
    )


def category_tag_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report apps, reviews and mean rating for each tag in the apps' nested category lists."""
    return market.tag_kpis(
        UNORDERED_REVIEWS.read(spark, input_dir), APPS.read(spark, input_dir)
    )


def competitor_apps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each app's five closest competitors by reviewer overlap."""
    return networks.find_competitors(UNORDERED_REVIEWS.read(spark, input_dir))


def developer_identity_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group developer names into publishers by shared email address or website."""
    return networks.find_publisher_groups(APPS.read(spark, input_dir))


def coordinated_reviewer_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect review rings: groups of users who give five stars to the same apps on the same days."""
    return networks.detect_five_star_rings(UNORDERED_REVIEWS.read(spark, input_dir))


def bias_adjusted_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute app ratings adjusted for reviewer bias and small sample sizes."""
    return networks.adjusted_ratings(REVIEWS.read(spark, input_dir))


def app_switch_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank apps by PageRank over the graph of users switching to apps they rated higher."""
    return networks.app_switch_pagerank(REVIEWS.read(spark, input_dir))


def approx_reviewer_reach(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch of users per category and month, and roll the sketches up into approximate distinct counts."""
    monthly_sketches = sketches.build_reach_sketches(
        UNORDERED_REVIEWS.read(spark, input_dir), APPS.read(spark, input_dir)
    )
    return sketches.roll_up_reach(
        OutputStore(spark, output_dir).write_parquet("reach_sketches", monthly_sketches)
    )


def approx_audience_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate how many users each pair of categories has in common."""
    return sketches.audience_overlap(
        UNORDERED_REVIEWS.read(spark, input_dir), APPS.read(spark, input_dir)
    )


def approx_review_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of thumbs-up count, text length and ingestion lag per app."""
    return sketches.review_quantiles(UNORDERED_REVIEWS.read(spark, input_dir))
