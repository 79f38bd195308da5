"""Review text analytics: most helpful reviews, stratified samples, frequent bigrams and discriminative words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import ratings
from storepulse.functions.numbers import zero_if_null
from storepulse.functions.sentiment import NEGATIVE, POSITIVE
from storepulse.functions.text import is_blank, words
from storepulse.operators.dedupe import top_n_per_group
from storepulse.operators.review_log import (
    get_latest_versions,
    filter_has_app_id,
    filter_valid_score,
)
from storepulse.scratch import materialize_with_metrics


def most_helpful(reviews: DataFrame, count: int = 3) -> DataFrame:
    """Return each app's top `count` critical and top `count` favourable reviews by upvotes."""
    polarity = F.when(ratings.is_low("score"), "critical").when(
        ratings.is_high("score"), "favourable"
    )
    classified_reviews = (
        filter_valid_score(filter_has_app_id(get_latest_versions(reviews)))
        .withColumns({"side": polarity, "thumbs": zero_if_null("thumbsUpCount")})
        .filter(F.col("side").isNotNull())
    )
    top_reviews = top_n_per_group(
        classified_reviews, ["app_id", "side"], [F.desc("thumbs"), "reviewId"], count
    )
    return top_reviews.select(
        "app_id", "side", "place", "reviewId", "score", "thumbs", "content"
    )


def stratified_review_sample(reviews: DataFrame, count: int = 3) -> DataFrame:
    """Sample up to `count` non-blank reviews per app and score, weighted to represent the full stratum.

    Rows are selected by a hash of the review ID, so the sample is deterministic and changes little as the log
    grows.
    """
    stratum_keys = ["app_id", "score"]
    reviews_with_text = filter_valid_score(
        filter_has_app_id(get_latest_versions(reviews))
    ).filter(~is_blank("content"))
    stratum_sizes = reviews_with_text.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    weight = (F.col("stratum_size") / F.least("stratum_size", F.lit(count))).alias(
        "weight"
    )
    sampled = top_n_per_group(
        reviews_with_text, stratum_keys, [F.md5("reviewId"), "reviewId"], count
    )
    return sampled.join(stratum_sizes, stratum_keys).select(
        "reviewId", *stratum_keys, "content", "stratum_size", weight
    )


def frequent_complaint_bigrams(
    reviews: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return the bigrams that account for at least `min_share` of all bigrams in low-rated reviews.

    The first pass finds candidates in fixed memory, with no false negatives. The second counts each candidate
    exactly and groups all other bigrams into a single bucket.
    """
    word_pairs = F.arrays_zip(
        "words", F.slice("words", 2, F.array_size("words")).alias("next")
    )
    bigrams = (
        filter_valid_score(reviews)
        .filter(ratings.is_low("score"))
        .select(words("content").alias("words"))
        .select(F.inline(word_pairs).alias("first", "second"))
        .filter(F.col("second").isNotNull())
        .select(F.concat_ws(" ", "first", "second").alias("phrase"))
    )
    (candidates,) = bigrams.freqItems(["phrase"], min_share / 2).first()
    counts, totals = materialize_with_metrics(
        bigrams.groupBy(
            F.when(F.col("phrase").isin(candidates), F.col("phrase")).alias("phrase")
        ).agg(F.count("*").alias("occurrences")),
        phrases=zero_if_null(F.sum("occurrences")),
    )
    counts = counts.withColumn("total_phrases", F.lit(totals["phrases"]).cast("bigint"))
    return counts.filter(
        F.isnotnull("phrase")
        & (F.try_divide("occurrences", "total_phrases") >= min_share)
    )


def discriminative_words(
    reviews: DataFrame, count: int = 25, min_reviews: int = 10
) -> DataFrame:
    """Return the top `count` words associated with high ratings and the top `count` associated with low ratings.

    A word's `ratio` compares the add-one smoothed shares of high- and low-rated reviews that contain it.
    """
    # Add an empty-string sentinel to every review so that one pass counts both words and reviews.
    is_total = F.col("word") == ""
    counts, totals = materialize_with_metrics(
        filter_valid_score(reviews)
        .filter(ratings.is_low("score") | ratings.is_high("score"))
        .select(
            "score",
            F.explode(F.array_union(words("content"), F.lit([""]))).alias("word"),
        )
        .groupBy("word")
        .agg(
            F.count_if(ratings.is_high("score")).alias("high_reviews"),
            F.count_if(ratings.is_low("score")).alias("low_reviews"),
        ),
        high=zero_if_null(F.max("high_reviews")),
        low=zero_if_null(F.max("low_reviews")),
    )
    # Each quotient is rounded only once, so mathematically equal ratios also compare equal as doubles.
    odds = (F.col("high_reviews") + 1) / (F.col("low_reviews") + 1)
    baseline_odds = (totals["high"] + 2) / (totals["low"] + 2)
    words_with_polarity = counts.filter(
        ~is_total
        & (F.col("high_reviews") + F.col("low_reviews") >= min_reviews)
        & (odds != baseline_odds)
    ).withColumn("polarity", F.when(odds > baseline_odds, POSITIVE).otherwise(NEGATIVE))
    strength_sort_key = F.when(odds > baseline_odds, -odds).otherwise(odds)
    return top_n_per_group(
        words_with_polarity, ["polarity"], [strength_sort_key, "word"], count
    ).select(
        "polarity",
        "place",
        "word",
        "high_reviews",
        "low_reviews",
        (odds / baseline_odds).alias("ratio"),
    )
