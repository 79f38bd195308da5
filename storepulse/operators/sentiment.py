"""Classify the sentiment of review text and find reviews whose star rating contradicts it."""

from collections.abc import Callable
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.numbers import sum_columns, percent
from storepulse.functions.sentiment import (
    DEFAULT_LEXICON,
    SENTIMENTS,
    Lexicon,
    contradicts_score,
    keyword_hits,
    dominant_sentiment,
    normalize_text,
)
from storepulse.operators.columns import with_pushdown_barrier
from storepulse.operators.review_log import filter_has_app_id

# Any callable that adds a `sentiment` column to a DataFrame with a `content` column.
Classifier = Callable[[DataFrame], DataFrame]


def score_sentiment(
    reviews: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Add `positive_hits`, `negative_hits` and the dominant `sentiment`. Negation is not handled."""
    with_hits = with_pushdown_barrier(
        reviews.withColumn("_text", normalize_text("content")),
        positive_hits=keyword_hits("_text", lexicon.positive),
        negative_hits=keyword_hits("_text", lexicon.negative),
    )
    return with_hits.withColumn(
        "sentiment", dominant_sentiment("positive_hits", "negative_hits")
    ).drop("_text")


def flag_contradictions(classified_reviews: DataFrame) -> DataFrame:
    """Add a `contradiction` flag to reviews with a `sentiment` from any classifier."""
    return classified_reviews.withColumn(
        "contradiction", contradicts_score("sentiment", "score")
    )


def compute_contradiction_kpis(flagged_reviews: DataFrame) -> DataFrame:
    """Compute the review count, average rating, and contradiction count and percentage for each app."""
    return (
        filter_has_app_id(flagged_reviews)
        .groupBy("app_id")
        .agg(
            F.count("reviewId").alias("num_reviews"),
            F.avg("score").alias("avg_rating"),
            F.count_if("contradiction").alias("contradiction_count"),
            percent(F.count_if("contradiction"), F.count("*")).alias(
                "contradiction_rate"
            ),
        )
    )


def get_contradictory_reviews(flagged_reviews: DataFrame) -> DataFrame:
    """Return the contradictory reviews with the columns needed for manual inspection."""
    return flagged_reviews.filter("contradiction").select(
        "line_no", "app_id", "userName", "score", "sentiment", "content"
    )


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return the manual labels that have a valid sentiment, as `line_no` and `labelled`."""
    return labels.filter(F.col("sentiment").isin(*SENTIMENTS)).select(
        "line_no", F.col("sentiment").alias("labelled")
    )


def compute_confusion_matrix(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute all nine cells of the sentiment confusion matrix, with recall and precision."""
    cells = list(product(SENTIMENTS, SENTIMENTS))
    counts = predictions.join(get_valid_labels(labels), "line_no").agg(
        *(
            F.count_if(
                (F.col("labelled") == label) & (F.col("sentiment") == predicted)
            ).alias(f"{label}_{predicted}")
            for label, predicted in cells
        )
    )
    label_totals = {
        label: sum_columns(F.col(f"{label}_{predicted}") for predicted in SENTIMENTS)
        for label in SENTIMENTS
    }
    predicted_totals = {
        predicted: sum_columns(F.col(f"{label}_{predicted}") for label in SENTIMENTS)
        for predicted in SENTIMENTS
    }
    rows = [
        F.struct(
            F.lit(label).alias("labelled"),
            F.lit(predicted).alias("predicted"),
            F.col(f"{label}_{predicted}").alias("reviews"),
            F.try_divide(f"{label}_{predicted}", label_totals[label]).alias(
                "share_of_labelled"
            ),
            F.try_divide(f"{label}_{predicted}", predicted_totals[predicted]).alias(
                "share_of_predicted"
            ),
        )
        for label, predicted in cells
    ]
    return counts.select(F.inline(F.array(*rows)))
