"""Keyword-based sentiment classification and detection of sentiment/rating mismatches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions import ColumnOrName, as_column, ratings
from storepulse.functions.numbers import sum_columns

POSITIVE, NEUTRAL, NEGATIVE = SENTIMENTS = ("positive", "neutral", "negative")


@dataclass(frozen=True)
class Lexicon:
    """Lowercase keywords that indicate positive or negative sentiment."""

    positive: Sequence[str]
    negative: Sequence[str]


# Manually curated keywords used to compute the published sentiment metrics.
DEFAULT_LEXICON = Lexicon(
    positive=(
        "great",
        "love",
        "excellent",
        "amazing",
        "fantastic",
        "good",
        "best",
        "perfect",
        "awesome",
        "nice",
        "clean",
    ),
    negative=(
        "bad",
        "worst",
        "terrible",
        "horrible",
        "crash",
        "broken",
        "useless",
        "bug",
        "slow",
        "expensive",
        "issue",
        "problem",
        "laggy",
        "drain",
        "stopped",
        "sync",
    ),
)


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase text for keyword matching, replacing null with an empty string."""
    return F.lower(F.coalesce(text, F.lit("")))


def keyword_hits(normalized_text: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Count the distinct keywords that occur as substrings of the text, including inside words."""
    text = as_column(normalized_text)
    return sum_columns(
        [
            F.lit(0),
            *(
                text.contains(keyword).cast("int")
                for keyword in dict.fromkeys(keywords)
            ),
        ]
    )


def dominant_sentiment(
    positive_hits: ColumnOrName, negative_hits: ColumnOrName
) -> Column:
    """Return the sentiment with more keyword hits, or neutral on a tie."""
    net_hits = as_column(positive_hits) - as_column(negative_hits)
    return (
        F.when(net_hits > 0, POSITIVE).when(net_hits < 0, NEGATIVE).otherwise(NEUTRAL)
    )


def contradicts_score(sentiment: ColumnOrName, score: ColumnOrName) -> Column:
    """Flag positive sentiment with a low score or negative sentiment with a high score. Never returns null."""
    contradicting_sentiment = F.when(ratings.is_low(score), POSITIVE).when(
        ratings.is_high(score), NEGATIVE
    )
    return F.coalesce(contradicting_sentiment == as_column(sentiment), F.lit(False))
