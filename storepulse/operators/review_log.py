"""Common transformations of the raw review log, used by most analyses. Chain them with `DataFrame.transform`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import ratings
from storepulse.functions.times import iso_timestamp
from storepulse.operators.columns import with_pushdown_barrier
from storepulse.operators.dedupe import keep_first

# Display names shared by many different users.
ANONYMOUS_NAMES = ("", "Anonymous")


def with_review_time(reviews: DataFrame) -> DataFrame:
    """Add the review timestamp as `review_at`, or null if it cannot be parsed."""
    return reviews.withColumn("review_at", iso_timestamp("at"))


def filter_valid_time(reviews: DataFrame) -> DataFrame:
    """Keep rows with a parseable timestamp and add it as `review_at`."""
    return with_pushdown_barrier(reviews, review_at=iso_timestamp("at")).filter(
        F.col("review_at").isNotNull()
    )


def filter_valid_score(reviews: DataFrame) -> DataFrame:
    """Keep rows whose score is a valid star rating."""
    return reviews.filter(ratings.is_valid("score"))


def filter_has_app_id(reviews: DataFrame) -> DataFrame:
    """Keep rows with a non-null `app_id`, whether or not the app is in the catalog."""
    return reviews.filter(F.col("app_id").isNotNull())


def filter_identified_users(reviews: DataFrame) -> DataFrame:
    """Keep rows whose user name is neither missing nor anonymous."""
    return reviews.filter(~F.col("userName").isin(*ANONYMOUS_NAMES))


def get_latest_versions(reviews: DataFrame) -> DataFrame:
    """Return the latest record of each review by `line_no`, so that edits and redeliveries count once."""
    return keep_first(
        reviews.filter(F.col("reviewId").isNotNull()), ["reviewId"], [F.desc("line_no")]
    )
