"""Sessionize each app's complaints into bursts that can be updated incrementally.

A burst has the columns `app_id`, `first_at`, `last_at`, `complaints` and `thumbs_up`.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.numbers import zero_if_null
from storepulse.functions.times import period_index


def aggregate_partial_bursts(complaints: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate complaints into one partial burst per app and time bucket of length `gap`.

    Complaints in the same bucket always belong to the same burst. Aggregating them first prevents a spike of
    complaints about one app from skewing the window in `merge_bursts`.
    """
    return (
        complaints.groupBy("app_id", period_index("review_at", gap).alias("period"))
        .agg(
            F.min("review_at").alias("first_at"),
            F.max("review_at").alias("last_at"),
            F.count("*").alias("complaints"),
            zero_if_null(F.sum("thumbsUpCount")).alias("thumbs_up"),
        )
        .drop("period")
    )


def merge_bursts(new: DataFrame, existing: DataFrame, gap: timedelta) -> DataFrame:
    """Merge `new` bursts into `existing` ones and return those that were created, extended or combined.

    Existing bursts merged into an earlier one are returned with `absorbed` set. Unchanged bursts are omitted.
    """
    combined = new.withColumn("is_new", F.lit(True)).unionByName(
        existing.withColumn("is_new", F.lit(False))
    )
    app_window = Window.partitionBy("app_id").orderBy("first_at", "is_new")
    previous_end = F.max("last_at").over(
        app_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    burst_start = F.max(F.when(F.col("opens"), F.col("first_at"))).over(app_window)
    burst_window = Window.partitionBy("app_id", "opened_at")
    return (
        combined.withColumn(
            "opens", previous_end.isNull() | (F.col("first_at") > previous_end + gap)
        )
        .withColumn("opened_at", burst_start)
        .select(
            "app_id",
            "first_at",
            F.max("last_at").over(burst_window).alias("last_at"),
            F.sum("complaints").over(burst_window).alias("complaints"),
            F.sum("thumbs_up").over(burst_window).alias("thumbs_up"),
            (~F.col("is_new") & (F.col("first_at") > F.col("opened_at"))).alias(
                "absorbed"
            ),
            F.bool_or("is_new").over(burst_window).alias("has_changed"),
            "opens",
        )
        .filter(F.col("has_changed") & (F.col("opens") | F.col("absorbed")))
        .drop("has_changed", "opens")
    )
