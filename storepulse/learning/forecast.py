"""Weekly review volume forecasting with a trend that is robust to outliers such as outages and campaigns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.numbers import zero_if_null
from storepulse.functions.times import week_start
from storepulse.operators.catalog import with_category
from storepulse.operators.review_log import filter_valid_time

YEAR, HALF_YEAR = 52, 26


def _median_over_half_year(value_for_week: Callable[[Column], Column]) -> Column:
    sorted_values = F.sort_array(
        F.transform(F.sequence(F.lit(-HALF_YEAR), F.lit(-1)), value_for_week)
    )
    return (sorted_values[(HALF_YEAR - 1) // 2] + sorted_values[HALF_YEAR // 2]) / 2


def forecast_weekly_volume(
    reviews: DataFrame,
    apps: DataFrame,
    first_week: str,
    weeks: int = 8,
    damping: float = 0.9,
) -> DataFrame:
    """Forecast weekly review volume per category from the week containing `first_week`, using only earlier rows.

    The trend is the median growth over half a year, and the level is the median of the last half year after
    detrending. Each further week adds `damping` times the previous week's growth. For backtesting, `actual` is
    the week's observed review count and `baseline` is the weekly mean of the preceding year.
    """
    start = week_start(F.lit(first_week).cast("date"))
    # Week 0 is the forecast start. Weeks more than a year earlier share one index to bound the series size.
    week = F.greatest(
        F.floor(F.date_diff("review_at", start) / 7).cast("int"), F.lit(-YEAR - 1)
    )
    by_app = (
        filter_valid_time(reviews)
        .groupBy("app_id", week.alias("week"))
        .count()
        .filter(F.col("week") < weeks)
    )
    series = (
        with_category(by_app, apps)
        .groupBy("category_id", "week")
        .agg(F.sum("count").alias("reviews"))
        .groupBy("category_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", "reviews"))).alias(
                "series"
            )
        )
        .filter(F.array_min(F.map_keys("series")) < 0)
    )

    def get_volume(week: Column) -> Column:
        return zero_if_null(F.col("series")[week])

    last_year = F.sequence(F.lit(-YEAR), F.lit(-1))
    growth = F.lit(
        [
            float(sum(damping**step for step in range(1, horizon + 1)))
            for horizon in range(weeks)
        ]
    )
    slope = (
        _median_over_half_year(
            lambda week: get_volume(week) - get_volume(week - HALF_YEAR)
        )
        / HALF_YEAR
    )
    return (
        series.withColumn("slope", slope)
        .withColumn(
            "level",
            _median_over_half_year(
                lambda week: get_volume(week) - week * F.col("slope")
            ),
        )
        .select("*", F.posexplode(growth).alias("week", "growth"))
        .select(
            "category_id",
            F.date_add(start, F.col("week") * 7).alias("week_start"),
            get_volume(F.col("week")).alias("actual"),
            (
                F.aggregate(
                    last_year, F.lit(0.0), lambda acc, week: acc + get_volume(week)
                )
                / YEAR
            ).alias("baseline"),
            F.greatest(
                F.col("level") + F.col("slope") * F.col("growth"), F.lit(0.0)
            ).alias("forecast"),
        )
    )
