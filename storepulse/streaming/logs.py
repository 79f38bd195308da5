"""Streaming jobs with append-only output tables."""

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions import ColumnOrName
from storepulse.functions.text import null_if_token
from storepulse.functions.times import period_index
from storepulse.operators import history, strict
from storepulse.operators.catalog import LISTING_COLUMNS
from storepulse.operators.columns import add_missing_columns
from storepulse.operators.dedupe import keep_first
from storepulse.operators.joins import join_within_interval
from storepulse.operators.review_log import (
    filter_valid_time,
    filter_has_app_id,
    filter_valid_score,
    with_review_time,
)
from storepulse.schemas import REVIEW_COLUMNS
from storepulse.scratch import cached
from storepulse.session import run_concurrently
from storepulse.sources import feeds
from storepulse.sources.csv_files import read_csv_files
from storepulse.sources.keyed_table import PARTITION_COLUMN, BatchId
from storepulse.sources.output import OutputStore
from storepulse.streaming.runner import run_available_now, for_each_batch


def stream_dedupe_reviews(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate the review stream, keeping the first occurrence even if duplicates arrive months later.

    The output table doubles as the record of seen IDs. Streaming `dropDuplicates` is unsuitable because it keeps
    an arbitrary row when duplicates share a micro-batch.
    """
    output = OutputStore(spark, output_dir)
    reviews = with_review_time(
        feeds.REVIEWS.stream(spark, input_dir, files_per_batch)
    ).select(
        "line_no", "reviewId", "app_id", "score", "content", "review_at", "landed_at"
    )
    table = output.keyed_table("first_copies", reviews.schema, ["reviewId"])

    def append_new_reviews(batch_df: DataFrame, batch_id: BatchId) -> None:
        seen_ids = table.matching(batch_df).select(F.col("reviewId").alias("seen_id"))
        is_seen = F.col("reviewId").eqNullSafe(F.col("seen_id"))
        table.append(
            keep_first(batch_df, ["reviewId"]).join(seen_ids, is_seen, "left_anti"),
            batch_id,
        )

    run_available_now(for_each_batch(reviews, output, table.name, append_new_reviews))
    return table.read()


def stream_clean_feeds(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate both CSV review feeds as files arrive, routing rows to a clean table or a quarantine table.

    A malformed file must not block the stream, so it is quarantined as a single row with its file name and the
    error as the outcome. A header with no known column mapping does fail the stream. Returns row counts across
    both tables by feed, app and outcome.
    """
    output = OutputStore(spark, output_dir)
    review_feeds = {"batch": feeds.REVIEW_DELIVERY, "drift": feeds.DRIFTED_DELIVERY}
    file_feeds = {
        name: feed
        for name, feed in review_feeds.items()
        if not feed.is_archived(spark, input_dir)
    }

    def with_feed_name(name: str, df: DataFrame) -> DataFrame:
        columns = ["path", "file_name", *REVIEW_COLUMNS]
        return add_missing_columns(df, columns).select(
            F.lit(name).alias("feed"), *columns
        )

    def read_feed_stream(name: str) -> DataFrame:
        stream = review_feeds[name].stream(spark, input_dir, files_per_batch)
        return with_feed_name(
            name,
            (
                stream
                if name in file_feeds
                else strict.standardize_columns(stream).drop("path")
            ),
        )

    combined_stream = read_feed_stream("batch").union(read_feed_stream("drift"))
    validated_stream = strict.validate_reviews(combined_stream.drop("path"))
    clean_table = output.keyed_table(
        "accepted_reviews", strict.get_accepted_rows(validated_stream).schema, []
    )
    quarantine_table = output.keyed_table(
        "quarantined_reviews", strict.get_rejected_rows(validated_stream).schema, []
    )

    def validate_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        dfs = [strict.validate_reviews(batch_df.filter(F.isnull("path")))]
        for name, feed in file_feeds.items():
            # Safe to collect: one row per new file, and Spark's file source already holds this list in memory.
            if paths := [
                row.path
                for row in batch_df.filter(F.col("feed") == name)
                .select("path")
                .collect()
            ]:
                files = read_csv_files(spark, feed.file_folder(spark, input_dir), paths)
                tables = (
                    strict.standardize_columns(files.table(header, ["file_name"]))
                    for header in files.headers()
                )
                dfs += [
                    strict.validate_reviews(with_feed_name(name, table))
                    for table in tables
                ]
                dfs.append(
                    files.malformed()
                    .toDF("file_name", "outcome")
                    .withColumn("feed", F.lit(name))
                )
        with cached(
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        ) as validated_df:
            clean_table.append(strict.get_accepted_rows(validated_df), batch_id)
            quarantine_table.append(strict.get_rejected_rows(validated_df), batch_id)

    run_available_now(
        for_each_batch(combined_stream, output, clean_table.name, validate_batch)
    )
    accepted = clean_table.read()
    rejected = quarantine_table.read()
    return (
        accepted.select(
            "feed", "app_id", F.lit(strict.ACCEPTED).alias("outcome"), "score"
        )
        .union(rejected.select("feed", null_if_token("app_id"), "outcome", F.lit(None)))
        .groupBy("feed", "app_id", "outcome")
        .agg(F.count("*").alias("row_count"), F.avg("score").alias("avg_rating"))
    )


def stream_app_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Log a change event whenever an incoming crawl has a new title, developer, category or price for an app.

    Crawls must arrive in event-time order. A crawl may be split across micro-batches at any point.
    """
    output = OutputStore(spark, output_dir)
    crawls = feeds.CRAWLS.stream(spark, input_dir, files_per_batch).select(
        "line_no", "crawled_at", "appId", *LISTING_COLUMNS
    )
    latest_crawls = output.keyed_table(
        "last_sightings", history.deduplicate_crawls(crawls).schema, ["app_id"]
    )
    events = output.keyed_table(
        "app_changes",
        history.detect_listing_changes(latest_crawls.read()).schema,
        ["app_id", "changed_at"],
    )

    def log_changes(batch_df: DataFrame, batch_id: BatchId) -> None:
        previous_crawls = latest_crawls.matching(batch_df.selectExpr("appId AS app_id"))
        new_crawls = (
            history.deduplicate_crawls(batch_df)
            .join(
                previous_crawls.select("app_id", F.col("crawled_at").alias("known_at")),
                "app_id",
                "left",
            )
            .filter(
                F.col("known_at").isNull() | (F.col("crawled_at") > F.col("known_at"))
            )
            .drop("known_at")
        )
        # Write events first so that, after a failure between the writes, the replay still sees the previous crawls.
        with cached(new_crawls) as cached_crawls:
            events.append(
                history.detect_listing_changes(
                    cached_crawls.unionByName(previous_crawls)
                ),
                batch_id,
            )
            latest_crawls.upsert(
                keep_first(cached_crawls, ["app_id"], [F.desc("crawled_at")]), batch_id
            )

    run_available_now(for_each_batch(crawls, output, events.name, log_changes))
    return events.read()


def stream_reviews_after_crawl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    days: int = 7,
) -> DataFrame:
    """Join each crawled store rating to the reviews written in the next `days` days, regardless of arrival order.

    A matching row may arrive arbitrarily late, so both sides are retained indefinitely. They are stored as Parquet
    because stream-stream join state could neither grow that large nor split a hot key.
    Both sides are partitioned by week, and each micro-batch reads only the partitions that may contain matches.
    """
    output = OutputStore(spark, output_dir)
    interval = timedelta(days=days)
    crawls = feeds.CRAWLS.stream(spark, input_dir, files_per_batch).selectExpr(
        "line_no AS crawl_line", "appId AS app_id", "crawled_at", "score AS store_score"
    )
    reviews = filter_valid_time(
        filter_valid_score(feeds.REVIEWS.stream(spark, input_dir, files_per_batch))
    ).selectExpr(
        "line_no AS review_line", "app_id", "review_at", "score AS review_score"
    )

    def join_reviews(crawls: DataFrame, reviews: DataFrame) -> DataFrame:
        joined_df = join_within_interval(
            reviews, "review_at", crawls, "crawled_at", interval, on="app_id"
        )
        return joined_df.select(
            "crawl_line",
            "review_line",
            "app_id",
            "crawled_at",
            "review_at",
            "store_score",
            "review_score",
        )

    def week_index(timestamp: ColumnOrName) -> Column:
        return period_index(timestamp, timedelta(weeks=1))

    def build_partition_filter(df: DataFrame, start: Column, end: Column) -> Column:
        """Build a filter for the weeks that overlap the rows' time ranges. The calendar bounds the collect size."""
        weeks = df.select(
            F.explode(F.sequence(week_index(start), week_index(end)))
        ).distinct()
        return F.col(PARTITION_COLUMN).isin([week for (week,) in weeks.collect()])

    crawl_schema = crawls.withColumn("batch", F.lit("")).schema
    seen_crawls = output.keyed_table(
        "seen_crawls", crawl_schema, ["crawl_line"], partition=week_index("crawled_at")
    )
    seen_reviews = output.keyed_table(
        "seen_reviews",
        reviews.schema,
        ["review_line"],
        partition=week_index("review_at"),
    )
    table = output.keyed_table(
        "reviews_after_crawl",
        join_reviews(crawls, reviews).schema,
        ["crawl_line", "review_line"],
    )

    def join_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        new_crawls, new_reviews = run_concurrently(
            spark,
            lambda: seen_crawls.append(
                batch_df.dropna(subset="crawl_line").withColumn(
                    "batch", F.lit(batch_id)
                ),
                batch_id,
            ),
            lambda: seen_reviews.append(
                batch_df.dropna(subset="review_line"), batch_id
            ),
        )
        crawled_at = F.col("crawled_at")
        review_at = F.col("review_at")
        candidate_reviews = seen_reviews.read(
            build_partition_filter(new_crawls, crawled_at, crawled_at + interval)
        )
        candidate_crawls = seen_crawls.read(
            build_partition_filter(new_reviews, review_at - interval, review_at)
        )
        previous_crawls = candidate_crawls.filter(F.col("batch") != batch_id)
        table.append(
            join_reviews(new_crawls, candidate_reviews).union(
                join_reviews(previous_crawls, new_reviews)
            ),
            batch_id,
        )

    combined_stream = filter_has_app_id(
        crawls.unionByName(reviews, allowMissingColumns=True)
    )
    run_available_now(for_each_batch(combined_stream, output, table.name, join_batch))
    return table.read()
