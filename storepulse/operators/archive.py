"""Incremental load detection and monthly statistics for the typed review archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.numbers import zero_if_null
from storepulse.functions.times import month_start
from storepulse.operators.joins import lookup, prefilter_with_bloom
from storepulse.scratch import materialize


def find_unarchived_rows(log: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the log rows whose `line_no` is not in the archive.

    Both sides are aggregated to one bitmask per block of 64 lines. This makes the set of missing lines small enough
    for Spark to broadcast, which avoids shuffling the log. If it is still too large, a bounded-size Bloom filter
    drops most blocks with no new lines before the shuffle.
    """
    line_no = F.col("line_no").cast("long")
    # Rows with a null line number go into a sentinel block and are never treated as archived.
    block = F.coalesce(F.shiftright(line_no, 6), F.lit(1 << 62)).alias("_block")
    bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        zero_if_null(line_no.bitwiseAND(63)).cast("int"),
    )
    log_masks = log.groupBy(block).agg(F.bit_or(bit).alias("_logged"))
    archive_masks = (
        archive.filter(line_no.isNotNull())
        .groupBy(block)
        .agg(F.bit_or(bit).alias("_stored"))
    )
    missing_mask = F.col("_logged").bitwiseAND(F.bitwise_not(zero_if_null("_stored")))
    blocks = log_masks.join(archive_masks, "_block", "left").select(
        "_block", missing_mask.alias("_lacking")
    )
    missing = materialize(blocks.filter(F.col("_lacking") != 0))

    pruned = prefilter_with_bloom(log.select("*", block), missing.select("_block"))
    return (
        lookup(pruned, missing, "_block", "inner")
        .filter(F.col("_lacking").bitwiseAND(bit) != 0)
        .select(log.columns)
    )


def describe_months(archive: DataFrame) -> DataFrame:
    """Return the size, line range and latest `run` per `review_at` month. Rows with no timestamp get a null month."""
    return archive.groupBy(month_start("review_at").alias("month")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("reviewId").alias("reviews"),
        zero_if_null(F.sum(F.length("content"))).alias("content_chars"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.max("run").alias("last_run"),
    )
