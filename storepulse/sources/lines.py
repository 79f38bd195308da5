"""Assign global line numbers across a directory of files, so a record's first occurrence is well defined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.columns import quoted_col
from storepulse.operators.joins import lookup
from storepulse.operators.ordering import with_running_total
from storepulse.scratch import materialize


def with_line_numbers(scan_df: DataFrame) -> DataFrame:
    """Prepend `line_no` and `file_name` columns to a file scan.

    `line_no` starts at 1 and continues across files in path order. Tasks may read file blocks in any order,
    so each record's position within its block is offset by the record count of all preceding blocks.
    """
    block_keys = ["_path", "_block_start"]
    indexed_df = materialize(
        scan_df.select(
            "*",
            F.col("_metadata.file_name").alias("_file_name"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block_start"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    block_stats = indexed_df.groupBy(*block_keys).agg(
        F.count("*").alias("_records"), F.max("_id").alias("_last_id")
    )
    block_stats = with_running_total(
        block_stats, block_keys, F.col("_records"), "_last_line"
    )
    return lookup(indexed_df, block_stats, block_keys, "inner").select(
        (F.col("_last_line") - (F.col("_last_id") - F.col("_id"))).alias("line_no"),
        F.col("_file_name").alias("file_name"),
        *(
            quoted_col(name)
            for name in scan_df.columns
            if name not in ("line_no", "file_name")
        ),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as `line_no`, `file_name` and `line`, including blank lines."""
    return with_line_numbers(spark.read.text(path)).withColumnRenamed("value", "line")
