"""Read potentially malformed CSV files without silent data loss.

Spark's reader consumes everything after an unclosed quote, truncates extra fields, and cannot split multiline
files across tasks. This module instead reads files as lines, in blocks (file splits). A line starts inside a quoted
field if and only if an odd number of quotes precede it, which can be derived from one count per block. Each line is
validated for both cases as it is materialized, so a file can be validated without rescanning its text.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.folders import get_file_system
from storepulse.functions.numbers import zero_if_null
from storepulse.functions.text import is_blank
from storepulse.operators.columns import with_pushdown_barrier
from storepulse.operators.csv_lines import (
    BROKEN_QUOTING,
    TOO_MANY_FIELDS,
    count_fields,
    is_valid_record,
    split_raw_fields,
    unquoted,
)
from storepulse.operators.joins import lookup
from storepulse.operators.ordering import with_running_total
from storepulse.scratch import materialize, release

MAX_DISTINCT_HEADERS = 100

_FILE_COUNT_THRESHOLD = 10_000
_BLOCK_KEYS = ["file_name", "block"]
# Quote parity splits a block's lines into two groups. Earlier blocks determine which starts inside quoted fields.
_GROUP_KEYS = [*_BLOCK_KEYS, "odd_before"]


class MalformedFileError(ValueError):
    """Raised when a file cannot be loaded without losing or corrupting records."""


class CsvFiles(NamedTuple):
    """File metadata and parsed records for a directory of CSV files.

    `files` has each file's `file_name`, `header` and, if it is malformed, `problem`. `records` has the `line_no`,
    `file_name`, `header` and `fields` of every record in the valid files, numbered in path order.
    """

    files: DataFrame
    records: DataFrame

    def malformed(self) -> DataFrame:
        """Return the `file_name` and `problem` of each file with invalid quoting or a record with extra fields."""
        return self.files.filter(F.isnotnull("problem")).select("file_name", "problem")

    def require_sound(self) -> "CsvFiles":
        """Raise MalformedFileError for the first malformed file, or return self if all files are valid."""
        if malformed_file := self.malformed().orderBy("file_name").first():
            raise MalformedFileError(
                f"Malformed CSV file {malformed_file.file_name}: {malformed_file.problem}."
            )
        return self

    def headers(self) -> list[list[str]]:
        """Return the distinct headers of the valid files."""
        header_rows = (
            self.files.filter(F.isnull("problem"))
            .select("header")
            .dropna()
            .distinct()
            .take(MAX_DISTINCT_HEADERS + 1)
        )
        if len(header_rows) > MAX_DISTINCT_HEADERS:
            raise MalformedFileError(
                f"The files have over {MAX_DISTINCT_HEADERS} different headers; do they have any?"
            )
        return sorted(row.header for row in header_rows)

    def layouts(self, column_mapping: Mapping[str, str]) -> list[list[list[str]]]:
        """Group the headers that have the same columns in the same order after renaming with `column_mapping`."""
        groups = defaultdict(list)
        for header in self.headers():
            groups[tuple(column_mapping.get(name, name) for name in header)].append(
                header
            )
        return list(groups.values())

    def table(
        self,
        header: Sequence[str],
        lineage_columns: Sequence[str] = (),
        header_aliases: Sequence[Sequence[str]] = (),
    ) -> DataFrame:
        """Return the records with `header` as string columns, preceded by `lineage_columns` (`line_no`, `file_name`).

        Unquoted empty fields and missing trailing fields become null. `header_aliases` lists alternative headers
        for the same columns; their records are read in the same scan.
        """
        value_columns = (
            unquoted(F.nullif(F.get("fields", index), F.lit(""))).alias(name)
            for index, name in enumerate(header)
            if name not in lineage_columns
        )
        matches_header = F.col("header").isin(
            [F.lit(list(names)) for names in (header, *header_aliases)]
        )
        return self.records.filter(matches_header).select(
            *lineage_columns, *value_columns
        )


def read_csv_files(
    spark: SparkSession, source_dir: str, paths: Sequence[str] | None = None
) -> CsvFiles:
    """Read and validate all CSV files under `source_dir`, or only those in `paths`. Blank lines are skipped."""
    validated_lines = materialize(
        _validate_lines(_with_quote_parity(scan_lines(spark, source_dir, paths)))
    )
    groups = materialize(_validate_groups(validated_lines))
    lines = _number_records(validated_lines, groups)

    # Only multiline records and header candidates are regrouped and materialized again; other records skip this.
    is_single_line = ~F.col("starts_quoted") & ~F.col("ends_quoted")
    is_header_candidate = F.col("place") == F.col("first_filled")
    single_line_records = lines.filter(
        is_single_line & ~is_header_candidate & ~F.col("blank")
    )
    # Keep only the header of a file with invalid quoting, since one of its records could span the entire file.
    is_first_line = (F.col("block") == 0) & (F.col("place") == 1)
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "place", "line")))
    assembled_records = materialize(
        lines.filter(
            F.when(
                F.col("broken"), is_single_line & is_header_candidate & is_first_line
            ).otherwise(~is_single_line | is_header_candidate)
        )
        .groupBy("file_name", "line_no")
        .agg(F.array_join(sorted_lines["line"], "\n").alias("line"))
    )
    files = materialize(_describe_files(groups, assembled_records))
    release(groups)

    all_records = single_line_records.select(*assembled_records.columns).union(
        assembled_records
    )
    valid_records = lookup(
        all_records, files.filter(F.isnull("problem")), "file_name", "inner"
    )
    data_records = valid_records.filter(F.col("line_no") > F.col("header_line"))
    return CsvFiles(
        files.select("file_name", "header", "problem"),
        with_pushdown_barrier(
            data_records, fields=split_raw_fields(F.col("line"))
        ).select("line_no", "file_name", "header", "fields"),
    )


def scan_lines(
    spark: SparkSession,
    source_dir: str,
    paths: Sequence[str] | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Read each LF-delimited `line` with its `file_name` relative to `source_dir` and sort keys `block` and `place`.

    If `names` is given, files whose `file_name` is not listed are pruned without being opened.
    """
    fs, hadoop_path = get_file_system(spark, source_dir)
    depth = len(re.split("/+", fs.makeQualified(hadoop_path).toString()))
    path_parts = F.split("_metadata.file_path", "/+")
    relative_parts = F.slice(
        path_parts, F.least(F.lit(depth + 1), F.size(path_parts)), F.size(path_parts)
    )
    file_name = F.url_decode(
        F.replace(F.array_join(relative_parts, "/"), F.lit("+"), F.lit("%2B"))
    )
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths or [source_dir]
    ]
    text_df = spark.read.text(escaped_paths, lineSep="\n", recursiveFileLookup=True)
    if names is not None:
        text_df = text_df.filter(file_name.isin(list(names)))
    return text_df.select(
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )


def copy_files(
    spark: SparkSession, source_dir: str, files: DataFrame, target_dir: str
) -> None:
    """Copy the files listed in `files` line by line to `target_dir`, partitioned by `file_name`.

    Other files are pruned from the scan, unless there are too many names for an `isin` filter.
    """
    names = [file.file_name for file in files.take(_FILE_COUNT_THRESHOLD + 1)]
    if len(names) <= _FILE_COUNT_THRESHOLD:
        lines = scan_lines(spark, source_dir, names=names)
    else:
        lines = lookup(scan_lines(spark, source_dir), files, "file_name", "left_semi")
    lines.orderBy(*_BLOCK_KEYS, "place").select("file_name", "line").write.partitionBy(
        "file_name"
    ).text(target_dir)


def _with_quote_parity(lines: DataFrame) -> DataFrame:
    """Add, per block, the quote parity before and after each line and a running count of odd-parity line starts."""
    block_window = (
        Window.partitionBy(*_BLOCK_KEYS)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    quote_count = F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"')))
    return (
        lines.withColumn("odd_after", F.sum(quote_count).over(block_window) % 2 == 1)
        .withColumn("odd_before", F.col("odd_after") != (quote_count % 2 == 1))
        .withColumns(
            {
                "odd_starts": F.count_if("odd_before").over(block_window),
                "place": F.count("*").over(block_window),
            }
        )
    )


def _strip_trailing_cr(ends_quoted: Column) -> Column:
    """Strip a trailing carriage return from `line`, unless it is inside a quoted field."""
    line = F.col("line")
    return F.when(
        line.endswith("\r") & ~ends_quoted, F.left(line, F.length(line) - 1)
    ).otherwise(line)


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Flag whether each line is `blank`, `can_begin` a record or `can_continue` one, and add its field count as `width`."""
    has_odd_quotes = F.col("odd_before") != F.col("odd_after")
    has_quotes = F.col("line").contains('"')
    as_record_start = F.concat_ws(
        "", _strip_trailing_cr(has_odd_quotes), F.when(has_odd_quotes, '"')
    )
    as_continuation = F.concat_ws(
        "",
        F.lit('"'),
        _strip_trailing_cr(~has_odd_quotes),
        F.when(~has_odd_quotes, '"'),
    )
    # Only quotes and commas matter, so collapse each run of other characters to one letter before regex matching.
    masked_line = F.when(
        has_quotes, F.regexp_replace(as_record_start, '[^",]+', "x")
    ).otherwise(as_record_start)
    checks = {
        "blank": is_blank("outline"),
        "can_begin": ~has_quotes | is_valid_record(F.col("outline")),
        "can_continue": ~has_quotes | is_valid_record(as_continuation),
        "width": count_fields(F.col("outline")),
    }
    return lines.withColumn("outline", masked_line).withColumns(checks).drop("outline")


def _validate_groups(validated_lines: DataFrame) -> DataFrame:
    """Return each parity group's `starts_quoted`, line count (`lines`) and first non-blank position (`first_filled`).

    Each row also has its file's invalid-quoting flag (`broken`) and maximum field count per line (`widest_line`).
    """
    groups = validated_lines.groupBy(*_GROUP_KEYS).agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("odd_before") != F.col("odd_after")).alias("flips"),
        F.min(F.when(~F.col("blank"), F.col("place"))).alias("first_filled"),
        F.bool_and("can_begin").alias("can_begin"),
        F.bool_and("can_continue").alias("can_continue"),
        F.max("width").alias("width"),
    )
    file_window = Window.partitionBy("file_name")
    prior_parity_flips = F.sum("flips").over(
        file_window.orderBy("block").rangeBetween(Window.unboundedPreceding, -1)
    )
    starts_quoted = F.col("starts_quoted")
    is_valid = F.when(starts_quoted, F.col("can_continue")).otherwise(
        F.col("can_begin")
    )
    return groups.withColumn(
        "starts_quoted",
        F.col("odd_before") != (zero_if_null(prior_parity_flips) % 2 == 1),
    ).select(
        *_GROUP_KEYS,
        "starts_quoted",
        "lines",
        "first_filled",
        (
            F.bool_or(~is_valid).over(file_window)
            | (F.sum("flips").over(file_window) % 2 == 1)
        ).alias("broken"),
        F.max(F.when(~starts_quoted, F.col("width")))
        .over(file_window)
        .alias("widest_line"),
    )


def _number_records(validated_lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the record number (`line_no`), parity group metadata and an `ends_quoted` flag to each line."""
    starts_quoted = F.col("starts_quoted")
    record_count = F.when(starts_quoted, 0).otherwise(F.col("lines"))
    # Sort the continuation group first, so both groups' offsets count only records from earlier blocks.
    groups = with_running_total(
        groups, [*_BLOCK_KEYS, starts_quoted.desc()], record_count, "sum"
    )
    groups = groups.select(
        *_GROUP_KEYS,
        starts_quoted,
        "first_filled",
        "broken",
        (F.col("sum") - record_count).alias("before"),
    )

    block_starts_quoted = F.col("odd_before") != starts_quoted
    record_no_in_block = F.when(block_starts_quoted, F.col("odd_starts")).otherwise(
        F.col("place") - F.col("odd_starts")
    )
    ends_quoted = F.col("odd_after") != block_starts_quoted
    return lookup(validated_lines, groups, _GROUP_KEYS, "inner").withColumns(
        {
            "line_no": F.col("before") + record_no_in_block,
            "ends_quoted": ends_quoted,
            "line": _strip_trailing_cr(ends_quoted),
        }
    )


def _describe_files(groups: DataFrame, assembled_records: DataFrame) -> DataFrame:
    """Return each file's `header`, `header_line` and `problem`.

    `assembled_records` contains all headers and multiline records.
    """
    file_stats = assembled_records.groupBy("file_name").agg(
        F.min("line_no").alias("header_line"),
        F.transform(split_raw_fields(F.min_by("line", "line_no")), unquoted).alias(
            "header"
        ),
        F.max(count_fields(F.col("line"))).alias("widest_joined"),
    )
    has_extra_fields = F.greatest("widest_line", "widest_joined") > F.size("header")
    problem = F.when(F.col("broken"), BROKEN_QUOTING).when(
        has_extra_fields, TOO_MANY_FIELDS
    )
    files = groups.filter((F.col("block") == 0) & ~F.col("odd_before")).join(
        file_stats, "file_name", "left"
    )
    return files.select("file_name", "header", "header_line", problem.alias("problem"))
