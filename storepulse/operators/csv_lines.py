"""Parse CSV lines into fields, distinguishing malformed lines from those that only lack trailing fields.

Spark's CSV reader cannot do this: it treats too few and too many fields alike and silently repairs broken quoting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.text import is_blank
from storepulse.operators.columns import null_out_tokens, with_pushdown_barrier

BROKEN_QUOTING = "broken_quoting"
TOO_MANY_FIELDS = "too_many_fields"

# Matches an RFC 4180 field and its trailing comma. Possessive quantifiers keep matching linear in the line length.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'


def is_valid_record(line: Column) -> Column:
    """Return whether the line is a single CSV record with valid quoting."""
    return F.concat(line, F.lit(",")).rlike(rf"\A(?:{_FIELD_PATTERN})++\z")


def split_raw_fields(record: Column) -> Column:
    """Split a valid record into fields, preserving their quotes."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN))


def count_fields(record: Column) -> Column:
    """Count the fields in a valid record without splitting it."""
    stripped = F.when(
        record.contains('"'), F.regexp_replace(record, '"[^"]*+"', "")
    ).otherwise(record)
    return (
        F.octet_length(stripped) - F.octet_length(F.replace(stripped, F.lit(","))) + 1
    )


def unquoted(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from `split_raw_fields`."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def parse_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each non-blank line into `line_no`, `line`, `problem` (null unless malformed) and its fields.

    Missing trailing fields, null tokens and all fields of a malformed line are set to null.
    """
    fields = F.when(is_valid_record(F.col("line")), split_raw_fields(F.col("line")))
    parse_error = F.when(F.col("fields").isNull(), BROKEN_QUOTING).when(
        F.array_size("fields") > len(columns), TOO_MANY_FIELDS
    )
    values = [
        F.when(F.col("problem").isNull(), unquoted(F.get("fields", index))).alias(name)
        for index, name in enumerate(columns)
    ]
    parsed_lines = (
        with_pushdown_barrier(lines.filter(~is_blank("line")), fields=fields)
        .withColumn("problem", parse_error)
        .select("line_no", "line", "problem", *values)
    )
    return null_out_tokens(parsed_lines, columns)


def get_valid_records(parsed_lines: DataFrame) -> DataFrame:
    """Return the `line_no` and fields of each well-formed line."""
    return parsed_lines.filter(F.col("problem").isNull()).drop("line", "problem")


def rejected(parsed_lines: DataFrame) -> DataFrame:
    """Return the raw malformed lines, with the rejection reason in `problem`."""
    return parsed_lines.filter(F.col("problem").isNotNull()).select(
        "line_no", "problem", "line"
    )
