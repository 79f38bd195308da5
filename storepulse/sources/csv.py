"""Read and write RFC 4180 CSV files with a header row, quotes escaped by doubling, and multiline fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse.functions.text import NULL_TOKENS, is_blank
from storepulse.functions.times import iso_text
from storepulse.operators.columns import (
    quoted_col,
    null_out_non_finite,
    null_out_tokens,
)
from storepulse.operators.dedupe import keep_first
from storepulse.sources.csv_files import MalformedFileError, read_csv_files
from storepulse.sources.lines import read_lines

_DIALECT = {"header": "true", "escape": '"'}

_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    "enforceSchema": "false",
    # A sentinel absent from real text (a Unicode noncharacter) distinguishes `""` from an unquoted empty field.
    "nullValue": "\uffff\uffff",
    # Defaults to the NUL character, which the parser would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}

WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Multiline CSV files are not splittable across tasks, so cap their size.
    "maxRecordsPerFile": "1000000",
}


def write_csv(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a directory of CSV files using the given save mode. Timestamps are UTC with a `+00:00` offset."""
    formatted_timestamps = {
        name: F.concat(iso_text(quoted_col(name), " "), F.lit("+00:00"))
        for name, dtype in rows.dtypes
        if dtype == "timestamp"
    }
    rows.withColumns(formatted_timestamps).write.options(**WRITE_OPTIONS).csv(
        path, mode=mode
    )


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read back the output of `write_csv` losslessly. The files are trusted, so use `read_csv` for external data."""
    return spark.read.options(**_READ_OPTIONS).csv(path, schema=schema)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Read CSV files that share a header. Fail on a header mismatch, invalid quoting or a record with extra fields.

    Without a schema, all columns are strings. With a schema, values that cannot be cast become null.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    csv_files = read_csv_files(spark, path).require_sound()
    headers = csv_files.headers()
    expected_header = schema.names if schema else next(iter(headers), [])
    if mismatched_headers := [
        header for header in headers if header != expected_header
    ]:
        raise MalformedFileError(
            f"A file in {path} has the header {mismatched_headers[0]}, not {expected_header}."
        )
    rows = csv_files.table(expected_header)
    rows = null_out_tokens(rows, rows.columns, null_tokens) if null_tokens else rows
    cast_columns = {
        field.name: quoted_col(field.name).try_cast(field.dataType)
        for field in schema or ()
    }
    return null_out_non_finite(rows.withColumns(cast_columns))


def read_csv_lines(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Return the raw lines of CSV files with one record per line, after validating and removing their headers."""
    lines = read_lines(spark, path)
    headers = keep_first(lines.filter(~is_blank("line")), ["file_name"])
    mismatch = headers.filter(F.translate("line", '"', "") != ",".join(columns)).first()
    if mismatch:
        raise ValueError(
            f"{mismatch.file_name} starts with {mismatch.line!r}, not with {list(columns)}."
        )
    return lines.join(headers.select("line_no"), "line_no", "left_anti")
