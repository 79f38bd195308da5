"""Helpers for building small input feeds and reading job output."""

import csv
import json
import os
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storepulse.operators.strict import DRIFTED_COLUMN_MAPPING
from storepulse.schemas import REVIEW_COLUMNS
from storepulse.sources import feeds

SCHEMAS = {
    **{
        feed.name: feed.schema
        for feed in (feeds.APPS, feeds.REVIEWS, feeds.PAGES, feeds.CRAWLS, feeds.LABELS)
    },
    **{feed.name: feed.schema for feed in (feeds.APP_FILES, feeds.REVIEW_FILES)},
    "catalog_update_lines": "line_no bigint, line string",
    "review_batches": "line_no bigint, file_name string, "
    + ", ".join(f"{name} string" for name in REVIEW_COLUMNS),
    "drifted_reviews": ", ".join(f"{name} string" for name in DRIFTED_COLUMN_MAPPING),
}

_DEFAULTS = {"landed_at": datetime(2025, 1, 1), "file_name": "only-file"}


def _make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def _make_feed_table(
    feed_name: str, rows: list[dict], first_line_no: int = 1
) -> pa.Table:
    return _make_arrow_table(
        SCHEMAS[feed_name],
        [
            {**_DEFAULTS, "line_no": n, **row}
            for n, row in enumerate(rows, first_line_no)
        ],
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from the given rows. Naive timestamps are treated as UTC."""
    columns = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _make_arrow_table(
            schema, [dict(zip(columns, row, strict=True)) for row in rows]
        )
    )


def make_feed_df(spark: SparkSession, feed_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the feed's schema. Rows are numbered in order; omitted fields with no default are null."""
    return spark.createDataFrame(_make_feed_table(feed_name, rows))


def write_feeds(input_dir: str | Path, **rows_by_feed: list[dict]) -> str:
    """Append one Parquet file to each named feed, with line numbers and an mtime that follow its existing files."""
    for feed_name, rows in rows_by_feed.items():
        table_dir = Path(input_dir, f"{feed_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        existing_row_counts = [
            pq.read_metadata(file).num_rows for file in table_dir.iterdir()
        ]
        file = table_dir / f"part-{len(existing_row_counts):03d}.parquet"
        pq.write_table(
            _make_feed_table(feed_name, rows, sum(existing_row_counts) + 1), file
        )
        mtime = datetime(2026, 1, 1).timestamp() + len(existing_row_counts)
        os.utime(file, (mtime, mtime))
    return str(input_dir)


def write_file(directory: str | Path, relative_path: str, text: str) -> str:
    """Write a text file without newline translation and return its parent directory."""
    file = Path(directory, relative_path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(text.encode())
    return str(file.parent)


def get_latest_version_dir(output_dir: str, table: str) -> Path:
    """Return the directory of the table's latest version."""
    return max(Path(output_dir, table).glob("version-*"))


def read_data_files_text(directory: str | Path) -> str:
    """Return the concatenated text of all part files in a directory."""
    return "".join(
        file.read_bytes().decode() for file in sorted(Path(directory).glob("part-*"))
    )


def read_csv_records(directory: str | Path) -> list[dict]:
    """Read the CSV part files in a directory using a parser independent of Spark."""
    records = []
    for file in sorted(Path(directory).glob("part-*.csv")):
        with file.open(newline="", encoding="utf-8") as csv_file:
            records.extend(csv.DictReader(csv_file, strict=True))
    return records


def read_published_csv(output_dir: str, table: str) -> list[dict]:
    """Read the latest version of a table published as CSV."""
    return read_csv_records(get_latest_version_dir(output_dir, table))


def read_published_parquet(output_dir: str, table: str) -> pa.Table:
    """Read the latest version of a table published as Parquet."""
    return pq.read_table(get_latest_version_dir(output_dir, table))


def read_latest_report(output_dir: str, job: str) -> dict:
    """Read the metrics report from the job's latest run."""
    return json.loads(
        (
            get_latest_version_dir(output_dir, f"reports/{job}") / "report.json"
        ).read_text("utf-8")
    )
