"""Publish a job's tables and run report to its output directory."""

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse import folders, scratch
from storepulse.session import configure
from storepulse.sources import versions
from storepulse.sources.csv import read_written_csv, write_csv
from storepulse.sources.jsonl import read_jsonl, write_jsonl
from storepulse.sources.keyed_table import KeyedTable

log = logging.getLogger("storepulse")


class MissingTableError(FileNotFoundError):
    """Raised when a required table has not been published by an upstream job."""


class OutputStore:
    """Named tables under one directory. Defaults to scratch storage that lasts as long as the Spark application.

    Each `write_*` method atomically replaces the named table (see `versions`) and returns a DataFrame over the
    written files, so downstream steps reuse the published data instead of recomputing it. Row counts are
    collected during the write and stored in `row_counts`.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = configure(spark)
        self.folder = output_dir or scratch.create_scratch_dir(spark)
        self.row_counts: dict[str, int] = {}

    def path(self, name: str) -> str:
        """Return the root directory for `name`, which contains all its versions."""
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table has been published."""
        return versions.get_current_version(self.spark, self.path(name)) is not None

    def location(self, name: str) -> str:
        """Return the directory of the table's latest published version."""
        version = versions.get_current_version(self.spark, self.path(name))
        if version is None:
            raise MissingTableError(
                f"{self.path(name)} has not been published; run the job that writes it."
            )
        return self.path(f"{name}/{version}")

    def replace(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Call `write_fn` with a new version directory, publish that version and return its path."""
        return versions.replace(self.spark, self.path(name), write_fn)

    def write_parquet(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a table as Parquet."""
        path = self._replace_table(
            name, df, lambda observed_df, path: observed_df.write.parquet(path)
        )
        return self.spark.read.schema(df.schema).parquet(path)

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a table as CSV files with a header."""
        return read_written_csv(
            self.spark, self._replace_table(name, df, write_csv), df.schema
        )

    def write_jsonl(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a table as JSON Lines."""
        return read_jsonl(
            self.spark, self._replace_table(name, df, write_jsonl), df.schema
        )

    def read_parquet(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a published Parquet table."""
        return self.spark.read.load(self.location(name), "parquet", schema)

    def read_csv(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a published CSV table, preserving every value exactly as written."""
        return read_written_csv(self.spark, self.location(name), schema)

    def keyed_table(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition: Column | None = None,
    ) -> KeyedTable:
        """Return a table that is upserted by key across runs instead of being overwritten."""
        return KeyedTable(self.spark, self.path(name), schema, keys, partition)

    def report(self, job: str, **metrics) -> None:
        """Log a run's metrics and publish them as `reports/<job>`."""
        report_json = json.dumps(
            {"job": job, **metrics}, ensure_ascii=False, default=str
        )
        log.info(report_json)
        self.replace(
            f"reports/{job}",
            lambda path: folders.write_text(
                self.spark, f"{path}/report.json", report_json
            ),
        )

    def read_reports(self, jobs: Sequence[str], metrics_schema: str) -> DataFrame:
        """Read each job's latest report, with a `job` column plus the columns in `metrics_schema`."""
        return self.spark.read.json(
            [self.location(f"reports/{job}") for job in jobs],
            f"job string, {metrics_schema}",
        )

    def _replace_table(
        self, name: str, df: DataFrame, write_fn: Callable[[DataFrame, str], None]
    ) -> str:
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        path = self.replace(name, lambda path: write_fn(observed_df, path))
        self.row_counts[name] = observation.get["rows"]
        return path
