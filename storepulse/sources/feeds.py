"""Feed definitions and readers for an input directory.

A feed named `x` is either a directory `x/` of raw files (JSON Lines or CSV) or their Parquet archive,
`x.parquet`. Both formats expose the same columns, so every job runs on either. If a landing job
published the directory, its current version is read.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from storepulse import folders, schemas
from storepulse.functions.text import is_blank
from storepulse.operators.columns import null_out_non_finite, widen_schema
from storepulse.session import configure
from storepulse.sources import csv, jsonl, versions
from storepulse.sources.csv_files import read_csv_files
from storepulse.sources.lines import with_line_numbers, read_lines


@dataclass(frozen=True)
class Feed(ABC):
    """A named input source. If no schema is given, it is inferred from the data."""

    name: str
    schema: StructType | str | None = None

    def exists(self, spark: SparkSession, input_dir: str) -> bool:
        """Return whether `input_dir` contains this feed, as raw files or as an archive."""
        return self.is_archived(spark, input_dir) or folders.exists(
            spark, f"{input_dir}/{self.name}"
        )

    def read(self, spark: SparkSession, input_dir: str) -> DataFrame:
        """Read the full feed, replacing NaN and infinity with null."""
        configure(spark)
        if self.is_archived(spark, input_dir):
            df = spark.read.load(
                f"{input_dir}/{self.name}.parquet", "parquet", self.schema
            )
        else:
            df = self._read_files(spark, self.file_folder(spark, input_dir))
        return null_out_non_finite(df)

    def is_archived(self, spark: SparkSession, input_dir: str) -> bool:
        """Return whether the feed has a Parquet archive, which takes precedence over raw files."""
        return folders.exists(spark, f"{input_dir}/{self.name}.parquet")

    def file_folder(self, spark: SparkSession, input_dir: str) -> str:
        """Return the directory containing the feed's raw files."""
        path = f"{input_dir}/{self.name}"
        if not folders.exists(spark, path):
            if self.is_archived(spark, input_dir):
                raise FileNotFoundError(
                    f"This job needs the files {path}/, not their archive."
                )
            raise FileNotFoundError(
                f"{input_dir} holds neither {self.name}/ nor {self.name}.parquet."
            )
        version = versions.get_current_version(spark, path)
        return f"{path}/{version}" if version else path

    @abstractmethod
    def _read_files(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the feed from a directory of raw files."""


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores new files with a timestamp more than a week older than the latest file's.
    reader = configure(spark).readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


class StreamableFeed(Feed):
    """A feed that can also be read incrementally as files arrive."""

    def stream(
        self, spark: SparkSession, input_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the feed, oldest files first. By default, each micro-batch includes all new files."""
        reader = _create_stream_reader(spark, files_per_batch)
        if self.is_archived(spark, input_dir):
            schema = self.schema or self.read(spark, input_dir).schema
            # A streaming source path must be a directory or a glob, and the archive may be a single file.
            df = reader.schema(schema).parquet(f"{input_dir}/{{{self.name}.parquet}}")
        else:
            df = self._stream_files(spark, reader, self.file_folder(spark, input_dir))
        return null_out_non_finite(df)

    @abstractmethod
    def _stream_files(
        self, spark: SparkSession, reader: DataStreamReader, path: str
    ) -> DataFrame:
        """Stream the feed from a directory of incoming raw files."""


def _drop_blank_lines(text_df: DataFrame) -> DataFrame:
    return text_df.filter(~is_blank("value")).select(F.col("value").alias("line"))


class JsonFeed(StreamableFeed):
    """A JSON Lines feed with a known schema.

    A missing `line_no` is derived from the record's position in the files, and a missing `landed_at` from the
    file modification time. A feed in which only some records have a `line_no` cannot be ordered and is rejected.
    Streams cannot assign line numbers, so streaming jobs that order by `line_no` require it in every record.
    """

    def with_all_fields(self, spark: SparkSession, input_dir: str) -> "JsonFeed":
        """Return a copy whose schema includes all undeclared fields in the current data, including nested ones."""
        if self.is_archived(spark, input_dir):
            inferred_schema = spark.read.parquet(
                f"{input_dir}/{self.name}.parquet", mergeSchema=True
            ).schema
        else:
            inferred_schema = jsonl.infer_schema(
                spark, self.file_folder(spark, input_dir)
            )
        return replace(
            self, schema=widen_schema(StructType.fromDDL(self.schema), inferred_schema)
        )

    def read_unparsed(self, spark: SparkSession, input_dir: str) -> DataFrame:
        """Read each non-blank raw `line` with its file `path`, plus `line_no` if the schema declares it."""
        lines = _drop_blank_lines(
            configure(spark).read.text(self.file_folder(spark, input_dir))
        )
        lines = lines.withColumn("path", F.col("_metadata.file_path"))
        if "line_no" in StructType.fromDDL(self.schema).names:
            lines = lines.withColumn(
                "line_no", F.get_json_object("line", "$.line_no").cast("bigint")
            )
        return self._numbered(lines)

    def stream_unparsed(
        self, spark: SparkSession, input_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream each non-blank raw `line` from the feed's files."""
        return _drop_blank_lines(
            _create_stream_reader(spark, files_per_batch).text(
                self.file_folder(spark, input_dir)
            )
        )

    def _read_files(self, spark: SparkSession, path: str) -> DataFrame:
        return self._numbered(
            self._with_landing_time(jsonl.read_jsonl(spark, path, self.schema))
        )

    def _numbered(self, scan_df: DataFrame) -> DataFrame:
        if "line_no" not in scan_df.columns:
            return scan_df
        total_count, numbered_count = scan_df.agg(
            F.count("*"), F.count("line_no")
        ).first()
        if 0 < numbered_count < total_count:
            raise ValueError(
                f"Only {numbered_count} of the {total_count} records of {self.name} have a line_no."
            )
        return (
            scan_df
            if numbered_count == total_count
            else with_line_numbers(scan_df).drop("file_name")
        )

    def _stream_files(
        self, spark: SparkSession, reader: DataStreamReader, path: str
    ) -> DataFrame:
        records = self._with_landing_time(
            jsonl.parse_records(reader.text(path), self.schema)
        )
        if "line_no" not in records.columns:
            return records
        missing_line_no_error = F.raise_error(
            f"This job needs a line_no in every record of {self.name}."
        )
        return records.withColumn(
            "line_no", F.coalesce("line_no", missing_line_no_error)
        )

    @staticmethod
    def _with_landing_time(scan_df: DataFrame) -> DataFrame:
        if "landed_at" not in scan_df.columns:
            return scan_df
        return scan_df.withColumn(
            "landed_at", F.coalesce("landed_at", "_metadata.file_modification_time")
        )


@dataclass(frozen=True)
class CsvFeed(StreamableFeed):
    """A CSV feed, read as string columns named by the header. An `ordered` feed adds `line_no` and `file_name`.

    Reading fails if a file is malformed. Validation requires the whole file, so streaming raw files yields only
    each file's `path`, to be passed to `read_csv_files`.
    """

    ordered: bool = False

    def read_by_header(self, spark: SparkSession, input_dir: str) -> list[DataFrame]:
        """Return one DataFrame per distinct header, or one empty reviews DataFrame if there are no files."""
        if self.is_archived(spark, input_dir):
            return [self.read(spark, input_dir)]
        return self._tables(configure(spark), self.file_folder(spark, input_dir))

    def _tables(self, spark: SparkSession, path: str) -> list[DataFrame]:
        validated_files = read_csv_files(spark, path).require_sound()
        lineage_columns = ["line_no", "file_name"] if self.ordered else []
        return [
            validated_files.table(header, lineage_columns)
            for header in validated_files.headers() or [schemas.REVIEW_COLUMNS]
        ]

    def _read_files(self, spark: SparkSession, path: str) -> DataFrame:
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            self._tables(spark, path),
        )

    def _stream_files(
        self, spark: SparkSession, reader: DataStreamReader, path: str
    ) -> DataFrame:
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        return reader.load(path, "binaryFile", schema, recursiveFileLookup=True).select(
            "path"
        )


@dataclass(frozen=True)
class LineFeed(Feed):
    """A feed of potentially malformed files, read as numbered lines. A CSV `header` is validated and dropped."""

    header: tuple[str, ...] = ()

    def _read_files(self, spark: SparkSession, path: str) -> DataFrame:
        return (
            csv.read_csv_lines(spark, path, self.header)
            if self.header
            else read_lines(spark, path)
        )


APPS = JsonFeed("raw_apps", schemas.RAW_APPS)
REVIEWS = JsonFeed("raw_reviews", f"line_no bigint, {schemas.RAW_REVIEWS}")
# The same review log without `line_no`, so order-independent jobs can skip numbering the raw files.
UNORDERED_REVIEWS = JsonFeed("raw_reviews", schemas.RAW_REVIEWS)
PAGES = JsonFeed("review_pages", schemas.REVIEW_PAGES)
CRAWLS = JsonFeed("app_crawls", schemas.APP_CRAWLS)
LABELS = JsonFeed("sentiment_labels", schemas.SENTIMENT_LABELS)
REVIEW_DELIVERY = CsvFeed("review_batches", ordered=True)
DRIFTED_DELIVERY = CsvFeed("drifted_reviews")
APP_FILES = LineFeed("app_json_lines", schemas.FILE_LINES)
REVIEW_FILES = LineFeed("review_json_lines", schemas.FILE_LINES)
CATALOG_UPDATE = LineFeed(
    "catalog_update_lines", schemas.FILE_LINES, header=schemas.CATALOG_COLUMNS
)
