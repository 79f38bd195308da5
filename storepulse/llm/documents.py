"""Helpers for reading documents and adding result columns while preserving their other columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.folders import get_file_system
from storepulse.operators.joins import lookup
from storepulse.session import configure

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the `documents` table from an input directory."""
    return configure(spark).read.parquet(f"{input_dir}/documents.parquet")


def repartition_across_cores(documents: DataFrame) -> DataFrame:
    """Repartition input read from a few small files, which would otherwise use only one core per file."""
    spark = documents.sparkSession
    files = documents.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < num_cores / 2:
        return documents
    statuses = [
        fs.getFileStatus(path)
        for fs, path in (get_file_system(spark, file) for file in files)
    ]
    all_files_small = all(
        status.getLen() <= status.getBlockSize() for status in statuses
    )
    return documents.repartition(num_cores) if all_files_small else documents


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_hash() -> Column:
    """Hash the text to distinguish rows that share a `doc_id`."""
    return F.xxhash64(text_or_empty())


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, preserving order."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]"), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses `lower`, which is equivalent to `translate` there and much faster."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, letters.upper(), letters)
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a top-level column."""
    struct_name = unused_column_name(df, "_fields")
    return _flatten_struct(df.withColumn(struct_name, struct_col), struct_name)


def join_lookup(df: DataFrame, lookup_df: DataFrame, **join_keys: Column) -> DataFrame:
    """Left join the non-key columns of `lookup_df`, which must have one row per key, onto `df`.

    `join_keys` maps each key column of `lookup_df` to an expression on `df`. The join is null-safe.
    """
    struct_name = unused_column_name(df, "_fields")
    key_aliases = {
        key: unused_column_name(df, f"_key_{i}") for i, key in enumerate(join_keys)
    }
    values = F.struct(
        *(column for column in lookup_df.columns if column not in join_keys)
    )
    packed_df = lookup_df.select(
        *(F.col(key).alias(key_aliases[key]) for key in join_keys),
        values.alias(struct_name),
    )
    joined_df = lookup(
        df,
        packed_df,
        [expr.eqNullSafe(F.col(key_aliases[key])) for key, expr in join_keys.items()],
    )
    return _flatten_struct(joined_df.drop(*key_aliases.values()), struct_name)


def apply_to_columns(
    df: DataFrame, columns: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` with only `columns` exposed, and return the original columns of `df`.

    The other columns are passed through in a temporary struct so that `transform` cannot overwrite them.
    """
    struct_name = unused_column_name(df, "_row")
    result_df = transform(
        df.select(*columns, F.struct("*").alias(struct_name)).withColumn(
            struct_name, _drop_fields(struct_name, columns)
        )
    )
    return result_df.select(
        *(
            name if name in columns else F.col(struct_name)[name].alias(name)
            for name in df.columns
        )
    )


def _drop_fields(struct_name: str, fields: Sequence[str]) -> Column:
    # Add a placeholder field because Spark does not allow dropping every field of a struct.
    return F.col(struct_name).withField(struct_name, F.lit(True)).dropFields(*fields)


def _flatten_struct(df: DataFrame, struct_name: str) -> DataFrame:
    return df.withColumns(
        {
            field: F.col(struct_name)[field]
            for field in df.schema[struct_name].dataType.names
        }
    ).drop(struct_name)
