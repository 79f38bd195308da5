"""Schema normalization helpers for column names, missing values and types."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from storepulse.functions.numbers import (
    finite_or_null,
    to_count,
    to_number,
    truncate_to_long,
)
from storepulse.functions.text import NULL_TOKENS, null_if_token
from storepulse.functions.times import iso_timestamp

TIME_TYPES = (TimestampType, TimestampNTZType, DateType)


def quoted_col(name: str) -> Column:
    """Reference a column by its backtick-quoted name, since names from file headers may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def existing_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the column names in `names` that exist in `df`, in the given order."""
    return [name for name in names if name in df.columns]


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns and block predicate pushdown for downstream filters on them.

    The optimizer pushes a filter below a projection by inlining the column's expression, which is then
    re-evaluated for every reference. It cannot do this for generator output, so a single-row generator is used.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(
        *(quoted_col(name) for name in df.columns if name not in columns),
        F.inline(F.array(values)),
    )


def add_missing_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add a null string column for each of `names` that is missing from `df`."""
    return df.withColumns(
        {name: F.lit(None).cast("string") for name in names if name not in df.columns}
    )


def widen_schema(declared: DataType, actual: DataType) -> DataType:
    """Recursively extend the structs in `declared` by appending the fields that exist only in `actual`."""
    if isinstance(declared, ArrayType) and isinstance(actual, ArrayType):
        return ArrayType(widen_schema(declared.elementType, actual.elementType))
    if not (isinstance(declared, StructType) and isinstance(actual, StructType)):
        return declared
    extra = {field.name: field.dataType for field in actual}
    known = {
        field.name: widen_schema(field.dataType, extra.pop(field.name, field.dataType))
        for field in declared
    }
    return StructType(
        [StructField(name, dtype) for name, dtype in (known | extra).items()]
    )


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Fail fast with a `ValueError` listing any required columns that are missing from `df`."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"Missing columns {missing}; found {df.columns}.")


def rename_columns(df: DataFrame, name_mapping: Mapping[str, str]) -> DataFrame:
    """Rename the mapped columns that exist in `df`. Raise `ValueError` if the result has duplicate names."""
    names = [name_mapping.get(name, name) for name in df.columns]
    duplicates = [
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    ]
    if duplicates:
        raise ValueError(
            f"Renaming {df.columns} gives more than one column named {duplicates}."
        )
    return df.toDF(*names)


def null_out_tokens(
    df: DataFrame, names: Sequence[str], tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Replace CSV null tokens with null in the string columns listed in `names`."""
    string_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name in names
    ]
    literals = [F.lit(token) for token in tokens]
    return df.withColumns(
        {name: null_if_token(quoted_col(name), literals) for name in string_columns}
    )


def null_out_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every double column."""
    return df.withColumns(
        {
            name: finite_or_null(quoted_col(name))
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def as_number(df: DataFrame, name: str) -> Column:
    """Convert a column of any type to double. Non-numeric and non-finite values become null."""
    if isinstance(df.schema[name].dataType, NumericType):
        return finite_or_null(F.col(name).cast("double"))
    return to_number(F.col(name).cast("string"))


def as_count(df: DataFrame, name: str) -> Column:
    """Convert a column of any type to bigint, truncating fractions. Non-numeric values become null."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, IntegralType):
        return F.col(name).cast("bigint")
    if isinstance(dtype, NumericType):
        return truncate_to_long(name)
    return to_count(F.col(name).cast("string"))


def as_utc_time(df: DataFrame, name: str) -> Column:
    """Convert a date, timestamp or ISO-8601 string column to timestamp. Unparseable values become null."""
    if isinstance(df.schema[name].dataType, TIME_TYPES):
        return F.col(name).cast("timestamp")
    return iso_timestamp(F.col(name).cast("string"))
