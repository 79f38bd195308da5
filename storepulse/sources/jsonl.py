"""Read and write JSON Lines files (one UTF-8 object per line)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from storepulse.functions.numbers import finite_or_null
from storepulse.functions.text import is_blank
from storepulse.functions.times import iso_text
from storepulse.operators.columns import quoted_col
from storepulse.operators.json_lines import (
    SENTINEL_FIELD,
    is_single_object,
    raise_malformed_error,
    wrap_with_sentinel,
)

WRITE_OPTIONS = {"ignoreNullFields": "false"}

_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_records(lines: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse JSON records from a batch or streaming text source. Skip blank lines and fail on malformed ones.

    Spark's JSON reader would silently drop a second record concatenated on the same line, so each line must
    pass the same validation that `json_lines` uses to audit files.
    """
    record_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    line = F.col("value")
    array_schema = ArrayType(
        StructType(list(record_schema)).add(SENTINEL_FIELD, "long")
    )
    parsed_df = lines.filter(~is_blank(line)).withColumn(
        "elements",
        F.from_json(wrap_with_sentinel(line), array_schema, _STRICT_READ_OPTIONS),
    )
    validated_record = F.when(
        is_single_object(line, F.get("elements", 1)[SENTINEL_FIELD]),
        F.slice("elements", 1, 1),
    )
    return parsed_df.select(
        F.inline(validated_record.otherwise(raise_malformed_error(line)))
    ).drop(SENTINEL_FIELD)


def infer_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the schema in a separate pass over all records. Return an empty schema if there are no files."""
    return (
        spark.read.options(**_STRICT_READ_OPTIONS).json(path).schema
        if spark.read.text(path).inputFiles()
        else StructType()
    )


def read_jsonl(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read JSON Lines with strict parsing. If no schema is given, infer it in an extra pass."""
    return parse_records(
        spark.read.text(path), infer_schema(spark, path) if schema is None else schema
    )


def _to_json_safe_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return iso_text(value)
    if isinstance(data_type, (DoubleType, FloatType)):
        return finite_or_null(value)
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _to_json_safe_value(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return F.transform_values(
            value,
            lambda _, map_value: _to_json_safe_value(map_value, data_type.valueType),
        )
    if isinstance(data_type, StructType):
        fields = [
            _to_json_safe_value(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def sanitize_for_json(rows: DataFrame) -> DataFrame:
    """Recursively convert timestamps to ISO-8601 strings, and NaN and infinity to null, for JSON output."""
    return rows.select(
        *(
            _to_json_safe_value(quoted_col(field.name), field.dataType).alias(
                field.name
            )
            for field in rows.schema
        )
    )


def write_jsonl(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON Lines with the given save mode. Null fields are kept and non-ASCII text is not escaped."""
    sanitize_for_json(rows).write.options(**WRITE_OPTIONS).json(path, mode=mode)
