"""Parsing, validation and schema profiling of raw JSON Lines data.

The input is one row per line: `line_no`, `file_name` and `line`. Lines are parsed to Spark's variant type,
which, unlike a struct, distinguishes absent keys from null values and quoted numbers from unquoted ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.text import WHITESPACE, is_blank, trimmed
from storepulse.operators.columns import with_pushdown_barrier
from storepulse.operators.joins import lookup
from storepulse.scratch import materialize

SENTINEL_FIELD = "_seal"

# Captures the text up to the next number outside a string (group 1) and the number itself (group 2).
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d.eE+-]++)'

_VARIANT_TYPE_NAMES = {
    "ARRAY": "array",
    "BIGINT": "long",
    "BOOLEAN": "boolean",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "OBJECT": "object",
    "STRING": "string",
}


def wrap_with_sentinel(line: Column) -> Column:
    """Wrap the line in a JSON array, followed by a sentinel object containing the line's hash.

    The parser stops after one value and ignores trailing content. The sentinel detects this: it is the array's
    second element only if the line was exactly one complete value.
    """
    return F.concat(
        F.lit("["),
        line,
        F.lit(f',{{"{SENTINEL_FIELD}":'),
        F.xxhash64(line).cast("string"),
        F.lit("}]"),
    )


def is_single_object(line: Column, parsed_sentinel: Column) -> Column:
    """Return whether a line is exactly one JSON object, given `SENTINEL_FIELD` of its wrapper's second element."""
    return F.ltrim(line, F.lit(WHITESPACE)).startswith("{") & (
        parsed_sentinel == F.xxhash64(line)
    )


def raise_malformed_error(line: Column) -> Column:
    """Return an expression that fails the job with an error quoting the line."""
    return F.raise_error(
        F.concat(F.lit("Malformed line, not exactly one JSON object: "), line)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a `blank` flag and the parsed `record`, which is null unless the line is exactly one JSON object."""
    text = F.col("_text")
    is_valid_record = is_single_object(
        text, F.try_variant_get("_sealed", f"$[1].{SENTINEL_FIELD}", "bigint")
    )
    has_outer_braces = F.col("line").startswith("{") & F.col("line").endswith("}")
    return (
        lines.withColumn(
            "_text", F.when(has_outer_braces, F.col("line")).otherwise(trimmed("line"))
        )
        .withColumn("_sealed", F.try_parse_json(wrap_with_sentinel(text)))
        .withColumns(
            {
                "blank": text == "",
                "record": F.when(
                    is_valid_record, F.variant_get("_sealed", "$[0]", "variant")
                ),
            }
        )
        .drop("_text", "_sealed")
    )


def parse_lines_strict(lines: DataFrame) -> DataFrame:
    """Add the parsed `record`, failing the job on any line that is not exactly one JSON object."""
    return with_pushdown_barrier(
        parse_lines(lines),
        record=F.coalesce("record", raise_malformed_error(F.col("line"))),
    )


def field_value(key: str) -> Column:
    """Return a top-level field of `record` as a variant; null only if the key is absent."""
    return F.variant_get("record", f"$.{key}", "variant")


def field_text(key: str) -> Column:
    """Return a top-level field of `record` as a string; null if it is null or absent."""
    return F.variant_get("record", f"$.{key}", "string")


def field_has_type(key: str, variant_type: str) -> Column:
    """Return whether a top-level field of `record` has the given type, such as STRING or BOOLEAN."""
    return F.schema_of_variant(field_value(key)) == variant_type


def field_as_written(key: str) -> Column:
    """Like `field_text`, but preserve the original format of unquoted numbers, such as `1.10` or `1e3`.

    Parsing normalizes numbers, so for these values the line is reparsed with all numbers quoted.
    """
    text = field_text(key)
    is_number = F.left(text, F.lit(1)).isin(*"-0123456789I") & ~field_has_type(
        key, "STRING"
    )
    quoted = F.parse_json(
        F.regexp_replace(trimmed("line"), _NEXT_NUMBER_PATTERN, '$1"$2"')
    )
    return F.when(is_number, F.variant_get(quoted, f"$.{key}", "string")).otherwise(
        text
    )


def file_has(key: str) -> Column:
    """Return whether any record in the line's file has the key. Lines must be joined to an audit of that key."""
    return F.col(f"has_{key}")


def _is_malformed() -> Column:
    return ~F.col("blank") & F.col("record").isNull()


def audit_files(
    lines: DataFrame, keys: Sequence[str] = (), file: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Summarize each file: line counts by category, whether it is `loadable`, and which `keys` its records use."""
    return (
        parse_lines(lines)
        .groupBy(*file)
        .agg(
            F.count("*").alias("total_lines"),
            F.count_if("blank").alias("blank_lines"),
            F.count("record").alias("records"),
            F.count_if(_is_malformed()).alias("malformed_lines"),
            F.min(F.when(_is_malformed(), F.col("line_no"))).alias("first_bad_line"),
            *(
                F.bool_or(field_value(key).isNotNull()).alias(f"has_{key}")
                for key in keys
            ),
        )
        .withColumn("loadable", F.col("malformed_lines") == 0)
    )


def find_unloadable_files(
    audit: DataFrame, file: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Return the audited files that have malformed lines, with the count and the first bad line number."""
    return audit.filter(~F.col("loadable")).select(
        *file, "malformed_lines", "first_bad_line"
    )


def malformed_lines(
    lines: DataFrame, unloadable: DataFrame, file: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Return the raw lines that are neither blank nor a valid record. Only the `unloadable` files are parsed."""
    candidate_lines = lookup(lines, unloadable, list(file), "left_semi")
    return parse_lines(candidate_lines).filter(_is_malformed()).select(*lines.columns)


def parse_loadable_records(lines: DataFrame, unloadable: DataFrame) -> DataFrame:
    """Parse the records of all files except the `unloadable` ones."""
    return parse_lines(
        lookup(lines.filter(~is_blank("line")), unloadable, "file_name", "left_anti")
    )


def _infer_value_type() -> Column:
    variant_type = F.schema_of_variant("value")
    # Integers beyond 64 bits are stored as DECIMAL or DOUBLE; only the raw text distinguishes them from floats.
    overflows_long = variant_type.startswith("D") & (
        F.abs(F.try_variant_get("value", "$", "double")) >= float(2**63)
    )
    raw_text = F.from_json(trimmed("line"), "map<string, string>")[F.col("field")]
    return F.when(overflows_long & raw_text.rlike(r"\A-?\d+\z"), "BIGINT").otherwise(
        variant_type
    )


def _normalize_variant_type(type_column: str) -> Column:
    matches = (
        F.when(F.col(type_column).startswith(prefix), name)
        for prefix, name in _VARIANT_TYPE_NAMES.items()
    )
    return F.coalesce(*matches)


def describe_fields(lines: DataFrame, by: str) -> DataFrame:
    """Profile each top-level field per `by` group: present, absent and null counts, and data types."""
    entries = parse_lines(lines).select(
        by,
        "line",
        F.col("record").isNotNull().alias("is_record"),
        F.posexplode_outer(F.col("record").cast("map<string, variant>")).alias(
            "position", "field", "value"
        ),
    )
    is_first_entry = F.col("is_record") & (F.coalesce("position", F.lit(0)) == 0)
    type_counts = materialize(
        entries.groupBy(by, "field", _infer_value_type().alias("type")).agg(
            F.count("*").alias("values"), F.count_if(is_first_entry).alias("records")
        )
    ).withColumn("kind", _normalize_variant_type("type"))
    field_stats = (
        type_counts.filter(F.col("field").isNotNull())
        .groupBy(by, "field")
        .agg(
            F.sum("values").alias("present"),
            F.sum(F.when(F.col("kind").isNull(), F.col("values")).otherwise(0)).alias(
                "null_values"
            ),
            F.array_join(F.sort_array(F.collect_set("kind")), ",").alias("kinds"),
        )
    )
    types = F.col("kinds")
    inferred_type = (
        F.when(types == "double,long", "double")
        .when(types.contains(",") | (types == ""), "string")
        .otherwise(types)
    )
    return lookup(
        field_stats, type_counts.groupBy(by).agg(F.sum("records").alias("records")), by
    ).select(
        by,
        "field",
        "present",
        (F.col("records") - F.col("present")).alias("absent"),
        "null_values",
        "kinds",
        inferred_type.alias("inferred_type"),
    )


def detect_schema_drift(lines: DataFrame, by: str) -> DataFrame:
    """Return each file's missing and unexpected fields.

    A field is expected if most files in the same `by` group have it. Files without records are excluded.
    """
    keys = F.map_keys(F.col("record").cast("map<string, variant>"))
    # Append a null field to every record as a marker that its file contains records.
    keys_with_marker = F.array_append(keys, F.lit(None).cast("string"))
    file_fields = materialize(
        parse_lines(lines)
        .select(by, "file_name", F.explode(keys_with_marker).alias("field"))
        .distinct()
    )
    files = file_fields.filter(F.col("field").isNull()).drop("field")
    file_fields = file_fields.filter(F.col("field").isNotNull())

    file_counts = files.groupBy(by).agg(F.count("*").alias("files"))
    coverage = lookup(file_fields.groupBy(by, "field").count(), file_counts, by).select(
        by, "field", (F.col("count") / F.col("files")).alias("share_of_files")
    )
    is_expected = F.col("share_of_files") > 0.5
    missing = lookup(files, coverage.filter(is_expected), by, "inner").join(
        file_fields, file_fields.columns, "left_anti"
    )
    extra = lookup(file_fields, coverage.filter(~is_expected), [by, "field"], "inner")
    drift = F.when(is_expected, "missing_field").otherwise("extra_field").alias("drift")
    return missing.unionByName(extra).select(
        by, "file_name", "field", drift, "share_of_files"
    )
