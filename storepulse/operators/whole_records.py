"""Land JSON records without a schema, preserving every source field."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.operators.dedupe import keep_first
from storepulse.operators.joins import lookup
from storepulse.operators.json_lines import field_has_type, field_text, parse_lines


def serialize_apps(apps: DataFrame) -> DataFrame:
    """Serialize each parsed app `record` to a JSON `line` that includes its `line_no`."""
    return apps.select(_to_json_with_overrides(line_no=F.col("line_no")))


def serialize_reviews(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Serialize reviews with their `line_no`, setting `app_name` to the title of the app's first record if non-empty."""
    title = F.nullif(_get_string_field("title"), F.lit(""))
    app_titles = apps.select(
        "line_no", _get_string_field("appId").alias("app_id"), title.alias("title")
    )
    first_titles = keep_first(app_titles.dropna(subset="app_id"), ["app_id"]).drop(
        "line_no"
    )
    enriched_reviews = lookup(
        reviews.withColumn("app_id", _get_string_field("app_id")),
        first_titles,
        "app_id",
    )
    return enriched_reviews.select(
        _to_json_with_overrides(line_no=F.col("line_no"), app_name=F.col("title"))
    )


def parse_landed_lines(lines: DataFrame) -> DataFrame:
    """Return each landed `line` as `record`, with its `line_no`, other top-level keys (`fields`) and three string fields."""
    return parse_lines(lines).select(
        field_text("line_no").cast("bigint").alias("line_no"),
        F.array_join(
            F.array_sort(F.array_remove(F.map_keys(_record_as_map()), "line_no")), ","
        ).alias("fields"),
        _get_string_field("app_name").alias("app_name"),
        _get_string_field("description").alias("description"),
        _get_string_field("reply.content").alias("reply_content"),
        F.col("line").alias("record"),
    )


def _record_as_map() -> Column:
    return F.col("record").cast("map<string, variant>")


def _get_string_field(path: str) -> Column:
    return F.when(field_has_type(path, "STRING"), field_text(path))


def _to_json_with_overrides(**overrides: Column) -> Column:
    """Serialize `record` to JSON, adding or replacing fields with the non-null `overrides`."""
    override_map = F.create_map(
        *(
            part
            for key, value in overrides.items()
            for part in (F.lit(key), value.cast("variant"))
        )
    )
    updated_fields = F.map_filter(override_map, lambda _, value: value.isNotNull())
    unchanged_fields = F.map_filter(
        _record_as_map(),
        lambda key, _: ~key.isin(*overrides) | ~F.map_contains_key(updated_fields, key),
    )
    return F.to_json(F.map_concat(updated_fields, unchanged_fields)).alias("line")
