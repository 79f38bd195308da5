"""Lenient type casting of raw apps and reviews: invalid values become null and no rows are dropped."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.numbers import lenient_installs, to_count, to_number
from storepulse.operators.columns import (
    as_count,
    as_number,
    as_utc_time,
    existing_columns,
    add_missing_columns,
    with_pushdown_barrier,
)
from storepulse.operators.json_lines import (
    field_as_written,
    field_has_type,
    field_text,
    file_has,
)
from storepulse.schemas import CATALOG_COLUMNS, REVIEW_COLUMNS

# Source fields in priority order. The source is chosen per table or file, never per row,
# so that one column does not mix exact install counts with rounded ones.
ID_SOURCE_FIELDS = ("appId", "app_id")
INSTALL_SOURCE_FIELDS = ("realInstalls", "minInstalls", "installs")
APP_SOURCE_FIELDS = (*ID_SOURCE_FIELDS, *INSTALL_SOURCE_FIELDS, "price")


def apps_catalog(raw_apps: DataFrame) -> DataFrame:
    """Build the typed catalog with one install count and one price. `line_no` is preserved if present."""
    apps = add_missing_columns(raw_apps, [*CATALOG_COLUMNS, "free"])
    id_source = next(iter(existing_columns(raw_apps, ID_SOURCE_FIELDS)), "appId")
    install_source = existing_columns(apps, INSTALL_SOURCE_FIELDS)[0]
    is_label = (
        install_source == "installs" and dict(apps.dtypes)["installs"] == "string"
    )
    is_free = F.col("free").try_cast("boolean") & F.lit("price" in raw_apps.columns)
    return apps.select(
        *existing_columns(apps, ["line_no"]),
        F.col(id_source).cast("string").alias("appId"),
        F.col("title").cast("string"),
        F.col("developer").cast("string"),
        as_number(apps, "score").alias("score"),
        as_count(apps, "ratings").alias("ratings"),
        (
            lenient_installs("installs") if is_label else as_count(apps, install_source)
        ).alias("installs"),
        F.col("genre").cast("string"),
        F.when(is_free, 0.0).otherwise(as_number(apps, "price")).alias("price"),
    )


def _read_preferred_field(
    keys: Sequence[str], read_field: Callable[[str], Column]
) -> Column:
    preferred, *fallbacks = keys
    return F.when(file_has(preferred), read_field(preferred)).otherwise(
        _read_preferred_field(fallbacks, read_field) if fallbacks else None
    )


def build_apps_catalog_from_files(records: DataFrame) -> DataFrame:
    """Like `apps_catalog`, but process many JSON Lines files in one pass, choosing source fields per file.

    `records` must come from `json_lines.parse_loadable_records`, joined to a file audit of `APP_SOURCE_FIELDS`.
    """
    has_install_count = F.greatest(*map(file_has, INSTALL_SOURCE_FIELDS[:-1]))
    is_free = (
        file_has("price")
        & field_has_type("free", "BOOLEAN")
        & (field_text("free") == "true")
    )
    extracted = with_pushdown_barrier(
        records,
        appId=_read_preferred_field(ID_SOURCE_FIELDS, field_as_written),
        installs=_read_preferred_field(INSTALL_SOURCE_FIELDS, field_text),
        is_label=~has_install_count & field_has_type("installs", "STRING"),
        price=F.when(is_free, "0").otherwise(field_text("price")),
        **{name: field_as_written(name) for name in ("title", "developer", "genre")},
        **{name: field_text(name) for name in ("score", "ratings")},
    )
    numeric_columns = {
        "score": to_number("score"),
        "ratings": to_count("ratings"),
        "installs": F.when(F.col("is_label"), lenient_installs("installs")).otherwise(
            to_count("installs")
        ),
        "price": to_number("price"),
    }
    return extracted.withColumns(numeric_columns).select("line_no", *CATALOG_COLUMNS)


def build_apps_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Build the typed reviews with UTC timestamps. `line_no` is preserved if present."""
    reviews = add_missing_columns(raw_reviews, REVIEW_COLUMNS)
    typed_columns = {
        "score": as_number(reviews, "score"),
        "thumbsUpCount": as_count(reviews, "thumbsUpCount"),
        "at": as_utc_time(reviews, "at"),
    }
    return reviews.select(
        *existing_columns(reviews, ["line_no"]),
        *(
            typed_columns.get(name, F.col(name).cast("string")).alias(name)
            for name in REVIEW_COLUMNS
        ),
    )


def build_apps_reviews_from_files(records: DataFrame) -> DataFrame:
    """Apply `build_apps_reviews` to records from `json_lines.parse_loadable_records`."""
    fields_to_cast = ("score", "thumbsUpCount", "at")
    string_columns = (
        (field_text if name in fields_to_cast else field_as_written)(name).alias(name)
        for name in REVIEW_COLUMNS
    )
    return build_apps_reviews(
        records.select(*existing_columns(records, ["line_no"]), *string_columns)
    )
