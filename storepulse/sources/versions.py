"""Atomic table replacement using versioned directories.

A table's directory contains numbered versions, and the highest committed one is current. A new version is
written alongside the previous one and committed with a marker file, so a failed write leaves the table
unchanged and in-flight readers keep access to their files.
"""

from collections.abc import Callable

from pyspark.sql import SparkSession

from storepulse import folders

_PREFIX, _DIGITS = "version-", 6
_VERSION_GLOB = _PREFIX + "[0-9]" * _DIGITS

# Batch writes create `_SUCCESS` on completion. Streams create `_spark_metadata` at startup and log committed files there.
_FINISHED = "_SUCCESS"
_STREAM_LOG = "_spark_metadata"


def _list_versions(spark: SparkSession, table_path: str) -> list[str]:
    return [
        path.rpartition("/")[2]
        for path in folders.matching(spark, f"{table_path}/{_VERSION_GLOB}")
    ]


def get_current_version(spark: SparkSession, table_path: str) -> str | None:
    """Return the directory name of the latest committed version, or None if there is none."""
    markers = folders.matching(
        spark, f"{table_path}/{_VERSION_GLOB}/{{{_FINISHED},{_STREAM_LOG}}}"
    )
    return markers[-1].split("/")[-2] if markers else None


def get_next_version(spark: SparkSession, table_path: str) -> str:
    """Return the next version name, skipping past any uncommitted versions left by failed jobs."""
    max_version = max(
        (int(name.removeprefix(_PREFIX)) for name in _list_versions(spark, table_path)),
        default=0,
    )
    return f"{_PREFIX}{max_version + 1:0{_DIGITS}d}"


def replace(
    spark: SparkSession, table_path: str, write_fn: Callable[[str], object]
) -> str:
    """Call `write_fn` with a new version directory, commit that version and return its path."""
    path = f"{table_path}/{get_next_version(spark, table_path)}"
    write_fn(path)
    if not folders.exists(spark, f"{path}/{_FINISHED}"):
        folders.write_text(spark, f"{path}/{_FINISHED}", "")
    return path


def obsolete_folders(spark: SparkSession, table_path: str) -> list[str]:
    """List version directories older than the current one, for retention cleanup."""
    current_version = get_current_version(spark, table_path)
    return [
        f"{table_path}/{name}"
        for name in _list_versions(spark, table_path)
        if current_version and name < current_version
    ]
