"""Tests for KeyedTable, which stores the results of incremental and streaming jobs."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from storepulse import folders
from storepulse.operators.joins import prefilter_with_bloom
from storepulse.sources.keyed_table import PARTITION_COLUMN, KeyedTable
from tests.comparing import assert_rows
from tests.running import get_final_plan
from tests.tables import make_df

SCHEMA = "id string, value int"


@pytest.fixture
def table(spark, output_dir):
    return KeyedTable(spark, output_dir, SCHEMA, ["id"], compact_after=3)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, list(values))


def test_new_table_is_empty(table):
    assert not table.exists()
    assert_rows(table.read(), [])
    assert table.obsolete_folders() == []


def test_upsert_replaces_all_rows_with_matching_keys(table, rows):
    table.append(rows(("a", 1), ("a", 2), ("b", 1), (None, 1)))
    table.upsert(rows(("a", 3), ("c", 3), ("c", 3), (None, 3)))
    assert_rows(table.read(), [("a", 3), ("b", 1), ("c", 3), ("c", 3), (None, 3)])


def test_deleted_key_can_be_reinserted(table, rows):
    table.upsert(rows(("a", 1), ("b", None), ("c", 0)), remove=F.col("value") == 0)
    table.upsert(rows(("a", 0)), remove=F.col("value") == 0)
    assert_rows(table.read(), [("b", None)])
    table.upsert(rows(("a", 5)))
    assert_rows(table.read(), [("a", 5), ("b", None)])


def test_insert_only_upsert_avoids_join_on_read(table, rows):
    table.replace(rows(("a", 1)))
    table.upsert(rows(("b", 2)), is_new=F.col("id") != "a")
    assert "Join" not in get_final_plan(table.read())
    table.upsert(rows(("a", 3), ("c", 3)), is_new=F.col("id") != "a")
    assert_rows(table.read(), [("a", 3), ("b", 2), ("c", 3)])


def test_replace_with_empty_dataframe_clears_table(table, rows):
    table.replace(rows(("a", 1)))
    table.replace(rows())
    assert_rows(table.read(), [])


def test_compaction_retains_latest_batch_for_replay(table, rows):
    table.append(rows(("a", 1)), batch=0)
    table.compact()
    assert table.obsolete_folders() == []


def test_batch_replay_is_idempotent(table, rows):
    table.append(rows(("a", 1)), batch=0)
    assert_rows(table.append(rows(("a", 2)), batch=0), [("a", 1)])
    assert_rows(table.read(), [("a", 1)])


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows(("a", 1)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(
            rows(("b", 1), ("c", 0))
            .repartition(2)
            .withColumn("value", 1 / F.col("value"))
        )
    assert_rows(table.read(), [("a", 1)])
    table.upsert(rows(("d", 4)))
    assert_rows(table.read(), [("a", 1), ("d", 4)])


def test_upsert_preserves_existing_files_and_snapshots(table, rows, output_dir):
    table.replace(rows(("a", 1), ("b", 1)))
    snapshot_df = table.read()
    file_mtimes = {
        file: file.stat().st_mtime_ns for file in Path(output_dir).rglob("part-*")
    }
    table.upsert(snapshot_df.filter("id = 'a'").withColumn("value", F.lit(2)))
    assert_rows(snapshot_df, [("a", 1), ("b", 1)])
    assert file_mtimes and file_mtimes == {
        file: file.stat().st_mtime_ns for file in file_mtimes
    }


def test_compaction_preserves_rows_and_makes_older_folders_obsolete(table, rows):
    for batch_id in range(5):
        table.upsert(
            rows(("latest", batch_id), (f"own {batch_id}", batch_id)), batch_id
        )
    assert_rows(
        table.read(),
        [("latest", 4), *((f"own {batch_id}", batch_id) for batch_id in range(5))],
    )
    obsolete_folders = [Path(folder).name for folder in table.obsolete_folders()]
    assert len(obsolete_folders) == 3
    assert not [
        file
        for file in table.read().inputFiles()
        if set(Path(file).parts) & set(obsolete_folders)
    ]


def test_commits_read_and_listed_stay_bounded_over_many_batches(
    spark, table, rows, output_dir, monkeypatch
):
    listings = []
    original_matching = folders.matching
    expected = {}
    monkeypatch.setattr(
        folders,
        "matching",
        lambda *args: listings.append(matches := original_matching(*args)) or matches,
    )
    table.compact_after = 5
    for batch_id in range(40):
        if batch_id % 8 == 7:
            table.upsert(
                rows((str(batch_id - 1), -1), (str(batch_id - 7), batch_id)),
                batch_id,
                remove=F.col("value") < 0,
            )
            expected[str(batch_id - 7)] = batch_id
            del expected[str(batch_id - 1)]
        else:
            table.append(rows((str(batch_id), batch_id)), batch_id)
            expected[str(batch_id)] = batch_id
        assert (
            len(
                {
                    re.search(r"commit-\d+", file)[0]
                    for file in table.read().inputFiles()
                }
            )
            <= 5
        )
    assert max(map(len, listings)) <= 4
    assert len(list(Path(output_dir).glob("*/_change=whole"))) <= 3
    assert_rows(
        KeyedTable(spark, output_dir, SCHEMA, ["id"]).read(), list(expected.items())
    )


def test_matching_returns_current_rows_for_requested_keys_only(table, rows):
    table.append(rows(("a", 1), ("b", 1), ("c", 1), (None, 1)))
    table.upsert(rows(("a", 2), ("b", 0)), remove=F.col("value") == 0)
    assert_rows(
        table.matching(rows(("a", 9), ("a", 9), ("b", 9), (None, 9), ("z", 9))),
        [("a", 2), (None, 1)],
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives_and_no_shuffle(
    spark, as_if_large
):
    source_df = spark.range(1_000_000)
    keys_df = spark.range(0, 1_000_000, 10)
    filtered_df = prefilter_with_bloom(source_df, keys_df)
    assert (
        filtered_df.filter("id % 10 = 0").count() == 100_000
        and filtered_df.count() < 101_000
    )
    assert "Exchange hashpartitioning(id" not in get_final_plan(
        filtered_df.filter("id < 10")
    )


def test_read_prunes_partitions_and_excludes_rows_moved_to_another_partition(
    spark, rows, output_dir
):
    table = KeyedTable(spark, output_dir, SCHEMA, ["id"], partition=F.col("value"))
    table.append(rows(("a", 1), ("b", 1), ("c", None)))
    table.upsert(rows(("b", 12)))
    table.append(rows())
    partition_df = table.read(F.col(PARTITION_COLUMN) == 1)
    assert re.search(
        rf"PartitionFilters: \[[^]]*{PARTITION_COLUMN}", get_final_plan(partition_df)
    )
    assert_rows(partition_df, [("a", 1)])
    assert_rows(table.read(), [("a", 1), ("b", 12), ("c", None)])
    assert table.last_partition() == 12
