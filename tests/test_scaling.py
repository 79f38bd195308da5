"""Test cluster scalability: balanced partitions, pruned scans and shared scratch storage."""

import re
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from storepulse import scratch
from storepulse.jobs import JOBS
from storepulse.operators.dedupe import find_duplicate_rows, keep_first
from storepulse.operators.joins import lookup
from storepulse.operators.ordering import (
    with_row_number,
    with_running_total,
    with_previous_row,
)
from storepulse.operators.review_log import filter_valid_time
from storepulse.sources import feeds
from tests.comparing import assert_rows
from tests.running import get_final_plan
from tests.tables import make_df


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 60,000 rows, half of which have key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, 60_000, 1, 8).select(
        key.alias("key"), F.col("id").alias("line_no"), F.xxhash64("id").alias("value")
    )


def get_max_partition_size(df):
    return df.rdd.glom().map(len).max()


def test_lookup_allows_aqe_skew_join_optimization(skewed, as_if_large, use_settings):
    use_settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key_counts_df = skewed.groupBy("key").count()
    assert "skew=true" in get_final_plan(lookup(skewed, key_counts_df, "key"))
    assert "skew=true" in get_final_plan(find_duplicate_rows(skewed, ["key"]))
    assert "skew=true" not in get_final_plan(skewed.join(key_counts_df, "key", "left"))


def test_keep_first_partially_deduplicates_before_shuffle(skewed):
    after_shuffle, before_shuffle = get_final_plan(keep_first(skewed, ["key"])).split(
        "Exchange"
    )
    assert re.search("WindowGroupLimit.*Final", after_shuffle)
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)


def test_with_previous_row_splits_hot_key_across_partitions(skewed, as_if_large):
    result_df = with_previous_row(skewed, "key", ["line_no"], small_group=1000)
    expected = F.when(
        (F.col("key") == 0) & (F.col("line_no") > 0), F.col("line_no") - 2
    )
    assert (
        result_df.filter(F.col("previous.line_no").eqNullSafe(expected)).count()
        == 60_000
    )
    assert get_max_partition_size(result_df) < 20_000


@pytest.mark.parametrize("small_group", [1, 20, 1000])
def test_with_previous_row_is_independent_of_group_size_threshold(
    spark, as_if_large, small_group
):
    rng = Random(0)
    rows = [
        (rng.choice("aaaabcdefgh") * rng.choice([1, 1, 2]), rng.randrange(3), line)
        for line in range(300)
    ]
    sorted_rows = sorted(rows)
    expected = [
        (row[2], prev[2] if prev and prev[0] == row[0] else None)
        for prev, row in zip([None, *sorted_rows], sorted_rows)
    ]
    result_df = with_previous_row(
        make_df(spark, "key string, day int, line int", rows),
        "key",
        ["day", "line"],
        small_group,
    )
    assert_rows(
        result_df.select("line", F.col("previous.line").alias("before")), expected
    )


def test_with_previous_row_handles_too_many_large_groups_to_collect(spark, as_if_large):
    result_df = with_previous_row(
        spark.range(6000).withColumn("key", F.col("id") % 2000),
        "key",
        ["id"],
        small_group=1,
    )
    expected = F.when(F.col("id") >= 2000, F.col("id") - 2000)
    assert result_df.filter(F.col("previous.id").eqNullSafe(expected)).count() == 6000


def test_global_row_number_avoids_single_partition(skewed, as_if_large):
    numbered_df = with_row_number(skewed, [F.desc("line_no")], "place")
    assert (
        numbered_df.filter(F.col("place") + F.col("line_no") == 60_000).count()
        == 60_000
    )
    assert "SinglePartition" not in get_final_plan(numbered_df)


def test_running_totals_can_exceed_32_bits(spark, as_if_large):
    totals_df = with_running_total(spark.range(100), ["id"], F.lit(10**9), "total")
    assert_rows(totals_df, [(i, (i + 1) * 10**9) for i in range(100)])


def test_filter_valid_time_parses_timestamp_once(spark, sample_dir, use_settings):
    use_settings({"spark.sql.maxMetadataStringLength": "10000"})
    plan = get_final_plan(
        filter_valid_time(feeds.REVIEWS.read(spark, sample_dir))
        .filter("score = 5")
        .select("review_at")
    )
    assert plan.count("RLIKE") == 1
    assert "EqualTo(score,5)" in plan
    assert "ReadSchema: struct<score:bigint,at:string>" in plan


@pytest.mark.parametrize(
    "name",
    [
        "rolling_app_scores",
        "review_spike_days",
        "developer_scorecard",
        "reviews_as_of_history",
        "cleaning_audit",
    ],
)
def test_non_text_jobs_prune_content_column_and_avoid_python_udfs(
    spark, sample_dir, name
):
    plan = get_final_plan(JOBS[name](spark, sample_dir))
    assert "FileScan parquet" in plan
    assert not re.search("content|Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_intermediate_results_are_materialized_under_scratch_root(spark):
    materialized_df, metrics = scratch.materialize_with_metrics(
        spark.range(5), total=F.sum("id")
    )
    assert metrics == {"total": 10}
    assert all(
        urlparse(scratch.get_scratch_root(spark)).path in file
        for file in materialized_df.inputFiles()
    )


def make_stub_session(master, **settings):
    """Return a SparkSession stub, since the tests can only start a local session."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_session_requires_checkpoint_dir():
    assert (
        scratch.get_scratch_root(
            make_stub_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(make_stub_session("yarn"))


def test_local_session_creates_default_scratch_root():
    local_session = make_stub_session("local[2]")
    assert Path(scratch.get_scratch_root(local_session)).is_dir()
    assert scratch.get_scratch_root(local_session) == scratch.get_scratch_root(
        local_session
    )
