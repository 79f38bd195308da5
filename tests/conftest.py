"""Shared fixtures for the Spark session and input directories."""

import os

import pytest

from storepulse.session import build_session
from tests.awkward_data import generate_edge_case_feeds
from tests.tables import write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Sample feeds with 10,000 reviews."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Sample feeds with 100,000 reviews."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Small edge-case feeds with many nulls, ties, duplicates and boundary values."""
    return write_feeds(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_feeds(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """An empty version of every feed."""
    feeds_dir = tmp_path_factory.mktemp("empty")
    (feeds_dir / "review_batches").mkdir()
    return write_feeds(
        feeds_dir, **{name: [] for name in generate_edge_case_feeds(seed=1)}
    )


@pytest.fixture
def input_dir(tmp_path):
    return str(tmp_path / "input")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def use_settings(spark):
    """Yield a function that overrides Spark session settings until the end of the test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(use_settings):
    """Disable automatic broadcast joins and partition coalescing so small tables are planned like large ones."""
    use_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def executed_plans(spark):
    """Return a function that runs a job and captures the final plan of every query it executes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    def capture_plans(job):
        spark.range(1).collect()
        baseline_id = get_last_execution_id()
        job().collect()
        exec_ids = range(baseline_id + 1, get_last_execution_id() + 1)
        return [
            status_store.planGraph(exec_id).makeDotFile(
                status_store.executionMetrics(exec_id)
            )
            for exec_id in exec_ids
        ]

    return capture_plans
