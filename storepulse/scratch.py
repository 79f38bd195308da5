"""Materialize intermediate results in shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from storepulse.folders import get_file_system

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="storepulse-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory under the scratch root. It is deleted when the Spark application exits."""
    path = f"{get_scratch_root(spark)}/storepulse-{uuid.uuid4().hex}"
    fs, hadoop_path = get_file_system(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in a scratch directory and return a DataFrame that reads them back.

    This truncates the lineage like a checkpoint. Downstream queries also benefit from column pruning and
    accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark)
    rows.write.parquet(f"{scratch_dir}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")
    _materialized_paths[materialized_df] = scratch_dir
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and return the result with aggregate metrics observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


def release(materialized_df: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by `materialize`. It must not be read afterwards."""
    fs, hadoop_path = get_file_system(
        materialized_df.sparkSession, _materialized_paths.pop(materialized_df)
    )
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across multiple writes, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
