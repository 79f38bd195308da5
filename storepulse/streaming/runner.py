"""Exactly-once sinks and a runner for streaming queries that use the available-now trigger."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from storepulse.sources.keyed_table import BatchId, KeyedTable
from storepulse.sources.output import OutputStore

_POLL_SECONDS = 5


def _create_checkpointed_writer(
    stream: DataFrame, output: OutputStore, name: str
) -> DataStreamWriter:
    checkpoint = output.path(f"checkpoints/{name}")
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    )


def append_to_files(
    stream: DataFrame,
    output: OutputStore,
    name: str,
    file_format: str = "parquet",
    **options: str,
) -> DataStreamWriter:
    """Return a writer that appends to the table `name`. Spark readers see only files from committed batches."""
    return (
        _create_checkpointed_writer(stream, output, name)
        .format(file_format)
        .options(path=output.path(name), **options)
    )


def for_each_batch(
    stream: DataFrame,
    output: OutputStore,
    name: str,
    handler: Callable[[DataFrame, BatchId], object],
) -> DataStreamWriter:
    """Return a writer that calls `handler` with each micro-batch and a globally unique batch ID.

    A batch is replayed after a failure, so `handler` must pass the ID to the `KeyedTable` it writes to. The ID
    includes the checkpoint's query ID because a new checkpoint restarts batch numbering at 0.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{uuid.UUID(query_id).hex}_{batch_number}")

    return _create_checkpointed_writer(stream, output, name).foreachBatch(process_batch)


def upsert_changes(
    aggregates: DataFrame,
    output: OutputStore,
    table: KeyedTable,
    remove: Column | None = None,
) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch's updated streaming aggregates into `table`."""

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if table.has_batch(batch_id):
            # Spark commits aggregation state only when the batch is evaluated, so a replay must still evaluate it.
            batch_df.write.save(format="noop", mode="append")
        else:
            table.upsert(batch_df, batch_id, remove)

    return for_each_batch(aggregates, output, table.name, upsert_batch).outputMode(
        "update"
    )


def run_available_now(*writers: DataStreamWriter) -> list[dict]:
    """Run the streams concurrently until all available data is processed, and return each batch's progress."""
    queries: list[StreamingQuery] = []
    progress = {}
    try:
        for writer in writers:
            queries.append(writer.start())
        for query in queries:
            finished = False
            while not finished:
                finished = query.awaitTermination(_POLL_SECONDS)
                # Record progress on every poll because Spark retains it only for the most recent batches.
                progress.update(
                    {
                        (batch["id"], batch["batchId"]): batch
                        for batch in query.recentProgress
                    }
                )
    finally:
        for query in queries:
            query.stop()
    return list(progress.values())
