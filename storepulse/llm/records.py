"""Store token ids as length-delimited binary records, with a separate offset index for random access.

A record folder contains:

- `shard-NNNNNN.tfrecord`: one TFRecord per document, whose payload is its token ids as little-endian unsigned
  integers of 2 bytes, or 4 if the vocabulary requires it.
- `index/`: a Parquet table with each record's `doc_id`, `shard`, byte `offset`, `n_tokens`, `id_bytes` and
  `shard_start`, its token offset within the shard. It is committed last, so it marks the folder as complete.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse.folders import get_file_system, matching
from storepulse.llm.documents import shuffle_partitions, text_hash, text_or_empty
from storepulse.llm.framing import FRAME_OVERHEAD_BYTES, encode_records, decode_records
from storepulse.llm.tasks import (
    binary_array,
    sizes_to_offsets,
    slice_by_size,
    ship_library,
)
from storepulse.llm.tokens import ID_TYPE, broadcast_encoder
from storepulse.operators.joins import lookup
from storepulse.operators.ordering import with_running_total

_INDEX_SCHEMA = "doc_id long, shard long, offset long, n_tokens long, id_bytes long, shard_start long"


def write_records(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
) -> None:
    """Tokenize every document, append `end_id`, and write the records in ascending `doc_id` order.

    `folder` must be new or empty, and on a file system that both Spark and PyArrow can access. There is one shard per
    range of ids. It is renamed to its final path only once complete, so a retried task leaves no partial shard.

    Every row produces a record, including duplicates; an empty or null text produces only `end_id`. Null ids sort
    first, and rows that share an id are ordered by a hash of their text. Other columns are ignored.
    """
    spark = documents.sparkSession
    if matching(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty.")
    encoder = broadcast_encoder(spark, tokenizer_file, end_id)
    texts = documents.select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        text_hash().alias("text_hash"),
    )
    sorted_texts = texts.repartitionByRange("doc_id", "text_hash").sortWithinPartitions(
        "doc_id", "text_hash"
    )
    sorted_texts.mapInArrow(
        partial(_write_shard, _qualified_uri(spark, folder), encoder), _INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a record folder's index and add `start`, each record's token offset across all shards."""
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    shard_sizes = index.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_ends = with_running_total(shard_sizes, ["shard"], F.col("size"), "end")
    start = F.col("end") - F.col("size") + F.col("shard_start")
    return lookup(index, shard_ends, "shard").select(
        *index.columns, start.alias("start")
    )


def read_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Return all index entries with their `ids`, in stored order or shuffled deterministically by `shuffle_seed`."""
    index = read_index(spark, folder)
    sort_keys = [F.col("shard"), F.col("offset")]
    if shuffle_seed is not None:
        sort_keys.insert(0, F.xxhash64(F.lit(shuffle_seed), *sort_keys))
    # Set the partition count explicitly: Spark would size tasks by the index entries, not the records they point to.
    partitioned_index = index.repartitionByRange(shuffle_partitions(index), *sort_keys)
    return fetch_records(partitioned_index.sortWithinPartitions(*sort_keys), folder)


def fetch_records(entries: DataFrame, folder: str) -> DataFrame:
    """Add `ids`, as little-endian 32-bit integers, to any subset of index entries, preserving their order.

    Only those records are read. A length or checksum mismatch fails the job.
    """
    spark = entries.sparkSession
    entries = entries.drop("ids")
    ship_library(spark)
    schema = StructType(list(entries.schema)).add("ids", "binary")
    return entries.mapInArrow(
        partial(_fetch_batches, _qualified_uri(spark, folder)), schema
    )


def _qualified_uri(spark: SparkSession, folder: str) -> str:
    fs, path = get_file_system(spark, folder)
    return fs.makeQualified(path).toUri().toASCIIString()


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.tfrecord"


def _write_shard(
    uri: str, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(pc.binary_length(batch["text"]).to_numpy())
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    encoder = shared.value
    shard = TaskContext.get().partitionId()
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    temp_path = f"{folder}/.unfinished-{uuid.uuid4().hex}"
    ids_written = 0
    with fs.open_output_stream(temp_path) as file:
        for chunk in chain([first_chunk], chunks):
            ids, offsets = encoder.encode(chunk["text"])
            records = encode_records(
                binary_array(ids.astype(f"<u{encoder.id_bytes}"), offsets).to_pylist()
            )
            entries = {
                "doc_id": chunk["doc_id"],
                "shard": np.full(len(chunk), shard),
                "offset": file.tell() + sizes_to_offsets(list(map(len, records)))[:-1],
                "n_tokens": np.diff(offsets),
                "id_bytes": np.full(len(chunk), encoder.id_bytes),
                "shard_start": ids_written + offsets[:-1],
            }
            file.write(b"".join(records))
            ids_written += len(ids)
            yield pa.record_batch(entries)
    fs.move(temp_path, _shard_path(folder, shard))


def _fetch_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for batch in batches:
        shards, offsets, widths = (
            batch[name].to_numpy() for name in ("shard", "offset", "id_bytes")
        )
        sizes = batch["n_tokens"].to_numpy() * widths + FRAME_OVERHEAD_BYTES
        for row_slice in slice_by_size(sizes):
            payloads = decode_records(
                list(
                    _read_byte_ranges(
                        fs,
                        folder,
                        shards[row_slice],
                        offsets[row_slice],
                        sizes[row_slice],
                    )
                )
            )
            if None in payloads:
                corrupt_row = row_slice.start + payloads.index(None)
                raise OSError(
                    f"Corrupt record at byte {offsets[corrupt_row]} of {_shard_path(folder, shards[corrupt_row])}."
                )
            id_arrays = (
                np.frombuffer(payload, f"<u{width}")
                for payload, width in zip(payloads, widths[row_slice])
            )
            yield batch[row_slice].append_column(
                "ids", pa.array([ids.astype(ID_TYPE).tobytes() for ids in id_arrays])
            )


def _read_byte_ranges(
    fs: FileSystem,
    folder: str,
    shards: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
) -> Iterator[bytes]:
    """Yield the bytes of each range, coalescing contiguous ranges in a shard into a single read."""
    split_points = (
        np.flatnonzero(
            (shards[1:] != shards[:-1]) | (offsets[1:] != (offsets + sizes)[:-1])
        )
        + 1
    )
    for run in np.split(np.arange(len(sizes)), split_points):
        with fs.open_input_file(_shard_path(folder, shards[run[0]])) as file:
            data = file.read_at(sizes[run].sum(), offsets[run[0]])
        bounds = sizes_to_offsets(sizes[run]).tolist()
        yield from (data[begin:end] for begin, end in zip(bounds, bounds[1:]))
