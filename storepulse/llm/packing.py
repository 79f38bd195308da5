"""Pack tokenized documents into training windows using online sum-of-squares bin packing.

The algorithm (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006) counts the partially filled
windows at each fill level and places each chunk so as to minimize the sum of the squared counts. This keeps a few
windows open at every level, so most chunks can fill one exactly.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse.llm.documents import unused_column_name, text_or_empty
from storepulse.llm.tasks import (
    binary_array,
    enumerate_groups,
    sizes_to_offsets,
    slice_by_size,
    ship_library,
)
from storepulse.llm.tokens import ID_TYPE, broadcast_encoder

WINDOW = 1024
DOCUMENTS_PER_STREAM = 20_000
# At three to four bytes per token, this much text yields roughly DOCUMENTS_PER_STREAM full-length chunks.
BYTES_PER_STREAM = 64 << 20

_PIECES_SCHEMA = (
    "doc_id long, doc_hash long, start long, length long, doc_tokens long, ids binary"
)


class SumOfSquaresPacker:
    """Online bin packer that places one chunk at a time and tracks only partially filled windows."""

    def __init__(self, window: int):
        self.window = window
        self.opened = 0
        # Empty and full windows are not counted, so the first and last entries stay 0.
        self.levels = np.zeros(window + 1, np.int64)
        self._waiting: list[list[int]] = [[] for _ in range(window)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk of `length` tokens to a window, and return the window id and the chunk's offset in it."""
        if not 0 < length <= self.window:
            raise ValueError(
                f"A piece of {length} tokens does not fit a window of {self.window}."
            )
        level = self._best_level(length) if length < self.window else 0
        if level:
            window_id = self._waiting[level].pop()
            self.levels[level] -= 1
        else:
            window_id, self.opened = self.opened, self.opened + 1
        if level + length < self.window:
            self._waiting[level + length].append(window_id)
            self.levels[level + length] += 1
        return window_id, level

    def _best_level(self, length: int) -> int:
        """Return the fill level (0 for a new window) that minimizes the sum of squares. Ties go to the fullest."""
        max_level = self.window - length
        source_counts = self.levels[: max_level + 1]
        target_counts = self.levels[length:]
        cost_delta = np.where(
            source_counts > 0, (2 * target_counts + 1) - (2 * source_counts - 1), np.inf
        )
        cost_delta[0] = 2 * target_counts[0] + 1
        cost_delta[max_level] -= 1
        return max_level - int(cost_delta[::-1].argmin())


def chunk_documents(
    documents: DataFrame,
    window: int = WINDOW,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into chunks of `window` tokens plus a remainder.

    Returns `doc_id`, `doc_hash` (of id and text), `start` (the chunk's token offset in the document), `length`,
    `doc_tokens` and `ids`. Every row is treated as a document, even if its id is null or duplicated; empty or null text
    yields one chunk containing only `eos_id`. Other columns are ignored.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path, eos_id)
    df = documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return df.withColumn("doc_hash", F.xxhash64("doc_id", "text")).mapInArrow(
        partial(_chunk_batches, encoder, window), _PIECES_SCHEMA
    )


def required_stream_count(
    documents: DataFrame,
    documents_per_stream: int = DOCUMENTS_PER_STREAM,
    bytes_per_stream: int = BYTES_PER_STREAM,
) -> int:
    """Return the number of streams needed for the document count and total size. Longer streams need less padding."""
    n_documents, total_bytes = documents.select(
        F.count("*"), F.sum(F.octet_length(text_or_empty()))
    ).first()
    return max(
        1,
        math.ceil(n_documents / documents_per_stream),
        math.ceil((total_bytes or 0) / bytes_per_stream),
    )


def assign_windows(chunks: DataFrame, streams: int, window: int = WINDOW) -> DataFrame:
    """Assign each chunk to a window, adding the window's `sequence_id` and the chunk's `offset` within it.

    Chunks are hash-partitioned into independent streams, one task each, and packed in hash order. This spreads long
    documents across streams and makes the result independent of the input partitioning. Duplicates of a document are
    numbered from 0 in `copy` and sorted by that number first, so they rarely share a window.
    """
    ship_library(chunks.sparkSession)
    stream_col = unused_column_name(chunks, "_stream")
    chunk_hash = F.xxhash64("doc_hash", "start")
    with_stream = chunks.drop("sequence_id", "offset").withColumn(
        stream_col, F.pmod(chunk_hash, F.lit(streams)).cast("int")
    )
    copy_index = (
        F.row_number().over(
            Window.partitionBy(stream_col, "doc_hash", "start").orderBy("doc_id")
        )
        - 1
    )
    partitioned = with_stream.repartitionById(streams, stream_col).withColumn(
        "copy", copy_index
    )
    schema = (
        StructType(list(partitioned.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    sorted_chunks = partitioned.sortWithinPartitions("copy", "doc_hash", "start")
    return sorted_chunks.mapInArrow(
        partial(_pack_batches, stream_col, streams, window), schema
    ).drop(stream_col)


def pack_documents(
    documents: DataFrame,
    window: int = WINDOW,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Return tokenized chunks with their window assignments by running `chunk_documents`, then `assign_windows`."""
    return assign_windows(
        chunk_documents(documents, window, tokenizer_path, eos_id),
        required_stream_count(documents),
        window,
    )


def assemble_sequences(
    packed_chunks: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per window: `sequence_id`, `n_tokens`, its chunks' `doc_ids` and `offsets`, and its token `ids`.

    Sequences are padded to `window` tokens, unless their length is a power of two and they can be batched as is.
    """
    chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    windows = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), chunks.alias("pieces")
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return windows.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.rpad(
            token_ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding
        ).alias("ids"),
    )


def _chunk_batches(
    encoder: Broadcast, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_size(pc.binary_length(batch["text"]).to_numpy()):
            token_ids, offsets = encoder.value.encode(batch["text"][rows])
            token_counts = np.diff(offsets)
            doc_indices, chunk_indices = enumerate_groups(
                (token_counts + window - 1) // window
            )
            lengths = np.minimum(
                token_counts[doc_indices] - chunk_indices * window, window
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(doc_indices),
                    "doc_hash": batch["doc_hash"][rows].take(doc_indices),
                    "start": chunk_indices * window,
                    "length": lengths,
                    "doc_tokens": token_counts[doc_indices],
                    "ids": binary_array(token_ids, sizes_to_offsets(lengths)),
                }
            )


def _pack_batches(
    stream: str, streams: int, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    packer = SumOfSquaresPacker(window)
    for batch in batches:
        window_ids, offsets = np.array(
            [packer.place(length) for length in batch["length"].to_pylist()]
        ).T
        sequence_ids = window_ids * streams + batch[stream].to_numpy()
        yield batch.append_column("sequence_id", pa.array(sequence_ids)).append_column(
            "offset", pa.array(offsets)
        )
