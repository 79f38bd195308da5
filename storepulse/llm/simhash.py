"""Detect near-duplicate documents using SimHash fingerprints and sharded BK-trees.

Fingerprints are deduplicated before the search. Two fingerprints within the Hamming radius agree on at least one of
radius + 1 blocks of their bits, so each one is indexed and queried in only one shard per block.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from storepulse.llm.bk_tree import BKTree
from storepulse.llm.documents import (
    join_lookup,
    shuffle_partitions,
    unused_column_name,
    text_hash,
    text_or_empty,
)
from storepulse.llm.occurrences import integer_array
from storepulse.llm.tasks import ship_library
from storepulse.operators.dedupe import keep_first
from storepulse.operators.graphs import connected_components
from storepulse.operators.joins import lookup
from storepulse.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
RADIUS = 2
SHARD_SIZE = 1024
MAX_BROADCAST_BYTES = 8 << 20

_SEED = 42
_NODE_BYTES = 16
_HASHES_PER_COUNT = 1 << 15
_PROBES_PER_SEARCH = 512


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash of UTF-8 text: the bits set in over half of its word shingles' XXH64 hashes.

    Case is ignored and repeated shingles count each time. A text shorter than a shingle is treated as one shingle,
    and a text without words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def group_documents(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    shard_size: int = SHARD_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, `fingerprint` and `component_id`, its connected component's smallest id.

    Fingerprints are linked if they differ in at most `radius` bits. Texts without words have fingerprint 0 and are
    linked like any other. Duplicate rows are all returned, and sharing an id does not link rows. `component_id` is null
    only if all ids in the component are null. `component` uniquely identifies a component even when ids are duplicated.
    """
    ship_library(documents.sparkSession)

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (simhash(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    fingerprints = materialize(
        documents.select(
            "doc_id",
            text_hash().alias("text_hash"),
            simhash_udf(text_or_empty().cast("binary")).alias("fingerprint"),
        )
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    components = connected_components(
        find_near_duplicate_edges(
            distinct_fingerprints, radius, shard_size, max_broadcast_bytes
        )
    )
    members = distinct_fingerprints.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    grouped = lookup(
        fingerprints,
        lookup(members.drop("doc_id"), component_ids, "component"),
        "fingerprint",
    )
    return grouped.select(
        "doc_id", "text_hash", "fingerprint", "component", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row per `group_documents` component, choosing the smallest id and breaking ties by text hash."""
    candidate = F.struct(
        F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash", "rows"
    )
    representatives = materialize(
        group_documents(documents, shingle_words, radius)
        .groupBy("component", "doc_id", "text_hash")
        .agg(F.count("*").alias("rows"))
        .groupBy("component")
        .agg(F.min(candidate).alias("winner"))
        .select("winner.doc_id", "winner.text_hash", "winner.rows")
    )
    count_column = unused_column_name(documents, "_rows")
    annotated = join_lookup(
        documents,
        representatives.withColumnRenamed("rows", count_column),
        doc_id=F.col("doc_id"),
        text_hash=text_hash(),
    )
    unique_rows = annotated.filter(F.col(count_column) == 1).drop(count_column)
    if representatives.filter(F.col("rows") > 1).isEmpty():
        return unique_rows
    duplicate_rows = (
        annotated.filter(F.col(count_column) > 1)
        .drop(count_column)
        .select(text_hash().alias("text"), F.struct("*").alias("row"))
    )
    return unique_rows.union(
        keep_first(duplicate_rows, ["row.doc_id", "text"], [F.to_json("row")]).select(
            "row.*"
        )
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    shard_size: int = SHARD_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return edges (`node`, `parent`) between distinct fingerprints with the connectivity of all pairs within `radius`.

    Each shard emits one edge per linked fingerprint rather than one per pair. The shard trees are broadcast if they
    fit in `max_broadcast_bytes`. Otherwise they are sort-merge joined to their shard's probes, with the same result.
    """
    ship_library(fingerprints.sparkSession)
    entries, n_entries = _assign_buckets(fingerprints, radius, shard_size)
    shard = F.pmod("bucket", F.lit(max(1, math.ceil(n_entries / shard_size))))
    # Set the partition count explicitly: the search is far more expensive than the shards' size in bytes suggests.
    sharded_entries = entries.select(shard.alias("shard"), "fingerprint").repartition(
        shuffle_partitions(entries), "shard"
    )
    probes = sharded_entries.groupBy("shard").agg(
        F.collect_set("fingerprint").alias("probes")
    )
    trees = probes.mapInArrow(
        _build_trees, "shard long, fingerprints binary, edges binary"
    )
    trees = (
        F.broadcast(trees)
        if n_entries * _NODE_BYTES <= max_broadcast_bytes
        else trees.hint("merge")
    )
    return probes.join(trees, "shard").mapInArrow(
        partial(_search_trees, radius), "node long, parent long"
    )


def _assign_buckets(
    fingerprints: DataFrame, radius: int, largest: int
) -> tuple[DataFrame, int]:
    """Return (`bucket`, `fingerprint`) entries in which fingerprints within `radius` share a bucket, and their count.

    A bucket holds the fingerprints that agree on the bits of a mask. Buckets with more than `largest` entries are split
    again by blocks of their remaining bits. This terminates because fewer free bits allow fewer distinct fingerprints.
    """
    pending, masks = fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("mask")
    ), [0]
    finalized, n_entries = [], 0
    while True:
        extended_masks = {mask: _extend_mask(mask, radius + 1) for mask in masks}
        masks = sorted(
            {mask for extensions in extended_masks.values() for mask in extensions}
        )
        mask_lookup = F.map_from_arrays(
            integer_array(list(extended_masks)),
            F.array(*map(integer_array, extended_masks.values())),
        )
        entries = pending.select(
            "fingerprint", F.explode(mask_lookup[F.col("mask")]).alias("mask")
        )
        entries = entries.withColumn(
            "bucket", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
        )
        can_split = 64 - F.bit_count("mask") > radius
        oversized_buckets, totals = materialize_with_metrics(
            entries.filter(can_split)
            .groupBy("bucket")
            .count()
            .filter(F.col("count") > largest),
            entries=F.sum("count"),
        )
        n_entries += pending.count() * (radius + 1) - (totals["entries"] or 0)
        if not totals["entries"]:
            return reduce(DataFrame.unionByName, finalized, entries), n_entries
        finalized.append(lookup(entries, oversized_buckets, "bucket", "left_anti"))
        pending = materialize(
            lookup(entries, oversized_buckets, "bucket", "left_semi")
            .select("fingerprint", "mask")
            .distinct()
        )


def _extend_mask(mask: int, n_blocks: int) -> list[int]:
    """Split the unset bits of a signed 64-bit `mask` into blocks, and return the mask extended with each block."""
    unset_bits = [
        -(1 << bit) if bit == 63 else 1 << bit
        for bit in range(64)
        if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[block::n_blocks]) for block in range(n_blocks)]


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [BKTree.build(probes.values.to_numpy()) for probes in batch["probes"]]
        yield pa.record_batch(
            {
                "shard": batch["shard"],
                "fingerprints": [tree.fingerprints.tobytes() for tree in trees],
                "edges": [tree.edges.tobytes() for tree in trees],
            }
        )


def _search_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for probes, *tree_buffers in zip(
            batch["probes"], batch["fingerprints"], batch["edges"]
        ):
            tree = BKTree(
                *(np.frombuffer(buffer.as_py(), np.int64) for buffer in tree_buffers)
            )
            probe_chunks = np.array_split(
                probes.values.to_numpy(), math.ceil(len(probes) / _PROBES_PER_SEARCH)
            )
            pairs = np.concatenate(
                [tree.search(chunk, radius) for chunk in probe_chunks], axis=1
            )
            yield _build_star_edges(pairs[:, pairs[0] != pairs[1]])


def _build_star_edges(pairs: np.ndarray) -> pa.RecordBatch:
    """Link each node in the symmetric `pairs` to the smallest node in its connected component."""
    nodes, node_indices = np.unique(pairs, return_inverse=True)
    left, right = node_indices.reshape(pairs.shape)
    parents = np.arange(len(nodes))
    while (parents[left] != parents[right]).any():
        np.minimum.at(parents, left, parents[right])
        parents = parents[parents]
    is_leaf = nodes != nodes[parents]
    return pa.record_batch({"node": nodes[is_leaf], "parent": nodes[parents[is_leaf]]})
