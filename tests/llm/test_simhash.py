"""Tests for SimHash fingerprints, BK-trees and near-duplicate grouping against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from storepulse.llm import queries, simhash
from storepulse.llm.bk_tree import BKTree
from tests.llm.corpora import create_documents_df, generate_text, shingles


def reference_simhash(text):
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles(text, 3)]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            component_by_node.update(
                dict.fromkeys(
                    merged := component_by_node[src] | component_by_node[dst], merged
                )
            )
    return component_by_node


def make_clustered_fingerprints():
    """Generate chains of fingerprints a few bit flips apart, plus one dense cluster that varies in only 12 bits."""
    rng, fingerprints = random.Random(1), set()
    for bits, steps in [(range(64), 12)] * 20 + [(range(0, 36, 3), 200)]:
        value = rng.getrandbits(64)
        for _ in range(steps):
            value ^= sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 4)))
            fingerprints.add(value - 2**63)
    return sorted(fingerprints)


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = make_clustered_fingerprints()
    indexed = [*fingerprints[::2], 0, -1]
    probes = [*fingerprints[::3], -1]
    matches = BKTree.build(np.array(indexed)).search(np.array(probes), radius)
    assert sorted(zip(*matches)) == sorted(
        (a, b) for a in probes for b in indexed if distance(a, b) <= radius
    )


@pytest.mark.parametrize(
    "radius, shard_size, broadcast_bytes", [(2, 1024, 1 << 20), (2, 32, 0), (3, 64, 0)]
)
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, radius, shard_size, broadcast_bytes
):
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = simhash.find_near_duplicate_edges(
        fingerprints_df, radius, shard_size, broadcast_bytes
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints,
        (p for p in combinations(fingerprints, 2) if distance(*p) <= radius),
    )


def test_oversized_buckets_are_split_to_size_limit(spark):
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in make_clustered_fingerprints()], "fingerprint long"
    )
    entries_df, entry_count = simhash._assign_buckets(
        fingerprints_df, radius=2, largest=32
    )
    bucket_sizes = Counter(row.bucket for row in entries_df.collect())
    assert max(bucket_sizes.values()) <= 32 and bucket_sizes.total() == entry_count


def test_groups_match_brute_force(spark, corpus_dir, corpus):
    doc_fingerprints = [
        (row["doc_id"], reference_simhash(row["text"])) for row in corpus
    ]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        distinct_fingerprints,
        (
            pair
            for pair in combinations(distinct_fingerprints, 2)
            if distance(*pair) <= 2
        ),
    )

    def get_min_doc_id(fingerprint):
        doc_ids = {
            doc_id
            for doc_id, other in doc_fingerprints
            if other in components[fingerprint]
        }
        return min(doc_ids - {None}, default=None)

    assert Counter(
        map(tuple, queries.simhash_groups(spark, corpus_dir).collect())
    ) == Counter(
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    )


def test_keeps_exactly_one_row_per_group(spark):
    text = generate_text("long", 5000)
    rows = [
        (5, text),
        (3, text.upper() + " more"),
        (None, text),
        (8, generate_text(8, 30)),
        (8, generate_text(8, 30)),
        (9, None),
    ]
    rows += [(10, ""), (None, generate_text("alone", 30))]
    docs = create_documents_df(spark, rows).withColumns(
        {"fingerprint": F.lit("mine"), "_rows": F.lit(0)}
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(
        (row.doc_id, row.fingerprint) for row in deduplicated_df.collect()
    ) == {(n, "mine"): 1 for n in (3, 8, 9, None)}
