"""Test graph and set overlap algorithms against brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse import scratch
from storepulse.operators import graphs, overlap
from storepulse.operators.review_log import with_review_time
from storepulse.plans import insights
from storepulse.sources import feeds
from tests.comparing import assert_rows
from tests.tables import make_df


def reference_connected_components(edges):
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(0)
    path_edges = list(pairwise(rng.sample(range(100), 100)))
    star_edges = [(199, leaf) for leaf in range(100, 199)]
    edges = (
        path_edges
        + star_edges
        + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
        + [(400, 400)]
    )
    assert_rows(
        graphs.connected_components(make_df(spark, "node int, parent int", edges)),
        reference_connected_components(edges),
    )


def test_graph_iterations_retain_only_final_checkpoint(spark):
    scratch_root = Path(urlparse(scratch.get_scratch_root(spark)).path)
    existing_paths = set(scratch_root.iterdir())
    components_df = graphs.connected_components(
        spark.range(8).selectExpr("id AS node", "id + 1 AS parent")
    )
    counter_df = graphs.iterate_with_checkpoints(
        spark.range(1), [lambda df: df.selectExpr("id + 1 AS id")] * 22
    )
    assert (components_df.filter("component = 0").count(), counter_df.first().id) == (
        9,
        22,
    )
    assert len(set(scratch_root.iterdir()) - existing_paths) == 2


@pytest.mark.parametrize("narrow_reach", [1, 6, 1000])
def test_most_similar_sets_are_exact_for_any_frequency_threshold(spark, narrow_reach):
    rng = Random(narrow_reach)
    frequencies = [110, 90, 60, 25, 9, 7, *(rng.randint(1, 5) for _ in range(70))]
    memberships = [
        (item, member)
        for member, frequency in enumerate(frequencies)
        for item in rng.sample(range(120), frequency)
    ]
    sets = defaultdict(set)
    for item, member in memberships:
        sets[item].add(member)
    neighbors = defaultdict(list)
    for item, other in permutations(sets, 2):
        if (shared := len(sets[item] & sets[other])) >= 2:
            neighbors[item].append(
                (-shared / len(sets[item] | sets[other]), -shared, other)
            )
    expected = [
        (item, rank, other, -shared, -similarity)
        for item, candidates in neighbors.items()
        for rank, (similarity, shared, other) in enumerate(sorted(candidates)[:3], 1)
    ]
    assert_rows(
        overlap.find_most_similar_sets(
            make_df(spark, "item int, member int", memberships * 2), 3, narrow_reach
        ),
        expected,
    )


def test_members_shared_by_all_sets_do_not_cause_all_pairs_comparison(spark):
    memberships_df = spark.range(50_000).selectExpr(
        "id AS item", "explode(array('x', 'y', 'z')) AS member"
    )
    most_similar_df = overlap.find_most_similar_sets(memberships_df, 2)
    assert_rows(
        most_similar_df.groupBy("other_item", "shared").count(),
        [(0, 3, 49_999), (1, 3, 49_999), (2, 3, 2)],
    )


def test_frequent_members_yield_few_candidate_pairs_spread_across_partitions(
    spark, as_if_large, monkeypatch
):
    bitsets = np.random.default_rng(0).integers(1 << 16, size=20_000)
    memberships = [
        (item, bit)
        for item, bits in enumerate(bitsets.tolist())
        for bit in range(16)
        if bits >> bit & 1
    ]
    original_search = overlap.pairs_above_floor
    search_results = []
    monkeypatch.setattr(
        overlap,
        "pairs_above_floor",
        lambda *args: search_results.append(pairs_df := original_search(*args))
        or pairs_df,
    )
    most_similar_df = overlap.find_most_similar_sets(
        make_df(spark, "item int, member int", memberships), 5
    ).filter("item % 50 = 0")

    expected = []
    for item in range(0, len(bitsets), 50):
        intersection_sizes, union_sizes = (
            np.bitwise_count(bits).astype(int)
            for bits in (bitsets & bitsets[item], bitsets | bitsets[item])
        )
        order = np.lexsort(
            (-intersection_sizes, -intersection_sizes / np.maximum(union_sizes, 1))
        )
        neighbors = order[(intersection_sizes[order] >= 2) & (order != item)][
            :5
        ].tolist()
        expected += [(item, rank, other) for rank, other in enumerate(neighbors, 1)]
    assert_rows(most_similar_df.select("item", "place", "other_item"), expected)
    partition_sizes = [
        pair_count
        for _, pair_count in search_results[0]
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) < 150 * len(bitsets)
        and max(partition_sizes) < sum(partition_sizes) / 5
    )


def test_co_occurrence_edges_yield_same_components_as_all_pairs(spark):
    rng = Random(3)
    visits = {
        (rng.randrange(150), rng.randrange(25), rng.randrange(3)) for _ in range(330)
    }
    visits |= {(person, 0, 0) for person in range(0, 150, 4)} | {
        (7, place, 1) for place in range(14)
    }
    events_by_person = defaultdict(set)
    for person, *event in visits:
        events_by_person[person].add(tuple(event))
    pairs = [
        pair
        for pair in combinations(events_by_person, 2)
        if len(
            {
                place
                for place, _ in events_by_person[pair[0]] & events_by_person[pair[1]]
            }
        )
        > 1
    ]
    expected = reference_connected_components(pairs)
    assert len({component for _, component in expected}) > 3

    edges_df = overlap.build_co_occurrence_edges(
        make_df(spark, "person int, place int, day int", list(visits))
    )
    assert_rows(graphs.connected_components(edges_df), expected)


def test_co_occurrence_edge_count_stays_linear_with_skewed_places_and_people(spark):
    skewed_places_df = spark.range(50_000).selectExpr(
        "id AS person", "explode(array(-1L, -2L)) AS place", "0 AS day"
    )
    skewed_people_df = spark.range(50_000).selectExpr(
        "explode(array(-1L, -2L)) AS person", "id AS place", "0 AS day"
    )
    assert (
        overlap.build_co_occurrence_edges(
            skewed_places_df.union(skewed_people_df)
        ).count()
        == 50_001
    )


@pytest.fixture(scope="module")
def log(spark, awkward_dir):
    return (
        with_review_time(feeds.REVIEWS.read(spark, awkward_dir))
        .orderBy("line_no")
        .collect()
    )


def is_usable(row):
    return (
        row.userName not in (None, "", "Anonymous")
        and row.app_id is not None
        and row.score in range(1, 6)
    )


def test_bias_adjusted_ratings_match_ten_reference_iterations(spark, awkward_dir, log):
    rows = list(
        filter(
            is_usable,
            {row.reviewId: row for row in log if row.reviewId is not None}.values(),
        )
    )
    global_mean = sum(row.score for row in rows) / len(rows)

    def fit_biases(key_col, other_key_col, other_biases):
        residuals = defaultdict(list)
        for row in rows:
            residuals[row[key_col]].append(
                row.score - global_mean - other_biases.get(row[other_key_col], 0)
            )
        return {
            key: sum(values) / (len(values) + 5) for key, values in residuals.items()
        }

    user_biases = {}
    for _ in range(10):
        app_effects = fit_biases("app_id", "userName", user_biases)
        user_biases = fit_biases("userName", "app_id", app_effects)
    scores_by_app = {
        app: [row.score for row in rows if row.app_id == app] for app in app_effects
    }
    expected = [
        (
            app,
            len(app_scores),
            sum(app_scores) / len(app_scores),
            global_mean + app_effects[app],
        )
        for app, app_scores in scores_by_app.items()
    ]
    assert_rows(insights.bias_adjusted_ratings(spark, awkward_dir), expected)


def reference_page_rank(edges, iterations):
    out_degree = Counter(source for source, _ in edges)
    in_degree = Counter(target for _, target in edges)
    ranks = dict.fromkeys(out_degree | in_degree, 1 / len(out_degree | in_degree))
    for _ in range(iterations):
        dangling_mass = sum(
            rank for node, rank in ranks.items() if not out_degree[node]
        )
        next_ranks = dict.fromkeys(ranks, (0.15 + 0.85 * dangling_mass) / len(ranks))
        for source, target in edges:
            next_ranks[target] += 0.85 * ranks[source] / out_degree[source]
        ranks = next_ranks
    return [
        (node, in_degree[node], out_degree[node], rank) for node, rank in ranks.items()
    ]


def test_page_rank_with_dangling_and_unreachable_nodes(spark):
    edges = [(1, 2), (1, 2), (1, 3), (2, 3), (2, 5), (4, 1)]
    edges_df = make_df(
        spark,
        "source int, target int, weight bigint",
        [(*edge, weight) for edge, weight in Counter(edges).items()],
    )
    assert_rows(graphs.page_rank(edges_df, 3, 0.85), reference_page_rank(edges, 3))


def test_app_switch_rank_matches_twenty_reference_iterations(spark, awkward_dir, log):
    sorted_reviews = sorted(
        (row for row in log if is_usable(row) and row.review_at),
        key=lambda row: (row.userName, row.review_at, row.line_no),
    )
    edges = [
        (prev.app_id, curr.app_id)
        for prev, curr in pairwise(sorted_reviews)
        if prev.userName == curr.userName
        and prev.app_id != curr.app_id
        and curr.score > prev.score
    ]
    assert_rows(
        insights.app_switch_rank(spark, awkward_dir), reference_page_rank(edges, 20)
    )
