"""Tests for weighted source mixing."""

from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from storepulse.llm import mixing, queries
from tests.comparing import assert_rows
from tests.llm.corpora import create_documents_df, words


def compute_reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def test_sizes_targets_and_copies_match_reference(spark, corpus_dir, corpus):
    rows = queries.source_mix(spark, corpus_dir).collect()
    sizes = Counter()
    for row in corpus:
        sizes[row["source"]] += len(words(row["text"]))
    targets = compute_reference_targets(sizes)
    assert Counter(row[:2] for row in rows) == Counter(
        (row["doc_id"], len(words(row["text"]))) for row in corpus
    )
    for row in rows:
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[row.source], targets[row.source])
        )
        assert (
            row.taken == row.copies * row.size
            and abs(row.copies - row.target / max(row.source_size, 1)) < 1
        )


@pytest.mark.parametrize(
    "budget, targets",
    [(1.5, [20.0, 80.0, 140.0, 0.0, 0.0]), (5.0, [20.0, 80.0, 200.0, 0.0, 0.0])],
)
def test_redistributes_excess_budget_until_no_source_exceeds_cap(
    spark, budget, targets
):
    sources = [
        ("a", 10, 3.0),
        ("b", 40, 1.0),
        (None, 100, 1.0),
        ("empty", 0, 2.0),
        ("unweighted", 10, None),
    ]
    rates = mixing.repetition_rates(
        spark.createDataFrame(sources, ["source", "source_size", "weight"]), budget
    )
    expected = [
        (name, size, target, target / max(size, 1))
        for (name, size, _), target in zip(sources, targets)
    ]
    assert_rows(rates, expected)


def test_mix_approximates_targets_and_is_deterministic(spark):
    docs = create_documents_df(
        spark,
        [
            (doc_id, "a b", "aa", "web" if doc_id % 4 else None)
            for doc_id in range(8000)
        ],
    )
    weights = spark.createDataFrame(
        [("web", 1.0), (None, 1.0)], "source string, weight double"
    )
    mix, repartitioned_mix = (
        sorted(
            mixing.mix_sources(df, weights, F.lit(1), budget=0.8)
            .select("doc_id", "copy")
            .collect()
        )
        for df in (docs, docs.repartition(7))
    )
    assert mix == repartitioned_mix
    counts = Counter((row.doc_id % 4 > 0, row.copy) for row in mix)
    assert counts == {
        (False, 0): 2000,
        (False, 1): pytest.approx(1200, abs=70),
        (True, 0): pytest.approx(3200, abs=120),
    }
