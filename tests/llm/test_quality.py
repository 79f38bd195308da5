"""Tests for quality metrics against a Python reference, and for the risk bound of the calibrated cutoffs."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from storepulse.llm import quality, queries
from tests.llm.corpora import create_documents_df, words


def reference_quality_counts(text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        doc_words
    ) < 50 or 2 * n_repeat_words > len(doc_words)
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_python_reference(spark, corpus_dir, corpus):
    results = queries.quality_filter_results(spark, corpus_dir).collect()
    expected = Counter(
        (row["doc_id"], *reference_quality_counts(row["text"])) for row in corpus
    )
    assert Counter(tuple(row)[:7] for row in results) == expected
    assert all(
        row.kept == (not row.base_failed and not row.failed_rules) for row in results
    )


def test_counts_match_hand_computed_values(spark):
    row = quality.with_quality_metrics(
        create_documents_df(spark, [(1, "a b c é#\n \na b c é#\n \nA b c")])
    ).first()
    assert tuple(row)[5:] == (11, 13, 1, 2, 3, 1, 8, True)


def exact_cdf(events, trials, rate):
    rate = Fraction(rate).limit_denominator(1 << 24)
    success_weight = rate.numerator
    failure_weight = rate.denominator - rate.numerator
    total = sum(
        math.comb(trials, k) * success_weight**k * failure_weight ** (trials - k)
        for k in range(events + 1)
    )
    return total / rate.denominator**trials


def test_binomial_tails_and_bounds_are_exact(spark):
    cases = [(0, 0), (0, 59), (3, 100), (7, 7), (40, 1000)]
    events, trials = F.col("events"), F.col("trials")
    result_df = spark.createDataFrame(
        [*cases, (49_500, 1_000_000)], "events long, trials long"
    ).select(
        quality.binomial_cdf(events, trials, F.lit(0.05)),
        quality.binomial_upper_bound(events, trials, 0.01),
    )
    *small_results, (large_tail, _) = result_df.collect()
    for case, (tail, bound) in zip(cases, small_results):
        assert tail == pytest.approx(exact_cdf(*case, 0.05))
        assert (
            bound == 1.0
            if case[0] == case[1]
            else exact_cdf(*case, bound) == pytest.approx(0.01, rel=1e-3)
        )
    assert large_tail == pytest.approx(0.0109, abs=2e-4)


def test_cutoffs_meet_risk_bound_on_holdout_per_stratum(spark):
    rng, rows, labels = random.Random(0), [], []
    # Symbol counts overlap between good and bad documents, and their distribution varies by stratum.
    for lang, mean_symbols, n_labelled in (
        ("prose", 60, 1200),
        (None, 300, 1200),
        ("rare", 60, 40),
    ):
        for i in range(4000):
            is_good = i % 2
            n_symbols = max(0, round(rng.gauss(mean_symbols + 150 * (1 - is_good), 50)))
            rows.append(
                (
                    len(rows),
                    lang,
                    is_good,
                    i >= n_labelled,
                    1000,
                    5000,
                    0,
                    n_symbols,
                    10,
                    0,
                    0,
                    False,
                )
            )
            labels += [(len(rows) - 1, is_good)] * (2 * (i < n_labelled))
    metric_columns = "n_words word_chars n_capitals n_symbols n_text_lines n_dup_lines n_repeat_words base_failed"
    metrics_df = spark.createDataFrame(
        rows, ["doc_id", "lang", "good", "fresh", *metric_columns.split()]
    )
    cutoffs_df = quality.calibrate_cutoffs(
        metrics_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )

    calibrations = {row.stratum: row for row in cutoffs_df.collect()}
    assert (
        set(calibrations) == {"prose", None}
        and calibrations["prose"].cutoffs["symbols"]
        < calibrations[None].cutoffs["symbols"]
    )
    for row in calibrations.values():
        assert (
            row.n_good == 600
            and row.risk_bound <= 0.05
            and exact_cdf(row.good_rejected, 600, 0.05) <= 0.05 / 3
        )
    holdout_df = quality.apply_cutoffs(metrics_df, cutoffs_df).filter("fresh")
    keep_rates = {
        row[:2]: row[2]
        for row in holdout_df.groupBy("lang", "good")
        .agg(F.avg(holdout_df.kept.cast("int")))
        .collect()
    }
    assert all(
        keep_rates[lang, 1] >= 0.95 and keep_rates[lang, 0] <= 0.3
        for lang in calibrations
    )
    assert keep_rates["rare", 0] == keep_rates["rare", 1] == 1
