"""Quality rules with a statistically bounded false rejection rate, using only built-in Spark functions.

Cutoffs are chosen as in "Learn then Test" (Angelopoulos et al., 2021). All rules tighten together over a grid of
levels that is fixed before any label is seen. In each stratum, a level is certified if an exact binomial test on the
held-out good documents shows that it rejects at most a given fraction of such documents. Since stricter levels only
reject more, testing them in order needs no correction; a Bonferroni correction is applied across strata.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.documents import (
    WORD_PATTERN,
    join_lookup,
    unused_column_name,
    text_or_empty,
    split_words,
)
from storepulse.operators.joins import lookup
from storepulse.scratch import materialize_with_metrics

MAX_FALSE_REJECTION = 0.05
ERROR_PROBABILITY = 0.05
LEVELS = 40
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_BISECTION_STEPS = 24


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document whose `count` per `unit` is above a cutoff between `mildest` and `strictest`."""

    name: str
    count: str
    unit: str
    mildest: float
    strictest: float

    def cutoff(self, level: Column) -> Column:
        """Return the linearly interpolated cutoff for a level from 1 to `LEVELS`."""
        return self.mildest + (self.strictest - self.mildest) * (level - 1) / (
            LEVELS - 1
        )

    def rejects(self, cutoff: Column) -> Column:
        """Return whether the row exceeds the cutoff, or false if the cutoff is null."""
        return F.coalesce(F.col(self.count) > cutoff * F.col(self.unit), F.lit(False))


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", mildest=1.0, strictest=0.02),
    QualityRule("capitals", "n_capitals", "word_chars", mildest=0.9, strictest=0.1),
    QualityRule("long_words", "word_chars", "n_words", mildest=30.0, strictest=8.0),
    QualityRule(
        "duplicate_lines", "n_dup_lines", "n_text_lines", mildest=0.9, strictest=0.2
    ),
    QualityRule(
        "repeated_words", "n_repeat_words", "n_words", mildest=0.5, strictest=0.2
    ),
)


def with_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add the counts used by the quality rules, and `base_failed`. All counts are 0 for a null or empty text.

    - `n_words`: words; `word_chars`: code points in those words; `n_capitals`: letters A to Z.
    - `n_symbols`: characters in `#*$%&|<>`.
    - `n_text_lines`: lines containing a word; `n_dup_lines`: those that duplicate an earlier line.
    - `n_repeat_words`: words in any trigram that occurs more than once in the text.
    - `base_failed`: there are fewer than `MIN_WORDS` words, or over `MAX_REPEAT_PERCENT` are in repeated trigrams.
    """
    words, lines, trigrams = (F.col(name) for name in _temp_column_names(documents))
    text = text_or_empty()

    def build_trigram(word: Column, pos: Column) -> Column:
        return F.struct(
            F.xxhash64(word, words[pos + 1], words[pos + 2]).alias("hash"),
            pos.alias("at"),
        )

    def is_repeated(trigram: Column, index: Column) -> Column:
        return (trigram["hash"] == F.get(trigrams, index - 1)["hash"]) | (
            trigram["hash"] == F.get(trigrams, index + 1)["hash"]
        )

    def count_matching_chars(pattern: str) -> Column:
        return F.octet_length(text) - F.octet_length(
            F.regexp_replace(text, pattern, "")
        )

    temp_columns = [
        split_words(text),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        F.sort_array(
            F.transform(
                F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                build_trigram,
            )
        ),
    ]
    repeated_positions = F.transform(
        F.filter(trigrams, is_repeated)["at"],
        lambda pos: F.array(pos, pos + 1, pos + 2),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_capitals": count_matching_chars("[A-Z]+"),
        "n_symbols": count_matching_chars("[#*$%&|<>]+"),
        "n_text_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.size(F.array_distinct(F.flatten(repeated_positions))),
    }
    metrics = documents
    for name, value in zip(_temp_column_names(documents), temp_columns):
        metrics = metrics.withColumn(name, value)
    metrics = metrics.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return metrics.drop(*_temp_column_names(documents)).withColumn(
        "base_failed", base_failed
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = MAX_FALSE_REJECTION,
    error_probability: float = ERROR_PROBABILITY,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Calibrate each stratum's cutoffs on all `labels` (`doc_id`, `quality` 1 for good and 0 for bad).

    With probability at least 1 - `error_probability`, jointly over all strata, the cutoffs reject at most
    `max_false_rejection` of the good documents that pass the base rule. The certified level that maximizes bad minus
    good rejections is chosen, with ties going to the strictest. A stratum with too few labels to certify any level
    has no row.

    Returns `stratum`, `level`, `cutoffs` by rule, `n_good`, `good_rejected`, `n_bad`, `bad_rejected` and `risk_bound`,
    the Clopper-Pearson upper bound on false rejection. Null is its own stratum. Null and conflicting labels are
    ignored, and an id counts once per stratum, as rejected if any of its rows is.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.min("quality").alias("worst"), F.max("quality").alias("best")
    )
    doc_labels = doc_labels.filter(F.col("worst") == F.col("best")).select(
        "doc_id", (F.col("best") == 1).alias("good")
    )
    levels = F.sequence(F.lit(1), F.lit(LEVELS))
    rejecting_levels = F.filter(
        levels,
        lambda level: reduce(or_, (rule.rejects(rule.cutoff(level)) for rule in rules)),
    )
    candidates = metrics.filter(~F.col("base_failed")).select(
        "doc_id",
        F.col(stratum).alias("stratum"),
        *{name for rule in rules for name in (rule.count, rule.unit)}
    )
    histogram = (
        lookup(candidates, doc_labels, "doc_id", "inner")
        .groupBy("stratum", "doc_id", "good")
        .agg(F.min(F.array_min(rejecting_levels)).alias("rejected_from"))
        .groupBy("stratum", "good", "rejected_from")
        .count()
    )

    def count_documents(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_good = F.col("good")
    is_rejected = F.col("rejected_from") <= F.col("level")
    level_stats, totals = materialize_with_metrics(
        histogram.withColumn("level", F.explode(levels))
        .groupBy("stratum", "level")
        .agg(
            count_documents(is_good).alias("n_good"),
            count_documents(is_good & is_rejected).alias("good_rejected"),
            count_documents(~is_good).alias("n_bad"),
            count_documents(~is_good & is_rejected).alias("bad_rejected"),
        ),
        strata=F.count_if(F.col("level") == 1),
    )
    significance = error_probability / max(totals["strata"], 1)
    trials = F.col("n_good")
    false_rejections = F.col("good_rejected")
    rank_window = Window.partitionBy("stratum").orderBy(
        F.desc(F.col("bad_rejected") - false_rejections), F.desc("level")
    )
    cutoffs = F.create_map(
        *(
            part
            for rule in rules
            for part in (F.lit(rule.name), rule.cutoff(F.col("level")))
        )
    )
    return (
        level_stats.filter(
            binomial_cdf(false_rejections, trials, F.lit(max_false_rejection))
            <= significance
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") == 1)
        .drop("rank")
        .withColumns(
            {
                "cutoffs": cutoffs,
                "risk_bound": binomial_upper_bound(
                    false_rejections, trials, significance
                ),
            }
        )
    )


def apply_cutoffs(
    metrics: DataFrame,
    cutoffs: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Add `failed_rules` and `kept`, which is true if the base rule and all others pass. Every row is returned.

    A value equal to a cutoff passes. In a stratum without cutoffs only the base rule applies.
    """
    cutoff_lookup = cutoffs.select("stratum", F.col("cutoffs").alias("failed_rules"))
    failed_rule_names = (
        F.when(rule.rejects(F.col("failed_rules")[rule.name]), rule.name)
        for rule in rules
    )
    return (
        join_lookup(metrics, cutoff_lookup, stratum=F.col(stratum))
        .withColumn("failed_rules", F.array_compact(F.array(*failed_rule_names)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def binomial_cdf(events: Column, trials: Column, rate: Column) -> Column:
    """Return the exact probability of at most `events` in `trials`, for a `rate` strictly between 0 and 1.

    Each term is derived from the previous one in log space, so underflow in early terms does not affect later ones.
    """

    def add_term(acc: Column, count: Column) -> Column:
        next_log_term = acc["log_term"] + F.log(
            (trials - count) / (count + 1) * rate / (1 - rate)
        )
        return F.struct(
            next_log_term.alias("log_term"),
            (acc["sum"] + F.exp(acc["log_term"])).alias("sum"),
        )

    initial = F.struct(
        (trials * F.log1p(-rate)).alias("log_term"), F.lit(0.0).alias("sum")
    )
    return F.aggregate(F.sequence(F.lit(0).cast("long"), events), initial, add_term)[
        "sum"
    ]


def binomial_upper_bound(events: Column, trials: Column, significance: float) -> Column:
    """Return the Clopper-Pearson upper bound: the rate above which the CDF at `events` is at most `significance`."""

    def tighten_bound(bound: Column, step: Column) -> Column:
        return F.when(
            binomial_cdf(events, trials, bound - step) <= significance, bound - step
        ).otherwise(bound)

    steps = F.lit(
        [math.ldexp(1, -exponent) for exponent in range(1, _BISECTION_STEPS + 1)]
    )
    return F.aggregate(steps, F.lit(1.0), tighten_bound)


def _temp_column_names(documents: DataFrame) -> list[str]:
    return [
        unused_column_name(documents, name) for name in ("_words", "_lines", "_runs")
    ]
