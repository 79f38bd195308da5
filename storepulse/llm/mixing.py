"""Mix sources to target weights by upsampling or downsampling their documents. Uses only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.documents import join_lookup, text_or_empty, split_words
from storepulse.operators.ordering import with_row_number
from storepulse.scratch import materialize, materialize_with_metrics

WEIGHT_CYCLE = (3, 1, 2)
BUDGET = 1.5
MAX_EPOCHS = 2.0


def word_count() -> Column:
    """Return a document's word count, the default measure of its size."""
    return F.size(split_words(text_or_empty())).cast("long")


def source_sizes(documents: DataFrame, size: Column) -> DataFrame:
    """Sum `size` per `source` as `source_size`. A null source forms its own group."""
    return materialize(
        documents.groupBy("source").agg(
            F.coalesce(F.sum(size), F.lit(0)).alias("source_size")
        )
    )


def assign_cyclic_weights(
    sources: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign each source a `weight` from `cycle` round-robin, in code point order with nulls last."""
    ranked = with_row_number(sources, [F.asc_nulls_last("source")], "weight")
    return ranked.withColumn(
        "weight", F.lit(list(map(float, cycle)))[(F.col("weight") - 1) % len(cycle)]
    )


def repetition_rates(
    sources: DataFrame, budget: float = BUDGET, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """Compute the `target` size and sampling `rate` for each row of `sources` (`source`, `source_size`, `weight`).

    A total of `budget` times the combined source size is allocated by weight. Each target is capped at `max_epochs`
    times its source's size, and the excess is redistributed until no target exceeds its cap. Sources that are empty or
    lack a positive weight get 0. If every source reaches its cap, the remaining budget is left unused.
    """
    weight = F.greatest(F.col("weight"), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    sources, totals = materialize_with_metrics(
        sources, size=F.sum("source_size"), weight=F.sum(weight)
    )
    total_target = budget * (totals["size"] or 0)
    size_per_weight = 0.0
    n_capped = 0
    capped_size = 0.0
    uncapped_weight = totals["weight"]
    while uncapped_weight:
        size_per_weight = (total_target - capped_size) / uncapped_weight
        prev_n_capped = n_capped
        is_capped = weight * size_per_weight > cap
        n_capped, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped:
            break
    target = F.least(weight * size_per_weight, cap)
    rate = F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def repeat_documents(
    documents: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    identity: Column | None = None,
) -> DataFrame:
    """Emit each document floor(rate) times, plus once more with probability equal to the rate's fractional part.

    Copies are numbered from 0 in `copy`. Sampling uses a hash of `seed` and `identity` (by default a hash of id and
    text), so it is deterministic across reruns and task retries. Duplicate rows each get the same number of copies;
    rows with a null id are sampled by their text. Documents whose source has no rate are dropped.
    """
    identity = document_identity() if identity is None else identity
    uniform_draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), identity), 11) / float(
        1 << 53
    )
    with_rates = join_lookup(
        documents,
        rates.select("source", F.col("rate").alias("copy")),
        source=F.col("source"),
    )
    rate = F.col("copy")
    n_copies = (F.floor(rate) + (uniform_draw < rate - F.floor(rate)).cast("int")).cast(
        "int"
    )
    return with_rates.withColumn(
        "copy", F.explode(F.when(n_copies > 0, F.sequence(F.lit(0), n_copies - 1)))
    )


def document_identity() -> Column:
    """Return the default sampling key, a hash of the document's id and text."""
    return F.xxhash64("doc_id", text_or_empty())


def mix_sources(
    documents: DataFrame,
    weights: DataFrame | None = None,
    size: Column | None = None,
    budget: float = BUDGET,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Resample documents so that each source approximates its weighted share of the output.

    `weights` has one row (`source`, `weight`) per source; if omitted, `assign_cyclic_weights` is used. `size` measures
    a document and defaults to its word count. Only the per-source sums are shuffled, unless the rates table is too
    large to broadcast.
    """
    sources = source_sizes(documents, word_count() if size is None else size)
    if weights is None:
        sources = assign_cyclic_weights(sources)
    else:
        sources = join_lookup(
            sources, weights.select("source", "weight"), source=F.col("source")
        )
    return repeat_documents(
        documents, repetition_rates(sources, budget, max_epochs), seed
    )
