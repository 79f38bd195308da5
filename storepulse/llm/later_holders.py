"""Fallback search over later documents that share a signature, for subsequences the first document does not match.

A match must contain the subsequence's first and last shingles and can miss at most `max_lacking` of the others. It is
therefore enough to probe the postings of either one endpoint or the `max_lacking + 1` rarest shingles, whichever
yields fewer candidates. In most cases no earlier excerpt contains those shingles. Otherwise, candidates are verified
in hash buckets of increasing size until one matches or none remain. A passage with many variants thus costs a few
comparisons per variant rather than one per pair.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from storepulse.llm.alignment import (
    SimilarityCriteria,
    ShingledText,
    count_per_subsequence,
    shingle,
    shingle_batch,
)
from storepulse.llm.documents import shuffle_partitions
from storepulse.llm.tasks import enumerate_groups, sizes_to_offsets, slice_by_size
from storepulse.operators.joins import lookup
from storepulse.scratch import materialize, materialize_with_metrics, release

_BUCKET_GROWTH = 6.0
_MERGED_BYTES = 1 << 15
_PROBES_TYPE = pa.list_(
    pa.struct({"begin": pa.int64(), "end": pa.int64(), "tokens": pa.list_(pa.int64())})
)


def add_later_matches(
    passages: DataFrame,
    excerpts: DataFrame,
    likeness: SimilarityCriteria,
    verify_pairs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return `passages` plus new matches for the subsequences that no existing passage overlaps.

    `excerpts` contains the excerpts that differ from `source_doc_id`, the first document with their signature. Each
    row has a numeric `excerpt` ID, `doc_id`, `text_hash`, `begin` and `text`. `lacking` lists the shingles of its
    unmatched subsequences that are missing from that document; a match must contain `n_needed` of them. `unmatched`
    lists the differing subsequences in order. `verify_pairs` turns candidate excerpt pairs into matched passages.
    """
    # A passage that overlaps both the first and the last subsequence overlaps all of them.
    inner_bounds = {
        "begin": F.array_max("unmatched.begin"),
        "end": F.array_min("unmatched.end"),
    }
    eligible_excerpts = (
        excerpts.where(F.col("n_needed") > 0)
        .withColumnRenamed("begin", "start")
        .withColumns(inner_bounds)
    )
    query_excerpts = materialize(
        _filter_uncovered_probes(eligible_excerpts.drop("unmatched"), passages).drop(
            *inner_bounds
        )
    )
    shared = materialize(
        _build_postings(_filter_same_source(query_excerpts, excerpts), likeness)
        .groupBy("token")
        .agg(
            F.count("*").alias("holders"),
            F.min("doc_id").alias("first"),
            F.max("doc_id").alias("last"),
        )
        .where(F.col("first") < F.col("last"))
    )
    probes = materialize(
        _filter_uncovered_probes(
            _build_probes(query_excerpts, shared, likeness), passages
        )
    )
    if probes.isEmpty():
        return passages

    texts = materialize(
        _merge_overlapping_excerpts(_filter_same_source(probes, excerpts))
    )
    excerpt_mapping = texts.select("excerpt", F.explode("members").alias("member"))
    probes = materialize(
        probes.withColumnRenamed("excerpt", "member").join(excerpt_mapping, "member")
    )
    probe_token_stats = shared.join(
        probes.select(F.explode("tokens").alias("token")).distinct(), "token"
    )
    hash_rank = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("holders")
    index, bucket_metrics = materialize_with_metrics(
        lookup(_build_postings(texts, likeness), probe_token_stats, "token", "inner")
        .groupBy(
            "token",
            "excerpt",
            "doc_id",
            F.floor(F.log(_BUCKET_GROWTH, F.greatest(hash_rank, F.lit(1)))).alias(
                "lot"
            ),
        )
        .agg(F.min("begin").alias("begin"), F.max("end").alias("end")),
        numbers=F.sort_array(F.collect_set("lot")),
    )
    for bucket in bucket_metrics["numbers"]:
        matches = materialize(
            _deduplicate_passages(
                verify_pairs(_pairs(probes, index.where(F.col("lot") == bucket), texts))
            )
        )
        passages = passages.unionByName(matches)
        previous_probes = probes
        probes = materialize(_filter_uncovered_probes(probes, matches))
        release(previous_probes)
        if probes.isEmpty():
            break
    return passages


def _filter_same_source(queries: DataFrame, excerpts: DataFrame) -> DataFrame:
    """Keep the excerpts whose `source_doc_id` appears in `queries`."""
    return lookup(
        excerpts,
        queries.select("source_doc_id").distinct(),
        "source_doc_id",
        "left_semi",
    )


def _merge_overlapping_excerpts(excerpts: DataFrame) -> DataFrame:
    """Merge a text's overlapping excerpts to avoid comparing a span repeatedly. `members` lists the original IDs."""
    begin, overlap = F.col("begin"), F.col("overlap")
    window = Window.partitionBy("doc_id", "text_hash", "page").orderBy(
        "begin", "excerpt"
    )
    max_previous_end = F.max(begin + F.length("text")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed_text = F.substr(
        F.col("text"), (F.greatest(overlap, F.lit(0)) + 1).cast("int")
    )
    merged_text = F.aggregate(
        "parts.text", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    return (
        excerpts.withColumn("page", F.floor(begin / _MERGED_BYTES))
        .withColumn("overlap", max_previous_end - begin)
        .withColumn("stretch", F.count_if(overlap < 0).over(window))
        .groupBy("doc_id", "text_hash", "page", "stretch")
        .agg(
            F.min("excerpt").alias("excerpt"),
            F.min("begin").alias("begin"),
            F.sort_array(
                F.collect_list(F.struct("begin", "excerpt", trimmed_text.alias("text")))
            ).alias("parts"),
        )
        .select(
            "excerpt",
            "doc_id",
            "begin",
            merged_text.alias("text"),
            F.col("parts.excerpt").alias("members"),
        )
    )


def _build_postings(excerpts: DataFrame, likeness: SimilarityCriteria) -> DataFrame:
    """Build one posting per shingle occurrence, with the byte range that a match containing it could span."""
    return excerpts.select("excerpt", "doc_id", "begin", "text").mapInArrow(
        partial(_emit_postings, likeness),
        "token long, excerpt long, doc_id long, begin long, end long",
    )


def _build_probes(
    excerpts: DataFrame, shared: DataFrame, likeness: SimilarityCriteria
) -> DataFrame:
    """Build a probe for each subsequence that may have a match. Any match contains at least one of its `tokens`."""

    @F.arrow_udf(from_arrow_type(_PROBES_TYPE))
    def select_probes(texts: pa.Array, lacking: pa.Array, held: pa.Array) -> pa.Array:
        shingled = shingle_batch(texts.to_pylist(), likeness.shingle_words)
        return pa.array(
            map(
                partial(_select_probe_tokens, likeness),
                shingled,
                lacking.to_pylist(),
                held.to_pylist(),
            ),
            _PROBES_TYPE,
        )

    tokens_in_earlier_docs = (
        lookup(
            excerpts.withColumn("token", F.explode("lacking")), shared, "token", "inner"
        )
        .where(F.col("first") < F.col("doc_id"))
        .groupBy("excerpt", "n_needed")
        .agg(F.collect_list(F.array("token", "holders")).alias("held"))
        .where(F.size("held") >= F.col("n_needed"))
    )
    start = F.col("start")
    return (
        excerpts.join(tokens_in_earlier_docs, "excerpt")
        .withColumn("probes", select_probes("text", "lacking", "held"))
        .select(
            "excerpt", "doc_id", "text_hash", "source_doc_id", start, F.inline("probes")
        )
        .withColumns({"begin": start + F.col("begin"), "end": start + F.col("end")})
        .drop("start")
    )


def _filter_uncovered_probes(probes: DataFrame, passages: DataFrame) -> DataFrame:
    """Keep the probes that no passage overlaps. Removing the passages already breaks up the other subsequences."""
    span = F.col("cut")
    key_conditions = [F.col(name) == span[name] for name in ("doc_id", "text_hash")]
    passage_spans = passages.select(
        F.struct("doc_id", "text_hash", "begin", "end").alias("cut")
    )
    return probes.join(
        passage_spans,
        [*key_conditions, F.col("begin") < span["end"], span["begin"] < F.col("end")],
        "left_anti",
    )


def _pairs(probes: DataFrame, index: DataFrame, texts: DataFrame) -> DataFrame:
    """Pair each excerpt with those of earlier documents containing a probe token, adding both text spans to compare."""
    query_bounds, source_bounds = (
        [
            F.min(f"{prefix}begin").alias(f"{prefix}begin"),
            F.max(f"{prefix}end").alias(f"{prefix}end"),
        ]
        for prefix in ("", "source_")
    )
    grouped_probes = probes.withColumn("token", F.explode("tokens")).groupBy(
        "excerpt", "doc_id", "text_hash", "token"
    )
    source_postings = index.select(
        "token", *(F.col(name).alias(f"source_{name}") for name in index.columns)
    )
    pairs = (
        lookup(grouped_probes.agg(*query_bounds), source_postings, "token", "inner")
        .where(F.col("source_doc_id") < F.col("doc_id"))
        # Set the partition count explicitly because the rows grow much larger once the texts are joined.
        .repartition(shuffle_partitions(probes), "excerpt", "source_excerpt")
        .groupBy("excerpt", "doc_id", "text_hash", "source_excerpt", "source_doc_id")
        .agg(*query_bounds, *source_bounds)
    )
    for prefix in ("", "source_"):
        begin = F.col(f"{prefix}begin")
        end = F.col(f"{prefix}end")
        full_excerpt = F.col("whole")
        text_lookup = texts.select(
            F.col("excerpt").alias(f"{prefix}excerpt"),
            F.struct("begin", "text").alias("whole"),
        )
        span_text = F.substring(
            full_excerpt["text"],
            (begin - full_excerpt["begin"] + 1).cast("int"),
            (end - begin).cast("int"),
        )
        pairs = (
            lookup(pairs, text_lookup, f"{prefix}excerpt")
            .withColumn(f"{prefix}text", span_text)
            .drop("whole")
        )
    return pairs


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    earliest_source = F.min(
        F.struct("source_doc_id", "source_begin", "source_end", "similarity")
    ).alias("source")
    key_columns = ["doc_id", "text_hash", "begin", "end"]
    return (
        passages.groupBy(*key_columns)
        .agg(earliest_source)
        .select(*key_columns, "source.*")
    )


def _emit_postings(
    likeness: SimilarityCriteria, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    max_span = int(likeness.span / likeness.min_similarity)
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + 1
        for row_slice in slice_by_size(sizes):
            chunk = batch[row_slice]
            offsets = sizes_to_offsets(sizes[row_slice])
            tokens, begins, ends = shingle(
                b" ".join(chunk["text"].to_pylist()), likeness.shingle_words
            )
            row_starts = np.searchsorted(begins, offsets[:-1])
            row_stops = np.searchsorted(ends, offsets[1:])
            row_idx, position = enumerate_groups(row_stops - row_starts)
            token_idx = row_starts[row_idx] + position
            byte_shift = (chunk["begin"].to_numpy() - offsets[:-1])[row_idx]
            yield pa.record_batch(
                {
                    "token": tokens[token_idx].view(np.int64),
                    "excerpt": chunk["excerpt"].take(row_idx),
                    "doc_id": chunk["doc_id"].take(row_idx),
                    "begin": begins[
                        np.maximum(token_idx - max_span, row_starts[row_idx])
                    ]
                    + byte_shift,
                    "end": ends[
                        np.minimum(token_idx + max_span, row_stops[row_idx] - 1)
                    ]
                    + byte_shift,
                }
            )


def _select_probe_tokens(
    likeness: SimilarityCriteria,
    excerpt: ShingledText,
    lacking: list[int],
    held: list[list[int]],
) -> list[tuple]:
    """Return (begin, end, probe tokens) for each subsequence that shares enough shingles with earlier excerpts."""
    span = likeness.span
    tokens = excerpt.tokens.view(np.int64)
    token_counts = dict.fromkeys(lacking, 0) | dict(held)
    frequencies = np.array(
        [token_counts.get(token, np.inf) for token in tokens.tolist()], float
    )
    first_idx = np.flatnonzero(
        count_per_subsequence(frequencies == 0, span) <= likeness.max_lacking
    )
    first_idx = first_idx[
        (frequencies[first_idx] > 0) & (frequencies[first_idx + span - 1] > 0)
    ]
    if not len(first_idx):
        return []

    last_idx = first_idx + span - 1
    sorted_idx = first_idx[:, None] + np.argsort(
        sliding_window_view(frequencies, span)[first_idx], kind="stable"
    )
    rarest_idx = sorted_idx[:, : likeness.max_lacking + 1]
    rarer_end_idx = np.where(
        frequencies[first_idx] <= frequencies[last_idx], first_idx, last_idx
    )[:, None]
    probe_idx = np.where(
        frequencies[rarer_end_idx] < frequencies[rarest_idx].sum(axis=1, keepdims=True),
        rarer_end_idx,
        rarest_idx,
    )
    is_searchable = (frequencies[probe_idx] > 0) & np.isfinite(frequencies[probe_idx])
    probe_tokens = (
        tokens[indices[mask]].tolist()
        for indices, mask in zip(probe_idx, is_searchable)
    )
    return [
        probe
        for probe in zip(
            excerpt.begins[first_idx].tolist(),
            excerpt.ends[last_idx].tolist(),
            probe_tokens,
        )
        if probe[2]
    ]
