"""Remove passages that are exact or near duplicates of a passage in a document with a smaller id.

1. Compute a few banded MinHash signatures for the subsequences of `min_words` words, using compact windows.
2. Link each occurrence of a signature only to the first one, so a passage shared by n documents costs n links.
3. Merge overlapping links between two documents into candidate intervals.
4. Verify each candidate with an exact comparison of its two excerpts.
5. Where an excerpt is not verbatim in its source, also match each of its subsequences by exact hash. The first
   occurrence of a signature may differ just where two later ones agree, so this ensures no exact duplicate is missed.
6. Search the later occurrences for any subsequence that is still unmatched, as it may be a near duplicate of one.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from storepulse.llm.alignment import (
    SimilarityCriteria,
    Match,
    ShingledText,
    count_per_subsequence,
    find_shared_runs,
    shingle,
    shingle_batch,
    find_similar_spans,
)
from storepulse.llm.compact_windows import band_signatures, odd_multipliers
from storepulse.llm.documents import (
    join_lookup,
    shuffle_partitions,
    text_hash,
    text_or_empty,
    with_struct_fields,
)
from storepulse.llm.later_holders import add_later_matches
from storepulse.llm.occurrences import (
    find_duplicate_occurrences,
    sample_for_partitioning,
)
from storepulse.llm.tasks import sizes_to_offsets, slice_by_size, ship_library
from storepulse.operators.joins import lookup
from storepulse.scratch import materialize

_PAGE_BYTES = 1 << 18
_SLICE_BYTES = 1 << 15
_SPAN_KEYS = ["doc_id", "text_hash", "begin", "end"]
_PAIR_KEYS = ["doc_id", "text_hash", "source_doc_id", "source_text_hash"]
_EXCERPT_KEYS = ["doc_id", "text_hash", "begin", "source_doc_id"]
_PASSAGE_TYPE = pa.struct(
    dict.fromkeys(
        ["begin", "end", "source_doc_id", "source_begin", "source_end"], pa.int64()
    )
    | {"similarity": pa.float64()}
)
_SUBSEQUENCE_TYPE = pa.struct(
    dict.fromkeys(["hash", "second_hash", "begin", "end"], pa.int64())
)
_VERIFIED_SCHEMA = pa.schema(
    dict.fromkeys(_EXCERPT_KEYS, pa.int64())
    | {"passages": pa.list_(_PASSAGE_TYPE), "unmatched": pa.list_(_SUBSEQUENCE_TYPE)}
    | {"text": pa.binary(), "lacking": pa.list_(pa.int64()), "n_needed": pa.int64()}
)
_REMAINDER_TYPE = pa.struct({"text": pa.string(), "n_removed_words": pa.int64()})


@dataclass(frozen=True)
class PassageSearchConfig(SimilarityCriteria):
    """Similarity criteria and MinHash LSH settings for duplicate passage search.

    Two subsequences of similarity s share a signature with probability 1 - (1 - s ** hashes_per_band) ** bands,
    which is 0.98 for s = 0.8 with the defaults. A longer passage has several chances to share one.
    """

    bands: int = 4
    hashes_per_band: int = 2


def find_duplicate_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row per passage duplicated from a document with a smaller id. A document's passages may overlap.

    Returns `doc_id`, `text_hash`, `begin`, `end`, `source_doc_id`, `source_begin`, `source_end` and `similarity`.
    Offsets are in UTF-8 bytes and end-exclusive. Rows that share an id count as one document, and duplicates within a
    document are not reported. Rows with a null id are ignored.
    """
    ship_library(documents.sparkSession)
    texts = documents.where(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"),
        text_hash().alias("text_hash"),
        text_or_empty().cast("binary").alias("text"),
    )
    signatures, sample = (
        df.mapInArrow(
            partial(_compute_signatures, search),
            "signature long, doc_id long, text_hash long, begin long, end long",
        )
        for df in (texts, sample_for_partitioning(texts))
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.mapInArrow(
            partial(_verify_candidates, search), from_arrow_schema(_VERIFIED_SCHEMA)
        )

    def explode_passages(verified: DataFrame) -> DataFrame:
        return verified.select("doc_id", "text_hash", F.inline("passages"))

    with _eager_shuffle_cleanup(documents.sparkSession):
        candidates = _merge_intervals(
            find_duplicate_occurrences(
                signatures, sample, ["signature"], _SPAN_KEYS, min_documents=2
            )
        )
        verified = materialize(
            verify_pairs(_with_excerpts(candidates, texts)).withColumn(
                "excerpt", F.monotonically_increasing_id()
            )
        )
        unmatched, sample = (
            df.select("doc_id", "text_hash", F.inline("unmatched"))
            for df in (verified, sample_for_partitioning(verified))
        )
        duplicates = find_duplicate_occurrences(
            unmatched, sample, ["hash", "second_hash"], _SPAN_KEYS, min_documents=2
        )
        exact_matches = _merge_intervals(
            duplicates.where(F.col("doc_id") != F.col("first.doc_id"))
        ).drop("source_text_hash")
        passages = explode_passages(verified).unionByName(
            materialize(exact_matches).withColumn("similarity", F.lit(1.0))
        )
        inexact_excerpts = verified.where(F.isnotnull("text")).drop("passages")
        return add_later_matches(
            passages,
            inexact_excerpts,
            search,
            lambda pairs: explode_passages(verify_pairs(pairs)),
        )


def drop_repeated_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove the `find_duplicate_passages` matches from each `text`, and add `passages` and `n_removed_words`.

    Every row is returned. A text without duplicate passages is unchanged, so null stays null.
    """
    passages = F.sort_array(F.collect_set(F.struct(*_PASSAGE_TYPE.names))).alias(
        "passages"
    )
    passages_by_doc = materialize(
        find_duplicate_passages(documents, search)
        .groupBy("doc_id", "text_hash")
        .agg(passages)
    )
    annotated = join_lookup(
        documents, passages_by_doc, doc_id=F.col("doc_id"), text_hash=text_hash()
    )
    annotated = annotated.withColumn("passages", F.coalesce("passages", F.array()))

    @F.arrow_udf("text string, n_removed_words long")
    def strip_passages_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            (
                _strip_passages(text.as_py(), spans.as_py())
                for text, spans in zip(texts, span_lists)
            ),
            _REMAINDER_TYPE,
        )

    return with_struct_fields(
        annotated, strip_passages_udf(F.col("text").cast("binary"), "passages")
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a step's shuffle files once its result is stored, without waiting for garbage collection."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, True)
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def _merge_intervals(links: DataFrame) -> DataFrame:
    """Merge the links between a pair of texts whose spans overlap in both texts.

    A new interval starts on each page of `_PAGE_BYTES`, which bounds the size of the excerpts compared at once. Every
    subsequence still lies within one interval, because it lies within one link.
    """
    page = F.floor(F.col("begin") / _PAGE_BYTES)
    links = links.select(
        *_SPAN_KEYS,
        *(F.col("first")[name].alias(f"source_{name}") for name in _SPAN_KEYS),
    )
    pair_window = Window.partitionBy(*_PAIR_KEYS).orderBy(
        "begin", "end", "source_begin", "source_end"
    )
    starts_new_interval = (
        (
            F.col("begin")
            > F.max("end").over(pair_window.rowsBetween(Window.unboundedPreceding, -1))
        )
        | (F.col("source_begin") > F.lag("source_end").over(pair_window))
        | (F.col("source_end") < F.lag("source_begin").over(pair_window))
        | (page != F.lag(page).over(pair_window))
    )
    return (
        links.withColumn("is_apart", starts_new_interval)
        .withColumn("interval", F.count_if("is_apart").over(pair_window))
        .groupBy(*_PAIR_KEYS, "interval")
        .agg(
            *(F.min(name).alias(name) for name in ("begin", "source_begin")),
            *(F.max(name).alias(name) for name in ("end", "source_end")),
        )
        .drop("interval")
    )


def _with_excerpts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each candidate's two excerpts as `text` and `source_text`, using a single join with the texts.

    Texts are joined in slices to avoid copying a very long text in full for each of its many candidates.
    """

    def explode_slice_offsets(begin: Column, end: Column) -> Column:
        return F.explode(
            F.sequence(begin - begin % _SLICE_BYTES, end, F.lit(_SLICE_BYTES))
        ).alias("slice")

    def extract_text(begin: Column, end: Column) -> Column:
        return F.substring(
            "text", (begin + 1).cast("int"), (end - begin).cast("int")
        ).alias("text")

    def concat_slices(side: str) -> Column:
        parts = F.sort_array(
            F.array_distinct(
                F.collect_list(F.when(F.col("side") == side, F.struct(start, "text")))
            )
        )
        return F.aggregate(
            parts["text"], F.lit(b""), lambda acc, part: F.concat(acc, part)
        ).alias(side)

    start = F.col("slice")
    side_prefixes = {"text": "", "source_text": "source_"}
    span_structs = [
        F.struct(
            F.lit(side).alias("side"),
            *(F.col(prefix + name).alias(name) for name in _SPAN_KEYS),
        )
        for side, prefix in side_prefixes.items()
    ]
    spans = candidates.select(
        F.struct("*").alias("candidate"), F.inline(F.array(*span_structs))
    )
    text_slices = texts.select(
        "*", explode_slice_offsets(F.lit(0), F.length("text"))
    ).withColumn("text", extract_text(start, start + _SLICE_BYTES))
    return (
        lookup(
            spans.select("*", explode_slice_offsets(F.col("begin"), F.col("end"))),
            text_slices,
            ["doc_id", "text_hash", "slice"],
        )
        .select(
            "candidate.*",
            "side",
            start,
            extract_text(F.greatest("begin", start) - start, F.col("end") - start),
        )
        .repartition(shuffle_partitions(candidates), *_SPAN_KEYS)
        .groupBy(*candidates.columns)
        .agg(*map(concat_slices, side_prefixes))
    )


def _compute_signatures(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bands = odd_multipliers("min-hash", search.bands * search.hashes_per_band).reshape(
        search.bands, -1
    )
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + 1
        for row_slice in slice_by_size(sizes):
            chunk = batch[row_slice]
            doc_offsets = sizes_to_offsets(sizes[row_slice])
            tokens, begins, ends = shingle(
                b" ".join(chunk["text"].to_pylist()), search.shingle_words
            )
            starts = np.searchsorted(begins, doc_offsets[:-1])
            stops = np.searchsorted(ends, doc_offsets[1:])
            for multipliers in bands:
                first, last, signature = band_signatures(
                    tokens, starts, stops, search.span, multipliers
                )
                doc_indices = np.searchsorted(doc_offsets, begins[first], "right") - 1
                yield pa.record_batch(
                    {
                        "signature": signature.view(np.int64),
                        "doc_id": chunk["doc_id"].take(doc_indices),
                        "text_hash": chunk["text_hash"].take(doc_indices),
                        "begin": begins[first] - doc_offsets[doc_indices],
                        "end": ends[last + search.span - 1] - doc_offsets[doc_indices],
                    }
                )


def _verify_candidates(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    weights = odd_multipliers("subsequence", 2 * search.span).reshape(2, -1)
    for batch in batches:
        for row_slice in slice_by_size(pc.binary_length(batch["text"]).to_numpy()):
            chunk = batch[row_slice]
            shingled_sides = (
                shingle_batch(chunk[side].to_pylist(), search.shingle_words)
                for side in ("text", "source_text")
            )
            candidates = chunk.select(
                ["doc_id", "begin", "source_doc_id", "source_begin"]
            ).to_pylist()
            passages, unmatched, missing_tokens, n_needed = zip(
                *map(
                    partial(_compare_excerpts, search, weights),
                    candidates,
                    *shingled_sides,
                )
            )
            unmatched_counts = np.array([array.shape[1] for array in unmatched])
            subsequences = pa.StructArray.from_arrays(
                list(np.concatenate(unmatched, axis=1)), _SUBSEQUENCE_TYPE.names
            )
            results = [
                list(passages),
                pa.ListArray.from_arrays(
                    sizes_to_offsets(unmatched_counts), subsequences
                ),
                pc.if_else(unmatched_counts > 0, chunk["text"], None),
                pa.ListArray.from_arrays(
                    sizes_to_offsets(list(map(len, missing_tokens))),
                    np.concatenate(missing_tokens).view(np.int64),
                ),
                list(n_needed),
            ]
            yield pa.record_batch(
                [*chunk.select(_EXCERPT_KEYS).columns, *results],
                schema=_VERIFIED_SCHEMA,
            )


def _compare_excerpts(
    search: PassageSearchConfig,
    weights: np.ndarray,
    candidate: dict,
    ours: ShingledText,
    theirs: ShingledText,
) -> tuple[list[tuple], np.ndarray, np.ndarray, int]:
    """Return the verified passages, subsequences not verbatim in the source, and the `_find_missing_tokens` result."""
    begin = candidate["begin"]
    source_doc_id = candidate["source_doc_id"]
    source_begin = candidate["source_begin"]
    missing_token_info = ours.tokens[:0], 0
    if np.array_equal(ours.tokens, theirs.tokens):
        matches, unmatched = [
            Match(0, len(ours.tokens), 0, len(ours.tokens))
        ], np.zeros((4, 0), np.int64)
    else:
        tokens = ours.tokens.tolist(), theirs.tokens.tolist()
        runs = find_shared_runs(*tokens)
        matches = list(
            find_similar_spans(*tokens, runs, search.span, search.min_similarity)
        )
        unmatched = _hash_unmatched_subsequences(ours, runs, begin, weights)
        if source_doc_id != candidate["doc_id"]:
            missing_token_info = _find_missing_tokens(
                search, ours.tokens, runs, matches
            )
    passages = [
        (
            begin + ours.begins[match.start],
            begin + ours.ends[match.stop - 1],
            source_doc_id,
            source_begin + theirs.begins[match.source_start],
            source_begin + theirs.ends[match.source_stop - 1],
            match.similarity,
        )
        for match in (matches if source_doc_id != candidate["doc_id"] else ())
    ]
    return passages, unmatched, *missing_token_info


def _find_missing_tokens(
    criteria: SimilarityCriteria,
    tokens: np.ndarray,
    runs: list[Match],
    matches: list[Match],
) -> tuple[np.ndarray, int]:
    """Return the tokens missing from the source, and the minimum number of them a near duplicate must contain.

    Only subsequences that overlap no match are considered.
    """
    gap_bounds = zip(
        [0, *(match.stop for match in matches)],
        [*(match.start for match in matches), len(tokens)],
    )
    gaps = [
        slice(start, stop)
        for start, stop in gap_bounds
        if stop - start >= criteria.span
    ]
    if not gaps:
        return tokens[:0], 0
    is_missing = np.ones(len(tokens), bool)
    for run in runs:
        is_missing[run.start : run.stop] = False
    min_missing = min(
        count_per_subsequence(is_missing[gap], criteria.span).min() for gap in gaps
    )
    return np.concatenate([tokens[gap][is_missing[gap]] for gap in gaps]), max(
        1, min_missing - criteria.max_lacking
    )


def _hash_unmatched_subsequences(
    excerpt: ShingledText, runs: list[Match], begin: int, weights: np.ndarray
) -> np.ndarray:
    """Return two hashes and the begin and end offsets of each subsequence not contained in any shared run."""
    span = weights.shape[1]
    is_unmatched = np.ones(len(excerpt.tokens) - span + 1, bool)
    for run in runs:
        is_unmatched[run.start : max(0, run.stop - span + 1)] = False
    starts = np.flatnonzero(is_unmatched)
    hashes = (
        np.correlate(excerpt.tokens, multipliers)[starts].view(np.int64)
        for multipliers in weights
    )
    return np.stack(
        [
            *hashes,
            begin + excerpt.begins[starts],
            begin + excerpt.ends[starts + span - 1],
        ]
    )


def _strip_passages(
    text: bytes | None, passages: list[dict]
) -> tuple[bytes | None, int]:
    """Return the text without `passages`, which must be sorted by `begin`, and the number of words removed."""
    if not passages:
        return text, 0
    segments, cursor = [], 0
    for passage in passages:
        segments.append(text[cursor : passage["begin"]])
        cursor = max(cursor, passage["end"])
    cleaned_text = b"".join([*segments, text[cursor:]])
    return cleaned_text, len(text.split()) - len(cleaned_text.split())
