"""Document fingerprints as bottom-k sketches of shingle hashes, using only built-in Spark functions.

A sketch is the ascending array of the k smallest distinct 64-bit hashes of a text's word shingles (Broder, "On the
resemblance and containment of documents", 1997). A sketch with fewer than k entries contains every hash, so its
estimates are exact. Sketches must be built with the same k to be merged or compared.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.documents import ascii_lower, text_or_empty, split_words

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def compute_sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a text, ignoring ASCII case and whitespace differences.

    Text shorter than `shingle_words` words forms a single shingle. Null or blank text yields an empty sketch.
    """

    def hash_shingles(words: Column) -> Column:
        first_words = F.slice(
            words, 1, F.greatest(F.size(words) - (shingle_words - 1), F.lit(1))
        )
        return F.transform(
            first_words,
            lambda word, i: F.xxhash64(
                word, *(F.get(words, i + offset) for offset in range(1, shingle_words))
            ),
        )

    word_hashes = F.transform(
        split_words(ascii_lower(F.coalesce(text, F.lit("")))),
        lambda word: F.xxhash64(word),
    )
    return _bottom_k(F.array_distinct(_evaluate_once(word_hashes, hash_shingles)), k)


def fingerprint_documents(
    documents: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a `sketch` column computed from each row's text. Requires no shuffle and does not depend on IDs."""
    return documents.withColumn(
        "sketch", compute_sketch(text_or_empty(), k, shingle_words)
    )


def merge_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two shingle sets.

    Merging the sketches of chunks that overlap by `shingle_words - 1` words gives exactly the sketch of the full text.
    """
    return _bottom_k(F.array_union(left, right), k)


def merge_sketches_by_key(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Group by `keys` (for example, the document source) and return the keys with each group's merged `sketch`.

    Each task emits only its k smallest hashes per group, so groups can be arbitrarily large. Null keys form their own
    group, and null sketches are treated as empty.
    """
    hashes_df = df.select(
        F.struct(*keys).alias("group"), F.explode_outer("sketch").alias("hash")
    )
    rank = F.dense_rank().over(
        Window.partitionBy("group").orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k_df = (
        hashes_df.distinct().withColumn("rank", rank).filter(F.col("rank") <= k)
    )
    merged_df = bottom_k_df.groupBy("group").agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )
    return merged_df.select("group.*", "sketch")


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets from their sketches. Returns 1 if both are empty."""

    def estimate(threshold: Column) -> Column:
        return _ratio_or_one(
            _count_up_to(F.array_intersect(left, right), threshold),
            _count_up_to(F.array_union(left, right), threshold),
        )

    return _evaluate_once(
        F.least(_sketch_threshold(left, k), _sketch_threshold(right, k)), estimate
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of `query`'s shingles that are contained in `reference`.

    Returns 1 if `query` is empty, and null if `reference` is so much larger that no `query` hash falls within its
    sketch threshold.
    """

    def estimate(threshold: Column) -> Column:
        return F.try_divide(
            F.size(F.array_intersect(query, reference)), _count_up_to(query, threshold)
        )

    return F.when(F.size(query) == 0, 1.0).otherwise(
        _evaluate_once(_sketch_threshold(reference, k), estimate)
    )


def estimate_distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the distinct shingle count as k - 1 divided by the fraction of the hash range the sketch covers."""
    range_fraction = F.get(sketch, k - 1).cast("double") / 2.0**64 + 0.5
    return F.coalesce(
        F.try_divide(F.lit(k - 1), range_fraction), F.size(sketch).cast("double")
    )


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string of 16 lowercase hex digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def _bottom_k(distinct_hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(distinct_hashes), 1, k)


def _sketch_threshold(sketch: Column, k: int) -> Column:
    """Return the inclusive threshold up to which the sketch contains every shingle hash of its text."""
    return F.coalesce(F.get(sketch, k - 1), F.lit((1 << 63) - 1))


def _count_up_to(hashes: Column, threshold: Column) -> Column:
    return F.size(F.filter(hashes, lambda value: value <= threshold))


def _ratio_or_one(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator == 0, 1.0).otherwise(numerator / denominator)


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return F.transform(F.array(expr), func)[0]
