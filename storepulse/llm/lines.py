"""Line-level deduplication of boilerplate such as menus and footers. Uses only built-in Spark functions.

Duplicates are found by sorting 128-bit line hashes, never text. The result is a run-length-encoded keep bitmap per
document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.documents import (
    WHITE_SPACE,
    ascii_lower,
    join_lookup,
    unused_column_name,
    text_hash,
    text_or_empty,
)
from storepulse.llm.occurrences import (
    find_duplicate_occurrences,
    sample_for_partitioning,
)
from storepulse.scratch import materialize

MIN_CHARS = 20
MIN_DOCUMENTS = 3


def build_keep_bitmaps(
    documents: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    keep_largest_id: bool = True,
) -> DataFrame:
    """Return one row (`doc_id`, `text_hash`, `keep_bitmap`) per document with lines to drop. Others are omitted.

    Text is split on line feeds, and each line is trimmed and lowercased to form its deduplication key. A key of at
    least `min_chars` code points that appears in `min_documents` or more documents is kept only in the one with the
    largest id (the smallest if `keep_largest_id` is false), which retains all its occurrences. `keep_bitmap` lists the
    zero-indexed runs (`first`, `length`) of kept lines; the last run has a null length and extends to the end.

    Rows that share an id count as one document, but each text gets its own bitmap. Rows with a null id are ignored.
    """
    # Bitwise NOT reverses the sort order of ids and is its own inverse.
    id_sort_key = F.bitwise_not if keep_largest_id else F.col
    keys = F.transform(
        _split_lines(), lambda line: ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))
    )

    def hash_line(key: Column, position: Column) -> Column:
        hashes = F.xxhash64(key).alias("hash"), F.xxhash64(F.lit(1), key).alias(
            "second_hash"
        )
        return F.when(
            F.length(key) >= min_chars, F.struct(*hashes, position.alias("position"))
        )

    hashed_documents = materialize(
        documents.filter(F.isnotnull("doc_id")).select(
            id_sort_key("doc_id").alias("turn"),
            text_hash().alias("text_hash"),
            F.array_compact(F.transform(keys, hash_line)).alias("lines"),
        )
    )
    lines, sample = (
        df.select("turn", "text_hash", F.inline("lines"))
        for df in (hashed_documents, sample_for_partitioning(hashed_documents))
    )
    duplicates = find_duplicate_occurrences(
        lines,
        sample,
        ["hash", "second_hash"],
        ["turn", "text_hash", "position"],
        min_documents,
    )
    return (
        duplicates.filter(F.col("turn") != F.col("first.turn"))
        .groupBy(id_sort_key("turn").alias("doc_id"), "text_hash")
        .agg(F.sort_array(F.collect_set("position")).alias("dropped"))
        .select(
            "doc_id",
            "text_hash",
            _kept_line_runs(F.col("dropped")).alias("keep_bitmap"),
        )
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each `text` to its kept lines, and add `n_lines` (before filtering) and `n_dropped`. No rows are removed.

    Text with no dropped lines is unchanged. Null text stays null and counts as one empty line.
    """
    bitmap_col, lines_col, kept_lines_col = (
        unused_column_name(documents, name) for name in ("_bitmap", "_lines", "_kept")
    )
    bitmaps = bitmaps.select(
        "doc_id", "text_hash", F.col("keep_bitmap").alias(bitmap_col)
    )
    runs = F.transform(
        bitmap_col,
        lambda run: F.slice(
            lines_col, run["first"] + 1, F.coalesce(run["length"], F.size(lines_col))
        ),
    )
    return (
        join_lookup(documents, bitmaps, doc_id=F.col("doc_id"), text_hash=text_hash())
        .withColumn(lines_col, _split_lines())
        .withColumn(kept_lines_col, F.flatten(runs))
        .withColumns(
            {
                "text": F.coalesce(F.array_join(kept_lines_col, "\n"), F.col("text")),
                "n_lines": F.size(lines_col).cast("long"),
                "n_dropped": F.coalesce(
                    F.size(lines_col) - F.array_size(kept_lines_col), F.lit(0)
                ).cast("long"),
            }
        )
        .drop(bitmap_col, lines_col, kept_lines_col)
    )


def drop_repeated_lines(
    documents: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    keep_largest_id: bool = True,
) -> DataFrame:
    """Deduplicate lines across documents by running `build_keep_bitmaps`, then `apply_bitmaps`."""
    # Materialize the bitmaps so Spark knows their size and, if they are small, broadcasts them to avoid shuffling text.
    return apply_bitmaps(
        documents,
        materialize(
            build_keep_bitmaps(documents, min_chars, min_documents, keep_largest_id)
        ),
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _kept_line_runs(dropped_positions: Column) -> Column:
    """Run-length encode the zero-based line positions not in `dropped_positions`, which must be sorted."""
    starts = F.array_prepend(
        F.transform(dropped_positions, lambda position: position + 1), 0
    )
    runs = F.zip_with(
        starts,
        dropped_positions,
        lambda start, end: F.struct(
            start.alias("first"), (end - start).alias("length")
        ),
    )
    return F.filter(runs, lambda run: ~run["length"].eqNullSafe(0))
