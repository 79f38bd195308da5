"""Tests for cross-document line deduplication and its underlying range-partitioned sort."""

import random
from collections import Counter

from pyspark.sql import functions as F

from storepulse.llm import lines, occurrences, queries
from tests.comparing import assert_rows, assert_same_table, run_sql
from tests.llm.corpora import create_documents_df, generate_text, write_corpus

SQL = queries.DEDUPLICATED_LINES_SQL
FOOTER = "twenty code points é"


def test_digests_match_reference_sql(spark, corpus_dir):
    assert_same_table(
        queries.deduplicated_lines(spark, corpus_dir), run_sql(SQL, corpus_dir)
    )


def test_deduplicates_lines_across_range_partitions(
    spark, tmp_path, as_if_large, use_settings
):
    use_settings({"spark.sql.shuffle.partitions": "40"})
    rng = random.Random(0)
    line_pool = [FOOTER] * 150 + [generate_text(seed, 6) for seed in range(300)]
    input_dir = write_corpus(
        tmp_path,
        [(i % 190, "\n".join(rng.choices(line_pool, k=6))) for i in range(200)],
    )
    assert_same_table(
        queries.deduplicated_lines(spark, input_dir), run_sql(SQL, input_dir)
    )


ROWS = [
    (
        1,
        f"\t{FOOTER}\r\nbody\n{FOOTER.upper()}\n{FOOTER[1:]}\nheld by just two documents",
    ),
    (2, FOOTER.capitalize()),
    (3, f"{FOOTER}\n{FOOTER[1:]}\n{FOOTER}\nheld by just two documents"),
    (3, f"held by just two documents\n{FOOTER[1:]}"),
    (None, FOOTER),
    (4, None),
]


def test_drop_repeated_lines_matches_hand_computed_result(spark):
    cleaned = lines.drop_repeated_lines(create_documents_df(spark, ROWS)).select(
        "doc_id", "text", "n_lines", "n_dropped"
    )
    unchanged = [(*row, count, 0) for row, count in zip(ROWS[2:], (4, 2, 1, 1))]
    assert_rows(
        cleaned, [(1, ROWS[0][1].partition("\n")[2], 5, 1), (2, "", 1, 1), *unchanged]
    )


def test_bitmaps_encode_runs_of_retained_lines(spark):
    bitmaps = lines.build_keep_bitmaps(
        create_documents_df(spark, ROWS), keep_largest_id=False
    ).collect()
    runs = {row.doc_id: list(map(tuple, row.keep_bitmap)) for row in bitmaps}
    assert runs == {2: [(1, None)], 3: [(1, 1), (3, None)]}


def test_skewed_hash_is_split_across_range_partitions(spark):
    skewed_df = spark.range(24_000).select(
        F.xxhash64(F.when(F.col("id") % 3 > 0, F.col("id"))).alias("hash"), "id"
    )
    bounds = occurrences.compute_range_bounds(
        occurrences.sample_for_partitioning(skewed_df), ["hash", "id"]
    )[:-1]
    range_ids = [
        row.range
        for row in sorted(
            occurrences.with_range_id(skewed_df, ["hash", "id"], bounds).collect()
        )
    ]
    assert (
        range_ids == sorted(range_ids)
        and max(Counter(range_ids).values()) < 1.5 * 24_000 / 8
    )
