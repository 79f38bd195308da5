"""Tests for compact windows and passage deduplication against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from storepulse.llm import later_holders, passages, queries
from storepulse.llm.alignment import find_shared_runs, shingle, find_similar_spans
from storepulse.llm.compact_windows import (
    band_signatures,
    compact_windows,
    odd_multipliers,
)
from tests.llm.corpora import (
    create_documents_df,
    jaccard,
    generate_text,
    shingles,
    words,
)

STARTS = np.array([0, 3, 60, 64])
ENDS = np.array([3, 58, 60, 150])


@pytest.mark.parametrize("alphabet", [1, 4, 1000])
def test_each_long_subsequence_maps_to_one_window_with_its_minhash(alphabet):
    hashes = np.random.default_rng(0).choice(odd_multipliers("test", alphabet), 150)
    windows = compact_windows(hashes, STARTS, ENDS, 8).T
    for start, end in zip(STARTS, ENDS):
        for first in range(start, end):
            for stop in range(first + 8, end + 1):
                window_hashes = [
                    hashes[center]
                    for left, center, right in windows
                    if left <= first <= center < stop <= right
                ]
                assert window_hashes == [hashes[first:stop].min()]


def test_signatures_match_iff_all_minhashes_match():
    tokens = np.random.default_rng(1).choice(odd_multipliers("test", 30), 150)
    multipliers = odd_multipliers("band", 3)
    signatures = band_signatures(tokens, STARTS, ENDS, 8, multipliers)
    position_signatures = [
        (pos, signature)
        for first, last, signature in zip(*signatures)
        for pos in range(first, last + 1)
    ]
    assert [pos for pos, _ in position_signatures] == [
        pos for start, end in zip(STARTS, ENDS) for pos in range(start, end - 7)
    ]
    signature_minhashes = {
        (
            signature,
            *((tokens[pos : pos + 8] * multiplier).min() for multiplier in multipliers),
        )
        for pos, signature in position_signatures
    }
    assert (
        len(signature_minhashes)
        == len({entry[0] for entry in signature_minhashes})
        == len({entry[1:] for entry in signature_minhashes})
    )


def test_word_hashes_match_iff_words_are_equal_ignoring_case():
    text = f"a A a\0 \0a é É abcdefgh ABCDEFGH\tabcdefghi {'x' * 8}{'y' * 8} {'y' * 8}{'x' * 8}\n{generate_text(0, 9000)} "
    tokens, begins, ends = shingle(text.encode(), 1)
    assert [
        text.encode()[begin:end].decode() for begin, end in zip(begins, ends)
    ] == words(text)
    assert (
        len(set(zip(tokens, shingles(text, 1))))
        == len(set(tokens))
        == len(set(shingles(text, 1)))
    )


def get_removed_word_indices(text, removed_passages):
    text_bytes = (text or "").encode()
    return {
        pos
        for passage in removed_passages
        for pos in range(
            len(text_bytes[: passage.begin].split()),
            len(text_bytes[: passage.end].split()),
        )
    }


def assert_dedup_sound_and_complete(rows, results):
    """Assert that all exact 50-word duplicates are removed and each removal has a similar passage in an earlier document."""
    rows_with_id = [row for row in rows if row[0] is not None]
    first_doc_by_ngram = {
        ngram: doc_id
        for doc_id, text in sorted(rows_with_id, reverse=True)
        for ngram in shingles(text, 50)
    }
    text_by_id = dict(rows_with_id)
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in results:
        if not row.passages:
            assert (row.doc_id, row.text) in rows and row.n_removed_words == 0
        original = text_by_id[row.doc_id] if row.passages else row.text
        removed_indices = get_removed_word_indices(original, row.passages)
        assert words(row.text) == [
            word
            for pos, word in enumerate(words(original))
            if pos not in removed_indices
        ]
        assert row.n_removed_words == len(removed_indices)
        if row.doc_id is not None and len(words(original)) >= 50:
            duplicate_starts = (
                pos
                for pos, ngram in enumerate(shingles(original, 50))
                if first_doc_by_ngram[ngram] < row.doc_id
            )
            assert removed_indices >= {
                pos + offset for pos in duplicate_starts for offset in range(50)
            }
        for passage in row.passages:
            removed_text = original.encode()[passage.begin : passage.end].decode()
            source_text = (
                text_by_id[passage.source_doc_id]
                .encode()[passage.source_begin : passage.source_end]
                .decode()
            )
            assert (
                passage.source_doc_id < row.doc_id
                and min(len(words(removed_text)), len(words(source_text))) >= 50
            )
            assert jaccard(
                shingles(removed_text, 5), shingles(source_text, 5)
            ) == pytest.approx(passage.similarity)
            assert passage.similarity >= 0.8


def test_deduplication_is_sound_and_complete(spark, corpus_dir, corpus):
    results = queries.deduplicated_passages(spark, corpus_dir).collect()
    assert_dedup_sound_and_complete(
        [(row["doc_id"], row["text"]) for row in corpus], results
    )


def replace_words(text, *positions):
    return " ".join(
        f"edit{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def test_removes_only_injected_duplicate_passages(spark, as_if_large):
    rng, rows = random.Random(0), []

    def add_document(passage):
        doc_id = len(rows)
        prefix = generate_text(doc_id, rng.randrange(60), "cc")
        suffix = generate_text(-doc_id - 0.5, 30, "bb")
        rows.append((doc_id, f"{prefix}\n{passage} {suffix}"))
        return doc_id

    exact_duplicate_ids = [
        add_document(generate_text("common", 50)) for _ in range(120)
    ]
    too_short_ids = [add_document(generate_text("short", 49)) for _ in range(30)]
    original_ids = [add_document(generate_text(f"near {n}", 150)) for n in range(20)]
    near_duplicate_ids = [
        add_document(
            replace_words(generate_text(f"near {n}", 150), 40, 75, 110).upper()
        )
        for n in range(20)
    ]
    # The first occurrence is below the similarity threshold for the two later ones, which are identical.
    decoy_groups = [
        [
            add_document(replace_words(generate_text(f"decoy {n}", 52), *positions))
            for positions in ((2, 49), (), ())
        ]
        for n in range(20)
    ]
    results = passages.drop_repeated_passages(
        create_documents_df(spark, rows)
    ).collect()
    assert_dedup_sound_and_complete(rows, results)

    removed_counts = {row.doc_id: row.n_removed_words for row in results}
    assert removed_counts[exact_duplicate_ids[0]] == 0 and all(
        50 <= removed_counts[doc_id] <= 52 for doc_id in exact_duplicate_ids[1:]
    )
    assert (
        sum(removed_counts[doc_id] > 0 for doc_id in too_short_ids + original_ids) <= 1
    )
    assert all(removed_counts[doc_id] >= 75 for doc_id in near_duplicate_ids)
    assert all(
        [removed_counts[doc_id] > 0 for doc_id in group] == [False, False, True]
        for group in decoy_groups
    )


def embed_passages_in_documents(passage_texts):
    return [
        (n, f"{generate_text(n, 30, 'cc')} {text} {generate_text(-n - 0.5, 30, 'bb')}")
        for n, text in enumerate(passage_texts)
    ]


def find_near_duplicates_with_shared_signature(
    rows, config=passages.PassageSearchConfig()
):
    """Return (`doc_id`, start word index) for each near-duplicate 50-word span, using brute force.

    A span qualifies if it shares a band signature with a span in an earlier document and differs
    from it by at most one interior word.
    """
    bands = odd_multipliers("min-hash", config.bands * config.hashes_per_band).reshape(
        config.bands, -1
    )
    first_doc_by_key, duplicates = {}, set()
    for doc_id, text in sorted(rows):
        doc_words = words(text)
        tokens = shingle(text.encode(), 5).tokens
        for start in range(len(doc_words) - 49):
            for band in bands:
                signature = tuple(
                    np.outer(band, tokens[start : start + 46]).min(axis=1).tolist()
                )
                for wildcard_pos in range(start + 5, start + 45):
                    key = (
                        signature,
                        " ".join(doc_words[start:wildcard_pos]),
                        " ".join(doc_words[wildcard_pos + 1 : start + 50]),
                    )
                    if first_doc_by_key.setdefault(key, doc_id) < doc_id:
                        duplicates.add((doc_id, start))
    return duplicates


def test_variants_match_each_other_when_first_occurrence_is_dissimilar(
    spark, as_if_large
):
    rng = random.Random(1)

    def make_variant(seed, replacements):
        return " ".join(
            replacements.get(pos, word)
            for pos, word in enumerate(generate_text(seed, 70).split())
        )

    late_original_variants = [
        make_variant("late", {rng.randrange(22, 48): f"own{n}"} if n != 10 else {})
        for n in range(90)
    ]
    template_variants = [
        make_variant("form", {pos: f"entry{rng.randrange(5)}" for pos in (22, 35, 47)})
        for _ in range(40)
    ]
    rows = embed_passages_in_documents(late_original_variants + template_variants)
    results = passages.drop_repeated_passages(
        create_documents_df(spark, rows)
    ).collect()
    assert_dedup_sound_and_complete(rows, results)

    removed_indices = {
        row.doc_id: get_removed_word_indices(rows[row.doc_id][1], row.passages)
        for row in results
    }
    duplicates = find_near_duplicates_with_shared_signature(rows)
    assert len({doc_id for doc_id, _ in duplicates}) > 100
    assert [
        (doc_id, start)
        for doc_id, start in duplicates
        if removed_indices[doc_id].isdisjoint(range(start, start + 50))
    ] == []


def test_removes_near_duplicate_followed_by_second_edit(spark):
    rows = embed_passages_in_documents(
        replace_words(generate_text(f"twice {n}", 70), *positions)
        for n in range(20)
        for positions in ((), (30, 60))
    )
    results = passages.drop_repeated_passages(
        create_documents_df(spark, rows)
    ).collect()
    assert_dedup_sound_and_complete(rows, results)

    removed_indices = {
        row.doc_id: get_removed_word_indices(rows[row.doc_id][1], row.passages)
        for row in results
    }
    duplicates = find_near_duplicates_with_shared_signature(rows)
    assert len({doc_id for doc_id, _ in duplicates}) > 15
    assert [
        (doc_id, start)
        for doc_id, start in duplicates
        if not removed_indices[doc_id].issuperset(range(start, start + 50))
    ] == []


@pytest.mark.parametrize("alphabet", [3, 30, 10_000])
def test_find_similar_spans_returns_all_maximal_spans(alphabet):
    rng = random.Random(alphabet)
    for _ in range(200):
        source_tokens = rng.choices(range(alphabet), k=rng.randrange(10, 90))
        tokens = list(source_tokens)
        for _ in range(rng.randrange(12)):
            edit_pos = rng.randrange(len(source_tokens))
            copy_start = rng.randrange(len(source_tokens))
            new_tokens = rng.choices(range(-alphabet, 0), k=rng.randrange(4))
            tokens[edit_pos : edit_pos + rng.randrange(4)] = (
                new_tokens
                if rng.random() < 0.8
                else source_tokens[copy_start : copy_start + 6]
            )
        runs, similar_spans = find_shared_runs(tokens, source_tokens), set()
        for first, end in combinations(range(len(runs) + 1), 2):
            starts, stops, source_starts, source_stops, _ = zip(*runs[first:end])
            target_span = tokens[min(starts) : max(stops)]
            source_span = source_tokens[min(source_starts) : max(source_stops)]
            if (
                min(len(target_span), len(source_span)) >= 12
                and jaccard(target_span, source_span) >= 0.8
            ):
                similar_spans.add(
                    (
                        min(starts),
                        max(stops),
                        min(source_starts),
                        max(source_stops),
                        jaccard(target_span, source_span),
                    )
                )
        intervals = {span[:2] for span in similar_spans}
        maximal_intervals = [
            (start, stop)
            for start, stop in intervals
            if sum(a <= start and stop <= b for a, b in intervals) == 1
        ]
        matches = list(find_similar_spans(tokens, source_tokens, runs, 12, 0.8))
        assert set(matches) <= similar_spans and [
            match[:2] for match in matches
        ] == sorted(maximal_intervals)


def test_comparison_count_scales_linearly_with_variants(spark, monkeypatch):
    pair_counts = []
    original_pairs = later_holders._pairs
    monkeypatch.setattr(
        later_holders,
        "_pairs",
        lambda *args: pair_counts.append(original_pairs(*args).count())
        or original_pairs(*args),
    )
    original = generate_text("popular", 70)
    rng = random.Random(2)
    rows = embed_passages_in_documents(
        replace_words(original, rng.randrange(22, 48)).replace("edit", f"own{n}-")
        for n in range(3000)
    )
    assert passages.find_duplicate_passages(create_documents_df(spark, rows)).select(
        "doc_id"
    ).distinct().count() > 0.98 * len(rows)
    assert 0 < sum(pair_counts) < 40 * len(rows)


def test_long_near_duplicate_is_compared_in_chunks(spark):
    rows = [
        (1, generate_text("long", 90_000)),
        (2, replace_words(generate_text("long", 90_000), 20_000, 50_000, 80_000)),
    ]
    results = sorted(
        passages.drop_repeated_passages(create_documents_df(spark, rows)).collect()
    )
    assert [(len(row.passages), row.n_removed_words) for row in results] == [
        (0, 0),
        (3, 90_000),
    ]
