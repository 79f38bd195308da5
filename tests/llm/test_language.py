"""Tests for compression-based language identification."""

import zlib

import pytest

from storepulse.llm import language, queries
from tests.llm.corpora import SYLLABLES, create_documents_df, generate_text

TRAINING_ROWS = [
    (doc_id, generate_text(doc_id, 80, lang), lang)
    for lang in SYLLABLES
    for doc_id in range(30)
]


def test_held_out_accuracy(spark, sample_dir):
    ground_truth = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rows = (
        queries.predicted_languages(spark, sample_dir)
        .filter("held_out")
        .join(ground_truth, "doc_id")
        .collect()
    )
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.98 * len(rows) > 250
    assert sum(row.rejected for row in rows) <= 0.02 * len(rows)


def test_every_row_has_valid_prediction(spark, corpus_dir, corpus):
    rows = queries.predicted_languages(spark, corpus_dir).collect()
    ids_without_letters = [
        row["doc_id"] for row in corpus if not any(map(str.isalpha, row["text"] or ""))
    ]
    assert len(rows) == len(corpus)
    for row in rows:
        assert row.held_out == (
            row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 3 == 1
        )
        assert (row.lang_pred == "und") == (row.doc_id in ids_without_letters)
        assert 0 <= row.score <= 1 and row.rejected == (row.score < language.MIN_MARGIN)


def test_classifies_full_text_and_rejects_unknown_script(spark):
    dictionaries = language.learn_dictionaries(
        create_documents_df(spark, TRAINING_ROWS)
    )
    greek = generate_text("other", 200).translate(
        str.maketrans("adeiklmnoprstuv", "αδεικλμνοπρστυβ")
    )
    texts = [
        generate_text("a", 40, "cc").upper(),
        f"{generate_text('b', 500, 'aa')} {generate_text('c', 5000, 'bb')}",
        greek,
    ]
    rows = language.identify_languages(
        create_documents_df(spark, [(1, text, "wrong") for text in texts]), dictionaries
    ).collect()
    assert [row.lang_pred for row in rows[:2]] == ["cc", "bb"]
    assert [row.rejected for row in rows] == [False, False, True]


def test_tie_returns_alphabetically_first_language_with_zero_margin():
    dictionary = generate_text(0, 500).encode()
    assert language.CompressionClassifier({"b": dictionary, "a": dictionary}).classify(
        generate_text(1, 50)
    ) == ("a", 0.0)


def test_dictionaries_are_bounded_and_ignore_ids_order_and_duplicates(spark):
    def train(rows, **limits):
        return language.learn_dictionaries(
            create_documents_df(spark, rows),
            sampled_documents=5,
            sampled_chars=40,
            **limits,
        )

    dictionaries = train(TRAINING_ROWS)
    assert dictionaries == train(
        [(None, *row[1:]) for row in TRAINING_ROWS[::-1] * 2]
        + [(1, "unlabelled", None)]
    )
    assert {
        lang: len(content.decode()) for lang, content in dictionaries.items()
    } == dict.fromkeys(SYLLABLES, 5 * 41 + 1)
    with pytest.raises(ValueError, match="max_languages"):
        train(TRAINING_ROWS, max_languages=2)
