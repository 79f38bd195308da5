"""Tests for the corpus pipeline stages and for behavior shared by all operators."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storepulse.llm import (
    fingerprints,
    language,
    licenses,
    lines,
    mixing,
    packing,
    passages,
    quality,
    records,
)
from storepulse.scratch import materialize
from tests.llm.corpora import create_documents_df, generate_text, encode_text

FOOTER = "this footer stands under many pages"
# Column names that the operators use for outputs and intermediate values.
CONFLICTING_COLUMNS = """
    score rejected lang_pred n_lines copy rate sketch findings license passages n_words kept failed_rules text_hash
    fingerprint range first ids offset stratum weight _fields _key_0 _row _rows _words _lines _bitmap _stream odd.name
""".split()


def with_conflicting_columns(docs):
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def test_each_stage_processes_full_output_of_previous_stage(spark):
    rows = [
        (n, f"{generate_text(n, 90, lang)}\n{FOOTER}", lang, f"s{n % 3}")
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    rows += [
        (60, "12 34 56"),
        (61, None),
        (62, generate_text(0, 90).upper().replace(" ", "  ")),
        (63, rows[2][1] + " x"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    stage_outputs = []
    columns = docs.columns
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, "unused"))
        stage_outputs.append(docs.collect())
    language_filtered, line_deduplicated, deduplicated, mixed, packed = stage_outputs

    assert all(
        list(row.asDict()) == columns and set(row[5:]) == {"mine"}
        for output in stage_outputs[:-1]
        for row in output
    )
    assert (
        sorted(row.doc_id for row in language_filtered)
        == sorted(row.doc_id for row in line_deduplicated)
        == [*range(60), 62, 63]
    )
    assert [row.doc_id for row in line_deduplicated if row.text.endswith(FOOTER)] == [
        59
    ]
    assert all(row.n_chars == len(row.text) for row in line_deduplicated)
    assert {row.doc_id for row in deduplicated} - {63} == set(range(60))
    copy_counts = Counter(row.doc_id for row in mixed)
    assert {copy_counts[doc_id] for doc_id in range(0, 60, 3)} == {2} and 80 <= len(
        mixed
    ) <= 100
    assert sorted(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in packed
    ) == sorted((row.doc_id, encode_text(row.text)) for row in mixed)


def test_pipeline_end_to_end(spark, corpus_dir, corpus):
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, corpus_dir).collect()
    }
    assert packed_ids <= {row["doc_id"] for row in corpus} and bool(packed_ids) == bool(
        corpus
    )


def judged(docs):
    metrics_df = quality.with_quality_metrics(docs)
    labels_df = docs.selectExpr("doc_id", "1 AS quality")
    return quality.apply_cutoffs(
        metrics_df, quality.calibrate_cutoffs(metrics_df, labels_df)
    )


NATIVE_OPERATORS = {
    "sketch": fingerprints.fingerprint_documents,
    "n_words kept failed_rules": judged,
    "copy": mixing.mix_sources,
    "n_lines": lines.drop_repeated_lines,
}
OPERATORS = NATIVE_OPERATORS | {
    "findings license": lambda docs: licenses.scan_licenses(
        docs, licenses.train_license_model(docs)
    ),
    "passages": passages.drop_repeated_passages,
    "score rejected lang_pred": lambda docs: language.identify_languages(
        docs, language.learn_dictionaries(docs)
    ),
}


@pytest.mark.parametrize("replaced", OPERATORS)
def test_operator_overwrites_only_its_output_columns(spark, capsys, replaced):
    result_df = OPERATORS[replaced](
        with_conflicting_columns(
            create_documents_df(spark, [(1, generate_text(1, 60))])
        )
    )
    row = result_df.first()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "mine"} == set(
        replaced.split()
    )
    result_df.explain()
    assert bool(re.search("Python|Arrow|Pandas", capsys.readouterr().out)) == (
        replaced not in NATIVE_OPERATORS
    )


def test_tokenizing_operators_ignore_other_columns(spark, tmp_path):
    docs = with_conflicting_columns(create_documents_df(spark, [(1, "some text")]))
    records.write_records(docs, str(tmp_path))
    for result_df in (
        records.read_records(spark, str(tmp_path)),
        packing.pack_documents(docs),
    ):
        assert np.frombuffer(result_df.first().ids, "<u4").tolist() == encode_text(
            "some text"
        )
