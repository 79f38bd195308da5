"""Tests for reading and writing JSON Lines and CSV. All malformed input is synthetic."""

import json
from datetime import datetime
from pathlib import Path
from random import Random
from urllib.parse import unquote

import pytest

from storepulse.operators import csv_lines, json_lines
from storepulse.sources import feeds, versions
from storepulse.sources.csv import read_csv, read_csv_lines, read_written_csv, write_csv
from storepulse.sources.csv_files import MalformedFileError, copy_files, read_csv_files
from storepulse.sources.jsonl import read_jsonl, write_jsonl
from storepulse.sources.lines import read_lines
from storepulse.sources.output import OutputStore
from tests.comparing import assert_rows, assert_same_table, get_sorted_rows
from tests.running import get_scan_row_counts
from tests.tables import read_csv_records, make_df, read_data_files_text, write_file


def test_jsonl_skips_blank_lines_and_infers_types(spark, input_dir):
    df = read_jsonl(
        spark,
        write_file(
            input_dir, "a.jsonl", '{"id": 1, "tags": ["é"]}\n\n  \n{"id": 2.5}\n'
        ),
    )
    assert df.dtypes == [("id", "double"), ("tags", "array<string>")]
    assert_rows(df, [(1.0, ["é"]), (2.5, None)])


INVALID_JSON_LINES = [
    '{"id": ',
    '{"id": 2}{"id": 3}',
    '{"id": 2} x',
    "[]",
    "null",
    '{"id": 1},{"id": 2}',
    '{"id": 3}] {"id": 4}',
    '{"id": 3},{"_seal": 0}',
    '{"other": NaN}',
]


def test_audit_counts_lines_rejected_by_reader_as_malformed(spark, input_dir):
    lines_df = read_lines(
        spark,
        write_file(
            input_dir, "a.jsonl", "\n".join([' {"id": 1} ', *INVALID_JSON_LINES])
        ),
    )
    assert get_sorted_rows(
        json_lines.audit_files(lines_df), "records", "malformed_lines"
    ) == [(1, len(INVALID_JSON_LINES))]


@pytest.mark.parametrize("line", [*INVALID_JSON_LINES, '{"id": "two"}'])
def test_read_jsonl_raises_on_malformed_line(spark, input_dir, line):
    with pytest.raises(Exception, match="Malformed"):
        read_jsonl(
            spark, write_file(input_dir, "a.jsonl", f'{{"id": 1}}\n{line}\n'), "id int"
        ).collect()


def test_write_jsonl_preserves_nulls_and_formats_nested_timestamps(spark, output_dir):
    noon = datetime(2025, 1, 1, 12)
    noon_with_micros = datetime(2025, 1, 1, 12, 0, 0, 250)
    schema = "name string, score double, log array<struct<at: timestamp>>, seen map<string, timestamp>"
    df = make_df(
        spark,
        schema,
        [
            (
                "メモ",
                float("nan"),
                [{"at": noon_with_micros}, None, {"at": None}],
                [("first", noon)],
            )
        ],
    )
    write_jsonl(df, f"{output_dir}/records")
    output_text = read_data_files_text(f"{output_dir}/records")
    assert "メモ" in output_text
    assert json.loads(output_text) == {
        "name": "メモ",
        "score": None,
        "log": [{"at": "2025-01-01T12:00:00.000250"}, None, {"at": None}],
        "seen": {"first": "2025-01-01T12:00:00"},
    }


def test_csv_round_trips_arbitrary_text_with_spark_and_external_readers(
    spark, output_dir
):
    rng = Random(0)
    tokens = [*"\",\n\r\\ \t#'aé😀\0\x85\u2028\ufeff", '""', "\r\n", "NULL"]
    text_pairs = [
        tuple("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(2))
        for _ in range(5000)
    ]
    df = make_df(
        spark,
        "first string, last string",
        [*text_pairs, (None, "x"), ("x" * 50_000, None)],
    )
    write_csv(df, f"{output_dir}/texts")
    assert_same_table(
        read_csv(spark, f"{output_dir}/texts", df.schema, null_tokens=()), df
    )
    assert_same_table(read_written_csv(spark, f"{output_dir}/texts", df.schema), df)
    assert {
        tuple(record.values()) for record in read_csv_records(f"{output_dir}/texts")
    } >= set(text_pairs)


def test_csv_writes_utc_timestamps_with_offset(spark, output_dir):
    df = make_df(
        spark,
        "id int, at timestamp",
        [
            (1, datetime(2025, 1, 2, 3)),
            (2, datetime(2025, 1, 2, 3, 0, 0, 50)),
            (3, None),
        ],
    )
    write_csv(df.coalesce(1), f"{output_dir}/times")
    output_text = read_data_files_text(f"{output_dir}/times")
    assert (
        output_text
        == "id,at\n1,2025-01-02 03:00:00+00:00\n2,2025-01-02 03:00:00.000050+00:00\n3,\n"
    )
    assert_same_table(read_csv(spark, f"{output_dir}/times", df.schema), df)


def test_csv_null_tokens_and_uncastable_values_read_as_null(spark, input_dir):
    folder = write_file(
        input_dir, "a.csv", 'name,score\r\nN/A,1.5\r\n"",NaN\r\n NA,junk\r\n'
    )
    df = read_csv(spark, folder, "name string, score double")
    assert_rows(df, [(None, 1.5), (None, None), (" NA", None)])


def test_read_csv_raises_on_header_mismatch(spark, input_dir):
    with pytest.raises(MalformedFileError, match="has the header"):
        read_csv(
            spark,
            write_file(input_dir, "a.csv", "score,name\n1,x\n"),
            "name string, score string",
        ).collect()


MALFORMED_CSV_CASES = {
    "unclosed first.csv": ('1,a\n"2,b\n3,c\n', "broken_quoting"),
    "unclosed+last.csv": ('1,a\n2,"b\n3,c\n', "broken_quoting"),
    "closed by the next.csv": ('1,"a\n2,"b\n3,c\n', "broken_quoting"),
    "older/glued.csv": ("1,a\n2,b,3,c\n", "too_many_fields"),
    "older/long and split.csv": ('1,"a\nb",\n', "too_many_fields"),
}


def test_malformed_csv_files_are_reported_and_never_partially_loaded(spark, input_dir):
    for name, (text, _) in MALFORMED_CSV_CASES.items():
        write_file(input_dir, name, f"id,name\n{text}")
    write_file(input_dir, "sound.csv", '\ufeffid,name\r\n1,"a\r\n\r\nb"\r\n\r\n2')
    parsed_files = read_csv_files(spark, input_dir)
    assert_rows(
        parsed_files.malformed(),
        [(name, problem) for name, (_, problem) in MALFORMED_CSV_CASES.items()],
    )
    assert_rows(parsed_files.table(["id", "name"]), [("1", "a\r\n\r\nb"), ("2", None)])
    with pytest.raises(
        MalformedFileError, match="closed by the next.csv: broken_quoting"
    ):
        read_csv(spark, input_dir)


def test_multiline_csv_is_read_across_input_splits(spark, input_dir, use_settings):
    use_settings(
        {
            "spark.sql.files.maxPartitionBytes": "256",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    texts = ['a ""line"", and\n' * (i % 7) ** 2 for i in range(60)]
    write_file(
        input_dir,
        "a.csv",
        "id,text\n" + "".join(f'{i},"{text}"\n' for i, text in enumerate(texts)),
    )
    df = read_csv_files(spark, f"{input_dir}/a.csv").table(["id", "text"], ["line_no"])
    assert_rows(
        df, [(i + 2, str(i), text.replace('""', '"')) for i, text in enumerate(texts)]
    )


def test_read_csv_scans_source_once_and_materialized_lines_three_times(
    spark, input_dir, executed_plans
):
    write_file(input_dir, "a.csv", 'id,text\n0,"two\nlines"\n' + "1,one line\n" * 997)
    plans = executed_plans(lambda: read_csv(spark, input_dir))
    assert get_scan_row_counts(plans, "Scan text") == [1000]
    assert sum(get_scan_row_counts(plans, "Scan parquet")) < 3100


@pytest.mark.parametrize("block_bytes", ["5", "1m"])
def test_csv_edge_cases_parse_independently_of_split_boundaries(
    spark, input_dir, use_settings, block_bytes
):
    use_settings(
        {
            "spark.sql.files.maxPartitionBytes": block_bytes,
            "spark.sql.files.maxPartitionNum": "8",
        }
    )
    file_contents = {
        "1 blank": "\n \r\n",
        "2 empty": "",
        "3 late header": '\n\n\n\n\n\n\nid,name\n,\n7,""\n7,""\n \n8,"a\nb,c,d,""e""\n\nf"\r\n9',
        "4 split header": '"i\nd",name\n1,a\n',
        "5 unclosed header": '"id,name\n1,a\n',
        "6 broken after a blank": '\nid,name\n1,a"b"\n',
        "7 broken inside a field": 'id,name\n1,"a\n"b"\nc"\n',
        "8 long last line": 'id,name\n1,a\n2,"b,c",',
    }
    for name, text in file_contents.items():
        write_file(input_dir, name, text)
    parsed_files = read_csv_files(spark, input_dir)
    assert_rows(
        parsed_files.files,
        [
            ("1 blank", None, None),
            ("3 late header", ["id", "name"], None),
            ("4 split header", ["i\nd", "name"], None),
            ("5 unclosed header", None, "broken_quoting"),
            ("6 broken after a blank", None, "broken_quoting"),
            ("7 broken inside a field", ["id", "name"], "broken_quoting"),
            ("8 long last line", ["id", "name"], "too_many_fields"),
        ],
    )
    assert_rows(
        parsed_files.table(["id", "name"], ["line_no"]),
        [
            (11, None, None),
            (12, "7", ""),
            (13, "7", ""),
            (15, "8", 'a\nb,c,d,"e"\n\nf'),
            (16, "9", None),
        ],
    )


@pytest.mark.parametrize("further_names", [0, 10_000])
def test_copies_only_listed_files_regardless_of_list_size(
    spark, input_dir, output_dir, further_names
):
    file_contents = {"a+b %41.csv": '2\r\n\n"1\n', "older/[é]*.csv": "3\n3\n"}
    for name, text in {**file_contents, "other.csv": "4\n"}.items():
        write_file(input_dir, name, text)
    files_df = make_df(spark, "file_name string", [(name,) for name in file_contents])
    copy_files(
        spark,
        input_dir,
        files_df.union(spark.range(further_names).selectExpr("string(id)")),
        output_dir,
    )
    copies = {
        unquote(folder.name): read_data_files_text(folder)
        for folder in Path(output_dir).glob("file_name=*")
    }
    assert copies == {f"file_name={name}": text for name, text in file_contents.items()}


def read_csv_tolerant(spark, path, columns):
    parsed_df = csv_lines.parse_lines(read_csv_lines(spark, path, columns), columns)
    return csv_lines.get_valid_records(parsed_df), csv_lines.rejected(parsed_df)


def test_tolerant_csv_pads_short_lines_and_rejects_malformed_lines(spark, input_dir):
    folder = write_file(
        input_dir,
        "a.csv",
        '\ufeffid,"name"\n1,"a, ""b"""\n2\n\n3,a,\n4,"open\n5,in"side\n',
    )
    valid_df, rejected_df = read_csv_tolerant(spark, folder, ["id", "name"])
    assert_rows(valid_df, [(2, "1", 'a, "b"'), (3, "2", None)])
    assert_rows(
        rejected_df,
        [
            (5, "too_many_fields", "3,a,"),
            (6, "broken_quoting", '4,"open'),
            (7, "broken_quoting", '5,in"side'),
        ],
    )


def test_tolerant_csv_handles_very_long_lines(spark, input_dir):
    folder = write_file(
        input_dir,
        "a.csv",
        'id,name\n1,"' + 'x""' * 50_000 + '"\n' + "," * 50_000 + "\n",
    )
    valid_df, rejected_df = read_csv_tolerant(spark, folder, ["id", "name"])
    assert (valid_df.first().name, rejected_df.first().problem) == (
        'x"' * 50_000,
        "too_many_fields",
    )


def test_tolerant_csv_raises_on_header_mismatch(spark, input_dir):
    with pytest.raises(ValueError, match="a.csv starts with 'name,id'"):
        read_csv_tolerant(
            spark, write_file(input_dir, "a.csv", "name,id\nx,1\n"), ["id", "name"]
        )


def test_line_numbers_are_sequential_across_files_and_splits(
    spark, input_dir, use_settings
):
    use_settings(
        {
            "spark.sql.files.maxPartitionBytes": "512",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for name, numbers in {
        "a": range(1, 4),
        "b": range(4, 900),
        "c": range(900, 1000),
    }.items():
        write_file(input_dir, name, "".join(f"{number}\n" for number in numbers))
    lines = get_sorted_rows(read_lines(spark, input_dir), "line_no", "line")
    assert sorted(lines) == [(number, str(number)) for number in range(1, 1000)]


def test_raw_reviews_feed_adds_line_numbers_and_landing_timestamps(spark, input_dir):
    write_file(input_dir, "raw_reviews/2.jsonl", '{"reviewId": "c"}\n')
    write_file(
        input_dir, "raw_reviews/1.jsonl", '{"reviewId": "a"}\n{"reviewId": "b"}\n'
    )
    reviews_df = feeds.REVIEWS.read(spark, input_dir)
    assert_rows(
        reviews_df.filter("landed_at IS NOT NULL").select("line_no", "reviewId"),
        [(1, "a"), (2, "b"), (3, "c")],
    )


@pytest.mark.parametrize("order", [1, -1])
def test_feed_with_partial_line_numbers_raises(spark, input_dir, order):
    write_file(
        input_dir,
        "raw_apps/1.jsonl",
        "\n".join(['{"appId": "a", "line_no": 7}', '{"appId": "a"}'][::order]),
    )
    for read in (feeds.APPS.read, feeds.APPS.read_unparsed):
        with pytest.raises(ValueError, match="Only 1 of the 2 records"):
            read(spark, input_dir)


def test_table_overwrite_is_atomic(spark, output_dir):
    store = OutputStore(spark, output_dir)
    original_df = store.write_csv("numbers", spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        store.write_csv("numbers", original_df.selectExpr("1 / id AS id"))
    assert_rows(store.read_csv("numbers", "id bigint"), [(0,), (1,)])

    store.write_csv("numbers", original_df.filter("id = 1"))
    assert_rows(store.read_csv("numbers", "id bigint"), [(1,)])
    assert_rows(original_df, [(0,), (1,)])
    obsolete_folders = versions.obsolete_folders(spark, store.path("numbers"))
    assert obsolete_folders == [
        store.path(f"numbers/version-00000{version}") for version in (1, 2)
    ]


def test_missing_feed_error_includes_feed_name(spark, input_dir):
    with pytest.raises(FileNotFoundError, match="raw_apps"):
        feeds.APPS.read(spark, input_dir)
