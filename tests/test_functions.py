"""Edge-case tests for column expressions."""

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from storepulse.functions import numbers, ratings, sentiment, text, times
from tests.comparing import get_sorted_rows
from tests.tables import make_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a single-column function maps each input in `cases` to its expected output."""

    def assert_cases(column_fn, cases: dict, data_type: str = "string"):
        df = make_df(spark, f"given {data_type}", [(value,) for value in cases])
        assert (
            dict(
                get_sorted_rows(
                    df.select("given", column_fn(F.col("given")).alias("result"))
                )
            )
            == cases
        )

    return assert_cases


def test_trimming_removes_ascii_whitespace_only(check):
    check(
        text.trimmed,
        {" \t\r\n\v\fa b\f\n": "a b", "\u00a0a": "\u00a0a", "": "", None: None},
    )
    check(
        text.is_blank,
        {"": True, " \v\n": True, "\u00a0": False, " a": False, None: None},
    )


def test_null_tokens_require_exact_match(check):
    check(
        text.null_if_token,
        {
            "": None,
            "NULL": None,
            "n/a": None,
            " NULL": " NULL",
            "Null": "Null",
            None: None,
        },
    )


def test_words_tokenizes_unicode_letter_sequences(check):
    check(
        text.words,
        {
            "Don't STOP2go": ["don", "t", "stop", "go"],
            "Stürzt, メモ 👍": ["stürzt", "メモ"],
            "": [],
            None: None,
        },
    )


def test_surrogate_key_hashes_string_representation(check):
    check(
        text.surrogate_key, {1: "c4ca4238a0b923820dcc509a6f75849b", None: None}, "int"
    )


def test_to_number_parses_only_finite_decimals(check):
    valid_cases = {"+4": 4.0, " 3.5\t": 3.5, ".5": 0.5, "5.": 5.0, "5e0": 5.0}
    invalid_cases = dict.fromkeys(
        ["4,5", "4d", "4f", "0x1p3", "inf", "NaN", "1e999", "٤", "\x014", ".", "", None]
    )
    check(numbers.to_number, valid_cases | invalid_cases)


def test_to_count_truncates_toward_zero_with_64_bit_precision(check):
    max_int64 = 2**63 - 1
    check(
        numbers.to_count,
        {
            "2.9": 2,
            "-2.9": -2,
            "1e3": 1000,
            str(max_int64): max_int64,
            str(max_int64 + 1): None,
            "x": None,
        },
    )


def test_lenient_installs(check):
    cases = {
        "10,000+": 10_000,
        "2.5m": 2_500_000,
        "5B+": 5_000_000_000,
        "4.1M": 4_099_999,
        "1.5K users": 15,
        "-5": 5,
        "unknown": None,
        "9" * 20: None,
        "99999999999B": None,
        None: None,
    }
    check(numbers.lenient_installs, cases)


def test_strict_installs_and_prices_fall_back_to_zero(check):
    check(
        numbers.strict_installs,
        {"10,000+": 10_000, "3.7": 3, "-5": -5, "1M+": 0, None: 0},
    )
    check(
        numbers.strict_price, {"$2.99": 2.99, "Free": 0.0, "$1,299.00": 0.0, None: 0.0}
    )


def test_percent_matches_decimal_half_even_rounding(spark):
    fractions = [
        (numerator, denominator)
        for denominator in (3, 32, 160, 4000)
        for numerator in range(denominator + 1)
    ]
    df = make_df(spark, "part bigint, whole bigint", fractions)
    for numerator, denominator, percent in df.withColumn(
        "percent", numbers.percent(F.col("part"), F.col("whole"))
    ).collect():
        assert percent == float(
            (Decimal(100 * numerator) / denominator).quantize(
                Decimal("0.01"), ROUND_HALF_EVEN
            )
        )


def test_iso_timestamp_normalizes_to_utc(check):
    valid_cases = {
        "2025-02-05T08:00:00+02:00": datetime(2025, 2, 5, 6),
        " 2025-02-05 08:00:00.1234567Z\v": datetime(2025, 2, 5, 8, 0, 0, 123456),
        "2025-02-05": datetime(2025, 2, 5),
    }
    invalid_inputs = [
        "junk",
        "2025",
        "2025-2-5",
        "2025-02-30",
        "2025-02-05T08:00",
        "2025-02-05T24:00:00",
        "0000-01-01",
        None,
    ]
    check(times.iso_timestamp, valid_cases | dict.fromkeys(invalid_inputs))


def test_delivery_timestamp_parses_three_default_formats(check):
    valid_cases = dict.fromkeys(
        ["2025-2-5 8:0:0", "2025/02/05 08:00\n", "2025-02-05T08:00:00"],
        datetime(2025, 2, 5, 8),
    )
    invalid_inputs = [
        "2025-02-05",
        "2025-02-05 08:00",
        "2025/02/05 08:00:00",
        "2025-02-30 08:00:00",
        "2025-02-05 08:00:00+00:00",
    ]
    check(times.delivery_timestamp, valid_cases | dict.fromkeys(invalid_inputs))


def test_delivery_timestamp_accepts_custom_format(check):
    check(
        lambda col: times.delivery_timestamp(col, ["d.M.yyyy H:m"]),
        {" 5.2.2025 08:00": datetime(2025, 2, 5, 8), "x": None},
    )


def test_iso_text_includes_fractional_seconds_only_when_nonzero(check):
    cases = {
        datetime(2025, 2, 5, 8): "2025-02-05T08:00:00",
        datetime(1969, 1, 1, 0, 0, 0, 500): "1969-01-01T00:00:00.000500",
    }
    check(times.iso_text, cases | {None: None}, "timestamp")


def test_calendar_buckets(check):
    saturday = date(2025, 2, 1)
    sunday = date(2025, 2, 2)
    monday = date(2025, 2, 3)
    check(times.date_key, {sunday: 20250202, None: None}, "date")
    check(times.date_of_key, {20251231: date(2025, 12, 31), None: None}, "int")
    check(times.is_weekend, {saturday: True, sunday: True, monday: False}, "date")
    check(times.week_start, {sunday: date(2025, 1, 27), monday: monday}, "date")
    epoch_cases = {
        datetime(1969, 12, 31, 23, 59, 59, 999_999): -1,
        datetime(1970, 1, 1): 0,
        datetime(1970, 1, 1, 6): 1,
    }
    check(
        lambda col: times.period_index(col, timedelta(hours=6)),
        epoch_cases,
        "timestamp",
    )


def test_valid_scores_include_fractions(check):
    check(
        ratings.is_valid,
        {1.0: True, 3.5: True, 5.0: True, 5.01: False, 0.0: False, None: None},
        "double",
    )


def test_keyword_hits_matches_substrings_and_counts_each_keyword_once(check):
    check(
        lambda content: sentiment.keyword_hits(content, ["bug", "sync"]),
        {"debug async bug": 2, "fine": 0},
    )


def test_contradiction_is_never_null(spark):
    cases = {
        ("positive", 2): True,
        ("negative", 4): True,
        ("negative", 9): True,
        ("positive", 3): False,
        ("neutral", 1): False,
        ("negative", None): False,
        (None, 1): False,
    }
    flagged_df = make_df(spark, "label string, score int", list(cases)).withColumn(
        "flag", sentiment.contradicts_score("label", "score")
    )
    assert {
        (label, score): flag for label, score, flag in flagged_df.collect()
    } == cases
