"""Tests for column expressions on well-formed and malformed text. All inputs are synthetic."""

import csv
import io
from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import col, lit, transform

from rallynest.functions import numbers, text
from rallynest.functions.csv_fields import field_value, split_fields
from rallynest.functions.metrics import mae, rmse


@pytest.fixture(params=["spark", "at_scale"], ids=["ansi", "lenient"])
def check(request):
    """Return a helper asserting that a function of one string column maps each key of a dictionary to its value."""
    session = request.getfixturevalue(request.param)

    def assert_outputs(column_fn, expected):
        df = session.createDataFrame([(value,) for value in expected], "value string")
        assert dict(df.select("value", column_fn(col("value"))).collect()) == expected

    return assert_outputs


def test_parse_decimal_accepts_only_finite_decimals(check):
    invalid = [
        None,
        "",
        " ",
        ".",
        "e5",
        "NaN",
        "Infinity",
        "1e999",
        "1f",
        "0x10",
        "1,204",
        "1 2",
        "\t3",
        "4\n",
        "١٢",
    ]
    check(
        numbers.parse_decimal,
        {" 2 ": 2.0, "-.5": -0.5, "+5.": 5.0, "1E-2": 0.01} | dict.fromkeys(invalid),
    )


def test_parse_whole_truncates_toward_zero_and_rejects_int32_overflow(check):
    in_range = {
        "3.7": 3,
        "-3.7": -3,
        "1e2": 100,
        "2147483647.9": 2**31 - 1,
        "-2147483648.9": -(2**31),
    }
    check(
        numbers.parse_whole,
        in_range | dict.fromkeys(["2147483648", "-2147483649", "two"]),
    )


def test_parse_integer_accepts_only_digits_with_optional_sign(check):
    invalid = ["", " 1", "1.0", "1e2", "9223372036854775808", "+"]
    check(
        numbers.parse_integer,
        {"+7": 7, "-0007": -7, "9223372036854775807": 2**63 - 1}
        | dict.fromkeys(invalid),
    )


def test_parse_money_strips_only_given_symbols(check):
    check(
        numbers.parse_money,
        {
            "$1,234.50": 1234.5,
            "-$25": -25.0,
            " $ 8 ": 8.0,
            "€90": None,
            "A$1": None,
            "$": None,
        },
    )
    check(lambda price: numbers.parse_money(price, "€"), {"€90": 90.0, "$90": None})


def test_cap_upper_preserves_nulls(check):
    check(
        lambda nights: numbers.cap_upper(nights.cast("int"), 365),
        {"366": 365, "365": 365, "-1": -1, None: None},
    )


def test_parse_date_accepts_only_valid_dates_in_exact_format(check):
    invalid = [
        "1900.02.29",
        "1990.13.01",
        "1990-05-01",
        "1990.5.1",
        " 1990.05.01",
        "1990.05.01\n",
        "0000.01.01",
        None,
    ]
    check(text.parse_date, {"2000.02.29": date(2000, 2, 29)} | dict.fromkeys(invalid))


def test_full_name_and_composite_key_propagate_nulls(check):
    check(
        lambda last_name: text.full_name(lit("Ana"), last_name),
        {"Lee ": "Ana Lee ", "": "Ana ", None: None},
    )
    check(lambda host: text.composite_key(host, lit(5)), {"7": "7_5", None: None})


def test_match_description_renders_null_as_text(check):
    expected = {"%s": "Ana beat %s in F", None: "Ana beat null in F"}
    check(
        lambda loser: text.format_match_description(lit("Ana"), loser, lit("F")),
        expected,
    )


def test_substring_and_case_insensitive_regex_matching(check):
    substring_cases = {"City Masters": True, "Jubilee 1500": True, "Postmasters": False}
    check(lambda name: text.contains_any(name, ["Masters", "500"]), substring_cases)
    regex_cases = {"BaRRage": True, "\N{KELVIN SIGN}": False, None: False}
    check(lambda label: text.matches_ignoring_case(label, "rr|k"), regex_cases)


def test_split_fields_round_trips_csv_writer_output(check):
    rng = Random(1)
    expected = {}
    for _ in range(300):
        fields = [
            "".join(rng.choices('a ,"\\é😀', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 6))
        ]
        line = io.StringIO()
        csv.writer(
            line,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        ).writerow(fields)
        expected[line.getvalue()] = [field or None for field in fields]
    check(lambda line: transform(split_fields(line), field_value), expected)


def test_split_fields_returns_null_for_malformed_quoting(check):
    check(
        split_fields,
        dict.fromkeys(
            ['a"b', '"a', '"a"b', ' "a"', 'a,"b""', '"""', '"' + 'x""' * 100_000]
        ),
    )


def test_error_metrics_ignore_null_predictions(spark):
    df = spark.createDataFrame(
        [(1.0, 4.0), (5.0, 1.0), (9.0, None)], "actual double, predicted double"
    )
    metrics = df.agg(
        rmse(df.actual, df.predicted), mae(df.actual, df.predicted)
    ).first()
    assert tuple(metrics) == pytest.approx((12.5**0.5, 3.5))
