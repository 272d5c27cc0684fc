"""Tests for column expressions. The malformed input strings are synthetic."""

import itertools
import math
import re
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from churnlens.functions import csv_text, dates, numbers, risk
from churnlens.functions.json_text import parse_feature_json, requested_subscriber
from churnlens.functions.labels import ENGLISH, DisplayLabels, shortened_id
from tests.support import assert_rows, make_df, collect_sorted_rows, utc


def assert_function_outputs(spark, function, input_type, expected):
    input_df = make_df(spark, f"value {input_type}", [(value,) for value in expected])
    assert (
        dict(
            collect_sorted_rows(input_df.withColumn("result", function(F.col("value"))))
        )
        == expected
    )


def generate_all_strings(alphabet, max_length):
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for n in lengths
        for chars in itertools.product(alphabet, repeat=n)
    ]


def test_number_parsing_accepts_only_finite_numeric_literals(spark):
    number_pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)
    edge_cases = [
        "NaN",
        "Infinity",
        "inf",
        "0x1p3",
        "1e999",
        "-1e999",
        "1e-999",
        "9" * 400,
        "１",
        "1\n",
    ]
    expected = {
        text: (
            float(text)
            if number_pattern.fullmatch(text) and math.isfinite(float(text))
            else None
        )
        for text in generate_all_strings("1.-+e d\t", 4)
        + edge_cases
        + ["1.7976931348623157E308", "4.9e-324"]
    }
    assert_function_outputs(
        spark, numbers.number_from_text, "string", {**expected, None: None}
    )


def test_integer_parsing_accepts_only_signed_32_bit_integers(spark):
    expected = {
        text: int(text) if re.fullmatch(r" *[+-]?[0-9]+ *", text) else None
        for text in generate_all_strings("07.-+ \t", 4)
    }
    boundary_cases = {
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "-2147483648": -(2**31),
    }
    assert_function_outputs(
        spark, numbers.integer_from_text, "string", expected | boundary_cases
    )


def test_decimals_are_exact_and_round_half_up(spark):
    expected = {
        " 1.5e2 ": Decimal("150"),
        "0.0000000005": Decimal("1e-9"),
        "-0.0000000005": Decimal("-1e-9"),
        "1e-999999999": Decimal("0"),
        "9" * 29: Decimal("9" * 29),
        "1e29": None,
        "1,5": None,
    }
    assert_function_outputs(spark, numbers.decimal_from_text, "string", expected)


def test_percent_rounds_half_to_even(spark):
    expected = {32: 3.12, 160: 0.62, 3: 33.33, 0: 0.0}
    assert_function_outputs(
        spark, lambda total: numbers.percent(F.lit(1), total), "bigint", expected
    )


def test_yyyymmdd_parsing_matches_python_dates(spark):
    def parse_date(yyyymmdd):
        try:
            return date(yyyymmdd // 10000, yyyymmdd // 100 % 100, yyyymmdd % 100)
        except ValueError:
            return None

    years = (1000, 1582, 1900, 2000, 2023, 2024, 9999)
    values = [
        y * 10000 + m * 100 + d for y in years for m in range(14) for d in range(33)
    ]
    invalid_cases = dict.fromkeys([None, 0, 2024031, -20240331, 202403311, 2**31 - 1])
    expected = {value: parse_date(value) for value in values}
    assert_function_outputs(
        spark, dates.date_from_integer, "int", expected | invalid_cases
    )


def test_date_parsing_requires_exact_format(spark):
    invalid_cases = dict.fromkeys(
        [" 20240331", "+2024033", "20240331.0", "2024031", "20240230", ""]
    )
    assert_function_outputs(
        spark,
        dates.date_from_text,
        "string",
        {"20240229": date(2024, 2, 29), **invalid_cases},
    )
    invalid_cases = dict.fromkeys(
        ["2024-3-1", "2024-02-30", "2024-03-01 ", "2024-03-01T00", "2024"]
    )
    assert_function_outputs(
        spark,
        dates.date_from_iso_text,
        "string",
        {"2024-02-29": date(2024, 2, 29), **invalid_cases},
    )


def test_date_and_hour_truncation_use_utc(spark):
    end_of_day = utc(2024, 3, 31, 23, 59, 59, 999999)
    before_epoch = utc(1969, 12, 31, 23, 30)
    expected_dates = {end_of_day: date(2024, 3, 31), before_epoch: date(1969, 12, 31)}
    assert_function_outputs(spark, dates.utc_date, "timestamp", expected_dates)
    expected_hours = {
        end_of_day: utc(2024, 3, 31, 23),
        before_epoch: utc(1969, 12, 31, 23),
    }
    assert_function_outputs(spark, dates.utc_hour, "timestamp", expected_hours)


def test_line_splitting_skips_bom_and_empty_lines(spark):
    expected = {
        "\N{BOM}a\r\n\r\nb\n\n \nc": ["a", "b", " ", "c"],
        "": [],
        "\N{BOM}\n": [],
    }
    assert_function_outputs(spark, csv_text.lines_of, "string", expected)


def test_field_parsing_unquotes_values_and_returns_null_for_malformed_quotes(spark):
    long_field = 'x""' * 50_000
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","","say ""hi""",c': ["a,b", "", 'say "hi"', "c"],
        f'"{long_field}"': ['x"' * 50_000],
        **dict.fromkeys(['a"b,c', '"a"b,c', '"a,b', ' "a",b', '"a" ,b']),
    }
    assert_function_outputs(spark, csv_text.fields_of, "string", expected)


def test_json_parsing_extracts_only_well_typed_top_level_fields(spark):
    expected = [
        ('{"age": 31, "city": "13"}', 31.0, "13"),
        ('{"age": " 3.1e1 ", "city": -13}', 31.0, "-13"),
        ('{"age": "n/a", "city": ""}', None, ""),
        ('{"age": true, "city": true}', None, None),
        ('{"age": 1e999, "city": 13.0}', None, None),
        ('{"age": [1], "city": "true"}', None, "true"),
        (
            '{"age": "NaN", "city": 123456789012345678901}',
            None,
            "123456789012345678901",
        ),
        ('{"Age": 1, "extra": {"age": 2, "city": "3"}, "city": null}', None, None),
        *(
            (text, None, None)
            for text in ('[{"age": 1}]', '{"age": 1} x', "{'age': 1}", "", "7")
        ),
        ('{"age": 1},{"age": 2}', None, None),
        ('{"age": 31},null] junk', None, None),
        ('{"age": 31},{"age": 2}]', None, None),
        ('{"age": 31},{"end of text": "0"}]', None, None),
        *(
            (f'{{"age": 31, "x": {token}}}', None, None)
            for token in ("NaN", "+INF", "-Infinity")
        ),
        ('{"age": 1, "city": "cut off', None, None),
    ]
    json_df = make_df(
        spark, "text string, features string", [(row[0], row[0]) for row in expected]
    )
    assert_rows(parse_feature_json(json_df, ["age", "city"]), expected)


def test_request_requires_top_level_string_id(spark):
    invalid_payloads = [
        '{"msno": 7}',
        '{"msno": null}',
        '[{"msno": "a"}]',
        '{"msno": "a"',
        "{}",
        "",
        None,
    ]
    expected = {
        '{"msno": "a+b/="}': "a+b/=",
        '{"msno":""}': "",
        r'{"msno": "a\/"}': "a/",
        ' {"other": {"msno": "x"}, "msno": " A "} ': " A ",
        '{"msno": "a"} trailing': None,
        '{"msno":"a"},{"msno":"b"}]': None,
        '{"msno": "a", "x": NaN}': None,
        '{"msno": "raw\ttab"}': None,
        **dict.fromkeys(invalid_payloads),
    }
    assert_function_outputs(spark, requested_subscriber, "string", expected)


def test_risk_band_upper_bounds_are_inclusive(spark):
    expected = {
        0.0: "low",
        0.4: "low",
        math.nextafter(0.4, 1): "medium",
        0.7: "medium",
        math.nextafter(0.7, 1): "high",
        1.0: "high",
        **dict.fromkeys([-0.1, 1.1, None]),
    }
    assert_function_outputs(spark, risk.risk_band, "double", expected)


def test_display_labels_fall_back_to_raw_values(spark):
    genders = {
        "\tMALE ": "Male",
        " ": "Not known",
        "Unknown": "Not known",
        " other": " other",
    }
    assert_function_outputs(spark, ENGLISH.gender, "string", genders)
    assert_function_outputs(
        spark, ENGLISH.category, "string", {"": "Not known", "Unknown": "Unknown"}
    )
    german = DisplayLabels(bands={"high": "Hoch"}, unbanded="Offen")
    assert_function_outputs(
        spark, german.band, "string", {"HIGH": "Hoch", "low": "Offen", None: "Offen"}
    )


def test_long_ids_are_truncated_in_the_middle(spark):
    expected = {
        "abcdefghijklmnopqrstuvwxyz01": "abcdefghijklmn...uvwxyz01",
        "short": "short",
    }
    assert_function_outputs(spark, shortened_id, "string", expected)
