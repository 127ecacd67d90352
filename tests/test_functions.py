"""Edge-case tests for column expressions. All malformed text is synthetic."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from flatworth.functions.csv_records import split_record, unquote
from flatworth.functions.geo import great_circle_km
from flatworth.functions.hashing import md5_hash32
from flatworth.functions.missing import nan_to_null
from flatworth.functions.numbers import (
    bin_index,
    clip_upper,
    format_number,
    percent,
    rounded_percent,
)
from flatworth.functions.periods import utc_day, utc_quarter
from flatworth.functions.text import (
    extract_first_number,
    flag_equals,
    flag_present,
    extract_number_pair,
    strict_decimal,
    strict_integer,
)
from flatworth.runtime import create_local_table
from tests import support
from tests.support import NAN


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, setting, request):
    """Return a helper that asserts an expression on `x` maps each input to its expected output, with ANSI on or off."""

    def assert_cases(expression, data_type, cases):
        input_df = create_local_table(
            spark, [(value,) for value in cases], f"x {data_type}"
        )
        assert (
            dict(zip(cases, input_df.select(expression).toArrow()[0].to_pylist()))
            == cases
        )

    setting("spark.sql.ansi.enabled", request.param)
    return assert_cases


def test_extract_first_number(check):
    valid_cases = {
        "92 m²": 92,
        "92.5 m²": 92.5,
        "92,5 m²": 92,
        "92. m²": 92,
        "1 120 m²": 1,
        "~.5 sot": 0.5,
        "-3": 3,
    }
    invalid_cases = dict.fromkeys(["təx. 92 m²", "92.5.0 m²", "m²", "٩٢", "", None])
    check(extract_first_number(F.col("x")), "string", valid_cases | invalid_cases)


def test_extract_number_pair(check):
    cases = {
        "5 / 12": [5, 12],
        "5/12/20": [5, 12],
        "2-5 / 12": [5, 12],
        "5\u00a0/\u2003\t12": [5, 12],
        "007 / 9": [7, 9],
        "99999999999 / 9": [None, 9],
        "5-12": [None, None],
        "5 /": [None, None],
        None: [None, None],
    }
    check(F.array(*extract_number_pair(F.col("x"))), "string", cases)


def test_strict_parsers_reject_values_that_cast_accepts(check):
    invalid_cases = dict.fromkeys(
        [" 1", "1\n", "+1", "1e3", "1.", ".5", "1d", "Infinity", "", None]
    )
    check(
        strict_decimal(F.col("x")), "string", {"-1.50": -1.5, "7": 7.0} | invalid_cases
    )
    check(
        strict_decimal(F.col("x"), signed=False),
        "string",
        {"-1": None, "3": 3.0, "3+": None},
    )
    check(
        strict_integer(F.col("x")),
        "string",
        {str(-(2**63)): -(2**63), str(2**63): None, "1.0": None} | invalid_cases,
    )


def test_flags_are_never_null(check):
    check(
        flag_equals(F.col("x"), "var"),
        "string",
        {"var": 1, "Var": 0, "var ": 0, None: 0},
    )
    check(flag_present(F.col("x")), "string", {"vip": 1, "": 1, None: 0})


def test_csv_parsing_strictly_follows_standard(check):
    long_text = 'said "yes",\n' * 20_000
    valid_cases = {
        "a,,c": ["a", "", "c"],
        '"a,b","line\r\nbreak","say ""hi"""': ["a,b", "line\r\nbreak", 'say "hi"'],
        'back\\,"slash\\",""': ["back\\", "slash\\", ""],
        'a,b,"' + long_text.replace('"', '""') + '"': ["a", "b", long_text],
    }
    invalid_cases = dict.fromkeys(
        [
            "a,b",
            "a,b,c,d",
            "a;b;c",
            'a,b"b,c',
            'a,"b"b,c',
            'a,b,"c',
            "a,b,c\n",
            ' "a",b,c',
            None,
        ]
    )
    check(
        F.transform(split_record(F.col("x"), 3), unquote),
        "string",
        valid_cases | invalid_cases,
    )


def test_percentages(check):
    check(percent(F.lit(1), F.col("x")), "bigint", {8: 12.5, 0: None})
    check(
        rounded_percent(F.col("x"), F.lit(2000)),
        "bigint",
        {1: 0.0, 3: 0.2, 5: 0.2, 7: 0.4, 2: 0.1, 2000: 100.0},
    )


def test_clipping_and_binning(check):
    check(clip_upper(F.col("x"), 5.0), "double", {4.0: 4.0, 6.0: 5.0, None: None})
    check(
        bin_index(F.col("x"), F.lit(0.0), F.lit(8.0), 4),
        "double",
        {-1.0: 0, 0.0: 0, 2.0: 1, 7.9: 3, 8.0: 3},
    )
    check(bin_index(F.col("x"), F.lit(3.0), F.lit(3.0), 4), "double", {3.0: 0})


def test_format_number(check):
    cases = {
        41206.5: "41,206 AZN",
        41207.5: "41,208 AZN",
        -0.2: "0 AZN",
        -4.0: "-4 AZN",
        None: None,
    }
    check(format_number(F.col("x"), thousands=",", unit=" AZN"), "double", cases)
    check(
        format_number(F.col("x"), decimals=1, unit="%"),
        "double",
        {12.25: "12.2%", 1234.0: "1234.0%"},
    )


def test_periods_are_in_utc(check):
    quarter_start = datetime(2025, 4, 1, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
    check(
        utc_day(F.col("x")),
        "timestamp",
        {quarter_start: date(2025, 4, 1), before_epoch: date(1969, 12, 31)},
    )
    check(
        utc_quarter(F.col("x")),
        "timestamp",
        {quarter_start: date(2025, 4, 1), before_epoch: date(1969, 10, 1)},
    )


def test_md5_hash32_is_reproducible_outside_spark(check):
    keys = (0, -7, 2**62)
    check(
        md5_hash32(F.col("x")), "bigint", {key: support.md5_number(key) for key in keys}
    )
    check(
        md5_hash32(F.col("x"), 42),
        "bigint",
        {key: support.md5_number(f"42|{key}") for key in keys},
    )


def test_great_circle_distance(check):
    equator_distance = great_circle_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.col("x"))
    check(
        F.round(equator_distance, 2),
        "double",
        {0.0: 0.0, 1.0: 111.19, 359.0: 111.19, 180.0: 20015.09},
    )


def test_nan_to_null_accepts_any_column_name(spark):
    df = create_local_table(
        spark, [(NAN, "NaN", 1.5)], "`Otaq sayı` double, `a.b` string, `c``d` double"
    )
    assert nan_to_null(df).first().asDict() == {
        "Otaq sayı": None,
        "a.b": "NaN",
        "c`d": 1.5,
    }
