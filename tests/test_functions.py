"""Tests for strict type parsing, exact decimal arithmetic and month ranges."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array

from tallyhouse.functions import amounts, months
from tallyhouse.functions.amounts import DECIMAL
from tallyhouse.functions.typed_text import SAFE_CAST_PATTERNS, parse
from tallyhouse.plans.warehouse.dimensions import full_name
from tests.samples import make_df

VALID_CASTS = {
    "bigint": {
        "007": 7,
        "-0": 0,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    },
    DECIMAL: {
        "0.0": 0,
        "1.0000000005": Decimal("1.000000001"),
        "-1.0000000005": Decimal("-1.000000001"),
        "0." + "4" * 60: Decimal("0.444444444"),
        "9" * 29: 10**29 - 1,
    },
    "double": {"-12.5": -12.5},
    "boolean": {"TRUE": True, "fAlse": False, "1": True, "0": False},
    "date": {"2020-02-29": date(2020, 2, 29), "0001-01-01": date(1, 1, 1)},
    "timestamp_ntz": {"2021-03-14 02:30:00.5": datetime(2021, 3, 14, 2, 30, 0, 500000)},
    "binary": {"AAE=": b"\x00\x01", "QUJD": b"ABC"},
}
INVALID_CASTS = {
    "bigint": [
        "9223372036854775808",
        "1.0",
        "+1",
        " 1",
        "1\n",
        "\N{ARABIC-INDIC DIGIT ONE}",
        "",
    ],
    DECIMAL: ["1" * 30, ".5", "5.", "1e3", "12,5", "NaN", ""],
    "double": ["Infinity", "1d", "1e3"],
    "boolean": ["yes", "t", "true ", "2"],
    "date": [
        "2021-02-29",
        "2020-1-01",
        "2020-01-01Z",
        "0000-01-01",
        "2020-01-01 00:00:00",
    ],
    "timestamp_ntz": [
        "2021-01-01",
        "2021-01-01T00:00:00",
        "2021-01-01 24:00:00",
        "2021-01-01 00:00:00.1234567",
    ],
    "binary": ["AAE", "A===", "AA E=", "0x58!"],
}


@pytest.mark.parametrize("data_type", VALID_CASTS)
def test_parse_accepts_only_strict_formats(spark, data_type):
    expected = VALID_CASTS[data_type] | dict.fromkeys([*INVALID_CASTS[data_type], None])
    df = make_df(spark, [(text,) for text in expected], "text string")
    assert dict(df.select("text", parse(df.text, data_type)).collect()) == expected


@pytest.mark.parametrize("data_type", INVALID_CASTS)
def test_safe_cast_patterns_reject_invalid_values(data_type):
    assert not [
        text
        for text in INVALID_CASTS[data_type]
        if re.fullmatch(SAFE_CAST_PATTERNS[data_type], text)
    ]


def test_safe_date_pattern_matches_exactly_the_days_of_a_non_leap_year():
    candidates = (
        f"2021-{month:02}-{day:02}" for month in range(100) for day in range(100)
    )
    matches = [
        text for text in candidates if re.fullmatch(SAFE_CAST_PATTERNS["date"], text)
    ]
    assert len(list(map(date.fromisoformat, matches))) == 365


def test_full_name_keeps_separators_for_null_parts(spark):
    df = make_df(
        spark, [(None, "Ana", None, "Paz ")], "a string, b string, c string, d string"
    )
    assert df.select(full_name("a", "b", "c", "d")).first()[0] == " Ana  Paz "


@pytest.mark.parametrize(
    "amount", ["1234567890123.123456789", "-0.000000001", "-7.999999999"]
)
def test_amount_arithmetic_preserves_nine_decimal_places(spark, amount):
    amount = Decimal(amount)
    other = Decimal("0.000000007")
    df = make_df(spark, [(amount, other, -1001)], f"a {DECIMAL}, b {DECIMAL}, n bigint")
    total = amounts.array_sum(array("a", "b"))
    result = df.select(
        amounts.multiply_exact(df.a, df.n), amounts.subtract_exact(df.a, df.b), total
    )
    assert [data_type for _, data_type in result.dtypes] == [DECIMAL] * 3
    assert tuple(result.first()) == (amount * -1001, amount - other, amount + other)


def test_mean_is_exactly_zero_when_values_sum_to_zero(spark):
    df = make_df(
        spark,
        [(Decimal("0.1"),), (Decimal("0.2"),), (Decimal("-0.3"),), (None,)],
        f"x {DECIMAL}",
    )
    assert df.agg(amounts.mean("x")).first()[0] == 0
    assert df.filter("x IS NULL").agg(amounts.mean("x")).first()[0] is None


def test_month_series_includes_both_endpoints(spark):
    starts = (
        spark.range(1)
        .select(months.month_starts(date(2017, 1, 31), date(2022, 6, 1)))
        .first()[0]
    )
    assert (len(starts), starts[0], starts[-1]) == (
        66,
        date(2017, 1, 1),
        date(2022, 6, 1),
    )
    with pytest.raises(ValueError):
        months.month_starts(date(2020, 2, 1), date(2020, 1, 1))
