import operator
import random
from datetime import UTC, date, datetime

import pytest

from meterbook.functions import dates, numbers
from tests.support import make_df, parse_leading_number, collect_rows, settings

VALUES = {
    "12.5": "12.5",
    "-2.5": "-2.5",
    "+3": "3",
    ".5": "0.5",
    "5.": "5",
    "1e3": "1000",
    "1.2E-03": "0.0012",
    "  7": "7",
    "\t\n\x0b\x0c\r 7": "7",
    "\xa07": "0",
    "4e-16": "4e-16",
    "0.1234567890123456": "0.1234567890123456",
    "7e": "7",
    "12abc": "12",
    "1,234.00": "1",
    "1.2.3": "1.2",
    "1\uff15": "1",
    "0x1F": "0",
    "5d": "5",
    "0.000000000000001": "1e-15",
    "1e-999999999": "0",
    "0e999999999": "0",
    **dict.fromkeys(
        [None, "", ".", "-", "abc", "NaN", "Infinity", "~4", "\uff15", "- 1"], "0"
    ),
}


def evaluate(spark, expression, texts):
    return [
        value
        for (value,) in collect_rows(
            make_df(spark, "text string", [(t,) for t in texts]).select(expression)
        )
    ]


def compute_total_per_text(spark, texts):
    df = make_df(spark, "place int, text string", enumerate(texts))
    return [
        value
        for _, value in sorted(
            collect_rows(df.groupBy("place").agg(numbers.sum_numeric_text("text")))
        )
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_parses_numeric_prefix_of_text(spark, ansi):
    expected = [float(value) for value in VALUES.values()]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, numbers.number("text"), VALUES) == expected
        assert compute_total_per_text(spark, VALUES) == expected


def test_plain_digit_fast_path_matches_reference_parser(spark):
    rng = random.Random(3)
    alphabet = "0011259..+-eE ,\tdf\N{FULLWIDTH DIGIT FIVE}"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(20_000)]
    expected = [parse_leading_number(text) for text in texts]
    assert compute_total_per_text(spark, texts) == [float(value) for value in expected]


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        (["0.1", "0.2", "-0.3"], 0),
        (["1e30", "5", "-1" + "0" * 30], 5),
        (["9e16"] * 1000, 9e19),
        (["1e999", "1"], float("inf")),
        (["4e-16", "4e-16"], 8e-16),
        ([], 0),
    ],
)
def test_sums_are_exact_at_any_magnitude(spark, texts, expected):
    assert evaluate(spark, numbers.sum_numeric_text("text"), texts) == [expected]
    assert evaluate(spark, numbers.exact_sum(numbers.number("text")), texts) == [
        expected
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_sums_handle_decimal_overflow(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = spark.range(2_000_000).selectExpr("'90000000000000000' AS text")
        (sums,) = collect_rows(
            df.select(
                numbers.sum_numeric_text("text"),
                numbers.exact_sum(numbers.number("text")),
            )
        )
    assert sums == pytest.approx((1.8e23, 1.8e23))


def test_differences_are_exact(spark):
    pairs = make_df(
        spark, "a double, b double", [(1.01, 1.0), (1e30, 1.0), (None, 1.0)]
    )
    assert collect_rows(
        pairs.select(numbers.evaluate_as_decimal(operator.sub, "a", "b"))
    ) == [(0.01,), (1e30,), (None,)]


@pytest.mark.parametrize(
    ("price", "amount", "expected"),
    [
        ("0.000000123", "7.5", 0.0000009225),
        ("1.1", "100", 110),
        ("2e7", "3", 6e7),
        ("9e4", "9e16", 8.1e21),
        ("4e-16", "1e12", 4e-4),
        ("1e-10", "2e-10", 1e-10 * 2e-10),
    ],
)
def test_products_preserve_precision_and_magnitude(spark, price, amount, expected):
    factors = make_df(spark, "price string, amount string", [(price, amount)])
    assert collect_rows(factors.select(numbers.sum_of_products("price", "amount"))) == [
        (expected,)
    ]


def test_is_number_requires_full_match(spark):
    texts = [".5", "5.", "+1e3", " 5", "5\n", "1,234", "NaN", ""]
    assert evaluate(spark, numbers.is_number("text"), texts) == [True] * 3 + [False] * 5


def test_try_parse_date_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        "2026-02-29",
        "2026-5-6",
        "2026-05-06T00:00:00Z",
        "2026-05-06\n",
        " 2026-05-06",
        "0000-01-01",
        "",
    ]
    assert (
        evaluate(spark, dates.try_parse_date("text"), ["2024-02-29", *invalid_dates])
        == [date(2024, 2, 29)] + [None] * 7
    )


def test_date_parameter_validation_checks_format_only(spark):
    texts = ["2026-02-31", "2026-5-1", "2026-05-01\n", "\uff12026-05-01", None]
    assert [dates.matches_date_format(text) for text in texts] == [
        True,
        False,
        False,
        False,
        False,
    ]
    assert evaluate(spark, dates.day_string_or_null("text"), texts) == [
        "2026-02-31",
        None,
        None,
        None,
        None,
    ]


def test_day_and_hour_truncation_uses_utc(spark):
    timestamps = [
        datetime(2026, 6, 1, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500000, UTC),
    ]
    df = make_df(spark, "t timestamp", [(t,) for t in timestamps]).select(
        dates.utc_day("t"), dates.utc_hour("t")
    )
    assert collect_rows(df) == [
        (t.date(), t.replace(minute=0, second=0, microsecond=0)) for t in timestamps
    ]
