"""Test column expressions and configuration. The malformed values are synthetic."""

import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from stallbook import ReportConfig
from stallbook.functions import amounts, dates, display
from stallbook.operators.frames import create_literal_df
from stallbook.periods import month_range, get_reporting_month, shift_month
from stallbook.session import session_settings
from tests.support.compare import collect_tuples


def evaluate(spark, inputs, expression, dtype="string"):
    return dict(
        create_literal_df(spark, f"x {dtype}", zip(inputs))
        .select("x", expression)
        .collect()
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_sql_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_month_and_date_are_parsed_as_written(either_sql_mode):
    cases = {
        "2018-01-31T23:30:00-02:00": ("2018-01", date(2018, 1, 31)),
        "2016-02-29": ("2016-02", date(2016, 2, 29)),
        "1000-01-015": ("1000-01", date(1000, 1, 1)),
        "2017-02-29": ("2017-02", None),
        "2018-01-5 1": ("2018-01", None),
        "2018-011": ("2018-01", None),
    }
    unparseable = [
        None,
        "",
        "2018-1-05",
        "2018-13-01",
        "0999-01-01",
        " 2018-01-05",
        "16/08/2017",
    ]
    cases |= dict.fromkeys(unparseable, (None, None))
    months = evaluate(either_sql_mode, cases, dates.parse_month("x"))
    days = evaluate(either_sql_mode, cases, dates.parse_date("x"))
    assert {text: (months[text], days[text]) for text in cases} == cases


def test_parse_amount_accepts_only_plain_decimals(either_sql_mode):
    cases = {
        " 7.5 ": Decimal("7.50"),
        "+3": Decimal("3.00"),
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "0.004" + "9" * 60: Decimal("0.00"),
        "999999999999.995": Decimal("1000000000000.00"),
    }
    cases |= dict.fromkeys(
        [None, "", "12,50", "1e3", ".5", "5.", "7\n", "\t7", "1234567890123"]
    )
    assert evaluate(either_sql_mode, cases, amounts.parse_amount("x")) == cases


@pytest.mark.parametrize(
    "first, last", [("2017-12", "2018-01"), ("2017-11", "2018-01")]
)
def test_month_range_filter_matches_only_valid_months(spark, first, last):
    texts = [
        "2017-10-31",
        "2017-11",
        "2017-12-31",
        "2017-13-01",
        "2017-2",
        "2018-01x",
        "2018-02",
    ]
    actual = evaluate(spark, texts, dates.within_months("x", first, last))
    assert actual == {text: text[:7] in month_range(first, last) for text in texts}


def test_arbitrary_precision_rates_are_applied_exactly(spark):
    rng = random.Random(0)
    cases = [
        (Decimal("0.03"), "0.1" + "6" * 40 + "7"),
        (Decimal("0.03"), "0.1" + "6" * 40),
        (Decimal("-0.10"), "0.05"),
        (Decimal("9999999999999999.99"), "1.000"),
        (Decimal("9999999999999999.99"), "0." + "9" * 30),
        (Decimal("5.00"), " -0.0 "),
    ] + [
        (Decimal(rng.randint(-(10**9), 10**9)) / 100, f"0.{rng.randrange(10**digits)}")
        for digits in range(1, 60)
    ]
    df = create_literal_df(spark, "amount decimal(18,2), rate string", cases)
    with localcontext(prec=200):
        expected = [
            ((a * Decimal(r)).quantize(Decimal("0.01"), ROUND_HALF_UP),)
            for a, r in cases
        ]
    assert collect_tuples(df.select(amounts.apply_rate("amount", "rate"))) == expected


def test_malformed_or_out_of_range_rates_return_null(spark):
    rates = [
        None,
        "15%",
        "0,2",
        "1." + "0" * 40 + "1",
        "-0.01",
        "2",
        "99999999999",
        ".5",
    ]
    cases = [(Decimal(9), rate) for rate in rates]
    df = create_literal_df(spark, "amount decimal(18,2), rate string", cases)
    assert set(collect_tuples(df.select(amounts.apply_rate("amount", "rate")))) == {
        (None,)
    }


def test_amounts_are_displayed_with_a_decimal_comma(spark):
    cases = {
        Decimal("45.25"): "45,25",
        Decimal("120.50"): "120,5",
        Decimal("170"): "170,0",
        Decimal("-0.50"): "-0,5",
        Decimal("0"): "0,0",
        Decimal("123456789012345.60"): "123456789012345,6",
        None: "0",
    }
    assert (
        evaluate(spark, cases, display.format_decimal_comma("x"), "decimal(18,2)")
        == cases
    )


@pytest.mark.parametrize("cutoff_day", [1, 5, 28])
def test_reporting_month_matches_between_python_and_spark(spark, cutoff_day):
    days = [date(2015, 12, 1) + timedelta(days=n) for n in range(500)]
    month_starts = evaluate(spark, days, dates.reporting_month("x", cutoff_day), "date")
    for day in days:
        expected = (
            day if day.day >= cutoff_day else day.replace(day=1) - timedelta(days=1)
        )
        assert month_starts[day] == expected.replace(day=1)
        assert get_reporting_month(day, cutoff_day) == f"{expected:%Y-%m}"


def test_month_arithmetic_crosses_years():
    assert shift_month("2018-01", -1) == "2017-12"
    assert month_range("2017-11", "2018-01") == ["2017-11", "2017-12", "2018-01"]
    with pytest.raises(ValueError):
        month_range("2018-02", "2018-01")


@pytest.mark.parametrize(
    "setting",
    [
        {"managers": ()},
        {"managers": "Ben"},
        {"managers": ("A", "A")},
        {"cutoff_day": 29},
    ],
)
def test_invalid_config_is_rejected(setting):
    with pytest.raises(ValueError):
        ReportConfig(**{"run_date": date(2018, 1, 5), "managers": ("Ada",), **setting})
