"""Tests for column expressions against hand-computed values and exact arithmetic. Malformed inputs are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest

from starmart.functions import ages, amounts, carriers, dates, text
from starmart.functions.geography import state_region
from starmart.functions.parsing import CARRIER_NUMBER, COUNT, DATE, ID, MONEY, RATE
from tests.support import settings

UNPARSEABLE_CASES = dict.fromkeys(
    [None, "", "  ", "\t1", "1\n", "1 ", "١", "1 1", "+", "1e2", "NaN"]
)
PARSE_CASES = {
    ID: {
        "007": 7,
        " -3 ": -3,
        "+4": 4,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "2.0": None,
    },
    COUNT: {"01": 1, "-2147483648": -(2**31), "2147483648": None, "2,0": None},
    MONEY: {
        "1,005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        " ,5 ": Decimal("0.50"),
        "5,": Decimal("5.00"),
        "0,004" + "9" * 45: Decimal("0.00"),
        "0" * 45 + "1": Decimal("1.00"),
        "9999999999999999,994": Decimal("9999999999999999.99"),
        "9999999999999999,995": None,
        "1.234,56": None,
        "R$ 5": None,
        ",": None,
    },
    RATE: {
        "0,10": Decimal("0.1"),
        ".33335": Decimal("0.3334"),
        "1000000": None,
        "10%": None,
    },
    DATE: {
        "1/2/2020": date(2020, 2, 1),
        " 29/02/2024 ": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "01/01/0001": date(1, 1, 1),
        "29/02/1900": None,
        "01/01/0000": None,
        "2020-02-01": None,
        "1/2/20": None,
        "001/2/2020": None,
    },
}


@pytest.fixture
def applied(table):
    """Return a helper that evaluates an expression over column `x` and maps each input to its result."""

    def evaluate(expression, inputs, data_type="string"):
        return dict(
            table(f"x {data_type}", [[value] for value in inputs])
            .select("x", expression)
            .collect()
        )

    return evaluate


def round_to_cents(amount: Fraction, precision: int) -> Decimal | None:
    cents = math.floor(abs(amount) * 100 + Fraction(1, 2))
    return (
        Decimal(cents if amount > 0 else -cents).scaleb(-2)
        if cents < 10**precision
        else None
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", PARSE_CASES, ids=lambda kind: kind.name)
def test_parses_raw_values(spark, applied, kind, ansi):
    expected = PARSE_CASES[kind] | UNPARSEABLE_CASES
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert applied(kind.read("x"), expected) == expected


def test_carrier_number_is_parsed_from_the_first_three_characters(applied):
    expected = {
        "112 Norte": 112,
        " 112 Norte": 11,
        "7": 7,
        "1234": 123,
        "Norte": None,
        "  ": None,
    }
    assert applied(CARRIER_NUMBER.read("x"), expected) == expected


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (text.upper_trimmed, {" são ": "SÃO", "\tß  ": "\tSS ", " ": "", None: None}),
        (text.decimal_point, {" 1,5 ": "1.5", "1.234,56": "1.234.56"}),
        (
            text.sentence_case,
            {" ana MARIA": "Ana maria", "élia": "Élia", "": "", None: ""},
        ),
        (
            state_region,
            {
                "TO": "Norte",
                "DF": "Centro-Oeste",
                "XX": "Não informado",
                None: "Não informado",
            },
        ),
        (carriers.leading_number, {" 112 Norte": 112, "Norte 2": None, "9" * 30: None}),
        (
            carriers.core_name,
            {
                " 112 Expedição  RÁPIDA Ltda.\t": "expedicao rapida",
                "Expedição Rápida S/A": "expedicao rapida",
                "303 - Expresso - Sul": "expresso sul",
                "112": "",
                "Rota 66": "rota 66",
            },
        ),
    ],
)
def test_string_transformations(applied, function, expected):
    assert applied(function("x"), expected) == expected


def test_week_number_starts_on_sunday_and_resets_each_year(applied):
    expected, week = {}, 0
    for day in (date(1999, 1, 1) + timedelta(offset) for offset in range(12 * 366)):
        week = 1 if (day.month, day.day) == (1, 1) else week + (day.isoweekday() == 7)
        expected[day] = week
    assert expected[date(2000, 12, 31)] == 54
    assert applied(dates.week_number("x"), expected, "date") == expected


@pytest.mark.parametrize(
    ("born", "as_of", "completed", "reached"),
    [
        (date(2000, 2, 29), date(2023, 2, 28), 23, 23),
        (date(2000, 2, 29), date(2024, 2, 28), 23, 24),
        (date(2006, 7, 1), date(2024, 6, 30), 17, 18),
        (date(2024, 7, 1), date(2024, 6, 30), -1, 0),
        (None, date(2024, 6, 30), None, None),
    ],
)
def test_completed_and_calendar_age(applied, born, as_of, completed, reached):
    assert applied(ages.completed_age("x", as_of), [born], "date") == {born: completed}
    assert applied(ages.calendar_age("x", as_of), [born], "date") == {born: reached}


def test_age_group_boundaries(applied):
    bands = {
        None: None,
        -1: None,
        0: 1,
        17: 1,
        18: 2,
        24: 2,
        25: 3,
        64: 6,
        65: 7,
        2023: 7,
    }
    buckets = {None: 0, -1: 1, 18: 1, 19: 2, 30: 2, 31: 3, 50: 3, 51: 4}
    assert applied(ages.age_band("x"), bands, "int") == bands
    assert applied(ages.age_bucket("x"), buckets, "int") == buckets


def test_line_amounts_have_no_intermediate_rounding(table):
    cases = [
        (quantity, Decimal(price), Decimal(rate))
        for quantity in (1, -3, 0, 2**31 - 1, -(2**31))
        for price in ("10.05", "-0.01", "9999999999999999.99")
        for rate in ("0.1", "0.5", "1", "-999999.9999")
    ]
    result = table("q int, p decimal(18,2), r decimal(10,4)", cases).select(
        "*",
        amounts.gross_amount("q", "p"),
        amounts.discount_amount("q", "p", "r"),
        amounts.net_amount("q", "p", "r"),
    )
    for quantity, price, rate, *actual in result.collect():
        factors = (1, Fraction(rate), 1 - Fraction(rate))
        assert actual == [
            round_to_cents(quantity * Fraction(price) * factor, 18)
            for factor in factors
        ]


def test_freight_share_is_exact_just_below_a_half_cent(table):
    cases = [
        (Decimal(freight), quantity, order_quantity)
        for freight in ("0.01", "-10.00", "9999999999999999.99")
        for quantity in (1, -1, 499_999_999, 2**31 - 1)
        for order_quantity in (1, 2, -3, 999_999_999, 2**32 - 2, 2**32 - 1, 2**62)
    ]
    result = table("f decimal(18,2), q int, t bigint", cases).select(
        "*", amounts.freight_share("f", "q", "t")
    )
    for freight, quantity, order_quantity, share in result.collect():
        assert share == round_to_cents(
            Fraction(freight) * quantity / order_quantity, 18
        )


def test_raw_price_is_multiplied_before_rounding(table):
    rng = random.Random(1)
    prices = [
        "1,005",
        " -,335 ",
        "5,",
        "999999999999,995",
        "9999999999999999",
        "-0,004" + "9" * 40,
    ]
    prices += ["0.001" + "6" * 20 + last_digit for last_digit in "67"] + [
        f"{rng.uniform(-9, 9):.25f}" for _ in range(20)
    ]
    prices += [
        "0,001" + "6" * digit_count + last_digit
        for digit_count in (27, 44)
        for last_digit in "67"
    ]
    cases = [
        (price, quantity) for price in prices for quantity in (0, 1, 3, -7, -(2**31))
    ]
    result = table("p string, q int", cases).select(
        "*", amounts.unrounded_price_total("p", "q", "decimal(14,2)")
    )
    for price, quantity, total in result.collect():
        assert total == round_to_cents(
            Fraction(price.replace(",", ".")) * quantity, 14
        ), (price, quantity)
