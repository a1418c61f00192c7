"""Test row-level rules with explicit examples and property-based checks against plain Python.

All input values, including the malformed ones, are synthetic.
"""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.functions.amounts import clean_amount, is_number, money_text
from orderloom.functions.contacts import (
    display_phone,
    first_phone,
    is_email,
    repair_contact,
    second_phone,
)
from orderloom.functions.dates import MONTH_NAMES, clean_date, period_text
from orderloom.functions.references import header_ref, order_number, row_kind
from orderloom.functions.registry import SQL_RULES, register_rules
from orderloom.functions.text import name_key, reference_key, title_case
from tests.support import configured, create_dataframe

CASES = {
    clean_amount: {
        "1O,OOO": Decimal(10000),
        "-l2": Decimal(-12),
        "SOS": Decimal(505),
        "4,5": Decimal(45),
        ", 7 ,": Decimal(7),
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "0.00" + "4" + "9" * 60: Decimal(0),
        "0" * 60 + "1": Decimal(1),
        ".5": Decimal("0.5"),
        "5.e1": Decimal(50),
        "0e999999999999": Decimal(0),
        "1e-999999999999": Decimal(0),
        "99999999.994": Decimal("99999999.99"),
        **dict.fromkeys(
            ["99999999.995", "1e2147483647", "1i0", "1L0", "1 000", "1\n", "\t1"]
        ),
        **dict.fromkeys(["n/a", "NaN", "1d", "１２", ".", "-", "1e", "", " ", None]),
    },
    is_number: {
        "1e999": True,
        "2SO,OOO,OOO": True,
        "12 400": False,
        "": False,
        None: None,
    },
    clean_date: {
        **dict.fromkeys(
            ["03-JAN-2022", "3-jan-2022", " 3 January 2022 "], date(2022, 1, 3)
        ),
        **dict.fromkeys(["03.01.2022", "03JAN2022", "03012022"], date(2022, 1, 3)),
        "05/02/2022": date(2022, 2, 5),
        "29–2𝐀2020": date(2020, 2, 29),
        "1-1-0001": date(1, 1, 1),
        "1" + " " * 23 + "1-2022": date(2022, 1, 1),
        **dict.fromkeys(
            ["1" + " " * 24 + "1-2022", "31-02-2022", "2022-01-03", "03-JAN-22"]
        ),
        **dict.fromkeys(
            ["1-1-0000", "3JAN2022", "03JANUARY2022", "03-JAN2022", "1-13-2022"]
        ),
        **dict.fromkeys(
            ["1-1-2022\n", "1-ſep-2022", "1-sept-2022", "１-1-2022", "", None]
        ),
    },
    repair_contact: {
        "Ss lI oO iL": "55 11 00 iL",
        "1" * 50: "1" * 50,
        "é" * 26: "INVALID CONTACT",
        "": None,
    },
    first_phone: {
        ",1234567,,7654321": "1234567",
        " ,4O6 1": None,
        "1" * 51: "INVALIDCONTACT",
    },
    second_phone: {
        ",1234567,,765.4321": "7654321",
        " ,4O6 1": "4061",
        "1,2,3": "2",
        "1, ": None,
    },
    display_phone: {
        "5028011": "502-8011",
        "57945513": "5794-5513",
        "abcdé𝐀g": "abc-dé𝐀g",
        **dict.fromkeys(["123456", "123456789", "", None]),
    },
    is_email: {
        **dict.fromkeys(["ana@alpha.example", "A.B+c@x..YZ"], True),
        **dict.fromkeys(["ben@beta", "a b@x.yz", "a@x.yz\n", "é@x.yz", "a@x.y"], False),
        **dict.fromkeys(["", None]),
    },
    row_kind: {
        "É𝐀001": "header",
        "PO001 ": "line",
        "PO7": "unrouted",
        None: "unrouted",
    },
    header_ref: {"PO001-12": "PO001", "PO001": "PO001", "PO7": None},
    order_number: {
        "PO007": 7,
        "A1B22": 1,
        "0" * 30 + "7": 7,
        "ABCDE": None,
        "9" * 19: None,
    },
    title_case: {
        "o'NEIL-x 3m ltd.co": "O'Neil-X 3m Ltd.Co",
        "  éCOLE_du  nord": "  École_Du  Nord",
        "": "",
        None: None,
    },
    name_key: {"  ltée   a b ": "LTéE A B", " ": None},
    reference_key: {"inv_k7-é.3": "INVK73", "--": None},
    money_text: {
        Decimal(0): ".00",
        Decimal("-0.5"): "-.50",
        Decimal("-1234.5"): "-1,234.50",
        Decimal("999999999.99"): "999,999,999.99",
        Decimal(-(10**9)): "#" * 15,
        None: None,
    },
    period_text: {
        date(2022, 1, 31): "JAN-2022",
        date(22, 12, 1): "DEC-0022",
        None: None,
    },
}

batches = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def create_operands_df(spark, rule, values):
    data_type = "decimal(20,2)" if rule.takes.startswith("decimal") else rule.takes
    return create_dataframe(
        spark, f"operand {data_type}", [(value,) for value in values]
    )


def apply_rule(spark, rule, values) -> dict:
    # Shuffle to stop the optimizer from constant-folding the rule, so the generated code is tested.
    df = create_operands_df(spark, rule, values).repartition(1)
    return dict(df.select("operand", rule("operand")).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("rule", CASES, ids=lambda rule: rule.name)
def test_rule_returns_expected_values(spark, rule, ansi):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_rule(spark, rule, CASES[rule]) == CASES[rule]


def test_registered_sql_functions_return_expected_values(spark):
    register_rules(spark)
    for rule in SQL_RULES:
        df = create_operands_df(spark, rule, CASES[rule])
        result_df = spark.sql(
            f"SELECT operand, {rule.name}(operand) FROM {{rows}}", rows=df
        )
        assert dict(result_df.collect()) == CASES[rule]


def reference_clean_amount(text: str) -> Decimal | None:
    number = text.translate(str.maketrans("sSlIoO", "551100", ",")).strip(" ")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", number, re.ASCII):
        return None
    if Decimal(number).copy_abs() >= Decimal("99999999.995"):
        return None
    return Decimal(number).quantize(
        Decimal("0.01"), context=Context(rounding=ROUND_HALF_UP)
    )


@batches
@given(st.lists(st.text("0001599.,eE+- lOi", max_size=12), min_size=150))
def test_clean_amount_matches_exact_decimal_arithmetic(spark, texts):
    assert apply_rule(spark, clean_amount, texts) == {
        text: reference_clean_amount(text) for text in texts
    }


@batches
@given(st.lists(st.decimals("-99999999.99", "99999999.99", places=2), min_size=50))
def test_formatted_amounts_round_trip_with_lookalike_letters(spark, amounts):
    digit_to_letter = str.maketrans("015", "OlS")
    formatted = apply_rule(spark, money_text, amounts)
    mistyped = {
        text.translate(digit_to_letter): amount for amount, text in formatted.items()
    }
    assert apply_rule(spark, clean_amount, mistyped) == mistyped


@batches
@given(st.lists(st.dates(), min_size=40))
def test_clean_date_parses_all_supported_formats(spark, days):
    expected = {}
    for day in days:
        month_name = MONTH_NAMES[day.month - 1]
        year = f"{day.year:04}"
        date_strings = [
            f"{day.day}/{day.month}/{year}",
            f"{day.day:02}-{month_name[:3].lower()}-{year}",
            f" {day.day} {month_name.title()}, {year} ",
            f"{day.day:02}{day.month:02}{year}",
            f"{day.day:02}{month_name[:3]}{year}",
        ]
        expected |= dict.fromkeys(date_strings, day)
    assert apply_rule(spark, clean_date, expected) == expected
