"""Tests for the SQL expression builders, using explicit cases and pure-Python references."""

import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import product

from billwright.functions import dates, money, text
from billwright.functions.quoting import literal, quote
from tests.support import create_df


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate the expression with each value as column ``x``; return a value-to-result dict."""
    df = create_df(spark, f"x {data_type}", [(value,) for value in values])
    return dict(df.selectExpr("x", expression).collect())


def assert_maps(spark, expression, expected, data_type="string"):
    assert evaluate(spark, expression, expected, data_type) == expected


def test_parse_money_handles_accounting_notation(spark):
    expected = {
        "$1,234.50": Decimal("1234.50"),
        "($10)": Decimal("-10.00"),
        "-$5": Decimal("-5.00"),
        " 0.005 ": Decimal("0.01"),
        "(0.005)": Decimal("-0.01"),
        "0.004" + "9" * 50: Decimal("0.00"),
        "0" * 50 + "7": Decimal("7.00"),
        "9999999999999999.99": Decimal("9999999999999999.99"),
        "9999999999999999.995": None,
        **dict.fromkeys(
            ["(-5)", "$ 5", "1e3", "NaN", "5\n", "\t5", "\u0665", "", None]
        ),
    }
    assert_maps(spark, money.parse_money("x"), expected)


def test_parse_money_matches_reference_on_all_short_strings(spark):
    def reference_parse(value):
        stripped = value.strip(" ").replace("$", "").replace(",", "")
        signed = "-" + re.sub("[()]", "", stripped) if "(" in stripped else stripped
        if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", signed):
            return Decimal(signed).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return None

    values = [
        "".join(chars)
        for size in range(1, 6)
        for chars in product("5$,.-() ", repeat=size)
    ]
    assert_maps(
        spark,
        money.parse_money("x"),
        {value: reference_parse(value) for value in values},
    )


def test_parse_timestamp_handles_us_and_iso_formats(spark):
    expected = {
        "2/29/2024": datetime(2024, 2, 29),
        " 02/09/2024 ": datetime(2024, 2, 9),
        "2024-02-29 9:05": datetime(2024, 2, 29, 9, 5),
        "12/31/2023 23:59:59": datetime(2023, 12, 31, 23, 59, 59),
        "3/10/2024 2:30": datetime(2024, 3, 10, 2, 30),
        "10/10/1582": datetime(1582, 10, 10),
        **dict.fromkeys(
            ["2/29/2023", "2/30/2024", "13/1/2024", "0/1/2024", "1/1/0000", "1/1/24"]
        ),
        **dict.fromkeys(
            ["2024-2-9", "2024-02", "2024-02-09T10:00", "2024-02-09 + 2024-02-10"]
        ),
        **dict.fromkeys(
            [
                "1/1/2024 24:00",
                "1/1/2024 1:60",
                "1/1/2024  1:00",
                "1/1/2024\n",
                "",
                None,
            ]
        ),
    }
    assert_maps(spark, dates.parse_timestamp("x"), expected)


def test_date_prefilter_accepts_all_supported_formats(spark):
    date_strings = [
        "2/9/2024",
        "02/9/2024",
        "2/09/2024",
        " 02/09/2024 8:00",
        "2024-02-09",
    ]
    expected = {**dict.fromkeys(date_strings, True), "2/8/2024": False}
    assert_maps(spark, dates.may_match_date("x", date(2024, 2, 9)), expected)


def test_prior_month_bounds(spark):
    first_day, last_day = dates.prior_month_bounds("x")
    expected = {
        date(2024, 3, 31): [date(2024, 2, 1), date(2024, 2, 29)],
        date(2024, 1, 1): [date(2023, 12, 1), date(2023, 12, 31)],
    }
    assert_maps(spark, f"array({first_day}, {last_day})", expected, "date")


def test_extract_amount_returns_first_labelled_number(spark):
    expected = {
        "$9 Available: $1,234.56": Decimal("1234.56"),
        "Available: $1234.565": Decimal("1234.57"),
        "Available: $ none, Available: $7. Available: $8": Decimal("7.00"),
        **dict.fromkeys(
            ["Available: -$5.00", "available: $5", "Available: $" + "9" * 17, None]
        ),
    }
    assert_maps(spark, money.extract_amount("x", "Available: $"), expected)


def test_leading_token(spark):
    expected = {
        "ABC1 - Cleaning": "ABC1",
        "ABC1 night shift - May": "ABC1",
        "abc1X1-Supplies": "abc1X1",
        "\n\u2003 ABC1\u00a0\t - x": "ABC1",
        "ABC1\tnight shift": "ABC1\tnight",
        " - Cleaning": "",
        None: None,
    }
    assert_maps(spark, text.leading_token("x"), expected)


def test_file_stem_strips_only_last_extension(spark):
    assert_maps(
        spark, text.file_stem("x"), {"PO1.5.xlsx": "PO1.5", "PO1": "PO1", ".xlsx": ""}
    )


def test_prefix_and_composite_keys(spark):
    assert_maps(
        spark, text.prefix_key("x", 4), {"ABC1X1": "ABC1", "AB": "AB", None: None}
    )
    assert_maps(
        spark, text.composite_key("x", "'PO1'"), {"ABC1": "ABC1 - PO1", None: None}
    )


def test_parses_ids_and_whole_numbers(spark):
    expected_ids = {"007": 7, **dict.fromkeys(["-1", " 1", "1.0", "9" * 19, ""])}
    assert_maps(spark, text.parse_id("x"), expected_ids)
    expected_numbers = {
        "7": 7,
        "-7.0": -7,
        "1E3": 1000,
        **dict.fromkeys(["7.5", "seven", "1E30"]),
    }
    assert_maps(spark, text.parse_whole_number("x"), expected_numbers)


def test_phrase_matching_ignores_ascii_case_only(spark):
    expected = {
        "PARKING LOTS": True,
        "Parking-lot": False,
        "par\u212aing lot": False,
        None: False,
    }
    assert_maps(spark, text.contains_any_ignore_case("x", "parking lot"), expected)
    assert_maps(
        spark,
        text.contains_any_ignore_case("x", "a.c (1)"),
        {"A.C (1)": True, "abc 1": False},
    )
    assert_maps(spark, text.ascii_lower("x"), {"CAF\u00c9": "caf\u00c9"})


def test_word_stems(spark):
    expected = {
        "Sweeping lots, 2 lots swept": ["sweep", "lot", "swept"],
        "12": [],
        "Gas": ["gas"],
    }
    assert_maps(spark, text.word_stems("x"), expected)


def test_tax_percentage_rounds_exact_quotient_half_to_even(spark):
    rng = random.Random(1)
    cents = [
        (100, 80_000),
        (300, 80_000),
        (-100, 80_000),
        (10**15 + 1, 8 * 10**17),
        (10**17, 1),
    ]
    cents += [
        (rng.randint(-999, 999), rng.choice([-1, 1]) * 32 * k) for k in range(1, 900)
    ]
    pairs = [(Decimal(tax) / 100, Decimal(subtotal) / 100) for tax, subtotal in cents]
    undefined_pairs = [(Decimal(5), Decimal(0)), (None, Decimal(1)), (Decimal(1), None)]
    df = create_df(
        spark,
        f"tax {money.TOTAL_TYPE}, subtotal {money.TOTAL_TYPE}",
        pairs + undefined_pairs,
    )

    actual = [
        row[0]
        for row in df.selectExpr(money.tax_percentage("tax", "subtotal")).collect()
    ]

    expected = [
        Decimal(round(Fraction(10_000 * tax, subtotal))) / 100
        for tax, subtotal in cents
    ]
    assert actual == expected + [None] * 3
    assert actual[:4] == [
        Decimal("0.12"),
        Decimal("0.38"),
        Decimal("-0.12"),
        Decimal("0.13"),
    ]


def test_escapes_special_characters_in_literals_and_identifiers(spark):
    special_chars = 'O\'Neil \\n "Sons" ${spark.master} 100\\% `x`\n\u00e9'
    assert spark.range(1).selectExpr(literal(special_chars)).first()[0] == special_chars
    assert spark.range(1).toDF("a.b `c`").selectExpr(quote("a.b `c`")).columns == [
        "a.b `c`"
    ]
