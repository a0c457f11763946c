"""Tests for screening the full invoice export without parsing its amounts."""

from billwright import BillingMonth
from billwright.functions import money
from billwright.plans import invoices
from billwright.plans.invoices import ParsedInvoices
from tests.builders import invoice, write_tables
from tests.support import to_multiset


def test_amount_validation_and_parsing_find_same_malformed_rows(spark, tmp_path):
    # The malformed amounts are synthetic test data.
    raw_amounts = [
        "$1,234.50",
        "1,,.00",
        "($10.00)",
        "(-5)",
        "#REF!",
        "1.00\n",
        "$.50",
        "",
        "nan",
        None,
    ]
    raw_amounts += [
        "9" * digits + suffix for digits in range(14, 19) for suffix in (".99", ".995")
    ]
    rows = [
        invoice(number, tax_amount=amount) for number, amount in enumerate(raw_amounts)
    ]
    raw_df = BillingMonth(spark, write_tables(tmp_path, invoices=rows)).invoices

    parsed = ParsedInvoices(raw_df)
    validated = ParsedInvoices(raw_df, amounts=False)

    assert to_multiset(validated.malformed_cells) == to_multiset(parsed.malformed_cells)
    assert to_multiset(validated.typed) == to_multiset(
        parsed.typed.drop("subtotal", "tax_amount", "total")
    )


def test_screening_does_not_parse_amounts_in_standard_format(
    spark, tmp_path, monkeypatch
):
    def fail_on_parse(expr):
        return f"CAST(raise_error({expr}) AS {money.AMOUNT_TYPE})"

    monkeypatch.setattr(money, "parse_money", fail_on_parse)
    monkeypatch.setitem(invoices._PARSERS, money.AMOUNT_TYPE, fail_on_parse)
    month = BillingMonth(
        spark, write_tables(tmp_path, invoices=[invoice(1, "$1,234.50")])
    )

    assert month.screening.select("failed", "site", "row_count").collect() == [
        (None, "ABC1", 1)
    ]
