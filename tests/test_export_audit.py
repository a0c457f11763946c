"""Tests for detecting rare duplicate IDs in a large export."""

from unittest.mock import Mock

import pytest

import billwright
from billwright.reports import export_audit
from tests.builders import DELIVERED_AT, EXPORTED_AT, invoice, write_tables
from tests.support import to_multiset

EXPECTED_DUPLICATES = [
    (1, 3, 2, 1, EXPORTED_AT, DELIVERED_AT),
    (2, 2, 2, 2, EXPORTED_AT, EXPORTED_AT),
]


@pytest.fixture
def tables(tmp_path):
    duplicates = [invoice(1), invoice(1, exported_at=DELIVERED_AT), invoice(2, "$5")]
    return write_tables(tmp_path, invoices=[*map(invoice, range(2000)), *duplicates])


def test_unique_ids_are_filtered_out_before_join(spark, tables, monkeypatch):
    join_spy = Mock(wraps=export_audit.lookup_join)
    monkeypatch.setattr(export_audit, "lookup_join", join_spy)

    assert to_multiset(billwright.repeated_invoice_ids(spark, tables)) == to_multiset(
        EXPECTED_DUPLICATES
    )
    assert join_spy.call_args.args[0].count() < 20


def test_finds_all_duplicates_when_bloom_filter_is_over_capacity(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("billwright.operators.bloom._BROADCAST_BLOCKS", 1)
    tables = write_tables(
        tmp_path, invoices=list(map(invoice, [*range(900), *range(300)]))
    )

    duplicates = billwright.repeated_invoice_ids(spark, tables).collect()

    assert sorted(row.internal_id for row in duplicates) == list(range(300))
