"""Tests for running pipeline stages as separate jobs that read upstream output files."""

from datetime import date

import pytest

import billwright
from billwright import Settings, latest, schemas
from billwright.errors import InputError, MalformedInvoiceError, SchemaError
from billwright.sources.csv import read_csv
from billwright.sources.inputs import Inputs, get_input_paths
from tests.builders import (
    make_csv_text,
    invoice,
    make_invoice_csv,
    po_line,
    make_site_report,
    make_workbook,
    write_table,
    write_tables,
)
from tests.support import (
    to_multiset,
    run_reference_sql,
    configured,
    get_file_mtimes,
    create_df,
)


def test_stages_chain_through_their_csv_files_and_workbooks(
    spark, small_tables, tmp_path
):
    def run_stage(name, source):
        result_df = getattr(billwright, name)(spark, source, str(tmp_path / name))
        assert to_multiset(result_df) == run_reference_sql(small_tables, name)
        return latest(spark, str(tmp_path / name)).path

    source = {
        "prepared": run_stage("prepare_invoices", small_tables)
        + "/prepare_invoices.csv",
        "lines": run_stage("parse_po_lines", small_tables) + "/parse_po_lines.parquet",
    }
    funds_dir = run_stage("check_funds", source)
    mtimes_before = get_file_mtimes(funds_dir)
    run_stage("plan_consolidation", {"accepted": f"{funds_dir}/accepted.csv"})
    source["refused"] = f"{funds_dir}/funding_exceptions.xlsx"
    source["consolidation_map"] = f"{small_tables}/consolidation_map.parquet"
    upload_source = {"upload": run_stage("build_upload", source) + "/build_upload.xlsx"}
    run_stage("tracking_records", source | upload_source)
    run_stage(
        "reconcile_upload",
        upload_source | {"portal_echo": f"{small_tables}/portal_echo.parquet"},
    )

    assert get_file_mtimes(funds_dir) == mtimes_before


def test_rerun_overwrites_output_and_keeps_duplicates_in_quarantine(spark, tmp_path):
    invoices = [
        invoice(1),
        invoice(2, invoice_date="3/12/2024"),
        *[invoice(3, "abc")] * 2,
    ]
    tables = write_tables(tmp_path / "in", invoices=invoices)
    output = str(tmp_path / "out")
    billwright.prepare_invoices(spark, tables, output)

    billwright.prepare_invoices(
        spark, tables, output, Settings(run_date=date(2024, 3, 5))
    )

    folder = latest(spark, output).path
    prepared_df = read_csv(spark, f"{folder}/prepare_invoices.csv", schemas.PREPARED)
    assert [row.internal_id for row in prepared_df.collect()] == [1]
    quarantine_df = spark.read.parquet(f"{folder}/quarantine.parquet")
    assert [row.total for row in quarantine_df.collect()] == ["abc", "abc"]


def test_attach_site_columns_drops_and_renames_but_rejects_name_collisions(
    spark, tmp_path
):
    tables = write_tables(tmp_path, invoices=[invoice(1)])
    with pytest.raises(SchemaError, match="'billing', 'master'"):
        billwright.attach_site_columns(spark, tables, cut_suffixes=True)

    result_df = billwright.attach_site_columns(
        spark,
        tables,
        drop=["billing_key"],
        rename={"master_district": "area"},
        cut_suffixes=True,
    )
    expected = [
        "internal",
        "site",
        "master",
        "master_site",
        "area",
        "alias_partner",
        "billing",
    ]
    assert result_df.columns == expected


def test_site_master_file_requires_site_type_but_not_district(spark, tmp_path):
    files = {
        "a.csv": make_csv_text([["Site Type", "Site Code"], ["Depot", "007"]]).encode(),
        "b.xlsx": make_site_report(
            ["007", "Depot"], headers=["Site Code", "Site Type"]
        ),
        "c.csv": make_csv_text([["Site Code"], ["007"]]).encode(),
        "d.xlsx": make_workbook([["Site Code", "Site Type"], ["007", "Depot"]]),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
        inputs = Inputs(spark, {"site_master": tmp_path / name})
        if name < "c":
            assert inputs["site_master"].collect() == [(1, "007", "Depot", None)]
        else:
            with pytest.raises(SchemaError, match="'Site Type'"):
                inputs["site_master"]


def test_input_column_types_are_safely_widened_or_rejected(spark):
    def load_aliases(ddl, *row):
        return Inputs(spark, {"site_aliases": create_df(spark, ddl, [row])})[
            "site_aliases"
        ]

    widened_df = load_aliases(
        "partner_site int, note string, site string, row_id int", 7, "x", "A", 1
    )
    assert widened_df.collect() == [(1, "A", "7")]
    with pytest.raises(SchemaError, match="site_aliases.row_id is string, not bigint"):
        load_aliases("row_id string, site string, partner_site string", "1", "A", "B")


def test_unknown_and_missing_input_names_are_rejected(spark):
    with pytest.raises(InputError, match="'invoice' is not one of"):
        billwright.group_counts(spark, {"invoice": "somewhere"})
    with pytest.raises(InputError, match="'invoices' was not given"):
        billwright.group_counts(spark, {})


def test_tracking_records_match_submitted_upload(spark, tmp_path):
    invoices = [invoice(1), invoice(2), invoice(3, site="ABC1X", document_number=None)]
    invoices.append(invoice(4, site="ABC1X", document_number="INV3"))
    tables = write_tables(tmp_path / "in", invoices=invoices, po_lines=[po_line()])
    upload_df = billwright.build_upload(spark, tables, str(tmp_path / "out"))
    folder = latest(spark, str(tmp_path / "out")).path
    submitted = {
        "upload": f"{folder}/build_upload.xlsx",
        "members": f"{folder}/upload_members.parquet",
    }
    late_mapping = {"group_key": "ABC1 - PO1", "consolidated_number": "CON1"}
    write_table(
        f"{tables}/consolidation_map.parquet", "consolidation_map", [late_mapping]
    )

    def get_number_pairs(source):
        records = billwright.tracking_records(spark, source).collect()
        return sorted((row.source_number, row.portal_invoice_number) for row in records)

    expected = [("INV1", "INV1 + INV2"), ("INV2", "INV1 + INV2"), ("INV3", "INV3")]
    assert (
        get_number_pairs(submitted)
        == get_number_pairs(get_input_paths(tables) | submitted)
        == expected
    )
    assert (
        get_number_pairs(
            submitted | {"upload": upload_df.filter("sequence_number = 1")}
        )
        == expected[:2]
    )
    with pytest.raises(InputError, match="No member was uploaded as 'INV1 . INV2'"):
        get_number_pairs(get_input_paths(tables) | {"upload": submitted["upload"]})


@pytest.mark.parametrize("split_csv", [False, True])
def test_malformed_records_are_quarantined_intact_or_fail_in_strict_mode(
    spark, tmp_path, split_csv
):
    # Deliberately malformed: an unquoted comma, and a file truncated within its last PO number.
    text = make_invoice_csv(
        [invoice(number, po_number="PO1234") for number in (1, 2, 3)]
    )
    header, valid_line, extra_field_line, truncated_line = text.splitlines()
    extra_field_line, truncated_line = (
        extra_field_line.replace("Depot", "Depot, East"),
        truncated_line[: truncated_line.index("34")],
    )
    (tmp_path / "export.csv").write_text(
        "\n".join([header, valid_line, extra_field_line, truncated_line])
    )
    tables = write_tables(tmp_path / "in", site_master=[{"site": "ABC1"}])
    source = get_input_paths(tables) | {"invoices": tmp_path / "export.csv"}
    output = f"{tmp_path}/out"

    prepared_df = billwright.prepare_invoices(
        spark, source, output, Settings(split_csv=split_csv)
    )

    assert [row.internal_id for row in prepared_df.collect()] == [1]
    quarantined_rows = spark.read.parquet(
        f"{latest(spark, output).path}/quarantine.parquet"
    ).collect()
    assert sorted(row[-2:] for row in quarantined_rows) == [
        (line, ["broken_record"]) for line in (extra_field_line, truncated_line)
    ]
    strict_settings = Settings(split_csv=split_csv, strict=True)
    with pytest.raises(MalformedInvoiceError, match="does not fit its header"):
        billwright.prepare_invoices(spark, source, output, strict_settings)


def test_split_csv_preserves_row_order_and_malformed_lookup_is_rejected(
    spark, tmp_path
):
    path = tmp_path / "aliases.csv"
    rows = [[f"S{n}", "HUB"] for n in range(1, 3001)]
    path.write_text(make_csv_text([["Site", "Colocated"], *rows]))
    schema = schemas.SITE_ALIASES.without("row_id")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert (
            read_csv(spark, str(path), schema, multiline=False).rdd.getNumPartitions()
            > 5
        )
        aliases_df = Inputs(spark, {"site_aliases": path}, Settings(split_csv=True))[
            "site_aliases"
        ]
        assert aliases_df.filter("site = 'S' || row_id").count() == 3000

    path.write_text("Site,Colocated\nA,B,C\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        Inputs(spark, {"site_aliases": path})["site_aliases"].collect()
