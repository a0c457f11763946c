"""Tests for the monthly run: output files, failure recovery, and change detection."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from billwright import (
    MonthlyRun,
    Settings,
    monthly_billing_run,
    resume_billing_run,
    schemas,
    verify_run_files,
)
from billwright.errors import SchemaError, StageOrderError
from billwright.jobs import outputs
from billwright.sources.csv import read_csv
from tests.builders import (
    make_csv_text,
    invoice,
    make_invoice_csv,
    po_line,
    make_po_workbook,
    make_site_report,
    make_workbook,
    write_table,
    write_tables,
)
from tests.support import (
    to_multiset,
    run_reference_sql,
    get_file_mtimes,
    read_workbook_rows,
)


@pytest.fixture(scope="module")
def finished(spark, odd_tables, tmp_path_factory):
    run = MonthlyRun(spark, odd_tables, str(tmp_path_factory.mktemp("run")))
    run.start()
    return run


@pytest.fixture
def copy_of_run(finished, tmp_path):
    return str(shutil.copytree(finished.folder, tmp_path / "run"))


def get_stage_attempts(run):
    return [run.published(stage).record["attempt"] for stage in range(1, 7)]


def read_verdict(run):
    (part_file,) = Path(run.published(6).path, "reconcile_upload.txt").glob("*.txt")
    return part_file.read_text().strip()


def test_csv_outputs_round_trip(spark, finished, odd_tables):
    for stage, output in [
        (1, outputs.PREPARED),
        (1, outputs.POOLED_TOTALS),
        (3, outputs.BALANCES),
        (6, outputs.TRACKING),
    ]:
        path = output.path(finished.published(stage).path)
        layout = output.exported_layout({})
        assert to_multiset(read_csv(spark, path, layout)) == run_reference_sql(
            odd_tables, output.name
        )


def test_every_prepared_row_is_accepted_or_an_exception(spark, finished, odd_tables):
    stage_dir = finished.published(3).path
    accepted_rows = read_csv(
        spark, f"{stage_dir}/accepted.csv", schemas.CHECKED
    ).collect()
    _, exception_rows = read_workbook_rows(f"{stage_dir}/funding_exceptions.xlsx")
    ids = [row.internal_id for row in accepted_rows] + [
        int(row["Internal ID"]) for row in exception_rows
    ]
    assert sorted(ids) == sorted(
        row[0] for row in run_reference_sql(odd_tables, "prepare_invoices").elements()
    )


def test_upload_workbook_matches_portal_schema_and_is_sorted(finished, odd_tables):
    header, rows = read_workbook_rows(f"{finished.published(5).path}/build_upload.xlsx")
    assert len(header) == 35
    assert header == schemas.UPLOAD.headers
    assert len(rows) == run_reference_sql(odd_tables, "build_upload").total()
    sorted_by_po = sorted(rows, key=lambda row: row["PO Number"], reverse=True)
    assert rows == sorted(sorted_by_po, key=lambda row: row["Invoice Number"])


def test_po_request_headers_and_consolidation_plan_sort_order(finished):
    header, _ = read_workbook_rows(f"{finished.published(1).path}/po_request_list.xlsx")
    assert header == schemas.PO_REQUESTS.headers
    _, plan_rows = read_workbook_rows(
        f"{finished.published(4).path}/plan_consolidation.xlsx"
    )
    assert plan_rows == sorted(plan_rows, key=lambda row: row["Customer WO#"])


def test_reconciliation_mismatch_is_reported_without_failing_run(finished):
    assert read_verdict(finished) == "False"


def test_every_stage_reports_row_counts(finished, odd_tables):
    report_df = finished.row_report()
    assert {row.stage for row in report_df.collect()} == {1, 2, 3, 4, 5, 6}
    assert to_multiset(
        report_df.filter("stage IN (1, 3)").drop("stage")
    ) == run_reference_sql(odd_tables, "row_funnel")


def test_verification_flags_only_the_tampered_export(spark, odd_tables, copy_of_run):
    (requests_file,) = Path(copy_of_run).glob("1-*/*/po_request_list.xlsx/*.xlsx")
    requests_file.write_bytes(
        make_workbook([schemas.PO_REQUESTS.headers, ["x" * 40_000]])
    )

    checks = verify_run_files(spark, odd_tables, copy_of_run).collect()

    assert len(checks) == 11
    assert all(check.row_count > 0 for check in checks)
    failures = {check.output_name: check[-3:] for check in checks if any(check[-3:])}
    assert failures == {
        "po_request_list": (
            run_reference_sql(odd_tables, "po_request_list").total(),
            1,
            1,
        )
    }


def test_verification_with_different_run_date_modifies_no_files(spark, copy_of_run):
    mtimes_before = get_file_mtimes(copy_of_run)
    checks = verify_run_files(
        spark, {}, copy_of_run, Settings(run_date=date(2025, 1, 1))
    ).collect()
    assert len(checks) == 11 and not any(any(check[-3:]) for check in checks)
    assert get_file_mtimes(copy_of_run) == mtimes_before


def test_summary_counts_accepted_rows_from_exported_csv(spark, copy_of_run):
    for part_file in Path(copy_of_run).glob("3-*/*/accepted.csv/*.csv"):
        part_file.with_name(f".{part_file.name}.crc").unlink()
        part_file.write_text(make_csv_text([schemas.CHECKED.headers]))
    summary_df = MonthlyRun(spark, {}, copy_of_run).summary()
    assert summary_df.filter("output_name = 'accepted'").first().row_count == 0


def test_resume_skips_completed_stages(spark, tmp_path):
    tables = write_tables(tmp_path / "in", invoices=[invoice(1)], po_lines=[po_line()])
    run = MonthlyRun(spark, tables, str(tmp_path / "run"))
    run.start(stages=[1, 2])
    mtimes_before = get_file_mtimes(run.folder)

    summary_rows = resume_billing_run(spark, tables, run.folder).collect()

    assert {(row.stage > 2, row.attempt) for row in summary_rows} == {
        (False, 1),
        (True, 2),
    }
    assert mtimes_before.items() <= get_file_mtimes(run.folder).items()


def test_rerun_does_not_rewrite_outputs(spark, odd_tables, copy_of_run):
    mtimes_before = get_file_mtimes(copy_of_run)
    summary_df = monthly_billing_run(spark, odd_tables, copy_of_run)
    mtimes_after = get_file_mtimes(copy_of_run)
    assert {
        path.parent.parent.name
        for path, _ in mtimes_after.items() ^ mtimes_before.items()
    } == {"starts"}
    assert to_multiset(summary_df) == run_reference_sql(
        odd_tables, "monthly_billing_run"
    )


def test_changed_setting_reruns_stage_and_failed_attempt_is_not_published(
    spark, odd_tables, copy_of_run
):
    def fail_after_upload(output):
        if output.name == "build_upload":
            raise ConnectionError("stopped for the test")

    def read_payees(run):
        _, rows = read_workbook_rows(f"{run.published(5).path}/build_upload.xlsx")
        return {row["Payee Entity Name"] for row in rows}

    run = MonthlyRun(spark, odd_tables, copy_of_run, Settings(payee_entity="New Name"))
    with pytest.raises(ConnectionError):
        run.start(on_stored=fail_after_upload)
    assert read_payees(run) == {Settings().payee_entity}
    with pytest.raises(StageOrderError, match="Stage 5"):
        run.start(stages=[6])

    run.start()
    assert get_stage_attempts(run) == [1, 1, 1, 1, 4, 4]
    assert read_payees(run) == {"New Name"}
    assert to_multiset(run.summary().drop("attempt")) == run_reference_sql(
        odd_tables, "monthly_billing_run"
    )


def test_rerunning_stage_invalidates_downstream_outputs(spark, odd_tables, copy_of_run):
    run = MonthlyRun(spark, odd_tables, copy_of_run)
    run.start(stages=[2], fresh=True)
    assert {row.stage for row in run.summary().collect()} == {1, 2}
    with pytest.raises(StageOrderError, match="Stage 6"):
        run.published(6)


def test_stage_cannot_run_before_upstream_stages(spark, odd_tables, tmp_path):
    with pytest.raises(StageOrderError, match="Stage 1"):
        MonthlyRun(spark, odd_tables, str(tmp_path)).start(stages=[3])


def test_input_schemas_are_validated_before_any_write(spark, tmp_path):
    tables = write_tables(tmp_path / "in", invoices=[invoice(1)])
    portal_echo_path = f"{tables}/portal_echo.parquet"
    pq.write_table(
        pq.read_table(portal_echo_path).drop_columns("invoice_number"), portal_echo_path
    )
    with pytest.raises(SchemaError, match="portal_echo lacks .*'invoice_number'"):
        monthly_billing_run(spark, tables, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_empty_month_produces_all_outputs(spark, tmp_path):
    tables = write_tables(tmp_path / "in")
    run = MonthlyRun(spark, tables, str(tmp_path / "out"))
    run.start()
    assert to_multiset(run.summary().drop("attempt")) == run_reference_sql(
        tables, "monthly_billing_run"
    )
    assert read_verdict(run) == "True"

    write_table(
        f"{tables}/portal_echo.parquet", "portal_echo", [{"invoice_number": "INV1"}]
    )
    run.start()
    assert get_stage_attempts(run) == [1, 1, 1, 1, 1, 2]
    assert read_verdict(run) == "False"


def test_stages_run_separately_from_csv_files_and_workbooks(spark, tmp_path):
    invoices = [
        invoice(1),
        invoice(2, description='Two\nlines, "quoted"'),
        invoice(3, site="ANX1"),
    ]
    invoices += [invoice("x4"), invoice(5, site="GONE"), invoice(6, po_number="PO2")]
    files = {
        "invoices.csv": make_invoice_csv(invoices, "\r\n").encode(),
        "site_master.xlsx": make_site_report(
            ["ABC1", "Depot"], ["ANX1", "Yard"], ["ABC1", "Other"]
        ),
        "site_aliases.xlsx": make_workbook(
            [["Colocated", "Site"], ["ABC1", "ANX1"], ["XXX1", "ANX1"]]
        ),
        "po_workbooks/PO1.xlsx": make_po_workbook(po_line(number=3)),
        "po_workbooks/PO2.xlsx": b"",
        "consolidation_map.csv": make_csv_text(
            [
                ["Site - WO#", "Consolidated INV#"],
                ["ABC1 - PO1", "CON9"],
                ["ABC1 - PO1", "CON1"],
            ]
        ).encode(),
        "portal_echo.xlsx": make_workbook(
            [["Invoice Number"], ["INV3"], ["CON9"], ["CON9"]]
        ),
    }
    (tmp_path / "po_workbooks").mkdir()
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)

    def run_stages(stages, *input_names):
        input_paths = {Path(name).stem: tmp_path / name for name in input_names}
        run = MonthlyRun(spark, input_paths, str(tmp_path / "out"))
        run.start(stages)
        return run

    run_stages([1], "invoices.csv", "site_master.xlsx", "site_aliases.xlsx")
    run_stages([2], "po_workbooks")
    run_stages([3, 4])
    run_stages([5], "consolidation_map.csv")
    run = run_stages([6], "portal_echo.xlsx")

    _, upload_rows = read_workbook_rows(f"{run.published(5).path}/build_upload.xlsx")
    headers = ["Invoice Number", "Invoice Amount", "PO Line Number", "Line Description"]
    assert [[row[header] for header in headers] for row in upload_rows] == [
        ["CON9", "200.00", "3", 'ABC1 Cleaning + Two\nlines, "quoted" 02/01-02/29'],
        ["INV3", "100.00", "3", "ANX1 Cleaning 02/01-02/29"],
    ]
    assert read_verdict(run) == "True"
    quarantine_df = spark.read.parquet(f"{run.published(1).path}/quarantine.parquet")
    assert [row.internal_id for row in quarantine_df.collect()] == ["x4"]
    manifest_df = spark.read.parquet(
        f"{run.published(2).path}/po_load_manifest.parquet"
    )
    assert to_multiset(manifest_df.select("po_number", "line_count")) == to_multiset(
        [("PO1", 1), ("PO2", None)]
    )
