"""Tests for downstream and review files: fixed paths, custom headers and extra columns."""

import csv
from datetime import date
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

import billwright
from billwright import Settings, latest, schemas
from billwright.errors import InputError
from billwright.jobs import handover
from billwright.sources.inputs import get_input_paths
from billwright.sources.workbooks import scan_cells
from billwright.sources.xlsx import iter_first_sheet_rows
from tests.builders import (
    make_csv_text,
    make_file_row,
    invoice,
    make_site_report,
    make_workbook,
    write_tables,
)
from tests.small_month import TABLES
from tests.support import (
    to_multiset,
    run_reference_sql,
    configured,
    create_df,
    read_raw_csv_rows,
    read_workbook_rows,
)


def read_sheet(path):
    return [
        [cell.text for cell in row.values()]
        for _, row in iter_first_sheet_rows(path.read_bytes())
    ]


def export(extra_headers, *records):
    rows = [
        [*(row[name] for name in schemas.INVOICE.names), *extras]
        for row, *extras in records
    ]
    return make_csv_text([[*schemas.INVOICE.headers, *extra_headers], *rows])


def test_republishing_overwrites_files_at_fixed_paths(spark, tmp_path):
    tables = write_tables(tmp_path / "in", **TABLES)
    output_dir = tmp_path / "out"
    settings = Settings(
        rows_per_workbook=3, headers={"tracking.source_number": 'Our "No.", 1'}
    )

    report = billwright.publish_handover_files(
        spark, tables, str(output_dir), settings
    ).collect()

    column_stats = {row[:2]: row[2:] for row in report}
    assert len(column_stats) == len(report) == 58
    assert column_stats["tracking.csv", 1] == ('Our "No.", 1', 3, 3, 3)
    assert column_stats["upload.xlsx", 2] == ("Invoice Number", 2, 2, 1)
    assert column_stats["po_requests.xlsx", 3] == ("Customer WO#", 5, 4, 4)
    assert column_stats["po_requests.xlsx", 4] == ("Current Quarter PO", 5, 0, 0)
    assert column_stats["po_lines.xlsx", 11] == ("Site Name", 4, 4, 3)
    assert read_sheet(output_dir / "po_lines-2.xlsx")[1][-3:] == [
        "PO99",
        "50.00",
        "CCC1",
    ]
    with (output_dir / "tracking.csv").open(newline="") as csv_file:
        header, *invoice_numbers = (row[0] for row in csv.reader(csv_file))
    assert (header, sorted(invoice_numbers)) == (
        'Our "No.", 1',
        ["INV1", "INV2", "INV3"],
    )
    assert (output_dir / "invoices_match.txt").read_text().strip() == "False"

    file_names = {path.name for path in output_dir.iterdir()}
    report = billwright.publish_handover_files(
        spark, write_tables(tmp_path / "none"), str(output_dir)
    )

    column_stats = {row[:2]: row[2:] for row in report.collect()}
    assert len(column_stats) == 58 and {
        stats[1:] for stats in column_stats.values()
    } == {(0, 0, 0)}
    assert column_stats["po_requests.xlsx", 4][0] == "Master.Current Quarter PO.2"
    assert {path.name for path in output_dir.iterdir()} == file_names
    assert all(len(read_sheet(path)) == 1 for path in output_dir.glob("*.xlsx"))
    assert (output_dir / "invoices_match.txt").read_text().strip() == "True"
    assert (
        len(
            read_workbook_rows(output_dir / "publications/v000001/build_upload.xlsx")[1]
        )
        == 2
    )


@pytest.mark.parametrize(
    ("header", "prefix"), [("Number", 'A,"'), ("Number", "A\n"), ("Our\nnumber", "A")]
)
def test_tracking_file_is_profiled_in_parallel(
    spark, tmp_path, monkeypatch, header, prefix
):
    measure_spy = Mock(wraps=handover._measure_columns)
    monkeypatch.setattr(handover, "_measure_columns", measure_spy)
    # The malformed invoice numbers are synthetic test data.
    invoices = [
        invoice(n, "$1", "AAA1", document_number=f"{prefix}{n:0400}")
        for n in range(200)
    ]
    tables = write_tables(tmp_path, **TABLES | {"invoices": invoices})
    settings = Settings(headers={"tracking.source_number": header})

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        report = billwright.publish_handover_files(
            spark, tables, settings=settings
        ).collect()
        cells_df = dict(call.args for call in measure_spy.call_args_list)[
            "tracking.csv"
        ]
        num_partitions = (
            cells_df.filter("row > 1")
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
        )

    assert ("tracking.csv", 1, header, 200, 200, 200) in report
    assert num_partitions == 3


def test_workbook_is_profiled_in_parallel_without_sorting_cells(
    spark, many_partitions, capsys
):
    content = make_workbook(
        [["A", "B"], *([f"v{n % 7}", "B" if n % 2 else None] for n in range(100))]
    )
    cells_df = scan_cells(create_df(spark, "file_bytes binary", [(content,)]))

    stats_df = handover._measure_columns("a.xlsx", cells_df)
    stats_df.explain()

    assert "SortAggregate" not in capsys.readouterr().out.partition("HashAggregate")[2]
    assert cells_df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert to_multiset(stats_df) == to_multiset(
        [("a.xlsx", 1, "A", 100, 100, 7), ("a.xlsx", 2, "B", 100, 50, 1)]
    )


def test_publish_does_not_overwrite_unmanaged_file(spark, tmp_path):
    (tmp_path / "upload.xlsx").write_text("mine")
    with pytest.raises(InputError, match="upload.xlsx was not published here"):
        billwright.publish_handover_files(
            spark, write_tables(tmp_path / "in"), str(tmp_path)
        )
    assert [path.read_text() for path in tmp_path.glob("*.*")] == ["mine"]


@pytest.mark.parametrize(
    "headers", [{"upload.nothing": "X"}, {"tracking.source_number": "invoice sent"}]
)
def test_rejects_invalid_header_overrides(headers):
    with pytest.raises(ValueError, match="header"):
        Settings(date(2024, 3, 15), headers=headers)


def test_extra_columns_from_all_inputs_propagate_to_review_files(spark, tmp_path):
    first_csv = export(
        ["Memo", "memo", "district", " a.`b`, c "],
        (invoice(1, "$1", "AAA1"), " Two\nlines ", "nan", "Own", ""),
        (invoice(2, "$999", "BBB1", "PO2"), "", "", "", "x"),
    )
    second_csv = export([], *[(invoice(3, "$3", "CCC1", "PO3"),)] * 2)
    files = [make_file_row("a.csv", first_csv), make_file_row("b.csv", second_csv)]
    tables = write_tables(tmp_path / "in", **TABLES | {"invoice_files": files})

    extras_df = billwright.carry_extra_columns(spark, tables, str(tmp_path / "out"))

    invoice_1 = ("a.csv", 1, "AAA1", "PO1", 1, True)
    invoice_2 = ("a.csv", 2, "BBB1", "PO2", 999, False)
    assert to_multiset(extras_df) == to_multiset(
        [
            (*invoice_1, "export", "Memo", " Two\nlines "),
            (*invoice_1, "export", "memo", "nan"),
            (*invoice_1, "export", "district", "Own"),
            (*invoice_1, "site", "district", "East"),
            (*invoice_2, "export", " a.`b`, c ", "x"),
            (*invoice_2, "site", "district", "West"),
            *[("b.csv", 3, "CCC1", "PO3", 3, True, None, None, None)] * 2,
        ]
    )
    published_dir = latest(spark, str(tmp_path / "out")).path
    prepared_df = spark.read.csv(f"{published_dir}/prepare_invoices.csv", header=True)
    assert (
        prepared_df.columns[-6:]
        == read_workbook_rows(f"{published_dir}/funding_exceptions.xlsx")[0][-6:]
    )


def test_monthly_run_includes_extra_columns_only_when_enabled(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        export(["Approver"], (invoice(1, "$900", "AAA1"), "Pat"))
    )
    (tmp_path / "sites.xlsx").write_bytes(
        make_site_report(["AAA1", "Depot", "East", None, 40])
    )
    source = get_input_paths(write_tables(tmp_path / "in", **TABLES))
    source |= {
        "invoices": tmp_path / "export.csv",
        "site_master": tmp_path / "sites.xlsx",
    }
    extras = {
        "export: Approver": "Pat",
        "site: District": "East",
        "site: Floor Area": "40",
    }

    for settings, expected in ((Settings(), {}), (Settings(carry_extras=True), extras)):
        run = billwright.MonthlyRun(spark, source, str(tmp_path / "run"), settings)
        run.start(stages=[1, 2])
        run.start(stages=[3])
        _, (rejected_row,) = read_workbook_rows(
            f"{run.published(3).path}/funding_exceptions.xlsx"
        )
        assert {
            header: cell for header, cell in rejected_row.items() if ": " in header
        } == expected


def test_extra_columns_match_python_csv_reader(spark, medium_tables, tmp_path):
    lookups = {
        name: pq.read_table(f"{medium_tables}/{name}.parquet").to_pylist()
        for name in ("site_master", "site_aliases", "po_lines")
    }
    records = list(read_raw_csv_rows(medium_tables))
    indexed_records = [
        row | {"internal_id": index} for index, row in enumerate(records)
    ]
    site_rows = sorted(lookups["site_master"], key=lambda row: -row["row_id"])
    district_by_site = {row["site"]: row["district"] for row in site_rows}
    expected = []
    checked_rows = run_reference_sql(
        write_tables(tmp_path, invoices=indexed_records, **lookups), "check_funds"
    )
    for index, _, site, po_number, _, total, *_, accepted, _ in checked_rows:
        cells = [("export", *cell) for cell in records[index]["others"]]
        extras = [
            cell
            for cell in (*cells, ("site", "district", district_by_site[site]))
            if cell[2]
        ]
        invoice_fields = (
            records[index]["internal_id"],
            site,
            po_number,
            total,
            accepted,
        )
        expected += [
            (*invoice_fields, *cell) for cell in extras or [(None, None, None)]
        ]

    extras_df = billwright.carry_extra_columns(spark, medium_tables)

    assert to_multiset(extras_df.drop("src_file")) == to_multiset(expected)


def test_published_column_stats_match_reference_sql_on_edge_cases(spark, odd_tables):
    report = billwright.publish_handover_files(spark, odd_tables).collect()
    for file_name, query_name in [
        ("po_requests.xlsx", "po_request_list"),
        ("upload.xlsx", "build_upload"),
        ("tracking.csv", "tracking_records"),
    ]:
        rows = list(run_reference_sql(odd_tables, query_name).elements())
        non_empty_by_column = (
            [cell for cell in cells if cell not in (None, "")] for cells in zip(*rows)
        )
        expected = [
            (len(rows), len(cells), len(set(cells))) for cells in non_empty_by_column
        ]
        assert [
            row[3:] for row in sorted(report) if row.file_name == file_name
        ] == expected
