"""Tests for the command-line interface."""

import pytest

from billwright import cli, latest
from tests.builders import invoice, make_invoice_csv, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_job_accepts_input_overrides_and_settings(spark, tmp_path, capsys):
    april_dates = {
        "invoice_date": "5/2/2024",
        "contract_start": "4/1/2024",
        "contract_end": "4/30/2024",
    }
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        make_invoice_csv(
            [invoice(1), invoice(2, "$42", parent_account="Q7", **april_dates)]
        )
    )
    tables_dir = write_tables(tmp_path / "in", site_master=[{"site": "ABC1"}])

    exit_code = cli.main(
        [
            "pooled_site_totals",
            "--source",
            tables_dir,
            "--input",
            f"invoices={export_path}",
        ]
        + [
            "--output",
            str(tmp_path / "out"),
            "--run-date",
            "2024-05-10",
            "--parent-codes",
            "Q7",
        ]
        + ["--headers", "pooled.pooled_total=Sum = all", "--split-csv"]
    )

    assert exit_code == 0
    assert "42.00" in capsys.readouterr().out
    output_path = f"{latest(spark, str(tmp_path / 'out')).path}/pooled_site_totals.csv"
    assert spark.read.csv(output_path, header=True).first()["Sum = all"] == "42.00"


def test_report_is_published_when_an_output_is_given(spark, tmp_path):
    tables_dir = write_tables(tmp_path / "in", invoices=[invoice(1), invoice(2)])
    assert (
        cli.main(
            ["group_counts", "--source", tables_dir, "--output", str(tmp_path / "out")]
        )
        == 0
    )
    output_path = f"{latest(spark, str(tmp_path / 'out')).path}/group_counts.parquet"
    assert spark.read.parquet(output_path).collect() == [("ABC1", "PO1", 2, 1)]


def test_missing_input_prints_error_and_exits_nonzero(tmp_path, capsys):
    assert cli.main(["group_counts", "--source", str(tmp_path)]) == 1
    assert "billwright: Cannot read invoices" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["check_funds"], "needs --output"),
        (["top_sites", "--fresh"], "does not take --fresh"),
        (["top_sites", "--window-days", "7"], "does not take --window-days"),
    ],
)
def test_rejects_missing_or_unsupported_job_options(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert complaint in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())
