"""Tests for streaming jobs, including files arriving between restarts and crash recovery."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import product
from pathlib import Path

import pytest

import billwright
from billwright import schemas
from billwright.errors import InputError
from billwright.sources.inputs import get_input_paths
from billwright.storage.tables import BucketedTable, KeyedTable
from tests.builders import (
    make_file_row,
    invoice,
    po_line,
    make_po_workbook,
    write_table,
    write_tables,
)
from tests.odd_tables import generate_edge_case_rows
from tests.support import to_multiset, run_reference_sql, configured, get_file_mtimes


def remove_last_commit(output):
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(output, "checkpoints").glob("*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.mark.parametrize(
    "name",
    [
        "stream_prepare_invoices",
        "stream_dedup_invoices",
        "stream_funds_status",
        "stream_portal_receipts",
        "stream_trailing_billing",
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(spark, odd_tables, tmp_path, name):
    rows = generate_edge_case_rows()
    stream_dirs = {
        table: tmp_path / f"{table}.parquet" for table in ("invoices", "portal_echo")
    }
    source = get_input_paths(odd_tables) | stream_dirs
    output = str(tmp_path / "out")
    job = getattr(billwright, name)

    def write_shards(*shard_ids):
        for shard_id, (table, folder) in product(shard_ids, stream_dirs.items()):
            write_table(folder / f"{shard_id}.parquet", table, rows[table][shard_id::4])

    write_shards(3)
    first_result = to_multiset(job(spark, source, output))
    write_shards(2)
    second_result = to_multiset(job(spark, source, output))
    remove_last_commit(output)
    write_shards(1, 0)
    # Simulate a late-arriving file that retains its original modification time.
    os.utime(stream_dirs["invoices"] / "0.parquet", (10**9, 10**9))

    assert (
        to_multiset(job(spark, source, output))
        == run_reference_sql(odd_tables, name)
        != second_result
        != first_result
    )


def test_workbook_table_appends_are_ingested_across_restarts(spark, tmp_path):
    source = {"po_workbooks": tmp_path / "po_workbooks.parquet"}
    for count in range(1, 5):
        row = make_file_row(f"PO{count}.xlsx", make_po_workbook(po_line()))
        write_table(source["po_workbooks"] / f"{count}.parquet", "po_workbooks", [row])
        assert (
            billwright.stream_po_workbooks(spark, source, str(tmp_path / "out")).count()
            == count
        )


def test_replay_rejects_modified_source_file(spark, tmp_path):
    source = {"invoices": tmp_path / "invoices.parquet"}
    output = str(tmp_path / "out")
    write_table(source["invoices"], "invoices", [invoice(1)])
    billwright.stream_trailing_billing(spark, source, output)
    write_table(source["invoices"], "invoices", [invoice(1), invoice(2)])
    with pytest.raises(InputError, match="invoices changed"):
        billwright.stream_trailing_billing(spark, source, output)


def test_single_po_batch_reads_and_rewrites_only_its_bucket(
    spark, tmp_path, monkeypatch
):
    po_numbers = [f"PO{number}" for number in range(12)]
    lines = [po_line(available="150", po_number=po) for po in po_numbers]
    tables = write_tables(
        tmp_path / "in", site_master=[{"site": "ABC1"}], po_lines=lines
    )
    source = get_input_paths(tables) | {"invoices": tmp_path / "landing"}
    output = tmp_path / "out"
    invoices = [invoice(number, po_number=po) for number, po in enumerate(po_numbers)]
    write_table(tmp_path / "landing/0.parquet", "invoices", invoices)
    billwright.stream_funds_status(spark, source, str(output))

    original_read, read_dfs = BucketedTable.read, []
    monkeypatch.setattr(
        BucketedTable,
        "read",
        lambda *args: read_dfs.append(original_read(*args)) or read_dfs[-1],
    )
    write_table(
        tmp_path / "landing/1.parquet", "invoices", [invoice(99, po_number="PO7")]
    )
    status_df = billwright.stream_funds_status(spark, source, str(output), buckets=5)

    assert to_multiset(status_df.select("po_number", "within_budget")) == to_multiset(
        (po, po != "PO7") for po in po_numbers
    )
    (rewritten_bucket,) = output.glob("status/v000002/rows/bucket=*")
    buckets_read = [
        Path(file).parent.name for df in read_dfs[:-1] for file in df.inputFiles()
    ]
    assert buckets_read == [rewritten_bucket.name] * 2


def test_table_streams_in_micro_batches_and_quarantines_malformed_rows(
    spark, odd_tables, tmp_path
):
    for _ in range(2):
        prepared_df = billwright.stream_prepare_invoices(
            spark, odd_tables, str(tmp_path)
        )

    assert (tmp_path / "checkpoints/prepared/commits/2").exists()
    assert to_multiset(prepared_df) == run_reference_sql(odd_tables, "prepare_invoices")
    malformed_count = (
        len(generate_edge_case_rows()["invoices"])
        - run_reference_sql(odd_tables, "normalize_invoices").total()
    )
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == malformed_count


def test_stream_matches_reference_with_auto_broadcast_disabled(spark, odd_tables):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        receipts_df = billwright.stream_portal_receipts(spark, odd_tables)
        assert to_multiset(receipts_df) == run_reference_sql(
            odd_tables, "stream_portal_receipts"
        )


@contextmanager
def running(spark, job, source, output):
    """Run a streaming job in a background thread until the context exits.

    Yields the job's future and a function that waits for a file to appear in its output.
    """

    def wait_for(path):
        deadline = time.monotonic() + 120
        while not (output / path).exists():
            assert time.monotonic() < deadline
            assert not future.done(), future.exception()
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(job, spark, source, str(output), every="1 second")
        try:
            yield future, wait_for
        finally:
            while not future.done():
                for query in spark.streams.active:
                    query.stop()
                time.sleep(0.1)


def test_stream_with_trigger_interval_ingests_files_until_stopped(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job = billwright.stream_dedup_invoices
    landing_dir.mkdir()

    with running(spark, job, {"invoices": landing_dir}, tmp_path / "out") as (
        future,
        wait_for,
    ):
        for batch_id, ids in enumerate([(1, 2), (2, 3)]):
            write_table(
                tmp_path / "next", "invoices", [invoice(number) for number in ids]
            )
            (tmp_path / "next").rename(landing_dir / f"{batch_id}.parquet")
            wait_for(f"checkpoints/versions/commits/{batch_id}")

    assert sorted(row.internal_id for row in future.result().collect()) == [1, 2, 3]


def test_running_stream_ingests_underscore_prefixed_workbook(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job = billwright.stream_po_workbooks
    landing_dir.mkdir()

    with running(spark, job, {"po_workbooks": landing_dir}, tmp_path / "out") as (
        _,
        wait_for,
    ):
        wait_for("checkpoints/ticks/commits/0")
        (tmp_path / "next").write_bytes(make_po_workbook(po_line()))
        (tmp_path / "next").rename(landing_dir / "_PO1.xlsx")
        wait_for("manifest/v000001/_published.json")

    assert (
        spark.read.parquet(f"{tmp_path}/out/balances/v000001/rows").first().po_number
        == "_PO1"
    )


def test_new_workbooks_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "download"
    output = str(tmp_path / "out")
    (landing_dir / "archive").mkdir(parents=True)

    def write_and_ingest(files):
        for name, content in files.items():
            (landing_dir / name).write_bytes(content)
        return to_multiset(
            billwright.stream_po_workbooks(spark, {"po_workbooks": landing_dir}, output)
        )

    lines = [
        po_line("ABC1X", "9", number=3),
        po_line("ABC1", None, number=2),
        po_line("", "1"),
    ]
    po1_balance = ("PO1", "ABC1", 2, 1, 9, 2)
    assert write_and_ingest({}) == to_multiset([])
    # The second file is deliberately corrupt.
    assert write_and_ingest(
        {"PO1.xlsx": make_po_workbook(*lines), "PO2.xlsx": b"PK"}
    ) == to_multiset([po1_balance])
    remove_last_commit(output)
    new_files = dict.fromkeys(
        ["PO3.xlsx", "PO4.xlsx.tmp", "archive/PO5.xlsx"], make_po_workbook(po_line())
    )
    new_files |= {"_PO6.xlsx": make_po_workbook(po_line()), "PO7.xlsx": b""}
    expected = to_multiset(
        [po1_balance, ("PO3", "ABC1", 1, 0, 1000, 1), ("_PO6", "ABC1", 1, 0, 1000, 1)]
    )
    assert write_and_ingest(new_files) == expected
    mtimes_before = get_file_mtimes(f"{output}/balances")
    assert (
        write_and_ingest({}) == expected
        and get_file_mtimes(f"{output}/balances") == mtimes_before
    )

    manifest_df = KeyedTable(
        spark, f"{output}/manifest", schemas.LOAD_MANIFEST, ["file_path"]
    ).read()
    assert to_multiset(manifest_df.select("po_number", "loaded")) == to_multiset(
        [("PO1", True), ("PO2", False), ("PO3", True), ("_PO6", True), ("PO7", False)]
    )


def test_streamed_workbooks_match_batch_load(spark, medium_tables):
    groups = {}
    for line in billwright.ingest_po_workbooks(spark, medium_tables).collect():
        if line.site_name:
            groups.setdefault((line.po_number, line.site_name[:4]), []).append(line)
    expected = []
    for key, lines in groups.items():
        balances = [line.available for line in lines if line.available is not None]
        line_numbers = [line.po_line for line in lines if line.po_line is not None]
        minimums = (min(values, default=None) for values in (balances, line_numbers))
        expected.append((*key, len(lines), len(lines) - len(balances), *minimums))

    assert to_multiset(
        billwright.stream_po_workbooks(spark, medium_tables)
    ) == to_multiset(expected)
