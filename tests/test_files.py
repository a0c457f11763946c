"""Round-trip and edge-case tests for the CSV and workbook readers and writers."""

import csv
import tracemalloc
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock
from xml.etree import ElementTree
from zipfile import ZipFile

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import desc

from billwright import Settings, schemas
from billwright.errors import SchemaError
from billwright.layout import Layout
from billwright.sinks.text import write_csv, write_boolean_flag
from billwright.sinks.workbooks import write_grouped_workbooks, write_workbooks
from billwright.sinks.xlsx import write_workbook
from billwright.sources import workbooks
from billwright.sources.csv import read_csv
from billwright.sources.folders import read_folder
from billwright.sources.workbooks import SheetSpec, scan_workbooks
from billwright.sources.xlsx import Cell, iter_first_sheet_rows
from tests.builders import DELIVERED_AT, make_xlsx_package, make_workbook
from tests.support import to_multiset, create_df

LAYOUT = Layout(
    "samples",
    [
        ("n", "bigint", "Line #"),
        ("text", "string", "Notes & <PO.2>"),
        ("amount", "decimal(18,2)", "Amount"),
        ("day", "date", "Day"),
        ("moment", "timestamp_ntz", "Moment"),
        ("flag", "boolean", "Flag"),
    ],
)

# Synthetic strings that exercise edge cases in the writers.
TEXTS = [
    *(
        "  padded\t",
        'say "hi", twice',
        "two\nlines",
        "dos\r\nlines",
        "lone\rreturn",
        "back\\slash\\",
    ),
    *(
        "<a & b>",
        "&row; &amp;",
        "_x0041_",
        "_x0041\x07",
        "bell\x07",
        "=1+1",
        "#REF!",
        "007",
    ),
    "\u00e9\u5e8a\U0001f9f9",
    "long " * 20_000,
]


@pytest.fixture
def samples(spark):
    timestamp = datetime(2024, 3, 10, 2, 30, 59)
    rows = [
        (
            n,
            text,
            Decimal("-9999999999999999.99") + n,
            date(2024, 2, 29),
            timestamp,
            n % 2 == 0,
        )
        for n, text in enumerate(TEXTS)
    ]
    return create_df(
        spark, LAYOUT.ddl, [*rows, (2**63 - 1, None, None, None, None, None)]
    )


def read_back(spark, directory, layout=LAYOUT):
    return scan_workbooks(read_folder(spark, str(directory)), SheetSpec(layout)).rows


def test_csv_round_trip(spark, samples, tmp_path):
    df = samples.union(create_df(spark, LAYOUT.ddl, [(-1, "", None, None, None, None)]))
    write_csv(df, str(tmp_path / "out.csv"), LAYOUT)

    assert to_multiset(
        read_csv(spark, str(tmp_path / "out.csv"), LAYOUT)
    ) == to_multiset(df)
    texts = []
    for part_file in (tmp_path / "out.csv").glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            texts += [record["Notes & <PO.2>"] for record in csv.DictReader(csv_file)]
    assert sorted(texts) == sorted([*TEXTS, "", ""])


def test_csv_columns_are_resolved_by_header(spark, tmp_path):
    path = tmp_path / "aliases.csv"
    path.write_bytes(b"\xef\xbb\xbfColocated,Note,Site\r\nB,x,A\r\n")
    layout = schemas.SITE_ALIASES.without("row_id")
    for multiline in (True, False):
        assert read_csv(spark, str(path), layout, multiline).collect() == [("A", "B")]
    with pytest.raises(SchemaError, match="'Row'"):
        read_csv(spark, str(path), schemas.SITE_ALIASES)


@pytest.mark.parametrize("flag", [True, False])
def test_writes_boolean_flag_file(spark, tmp_path, flag):
    write_boolean_flag(
        create_df(spark, "ok boolean", [(flag,)]), str(tmp_path / "verdict"), "ok"
    )
    assert [part.read_text() for part in (tmp_path / "verdict").glob("*.txt")] == [
        f"{flag}\n"
    ]


def test_workbook_round_trip(spark, samples, tmp_path):
    (written_file,) = write_workbooks(samples, str(tmp_path), LAYOUT, ["n"])

    assert to_multiset(LAYOUT.select(read_back(spark, tmp_path))) == to_multiset(
        samples
    )
    assert [entry.name for entry in tmp_path.iterdir()] == [written_file.file_name]
    with ZipFile(tmp_path / written_file.file_name) as archive:
        parts = {
            f"/{name}": ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    declared = {entry.get("PartName") for entry in parts["/[Content_Types].xml"]} - {
        None
    }
    assert declared == {
        name for name in parts if name.startswith("/xl") and name.endswith(".xml")
    }


def test_splits_rows_across_workbooks_in_sort_order(spark, tmp_path):
    wide_layout = Layout("wide", [(f"c{n}", "bigint", f"C{n}") for n in range(30)])
    df = spark.range(95).selectExpr(*(f"id + {n} AS c{n}" for n in range(30)))

    files = write_workbooks(
        df, str(tmp_path), wide_layout, [desc("c0")], rows_per_sheet=10
    )

    assert [file.row_count for file in files] == [10] * 9 + [5]
    actual_df = read_back(spark, tmp_path, wide_layout).orderBy("src_file", "src_row")
    assert [row.c29 for row in actual_df.collect()] == list(range(94 + 29, 28, -1))


def test_empty_table_writes_header_only_workbook(spark, tmp_path):
    (written_file,) = write_workbooks(LAYOUT.empty(spark), str(tmp_path), LAYOUT, ["n"])
    ((_, header),) = iter_first_sheet_rows(
        (tmp_path / written_file.file_name).read_bytes()
    )
    assert [cell.text for cell in header.values()] == LAYOUT.headers


def test_group_file_names_are_sanitized_and_unique(spark, tmp_path):
    groups = [
        "a/b",
        "a-b",
        "A-B",
        "../up",
        "\u00e9",
        "\u00e8",
        "",
        "no-group",
        "x" * 400,
        None,
    ]
    layout = Layout("groups", [("g", "string", "Group"), ("n", "bigint", "N")])
    df = create_df(
        spark, layout.ddl, [(group, n) for n, group in enumerate(groups)] * 3
    ).coalesce(1)

    files = write_grouped_workbooks(df, str(tmp_path), layout, "g", rows_per_sheet=2)

    assert to_multiset([file[1:] for file in files]) == to_multiset(
        [(g, n) for g in groups for n in (1, 2)]
    )
    assert len({entry.name.lower() for entry in tmp_path.iterdir()}) == len(files)
    group_by_file = {file.file_name: file.group for file in files}
    actual_rows = read_back(spark, tmp_path, layout).collect()
    assert to_multiset(
        [(group_by_file[row.src_file], row.n) for row in actual_rows]
    ) == to_multiset(df)


def test_workbook_count_depends_on_row_count_not_partition_count(spark, tmp_path):
    layout = Layout("groups", [("g", "string", "Group")])
    df = spark.range(0, 2000, 1, 40).selectExpr(
        "if(id % 2 = 0, 'hot', string(id % 10)) AS g"
    )
    files = write_grouped_workbooks(df, str(tmp_path), layout, "g", rows_per_sheet=400)
    assert [file.row_count for file in files] == [200] * 5 + [400, 400, 200]


def test_table_within_sheet_limit_writes_one_workbook_by_default(spark, tmp_path):
    layout = Layout("ids", [("id", "bigint", "N")])
    max_rows = Settings().rows_per_workbook
    files = write_workbooks(
        spark.range(300_000), str(tmp_path), layout, ["id"], max_rows
    )
    assert [file.row_count for file in files] == [300_000]


def test_failed_export_leaves_no_file(spark, tmp_path):
    layout = Layout("groups", [("g", "string", "Group")])
    df = spark.range(0, 8, 1, 8).selectExpr(
        "if(id = 7, raise_error('lost'), string(id)) AS g"
    )
    with pytest.raises(PySparkException):
        write_grouped_workbooks(df, str(tmp_path), layout, "g")
    assert list(tmp_path.glob("*.xlsx")) == []


def test_task_retries_leave_no_partial_or_duplicate_files(spark, tmp_path, monkeypatch):
    def fail_first_attempt(rendered_rows):
        for index, cells in enumerate(rendered_rows):
            if index == 1000 and TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost for the test")
            yield cells

    monkeypatch.setattr(
        "billwright.sinks.workbooks.write_workbook",
        lambda target, rendered_rows: write_workbook(
            target, fail_first_attempt(rendered_rows)
        ),
    )
    layout = Layout("groups", [("g", "string", "Group"), ("id", "bigint", "N")])
    df = spark.range(0, 100_000, 1, 2)

    files = write_grouped_workbooks(
        df.selectExpr("*", "'a' AS g"), str(tmp_path), layout, "g", 7000
    )

    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        file.file_name for file in files
    ]
    counts_df = read_back(spark, tmp_path, layout).selectExpr(
        "count(*)", "count(DISTINCT id)"
    )
    assert counts_df.first() == (100_000, 100_000)


def test_export_rejects_non_empty_directory(samples, tmp_path):
    (tmp_path / "mine.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_workbooks(samples, str(tmp_path), LAYOUT, ["n"])
    assert (tmp_path / "mine.txt").read_text() == "keep"


def test_parses_all_cell_encodings():
    shared_xml = "<si><r><t>Bo</t></r><r><rPr/><t>ld</t></r><rPh><t>guide</t></rPh></si><si><t/></si>"
    sheet_xml = (
        '<row><c t="s"><v>0</v></c><c/><c t="str"><f>A1</f><v>Sum</v></c></row>'
        '<row r="4"><c r="A4" t="s"><v>1</v></c><c r="B4" s="1"/></row>'
        '<row><c r="AB5"><v>1.5</v></c><c t="inlineStr"><is><t>a_x000D_</t></is></c></row>'
    )
    assert list(iter_first_sheet_rows(make_xlsx_package(sheet_xml, shared_xml))) == [
        (1, {1: Cell("Bold", False), 3: Cell("Sum", False)}),
        (5, {28: Cell("1.5", True), 29: Cell("a\r", False)}),
    ]


def test_partially_corrupt_workbook_yields_no_rows(spark):
    # Intentionally corrupt: the third row refers to a shared string that does not exist.
    sheet_xml = '<row><c><v>1</v></c></row><row><c><v>2</v></c></row><row><c t="s"><v>5</v></c></row>'
    files_df = create_df(
        spark,
        schemas.PO_WORKBOOKS.ddl,
        [("half.xlsx", DELIVERED_AT, make_xlsx_package(sheet_xml))],
    )
    scan = scan_workbooks(files_df, SheetSpec(LAYOUT)).stored()
    assert scan.rows.isEmpty()
    assert to_multiset(scan.files.drop("error")) == to_multiset(
        [("half.xlsx", False, None)]
    )


def test_read_folder_is_not_recursive(spark, tmp_path):
    (tmp_path / "archive").mkdir()
    for name in ["a (1)%20.xlsx", "b.xlsx.tmp", "C.XLSX", "archive/d.xlsx"]:
        Path(tmp_path, name).write_bytes(make_workbook([["x"]]))
    (tmp_path / "empty.xlsx").touch()

    files_df = read_folder(spark, str(tmp_path), "*.xlsx")

    assert sorted(row.file_path for row in files_df.collect()) == [
        "a (1)%20.xlsx",
        "empty.xlsx",
    ]


def decode_sheet_batches(sheet_xml):
    file_row = {
        "file_path": "a.xlsx",
        "modified_at": DELIVERED_AT,
        "file_bytes": make_xlsx_package(sheet_xml),
    }
    spec = SheetSpec(Layout("notes", [("note", "string", "Note")]))
    return workbooks._decode_batches(spec, [pa.RecordBatch.from_pylist([file_row])])


def build_rows_xml(*texts):
    return "".join(f'<row><c t="str"><v>{text}</v></c></row>' for text in texts)


def test_large_workbook_is_streamed_with_bounded_memory():
    batches = decode_sheet_batches(
        build_rows_xml("Note", *(f"{n:4000}" for n in range(25_000)))
    )
    tracemalloc.start()
    try:
        actual = [
            int(row[0].as_py())
            for batch in batches
            for row in batch["texts"].drop_null()
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual == list(range(25_000))
    assert peak_bytes < 50_000_000


def test_workbook_corrupt_after_several_batches_yields_no_rows():
    # Synthetic corrupt sheet: the last row refers to a shared string that does not exist.
    sheet_xml = (
        build_rows_xml("Note", *["x" * 500] * 25_000)
        + '<row><c t="s"><v>5</v></c></row>'
    )
    (entry,) = pa.Table.from_batches(decode_sheet_batches(sheet_xml)).to_pylist()
    assert entry["error"].startswith("IndexError")
    assert entry["row_count"] is None and entry["src_row"] is None


def test_each_full_sheet_gets_its_own_partition(spark, tmp_path, monkeypatch):
    mock_write = Mock()
    monkeypatch.setattr("billwright.sinks.workbooks._Writer.write", mock_write)
    layout = Layout("ids", [("id", "bigint", "Id")])

    write_workbooks(spark.range(30), str(tmp_path), layout, ["id"], rows_per_sheet=10)

    partition_ids_df = mock_write.call_args.args[0].selectExpr(
        "id", "spark_partition_id()"
    )
    assert partition_ids_df.collect() == [(n, n // 10) for n in range(30)]
