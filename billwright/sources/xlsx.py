"""Parse cell values from the first sheet of a workbook. Runs inside Spark tasks."""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Iterator
from typing import NamedTuple
from xml.etree import ElementTree
from zipfile import ZipFile

_ESCAPED_CHARACTER = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")


class Cell(NamedTuple):
    """A raw cell value. Dates are stored as serial numbers."""

    text: str
    is_number: bool


def iter_first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield each non-empty row's number and its cells keyed by column number, both 1-based."""
    with ZipFile(io.BytesIO(content)) as archive:
        sheet_part, strings_part = _find_parts(archive)
        string_items = (
            ElementTree.fromstring(archive.read(strings_part)) if strings_part else []
        )
        shared_strings = [_parse_rich_text(item) for item in string_items]
        row_number = 0
        with archive.open(sheet_part) as sheet:
            for _, element in ElementTree.iterparse(sheet):
                if element.tag.endswith("}row"):
                    row_number = int(element.get("r", row_number + 1))
                    if cells := _parse_cells(element, shared_strings):
                        yield row_number, cells
                    element.clear()


def _find_parts(archive: ZipFile) -> tuple[str, str | None]:
    """Return the archive paths of the first sheet (in workbook order) and the shared strings."""
    workbook_part = dict(_read_relationships(archive, "").values())["officeDocument"]
    relationships = _read_relationships(archive, workbook_part)
    first_sheet = ElementTree.fromstring(archive.read(workbook_part)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    (sheet_id,) = (value for name, value in first_sheet.items() if name.endswith("}id"))
    return relationships[sheet_id][1], dict(relationships.values()).get("sharedStrings")


def _read_relationships(archive: ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Return the type and target path of each relationship of ``part``, keyed by ID."""
    folder, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in relationships
    }


def _parse_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> dict[int, Cell]:
    namespace = row.tag.removesuffix("row")
    cells, column = {}, 0
    for cell in row.findall(f"{namespace}c"):
        column = _column_number(cell.get("r", "")) or column + 1
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            text = "".join(map(_parse_rich_text, cell.findall(f"{namespace}is")))
        else:
            text = cell.findtext(f"{namespace}v")
            if text and cell_type == "s":
                text = shared_strings[int(text)]
        if text:
            cells[column] = Cell(text, cell_type == "n")
    return cells


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Concatenate and unescape a string's rich text runs, excluding phonetic guides."""
    nodes = (
        node
        for child in item
        for node in (child if child.tag.endswith("}r") else [child])
    )
    text = "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
