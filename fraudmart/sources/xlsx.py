"""Parse the first sheet of an XLSX workbook. Spark has no built-in reader for the format, so this runs inside tasks.

This module is pickled by value and shipped to the executors, so it must not import anything else from this package.
"""

import io
import posixpath
import re
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import BadZipFile, ZipFile

import pyarrow as pa

# Exceptions raised when reading a truncated, encrypted or malformed workbook.
ARCHIVE_ERRORS = (BadZipFile, zlib.error, EOFError, OSError, RuntimeError)
CONTENT_ERRORS = (ElementTree.ParseError, LookupError, ValueError, OverflowError)

# Characters that are invalid in XML are escaped as _xHHHH_. Surrogates are excluded, as they are not valid on their own.
ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")

SHEET_ROW = pa.schema(
    [
        ("file_path", pa.string()),
        ("file_date", pa.date32()),
        ("row_no", pa.int32()),
        ("cells", pa.list_(pa.string())),
        ("is_number", pa.list_(pa.bool_())),
        ("error", pa.string()),
    ]
)


def decode_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per file: a status row with a null ``row_no`` and any ``error``, followed by the sheet rows."""
    for batch in batches:
        for index in range(batch.num_rows):
            (file,) = batch.slice(index, 1).to_pylist()
            try:
                rows = [{}, *iter_first_sheet_rows(file.pop("content"), width)]
                decoded = pa.RecordBatch.from_pylist(
                    [file | row for row in rows], SHEET_ROW
                )
            except (*ARCHIVE_ERRORS, *CONTENT_ERRORS) as error:
                decoded = pa.RecordBatch.from_pylist(
                    [file | {"error": repr(error)}], SHEET_ROW
                )
            yield decoded


def iter_first_sheet_rows(content: bytes, width: int) -> Iterator[dict]:
    """Yield the first ``width`` cells of each row, unless all are empty. Missing and empty cells are ``None``."""
    with ZipFile(io.BytesIO(content)) as archive:
        sheet_path, shared_strings = _resolve_sheet_and_shared_strings(archive)
        row_no = 0
        for row in _iter_elements(archive, sheet_path, "row"):
            row_no = int(row.get("r", row_no + 1))
            cells, is_number, column = [None] * width, [False] * width, -1
            for cell in _children(row, "c"):
                column = _column_index(cell.get("r")) if cell.get("r") else column + 1
                if column < width:
                    cells[column] = _cell_text(cell, shared_strings) or None
                    is_number[column] = cell.get("t", "n") == "n"
            if any(cells):
                yield {"row_no": row_no, "cells": cells, "is_number": is_number}


def _resolve_sheet_and_shared_strings(archive: ZipFile) -> tuple[str, list[str]]:
    """Resolve the first sheet's path and the shared strings via relationships, as the sheet may not be ``sheet1.xml``."""
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    relationships = _read_relationships(archive, workbook_path)
    first_sheet = ElementTree.fromstring(archive.read(workbook_path)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    (rel_id,) = (value for name, value in first_sheet.items() if name.endswith("}id"))
    string_items = (
        _iter_elements(archive, relationships["sharedStrings"], "si")
        if "sharedStrings" in relationships
        else []
    )
    return relationships[rel_id], [_rich_text(item) for item in string_items]


def _read_relationships(archive: ZipFile, member: str) -> dict[str, str]:
    """Return the relationship target paths of ``member``, keyed by both relationship id and type."""
    folder, name = posixpath.split(member)
    relationships = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        relationships[rel.attrib["Id"]] = relationships[
            posixpath.basename(rel.attrib["Type"])
        ] = target
    return relationships


def _iter_elements(archive: ZipFile, member: str, tag: str) -> Iterator[Element]:
    with archive.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _column_index(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    return number - 1


def _children(element: Element, tag: str) -> list[Element]:
    """Return the children matching ``tag`` in the element's own namespace, which differs between OOXML variants."""
    return element.findall(element.tag[: element.tag.rfind("}") + 1] + tag)


def _cell_text(cell: Element, shared_strings: list[str]) -> str:
    if cell.get("t") == "inlineStr":
        return "".join(map(_rich_text, _children(cell, "is")))
    value = "".join(node.text or "" for node in _children(cell, "v"))
    return (
        shared_strings[int(value)]
        if value and cell.get("t") == "s"
        else _unescape(value)
    )


def _rich_text(item: Element) -> str:
    runs = [item, *_children(item, "r")]
    return "".join(
        _unescape(node.text or "") for run in runs for node in _children(run, "t")
    )


def _unescape(text: str) -> str:
    return ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
