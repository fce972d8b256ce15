"""Workbook files to sheet grids, decoded on the executors.

An ``.xlsx`` workbook is a zip of XML parts. Each one is opened in the task that holds it, its sheets
are parsed row by row, and it comes out as ordinary rows of a sheet, a row number and the cells as
text, which the ingest jobs take. A file that is no workbook, or a sheet that is damaged, gives a row with the status
``unreadable`` and stops nothing else.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from decimal import Decimal
from functools import partial
from typing import IO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import rules as R
from ledgerline.sources.workbooks import is_ledger_workbook, is_payroll_register

GRID_SCHEMA = ("kind string, source string, sheet string, status string, row_no int, "
               "cells array<string>")
#: Cells of a sheet that a task holds at a time.
HELD_CELLS = 300_000
CELL_REF = re.compile(r"([A-Z]+)[0-9]+")
ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
DAMAGE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, KeyError, ValueError, IndexError,
          EOFError, NotImplementedError, RuntimeError, OSError, ArithmeticError)


def column_index(letters: str) -> int:
    """``A`` -> 0, ``Z`` -> 25, ``AA`` -> 26."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def number_text(raw: str) -> str:
    """The shortest plain decimal that denotes the stored double: ``210``, ``12.5``, ``0.001``."""
    text = format(Decimal(repr(float(raw))), "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return "0" if text == "-0" else text


def _name(element: ElementTree.Element) -> str:
    """Tag without its namespace, which differs between programs."""
    return element.tag.rpartition("}")[2]


def _children(element: ElementTree.Element | None, name: str) -> list[ElementTree.Element]:
    return [] if element is None else [child for child in element if _name(child) == name]


def _text(item: ElementTree.Element) -> str:
    """Text of a string item: its own or that of its runs, without reading aids."""
    parts = [t for node in [item, *_children(item, "r")] for t in _children(node, "t")]
    text = "".join(t.text or "" for t in parts)
    return ESCAPED.sub(lambda m: chr(int(m[1], 16)), text)


def _attribute(element: ElementTree.Element, name: str) -> str:
    return next((v for k, v in element.items() if k.rpartition("}")[2] == name and "}" in k), "")


def _sheet_parts(book: zipfile.ZipFile) -> dict[str, str]:
    """Sheet name -> path of its XML part inside the zip."""
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    links = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {link.get("Id"): link.get("Target", "") for link in links}
    return {sheet.get("name", ""): posixpath.normpath(posixpath.join(
                "/xl", targets.get(_attribute(sheet, "id"), ""))).lstrip("/")
            for sheets in _children(workbook, "sheets") for sheet in _children(sheets, "sheet")}


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    return [_text(item) for item in
            _children(ElementTree.fromstring(book.read("xl/sharedStrings.xml")), "si")]


def _cell_value(cell: ElementTree.Element, strings: Sequence[str]) -> str | None:
    """The cell's text; None for blank cells, empty text and errors."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return "".join(_text(item) for item in _children(cell, "is")) or None
    raw = next((v.text for v in _children(cell, "v")), None)
    if not raw or kind == "e":
        return None
    if kind == "s":
        return strings[int(raw)] or None
    if kind == "b":
        return "TRUE" if raw.strip() == "1" else "FALSE"
    return number_text(raw) if kind == "n" else ESCAPED.sub(lambda m: chr(int(m[1], 16)), raw)


def sheet_values(xml: IO[bytes], strings: Sequence[str]) -> Iterator[tuple[int, dict[int, str]]]:
    """The number and the values by column of each row that has any, read as the file is parsed.

    Rows and cells without a reference follow the one before.
    """
    row_no, column, values, data = -1, -1, {}, None
    for event, element in ElementTree.iterparse(xml, ("start", "end")):
        name = _name(element)
        if event == "start":
            if name == "sheetData":
                data = element
            elif name == "row" and data is not None:
                row_no = int(element.get("r", row_no + 2)) - 1
                column, values = -1, {}
        elif name == "c" and data is not None:
            ref = CELL_REF.match(element.get("r", ""))
            column = column_index(ref[1]) if ref else column + 1
            value = _cell_value(element, strings)
            if value is not None:
                values[column] = value
            element.clear()
        elif name == "row" and data is not None:
            if values:
                yield row_no, values
            data.clear()
        elif name == "sheetData":
            data = None


def sheet_rows(open_part: Callable[[], IO[bytes]],
               strings: Sequence[str]) -> Iterator[list[str | None]]:
    """All rows from the top to the last one with a value, as wide as the last such column.

    The sheet is read once for its size, and for damage, before the first row comes. If it has many
    values it is read again for the rows, so that memory doesn't grow with the sheet.
    """
    width, last, held, ordered = 0, -1, 0, True
    kept: list[tuple[int, dict[int, str]]] = []
    with open_part() as xml:
        for row_no, values in sheet_values(xml, strings):
            width = max(width, max(values) + 1)
            ordered, last, held = ordered and row_no > last, max(last, row_no), held + len(values)
            if held <= HELD_CELLS:
                kept.append((row_no, values))
            else:
                kept.clear()
    if not ordered:
        yield from _dense(_in_order(open_part, strings), width)
    elif held <= HELD_CELLS:
        yield from _dense(kept, width)
    else:
        with open_part() as xml:
            yield from _dense(sheet_values(xml, strings), width)


def _in_order(open_part: Callable[[], IO[bytes]],
              strings: Sequence[str]) -> list[tuple[int, dict[int, str]]]:
    """The values of a sheet whose rows stand out of order or come in parts."""
    rows: dict[int, dict[int, str]] = {}
    with open_part() as xml:
        for row_no, values in sheet_values(xml, strings):
            rows.setdefault(row_no, {}).update(values)
    return sorted(rows.items())


def _dense(rows: Iterable[tuple[int, dict[int, str]]], width: int) -> Iterator[list[str | None]]:
    """``rows`` and the blank ones between them."""
    next_no = 0
    for row_no, values in rows:
        for _ in range(next_no, row_no):
            yield [None] * width
        yield [values.get(at) for at in range(width)]
        next_no = row_no + 1


def decode_workbook(content: bytes) -> Iterator[tuple]:
    """Rows ``(sheet, status, row_no, cells)`` of every sheet of one workbook, one after another.

    Status is ``ok``, or ``unreadable`` for a damaged sheet and, without a sheet, for a file that
    is no complete workbook; such rows have no row number and no cells.
    """
    try:
        book = zipfile.ZipFile(io.BytesIO(content))
        parts, strings = _sheet_parts(book), _shared_strings(book)
    except DAMAGE:
        yield None, "unreadable", None, None
        return
    for sheet, part in parts.items():
        try:
            for row_no, cells in enumerate(sheet_rows(partial(book.open, part), strings)):
                yield sheet, "ok", row_no, cells
        except DAMAGE:
            yield sheet, "unreadable", None, None


def sheet_grids(files: DataFrame) -> DataFrame:
    """Decode workbooks given as ``kind``, ``source`` and ``content`` into grid rows.

    Select the wanted files before this step. A task holds one file and some rows of a sheet at a time.
    """
    kinds = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.list_(pa.string())]
    names = ["kind", "source", "sheet", "status", "row_no", "cells"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def grid(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for kind, source, content in zip(*(batch[name].to_pylist() for name in names[:2]),
                                             batch["content"]):
                rows, held = [], 0
                for row in decode_workbook(content.as_py() or b""):
                    rows.append((kind, source, *row))
                    held += len(row[-1] or ()) + 1
                    if held >= HELD_CELLS:
                        yield grid(rows)
                        rows, held = [], 0
                if rows:
                    yield grid(rows)

    return files.select("kind", "source", "content").mapInArrow(decode, GRID_SCHEMA)


def workbook_grids(contents: DataFrame, sites: DataFrame) -> DataFrame:
    """Grids of the accepted ledger workbooks and payroll registers.

    ``contents`` has ``path`` and ``content``. Of ledger workbooks the sheets of sites with
    ``read_sheet`` are kept, of registers the one that holds the register; other sheets, damaged
    or not, give no row. Files that can't be read give one row without a sheet.
    """
    kind = F.when(is_ledger_workbook("path"), "ledger").when(is_payroll_register("path"), "payroll")
    accepted = contents.select(kind.alias("kind"), F.col("path").alias("source"), "content").filter(
        "kind IS NOT NULL")
    wanted = sites.filter("read_sheet").select(
        F.lit("ledger").alias("kind"), F.col("site").alias("sheet")).distinct().unionByName(
        sites.sparkSession.range(1).select(F.lit("payroll").alias("kind"),
                                           F.lit(R.PAYROLL_SHEET).alias("sheet")))
    return (sheet_grids(accepted).join(wanted.withColumn("wanted", F.lit(True)), ["kind", "sheet"],
                                       "left")
            .filter("wanted OR sheet IS NULL")
            .select("kind", "source", "sheet", "status", "row_no", "cells"))


def read_workbooks(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``path``, ``length``, ``modified`` and ``content`` of the given workbook files."""
    return (spark.read.format("binaryFile").load(list(paths))
            .select("path", "length", F.col("modificationTime").alias("modified"), "content"))


def list_share(spark: SparkSession, root: str) -> DataFrame:
    """The file listing of a share folder: ``(path, length, modified)``, one row per file.

    Only file metadata is read; the ``content`` column is never selected.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
            .select("path", "length", F.col("modificationTime").alias("modified")))
