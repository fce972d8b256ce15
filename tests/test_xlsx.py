"""Workbooks written by the test with ``zipfile`` come back as the same sheet grids."""

from __future__ import annotations

import os
import tracemalloc
import zipfile
from decimal import Decimal as D
from xml.sax.saxutils import escape

from ledgerline.operators import ingest
from ledgerline.sources import xlsx

WB = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
      'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
      '{}</sheets></workbook>')
RELS = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '{}</Relationships>')
SHEET = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
         '<sheetData>{}</sheetData></worksheet>')


def col_letters(i: int) -> str:
    out = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        out = chr(65 + r) + out
    return out


def write_workbook(path: str, sheets: dict[str, dict[int, list]]) -> None:
    """Write ``sheets`` (name -> {row index: cells}) as a minimal xlsx file.

    Strings go to the shared-string table, except ``("inline", text)``; ``("raw", t, v)``
    writes a cell of type ``t`` with stored value ``v``.
    """
    strings: list[str] = []
    parts = {}
    for n, (name, rows) in enumerate(sheets.items(), start=1):
        xml_rows = []
        for r, cells in sorted(rows.items()):
            xml_cells = []
            for c, v in enumerate(cells):
                ref = f"{col_letters(c)}{r + 1}"
                if v is None:
                    continue
                if isinstance(v, tuple) and v[0] == "inline":
                    text = escape(v[1])
                    xml_cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>')
                elif isinstance(v, tuple) and v[0] == "raw":
                    xml_cells.append(f'<c r="{ref}" t="{v[1]}"><v>{v[2]}</v></c>')
                elif isinstance(v, str):
                    strings.append(v)
                    xml_cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
                else:
                    xml_cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            xml_rows.append(f'<row r="{r + 1}">{"".join(xml_cells)}</row>')
        parts[name] = (n, SHEET.format("".join(xml_rows)))
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", WB.format("".join(
            f'<sheet name="{escape(name)}" sheetId="{n}" r:id="rId{n}"/>'
            for name, (n, _) in parts.items())))
        z.writestr("xl/_rels/workbook.xml.rels", RELS.format("".join(
            f'<Relationship Id="rId{n}" Target="worksheets/sheet{n}.xml" Type="worksheet"/>'
            for n, _ in parts.values())))
        for n, xml in parts.values():
            z.writestr(f"xl/worksheets/sheet{n}.xml", xml)
        z.writestr("xl/sharedStrings.xml",
                   '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   + "".join(f"<si><t>{escape(s)}</t></si>" for s in strings) + "</sst>")


def test_cells_decode_as_stored_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "book.xlsx")
    write_workbook(path, {"s1": {0: ["Код", None, ("inline", "Наим.")],
                                 2: [210, None, "Income", 1.5e7, "1E-3", ("raw", "b", "1"),
                                     ("raw", "e", "#DIV/0!"), ("raw", "str", "x"), "[---]"]}})
    with open(os.path.join(scratch_dir, "broken.xlsx"), "w") as f:
        f.write("not a workbook")
    files = xlsx.read_workbooks(spark, [path, os.path.join(scratch_dir, "broken.xlsx")])
    out = xlsx.sheet_grids(files.selectExpr("'ledger' AS kind", "path AS source", "content")).collect()
    rows = {(r.sheet, r.row_no, r.status): r.cells for r in out}
    book = [r.source for r in out if r.status == "ok"][0]
    assert rows[("s1", 0, "ok")] == ["Код", None, "Наим.", None, None, None, None, None, None]
    assert rows[("s1", 1, "ok")] == [None] * 9
    assert rows[("s1", 2, "ok")] == ["210", None, "Income", "15000000", "1E-3", "TRUE", None, "x",
                                     "[---]"]
    assert rows[(None, None, "unreadable")] is None and len(out) == 4
    assert book.endswith("book.xlsx")


def test_cells_without_references_and_damaged_sheets(scratch_dir):
    path = os.path.join(scratch_dir, "book.xlsx")
    write_workbook(path, {"plain": {0: ["a"]}, "cut": {0: ["b"]}, "wide": {0: [None] * 40 + [7]}})
    with zipfile.ZipFile(path) as book:
        parts = {name: book.read(name) for name in book.namelist()}
    main = 'xmlns:x="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    parts["xl/worksheets/sheet1.xml"] = (
        f'<x:worksheet {main}><x:sheetData><x:row><x:c><x:v>0.10000000000000001</x:v></x:c><x:c/>'
        '<x:c t="inlineStr"><x:is><x:r><x:t>two </x:t></x:r><x:r><x:t>runs</x:t></x:r></x:is></x:c>'
        '</x:row><x:row r="3"><x:c r="B3"><x:f>1+1</x:f><x:v>2</x:v></x:c><x:c><x:v>3</x:v></x:c>'
        '</x:row><x:row><x:c/></x:row></x:sheetData></x:worksheet>').encode()
    parts["xl/worksheets/sheet2.xml"] = parts["xl/worksheets/sheet2.xml"][:-30]
    with zipfile.ZipFile(path, "w") as book:
        for name, data in parts.items():
            book.writestr(name, data)
    with open(path, "rb") as file:
        rows = list(xlsx.decode_workbook(file.read()))
    assert rows == [("plain", "ok", 0, ["0.1", None, "two runs"]), ("plain", "ok", 1, [None] * 3),
                    ("plain", "ok", 2, [None, "2", "3"]), ("cut", "unreadable", None, None),
                    ("wide", "ok", 0, [None] * 40 + ["7"])]


def test_huge_sheets_decode_in_little_memory(scratch_dir, monkeypatch):
    """A value in the last row of a sheet, and a sheet with more values than a task holds."""
    path = os.path.join(scratch_dir, "book.xlsx")
    values = {row: [row, None, f"n{row}"] for row in range(0, 3000, 2)}
    write_workbook(path, {"stray": {1: ["a", "b"], 1_048_575: [None, None, 5]}, "long": values})
    with open(path, "rb") as file:
        content = file.read()
    whole = [row for row in xlsx.decode_workbook(content) if row[0] == "long"]
    assert [row[2] for row in whole] == list(range(2999))
    assert whole[2][3] == ["2", None, "n2"] and whole[1][3] == [None] * 3
    monkeypatch.setattr(xlsx, "HELD_CELLS", 100)
    tracemalloc.start()
    rows, count, filled = xlsx.decode_workbook(content), 0, []
    for row in rows:
        if row[0] == "long":
            break
        count += 1
        filled += [row] if any(row[3]) else []
    assert count == 1_048_576
    assert filled == [("stray", "ok", 1, ["a", "b", None]), ("stray", "ok", 1_048_575, [None, None, "5"])]
    assert [row, *rows] == whole
    assert tracemalloc.get_traced_memory()[1] < 10_000_000
    tracemalloc.stop()


def test_rows_out_of_order(scratch_dir):
    path = os.path.join(scratch_dir, "book.xlsx")
    write_workbook(path, {"s": {0: ["a"]}})
    with zipfile.ZipFile(path) as book:
        parts = {name: book.read(name) for name in book.namelist()}
    parts["xl/worksheets/sheet1.xml"] = (
        b'<worksheet><sheetData><row r="3"><c r="B3"><v>3</v></c></row><row r="1"><c r="A1"><v>1</v></c></row>'
        b'<row r="3"><c r="A3"><v>2</v></c></row></sheetData></worksheet>')
    with zipfile.ZipFile(path, "w") as book:
        for name, data in parts.items():
            book.writestr(name, data)
    with open(path, "rb") as file:
        assert [row[3] for row in xlsx.decode_workbook(file.read())] == [["1", None], [None, None], ["2", "3"]]


def test_wanted_sheets_of_accepted_workbooks(spark, sf_dir):
    from ledgerline import jobs
    from ledgerline.sources.tables import Tables

    grids = jobs.workbook_grids(spark, sf_dir).collect()
    sites = {r.site for r in Tables(spark, sf_dir).dealer_sites.filter("read_sheet").collect()}
    assert {r.kind for r in grids} == {"ledger", "payroll"}
    assert {r.sheet for r in grids if r.kind == "ledger" and r.sheet} <= sites
    assert len({(r.source, r.sheet, r.row_no) for r in grids}) == len(grids)
    assert {r.status for r in grids} == {"ok", "unreadable"}


def test_workbook_to_ledger_rows(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "mnt", "share", "north", "pf", "2023")
    os.makedirs(folder)
    path = os.path.join(folder, "P-F_2023.xlsx")
    cells = [None] * 34
    cells[0], cells[2], cells[3], cells[4] = "210", "Income", 100, 80.25
    write_workbook(path, {"s1": {0: cells}, "other": {0: cells}})
    files = xlsx.read_workbooks(spark, [path])
    grid = xlsx.sheet_grids(files.selectExpr("'ledger' AS kind", "path AS source", "content"))
    listing = files.select("path", "length", "modified")
    sites = spark.createDataFrame([("s1", "S1", "north", True)],
                                  "site string, display_name string, region string, "
                                  "read_sheet boolean")
    out = ingest.ledger_rows(grid, listing, sites).filter("month = 1").collect()
    assert [(r.site, r.year, r.code, r.plan, r.actual) for r in out] == [
        ("s1", 2023, "210", D("100.0000"), D("80.2500"))]


def test_number_text():
    assert [xlsx.number_text(v) for v in ("210", "210.0", "1.5E7", "-0.0", "2.50")] == [
        "210", "210", "15000000", "0", "2.5"]


def test_csv_snapshot_round_trip(spark, scratch_dir, sf_dir):
    from ledgerline.sources.tables import Tables, read_extract_csv, write_snapshot
    extract = Tables(spark, sf_dir).ledger_extract
    write_snapshot(extract, f"{scratch_dir}/snap")
    back = read_extract_csv(spark, f"{scratch_dir}/snap/csv", "ledger_extract")
    assert back.exceptAll(extract).count() == 0 and extract.exceptAll(back).count() == 0
    parquet = spark.read.parquet(f"{scratch_dir}/snap/parquet").select(*extract.columns)
    assert parquet.exceptAll(extract).count() == 0


def test_csv_keeps_every_text(spark, scratch_dir):
    from ledgerline.sources.tables import EXTRACT_SCHEMAS, read_extract_csv, write_csv
    texts = [None, "", " ", " a ", "\\", "\\n", "\\\\n\n", "\r\n", 'say ""hi"", "', ",;\t", "\\N", "\\E",
             "0210", "e\u0301 é", "'", '"', "#x", "\\\""]
    rows = [(at, text, text, text, text, "Январь", "s", "b", 2023, 1) for at, text in enumerate(texts)]
    extract = spark.createDataFrame(rows, EXTRACT_SCHEMAS["ledger_extract"])
    write_csv(extract, f"{scratch_dir}/csv")
    back = read_extract_csv(spark, f"{scratch_dir}/csv", "ledger_extract")
    assert sorted(map(tuple, back.collect())) == rows


def test_snapshot_positions_follow_each_site(spark, sf_dir):
    from collections import defaultdict

    from ledgerline import jobs
    from ledgerline.sources.tables import Tables
    sites = defaultdict(list)
    for r in Tables(spark, sf_dir).ledger_extract.collect():
        sites[r.site].append((r.year, r.month, r.row_id))
    expected = {row[2]: at for rows in sites.values() for at, row in enumerate(sorted(rows), 1)}
    found = jobs.ledger_csv_snapshot(spark, sf_dir).collect()
    assert {r.row_id: r.position for r in found} == expected and len(found) == len(expected)
