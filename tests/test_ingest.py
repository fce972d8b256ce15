"""Ingest on small hand-made grids: file selection, junk rows, placeholders, repeated lines,
and the audit of unreadable files and missing sheets."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D

from ledgerline.operators import ingest

ROOT = "/mnt/share/north/"
FILES = [
    ROOT + "план факт/2023/P-F_2023.xlsx",        # accepted, has rows
    ROOT + "план факт/2023/P-F_2023.xlsx.bak",    # accepted name, no rows: unreadable
    ROOT + "план факт/2023/~$P-F_2023.xlsx",      # lock file: rejected by name
    ROOT + "план факт/2023_12/P-F_2023.xlsx",     # stop word below the region folder
    ROOT + "план факт/2022 fin/P-F_2022.xlsx",    # stop word
    ROOT + "план факт/misc/P-F_2023.xlsx",        # folder without a year
    ROOT + "zp/2023/ZP-HND0323.xlsx",             # accepted register
    ROOT + "zp/2023/ZP-HND0423.xls",              # accepted, no rows: unreadable
    ROOT + "zp/2023/ZP-HND0323 моя.xlsx",         # stop word
    ROOT + "zp/2023 АС/ZP-HND0523.xlsx",          # stop word with a leading space
    ROOT + "zp/2023/Srt-ZP-HND0323.xlsx",         # name does not start with ZP-
]


def files_df(spark):
    return spark.createDataFrame([(p, 1, datetime(2023, 1, 1)) for p in FILES],
                                 "path string, length long, modified timestamp")


def sites_df(spark):
    return spark.createDataFrame([("s1", "S1", "north", True), ("s2", "S2", "north", True),
                                  ("old", "Old", "north", False)],
                                 "site string, display_name string, region string, "
                                 "read_sheet boolean")


def ledger_cells(code, label, plans, actuals):
    cells = [None] * 34
    cells[0], cells[2] = code, label
    for i, (p, a) in enumerate(zip(plans, actuals)):
        cells[(3, 5, 7, 11, 13, 15, 19, 21, 23, 27, 29, 31)[i]] = p
        cells[(4, 6, 8, 12, 14, 16, 20, 22, 24, 28, 30, 32)[i]] = a
    return cells


def test_ledger_rows_from_grid(spark):
    src = FILES[0]
    grid = [
        (src, "s1", 0, ledger_cells("Код", "Наименование", [], [])),
        (src, "s1", 1, [None] * 34),
        (src, "s1", 2, ledger_cells("210", "Income", ["100", "н/д", "12 345,6"],
                                    ["[---]", None, "7.5"])),
        (src, "s1", 3, ledger_cells("3120н", "Profit", ["5", "5", "7"], ["1", "2", "3"])),
        (src, "s1", 4, ledger_cells("3120н", "Profit", ["5", "5", "7"], ["1", "2", "3"])),
        (src, "old", 0, ledger_cells("210", "Income", ["1"], ["1"])),
        (src, "Свод", 0, ledger_cells("210", "Income", ["1"], ["1"])),
        (FILES[3], "s1", 0, ledger_cells("210", "Income", ["1"], ["1"])),
    ]
    rows = spark.createDataFrame(grid, "source string, sheet string, row_no int, "
                                       "cells array<string>")
    out = ingest.ledger_rows(rows, files_df(spark), sites_df(spark)).collect()
    assert {r.site for r in out} == {"s1"} and {r.year for r in out} == {2023}
    income = {r.month: (r.plan, r.actual) for r in out if r.code == "210"}
    assert 1 not in income
    assert income[2] == (None, None) and income[3] == (None, D("7.5000"))
    profit = sorted((r.month, r.row_no) for r in out if r.code == "3120н" and r.month <= 3)
    assert profit == [(1, 3), (2, 3), (3, 3)]
    headers = [r for r in out if r.code == "Код"]
    assert len(headers) == 12


def test_repeated_line_rule_compares_plan_or_actual(spark):
    src = FILES[0]
    grid = [(src, "s1", 3, ledger_cells("2580н", "Costs", ["5", "6"], ["1", "2"])),
            (src, "s1", 4, ledger_cells("2580н", "Costs", ["5", "9"], ["8", "9"])),
            (src, "s1", 5, ledger_cells("2590н", "Costs", ["5", "6"], ["1", "2"]))]
    rows = spark.createDataFrame(grid, "source string, sheet string, row_no int, "
                                       "cells array<string>")
    out = ingest.ledger_rows(rows, files_df(spark), sites_df(spark))
    kept = sorted((r.code, r.row_no, r.month) for r in out.filter("month <= 2").collect())
    assert kept == [("2580н", 3, 1), ("2580н", 3, 2), ("2580н", 4, 2),
                    ("2590н", 5, 1), ("2590н", 5, 2)]


def register_cells(no, emp, name, position, gross, division, department):
    cells = [None] * 21
    cells[0], cells[1], cells[2], cells[3] = no, emp, name, position
    cells[13] = gross
    cells[19], cells[20] = division, department
    return cells


def test_payroll_rows_drop_junk(spark):
    src = FILES[6]
    grid = [
        (src, 0, [None, None, "Ведомость", *[None] * 18]),
        (src, 1, register_cells(None, "Таб №", "ФИО", "Должность", "кол13", "Подр", "Отдел")),
        (src, 2, [None] + [str(i) for i in range(1, 21)]),
        (src, 3, register_cells("1", "12", "Иванов И.И.", "механик", "1000.50", "ТЦ", "МЦ")),
        (src, 4, register_cells("2", "13", "0", "механик", "1", "ТЦ", "МЦ")),
        (src, 5, register_cells("3", "14", "-", "механик", "1", "ТЦ", "МЦ")),
        (src, 6, register_cells("4", None, "Петров П.П.", "механик", "1", "ТЦ", "МЦ")),
        (src, 7, register_cells("5", "15", "Сидоров С.С.", None, "н/д", "ТЦ", None)),
        (src, 8, [None] * 21),
        (src, 9, register_cells(None, None, "Итого", None, "1001.50", None, None)),
        (src, 10, register_cells("6", "x7", "Смирнов С.С.", "маляр", "10", "ТЦ", "КЦ")),
        (src, 11, register_cells("1", "12", "Иванов И.И.", "механик", "1000.50", "ТЦ", "МЦ")),
        (FILES[8], 0, register_cells("1", "1", "Кто-то", "маляр", "1", "ТЦ", "КЦ")),
    ]
    # The names above are made up for the test.
    rows = spark.createDataFrame(grid, "source string, row_no int, cells array<string>")
    out = ingest.payroll_rows(rows, files_df(spark)).collect()
    got = sorted((r.row_no, r.employee_id, r.employee_name, r.gross) for r in out)
    assert got == [(3, 12, "Иванов И.И.", D("1000.5000")), (10, None, "Смирнов С.С.", D("10.0000")),
                   (11, 12, "Иванов И.И.", D("1000.5000"))]
    assert {(r.entity, r.year, r.month) for r in out} == {("HND", 2023, 3)}


def test_ingest_audit(spark):
    ledger_grid = spark.createDataFrame(
        [(FILES[0], "s1", 0, ledger_cells("210", "Income", ["1"], ["1"])),
         (FILES[0], "extra", 0, ledger_cells("210", "Income", ["1"], ["1"]))],
        "source string, sheet string, row_no int, cells array<string>")
    payroll_grid = spark.createDataFrame(
        [(FILES[6], 0, register_cells("1", "1", "A", "B", "1", "ТЦ", "МЦ"))],
        "source string, row_no int, cells array<string>")
    out = {tuple(r) for r in ingest.ingest_audit(files_df(spark), ledger_grid, payroll_grid,
                                                 sites_df(spark)).collect()}
    assert out == {("ledger", FILES[1], None, "unreadable"),
                   ("payroll", FILES[7], None, "unreadable"),
                   ("ledger", FILES[0], "s2", "missing_sheet")}


def test_replace_site_years_keeps_other_years(spark):
    extract = spark.createDataFrame(
        [(1, "210", "I", "1", "1", "Январь", "s1", "x", 2022, 1),
         (2, "210", "I", "2", "[---]", "Январь", "s1", "x", 2022, 2),
         (3, "210", "I", "3", "3", "Январь", "s1", "x", 2023, 1),
         (4, "210", "I", "4", "4", "Январь", "s2", "x", 2023, 1)],
        "row_id long, code string, label string, plan string, actual string, "
        "month_name string, site string, source string, year int, month int")
    fresh = spark.createDataFrame(
        [("s1", 2023, 1, "210", "I", D("9"), D("9"), "wb", 0)],
        "site string, year int, month int, code string, label string, plan decimal(18,4), "
        "actual decimal(18,4), source string, row_no int")
    out = sorted((r.origin, r.row_ref, r.site, r.year) for r in
                 ingest.replace_site_years(extract, fresh).collect())
    assert out == [("extract", 1, "s1", 2022), ("extract", 4, "s2", 2023),
                   ("workbook", None, "s1", 2023)]


def test_sheet_scope_compares_the_whole_year(spark):
    src = FILES[0]
    grid = [(src, "s1", 3, ledger_cells("3120н", "Profit", ["5", "5", "7"], ["1", "2", "3"])),
            (src, "s1", 4, ledger_cells("3120н", "Profit", ["5", "5", "7"], ["1", "2", "3"]))]
    rows = spark.createDataFrame(grid, "source string, sheet string, row_no int, "
                                       "cells array<string>")
    long = ingest.ledger_rows(rows, files_df(spark), sites_df(spark)).filter("month <= 3")
    per_month = sorted(r.month for r in long.collect())
    assert per_month == [1, 2, 3]
    whole = ingest.drop_repeated_lines(long, scope="sheet")
    assert sorted(r.month for r in whole.collect()) == [1, 3]


def test_repeats_count_against_all_lower_rows(spark):
    """A row repeats a lower one that was itself dropped, or that holds a placeholder."""
    src = FILES[0]
    cells = [("5", "1"), ("5", "8"), ("9", "8"), ("7", "[---]"), ("7.0", "4"), ("н/д", None),
             ("н/д", "3"), ("6", None), ("8", "2")]
    grid = [(src, "s1", at, ledger_cells("2580н", "Profit", [plan], [actual]))
            for at, (plan, actual) in enumerate(cells)]
    rows = spark.createDataFrame(grid, "source string, sheet string, row_no int, "
                                       "cells array<string>")
    january = ingest.ledger_rows(rows, files_df(spark), sites_df(spark)).filter("month = 1")
    assert sorted(r.row_no for r in january.collect()) == [0, 5, 8]


def test_numbers_repeat_only_if_every_digit_agrees(spark):
    same = [["0.3", "+00.30"], ["1", "1.0", "01.000"], ["0", "-0.0", "000"], ["-5", "-5.00"], [None, None],
            ["100", "100.0"], ["н/д", "н/д"], ["1.", "1."]]
    rows = [("s", "a", 1, 10 * group + at, "2580н", cell, str(1000 + 10 * group + at))
            for group, cells in enumerate(same) for at, cell in enumerate(cells)]
    rows += [("s", "a", 1, 90 + at, "2580н", cell, str(2000 + at)) for at, cell in enumerate(
        ["0.30000000000000004", "10", "5", "1.0000000000000000000000000000000000000000001"])]
    lines = spark.createDataFrame(rows, "source string, site string, month int, row_no int, code string, "
                                        "plan string, actual string")
    kept = sorted(row.row_no for row in ingest.drop_repeated_lines(lines).collect())
    assert kept == [0, 10, 20, 30, 40, 50, 60, 70, 90, 91, 92, 93]
    import duckdb
    for cells in same:
        texts = {duckdb.execute("SELECT " + ingest._COMPARABLE.format("x") + " FROM (SELECT ?::VARCHAR AS x)",
                                [cell]).fetchone()[0] for cell in cells}
        assert len(texts) == 1, texts
