"""Streams over small hand-made arrivals: restarts between files, late rows for earlier months
and a winner that changes late all end in the batch result."""

from __future__ import annotations

from decimal import Decimal as D
from pathlib import Path

from pyspark.sql import functions as F

from ledgerline.operators import ingest
from ledgerline.operators import ledger as ledger_ops
from ledgerline.rules import (LEDGER_ACTUAL_CELLS, LEDGER_CODE_CELL, LEDGER_LABEL_CELL,
                              LEDGER_PLAN_CELLS)
from ledgerline.streaming import ledger as ledger_stream
from ledgerline.streaming import payroll as payroll_stream
from ledgerline.streaming import workbooks as workbook_stream

EXTRACT = ("row_id long, code string, label string, plan string, actual string, "
           "month_name string, site string, source string, year int, month int")


def arrive(spark, rows, schema, landing, k):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/arrival={k:03d}")


def read_stream(spark, landing, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .parquet(landing).drop("arrival"))


def test_ledger_stream_handles_late_rows_and_restarts(spark, scratch_dir):
    mergers = spark.createDataFrame([(2023, "old", "new")],
                                    "year int, from_site string, to_site string")
    first = [(1, "210", "Б", "10", "10", "Январь", "new", "b", 2023, 1),
             (2, "210", "Б", "5", None, "Февраль", "old", "b", 2023, 2)]
    second = [(3, "220", "X", "1", "[---]", "Январь", "new", "b", 2023, 1),
              (4, "210", "Б", "1", "1", "Январь", "new", "b", 2023, 1)]
    late = [(5, "210", "А", "7", "7", "Январь", "new", "z", 2023, 1),
            (6, "210", "Б", "2", "2", "Февраль", "new", "b", 2023, 2)]
    landing, log, ck = (f"{scratch_dir}/{n}" for n in ("landing", "changelog", "checkpoint"))
    schema = spark.createDataFrame([], EXTRACT).schema
    groups_schema = ledger_stream.ledger_group_updates(
        spark.createDataFrame([], EXTRACT), mergers).schema
    for k, batch in enumerate([first, second, late]):
        arrive(spark, batch, EXTRACT, landing, k)
        ledger_stream.start_ledger_stream(read_stream(spark, landing, schema), mergers, log,
                                          ck).awaitTermination()
    got = ledger_stream.current_ledger(spark, log, groups_schema)
    everything = spark.createDataFrame(first + second + late, EXTRACT)
    expected = ledger_ops.build_ledger(everything, mergers)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    jan = got.filter("month = 1 AND code = '210'").first()
    assert (jan.label, jan.actual) == ("А", D("7.0000"))
    feb = got.filter("month = 2").first()
    assert (feb.site, feb.plan, feb.actual) == ("new", D("7.0000"), D("2.0000"))


def test_ledger_stream_keeps_the_latest_sums_of_the_winner(spark, scratch_dir):
    """A group's later sums count, also without a source, and only the clean ledger is stored."""
    mergers = spark.createDataFrame([], "year int, from_site string, to_site string")
    batches = [[(1, "210", "B", "1", "1", "Январь", "s", "y", 2023, 1), (2, "220", "B", "1", "1", "Январь", "s", None, 2023, 1),
                (3, "230", "B", "8", "8", "Январь", None, "y", 2023, 1)],
               [(4, "210", "B", "-5", "-5", "Январь", "s", "y", 2023, 1), (5, "210", "B", "9", "9", "Январь", "s", "z", 2023, 1),
                (6, "220", "B", "2", None, "Январь", "s", None, 2023, 1), (7, "230", "A", "1", "1", "Январь", None, None, 2023, 1)],
               [(8, "230", "B", "1", "1", "Январь", None, "y", 2023, 1), (9, "220", "C", "1", "1", "Январь", "s", "a", 2023, 1)]]
    landing, table, ck = (f"{scratch_dir}/{n}" for n in ("landing", "table", "checkpoint"))
    empty = spark.createDataFrame([], EXTRACT)
    for k, batch in enumerate(batches):
        arrive(spark, batch, EXTRACT, landing, k)
    ledger_stream.start_ledger_stream(read_stream(spark, landing, empty.schema), mergers, table, ck).awaitTermination()
    got = ledger_stream.current_ledger(spark, table, ledger_stream.ledger_group_updates(empty, mergers).schema)
    expected = ledger_ops.build_ledger(spark.createDataFrame(sum(batches, []), EXTRACT), mergers)
    assert got.columns == expected.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    assert [path.name for path in Path(table).iterdir()] == ["clean"]
    months = [path for path in Path(table).rglob("month=*") if path.is_dir()]
    assert [len(list(path.glob("*.parquet"))) for path in months] == [1] * 2  # Two copies of one month.


PAYROLL = "entity string, year int, month int, employee_name string, gross double, row_id long"


def test_payroll_totals_stream_counts_people_once(spark, scratch_dir):
    batches = [[("E", 2023, 1, "A", 10.0, 1), ("E", 2023, 1, "A", None, 2)],
               [("E", 2023, 2, "B", None, 3), ("E", 2023, 1, "C", 5.5, 4)],
               [("E", 2023, 1, "A", 1.0, 5)]]
    landing, log, ck = (f"{scratch_dir}/{n}" for n in ("landing", "changelog", "checkpoint"))
    schema = spark.createDataFrame([], PAYROLL).schema
    person_schema = payroll_stream.person_month_updates(spark.createDataFrame([], PAYROLL)).schema
    for k, batch in enumerate(batches):
        arrive(spark, batch, PAYROLL, landing, k)
        payroll_stream.start_month_totals_stream(read_stream(spark, landing, schema), log,
                                                 ck).awaitTermination()
    got = {(r.month): (r.row_count, r.gross_total, r.people) for r in
           payroll_stream.current_month_totals(spark, log, person_schema).collect()}
    assert got == {1: (4, D("16.5000"), 2), 2: (1, D("0.0000"), 1)}


def test_payroll_totals_stream_writes_only_what_arrived(spark, scratch_dir):
    """A late row doesn't rewrite its month, and a batch that runs again counts once."""
    batches = [[("E", 2023, 1, name, 1.0, k) for k, name in enumerate("ABCD")],
               [("E", 2023, 1, "A", 2.0, 4), ("E", 2023, 1, "A", 3.0, 5)]]
    landing, table, ck = (f"{scratch_dir}/{n}" for n in ("landing", "table", "checkpoint"))
    schema = spark.createDataFrame([], PAYROLL).schema
    person_schema = payroll_stream.person_month_updates(spark.createDataFrame([], PAYROLL)).schema

    def run():
        payroll_stream.start_month_totals_stream(read_stream(spark, landing, schema), table,
                                                 ck).awaitTermination()
        return {str(file) for file in Path(table).rglob("*.parquet")}

    arrive(spark, batches[0], PAYROLL, landing, 0)
    first = run()
    arrive(spark, batches[1], PAYROLL, landing, 1)
    second = run()
    assert first < second
    assert spark.read.parquet(*(second - first)).count() == 1
    # As if the job had stopped after the second batch was written and before it was recorded.
    for name in ("1", ".1.crc"):
        Path(ck, "commits", name).unlink()
    assert run() != second
    total = payroll_stream.current_month_totals(spark, table, person_schema).collect()
    assert [(r.row_count, r.gross_total, r.people) for r in total] == [(6, D("9.0000"), 4)]


GRID = "source string, row_no int, cells array<string>"


def register_row(emp, name, gross):
    cells = [None] * 21
    cells[0], cells[1], cells[2], cells[3], cells[13] = "1", emp, name, "механик", gross
    cells[19], cells[20] = "ТЦ", "МЦ"
    return cells


def test_register_stream_takes_each_file_once(spark, scratch_dir):
    base = "/mnt/share/north/zp/2023/"
    files = [[(base + "ZP-HND0923.xlsx", 3, register_row("1", "A", "10"))],
             [(base + "ZP-HND0823.xlsx", 3, register_row("2", "B", "20")),
              (base + "ZP-HND0823 моя.xlsx", 3, register_row("9", "X", "1"))],
             [(base + "ZP-HND0723.xlsx", 4, register_row("3", "C", "30"))]]
    # The register rows are made up for the test.
    landing, table, ck = (f"{scratch_dir}/{n}" for n in ("landing", "table", "checkpoint"))
    schema = spark.createDataFrame([], GRID).schema
    for k, rows in enumerate(files):
        arrive(spark, rows, GRID, landing, k)
        payroll_stream.start_register_stream(read_stream(spark, landing, schema), table,
                                             ck).awaitTermination()
    payroll_stream.start_register_stream(read_stream(spark, landing, schema), table,
                                         ck).awaitTermination()
    out = payroll_stream.register_rows(spark.createDataFrame([], GRID))
    got = sorted((r.month, r.employee_name, r.gross) for r in
                 spark.read.schema(out.schema).parquet(table).collect())
    assert got == [(7, "C", D("30.0000")), (8, "B", D("20.0000")), (9, "A", D("10.0000"))]
    batch = ingest.payroll_cells(
        spark.createDataFrame([r for f in files for r in f], GRID)
        .filter(~F.col("source").contains("моя"))
        .withColumns({"entity": F.lit("HND"), "year": F.lit(2023),
                      "month": F.regexp_extract("source", r"HND(\d\d)", 1).cast("int")}))
    assert batch.count() == len(got)


SHEETS = "source string, sheet string, row_no int, cells array<string>"


def sheet_row(source, sheet, row_no, code, label, plan, actual):
    """A ledger sheet row with amounts in January only."""
    cells = [None] * (max(*LEDGER_PLAN_CELLS, *LEDGER_ACTUAL_CELLS) + 1)
    cells[LEDGER_CODE_CELL], cells[LEDGER_LABEL_CELL] = code, label
    cells[LEDGER_PLAN_CELLS[0]], cells[LEDGER_ACTUAL_CELLS[0]] = plan, actual
    return source, sheet, row_no, cells


def test_workbook_stream_replaces_site_years(spark, scratch_dir):
    north, south = (f"/mnt/share/{name}/plan/2023/P-F_2023.xlsx" for name in ("north", "south"))
    draft = "/mnt/share/north/plan/2023/P-F_2023_1.xlsx"
    extract = spark.createDataFrame([
        (1, "210", "A", "1", "1", "Январь", "one", "x", 2023, 1),
        (2, "210", "A", "2", "2", "Январь", "old", "x", 2023, 1),
        (3, "210", "A", "4", "4", "Январь", "one", "x", 2022, 1),
        (4, "220", "A", "8", "8", "Январь", "two", "x", 2023, 1),
        (5, "220", "A", "9", "9", "Январь", "bare", "x", 2023, 1)], EXTRACT)
    mergers = spark.createDataFrame([(2023, "old", "one")],
                                    "year int, from_site string, to_site string")
    sites = spark.createDataFrame([(name, True) for name in ("one", "two", "old", "bare")],
                                  "site string, read_sheet boolean")
    batches = [[sheet_row(north, "one", 5, "210", "A", "16", "16"),
                sheet_row(draft, "two", 5, "220", "A", "99", "99")],
               [sheet_row(south, "one", 5, "210", "A", "32", "32"),
                sheet_row(south, "two", 6, "230", "B", "64", "[---]"),
                sheet_row(south, "bare", 7, "230", None, "64", "64")]]
    landing, table, ck = (f"{scratch_dir}/{n}" for n in ("landing", "table", "checkpoint"))
    schema = spark.createDataFrame([], SHEETS).schema

    def run():
        workbook_stream.start_workbook_stream(read_stream(spark, landing, schema), extract, mergers,
                                              sites, table, ck).awaitTermination()
        return workbook_stream.current_ledger(spark, table)

    arrived = []
    for k, rows in enumerate(batches):
        arrive(spark, rows, SHEETS, landing, k)
        arrived += rows
        grid = spark.createDataFrame(arrived, SHEETS)
        fresh = ingest.ledger_rows(grid, grid.selectExpr("source AS path").distinct(), sites)
        expected = ledger_ops.build_ledger_from_typed(ingest.replace_site_years(extract, fresh),
                                                      mergers)
        assert sorted(map(str, run().collect())) == sorted(map(str, expected.collect()))
    got = run().filter("month = 1")
    assert {(r.site, r.year, r.code): r.plan for r in got.collect()} == {
        ("one", 2022, "210"): D(4), ("one", 2023, "210"): D(16)}
