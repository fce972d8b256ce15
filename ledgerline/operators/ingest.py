"""Ingest: sheet grids of accepted workbooks to the long ledger and the payroll table.

Workbooks arrive as sheet grids, one row per sheet row with its cells as an array of text
(``sources.workbooks`` picks the files). Every step here is a projection, a filter, a join with
one row per file or per site, or a window over one sheet line's month, so the work is spread
over the grid rows and nothing is gathered per file or per site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import rules as R
from ledgerline.functions.numeric import (AMOUNT, PLAIN_NUMBER, parse_amount, parse_integer,
                                          sum_or_zero, zero_if_null)
from ledgerline.operators.ledger import typed_ledger_rows
from ledgerline.sources.workbooks import accepted_ledger_workbooks, accepted_payroll_registers

LEDGER_ROW_COLUMNS = ("site", "year", "month", "code", "label", "plan", "actual", "source",
                      "row_no")
PAYROLL_ROW_COLUMNS = (("entity", "year", "month") + R.PAYROLL_CELLS + ("source", "row_no"))


def _cell(i: int):
    return F.get(F.col("cells"), i)


def _ledger_lines(sheet_rows: DataFrame, files: DataFrame, sites: DataFrame) -> DataFrame:
    """Rows with a code on the sheets to read of accepted workbooks, with the workbook's year."""
    accepted = accepted_ledger_workbooks(files).select(F.col("path").alias("source"), "year")
    read_sites = sites.filter(F.col("read_sheet")).select(F.col("site").alias("sheet"))
    return (sheet_rows.join(accepted, "source", "inner")
            .join(read_sites, "sheet", "left_semi")
            .filter(_cell(R.LEDGER_CODE_CELL).isNotNull()))


def ledger_rows(sheet_rows: DataFrame, files: DataFrame, sites: DataFrame) -> DataFrame:
    """Long ledger rows from the sheet grids of accepted ledger workbooks.

    Only sheets named after a site with ``read_sheet`` are read. Every sheet row with a code
    cell gives one row per month (plan and actual cells by position). Rows whose actual is the
    placeholder ``[---]`` are dropped; value cells that are plain decimal numbers become
    decimals, anything else NULL. For the lines in ``DEDUP_SHEET_CODES`` a row is dropped when a
    lower sheet row of the same workbook, sheet and month holds the same plan or the same actual
    (NULL equal to NULL), which removes sheets' repeated blocks of those lines. That comes first, so
    a placeholder row still counts as a lower row.
    """
    grid = _ledger_lines(sheet_rows, files, sites)
    months = F.array(*[
        F.struct(F.lit(m).alias("month"), _cell(p).alias("plan_text"),
                 _cell(a).alias("actual_text"))
        for m, (p, a) in enumerate(zip(R.LEDGER_PLAN_CELLS, R.LEDGER_ACTUAL_CELLS), start=1)])
    lines = (grid.select(F.col("sheet").alias("site"), "year",
                         _cell(R.LEDGER_CODE_CELL).alias("code"),
                         _cell(R.LEDGER_LABEL_CELL).alias("label"), "source", "row_no",
                         months.alias("months"))
             .repartition("source", "site", "code")
             .select("*", F.inline("months")).drop("months"))
    return (drop_repeated_lines(lines, cells=("plan_text", "actual_text"))
            .filter(~F.col("actual_text").eqNullSafe(R.PLACEHOLDER))
            .select("site", "year", "month", "code", "label",
                    parse_amount("plan_text").alias("plan"),
                    parse_amount("actual_text").alias("actual"), "source", "row_no"))


# The sign and the zeros that a plain number may begin with, and its first digit that counts.
LEADING_ZEROS = "^[+-]?0*([0-9])"


def _comparable(cell: str) -> Column:
    """A cell as text that is the same for equal numbers and for equal texts. Numbers lose a plus
    sign and idle zeros, so that each digit that stays counts."""
    text = F.col(cell).cast("string")
    digits = F.regexp_replace(text, LEADING_ZEROS, "$1")
    digits = F.when(F.contains(text, F.lit(".")), F.regexp_replace(digits, r"\.?0+$", "")).otherwise(digits)
    number = F.when(F.startswith(text, F.lit("-")) & (digits != "0"), F.concat(F.lit("-"), digits))
    return F.when(text.rlike(PLAIN_NUMBER), F.coalesce(number, digits)).otherwise(text)


def drop_repeated_lines(lines: DataFrame, codes=R.DEDUP_SHEET_CODES,
                        scope: str = "month",
                        cells: tuple[str, str] = ("plan", "actual")) -> DataFrame:
    """Drop a listed line's row when a lower sheet row repeats its plan or its actual cell.

    ``cells`` names the two columns. Each is compared with all lower rows, dropped ones too: equal numbers, equal text, or both empty. ``scope="month"``
    compares rows of the same month. ``scope="sheet"`` compares cells across the whole sheet
    year, as the original workbook macro did: a plan that stays flat all year then keeps only its
    first month. Sheet lines aren't repeated by the thousand, so one shuffle by line serves both
    comparisons.
    """
    line = ["source", "site", "code"] + (["month"] if scope == "month" else [])
    position = F.col("row_no") if scope == "month" else F.col("row_no") * 100 + F.col("month")
    seen = [F.min(position).over(Window.partitionBy(*line, _comparable(cell))) < position
            for cell in cells]
    return (lines.withColumns({"_plan_seen": seen[0], "_actual_seen": seen[1]})
            .filter(~F.col("code").isin(list(codes)) | ~(F.col("_plan_seen") | F.col("_actual_seen")))
            .drop("_plan_seen", "_actual_seen"))


def payroll_rows(sheet_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Payroll rows from the register grids of accepted payroll files.

    Entity and period come from the file name. Dropped: empty rows (cells 1-20 all NULL), rows
    without personnel number, name or department, and header or filler rows (name ``ФИО``,
    ``0``, ``2`` or ``-``). Repeated lines stay.
    """
    accepted = accepted_payroll_registers(files).withColumnRenamed("path", "source")
    rows = sheet_rows.join(accepted, "source", "inner")
    return payroll_cells(rows)


def payroll_cells(rows: DataFrame) -> DataFrame:
    """Name, type and clean register grid rows that already carry entity, year and month.

    Stateless, so it serves a batch over all files and a stream of arriving files alike.
    """
    filled = F.lit(False)
    for i in range(1, len(R.PAYROLL_CELLS) + 1):
        filled = filled | _cell(i).isNotNull()
    name = _cell(2)
    keep = (filled & _cell(1).isNotNull() & name.isNotNull()
            & _cell(len(R.PAYROLL_CELLS)).isNotNull()
            & ~name.isin(list(R.PAYROLL_JUNK_NAMES)))
    cols = []
    for i, c in enumerate(R.PAYROLL_CELLS, start=1):
        if c == "employee_id":
            cols.append(parse_integer(_cell(i)).alias(c))
        elif c in R.PAYROLL_AMOUNTS:
            cols.append(parse_amount(_cell(i)).alias(c))
        else:
            cols.append(_cell(i).alias(c))
    return rows.filter(keep).select("entity", "year", "month", *cols, "source", "row_no")


def ingest_audit(files: DataFrame, ledger_grid: DataFrame, payroll_grid: DataFrame,
                 sites: DataFrame) -> DataFrame:
    """Ingest problems, one row each: ``(kind, source, sheet, status)``.

    ``unreadable``: an accepted file with no row in its grid table (``sheet`` NULL).
    ``missing_sheet``: an accepted ledger workbook with rows but no sheet for a site of its
    region that should be read. The grids are reduced to distinct files and sheets first.
    """
    ledger_files = accepted_ledger_workbooks(files).select(F.col("path").alias("source"),
                                                           "region")
    payroll_files = accepted_payroll_registers(files).select(F.col("path").alias("source"))
    ledger_sheets = ledger_grid.select("source", "sheet").distinct()
    ledger_read = ledger_sheets.select("source").distinct()
    payroll_read = payroll_grid.select("source").distinct()

    def unreadable(kind: str, accepted: DataFrame, read: DataFrame) -> DataFrame:
        return (accepted.select("source").join(read, "source", "left_anti")
                .select(F.lit(kind).alias("kind"), "source",
                        F.lit(None).cast("string").alias("sheet"),
                        F.lit("unreadable").alias("status")))

    expected = (ledger_files.filter(F.col("region").isNotNull())
                .join(ledger_read, "source", "left_semi")
                .join(sites.filter(F.col("read_sheet"))
                      .select("region", F.col("site").alias("sheet")), "region", "inner")
                .select("source", "sheet"))
    missing = (expected.join(ledger_sheets, ["source", "sheet"], "left_anti")
               .select(F.lit("ledger").alias("kind"), "source", "sheet",
                       F.lit("missing_sheet").alias("status")))
    return (unreadable("ledger", ledger_files, ledger_read)
            .unionByName(unreadable("payroll", payroll_files, payroll_read))
            .unionByName(missing))


def replace_site_years(extract: DataFrame, fresh: DataFrame) -> DataFrame:
    """Accumulated ledger rows with every (site, year) of the fresh rows replaced by them.

    Extract rows are typed by the ledger rule and placeholder actuals dropped; ``origin`` tells
    ``extract`` from ``workbook`` rows and ``row_ref`` keeps the extract row id. The replaced
    keys are the distinct (site, year) of the fresh rows: one row per site and year, however
    large the tables are.
    """
    keys = fresh.select("site", "year").distinct()
    old = (extract.filter(~F.col("actual").eqNullSafe(R.PLACEHOLDER))
           .join(keys, ["site", "year"], "left_anti")
           .select(F.lit("extract").alias("origin"), F.col("row_id").alias("row_ref"), "site",
                   "year", "month", "code", "label", parse_amount("plan").alias("plan"),
                   parse_amount("actual").alias("actual"), "source"))
    new = fresh.select(F.lit("workbook").alias("origin"),
                       F.lit(None).cast("bigint").alias("row_ref"), "site", "year", "month",
                       "code", "label", "plan", "actual", "source")
    return old.unionByName(new)


def ledger_restatements(extract: DataFrame, fresh: DataFrame) -> DataFrame:
    """What the fresh rows change, add or remove in the accumulated ledger, by site, month and code.

    Only site-years that the fresh rows cover are compared, since only those get replaced. Rows
    of both sides are summed in one aggregation; codes without a difference give no row.
    """
    covered = fresh.select("site", "year").distinct()
    key = ["site", "year", "month", "code"]
    sides = (typed_ledger_rows(extract).join(covered, ["site", "year"], "left_semi")
             .select(*key, "plan", "actual", F.lit(True).alias("old"))
             .unionByName(fresh.select(*key, "plan", "actual", F.lit(False).alias("old")))
             .filter("code IS NOT NULL"))
    sums = sides.groupBy(*key).agg(*[
        F.when(F.count_if(side) > 0, sum_or_zero(F.when(side, F.col(measure)))).alias(f"{name}_{measure}")
        for measure in ("plan", "actual") for name, side in (("old", F.col("old")), ("new", ~F.col("old")))])
    change = (F.when(F.col("old_plan").isNull(), "added").when(F.col("new_plan").isNull(), "removed")
              .when((F.col("old_plan") != F.col("new_plan"))
                    | (F.col("old_actual") != F.col("new_actual")), "changed"))
    moved = zero_if_null("new_actual") - zero_if_null("old_actual")
    return sums.select(*key, change.alias("change"), "old_plan", "new_plan", "old_actual",
                       "new_actual", moved.cast(AMOUNT).alias("actual_change")).filter(
        "change IS NOT NULL")


MERGED_PAYROLL_AMOUNTS = ("gross", "card_salary", "card_bonus")


def replace_entity_months(extract: DataFrame, fresh: DataFrame) -> DataFrame:
    """Accumulated payroll rows with every (entity, year, month) of the fresh rows replaced.

    Register rows keep their ``source`` and ``row_no``; extract rows keep their row id in
    ``row_ref``.
    """
    keys = fresh.select("entity", "year", "month").distinct()
    common = ("entity", "year", "month", "employee_id", "employee_name", "position")
    tail = ("division", "department", "source")
    old = (extract.join(keys, ["entity", "year", "month"], "left_anti")
           .select(F.lit("extract").alias("origin"), F.col("row_id").alias("row_ref"),
                   *common, *[F.col(c).cast(AMOUNT).alias(c) for c in MERGED_PAYROLL_AMOUNTS],
                   *tail, F.lit(None).cast("int").alias("row_no")))
    new = fresh.select(F.lit("register").alias("origin"),
                       F.lit(None).cast("bigint").alias("row_ref"), *common,
                       *[F.col(c).cast(AMOUNT).alias(c) for c in MERGED_PAYROLL_AMOUNTS],
                       *tail, "row_no")
    return old.unionByName(new)


# Reference SQL (DuckDB dialect; arrays count from 1) stating what the ingest jobs return.
_SHARE = "'" + R.SHARE_ROOT_PATTERN + "'"
_PLAIN = r"'[+-]?[0-9]+(\.[0-9]+)?'"
_REGISTER = r"'^ZP-(.+)([0-9]{2})([0-9]{2})\.(xls|xlsx|xlsm|xlsb)$'"

FILE_PARTS_SQL = rf"""
SELECT path,
       regexp_extract(path, '([^/]*)$', 1) AS fname,
       regexp_extract(path, '([^/]*)/[^/]*$', 1) AS parent,
       CASE WHEN regexp_matches(path, {_SHARE}) THEN regexp_extract(path, {_SHARE}, 2)
            ELSE path END AS rest,
       CASE WHEN regexp_matches(path, {_SHARE}) THEN regexp_extract(path, {_SHARE}, 1) END
         AS region
FROM workbook_files
"""

ACCEPTED_LEDGER_SQL = rf"""
SELECT path AS source, region,
       2000 + CAST(nullif(regexp_extract(fname, '([0-9]{{2}})\.xlsx', 1), '') AS INTEGER) AS year
FROM ({FILE_PARTS_SQL}) f
WHERE regexp_matches(fname, '^P-F_.{{4}}\.xlsx')
  AND (contains(parent, '2021') OR contains(parent, '2022') OR contains(parent, '2023'))
  AND NOT (contains(rest, '_1') OR contains(rest, '_12') OR contains(rest, '_SLS')
           OR contains(rest, 'fin'))
"""

ACCEPTED_PAYROLL_SQL = rf"""
SELECT path AS source, regexp_extract(fname, {_REGISTER}, 1) AS entity,
       2000 + CAST(regexp_extract(fname, {_REGISTER}, 3) AS INTEGER) AS year,
       CAST(regexp_extract(fname, {_REGISTER}, 2) AS INTEGER) AS month
FROM ({FILE_PARTS_SQL}) f
WHERE regexp_matches(fname, {_REGISTER})
  AND (contains(parent, '2020') OR contains(parent, '2021') OR contains(parent, '2022')
       OR contains(parent, '2023'))
  AND NOT (contains(rest, ' АС') OR contains(rest, '_') OR contains(rest, 'Srt')
           OR contains(rest, 'Тест') OR contains(rest, '+') OR contains(rest, 'моя'))
"""

_MONTH_CELLS = ", ".join(f"({m}, {p}, {a})" for m, (p, a) in enumerate(
    zip(R.LEDGER_PLAN_CELLS, R.LEDGER_ACTUAL_CELLS), start=1))

# A plain number without plus sign and idle zeros; other cells as they are.
_COMPARABLE = rf"""
CASE WHEN regexp_full_match({{0}}, {_PLAIN}) THEN regexp_replace(
       CASE WHEN {{0}} LIKE '-%' THEN '-' ELSE '' END
       || CASE WHEN contains({{0}}, '.')
               THEN regexp_replace(regexp_replace({{0}}, '{LEADING_ZEROS}', '\1'), '\.?0+$', '')
               ELSE regexp_replace({{0}}, '{LEADING_ZEROS}', '\1') END, '^-0$', '0')
     ELSE {{0}} END"""

LEDGER_ROWS_SQL = rf"""
WITH long AS (
  SELECT r.sheet AS site, w.year, m.month, r.cells[1] AS code, r.cells[3] AS label,
         r.cells[m.p + 1] AS plan_text, r.cells[m.a + 1] AS actual_text, r.source, r.row_no
  FROM ledger_sheet_rows r
  JOIN ({ACCEPTED_LEDGER_SQL}) w ON w.source = r.source
  CROSS JOIN (VALUES {_MONTH_CELLS}) m(month, p, a)
  WHERE r.sheet IN (SELECT site FROM dealer_sites WHERE read_sheet) AND r.cells[1] IS NOT NULL
),
ranked AS (
  SELECT *,
    min(row_no) OVER (PARTITION BY source, site, code, month, {_COMPARABLE.format('plan_text')})
      AS first_plan_row,
    min(row_no) OVER (PARTITION BY source, site, code, month, {_COMPARABLE.format('actual_text')})
      AS first_actual_row
  FROM long
)
SELECT site, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, code, label,
       CASE WHEN regexp_full_match(plan_text, {_PLAIN})
            THEN TRY_CAST(plan_text AS DECIMAL(18,4)) END AS plan,
       CASE WHEN regexp_full_match(actual_text, {_PLAIN})
            THEN TRY_CAST(actual_text AS DECIMAL(18,4)) END AS actual,
       source, row_no
FROM ranked
WHERE actual_text IS DISTINCT FROM '[---]'
  AND (code NOT IN ('3120н', '3130н', '3140н', '2580н')
       OR (first_plan_row >= row_no AND first_actual_row >= row_no))
"""

_AMOUNT_SQL = ",\n       ".join(
    f"CASE WHEN regexp_full_match(r.cells[{i + 1}], {_PLAIN}) "
    f"THEN TRY_CAST(r.cells[{i + 1}] AS DECIMAL(18,4)) END AS {c}"
    for i, c in enumerate(R.PAYROLL_CELLS, start=1) if c in R.PAYROLL_AMOUNTS)

PAYROLL_ROWS_SQL = rf"""
SELECT a.entity, CAST(a.year AS INTEGER) AS year, CAST(a.month AS INTEGER) AS month,
       CASE WHEN regexp_full_match(r.cells[2], '[+-]?[0-9]+')
            THEN TRY_CAST(r.cells[2] AS BIGINT) END AS employee_id,
       r.cells[3] AS employee_name, r.cells[4] AS position,
       {_AMOUNT_SQL},
       r.cells[20] AS division, r.cells[21] AS department, r.source, r.row_no
FROM payroll_sheet_rows r JOIN ({ACCEPTED_PAYROLL_SQL}) a ON a.source = r.source
WHERE list_count(r.cells[2:21]) > 0
  AND r.cells[2] IS NOT NULL AND r.cells[3] IS NOT NULL AND r.cells[21] IS NOT NULL
  AND r.cells[3] NOT IN ('ФИО', '0', '2', '-')
"""

INGEST_AUDIT_SQL = rf"""
WITH lw AS ({ACCEPTED_LEDGER_SQL}), pw AS ({ACCEPTED_PAYROLL_SQL}),
ls AS (SELECT DISTINCT source, sheet FROM ledger_sheet_rows)
SELECT 'ledger' AS kind, source, CAST(NULL AS VARCHAR) AS sheet, 'unreadable' AS status
FROM lw WHERE source NOT IN (SELECT source FROM ls)
UNION ALL
SELECT 'payroll', source, NULL, 'unreadable'
FROM pw WHERE source NOT IN (SELECT source FROM payroll_sheet_rows)
UNION ALL
SELECT 'ledger', lw.source, d.site, 'missing_sheet'
FROM lw JOIN dealer_sites d ON d.region = lw.region AND d.read_sheet
WHERE lw.source IN (SELECT source FROM ls)
  AND NOT EXISTS (SELECT 1 FROM ls WHERE ls.source = lw.source AND ls.sheet = d.site)
"""

LEDGER_YEAR_REPLACE_SQL = rf"""
WITH fresh AS ({LEDGER_ROWS_SQL})
SELECT 'extract' AS origin, row_id AS row_ref, site, year, month, code, label,
       CASE WHEN regexp_full_match(plan, {_PLAIN}) THEN TRY_CAST(plan AS DECIMAL(18,4)) END
         AS plan,
       CASE WHEN regexp_full_match(actual, {_PLAIN}) THEN TRY_CAST(actual AS DECIMAL(18,4)) END
         AS actual,
       source
FROM ledger_extract e
WHERE actual IS DISTINCT FROM '[---]'
  AND NOT EXISTS (SELECT 1 FROM fresh WHERE fresh.site = e.site AND fresh.year = e.year)
UNION ALL
SELECT 'workbook', CAST(NULL AS BIGINT), site, year, month, code, label, plan, actual, source
FROM fresh
"""

PAYROLL_MONTH_REPLACE_SQL = rf"""
WITH fresh AS ({PAYROLL_ROWS_SQL})
SELECT 'extract' AS origin, row_id AS row_ref, entity, year, month, employee_id, employee_name,
       position, CAST(gross AS DECIMAL(18,4)) AS gross,
       CAST(card_salary AS DECIMAL(18,4)) AS card_salary,
       CAST(card_bonus AS DECIMAL(18,4)) AS card_bonus, division, department, source,
       CAST(NULL AS INTEGER) AS row_no
FROM payroll_extract e
WHERE NOT EXISTS (SELECT 1 FROM fresh WHERE fresh.entity = e.entity AND fresh.year = e.year
                  AND fresh.month = e.month)
UNION ALL
SELECT 'register', CAST(NULL AS BIGINT), entity, year, month, employee_id, employee_name,
       position, gross, card_salary, card_bonus, division, department, source, row_no
FROM fresh
"""

LEDGER_RESTATEMENTS_SQL = rf"""
WITH fresh AS ({LEDGER_ROWS_SQL}),
n AS (SELECT site, year, month, code, coalesce(sum(plan), 0) AS plan, coalesce(sum(actual), 0) AS actual
      FROM fresh GROUP BY site, year, month, code),
o AS (SELECT site, year, month, code,
        coalesce(sum(CASE WHEN regexp_full_match(plan, {_PLAIN})
                          THEN TRY_CAST(plan AS DECIMAL(18,4)) END), 0) AS plan,
        coalesce(sum(CASE WHEN regexp_full_match(actual, {_PLAIN})
                          THEN TRY_CAST(actual AS DECIMAL(18,4)) END), 0) AS actual
      FROM ledger_extract e
      WHERE code IS NOT NULL AND actual IS DISTINCT FROM '[---]'
        AND EXISTS (SELECT 1 FROM fresh WHERE fresh.site = e.site AND fresh.year = e.year)
      GROUP BY site, year, month, code)
SELECT site, year, month, code,
       CASE WHEN o.plan IS NULL THEN 'added' WHEN n.plan IS NULL THEN 'removed' ELSE 'changed' END
         AS change,
       CAST(o.plan AS DECIMAL(18,4)) AS old_plan, CAST(n.plan AS DECIMAL(18,4)) AS new_plan,
       CAST(o.actual AS DECIMAL(18,4)) AS old_actual, CAST(n.actual AS DECIMAL(18,4)) AS new_actual,
       CAST(coalesce(n.actual, 0) - coalesce(o.actual, 0) AS DECIMAL(18,4)) AS actual_change
FROM n FULL JOIN o USING (site, year, month, code)
WHERE n.plan IS DISTINCT FROM o.plan OR n.actual IS DISTINCT FROM o.actual
"""
