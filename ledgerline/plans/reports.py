"""Report tables built on the analyses: site labels, scorecard captions, the one-row-per-site
KPI panel and the ledger extract's data-quality counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerline import REPORT_MONTH, REPORT_YEAR
from ledgerline.functions import sql_text as Q
from ledgerline.functions.numeric import AMOUNT, PLAIN_NUMBER
from ledgerline.functions.text import (MONTH_NAMES, TOTAL_LABEL, grouped_whole, month_label,
                                       percent_caption)
from ledgerline.operators.ledger import CLEAN_LEDGER_SQL
from ledgerline.operators.payroll import primary_jobs
from ledgerline.operators.series import period_filter
from ledgerline.plans import finance, service
from ledgerline.plans import payroll as pay
from ledgerline.rules import INCOME, PLACEHOLDER


def site_labels(sites: DataFrame, dealer_sites: DataFrame) -> DataFrame:
    """Display name of every site, falling back to the site code when the site is not listed.

    ``sites`` has one row per site; the dealer table has one row per site too, so the join
    moves two tables the size of the site list.
    """
    names = dealer_sites.select("site", F.col("display_name").alias("listed_name"))
    return (sites.select("site").join(names, "site", "left")
            .select("site", F.coalesce("listed_name", "site").alias("display_name")))


def scorecard_display(ledger: DataFrame, *, year: int = REPORT_YEAR,
                      month: int = REPORT_MONTH) -> DataFrame:
    """Text captions of the income scorecard rows.

    ``month_label`` is the three-letter month name or the total label; ``actual_text`` is the
    unscaled actual truncated toward zero with digits grouped in threes by spaces;
    ``attainment_text`` is ``110.0 % ↗``, NULL when attainment is NULL.
    """
    sc = finance.scorecard_table(ledger, year=year, month=month)
    return sc.select(
        "site", "month", "is_total",
        F.when(F.col("is_total"), F.lit(TOTAL_LABEL)).otherwise(month_label("month"))
        .alias("month_label"),
        grouped_whole("actual_amount").alias("actual_text"),
        percent_caption("attainment_pct", "trend").alias("attainment_text"))


def ledger_quality_report(extract: DataFrame) -> DataFrame:
    """Data problems of the raw ledger extract per (site, year), before any cleaning.

    Identical rows (every column but ``row_id``) are grouped first, with map-side combining, so
    repeated rows collapse before the shuffle; every other count is a property of the row's
    values and is weighted by the group size. Codes with several labels in a month are counted
    from the same distinct rows.
    """
    value_cols = [c for c in extract.columns if c != "row_id"]
    groups = extract.groupBy(*value_cols).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(0)).cast("bigint")

    plan = F.col("plan")
    counts = groups.groupBy("site", "year").agg(
        F.sum(n).cast("bigint").alias("rows"),
        weighted(F.col("code").isNull()).alias("null_code"),
        weighted(F.col("label").isNull()).alias("null_label"),
        weighted(plan.isNull()).alias("blank_plan"),
        weighted(F.col("actual").isNull()).alias("blank_actual"),
        weighted(plan.isNotNull() & ~plan.rlike(PLAIN_NUMBER)).alias("text_plan"),
        weighted(F.col("actual") == PLACEHOLDER).alias("sentinel_actual"),
        F.sum(n - 1).cast("bigint").alias("repeated_rows"))
    multi = (groups.filter(F.col("code").isNotNull() & F.col("label").isNotNull())
             .groupBy("site", "year", "month", "code")
             .agg(F.count_distinct("label").alias("labels"))
             .filter(F.col("labels") > 1)
             .groupBy("site", "year").agg(F.count(F.lit(1)).alias("multi_label_codes")))
    return (counts.join(multi, ["site", "year"], "left")
            .withColumn("multi_label_codes",
                        F.coalesce("multi_label_codes", F.lit(0)).cast("bigint")))


def site_kpi_panel(ledger: DataFrame, payroll: DataFrame, sites: DataFrame, *,
                   year: int = REPORT_YEAR, month: int = REPORT_MONTH) -> DataFrame:
    """One row per site with its headline report-month KPIs from ledger and payroll.

    Every value is copied from its own analysis: scorecard total attainment, total payroll as
    a share of income, the ledger wage-share gap, year-to-date margin per new vehicle and the
    month's headcount. Each analysis yields at most one row per site, so the panel is a chain
    of left joins of site-sized tables. Pass a materialised ledger and payroll (see
    ``jobs.site_kpi_panel``) so the five analyses read them instead of rebuilding them.
    """
    period = {"year": year, "month": month}
    attainment = (finance.income_scorecard(ledger, **period).filter(F.col("is_total"))
                  .select("site", F.col("attainment_pct").alias("income_attainment_pct")))
    share = (pay.payroll_to_income_month(ledger, payroll, sites, **period)
             .filter(F.col("segment") == "total").select("site", F.col("pct").alias("payroll_pct")))
    gap = (finance.payroll_share_compliance(ledger, **period)
           .select("site", F.col("gap").alias("wage_gap")))
    margin = (finance.margin_per_unit_ytd(ledger, **period).filter(F.col("month") == month)
              .select("site", "ytd_margin_per_unit"))
    heads = (primary_jobs(payroll.filter(period_filter(year, month, month)))
             .groupBy("site").agg(F.count("*").alias("headcount")))
    out = sites.select("site")
    for part in (attainment, share, gap, margin, heads):
        out = out.join(part, "site", "left")
    return out.select("site", "income_attainment_pct", "payroll_pct", "wage_gap",
                      "ytd_margin_per_unit",
                      F.coalesce("headcount", F.lit(0)).cast("bigint").alias("headcount"))


# Columns that tell apart a report table's rows of one site and month.
ITEM_COLUMNS = ("code", "segment", "scope", "row_id")


def long_form(rows: DataFrame, section: str, year: int = REPORT_YEAR) -> DataFrame:
    """A report table with one row per numeric value: site, section, item, year, month, metric and
    value. Text and flags are left out; a table without a year is of the given one."""
    item = next((F.col(name).cast("string") for name in ITEM_COLUMNS if name in rows.columns),
                F.lit(None).cast("string"))
    metrics = [field.name for field in rows.schema if isinstance(field.dataType, NumericType)
               and field.name not in ("row_id", "year", "month")]
    values = F.inline(F.array(*[F.struct(F.lit(name).alias("metric"), F.col(name).cast(AMOUNT)
                                         .alias("value")) for name in metrics]))
    return rows.select(
        "site", F.lit(section).alias("section"), item.alias("item"),
        (F.col("year") if "year" in rows.columns else F.lit(year)).alias("year"),
        (F.col("month") if "month" in rows.columns else F.lit(None)).cast("int").alias("month"),
        values)


def management_report(ledger: DataFrame, payroll: DataFrame, sites: DataFrame, *,
                      year: int = REPORT_YEAR, month: int = REPORT_MONTH,
                      high_earners: bool = True) -> DataFrame:
    """Every table of the monthly management report for every site, in long form.

    Pass a ledger and a payroll that are stored, since each table reads them. Without
    ``high_earners`` the report lists no single payroll rows.
    """
    period = {"year": year, "month": month}
    base = service.service_base(ledger, payroll, **period)
    tables = {analysis.__name__: analysis(ledger, **period) for analysis in (
        finance.payroll_share_compliance, finance.income_breakdown,
        finance.income_vs_prior_and_plan, finance.income_scorecard, finance.two_year_trend,
        finance.unit_mix, finance.margin_breakdown, finance.margin_per_unit,
        finance.margin_per_unit_ytd, finance.wage_ratio_plan_actual, finance.division_wage_share,
        finance.revenue_breakdown, finance.cumulative_vs_prior_year, finance.expense_breakdown,
        finance.expense_structure, finance.expense_shares, finance.book_profit_breakdown,
        finance.net_profit_breakdown)}
    tables |= {
        "payroll_to_income_month": pay.payroll_to_income_month(ledger, payroll, sites, **period),
        "payroll_to_income_series": pay.payroll_to_income_series(ledger, payroll, **period),
        "service_base": base,
        "service_revenue_kpis": service.service_revenue_kpis(base),
        "service_income_kpis": service.service_income_kpis(base)}
    if high_earners:
        tables["high_earners"] = pay.high_earners(payroll, **period)
    return reduce(DataFrame.unionByName, [long_form(rows, name, year) for name, rows in tables.items()])


FIGURE_KEY = ("site", "section", "item", "year", "month", "metric")


def report_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The figures in which two management reports differ, so that readers know what to correct.

    ``change`` is ``added`` or ``removed`` for a figure that only the new or only the old report has,
    else ``changed``; NULL and a number differ. Equal figures give no row. Both reports meet in one
    aggregation, whose keys take NULL items and months as equal.
    """
    sides = (old.withColumn("is_new", F.lit(False))
             .unionByName(new.withColumn("is_new", F.lit(True))))
    is_new = F.col("is_new")
    figures = sides.groupBy(*FIGURE_KEY).agg(
        F.bool_or(~is_new).alias("in_old"), F.bool_or(is_new).alias("in_new"),
        F.max(F.when(~is_new, F.col("value"))).alias("old_value"),
        F.max(F.when(is_new, F.col("value"))).alias("new_value"))
    change = (F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "removed")
              .when(~F.col("old_value").eqNullSafe(F.col("new_value")), "changed"))
    return (figures.withColumn("change", change).filter("change IS NOT NULL")
            .select(*FIGURE_KEY, "change", "old_value", "new_value"))


# Reference SQL (DuckDB dialect) over the raw tables for the standing report period.

_Y, _M = REPORT_YEAR, REPORT_MONTH

SITE_LABELS_SQL = f"""
WITH L AS ({CLEAN_LEDGER_SQL})
SELECT s.site, coalesce(d.display_name, s.site) AS display_name
FROM (SELECT DISTINCT site FROM L) s LEFT JOIN dealer_sites d ON d.site = s.site
"""

_MONTH_LABELS = "[" + ", ".join(Q.lit(n[:3]) for n in MONTH_NAMES) + "]"

SCORECARD_DISPLAY_SQL = f"""
WITH S AS ({finance.SCORECARD_ROWS_SQL})
SELECT site, CAST(month AS INTEGER) AS month, is_total,
       CASE WHEN is_total THEN {Q.lit(TOTAL_LABEL)} ELSE {_MONTH_LABELS}[month] END AS month_label,
       replace(format('{{:,}}', CAST(trunc(actual) AS HUGEINT)), ',', ' ') AS actual_text,
       CASE WHEN {Q.pct('actual', 'plan', 1)} IS NOT NULL
            THEN CAST({Q.pct('actual', 'plan', 1)} AS VARCHAR) || ' % ' ||
                 CASE WHEN {Q.pct('actual', 'plan', 1)} >= 100 THEN '↗' ELSE '↘' END
       END AS attainment_text
FROM S
"""

_EXTRACT_VALUES = "code, label, plan, actual, month_name, site, source, year, month"

LEDGER_QUALITY_REPORT_SQL = rf"""
WITH g AS (SELECT {_EXTRACT_VALUES}, count(*) AS n FROM ledger_extract
           GROUP BY {_EXTRACT_VALUES}),
multi AS (SELECT site, year, count(*) AS k FROM (
            SELECT site, year, month, code FROM g
            WHERE code IS NOT NULL AND label IS NOT NULL
            GROUP BY site, year, month, code HAVING count(DISTINCT label) > 1) x
          GROUP BY site, year),
c AS (SELECT site, year, sum(n) AS rows,
             coalesce(sum(n) FILTER (WHERE code IS NULL), 0) AS null_code,
             coalesce(sum(n) FILTER (WHERE label IS NULL), 0) AS null_label,
             coalesce(sum(n) FILTER (WHERE plan IS NULL), 0) AS blank_plan,
             coalesce(sum(n) FILTER (WHERE actual IS NULL), 0) AS blank_actual,
             coalesce(sum(n) FILTER (WHERE plan IS NOT NULL
                      AND NOT regexp_full_match(plan, '[+-]?[0-9]+(\.[0-9]+)?')), 0) AS text_plan,
             coalesce(sum(n) FILTER (WHERE actual = '[---]'), 0) AS sentinel_actual,
             sum(n - 1) AS repeated_rows
      FROM g GROUP BY site, year)
SELECT c.site, c.year, CAST(rows AS BIGINT) AS rows, CAST(null_code AS BIGINT) AS null_code,
       CAST(null_label AS BIGINT) AS null_label, CAST(blank_plan AS BIGINT) AS blank_plan,
       CAST(blank_actual AS BIGINT) AS blank_actual, CAST(text_plan AS BIGINT) AS text_plan,
       CAST(sentinel_actual AS BIGINT) AS sentinel_actual,
       CAST(repeated_rows AS BIGINT) AS repeated_rows,
       CAST(coalesce(multi.k, 0) AS BIGINT) AS multi_label_codes
FROM c LEFT JOIN multi ON multi.site = c.site AND multi.year = c.year
"""

SITE_KPI_PANEL_SQL = f"""
WITH L AS ({CLEAN_LEDGER_SQL}),
a AS (SELECT site, attainment_pct FROM ({finance.INCOME_SCORECARD_SQL}) x WHERE is_total),
p AS (SELECT site, pct FROM ({pay.PAYROLL_TO_INCOME_MONTH_SQL}) x WHERE segment = 'total'),
g AS (SELECT site, gap FROM ({finance.PAYROLL_SHARE_COMPLIANCE_SQL}) x),
m AS (SELECT site, ytd_margin_per_unit FROM ({finance.MARGIN_PER_UNIT_YTD_SQL}) x
      WHERE month = {_M}),
h AS (SELECT site, total FROM ({pay.HEADCOUNT_SQL}) x WHERE year = {_Y} AND month = {_M})
SELECT s.site, a.attainment_pct AS income_attainment_pct, p.pct AS payroll_pct,
       g.gap AS wage_gap, m.ytd_margin_per_unit, CAST(coalesce(h.total, 0) AS BIGINT) AS headcount
FROM (SELECT DISTINCT site FROM L) s
LEFT JOIN a ON a.site = s.site LEFT JOIN p ON p.site = s.site LEFT JOIN g ON g.site = s.site
LEFT JOIN m ON m.site = s.site LEFT JOIN h ON h.site = s.site
"""


def site_period_coverage(ledger: DataFrame, payroll: DataFrame, *, year: int = REPORT_YEAR,
                         month: int = REPORT_MONTH) -> DataFrame:
    """Which site-months of the report year to date have the data a report needs.

    One row per (site, month 1..month) for every site seen in the ledger or the payroll in any
    year: ledger lines and whether income is among them, payroll rows and the payroll entities
    that reported. ``complete`` is true when both income and payroll are present. Both sides are
    reduced to one row per (site, month) before they meet the site-by-month grid.
    """
    in_year = period_filter(year, 1, month)
    lines = ledger.filter(in_year).groupBy("site", "month").agg(
        F.count(F.lit(1)).alias("ledger_lines"),
        (F.count_if(F.col("code") == INCOME) > 0).alias("has_income"))
    pay_rows = payroll.filter(in_year).groupBy("site", "month").agg(
        F.count(F.lit(1)).alias("payroll_rows"),
        F.count_distinct("entity").alias("payroll_entities"))
    sites = ledger.select("site").union(payroll.select("site")).distinct()
    grid = sites.select("site", F.explode(F.sequence(F.lit(1), F.lit(month))).alias("month"))
    out = (grid.join(lines, ["site", "month"], "left")
           .join(pay_rows, ["site", "month"], "left"))
    lines_n = F.coalesce("ledger_lines", F.lit(0)).cast("bigint")
    income = F.coalesce("has_income", F.lit(False))
    rows_n = F.coalesce("payroll_rows", F.lit(0)).cast("bigint")
    return out.select("site", F.lit(year).alias("year"), "month", lines_n.alias("ledger_lines"),
                      income.alias("has_income"), rows_n.alias("payroll_rows"),
                      F.coalesce("payroll_entities", F.lit(0)).cast("bigint")
                      .alias("payroll_entities"),
                      (income & (rows_n > 0)).alias("complete"))


SITE_PERIOD_COVERAGE_SQL = f"""
WITH L AS ({CLEAN_LEDGER_SQL}), P AS ({pay.PAYROLL_SQL}),
s AS (SELECT site FROM L UNION SELECT site FROM P),
g AS (SELECT s.site, m.month FROM s CROSS JOIN range(1, {_M + 1}) m(month)),
lc AS (SELECT site, month, count(*) AS n, bool_or(code = '{INCOME}') AS inc FROM L
      WHERE year = {_Y} AND month BETWEEN 1 AND {_M} GROUP BY site, month),
pc AS (SELECT site, month, count(*) AS n, count(DISTINCT entity) AS e FROM P
      WHERE year = {_Y} AND month BETWEEN 1 AND {_M} GROUP BY site, month)
SELECT g.site, {_Y} AS year, CAST(g.month AS INTEGER) AS month,
       CAST(coalesce(lc.n, 0) AS BIGINT) AS ledger_lines, coalesce(lc.inc, false) AS has_income,
       CAST(coalesce(pc.n, 0) AS BIGINT) AS payroll_rows,
       CAST(coalesce(pc.e, 0) AS BIGINT) AS payroll_entities,
       coalesce(lc.inc, false) AND coalesce(pc.n, 0) > 0 AS complete
FROM g LEFT JOIN lc ON lc.site = g.site AND lc.month = g.month
LEFT JOIN pc ON pc.site = g.site AND pc.month = g.month
"""
