"""Payroll analyses: card pay, high earners, monthly totals, headcounts, percentiles, audits.

Inputs are the payroll table of ``operators.payroll.build_payroll`` (``payroll``) or the raw
extract where an analysis looks at rows before mapping. Every result is one aggregation keyed by
site (or entity) and period; sums are exact decimals, so they do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import REPORT_MONTH, REPORT_YEAR
from ledgerline import rules as R
from ledgerline.functions import sql_text as Q
from ledgerline.functions.numeric import AMOUNT, dec, pct
from ledgerline.operators.ledger import CLEAN_LEDGER_SQL
from ledgerline.operators.payroll import (NO_SUPPLEMENTS_SQL, PAYROLL_SQL, PRIMARY_JOBS_SQL,
                                          card_amount, flag_primary_ids, primary_jobs)
from ledgerline.operators.series import period_filter


def _in(column: str, values: Sequence[str]):
    """Exact membership; an empty list means no filter."""
    return F.lit(True) if not values else F.col(column).isin(list(values))


def card_share(extract: DataFrame) -> DataFrame:
    """Per row: card pay (salary + bonus to card) and its share of gross, 1 place."""
    card = card_amount()
    return extract.select("row_id", card.alias("card"),
                          pct(card, F.col("gross").cast(AMOUNT), 1).alias("card_pct"))


def high_earners(payroll: DataFrame, *, year: int = REPORT_YEAR, month: int = REPORT_MONTH,
                 limit: int = R.SALARY_LIMIT, divisions: Sequence[str] = ()) -> DataFrame:
    """Report-month rows with gross at or above the limit (rows, not per-person sums).

    NULL amounts show as 0. ``divisions`` narrows the list; empty keeps every division.
    """
    rows = payroll.filter(period_filter(year, month, month) & (F.col("gross") >= limit)
                          & _in("division", divisions))
    card = card_amount()
    zero = F.lit(0).cast(AMOUNT)
    return rows.select(
        "row_id", "site", "employee_name", "position",
        *[F.coalesce(c, zero).alias(c)
          for c in ("base_salary", "calculated_pay", "adjustment", "vacation_pay")],
        "gross", F.coalesce(card, zero).alias("card"),
        F.coalesce(pct(card, "gross", 1), F.lit(0).cast("decimal(18,1)")).alias("card_pct"),
        "division", "department")


def payroll_by_month(payroll: DataFrame, *, year: int = REPORT_YEAR, month: int = REPORT_MONTH,
                     divisions: Sequence[str] = (), departments: Sequence[str] = ()) -> DataFrame:
    """Register gross per site for each month 1..month of the year (not cumulative)."""
    rows = payroll.filter(period_filter(year, 1, month) & _in("division", divisions)
                          & _in("department", departments))
    return (rows.groupBy("site", "year", "month")
            .agg(F.coalesce(F.sum("gross"), F.lit(0)).cast(AMOUNT).alias("gross")))


def payroll_month_total(payroll: DataFrame, sites: DataFrame, *, year: int = REPORT_YEAR,
                        month: int = REPORT_MONTH) -> DataFrame:
    """Report-month register gross (1 place) for every site, 0 when it has none."""
    totals = (payroll.filter(period_filter(year, month, month))
              .groupBy("site").agg(F.sum("gross").alias("g")))
    return (sites.select("site").distinct().join(totals, "site", "left")
            .select("site", dec(F.coalesce("g", F.lit(0)), 1).alias("gross")))


def segment_payroll(payroll: DataFrame, segments: Sequence[R.Segment] = R.SEGMENTS, *,
                    where=None) -> DataFrame:
    """Gross per (site, year, month) for every segment at once, one column per segment.

    Segments overlap, so each is a conditional sum over the same rows: one scan, one shuffle.
    """
    rows = payroll if where is None else payroll.filter(where)
    aggs = []
    for s in segments:
        cond = _in("division", s.divisions) & _in("department", s.departments)
        aggs.append(F.coalesce(F.sum(F.when(cond, F.col("gross"))), F.lit(0))
                    .cast(AMOUNT).alias(s.name))
    return rows.groupBy("site", "year", "month").agg(*aggs)


def segment_income(ledger: DataFrame, segments: Sequence[R.Segment] = R.SEGMENTS, *,
                   where=None) -> DataFrame:
    """Ledger income per (site, year, month) for every segment, with its presence flag.

    ``present_<name>`` is true when the segment's income code (or, for the sales split, any
    code of the formula) has a ledger row.
    """
    formula_codes = [c for c, _ in R.NEW_CAR_TERMS]
    codes = sorted({s.income for s in segments if s.income not in ("new_car", "used_car")}
                   | set(formula_codes))
    rows = ledger.filter(F.col("code").isin(codes))
    if where is not None:
        rows = rows.filter(where)

    def actual(code: str):
        return F.coalesce(F.sum(F.when(F.col("code") == code, F.col("actual"))), F.lit(0))

    def present(code_list):
        return F.count_if(F.col("code").isin(list(code_list))) > 0

    aggs = [actual(c).alias(f"a_{c}") for c in codes]
    aggs += [present([c]).alias(f"h_{c}") for c in codes]
    aggs.append(present(formula_codes).alias("h_formula"))
    wide = rows.groupBy("site", "year", "month").agg(*aggs)
    new_car = None
    for code, weight in R.NEW_CAR_TERMS:
        term = F.col(f"a_{code}") * F.lit(weight)
        new_car = term if new_car is None else new_car + term
    cols = []
    for s in segments:
        if s.income == "new_car":
            income, has = new_car, F.col("h_formula")
        elif s.income == "used_car":
            income, has = F.col(f"a_{R.SALES_INCOME}") - new_car, F.col("h_formula")
        else:
            income, has = F.col(f"a_{s.income}"), F.col(f"h_{s.income}")
        cols += [income.cast(AMOUNT).alias(f"income_{s.name}"), has.alias(f"present_{s.name}")]
    return wide.select("site", "year", "month", *cols)


def _segments_long(wide: DataFrame, segments: Sequence[R.Segment], value_prefix: str,
                   extra_prefix: str | None = None) -> DataFrame:
    fields = []
    for s in segments:
        parts = [F.lit(s.name).alias("segment"), F.col(f"{value_prefix}{s.name}").alias("value")]
        if extra_prefix:
            parts.append(F.col(f"{extra_prefix}{s.name}").alias("extra"))
        fields.append(F.struct(*parts))
    return wide.select("site", "year", "month", F.explode(F.array(*fields)).alias("s"))


def payroll_to_income_series(ledger: DataFrame, payroll: DataFrame, *, year: int = REPORT_YEAR,
                             month: int = REPORT_MONTH,
                             segments: Sequence[R.Segment] = R.SEGMENTS) -> DataFrame:
    """Payroll as a percentage of ledger income for each segment, per site and month.

    A row exists where the ledger has the segment's income line. Both sides are reduced to one
    row per (site, year, month) before they meet, so the join is between two small aggregates.
    """
    where = period_filter(year, 1, month)
    income = _segments_long(segment_income(ledger, segments, where=where), segments,
                            "income_", "present_").filter("s.extra")
    pay = _segments_long(segment_payroll(payroll, segments, where=where), segments, "")
    joined = (income.select("site", "year", "month", F.col("s.segment").alias("segment"),
                            F.col("s.value").alias("income"))
              .join(pay.select("site", "year", "month", F.col("s.segment").alias("segment"),
                               F.col("s.value").alias("payroll")),
                    ["site", "year", "month", "segment"], "left"))
    pay_col = F.coalesce("payroll", F.lit(0)).cast(AMOUNT)
    return joined.select("site", "segment", "month", "income", pay_col.alias("payroll"),
                         pct(pay_col, "income", 2).alias("pct"))


def payroll_to_income_month(ledger: DataFrame, payroll: DataFrame, sites: DataFrame, *,
                            year: int = REPORT_YEAR, month: int = REPORT_MONTH,
                            segments: Sequence[R.Segment] = R.SEGMENTS) -> DataFrame:
    """Report-month payroll-to-income for every (site, segment), 0 where amounts are missing."""
    where = period_filter(year, month, month)
    income = _segments_long(segment_income(ledger, segments, where=where), segments, "income_")
    pay = _segments_long(segment_payroll(payroll, segments, where=where), segments, "")
    names = F.array(*[F.lit(s.name) for s in segments])
    grid = sites.select("site").distinct().select("site", F.explode(names).alias("segment"))
    out = (grid
           .join(income.select("site", F.col("s.segment").alias("segment"),
                               F.col("s.value").alias("income")), ["site", "segment"], "left")
           .join(pay.select("site", F.col("s.segment").alias("segment"),
                            F.col("s.value").alias("payroll")), ["site", "segment"], "left"))
    inc = F.coalesce("income", F.lit(0)).cast(AMOUNT)
    pay_col = F.coalesce("payroll", F.lit(0)).cast(AMOUNT)
    million = F.lit(1_000_000).cast("decimal(7,0)")
    return out.select("site", "segment", dec(inc / million, 3).alias("income_mln"),
                      dec(pay_col / million, 3).alias("payroll_mln"),
                      pct(pay_col, inc, 2).alias("pct"))


def headcount(payroll: DataFrame) -> DataFrame:
    """People per site and month (one kept job each), by division, plus the id-based count.

    The rows are flagged once (see ``flag_primary_ids``) and every count is one aggregation
    over them with a map-side partial step.
    """
    flagged = flag_primary_ids(payroll, keep=("division",))
    primary = F.col("is_primary")
    service = F.col("division") == "ТЦ"
    return flagged.groupBy("site", "year", "month").agg(
        F.count_if(primary).alias("total"),
        F.count_if(primary & (F.col("division") == "АЦ")).alias("admin"),
        F.count_if(primary & (F.col("division") == "АС")).alias("sales"),
        F.count_if(primary & service).alias("service"),
        F.count_if((F.col("id_flag") == 1) & service).alias("by_id_service"),
    ).filter(F.col("total") > 0)


# Columns of the service headcount breakdown, in order.
HEADCOUNT_COLUMNS = ("service", "mechanical", "body", "accessories", "mechanical_productive",
                     "body_productive", "other")


def headcount_breakdown(payroll: DataFrame) -> DataFrame:
    """Seven service headcounts per site and month; ``other`` is a residual and may be < 0."""
    kept = primary_jobs(payroll)
    dep = R.SERVICE_HEADCOUNT_DEPARTMENTS
    counts = kept.groupBy("site", "year", "month").agg(
        F.count_if(F.col("division") == "ТЦ").alias("service"),
        *[F.count_if(F.col("department").isin(list(v))).alias(k) for k, v in dep.items()])
    other = F.col("service") - F.col("mechanical") - F.col("body") - F.col("accessories")
    return counts.select("site", "year", "month", "service", *dep, other.alias("other"))


def staff_turnover(payroll: DataFrame) -> DataFrame:
    """People who joined and left each site month by month, against the calendar month before.

    Every kept job is counted in its own month and as "there before" in the next one, so people
    meet by name and no month is joined with another. Without a month before, all three are NULL.
    """
    at = F.col("year") * 12 + F.col("month") - 1
    seen = F.explode(F.array(F.struct(at.alias("at"), F.lit(1).alias("here"), F.lit(0).alias("before")),
                             F.struct((at + 1).alias("at"), F.lit(0).alias("here"),
                                      F.lit(1).alias("before")))).alias("seen")
    people = (primary_jobs(payroll).select("site", "employee_name", seen)
              .select("site", "employee_name", "seen.*")
              .groupBy("site", "at", "employee_name")
              .agg(F.max("here").alias("here"), F.max("before").alias("before")))
    months = people.groupBy("site", "at").agg(
        F.sum("here").alias("staff"), F.sum("before").alias("was"),
        F.count_if(F.col("here") > F.col("before")).alias("joined"),
        F.count_if(F.col("here") < F.col("before")).alias("left"))
    known = F.col("was") > 0
    return months.filter("staff > 0").select(
        "site", F.floor(F.col("at") / 12).cast("int").alias("year"),
        (F.col("at") % 12 + 1).cast("int").alias("month"), "staff",
        F.when(known, F.col("joined")).alias("joiners"), F.when(known, F.col("left")).alias("leavers"),
        pct("left", "was", 1).alias("turnover_pct"))


def like_for_like_pay(payroll: DataFrame, *, year: int = REPORT_YEAR,
                      month: int = REPORT_MONTH) -> DataFrame:
    """Pay growth of the people whom a site employs in the same month of both years.

    People without gross pay in one of the two don't count.
    """
    kept = primary_jobs(payroll.filter(period_filter([year - 1, year], 1, month)))
    both = kept.groupBy("site", "month", "employee_name").agg(
        F.max(F.when(F.col("year") == year - 1, F.col("gross"))).alias("then"),
        F.max(F.when(F.col("year") == year, F.col("gross"))).alias("now"))
    sums = both.filter("then IS NOT NULL AND now IS NOT NULL").groupBy("site", "month").agg(
        F.count("*").alias("people"), F.sum("then").cast(AMOUNT).alias("prior_gross"),
        F.sum("now").cast(AMOUNT).alias("gross"))
    return sums.withColumn("growth_pct", pct(F.col("gross") - F.col("prior_gross"), "prior_gross", 1))


def approx_headcount(payroll: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct people (exact names) per site and month, with the exact row count.

    HyperLogLog++ sketches merge across partitions, so the estimate costs one partial
    aggregation and no per-name shuffle however large a site is.
    """
    return payroll.groupBy("site", "year", "month").agg(
        F.approx_count_distinct("employee_name", rsd).cast("bigint").alias("people_estimate"),
        F.count(F.lit(1)).alias("rows"))


def gross_percentiles(payroll: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of gross per site, month and department.

    Quantile sketches combine map-side; ``accuracy`` 10000 bounds the rank error at 0.01 %.
    """
    rows = payroll.filter(F.col("gross").isNotNull())
    out = rows.groupBy("site", "year", "month", "department").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("gross", [0.5, 0.9], accuracy).alias("q"))
    return out.select("site", "year", "month", "department", "n",
                      F.col("q")[0].cast(AMOUNT).alias("p50"),
                      F.col("q")[1].cast(AMOUNT).alias("p90"))


def org_units(payroll: DataFrame) -> DataFrame:
    """Organisational units per site: first and last period, rows and distinct people."""
    period = F.col("year") * 100 + F.col("month")
    return payroll.groupBy("site", "division", "department").agg(
        F.min(period).cast("int").alias("first_period"),
        F.max(period).cast("int").alias("last_period"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("employee_name").alias("people"))


def payroll_mapping_audit(extract: DataFrame, entities: DataFrame, sites: DataFrame) -> DataFrame:
    """Payroll entities without a site, and sites with no entity that has payroll rows."""
    per_entity = extract.groupBy("entity").agg(F.count(F.lit(1)).alias("rows"))
    mapped = entities.select("entity", "site")
    unmapped = (per_entity.join(mapped, "entity", "left_anti")
                .select(F.lit("unmapped_entity").alias("kind"), F.col("entity").alias("name"),
                        "rows"))
    with_pay = mapped.join(per_entity.select("entity"), "entity", "left_semi").select("site")
    silent = (sites.select("site").distinct().join(with_pay, "site", "left_anti")
              .select(F.lit("site_without_payroll").alias("kind"), F.col("site").alias("name"),
                      F.lit(0).cast("bigint").alias("rows")))
    return unmapped.unionByName(silent)


def payroll_whole_units(extract: DataFrame) -> DataFrame:
    """Every amount rounded half-even to whole units (2.5 -> 2, 3.5 -> 4); NULL stays NULL."""
    return extract.select(
        "row_id",
        *[F.bround(F.col(c).try_cast("decimal(38,18)"), 0).try_cast("decimal(18,0)").alias(c)
          for c in R.PAYROLL_AMOUNTS],
        "entity", "year", "month")


def employment_spells(payroll: DataFrame) -> DataFrame:
    """Each unbroken stay of a person at a site, one row per stay.

    A stay is a run of kept jobs over successive periods of the site. A month in which the site has no
    payroll at all breaks none. ``start_seen`` is false where the stay begins with the site's first
    period, since it may have begun earlier; ``ended`` says whether the site has a later period. A person
    has at most one row per month, so the windows by person stay short.
    """
    kept = primary_jobs(payroll).withColumn("period", F.col("year") * 100 + F.col("month"))
    by_site = Window.partitionBy("site")
    periods = kept.select("site", "period").distinct().select(
        "site", "period", F.row_number().over(by_site.orderBy("period")).alias("number"),
        F.count("*").over(by_site).alias("last_number"))
    by_person = Window.partitionBy("site", "employee_name").orderBy("number")
    follows = F.lag("number").over(by_person) == F.col("number") - 1
    moved = follows & ~F.lag("department").over(by_person).eqNullSafe(F.col("department"))
    rows = kept.join(periods, ["site", "period"]).withColumns({
        "stay": F.col("number") - F.row_number().over(by_person),
        "moved": F.coalesce(moved, F.lit(False))})
    spells = rows.groupBy("site", "employee_name", "stay").agg(
        F.min("number").alias("first_number"), F.max("number").alias("number"),
        F.max("last_number").alias("last_number"), F.count("*").alias("months"),
        F.count_if("moved").alias("department_changes"),
        F.min(F.struct("period", "gross")).alias("first"), F.max(F.struct("period", "gross")).alias("last"))
    return spells.select(
        "site", "employee_name", F.col("first.period").cast("int").alias("first_period"),
        F.col("last.period").cast("int").alias("last_period"), "months",
        (F.col("first_number") > 1).alias("start_seen"), (F.col("number") < F.col("last_number")).alias("ended"),
        "department_changes", F.col("first.gross").cast(AMOUNT).alias("first_gross"),
        F.col("last.gross").cast(AMOUNT).alias("last_gross"))


def payroll_quality_report(extract: DataFrame, entities: DataFrame) -> DataFrame:
    """Data problems per entity and month, counted before cleaning.

    Identical rows (every column but ``row_id``) are grouped first; every other count is a
    function of the row's values, so it is weighted by the group size. The report then needs
    one aggregation over distinct rows and one over their counts.
    """
    value_cols = [c for c in extract.columns if c != "row_id"]
    groups = extract.groupBy(*value_cols).agg(F.count(F.lit(1)).alias("n"))
    known = list(R.DEPARTMENTS)
    expected = F.create_map(*[x for k, v in R.DEPARTMENT_DIVISION.items()
                              for x in (F.lit(k), F.lit(v))])
    dept_known = F.col("department").isin(known)
    n = F.col("n")

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(0)).cast("bigint")

    report = groups.groupBy("entity", "year", "month").agg(
        F.sum(n).cast("bigint").alias("rows"),
        F.sum(n - 1).cast("bigint").alias("repeated_rows"),
        weighted(F.col("gross").isNull()).alias("null_gross"),
        weighted(F.col("gross") < 0).alias("negative_gross"),
        weighted(F.col("position").isNull()).alias("null_position"),
        weighted(F.col("department").isNull() | ~dept_known).alias("unknown_department"),
        weighted(dept_known & ~F.col("division").eqNullSafe(
            F.element_at(expected, F.col("department")))).alias("division_mismatch"))
    mapped = entities.select("entity").distinct().withColumn("mapped", F.lit(True))
    return (report.join(mapped, "entity", "left")
            .withColumn("mapped", F.coalesce("mapped", F.lit(False))))


def payroll_ledger_reconciliation(ledger: DataFrame, payroll: DataFrame,
                                  wages_code: str = R.WAGES) -> DataFrame:
    """Register gross against the ledger wage line per site and month, over all periods."""
    reg = (payroll.groupBy("site", "year", "month")
           .agg(F.coalesce(F.sum("gross"), F.lit(0)).cast(AMOUNT).alias("register_gross")))
    led = (ledger.filter(F.col("code") == wages_code)
           .select("site", "year", "month", F.col("actual").alias("ledger_wages")))
    both = reg.join(led, ["site", "year", "month"], "full_outer")
    g = F.coalesce("register_gross", F.lit(0)).cast(AMOUNT)
    w = F.coalesce("ledger_wages", F.lit(0)).cast(AMOUNT)
    diff = (g - w).cast(AMOUNT)
    return both.select("site", "year", "month", g.alias("register_gross"),
                       w.alias("ledger_wages"), diff.alias("difference"),
                       pct(diff, w, 2).alias("diff_pct"))


# Reference SQL (DuckDB dialect) over the raw tables for the payroll analyses, for the standing
# report period. ``P`` is the payroll table and ``L`` the clean ledger.

_P = f"P AS ({PAYROLL_SQL})"
_L = f"L AS ({CLEAN_LEDGER_SQL})"
_Y, _M = REPORT_YEAR, REPORT_MONTH
_CARD = ("CAST(CAST(card_salary AS DECIMAL(18,4)) + CAST(card_bonus AS DECIMAL(18,4)) "
         "AS DECIMAL(18,4))")

CARD_SHARE_SQL = f"""
SELECT row_id, {_CARD} AS card, {Q.pct(_CARD, 'CAST(gross AS DECIMAL(18,4))', 1)} AS card_pct
FROM payroll_extract
"""

HIGH_EARNERS_SQL = f"""
WITH {_P}
SELECT row_id, site, employee_name, position,
       {', '.join(f"{Q.amount(f'coalesce({c}, 0)')} AS {c}"
                  for c in ('base_salary', 'calculated_pay', 'adjustment', 'vacation_pay'))},
       gross, {Q.amount(f'coalesce({_CARD}, 0)')} AS card,
       CAST(coalesce({Q.pct(_CARD, 'gross', 1)}, 0) AS DECIMAL(18,1)) AS card_pct,
       division, department
FROM P WHERE year = {_Y} AND month = {_M} AND gross >= {R.SALARY_LIMIT}
"""

PAYROLL_BY_MONTH_SQL = f"""
WITH {_P}
SELECT site, year, month, {Q.amount('coalesce(sum(gross), 0)')} AS gross
FROM P WHERE year = {_Y} AND month BETWEEN 1 AND {_M}
GROUP BY site, year, month
"""

PAYROLL_MONTH_TOTAL_SQL = f"""
WITH {_P},
g AS (SELECT site, sum(gross) AS g FROM P WHERE year = {_Y} AND month = {_M} GROUP BY site)
SELECT d.site, {Q.dec('coalesce(g.g, 0)', 1)} AS gross
FROM (SELECT DISTINCT site FROM dealer_sites) d LEFT JOIN g ON g.site = d.site
"""


def _list_sql(values) -> str:
    return "CAST([" + ", ".join(Q.lit(v) for v in values) + "] AS VARCHAR[])"


_SEGMENTS = ",\n    ".join(
    f"({Q.lit(s.name)}, {Q.lit(s.income)}, {_list_sql(s.divisions)}, {_list_sql(s.departments)})"
    for s in R.SEGMENTS)
_NEW_CAR = " + ".join(f"({w}) * {Q.pick(c)}" for c, w in R.NEW_CAR_TERMS)


def _segment_sql(period: str) -> str:
    return f"""
seg(segment, income_key, divs, deps) AS (VALUES
    {_SEGMENTS}),
pay AS (
  SELECT p.site, p.month, s.segment, sum(p.gross) AS payroll
  FROM P p JOIN seg s
    ON (len(s.divs) = 0 OR list_contains(s.divs, p.division))
   AND (len(s.deps) = 0 OR list_contains(s.deps, p.department))
  WHERE {period}
  GROUP BY p.site, p.month, s.segment),
l2 AS (SELECT site, month, code, actual FROM L WHERE {period}),
sales AS (
  SELECT site, month, {Q.pick('220')} AS sales_income, {_NEW_CAR} AS new_car
  FROM l2 WHERE code IN {Q.in_list(c for c, _ in R.NEW_CAR_TERMS)} GROUP BY site, month),
inc AS (
  SELECT site, month, code AS income_key, actual AS income FROM l2
  UNION ALL SELECT site, month, 'new_car', new_car FROM sales
  UNION ALL SELECT site, month, 'used_car', sales_income - new_car FROM sales)"""


PAYROLL_TO_INCOME_SERIES_SQL = f"""
WITH {_P}, {_L}, {_segment_sql(f"year = {_Y} AND month BETWEEN 1 AND {_M}")}
SELECT i.site, s.segment, i.month, {Q.amount('i.income')} AS income,
       {Q.amount('coalesce(p.payroll, 0)')} AS payroll,
       {Q.pct('coalesce(p.payroll, 0)', 'i.income', 2)} AS pct
FROM inc i JOIN seg s ON s.income_key = i.income_key
LEFT JOIN pay p ON p.site = i.site AND p.month = i.month AND p.segment = s.segment
"""

PAYROLL_TO_INCOME_MONTH_SQL = f"""
WITH {_P}, {_L}, {_segment_sql(f"year = {_Y} AND month = {_M}")}
SELECT g.site, g.segment, {Q.mln('coalesce(i.income, 0)', 3)} AS income_mln,
       {Q.mln('coalesce(p.payroll, 0)', 3)} AS payroll_mln,
       {Q.pct('coalesce(p.payroll, 0)', 'coalesce(i.income, 0)', 2)} AS pct
FROM (SELECT DISTINCT L.site, seg.segment, seg.income_key FROM L CROSS JOIN seg) g
LEFT JOIN inc i ON i.site = g.site AND i.income_key = g.income_key
LEFT JOIN pay p ON p.site = g.site AND p.segment = g.segment
"""

_KEPT = f"K AS ({PRIMARY_JOBS_SQL})"
_NS = f"NS AS ({NO_SUPPLEMENTS_SQL})"

HEADCOUNT_SQL = f"""
WITH {_KEPT}, {_NS},
byid AS (
  SELECT site, year, month, count(*) AS n FROM NS p
  WHERE division = 'ТЦ' AND EXISTS (SELECT 1 FROM K WHERE K.site = p.site AND K.year = p.year
                                    AND K.month = p.month AND K.employee_id = p.employee_id)
  GROUP BY site, year, month),
c AS (
  SELECT site, year, month, count(*) AS total,
         count(*) FILTER (WHERE division = 'АЦ') AS admin,
         count(*) FILTER (WHERE division = 'АС') AS sales,
         count(*) FILTER (WHERE division = 'ТЦ') AS service
  FROM K GROUP BY site, year, month)
SELECT c.site, c.year, c.month, c.total, c.admin, c.sales, c.service,
       CAST(coalesce(b.n, 0) AS BIGINT) AS by_id_service
FROM c LEFT JOIN byid b ON b.site = c.site AND b.year = c.year AND b.month = c.month
"""

_HEADS = ",\n         ".join(
    f"count(*) FILTER (WHERE department IN {Q.in_list(v)}) AS {k}"
    for k, v in R.SERVICE_HEADCOUNT_DEPARTMENTS.items())

HEADCOUNT_BREAKDOWN_SQL = f"""
WITH {_KEPT},
c AS (
  SELECT site, year, month, count(*) FILTER (WHERE division = 'ТЦ') AS service,
         {_HEADS}
  FROM K GROUP BY site, year, month)
SELECT site, year, month, service, mechanical, body, accessories, mechanical_productive,
       body_productive, service - mechanical - body - accessories AS other
FROM c
"""

ORG_UNITS_SQL = f"""
WITH {_P}
SELECT site, division, department, CAST(min(year * 100 + month) AS INTEGER) AS first_period,
       CAST(max(year * 100 + month) AS INTEGER) AS last_period, count(*) AS rows,
       count(DISTINCT employee_name) AS people
FROM P GROUP BY site, division, department
"""

PAYROLL_MAPPING_AUDIT_SQL = """
SELECT 'unmapped_entity' AS kind, entity AS name, count(*) AS rows
FROM payroll_extract WHERE entity NOT IN (SELECT entity FROM site_entities)
GROUP BY entity
UNION ALL
SELECT 'site_without_payroll', site, CAST(0 AS BIGINT)
FROM (SELECT DISTINCT site FROM dealer_sites) d
WHERE site NOT IN (SELECT e.site FROM site_entities e
                   WHERE e.entity IN (SELECT entity FROM payroll_extract))
"""

EMPLOYMENT_SPELLS_SQL = f"""
WITH k AS (SELECT *, year * 100 + month AS period FROM ({PRIMARY_JOBS_SQL}) j),
p AS (SELECT site, period, row_number() OVER (PARTITION BY site ORDER BY period) AS n,
             count(*) OVER (PARTITION BY site) AS n_last FROM (SELECT DISTINCT site, period FROM k) d),
r AS (SELECT k.*, p.n, p.n_last, p.n - row_number() OVER (PARTITION BY k.site, k.employee_name ORDER BY p.n) AS stay
      FROM k JOIN p ON p.site = k.site AND p.period = k.period),
c AS (SELECT *, lag(department) OVER w IS DISTINCT FROM department AND row_number() OVER w > 1 AS moved
      FROM r WINDOW w AS (PARTITION BY site, employee_name, stay ORDER BY n))
SELECT site, employee_name, CAST(min(period) AS INTEGER) AS first_period, CAST(max(period) AS INTEGER) AS last_period,
       count(*) AS months, min(n) > 1 AS start_seen, max(n) < max(n_last) AS ended,
       count(*) FILTER (WHERE moved) AS department_changes,
       {Q.amount('(list(gross ORDER BY n))[1]')} AS first_gross, {Q.amount('(list(gross ORDER BY n))[-1]')} AS last_gross
FROM c GROUP BY site, employee_name, stay
"""

PAYROLL_WHOLE_UNITS_SQL = f"""
SELECT row_id,
       {', '.join(f"CAST(round_even({c}, 0) AS DECIMAL(18,0)) AS {c}"
                  for c in R.PAYROLL_AMOUNTS)},
       entity, year, month
FROM payroll_extract
"""

_EXPECTED_DIVISION = "CASE department " + " ".join(
    f"WHEN {Q.lit(d)} THEN {Q.lit(v)}" for d, v in R.DEPARTMENT_DIVISION.items()) + " END"

_EXTRACT_VALUES = ", ".join(R.PAYROLL_CELLS + ("source", "entity", "month", "year"))

PAYROLL_QUALITY_REPORT_SQL = f"""
WITH g AS (SELECT {_EXTRACT_VALUES}, count(*) AS n FROM payroll_extract
           GROUP BY {_EXTRACT_VALUES})
SELECT entity, year, month, CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(n - 1) AS BIGINT) AS repeated_rows,
       CAST(coalesce(sum(n) FILTER (WHERE gross IS NULL), 0) AS BIGINT) AS null_gross,
       CAST(coalesce(sum(n) FILTER (WHERE gross < 0), 0) AS BIGINT) AS negative_gross,
       CAST(coalesce(sum(n) FILTER (WHERE position IS NULL), 0) AS BIGINT) AS null_position,
       CAST(coalesce(sum(n) FILTER (WHERE department IS NULL
                                   OR department NOT IN {Q.in_list(R.DEPARTMENTS)}), 0) AS BIGINT)
         AS unknown_department,
       CAST(coalesce(sum(n) FILTER (WHERE department IN {Q.in_list(R.DEPARTMENTS)}
                                   AND division IS DISTINCT FROM {_EXPECTED_DIVISION}), 0)
            AS BIGINT) AS division_mismatch,
       entity IN (SELECT entity FROM site_entities) AS mapped
FROM g GROUP BY entity, year, month
"""

PAYROLL_LEDGER_RECONCILIATION_SQL = f"""
WITH {_P}, {_L},
r AS (SELECT site, year, month, coalesce(sum(gross), 0) AS g FROM P GROUP BY site, year, month),
w AS (SELECT site, year, month, actual FROM L WHERE code = {Q.lit(R.WAGES)}),
j AS (SELECT coalesce(r.site, w.site) AS site, coalesce(r.year, w.year) AS year,
             coalesce(r.month, w.month) AS month, {Q.amount('coalesce(r.g, 0)')} AS register_gross,
             {Q.amount('coalesce(w.actual, 0)')} AS ledger_wages
      FROM r FULL JOIN w ON w.site = r.site AND w.year = r.year AND w.month = r.month)
SELECT site, year, month, register_gross, ledger_wages,
       {Q.amount('register_gross - ledger_wages')} AS difference,
       {Q.pct('register_gross - ledger_wages', 'ledger_wages', 2)} AS diff_pct
FROM j
"""

STAFF_TURNOVER_SQL = f"""
WITH {_KEPT},
e AS (SELECT site, year * 12 + month - 1 AS mon, employee_name FROM K),
s AS (SELECT site, mon, count(*) AS staff FROM e GROUP BY site, mon),
j AS (SELECT a.site, a.mon, count(*) FILTER (WHERE b.mon IS NULL) AS joined
      FROM e a LEFT JOIN e b ON b.site = a.site AND b.mon = a.mon - 1
                            AND b.employee_name = a.employee_name
      GROUP BY a.site, a.mon)
SELECT s.site, CAST(s.mon // 12 AS INTEGER) AS year, CAST(s.mon % 12 + 1 AS INTEGER) AS month,
       s.staff, CASE WHEN p.staff IS NOT NULL THEN j.joined END AS joiners,
       p.staff + j.joined - s.staff AS leavers,
       {Q.pct('p.staff + j.joined - s.staff', 'p.staff', 1)} AS turnover_pct
FROM s JOIN j ON j.site = s.site AND j.mon = s.mon
LEFT JOIN s p ON p.site = s.site AND p.mon = s.mon - 1
"""

LIKE_FOR_LIKE_PAY_SQL = f"""
WITH {_KEPT},
g AS (SELECT a.site, a.month, count(*) AS people, sum(b.gross) AS prior_gross, sum(a.gross) AS gross
      FROM K a JOIN K b ON b.site = a.site AND b.month = a.month AND b.year = a.year - 1
                       AND b.employee_name = a.employee_name
      WHERE a.year = {_Y} AND a.month BETWEEN 1 AND {_M}
        AND a.gross IS NOT NULL AND b.gross IS NOT NULL
      GROUP BY a.site, a.month)
SELECT site, month, people, {Q.amount('prior_gross')} AS prior_gross, {Q.amount('gross')} AS gross,
       {Q.pct('gross - prior_gross', 'prior_gross', 1)} AS growth_pct
FROM g
"""
