"""Ledger analyses: scorecards, breakdowns, wage ratios, cost structure and trends.

Every function takes the clean ledger (``operators.ledger.build_ledger``) and the report period,
and returns one table keyed by site. Amounts are actuals unless stated; "millions" means divided
by 1,000,000 and rounded half-even. Ratios use unrounded amounts and are NULL on a zero divisor.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import REPORT_MONTH, REPORT_YEAR
from ledgerline import rules as R
from ledgerline.functions import sql_text as Q
from ledgerline.functions.numeric import AMOUNT, dec, pct, per_unit_scaled, scaled, sum_or_zero
from ledgerline.functions.text import trend_arrow
from ledgerline.operators.ledger import CLEAN_LEDGER_SQL
from ledgerline.operators.series import (codes_side_by_side, codes_side_by_side_plan_actual,
                                         period_filter, weighted_sum, with_prior_year,
                                         year_to_date)


def scorecard_amounts(ledger: DataFrame, *, year: int = REPORT_YEAR, month: int = REPORT_MONTH,
                      code: str = R.INCOME) -> DataFrame:
    """Unscaled scorecard amounts: month rows for months present in both years, plus a total.

    Columns: site, year, month, is_total, prior_actual, plan, actual, prior_ytd, actual_ytd.
    After the code and period filter a site has at most two rows per month, so the rows are
    partitioned by site once; the monthly sums, the running sums and the total row then come
    from one window pass without a further shuffle.
    """
    rows = (ledger.filter((F.col("code") == code) & period_filter([year - 1, year], 1, month))
            .repartition("site"))
    cur = F.col("year") == year
    prev = F.col("year") == year - 1
    kept = (rows.groupBy("site", "month")
            .agg(F.sum(F.when(prev, F.col("actual"))).alias("prior_actual"),
                 F.sum(F.when(cur, F.col("plan"))).alias("plan"),
                 F.sum(F.when(cur, F.col("actual"))).alias("actual"),
                 F.count_if(cur).alias("n_cur"), F.count_if(prev).alias("n_prev"))
            .filter((F.col("n_cur") > 0) & (F.col("n_prev") > 0)))
    whole = Window.partitionBy("site")
    x = kept.select(
        "site", "month", "prior_actual", "plan", "actual",
        year_to_date("prior_actual", ["site"]).alias("prior_ytd"),
        year_to_date("actual", ["site"]).alias("actual_ytd"),
        F.sum("prior_actual").over(whole).alias("t_prior"),
        F.sum("plan").over(whole).alias("t_plan"),
        F.sum("actual").over(whole).alias("t_actual"),
        F.max("month").over(whole).alias("last_month"))
    month_row = F.struct(F.col("month"), F.lit(False).alias("is_total"), "prior_actual", "plan",
                         "actual", F.col("prior_ytd").cast(AMOUNT).alias("prior_ytd"),
                         F.col("actual_ytd").cast(AMOUNT).alias("actual_ytd"))
    total_row = F.struct(F.lit(None).cast("int").alias("month"), F.lit(True).alias("is_total"),
                         F.col("t_prior").alias("prior_actual"), F.col("t_plan").alias("plan"),
                         F.col("t_actual").alias("actual"),
                         F.lit(None).cast(AMOUNT).alias("prior_ytd"),
                         F.lit(None).cast(AMOUNT).alias("actual_ytd"))
    both = F.when(F.col("month") == F.col("last_month"), F.array(month_row, total_row)) \
        .otherwise(F.array(month_row))
    return (x.select("site", F.lit(year).alias("year"), F.explode(both).alias("r"))
            .select("site", "year", "r.*"))


def scorecard_table(ledger: DataFrame, *, year: int = REPORT_YEAR, month: int = REPORT_MONTH,
                    code: str = R.INCOME) -> DataFrame:
    """The income scorecard with the unscaled actual kept as ``actual_amount``."""
    a = scorecard_amounts(ledger, year=year, month=month, code=code)
    attainment = pct("actual", "plan", 1)
    return a.select(
        "site", "year", "month", "is_total",
        scaled("prior_actual", 3).alias("prior_actual"), scaled("plan", 3).alias("plan"),
        scaled("actual", 3).alias("actual"), attainment.alias("attainment_pct"),
        pct("actual", "prior_actual", 1).alias("yoy_pct"),
        scaled("prior_ytd", 3).alias("prior_ytd"), scaled("actual_ytd", 3).alias("actual_ytd"),
        pct("actual_ytd", "prior_ytd", 1).alias("ytd_yoy_pct"),
        trend_arrow(attainment).alias("trend"), F.col("actual").alias("actual_amount"))


def income_scorecard(ledger: DataFrame, *, year: int = REPORT_YEAR, month: int = REPORT_MONTH,
                     code: str = R.INCOME) -> DataFrame:
    """Income scorecard per site: prior-year actual, plan, actual, attainment, year-over-year and
    running totals by month (months present in both years), with a total row per site.

    Amounts in millions to 3 places; percentages to 1 place; ``trend`` is the attainment arrow.
    """
    return scorecard_table(ledger, year=year, month=month, code=code).drop("actual_amount")


def breakdown(ledger: DataFrame, parts: Mapping[str, str], *, year: int = REPORT_YEAR,
              month: int = REPORT_MONTH, digits: int | None = 2) -> DataFrame:
    """A total ledger line with its parts, one row per (site, month) of months 1..month.

    A row appears when any of the codes exists; a missing code is 0. ``digits`` None leaves the
    amounts unscaled. Totals are ledger lines of their own and are never derived from parts.
    """
    wide = codes_side_by_side(ledger, parts, keys=("site", "month"),
                              where=period_filter(year, 1, month))
    cols = [scaled(n, digits).alias(n) if digits is not None else F.col(n) for n in parts]
    return wide.select("site", "month", *cols)


def income_breakdown(ledger: DataFrame, **period) -> DataFrame:
    """Monthly income 210 with sales 220 and service 260, in millions to 2 places."""
    return breakdown(ledger, R.INCOME_PARTS, **period)


def revenue_breakdown(ledger: DataFrame, **period) -> DataFrame:
    """Monthly revenue 60 with sales 70 and service 110, in millions to 2 places."""
    return breakdown(ledger, R.REVENUE_PARTS, **period)


def expense_breakdown(ledger: DataFrame, **period) -> DataFrame:
    """Monthly fixed costs 2580н with administration, sales and service parts, millions."""
    return breakdown(ledger, R.EXPENSE_PARTS, **period)


def book_profit_breakdown(ledger: DataFrame, **period) -> DataFrame:
    """Monthly balance-sheet profit 3120н with sales 3130н and service 3140н, millions."""
    return breakdown(ledger, R.BOOK_PROFIT_PARTS, **period)


def net_profit_breakdown(ledger: DataFrame, **period) -> DataFrame:
    """Monthly net profit 3290 with sales 3300 and service 3310, millions."""
    return breakdown(ledger, R.NET_PROFIT_PARTS, **period)


def margin_breakdown(ledger: DataFrame, **period) -> DataFrame:
    """Monthly operating margin ОМ with its five components, millions to 2 places."""
    return breakdown(ledger, R.MARGIN_PARTS, **period)


def unit_mix(ledger: DataFrame, **period) -> DataFrame:
    """Monthly vehicles sold 480 with retail, wholesale and used/demo units, unscaled."""
    return breakdown(ledger, R.UNIT_PARTS, digits=None, **period)


def income_vs_prior_and_plan(ledger: DataFrame, *, year: int = REPORT_YEAR,
                             month: int = REPORT_MONTH, code: str = R.INCOME) -> DataFrame:
    """Monthly income: prior-year actual, actual and plan side by side, millions to 2 places.

    A row appears when either year has the code; the absent side is NULL.
    """
    rows = ledger.filter((F.col("code") == code) & period_filter([year - 1, year], 1, month))
    cur = F.col("year") == year
    wide = rows.groupBy("site", "month").agg(
        F.max(F.when(F.col("year") == year - 1, F.col("actual"))).alias("prior_actual"),
        F.max(F.when(cur, F.col("actual"))).alias("actual"),
        F.max(F.when(cur, F.col("plan"))).alias("plan"))
    return wide.select("site", "month", *[scaled(c, 2).alias(c)
                                          for c in ("prior_actual", "actual", "plan")])


def _margin_units(ledger: DataFrame, year: int, month: int) -> DataFrame:
    parts = {**R.MARGIN_PARTS, "privileges": R.PRIVILEGES, "retail": R.NEW_UNIT_CODES[0],
             "wholesale": R.NEW_UNIT_CODES[1]}
    wide = codes_side_by_side(ledger, parts, keys=("site", "month"),
                              where=period_filter(year, 1, month))
    return wide.withColumn("new_units", (F.col("retail") + F.col("wholesale")).cast(AMOUNT))


def margin_per_unit(ledger: DataFrame, *, year: int = REPORT_YEAR,
                    month: int = REPORT_MONTH) -> DataFrame:
    """Monthly margin, its components and privileges (millions, 3 places), new vehicles sold
    (retail + wholesale, unscaled) and margin per new vehicle (NULL when none were sold)."""
    wide = _margin_units(ledger, year, month)
    money = list(R.MARGIN_PARTS) + ["privileges"]
    return wide.select("site", "month", *[scaled(c, 3).alias(c) for c in money], "new_units",
                       per_unit_scaled("margin", "new_units", 3).alias("margin_per_unit"))


def margin_per_unit_ytd(ledger: DataFrame, *, year: int = REPORT_YEAR,
                        month: int = REPORT_MONTH) -> DataFrame:
    """Year-to-date margin, new vehicles and margin per new vehicle, month by month.

    Running sums use unrounded amounts, so the ratio is a ratio of sums.
    """
    wide = _margin_units(ledger, year, month)
    ytd = wide.select("site", "month",
                      year_to_date("margin", ["site"]).alias("m"),
                      year_to_date("new_units", ["site"]).cast(AMOUNT).alias("u"))
    return ytd.select("site", "month", scaled("m", 3).alias("ytd_margin"),
                      F.col("u").alias("ytd_new_units"),
                      per_unit_scaled("m", "u", 3).alias("ytd_margin_per_unit"))


def payroll_share_compliance(ledger: DataFrame, *, year: int = REPORT_YEAR,
                             month: int = REPORT_MONTH, income_code: str = R.INCOME,
                             wages_code: str = R.WAGES) -> DataFrame:
    """Report-month ledger wages as a share of income, plan against actual, per site.

    ``gap`` subtracts the rounded shares; ``overrun`` is true when the actual share is higher.
    One row per site with any ledger line in the month.
    """
    rows = ledger.filter(period_filter(year, month, month))

    def pick(code: str, measure: str):
        return F.coalesce(F.sum(F.when(F.col("code") == code, F.col(measure))), F.lit(0))

    wide = rows.groupBy("site").agg(
        pick(income_code, "plan").alias("ip"), pick(income_code, "actual").alias("ia"),
        pick(wages_code, "plan").alias("wp"), pick(wages_code, "actual").alias("wa"))
    shares = wide.select("site", pct("wp", "ip", 2).alias("plan_share"),
                         pct("wa", "ia", 2).alias("actual_share"))
    gap = (F.col("actual_share") - F.col("plan_share")).cast("decimal(18,2)")
    return shares.select("site", "plan_share", "actual_share", gap.alias("gap"),
                         F.when(gap.isNotNull(), gap > 0).alias("overrun"))


def wage_ratio_plan_actual(ledger: DataFrame, *, year: int = REPORT_YEAR,
                           month: int = REPORT_MONTH,
                           scopes: Mapping[str, tuple[str, str]] = R.WAGE_SCOPES) -> DataFrame:
    """Ledger wages as a percentage of income, plan and actual, per scope and month.

    One row per (site, month, scope) where either code of the scope exists; gap subtracts the
    rounded percentages.
    """
    codes = sorted({c for pair in scopes.values() for c in pair})
    rows = ledger.filter(F.col("code").isin(codes) & period_filter(year, 1, month))
    aggs = [F.count_if(F.col("code") == c).alias(f"has_{c}") for c in codes]
    for c in codes:
        for m in ("plan", "actual"):
            aggs.append(F.coalesce(F.sum(F.when(F.col("code") == c, F.col(m))), F.lit(0))
                        .alias(f"{c}_{m}"))
    wide = rows.groupBy("site", "month").agg(*aggs)
    per_scope = F.explode(F.array(*[
        F.struct(F.lit(name).alias("scope"),
                 ((F.col(f"has_{w}") + F.col(f"has_{i}")) > 0).alias("present"),
                 pct(f"{w}_plan", f"{i}_plan", 2).alias("plan_pct"),
                 pct(f"{w}_actual", f"{i}_actual", 2).alias("actual_pct"))
        for name, (w, i) in scopes.items()]))
    out = wide.select("site", "month", per_scope.alias("s")).filter("s.present")
    return out.select("site", "month", "s.scope", "s.plan_pct", "s.actual_pct",
                      (F.col("s.actual_pct") - F.col("s.plan_pct")).cast("decimal(18,2)")
                      .alias("gap"))


def division_wage_share(ledger: DataFrame, *, year: int = REPORT_YEAR,
                        month: int = REPORT_MONTH) -> DataFrame:
    """Each division's ledger wages as a percentage of total income 210, by month."""
    parts = {"income": R.INCOME, **R.DIVISION_WAGES}
    wide = codes_side_by_side(ledger, parts, keys=("site", "month"),
                              where=period_filter(year, 1, month))
    return wide.select("site", "month",
                       *[pct(c, "income", 2).alias(c) for c in R.DIVISION_WAGES])


def income_and_wages(ledger: DataFrame, *, year: int = REPORT_YEAR,
                     month: int = REPORT_MONTH) -> DataFrame:
    """Monthly total income 210 beside ledger wages 2630, millions to 3 places."""
    wide = codes_side_by_side(ledger, {"income": R.INCOME, "wages": R.WAGES},
                              keys=("site", "month"), where=period_filter(year, 1, month))
    return wide.select("site", "month", scaled("income", 3).alias("income"),
                       scaled("wages", 3).alias("wages"))


def sales_income_wide(ledger: DataFrame, *, keys: Sequence[str] = ("site", "month"),
                      where=None) -> DataFrame:
    """Sales income 220 split into new-car and used-car income by the ledger formula."""
    columns = {code: code for code, _ in R.NEW_CAR_TERMS}
    wide = codes_side_by_side(ledger, columns, keys=keys, where=where)
    new_car = weighted_sum(R.NEW_CAR_TERMS)
    return wide.select(*keys, F.col("220").alias("sales_income"), new_car.alias("new_car"),
                       (F.col("220") - new_car).cast(AMOUNT).alias("used_car"))


def sales_income_split(ledger: DataFrame, *, year: int = REPORT_YEAR,
                       month: int = REPORT_MONTH) -> DataFrame:
    """Monthly new-car income = 220 + 1513 - БуДох - 1420 - 1514 and used-car = 220 - new-car."""
    return sales_income_wide(ledger, where=period_filter(year, 1, month))


def cumulative_vs_prior_year(ledger: DataFrame, *, year: int = REPORT_YEAR,
                             month: int = REPORT_MONTH,
                             codes: Sequence[str] = R.CUMULATIVE_CODES) -> DataFrame:
    """Monthly and running amounts (millions, 3 places) for this and last year."""
    rows = ledger.filter(F.col("code").isin(list(codes))
                         & period_filter([year - 1, year], 1, month))
    return rows.select("site", "code", "year", "month",
                       scaled("actual", 3).alias("actual_mln"),
                       scaled(year_to_date("actual", ["site", "code", "year"]), 3)
                       .alias("ytd_mln"))


def _category_name(code: str, prefix: str) -> str:
    return prefix + code.replace("н", "n")


def expense_structure(ledger: DataFrame, *, year: int = REPORT_YEAR,
                      month: int = REPORT_MONTH) -> DataFrame:
    """Monthly fixed costs total 2580н and its thirteen categories, millions to 3 places."""
    parts = {"total": R.FIXED_COSTS,
             **{_category_name(c, "c"): c for c in R.EXPENSE_CATEGORIES}}
    wide = codes_side_by_side(ledger, parts, keys=("site", "month"),
                              where=period_filter(year, 1, month))
    return wide.select("site", "month", *[scaled(c, 3).alias(c) for c in parts])


def expense_shares(ledger: DataFrame, *, year: int = REPORT_YEAR,
                   month: int = REPORT_MONTH) -> DataFrame:
    """Each cost category as a percentage of the reported fixed-costs total (not rescaled)."""
    parts = {"total": R.FIXED_COSTS,
             **{_category_name(c, "c"): c for c in R.EXPENSE_CATEGORIES}}
    wide = codes_side_by_side(ledger, parts, keys=("site", "month"),
                              where=period_filter(year, 1, month))
    return wide.select("site", "month",
                       *[pct(_category_name(c, "c"), "total", 2).alias(_category_name(c, "p"))
                         for c in R.EXPENSE_CATEGORIES])


def indicator_value(ledger: DataFrame, sites: DataFrame, *, code: str = R.INCOME,
                    year: int = REPORT_YEAR, month: int = REPORT_MONTH) -> DataFrame:
    """Plan and actual of one code in the report month for every site (1 place), 0 if absent."""
    vals = ledger.filter((F.col("code") == code) & period_filter(year, month, month))
    return (sites.join(vals.select("site", "plan", "actual"), "site", "left")
            .select("site", F.lit(code).alias("code"),
                    dec(F.coalesce("plan", F.lit(0)), 1).alias("plan"),
                    dec(F.coalesce("actual", F.lit(0)), 1).alias("actual")))


def indicator_series(ledger: DataFrame, *, code: str = R.INCOME, year: int = REPORT_YEAR,
                     month: int = REPORT_MONTH) -> DataFrame:
    """Monthly plan and actual of one code for months 1..month of a year (3 places)."""
    rows = ledger.filter((F.col("code") == code) & period_filter(year, 1, month))
    return rows.select("site", "year", "month", dec("plan", 3).alias("plan"),
                       dec("actual", 3).alias("actual"))


def two_year_trend(ledger: DataFrame, *, year: int = REPORT_YEAR, month: int = REPORT_MONTH,
                   codes: Sequence[str] = R.TREND_CODES) -> DataFrame:
    """Plan and actual in millions (1 place) from January of the prior year to the report month."""
    in_period = (F.col("year") == year - 1) | ((F.col("year") == year) & (F.col("month") <= month))
    rows = ledger.filter(F.col("code").isin(list(codes)) & F.col("year").isin(year - 1, year)
                         & in_period)
    return rows.select("site", "code", "year", "month", scaled("plan", 1).alias("plan_mln"),
                       scaled("actual", 1).alias("actual_mln"))


def prior_year_value(ledger: DataFrame) -> DataFrame:
    """Each ledger value beside the same site, code and month of the previous year."""
    out = with_prior_year(ledger.select("site", "code", "year", "month", "plan", "actual"))
    return out.select("site", "code", "year", "month", "actual", "prior_actual", "prior_plan")


def running_totals(ledger: DataFrame) -> DataFrame:
    """Year-to-date plan and actual and their ratio for every code, restarting each year."""
    part = ["site", "code", "year"]
    out = ledger.select("site", "code", "year", "month",
                        year_to_date("plan", part).cast(AMOUNT).alias("ytd_plan"),
                        year_to_date("actual", part).cast(AMOUNT).alias("ytd_actual"))
    return out.withColumn("ytd_attainment_pct", pct("ytd_actual", "ytd_plan", 1))


# Codes put side by side by the generic pivot report: income, sales, service, wages.
PIVOT_CODES = {"a210": "210", "a220": "220", "a260": "260", "a2630": "2630"}


def pivot_indicators(ledger: DataFrame, columns: Mapping[str, str] = PIVOT_CODES) -> DataFrame:
    """Several codes side by side, one row per (site, year, month) over all years, 0 if absent."""
    return codes_side_by_side(ledger, columns).select("site", "year", "month", *columns)


# Metrics flipped to rows by the month matrix, in display order.
TRANSPOSE_METRICS = ("210", "220", "260", "2630")


def transpose_metrics(ledger: DataFrame, *, year: int = REPORT_YEAR, month: int = REPORT_MONTH,
                      metrics: Sequence[str] = TRANSPOSE_METRICS) -> DataFrame:
    """Whitelisted metrics as rows, one column per month 1..month; NULL where absent.

    Every site with any whitelisted code in the period gets every metric, in whitelist order.
    """
    rows = ledger.filter(F.col("code").isin(list(metrics)) & period_filter(year, 1, month))
    cells = [F.max(F.when((F.col("code") == m) & (F.col("month") == n), F.col("actual")))
             .alias(f"{i}_{n}") for i, m in enumerate(metrics) for n in range(1, month + 1)]
    wide = rows.groupBy("site").agg(*cells)
    per_metric = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(i + 1).alias("metric_order"),
                 *[F.col(f"{i}_{n}").alias(f"m{n}") for n in range(1, month + 1)])
        for i, m in enumerate(metrics)]))
    return wide.select("site", per_metric.alias("r")).select("site", "r.*")


def series_bounds(ledger: DataFrame, *, year: int = REPORT_YEAR, month: int = REPORT_MONTH,
                  codes: Sequence[str] = R.CUMULATIVE_CODES) -> DataFrame:
    """Lowest and highest plan or actual across a site's chart series, always including 0."""
    rows = ledger.filter(F.col("code").isin(list(codes))
                         & period_filter([year - 1, year], 1, month))
    zero = F.lit(0).cast(AMOUNT)
    return rows.groupBy("site").agg(
        F.least(zero, F.min("plan"), F.min("actual")).cast(AMOUNT).alias("low"),
        F.greatest(zero, F.max("plan"), F.max("actual")).cast(AMOUNT).alias("high"))


def site_attainment_ranking(ledger: DataFrame, *, year: int = REPORT_YEAR,
                            month: int = REPORT_MONTH, code: str = R.INCOME) -> DataFrame:
    """Sites ranked by year-to-date income attainment (1 = highest, ties share, gaps follow).

    Sites are counted per attainment value and per whole percent. A value's rank is one more than
    the sites of higher whole percents plus those of higher values in its own.
    """
    rows = ledger.filter((F.col("code") == code) & period_filter(year, 1, month))
    per_site = rows.groupBy("site").agg(F.sum("plan").cast(AMOUNT).alias("ytd_plan"),
                                        F.sum("actual").cast(AMOUNT).alias("ytd_actual"))
    per_site = per_site.withColumn("attainment_pct", pct("ytd_actual", "ytd_plan", 1))
    values = (per_site.filter("attainment_pct IS NOT NULL")
              .groupBy("attainment_pct").agg(F.count("*").alias("n"))
              .withColumn("percent", F.floor("attainment_pct")))
    above = Window.partitionBy("percent").orderBy(F.col("attainment_pct").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    percents = values.groupBy("percent").agg(F.sum("n").alias("n"))
    counts = percents.agg(F.collect_list(F.struct("percent", "n")).alias("counts"))
    higher = percents.select("percent", F.lit(1).alias("one")).join(
        counts.withColumn("one", F.lit(1)), "one").select("percent", F.aggregate(
            "counts", F.lit(0).cast("long"), lambda total, c: total + F.when(
                c["percent"] > F.col("percent"), c["n"]).otherwise(0)).alias("higher"))
    ranks = (values.withColumn("before", F.coalesce(F.sum("n").over(above), F.lit(0)))
             .join(higher, "percent")
             .select("attainment_pct", (F.col("higher") + F.col("before") + 1).cast("int").alias("rank")))
    return per_site.join(ranks, "attainment_pct", "left").select(
        "site", "ytd_plan", "ytd_actual", "attainment_pct", "rank")


def all_codes_scorecard(ledger: DataFrame, *, year: int = REPORT_YEAR,
                        month: int = REPORT_MONTH) -> DataFrame:
    """Attainment and year-over-year growth, monthly and year to date, for every code and site."""
    rows = ledger.filter(period_filter([year - 1, year], 1, month))
    cur = F.col("year") == year
    wide = (rows.groupBy("site", "code", "month")
            .agg(F.max(F.when(cur, F.col("plan"))).alias("plan"),
                 F.max(F.when(cur, F.col("actual"))).alias("actual"),
                 F.max(F.when(F.col("year") == year - 1, F.col("actual"))).alias("prior_actual"),
                 F.count_if(cur).alias("n_cur"))
            .filter(F.col("n_cur") > 0))
    part = ["site", "code"]
    out = wide.select(
        "site", "code", "month", "plan", "actual", "prior_actual",
        year_to_date("plan", part).cast(AMOUNT).alias("ytd_plan"),
        year_to_date("actual", part).cast(AMOUNT).alias("ytd_actual"),
        year_to_date(F.coalesce("prior_actual", F.lit(0)), part).cast(AMOUNT).alias("prior_ytd"))
    return out.select(
        "site", "code", "month", "plan", "actual", "prior_actual",
        pct("actual", "plan", 1).alias("attainment_pct"),
        pct("actual", "prior_actual", 1).alias("yoy_pct"),
        "ytd_plan", "ytd_actual", "prior_ytd",
        pct("ytd_actual", "ytd_plan", 1).alias("ytd_attainment_pct"))


def group_consolidated_pnl(ledger: DataFrame) -> DataFrame:
    """Every code summed over all sites by month, with year-to-date group totals."""
    grouped = (ledger.groupBy("year", "month", "code")
               .agg(F.count("site").alias("sites"), F.sum("plan").cast(AMOUNT).alias("plan"),
                    F.sum("actual").cast(AMOUNT).alias("actual")))
    part = ["code", "year"]
    return grouped.select("year", "month", "code", "sites", "plan", "actual",
                          year_to_date("plan", part).cast(AMOUNT).alias("ytd_plan"),
                          year_to_date("actual", part).cast(AMOUNT).alias("ytd_actual"))


def full_year_outlook(ledger: DataFrame, *, year: int = REPORT_YEAR,
                      month: int = REPORT_MONTH) -> DataFrame:
    """Where each site and line will land this year: actuals up to the report month plus the plan
    of the months after it, against the year's plan and last year's actual.

    ``prior_year`` is NULL for a line that last year doesn't have.
    """
    cur, prev = F.col("year") == year, F.col("year") == year - 1
    past = F.col("month") <= month

    def total(measure: str, where):
        return sum_or_zero(F.when(where, F.col(measure)))

    wide = ledger.filter(period_filter([year - 1, year])).groupBy("site", "code").agg(
        F.count_if(cur).alias("n_cur"), total("actual", cur & past).alias("ytd_actual"),
        total("plan", cur & ~past).alias("remaining_plan"), total("plan", cur).alias("year_plan"),
        F.when(F.count_if(prev) > 0, total("actual", prev)).alias("prior_year"))
    outlook = (F.col("ytd_actual") + F.col("remaining_plan")).cast(AMOUNT)
    return wide.filter("n_cur > 0").select(
        "site", "code", "ytd_actual", "remaining_plan", outlook.alias("outlook"), "year_plan",
        "prior_year", pct(outlook, "year_plan", 1).alias("outlook_pct"),
        pct(outlook, "prior_year", 1).alias("yoy_pct"))


PROFIT_INCOME = ("220", "260")


def profit_bridge(ledger: DataFrame, *, year: int = REPORT_YEAR, month: int = REPORT_MONTH,
                  profit: str = R.BOOK_PROFIT, income: Sequence[str] = PROFIT_INCOME,
                  costs: Sequence[str] = R.EXPENSE_CATEGORIES) -> DataFrame:
    """What each income and cost line adds to a site's profit to date, against plan and last year.

    One row per site and line: ``total`` is the profit, ``other`` what the lines don't explain, with no
    amounts of its own. A positive effect always means more profit. Against last year all is NULL for a
    site that has no ledger rows then. One aggregation by site adds up all lines.
    """
    cur, prev = F.col("year") == year, F.col("year") == year - 1
    codes = {"total": profit, **{code: code for code in (*income, *costs)}}
    sides = {"plan": (cur, "plan"), "actual": (cur, "actual"), "prior": (prev, "actual")}
    wide = ledger.filter(period_filter([year - 1, year], 1, month)).groupBy("site").agg(
        F.count_if(cur).alias("n_cur"), F.count_if(prev).alias("n_prev"), *[
            sum_or_zero(F.when(where & (F.col("code") == code), F.col(measure))).alias(f"{line} {side}")
            for line, code in codes.items() for side, (where, measure) in sides.items()])

    def effect(line: str, side: str):
        change = F.col(f"{line} actual") - F.col(f"{line} {side}")
        return -change if line in costs else change

    def row(line, plan, actual, prior, vs_plan, vs_prior):
        known = F.col("n_prev") > 0
        values = {"plan": plan, "actual": actual, "prior_actual": F.when(known, prior), "vs_plan": vs_plan,
                  "vs_prior": F.when(known, vs_prior)}
        return F.struct(F.lit(line).alias("line"), *[x.cast(AMOUNT).alias(name) for name, x in values.items()])

    def unexplained(side: str):
        return effect("total", side) - sum(effect(line, side) for line in codes if line != "total")

    rows = [row(line, *[F.col(f"{line} {side}") for side in sides], effect(line, "plan"), effect(line, "prior"))
            for line in codes]
    rows.append(row("other", *[F.lit(None)] * 3, unexplained("plan"), unexplained("prior")))
    return wide.filter("n_cur > 0").select("site", F.inline(F.array(*rows)))


# Reported months that the start of a site is judged by.
RAMP_UP_MONTHS = 12


def site_ramp_up(ledger: DataFrame, earliest: DataFrame, *, code: str = R.INCOME,
                 months: int = RAMP_UP_MONTHS) -> DataFrame:
    """Income of each site's first reported months, numbered from its own first one.

    A month is reported if its income is positive; months without a report don't count.
    ``earliest`` has one row with the ledger's first ``period``, as year * 100 + month. Sites that
    start later than that have ``opening_seen``.
    """
    order = Window.partitionBy("site").orderBy("year", "month")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    period = F.col("year") * 100 + F.col("month")
    rows = ledger.filter((F.col("code") == code) & (F.col("actual") > 0)).select(
        "site", F.row_number().over(order).alias("n"), "year", "month", "plan", "actual",
        F.sum("actual").over(so_far).cast(AMOUNT).alias("running_actual"),
        F.first("actual").over(so_far).alias("first_actual"),
        F.first(period).over(so_far).alias("first_period"))
    return rows.filter(F.col("n") <= months).select(
        "site", "n", "year", "month", "plan", "actual", "running_actual",
        pct("actual", "first_actual", 1).alias("pct_of_first"),
        (F.col("first_period") > earliest.select("period").scalar()).alias("opening_seen"))


def code_labels(extract: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every code used in the ledger, labelled from the catalogue or by the code itself.

    Spark broadcasts the catalogue, a list of 75 lines, by its size.
    """
    codes = extract.filter(F.col("code").isNotNull()).select("code").distinct()
    cat = catalogue.select("code", F.col("label").alias("cat_label"),
                           F.col("code_group").alias("cat_group"), F.lit(True).alias("found"))
    return (codes.join(cat, "code", "left")
            .select("code", F.coalesce("cat_label", "code").alias("label"),
                    F.coalesce("cat_group", F.lit("unknown")).alias("code_group"),
                    F.coalesce("found", F.lit(False)).alias("in_catalogue")))


# Reference SQL (DuckDB dialect) over the raw tables, stating what each analysis returns for the
# standing report period. ``L`` is the clean ledger.

_L = f"L AS ({CLEAN_LEDGER_SQL})"
_Y, _M = REPORT_YEAR, REPORT_MONTH
_YTD = f"year = {_Y} AND month BETWEEN 1 AND {_M}"


def _breakdown_sql(parts: Mapping[str, str], digits: int | None) -> str:
    def shape(x: str) -> str:
        return Q.amount(x) if digits is None else Q.mln(x, digits)
    cols = ",\n       ".join(f"{shape(Q.pick(c))} AS {n}" for n, c in parts.items())
    return f"""
WITH {_L}
SELECT site, month,
       {cols}
FROM L WHERE {_YTD} AND code IN {Q.in_list(parts.values())}
GROUP BY site, month
"""


SCORECARD_ROWS_SQL = f"""
WITH {_L},
m AS (
  SELECT site, month,
         sum(CASE WHEN year = {_Y - 1} THEN actual END) AS prior_actual,
         sum(CASE WHEN year = {_Y} THEN plan END) AS plan,
         sum(CASE WHEN year = {_Y} THEN actual END) AS actual
  FROM L WHERE code = '210' AND year IN ({_Y - 1}, {_Y}) AND month BETWEEN 1 AND {_M}
  GROUP BY site, month
  HAVING count(*) FILTER (WHERE year = {_Y}) > 0 AND count(*) FILTER (WHERE year = {_Y - 1}) > 0
)
SELECT site, month, false AS is_total, prior_actual, plan, actual,
       sum(prior_actual) OVER (PARTITION BY site ORDER BY month) AS prior_ytd,
       sum(actual) OVER (PARTITION BY site ORDER BY month) AS actual_ytd
FROM m
UNION ALL
SELECT site, NULL, true, sum(prior_actual), sum(plan), sum(actual), NULL, NULL
FROM m GROUP BY site
"""

INCOME_SCORECARD_SQL = f"""
WITH r AS ({SCORECARD_ROWS_SQL})
SELECT site, {_Y} AS year, CAST(month AS INTEGER) AS month, is_total,
       {Q.mln('prior_actual', 3)} AS prior_actual, {Q.mln('plan', 3)} AS plan,
       {Q.mln('actual', 3)} AS actual, {Q.pct('actual', 'plan', 1)} AS attainment_pct,
       {Q.pct('actual', 'prior_actual', 1)} AS yoy_pct, {Q.mln('prior_ytd', 3)} AS prior_ytd,
       {Q.mln('actual_ytd', 3)} AS actual_ytd,
       {Q.pct('actual_ytd', 'prior_ytd', 1)} AS ytd_yoy_pct,
       CASE WHEN {Q.pct('actual', 'plan', 1)} >= 100 THEN '↗'
            WHEN {Q.pct('actual', 'plan', 1)} < 100 THEN '↘' END AS trend
FROM r
"""

INCOME_BREAKDOWN_SQL = _breakdown_sql(R.INCOME_PARTS, 2)
REVENUE_BREAKDOWN_SQL = _breakdown_sql(R.REVENUE_PARTS, 2)
EXPENSE_BREAKDOWN_SQL = _breakdown_sql(R.EXPENSE_PARTS, 2)
BOOK_PROFIT_BREAKDOWN_SQL = _breakdown_sql(R.BOOK_PROFIT_PARTS, 2)
NET_PROFIT_BREAKDOWN_SQL = _breakdown_sql(R.NET_PROFIT_PARTS, 2)
MARGIN_BREAKDOWN_SQL = _breakdown_sql(R.MARGIN_PARTS, 2)
UNIT_MIX_SQL = _breakdown_sql(R.UNIT_PARTS, None)

INCOME_VS_PRIOR_AND_PLAN_SQL = f"""
WITH {_L}
SELECT site, month,
       {Q.mln(f'max(CASE WHEN year = {_Y - 1} THEN actual END)', 2)} AS prior_actual,
       {Q.mln(f'max(CASE WHEN year = {_Y} THEN actual END)', 2)} AS actual,
       {Q.mln(f'max(CASE WHEN year = {_Y} THEN plan END)', 2)} AS plan
FROM L WHERE code = '210' AND year IN ({_Y - 1}, {_Y}) AND month BETWEEN 1 AND {_M}
GROUP BY site, month
"""

_MARGIN_UNITS_SQL = f"""
SELECT site, month,
       {', '.join(f"{Q.pick(c)} AS {n}" for n, c in R.MARGIN_PARTS.items())},
       {Q.pick(R.PRIVILEGES)} AS privileges,
       {Q.pick(R.NEW_UNIT_CODES[0])} + {Q.pick(R.NEW_UNIT_CODES[1])} AS new_units
FROM L WHERE {_YTD}
  AND code IN {Q.in_list([*R.MARGIN_PARTS.values(), R.PRIVILEGES, *R.NEW_UNIT_CODES])}
GROUP BY site, month
"""

MARGIN_PER_UNIT_SQL = f"""
WITH {_L}, w AS ({_MARGIN_UNITS_SQL})
SELECT site, month,
       {', '.join(f"{Q.mln(n, 3)} AS {n}" for n in [*R.MARGIN_PARTS, 'privileges'])},
       {Q.amount('new_units')} AS new_units,
       {Q.per_unit_mln('margin', 'new_units', 3)} AS margin_per_unit
FROM w
"""

MARGIN_PER_UNIT_YTD_SQL = f"""
WITH {_L}, w AS ({_MARGIN_UNITS_SQL}),
y AS (SELECT site, month, sum(margin) OVER (PARTITION BY site ORDER BY month) AS m,
             sum(new_units) OVER (PARTITION BY site ORDER BY month) AS u FROM w)
SELECT site, month, {Q.mln('m', 3)} AS ytd_margin, {Q.amount('u')} AS ytd_new_units,
       {Q.per_unit_mln('m', 'u', 3)} AS ytd_margin_per_unit
FROM y
"""

PAYROLL_SHARE_COMPLIANCE_SQL = f"""
WITH {_L},
w AS (SELECT site, {Q.pick('210', 'plan')} AS ip, {Q.pick('210')} AS ia,
             {Q.pick('2630', 'plan')} AS wp, {Q.pick('2630')} AS wa
      FROM L WHERE year = {_Y} AND month = {_M} GROUP BY site),
s AS (SELECT site, {Q.pct('wp', 'ip', 2)} AS plan_share, {Q.pct('wa', 'ia', 2)} AS actual_share
      FROM w)
SELECT site, plan_share, actual_share, CAST(actual_share - plan_share AS DECIMAL(18,2)) AS gap,
       actual_share - plan_share > 0 AS overrun
FROM s
"""

_SCOPES = ", ".join(f"({Q.lit(s)}, {Q.lit(w)}, {Q.lit(i)})"
                    for s, (w, i) in R.WAGE_SCOPES.items())

WAGE_RATIO_PLAN_ACTUAL_SQL = f"""
WITH {_L},
s(scope, wc, ic, pos) AS (SELECT *, row_number() OVER () FROM (VALUES {_SCOPES}) v),
g AS (
  SELECT l.site, l.month, s.scope,
         coalesce(sum(CASE WHEN l.code = s.wc THEN l.plan END), 0) AS wp,
         coalesce(sum(CASE WHEN l.code = s.ic THEN l.plan END), 0) AS ip,
         coalesce(sum(CASE WHEN l.code = s.wc THEN l.actual END), 0) AS wa,
         coalesce(sum(CASE WHEN l.code = s.ic THEN l.actual END), 0) AS ia
  FROM L l JOIN s ON l.code = s.wc OR l.code = s.ic
  WHERE l.year = {_Y} AND l.month BETWEEN 1 AND {_M}
  GROUP BY l.site, l.month, s.scope
)
SELECT site, month, scope, {Q.pct('wp', 'ip', 2)} AS plan_pct, {Q.pct('wa', 'ia', 2)} AS actual_pct,
       CAST({Q.pct('wa', 'ia', 2)} - {Q.pct('wp', 'ip', 2)} AS DECIMAL(18,2)) AS gap
FROM g
"""

DIVISION_WAGE_SHARE_SQL = f"""
WITH {_L},
w AS (SELECT site, month, {Q.pick('210')} AS income,
             {', '.join(f"{Q.pick(c)} AS {n}" for n, c in R.DIVISION_WAGES.items())}
      FROM L WHERE {_YTD} AND code IN {Q.in_list(['210', *R.DIVISION_WAGES.values()])}
      GROUP BY site, month)
SELECT site, month, {', '.join(f"{Q.pct(n, 'income', 2)} AS {n}" for n in R.DIVISION_WAGES)}
FROM w
"""

INCOME_AND_WAGES_SQL = f"""
WITH {_L}
SELECT site, month, {Q.mln(Q.pick('210'), 3)} AS income, {Q.mln(Q.pick('2630'), 3)} AS wages
FROM L WHERE {_YTD} AND code IN ('210', '2630')
GROUP BY site, month
"""

_NEW_CAR = " + ".join(f"({w}) * {Q.pick(c)}" for c, w in R.NEW_CAR_TERMS)

SALES_INCOME_SPLIT_SQL = f"""
WITH {_L},
w AS (SELECT site, month, {Q.pick('220')} AS sales_income, {_NEW_CAR} AS new_car
      FROM L WHERE {_YTD} AND code IN {Q.in_list(c for c, _ in R.NEW_CAR_TERMS)}
      GROUP BY site, month)
SELECT site, month, {Q.amount('sales_income')} AS sales_income, {Q.amount('new_car')} AS new_car,
       {Q.amount('sales_income - new_car')} AS used_car
FROM w
"""

CUMULATIVE_VS_PRIOR_YEAR_SQL = f"""
WITH {_L}
SELECT site, code, year, month, {Q.mln('actual', 3)} AS actual_mln,
       {Q.mln('sum(actual) OVER (PARTITION BY site, code, year ORDER BY month)', 3)} AS ytd_mln
FROM L
WHERE code IN {Q.in_list(R.CUMULATIVE_CODES)} AND year IN ({_Y - 1}, {_Y})
  AND month BETWEEN 1 AND {_M}
"""

_EXPENSE_PARTS = {"total": R.FIXED_COSTS,
                  **{_category_name(c, "c"): c for c in R.EXPENSE_CATEGORIES}}
_EXPENSE_WIDE = f"""
SELECT site, month, {', '.join(f"{Q.pick(c)} AS {n}" for n, c in _EXPENSE_PARTS.items())}
FROM L WHERE {_YTD} AND code IN {Q.in_list(_EXPENSE_PARTS.values())}
GROUP BY site, month
"""

EXPENSE_STRUCTURE_SQL = f"""
WITH {_L}, w AS ({_EXPENSE_WIDE})
SELECT site, month, {', '.join(f"{Q.mln(n, 3)} AS {n}" for n in _EXPENSE_PARTS)}
FROM w
"""

EXPENSE_SHARES_SQL = f"""
WITH {_L}, w AS ({_EXPENSE_WIDE})
SELECT site, month,
       {', '.join(f"{Q.pct(_category_name(c, 'c'), 'total', 2)} AS {_category_name(c, 'p')}"
                  for c in R.EXPENSE_CATEGORIES)}
FROM w
"""

CODE_LABELS_SQL = """
SELECT c.code, coalesce(k.label, c.code) AS label, coalesce(k.code_group, 'unknown') AS code_group,
       k.code IS NOT NULL AS in_catalogue
FROM (SELECT DISTINCT code FROM ledger_extract WHERE code IS NOT NULL) c
LEFT JOIN ledger_codes k ON k.code = c.code
"""

INDICATOR_VALUE_SQL = f"""
WITH {_L}
SELECT s.site, '210' AS code, {Q.dec('coalesce(l.plan, 0)', 1)} AS plan,
       {Q.dec('coalesce(l.actual, 0)', 1)} AS actual
FROM (SELECT DISTINCT site FROM L) s
LEFT JOIN (SELECT site, plan, actual FROM L WHERE code = '210' AND year = {_Y} AND month = {_M}) l
  ON l.site = s.site
"""

INDICATOR_SERIES_SQL = f"""
WITH {_L}
SELECT site, year, month, {Q.dec('plan', 3)} AS plan, {Q.dec('actual', 3)} AS actual
FROM L WHERE code = '210' AND {_YTD}
"""

TWO_YEAR_TREND_SQL = f"""
WITH {_L}
SELECT site, code, year, month, {Q.mln('plan', 1)} AS plan_mln, {Q.mln('actual', 1)} AS actual_mln
FROM L
WHERE code IN {Q.in_list(R.TREND_CODES)}
  AND (year = {_Y - 1} OR (year = {_Y} AND month <= {_M}))
"""

PRIOR_YEAR_VALUE_SQL = f"""
WITH {_L}
SELECT a.site, a.code, a.year, a.month, a.actual, b.actual AS prior_actual, b.plan AS prior_plan
FROM L a LEFT JOIN L b
  ON b.site = a.site AND b.code = a.code AND b.month = a.month AND b.year = a.year - 1
"""

RUNNING_TOTALS_SQL = f"""
WITH {_L},
r AS (SELECT site, code, year, month,
             sum(plan) OVER (PARTITION BY site, code, year ORDER BY month) AS p,
             sum(actual) OVER (PARTITION BY site, code, year ORDER BY month) AS a
      FROM L)
SELECT site, code, year, month, {Q.amount('p')} AS ytd_plan, {Q.amount('a')} AS ytd_actual,
       {Q.pct('a', 'p', 1)} AS ytd_attainment_pct
FROM r
"""

PIVOT_INDICATORS_SQL = f"""
WITH {_L}
SELECT site, year, month,
       {', '.join(f"{Q.amount(Q.pick(c))} AS {n}" for n, c in PIVOT_CODES.items())}
FROM L WHERE code IN {Q.in_list(PIVOT_CODES.values())}
GROUP BY site, year, month
"""

_METRICS = ", ".join(f"({Q.lit(m)}, {i})" for i, m in enumerate(TRANSPOSE_METRICS, start=1))

TRANSPOSE_METRICS_SQL = f"""
WITH {_L},
t AS (SELECT * FROM L WHERE {_YTD} AND code IN {Q.in_list(TRANSPOSE_METRICS)}),
m(metric, metric_order) AS (VALUES {_METRICS})
SELECT s.site, m.metric, CAST(m.metric_order AS INTEGER) AS metric_order,
       {', '.join(f'max(CASE WHEN t.month = {n} THEN t.actual END) AS m{n}'
                  for n in range(1, _M + 1))}
FROM (SELECT DISTINCT site FROM t) s CROSS JOIN m
LEFT JOIN t ON t.site = s.site AND t.code = m.metric
GROUP BY s.site, m.metric, m.metric_order
"""

SERIES_BOUNDS_SQL = f"""
WITH {_L}
SELECT site,
       {Q.amount('least(0, coalesce(min(plan), 0), coalesce(min(actual), 0))')} AS low,
       {Q.amount('greatest(0, coalesce(max(plan), 0), coalesce(max(actual), 0))')} AS high
FROM L
WHERE code IN {Q.in_list(R.CUMULATIVE_CODES)} AND year IN ({_Y - 1}, {_Y})
  AND month BETWEEN 1 AND {_M}
GROUP BY site
"""

SITE_ATTAINMENT_RANKING_SQL = f"""
WITH {_L},
s AS (SELECT site, {Q.amount('sum(plan)')} AS ytd_plan, {Q.amount('sum(actual)')} AS ytd_actual
      FROM L WHERE code = '210' AND {_YTD} GROUP BY site),
a AS (SELECT *, {Q.pct('ytd_actual', 'ytd_plan', 1)} AS attainment_pct FROM s)
SELECT site, ytd_plan, ytd_actual, attainment_pct,
       CASE WHEN attainment_pct IS NOT NULL
            THEN CAST(rank() OVER (ORDER BY attainment_pct DESC NULLS LAST) AS INTEGER) END AS rank
FROM a
"""

ALL_CODES_SCORECARD_SQL = f"""
WITH {_L},
c AS (SELECT site, code, month, plan, actual FROM L WHERE {_YTD}),
p AS (SELECT site, code, month, actual AS prior_actual FROM L
      WHERE year = {_Y - 1} AND month BETWEEN 1 AND {_M}),
j AS (SELECT c.*, p.prior_actual,
             sum(c.plan) OVER w AS yp, sum(c.actual) OVER w AS ya,
             sum(coalesce(p.prior_actual, 0)) OVER w AS yprior
      FROM c LEFT JOIN p ON p.site = c.site AND p.code = c.code AND p.month = c.month
      WINDOW w AS (PARTITION BY c.site, c.code ORDER BY c.month))
SELECT site, code, month, plan, actual, prior_actual,
       {Q.pct('actual', 'plan', 1)} AS attainment_pct,
       {Q.pct('actual', 'prior_actual', 1)} AS yoy_pct,
       {Q.amount('yp')} AS ytd_plan, {Q.amount('ya')} AS ytd_actual,
       {Q.amount('yprior')} AS prior_ytd, {Q.pct('ya', 'yp', 1)} AS ytd_attainment_pct
FROM j
"""

GROUP_CONSOLIDATED_PNL_SQL = f"""
WITH {_L},
g AS (SELECT year, month, code, count(site) AS sites, sum(plan) AS plan, sum(actual) AS actual
      FROM L GROUP BY year, month, code)
SELECT year, month, code, sites, {Q.amount('plan')} AS plan, {Q.amount('actual')} AS actual,
       {Q.amount('sum(plan) OVER (PARTITION BY code, year ORDER BY month)')} AS ytd_plan,
       {Q.amount('sum(actual) OVER (PARTITION BY code, year ORDER BY month)')} AS ytd_actual
FROM g
"""

FULL_YEAR_OUTLOOK_SQL = f"""
WITH {_L},
g AS (SELECT site, code,
             coalesce(sum(actual) FILTER (WHERE year = {_Y} AND month <= {_M}), 0) AS ytd,
             coalesce(sum(plan) FILTER (WHERE year = {_Y} AND month > {_M}), 0) AS rest,
             coalesce(sum(plan) FILTER (WHERE year = {_Y}), 0) AS year_plan,
             sum(actual) FILTER (WHERE year = {_Y - 1}) AS prior_year
      FROM L GROUP BY site, code HAVING count(*) FILTER (WHERE year = {_Y}) > 0)
SELECT site, code, {Q.amount('ytd')} AS ytd_actual, {Q.amount('rest')} AS remaining_plan,
       {Q.amount('ytd + rest')} AS outlook, {Q.amount('year_plan')} AS year_plan,
       {Q.amount('prior_year')} AS prior_year, {Q.pct('ytd + rest', 'year_plan', 1)} AS outlook_pct,
       {Q.pct('ytd + rest', 'prior_year', 1)} AS yoy_pct
FROM g
"""

_BRIDGE_LINES = ", ".join(f"('{line}', '{code}', {sign})" for line, code, sign in [
    ("total", R.BOOK_PROFIT, 1), *[(code, code, 1) for code in PROFIT_INCOME],
    *[(code, code, -1) for code in R.EXPENSE_CATEGORIES]])

PROFIT_BRIDGE_SQL = f"""
WITH {_L},
sites AS (SELECT site, count(*) FILTER (WHERE year = {_Y - 1}) > 0 AS known FROM L
          WHERE year IN ({_Y - 1}, {_Y}) AND month <= {_M} GROUP BY site HAVING count(*) FILTER (WHERE year = {_Y}) > 0),
sums AS (SELECT s.site, s.known, c.line, c.sign,
                coalesce(sum(l.plan) FILTER (WHERE l.year = {_Y}), 0) AS plan,
                coalesce(sum(l.actual) FILTER (WHERE l.year = {_Y}), 0) AS actual,
                coalesce(sum(l.actual) FILTER (WHERE l.year = {_Y - 1}), 0) AS prior
         FROM sites s CROSS JOIN (VALUES {_BRIDGE_LINES}) c(line, code, sign)
         LEFT JOIN L l ON l.site = s.site AND l.code = c.code AND l.month <= {_M}
         GROUP BY ALL),
effects AS (SELECT site, line, plan, actual, CASE WHEN known THEN prior END AS prior_actual,
                   sign * (actual - plan) AS vs_plan, CASE WHEN known THEN sign * (actual - prior) END AS vs_prior
            FROM sums)
SELECT site, line, {Q.amount('plan')} AS plan, {Q.amount('actual')} AS actual,
       {Q.amount('prior_actual')} AS prior_actual, {Q.amount('vs_plan')} AS vs_plan, {Q.amount('vs_prior')} AS vs_prior
FROM effects
UNION ALL
SELECT site, 'other', NULL, NULL, NULL,
       {Q.amount("sum(CASE WHEN line = 'total' THEN vs_plan ELSE -vs_plan END)")},
       {Q.amount("sum(CASE WHEN line = 'total' THEN vs_prior ELSE -vs_prior END)")}
FROM effects GROUP BY site
"""

SITE_RAMP_UP_SQL = f"""
WITH {_L},
r AS (SELECT *, row_number() OVER w AS n, sum(actual) OVER w AS running,
             first_value(actual) OVER w AS first_actual,
             first_value(year * 100 + month) OVER w AS first_period
      FROM L WHERE code = '210' AND actual > 0 WINDOW w AS (PARTITION BY site ORDER BY year, month))
SELECT site, CAST(n AS INTEGER) AS n, year, month, plan, actual,
       {Q.amount('running')} AS running_actual, {Q.pct('actual', 'first_actual', 1)} AS pct_of_first,
       first_period > (SELECT min(year * 100 + month) FROM L) AS opening_seen
FROM r WHERE n <= {RAMP_UP_MONTHS}
"""
