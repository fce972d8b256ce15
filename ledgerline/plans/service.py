"""Service department analyses: the monthly service matrix and its revenue and income KPIs.

``service_base`` joins two aggregates of one row per (site, month): the ledger's service lines
put side by side and the seven service headcounts. Both sides are reduced before they meet, so
the join moves two small tables however large the ledger and payroll are. The KPIs are column
arithmetic on that matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import REPORT_MONTH, REPORT_YEAR
from ledgerline import rules as R
from ledgerline.functions import sql_text as Q
from ledgerline.functions.numeric import AMOUNT, per_unit_scaled, scaled
from ledgerline.operators.ledger import CLEAN_LEDGER_SQL
from ledgerline.operators.series import codes_side_by_side, period_filter
from ledgerline.plans.payroll import (HEADCOUNT_BREAKDOWN_SQL, HEADCOUNT_COLUMNS,
                                      headcount_breakdown)

# Matrix columns and the ledger line each holds: hours, revenue, income, profit.
SERVICE_COLUMNS = {
    **{f"hours_{c}": c for c in R.SERVICE_HOURS},
    **{f"r{c}": c for c in R.SERVICE_REVENUE},
    **{f"i{c}": c for c in R.SERVICE_INCOME_LINES},
    "profit": R.SERVICE_PROFIT,
}


def service_base(ledger: DataFrame, payroll: DataFrame, *, year: int = REPORT_YEAR,
                 month: int = REPORT_MONTH) -> DataFrame:
    """Monthly service matrix per site: seven headcounts, hours, revenue, income and profit.

    One row per (site, month) of the year up to ``month`` where the ledger has any matrix line.
    Ledger columns are unscaled actuals, 0 when the line is absent; headcounts are 0 when the
    site has no kept job that month.
    """
    lines = codes_side_by_side(ledger, SERVICE_COLUMNS, keys=("site", "month"),
                               where=period_filter(year, 1, month))
    heads = (headcount_breakdown(payroll.filter(period_filter(year, 1, month)))
             .drop("year"))
    out = lines.join(heads, ["site", "month"], "left")
    return out.select("site", "month",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in HEADCOUNT_COLUMNS],
                      *SERVICE_COLUMNS)


def _sum(*cols: str):
    out = None
    for c in cols:
        out = F.col(c) if out is None else out + F.col(c)
    return out.cast(AMOUNT)


def _zero():
    return F.lit(0).cast(AMOUNT)


def service_revenue_kpis(base: DataFrame) -> DataFrame:
    """Service revenue per head and by shop (labour, parts, other), in millions to 3 places.

    Ratios are NULL when their headcount is 0; a negative residual headcount divides as is.
    """
    mech_total = _sum("r120", "r130", "r180", "r190")
    body_total = _sum("r140", "r150")
    acc_total = _sum("r160", "r170")
    return base.select(
        "site", "month",
        per_unit_scaled("r110", "service", 3).alias("service_per_head"),
        scaled(mech_total, 3).alias("mech_total"),
        scaled("r120", 3).alias("mech_labour"),
        scaled(_sum("r130", "r180", "r190"), 3).alias("mech_parts"),
        scaled(_sum("r200", "r201"), 3).alias("mech_other"),
        per_unit_scaled(mech_total, "mechanical", 3).alias("mech_per_head"),
        scaled(body_total, 3).alias("body_total"),
        scaled("r140", 3).alias("body_labour"),
        scaled("r150", 3).alias("body_parts"),
        scaled(_zero(), 3).alias("body_other"),
        per_unit_scaled(body_total, "body", 3).alias("body_per_head"),
        scaled(acc_total, 3).alias("acc_total"),
        scaled("r160", 3).alias("acc_labour"),
        scaled("r170", 3).alias("acc_parts"),
        scaled(_zero(), 3).alias("acc_other"),
        per_unit_scaled(acc_total, "accessories", 3).alias("acc_per_head"))


def service_income_kpis(base: DataFrame) -> DataFrame:
    """Service income per head, per productive head and by shop, plus profit per head.

    Millions to 3 places from unrounded amounts. Labour-plus-parts income per productive
    mechanic leaves out parts sales and other income, while parts per productive mechanic
    includes them; profit is the whole site's book profit line.
    """
    mech_total = _sum("i270", "i280", "i330", "i340")
    mech_parts = _sum("i280", "i330", "i340")
    body_total = _sum("i290", "i300")
    acc_total = _sum("i310", "i320")
    return base.select(
        "site", "month",
        per_unit_scaled(_sum("i260", "i1532"), "service", 3).alias("service_per_head"),
        scaled(mech_total, 3).alias("mech_total"),
        scaled("i270", 3).alias("mech_labour"),
        scaled(mech_parts, 3).alias("mech_parts"),
        scaled(_sum("i350", "i351"), 3).alias("mech_other"),
        per_unit_scaled(_sum("i270", "i280"), "mechanical_productive", 3)
        .alias("mech_per_productive"),
        per_unit_scaled("i270", "mechanical_productive", 3).alias("labour_per_productive"),
        per_unit_scaled(mech_parts, "mechanical_productive", 3).alias("parts_per_productive"),
        scaled(body_total, 3).alias("body_total"),
        scaled("i290", 3).alias("body_labour"),
        scaled("i300", 3).alias("body_parts"),
        scaled(_zero(), 3).alias("body_other"),
        per_unit_scaled(body_total, "body", 3).alias("body_per_head"),
        scaled(acc_total, 3).alias("acc_total"),
        scaled("i310", 3).alias("acc_labour"),
        scaled("i320", 3).alias("acc_parts"),
        scaled(_zero(), 3).alias("acc_other"),
        per_unit_scaled(acc_total, "accessories", 3).alias("acc_per_head"),
        scaled("profit", 3).alias("profit"),
        per_unit_scaled("profit", "service", 3).alias("profit_per_head"))


# Reference SQL (DuckDB dialect) over the raw tables for the standing report period.

_Y, _M = REPORT_YEAR, REPORT_MONTH

SERVICE_BASE_SQL = f"""
WITH L AS ({CLEAN_LEDGER_SQL}),
h AS (SELECT * FROM ({HEADCOUNT_BREAKDOWN_SQL}) x WHERE year = {_Y} AND month BETWEEN 1 AND {_M}),
w AS (SELECT site, month, {', '.join(f"{Q.pick(c)} AS {n}" for n, c in SERVICE_COLUMNS.items())}
      FROM L WHERE year = {_Y} AND month BETWEEN 1 AND {_M}
        AND code IN {Q.in_list(SERVICE_COLUMNS.values())}
      GROUP BY site, month)
SELECT w.site, w.month,
       {', '.join(f"CAST(coalesce(h.{c}, 0) AS BIGINT) AS {c}" for c in HEADCOUNT_COLUMNS)},
       {', '.join(f"{Q.amount(n)} AS {n}" for n in SERVICE_COLUMNS)}
FROM w LEFT JOIN h ON h.site = w.site AND h.month = w.month
"""


def _plus(*cols: str) -> str:
    return "(" + " + ".join(cols) + ")"


SERVICE_REVENUE_KPIS_SQL = f"""
WITH B AS ({SERVICE_BASE_SQL})
SELECT site, month,
       {Q.per_unit_mln('r110', 'service', 3)} AS service_per_head,
       {Q.mln(_plus('r120', 'r130', 'r180', 'r190'), 3)} AS mech_total,
       {Q.mln('r120', 3)} AS mech_labour,
       {Q.mln(_plus('r130', 'r180', 'r190'), 3)} AS mech_parts,
       {Q.mln(_plus('r200', 'r201'), 3)} AS mech_other,
       {Q.per_unit_mln(_plus('r120', 'r130', 'r180', 'r190'), 'mechanical', 3)} AS mech_per_head,
       {Q.mln(_plus('r140', 'r150'), 3)} AS body_total,
       {Q.mln('r140', 3)} AS body_labour, {Q.mln('r150', 3)} AS body_parts,
       {Q.mln('0', 3)} AS body_other,
       {Q.per_unit_mln(_plus('r140', 'r150'), 'body', 3)} AS body_per_head,
       {Q.mln(_plus('r160', 'r170'), 3)} AS acc_total,
       {Q.mln('r160', 3)} AS acc_labour, {Q.mln('r170', 3)} AS acc_parts,
       {Q.mln('0', 3)} AS acc_other,
       {Q.per_unit_mln(_plus('r160', 'r170'), 'accessories', 3)} AS acc_per_head
FROM B
"""

SERVICE_INCOME_KPIS_SQL = f"""
WITH B AS ({SERVICE_BASE_SQL})
SELECT site, month,
       {Q.per_unit_mln(_plus('i260', 'i1532'), 'service', 3)} AS service_per_head,
       {Q.mln(_plus('i270', 'i280', 'i330', 'i340'), 3)} AS mech_total,
       {Q.mln('i270', 3)} AS mech_labour,
       {Q.mln(_plus('i280', 'i330', 'i340'), 3)} AS mech_parts,
       {Q.mln(_plus('i350', 'i351'), 3)} AS mech_other,
       {Q.per_unit_mln(_plus('i270', 'i280'), 'mechanical_productive', 3)} AS mech_per_productive,
       {Q.per_unit_mln('i270', 'mechanical_productive', 3)} AS labour_per_productive,
       {Q.per_unit_mln(_plus('i280', 'i330', 'i340'), 'mechanical_productive', 3)}
         AS parts_per_productive,
       {Q.mln(_plus('i290', 'i300'), 3)} AS body_total,
       {Q.mln('i290', 3)} AS body_labour, {Q.mln('i300', 3)} AS body_parts,
       {Q.mln('0', 3)} AS body_other,
       {Q.per_unit_mln(_plus('i290', 'i300'), 'body', 3)} AS body_per_head,
       {Q.mln(_plus('i310', 'i320'), 3)} AS acc_total,
       {Q.mln('i310', 3)} AS acc_labour, {Q.mln('i320', 3)} AS acc_parts,
       {Q.mln('0', 3)} AS acc_other,
       {Q.per_unit_mln(_plus('i310', 'i320'), 'accessories', 3)} AS acc_per_head,
       {Q.mln('profit', 3)} AS profit,
       {Q.per_unit_mln('profit', 'service', 3)} AS profit_per_head
FROM B
"""
