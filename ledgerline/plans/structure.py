"""Growth on today's site structure: a merger must not pass for growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import REPORT_MONTH, REPORT_YEAR
from ledgerline.functions import sql_text as Q
from ledgerline.functions.numeric import AMOUNT, pct
from ledgerline.operators.ledger import CLEAN_LEDGER_SQL, MERGER_CHAINS_SQL, resolved_merger_rules


def regroup_sites(rows: DataFrame, mergers: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Rows with ``today``, the site that theirs has become by the mergers of every later year up to
    ``year``, followed year by year.

    Only the years that have rules are brought to the driver. Each year's rules have one row per site.
    """
    years = mergers.filter(F.col("year") <= year).select("year").distinct().collect()
    rules = resolved_merger_rules(mergers)
    rows = rows.withColumn("today", F.col("site"))
    for later in sorted(row["year"] for row in years):
        step = rules.filter(F.col("year") == later).select(F.col("site").alias("today"), "final_site")
        rows = rows.join(step, "today", "left").withColumn("today", F.when(
            (F.col("year") < later) & F.col("final_site").isNotNull(), F.col("final_site"))
            .otherwise(F.col("today"))).drop("final_site")
    return rows


def same_structure_growth(ledger: DataFrame, mergers: DataFrame, *, year: int = REPORT_YEAR,
                          month: int = REPORT_MONTH) -> DataFrame:
    """Actuals to date of every year and their growth, as reported and regrouped under today's sites.

    One row per site of today, year and ledger line. ``restated`` adds up all sites that have since
    become this one and ``sites`` counts them; ``reported`` is what stood under this name at the time,
    NULL if nothing did. Growth compares with the year before and is NULL without one.
    """
    totals = (ledger.filter((F.col("year") <= year) & (F.col("month") <= month))
              .groupBy("site", "year", "code").agg(F.sum("actual").cast(AMOUNT).alias("actual")))
    nothing = F.lit(None).cast(AMOUNT)
    parts = regroup_sites(totals, mergers, year).select("year", "code", F.inline(F.array(
        F.struct(F.col("today").alias("site"), F.col("actual").alias("restated"), nothing.alias("reported")),
        F.struct("site", nothing.alias("restated"), F.col("actual").alias("reported")))))
    sums = parts.groupBy("site", "year", "code").agg(
        F.count("restated").alias("sites"), F.sum("reported").cast(AMOUNT).alias("reported"),
        F.sum("restated").cast(AMOUNT).alias("restated")).filter("sites > 0")
    year_before = Window.partitionBy("site", "code").orderBy("year").rangeBetween(-1, -1)
    return sums.select("site", "year", "code", "sites", "reported", "restated", *[
        pct(name, F.max(name).over(year_before), 1).alias(f"{name}_yoy_pct") for name in ("reported", "restated")])


# Reference SQL (DuckDB dialect) for the standing report period: each total walks through the years.
SAME_STRUCTURE_GROWTH_SQL = f"""
WITH RECURSIVE L AS ({CLEAN_LEDGER_SQL}), rules AS ({MERGER_CHAINS_SQL}),
t AS (SELECT site, year, code, sum(actual) AS actual FROM L
      WHERE year <= {REPORT_YEAR} AND month <= {REPORT_MONTH} GROUP BY site, year, code),
walk(site, year, code, actual, today, reached) AS (
  SELECT site, year, code, actual, site, year FROM t
  UNION ALL
  SELECT w.site, w.year, w.code, w.actual, coalesce(r.final_site, w.today), w.reached + 1
  FROM walk w LEFT JOIN rules r ON r.year = w.reached + 1 AND r.from_site = w.today WHERE w.reached < {REPORT_YEAR}),
g AS (SELECT today AS site, year, code, count(*) AS sites, sum(actual) AS restated
      FROM walk WHERE reached = {REPORT_YEAR} GROUP BY today, year, code),
b AS (SELECT g.*, t.actual AS reported FROM g
      LEFT JOIN t ON t.site = g.site AND t.year = g.year AND t.code = g.code)
SELECT b.site, b.year, b.code, b.sites, {Q.amount('b.reported')} AS reported, {Q.amount('b.restated')} AS restated,
       {Q.pct('b.reported', 'p.reported', 1)} AS reported_yoy_pct,
       {Q.pct('b.restated', 'p.restated', 1)} AS restated_yoy_pct
FROM b LEFT JOIN b p ON p.site = b.site AND p.code = b.code AND p.year = b.year - 1
"""
