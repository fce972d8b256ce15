"""Forecast of the rest of the year from past actuals alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import REPORT_MONTH, REPORT_YEAR
from ledgerline.functions.numeric import AMOUNT, dec
from ledgerline.operators.ledger import CLEAN_LEDGER_SQL

# Reported months that a forecast rests on: a whole year, so that seasons even out.
HISTORY = 12
# Months up to the report month that are forecast as well, to compare with what came.
TESTED = 2


def actuals_forecast(ledger: DataFrame, *, year: int = REPORT_YEAR, month: int = REPORT_MONTH,
                     tested: int = TESTED, history: int = HISTORY) -> DataFrame:
    """What each site and ledger line will report in the months after the report month, as a check on
    an outlook that trusts the plan.

    The forecast is the median of the latest ``history`` reported months, which one-off entries don't
    move; an actual of 0 counts as not reported. The last ``tested`` months up to the report month are
    forecast too (``is_test``), from the months before them only. Lines with fewer than ``history``
    reported months before the tested ones give no row. A line's series has one entry a month.
    """
    now, period = year * 12 + month, F.col("year") * 12 + F.col("month")
    series = (ledger.filter((F.col("year") <= year) & (F.col("actual") != 0)).groupBy("site", "code")
              .agg(F.array_sort(F.collect_list(F.struct(period.alias("period"), "actual"))).alias("reported")))

    def up_to(last: int):
        return F.filter("reported", lambda entry: entry["period"] <= last)

    def median(last: int):
        recent = F.array_sort(F.slice(up_to(last), -history, history)["actual"])
        return dec((F.get(recent, F.lit((history - 1) // 2)) + F.get(recent, F.lit(history // 2))) / 2, 4)

    def reported(wanted: int):
        return F.get(F.filter("reported", lambda entry: entry["period"] == wanted)["actual"], F.lit(0))

    rows = [F.struct(F.lit(m).alias("month"), F.lit(m <= month).alias("is_test"),
                     F.col("from_tested" if m <= month else "from_now").alias("forecast"),
                     reported(year * 12 + m).cast(AMOUNT).alias("actual"),
                     reported(year * 12 - 12 + m).cast(AMOUNT).alias("last_year"))
            for m in range(month - tested + 1, 13)]
    return (series.filter(F.size(up_to(now - tested)) >= history)
            .withColumns({"from_tested": median(now - tested), "from_now": median(now)})
            .select("site", "code", F.inline(F.array(*rows))))


# Reference SQL (DuckDB dialect) for the standing report period.
_NOW = REPORT_YEAR * 12 + REPORT_MONTH

ACTUALS_FORECAST_SQL = f"""
WITH L AS ({CLEAN_LEDGER_SQL}),
r AS (SELECT site, code, year * 12 + month AS period, actual FROM L WHERE year <= {REPORT_YEAR} AND actual <> 0),
cuts(is_test, cut) AS (VALUES (true, {_NOW - TESTED}), (false, {_NOW})),
ranked AS (SELECT r.*, is_test, row_number() OVER (PARTITION BY site, code, is_test ORDER BY period DESC) AS age
           FROM r JOIN cuts ON period <= cut),
typical AS (SELECT site, code, is_test, list_sort(list(actual)) AS v FROM ranked WHERE age <= {HISTORY}
            GROUP BY site, code, is_test),
known AS (SELECT site, code FROM r WHERE period <= {_NOW - TESTED} GROUP BY site, code HAVING count(*) >= {HISTORY})
SELECT k.site, k.code, CAST(m.month AS INTEGER) AS month, t.is_test,
       CAST(round_even(CAST(t.v[{(HISTORY + 1) // 2}] + t.v[{HISTORY // 2 + 1}] AS DECIMAL(20,4))
                       * CAST(0.5 AS DECIMAL(2,1)), 4) AS DECIMAL(18,4)) AS forecast,
       a.actual, b.actual AS last_year
FROM known k CROSS JOIN range({REPORT_MONTH - TESTED + 1}, 13) m(month)
JOIN typical t ON t.site = k.site AND t.code = k.code AND t.is_test = (m.month <= {REPORT_MONTH})
LEFT JOIN r a ON a.site = k.site AND a.code = k.code AND a.period = {REPORT_YEAR * 12} + m.month
LEFT JOIN r b ON b.site = k.site AND b.code = k.code AND b.period = {REPORT_YEAR * 12 - 12} + m.month
"""
