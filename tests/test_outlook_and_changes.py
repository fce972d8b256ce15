"""The forecast from actuals, growth on today's sites, and the figures that a delivery changes."""

from __future__ import annotations

import os
import shutil
from decimal import Decimal
from statistics import median

from ledgerline import jobs
from ledgerline.plans import forecast, reports, structure
from tests.conftest import assert_same_rows, rows_of_spark

LEDGER = "site string, year int, month int, code string, actual decimal(18,4)"
REPORT = "site string, section string, item string, year int, month int, metric string, value decimal(18,4)"


def test_forecast_beats_last_year(spark, sf_dir):
    rows = [r for r in jobs.actuals_forecast(spark, sf_dir).collect() if r.is_test and r.actual and r.last_year]
    ours, naive = ([abs(r[name] - r.actual) / abs(r.actual) for r in rows] for name in ("forecast", "last_year"))
    assert median(ours) < median(naive)


def test_forecast_of_tested_months_ignores_later_actuals(spark):
    def run(latest: int, months: int = 12):
        rows = [("a", 2022 + (i + 8) // 12, (i + 8) % 12 + 1, "210", Decimal(i + 1)) for i in range(months)]
        late = [("a", 2023, m, "210", Decimal(latest)) for m in (9, 10)]
        return {r.month: r for r in forecast.actuals_forecast(
            spark.createDataFrame(rows + late, LEDGER)).collect()}

    low, high = run(1), run(1000)
    assert [(m, low[m].is_test) for m in sorted(low)] == [(9, True), (10, True), (11, False), (12, False)]
    assert low[9].forecast == high[9].forecast == high[10].forecast == Decimal("6.5")
    assert (low[11].forecast, high[12].forecast) == (Decimal("6.5"), Decimal("8.5"))
    assert (low[10].actual, low[10].last_year, low[12].actual) == (1, 2, None)
    assert run(1, months=11) == {}


def test_merger_is_no_growth(spark):
    ledger = spark.createDataFrame([("A", 2021, 1, "210", Decimal(40)), ("B", 2021, 1, "210", Decimal(60)),
                                    ("B", 2022, 1, "210", Decimal(110))], LEDGER)
    mergers = spark.createDataFrame([(2022, "A", "B")], "year int, from_site string, to_site string")
    assert rows_of_spark(structure.same_structure_growth(ledger, mergers).orderBy("year")) == [
        ("B", 2021, "210", 2, Decimal(60), Decimal(100), None, None),
        ("B", 2022, "210", 1, Decimal(110), Decimal(110), Decimal("183.3"), Decimal(110))]
    assert structure.same_structure_growth(ledger, mergers.limit(0)).count() == 3


def test_restated_sums_are_the_ledgers(spark, sf_dir):
    growth = jobs.same_structure_growth(spark, sf_dir).groupBy("year", "code").agg({"restated": "sum"})
    ledger = jobs.clean_ledger(spark, sf_dir).filter("year <= 2023 AND month <= 10").groupBy(
        "year", "code").agg({"actual": "sum"})
    assert_same_rows(rows_of_spark(growth), rows_of_spark(ledger))


def test_changes_between_reports(spark):
    def report(values: dict):
        return spark.createDataFrame([("a", "income", item, 2023, None, "plan", value and Decimal(value))
                                      for item, value in values.items()], REPORT)

    old = report({None: 1, "same": 2, "blank": None, "filled": None, "gone": None})
    new = report({None: 3, "same": 2, "blank": None, "filled": 4, "come": 5})
    found = {(r.item, r.change, r.old_value, r.new_value) for r in reports.report_changes(old, new).collect()}
    assert found == {(None, "changed", 1, 3), ("filled", "changed", None, 4), ("gone", "removed", None, None),
                     ("come", "added", None, 5)}
    other = {"added": "removed", "removed": "added", "changed": "changed"}
    swapped = {(r.item, other[r.change], r.new_value, r.old_value) for r in reports.report_changes(new, old).collect()}
    assert swapped == found
