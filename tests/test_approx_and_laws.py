"""Approximate aggregates against exact brute force, and laws the results must obey."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators import ledger as ledger_ops
from ledgerline.plans import finance
from ledgerline.plans import payroll as pay
from ledgerline.sources.tables import Tables


def test_approx_headcount_within_bounds(spark, sf_dirs):
    for root in sf_dirs.values():
        payroll = jobs.clean_payroll(spark, root)
        est = pay.approx_headcount(payroll)
        exact = payroll.groupBy("site", "year", "month").agg(
            F.count_distinct("employee_name").alias("exact"), F.count(F.lit(1)).alias("n"))
        rows = est.join(exact, ["site", "year", "month"], "full").collect()
        assert rows
        for r in rows:
            assert r.rows == r.n
            bound = 2 if r.exact < 40 else 0.05 * r.exact
            assert abs(r.people_estimate - r.exact) <= bound, r


def test_gross_percentiles_within_rank_window(spark, sf_dirs):
    for root in sf_dirs.values():
        payroll = jobs.clean_payroll(spark, root).filter(F.col("gross").isNotNull())
        key = ["site", "year", "month", "department"]
        ranked = payroll.select(*key, "gross").withColumn(
            "pos", F.row_number().over(Window.partitionBy(*key).orderBy("gross")))
        est = pay.gross_percentiles(payroll)
        allowed = {}
        for r in ranked.join(est.select(*key, "n", "p50", "p90"), key).collect():
            k = tuple(r[c] for c in key)
            for name, q in (("p50", 0.5), ("p90", 0.9)):
                lo = min(max(math.ceil((q - 0.01) * r.n), 1), r.n)
                hi = min(max(math.ceil((q + 0.01) * r.n), 1), r.n)
                if lo <= r.pos <= hi:
                    allowed.setdefault((k, name), set()).add(r.gross)
        rows = est.collect()
        assert rows
        for r in rows:
            k = tuple(r[c] for c in key)
            assert r.p50 in allowed[(k, "p50")] and r.p90 in allowed[(k, "p90")], r


def test_kept_and_discarded_groups_hold_every_group_once(spark, sf_dirs):
    for root in sf_dirs.values():
        t = Tables(spark, root)
        groups = ledger_ops.ledger_groups(t.ledger_extract, t.site_mergers)
        kept = ledger_ops.build_ledger_with_source(t.ledger_extract, t.site_mergers)
        dropped = ledger_ops.discarded_groups(t.ledger_extract, t.site_mergers)
        cols = list(ledger_ops.GROUP_KEY) + ["plan", "actual"]
        both = kept.select(*cols).unionByName(dropped.select(*cols))
        assert both.exceptAll(groups.select(*cols)).count() == 0
        assert groups.select(*cols).exceptAll(both).count() == 0


def test_ledger_is_unique_and_independent_of_partitioning(spark, sf_dirs):
    root = sf_dirs["odd"]
    t = Tables(spark, root)
    base = ledger_ops.build_ledger(t.ledger_extract, t.site_mergers)
    key = ["site", "year", "month", "code"]
    assert base.groupBy(*key).count().filter("count > 1").count() == 0
    shuffled = ledger_ops.build_ledger(
        t.ledger_extract.repartition(7, F.rand(seed=3)).orderBy(F.rand(seed=5)), t.site_mergers)
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def test_last_running_total_is_year_total_and_split_adds_up(spark, sf_dirs):
    for root in sf_dirs.values():
        ledger = jobs.clean_ledger(spark, root)
        running = finance.running_totals(ledger)
        last = running.withColumn("last", F.max("month").over(
            Window.partitionBy("site", "code", "year"))).filter("month = last")
        totals = ledger.groupBy("site", "code", "year").agg(F.sum("actual").alias("total"))
        bad = last.join(totals, ["site", "code", "year"]).filter("ytd_actual != total")
        assert bad.count() == 0
        split = finance.sales_income_split(ledger)
        assert split.filter("new_car + used_car != sales_income").count() == 0


def test_group_pnl_sums_to_ledger(spark, sf_dirs):
    root = sf_dirs["odd"]
    ledger = jobs.clean_ledger(spark, root)
    pnl = finance.group_consolidated_pnl(ledger).groupBy("code", "year").agg(
        F.sum("actual").alias("a"))
    led = ledger.groupBy("code", "year").agg(F.sum("actual").alias("b"))
    assert pnl.join(led, ["code", "year"], "full").filter("a <=> b").count() == led.count()


def test_first_n_months_and_order(spark, sf_dir):
    from ledgerline.operators.series import chronological, first_n_months
    ledger = jobs.clean_ledger(spark, sf_dir)
    firsts = first_n_months(ledger, 2)
    per = firsts.groupBy("site", "code", "year").agg(F.count(F.lit(1)).alias("n"),
                                                     F.max("month").alias("m"))
    assert per.filter("n > 2").count() == 0
    expected = ledger.groupBy("site", "code", "year").agg(
        F.least(F.count(F.lit(1)), F.lit(2)).alias("n"))
    assert per.join(expected, ["site", "code", "year", "n"]).count() == expected.count()
    rows = chronological(finance.income_scorecard(ledger)).collect()
    keys = [(r.site, r.year, r.month if r.month is not None else 99) for r in rows]
    assert keys == sorted(keys)
