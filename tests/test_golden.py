"""Small hand-made inputs with answers worked out by hand."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.text import grouped_whole
from ledgerline.functions.numeric import clean_non_finite, scaled
from ledgerline.operators import ingest
from ledgerline.operators import payroll as payroll_ops
from ledgerline.plans import finance
from ledgerline.plans import payroll as pay
from ledgerline.sources.workbooks import payroll_register_parts

LEDGER_SCHEMA = ("site string, year int, month int, period date, code string, label string, "
                 "plan decimal(18,4), actual decimal(18,4)")
MLN = 1_000_000


def ledger(spark, rows):
    """Clean ledger rows from (site, year, month, code, plan, actual)."""
    def dec(x):
        return None if x is None else D(str(x))
    data = [(s, y, m, None, c, c, dec(p), dec(a)) for s, y, m, c, p, a in rows]
    return (spark.createDataFrame(data, LEDGER_SCHEMA)
            .withColumn("period", F.make_date("year", "month", F.lit(1))))


def test_income_scorecard_worked_example(spark):
    rows = []
    for m, (prior, plan, actual) in enumerate([(10, 11, 12.1), (8, 10, 9), (0, 12, 12)], 1):
        rows += [("s", 2022, m, "210", 0, prior * MLN), ("s", 2023, m, "210", plan * MLN,
                                                          actual * MLN)]
    out = {(r.month, r.is_total): r for r in
           finance.income_scorecard(ledger(spark, rows), year=2023, month=3).collect()}
    assert [out[(m, False)].attainment_pct for m in (1, 2, 3)] == [D("110.0"), D("90.0"),
                                                                   D("100.0")]
    assert [out[(m, False)].yoy_pct for m in (1, 2, 3)] == [D("121.0"), D("112.5"), None]
    assert [out[(m, False)].ytd_yoy_pct for m in (1, 2, 3)] == [D("121.0"), D("117.2"),
                                                                D("183.9")]
    assert [out[(m, False)].trend for m in (1, 2, 3)] == ["↗", "↘", "↗"]
    total = out[(None, True)]
    assert (total.prior_actual, total.plan, total.actual) == (D("18.000"), D("33.000"),
                                                              D("33.100"))
    assert total.attainment_pct == D("100.3") and total.ytd_yoy_pct is None
    assert total.prior_ytd is None and total.actual_ytd is None


def test_scorecard_keeps_only_months_present_in_both_years(spark):
    rows = [("s", 2022, 1, "210", 0, 5), ("s", 2023, 1, "210", 5, 5), ("s", 2023, 2, "210", 5, 5),
            ("t", 2023, 1, "210", 5, 5)]
    out = finance.income_scorecard(ledger(spark, rows), year=2023, month=2).collect()
    assert sorted((r.site, r.month or 0, r.is_total) for r in out) == [
        ("s", 0, True), ("s", 1, False)]


PAYROLL_SCHEMA = ("row_id long, site string, entity string, year int, month int, "
                  "employee_id long, employee_name string, position string, division string, "
                  "department string, base_salary decimal(18,4), calculated_pay decimal(18,4), "
                  "adjustment decimal(18,4), vacation_pay decimal(18,4), gross decimal(18,4), "
                  "card_salary decimal(18,4), card_bonus decimal(18,4), source string")

# Made-up people and amounts for one month; E1 and E2 belong to the same site.
PEOPLE = [
    ("E1", 1, "Person A", "механик", "ТЦ", "МЦ", 120000),
    ("E1", 2, "Person A", "маляр", "ТЦ", "КЦ", 30000),
    ("E1", 3, "Person B", "мастер", "ТЦ", "ИТР.МЦ", 100000),
    ("E1", 4, "Person C", "доплата", "ТЦ", "ДО", 90000),
    ("E1", 5, "Person C", "маляр", "ТЦ", "КЦ", 60000),
    ("E1", 6, "Person D", None, "ТЦ", "ОЗЧ", 50000),
    ("E2", 2, "Person E", "менеджер", "АС", "ОПА", 99999),
]


@pytest.fixture
def people(spark):
    rows = [(i, "s", e, 2023, 10, emp, name, pos, div, dep, None, None, None, None, D(g),
             D(g) / 2, None, e) for i, (e, emp, name, pos, div, dep, g) in enumerate(PEOPLE)]
    return spark.createDataFrame(rows, PAYROLL_SCHEMA)


def test_payroll_worked_example(spark, people):
    seg = pay.segment_payroll(people).first()
    assert (seg.total, seg.service, seg.mechanical) == (D("549999"), D("450000"), D("220000"))
    high = sorted((r.employee_name, r.gross) for r in pay.high_earners(people).collect())
    assert high == [("Person A", D("120000")), ("Person B", D("100000"))]
    hb = pay.headcount_breakdown(people).first()
    assert (hb.service, hb.mechanical, hb.body, hb.accessories, hb.other) == (4, 2, 1, 0, 1)
    hc = pay.headcount(people).first()
    assert (hc.total, hc.service, hc.sales, hc.by_id_service) == (5, 4, 1, 5)


def test_primary_job_ties_and_supplements(spark, people):
    kept = {r.employee_name: r.row_id for r in payroll_ops.primary_jobs(people).collect()}
    assert kept == {"Person A": 0, "Person B": 2, "Person C": 4, "Person D": 5, "Person E": 6}
    flags = {r.row_id: (r.is_primary, r.id_flag)
             for r in payroll_ops.flag_primary_ids(people).collect()}
    assert 3 not in flags
    assert flags[1] == (False, 1)


def test_card_share_handles_null_and_negative(spark):
    rows = [(1, 10.0, 5.0, 100.0), (2, 10.0, None, 100.0), (3, 10.0, 5.0, -50.0),
            (4, 10.0, 5.0, 0.0)]
    df = spark.createDataFrame(rows, "row_id long, card_salary double, card_bonus double, "
                                     "gross double")
    out = {r.row_id: (r.card, r.card_pct) for r in pay.card_share(df).collect()}
    assert out == {1: (D("15.0000"), D("15.0")), 2: (None, None), 3: (D("15.0000"), D("-30.0")),
                   4: (D("15.0000"), None)}


def test_whole_units_round_half_even(spark):
    amounts = [2.5, 3.5, None, -2.5] + [1.0] * 11
    cols = ", ".join(f"{c} double" for c in pay.R.PAYROLL_AMOUNTS)
    df = spark.createDataFrame([(1, *amounts, "E", 2023, 1)],
                               f"row_id long, {cols}, entity string, year int, month int")
    r = pay.payroll_whole_units(df).first()
    assert (r.rate_factor, r.base_salary, r.unpaid_days, r.unpaid_amount) == (
        D("2"), D("4"), None, D("-2"))


def test_small_ledger_cases(spark):
    l = ledger(spark, [
        ("s", 2023, 10, "210", 1000, 800), ("s", 2023, 10, "2630", 200, 180),
        ("s", 2023, 1, "ОМ", 0, 10 * MLN), ("s", 2023, 2, "ОМ", 0, 20 * MLN),
        ("s", 2023, 2, "розн_ам", 0, 4),
        ("s", 2023, 3, "220", 0, 100), ("s", 2023, 3, "1513", 0, 5),
        ("s", 2023, 3, "БуДох", 0, 20), ("s", 2023, 3, "1420", 0, 3), ("s", 2023, 3, "1514", 0, 2),
        ("s", 2023, 4, "2580н", 0, 200), ("s", 2023, 4, "2630", 0, 100),
        ("s", 2023, 4, "2670", 0, 50),
        ("s", 2020, 5, "60", 0, 1), ("s", 2022, 5, "60", 0, 2), ("s", 2023, 5, "60", 0, 3),
    ])
    share = finance.payroll_share_compliance(l, year=2023, month=10).first()
    assert (share.plan_share, share.actual_share, share.gap, share.overrun) == (
        D("20.00"), D("22.50"), D("2.50"), True)
    ytd = {r.month: r.ytd_margin_per_unit
           for r in finance.margin_per_unit_ytd(l, year=2023, month=2).collect()}
    assert ytd == {1: None, 2: D("7.500")}
    split = finance.sales_income_split(l, year=2023, month=3).filter("month = 3").first()
    assert (split.new_car, split.used_car) == (D("80.0000"), D("20.0000"))
    shares = finance.expense_shares(l, year=2023, month=4).filter("month = 4").first()
    assert (shares.p2630, shares.p2670, shares.p2710) == (D("50.00"), D("25.00"), D("0.00"))
    prior = {r.year: r.prior_actual for r in finance.prior_year_value(l)
             .filter("code = '60'").collect()}
    assert prior == {2020: None, 2022: None, 2023: D("2.0000")}


def test_ranking_ties_share_and_skip(spark):
    l = ledger(spark, [("a", 2023, 1, "210", 100, 120), ("b", 2023, 1, "210", 100, 120),
                       ("c", 2023, 1, "210", 100, 90), ("d", 2023, 1, "210", 0, 90)])
    ranks = {r.site: r.rank for r in finance.site_attainment_ranking(l).collect()}
    assert ranks == {"a": 1, "b": 1, "c": 3, "d": None}


def test_full_year_outlook_worked_example(spark):
    l = ledger(spark, [("a", 2023, 10, "60", 70, 80), ("a", 2023, 11, "60", 30, 999),
                       ("b", 2023, 12, "60", 5, 0), ("b", 2022, 12, "60", 1, 4),
                       ("c", 2022, 1, "60", 1, 1)])
    out = {r.site: r for r in finance.full_year_outlook(l, year=2023, month=10).collect()}
    assert set(out) == {"a", "b"}
    assert tuple(out["a"])[2:] == (80, 30, 110, 100, None, D("110.0"), None)
    assert tuple(out["b"])[2:] == (0, 5, 5, 5, 4, D("100.0"), D("125.0"))


def test_ramp_up_counts_reported_months_only(spark):
    l = ledger(spark, [("old", 2021, 12, "210", 0, 10), ("old", 2022, 1, "210", 0, 0),
                       ("old", 2022, 3, "210", 0, 15)]
               + [("new", 2022, m, "210", 1, 100 + m) for m in range(1, 13)]
               + [("new", 2023, 1, "210", 1, 5), ("new", 2021, 12, "60", 1, 1)])
    start = spark.createDataFrame([(202112,)], "period int")
    out = finance.site_ramp_up(l, start).orderBy("site", "n").collect()
    assert [(r.n, r.month) for r in out if r.site == "new"] == [(n, n) for n in range(1, 13)]
    assert all(r.opening_seen == (r.site == "new") for r in out)
    assert [(r.n, r.year, r.running_actual, r.pct_of_first) for r in out if r.site == "old"] == [
        (1, 2021, 10, D("100.0")), (2, 2022, 25, D("150.0"))]


def test_turnover_and_pay_of_the_same_people(spark):
    # Made-up people: (year, month, name, gross).
    jobs = [(2022, 12, "A", 100), (2022, 12, "B", 100), (2023, 1, "A", 110), (2023, 1, "C", 50),
            (2023, 1, "D", 50), (2023, 3, "A", 1), (2022, 1, "A", 100), (2022, 1, "C", None)]
    rows = [(at, "s", "E", year, month, at, name, None, "ТЦ", "МЦ", None, None, None, None,
             None if gross is None else D(gross), None, None, "f")
            for at, (year, month, name, gross) in enumerate(jobs)]
    people = spark.createDataFrame(rows, PAYROLL_SCHEMA)
    moves = {(r.year, r.month): tuple(r)[3:] for r in pay.staff_turnover(people).collect()}
    assert moves == {(2022, 1): (2, None, None, None), (2022, 12): (2, None, None, None),
                     (2023, 1): (3, 2, 1, D("50.0")), (2023, 3): (1, None, None, None)}
    assert [tuple(r) for r in pay.like_for_like_pay(people).collect()] == [
        ("s", 1, 1, 100, 110, D("10.0"))]


def test_restatements_of_covered_years(spark):
    old = [(1, "10", "x", "1", "5", "s", 2023, 1), (2, "20", None, "1", "7", "s", 2023, 1),
           (3, "30", "x", "1", "[---]", "s", 2023, 1), (4, "40", "x", "2", "2", "s", 2023, 1),
           (5, "10", "x", "1", "5", "s", 2022, 1)]
    extract = spark.createDataFrame(old, "row_id long, code string, label string, plan string, "
                                         "actual string, site string, year int, month int")
    new = [("s", 2023, 1, "10", D(1), D(6)), ("s", 2023, 1, "30", D(3), None), ("s", 2023, 1, "40", D(2), D(2))]
    fresh = spark.createDataFrame(new, "site string, year int, month int, code string, "
                                       "plan decimal(18,4), actual decimal(18,4)")
    out = ingest.ledger_restatements(extract.withColumn("source", F.lit("f")), fresh).collect()
    assert {r.code: tuple(r)[4:] for r in out} == {
        "10": ("changed", 1, 1, 5, 6, 1), "20": ("removed", 1, None, 7, None, -7),
        "30": ("added", None, 3, None, 0, 0)}


def test_amounts_that_are_no_number_count_as_null(spark):
    amounts = [float("nan"), float("inf"), -float("inf"), 1.5]
    out = spark.createDataFrame([(x,) for x in amounts], "x double").select(clean_non_finite("x"))
    assert [r[0] for r in out.collect()] == [None, None, None, 1.5]


def test_scaling_and_captions(spark):
    df = spark.createDataFrame([(D("1002500"),), (D("1003500"),), (D("-1234567.9"),)],
                               "x decimal(18,4)")
    out = df.select(scaled("x", 3).alias("m"), grouped_whole("x").alias("t")).collect()
    assert [r.m for r in out[:2]] == [D("1.002"), D("1.004")]
    assert out[2].t == "-1 234 567"


def test_register_names(spark):
    df = spark.createDataFrame([("/mnt/share/r/zp/2023/ZP-HND0323.xlsx",),
                                ("/mnt/share/r/zp/2022/ZP-M1222.xlsx",),
                                ("/mnt/share/r/zp/2022/ZP-A11222.xlsm",),
                                ("/mnt/share/r/zp/2022/notes.txt",)], "path string")
    entity, month, year = payroll_register_parts("path")
    got = [tuple(r) for r in df.select(entity, month, year).collect()]
    assert got == [("HND", 3, 2023), ("M", 12, 2022), ("A1", 12, 2022), (None, None, None)]
