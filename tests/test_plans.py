"""Physical-plan checks: analyses stay in the JVM, windows are partitioned, filters and column
pruning reach the Parquet scan, and the ledger build shuffles its rows once."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from ledgerline import jobs

ANALYSES = ["income_scorecard", "income_breakdown", "margin_per_unit_ytd", "running_totals",
            "prior_year_value", "transpose_metrics", "payroll_to_income_series",
            "payroll_to_income_month", "headcount", "headcount_breakdown", "service_income_kpis",
            "site_attainment_ranking", "all_codes_scorecard", "ledger_quality_report",
            "payroll_quality_report", "refresh_ledger", "refresh_payroll", "ingest_audit"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYSES)
def test_no_python_in_analyses(spark, sf_dir, name):
    plan = physical_plan(getattr(jobs, name)(spark, sf_dir))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas", plan)


@pytest.mark.parametrize("name", ANALYSES)
def test_windows_are_partitioned(spark, sf_dir, name):
    plan = physical_plan(getattr(jobs, name)(spark, sf_dir))
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), f"{name}: window without partition keys"


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_filters_and_columns_reach_the_scan(spark, sf_dir):
    plan = formatted_plan(jobs.income_breakdown(spark, sf_dir))
    scan = plan[plan.index("ledger_extract.parquet"):].split("\n\n")[0]
    pushed = next(line for line in scan.splitlines() if line.startswith("PushedFilters"))
    schema = next(line for line in scan.splitlines() if line.startswith("ReadSchema"))
    assert "In(code," in pushed and "EqualTo(year,2023)" in pushed
    assert "row_id" not in schema and "month_name" not in schema


def test_shuffles_carry_partial_aggregates(spark, sf_dir):
    """Every shuffle of the ledger build and of the job choice follows a map-side partial
    aggregate, so copies of a row never reach one task together."""
    for df in (jobs.clean_ledger(spark, sf_dir), jobs.primary_job(spark, sf_dir)):
        lines = physical_plan(df).splitlines()
        shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
        assert shuffles
        for i in shuffles:
            assert "partial_" in lines[i + 1] or "Sort [" in lines[i + 1] and \
                "partial_" in lines[i + 2], lines[i:i + 3]
