"""Every job with reference SQL returns exactly the SQL's rows and columns, on the smallest
tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators import ingest
from ledgerline.operators import ledger as ledger_ops
from ledgerline.operators import payroll as payroll_ops
from ledgerline.plans import finance, forecast, reports, service, structure
from ledgerline.plans import payroll as pay
from tests.conftest import assert_matches_sql, assert_same_rows, rows_of_spark

CASES = [
    ("resolve_merger_chains", ledger_ops.MERGER_CHAINS_SQL),
    ("build_ledger", ledger_ops.CLEAN_LEDGER_SQL),
    ("discarded_duplicate_rows", ledger_ops.DISCARDED_GROUPS_SQL),
    ("reported_months", ledger_ops.REPORTED_MONTHS_SQL),
    ("build_payroll", payroll_ops.PAYROLL_SQL),
    ("primary_job", payroll_ops.PRIMARY_JOBS_SQL),
    ("flag_primary_ids", payroll_ops.FLAG_PRIMARY_IDS_SQL),
    ("income_scorecard", finance.INCOME_SCORECARD_SQL),
    ("income_breakdown", finance.INCOME_BREAKDOWN_SQL),
    ("revenue_breakdown", finance.REVENUE_BREAKDOWN_SQL),
    ("expense_breakdown", finance.EXPENSE_BREAKDOWN_SQL),
    ("book_profit_breakdown", finance.BOOK_PROFIT_BREAKDOWN_SQL),
    ("net_profit_breakdown", finance.NET_PROFIT_BREAKDOWN_SQL),
    ("margin_breakdown", finance.MARGIN_BREAKDOWN_SQL),
    ("unit_mix", finance.UNIT_MIX_SQL),
    ("income_vs_prior_and_plan", finance.INCOME_VS_PRIOR_AND_PLAN_SQL),
    ("margin_per_unit", finance.MARGIN_PER_UNIT_SQL),
    ("margin_per_unit_ytd", finance.MARGIN_PER_UNIT_YTD_SQL),
    ("payroll_share_compliance", finance.PAYROLL_SHARE_COMPLIANCE_SQL),
    ("wage_ratio_plan_actual", finance.WAGE_RATIO_PLAN_ACTUAL_SQL),
    ("division_wage_share", finance.DIVISION_WAGE_SHARE_SQL),
    ("income_and_wages", finance.INCOME_AND_WAGES_SQL),
    ("sales_income_split", finance.SALES_INCOME_SPLIT_SQL),
    ("cumulative_vs_prior_year", finance.CUMULATIVE_VS_PRIOR_YEAR_SQL),
    ("expense_structure", finance.EXPENSE_STRUCTURE_SQL),
    ("expense_shares", finance.EXPENSE_SHARES_SQL),
    ("code_labels", finance.CODE_LABELS_SQL),
    ("indicator_value", finance.INDICATOR_VALUE_SQL),
    ("indicator_series", finance.INDICATOR_SERIES_SQL),
    ("two_year_trend", finance.TWO_YEAR_TREND_SQL),
    ("prior_year_value", finance.PRIOR_YEAR_VALUE_SQL),
    ("running_totals", finance.RUNNING_TOTALS_SQL),
    ("pivot_indicators", finance.PIVOT_INDICATORS_SQL),
    ("transpose_metrics", finance.TRANSPOSE_METRICS_SQL),
    ("series_bounds", finance.SERIES_BOUNDS_SQL),
    ("site_attainment_ranking", finance.SITE_ATTAINMENT_RANKING_SQL),
    ("all_codes_scorecard", finance.ALL_CODES_SCORECARD_SQL),
    ("group_consolidated_pnl", finance.GROUP_CONSOLIDATED_PNL_SQL),
    ("card_share", pay.CARD_SHARE_SQL),
    ("high_earners", pay.HIGH_EARNERS_SQL),
    ("payroll_by_month", pay.PAYROLL_BY_MONTH_SQL),
    ("payroll_month_total", pay.PAYROLL_MONTH_TOTAL_SQL),
    ("payroll_to_income_series", pay.PAYROLL_TO_INCOME_SERIES_SQL),
    ("payroll_to_income_month", pay.PAYROLL_TO_INCOME_MONTH_SQL),
    ("headcount", pay.HEADCOUNT_SQL),
    ("headcount_breakdown", pay.HEADCOUNT_BREAKDOWN_SQL),
    ("org_units", pay.ORG_UNITS_SQL),
    ("payroll_mapping_audit", pay.PAYROLL_MAPPING_AUDIT_SQL),
    ("payroll_whole_units", pay.PAYROLL_WHOLE_UNITS_SQL),
    ("payroll_quality_report", pay.PAYROLL_QUALITY_REPORT_SQL),
    ("payroll_ledger_reconciliation", pay.PAYROLL_LEDGER_RECONCILIATION_SQL),
    ("service_base", service.SERVICE_BASE_SQL),
    ("service_revenue_kpis", service.SERVICE_REVENUE_KPIS_SQL),
    ("service_income_kpis", service.SERVICE_INCOME_KPIS_SQL),
    ("site_labels", reports.SITE_LABELS_SQL),
    ("scorecard_display", reports.SCORECARD_DISPLAY_SQL),
    ("ledger_quality_report", reports.LEDGER_QUALITY_REPORT_SQL),
    ("site_kpi_panel", reports.SITE_KPI_PANEL_SQL),
    ("site_period_coverage", reports.SITE_PERIOD_COVERAGE_SQL),
    ("full_year_outlook", finance.FULL_YEAR_OUTLOOK_SQL),
    ("actuals_forecast", forecast.ACTUALS_FORECAST_SQL),
    ("same_structure_growth", structure.SAME_STRUCTURE_GROWTH_SQL),
    ("site_ramp_up", finance.SITE_RAMP_UP_SQL),
    ("profit_bridge", finance.PROFIT_BRIDGE_SQL),
    ("employment_spells", pay.EMPLOYMENT_SPELLS_SQL),
    ("staff_turnover", pay.STAFF_TURNOVER_SQL),
    ("like_for_like_pay", pay.LIKE_FOR_LIKE_PAY_SQL),
    ("ledger_restatements", ingest.LEDGER_RESTATEMENTS_SQL),
    ("refresh_ledger", ingest.LEDGER_ROWS_SQL),
    ("refresh_payroll", ingest.PAYROLL_ROWS_SQL),
    ("ingest_audit", ingest.INGEST_AUDIT_SQL),
    ("ledger_year_replace", ingest.LEDGER_YEAR_REPLACE_SQL),
    ("payroll_month_replace", ingest.PAYROLL_MONTH_REPLACE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_job_matches_sql(spark, sf_dirs, name, sql):
    for label, root in sf_dirs.items():
        assert_matches_sql(getattr(jobs, name)(spark, root), root, sql, f"{name} on {label}")


def test_writing_jobs_are_idempotent(spark, sf_dir):
    """Running a job that writes its table twice leaves one copy of every row."""
    first = jobs.ledger_year_replace(spark, sf_dir).count()
    again = jobs.ledger_year_replace(spark, sf_dir).count()
    assert first == again > 0


def test_daily_refresh_twice_gives_the_same(spark, sf_dir):
    first = rows_of_spark(jobs.daily_refresh(spark, sf_dir))
    assert_same_rows(rows_of_spark(jobs.daily_refresh(spark, sf_dir)), first)
    assert len(first) == len({site for site, *_ in first}) > 0


def test_management_report_holds_its_tables(spark, sf_dir):
    report = jobs.management_report(spark, sf_dir)
    assert report.columns == ["site", "section", "item", "year", "month", "metric", "value"]
    assert report.select("section").distinct().count() == 24
    for name, metric, keys in (("income_scorecard", "attainment_pct", ["site", "month"]),
                               ("payroll_to_income_month", "pct", ["site", "segment"]),
                               ("service_base", "mechanical", ["site", "month"])):
        rows = report.filter(F.col("section") == name).withColumnRenamed("item", "segment")
        assert_same_rows(rows_of_spark(rows.filter(F.col("metric") == metric).select(*keys, "value")),
                         rows_of_spark(getattr(jobs, name)(spark, sf_dir).select(*keys, metric)), name)
