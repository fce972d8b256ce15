"""Report jobs: each reads the tables of one data folder and returns the report DataFrame.

Every job takes ``(spark, root)``, where ``root`` holds one Parquet dataset per table (see
``sources.tables.TABLES``), and applies the standing report parameters (year
``REPORT_YEAR``, month ``REPORT_MONTH``). The analyses themselves are plain DataFrame functions
in ``plans``; call those directly for other periods, sites or rule tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import REPORT_MONTH, REPORT_YEAR, rules
from ledgerline.functions.numeric import clean_non_finite
from ledgerline.operators import ingest
from ledgerline.operators import ledger as ledger_ops
from ledgerline.operators import payroll as payroll_ops
from ledgerline.plans import finance, forecast
from ledgerline.plans import payroll as pay
from ledgerline.plans import reports, service, structure
from ledgerline.operators.series import period_filter, with_position
from ledgerline.session import work_dir
from ledgerline.sources import xlsx
from ledgerline.sources.csv_files import read_csv
from ledgerline.sources.tables import (EXTRACT_SCHEMAS, Tables, read_extract_csv, write_csv,
                                       write_table)


def clean_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The clean ledger of a folder's extract, built lazily (not written)."""
    t = Tables(spark, root)
    return ledger_ops.build_ledger(t.ledger_extract, t.site_mergers)


def clean_ledger_sites(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sites of the clean ledger, without building the whole ledger."""
    t = Tables(spark, root)
    return ledger_ops.ledger_sites(t.ledger_extract, t.site_mergers)


def clean_payroll(spark: SparkSession, root: str) -> DataFrame:
    """The payroll table of a folder's extract, built lazily (not written)."""
    t = Tables(spark, root)
    return payroll_ops.build_payroll(t.payroll_extract, t.site_entities)


# Ledger build and building blocks


def build_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean ledger (partitioned by year) to the work folder and return it."""
    return write_table(clean_ledger(spark, root), work_dir(spark, root, "clean_ledger"),
                       partition_by=("year",))


def build_payroll(spark: SparkSession, root: str) -> DataFrame:
    """Write the payroll table (partitioned by year) to the work folder and return it."""
    return write_table(clean_payroll(spark, root), work_dir(spark, root, "payroll"),
                       partition_by=("year",))


def discarded_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated ledger groups that lose the one-row-per-code choice."""
    t = Tables(spark, root)
    return ledger_ops.discarded_groups(t.ledger_extract, t.site_mergers)


def resolve_merger_chains(spark: SparkSession, root: str) -> DataFrame:
    """Each year's merger rules followed to the final successor site."""
    return ledger_ops.resolve_merger_chains(Tables(spark, root).site_mergers)


def reported_months(spark: SparkSession, root: str) -> DataFrame:
    """Months of the latest ledger year with positive actual income, per site."""
    return ledger_ops.reported_months(
        clean_ledger(spark, root), ledger_ops.latest_year(Tables(spark, root).ledger_extract))


def code_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every code used in the ledger with its catalogue label, or the code itself."""
    t = Tables(spark, root)
    return finance.code_labels(t.ledger_extract, t.ledger_codes)


def indicator_value(spark: SparkSession, root: str) -> DataFrame:
    """Plan and actual of income for the report month for every site, 0 if absent."""
    return finance.indicator_value(clean_ledger(spark, root), clean_ledger_sites(spark, root))


def indicator_series(spark: SparkSession, root: str) -> DataFrame:
    """Monthly plan and actual of income for the report year to date."""
    return finance.indicator_series(clean_ledger(spark, root))


def two_year_trend(spark: SparkSession, root: str) -> DataFrame:
    """Plan and actual of the trend lines in millions, from January of the prior year."""
    return finance.two_year_trend(clean_ledger(spark, root))


def prior_year_value(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger value beside the same month of the previous year."""
    return finance.prior_year_value(clean_ledger(spark, root))


def running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date plan, actual and attainment for every ledger line."""
    return finance.running_totals(clean_ledger(spark, root))


def pivot_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Income, sales, service income and wages side by side per site and month."""
    return finance.pivot_indicators(clean_ledger(spark, root))


def transpose_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Income and wage lines as rows with one column per month of the report year."""
    return finance.transpose_metrics(clean_ledger(spark, root))


def series_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Lowest and highest chart value per site, always including zero."""
    return finance.series_bounds(clean_ledger(spark, root))


# Ledger analyses


def income_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """The flagship income scorecard per site, with running totals and a total row."""
    return finance.income_scorecard(clean_ledger(spark, root))


def payroll_share_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Report-month ledger wages as a share of income, plan against actual."""
    return finance.payroll_share_compliance(clean_ledger(spark, root))


def income_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Monthly income with its sales and service parts, in millions."""
    return finance.income_breakdown(clean_ledger(spark, root))


def income_vs_prior_and_plan(spark: SparkSession, root: str) -> DataFrame:
    """Monthly income: prior-year actual, actual and plan, in millions."""
    return finance.income_vs_prior_and_plan(clean_ledger(spark, root))


def margin_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Monthly operating margin and its components, in millions."""
    return finance.margin_breakdown(clean_ledger(spark, root))


def unit_mix(spark: SparkSession, root: str) -> DataFrame:
    """Monthly vehicles sold by channel, unscaled."""
    return finance.unit_mix(clean_ledger(spark, root))


def margin_per_unit(spark: SparkSession, root: str) -> DataFrame:
    """Monthly margin, its components, new vehicles sold and margin per new vehicle."""
    return finance.margin_per_unit(clean_ledger(spark, root))


def margin_per_unit_ytd(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date margin, new vehicles and margin per new vehicle."""
    return finance.margin_per_unit_ytd(clean_ledger(spark, root))


def wage_ratio_plan_actual(spark: SparkSession, root: str) -> DataFrame:
    """Ledger wages as a percentage of income for site, sales and service."""
    return finance.wage_ratio_plan_actual(clean_ledger(spark, root))


def division_wage_share(spark: SparkSession, root: str) -> DataFrame:
    """Each division's ledger wages as a percentage of total income."""
    return finance.division_wage_share(clean_ledger(spark, root))


def income_and_wages(spark: SparkSession, root: str) -> DataFrame:
    """Monthly total income beside ledger wages, in millions."""
    return finance.income_and_wages(clean_ledger(spark, root))


def sales_income_split(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales income split into new-car and used-car income."""
    return finance.sales_income_split(clean_ledger(spark, root))


def revenue_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue with its sales and service parts, in millions."""
    return finance.revenue_breakdown(clean_ledger(spark, root))


def expense_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Monthly fixed costs with administration, sales and service parts."""
    return finance.expense_breakdown(clean_ledger(spark, root))


def book_profit_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Monthly balance-sheet profit with its sales and service parts."""
    return finance.book_profit_breakdown(clean_ledger(spark, root))


def net_profit_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Monthly net profit with its sales and service parts."""
    return finance.net_profit_breakdown(clean_ledger(spark, root))


def cumulative_vs_prior_year(spark: SparkSession, root: str) -> DataFrame:
    """Monthly and running amounts of revenue, costs and profits for two years."""
    return finance.cumulative_vs_prior_year(clean_ledger(spark, root))


def expense_structure(spark: SparkSession, root: str) -> DataFrame:
    """Monthly fixed costs and their thirteen categories, in millions."""
    return finance.expense_structure(clean_ledger(spark, root))


def expense_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each cost category as a percentage of the reported fixed-costs total."""
    return finance.expense_shares(clean_ledger(spark, root))


def site_attainment_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Sites ranked by year-to-date income plan attainment."""
    return finance.site_attainment_ranking(clean_ledger(spark, root))


def all_codes_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Attainment and growth, monthly and year to date, for every line and site."""
    return finance.all_codes_scorecard(clean_ledger(spark, root))


def group_consolidated_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger line summed over all sites by month, with year-to-date totals."""
    return finance.group_consolidated_pnl(clean_ledger(spark, root))


def full_year_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Actuals to date plus the plan of the remaining months, per site and ledger line."""
    return finance.full_year_outlook(clean_ledger(spark, root))


def actuals_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The remaining months of the year for every site and ledger line, from past actuals alone."""
    return forecast.actuals_forecast(clean_ledger(spark, root))


def same_structure_growth(spark: SparkSession, root: str) -> DataFrame:
    """Growth of every ledger line with earlier years regrouped under today's sites."""
    return structure.same_structure_growth(clean_ledger(spark, root), Tables(spark, root).site_mergers)


def profit_bridge(spark: SparkSession, root: str) -> DataFrame:
    """What each income and cost line adds to or takes from every site's profit to date."""
    return finance.profit_bridge(clean_ledger(spark, root))


def site_ramp_up(spark: SparkSession, root: str) -> DataFrame:
    """Income of each site's first twelve reported months."""
    return finance.site_ramp_up(clean_ledger(spark, root), ledger_ops.earliest_period(
        Tables(spark, root).ledger_extract))


# Payroll analyses


def card_share(spark: SparkSession, root: str) -> DataFrame:
    """Per payroll row, the pay sent to card and its share of gross pay."""
    return pay.card_share(Tables(spark, root).payroll_extract)


def high_earners(spark: SparkSession, root: str) -> DataFrame:
    """Report-month payroll rows at or above the salary limit."""
    return pay.high_earners(clean_payroll(spark, root))


def payroll_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Register payroll per site for each month of the report year to date."""
    return pay.payroll_by_month(clean_payroll(spark, root))


def payroll_month_total(spark: SparkSession, root: str) -> DataFrame:
    """Register payroll of the report month for every listed site, 0 if none."""
    return pay.payroll_month_total(clean_payroll(spark, root), Tables(spark, root).dealer_sites)


def payroll_to_income_series(spark: SparkSession, root: str) -> DataFrame:
    """Payroll as a percentage of ledger income for the fourteen segments, by month."""
    return pay.payroll_to_income_series(clean_ledger(spark, root), clean_payroll(spark, root))


def payroll_to_income_month(spark: SparkSession, root: str) -> DataFrame:
    """Report-month payroll-to-income for every site and segment."""
    return pay.payroll_to_income_month(clean_ledger(spark, root), clean_payroll(spark, root),
                                       clean_ledger_sites(spark, root))


def primary_job(spark: SparkSession, root: str) -> DataFrame:
    """Each person's best-paid job per site and month, supplements left out."""
    return payroll_ops.primary_jobs(clean_payroll(spark, root))


def flag_primary_ids(spark: SparkSession, root: str) -> DataFrame:
    """Payroll rows flagged as kept jobs and by personnel number of a kept job."""
    return payroll_ops.flag_primary_ids(clean_payroll(spark, root))


def headcount(spark: SparkSession, root: str) -> DataFrame:
    """People per site and month by division, one kept job each."""
    return pay.headcount(clean_payroll(spark, root))


def headcount_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Seven service headcounts per site and month."""
    return pay.headcount_breakdown(clean_payroll(spark, root))


def staff_turnover(spark: SparkSession, root: str) -> DataFrame:
    """People who joined and left each site month by month."""
    return pay.staff_turnover(clean_payroll(spark, root))


def employment_spells(spark: SparkSession, root: str) -> DataFrame:
    """Each unbroken stay of a person at a site. Gross pay that is no number counts as missing."""
    t = Tables(spark, root)
    extract = t.payroll_extract.withColumn("gross", clean_non_finite("gross"))
    return pay.employment_spells(payroll_ops.build_payroll(extract, t.site_entities))


def like_for_like_pay(spark: SparkSession, root: str) -> DataFrame:
    """Pay growth of people employed at a site in the same month of both years."""
    return pay.like_for_like_pay(clean_payroll(spark, root))


def approx_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct people per site and month, for monitoring at scale."""
    return pay.approx_headcount(clean_payroll(spark, root))


def gross_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of gross pay per department."""
    return pay.gross_percentiles(clean_payroll(spark, root))


def org_units(spark: SparkSession, root: str) -> DataFrame:
    """Organisational units seen in the payroll, with first and last period."""
    return pay.org_units(clean_payroll(spark, root))


def payroll_mapping_audit(spark: SparkSession, root: str) -> DataFrame:
    """Payroll entities without a site and sites without payroll."""
    t = Tables(spark, root)
    return pay.payroll_mapping_audit(t.payroll_extract, t.site_entities, t.dealer_sites)


def payroll_whole_units(spark: SparkSession, root: str) -> DataFrame:
    """Payroll rows with every amount rounded half-even to whole units."""
    return pay.payroll_whole_units(Tables(spark, root).payroll_extract)


def payroll_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Data problems of the payroll extract per entity and month."""
    t = Tables(spark, root)
    return pay.payroll_quality_report(t.payroll_extract, t.site_entities)


def payroll_ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Register payroll against the ledger wage line per site and month."""
    return pay.payroll_ledger_reconciliation(clean_ledger(spark, root), clean_payroll(spark, root))


# Ingest: workbooks to tables, audit, and upserts into the accumulated tables


def refresh_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Read accepted ledger workbooks into the long ledger; replace the table, by year."""
    t = Tables(spark, root)
    rows = ingest.ledger_rows(t.ledger_sheet_rows, t.workbook_files, t.dealer_sites)
    return write_table(rows, work_dir(spark, root, "ledger_rows"), partition_by=("year",))


def refresh_payroll(spark: SparkSession, root: str) -> DataFrame:
    """Read accepted payroll registers into the payroll table; replace the table, by year."""
    t = Tables(spark, root)
    rows = ingest.payroll_rows(t.payroll_sheet_rows, t.workbook_files)
    return write_table(rows, work_dir(spark, root, "payroll_rows"), partition_by=("year",))


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Accepted files with nothing readable and configured sheets missing."""
    t = Tables(spark, root)
    return ingest.ingest_audit(t.workbook_files, t.ledger_sheet_rows, t.payroll_sheet_rows,
                               t.dealer_sites)


def ledger_year_replace(spark: SparkSession, root: str) -> DataFrame:
    """Upsert freshly read workbooks into the accumulated ledger by (site, year) and write it."""
    t = Tables(spark, root)
    fresh = write_table(
        ingest.ledger_rows(t.ledger_sheet_rows, t.workbook_files, t.dealer_sites),
        work_dir(spark, root, "ledger_merged_new_rows"), partition_by=("year",))
    merged = ingest.replace_site_years(t.ledger_extract, fresh)
    return write_table(merged, work_dir(spark, root, "ledger_merged"), partition_by=("year",))


def ledger_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Ledger figures that the freshly read workbooks change, add or remove."""
    t = Tables(spark, root)
    fresh = write_table(
        ingest.ledger_rows(t.ledger_sheet_rows, t.workbook_files, t.dealer_sites),
        work_dir(spark, root, "ledger_restatements_new_rows"), partition_by=("year",))
    return ingest.ledger_restatements(t.ledger_extract, fresh)


def payroll_month_replace(spark: SparkSession, root: str) -> DataFrame:
    """Upsert freshly read registers into the accumulated payroll by entity-month and write it."""
    t = Tables(spark, root)
    fresh = write_table(ingest.payroll_rows(t.payroll_sheet_rows, t.workbook_files),
                        work_dir(spark, root, "payroll_merged_new_rows"))
    merged = ingest.replace_entity_months(t.payroll_extract, fresh)
    return write_table(merged, work_dir(spark, root, "payroll_merged"), partition_by=("year",))


def workbook_grids(spark: SparkSession, root: str) -> DataFrame:
    """Decode the accepted ledger and payroll workbooks into sheet grids."""
    t = Tables(spark, root)
    return xlsx.workbook_grids(t.workbook_contents, t.dealer_sites)


def ledger_csv_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write both extracts as CSV, the ledger in order of site and period, and read the ledger
    back with each row's position in its site."""
    t = Tables(spark, root)
    ledger, payroll = (work_dir(spark, root, f"csv/{name}") for name in EXTRACT_SCHEMAS)
    order = ("site", "year", "month", "row_id")
    write_csv(t.ledger_extract.repartitionByRange(*order).sortWithinPartitions(*order), ledger)
    write_csv(t.payroll_extract, payroll)
    return with_position(read_extract_csv(spark, ledger, "ledger_extract"))


def take_over_csv(spark: SparkSession, root: str, ledger_csv: str, payroll_csv: str) -> DataFrame:
    """Read the ledger and payroll that the desktop application left as CSV, store both by year, and
    return the clean ledger of the rows that name a month, a site and a source."""
    def keep(path: str, columns: dict, name: str) -> DataFrame:
        return write_table(read_csv(spark, path, columns), work_dir(spark, root, f"taken_over/{name}"), ("year",))

    keep(payroll_csv, rules.PAYROLL_CSV_COLUMNS, "payroll")
    ledger = keep(ledger_csv, rules.LEDGER_CSV_COLUMNS, "ledger")
    return ledger_ops.build_ledger(ledger.dropna(subset=["month_name", "site", "source"]),
                                   Tables(spark, root).site_mergers)


# Service matrix and report tables


def service_base(spark: SparkSession, root: str) -> DataFrame:
    """Monthly service matrix: headcounts, hours, revenue, income and profit lines."""
    return service.service_base(clean_ledger(spark, root), clean_payroll(spark, root))


def service_revenue_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Service revenue per head and by shop, in millions."""
    return service.service_revenue_kpis(service_base(spark, root))


def service_income_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Service income per head, per productive head and by shop, with profit per head."""
    return service.service_income_kpis(service_base(spark, root))


def site_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display name of every ledger site, or its code when it is not listed."""
    return reports.site_labels(clean_ledger_sites(spark, root), Tables(spark, root).dealer_sites)


def scorecard_display(spark: SparkSession, root: str) -> DataFrame:
    """Text captions of the income scorecard rows."""
    return reports.scorecard_display(clean_ledger(spark, root))


def ledger_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Data problems of the raw ledger extract per site and year."""
    return reports.ledger_quality_report(Tables(spark, root).ledger_extract)


def _kpi_panel(spark: SparkSession, root: str, job: str, ledger: DataFrame, payroll: DataFrame,
               sites: DataFrame) -> DataFrame:
    """The KPI panel over a clean ledger and a payroll table.

    Five analyses read the two tables, so the months they need are written first (in folders of
    the calling job, so a concurrent run of another one cannot replace them mid-read).
    """
    ledger = write_table(
        ledger.filter(period_filter([REPORT_YEAR - 1, REPORT_YEAR], 1, REPORT_MONTH)),
        work_dir(spark, root, f"{job}/clean_ledger"), partition_by=("year",))
    payroll = write_table(payroll.filter(period_filter(REPORT_YEAR, REPORT_MONTH, REPORT_MONTH)),
                          work_dir(spark, root, f"{job}/payroll"))
    return reports.site_kpi_panel(ledger, payroll, sites)


def site_kpi_panel(spark: SparkSession, root: str) -> DataFrame:
    """One row per site with its headline figures from ledger and payroll."""
    return _kpi_panel(spark, root, "site_kpi_panel", clean_ledger(spark, root),
                      clean_payroll(spark, root), clean_ledger_sites(spark, root))


def merge_delivery(spark: SparkSession, root: str, job: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the delivered workbooks and replace what they cover in ledger and payroll; return the
    clean ledger, the payroll and the ledger's sites over the merged tables.

    Written to the job's work folder: the decoded grids, the files and sheets that can't be read
    (``unreadable``), and both merged tables by year. Every write replaces its whole table, so a
    rerun after a stop gives the same tables. Register rows have their sheet row as ``row_id``.
    """
    t = Tables(spark, root)

    def keep(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
        return write_table(df, work_dir(spark, root, f"{job}/{name}"), partition_by)

    grids = keep(xlsx.workbook_grids(t.workbook_contents, t.dealer_sites), "grids")
    keep(grids.filter("status <> 'ok'").select("kind", "source", "sheet", "status"), "unreadable")
    files = t.workbook_contents.select("path")
    readable = grids.filter("status = 'ok'").select("kind", "source", "sheet", "row_no", "cells")
    ledger = keep(ingest.replace_site_years(t.ledger_extract, keep(ingest.ledger_rows(
        readable.filter("kind = 'ledger'"), files, t.dealer_sites), "new_ledger_rows")),
        "merged_ledger", "year")
    payroll = keep(ingest.replace_entity_months(t.payroll_extract, keep(ingest.payroll_rows(
        readable.filter("kind = 'payroll'"), files), "new_payroll_rows")), "merged_payroll", "year")
    return (ledger_ops.build_ledger_from_typed(ledger, t.site_mergers),
            payroll.withColumn("row_id", F.coalesce("row_ref", "row_no")).join(
                t.site_entities.select("entity", "site"), "entity"),
            ledger_ops.typed_ledger_sites(ledger, t.site_mergers))


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Read the delivered workbooks, replace what they cover in ledger and payroll, and return the
    KPI panel over the merged tables (see ``merge_delivery`` for the tables written)."""
    return _kpi_panel(spark, root, "daily_refresh", *merge_delivery(spark, root, "daily_refresh"))


def _management_report(spark: SparkSession, root: str, job: str, ledger: DataFrame, payroll: DataFrame,
                       sites: DataFrame, **options) -> DataFrame:
    """The management report over a clean ledger and a payroll table, which are written first since
    every section reads them. All tables go to folders of the calling job."""
    ledger = write_table(ledger.filter(period_filter([REPORT_YEAR - 1, REPORT_YEAR])),
                         work_dir(spark, root, f"{job}/clean_ledger"), partition_by=("year",))
    payroll = write_table(payroll.filter(period_filter(REPORT_YEAR)),
                          work_dir(spark, root, f"{job}/payroll"))
    report = reports.management_report(ledger, payroll, sites, **options)
    return write_table(report.repartition("site"), work_dir(spark, root, f"{job}/report"),
                       partition_by=("site",))


def management_report(spark: SparkSession, root: str) -> DataFrame:
    """All tables of the monthly report in one long form, written by site so that one site's part
    can be read alone. The ledger and payroll they share are built once."""
    return _management_report(spark, root, "management_report", clean_ledger(spark, root),
                              clean_payroll(spark, root), clean_ledger_sites(spark, root))


def refresh_impact(spark: SparkSession, root: str) -> DataFrame:
    """Figures of the management report that the delivered workbooks change, add or remove.

    High earners are left out: their items are row numbers, which register rows don't share with the
    extract.
    """
    old = _management_report(spark, root, "refresh_impact/old", clean_ledger(spark, root),
                             clean_payroll(spark, root), clean_ledger_sites(spark, root),
                             high_earners=False)
    new = _management_report(spark, root, "refresh_impact/new",
                             *merge_delivery(spark, root, "refresh_impact/delivery"), high_earners=False)
    return reports.report_changes(old, new)


def site_period_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per site and month of the report year: ledger lines, income, payroll rows, completeness."""
    return reports.site_period_coverage(clean_ledger(spark, root), clean_payroll(spark, root))
