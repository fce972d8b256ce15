"""ledgerline: plan-versus-actual and payroll analytics for a multi-site dealer group on Spark.

The library turns raw ledger and payroll extracts (or the workbook grids they come from) into a
typed ledger and payroll table, then computes plan attainment, year-to-date and year-over-year
trends, revenue, margin, cost and profit breakdowns, payroll-to-income ratios, headcounts and
per-employee productivity for every site in one Spark plan.

Layout:

- ``sources``: table readers, workbook discovery and writers.
- ``functions``: column expressions (decimal parsing, rounding, percentages, labels, paths).
- ``operators``: reusable DataFrame -> DataFrame steps (ledger build, series, payroll people).
- ``plans``: the analyses and reports, each a function of DataFrames plus a job of
  ``(spark, root)`` that reads the tables of a folder.
- ``streaming``: incremental versions of the refresh jobs on Structured Streaming.
"""

REPORT_YEAR = 2023
REPORT_MONTH = 10
