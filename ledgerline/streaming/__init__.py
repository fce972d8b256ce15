"""Incremental jobs on Structured Streaming: the clean ledger and payroll totals kept current as
extract rows arrive, and both tables kept current as workbook files arrive."""
