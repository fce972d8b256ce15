"""Series steps over the clean ledger: codes side by side, running sums, prior-year values.

Each step filters the ledger by code (and year and month where given) before it aggregates, so
the filters reach the Parquet scan; codes are put side by side with one conditional aggregation
instead of one join per code.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numeric import AMOUNT


def period_filter(year: int | Iterable[int] | None = None, first_month: int | None = None,
                  last_month: int | None = None) -> Column:
    """Predicate on the ``year`` and ``month`` columns; parts left as None are not filtered."""
    cond = F.lit(True)
    if year is not None:
        years = [year] if isinstance(year, int) else list(year)
        cond = cond & F.col("year").isin(years)
    if first_month is not None:
        cond = cond & (F.col("month") >= first_month)
    if last_month is not None:
        cond = cond & (F.col("month") <= last_month)
    return cond


def codes_side_by_side(ledger: DataFrame, columns: Mapping[str, str], *, measure: str = "actual",
                       keys: Iterable[str] = ("site", "year", "month"),
                       where: Column | None = None, extra_codes: Iterable[str] = ()) -> DataFrame:
    """One row per key where the ledger has any of the codes; one column per code.

    ``columns`` maps output column -> code. A code absent for a key gives 0. ``extra_codes`` also
    make a row appear without getting a column. The ledger is unique per (site, year, month,
    code), so each conditional sum picks one value.
    """
    codes = sorted(set(columns.values()) | set(extra_codes))
    rows = ledger.filter(F.col("code").isin(codes))
    if where is not None:
        rows = rows.filter(where)
    aggs = [F.coalesce(F.sum(F.when(F.col("code") == code, F.col(measure))), F.lit(0))
            .cast(AMOUNT).alias(name) for name, code in columns.items()]
    return rows.groupBy(*keys).agg(*aggs)


def codes_side_by_side_plan_actual(ledger: DataFrame, columns: Mapping[str, str], *,
                                   keys: Iterable[str] = ("site", "year", "month"),
                                   where: Column | None = None) -> DataFrame:
    """Like ``codes_side_by_side`` with two columns per code: ``<name>_plan``, ``<name>_actual``."""
    codes = sorted(set(columns.values()))
    rows = ledger.filter(F.col("code").isin(codes))
    if where is not None:
        rows = rows.filter(where)
    aggs = []
    for name, code in columns.items():
        for measure in ("plan", "actual"):
            aggs.append(F.coalesce(F.sum(F.when(F.col("code") == code, F.col(measure))), F.lit(0))
                        .cast(AMOUNT).alias(f"{name}_{measure}"))
    return rows.groupBy(*keys).agg(*aggs)


def weighted_sum(terms: Iterable[tuple[str, int]]) -> Column:
    """Signed sum of code columns already side by side: ``[("220", 1), ("1514", -1)]``."""
    out = None
    for name, weight in terms:
        term = F.col(name) * F.lit(weight)
        out = term if out is None else out + term
    return out.cast(AMOUNT)


def year_to_date(value: str | Column, partition: Iterable[str], order: str = "month") -> Column:
    """Running sum that restarts per partition (per site, code and year for a YTD)."""
    w = (Window.partitionBy(*partition).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(v).over(w)


def with_prior_year(ledger: DataFrame, measures: Iterable[str] = ("actual", "plan"),
                    prefix: str = "prior_") -> DataFrame:
    """Attach the same site, code and month of ``year - 1``; NULL when that year is absent.

    A range frame on ``year`` (-1, -1) finds exactly the previous year, not the previous row, so a
    missing year gives NULL rather than an older value.
    """
    w = Window.partitionBy("site", "code", "month").orderBy("year").rangeBetween(-1, -1)
    out = ledger
    for m in measures:
        out = out.withColumn(f"{prefix}{m}", F.max(m).over(w))
    return out


def chronological(df: DataFrame, keys: Iterable[str] = ("site", "year", "month")) -> DataFrame:
    """Order a final result by site and period, NULL months (total rows) last.

    A global sort is a range shuffle of its own, so apply it only to a report's output.
    """
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def first_n_months(df: DataFrame, n: int, series: Iterable[str] = ("site", "code", "year"),
                   order: str = "month") -> DataFrame:
    """The first ``n`` rows of every series by month; months missing from a series do not
    count. The limit is per series, so Spark keeps at most ``n`` rows per series before the
    shuffle."""
    w = Window.partitionBy(*series).orderBy(order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n).drop("_rank")


def with_position(rows: DataFrame) -> DataFrame:
    """Number each site's rows from 1 by year, month and row_id, as ``position``.

    Rows are numbered within their month and moved on by the sizes of the site's earlier months,
    so that a site's whole history never gathers in one task.
    """
    month = ["site", "year", "month"]
    sizes = rows.groupBy(*month).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("site").orderBy("year", "month").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = sizes.select(*[F.col(c).alias(f"_{c}") for c in month],
                          F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    same = [rows[c].eqNullSafe(starts[f"_{c}"]) for c in month]
    number = F.row_number().over(Window.partitionBy(*month).orderBy("row_id"))
    return rows.join(starts, same).select(
        *[rows[c] for c in rows.columns], (F.col("_start") + number).alias("position"))
