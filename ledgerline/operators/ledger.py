"""Ledger build: typing, site mergers, consolidation and the one-row-per-code choice.

``build_ledger`` is the clean ledger every ledger analysis starts from, unique on
``(site, year, month, code)``. Analyses filter it by code, year and month; those filters only
touch grouping keys, so Catalyst pushes them through the aggregations into the Parquet scan and
each analysis reads only the lines it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numeric import AMOUNT, parse_amount, sum_or_zero
from ledgerline.rules import PLACEHOLDER

LEDGER_KEY = ("site", "year", "month", "code")
GROUP_KEY = ("site", "year", "month", "code", "label", "source")
LEDGER_COLUMNS = ("site", "year", "month", "period", "code", "label", "plan", "actual")


def resolve_merger_chains(mergers: DataFrame) -> DataFrame:
    """Follow each year's merger rules to the final successor site.

    One row per distinct ``(year, from_site)`` with ``final_site`` and ``hops`` (rules followed).
    A chain that returns to a site it already visited has NULL ``final_site`` and ``hops``.

    The rules of one year form a map from each site to its target and the rules followed, at
    most one entry per site. Replacing every target by its target's target doubles the steps
    taken, so about log2(rules) rounds reach the end of every acyclic chain; a site that could
    still move then is in, or leads into, a cycle. The rounds are a higher-order ``aggregate`` in
    the JVM: no job is started while the plan is built.
    """
    per_year = (mergers.groupBy("year")
                .agg(F.collect_set(F.struct("from_site", F.struct(
                    F.col("to_site").alias("site"), F.lit(1).cast("long").alias("hops")))).alias("r"))
                .select("year", F.map_from_entries("r").alias("rules")))

    def double(rules, _round):
        def follow(_site, end):
            beyond = F.try_element_at(rules, end["site"])
            return F.struct(F.coalesce(beyond["site"], end["site"]).alias("site"),
                            (end["hops"] + F.coalesce(beyond["hops"], F.lit(0))).alias("hops"))
        return F.transform_values(rules, follow)

    rounds = F.sequence(F.lit(0), F.ceil(F.log2(F.size("rules"))).cast("int"))
    ends = per_year.select("year", F.map_keys("rules").alias("moved"), F.explode(
        F.aggregate(rounds, F.col("rules"), double)).alias("from_site", "end"))
    settled = ~F.array_contains("moved", F.col("end.site"))
    return ends.select("year", "from_site", F.when(settled, F.col("end.site")).alias("final_site"),
                       F.when(settled, F.col("end.hops")).cast("int").alias("hops"))


def typed_ledger_rows(extract: DataFrame) -> DataFrame:
    """Drop placeholder actuals (``[---]``, the plan goes too) and type plan and actual.

    A blank actual stays; only the exact placeholder text drops a row.
    """
    return (extract
            .filter(~F.col("actual").eqNullSafe(PLACEHOLDER))
            .select("site", "year", "month", "code", "label", "source",
                    parse_amount("plan").alias("plan"), parse_amount("actual").alias("actual")))


def resolved_merger_rules(mergers: DataFrame) -> DataFrame:
    """``(year, site, final_site)`` for every site that a merger chain moves (cycles excluded)."""
    return (resolve_merger_chains(mergers)
            .filter(F.col("final_site").isNotNull())
            .select("year", F.col("from_site").alias("site"), "final_site"))


def remap_sites(rows: DataFrame, mergers: DataFrame,
                resolved: DataFrame | None = None) -> DataFrame:
    """Fold merged sites into their final successor for the year of each row.

    The resolved rule table has at most one row per (year, site); Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise. A cyclic chain leaves
    the site unchanged. Pass ``resolved`` (from ``resolved_merger_rules``) to reuse rules
    resolved once, as a stream does for all its micro-batches.
    """
    rules = resolved_merger_rules(mergers) if resolved is None else resolved
    joined = rows.join(rules, ["year", "site"], "left")
    return joined.withColumn("site", F.coalesce("final_site", "site")).drop("final_site")


def consolidate(rows: DataFrame) -> DataFrame:
    """Sum typed, remapped rows per (site, year, month, code, label, source).

    Rows with a NULL code or label are dropped; repeated rows count each time; a sum of only
    NULLs is 0. The sums combine map-side, so copies of a row, however many, leave each task as
    one partial sum; the one-row-per-code choice then shuffles only these group sums. Works on a
    batch and on a stream alike.
    """
    return (rows.filter(F.col("code").isNotNull() & F.col("label").isNotNull())
            .groupBy(*GROUP_KEY)
            .agg(sum_or_zero("plan").alias("plan"), sum_or_zero("actual").alias("actual")))


def ledger_groups(extract: DataFrame, mergers: DataFrame) -> DataFrame:
    """Sums of plan and actual per (site, year, month, code, label, source) after site mergers."""
    return consolidate(remap_sites(typed_ledger_rows(extract), mergers))


def _with_winner(groups: DataFrame, *age: str) -> DataFrame:
    # Smallest label, then smallest source (binary order) wins within (site, year, month, code).
    return (groups
            .groupBy(*LEDGER_KEY)
            .agg(F.min(F.struct("label", "source", *age, "plan", "actual")).alias("w")))


def clean_from_groups(groups: DataFrame, *age: str) -> DataFrame:
    """One row per (site, year, month, code): the group with the smallest (label, source).

    If ``groups`` also has outdated sums of some groups, name the column that is smallest for the latest
    sums (``age``). The ``source`` of the kept group then comes too.
    """
    return (_with_winner(groups, *age)
            .select("site", "year", "month",
                    F.make_date("year", "month", F.lit(1)).alias("period"),
                    "code", F.col("w.label").alias("label"),
                    F.col("w.plan").cast(AMOUNT).alias("plan"),
                    F.col("w.actual").cast(AMOUNT).alias("actual"),
                    *([F.col("w.source").alias("source")] if age else [])))


def build_ledger(extract: DataFrame, mergers: DataFrame) -> DataFrame:
    """The clean ledger: one typed row per (site, year, month, code) after site mergers.

    Columns: site, year, month, period (first day of the month), code, label, plan, actual.
    """
    return clean_from_groups(ledger_groups(extract, mergers))


def build_ledger_from_typed(rows: DataFrame, mergers: DataFrame) -> DataFrame:
    """The clean ledger over rows whose amounts are decimals already, as after an upsert."""
    return clean_from_groups(consolidate(remap_sites(rows, mergers)))


def build_ledger_with_source(extract: DataFrame, mergers: DataFrame) -> DataFrame:
    """``build_ledger`` plus the ``source`` of the kept group."""
    return (_with_winner(ledger_groups(extract, mergers))
            .select("site", "year", "month", "code", F.col("w.label").alias("label"),
                    F.col("w.source").alias("source"),
                    F.col("w.plan").cast(AMOUNT).alias("plan"),
                    F.col("w.actual").cast(AMOUNT).alias("actual")))


def discarded_groups(extract: DataFrame, mergers: DataFrame) -> DataFrame:
    """Every consolidated group that loses the one-row-per-code choice, with its sums.

    Together with the kept groups of ``build_ledger`` this holds every group exactly once, so
    amounts dropped by the choice stay visible.
    """
    groups = ledger_groups(extract, mergers)
    winners = _with_winner(groups).select(*LEDGER_KEY, F.col("w.label").alias("w_label"),
                                          F.col("w.source").alias("w_source"))
    return (groups.join(winners, list(LEDGER_KEY), "inner")
            .filter(~(F.col("label").eqNullSafe(F.col("w_label"))
                      & F.col("source").eqNullSafe(F.col("w_source"))))
            .select(*GROUP_KEY, "plan", "actual"))


def ledger_sites(extract: DataFrame, mergers: DataFrame) -> DataFrame:
    """Distinct sites of the clean ledger (any year), without building the whole ledger.

    A site is in the clean ledger exactly when some kept row, after mergers, has a code and a
    label; a one-column distinct with map-side combining finds them.
    """
    return typed_ledger_sites(typed_ledger_rows(extract), mergers)


def typed_ledger_sites(rows: DataFrame, mergers: DataFrame) -> DataFrame:
    """``ledger_sites`` over rows whose amounts are decimals already."""
    rows = remap_sites(rows, mergers)
    return (rows.filter(F.col("code").isNotNull() & F.col("label").isNotNull())
            .select("site").distinct())


def _rows_that_count(rows: DataFrame) -> DataFrame:
    """Extract rows that reach the clean ledger: with a code, a label and an actual other than
    the placeholder. Mergers don't change their periods."""
    return rows.filter(~F.col("actual").eqNullSafe(PLACEHOLDER) & F.col("code").isNotNull()
                       & F.col("label").isNotNull())


def latest_year(rows: DataFrame) -> DataFrame:
    """One row with the latest year, ``ymax``, of the clean ledger over these extract rows."""
    return _rows_that_count(rows).agg(F.max("year").alias("ymax"))


def earliest_period(rows: DataFrame) -> DataFrame:
    """One row with the first ``period`` of the clean ledger, as year * 100 + month."""
    return _rows_that_count(rows).agg(F.min(F.col("year") * 100 + F.col("month")).alias("period"))


def reported_months(ledger: DataFrame, latest: DataFrame, income_code: str = "210") -> DataFrame:
    """Months of the latest ledger year (over all sites) with positive actual income, per site."""
    return (ledger.filter((F.col("code") == income_code) & (F.col("actual") > 0))
            .join(latest, F.col("year") == F.col("ymax"), "inner")
            .select("site", "year", "month"))


# Reference SQL (DuckDB dialect) over the raw tables, stating what the ledger build returns.
# The merger walk follows rules until a site repeats; a repeat means a cycle and no remap.
MERGER_CHAINS_SQL = r"""
WITH RECURSIVE rules AS (SELECT DISTINCT year, from_site, to_site FROM site_mergers),
walk(year, from_site, cur, hops, seen) AS (
  SELECT year, from_site, to_site, 1, [from_site] FROM rules
  UNION ALL
  SELECT w.year, w.from_site, r.to_site, w.hops + 1, list_append(w.seen, w.cur)
  FROM walk w JOIN rules r ON r.year = w.year AND r.from_site = w.cur
  WHERE NOT list_contains(w.seen, w.cur)
),
ends AS (
  SELECT year, from_site, arg_max(cur, hops) AS cur,
         arg_max(list_contains(seen, cur), hops) AS cyclic, max(hops) AS hops
  FROM walk GROUP BY year, from_site
)
SELECT year, from_site, CASE WHEN NOT cyclic THEN cur END AS final_site,
       CAST(CASE WHEN NOT cyclic THEN hops END AS INTEGER) AS hops
FROM ends
"""

LEDGER_GROUPS_SQL = rf"""
SELECT site, year, month, code, label, source,
       CAST(coalesce(sum(plan), 0) AS DECIMAL(18,4)) AS plan,
       CAST(coalesce(sum(actual), 0) AS DECIMAL(18,4)) AS actual
FROM (
  SELECT coalesce(m.final_site, e.site) AS site, e.year, e.month, e.code, e.label, e.source,
         CASE WHEN regexp_full_match(e.plan, '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(e.plan AS DECIMAL(18,4)) END AS plan,
         CASE WHEN regexp_full_match(e.actual, '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(e.actual AS DECIMAL(18,4)) END AS actual
  FROM ledger_extract e
  LEFT JOIN ({MERGER_CHAINS_SQL}) m ON m.year = e.year AND m.from_site = e.site
  WHERE e.actual IS DISTINCT FROM '[---]'
) t
WHERE code IS NOT NULL AND label IS NOT NULL
GROUP BY site, year, month, code, label, source
"""

CLEAN_LEDGER_SQL = rf"""
SELECT site, year, month, make_date(year, month, 1) AS period, code, label, plan, actual
FROM (
  SELECT *, row_number() OVER (PARTITION BY site, year, month, code ORDER BY label, source) AS rn
  FROM ({LEDGER_GROUPS_SQL}) g
) r
WHERE rn = 1
"""

DISCARDED_GROUPS_SQL = rf"""
SELECT site, year, month, code, label, source, plan, actual
FROM (
  SELECT *, row_number() OVER (PARTITION BY site, year, month, code ORDER BY label, source) AS rn
  FROM ({LEDGER_GROUPS_SQL}) g
) r
WHERE rn > 1
"""

LEDGER_SITES_SQL = f"SELECT DISTINCT site FROM ({CLEAN_LEDGER_SQL}) l"

REPORTED_MONTHS_SQL = rf"""
WITH L AS ({CLEAN_LEDGER_SQL})
SELECT site, year, month FROM L
WHERE code = '210' AND actual > 0 AND year = (SELECT max(year) FROM L)
"""
