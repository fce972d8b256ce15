"""Payroll build and the one-job-per-person choice.

``build_payroll`` attaches every register row to its ledger site; it is the table every payroll
analysis starts from. ``primary_jobs`` keeps one job per person, site and month (supplement and
bonus lines dropped), which is what headcounts count.

The entity table holds one row per payroll entity, so it grows with the number of legal
entities, not with the payroll; Spark broadcasts it when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import rules as R
from ledgerline.functions.numeric import AMOUNT, clean_non_finite

# Amounts the payroll analyses use, typed as decimal(18,4).
TYPED_AMOUNTS = ("base_salary", "calculated_pay", "adjustment", "vacation_pay", "gross",
                 "card_salary", "card_bonus")

PAYROLL_COLUMNS = ("row_id", "site", "entity", "year", "month", "employee_id", "employee_name",
                   "position", "division", "department", "base_salary", "calculated_pay",
                   "adjustment", "vacation_pay", "gross", "card_salary", "card_bonus", "source")

PERSON_KEY = ("site", "year", "month", "employee_name")


def build_payroll(extract: DataFrame, entities: DataFrame) -> DataFrame:
    """Register rows of mapped entities with their site; amounts as ``decimal(18,4)``,
    NULL where they are no finite number.

    Rows of entities missing from the entity table are left out (see the mapping audit).
    Repeated rows stay: each has its own ``row_id``.
    """
    rows = extract.join(entities.select("entity", "site"), "entity", "inner")
    cols = [clean_non_finite(c).cast(AMOUNT).alias(c) if c in TYPED_AMOUNTS else F.col(c)
            for c in PAYROLL_COLUMNS]
    return rows.select(*cols)


def card_amount(card_salary: str = "card_salary", card_bonus: str = "card_bonus"):
    """Card pay: salary plus bonus paid to card; NULL when either part is NULL."""
    return (F.col(card_salary).cast(AMOUNT) + F.col(card_bonus).cast(AMOUNT)).cast(AMOUNT)


def without_supplements(payroll: DataFrame, pattern: str = R.SUPPLEMENT_PATTERN) -> DataFrame:
    """Drop supplement and bonus lines (case-sensitive match in ``position``; NULL stays)."""
    return payroll.filter(F.col("position").isNull() | ~F.col("position").rlike(pattern))


def primary_jobs(payroll: DataFrame) -> DataFrame:
    """One kept job per person (exact name) within site, year and month.

    The best-paid job wins (NULL gross lowest), then the smaller source, then the smaller
    row_id. The choice is a min over an ordering struct, an aggregation with a map-side partial
    step: copies of a row, or a person with very many rows, collapse to one candidate per task
    before the shuffle, and namesakes merge as the rule requires.
    """
    rows = without_supplements(payroll)
    order = F.struct(F.col("gross").isNull().alias("no_gross"),
                     (-F.col("gross")).alias("neg_gross"),
                     F.col("source"), F.col("row_id"), F.col("entity"), F.col("employee_id"),
                     F.col("division"), F.col("department"), F.col("gross"))
    kept = rows.groupBy(*PERSON_KEY).agg(F.min(order).alias("k"))
    return kept.select(*PERSON_KEY, "k.row_id", "k.entity", "k.employee_id", "k.division",
                       "k.department", "k.gross")


def flag_primary_ids(payroll: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each row left after dropping supplements, flagged against the kept jobs.

    ``is_primary``: the row is its person's kept job. ``id_flag``: the row's personnel number is
    that of some kept job in the same site and month (any entity). One join on the row id gives
    the first flag and one on the distinct personnel numbers the second, so a number shared by
    very many rows is only a skewed join key, which adaptive execution splits. ``keep`` names further payroll columns to carry along.
    """
    id_key = ("site", "year", "month", "employee_id")
    rows = without_supplements(payroll).select("row_id", *id_key, *keep)
    kept = primary_jobs(payroll)
    chosen = kept.select("row_id").distinct().withColumn("_chosen", F.lit(True))
    numbers = kept.select(*id_key).distinct().withColumn("_number", F.lit(1))
    return (rows.join(chosen, "row_id", "left").join(numbers, list(id_key), "left")
            .select("row_id", *id_key, F.coalesce("_chosen", F.lit(False)).alias("is_primary"),
                    F.coalesce("_number", F.lit(0)).alias("id_flag"), *keep))


# Reference SQL (DuckDB dialect) over the raw tables for the payroll build and the job choice.
PAYROLL_SQL = """
SELECT p.row_id, e.site, p.entity, p.year, p.month, p.employee_id, p.employee_name, p.position,
       p.division, p.department,
       CAST(p.base_salary AS DECIMAL(18,4)) AS base_salary,
       CAST(p.calculated_pay AS DECIMAL(18,4)) AS calculated_pay,
       CAST(p.adjustment AS DECIMAL(18,4)) AS adjustment,
       CAST(p.vacation_pay AS DECIMAL(18,4)) AS vacation_pay,
       CAST(p.gross AS DECIMAL(18,4)) AS gross,
       CAST(p.card_salary AS DECIMAL(18,4)) AS card_salary,
       CAST(p.card_bonus AS DECIMAL(18,4)) AS card_bonus,
       p.source
FROM payroll_extract p JOIN site_entities e ON e.entity = p.entity
"""

NO_SUPPLEMENTS_SQL = f"""
SELECT * FROM ({PAYROLL_SQL}) p
WHERE position IS NULL OR NOT regexp_matches(position, 'доплат|бонус')
"""

PRIMARY_JOBS_SQL = f"""
SELECT site, year, month, employee_name, row_id, entity, employee_id, division, department, gross
FROM (
  SELECT *, row_number() OVER (PARTITION BY site, year, month, employee_name
                               ORDER BY gross DESC NULLS LAST, source, row_id) AS rn
  FROM ({NO_SUPPLEMENTS_SQL}) p
) r WHERE rn = 1
"""

FLAG_PRIMARY_IDS_SQL = f"""
WITH k AS ({PRIMARY_JOBS_SQL})
SELECT p.row_id, p.site, p.year, p.month, p.employee_id,
       p.row_id IN (SELECT row_id FROM k) AS is_primary,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM k WHERE k.site = p.site AND k.year = p.year
                              AND k.month = p.month AND k.employee_id = p.employee_id)
            THEN 1 ELSE 0 END AS INTEGER) AS id_flag
FROM ({NO_SUPPLEMENTS_SQL}) p
"""
