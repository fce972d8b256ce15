"""Readers and writers for the tables of one data folder (one Parquet dataset per table)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables a data folder holds: the two accumulated extracts, the two workbook grids, the file
# listing of the share, and the small dimension and rule tables.
TABLES = (
    "ledger_extract",
    "payroll_extract",
    "ledger_sheet_rows",
    "payroll_sheet_rows",
    "workbook_files",
    "workbook_contents",
    "dealer_sites",
    "site_entities",
    "site_mergers",
    "ledger_codes",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a data folder. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).ledger_extract``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                replace: str = "all") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    ``replace="all"`` replaces the whole table, so a rerun after a stop leaves exactly one copy.
    ``replace="partitions"`` replaces only the partitions present in ``df`` and keeps the
    others. Spark's commit protocol makes each attempt all-or-nothing: a lost executor's tasks
    are retried and their partial files never become visible.
    """
    mode = "static" if replace == "all" else "dynamic"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# Column types of the two accumulated extracts when they are exchanged as headed CSV files.
EXTRACT_SCHEMAS = {
    "ledger_extract": ("row_id long, code string, label string, plan string, actual string, "
                       "month_name string, site string, source string, year int, month int"),
    "payroll_extract": ("row_id long, employee_id long, employee_name string, position string, "
                        "rate_factor double, base_salary double, unpaid_days double, "
                        "unpaid_amount double, sick_days double, sick_pay double, "
                        "calculated_pay double, adjustment double, vacation_pay double, "
                        "gross double, card_salary double, card_bonus double, advance double, "
                        "fines double, payable double, division string, department string, "
                        "source string, entity string, month int, year int"),
}


# Keep text exactly: no trimming of leading or trailing spaces on either side, quotes doubled.
CSV_TEXT_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false",
                    "ignoreTrailingWhiteSpace": "false", "quote": '"', "escape": '"'}


def _plain_line(text: str) -> Column:
    """Text on one line: backslash and line breaks escaped, NULL as ``\\N``, empty as ``\\E``."""
    line = F.replace(F.col(text), F.lit("\\"), F.lit("\\\\"))
    line = F.replace(F.replace(line, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
    return F.when(F.col(text).isNull(), "\\N").when(F.col(text) == "", "\\E").otherwise(line)


def _original_text(line: str) -> Column:
    parts = F.transform(F.split(F.col(line), r"\\\\", -1), lambda part: F.replace(
        F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return (F.when(F.col(line) == "\\E", "").when(F.col(line) != "\\N", F.array_join(parts, "\\")))


def _texts(df: DataFrame, change: Callable[[str], Column]) -> DataFrame:
    return df.withColumns({name: change(name) for name, kind in df.dtypes if kind == "string"})


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV in place of what was there. Each row takes one line, so that
    large files can be read in parallel."""
    _texts(df, _plain_line).write.mode("overwrite").options(**CSV_TEXT_OPTIONS).csv(path)


def read_extract_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read an extract that ``write_csv`` wrote, with its declared types (no inference, so a code
    such as ``2630`` stays text). Every value equals the original."""
    rows = (spark.read.schema(EXTRACT_SCHEMAS[name]).options(**CSV_TEXT_OPTIONS)
            .option("mode", "FAILFAST").option("enforceSchema", False).csv(path))
    return _texts(rows, _original_text)


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = ("year",)) -> None:
    """Write a table snapshot twice: headed CSV for people and Parquet (by year) for jobs.

    Both replace the previous snapshot at ``<path>/csv`` and ``<path>/parquet``.
    """
    write_csv(df, f"{path}/csv")
    write_table(df, f"{path}/parquet", partition_by=partition_by)
