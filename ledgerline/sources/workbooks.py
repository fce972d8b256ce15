"""Workbook discovery on the file share: which ledger workbooks and payroll registers to read.

The share keeps one folder per region, ``/mnt/share/<region>/``, with year folders below it.
Selection works on the file listing (one row per file), so it costs one scan of a small table
and no file is opened before it is accepted. Stop words are matched only below the region
folder, so a word in the share's own path cannot reject every file.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import rules as R


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """Last component of a path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def parent_name(path: Column | str) -> Column:
    """Name of the folder that holds the file."""
    return F.regexp_extract(_col(path), r"([^/]*)/[^/]*$", 1)


def share_region(path: Column | str) -> Column:
    """Region folder of a path under the share root; NULL for a path outside it."""
    p = _col(path)
    return F.when(p.rlike(R.SHARE_ROOT_PATTERN), F.regexp_extract(p, R.SHARE_ROOT_PATTERN, 1))


def below_region(path: Column | str) -> Column:
    """The part of a path after ``/mnt/share/<region>/``; the whole path outside the share."""
    p = _col(path)
    return F.when(p.rlike(R.SHARE_ROOT_PATTERN),
                  F.regexp_extract(p, R.SHARE_ROOT_PATTERN, 2)).otherwise(p)


def _contains_any(text: Column, words: Iterable[str]) -> Column:
    out = F.lit(False)
    for w in words:
        out = out | (F.instr(text, w) > 0)
    return out


def _folder_has_year(path: Column | str, years: Iterable[int]) -> Column:
    return _contains_any(parent_name(path), [str(y) for y in years])


def ledger_year_from_path(path: Column | str) -> Column:
    """Ledger workbook year: 2000 plus the two digits just before ``.xlsx``."""
    two = F.regexp_extract(file_name(path), r"([0-9]{2})\.xlsx", 1)
    return (F.lit(2000) + F.when(two != "", two.try_cast("int"))).cast("int")


def is_ledger_workbook(path: Column | str, years: Iterable[int] = R.LEDGER_YEARS,
                       stop_words: Iterable[str] = R.LEDGER_STOP_WORDS) -> Column:
    """``P-F_`` + four characters + ``.xlsx`` (anything may follow), in a year folder, no stop
    word below the region folder."""
    return (file_name(path).rlike(R.LEDGER_FILE_PATTERN) & _folder_has_year(path, years)
            & ~_contains_any(below_region(path), stop_words))


def payroll_register_parts(path: Column | str) -> tuple[Column, Column, Column]:
    """(entity, month, year) from ``ZP-<entity><MM><YY>.<ext>``; NULLs when the name differs.

    The entity is everything between ``ZP-`` and the last four digits, so it may itself end in
    digits; MM and YY are read as numbers (year = 2000 + YY).
    """
    name = file_name(path)
    ok = name.rlike(R.PAYROLL_FILE_PATTERN)
    entity = F.when(ok, F.regexp_extract(name, R.PAYROLL_FILE_PATTERN, 1))
    month = F.when(ok, F.regexp_extract(name, R.PAYROLL_FILE_PATTERN, 2).cast("int"))
    year = F.when(ok, F.lit(2000) + F.regexp_extract(name, R.PAYROLL_FILE_PATTERN, 3)
                  .cast("int")).cast("int")
    return entity, month, year


def is_payroll_register(path: Column | str, years: Iterable[int] = R.PAYROLL_YEARS,
                        stop_words: Iterable[str] = R.PAYROLL_STOP_WORDS) -> Column:
    """A register name with an Excel extension, in a year folder, no stop word below the
    region folder."""
    return (file_name(path).rlike(R.PAYROLL_FILE_PATTERN) & _folder_has_year(path, years)
            & ~_contains_any(below_region(path), stop_words))


def accepted_ledger_workbooks(files: DataFrame) -> DataFrame:
    """Ledger workbooks to read: ``(path, region, year)``, one row per accepted file."""
    return (files.filter(is_ledger_workbook("path"))
            .select("path", share_region("path").alias("region"),
                    ledger_year_from_path("path").alias("year")))


def accepted_payroll_registers(files: DataFrame) -> DataFrame:
    """Payroll registers to read: ``(path, entity, year, month)``, one row per accepted file."""
    entity, month, year = payroll_register_parts("path")
    return (files.filter(is_payroll_register("path"))
            .select("path", entity.alias("entity"), year.alias("year"), month.alias("month")))
