"""Numeric column expressions: typing, rounding, scaling and safe ratios.

Money, hours and unit counts are ``decimal(18,4)``, so sums do not depend on partition order.
All rounding is half-even (``bround``); Spark's ``round`` is half-up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "decimal(18,4)"
MILLION = 1_000_000

# A plain decimal number: optional sign, digits, then optionally a point and digits.
# ``\z`` anchors at the very end, so a trailing newline does not pass.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(text: Column | str) -> Column:
    """Sheet text to ``decimal(18,4)``: plain decimal numbers only, anything else NULL."""
    t = _col(text)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast(AMOUNT))


def parse_integer(text: Column | str) -> Column:
    """Sheet text to ``bigint`` when it is a plain integer, else NULL."""
    t = _col(text)
    return F.when(t.rlike(PLAIN_INTEGER), t.try_cast("bigint"))


def amount(c: Column | str) -> Column:
    """A double or decimal column as ``decimal(18,4)``."""
    return _col(c).cast(AMOUNT)


def dec(c: Column | str, digits: int) -> Column:
    """Round half-even to ``digits`` places and type as ``decimal(18, digits)``."""
    return F.bround(_col(c), digits).cast(f"decimal(18,{digits})")


def scaled(c: Column | str, digits: int, divisor: int = MILLION) -> Column:
    """Divide by ``divisor`` (millions by default), round half-even to ``digits`` places."""
    scale = F.lit(divisor).cast(f"decimal({len(str(divisor))},0)")
    return dec(_col(c).cast(AMOUNT) / scale, digits)


def ratio(num: Column | str, den: Column | str) -> Column:
    """Exact decimal quotient; NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(num).cast("decimal(20,4)"), _col(den).cast("decimal(20,4)"))


def pct(num: Column | str, den: Column | str, digits: int) -> Column:
    """``100 * num / den`` rounded half-even to ``digits`` places; NULL on a zero divisor."""
    return dec(F.try_divide(_col(num).cast("decimal(20,4)") * F.lit(100),
                            _col(den).cast("decimal(20,4)")), digits)


def per_unit_scaled(num: Column | str, den: Column | str, digits: int,
                    divisor: int = MILLION) -> Column:
    """``num / den / divisor`` from unrounded amounts, rounded half-even; NULL when den is 0."""
    q = F.try_divide(_col(num).cast("decimal(20,4)"), _col(den).cast("decimal(20,4)"))
    return dec(q / F.lit(divisor).cast(f"decimal({len(str(divisor))},0)"), digits)


def sum_or_zero(c: Column | str) -> Column:
    """Sum that ignores NULLs and gives 0 when every value is NULL (or there are none)."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast(AMOUNT)


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(0))


def clean_non_finite(c: Column | str) -> Column:
    """NaN and infinities become NULL (for double inputs)."""
    x = _col(c)
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None)).otherwise(x)
