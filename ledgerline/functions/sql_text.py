"""Text helpers for the reference SQL (DuckDB dialect) that states what each query returns.

The reference SQL is kept beside each analysis and compared with it in the tests. In DuckDB a
decimal quotient is a double, so ratios are rounded from doubles there; amounts scaled to
millions stay exact decimals (a multiplication by ``0.000001``).
"""

from __future__ import annotations

from collections.abc import Iterable


def lit(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def in_list(values: Iterable[str]) -> str:
    return "(" + ", ".join(lit(v) for v in values) + ")"


def dec(x: str, digits: int) -> str:
    """Round half-even to ``digits`` places as ``DECIMAL(18, digits)``."""
    return f"CAST(round_even(CAST({x} AS DECIMAL(18,4)), {digits}) AS DECIMAL(18,{digits}))"


def amount(x: str) -> str:
    return f"CAST({x} AS DECIMAL(18,4))"


def mln(x: str, digits: int) -> str:
    """Divide by a million and round half-even, exactly."""
    return (f"CAST(round_even(CAST({x} AS DECIMAL(18,4)) * CAST(0.000001 AS DECIMAL(7,6)), "
            f"{digits}) AS DECIMAL(18,{digits}))")


def pct(num: str, den: str, digits: int) -> str:
    """``100 * num / den`` rounded half-even; NULL when ``den`` is 0 or NULL."""
    return (f"CAST(round_even(100 * CAST({num} AS DOUBLE) / nullif(CAST({den} AS DOUBLE), 0), "
            f"{digits}) AS DECIMAL(18,{digits}))")


def per_unit_mln(num: str, den: str, digits: int) -> str:
    """``num / den / 1,000,000`` rounded half-even; NULL when ``den`` is 0 or NULL."""
    return (f"CAST(round_even(CAST({num} AS DOUBLE) / nullif(CAST({den} AS DOUBLE), 0) "
            f"/ 1000000, {digits}) AS DECIMAL(18,{digits}))")


def pick(code: str, measure: str = "actual") -> str:
    """Conditional sum of one code's measure, 0 when the code is absent."""
    return f"coalesce(sum(CASE WHEN code = {lit(code)} THEN {measure} END), 0)"
