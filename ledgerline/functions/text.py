"""Text expressions: Russian month names, trend arrows and grouped-digit captions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Nominative Russian month names, January to December, as the ledger workbooks write them.
MONTH_NAMES = (
    "Январь", "Февраль", "Март", "Апрель", "Май", "Июнь",
    "Июль", "Август", "Сентябрь", "Октябрь", "Ноябрь", "Декабрь",
)

# Label of the total row in report tables.
TOTAL_LABEL = "Итого"

# Trend arrows: plan met (>= 100 %) and plan missed.
ARROW_UP = "↗"
ARROW_DOWN = "↘"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_name(month: Column | str) -> Column:
    """Month number (1-12) to its nominative name; NULL outside 1-12."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.try_element_at(names, _col(month).cast("int"))


def month_number(name: Column | str) -> Column:
    """Nominative month name to its number; NULL when the name is not a month."""
    pairs = []
    for i, n in enumerate(MONTH_NAMES, start=1):
        pairs += [F.lit(n), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), _col(name))


def month_label(month: Column | str) -> Column:
    """Three-letter month caption (``Янв``..``Дек``)."""
    return F.substring(month_name(month), 1, 3)


def trend_arrow(pct: Column | str) -> Column:
    """``↗`` when a percentage is at least 100, ``↘`` below, NULL when NULL."""
    p = _col(pct)
    return F.when(p >= 100, F.lit(ARROW_UP)).when(p < 100, F.lit(ARROW_DOWN))


def grouped_whole(x: Column | str) -> Column:
    """Truncate toward zero and group digits in threes with single spaces: ``-1 234 567``."""
    whole = _col(x).cast("decimal(38,4)").cast("long")
    return F.translate(F.format_number(whole, 0), ",", " ")


def percent_caption(pct: Column | str, arrow: Column | str) -> Column:
    """``110.0 % ↗``; NULL when the percentage is NULL."""
    p = _col(pct)
    return F.when(p.isNotNull(), F.concat(p.cast("decimal(18,1)").cast("string"), F.lit(" % "),
                                          F.coalesce(_col(arrow), F.lit(""))))
