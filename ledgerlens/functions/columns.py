"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside generated
code and work on any table that has the named columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INDIVIDUAL = "Individual Consumer"
BUSINESS = "Business Account"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def territory_label(name: str | Column = "name",
                    code: str | Column = "country_region_code") -> Column:
    """Territory label: name, one space, country code; NULL if either is NULL."""
    return F.concat(col(name), F.lit(" "), col(code))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    den = col(denominator)
    return F.when(den != 0, col(numerator).cast("double") / den.cast("double"))


def growth(current: str | Column, previous: str | Column) -> Column:
    """(current - previous) / previous as a double, NULL when previous is 0 or NULL."""
    return ratio(col(current) - col(previous), previous)


def exact_quotient(numerator: str | Column, denominator: str | Column,
                   scale: int = 6) -> Column:
    """Decimal numerator / denominator rounded half up to ``scale`` places.

    NULL when the denominator is 0. The division runs at full decimal
    precision before the single rounding step.
    """
    den = col(denominator)
    quotient = col(numerator).cast("decimal(38,18)") / den
    return F.when(den != 0, F.round(quotient, scale).cast(f"decimal(38,{scale})"))


def customer_type(store_id: str | Column = "store_id") -> Column:
    """'Individual Consumer' for accounts without a store, else 'Business Account'."""
    return F.when(col(store_id).isNull(), F.lit(INDIVIDUAL)).otherwise(F.lit(BUSINESS))


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Date boundaries crossed from start to end; the time of day is ignored."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def month_boundaries(start: str | Column, end: str | Column) -> Column:
    """Month boundaries crossed from start to end: 31 January to 1 February is 1."""
    s, e = col(start), col(end)
    return (12 * (F.year(e) - F.year(s)) + F.month(e) - F.month(s)).cast("int")


def months_since(ts: str | Column, as_of: dt.date) -> Column:
    """Month boundaries from ``ts`` to the fixed date ``as_of``."""
    t = col(ts)
    return (F.lit(12 * as_of.year + as_of.month)
            - (12 * F.year(t) + F.month(t))).cast("int")


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of ``ts``, as a DATE."""
    return F.trunc(F.to_date(col(ts)), "month")


def first_match(rules: Sequence[tuple[Column, str]], default: str | None) -> Column:
    """The label of the first rule whose condition holds, else ``default``.

    A condition that is NULL does not match.
    """
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if default is not None else expr


QUARTILE_LABELS = {
    4: "Top Quartile (Top 25%)",
    3: "Third Quartile",
    2: "Second Quartile",
    1: "Bottom Quartile (Bottom 25%)",
}


def quartile_label(tile: str | Column) -> Column:
    """Label of a quartile number; anything below 2 is the bottom quartile."""
    t = col(tile)
    return first_match([(t == 4, QUARTILE_LABELS[4]), (t == 3, QUARTILE_LABELS[3]),
                        (t == 2, QUARTILE_LABELS[2])], QUARTILE_LABELS[1])
