"""Money and percent text for reports.

Money text looks like ``$1,234.50`` or ``-$1,234.50``; percent text is the
ratio times 100 like ``12.35%`` or ``1,400.00%``. Both round halves away from
zero to two places before formatting, and NULL stays NULL. Rounding happens
first because ``format_number`` alone rounds halves to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.columns import col


def _as_decimal(c: Column, dtype: T.DataType | None) -> Column:
    if isinstance(dtype, T.DecimalType):
        return c
    return c.cast("decimal(38,10)")


def round_cents(value: str | Column, dtype: T.DataType | None = None) -> Column:
    """Round half away from zero to 2 places, as a decimal (no negative zero)."""
    return F.round(_as_decimal(col(value), dtype), 2)


def money_text(value: str | Column, dtype: T.DataType | None = None) -> Column:
    """``$1,234.50`` / ``-$1,234.50``; pass ``dtype`` for non-decimal input."""
    cents = round_cents(value, dtype)
    sign = F.when(cents < 0, F.lit("-$")).otherwise(F.lit("$"))
    return F.when(cents.isNotNull(), F.concat(sign, F.format_number(F.abs(cents), 2)))


def percent_text(ratio: str | Column, dtype: T.DataType | None = None) -> Column:
    """The ratio times 100 as ``12.35%``; input is a double unless ``dtype`` says so."""
    r = col(ratio)
    scaled = r * 100 if isinstance(dtype, T.DecimalType) else (r * 100.0).cast("decimal(38,10)")
    pct = F.round(scaled, 2)
    return F.when(pct.isNotNull(), F.concat(F.format_number(pct, 2), F.lit("%")))
