"""Fuel grades as rows, and the plausible range of a pence-per-litre price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.schema import GRADES

# Plausible pump prices in pence per litre.
LOW_PENCE = 50.0
HIGH_PENCE = 300.0


def valid_price(price: Column | str) -> Column:
    """True for a non-NULL price within [LOW_PENCE, HIGH_PENCE]; NaN is outside."""
    p = F.col(price) if isinstance(price, str) else price
    return p.isNotNull() & ~F.isnan(p) & (p >= LOW_PENCE) & (p <= HIGH_PENCE)


def counted_price(price: Column | str) -> Column:
    """The price when it is plausible, else NULL."""
    p = F.col(price) if isinstance(price, str) else price
    return F.when(valid_price(p), p)


def unpivot_grades(df: DataFrame, ids: list[str], grades: list[str] = GRADES,
                   name: str = "grade", value: str = "price") -> DataFrame:
    """One row per input row and grade: ids + grade name + price (may be NULL)."""
    return df.unpivot(ids, grades, name, value)


def counted_prices(df: DataFrame, ids: list[str]) -> DataFrame:
    """Unpivot the four grades and keep only plausible prices."""
    return unpivot_grades(df, ids).filter(valid_price("price"))
