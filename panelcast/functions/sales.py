"""Sales-space and log-space conversions of the target."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip_negative(c: str | Column) -> Column:
    """Negative values become 0; a missing value stays missing."""
    col = _col(c)
    return F.when(col < 0, F.lit(0.0)).otherwise(col)


def log_sales(c: str | Column) -> Column:
    """The model target: ln(1 + max(sales, 0))."""
    return F.log1p(clip_negative(c))


def restore_sales(c: str | Column) -> Column:
    """Back to sales space: exp(max(p, 0)) - 1, never negative."""
    return F.expm1(clip_negative(c))
