"""Calendar expressions: day index, weekday, weekend and salary-day flags.

All are built-in column expressions, so they stay inside whole-stage code
generation and need no join to a calendar table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day 0 of the day index used throughout the panel.
EPOCH = dt.date(2013, 1, 1)

# Days of the month on which salaries are paid (so the end of February is not one).
SALARY_DAYS = (1, 15, 16, 30, 31)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def day_index(date: str | Column, epoch: dt.date = EPOCH) -> Column:
    """Whole days from ``epoch`` to the date (``epoch`` itself is 0)."""
    return F.datediff(F.to_date(_col(date)), F.lit(epoch)).cast("int")


def index_date(index: str | Column, epoch: dt.date = EPOCH) -> Column:
    """Inverse of :func:`day_index`."""
    return F.date_add(F.lit(epoch), _col(index).cast("int"))


def weekday(date: str | Column) -> Column:
    """Monday 0 .. Sunday 6."""
    return F.weekday(_col(date)).cast("int")


def weekend(date: str | Column) -> Column:
    return weekday(date) >= 5


def salary(date: str | Column) -> Column:
    return F.dayofmonth(_col(date)).isin(*SALARY_DAYS)


def month_start(date: str | Column) -> Column:
    return F.trunc(_col(date), "month")


def iso_text(date: str | Column) -> Column:
    return F.date_format(_col(date), "yyyy-MM-dd")
