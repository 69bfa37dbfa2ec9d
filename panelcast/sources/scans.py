"""Scans of the fact table: a date range, a caller's predicate, a row slice.

All three are plain DataFrame scans: the date range and the predicate reach
the Parquet reader as pushed filters (row groups outside them are skipped), and
the column choice prunes the read schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.calendar import as_date
from panelcast.operators.positions import with_positions

FACT_COLUMNS = ("id", "date", "store_nbr", "item_nbr", "unit_sales", "onpromotion")

# Up to this many leading rows a bounded top-k sort is cheaper than numbering
# every row; beyond it, rows get exact global positions.
TOP_K_LIMIT = 100_000


def read_date_range(facts: DataFrame, start, end, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """Rows with ``start <= date <= end`` (inclusive); repeats kept as they occur."""
    s, e = as_date(start), as_date(end)
    return facts.filter((F.col("date") >= F.lit(s)) & (F.col("date") <= F.lit(e))).select(*columns)


def filtered_scan(facts: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is true; false or null rows are left out."""
    return facts.filter(predicate)


def read_row_slice(
    facts: DataFrame,
    skip: int = 0,
    n: int = 100,
    columns: Sequence[str] = ("date", "store_nbr", "item_nbr", "unit_sales"),
    order_col: str = "id",
) -> DataFrame:
    """Distinct rows at positions ``skip + 1 .. skip + n`` in ascending id order."""
    cols = [order_col, *[c for c in columns if c != order_col]]
    rows = facts.select(*FACT_COLUMNS).distinct().select(*cols)
    if n <= 0:
        return rows.limit(0)
    if skip + n <= TOP_K_LIMIT:
        return rows.orderBy(order_col).offset(skip).limit(n) if skip else rows.orderBy(order_col).limit(n)
    numbered = with_positions(rows, [order_col], "_pos")
    return numbered.filter((F.col("_pos") > skip) & (F.col("_pos") <= skip + n)).drop("_pos")
