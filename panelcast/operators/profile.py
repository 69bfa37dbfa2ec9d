"""Profiling of input tables: value frequencies, column profiles, splits, density."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.positions import with_positions


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """``(value, count, rank)`` of each non-null value, most frequent first, ties
    by value in code point order.  Ranks are global positions computed without a
    single-task window."""
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("_neg", -F.col("count"))
    )
    return with_positions(counts, ["_neg", "value"], "_pos").select(
        "value", "count", F.col("_pos").cast("int").alias("rank")
    )


def _as_text(c):
    return F.col(c).cast("string")


def column_profile(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: rows, distinct values (null counts as one more),
    nulls, and the minimum and maximum as text.

    Distinct values are counted a column at a time, each from a scan of that column
    alone.  Counted together, every row would be copied for each column, and tasks
    would hold all of these wide copies.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"_n{i}"),
            F.min(c).alias(f"_lo{i}"),
            F.max(c).alias(f"_hi{i}"),
        ]
    one = df.agg(*aggs).withColumns({f"_d{i}": df.select(c).distinct().select(F.count(c)).scalar() for i, c in enumerate(columns)})
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                (F.col(f"_d{i}") + F.when(F.col(f"_n{i}") > 0, 1).otherwise(0)).cast("long").alias("n_distinct"),
                F.col(f"_n{i}").cast("long").alias("n_null"),
                _as_text(f"_lo{i}").alias("min_value"),
                _as_text(f"_hi{i}").alias("max_value"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return one.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("n_rows"), F.explode(rows).alias("p")).select(
        "table_name", "p.column_name", "n_rows", "p.n_distinct", "p.n_null", "p.min_value", "p.max_value"
    )


def approx_column_profile(df: DataFrame, table_name: str, columns: Sequence[str], rsd: float = 0.02) -> DataFrame:
    """Exact row and null counts with HyperLogLog++ distinct estimates (relative
    standard deviation ``rsd``): one pass, fixed memory per column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs += [F.approx_count_distinct(F.col(c), rsd).alias(f"_d{i}"), F.count_if(F.col(c).isNull()).alias(f"_n{i}")]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_n{i}").cast("long").alias("n_null"),
                F.col(f"_d{i}").cast("long").alias("approx_distinct"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return one.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("n_rows"), F.explode(rows).alias("p")).select(
        "table_name", "p.column_name", "n_rows", "p.n_null", "p.approx_distinct"
    )


def flag_split(items: DataFrame, group: str = "family", flag: str = "perishable") -> DataFrame:
    """Items per group split by a 0/1 flag, and how many groups hold each kind."""
    per = items.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(F.col(flag) == 1).alias("n_perishable"),
        F.count_if(F.col(flag) == 0).alias("n_not_perishable"),
    )
    with_flag = per.select(F.count_if(F.col("n_perishable") > 0)).scalar()
    without_flag = per.select(F.count_if(F.col("n_not_perishable") > 0)).scalar()
    return per.select(
        group, "n_items", "n_perishable", "n_not_perishable",
        with_flag.alias("families_with_perishable"), without_flag.alias("families_with_not_perishable"),
    )


def grid_density(facts: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct fact rows per day beside the full store x product grid size."""
    per_day = facts.select("date", "store_nbr", "item_nbr", "unit_sales", "onpromotion").distinct().groupBy("date").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    cells = stores.select(F.count(F.lit(1))).scalar() * products.select(F.count(F.lit(1))).scalar()
    return per_day.select(
        "date", "n_rows", cells.cast("long").alias("grid_cells"),
        F.try_divide(F.col("n_rows").cast("double"), cells.cast("double")).alias("density"),
    )
