"""Family-level daily rollups of raw sales, their wide form and correlations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.encoders import column_names
from panelcast.session import materialize


def family_daily_sums(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Raw (unclipped) sales summed by day and family for rows with a product
    match; days whose rows all lack a family still appear with a null family.

    Exact repeats count once.  The product join comes before the aggregate so
    the shuffle carries partial sums per (day, family), not fact rows.
    """
    rows = facts.select("date", "store_nbr", "item_nbr", "unit_sales").distinct()
    fam = products.select("item_nbr", "family")
    return rows.join(fam, "item_nbr", "left").groupBy("date", "family").agg(F.sum("unit_sales").alias("unit_sales"))


def zero_fill_families(sums: DataFrame, products: DataFrame) -> DataFrame:
    """Every sales day x catalogue family, 0 where a family sold nothing.

    The family list is a scalar subquery (one array, as long as the number of
    families), exploded on each sales day, so no cross join is planned.
    """
    families = products.select(F.sort_array(F.collect_set("family"))).scalar()
    days = sums.select("date").distinct()
    grid = days.select("date", F.explode(families).alias("family"))
    known = sums.where(F.col("family").isNotNull())
    return grid.join(known, ["date", "family"], "left").select(
        "date", "family", F.coalesce("unit_sales", F.lit(0.0)).alias("unit_sales")
    )


def family_daily_rollup(facts: DataFrame, products: DataFrame) -> DataFrame:
    return zero_fill_families(family_daily_sums(facts, products), products)


def family_daily_wide(rollup: DataFrame, families: list[str], names: list[str] | None = None) -> DataFrame:
    """One row per sales day, one column per family in the given order.

    Columns are named by family; labels that differ only in case get a number.
    """
    return rollup.groupBy("date").agg(
        *[F.sum(F.when(F.col("family") == f, F.col("unit_sales"))).alias(n) for f, n in zip(families, names or column_names(families))]
    )


def family_correlation(rollup: DataFrame, families: list[str]) -> DataFrame:
    """Sample Pearson correlation of every ordered pair of family series.

    The daily series are pivoted to one vector per day and reduced to the
    correlation matrix by MLlib's distributed aggregate (no pairwise rows are
    ever emitted).  A constant series gives null correlations.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    spark = rollup.sparkSession
    cols = [f"_f{i}" for i in range(len(families))]
    # One row per day: written once, then read by both the correlation and the
    # variance pass instead of recomputing the rollup from the facts twice.
    renamed = materialize(
        family_daily_wide(rollup, families, cols).select(*[F.coalesce(c, F.lit(0.0)).alias(c) for c in cols]), "family-wide"
    )
    vec = VectorAssembler(inputCols=cols, outputCol="v").transform(renamed).select("v")
    matrix = Correlation.corr(vec, "v", "pearson").head()[0].toArray()
    # A constant series has no correlation; the variance check is explicit
    # because the matrix may carry a finite value for it.
    spread = renamed.agg(*[(F.max(c) > F.min(c)).alias(c) for c in cols]).first()
    varies = [bool(spread[c]) for c in cols]

    def value(i: int, j: int):
        v = matrix[i][j]
        if not (varies[i] and varies[j]) or math.isnan(v):
            return None
        return 1.0 if i == j else float(max(-1.0, min(1.0, v)))

    rows = [(a, b, value(i, j)) for i, a in enumerate(families) for j, b in enumerate(families)]
    return spark.createDataFrame(rows, "family_a string, family_b string, corr double")
