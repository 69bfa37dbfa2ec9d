"""Comparing, blending and completing forecasts matched by id (never by position)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.metrics import student_t_two_sided_p


def source_forecast(submitted: DataFrame, source: str) -> DataFrame:
    """One source's ``(id, unit_sales)`` with exact repeats once."""
    return submitted.filter(F.col("source") == F.lit(source)).select("id", "unit_sales").distinct()


def matched(a: DataFrame, b: DataFrame) -> DataFrame:
    """``(id, a, b)`` for ids present in both forecasts."""
    return a.select("id", F.col("unit_sales").alias("a")).join(b.select("id", F.col("unit_sales").alias("b")), "id", "inner")


def blend(a: DataFrame, b: DataFrame, weight_a: float = 0.4, weight_b: float = 0.6) -> DataFrame:
    """Weighted sum in sales space for ids in both; null if either value is null."""
    return matched(a, b).select("id", (F.lit(weight_a) * F.col("a") + F.lit(weight_b) * F.col("b")).alias("unit_sales"))


def missing_ids(a: DataFrame, b: DataFrame, name_a: str, name_b: str) -> DataFrame:
    """How many ids each source lacks that the other has."""
    ids_a, ids_b = a.select("id").distinct(), b.select("id").distinct()
    return ids_b.join(ids_a, "id", "left_anti").select(F.lit(name_a).alias("source")).unionByName(
        ids_a.join(ids_b, "id", "left_anti").select(F.lit(name_b).alias("source"))
    ).groupBy("source").agg(F.count(F.lit(1)).alias("n_missing"))


def _non_null_pairs(a: DataFrame, b: DataFrame) -> DataFrame:
    return matched(a, b).where(F.col("a").isNotNull() & F.col("b").isNotNull())


def forecast_dot(a: DataFrame, b: DataFrame) -> DataFrame:
    """Number of matched non-null pairs and the sum of their products."""
    return _non_null_pairs(a, b).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.col("a") * F.col("b")), F.lit(0.0)).alias("dot")
    )


def _p_value_udf():
    from pyspark.sql.functions import pandas_udf

    @pandas_udf(T.DoubleType())
    def p_value(n, r):
        import pandas as pd

        out = []
        for nn, rr in zip(n.tolist(), r.tolist()):
            if rr is None or pd.isna(rr) or nn is None or nn < 3:
                out.append(None)
            elif abs(rr) >= 1.0:
                out.append(0.0)
            else:
                t = abs(rr) * ((nn - 2) / (1.0 - rr * rr)) ** 0.5
                out.append(student_t_two_sided_p(t, nn - 2))
        return pd.Series(out, dtype="float64")

    return p_value


def forecast_correlation(a: DataFrame, b: DataFrame) -> DataFrame:
    """``(n, r, p_value)``: sample Pearson correlation of matched non-null pairs
    and its two-sided Student t p-value.  Null r for a constant side or n < 3."""
    stats = _non_null_pairs(a, b).agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.covar_samp("a", "b"), F.stddev_samp("a") * F.stddev_samp("b")).alias("_r"),
    )
    r = F.when((F.col("n") >= 3), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_r"))))
    with_r = stats.select("n", r.alias("r"))
    return with_r.select("n", "r", _p_value_udf()(F.col("n"), F.col("r")).alias("p_value"))


def complete_forecast(template: DataFrame, forecast: DataFrame) -> DataFrame:
    """One row per template id; missing, null or negative values become 0."""
    v = F.col("unit_sales")
    return template.select("id").join(forecast.select("id", "unit_sales"), "id", "left").select(
        "id", F.when(v.isNull() | (v < 0), F.lit(0.0)).otherwise(v).alias("unit_sales")
    )


def validate_forecast(forecast: DataFrame, template: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split forecast rows into valid ``(id, unit_sales)`` and quarantined rows
    with a ``reason``: unknown id, null, non-finite or negative value."""
    known = template.select("id").distinct().withColumn("_known", F.lit(True))
    v = F.col("unit_sales")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown id"))
        .when(v.isNull(), F.lit("null value"))
        .when(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), F.lit("not finite"))
        .when(v < 0, F.lit("negative value"))
    )
    checked = forecast.join(known, "id", "left").withColumn("reason", reason).drop("_known")
    valid = checked.where(F.col("reason").isNull()).select("id", "unit_sales")
    quarantine = checked.where(F.col("reason").isNotNull()).select("id", "unit_sales", "reason")
    return valid, quarantine
