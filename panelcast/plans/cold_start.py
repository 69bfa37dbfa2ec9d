"""Forecasts for store-product pairs without history.

Known pairs (any fact row) are forecast by the promotion-aware mean log sales of
the last half month.  A boosted model learns those log forecasts from product
and store attributes (indicators for every level) and promotion, using the
first 70% of known rows in id order for training and the rest for patience-based
stopping, and predicts the unseen pairs.  Rows with an unknown product or store
keep 0.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import baselines as B
from panelcast.operators import models as M
from panelcast.operators.pairs import mark_known, ordered_split
from panelcast.operators.panel import log_panel
from panelcast.plans.common import tables, write_submission
from panelcast.session import materialize

INDICATOR_COLUMNS = ("city", "type", "cluster", "family", "class")
RECENT_START, RECENT_END = "2017-08-01", "2017-08-15"


def indicator_pipeline() -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}__idx", stringOrderType="alphabetAsc", handleInvalid="keep")
        for c in INDICATOR_COLUMNS
    ]
    onehot = OneHotEncoder(
        inputCols=[f"{c}__idx" for c in INDICATOR_COLUMNS],
        outputCols=[f"{c}__ind" for c in INDICATOR_COLUMNS],
        dropLast=False,
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[*[f"{c}__ind" for c in INDICATOR_COLUMNS], "perishable_f", "onpromotion_f"], outputCol="features"
    )
    return Pipeline(stages=[*indexers, onehot, assembler])


def cold_start_values(spark: SparkSession, data_dir: str, cap: int = 100) -> DataFrame:
    t = tables(spark, data_dir)
    panel = log_panel(t.daily_units, RECENT_START, RECENT_END, with_promotion=True)
    keys = ["store_nbr", "item_nbr", "onpromotion"]
    means = B.group_mean(panel, keys, "y", "_m")
    rows = mark_known(t.forecast_rows.select("id", "store_nbr", "item_nbr", "onpromotion"), t.daily_units)
    rows = B.lookup_statistic(rows, means, keys, "_m", "g")
    attrs = (
        rows.join(t.products.select("item_nbr", "family", "class", "perishable", "weight"), "item_nbr")
        .join(t.stores.select("store_nbr", "city", "type", "cluster"), "store_nbr")
        .withColumns({"perishable_f": F.col("perishable").cast("double"), "onpromotion_f": F.col("onpromotion").cast("double")})
    )
    attrs = materialize(attrs, "cold-start-rows")
    roles = ordered_split(rows.where("known").select("id"), 0.7)
    features = indicator_pipeline().fit(attrs)
    data = materialize(features.transform(attrs).join(roles, "id", "left").select("id", "known", "role", "g", "weight", "features"), "cold-start-features")
    spec = M.BoostSpec(categorical=(), label="g", weight="weight")
    # Rows without history have no role: they take no part in the fit and only get forecasts.
    role = F.when(F.col("role") == "validation", "test").otherwise(F.col("role"))
    fit = M.boost_with_patience(spec, data.withColumn("role", role), cap, max_bins=32)
    predicted = fit.scored.where(~F.col("known")).select("id", F.col("forecast").alias("_p"))
    v = F.when(F.col("known"), F.col("g")).otherwise(F.coalesce(F.col("_p"), F.lit(0.0)))
    out = rows.join(predicted, "id", "left").select("id", F.expm1(F.greatest(v, F.lit(0.0))).alias("unit_sales"))
    return out


def cold_start_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-log forecasts for known pairs, attribute-model forecasts for unseen
    pairs; writes a gzip CSV with 3 decimals."""
    return write_submission(cold_start_values(spark, data_dir), "cold_start_forecast", 3, True)
