"""The general scan-transform-merge job, with a default instance."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.custom import custom_aggregate as run_custom
from panelcast.plans.common import tables

SALES_BY_STORE_SCHEMA = "store_nbr bigint, item_nbr bigint, unit_sales double, log_sales double"


def add_log_sales(batch: pd.DataFrame) -> pd.DataFrame:
    """Per-batch transform: keep the store, item and sales, add log(1 + sales)."""
    out = batch[["store_nbr", "item_nbr", "unit_sales"]].copy()
    out["log_sales"] = np.log1p(out["unit_sales"].clip(lower=0.0))
    return out


def custom_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default instance over the whole fact table: rows that sold something,
    log sales added batch by batch, merged per store into row count, total
    sales, mean log sales and distinct products."""
    facts = tables(spark, data_dir).daily_units
    return run_custom(
        facts,
        F.col("unit_sales") > 0,
        add_log_sales,
        SALES_BY_STORE_SCHEMA,
        ["store_nbr"],
        [
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("unit_sales").alias("unit_sales"),
            F.avg("log_sales").alias("mean_log_sales"),
            F.count_distinct("item_nbr").alias("n_items"),
        ],
    )


CUSTOM_AGGREGATE_SQL = """
SELECT store_nbr, count(*) AS n_rows, sum(unit_sales) AS unit_sales, avg(ln(1 + unit_sales)) AS mean_log_sales,
       count(DISTINCT item_nbr) AS n_items
FROM daily_units WHERE unit_sales > 0 GROUP BY store_nbr
"""
