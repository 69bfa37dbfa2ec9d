"""Declared schemas of the panel's input tables and a reader for them.

Every input is read with an explicit schema, so a producer that changes a type
fails the read instead of silently changing results downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DAILY_UNITS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("store_nbr", T.LongType()),
        T.StructField("item_nbr", T.LongType()),
        T.StructField("unit_sales", T.DoubleType()),
        T.StructField("onpromotion", T.BooleanType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

FORECAST_ROWS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("store_nbr", T.LongType()),
        T.StructField("item_nbr", T.LongType()),
        T.StructField("onpromotion", T.BooleanType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("item_nbr", T.LongType()),
        T.StructField("family", T.StringType()),
        T.StructField("class", T.IntegerType()),
        T.StructField("perishable", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

STORES = T.StructType(
    [
        T.StructField("store_nbr", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("cluster", T.IntegerType()),
    ]
)

STORE_TRAFFIC = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("store_nbr", T.LongType()),
        T.StructField("transactions", T.LongType()),
    ]
)

HOLIDAY_EVENTS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("type", T.StringType()),
        T.StructField("locale", T.StringType()),
        T.StructField("locale_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("transferred", T.BooleanType()),
    ]
)

OIL_PRICES = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("price", T.DoubleType()),
    ]
)

SUBMITTED_FORECASTS = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("unit_sales", T.DoubleType()),
    ]
)

FORECAST = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("unit_sales", T.DoubleType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "daily_units": DAILY_UNITS,
    "forecast_rows": FORECAST_ROWS,
    "products": PRODUCTS,
    "stores": STORES,
    "store_traffic": STORE_TRAFFIC,
    "holiday_events": HOLIDAY_EVENTS,
    "oil_prices": OIL_PRICES,
    "submitted_forecasts": SUBMITTED_FORECASTS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the input tables under one folder: ``Tables(spark, d).daily_units``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
