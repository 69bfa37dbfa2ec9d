"""File sources and sinks: CSV tables, forecast submissions, encoded dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.sources.tables import FORECAST


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header, typed by a declared schema; malformed rows fail the read.

    ``True``/``False`` parse as booleans and empty fields as null.
    """
    return spark.read.schema(schema).csv(path, header=True, mode="FAILFAST")


def write_table(df: DataFrame, path: str, fmt: str = "csv", mode: str = "errorifexists") -> str:
    """Write a table with a header (CSV) or as Parquet."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer.csv(path, header=True)
    else:
        writer.parquet(path)
    return path


def _shortest_text(values):
    import numpy as np
    import pandas as pd

    out = [
        None if v is None or (isinstance(v, float) and np.isnan(v)) else np.format_float_positional(v, unique=True, trim="-")
        for v in values
    ]
    return pd.Series(out, dtype=object)


def _shortest_text_udf():
    from pyspark.sql.functions import pandas_udf

    @pandas_udf(T.StringType())
    def shortest_text(v):
        return _shortest_text(v.tolist())

    return shortest_text


def format_decimals(col: str, decimals: int | None):
    """Fixed decimals without exponent or separators; ``None`` keeps the shortest
    text that reads back to the same double.  Null stays null (an empty field)."""
    c = F.col(col)
    if decimals is None:
        return _shortest_text_udf()(c)
    return F.when(c.isNotNull(), F.format_string(f"%.{int(decimals)}f", c))


def write_forecast(
    forecast: DataFrame,
    path: str,
    decimals: int | None = 4,
    gzip: bool = True,
    single_file: bool = False,
) -> str:
    """Write ``(id, unit_sales)`` as CSV with a header, sorted by id across files.

    The sort is a range-partitioned shuffle, so part files are written in id
    order in parallel; one file is produced only on request.
    """
    out = forecast.select("id", format_decimals("unit_sales", decimals).alias("unit_sales")).orderBy("id")
    if single_file:
        out = out.coalesce(1)
    writer = out.write.mode("errorifexists").option("header", True)
    if gzip:
        writer = writer.option("compression", "gzip")
    writer.csv(path)
    return path


def read_forecast(spark: SparkSession, path: str, as_text: bool = False) -> DataFrame:
    """Read a plain or gzip ``(id, unit_sales)`` CSV; the codec follows the extension."""
    schema = FORECAST if not as_text else T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("unit_sales", T.StringType())]
    )
    return spark.read.schema(schema).csv(path, header=True, mode="FAILFAST")
