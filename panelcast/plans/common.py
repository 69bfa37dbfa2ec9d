"""Shared pieces of the end-to-end jobs: table access, outputs, SQL fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import materialize, ship_package, work_path
from panelcast.sources.files import write_forecast, write_table
from panelcast.sources.tables import Tables


def tables(spark: SparkSession, data_dir: str) -> Tables:
    ship_package(spark)
    return Tables(spark, data_dir)


def write_submission(forecast: DataFrame, name: str, decimals: int | None, gzip: bool) -> DataFrame:
    """Compute a forecast once (Parquet in the shared folder), write the CSV
    submission from that copy, and return the exact values."""
    exact = materialize(forecast, f"{name}-exact")
    write_forecast(exact, work_path(exact.sparkSession, name), decimals=decimals, gzip=gzip)
    return exact


def write_table_output(df: DataFrame, name: str) -> DataFrame:
    """Compute a table once (Parquet in the shared folder), write it as CSV with a
    header beside it, and return the exact copy."""
    exact = materialize(df, f"{name}-exact")
    write_table(exact, work_path(exact.sparkSession, name), fmt="csv")
    return exact


def dense_panel_sql(start: str, end: str, value_sql: str, name: str = "panel", with_promotion: bool = True, facts: str = "daily_units") -> str:
    """DuckDB CTEs for a densified window: observed dates x stores x items,
    exact repeats once, missing cells 0 (and promotion false).  ``value_sql`` is
    an expression of ``{s}`` (the raw sales, 0 for a new cell)."""
    promo = ", COALESCE(f.onpromotion, false) AS onpromotion" if with_promotion else ""
    return f"""
{name}_facts AS (
  SELECT DISTINCT id, date, store_nbr, item_nbr, unit_sales, onpromotion FROM {facts}
  WHERE date BETWEEN DATE '{start}' AND DATE '{end}'),
{name}_grid AS (
  SELECT d.date, s.store_nbr, i.item_nbr
  FROM (SELECT DISTINCT date FROM {name}_facts) d
  CROSS JOIN (SELECT DISTINCT store_nbr FROM {name}_facts) s
  CROSS JOIN (SELECT DISTINCT item_nbr FROM {name}_facts) i),
{name} AS (
  SELECT g.date, g.store_nbr, g.item_nbr, f.id{promo},
         {value_sql.format(s="COALESCE(f.unit_sales, 0.0)")} AS y
  FROM {name}_grid g LEFT JOIN {name}_facts f USING (date, store_nbr, item_nbr))"""


LOG_Y = "ln(1 + greatest({s}, 0.0))"
CLIPPED_S = "greatest({s}, 0.0)"
