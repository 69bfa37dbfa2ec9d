"""Jobs over submitted forecasts: blend, compare, complete, validate, write.

Forecasts are always matched by id; exact repeated rows of a source count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import ensemble as E
from panelcast.plans.common import tables, write_submission
from panelcast.session import materialize, work_path
from panelcast.sources.files import read_forecast, write_forecast, write_table

MEANLOG, BOOSTED = "meanlog_v3", "boosted_lags_v2"


def blend_forecasts(spark: SparkSession, data_dir: str, a: str = MEANLOG, b: str = BOOSTED, weight_a: float = 0.4, weight_b: float = 0.6) -> DataFrame:
    """0.4 of one source plus 0.6 of the other in sales space, for ids in both.
    Writes a report of ids missing from either side and a gzip CSV (3 decimals)."""
    sub = tables(spark, data_dir).submitted_forecasts
    fa, fb = E.source_forecast(sub, a), E.source_forecast(sub, b)
    write_table(E.missing_ids(fa, fb, a, b), work_path(spark, "blend_missing_ids"), fmt="csv")
    return write_submission(E.blend(fa, fb, weight_a, weight_b), "blend_forecasts", 3, True)


BLEND_FORECASTS_SQL = f"""
WITH a AS (SELECT DISTINCT id, unit_sales FROM submitted_forecasts WHERE source = '{MEANLOG}'),
b AS (SELECT DISTINCT id, unit_sales FROM submitted_forecasts WHERE source = '{BOOSTED}')
SELECT a.id, 0.4 * a.unit_sales + 0.6 * b.unit_sales AS unit_sales FROM a JOIN b USING (id)
"""


def forecast_correlation(spark: SparkSession, data_dir: str, a: str = MEANLOG, b: str = BOOSTED) -> DataFrame:
    """Pearson r and its two-sided p-value between two sources matched by id."""
    sub = tables(spark, data_dir).submitted_forecasts
    return E.forecast_correlation(E.source_forecast(sub, a), E.source_forecast(sub, b))


def forecast_dot(spark: SparkSession, data_dir: str, a: str = MEANLOG, b: str = BOOSTED) -> DataFrame:
    """Dot product of two sources matched by id."""
    sub = tables(spark, data_dir).submitted_forecasts
    return E.forecast_dot(E.source_forecast(sub, a), E.source_forecast(sub, b))


FORECAST_DOT_SQL = f"""
WITH a AS (SELECT DISTINCT id, unit_sales FROM submitted_forecasts WHERE source = '{MEANLOG}'),
b AS (SELECT DISTINCT id, unit_sales FROM submitted_forecasts WHERE source = '{BOOSTED}')
SELECT count(*) AS n, coalesce(sum(a.unit_sales * b.unit_sales), 0.0) AS dot
FROM a JOIN b USING (id) WHERE a.unit_sales IS NOT NULL AND b.unit_sales IS NOT NULL
"""


def complete_forecast(spark: SparkSession, data_dir: str, source: str = MEANLOG) -> DataFrame:
    """One row per row to forecast; missing, null or negative values become 0."""
    t = tables(spark, data_dir)
    return E.complete_forecast(t.forecast_rows, E.source_forecast(t.submitted_forecasts, source))


COMPLETE_FORECAST_SQL = f"""
WITH a AS (SELECT DISTINCT id, unit_sales FROM submitted_forecasts WHERE source = '{MEANLOG}')
SELECT r.id, CASE WHEN a.unit_sales IS NULL OR a.unit_sales < 0 THEN 0.0 ELSE a.unit_sales END AS unit_sales
FROM forecast_rows r LEFT JOIN a ON a.id = r.id
"""


def load_submitted_forecast(spark: SparkSession, data_dir: str, source: str = BOOSTED) -> DataFrame:
    """Valid rows of one source; invalid rows are written to a quarantine table
    with a reason, and the ids of the rows to forecast that it lacks are counted."""
    t = tables(spark, data_dir)
    rows = E.source_forecast(t.submitted_forecasts, source)
    valid, quarantine = E.validate_forecast(rows, t.forecast_rows)
    write_table(quarantine, work_path(spark, f"{source}-quarantine"), fmt="parquet")
    missing = t.forecast_rows.select("id").join(rows.select("id"), "id", "left_anti").agg(
        F.count(F.lit(1)).alias("n_missing_ids")
    )
    write_table(missing, work_path(spark, f"{source}-missing"), fmt="csv")
    return valid


LOAD_SUBMITTED_FORECAST_SQL = f"""
SELECT DISTINCT s.id, s.unit_sales FROM submitted_forecasts s SEMI JOIN forecast_rows r ON r.id = s.id
WHERE s.source = '{BOOSTED}' AND s.unit_sales IS NOT NULL AND isfinite(s.unit_sales) AND s.unit_sales >= 0
"""


def write_forecast_file(
    spark: SparkSession,
    data_dir: str,
    source: str = BOOSTED,
    decimals: int | None = 4,
    gzip: bool = True,
    single_file: bool = False,
) -> DataFrame:
    """Write one source as a CSV submission sorted by id and read the lines back
    as text: ``(id, unit_sales)`` exactly as written."""
    rows = materialize(E.source_forecast(tables(spark, data_dir).submitted_forecasts, source), f"{source}-rows")
    path = write_forecast(rows, work_path(spark, f"{source}-file"), decimals=decimals, gzip=gzip, single_file=single_file)
    return read_forecast(spark, path, as_text=True)


WRITE_FORECAST_FILE_SQL = f"""
SELECT DISTINCT id, CASE WHEN unit_sales IS NULL THEN NULL ELSE printf('%.4f', unit_sales) END AS unit_sales
FROM submitted_forecasts WHERE source = '{BOOSTED}'
"""
