"""Baseline backtests and forecasts: mean log sales and median sales by key.

* ``promo_mean_backtest`` - mean log sales by item, store and promotion over a
  densified history, scored on the last three half months (the flagship job).
* ``median_backtest`` - median clipped sales by item and store, same folds.
* ``baseline_backtest_summary`` - both backtests, reduced to one row per method.
* ``mean_log_forecast``, ``promo_mean_forecast``, ``median_forecast``,
  ``approx_median_forecast`` - the submissions for the rows to forecast.
* ``mean_log_by_pair``, ``median_sales_by_pair`` - the per-pair statistics over
  the sparse rows of a window, without zero filling.

Every backtest runs all folds in one plan keyed by ``fold_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.sales import clip_negative, log_sales
from panelcast.operators import baselines as B
from panelcast.operators.folds import HALF_MONTH_FOLDS
from panelcast.operators.panel import SERIES_KEYS, densify_window, distinct_facts, in_range, log_panel
from panelcast.plans.common import CLIPPED_S, LOG_Y, dense_panel_sql, tables, write_submission
from panelcast.session import materialize, work_path
from panelcast.sources.files import write_forecast

HISTORY_START, HISTORY_END = "2017-06-16", "2017-08-15"
RECENT_START, RECENT_END = "2017-08-01", "2017-08-15"


def _folds_sql() -> str:
    rows = ", ".join(
        f"({f}, DATE '{a}', DATE '{b}', DATE '{c}', DATE '{d}')" for f, a, b, c, d in HALF_MONTH_FOLDS
    )
    return f"folds(fold_id, train_start, train_end, test_start, test_end) AS (VALUES {rows})"


# ---------------------------------------------------------------- backtests


def promo_mean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return log_panel(t.daily_units, HISTORY_START, HISTORY_END, with_promotion=True)


def promo_mean_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How accurate is the promotion-aware mean-log forecast on each of the last
    three half months?  Returns ``(fold_id, n_rows, nwrmsle)``."""
    t = tables(spark, data_dir)
    panel = log_panel(t.daily_units, HISTORY_START, HISTORY_END, with_promotion=True)
    return B.backtest_statistic(
        panel, HALF_MONTH_FOLDS, ["store_nbr", "item_nbr", "onpromotion"], "y", "mean", t.products, log_space=True
    )


PROMO_MEAN_BACKTEST_SQL = f"""
WITH {dense_panel_sql(HISTORY_START, HISTORY_END, LOG_Y)},
{_folds_sql()},
means AS (
  SELECT fold_id, store_nbr, item_nbr, onpromotion, avg(y) AS m
  FROM panel JOIN folds ON date BETWEEN train_start AND train_end
  GROUP BY fold_id, store_nbr, item_nbr, onpromotion),
test AS (
  SELECT fold_id, p.* FROM panel p JOIN folds ON date BETWEEN test_start AND test_end)
SELECT t.fold_id::INTEGER AS fold_id, count(*) AS n_rows,
       sqrt(sum(w.weight * pow(coalesce(m.m, 0) - t.y, 2)) / sum(w.weight)) AS nwrmsle
FROM test t JOIN products w ON w.item_nbr = t.item_nbr
LEFT JOIN means m ON m.fold_id = t.fold_id AND m.store_nbr = t.store_nbr
  AND m.item_nbr = t.item_nbr AND m.onpromotion = t.onpromotion
GROUP BY t.fold_id
"""


def holdout_score_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where does the promotion-aware forecast fail?  Its error on each fold by
    product family and store type."""
    t = tables(spark, data_dir)
    cells = B.scored_cells(promo_mean_panel(spark, data_dir), HALF_MONTH_FOLDS, ["store_nbr", "item_nbr", "onpromotion"], "y", "mean", t.products)
    cells = cells.join(t.products.select("item_nbr", "family"), "item_nbr").join(t.stores.select("store_nbr", "type"), "store_nbr", "left")
    squares = F.sum(F.col("weight") * F.pow(F.col("forecast") - F.col("y"), F.lit(2)))
    return cells.groupBy(F.col("fold_id").cast("int").alias("fold_id"), "family", "type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("weight").alias("weight_sum"), F.sqrt(F.try_divide(squares, F.sum("weight"))).alias("nwrmsle")
    )


HOLDOUT_SCORE_BY_FAMILY_SQL = PROMO_MEAN_BACKTEST_SQL.replace(
    "SELECT t.fold_id::INTEGER AS fold_id, count(*) AS n_rows,",
    "SELECT t.fold_id::INTEGER AS fold_id, w.family, s.type, count(*) AS n_rows, sum(w.weight) AS weight_sum,",
).replace("FROM test t", "FROM test t LEFT JOIN stores s ON s.store_nbr = t.store_nbr").replace("GROUP BY t.fold_id\n", "GROUP BY t.fold_id, w.family, s.type\n")


def median_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median clipped sales by item and store, scored on the last three half months."""
    t = tables(spark, data_dir)
    dense = densify_window(t.daily_units, HISTORY_START, HISTORY_END, columns=("unit_sales",))
    panel = dense.select("date", *SERIES_KEYS, clip_negative("unit_sales").alias("s"))
    return B.backtest_statistic(panel, HALF_MONTH_FOLDS, list(SERIES_KEYS), "s", "median", t.products, log_space=False)


MEDIAN_BACKTEST_SQL = f"""
WITH {dense_panel_sql(HISTORY_START, HISTORY_END, CLIPPED_S, with_promotion=False)},
{_folds_sql()},
meds AS (
  SELECT fold_id, store_nbr, item_nbr, median(y) AS m
  FROM panel JOIN folds ON date BETWEEN train_start AND train_end
  GROUP BY fold_id, store_nbr, item_nbr),
test AS (
  SELECT fold_id, p.* FROM panel p JOIN folds ON date BETWEEN test_start AND test_end)
SELECT t.fold_id::INTEGER AS fold_id, count(*) AS n_rows,
       sqrt(sum(w.weight * pow(ln(1 + coalesce(m.m, 0)) - ln(1 + t.y), 2)) / sum(w.weight)) AS nwrmsle
FROM test t JOIN products w ON w.item_nbr = t.item_nbr
LEFT JOIN meds m ON m.fold_id = t.fold_id AND m.store_nbr = t.store_nbr AND m.item_nbr = t.item_nbr
GROUP BY t.fold_id
"""


def baseline_backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both baselines: plain mean error over their folds and the worst fold."""
    parts = [
        promo_mean_backtest(spark, data_dir).withColumn("method", F.lit("promo_mean")),
        median_backtest(spark, data_dir).withColumn("method", F.lit("median")),
    ]
    folds = parts[0].unionByName(parts[1])
    return folds.groupBy("method").agg(
        F.count(F.lit(1)).cast("int").alias("n_folds"),
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.avg("nwrmsle").alias("mean_nwrmsle"),
        # Largest error first, then the smallest fold id.
        F.min_by("fold_id", F.struct(-F.col("nwrmsle"), F.col("fold_id"))).cast("int").alias("worst_fold"),
    )


BASELINE_BACKTEST_SUMMARY_SQL = f"""
WITH promo AS ({PROMO_MEAN_BACKTEST_SQL}), med AS ({MEDIAN_BACKTEST_SQL}),
allf AS (SELECT 'promo_mean' AS method, * FROM promo UNION ALL SELECT 'median', * FROM med)
SELECT method, count(*)::INTEGER AS n_folds, sum(n_rows)::BIGINT AS n_rows, avg(nwrmsle) AS mean_nwrmsle,
       arg_min(fold_id, (-nwrmsle, fold_id))::INTEGER AS worst_fold
FROM allf GROUP BY method
"""


# ---------------------------------------------------------------- forecasts


def mean_log_forecast_values(spark: SparkSession, data_dir: str, start: str = RECENT_START, end: str = RECENT_END) -> DataFrame:
    t = tables(spark, data_dir)
    panel = log_panel(t.daily_units, start, end, with_promotion=False)
    stats = B.group_mean(panel, list(SERIES_KEYS), "y", "m")
    return B.forecast_rows_from_stat(t.forecast_rows, stats, list(SERIES_KEYS), "m", to_sales=True)


def mean_log_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """expm1 of the mean log sales by item and store over the densified last 15
    days; unseen pairs get 0.  Writes a gzip CSV with 3 decimals."""
    return write_submission(mean_log_forecast_values(spark, data_dir), "mean_log_forecast", 3, True)


MEAN_LOG_FORECAST_SQL = f"""
WITH {dense_panel_sql(RECENT_START, RECENT_END, LOG_Y, with_promotion=False)},
m AS (SELECT store_nbr, item_nbr, avg(y) AS m FROM panel GROUP BY store_nbr, item_nbr)
SELECT r.id, coalesce(exp(m.m) - 1, 0.0) AS unit_sales
FROM forecast_rows r LEFT JOIN m ON m.store_nbr = r.store_nbr AND m.item_nbr = r.item_nbr
"""


PROMO_KEYS = ["store_nbr", "item_nbr", "onpromotion"]


def promo_means(facts: DataFrame, name: str = "m") -> DataFrame:
    """Mean log sales of the last 15 days by item, store and promotion, over the densified history."""
    panel = log_panel(facts, HISTORY_START, HISTORY_END, with_promotion=True)
    return B.group_mean(panel.filter(in_range("date", RECENT_START, RECENT_END)), PROMO_KEYS, "y", name)


def promo_mean_forecast_values(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return B.forecast_rows_from_stat(t.forecast_rows, promo_means(t.daily_units), PROMO_KEYS, "m", to_sales=True)


def promo_mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """expm1 of the mean log sales by item, store and promotion over the last 15
    days of the densified history; unseen states get 0.  Writes a gzip CSV."""
    return write_submission(promo_mean_forecast_values(spark, data_dir), "promo_mean_forecast", None, True)


PROMO_MEAN_FORECAST_SQL = f"""
WITH {dense_panel_sql(HISTORY_START, HISTORY_END, LOG_Y)},
m AS (SELECT store_nbr, item_nbr, onpromotion, avg(y) AS m FROM panel
      WHERE date BETWEEN DATE '{RECENT_START}' AND DATE '{RECENT_END}'
      GROUP BY store_nbr, item_nbr, onpromotion)
SELECT r.id, coalesce(exp(m.m) - 1, 0.0) AS unit_sales
FROM forecast_rows r LEFT JOIN m ON m.store_nbr = r.store_nbr AND m.item_nbr = r.item_nbr
  AND m.onpromotion = r.onpromotion
"""


def forecast_revisions(spark: SparkSession, data_dir: str, cutoff: str = "2017-08-16 06:00:00", tolerance: float = 0.0005) -> DataFrame:
    """Forecasts that late sales rows change, with their old and new values.

    The old forecast knows the rows loaded before ``cutoff``, the new one all of
    them; both follow ``promo_mean_forecast``.  Means are compared first, so that
    only rows whose mean moved are looked up.  Writes the new values as a CSV.
    """
    t = tables(spark, data_dir)
    before = promo_means(t.daily_units.filter(F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")), "_old")
    # Written once: both sides read the same table, and a join would mix up their columns.
    before, after = materialize(before, "means-before"), materialize(promo_means(t.daily_units, "_new"), "means-after")
    values = {"old_sales": F.expm1(F.coalesce("_old", F.lit(0.0))), "new_sales": F.expm1(F.coalesce("_new", F.lit(0.0)))}
    moved = before.join(after, PROMO_KEYS, "full").withColumns(values).filter(F.abs(F.col("old_sales") - F.col("new_sales")) > tolerance)
    changed = materialize(t.forecast_rows.join(moved, PROMO_KEYS).select("id", "old_sales", "new_sales"), "forecast-revisions")
    write_forecast(changed.select("id", F.col("new_sales").alias("unit_sales")), work_path(spark, "forecast-revisions-csv"))
    return changed


FORECAST_REVISIONS_SQL = f"""
WITH early AS (SELECT * FROM daily_units WHERE loaded_at < TIMESTAMP '2017-08-16 06:00:00'),
{dense_panel_sql(HISTORY_START, HISTORY_END, LOG_Y, name="before", facts="early")},
{dense_panel_sql(HISTORY_START, HISTORY_END, LOG_Y, name="after")},
o AS (SELECT store_nbr, item_nbr, onpromotion, exp(avg(y)) - 1 AS v FROM before
      WHERE date BETWEEN DATE '{RECENT_START}' AND DATE '{RECENT_END}' GROUP BY ALL),
n AS (SELECT store_nbr, item_nbr, onpromotion, exp(avg(y)) - 1 AS v FROM after
      WHERE date BETWEEN DATE '{RECENT_START}' AND DATE '{RECENT_END}' GROUP BY ALL),
f AS (SELECT r.id, coalesce(o.v, 0.0) AS old_sales, coalesce(n.v, 0.0) AS new_sales
      FROM forecast_rows r LEFT JOIN o USING (store_nbr, item_nbr, onpromotion) LEFT JOIN n USING (store_nbr, item_nbr, onpromotion))
SELECT * FROM f WHERE abs(old_sales - new_sales) > 0.0005
"""


def _median_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    dense = densify_window(t.daily_units, HISTORY_START, HISTORY_END, columns=("unit_sales",))
    return dense.filter(in_range("date", RECENT_START, RECENT_END)).select(
        *SERIES_KEYS, clip_negative("unit_sales").alias("s")
    )


def median_forecast_values(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    stats = B.group_median(_median_panel(spark, data_dir), list(SERIES_KEYS), "s", "m")
    return B.forecast_rows_from_stat(t.forecast_rows, stats, list(SERIES_KEYS), "m", to_sales=False)


def median_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median daily sales by item and store over the last 15 days of the
    densified panel; unseen pairs get 0.  Writes a plain CSV."""
    return write_submission(median_forecast_values(spark, data_dir), "median_forecast", None, False)


MEDIAN_FORECAST_SQL = f"""
WITH {dense_panel_sql(HISTORY_START, HISTORY_END, CLIPPED_S, with_promotion=False)},
m AS (SELECT store_nbr, item_nbr, median(y) AS m FROM panel
      WHERE date BETWEEN DATE '{RECENT_START}' AND DATE '{RECENT_END}' GROUP BY store_nbr, item_nbr)
SELECT r.id, coalesce(m.m, 0.0) AS unit_sales
FROM forecast_rows r LEFT JOIN m ON m.store_nbr = r.store_nbr AND m.item_nbr = r.item_nbr
"""


def approx_median_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``median_forecast`` with a fixed-size quantile sketch per group, for
    panels whose groups are too long for an exact percentile."""
    t = tables(spark, data_dir)
    stats = B.group_approx_median(_median_panel(spark, data_dir), list(SERIES_KEYS), "s", "m")
    return B.forecast_rows_from_stat(t.forecast_rows, stats, list(SERIES_KEYS), "m", to_sales=False)


# ------------------------------------------------ sparse per-pair statistics


def mean_log_by_pair(spark: SparkSession, data_dir: str, start: str = RECENT_START, end: str = RECENT_END) -> DataFrame:
    """Mean log sales per store and item over the window's rows, no zero fill."""
    t = tables(spark, data_dir)
    rows = distinct_facts(t.daily_units, start, end)
    return rows.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(log_sales("unit_sales")).alias("mean_log_sales")
    )


MEAN_LOG_BY_PAIR_SQL = f"""
WITH f AS (SELECT DISTINCT id, date, store_nbr, item_nbr, unit_sales, onpromotion FROM daily_units
           WHERE date BETWEEN DATE '{RECENT_START}' AND DATE '{RECENT_END}')
SELECT store_nbr, item_nbr, count(*) AS n_rows, avg(ln(1 + greatest(unit_sales, 0.0))) AS mean_log_sales
FROM f GROUP BY store_nbr, item_nbr
"""


def median_sales_by_pair(spark: SparkSession, data_dir: str, start: str = RECENT_START, end: str = RECENT_END) -> DataFrame:
    """Exact median of clipped sales per store and item over the window's rows."""
    t = tables(spark, data_dir)
    rows = distinct_facts(t.daily_units, start, end)
    return rows.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"), F.median(clip_negative("unit_sales")).alias("median_sales")
    )


MEDIAN_SALES_BY_PAIR_SQL = f"""
WITH f AS (SELECT DISTINCT id, date, store_nbr, item_nbr, unit_sales, onpromotion FROM daily_units
           WHERE date BETWEEN DATE '{RECENT_START}' AND DATE '{RECENT_END}')
SELECT store_nbr, item_nbr, count(*) AS n_rows, median(greatest(unit_sales, 0.0)) AS median_sales
FROM f GROUP BY store_nbr, item_nbr
"""
