"""Exploration and reporting jobs: pair coverage, profiles, family rollups,
holiday overlays.

Each job reads the input tables under ``data_dir`` and returns one DataFrame;
``<JOB>_SQL`` beside a job states the same result for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import holidays as H
from panelcast.operators import pairs as PR
from panelcast.operators import profile as PF
from panelcast.operators import rollups as RU
from panelcast.operators.panel import distinct_facts
from panelcast.operators.summaries import add_monthly_summaries, monthly_distinct_counts
from panelcast.plans.common import tables, write_table_output
from panelcast.session import work_path
from panelcast.sources.files import write_table

# ------------------------------------------------------------------- pairs


def all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store-product pair of history or the rows to forecast, flagged by side."""
    t = tables(spark, data_dir)
    return PR.all_pairs(t.daily_units, t.forecast_rows)


ALL_PAIRS_SQL = """
WITH h AS (SELECT DISTINCT item_nbr, store_nbr FROM daily_units),
f AS (SELECT DISTINCT item_nbr, store_nbr FROM forecast_rows)
SELECT coalesce(h.item_nbr, f.item_nbr) AS item_nbr, coalesce(h.store_nbr, f.store_nbr) AS store_nbr,
       h.item_nbr IS NOT NULL AS in_history, f.item_nbr IS NOT NULL AS in_future
FROM h FULL OUTER JOIN f ON h.item_nbr = f.item_nbr AND h.store_nbr = f.store_nbr
"""


def union_key_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store-product pair of history, the rows to forecast or a submitted
    forecast, flagged by source.  Submitted ids stand for the pair of their row."""
    t = tables(spark, data_dir)
    submitted = t.forecast_rows.join(t.submitted_forecasts.select("id"), "id", "left_semi")
    return PR.union_pairs({"in_history": t.daily_units, "in_future": t.forecast_rows, "in_submission": submitted})


UNION_KEY_SETS_SQL = """
WITH k AS (
  SELECT item_nbr, store_nbr, true AS h, false AS f, false AS s FROM daily_units
  UNION ALL SELECT item_nbr, store_nbr, false, true, id IN (SELECT id FROM submitted_forecasts) FROM forecast_rows)
SELECT item_nbr, store_nbr, bool_or(h) AS in_history, bool_or(f) AS in_future, bool_or(s) AS in_submission
FROM k GROUP BY item_nbr, store_nbr
"""


def unseen_pairs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs only among the rows to forecast and pairs only in history; each set
    is also written as its own CSV table with a header."""
    t = tables(spark, data_dir)
    diff = write_table_output(PR.pair_difference(t.daily_units, t.forecast_rows), "pair_difference")
    for side in ("future_only", "history_only"):
        write_table(diff.where(F.col("side") == side).select("item_nbr", "store_nbr"), work_path(spark, side), fmt="csv")
    return diff


UNSEEN_PAIRS_REPORT_SQL = f"""
WITH a AS ({ALL_PAIRS_SQL})
SELECT item_nbr, store_nbr, CASE WHEN in_future THEN 'future_only' ELSE 'history_only' END AS side
FROM a WHERE in_history <> in_future
"""


def split_known_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row to forecast flagged by whether its pair has sales history."""
    t = tables(spark, data_dir)
    return PR.mark_known(t.forecast_rows.select("id", "store_nbr", "item_nbr"), t.daily_units).select(
        "id", "store_nbr", "item_nbr", "known"
    )


SPLIT_KNOWN_ROWS_SQL = """
WITH h AS (SELECT DISTINCT item_nbr, store_nbr FROM daily_units)
SELECT r.id, r.store_nbr, r.item_nbr, h.item_nbr IS NOT NULL AS known
FROM forecast_rows r LEFT JOIN h ON h.item_nbr = r.item_nbr AND h.store_nbr = r.store_nbr
"""


def unseen_forecast_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the rows to forecast whose pair has no sales history."""
    t = tables(spark, data_dir)
    return PR.unseen_share(t.forecast_rows, t.daily_units)


UNSEEN_FORECAST_SHARE_SQL = f"""
WITH k AS ({SPLIT_KNOWN_ROWS_SQL})
SELECT count(*) AS n_rows, count(*) FILTER (WHERE NOT known) AS n_unseen,
       (count(*) FILTER (WHERE NOT known))::DOUBLE / count(*) AS unseen_share FROM k
"""


def ordered_split(spark: SparkSession, data_dir: str, fraction: float = 0.7) -> DataFrame:
    """Rows to forecast of known pairs: first 70% by id train, the rest validation."""
    t = tables(spark, data_dir)
    known, _ = PR.split_known(t.forecast_rows, t.daily_units)
    return PR.ordered_split(known, fraction)


ORDERED_SPLIT_SQL = """
WITH h AS (SELECT DISTINCT item_nbr, store_nbr FROM daily_units),
k AS (SELECT r.id FROM forecast_rows r SEMI JOIN h ON h.item_nbr = r.item_nbr AND h.store_nbr = r.store_nbr),
n AS (SELECT count(*) AS n FROM k)
SELECT id, CASE WHEN row_number() OVER (ORDER BY id) <= floor(0.7 * n.n) THEN 'train' ELSE 'validation' END AS role
FROM k, n
"""

# ---------------------------------------------------------------- profiles


def value_counts(spark: SparkSession, data_dir: str, table: str = "products", column: str = "family") -> DataFrame:
    """Frequency and rank of each non-null value of one column."""
    return PF.value_counts(getattr(tables(spark, data_dir), table), column)


VALUE_COUNTS_SQL = """
SELECT family AS value, count(*) AS count, (row_number() OVER (ORDER BY count(*) DESC, family))::INTEGER AS rank
FROM products WHERE family IS NOT NULL GROUP BY family
"""

PROFILED_COLUMNS = {
    "daily_units": ["id", "date", "store_nbr", "item_nbr", "onpromotion"],
    "forecast_rows": ["date", "store_nbr", "item_nbr"],
    "products": ["item_nbr", "family", "perishable"],
    "stores": ["store_nbr", "city", "type"],
    "oil_prices": ["date"],
}


def column_profile(spark: SparkSession, data_dir: str, columns: dict[str, list[str]] | None = None) -> DataFrame:
    """Rows, distinct values, nulls, minimum and maximum of chosen columns."""
    t = tables(spark, data_dir)
    parts = [PF.column_profile(getattr(t, name), name, cols) for name, cols in (columns or PROFILED_COLUMNS).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _profile_sql(approx: bool) -> str:
    parts = []
    for table, cols in PROFILED_COLUMNS.items():
        for c in cols:
            text = f"CASE WHEN typeof(min({c})) = 'BOOLEAN' THEN lower(min({c})::VARCHAR) ELSE min({c})::VARCHAR END"
            text_hi = f"CASE WHEN typeof(max({c})) = 'BOOLEAN' THEN lower(max({c})::VARCHAR) ELSE max({c})::VARCHAR END"
            if approx:
                parts.append(
                    f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
                    f"count(*) FILTER (WHERE {c} IS NULL) AS n_null, count(DISTINCT {c}) AS approx_distinct FROM {table}"
                )
            else:
                parts.append(
                    f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
                    f"count(DISTINCT {c}) + (CASE WHEN count(*) FILTER (WHERE {c} IS NULL) > 0 THEN 1 ELSE 0 END) AS n_distinct, "
                    f"count(*) FILTER (WHERE {c} IS NULL) AS n_null, {text} AS min_value, {text_hi} AS max_value FROM {table}"
                )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _profile_sql(approx=False)


def approx_column_profile(spark: SparkSession, data_dir: str, columns: dict[str, list[str]] | None = None) -> DataFrame:
    """Column profile with HyperLogLog distinct estimates for very large tables."""
    t = tables(spark, data_dir)
    parts = [PF.approx_column_profile(getattr(t, name), name, cols) for name, cols in (columns or PROFILED_COLUMNS).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def perishable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per family split by the perishable flag."""
    return PF.flag_split(tables(spark, data_dir).products)


PERISHABLE_SPLIT_SQL = """
WITH per AS (SELECT family, count(*) AS n_items, count(*) FILTER (WHERE perishable = 1) AS n_perishable,
                    count(*) FILTER (WHERE perishable = 0) AS n_not_perishable FROM products GROUP BY family)
SELECT family, n_items, n_perishable, n_not_perishable,
       (SELECT count(*) FROM per WHERE n_perishable > 0) AS families_with_perishable,
       (SELECT count(*) FROM per WHERE n_not_perishable > 0) AS families_with_not_perishable
FROM per
"""


def grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per day beside the full store x product grid."""
    t = tables(spark, data_dir)
    return PF.grid_density(t.daily_units, t.products, t.stores)


GRID_DENSITY_SQL = """
WITH f AS (SELECT DISTINCT date, store_nbr, item_nbr, unit_sales, onpromotion FROM daily_units),
g AS (SELECT (SELECT count(*) FROM stores) * (SELECT count(*) FROM products) AS cells)
SELECT date, count(*) AS n_rows, g.cells AS grid_cells, count(*)::DOUBLE / g.cells AS density
FROM f, g GROUP BY date, g.cells
"""

# ------------------------------------------------------------ family rollups


def family_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales per sales day and catalogue family over the whole history, 0-filled."""
    t = tables(spark, data_dir)
    return RU.family_daily_rollup(t.daily_units, t.products)


FAMILY_DAILY_ROLLUP_SQL = """
WITH f AS (SELECT DISTINCT date, store_nbr, item_nbr, unit_sales FROM daily_units),
days AS (SELECT DISTINCT date FROM f),
fams AS (SELECT DISTINCT family FROM products),
s AS (SELECT f.date, p.family, sum(f.unit_sales) AS v FROM f JOIN products p ON p.item_nbr = f.item_nbr GROUP BY ALL)
SELECT days.date, fams.family, coalesce(s.v, 0.0) AS unit_sales
FROM days CROSS JOIN fams LEFT JOIN s ON s.date = days.date AND s.family = fams.family
"""


def _families(spark: SparkSession, data_dir: str) -> list[str]:
    # The pivot and the correlation matrix need the family list when the plan is
    # built: one entry per catalogue family.
    rows = tables(spark, data_dir).products.select("family").distinct().orderBy("family").collect()
    return [r[0] for r in rows if r[0] is not None]


def family_daily_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The family rollup with one row per sales day and one column per family."""
    return RU.family_daily_wide(family_daily_rollup(spark, data_dir), _families(spark, data_dir))


def family_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of the daily sales of every ordered pair of families."""
    return RU.family_correlation(family_daily_rollup(spark, data_dir), _families(spark, data_dir))


FAMILY_CORRELATION_SQL = f"""
WITH r AS ({FAMILY_DAILY_ROLLUP_SQL})
SELECT a.family AS family_a, b.family AS family_b,
       CASE WHEN stddev_samp(a.unit_sales) = 0 OR stddev_samp(b.unit_sales) = 0 THEN NULL
            ELSE covar_samp(a.unit_sales, b.unit_sales) / (stddev_samp(a.unit_sales) * stddev_samp(b.unit_sales)) END AS corr
FROM r a JOIN r b ON a.date = b.date GROUP BY a.family, b.family
"""

# ---------------------------------------------------------------- holidays


def store_holiday_overlay(spark: SparkSession, data_dir: str, start: str = "2016-02-01", end: str = "2016-09-01") -> DataFrame:
    """Every store's daily transactions in [start, end) with holiday markers."""
    t = tables(spark, data_dir)
    return H.store_holiday_overlay(t.store_traffic, t.stores, t.holiday_events, start, end)


STORE_HOLIDAY_OVERLAY_SQL = """
WITH t AS (SELECT DISTINCT date, store_nbr, transactions FROM store_traffic
           WHERE date >= DATE '2016-02-01' AND date < DATE '2016-09-01'),
pk AS (SELECT store_nbr, max(transactions) AS peak FROM t GROUP BY store_nbr)
SELECT t.store_nbr, t.date, t.transactions,
  CASE WHEN EXISTS (SELECT 1 FROM holiday_events h WHERE h.date = t.date AND h.locale_name = s.city) THEN pk.peak ELSE 0 END AS local,
  CASE WHEN EXISTS (SELECT 1 FROM holiday_events h WHERE h.date = t.date AND h.locale_name = s.state) THEN pk.peak ELSE 0 END AS regional,
  CASE WHEN EXISTS (SELECT 1 FROM holiday_events h WHERE h.date = t.date AND h.locale = 'National') THEN pk.peak ELSE 0 END AS national
FROM t JOIN pk USING (store_nbr) LEFT JOIN stores s ON s.store_nbr = t.store_nbr
"""


def monthly_assortment_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of products and store-product pairs sold in each month and up to its end."""
    path = work_path(spark, "assortment-summaries")
    add_monthly_summaries(tables(spark, data_dir).daily_units, path, {"items": ["item_nbr"], "pairs": ["store_nbr", "item_nbr"]})
    counts = monthly_distinct_counts(spark.read.parquet(path), ["items", "pairs"])
    return counts.select("month", "n_rows", "approx_items", "approx_pairs", "approx_items_to_date", "approx_pairs_to_date")


def holiday_sales_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift of each store's sales and traffic on local, regional and national
    holidays over its ordinary days of the same year and weekday."""
    t = tables(spark, data_dir)
    opened = t.store_traffic.select("store_nbr", "date", "transactions").distinct()
    opened = opened.join(t.stores.select("store_nbr", "city", "state"), "store_nbr")
    sold = distinct_facts(t.daily_units).groupBy("store_nbr", "date").agg(F.sum("unit_sales").alias("sales"))
    days = opened.join(sold, ["store_nbr", "date"], "left").fillna(0.0, ["sales"])
    return H.holiday_lifts(H.mark_holidays(days, t.holiday_events))


HOLIDAY_SALES_EFFECT_SQL = """
WITH sold AS (
  SELECT store_nbr, date, sum(unit_sales) AS sales
  FROM (SELECT DISTINCT id, date, store_nbr, item_nbr, unit_sales, onpromotion FROM daily_units) GROUP BY ALL),
days AS (
  SELECT t.store_nbr, t.date, t.transactions, coalesce(sold.sales, 0) AS sales,
    EXISTS (SELECT 1 FROM holiday_events h WHERE h.date = t.date AND h.locale_name = s.city) AS is_local,
    EXISTS (SELECT 1 FROM holiday_events h WHERE h.date = t.date AND h.locale_name = s.state) AS is_regional,
    EXISTS (SELECT 1 FROM holiday_events h WHERE h.date = t.date AND h.locale = 'National') AS is_national
  FROM (SELECT DISTINCT store_nbr, date, transactions FROM store_traffic) t
  JOIN stores s USING (store_nbr) LEFT JOIN sold ON sold.store_nbr = t.store_nbr AND sold.date = t.date),
plain AS (
  SELECT store_nbr, year(date) AS y, dayofweek(date) AS d, avg(sales) AS sales, avg(transactions) AS transactions
  FROM days WHERE NOT (is_local OR is_regional OR is_national) GROUP BY ALL),
held AS (
  SELECT d.*, p.sales AS expected_sales, p.transactions AS expected_transactions
  FROM days d JOIN plain p ON p.store_nbr = d.store_nbr AND p.y = year(d.date) AND p.d = dayofweek(d.date)),
named AS (
  SELECT 'local' AS kind, * FROM held WHERE is_local UNION ALL
  SELECT 'regional', * FROM held WHERE is_regional UNION ALL
  SELECT 'national', * FROM held WHERE is_national)
SELECT store_nbr, kind, count(*) AS n_days,
  CASE WHEN sum(expected_sales) > 0 THEN sum(sales) / sum(expected_sales) END AS sales_lift,
  CASE WHEN sum(expected_transactions) > 0 THEN sum(transactions) / sum(expected_transactions) END AS traffic_lift
FROM named GROUP BY store_nbr, kind
"""


def locale_holiday_overlay(
    spark: SparkSession,
    data_dir: str,
    store_nbr: int = 18,
    locale_name: str | None = None,
    start: str = "2016-12-01",
    end: str = "2017-01-31",
) -> DataFrame:
    """One store's transactions in the open range (start, end), marked with its
    all-time peak on days with a holiday of one locale (default: its city)."""
    t = tables(spark, data_dir)
    name = F.lit(locale_name) if locale_name is not None else (
        t.stores.filter(F.col("store_nbr") == store_nbr).select("city").scalar()
    )
    return H.locale_holiday_overlay(t.store_traffic, t.holiday_events, store_nbr, name, start, end)


LOCALE_HOLIDAY_OVERLAY_SQL = """
WITH s AS (SELECT city FROM stores WHERE store_nbr = 18),
pk AS (SELECT max(transactions) AS peak FROM store_traffic WHERE store_nbr = 18),
t AS (SELECT DISTINCT date, transactions FROM store_traffic
      WHERE store_nbr = 18 AND date > DATE '2016-12-01' AND date < DATE '2017-01-31')
SELECT t.date, t.transactions,
  CASE WHEN EXISTS (SELECT 1 FROM holiday_events h, s WHERE h.date = t.date AND h.locale_name = s.city)
       THEN pk.peak ELSE 0 END AS marker
FROM t, pk
"""
