"""Jobs over the panel: scans, calendar, windows, densifying, folds and features.

Each job reads the input tables under ``data_dir`` and returns one DataFrame.
Where the result can be stated in SQL, a DuckDB query computing the same thing
sits beside the job as ``<JOB>_SQL``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions import calendar as cal
from panelcast.functions.sales import log_sales
from panelcast.functions.types import narrow_types as narrow
from panelcast.operators import features as FE
from panelcast.operators import windows as W
from panelcast.operators.encoders import add_label_codes, numeric_vector, one_hot
from panelcast.operators.folds import SLIDING_FOLDS, assign_folds
from panelcast.operators.panel import (
    SERIES_KEYS,
    add_calendar,
    densify_window,
    distinct_facts,
    extend_with_attributes as extend_rows,
    fill_for_pairs as fill_pairs,
    log_panel,
    log_series,
    row_weights as weights_of_rows,
)
from panelcast.plans.common import LOG_Y, dense_panel_sql, tables, write_table_output
from panelcast.session import materialize
from panelcast.sources import scans

PANEL_START, PANEL_END = "2017-04-04", "2017-08-15"

# ------------------------------------------------------------------ scans


def read_date_range(spark: SparkSession, data_dir: str, start: str = PANEL_START, end: str = PANEL_END) -> DataFrame:
    """Fact rows dated in an inclusive range, declared schema, repeats kept."""
    return scans.read_date_range(tables(spark, data_dir).daily_units, start, end)


READ_DATE_RANGE_SQL = f"""
SELECT id, date, store_nbr, item_nbr, unit_sales, onpromotion FROM daily_units
WHERE date BETWEEN DATE '{PANEL_START}' AND DATE '{PANEL_END}'
"""


def default_scan_predicate() -> Column:
    """Promoted rows of store 31."""
    return (F.col("store_nbr") == 31) & F.col("onpromotion")


def filtered_scan(spark: SparkSession, data_dir: str, predicate: Column | None = None) -> DataFrame:
    """Fact rows passing a row predicate (default: promoted rows of store 31)."""
    return scans.filtered_scan(tables(spark, data_dir).daily_units, default_scan_predicate() if predicate is None else predicate)


FILTERED_SCAN_SQL = "SELECT * FROM daily_units WHERE store_nbr = 31 AND onpromotion"


def read_row_slice(spark: SparkSession, data_dir: str, skip: int = 0, n: int = 100) -> DataFrame:
    """Rows ``skip+1 .. skip+n`` of the distinct fact rows in id order."""
    return scans.read_row_slice(tables(spark, data_dir).daily_units, skip, n)


READ_ROW_SLICE_SQL = """
SELECT id, date, store_nbr, item_nbr, unit_sales FROM (
  SELECT DISTINCT id, date, store_nbr, item_nbr, unit_sales, onpromotion FROM daily_units)
ORDER BY id LIMIT 100 OFFSET 0
"""

# --------------------------------------------------------------- calendar


def _all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return t.daily_units.select("date").unionByName(t.forecast_rows.select("date")).distinct()


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day index, weekday, weekend and salary flag of every history or forecast date."""
    d = _all_dates(spark, data_dir)
    return d.select(
        "date",
        cal.day_index("date").alias("day_index"),
        cal.weekday("date").alias("weekday"),
        cal.weekend("date").alias("weekend"),
        cal.salary("date").alias("salary"),
    )


_DATES_SQL = "d AS (SELECT DISTINCT date FROM daily_units UNION SELECT DISTINCT date FROM forecast_rows)"

CALENDAR_FEATURES_SQL = f"""
WITH {_DATES_SQL}
SELECT date, datediff('day', DATE '2013-01-01', date)::INTEGER AS day_index,
       (isodow(date) - 1)::INTEGER AS weekday, isodow(date) >= 6 AS weekend,
       day(date) IN (1, 15, 16, 30, 31) AS salary
FROM d
"""


def weekday_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend, salary and seven weekday indicators for every history or forecast date."""
    d = _all_dates(spark, data_dir)
    wd = cal.weekday("date")
    return d.select(
        "date",
        cal.weekend("date").alias("weekend"),
        cal.salary("date").alias("salary"),
        *[(wd == i).alias(f"weekday_{i}") for i in range(7)],
    )


WEEKDAY_INDICATORS_SQL = f"""
WITH {_DATES_SQL}
SELECT date, isodow(date) >= 6 AS weekend, day(date) IN (1, 15, 16, 30, 31) AS salary,
{", ".join(f"isodow(date) - 1 = {i} AS weekday_{i}" for i in range(7))}
FROM d
"""


def days_in_range(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Every day of an inclusive range as ``(date, day_index, iso)``.

    End defaults to the latest fact date and start to 60 days before the end;
    a reversed range gives no rows.
    """
    facts = tables(spark, data_dir).daily_units
    e = F.lit(cal.as_date(end)) if end else W.latest_date(facts)
    s = F.lit(cal.as_date(start)) if start else F.date_sub(e, 60)
    days = F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))
    return spark.range(1).select(F.explode(days).alias("date")).select(
        "date", cal.day_index("date").alias("day_index"), cal.iso_text("date").alias("iso")
    )


DAYS_IN_RANGE_SQL = """
WITH b AS (SELECT max(date) AS e FROM daily_units)
SELECT (b.e - k::INTEGER)::DATE AS date, datediff('day', DATE '2013-01-01', (b.e - k::INTEGER)::DATE)::INTEGER AS day_index,
       strftime((b.e - k::INTEGER)::DATE, '%Y-%m-%d') AS iso
FROM b, range(0, 61) t(k)
"""

# ----------------------------------------------------------------- windows


def _windows_sql(num: int, target_len: int, source_len: int, gap: int, step: int) -> str:
    return f"""
WITH b AS (SELECT max(date) AS e FROM daily_units),
w AS (SELECT i::INTEGER AS window_id, b.e - (i * {step})::INTEGER AS e FROM b, range(0, {num}) r(i))
SELECT window_id, 'target' AS role, (e - k::INTEGER)::DATE AS date FROM w, range(0, {target_len}) t(k)
UNION ALL
SELECT window_id, 'source' AS role, (e - {gap} - k::INTEGER)::DATE AS date FROM w, range(0, {source_len}) t(k)
"""


def two_week_windows(spark: SparkSession, data_dir: str, num: int = 8) -> DataFrame:
    """Two-week target windows and their two-week sources, ending at the latest fact date."""
    return W.two_week_windows(spark, num, W.latest_date(tables(spark, data_dir).daily_units))


TWO_WEEK_WINDOWS_SQL = _windows_sql(8, 14, 14, 14, 14)


def one_week_windows(spark: SparkSession, data_dir: str, num: int = 16) -> DataFrame:
    """One-week target windows with a one-week source two weeks earlier."""
    return W.one_week_windows(spark, num, W.latest_date(tables(spark, data_dir).daily_units))


ONE_WEEK_WINDOWS_SQL = _windows_sql(16, 7, 7, 14, 7)


def long_source_windows(spark: SparkSession, data_dir: str, num: int = 8) -> DataFrame:
    """Two-week target windows with 22-day, overlapping sources."""
    return W.long_source_windows(spark, num, W.latest_date(tables(spark, data_dir).daily_units))


LONG_SOURCE_WINDOWS_SQL = _windows_sql(8, 14, 22, 14, 14)

# ------------------------------------------------------------ panel shape


def densify_panel(spark: SparkSession, data_dir: str, start: str = PANEL_START, end: str = PANEL_END) -> DataFrame:
    """Every observed date x store x item of a window; new cells sell 0, unpromoted, no id."""
    dense = densify_window(tables(spark, data_dir).daily_units, start, end)
    return dense.select("date", "store_nbr", "item_nbr", "id", "unit_sales", "onpromotion")


DENSIFY_PANEL_SQL = f"""
WITH {dense_panel_sql(PANEL_START, PANEL_END, "{s}")}
SELECT date, store_nbr, item_nbr, id, y AS unit_sales, onpromotion FROM panel
"""


def fill_for_pairs(spark: SparkSession, data_dir: str, start: str = "2017-08-01", end: str = "2017-08-15") -> DataFrame:
    """Zero-filled history of every pair to forecast on the window's observed dates."""
    t = tables(spark, data_dir)
    return fill_pairs(t.daily_units, t.forecast_rows, start, end)


FILL_FOR_PAIRS_SQL = """
WITH f AS (SELECT DISTINCT date, store_nbr, item_nbr, unit_sales, onpromotion FROM daily_units
           WHERE date BETWEEN DATE '2017-08-01' AND DATE '2017-08-15'),
d AS (SELECT DISTINCT date FROM f),
p AS (SELECT DISTINCT store_nbr, item_nbr FROM forecast_rows)
SELECT d.date, p.store_nbr, p.item_nbr, coalesce(f.unit_sales, 0.0) AS unit_sales,
       coalesce(f.onpromotion, false) AS onpromotion
FROM p CROSS JOIN d LEFT JOIN f ON f.date = d.date AND f.store_nbr = p.store_nbr AND f.item_nbr = p.item_nbr
"""


def extend_with_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct fact rows with calendar, product and store attributes; unknown
    products or stores are dropped."""
    t = tables(spark, data_dir)
    return extend_rows(t.daily_units, t.products, t.stores)


EXTEND_WITH_ATTRIBUTES_SQL = """
WITH f AS (SELECT DISTINCT id, date, store_nbr, item_nbr, unit_sales, onpromotion FROM daily_units)
SELECT f.id, f.date, f.store_nbr, f.item_nbr, f.unit_sales, coalesce(f.onpromotion, false) AS onpromotion,
       (isodow(f.date) - 1)::INTEGER AS weekday, isodow(f.date) >= 6 AS weekend,
       day(f.date) IN (1, 15, 16, 30, 31) AS salary,
       p.family, p.class, p.perishable, s.city, s.state, s.type, s.cluster
FROM f JOIN products p ON p.item_nbr = f.item_nbr JOIN stores s ON s.store_nbr = f.store_nbr
"""


def row_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct fact row's product weight, matched by item."""
    t = tables(spark, data_dir)
    return weights_of_rows(t.daily_units, t.products)


ROW_WEIGHTS_SQL = """
WITH f AS (SELECT DISTINCT id, date, store_nbr, item_nbr, unit_sales, onpromotion FROM daily_units)
SELECT f.id, f.item_nbr, p.weight FROM f JOIN products p ON p.item_nbr = f.item_nbr
"""


def log_sales_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, unit_sales, log_sales)`` for each distinct fact row."""
    rows = distinct_facts(tables(spark, data_dir).daily_units)
    return rows.select("id", "unit_sales", log_sales("unit_sales").alias("log_sales"))


LOG_SALES_TARGET_SQL = """
WITH f AS (SELECT DISTINCT id, date, store_nbr, item_nbr, unit_sales, onpromotion FROM daily_units)
SELECT id, unit_sales, CASE WHEN unit_sales > 0 THEN ln(1 + unit_sales) ELSE 0.0 END AS log_sales FROM f
"""


def time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct fact rows assigned to the four sliding train/test folds."""
    rows = distinct_facts(tables(spark, data_dir).daily_units, "2017-05-01", "2017-08-15", columns=("id", "date", "store_nbr", "item_nbr", "unit_sales", "onpromotion"))
    return assign_folds(rows, SLIDING_FOLDS).select(F.col("fold_id").cast("int"), "id", "date", "role")


TIME_FOLDS_SQL = """
WITH f AS (SELECT DISTINCT id, date, store_nbr, item_nbr, unit_sales, onpromotion FROM daily_units),
folds(fold_id, role, s, e) AS (VALUES
  (1, 'train', DATE '2017-05-01', DATE '2017-06-15'), (1, 'test', DATE '2017-06-16', DATE '2017-06-30'),
  (2, 'train', DATE '2017-05-16', DATE '2017-06-30'), (2, 'test', DATE '2017-07-01', DATE '2017-07-15'),
  (3, 'train', DATE '2017-06-01', DATE '2017-07-15'), (3, 'test', DATE '2017-07-16', DATE '2017-07-31'),
  (4, 'train', DATE '2017-06-16', DATE '2017-07-31'), (4, 'test', DATE '2017-08-01', DATE '2017-08-15'))
SELECT folds.fold_id::INTEGER AS fold_id, f.id, f.date, folds.role FROM f JOIN folds ON f.date BETWEEN folds.s AND folds.e
"""

# ---------------------------------------------------------------- features


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-sales lags 12..18 calendar days back for every cell of the dense panel."""
    panel = log_panel(tables(spark, data_dir).daily_units, PANEL_START, PANEL_END, with_promotion=False)
    out = FE.add_lags(panel, FE.LAGS_12_18)
    return out.select("date", "store_nbr", "item_nbr", "y", *[FE.lag_name(k) for k in FE.LAGS_12_18])


LAG_FEATURES_SQL = f"""
WITH {dense_panel_sql(PANEL_START, PANEL_END, LOG_Y)}
SELECT p.date, p.store_nbr, p.item_nbr, p.y,
{", ".join(f"l{k}.y AS lag_{k}" for k in FE.LAGS_12_18)}
FROM panel p
{" ".join(f"LEFT JOIN panel l{k} ON l{k}.store_nbr = p.store_nbr AND l{k}.item_nbr = p.item_nbr AND l{k}.date = p.date - {k}" for k in FE.LAGS_12_18)}
"""

MEAN_COMBOS = {
    "mean_by_item": ("item_nbr",),
    "mean_by_store_item": ("store_nbr", "item_nbr"),
    "mean_by_store_item_promo": ("store_nbr", "item_nbr", "onpromotion"),
}


def mean_encoding(spark: SparkSession, data_dir: str, start: str = "2017-07-25", end: str = "2017-08-15") -> DataFrame:
    """Each row to forecast with the mean recent log sales of its item, its
    store and item, and its store, item and promotion."""
    t = tables(spark, data_dir)
    source = log_panel(t.daily_units, start, end, with_promotion=True)
    rows = t.forecast_rows.select("id", "store_nbr", "item_nbr", "onpromotion")
    out = FE.attach_key_means(rows, source, MEAN_COMBOS)
    return out.select("id", *MEAN_COMBOS)


MEAN_ENCODING_SQL = f"""
WITH {dense_panel_sql("2017-07-25", "2017-08-15", LOG_Y)},
a AS (SELECT item_nbr, avg(y) m FROM panel GROUP BY item_nbr),
b AS (SELECT store_nbr, item_nbr, avg(y) m FROM panel GROUP BY store_nbr, item_nbr),
c AS (SELECT store_nbr, item_nbr, onpromotion, avg(y) m FROM panel GROUP BY store_nbr, item_nbr, onpromotion)
SELECT r.id, a.m AS mean_by_item, b.m AS mean_by_store_item, c.m AS mean_by_store_item_promo
FROM forecast_rows r
LEFT JOIN a ON a.item_nbr = r.item_nbr
LEFT JOIN b ON b.store_nbr = r.store_nbr AND b.item_nbr = r.item_nbr
LEFT JOIN c ON c.store_nbr = r.store_nbr AND c.item_nbr = r.item_nbr AND c.onpromotion = r.onpromotion
"""


def windowed_mean_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each dense-panel cell, means by item / store+item / store+item+promotion
    from the source weeks of the two-week target window holding it."""
    facts = tables(spark, data_dir).daily_units
    series, days = log_series(facts, PANEL_START, PANEL_END)
    out = FE.series_window_means(series, days, W.two_week_windows(spark, 8, PANEL_END), MEAN_COMBOS)
    return out.select("date", "store_nbr", "item_nbr", "onpromotion", "window_id", *MEAN_COMBOS)


def _windows_values_sql(num, target_len, source_len, gap, step, end=PANEL_END) -> str:
    return f"""w AS (
  SELECT i::INTEGER AS window_id, 'target' AS role, (DATE '{end}' - (i * {step} + k)::INTEGER)::DATE AS date
  FROM range(0, {num}) r(i), range(0, {target_len}) t(k)
  UNION ALL
  SELECT i::INTEGER, 'source', (DATE '{end}' - (i * {step} + {gap} + k)::INTEGER)::DATE
  FROM range(0, {num}) r(i), range(0, {source_len}) t(k))"""


WINDOWED_MEAN_ENCODING_SQL = f"""
WITH {dense_panel_sql(PANEL_START, PANEL_END, LOG_Y)},
{_windows_values_sql(8, 14, 14, 14, 14)},
src AS (SELECT w.window_id, p.* FROM panel p JOIN w ON w.date = p.date AND w.role = 'source'),
a AS (SELECT window_id, item_nbr, avg(y) m FROM src GROUP BY ALL),
b AS (SELECT window_id, store_nbr, item_nbr, avg(y) m FROM src GROUP BY ALL),
c AS (SELECT window_id, store_nbr, item_nbr, onpromotion, avg(y) m FROM src GROUP BY ALL),
t AS (SELECT w.window_id, p.* FROM panel p LEFT JOIN w ON w.date = p.date AND w.role = 'target')
SELECT t.date, t.store_nbr, t.item_nbr, t.onpromotion, t.window_id,
       a.m AS mean_by_item, b.m AS mean_by_store_item, c.m AS mean_by_store_item_promo
FROM t
LEFT JOIN a ON a.window_id = t.window_id AND a.item_nbr = t.item_nbr
LEFT JOIN b ON b.window_id = t.window_id AND b.store_nbr = t.store_nbr AND b.item_nbr = t.item_nbr
LEFT JOIN c ON c.window_id = t.window_id AND c.store_nbr = t.store_nbr AND c.item_nbr = t.item_nbr AND c.onpromotion = t.onpromotion
"""


def two_week_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per long-source window and target cell: store-item-promotion mean and
    lags 12..18 drawn only from the 22-day source, zero-filled."""
    facts = tables(spark, data_dir).daily_units
    series, days = log_series(facts, PANEL_START, PANEL_END)
    out = FE.source_only_lags(series, days, W.long_source_windows(spark, 8, PANEL_END), FE.LAGS_12_18)
    return out.select(
        "window_id", "date", "store_nbr", "item_nbr", "onpromotion", "y", "mean", *[FE.lag_name(k) for k in FE.LAGS_12_18]
    )


TWO_WEEK_FEATURES_SQL = f"""
WITH {dense_panel_sql(PANEL_START, PANEL_END, LOG_Y)},
{_windows_values_sql(8, 14, 22, 14, 14)},
src AS (SELECT w.window_id, p.* FROM panel p JOIN w ON w.date = p.date AND w.role = 'source'),
m AS (SELECT window_id, store_nbr, item_nbr, onpromotion, avg(y) m FROM src GROUP BY ALL),
t AS (SELECT w.window_id, p.* FROM panel p JOIN w ON w.date = p.date AND w.role = 'target')
SELECT t.window_id, t.date, t.store_nbr, t.item_nbr, t.onpromotion, t.y, coalesce(m.m, 0.0) AS mean,
{", ".join(f"coalesce(s{k}.y, 0.0) AS lag_{k}" for k in FE.LAGS_12_18)}
FROM t
LEFT JOIN m ON m.window_id = t.window_id AND m.store_nbr = t.store_nbr AND m.item_nbr = t.item_nbr AND m.onpromotion = t.onpromotion
{" ".join(f"LEFT JOIN src s{k} ON s{k}.window_id = t.window_id AND s{k}.store_nbr = t.store_nbr AND s{k}.item_nbr = t.item_nbr AND s{k}.date = t.date - {k}" for k in FE.LAGS_12_18)}
"""

# --------------------------------------------------------- encoded inputs

MATRIX_FEATURES = (
    "weekday", "weekend", "salary", "class", "perishable", "family_code",
    "city_code", "type_code", "cluster", "state_code", "onpromotion",
)


def encoded_products(products: DataFrame) -> DataFrame:
    return add_label_codes(products, ["family"])


def encoded_stores(stores: DataFrame) -> DataFrame:
    return add_label_codes(stores, ["city", "state", "type"])


def training_matrix(spark: SparkSession, data_dir: str, start: str = "2017-07-01", end: str = "2017-08-15") -> DataFrame:
    """One row per dense-panel cell with known product and store: label, weight
    and the 11 numeric features in a fixed order."""
    t = tables(spark, data_dir)
    dense = densify_window(t.daily_units, start, end, columns=("unit_sales", "onpromotion"))
    products = encoded_products(t.products).select("item_nbr", "weight", "class", "perishable", "family_code")
    stores = encoded_stores(t.stores).select("store_nbr", "cluster", "city_code", "type_code", "state_code")
    rows = add_calendar(dense).join(products, "item_nbr").join(stores, "store_nbr")
    return rows.select(
        "date", "store_nbr", "item_nbr", log_sales("unit_sales").alias("label"), "weight", numeric_vector(MATRIX_FEATURES)
    )


TRAINING_MATRIX_SQL = f"""
WITH {dense_panel_sql("2017-07-01", "2017-08-15", LOG_Y)},
pc AS (SELECT *, (dense_rank() OVER (ORDER BY family) - 1)::INTEGER AS family_code FROM products),
sc AS (SELECT *, (dense_rank() OVER (ORDER BY city) - 1)::INTEGER AS city_code,
              (dense_rank() OVER (ORDER BY state) - 1)::INTEGER AS state_code,
              (dense_rank() OVER (ORDER BY type) - 1)::INTEGER AS type_code FROM stores)
SELECT p.date, p.store_nbr, p.item_nbr, p.y AS label, pc.weight,
  [ (isodow(p.date) - 1)::DOUBLE, (isodow(p.date) >= 6)::INTEGER::DOUBLE, (day(p.date) IN (1, 15, 16, 30, 31))::INTEGER::DOUBLE,
    pc.class::DOUBLE, pc.perishable::DOUBLE, pc.family_code::DOUBLE, sc.city_code::DOUBLE, sc.type_code::DOUBLE,
    sc.cluster::DOUBLE, sc.state_code::DOUBLE, p.onpromotion::INTEGER::DOUBLE ] AS features
FROM panel p JOIN pc ON pc.item_nbr = p.item_nbr JOIN sc ON sc.store_nbr = p.store_nbr
"""


def encode_store_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores with city, state and type codes in sorted label order; writes the table."""
    out = encoded_stores(tables(spark, data_dir).stores).select(
        "store_nbr", "city", "state", "type", "cluster", "city_code", "state_code", "type_code"
    )
    return write_table_output(out, "encoded_stores")


ENCODE_STORE_LABELS_SQL = """
SELECT store_nbr, city, state, type, cluster,
  (dense_rank() OVER (ORDER BY city) - 1)::INTEGER AS city_code,
  (dense_rank() OVER (ORDER BY state) - 1)::INTEGER AS state_code,
  (dense_rank() OVER (ORDER BY type) - 1)::INTEGER AS type_code
FROM stores
"""


def encode_product_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with a family code in sorted label order; writes the table."""
    out = encoded_products(tables(spark, data_dir).products).select(
        "item_nbr", "family", "class", "perishable", "weight", "family_code"
    )
    return write_table_output(out, "encoded_products")


ENCODE_PRODUCT_LABELS_SQL = """
SELECT item_nbr, family, class, perishable, weight, (dense_rank() OVER (ORDER BY family) - 1)::INTEGER AS family_code
FROM products
"""


def one_hot_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores and products with one indicator per level of city, type, cluster,
    family and class, written as two tables; returns both as one long view
    ``(table_name, key, indicator, value)`` with every indicator of every row."""
    t = tables(spark, data_dir)
    stores = one_hot(t.stores.select("store_nbr", "city", "type", "cluster"), ["city", "type", "cluster"])
    products = one_hot(t.products.select("item_nbr", "perishable", "family", "class"), ["family", "class"])
    stores_out = write_table_output(stores.drop("city", "type", "cluster"), "stores_one_hot")
    products_out = write_table_output(products.drop("family", "class"), "products_one_hot")

    def long(df: DataFrame, table: str, key: str) -> DataFrame:
        cols = [c for c in df.columns if c not in (key, "perishable")]
        pairs = F.array(*[F.struct(F.lit(c).alias("indicator"), F.col("`" + c.replace("`", "``") + "`").alias("value")) for c in cols])
        return df.select(F.lit(table).alias("table_name"), F.col(key).cast("long").alias("key"), F.explode(pairs).alias("p")).select(
            "table_name", "key", "p.indicator", "p.value"
        )

    return long(stores_out, "stores", "store_nbr").unionByName(long(products_out, "products", "item_nbr"))


def narrow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table with its attributes and label codes in narrow types.

    A value that does not fit stops the job, and Spark's writer then leaves no
    part of the table behind.
    """
    t = tables(spark, data_dir)
    codes = encoded_stores(t.stores).select("store_nbr", "city_code", "state_code", "type_code")
    families = encoded_products(t.products).select("item_nbr", "family_code")
    rows = extend_rows(t.daily_units, t.products, t.stores).join(codes, "store_nbr").join(families, "item_nbr")
    rows = rows.withColumns({"day_index": cal.day_index("date"), "perishable": F.col("perishable") != 0})
    return materialize(narrow(rows).select(*NARROW_COLUMNS), "narrow-facts")


NARROW_COLUMNS = [
    "id", "day_index", "store_nbr", "item_nbr", "unit_sales", "onpromotion", "weekday", "weekend", "salary",
    "family_code", "class", "perishable", "city_code", "state_code", "type_code", "cluster",
]

NARROW_TYPES_SQL = f"""
WITH e AS ({EXTEND_WITH_ATTRIBUTES_SQL}), s AS ({ENCODE_STORE_LABELS_SQL}), p AS ({ENCODE_PRODUCT_LABELS_SQL})
SELECT e.id, datediff('day', DATE '2013-01-01', e.date) AS day_index, e.store_nbr, e.item_nbr, e.unit_sales, e.onpromotion,
       e.weekday, e.weekend, e.salary, p.family_code, e.class, e.perishable <> 0 AS perishable,
       s.city_code, s.state_code, s.type_code, e.cluster
FROM e JOIN s USING (store_nbr) JOIN p USING (item_nbr)
"""
