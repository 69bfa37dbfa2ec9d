"""The sparse and dense sales panel.

A fact row is keyed by ``(date, store_nbr, item_nbr)``; a missing row means no
sales and no promotion.  Densifying crosses the observed dates, stores and items
of a window.

How the grid is built (the plan that matters at scale):

1. The observed dates and stores of the window become two sorted arrays,
   computed once as scalar subqueries.  Their size is bounded by the window
   length and by the number of stores.
2. The window's fact rows are grouped by series ``(store_nbr, item_nbr)`` into
   one map ``date -> values`` per series (at most one entry per day of the
   window), a hash-partitioned aggregate.  The map is built from a set, so
   exact repeated rows collapse in the same pass and no separate ``distinct``
   shuffle is needed; two different rows for one cell would fail the map build
   instead of silently doubling the cell.
3. Every observed item is paired with every observed store, the pairs are
   joined to the series maps on ``(store_nbr, item_nbr)``, and only then is the
   date array exploded.  The shuffle therefore carries the sparse facts and the
   pairs, never the dense grid, and the result stays hash-partitioned by series,
   so per-series windows (lags) that follow need no further exchange.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions import calendar as cal
from panelcast.functions.sales import log_sales

CELL_KEYS = ("date", "store_nbr", "item_nbr")
SERIES_KEYS = ("store_nbr", "item_nbr")


def in_range(date_col: str, start, end) -> Column:
    """Inclusive date range predicate; ``None`` leaves that end open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(date_col) >= F.lit(cal.as_date(start)))
    if end is not None:
        cond = cond & (F.col(date_col) <= F.lit(cal.as_date(end)))
    return cond


def distinct_facts(
    facts: DataFrame,
    start=None,
    end=None,
    columns: Sequence[str] = ("id", "date", "store_nbr", "item_nbr", "unit_sales", "onpromotion"),
) -> DataFrame:
    """Fact rows of an inclusive window with exact repeats counted once.

    The date filter and the projection reach the Parquet scan; the distinct is a
    hash aggregate with map-side combine.
    """
    df = facts
    if start is not None or end is not None:
        df = df.filter(in_range("date", start, end))
    return df.select(*columns).distinct()


def promotion_or_false(c: str = "onpromotion") -> Column:
    return F.coalesce(F.col(c), F.lit(False))


def with_log_target(df: DataFrame, sales_col: str = "unit_sales", out: str = "y") -> DataFrame:
    return df.withColumn(out, log_sales(sales_col))


def observed_series(cells: DataFrame, keys: Sequence[str] = CELL_KEYS) -> DataFrame:
    """Every observed store with every observed item, and the map ``_obs`` from the
    dates that have a row to its other columns (null if there is none)."""
    date_c, store_c, item_c = keys
    values = [c for c in cells.columns if c not in keys]
    stores = cells.select(F.sort_array(F.collect_set(store_c))).scalar()
    series = cells.groupBy(store_c, item_c).agg(
        F.map_from_entries(F.collect_set(F.struct(F.col(date_c), F.struct(*values)))).alias("_obs")
    )
    pairs = cells.select(item_c).distinct().select(F.explode(stores).alias(store_c), item_c)
    return pairs.join(series, [store_c, item_c], "left")


def densify(
    cells: DataFrame,
    fill: Mapping[str, object],
    keys: Sequence[str] = CELL_KEYS,
) -> DataFrame:
    """Cross the observed dates, stores and items of ``cells``.

    ``cells`` must be unique per ``keys`` up to exact repeats, which count once.  Every non-key
    column is carried; a cell without a row takes the value in ``fill`` for its
    column (``None`` or a missing entry leaves it null).  A present row whose
    value is null also takes the fill value, so ``fill`` doubles as null
    handling (for example a null promotion becomes false).
    """
    date_c, store_c, item_c = keys
    values = [c for c in cells.columns if c not in keys]
    dates = cells.select(F.sort_array(F.collect_set(date_c))).scalar()
    grid = observed_series(cells, keys).select(F.explode(dates).alias(date_c), store_c, item_c, "_obs")
    out = []
    for c in values:
        v = F.element_at(F.col("_obs"), F.col(date_c))[c]
        default = fill.get(c)
        out.append((F.coalesce(v, F.lit(default)) if default is not None else v).alias(c))
    return grid.select(date_c, store_c, item_c, *out)


def densify_window(
    facts: DataFrame,
    start,
    end,
    columns: Sequence[str] = ("id", "unit_sales", "onpromotion"),
    fill: Mapping[str, object] | None = None,
) -> DataFrame:
    """Distinct fact rows of an inclusive window, densified.

    Default fill: sales 0, promotion false, id stays null on new cells.
    """
    fill = {"unit_sales": 0.0, "onpromotion": False} if fill is None else fill
    cells = facts.filter(in_range("date", start, end)).select(*CELL_KEYS, *columns)
    return densify(cells, fill)


def log_panel(facts: DataFrame, start, end, with_promotion: bool = True, with_id: bool = False) -> DataFrame:
    """Dense panel of a window with the log target ``y`` (and promotion)."""
    cols = (["id"] if with_id else []) + ["unit_sales"] + (["onpromotion"] if with_promotion else [])
    dense = densify_window(facts, start, end, columns=cols)
    keep = [*CELL_KEYS] + (["id"] if with_id else []) + (["onpromotion"] if with_promotion else [])
    return dense.select(*keep, log_sales("unit_sales").alias("y"))


def log_series(facts: DataFrame, start, end) -> tuple[DataFrame, DataFrame]:
    """The panel of :func:`log_panel` with one row per series, and its days.

    The days are one row, the array ``_days`` from the first to the last observed
    date, null where no series has a row.  :func:`with_day_values` spreads a series
    over them.
    """
    cells = facts.filter(in_range("date", start, end)).select(*CELL_KEYS, "unit_sales", "onpromotion")
    seen = cells.agg(F.collect_set("date").alias("seen"))
    every = F.sequence(F.array_min("seen"), F.array_max("seen"))
    days = seen.select(F.transform(every, lambda d: F.when(F.array_contains("seen", d), d)).alias("_days"))
    return observed_series(cells), days


def with_day_values(series: DataFrame, days: DataFrame) -> DataFrame:
    """``y`` and ``onpromotion`` of each series as arrays over ``_days``, in place of its map."""

    def value(d: Column, c: str, missing) -> Column:
        return F.coalesce(F.try_element_at("_obs", d)[c], F.lit(missing))

    return series.crossJoin(F.broadcast(days)).withColumns(
        {
            "y": F.transform("_days", lambda d: F.when(d.isNotNull(), log_sales(value(d, "unit_sales", 0.0)))),
            "onpromotion": F.transform("_days", lambda d: F.when(d.isNotNull(), value(d, "onpromotion", False))),
        }
    ).drop("_obs")


def fill_for_pairs(facts: DataFrame, pairs: DataFrame, start, end) -> DataFrame:
    """Zero-filled history of given ``(store_nbr, item_nbr)`` pairs on the observed
    dates of the window.  Pairs are matched by column name."""
    cells = facts.filter(in_range("date", start, end)).select(*CELL_KEYS, "unit_sales", "onpromotion")
    dates = cells.select(F.sort_array(F.collect_set("date"))).scalar()
    series = cells.groupBy(*SERIES_KEYS).agg(
        F.map_from_entries(F.collect_set(F.struct("date", F.struct("unit_sales", "onpromotion")))).alias("_obs")
    )
    grid = (
        pairs.select(*SERIES_KEYS)
        .distinct()
        .join(series, list(SERIES_KEYS), "left")
        .select(F.explode(dates).alias("date"), *SERIES_KEYS, "_obs")
    )
    obs = F.element_at(F.col("_obs"), F.col("date"))
    return grid.select(
        "date",
        *SERIES_KEYS,
        F.coalesce(obs["unit_sales"], F.lit(0.0)).alias("unit_sales"),
        F.coalesce(obs["onpromotion"], F.lit(False)).alias("onpromotion"),
    )


def add_calendar(df: DataFrame, date_col: str = "date") -> DataFrame:
    return df.withColumns(
        {
            "weekday": cal.weekday(date_col),
            "weekend": cal.weekend(date_col),
            "salary": cal.salary(date_col),
        }
    )


def attach_dimensions(
    df: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    product_cols: Sequence[str] = ("family", "class", "perishable"),
    store_cols: Sequence[str] = ("city", "state", "type", "cluster"),
) -> DataFrame:
    """Inner joins to both dimensions: rows with an unknown product or store go.

    Dimensions are joined as plain equi-joins; adaptive execution turns them into
    broadcast joins when their measured size is small and keeps a shuffle join
    otherwise, so a product catalogue that grows with the data stays safe.
    """
    p = products.select("item_nbr", *product_cols)
    s = stores.select("store_nbr", *store_cols)
    return df.join(p, "item_nbr", "inner").join(s, "store_nbr", "inner")


def extend_with_attributes(facts: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct fact rows with calendar, product and store attributes."""
    rows = distinct_facts(facts).withColumn("onpromotion", promotion_or_false())
    out = attach_dimensions(add_calendar(rows), products, stores)
    return out.select(
        "id", "date", "store_nbr", "item_nbr", "unit_sales", "onpromotion",
        "weekday", "weekend", "salary", "family", "class", "perishable",
        "city", "state", "type", "cluster",
    )


def row_weights(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Each distinct fact row's scoring weight, matched by item (never by position)."""
    rows = distinct_facts(facts, columns=("id", "date", "store_nbr", "item_nbr", "unit_sales", "onpromotion"))
    return rows.join(products.select("item_nbr", "weight"), "item_nbr", "inner").select("id", "item_nbr", "weight")


def densify_groups(cells: DataFrame, groups: Sequence[str], fill: Mapping[str, object]) -> DataFrame:
    """Densify each group of ``cells`` on its own (for example each fold's train
    and test range): the dates, stores and items crossed are those observed in
    the group.

    The per-group date and store arrays form a table with one row per group
    (bounded by the number of groups, a parameter such as folds x roles), which
    is broadcast; everything else follows :func:`densify`.
    """
    g = list(groups)
    values = [c for c in cells.columns if c not in (*CELL_KEYS, *g)]
    axes = cells.groupBy(*g).agg(
        F.sort_array(F.collect_set("date")).alias("_dates"), F.sort_array(F.collect_set("store_nbr")).alias("_stores")
    )
    series = cells.groupBy(*g, *SERIES_KEYS).agg(
        F.map_from_entries(F.collect_set(F.struct(F.col("date"), F.struct(*values)))).alias("_obs")
    )
    pairs = (
        cells.select(*g, "item_nbr")
        .distinct()
        .join(F.broadcast(axes), g)
        .select(*g, F.explode("_stores").alias("store_nbr"), "item_nbr", "_dates")
    )
    grid = pairs.join(series, [*g, *SERIES_KEYS], "left").select(
        *g, F.explode("_dates").alias("date"), *SERIES_KEYS, "_obs"
    )
    out = []
    for c in values:
        v = F.element_at(F.col("_obs"), F.col("date"))[c]
        default = fill.get(c)
        out.append((F.coalesce(v, F.lit(default)) if default is not None else v).alias(c))
    return grid.select(*g, *CELL_KEYS, *out)
