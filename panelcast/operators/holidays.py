"""Store traffic overlaid with holiday markers.

Holiday names are matched exactly (case and white space count).  Several
events on one date give one marker: the holiday side is reduced to distinct
``(date, name)`` before it is joined, so no traffic row is duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import as_date


def _names_on(holidays: DataFrame, name_col: str, flag: str) -> DataFrame:
    return holidays.select("date", F.col("locale_name").alias(name_col)).distinct().withColumn(flag, F.lit(True))


def mark_holidays(days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_local``, ``is_regional`` and ``is_national``, true or null, to rows with ``date``, ``city`` and ``state``."""
    national = holidays.filter(F.col("locale") == "National").select("date").distinct().withColumn("is_national", F.lit(True))
    return (
        days.join(_names_on(holidays, "city", "is_local"), ["date", "city"], "left")
        .join(_names_on(holidays, "state", "is_regional"), ["date", "state"], "left")
        .join(national, "date", "left")
    )


def holiday_lifts(days: DataFrame, kinds: Sequence[str] = ("local", "regional", "national")) -> DataFrame:
    """How far sales and traffic on holidays exceed those of ordinary days, by store and kind.

    ``days`` has one row per store and open day, with ``sales``, ``transactions``
    and the flags of :func:`mark_holidays`.  A holiday is compared with the store's
    days of the same year and weekday that are no holiday; where there are none, it
    is left out.  A lift is the sum over the holidays divided by the sum expected,
    null unless that is above zero.
    """
    flags = [F.coalesce(F.col(f"is_{k}"), F.lit(False)) for k in kinds]
    alike = Window.partitionBy("store_nbr", F.year("date"), F.weekday("date"))
    plain = days.withColumn("_plain", ~reduce(or_, flags))
    expected = plain.withColumns({f"expected_{c}": F.avg(F.when(F.col("_plain"), F.col(c))).over(alike) for c in ("sales", "transactions")})
    held = expected.filter(~F.col("_plain") & F.col("expected_sales").isNotNull())
    named = held.withColumn("kind", F.explode(F.array_compact(F.array(*(F.when(f, F.lit(k)) for f, k in zip(flags, kinds))))))

    def lift(c: str) -> Column:
        return F.when(F.sum(f"expected_{c}") > 0, F.sum(c) / F.sum(f"expected_{c}"))

    return named.groupBy("store_nbr", "kind").agg(
        F.count(F.lit(1)).alias("n_days"), lift("sales").alias("sales_lift"), lift("transactions").alias("traffic_lift")
    )


def store_holiday_overlay(traffic: DataFrame, stores: DataFrame, holidays: DataFrame, start, end) -> DataFrame:
    """Every store's daily transactions in ``[start, end)`` with local, regional
    and national markers, each equal to the store's range peak when set."""
    t = traffic.filter((F.col("date") >= F.lit(as_date(start))) & (F.col("date") < F.lit(as_date(end)))).distinct()
    t = t.withColumn("peak", F.max("transactions").over(Window.partitionBy("store_nbr")))
    t = mark_holidays(t.join(stores.select("store_nbr", "city", "state"), "store_nbr", "left"), holidays)

    def marker(flag: str) -> Column:
        return F.when(F.col(flag), F.col("peak")).otherwise(F.lit(0)).cast("long")

    return t.select(
        "store_nbr", "date", "transactions",
        marker("is_local").alias("local"), marker("is_regional").alias("regional"), marker("is_national").alias("national"),
    )


def locale_holiday_overlay(
    traffic: DataFrame, holidays: DataFrame, store_nbr: int, locale_name: Column, start, end
) -> DataFrame:
    """One store's transactions strictly between ``start`` and ``end``, marked
    with the store's all-time peak on days with a holiday of ``locale_name``."""
    mine = traffic.filter(F.col("store_nbr") == F.lit(store_nbr))
    peak = mine.select(F.max("transactions")).scalar()
    days = mine.filter((F.col("date") > F.lit(as_date(start))) & (F.col("date") < F.lit(as_date(end)))).select(
        "date", "transactions"
    ).distinct()
    hit = holidays.filter(F.col("locale_name") == locale_name).select("date").distinct().withColumn("_hit", F.lit(True))
    return days.join(hit, "date", "left").select(
        "date", "transactions", F.when(F.col("_hit"), peak).otherwise(F.lit(0)).cast("long").alias("marker")
    )
