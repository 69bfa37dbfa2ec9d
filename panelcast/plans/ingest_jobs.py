"""Batch ingest jobs: clean month-partitioned facts, late-row merge, checks.

Outputs go under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.calendar import index_date
from panelcast.plans.common import tables, write_table_output
from panelcast.session import work_path
from panelcast.sources import ingest as I
from panelcast.sources.files import write_table


def ingest_daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean month-partitioned fact table: repeats once, null promotion false,
    day index and month added, invalid rows quarantined."""
    raw = tables(spark, data_dir).daily_units
    return I.ingest(raw, work_path(spark, "daily_units_clean"), work_path(spark, "daily_units_quarantine"))


INGEST_DAILY_UNITS_SQL = """
WITH r AS (SELECT DISTINCT * FROM daily_units)
SELECT id, date, datediff('day', DATE '2013-01-01', date)::INTEGER AS day_index, date_trunc('month', date)::DATE AS month,
       store_nbr, item_nbr, unit_sales, coalesce(onpromotion, false) AS onpromotion, loaded_at
FROM r WHERE id IS NOT NULL AND date IS NOT NULL AND store_nbr IS NOT NULL AND item_nbr IS NOT NULL
  AND unit_sales IS NOT NULL AND date BETWEEN DATE '2013-01-01' AND DATE '2017-08-15'
"""


def upsert_late_units(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2017, 7, 1)) -> DataFrame:
    """Ingest the rows loaded before ``cutoff``, then merge every later row into
    the month partitions by id.  Ends equal to a full ingest, for any cutoff."""
    raw = tables(spark, data_dir).daily_units
    table, quarantine = work_path(spark, "upsert_table"), work_path(spark, "upsert_quarantine")
    before = raw.filter(F.col("loaded_at") < F.lit(cutoff))
    after = raw.filter(F.col("loaded_at") >= F.lit(cutoff))
    I.ingest(before, table, quarantine + "/initial")
    I.merge_by_id(after, table, quarantine + "/merged", batch_label="after-cutoff")
    return I.read_clean(spark, table)


UPSERT_LATE_UNITS_SQL = INGEST_DAILY_UNITS_SQL


def validate_daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly checks of the raw facts before ingest; writes the check table."""
    t = tables(spark, data_dir)
    return write_table_output(I.monthly_checks(t.daily_units, t.products, t.stores), "daily_units_checks")


VALIDATE_DAILY_UNITS_SQL = """
WITH g AS (SELECT id, date, store_nbr, item_nbr, unit_sales, onpromotion, loaded_at, count(*) AS c
           FROM daily_units GROUP BY ALL)
SELECT date_trunc('month', date)::DATE AS month, sum(c)::BIGINT AS n_rows, sum(c - 1)::BIGINT AS n_repeats,
  sum(CASE WHEN onpromotion IS NULL THEN c ELSE 0 END)::BIGINT AS n_null_promotion,
  sum(CASE WHEN unit_sales < 0 THEN c ELSE 0 END)::BIGINT AS n_negative,
  sum(CASE WHEN item_nbr NOT IN (SELECT item_nbr FROM products) THEN c ELSE 0 END)::BIGINT AS n_unknown_item,
  sum(CASE WHEN store_nbr NOT IN (SELECT store_nbr FROM stores) THEN c ELSE 0 END)::BIGINT AS n_unknown_store,
  sum(CASE WHEN loaded_at >= (date + 2)::TIMESTAMP THEN c ELSE 0 END)::BIGINT AS n_late
FROM g GROUP BY 1
"""


def export_processed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed facts, which tell days by index only, in the raw layout with
    calendar dates; also written as CSV."""
    processed = ingest_daily_units(spark, data_dir).drop("date", "month", "loaded_at")
    raw = processed.select("id", index_date("day_index").alias("date"), "store_nbr", "item_nbr", "unit_sales", "onpromotion")
    write_table(raw, work_path(spark, "exported-facts"))
    return raw


EXPORT_PROCESSED_FACTS_SQL = f"""
WITH i AS ({INGEST_DAILY_UNITS_SQL}) SELECT id, date, store_nbr, item_nbr, unit_sales, onpromotion FROM i
"""
