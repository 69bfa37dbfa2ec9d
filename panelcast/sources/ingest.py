"""Ingest of raw fact rows into a clean, month-partitioned table.

Rules (shared by the batch job, the merge of late rows and the stream):

* a row is invalid if ``id``, ``date``, ``store_nbr``, ``item_nbr`` or
  ``unit_sales`` is null, or its date lies outside the history range; invalid
  rows go to a quarantine table with their raw values;
* exact repeated rows count once, and an ``id`` appears once in the table;
* a missing promotion becomes false; ``day_index`` and ``month`` are added.

The table consists of *parts*, folders ``month=.../part=...`` that are written once
and never changed.  A pointer, written last, names the parts that make up the
table; readers follow the newest complete pointer.  So a job that stops at any
moment leaves either the old table or the new one, and at worst some files that no
pointer names.

A merge reads only the months it brings rows for.  New ids are added as a further
part of their month.  A month is written anew if a row with new values replaces a
stored one, or if it has come to many parts.  Replaying a merge adds nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions import calendar as cal
from panelcast.session import materialize
from panelcast.sources.tables import DAILY_UNITS

HISTORY_START = dt.date(2013, 1, 1)
HISTORY_END = dt.date(2017, 8, 15)
MOST_PARTS = 20  # parts of a month before it is written anew

CLEAN_COLUMNS = ("id", "date", "day_index", "month", "store_nbr", "item_nbr", "unit_sales", "onpromotion", "loaded_at")

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("day_index", T.IntegerType()),
        T.StructField("store_nbr", T.LongType()),
        T.StructField("item_nbr", T.LongType()),
        T.StructField("unit_sales", T.DoubleType()),
        T.StructField("onpromotion", T.BooleanType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("month", T.DateType()),
    ]
)

RAW_COLUMNS = [f.name for f in DAILY_UNITS.fields]


def validity(start: dt.date = HISTORY_START, end: dt.date = HISTORY_END):
    required = F.lit(True)
    for c in ("id", "date", "store_nbr", "item_nbr", "unit_sales"):
        required = required & F.col(c).isNotNull()
    return required & (F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end))


def split_valid(raw: DataFrame, start: dt.date = HISTORY_START, end: dt.date = HISTORY_END) -> tuple[DataFrame, DataFrame]:
    """Distinct raw rows split into (clean valid rows, raw invalid rows)."""
    rows = raw.select(*RAW_COLUMNS).distinct().withColumn("_ok", F.coalesce(validity(start, end), F.lit(False)))
    valid = rows.where("_ok").drop("_ok")
    invalid = rows.where(~F.col("_ok")).drop("_ok")
    return clean(valid), invalid


def spread_valid(raw: DataFrame, start: dt.date = HISTORY_START, end: dt.date = HISTORY_END) -> DataFrame:
    """Clean valid rows, each once, dealt out by ranges of month and id.

    Copies of a row share both, so they meet in one task and the rows are moved once,
    for dropping repeats and for writing alike.
    """
    valid = raw.select(*RAW_COLUMNS).where(validity(start, end)).withColumn("_month", cal.month_start("date"))
    return clean(valid.repartitionByRange("_month", "id").distinct())


def clean(valid: DataFrame) -> DataFrame:
    return valid.select(
        "id",
        "date",
        cal.day_index("date").alias("day_index"),
        cal.month_start("date").alias("month"),
        "store_nbr",
        "item_nbr",
        "unit_sales",
        F.coalesce("onpromotion", F.lit(False)).alias("onpromotion"),
        "loaded_at",
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _pointer_numbers(spark: SparkSession, table_path: str) -> list[int]:
    """Numbers of all complete pointers, in order."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{table_path}/_pointers/*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    return sorted(int(f.getPath().getParent().getName()) for f in found or [])


def current_parts(spark: SparkSession, table_path: str) -> list[tuple[dt.date, str]]:
    """Month and name of every part of the table; their number is bounded by the calendar."""
    numbers = _pointer_numbers(spark, table_path)
    if not numbers:
        return []
    rows = spark.read.schema("month date, part string").parquet(f"{table_path}/_pointers/{numbers[-1]:09d}").collect()
    return sorted((r["month"], r["part"]) for r in rows)


def switch_parts(spark: SparkSession, table_path: str, parts: Iterable[tuple[dt.date, str]]) -> None:
    """Make ``parts`` the table.  Fails if another writer took the next number first."""
    number = (_pointer_numbers(spark, table_path) or [0])[-1] + 1
    pointer = spark.createDataFrame(sorted(parts), "month date, part string").coalesce(1)
    pointer.write.mode("errorifexists").parquet(f"{table_path}/_pointers/{number:09d}")


def read_clean(spark: SparkSession, table_path: str, months: Iterable[dt.date] | None = None) -> DataFrame:
    """The month-partitioned table, or some months of it, columns in order."""
    wanted = None if months is None else set(months)
    paths = [f"{table_path}/month={m}/part={p}" for m, p in current_parts(spark, table_path) if wanted is None or m in wanted]
    if not paths:
        return spark.createDataFrame([], CLEAN_SCHEMA).select(*CLEAN_COLUMNS)
    return spark.read.schema(CLEAN_SCHEMA).option("basePath", table_path).parquet(*paths).select(*CLEAN_COLUMNS)


def write_part(df: DataFrame, table_path: str, spread: bool = False) -> list[tuple[dt.date, str]]:
    """Write clean rows as one new part of each of their months, which no pointer names yet.

    With ``spread`` the rows are range-partitioned on ``(month, id)`` first, so a
    large month is split over many tasks and files instead of landing in one;
    otherwise each task sorts its own rows by month and writes at most one file
    per month (no shuffle, the right choice for a small batch).
    """
    name = uuid.uuid4().hex[:12]
    rows = df.select(*CLEAN_COLUMNS).withColumn("part", F.lit(name))
    rows = rows.repartitionByRange("month", "id") if spread else rows.sortWithinPartitions("month")
    rows.write.mode("append").partitionBy("month", "part").parquet(table_path)
    written = df.sparkSession._jvm.org.apache.hadoop.fs.Path(f"{table_path}/month=*/part={name}")
    found = written.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).globStatus(written)
    return [(dt.date.fromisoformat(f.getPath().getParent().getName().removeprefix("month=")), name) for f in found or []]


def ingest(raw: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Batch ingest of all raw rows into a new month-partitioned table."""
    spark = raw.sparkSession
    if _pointer_numbers(spark, table_path):
        raise FileExistsError(table_path)
    _, invalid = split_valid(raw)
    invalid.write.mode("errorifexists").parquet(quarantine_path)
    switch_parts(spark, table_path, write_part(spread_valid(raw), table_path))
    return read_clean(spark, table_path)


def merge_by_id(
    incoming_raw: DataFrame, table_path: str, quarantine_path: str, batch_label: str | None = None, dates_change: bool = False
) -> None:
    """Merge raw rows into the clean table by id (insert new ids, replace
    changed ones) and append their invalid rows to the quarantine.

    The incoming rows are expected to be a bounded batch (a load after a
    cutoff or one micro-batch).  An id keeps its date, so only months of incoming
    rows are read; with ``dates_change`` all months are searched for incoming ids.
    """
    spark = incoming_raw.sparkSession
    valid, invalid = split_valid(incoming_raw)
    # One row per id within the batch.
    valid = materialize(valid.dropDuplicates(["id"]), "merge-batch")
    qwriter = invalid.withColumn("batch", F.lit(batch_label or "adhoc")).write.partitionBy("batch")
    qwriter.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(quarantine_path)
    parts = current_parts(spark, table_path)
    months = {r["month"] for r in valid.select("month").distinct().collect()}
    stored = read_clean(spark, table_path, None if dates_change else months)
    before = stored.select(F.col("id").alias("_id"), F.col("month").alias("_month"), F.struct(*CLEAN_COLUMNS).alias("_row"))
    held = valid.join(before, F.col("id") == F.col("_id"), "left")
    held = materialize(held.withColumn("_changed", ~F.struct(*CLEAN_COLUMNS).eqNullSafe(F.col("_row"))).drop("_row"), "merge-compared")
    moved = held.where("_id is not null and _changed").select(F.explode(F.array("month", "_month")).alias("month")).distinct()
    counts = Counter(m for m, _ in parts)
    anew = {r["month"] for r in moved.collect()} | {m for m in months if counts[m] >= MOST_PARTS}
    added = held.where("_id is null").where(~F.col("month").isin(list(anew))) if anew else held.where("_id is null")
    rows = added.select(*CLEAN_COLUMNS)
    if anew:
        kept = read_clean(spark, table_path, anew).join(valid.select("id"), "id", "left_anti").select(*CLEAN_COLUMNS)
        rows = rows.unionByName(kept).unionByName(valid.where(F.col("month").isin(list(anew))).select(*CLEAN_COLUMNS))
    written = write_part(rows, table_path, spread=bool(anew))
    if written or not parts:
        switch_parts(spark, table_path, [p for p in parts if p[0] not in anew] + written)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Distinct quarantined raw rows (a replayed batch may have written them twice)."""
    return spark.read.parquet(quarantine_path).select(*RAW_COLUMNS).distinct()


def monthly_checks(raw: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Per month of ``date``: raw rows, repeats, null promotions, returns, rows
    with unknown product or store, and late arrivals (loaded at or after the
    midnight starting the second day after the sales date).

    Rows are first counted per distinct raw row (one shuffle, with map-side
    combine), so repeats fall out of the same pass.
    """
    grouped = raw.select(*RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    items = products.select("item_nbr").distinct().withColumn("_item_known", F.lit(True))
    shops = stores.select("store_nbr").distinct().withColumn("_store_known", F.lit(True))
    g = grouped.join(items, "item_nbr", "left").join(shops, "store_nbr", "left")
    late_from = F.date_add("date", 2).cast("timestamp_ntz")
    c = F.col("_c")

    def n_if(cond):
        return F.sum(F.when(cond, c).otherwise(F.lit(0))).cast("long")

    return g.groupBy(cal.month_start("date").alias("month")).agg(
        F.sum(c).cast("long").alias("n_rows"),
        F.sum(c - 1).cast("long").alias("n_repeats"),
        n_if(F.col("onpromotion").isNull()).alias("n_null_promotion"),
        n_if(F.col("unit_sales") < 0).alias("n_negative"),
        n_if(F.col("_item_known").isNull()).alias("n_unknown_item"),
        n_if(F.col("_store_known").isNull()).alias("n_unknown_store"),
        n_if(F.col("loaded_at") >= late_from).alias("n_late"),
    )
