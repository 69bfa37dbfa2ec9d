"""Structured Streaming jobs over fact rows arriving in ``loaded_at`` order.

Source: Parquet files landing in a folder, read with a declared schema, at most
``max_files_per_trigger`` files per micro-batch (the landing files bound the
rows per file, so this bounds the rows per batch).

Exactly-once results come from two pieces:

* Spark's checkpoint records which files each batch read and the state of the
  stateful operators, so a restarted query re-runs an interrupted batch on the
  same input with the same state;
* every sink is idempotent per batch: the ingest merges by id, and the rollups
  write one partition per batch id, overwritten if the batch runs again.

Repeated rows are removed across batches by holding each batch against the ids
of earlier ones (:func:`first_seen`).  There is no watermark: a row counts however
late it arrives.  The rollups are kept as per-batch partial aggregates and merged when
read, so no stateful aggregation has to follow the deduplication.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.functions.calendar import month_start
from panelcast.operators.rollups import zero_fill_families
from panelcast.session import materialize
from panelcast.sources import ingest as I
from panelcast.sources.tables import DAILY_UNITS


def arrival_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Fact rows from landing files, oldest files first."""
    return (
        spark.readStream.schema(DAILY_UNITS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_path)
    )


def _start(df_writer, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint_path)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="0 seconds")
    return w.start()


def start_ingest(
    stream: DataFrame, table_path: str, quarantine_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Append each micro-batch into the month-partitioned clean table by id merge.

    Repeats are dropped across batches by the merge itself (an id already in the
    table is not written again), so the stream keeps no deduplication state.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        I.merge_by_id(batch, table_path, quarantine_path, batch_label=str(batch_id))

    return _start(stream.writeStream.foreachBatch(merge), checkpoint_path, available_now)


def first_seen(batch: DataFrame, batch_id: int, seen_path: str) -> DataFrame:
    """Rows of a micro-batch whose id no earlier batch had, however late they arrive.

    Ids are kept by month of the sales date and by batch.  Copies share their
    date, so a batch is held only against ids of its own months, and a batch that
    runs again overwrites what it wrote and never sees its own ids.
    """
    spark = batch.sparkSession
    rows = materialize(batch.dropDuplicates(["id"]).withColumn("month", month_start("date")), "stream-batch")
    fresh = rows
    if I.table_exists(spark, seen_path):
        months = [r[0] for r in rows.select("month").distinct().collect()]  # bounded by the calendar
        seen = spark.read.schema("id long, month date, batch int").parquet(seen_path)
        earlier = seen.filter(F.col("month").isin(months) & (F.col("batch") < batch_id)).select("id")
        fresh = rows.join(earlier, "id", "left_anti")
    fresh = materialize(fresh, "stream-fresh")
    ids = fresh.select("id", "month", F.lit(int(batch_id)).alias("batch"))
    ids.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month", "batch").parquet(seen_path)
    return fresh.drop("month")


def start_partial_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    output_path: str,
    checkpoint_path: str,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Aggregate the new rows of each micro-batch by ``keys`` and write them as partition
    ``batch=<id>``; a re-run batch overwrites its own partition."""

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = first_seen(batch, batch_id, f"{output_path.rstrip('/')}-ids")
        df = prepare(fresh) if prepare else fresh
        part = df.groupBy(*keys).agg(*aggregates).withColumn("batch", F.lit(int(batch_id)))
        (
            part.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(output_path)
        )

    return _start(rows.writeStream.foreachBatch(write), checkpoint_path, available_now)


# ------------------------------------------------------------ family rollup


def start_family_rollup(
    stream: DataFrame, products: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Per-batch raw sales by (date, family) of rows counted once; rows without a
    product keep a null family so their date still counts as a sales day."""
    fam = products.select("item_nbr", "family")

    def prepare(batch: DataFrame) -> DataFrame:
        return batch.join(fam, "item_nbr", "left")

    return start_partial_aggregates(
        stream,
        ["date", "family"],
        [F.sum("unit_sales").alias("unit_sales")],
        output_path,
        checkpoint_path,
        prepare,
        available_now,
    )


def read_family_rollup(spark: SparkSession, output_path: str, products: DataFrame) -> DataFrame:
    """Merge the per-batch partial sums and zero-fill every catalogue family."""
    parts = spark.read.parquet(output_path)
    sums = parts.groupBy("date", "family").agg(F.sum("unit_sales").alias("unit_sales"))
    return zero_fill_families(sums, products)


# ----------------------------------------------------------- distinct pairs


def start_distinct_pairs(stream: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Per-batch first and last date and row count of each (item, store) pair."""
    return start_partial_aggregates(
        stream,
        ["item_nbr", "store_nbr"],
        [F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n_rows")],
        output_path,
        checkpoint_path,
        None,
        available_now,
    )


def read_distinct_pairs(spark: SparkSession, output_path: str) -> DataFrame:
    parts = spark.read.parquet(output_path)
    return parts.groupBy("item_nbr", "store_nbr").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"), F.sum("n_rows").cast("long").alias("n_rows")
    )
