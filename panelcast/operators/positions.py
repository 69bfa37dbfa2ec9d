"""Global row positions in a sort order, without a single-task window.

``row_number()`` over an unpartitioned window pulls every row into one task.
Instead the rows are range-partitioned on the order key and sorted within each
partition; each partition numbers its own rows, and a table with one count per
partition (a few hundred rows at most) gives every partition its offset.  The
result is exact and the work stays spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_positions(df: DataFrame, order_cols: Sequence[str], out: str = "pos") -> DataFrame:
    """Add a 1-based position in ascending ``order_cols`` order (ties broken by
    the full sort key, so the key should be unique)."""
    cols = list(order_cols)
    ranged = df.repartitionByRange(*cols).sortWithinPartitions(*cols).withColumn("_part", F.spark_partition_id())
    schema = T.StructType([*ranged.schema.fields, T.StructField("_local", T.LongType())])

    def number(batches):
        # Batches arrive in the partition's sorted order: number them as they stream.
        seen = 0
        for pdf in batches:
            pdf["_local"] = range(seen + 1, seen + 1 + len(pdf))
            seen += len(pdf)
            yield pdf

    local = ranged.mapInPandas(number, schema)
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    return local.join(F.broadcast(offsets), "_part").withColumn(out, F.col("_offset") + F.col("_local")).drop(
        "_part", "_local", "_offset"
    )
