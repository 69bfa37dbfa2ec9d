"""Distinct counts by month from stored summaries, without reading old rows again.

Every load adds one summary for each month it has rows of: an exact row count and
a HyperLogLog sketch per counted key.  Sketches merge without loss, so a month
can grow by late rows, months can come in any order, and repeated rows change no
estimate.  With ``2 ** SKETCH_BITS`` registers the standard error is below 2%.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.calendar import month_start

SKETCH_BITS = 12


def add_monthly_summaries(rows: DataFrame, path: str, counted: Mapping[str, Sequence[str]]) -> None:
    """Summarise ``rows`` by the month of their date and add that to the summaries in ``path``.

    ``counted`` maps a name to the columns whose distinct combinations it counts.
    """
    sketches = [F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS).alias(name) for name, columns in counted.items()]
    summary = rows.groupBy(month_start("date").alias("month")).agg(F.count(F.lit(1)).alias("n_rows"), *sketches)
    summary.write.mode("append").parquet(path)


def monthly_distinct_counts(summaries: DataFrame, names: Sequence[str]) -> DataFrame:
    """``month``, ``n_rows``, and ``approx_<name>`` within the month and ``approx_<name>_to_date`` up to its end."""
    merged = summaries.groupBy("month").agg(F.sum("n_rows").alias("n_rows"), *(F.hll_union_agg(n).alias(n) for n in names))
    # Each month's sketch joins those of all later months; there are as many as the calendar has.
    months = summaries.select(F.collect_set("month")).scalar()
    later = merged.withColumn("until", F.explode(months)).filter("until >= month")
    to_date = later.groupBy(F.col("until").alias("month")).agg(*(F.hll_sketch_estimate(F.hll_union_agg(n)).alias(f"approx_{n}_to_date") for n in names))
    within = merged.select("month", "n_rows", *(F.hll_sketch_estimate(n).alias(f"approx_{n}") for n in names))
    return within.join(to_date, "month")
