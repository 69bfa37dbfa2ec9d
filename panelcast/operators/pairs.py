"""Store-product pair coverage between history and the rows to forecast."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.positions import with_positions

PAIR_KEYS = ["item_nbr", "store_nbr"]


def distinct_pairs(df: DataFrame) -> DataFrame:
    """Distinct ``(item_nbr, store_nbr)``; partial aggregation drops repeats map-side."""
    return df.select(*PAIR_KEYS).distinct()


def all_pairs(history: DataFrame, future: DataFrame) -> DataFrame:
    """Every pair of either side with ``in_history`` and ``in_future`` flags."""
    h = distinct_pairs(history).withColumn("in_history", F.lit(True))
    f = distinct_pairs(future).withColumn("in_future", F.lit(True))
    return h.join(f, PAIR_KEYS, "full_outer").select(
        *PAIR_KEYS,
        F.coalesce("in_history", F.lit(False)).alias("in_history"),
        F.coalesce("in_future", F.lit(False)).alias("in_future"),
    )


def union_pairs(sources: dict[str, DataFrame]) -> DataFrame:
    """Distinct pairs of all sources, with a flag named after each source."""
    marked = [distinct_pairs(df).select(*PAIR_KEYS, *[F.lit(n == flag).alias(n) for n in sources]) for flag, df in sources.items()]
    return reduce(DataFrame.unionAll, marked).groupBy(*PAIR_KEYS).agg(*[F.bool_or(n).alias(n) for n in sources])


def pair_difference(history: DataFrame, future: DataFrame) -> DataFrame:
    """Pairs in exactly one side: ``side`` is ``future_only`` or ``history_only``."""
    both = all_pairs(history, future)
    return both.filter(F.col("in_history") != F.col("in_future")).select(
        *PAIR_KEYS, F.when(F.col("in_future"), F.lit("future_only")).otherwise(F.lit("history_only")).alias("side")
    )


def mark_known(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``known``: the row's pair has at least one history row."""
    seen = distinct_pairs(history).withColumn("_known", F.lit(True))
    return rows.join(seen, PAIR_KEYS, "left").withColumn("known", F.coalesce("_known", F.lit(False))).drop("_known")


def split_known(rows: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose pair has history (``left_semi``) and rows without (``left_anti``)."""
    seen = distinct_pairs(history)
    return rows.join(seen, PAIR_KEYS, "left_semi"), rows.join(seen, PAIR_KEYS, "left_anti")


def unseen_share(rows: DataFrame, history: DataFrame) -> DataFrame:
    """One row: rows to forecast, how many have an unseen pair, and the share."""
    marked = mark_known(rows.select("id", *PAIR_KEYS), history)
    return marked.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~F.col("known")).alias("n_unseen"),
    ).withColumn("unseen_share", F.try_divide(F.col("n_unseen").cast("double"), F.col("n_rows").cast("double")))


def ordered_split(rows: DataFrame, fraction: float = 0.7, order_col: str = "id") -> DataFrame:
    """First ``floor(fraction * n)`` rows in id order are ``train``, the rest
    ``validation``.  Exact and repeatable: global positions come from a
    range-partitioned numbering, not a random draw or a single-task window."""
    n = rows.select(F.count(F.lit(1))).scalar()
    cut = F.floor(F.lit(fraction) * n)
    numbered = with_positions(rows.select(order_col), [order_col], "_pos")
    return numbered.select(
        order_col, F.when(F.col("_pos") <= cut, F.lit("train")).otherwise(F.lit("validation")).alias("role")
    )
