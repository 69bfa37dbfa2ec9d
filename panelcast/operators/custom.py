"""A caller's filter, per-batch transform and merge over a large table.

The general form of the scan-and-reduce jobs: the predicate reaches the scan as
a pushed filter, the transform runs on Arrow batches inside each task
(``mapInPandas``), and the merge is a grouped aggregate whose partial
aggregation runs before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

BatchTransform = Callable[[pd.DataFrame], pd.DataFrame]


def custom_aggregate(
    df: DataFrame,
    predicate: Column | None,
    transform: BatchTransform | None,
    output_schema: T.StructType | str | None,
    keys: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Filter, transform each batch with ``transform`` (pandas in, pandas out,
    rows typed by ``output_schema``), then group by ``keys`` and aggregate."""
    rows = df.filter(predicate) if predicate is not None else df
    if transform is not None:
        fn = transform

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield fn(batch)

        rows = rows.mapInPandas(run, output_schema)
    return rows.groupBy(*keys).agg(*aggregates)
