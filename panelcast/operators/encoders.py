"""Label codes, indicator columns and the numeric feature vector.

Label codes are dense ranks of a column's distinct values in binary (code
point) order, numbered with :func:`panelcast.operators.positions.with_positions`
so no single task sees all labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.positions import with_positions


def dense_codes(df: DataFrame, column: str, out: str) -> DataFrame:
    """``(column, out)``: each distinct non-null value and the number of distinct
    values sorting before it (codes from 0, no gaps).  Spark orders strings by
    their UTF-8 bytes, which is code point order."""
    labels = df.select(column).where(F.col(column).isNotNull()).distinct()
    return with_positions(labels, [column], "_pos").select(column, (F.col("_pos") - 1).cast("int").alias(out))


def add_label_codes(df: DataFrame, columns: Sequence[str], suffix: str = "_code") -> DataFrame:
    """Add ``<column>_code`` for each column; codes depend on the whole table."""
    out = df
    for c in columns:
        out = out.join(dense_codes(df, c, c + suffix), c, "left")
    return out


def column_names(labels: Sequence, prefix: str = "") -> list[str]:
    """A column name for each label.  Spark compares names without case, so a
    name that an earlier label has already taken gets the first free number."""
    taken, out = set(), []
    for label in labels:
        name, n = f"{prefix}{label}", 2
        while name.lower() in taken:
            name, n = f"{prefix}{label}#{n}", n + 1
        taken.add(name.lower())
        out.append(name)
    return out


def one_hot(df: DataFrame, columns: Sequence[str], levels: dict[str, Sequence] | None = None) -> DataFrame:
    """One boolean indicator column per level of each column (every level kept).

    The level list of each column is read from the data unless given; it is a
    small driver-side list (one entry per category level), the only thing that
    leaves the executors.
    """
    out = df
    for c in columns:
        values = levels.get(c) if levels and c in levels else [
            r[0] for r in df.select(c).where(F.col(c).isNotNull()).distinct().orderBy(c).collect()
        ]
        out = out.withColumns({n: F.col(c) == F.lit(v) for n, v in zip(column_names(values, f"{c}_"), values)})
    return out


def numeric_vector(columns: Sequence[str], out: str = "features"):
    """An ``array<double>`` of the columns in the given order (booleans as 1/0)."""
    return F.array(*[F.col(c).cast("double") for c in columns]).alias(out)
