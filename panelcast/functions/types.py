"""Narrow column types of panel tables before they are written.

Each known column that is present is cast to the narrowest type that holds its
values; columns not listed pass through.  Under ANSI mode an out-of-range value
fails the cast instead of wrapping around.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Narrow types of the panel's known columns.
NARROW_TYPES = {
    "id": "bigint",
    "item_nbr": "int",
    "store_nbr": "smallint",
    "day_index": "smallint",
    "class": "smallint",
    "cluster": "smallint",
    "weekday": "smallint",
    "family_code": "smallint",
    "city_code": "smallint",
    "state_code": "smallint",
    "type_code": "smallint",
    "onpromotion": "boolean",
    "weekend": "boolean",
    "salary": "boolean",
    "perishable": "boolean",
}


def narrow_types(df: DataFrame, types: dict[str, str] | None = None) -> DataFrame:
    """One projection casting every listed column that is present."""
    wanted = NARROW_TYPES if types is None else types
    return df.withColumns({c: F.col(c).cast(t) for c, t in wanted.items() if c in df.columns})
