"""Labels that differ in case or hold dots, the boosting step, and stream rows that arrive very late.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from panelcast.operators.encoders import one_hot
from panelcast.operators.rollups import family_correlation, family_daily_wide
from panelcast.session import materialize, work_path
from panelcast.sources.tables import DAILY_UNITS
from panelcast.streaming import jobs as S

LABELS = ["DAIRY", "Dairy", "DAIRY ", "A.B", "a`b"]


def test_any_label_can_be_a_column(spark):
    rows = [(dt.date(2017, 1, d), f, float((d * (i + 2)) % 7)) for d in range(1, 9) for i, f in enumerate(LABELS)]
    rollup = spark.createDataFrame(rows, "date date, family string, unit_sales double")
    wide = materialize(family_daily_wide(rollup, LABELS), "wide").orderBy("date").collect()
    assert [list(r)[1:] for r in wide] == [[float((d * (i + 2)) % 7) for i in range(len(LABELS))] for d in range(1, 9)]
    corr = family_correlation(rollup, LABELS).collect()
    assert len(corr) == 25 and all(r["corr"] == 1.0 for r in corr if r.family_a == r.family_b)
    hot = materialize(one_hot(spark.createDataFrame([(f,) for f in LABELS], "family string"), ["family"]), "hot")
    assert len(hot.columns) == 6 and all(sum(list(r)[1:]) == 1 for r in hot.collect())


def test_late_rows_and_repeats_count_once(spark):
    day = lambda i: dt.date(2017, 1, 1) + dt.timedelta(days=i)
    row = lambda i, loaded: (i, day(i % 40), 1, 10 + i % 2, 1.0, None, dt.datetime(2017, 3, 1) + dt.timedelta(days=loaded))
    batches = [[row(i, 9) for i in range(10)], [row(i, 0) for i in range(5, 45)], [row(i, -30) for i in range(40, 60)] * 2]
    out = work_path(spark, "pairs")
    for number in (0, 1, 1, 2, 2):  # a batch that runs again changes nothing
        batch = spark.createDataFrame(batches[number], DAILY_UNITS)
        fresh = S.first_seen(batch, number, f"{out}-ids").groupBy("item_nbr").count().collect()
        assert sum(r["count"] for r in fresh) == (10, 35, 15)[number]
