"""Properties of the panel operators, on built rows and on the test tables."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from panel_checks import sf_dir
from panelcast.operators.encoders import dense_codes
from panelcast.operators.panel import densify, densify_window, distinct_facts
from panelcast.operators.positions import with_positions
from panelcast.plans import panel_jobs
from panelcast.sources.tables import read_table


def test_densify_keeps_totals_and_is_idempotent(spark):
    facts = read_table(spark, sf_dir("sf0.01"), "daily_units")
    dense = densify_window(facts, "2017-07-01", "2017-08-15", columns=("unit_sales", "onpromotion"))
    raw = distinct_facts(facts, "2017-07-01", "2017-08-15", columns=("date", "store_nbr", "item_nbr", "unit_sales"))
    a = {(r.store_nbr, r.item_nbr): r.s for r in raw.groupBy("store_nbr", "item_nbr").agg(F.sum("unit_sales").alias("s")).collect()}
    b = {(r.store_nbr, r.item_nbr): r.s for r in dense.groupBy("store_nbr", "item_nbr").agg(F.sum("unit_sales").alias("s")).collect()}
    assert all(abs(a[k] - b[k]) < 1e-9 for k in a) and all(b[k] == 0 for k in b if k not in a)
    n = dense.count()
    dims = dense.agg(F.countDistinct("date"), F.countDistinct("store_nbr"), F.countDistinct("item_nbr")).first()
    assert n == dims[0] * dims[1] * dims[2]
    again = densify(dense, {"unit_sales": 0.0, "onpromotion": False})
    assert again.count() == n
    assert again.exceptAll(dense).isEmpty()


def test_results_do_not_depend_on_partitioning(spark):
    data = sf_dir("sf0.01")
    base = panel_jobs.lag_features(spark, data)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = panel_jobs.lag_features(spark, data)
        assert other.exceptAll(base).isEmpty() and base.exceptAll(other).isEmpty()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_positions_are_exact_and_gapless(spark):
    rng = random.Random(5)
    values = rng.sample(range(100000), 5000)
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(7)
    got = {r.v: r.pos for r in with_positions(df, ["v"]).collect()}
    assert [got[v] for v in sorted(values)] == list(range(1, 5001))


def test_label_codes_follow_code_point_order(spark):
    # Labels differing only in case or white space are distinct.
    labels = ["b", "B", " a", "a", "a ", "b", "Z"]
    df = spark.createDataFrame([(x,) for x in labels], "family string")
    got = {r.family: r.code for r in dense_codes(df, "family", "code").collect()}
    expected = {v: i for i, v in enumerate(sorted(set(labels)))}
    assert got == expected
