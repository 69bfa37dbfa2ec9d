"""Sinks and sources: forecast files, CSV tables, the id merge of late rows."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from panelcast.session import work_path
from panelcast.sources import ingest as I
from panelcast.sources.files import read_csv_table, read_forecast, write_forecast, write_table
from panelcast.sources.tables import DAILY_UNITS, STORES


@pytest.mark.parametrize("decimals,gzipped", [(3, True), (4, False), (None, True)])
def test_forecast_file_round_trip(spark, decimals, gzipped):
    rows = [(5, 0.0625), (1, 1234567.5), (3, None), (2, 1e-05), (4, 2.0)]
    df = spark.createDataFrame(rows, "id bigint, unit_sales double").repartition(3)
    path = write_forecast(df, work_path(spark, "roundtrip"), decimals=decimals, gzip=gzipped)
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    assert all(f.endswith(".csv.gz") == gzipped for f in files)
    lines = []
    for f in files:
        opener = gzip.open if gzipped else open
        with opener(os.path.join(path, f), "rt") as fh:
            lines += [ln.rstrip("\n") for ln in fh if not ln.startswith("id,")]
    ids = [int(ln.split(",")[0]) for ln in lines]
    assert ids == sorted(ids) == [1, 2, 3, 4, 5]
    back = {r.id: r.unit_sales for r in read_forecast(spark, path, as_text=True).collect()}
    assert back[3] is None
    if decimals is None:
        assert float(back[2]) == 1e-05 and "e" not in back[2].lower() and back[1] == "1234567.5"
    else:
        assert back[4] == "2." + "0" * decimals and "," not in back[1]
    exact = {r.id: r.unit_sales for r in read_forecast(spark, path).collect()}
    assert exact[4] == 2.0


def test_csv_table_round_trip(spark):
    stores = spark.createDataFrame([(1, "A city", "S", "A", 3), (2, "B", "T", "B", 4)], STORES)
    path = write_table(stores, work_path(spark, "stores_csv"))
    back = read_csv_table(spark, path, STORES)
    assert sorted(back.collect()) == sorted(stores.collect())


def _raw(spark, rows):
    return spark.createDataFrame(rows, DAILY_UNITS)


def test_merge_by_id_is_idempotent_and_replaces(spark):
    t0 = dt.datetime(2017, 8, 2, 1, 0)
    base = [
        (1, dt.date(2017, 7, 1), 1, 10, 2.0, None, t0),
        (2, dt.date(2017, 7, 2), 1, 10, -1.0, True, t0),
        (2, dt.date(2017, 7, 2), 1, 10, -1.0, True, t0),
        # Made-up invalid rows: a null key and a date outside the history.
        (3, None, 1, 10, 1.0, False, t0),
        (4, dt.date(2018, 1, 1), 1, 10, 1.0, False, t0),
    ]
    table, quarantine = work_path(spark, "merge_table"), work_path(spark, "merge_q")
    I.ingest(_raw(spark, base), table, quarantine + "/a")
    late = [(5, dt.date(2013, 2, 1), 2, 20, 4.0, None, t0), (2, dt.date(2017, 7, 2), 1, 10, -1.0, True, t0)]
    for _ in range(2):
        I.merge_by_id(_raw(spark, late), table, quarantine + "/b", batch_label="late")
    got = {r.id: r for r in I.read_clean(spark, table).collect()}
    assert sorted(got) == [1, 2, 5]
    assert got[5].month == dt.date(2013, 2, 1) and got[5].onpromotion is False and got[1].day_index == 1642
    # A changed row replaces the stored one, also when its month changes.
    I.merge_by_id(_raw(spark, [(1, dt.date(2017, 6, 30), 1, 10, 9.0, True, t0)]), table, quarantine + "/c", "fix", dates_change=True)
    got = {r.id: r for r in I.read_clean(spark, table).collect()}
    assert sorted(got) == [1, 2, 5] and got[1].unit_sales == 9.0 and got[1].month == dt.date(2017, 6, 1)
    assert I.read_quarantine(spark, quarantine + "/a").count() == 2


@pytest.mark.parametrize("stops_at", ["write_part", "switch_parts"])
def test_a_merge_that_stops_loses_no_row(spark, monkeypatch, stops_at):
    """A merge that fails while a month is written anew leaves the old table, and can be run again."""
    t0 = dt.datetime(2017, 8, 2, 1, 0)
    base = [(i, dt.date(2017, 5 + i % 3, 1 + i), 1, i, float(i), False, t0) for i in range(1, 20)]
    table, quarantine = work_path(spark, "stopped_table"), work_path(spark, "stopped_q")
    before = sorted(I.ingest(_raw(spark, base), table, quarantine + "/a").collect())
    late = _raw(spark, [(3, dt.date(2017, 5, 4), 1, 3, 30.0, True, t0), (40, dt.date(2017, 5, 9), 1, 40, 4.0, None, t0)])
    step = getattr(I, stops_at)

    def stopped(*args, **kwargs):
        if stops_at == "write_part":
            step(*args, **kwargs)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as m:
        m.setattr(I, stops_at, stopped)
        with pytest.raises(RuntimeError):
            I.merge_by_id(late, table, quarantine + "/b", "late")
    assert sorted(I.read_clean(spark, table).collect()) == before
    I.merge_by_id(late, table, quarantine + "/b", "late")
    after = {r.id: r for r in I.read_clean(spark, table).collect()}
    assert len(after) == 20 and after[3].unit_sales == 30.0 and after[40].unit_sales == 4.0
    assert all(after[r.id] == r for r in before if r.id != 3)


def test_parts_of_a_month_are_joined_when_many(spark, monkeypatch):
    monkeypatch.setattr(I, "MOST_PARTS", 2)
    t0 = dt.datetime(2017, 8, 2, 1, 0)
    table, quarantine = work_path(spark, "parts_table"), work_path(spark, "parts_q")
    for i in range(5):
        I.merge_by_id(_raw(spark, [(i, dt.date(2017, 7, 1 + i), 1, 1, 1.0, None, t0)]), table, quarantine, str(i))
    assert sorted(r.id for r in I.read_clean(spark, table).collect()) == [0, 1, 2, 3, 4]
    assert len(I.current_parts(spark, table)) <= 2
    other = [(9, dt.date(2017, 6, 1), 1, 1, 1.0, None, t0)]
    I.merge_by_id(_raw(spark, other), table, quarantine, "other")
    assert all("month=2017-06-01" in f for f in I.read_clean(spark, table, [dt.date(2017, 6, 1)]).inputFiles())


def test_new_facts_are_moved_once(spark):
    """Repeats are dropped where the rows are written: one exchange for both."""
    day = dt.date(2016, 2, 29)
    rows = [(i, day if i % 3 else None, 1, i % 5, 1.0, None, None) for i in range(60)]
    raw = spark.createDataFrame(rows * 2, DAILY_UNITS)
    valid = I.spread_valid(raw)
    assert valid._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted(r["id"] for r in valid.collect()) == [i for i in range(60) if i % 3]
