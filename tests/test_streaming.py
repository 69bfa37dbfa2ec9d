"""Streaming jobs stopped and restarted from their checkpoints."""

from __future__ import annotations

import datetime as dt
import os
import time

from panelcast.session import work_path
from panelcast.sources import ingest as I
from panelcast.sources.tables import DAILY_UNITS
from panelcast.streaming import jobs as S


def _rows():
    t0 = dt.datetime(2017, 1, 1)
    out, i = [], 0
    for day in range(40):
        for store in (1, 2):
            i += 1
            # Rows arrive 1 to 30 days after their date; a few are sent twice.
            loaded = t0 + dt.timedelta(days=day + 1 + (i % 30), minutes=i)
            out.append((i, dt.date(2017, 1, 1) + dt.timedelta(days=day), store, 10 + day % 3, float(i % 7 - 1), None if i % 9 == 0 else i % 2 == 0, loaded))
    out += [r for r in out if r[0] % 11 == 0]
    return out


def _landing(spark, rows, per_file):
    path = work_path(spark, "landing")
    rows = sorted(rows, key=lambda r: (r[6], r[0]))
    for n, start in enumerate(range(0, len(rows), per_file)):
        part = spark.createDataFrame(rows[start : start + per_file], DAILY_UNITS).coalesce(1)
        part.write.parquet(f"{path}/chunk={n:04d}")
    files = []
    for root, _, names in os.walk(path):
        files += [os.path.join(root, f) for f in names if f.endswith(".parquet")]
    flat = work_path(spark, "landing-flat")
    os.makedirs(flat)
    base = time.time() - 1000
    for n, f in enumerate(sorted(files)):
        target = os.path.join(flat, f"batch-{n:04d}.parquet")
        os.link(f, target)
        os.utime(target, (base + n, base + n))
    return flat


def _run(start, stops):
    for _ in range(stops):
        q = start(False)
        while q.isActive and not q.recentProgress:
            time.sleep(0.1)
        q.stop()
    q = start(True)
    q.awaitTermination(300)


def test_stream_ingest_equals_batch(spark):
    rows = _rows()
    landing = _landing(spark, rows, 13)
    table, quarantine, ckpt = (work_path(spark, n) for n in ("st", "sq", "sc"))
    _run(lambda now: S.start_ingest(S.arrival_stream(spark, landing), table, quarantine, ckpt, now), stops=3)
    batch_table = work_path(spark, "bt")
    expected = I.ingest(spark.createDataFrame(rows, DAILY_UNITS), batch_table, work_path(spark, "bq"))
    got = I.read_clean(spark, table)
    assert got.count() == expected.count() == got.select("id").distinct().count()
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_stream_distinct_pairs_counts_each_row_once(spark):
    rows = _rows()
    landing = _landing(spark, rows, 17)
    out, ckpt = work_path(spark, "po"), work_path(spark, "pc")
    _run(lambda now: S.start_distinct_pairs(S.arrival_stream(spark, landing), out, ckpt, now), stops=2)
    got = {(r.item_nbr, r.store_nbr): (r.first_date, r.last_date, r.n_rows) for r in S.read_distinct_pairs(spark, out).collect()}
    distinct = {r[0]: r for r in rows}.values()
    want = {}
    for r in distinct:
        k = (r[3], r[2])
        lo, hi, n = want.get(k, (r[1], r[1], 0))
        want[k] = (min(lo, r[1]), max(hi, r[1]), n + 1)
    assert got == want
