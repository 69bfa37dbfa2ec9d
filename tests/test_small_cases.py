"""Hand-computed cases on a four-row panel (values worked out from the definitions)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from panel_checks import sf_dir
from panelcast.functions import calendar as cal
from panelcast.operators import ensemble as E
from panelcast.operators import profile
from panelcast.operators import rollups as RU
from panelcast.operators.panel import densify

D = dt.date


@pytest.fixture(scope="module")
def facts(spark):
    rows = [
        (D(2017, 8, 1), 1, 10, 3.0, False),
        (D(2017, 8, 1), 2, 20, -2.0, False),
        (D(2017, 8, 2), 1, 20, 1.0, True),
        (D(2017, 8, 4), 1, 10, 7.0, True),
    ]
    return spark.createDataFrame(rows, "date date, store_nbr bigint, item_nbr bigint, unit_sales double, onpromotion boolean")


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame(
        [(10, "A", 1, 0, 1.0), (20, "B", 2, 1, 1.25), (30, "C", 3, 0, 1.0)],
        "item_nbr bigint, family string, class int, perishable int, weight double",
    )


@pytest.fixture(scope="module")
def dense(facts):
    return densify(facts, {"unit_sales": 0.0, "onpromotion": False})


def test_densify_crosses_observed_keys(dense):
    rows = dense.collect()
    assert len(rows) == 12
    assert not any(r.date == D(2017, 8, 3) or r.item_nbr == 30 for r in rows)
    assert sum(1 for r in rows if r.unit_sales == 0.0) == 8


def test_family_rollup_and_constant_family(facts, products):
    roll = RU.family_daily_rollup(facts, products)
    rows = roll.collect()
    assert len(rows) == 9
    assert {(r.date, r.family): r.unit_sales for r in rows}[(D(2017, 8, 1), "B")] == -2.0
    assert all(r.unit_sales == 0.0 for r in rows if r.family == "C")
    corr = RU.family_correlation(roll, ["A", "B", "C"]).collect()
    assert all(r.corr is None for r in corr if "C" in (r.family_a, r.family_b))
    by = {(r.family_a, r.family_b): r.corr for r in corr}
    assert by[("A", "A")] == pytest.approx(1.0)
    assert by[("A", "B")] == pytest.approx(by[("B", "A")])


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(D(2017, 8, 15),), (D(2017, 2, 28),)], "date date")
    got = df.select("date", cal.day_index("date").alias("i"), cal.weekday("date").alias("w"),
                    cal.weekend("date").alias("we"), cal.salary("date").alias("s")).collect()
    first, second = sorted(got, key=lambda r: r.date, reverse=True)
    assert (first.i, first.w, first.we, first.s) == (1687, 1, False, True)
    assert second.s is False


def test_forecast_correlation_dot_and_blend(spark):
    a = spark.createDataFrame([(i, v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0])], "id bigint, unit_sales double")
    b = spark.createDataFrame([(i, v) for i, v in enumerate([2.0, 1.0, 4.0, 3.0])], "id bigint, unit_sales double")
    c = E.forecast_correlation(a, b).first()
    assert (c.n, round(c.r, 6), round(c.p_value, 6)) == (4, 0.6, 0.4)
    d = E.forecast_dot(a, b).first()
    assert (d.n, d.dot) == (4, 28.0)
    blend = sorted((r.id, round(r.unit_sales, 6)) for r in E.blend(a, b).collect())
    assert [v for _, v in blend] == [1.6, 1.4, 3.6, 3.4]


def test_narrow_types_casts_known_columns_only(spark):
    from panelcast.functions.types import narrow_types

    df = spark.createDataFrame([(1, 2, 3.5, 1, "x")], "store_nbr bigint, item_nbr bigint, unit_sales double, perishable int, other string")
    out = narrow_types(df)
    assert dict(out.dtypes) == {"store_nbr": "smallint", "item_nbr": "int", "unit_sales": "double", "perishable": "boolean", "other": "string"}
    assert out.first().perishable is True


def test_revisions_follow_the_cutoff(spark):
    """Nothing changes after the last arrival; before the first, every old value is 0;
    the old forecast with the listed rows replaced is the new one."""
    from panelcast.plans import baselines

    data = sf_dir("sf0.001")
    assert baselines.forecast_revisions(spark, data, "2100-01-01 00:00:00").isEmpty()
    late = baselines.forecast_revisions(spark, data, "2000-01-01 00:00:00")
    latest = baselines.promo_mean_forecast_values(spark, data)
    assert late.filter("old_sales != 0").isEmpty()
    both = latest.join(late, "id", "left")
    assert both.filter("abs(unit_sales - coalesce(new_sales, 0)) > 0.0005").isEmpty() and not late.isEmpty()


def test_monthly_summaries_are_close_and_merge_in_any_order(spark):
    from panelcast.operators.summaries import add_monthly_summaries, monthly_distinct_counts
    from panelcast.session import work_path

    facts = spark.read.parquet(f"{sf_dir('sf0.001')}/daily_units.parquet")
    counted = {"items": ["item_nbr"], "pairs": ["store_nbr", "item_nbr"]}
    whole, split = work_path(spark, "summaries"), work_path(spark, "summaries")
    add_monthly_summaries(facts, whole, counted)
    for part in ("date >= '2016-01-01'", "date < '2016-01-01' and store_nbr > 20", "date < '2016-01-01' and store_nbr <= 20"):
        add_monthly_summaries(facts.filter(part), split, counted)
    got = monthly_distinct_counts(spark.read.parquet(whole), list(counted)).orderBy("month").collect()
    assert got == monthly_distinct_counts(spark.read.parquet(split), list(counted)).orderBy("month").collect()
    rows = facts.select(F.trunc("date", "month").alias("month"), "store_nbr", "item_nbr").toPandas()
    assert len(got) == rows["month"].nunique()
    for r in got:
        now, past = rows[rows["month"] == r["month"]], rows[rows["month"] <= r["month"]]
        assert r["n_rows"] == len(now)
        for name, columns in counted.items():
            assert r[f"approx_{name}"] == pytest.approx(len(now[columns].drop_duplicates()), rel=0.1)
            assert r[f"approx_{name}_to_date"] == pytest.approx(len(past[columns].drop_duplicates()), rel=0.1)


def test_distinct_values_are_counted_without_copying_rows(spark):
    """Counting several columns together would copy each row for each column."""
    rows = spark.createDataFrame([(1, "a"), (1, None), (2, "b"), (2, "b"), (None, None)], "n long, s string")
    found = profile.column_profile(rows, "t", ["n", "s"])
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.orderBy("column_name").collect()] == [("t", "n", 5, 3, 1, "1", "2"), ("t", "s", 5, 3, 2, "a", "b")]
