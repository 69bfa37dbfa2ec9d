"""Every job that has a SQL statement of its result must agree with DuckDB."""

from __future__ import annotations

import os

import pytest

from panel_checks import assert_same_rows, data_root, duck, sf_dir
from panelcast.plans import analysis_jobs, baselines, custom_jobs, ensemble_jobs, ingest_jobs, panel_jobs

MODULES = [baselines, panel_jobs, analysis_jobs, ensemble_jobs, ingest_jobs, custom_jobs]


def _cases():
    for mod in MODULES:
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[: -len("_SQL")].lower()
                if hasattr(mod, job):
                    yield pytest.param(mod, job, id=job)


@pytest.mark.parametrize("mod,job", list(_cases()))
def test_job_matches_sql(spark, mod, job):
    data = sf_dir("sf0.01")
    got = getattr(mod, job)(spark, data)
    assert_same_rows(got, duck(data, getattr(mod, job.upper() + "_SQL")))


@pytest.mark.parametrize(
    "job",
    ["promo_mean_backtest", "median_backtest", "family_daily_rollup", "ingest_daily_units", "store_holiday_overlay",
     "validate_daily_units", "lag_features", "fill_for_pairs", "blend_forecasts", "load_submitted_forecast", "forecast_revisions", "holiday_sales_effect"],
)
def test_odd_tables_match_sql(spark, job):
    """The odd copy has nulls, repeated rows and repeated keys."""
    data = os.path.join(data_root(), "odd")
    mod = next(m for m in MODULES if hasattr(m, job))
    assert_same_rows(getattr(mod, job)(spark, data), duck(data, getattr(mod, job.upper() + "_SQL")))
