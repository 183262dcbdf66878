"""Physical-plan checks: the core jobs stay on the JVM, push filters into the scans and never
window fact rows in a single partition."""

import pytest

from paddock.plans import cleaning, features, live, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("job", [reports.driver_standings, features.feature_table, features.training_set,
                                 cleaning.clean_results, cleaning.clean_lap_times, live.telemetry_summary])
def test_core_jobs_run_without_python(spark, small, job):
    plan = _plan(job(spark, small))
    assert not any(n in plan for n in PYTHON_NODES), plan


@pytest.mark.parametrize("job", [features.feature_table, cleaning.clean_lap_times, live.telemetry_summary])
def test_no_single_partition_exchange_over_fact_rows(spark, small, job):
    assert "SinglePartition" not in _plan(job(spark, small))


def test_season_filter_reaches_the_scan(spark, small):
    plan = reports.race_calendar(spark, small, year=2024)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2024)" in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(reports.points_per_season(spark, small))
    assert "ReadSchema: struct<result_id:bigint,race_id:bigint,driver_id:bigint,constructor_id:bigint,points:double>" in plan
