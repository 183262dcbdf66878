import pytest

from conftest import check_against_sql
from paddock.plans import reports as R

KEYS = {
    "driver_standings": ["year", "driver_id", "constructor_name"],
    "constructor_standings": ["year", "constructor_id"],
    "races_per_season": ["year"],
    "points_per_season": ["year"],
    "season_top_drivers": ["year", "rank"],
    "top_nationalities": ["nationality"],
    "race_calendar": ["race_id"],
    "season_drivers": ["driver_id"],
    "season_constructors": ["constructor_id"],
    "driver_lookup": ["driver_id"],
    "race_laps": ["lap_time_id"],
    "table_counts": ["table_name"],
    "circuit_geography": ["circuit_id"],
    "race_start_times": ["race_id"],
    "race_wet_flags": ["race_id"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_report_matches_sql(spark, small, name):
    check_against_sql(getattr(R, name)(spark, small), small, getattr(R, name.upper() + "_SQL"), KEYS[name])


def test_standings_order_and_namesakes(spark, medium):
    rows = R.driver_standings(spark, medium).collect()
    keys = [(r["year"], -r["total_points"], r["driver_id"]) for r in rows]
    assert keys == sorted(keys)
    top = R.season_top_drivers(spark, medium).collect()
    assert all(1 <= r["rank"] <= 5 for r in top)
    assert len({(r["year"], r["driver_id"]) for r in top}) == len(top)


def test_season_filters(spark, medium):
    some = R.season_drivers(spark, medium, year=2024).count()
    assert 0 < some <= R.season_drivers(spark, medium).count()
    assert R.season_constructors(spark, medium, year=2024).count() > 0
    assert R.race_calendar(spark, medium, year=2024).where("year <> 2024").count() == 0
