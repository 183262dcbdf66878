import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import check_against_sql
from paddock.operators import features as FT
from paddock.plans import features as PF

SCHEMA = ("race_id long, year int, round int, race_date date, circuit_id long, driver_id long, constructor_id long, "
          "grid int, position int, position_order int, points double, laps int, milliseconds long, status string")

# driver history of the feature tests: (race_id, date, circuit, grid, position_order, points, laps, ms)
HISTORY = [
    (1, dt.date(2025, 3, 2), 1, 1, 1, 25.0, 57, 5523456),
    (2, dt.date(2025, 3, 9), 2, 2, 2, 18.0, 57, 5524123),
    (3, dt.date(2025, 3, 23), 3, 3, 1, 25.0, 58, 5521000),
    (4, dt.date(2025, 4, 6), 1, 1, 3, 15.0, 56, 5530000),
    (5, dt.date(2025, 4, 13), 4, 2, 1, 25.0, 57, 5519000),
]
TARGET = (6, dt.date(2025, 4, 20), 1, 3, 2, 10.0, 57, 5520000)


def _rows(spark, rows, driver=44, team=1, status="Finished"):
    data = [(r, 2025, r, d, c, driver, team, g, p, p, pts, laps, ms, status) for r, d, c, g, p, pts, laps, ms in rows]
    return spark.createDataFrame(data, SCHEMA).withColumn("wet", F.lit(False))


def _features(e):
    e = FT.add_team_features(FT.add_track_features(FT.add_driver_features(e)))
    return e.withColumn("overall_strength_index", FT.overall_index_expr(
        F.col("driver_performance_index"), F.col("constructor_performance_index"),
        F.col("track_avg_points"), F.col("track_experience_races")))


def test_driver_history_fixture(spark):
    out = _features(_rows(spark, HISTORY + [TARGET])).where("race_id = 6").first().asDict()
    expect = {
        "rolling_avg_points_5r": 21.6, "recent_form_points": 65 / 3, "consecutive_finishes": 5,
        "dnf_probability": 0.0, "constructor_avg_points_5r": 21.6, "constructor_reliability_score": 1.0,
        "track_experience_races": 2, "track_best_finish_pos": 1, "track_avg_points": 20.0,
        "track_avg_finish_pos": 2.0, "rolling_avg_finish_pos_5r": 1.6, "rolling_points_trend": 0.3,
        "recent_form_finish_pos": 5 / 3, "recent_form_quali_pos": 2.0, "lap_consistency_std": 4157.487727,
        "avg_lap_time_ms": 5523515.8, "fastest_lap_time_ms": 5519000, "driver_performance_index": 90.465573,
        "constructor_performance_index": 60.190078, "overall_strength_index": 69.729478,
    }
    for k, v in expect.items():
        assert out[k] == pytest.approx(v, abs=1e-6), k


def test_short_history_gate(spark):
    rows = [HISTORY[0], (2, dt.date(2025, 3, 9), 2, 2, 2, 18.0, 57, 5524123)]
    out = _features(_rows(spark, rows)).where("race_id = 2").first()
    assert out["rolling_avg_points_5r"] is None
    assert out["consecutive_finishes"] == 0
    assert out["wet_race_experience"] == 0 and out["wet_race_avg_points"] is None
    assert out["track_experience_races"] == 0 and out["track_avg_points"] is None


def test_trend_is_fitted_newest_first(spark):
    rows = [(i + 1, dt.date(2025, 3, 1) + dt.timedelta(days=7 * i), 1, 1, 1, p, 57, 5500000)
            for i, p in enumerate([10.0, 12.0, 15.0, 18.0, 20.0])]
    rows.append((6, dt.date(2025, 5, 1), 1, 1, 1, 0.0, 57, 5500000))
    out = _features(_rows(spark, rows)).where("race_id = 6").first()
    assert out["rolling_points_trend"] == pytest.approx(-2.6)


def test_same_date_rows_do_not_leak(spark):
    # two races of one driver on one date, and a team-mate in the same race
    base = [(i + 1, dt.date(2025, 3, 1) + dt.timedelta(days=7 * i), 1, 1, 1, 10.0, 57, 5500000) for i in range(3)]
    same_day = dt.date(2025, 4, 1)
    rows = base + [(10, same_day, 2, 1, 1, 25.0, 57, 5500000), (11, same_day, 2, 1, 1, 0.0, 57, 5500000)]
    d = _rows(spark, rows)
    mate = _rows(spark, [(10, same_day, 2, 2, 2, 18.0, 57, 5500000)], driver=45)
    out = {r["race_id"]: r for r in _features(d.unionByName(mate)).where("driver_id = 44").collect()}
    assert out[10]["rolling_avg_points_5r"] == out[11]["rolling_avg_points_5r"] == pytest.approx(10.0)
    assert out[10]["track_experience_races"] == out[11]["track_experience_races"] == 0
    # the team's history before that date holds only the three earlier rows
    assert out[10]["constructor_avg_points_5r"] == pytest.approx(10.0)


def test_dnf_lists(spark):
    rows = [(i + 1, dt.date(2025, 3, 1) + dt.timedelta(days=7 * i), 1, 1, 1, 0.0, 57, None) for i in range(4)]
    d = _rows(spark, rows).withColumn(
        "status", F.when(F.col("race_id") == 1, "Engine").when(F.col("race_id") == 2, "Accident")
        .when(F.col("race_id") == 3, F.lit(None)).otherwise("Finished"))
    out = _features(d).where("race_id = 4").first()
    assert out["dnf_probability"] == pytest.approx(1 / 3)
    assert out["mechanical_dnf_rate"] == pytest.approx(1 / 3)
    assert out["consecutive_finishes"] == 2
    assert out["constructor_reliability_score"] == pytest.approx(1 / 3)


FEATURE_QUERIES = ["driver_rolling", "points_trend", "recent_form", "pace_stats", "dnf_rates", "finish_streak",
                   "driver_index", "wet_race_history", "constructor_rolling", "constructor_reliability",
                   "constructor_index", "track_history", "qualifying_features", "overall_index"]


@pytest.mark.parametrize("name", FEATURE_QUERIES)
def test_features_match_self_join(spark, small, name):
    df = getattr(PF, name)(spark, small)
    check_against_sql(df, small, getattr(PF, name.upper() + "_SQL"), ["race_id", "driver_id"], rel=1e-9, abs_tol=1e-7)


def test_feature_table_matches_self_join(spark, medium):
    check_against_sql(PF.feature_table(spark, medium), medium, PF.FEATURE_TABLE_SQL, ["race_id", "driver_id"],
                      rel=1e-9, abs_tol=1e-7)


def test_leakage_audit_is_clean(spark, small):
    assert PF.leakage_audit(spark, small).where("mismatches > 0").count() == 0


def test_later_results_do_not_change_earlier_features(spark, small):
    from paddock.sources.tables import Tables
    t = Tables(spark, small)
    cut = t.races.agg(F.percentile_approx(F.unix_date("date"), 0.5)).first()[0]
    cut_date = dt.date(1970, 1, 1) + dt.timedelta(days=cut)
    later = t.races.where(F.col("date") >= F.lit(cut_date)).select("race_id")
    changed = (t.results.join(later.withColumn("_l", F.lit(1)), "race_id", "left")
               .withColumn("points", F.when(F.col("_l") == 1, F.col("points") + 7).otherwise(F.col("points")))
               .withColumn("status", F.when(F.col("_l") == 1, F.lit("Engine")).otherwise(F.col("status")))
               .drop("_l"))
    a = FT.feature_table(t.results, t.races, t.drivers, t.qualifying, t.weather)
    b = FT.feature_table(changed, t.races, t.drivers, t.qualifying, t.weather)
    early = t.races.where(F.col("date") <= F.lit(cut_date)).select("race_id")
    a, b = a.join(early, "race_id", "left_semi"), b.join(early, "race_id", "left_semi")
    diff = a.exceptAll(b).count() + b.exceptAll(a).count()
    assert diff == 0


def test_output_independent_of_partitioning(spark, small):
    from paddock.sources.tables import Tables
    t = Tables(spark, small)
    a = FT.feature_table(t.results, t.races, t.drivers, t.qualifying, t.weather)
    b = FT.feature_table(t.results.repartition(7), t.races.repartition(3), t.drivers, t.qualifying.repartition(5),
                         t.weather)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upcoming_entries_never_enter_history(spark, small):
    out = PF.upcoming_race_features(spark, small)
    ft = PF.feature_table(spark, small)
    assert out.join(ft, ["race_id", "driver_id"], "left_semi").count() == 0
    assert out.count() > 0


@pytest.mark.parametrize("state, entity, cols", [
    (FT.driver_state, "driver_id", FT.DRIVER_STATE_COLS), (FT.track_state, "driver_id", FT.TRACK_COLS),
    (FT.team_state, "constructor_id", FT.TEAM_STATE_COLS)])
@pytest.mark.parametrize("current", [False, True])
def test_windows_per_season_equal_windows_over_all_rows(spark, medium, state, entity, cols, current):
    from paddock.sources.tables import Tables
    t = Tables(spark, medium)
    e = FT.entrants(t.results, t.races, t.drivers).withColumn("wet", F.col("race_id") % 3 == 0)
    key = ["race_id", "driver_id"]
    whole = {(r[0], r[1]): r for r in state(e, current, chunk=F.lit(0)).select(*key, *cols).collect()}
    split = {(r[0], r[1]): r for r in state(e.repartition(5), current).select(*key, *cols).collect()}
    assert whole.keys() == split.keys()
    for k, a in whole.items():
        for c in cols:
            x, y = a[c], split[k][c]
            if x is None or isinstance(x, list):
                assert x == y, (k, c)
            else:
                assert float(x) == pytest.approx(float(y), rel=1e-9, abs=1e-7), (k, c)


def test_chunks_finer_than_a_season(spark):
    rows = [(i + 1, dt.date(2025, 1, 5) + dt.timedelta(days=9 * i), 1 + i % 3, 1 + i % 4, 1 + (i * 7) % 10,
             float((i * 13) % 26), 57, 5500000 + i) for i in range(40)]
    e = _rows(spark, rows).withColumn("status", F.when(F.col("race_id") % 7 == 0, "Engine").otherwise("Finished"))
    plain = FT.driver_state(e, current=False, chunk=F.lit(0)).select("race_id", *FT.DRIVER_STATE_COLS)
    fine = FT.driver_state(e, current=False, chunk=F.month("race_date")).select("race_id", *FT.DRIVER_STATE_COLS)
    a = {r["race_id"]: r for r in plain.collect()}
    b = {r["race_id"]: r for r in fine.collect()}
    for k in a:
        for c in FT.DRIVER_STATE_COLS:
            x, y = a[k][c], b[k][c]
            assert (x is None) == (y is None), (k, c, x, y)
            if x is not None:
                assert float(x) == pytest.approx(float(y), rel=1e-9, abs=1e-9), (k, c)


DERIVED = {"training_set": ["race_id", "driver_id"], "feature_sample": ["race_id", "driver_id"],
           "feature_coverage": ["race_id"], "feature_correlation": ["feature_a", "feature_b"],
           "feature_histogram": ["feature", "bin"], "results_history": ["race_id", "driver_id"],
           "race_entries": ["race_id", "driver_id", "constructor_id"]}


@pytest.mark.parametrize("name", sorted(DERIVED))
def test_feature_table_reports_match_sql(spark, small, name):
    check_against_sql(getattr(PF, name)(spark, small), small, getattr(PF, name.upper() + "_SQL"), DERIVED[name],
                      rel=1e-9, abs_tol=1e-7)
