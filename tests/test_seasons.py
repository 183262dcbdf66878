"""Championship tables, drift, season replay and stored telemetry."""

import datetime
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import check_against_sql
from paddock.operators import championship as CH
from paddock.operators.statistics import distribution_shift
from paddock.plans import live, models, reports


def test_championship_matches_sql_and_its_laws(spark, medium):
    out = reports.championship_progression(spark, medium)
    check_against_sql(out, medium, reports.CHAMPIONSHIP_PROGRESSION_SQL, ["race_id", "driver_id"])
    leaders = out.groupBy("race_id").agg(F.count_if((F.col("standing") == 1) & (F.col("gap_to_leader") == 0)).alias("n"))
    assert leaders.where("n = 0").count() == 0


def test_a_missed_race_keeps_the_totals(spark):
    races = spark.createDataFrame([(k, 1, 2024, r) for k, r in ((1, 1), (2, 2), (3, 2), (4, 3))], "race_id long, series_id long, year int, round int")
    results = [(1, 1, 7, 1, 25.0), (2, 1, 8, 2, 18.0), (3, 2, 8, 1, 25.0), (4, 3, 8, 2, None), (5, 4, 7, 3, 18.0), (6, 4, 7, 1, 25.0)]
    out = CH.championship_progression(spark.createDataFrame(results, "result_id long, race_id long, driver_id long, position int, points double"), races)
    got = {(r.race_id, r.driver_id): (r.total_points, r.wins, r.standing, r.gap_to_leader) for r in out.collect()}
    assert got == {(1, 7): (25, 1, 1, 0), (1, 8): (18, 0, 2, 7), (2, 7): (25, 1, 2, 18), (2, 8): (43, 1, 1, 0), (3, 7): (25, 1, 2, 18), (3, 8): (43, 1, 1, 0),
                   (4, 7): (50, 2, 1, 0), (4, 8): (43, 1, 2, 7)}


def test_shift_equals_brute_force(spark):
    """Made-up columns with ties, one side without values, equal sides, and apart ones."""
    rng = np.random.default_rng(4)
    rows = [(bool(k % 3), float(rng.integers(0, 9)), None if k % 3 else 1.0, float(k // 3), float(rng.normal() + 5 * (k % 3 == 0)), None) for k in range(900)]
    df = spark.createDataFrame(rows, "old boolean, ties double, half double, same double, apart double, none double")
    got = {r.feature: r for r in distribution_shift(df, df.columns[1:], "old", buckets=7).collect()}
    for at, name in enumerate(df.columns[1:], 1):
        a, b = (np.sort([r[at] for r in rows if r[0] == side and r[at] is not None]) for side in (True, False))
        share = lambda v, x: np.searchsorted(v, x, "right") / len(v)
        want = max(abs(share(a, x) - share(b, x)) for x in np.r_[a, b]) if len(a) and len(b) else None
        assert got[name].ks == (None if want is None else pytest.approx(want, abs=1e-12))
        assert (got[name].values_a, got[name].values_b) == (len(a), len(b)) and got[name].null_share_a == pytest.approx(1 - len(a) / 600)
    assert got["apart"].ks > 0.9 and got["none"].ks is None and got["half"].ks is None


def test_feature_drift_covers_all_features(spark, small):
    out = models.feature_drift(spark, small).collect()
    split = models.persisted_split(spark, small)
    assert len(out) == 26 and all(r.ks is None or 0 <= r.ks <= 1 for r in out)
    assert {r.train_values + round(r.train_null_share * split.where("split = 'train'").count()) for r in out} == {split.where("split = 'train'").count()}


def test_stored_telemetry_matches_sql_on_every_run(spark, medium):
    store = os.path.join(tempfile.mkdtemp(prefix="paddock-telemetry-", dir=os.environ.get("TMPDIR", "/tmp")), "store")
    for _ in range(2):
        check_against_sql(live.load_telemetry_summary(spark, medium, store), medium, live.LOAD_TELEMETRY_SUMMARY_SQL, live.TELEMETRY_KEY)


def test_column_medians_of_telemetry_read_stored_laps(spark, small, tmp_path, monkeypatch):
    plans = []

    def noted(laps):
        plans.append(laps._jdf.queryExecution().executedPlan().toString())
        return fill(laps)

    fill = live.TM.fill_with_medians
    monkeypatch.setattr(live.TM, "fill_with_medians", noted)
    live.load_telemetry_summary(spark, small, str(tmp_path / "store"))
    assert len(plans) == 1 and "Scan parquet" in plans[0] and "Exchange" not in plans[0]
