import random

import pytest
from pyspark.sql import functions as F

from paddock.operators import evaluation as E


def test_golden_classification_report(spark):
    rows = [(0, 0)] * 481 + [(0, 1)] * 17 + [(1, 0)] * 11 + [(1, 1)] * 15
    df = spark.createDataFrame(rows, "actual int, predicted int")
    rep = {r["label"]: r for r in E.classification_report(df).collect()}
    assert rep["accuracy"]["f1"] == pytest.approx(0.946565, abs=1e-6)
    assert rep["1"]["precision"] == pytest.approx(0.46875)
    assert rep["1"]["recall"] == pytest.approx(0.576923, abs=1e-6)
    assert rep["1"]["f1"] == pytest.approx(0.517241, abs=1e-6)
    assert rep["0"]["support"] == 498 and rep["1"]["support"] == 26 and rep["macro avg"]["support"] == 524
    cm = {(r["actual"], r["predicted"]): r["count"] for r in E.confusion_matrix(df).collect()}
    assert cm == {(0, 0): 481, (0, 1): 17, (1, 0): 11, (1, 1): 15}


def _brute_roc(pairs):
    P = sum(y for y, _ in pairs)
    N = len(pairs) - P
    pts = [(0.0, 0.0)]
    for t in sorted({s for _, s in pairs}, reverse=True):
        tp = sum(1 for y, s in pairs if s >= t and y == 1)
        fp = sum(1 for y, s in pairs if s >= t and y == 0)
        pts.append((fp / N, tp / P))
    return sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(pts, pts[1:])), pts


def test_roc_and_thresholds_against_brute_force(spark):
    rng = random.Random(7)
    pairs = [(int(rng.random() < 0.3), round(rng.random(), 1)) for _ in range(400)]  # many tied scores
    df = spark.createDataFrame(pairs, "actual int, score double")
    auc, pts = _brute_roc(pairs)
    roc = E.roc_curve(df).collect()
    assert roc[0]["auc"] == pytest.approx(auc)
    assert len(roc) == len(pts)
    P = sum(y for y, _ in pairs)
    th = {r["threshold"]: r for r in E.threshold_analysis(df).collect()}
    best_f1 = max(r["f1"] for r in th.values())
    best = [t for t, r in th.items() if r["is_best"]]
    assert best == [min(t for t, r in th.items() if r["f1"] == best_f1)]
    for t, r in th.items():
        tp = sum(1 for y, s in pairs if s >= t and y == 1)
        fp = sum(1 for y, s in pairs if s >= t and y == 0)
        assert r["precision"] == pytest.approx(tp / (tp + fp), abs=5e-4 + 1e-12)
        assert r["recall"] == pytest.approx(tp / P, abs=5e-4 + 1e-12)


def test_roc_single_class_is_null(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4)], "actual int, score double")
    assert all(r["auc"] is None and r["fpr"] is None for r in E.roc_curve(df).collect())


def test_running_totals_match_a_plain_window(spark):
    rng = random.Random(3)
    df = spark.createDataFrame([(float(i), rng.randint(0, 5)) for i in range(3000)], "k double, v int")
    got = {r["k"]: r["cum_v"] for r in E.running_totals(df, "k", ["v"], descending=True, buckets=16).collect()}
    vals = sorted(((r["k"], r["v"]) for r in df.collect()), reverse=True)
    acc = 0
    for k, v in vals:
        acc += v
        assert got[k] == acc


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (5.0, 4.0)], "actual double, predicted double")
    r = E.regression_metrics(df).first()
    assert r["rows"] == 3 and r["mae"] == pytest.approx(2 / 3)
    assert r["rmse"] == pytest.approx((2 / 3) ** 0.5) and r["r2"] == pytest.approx(1 - 2 / 8)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 1.0)], "actual double, predicted double")
    assert E.regression_metrics(const).first()["r2"] is None


def test_confidence_tiers(spark):
    from paddock.functions.numeric import confidence_tier
    df = spark.createDataFrame([(0.8,), (0.65,), (0.81,), (0.19,), (0.5,), (0.34,)], "p double")
    got = [r["c"] for r in df.select(confidence_tier(F.col("p")).alias("c")).collect()]
    assert got == ["medium", "low", "high", "high", "low", "medium"]
