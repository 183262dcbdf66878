import itertools
import math

import numpy as np
import pytest

from paddock.operators.explain import Tree, ensemble_shap, shapley_rows, top_contributions


def _random_tree(rng, m, depth):
    left, right, feat, thr, cover, val = [], [], [], [], [], []

    def build(d, c):
        j = len(left)
        left.append(-1), right.append(-1), feat.append(-1), thr.append(0.0), cover.append(c), val.append(rng.normal())
        if d < depth and rng.random() < 0.85:
            feat[j], thr[j] = int(rng.integers(m)), float(rng.normal())
            cl = c * rng.uniform(0.1, 0.9)
            left[j] = build(d + 1, cl)
            right[j] = build(d + 1, c - cl)
        return j

    build(0, 100.0)
    return Tree(*(np.array(a) for a in (left, right, feat, thr, cover, val)), weight=float(rng.uniform(0.1, 1)))


def _cond(t, x, s, j=0):
    if t.left[j] < 0:
        return t.value[j]
    f = t.feature[j]
    if f in s:
        return _cond(t, x, s, t.left[j] if x[f] <= t.threshold[j] else t.right[j])
    a, b = t.left[j], t.right[j]
    return (t.cover[a] * _cond(t, x, s, a) + t.cover[b] * _cond(t, x, s, b)) / t.cover[j]


def _brute(trees, x, m):
    def v(s):
        return sum(t.weight * _cond(t, x, s) for t in trees)

    phi = np.zeros(m)
    for i in range(m):
        others = [k for k in range(m) if k != i]
        for r in range(m):
            for s in itertools.combinations(others, r):
                w = math.factorial(len(s)) * math.factorial(m - len(s) - 1) / math.factorial(m)
                phi[i] += w * (v(set(s) | {i}) - v(set(s)))
    return phi, v(set())


def test_tree_shap_equals_brute_force_shapley():
    rng = np.random.default_rng(0)
    m = 5
    for _ in range(15):
        trees = [_random_tree(rng, m, int(rng.integers(1, 6))) for _ in range(3)]
        x = rng.normal(size=(6, m))
        phi, base = ensemble_shap(trees, x, scale=2.0)
        for r in range(len(x)):
            want, want_base = _brute(trees, x[r], m)
            assert np.allclose(phi[r], 2.0 * want, atol=1e-9)
            assert base == pytest.approx(2.0 * want_base)
            pred = sum(t.weight * t.predict(x[r:r + 1])[0] for t in trees)
            assert base + phi[r].sum() == pytest.approx(2.0 * pred)


def test_shapley_rows_on_executors(spark):
    rng = np.random.default_rng(1)
    trees = [_random_tree(rng, 3, 3) for _ in range(4)]
    x = rng.normal(size=(20, 3))
    df = spark.createDataFrame([(i, [float(v) for v in x[i]]) for i in range(20)], "id long, x array<double>")
    out = shapley_rows(df.repartition(3), trees, ["id"], "x", ["a", "b", "c"]).collect()
    phi, base = ensemble_shap(trees, x)
    got = {(r["id"], r["feature"]): r["phi"] for r in out}
    for i in range(20):
        for j, n in enumerate("abc"):
            assert got[(i, n)] == pytest.approx(phi[i, j])
    assert all(r["base_value"] == pytest.approx(base) for r in out)
    unused = set(range(3)) - {int(f) for t in trees for f in t.feature if f >= 0}
    for j in unused:
        assert all(got[(i, "abc"[j])] == 0 for i in range(20))


def test_top_contributions_keep_sign_and_break_ties_by_name(spark):
    df = spark.createDataFrame([(1, "b", -3.0), (1, "a", 3.0), (1, "c", 1.0), (1, "d", 0.5)],
                               "id int, feature string, contribution double")
    out = top_contributions(df, ["id"], 2).orderBy("rank").collect()
    assert [(r["feature"], r["contribution"]) for r in out] == [("a", 3.0), ("b", -3.0)]
