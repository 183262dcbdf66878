"""Explanations of scored entrants: exact TreeSHAP for tree ensembles, and top contributions.

TreeSHAP (Lundberg, Erion and Lee, "Consistent Individualized Feature
Attribution for Tree Ensembles", arXiv 1802.03888) computes exact Shapley
values under the trees' path-dependent expectation in polynomial time.  Here
the recursion runs once per tree for a whole batch of rows: the path weights
carry a row dimension, and the "hot" branch of each row is expressed by a
per-row one-fraction (1 when the row goes that way, else 0).  Trees are read
from the saved model's node table, broadcast to the executors, and applied
with ``mapInPandas`` over Arrow batches, so every entrant is explained where
its partition lives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass
class Tree:
    """Array form of one regression tree: children (-1 at leaves), split feature and threshold, cover, value."""
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    cover: np.ndarray
    value: np.ndarray
    weight: float = 1.0

    def expected_value(self) -> float:
        memo = {}

        def ev(j: int) -> float:
            if self.left[j] < 0:
                return float(self.value[j])
            if j not in memo:
                l, r = self.left[j], self.right[j]
                memo[j] = (self.cover[l] * ev(l) + self.cover[r] * ev(r)) / self.cover[j]
            return memo[j]

        return ev(0)

    def predict(self, x: np.ndarray) -> np.ndarray:
        out = np.empty(len(x))
        for i, row in enumerate(x):
            j = 0
            while self.left[j] >= 0:
                j = self.left[j] if row[self.feature[j]] <= self.threshold[j] else self.right[j]
            out[i] = self.value[j]
        return out


def read_trees(spark: SparkSession, model_path: str, tree_weights: Sequence[float] | None = None) -> list[Tree]:
    """Trees of a saved tree-ensemble model, from its node table (bounded by the model, not the data).

    ``tree_weights`` are the ensemble's weights (e.g. ``model.treeWeights``);
    without them every tree weighs 1.
    """
    nodes = spark.read.parquet(f"{model_path}/data")
    weights = dict(enumerate(tree_weights)) if tree_weights is not None else {}
    if "treeID" not in nodes.columns:
        nodes = nodes.withColumn("treeID", F.lit(0))
    rows = nodes.select("treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats",
                        "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
                        "nodeData.split.leftCategoriesOrThreshold").collect()
    by_tree: dict[int, list] = {}
    for r in rows:
        by_tree.setdefault(r["treeID"], []).append(r)
    trees = []
    for tid in sorted(by_tree):
        rs = sorted(by_tree[tid], key=lambda r: r["id"])
        n = len(rs)
        t = Tree(np.full(n, -1), np.full(n, -1), np.full(n, -1), np.zeros(n), np.zeros(n), np.zeros(n),
                 weights.get(tid, 1.0))
        for r in rs:
            i = r["id"]
            t.value[i] = r["prediction"]
            t.cover[i] = r["impurityStats"][0]
            if r["leftChild"] >= 0:
                t.left[i], t.right[i] = r["leftChild"], r["rightChild"]
                t.feature[i] = r["featureIndex"]
                t.threshold[i] = r["leftCategoriesOrThreshold"][0]
        trees.append(t)
    return trees


def _extend(feat, zf, of, pw, depth, zero_fraction, one_fraction, feature):
    feat[depth], zf[depth], of[depth] = feature, zero_fraction, one_fraction
    pw[depth] = np.ones_like(one_fraction) if depth == 0 else np.zeros_like(one_fraction)
    for i in range(depth - 1, -1, -1):
        pw[i + 1] = pw[i + 1] + one_fraction * pw[i] * (i + 1) / (depth + 1)
        pw[i] = zero_fraction * pw[i] * (depth - i) / (depth + 1)


def _unwind(feat, zf, of, pw, depth, path_index):
    one, zero = of[path_index], zf[path_index]
    nxt = pw[depth].copy()
    nonzero = one != 0
    safe_one = np.where(nonzero, one, 1.0)
    for i in range(depth - 1, -1, -1):
        tmp = pw[i].copy()
        with_one = nxt * (depth + 1) / ((i + 1) * safe_one)
        without = pw[i] * (depth + 1) / (zero * (depth - i)) if zero != 0 else np.zeros_like(tmp)
        pw[i] = np.where(nonzero, with_one, without)
        nxt = np.where(nonzero, tmp - pw[i] * zero * (depth - i) / (depth + 1), nxt)
    for i in range(path_index, depth):
        feat[i], zf[i], of[i] = feat[i + 1], zf[i + 1], of[i + 1]


def _unwound_sum(zf, of, pw, depth, path_index):
    one, zero = of[path_index], zf[path_index]
    nxt = pw[depth].copy()
    total = np.zeros_like(nxt)
    nonzero = one != 0
    safe_one = np.where(nonzero, one, 1.0)
    for i in range(depth - 1, -1, -1):
        tmp = nxt * (depth + 1) / ((i + 1) * safe_one)
        alt = (pw[i] / zero) / ((depth - i) / (depth + 1)) if zero != 0 else np.zeros_like(tmp)
        total = total + np.where(nonzero, tmp, alt)
        nxt = np.where(nonzero, pw[i] - tmp * zero * ((depth - i) / (depth + 1)), nxt)
    return total


def tree_shap(tree: Tree, x: np.ndarray, phi: np.ndarray) -> None:
    """Add the exact path-dependent Shapley values of one tree for every row of ``x`` into ``phi``."""
    n = x.shape[0]

    def recurse(j, depth, feat, zf, of, pw, p_zero, p_one, p_feat):
        feat, zf, of, pw = list(feat), list(zf), list(of), [w.copy() for w in pw]
        while len(feat) <= depth:
            feat.append(-1), zf.append(0.0), of.append(np.zeros(n)), pw.append(np.zeros(n))
        _extend(feat, zf, of, pw, depth, p_zero, p_one, p_feat)
        if tree.left[j] < 0:
            v = tree.value[j] * tree.weight
            for i in range(1, depth + 1):
                w = _unwound_sum(zf, of, pw, depth, i)
                phi[:, feat[i]] += w * (of[i] - zf[i]) * v
            return
        f = tree.feature[j]
        goes_left = (x[:, f] <= tree.threshold[j]).astype(float)
        inc_zero, inc_one = 1.0, np.ones(n)
        k = next((i for i in range(depth + 1) if feat[i] == f), None)
        if k is not None:
            inc_zero, inc_one = zf[k], of[k]
            _unwind(feat, zf, of, pw, depth, k)
            depth -= 1
        l, r = tree.left[j], tree.right[j]
        recurse(l, depth + 1, feat, zf, of, pw, tree.cover[l] / tree.cover[j] * inc_zero, inc_one * goes_left, f)
        recurse(r, depth + 1, feat, zf, of, pw, tree.cover[r] / tree.cover[j] * inc_zero, inc_one * (1 - goes_left), f)

    recurse(0, 0, [], [], [], [], 1.0, np.ones(n), -1)


def ensemble_shap(trees: Sequence[Tree], x: np.ndarray, scale: float = 1.0) -> tuple[np.ndarray, float]:
    """Shapley values (rows x features) and base value of ``scale * sum(weight * tree)``."""
    phi = np.zeros((x.shape[0], x.shape[1]))
    for t in trees:
        tree_shap(t, x, phi)
    base = scale * sum(t.weight * t.expected_value() for t in trees)
    return scale * phi, base


def shapley_rows(df: DataFrame, trees: list[Tree], keys: Sequence[str], vector_col: str,
                 names: Sequence[str], scale: float = 1.0) -> DataFrame:
    """One row per (keys, feature): phi and base_value, computed per Arrow batch on the executors."""
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast(trees)
    names = list(names)
    key_types = dict(df.dtypes)
    schema = ", ".join(f"{k} {key_types[k]}" for k in keys) + ", feature string, phi double, base_value double"
    keys = list(keys)

    def explain(batches):
        ts = bc.value
        base = scale * sum(t.weight * t.expected_value() for t in ts)
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf[vector_col].to_numpy()).astype(float)
            phi = np.zeros((x.shape[0], x.shape[1]))
            for t in ts:
                tree_shap(t, x, phi)
            phi = scale * phi
            out = {k: np.repeat(pdf[k].to_numpy(), len(names)) for k in keys}
            out["feature"] = np.tile(np.array(names, dtype=object), len(pdf))
            out["phi"] = phi.reshape(-1)
            out["base_value"] = np.full(len(pdf) * len(names), base)
            yield pd.DataFrame(out)

    rows = df.select(*keys, vector_col)
    # the explanation is CPU-bound Python: spread it over at least as many tasks as there are cores
    cores = spark.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < cores:
        rows = rows.repartition(cores)
    return rows.mapInPandas(explain, schema)


def global_ranking(phi: DataFrame) -> DataFrame:
    """Mean absolute Shapley value per feature, largest first."""
    return (phi.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
            .orderBy(F.desc("mean_abs_phi"), "feature"))


def top_contributions(contrib: DataFrame, keys: Sequence[str], n: int = 5) -> DataFrame:
    """The n features with the largest absolute contribution per key, sign kept; ties by feature name."""
    w = Window.partitionBy(*keys).orderBy(F.desc(F.abs(F.col("contribution"))), "feature")
    return (contrib.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select(*keys, F.col("rank").cast("int").alias("rank"), "feature", "contribution"))
