"""A regression forest of unlimited depth, grown in tasks and kept as a table.

MLlib keeps a full histogram for every node of every tree and the finished
forest on the driver, which suits shallow trees only: a tree without a depth
limit has about a node for every two rows.  Here nodes with many rows are split
by histograms that the tasks of all rows add up; a node with few enough rows is
handed to one task, which grows the whole tree below it.  Trees are rows of a
table, and scoring pairs them with blocks of inputs, so neither the forest nor
the data is ever held in one place.

Inputs are cut into at most 32 ranges at their quantiles, MLlib's default.  A
tree's bootstrap draws each row a Poisson number of times; k equal rows draw
together, with mean k.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import fresh_dir
from paddock.sources import sinks

BINS = 32
ROWS_PER_SLICE = 5_000
ROWS_PER_SUBTREE = 200_000
INPUTS_PER_BLOCK = 500_000
NODES = "feature array<int>, bin array<int>, left array<int>, value array<double>"


def find_cuts(rows: DataFrame, inputs: str) -> list[list[float]]:
    """Per input the distinct quantiles that part its values into at most BINS ranges."""
    width = len(rows.select(inputs).first()[0])
    shares = [i / BINS for i in range(1, BINS)]
    found = rows.select(*[F.percentile_approx(F.col(inputs)[i], shares, 10_000) for i in range(width)]).first()
    return [sorted(set(cuts)) for cuts in found]


def pack_ranges(inputs: Column, cuts: list[list[float]]) -> Column:
    """One byte per input: the number of cuts below its value."""
    @F.arrow_udf("binary")
    def pack(x: pa.Array) -> pa.Array:
        values = x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), len(cuts))
        packed = np.empty(values.shape, np.uint8)
        for i, c in enumerate(cuts):
            packed[:, i] = np.searchsorted(c, values[:, i])
        ends = np.arange(len(x) + 1, dtype=np.int32) * len(cuts)
        return pa.Array.from_buffers(pa.binary(), len(x), [None, pa.py_buffer(ends), pa.py_buffer(packed)])

    return pack(inputs)


def _matrix(packed: Iterable[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.uint8).reshape(-1, width)


def best_splits(histograms: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Input (-1: none lowers the squared error) and last range on the left, for each node.

    Every input has two arrays (nodes x BINS): weights, and weighted labels.
    """
    best = feature = cut = None
    for i, (w, wy) in enumerate(histograms):
        w, wy = w.cumsum(1), wy.cumsum(1)
        if best is None:
            whole = wy[:, -1] ** 2 / w[:, -1]
            best = whole + 1e-9 * (1 + whole)
            feature, cut = np.full(len(w), -1), np.zeros(len(w), int)
        left, right = w[:, :-1], w[:, -1:] - w[:, :-1]
        gain = wy[:, :-1] ** 2 / np.maximum(left, 1) + (wy[:, -1:] - wy[:, :-1]) ** 2 / np.maximum(right, 1)
        gain[(left == 0) | (right == 0)] = -1
        at = gain.argmax(1)
        top = gain[np.arange(len(w)), at]
        better = top > best
        best[better], feature[better], cut[better] = top[better], i, at[better]
    return feature, cut


def _histograms(x: np.ndarray, w: np.ndarray, wy: np.ndarray, node: np.ndarray, nodes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for column in x:
        cell = node * BINS + column
        yield tuple(np.bincount(cell, v, nodes * BINS).reshape(nodes, BINS) for v in (w, wy))


def grow(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, ...]:
    """Nodes (input, last range on the left, left child, mean) of the full tree of weighted rows, level by level; -1 marks leaves."""
    x, wy, node, nodes, levels, end = np.ascontiguousarray(x.T), w * y, np.zeros(len(y), int), 1, [], 1
    while nodes:
        value = np.bincount(node, wy, nodes) / np.bincount(node, w, nodes)
        feature, cut = best_splits(_histograms(x, w, wy, node, nodes))
        split = feature >= 0
        rank = np.cumsum(split) - 1
        levels.append((feature, cut, np.where(split, end + 2 * rank, -1), value))
        keep = split[node]
        x, w, wy, node = x[:, keep], w[keep], wy[keep], node[keep]
        node = 2 * rank[node] + (x[feature[node], np.arange(len(node))] > cut[node])
        nodes = 2 * int(split.sum())
        end += nodes
    return tuple(np.concatenate(c) for c in zip(*levels))


def leaves(feature: np.ndarray, cut: np.ndarray, left: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The leaf that each row of x falls into."""
    node, live = np.zeros(len(x), int), np.arange(len(x))
    while True:
        live = live[left[node[live]] >= 0]
        if not len(live):
            return node
        at = node[live]
        node[live] = left[at] + (x[live, feature[at]] > cut[at])


class _Top:
    """The upper part of a tree, whose nodes had too many rows for one task."""

    def __init__(self):
        self.feature, self.cut, self.left, self.value = [-1], [0], [-1], [0.0]
        self.large, self.small = {0}, set()

    def split(self, node: int, feature: int, cut: int, value: float, weights: Sequence[float], limit: int) -> None:
        self.large.discard(node)
        self.value[node] = value
        if feature < 0:
            return
        self.feature[node], self.cut[node], self.left[node] = feature, cut, len(self.left)
        for weight in weights:
            (self.large if weight > limit else self.small).add(len(self.left))
            for column, empty in ((self.feature, -1), (self.cut, 0), (self.left, -1), (self.value, 0.0)):
                column.append(empty)

    def arrays(self) -> tuple[np.ndarray, ...]:
        return tuple(np.array(c) for c in (self.feature, self.cut, self.left, self.value))


def _drawn(batches: Iterable[pd.DataFrame], tops: list[_Top], width: int, seed: int, wanted: str):
    """Tree, node, rows, labels and weights of each slice's bootstrap in the wanted (large or small) nodes."""
    for batch in batches:
        for part, packed, label, copies in zip(batch["slice"], batch["x"], batch["label"], batch["copies"]):
            x, y = _matrix(packed, width), np.asarray(label)
            for tree, top in enumerate(tops):
                nodes = getattr(top, wanted)
                if not nodes:
                    continue
                w = np.random.default_rng([seed, tree, part]).poisson(copies)
                drawn = np.flatnonzero(w)
                at = leaves(*top.arrays()[:3], x[drawn])
                for node in nodes:
                    rows = drawn[at == node]
                    if len(rows):
                        yield tree, node, x[rows], y[rows], w[rows]


def grow_forest(rows: DataFrame, width: int, trees: int, seed: int, limit: int = ROWS_PER_SUBTREE) -> DataFrame:
    """One row of NODES per tree, from rows of x (packed ranges) and label; nodes of more than `limit` rows are split by all tasks together."""
    spark = rows.sparkSession
    store = fresh_dir(spark, "forest")
    equal = sinks.stage(spark, rows.groupBy("x", "label").agg(F.count("*").alias("copies")), store)[0]
    size = equal.agg(F.count("*").alias("n"), F.sum("copies").alias("rows")).first()
    slices = 1 + size["n"] // ROWS_PER_SLICE
    of_slice = F.sort_array(F.collect_list(F.struct("x", "label", "copies")))
    sliced = (equal.repartition(slices, F.pmod(F.xxhash64("x", "label"), F.lit(slices)).alias("slice"))
              .groupBy(F.pmod(F.xxhash64("x", "label"), F.lit(slices)).alias("slice")).agg(of_slice.alias("r"))
              .select("slice", "r.x", "r.label", "r.copies"))
    sliced = sinks.stage(spark, sliced, store)[0]
    tops = [_Top() for _ in range(trees)]
    if size["rows"] <= limit:
        for top in tops:
            top.large, top.small = set(), {0}

    def count(batches):
        sums = {}
        for tree, node, x, y, w in _drawn(batches, tops, width, seed, "large"):
            found = np.array(list(_histograms(x.T, w, w * y, np.zeros(len(y), int), 1)))
            sums[tree, node] = sums.get((tree, node), 0) + found
        yield pd.DataFrame([(*k, v.tobytes()) for k, v in sums.items()], columns=["tree", "node", "sums"])

    def choose(key, parts):
        sums = sum(np.frombuffer(v).reshape(width, 2, 1, BINS) for v in parts["sums"])
        feature, cut = (int(v[0]) for v in best_splits(sums))
        w, wy = sums[max(feature, 0), :, 0]
        sides = [w[:cut + 1].sum(), w[cut + 1:].sum()]
        return pd.DataFrame([(*key, feature, cut, wy.sum() / w.sum(), *sides)])

    while any(top.large for top in tops):
        parts = sliced.mapInPandas(count, "tree int, node int, sums binary").groupBy("tree", "node")
        for tree, node, feature, cut, value, *sides in parts.applyInPandas(
                choose, "tree int, node int, feature int, cut int, value double, n_left double, n_right double").collect():
            tops[tree].split(node, feature, cut, value, sides, limit)

    def deal(batches):
        for tree, node, x, y, w in _drawn(batches, tops, width, seed, "small"):
            yield pd.DataFrame([(tree, node, x.tobytes(), y.tobytes(), w.tobytes())], columns=["tree", "node", "x", "y", "w"])

    def finish(key, parts):
        y, w = (np.frombuffer(b"".join(parts[c]), t) for c, t in (("y", float), ("w", np.int64)))
        return pd.DataFrame([(*key, *grow(_matrix(parts["x"], width), y, w))])

    def join(key, parts):
        columns = [[c] for c in tops[key[0]].arrays()]
        end = len(columns[0][0])
        for node, *below in zip(parts["node"], parts["feature"], parts["bin"], parts["left"], parts["value"]):
            below[2] = np.where(below[2] > 0, below[2] + end - 1, -1)
            for column, nodes in zip(columns, below):
                column[0][node] = nodes[0]
                column.append(nodes[1:])
            end += len(below[0]) - 1
        return pd.DataFrame([(*key, *map(np.concatenate, columns))])

    dealt = sliced.mapInPandas(deal, "tree int, node int, x binary, y binary, w binary").repartition(trees, "tree", "node")
    below = dealt.groupBy("tree", "node").applyInPandas(finish, f"tree int, node int, {NODES}")
    whole = [(tree, *(c.tolist() for c in top.arrays())) for tree, top in enumerate(tops) if not top.small]
    grown = below.groupBy("tree").applyInPandas(join, f"tree int, {NODES}")
    return grown.unionByName(spark.createDataFrame(whole, f"tree int, {NODES}")) if whole else grown


def predict(rows: DataFrame, forest: DataFrame, width: int) -> DataFrame:
    """The forest's mean prediction for each distinct x of rows."""
    distinct = rows.select("x").distinct()
    blocks = 1 + distinct.count() // INPUTS_PER_BLOCK
    block = F.pmod(F.xxhash64("x"), F.lit(blocks)).alias("block")
    packed = distinct.groupBy(block).agg(F.sort_array(F.collect_list("x")).alias("x"))

    def score(batches):
        sums = {}
        for batch in batches:
            for block, packed, feature, cut, left, value in batch.itertuples(index=False):
                found = value[leaves(feature, cut, left, _matrix(packed, width))]
                total, trees = sums.get(block, (0, 0))
                sums[block] = total + found, trees + 1
        yield pd.DataFrame([(k, *v) for k, v in sums.items()], columns=["block", "total", "trees"])

    def mean(key, parts):
        return pd.DataFrame([(*key, parts["total"].sum() / parts["trees"].sum())])

    pairs = forest.crossJoin(packed).select("block", "x", "feature", "bin", "left", "value")
    means = pairs.mapInPandas(score, "block long, total array<double>, trees long").groupBy("block").applyInPandas(mean, "block long, prediction array<double>")
    return packed.join(means, "block").select(F.inline(F.arrays_zip("x", "prediction")))


class DeepForestRegressor(Estimator):
    """Least-squares forest of `label` over the vector `features`; every split considers all inputs."""

    @keyword_only
    def __init__(self, *, trees: int = 100, seed: int = 42):
        super().__init__()
        self.trees, self.seed = trees, seed

    def _fit(self, dataset: DataFrame) -> DeepForestModel:
        spark = dataset.sparkSession
        rows = dataset.select(vector_to_array("features").alias("inputs"), "label")
        cuts = find_cuts(rows, "inputs")
        forest = grow_forest(rows.select(pack_ranges(F.col("inputs"), cuts).alias("x"), "label"), len(cuts), self.trees, self.seed)
        path = f"{fresh_dir(spark, 'forest')}/trees"
        sinks.write_parquet(forest, path)
        return DeepForestModel(cuts, path)


class DeepForestModel(Model, MLWritable, MLReadable):
    """Cuts of the inputs, and the folder of the table of trees."""

    def __init__(self, cuts: list[list[float]] | None = None, path: str | None = None):
        super().__init__()
        self.cuts, self.path = cuts, path

    def forest(self) -> DataFrame:
        return SparkSession.active().read.parquet(self.path)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rows = dataset.withColumn("x", pack_ranges(vector_to_array("features"), self.cuts))
        return rows.join(predict(rows, self.forest(), len(self.cuts)), "x").drop("x")

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader()


class _ForestWriter(MLWriter):
    def __init__(self, model: DeepForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, extraMetadata={"cuts": self.model.cuts})
        sinks.write_parquet(self.model.forest(), f"{path}/trees")


class _ForestReader(MLReader):
    def load(self, path: str) -> DeepForestModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = DeepForestModel(metadata["cuts"], f"{path}/trees")
        model._resetUid(metadata["uid"])
        return model
