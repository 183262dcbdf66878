"""The regression forest without a depth limit."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from paddock.operators import forest
from paddock.plans import models


@pytest.fixture(scope="module")
def rows(spark):
    """Labels that depend on both inputs together, some rows repeated."""
    numbers = spark.range(600).select((F.col("id") % 20).cast("double").alias("a"), (F.col("id") % 29).cast("double").alias("b"))
    return numbers.select(F.array("a", "b").alias("inputs"), F.pmod(F.col("a") * F.col("b"), F.lit(7)).alias("label")).cache()


def test_full_tree_parts_all_distinct_rows():
    x = np.array([[a, b] for a in range(9) for b in range(30)], np.uint8)
    y = np.random.default_rng(1).permutation(len(x)).astype(float)
    feature, cut, left, value = forest.grow(x, y, np.ones(len(x), int))
    assert (value[forest.leaves(feature, cut, left, x)] == y).all() and len(value) == 2 * len(x) - 1


def test_forest_does_not_depend_on_how_many_rows_a_task_takes(spark, rows):
    cuts = forest.find_cuts(rows, "inputs")
    packed = rows.select(forest.pack_ranges(F.col("inputs"), cuts).alias("x"), "label")
    found = []
    for limit in (10_000, 60):
        trees = forest.grow_forest(packed, 2, trees=3, seed=5, limit=limit)
        assert trees.count() == 3
        found.append({r.x: r.prediction for r in forest.predict(packed, trees, 2).collect()})
    assert found[0].keys() == found[1].keys() and len(found[0]) == packed.select("x").distinct().count()
    assert all(found[1][x] == pytest.approx(p) for x, p in found[0].items())


def test_saved_forest_predicts_the_same(spark, rows, tmp_path):
    data = rows.select(array_to_vector("inputs").alias("features"), "label")
    model = PipelineModel([forest.DeepForestRegressor(trees=5).fit(data)])
    model.save(f"{tmp_path}/model")
    scored, again = (sorted((r.features.toArray().tolist(), r.prediction) for r in m.transform(data).collect())
                     for m in (model, PipelineModel.load(f"{tmp_path}/model")))
    assert scored == again and len(scored) == 600


def test_points_forest_beats_the_mean(spark, medium):
    row = models.train_forest_regressor(spark, medium).first()
    split = models.persisted_split(spark, medium).where("points IS NOT NULL")
    mean = split.where("split = 'train'").agg(F.avg("points")).first()[0]
    assert row.r2 > 0 and row.mae < split.where("split = 'test'").agg(F.avg(F.abs(F.col("points") - mean))).first()[0]
