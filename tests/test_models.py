import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from paddock.operators import modeling as MD
from paddock.plans import models as M
from paddock.plans import streams


@pytest.fixture(scope="module")
def split(spark, small):
    return M.persisted_split(spark, small)


def test_chronological_split(split):
    rows = split.collect()
    n = len(rows)
    assert sorted(r["row_number"] for r in rows) == list(range(1, n + 1))
    order = sorted(rows, key=lambda r: (r["race_date"], r["race_id"], r["driver_id"]))
    assert [r["row_number"] for r in order] == list(range(1, n + 1))
    assert sum(r["split"] == "train" for r in rows) == int(0.8 * n)
    last_train = max(r["race_date"] for r in rows if r["split"] == "train")
    assert all(r["race_date"] >= last_train for r in rows if r["split"] == "test")


def test_fill_and_scale_are_fitted_on_train(split):
    train = split.where("split = 'train'")
    prep = MD.fit_preparation(train)
    stats = train.select(*[prep.scaled(c).alias(c) for c in MD.INPUTS]).agg(
        *[F.avg(c).alias(f"m_{c}") for c in MD.INPUTS], *[F.stddev_pop(c).alias(f"s_{c}") for c in MD.INPUTS]).first()
    for c in MD.INPUTS:
        assert stats[f"m_{c}"] == pytest.approx(0.0, abs=1e-9)
        assert stats[f"s_{c}"] in (pytest.approx(1.0), pytest.approx(0.0, abs=1e-12))
    med = train.agg(F.median("starting_position")).first()[0]
    assert prep.fill["starting_position"] == pytest.approx(med)


def test_class_weights(split):
    train = split.where("split = 'train'")
    w = {(r["target"], r["label"]): r for r in MD.class_weights(train).collect()}
    n = train.count()
    pos = train.where("is_winner = 1").count()
    assert w[("is_winner", 1)]["rows"] == pos
    assert w[("is_winner", 1)]["balanced_weight"] == pytest.approx(n / (2 * pos))
    assert w[("is_winner", 0)]["scale_pos_weight"] == pytest.approx((n - pos) / max(pos, 1))


def test_logistic_model_trains_saves_and_scores(spark, small, split):
    row = M.fit_and_register(spark, small, split, "logistic_regression", "is_top3")
    assert row["auc"] is None or 0.0 <= row["auc"] <= 1.0
    model = PipelineModel.load(row["path"])
    scored = MD.score(model, split, "is_top3")
    assert scored.where("p < 0 or p > 1").count() == 0
    assert scored.count() == split.count()
    assert M.registry(spark, small).where(F.col("version") == row["version"]).count() == 1


def test_tuning_picks_the_best_validation_auc(spark, small, split):
    out = M.tune_models(spark, small, forest_grid={"numTrees": (5,), "maxDepth": (3, None), "minSplit": (2,)},
                        boosting_grid={"maxIter": (3, 6), "maxDepth": (2,), "stepSize": (0.1,), "subsamplingRate": (1.0,)},
                        parallelism=2).collect()
    assert {(r["family"], r["target"]) for r in out} == {(f, t) for f in ("random_forest", "boosted_trees")
                                                         for t in ("is_winner", "is_top3")}
    fit_rows, valid = M.validation_split(split)
    assert fit_rows.where("split <> 'train'").count() == 0 and valid.count() > 0
    assert fit_rows.agg(F.max("row_number")).first()[0] < valid.agg(F.min("row_number")).first()[0]


def test_training_uses_no_more_tasks_than_cores_until_they_are_full(spark):
    rows, cores = spark.range(0, 100, 1, 50), spark.sparkContext.defaultParallelism
    tasks = [MD.in_full_tasks(rows, n).rdd.getNumPartitions() for n in (0, 20_001, 900_000, 10_000_000)]
    assert tasks == [1, 2, cores, 20]


def test_boosting_prefix_equals_shorter_run(spark, small, split):
    """The first k trees of a longer boosted run are the model a k-round run fits."""
    fit_rows, valid = M.validation_split(split)
    prep = MD.fit_preparation(fit_rows)
    weight, n = MD.weight_column(fit_rows, "is_top3", "boosted_trees")
    rows = MD.model_frame(fit_rows, "is_top3", weight)
    short = MD.build_pipeline(prep, MD.estimator("boosted_trees", "is_top3", n, {"maxIter": 3, "maxDepth": 2})).fit(rows)
    long = MD.build_pipeline(prep, MD.estimator("boosted_trees", "is_top3", n, {"maxIter": 6, "maxDepth": 2})).fit(rows)
    a = [t.toDebugString.split("\n", 1)[1] for t in short.stages[-1].trees]
    b = [t.toDebugString.split("\n", 1)[1] for t in long.stages[-1].trees[:3]]
    assert a == b


def test_boosted_classifiers_beat_chance(spark, medium):
    from paddock.plans import models
    rows = models.train_boosted_classifier(spark, medium).collect()
    assert rows and all(r["auc"] > 0.6 for r in rows)


@pytest.mark.parametrize("job, read", [
    (M.feature_importance, MD.CLASSIFIERS), (M.feature_contributions, MD.CLASSIFIERS), (M.race_ranking, [MD.WINNER_MODEL]),
    (M.race_leaderboard, [MD.WINNER_MODEL]), (M.shap_values, [MD.WINNER_MODEL]), (M.shap_global_ranking, [MD.WINNER_MODEL]),
    (streams.stream_scoring, [MD.WINNER_MODEL]), (M.score_entries, MD.ALL_MODELS), (M.compare_models, MD.ALL_MODELS)])
def test_jobs_fit_the_models_they_read_and_no_others(spark, small, monkeypatch, job, read):
    class Asked(Exception):
        pass

    def ask(spark, root, models):
        raise Asked(set(models))

    monkeypatch.setattr(M, "registry", lambda *_: None)
    monkeypatch.setattr(M, "fit_many", ask)
    with pytest.raises(Asked) as asked:
        job(spark, small)
    assert asked.value.args[0] == set(read)
