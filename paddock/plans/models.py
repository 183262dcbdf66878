"""Training, registry, evaluation and scoring jobs.

The model rows (features, targets, split) are written once as a table and
every fit reads that table, so all models see the same split and a lost
executor never recomputes the feature windows.  Each fitted pipeline (its
fill values and scaling included) is saved below the shared folder and a
row is appended to the registry table; scoring loads the newest version per
(family, target).
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.numeric import confidence_tier
from paddock.operators import evaluation as E
from paddock.operators import explain as XP
from paddock.operators import features as FT
from paddock.operators import modeling as MD
from paddock.operators.analytics import full_name
from paddock.operators.oversampling import oversample
from paddock.operators.statistics import distribution_shift
from paddock.session import store_tag, work_dir
from paddock.sources import sinks
from paddock.sources.tables import Tables

KEY = ["race_id", "driver_id"]
REGISTRY_SCHEMA = ("family string, target string, version string, path string, test_rows bigint, "
                   "accuracy double, precision double, recall double, f1 double, auc double, "
                   "mae double, rmse double, r2 double, params string")


def _model_dir(spark: SparkSession, root: str, *parts: str) -> str:
    return work_dir(spark, "models", store_tag(spark, root), *parts)


def persisted_split(spark: SparkSession, root: str) -> DataFrame:
    """Training rows of every entrant (all years) with the chronological split.

    The rows are written once per store (cutting the feature-window lineage),
    the split is numbered from that table and written too; every fit reads it.
    """
    path = _model_dir(spark, root, "split")
    if not sinks.table_exists(spark, path):
        t = Tables(spark, root)
        rows_path = _model_dir(spark, root, "rows")
        sinks.write_parquet(FT.training_rows(FT.feature_frame(t.results, t.races, t.drivers, t.qualifying,
                                                              t.weather)), rows_path)
        sinks.write_parquet(MD.chronological_split(spark.read.parquet(rows_path)), path)
    return spark.read.parquet(path)


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    return persisted_split(spark, root).select("race_id", "driver_id", "row_number", "split")


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each feature's values in the test rows, the latest, have moved from those in the train rows."""
    rows = persisted_split(spark, root).withColumn("in_train", F.col("split") == "train")
    moved = distribution_shift(rows, FT.FEATURES, "in_train")
    return moved.select("feature", F.col("values_a").alias("train_values"), F.col("values_b").alias("test_values"),
                        F.col("null_share_a").alias("train_null_share"), F.col("null_share_b").alias("test_null_share"), "ks")


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Model inputs in long form, gaps filled with exact train medians (0 when all NULL)."""
    rows = persisted_split(spark, root)
    prep = MD.fit_preparation(rows.where(F.col("split") == "train"))
    return MD.long_form(rows, KEY, {c: prep.filled(c) for c in MD.INPUTS})


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Filled inputs standardised with the train mean and population deviation (1 when 0)."""
    rows = persisted_split(spark, root)
    prep = MD.fit_preparation(rows.where(F.col("split") == "train"))
    return MD.long_form(rows, KEY, {c: prep.scaled(c) for c in MD.INPUTS}, value="scaled")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    rows = persisted_split(spark, root)
    return MD.class_weights(rows.where(F.col("split") == "train"))


def smote_oversample(spark: SparkSession, root: str) -> DataFrame:
    """Scaled train rows, balanced for each classification target by new rows between neighbours of the rarer label."""
    train = persisted_split(spark, root).where(F.col("split") == "train")
    prep = MD.fit_preparation(train)
    inputs = F.array(*[prep.scaled(c) for c in sorted(MD.INPUTS)]).alias("inputs")
    rows = sinks.stage(spark, train.select(*KEY, *MD.CLASS_TARGETS, inputs), _model_dir(spark, root, "balanced"))[0]
    balanced = [oversample(rows.select(*KEY, F.col(t).cast("int").alias("label"), "inputs"), KEY, "label").select(F.lit(t).alias("target"), "*")
                for t in MD.CLASS_TARGETS]
    return balanced[0].unionByName(balanced[1])


def _version() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")


def fit_and_register(spark: SparkSession, root: str, split: DataFrame, family: str, target: str,
                     params: dict | None = None, prep: MD.Preparation | None = None, store: str | None = None) -> dict:
    """Fit one (family, target) on the train rows, evaluate on the test rows, save and register it.

    `prep` is the preparation fitted on the same train rows, where several fits share it.
    A job with a registry of its own names its folder in `store`.
    """
    store = store or _model_dir(spark, root)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    prep = prep or MD.fit_preparation(train)
    if target == MD.REGRESSION_TARGET:
        est = MD.estimator(family, target, 0.0, params)
        fit_rows = MD.in_full_tasks(MD.model_frame(train, target), train.count())
    else:
        weight, n = MD.weight_column(train, target, family)
        est = MD.estimator(family, target, n, params)
        fit_rows = MD.in_full_tasks(MD.model_frame(train, target, weight), n)
    model = MD.build_pipeline(prep, est).fit(fit_rows)
    scored = MD.score(model, MD.model_frame(test, target), target)
    if target == MD.REGRESSION_TARGET:
        metrics = MD.regressor_metrics(scored)
    else:
        metrics = MD.classifier_metrics(scored, target)
        metrics["auc"] = E.auc_value(scored.select(F.col(target).alias("y"), "p"), "y", "p")
    version = _version()
    path = f"{store}/store/{family}/{target}/{version}"
    model.write().overwrite().save(path)
    row = {"family": family, "target": target, "version": version, "path": path, "params": json.dumps(params or {})}
    for k in ("test_rows", "accuracy", "precision", "recall", "f1", "auc", "mae", "rmse", "r2"):
        row[k] = metrics.get(k)
    # one small table per registered version, so concurrent fits never share an output folder
    reg = spark.createDataFrame([row], REGISTRY_SCHEMA).coalesce(1)
    sinks.write_parquet(reg, f"{store}/registry/{family}-{target}-{version}")
    return row


def registry(spark: SparkSession, root: str) -> DataFrame | None:
    """All registered model versions (one row each), or None before the first fit."""
    path = _model_dir(spark, root, "registry")
    if not sinks.path_exists(spark, path):
        return None
    return spark.read.schema(REGISTRY_SCHEMA).parquet(f"{path}/*")


def latest_models(spark: SparkSession, root: str, ensure: bool = True,
                  needed: Sequence[tuple[str, str]] = MD.ALL_MODELS) -> dict[tuple[str, str], dict]:
    """Newest registered version of each needed (family, target); trains the missing ones when ``ensure``."""
    reg = registry(spark, root)
    found = {}
    if reg is not None:
        latest = reg.groupBy("family", "target").agg(F.max_by(F.struct(*reg.columns), "version").alias("r"))
        found = {(r["r"]["family"], r["r"]["target"]): r["r"].asDict() for r in latest.collect() if (r["r"]["family"], r["r"]["target"]) in needed}
    missing = [m for m in needed if m not in found]
    if ensure and missing:
        for r in fit_many(spark, root, missing):
            found[(r["family"], r["target"])] = r
    return found


def _load(entry: dict) -> PipelineModel:
    return PipelineModel.load(entry["path"])


def fit_many(spark: SparkSession, root: str, models, params: dict | None = None, parallelism: int = 8) -> list[dict]:
    """Fit several (family, target) pairs concurrently on the persisted split.

    Each fit is a sequence of Spark jobs; running them from a few driver
    threads lets the scheduler overlap them, as MLlib's tuning ``parallelism`` does.
    """
    split = persisted_split(spark, root)
    prep = MD.fit_preparation(split.where(F.col("split") == "train"))
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(models)))) as pool:
        futures = [pool.submit(fit_and_register, spark, root, split, f, t, params, prep) for f, t in models]
        return [f.result() for f in futures]


def train_all_models(spark: SparkSession, root: str) -> DataFrame:
    """Train, evaluate, save and register the eight models on one persisted split."""
    rows = []
    for r in fit_many(spark, root, MD.ALL_MODELS):
        family, target = r["family"], r["target"]
        metric = ("rmse", r["rmse"]) if target == MD.REGRESSION_TARGET else ("auc", r["auc"])
        rows.append((family, target, r["test_rows"], metric[0], metric[1]))
    return spark.createDataFrame(rows, "family string, target string, test_rows bigint, metric_name string, "
                                       "metric_value double")


def _family_job(spark: SparkSession, root: str, family: str, regression: bool) -> DataFrame:
    targets = [MD.REGRESSION_TARGET] if regression else list(MD.CLASS_TARGETS)
    rows = fit_many(spark, root, [(family, t) for t in targets])
    if regression:
        return spark.createDataFrame([(r["target"], r["mae"], r["rmse"], r["r2"]) for r in rows],
                                     "target string, mae double, rmse double, r2 double")
    return spark.createDataFrame(
        [(r["target"], r["accuracy"], r["precision"], r["recall"], r["f1"], r["auc"]) for r in rows],
        "target string, accuracy double, precision double, recall double, f1 double, auc double")


def train_logistic(spark: SparkSession, root: str) -> DataFrame:
    return _family_job(spark, root, "logistic_regression", False)


def train_forest_classifier(spark: SparkSession, root: str) -> DataFrame:
    return _family_job(spark, root, "random_forest", False)


def train_boosted_classifier(spark: SparkSession, root: str) -> DataFrame:
    return _family_job(spark, root, "boosted_trees", False)


def train_linear(spark: SparkSession, root: str) -> DataFrame:
    return _family_job(spark, root, "linear_regression", True)


def train_forest_regressor(spark: SparkSession, root: str) -> DataFrame:
    return _family_job(spark, root, "random_forest", True)


def importances(model: PipelineModel) -> list[float]:
    """Tree importances (normalised) or absolute coefficients of the fitted estimator."""
    est = model.stages[-1]
    if hasattr(est, "featureImportances"):
        return [float(v) for v in est.featureImportances.toArray()]
    return [abs(float(v)) for v in est.coefficients.toArray()]


def feature_importance(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top k inputs of each registered classifier by importance; ties by feature name."""
    models = latest_models(spark, root, needed=MD.CLASSIFIERS)
    rows = []
    for (family, target), entry in sorted(models.items()):
        imp = importances(_load(entry))
        ranked = sorted(zip(MD.INPUTS, imp), key=lambda x: (-x[1], x[0]))[:k]
        rows += [(family, target, i + 1, f, v) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "family string, target string, rank int, feature string, importance double")


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """All registered runs; best classifier per target by F1, best regressor by RMSE."""
    latest_models(spark, root)
    reg = registry(spark, root)
    is_reg = F.col("target") == MD.REGRESSION_TARGET

    def cls(c):
        return F.when(~is_reg, F.coalesce(F.col(c), F.lit(0.0)))

    rows = reg.select("family", "target", "version", cls("accuracy").alias("accuracy"), cls("precision").alias("precision"),
                      cls("recall").alias("recall"), cls("f1").alias("f1"), F.when(~is_reg, F.col("auc")).alias("auc"),
                      F.when(is_reg, F.col("mae")).alias("mae"), F.when(is_reg, F.col("rmse")).alias("rmse"),
                      F.when(is_reg, F.col("r2")).alias("r2"))
    w = Window.partitionBy("target").orderBy(
        F.when(is_reg, F.col("rmse")).otherwise(-F.col("f1")).asc_nulls_last(), F.desc("version"), "family")
    return rows.withColumn("is_best", F.row_number().over(w) == 1)


def scoring_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every entrant with a feature row, with the model inputs.

    These are the model rows written once per store, so scoring never
    recomputes the feature windows.
    """
    return persisted_split(spark, root).drop("row_number", "split")


def score_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every entrant scored by every registered model (class and probability, or points)."""
    rows = scoring_rows(spark, root)
    parts = []
    for (family, target), entry in sorted(latest_models(spark, root).items()):
        s = MD.score(_load(entry), rows, target)
        if target == MD.REGRESSION_TARGET:
            part = s.select(*KEY, F.lit(family).alias("family"), F.lit(target).alias("target"),
                            F.lit(None).cast("int").alias("prediction"), F.lit(None).cast("double").alias("probability"),
                            F.col("yhat").alias("predicted_points"))
        else:
            part = s.select(*KEY, F.lit(family).alias("family"), F.lit(target).alias("target"),
                            F.when(F.col("p") >= 0.5, 1).otherwise(0).alias("prediction"),
                            F.round(F.col("p"), 4).alias("probability"),
                            F.lit(None).cast("double").alias("predicted_points"))
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_contributions(spark: SparkSession, root: str) -> DataFrame:
    """Per classifier prediction, each input's importance times its scaled value (6 places)."""
    rows = scoring_rows(spark, root)
    parts = []
    for (family, target), entry in sorted(latest_models(spark, root, needed=MD.CLASSIFIERS).items()):
        model = _load(entry)
        imp = importances(model)
        scaled = model.stages[0].transform(rows)
        parts.append(scaled.select(*KEY, F.lit(family).alias("family"), F.lit(target).alias("target"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.round(F.lit(v) * F.col(f"_s_{c}"), 6).alias("contribution"))
            for c, v in zip(MD.INPUTS, imp)]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def win_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded win probability of each entrant from the registered boosted winner model."""
    entry = latest_models(spark, root, needed=[MD.WINNER_MODEL])[MD.WINNER_MODEL]
    return MD.score(_load(entry), scoring_rows(spark, root), "is_winner").select(*KEY, "p")


def rank_entrants(probs: DataFrame) -> DataFrame:
    """Rank entrants within each race by rounded win probability, ties by driver_id."""
    w = Window.partitionBy("race_id").orderBy(F.desc("win_probability"), "driver_id")
    return (probs.withColumn("win_probability", F.round(F.col("p"), 4))
            .withColumn("rank", F.row_number().over(w).cast("int")))


def race_ranking(spark: SparkSession, root: str) -> DataFrame:
    return rank_entrants(win_probabilities(spark, root)).select(*KEY, "win_probability", "rank")


def race_leaderboard(spark: SparkSession, root: str, podium: int = 3) -> DataFrame:
    """Top three entrants of each race by win probability, with names and confidence tiers."""
    t = Tables(spark, root)
    ranked = rank_entrants(win_probabilities(spark, root)).where(F.col("rank") <= podium)
    names = t.drivers.select("driver_id", full_name(F.col("forename"), F.col("surname")).alias("name"))
    return (ranked.join(names, "driver_id", "left")
            .select("race_id", F.col("rank").alias("position"), "driver_id",
                    F.coalesce("name", F.lit("Unknown")).alias("driver_name"), "win_probability",
                    confidence_tier(F.col("p")).alias("confidence")))


LOG_ODDS_SCALE = 2.0  # boosted-tree probability is sigmoid(2 * raw margin): log-odds = 2 * margin


def _boosted_winner(spark: SparkSession, root: str) -> tuple[PipelineModel, str]:
    entry = latest_models(spark, root, needed=[MD.WINNER_MODEL])[MD.WINNER_MODEL]
    model = _load(entry)
    est = model.stages[-1]
    return model, f"{entry['path']}/stages/{len(model.stages) - 1}_{est.uid}"


def shap_values(spark: SparkSession, root: str) -> DataFrame:
    """Exact Shapley values of every input for every entrant, explaining the boosted winner model's log-odds."""
    model, est_path = _boosted_winner(spark, root)
    trees = XP.read_trees(spark, est_path, model.stages[-1].treeWeights)
    rows = scoring_rows(spark, root)
    prepared = PipelineModel(stages=model.stages[:-1]).transform(rows)
    vec = prepared.select(*KEY, vector_to_array(F.col("features")).alias("x"))
    return XP.shapley_rows(vec, trees, KEY, "x", MD.INPUTS, scale=LOG_ODDS_SCALE)


def shap_global_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute Shapley value per input over all entrants."""
    return XP.global_ranking(shap_values(spark, root))


def log_odds(spark: SparkSession, root: str) -> DataFrame:
    """The boosted winner model's log-odds per entrant (what ``shap_values`` adds up to)."""
    model, _ = _boosted_winner(spark, root)
    out = model.transform(scoring_rows(spark, root))
    return out.select(*KEY, (F.lit(LOG_ODDS_SCALE) * MD.margin(out)).alias("log_odds"))


# Configured search grids: forest trees, depth (None = unlimited), minimum rows to split;
# boosting rounds, depth, learning rate, row subsample.
FOREST_GRID = {"numTrees": (100, 200), "maxDepth": (10, 20, None), "minSplit": (2, 5)}
BOOSTING_GRID = {"maxIter": (100, 200), "maxDepth": (3, 6, 9), "stepSize": (0.01, 0.1), "subsamplingRate": (0.8, 1.0)}
VALIDATION_SHARE = 0.1


def validation_split(split: DataFrame, share: float = VALIDATION_SHARE) -> tuple[DataFrame, DataFrame]:
    """The train rows cut in time: the last ``share`` of them (by split order) validate, the rest fit."""
    train = split.where(F.col("split") == "train")
    n = train.agg(F.count(F.lit(1))).scalar()
    cut = F.floor(n * F.lit(1 - share))
    return train.where(F.col("row_number") <= cut), train.where(F.col("row_number") > cut)


def _forest_params(g: dict) -> dict:
    return {"numTrees": g["numTrees"], "maxDepth": 30 if g["maxDepth"] is None else g["maxDepth"],
            "minInstancesPerNode": -(-g["minSplit"] // 2)}


def _grid(grid: dict) -> list[dict]:
    keys = list(grid)
    out = [{}]
    for k in keys:
        out = [dict(o, **{k: v}) for o in out for v in grid[k]]
    return out


def _validation_auc(scored: DataFrame, target: str) -> float | None:
    return E.auc_value(scored.select(F.col(target).alias("y"), "p"), "y", "p")


def _prefix_aucs(spark: SparkSession, model: PipelineModel, path: str, valid: DataFrame, target: str,
                 rounds: list[int]) -> dict[int, float | None]:
    """AUC of the boosted model truncated to each round count (its first k trees)."""
    est = model.stages[-1]
    trees = XP.read_trees(spark, f"{path}/stages/{len(model.stages) - 1}_{est.uid}", est.treeWeights)
    prepared = PipelineModel(stages=model.stages[:-1]).transform(valid)
    x = prepared.select(F.col(target).alias("y"), vector_to_array("features").alias("x"))
    bc = spark.sparkContext.broadcast(trees)

    def margins(batches):
        import numpy as np
        import pandas as pd
        ts = bc.value
        for pdf in batches:
            xs = np.vstack(pdf["x"].to_numpy()) if len(pdf) else np.zeros((0, 1))
            out = {"y": pdf["y"].to_numpy()}
            acc = np.zeros(len(pdf))
            done = 0
            for k in sorted(rounds):
                for t in ts[done:k]:
                    acc = acc + t.weight * t.predict(xs)
                done = k
                out[f"m{k}"] = acc.copy()
            yield pd.DataFrame(out)

    schema = "y int, " + ", ".join(f"m{k} double" for k in sorted(rounds))
    scored = x.mapInPandas(margins, schema)
    return {k: E.auc_value(scored.select("y", F.col(f"m{k}").alias("p")), "y", "p") for k in rounds}


def tune_models(spark: SparkSession, root: str, forest_grid: dict | None = None, boosting_grid: dict | None = None,
                parallelism: int = 8) -> DataFrame:
    """Pick forest and boosting settings per classification target on a chronological validation slice.

    Test rows are never read.  Boosted models are fitted once per (depth, rate,
    subsample) at the largest round count; smaller round counts are scored on
    the first trees of that model, which is the model a shorter run fits.
    """
    forest_grid = forest_grid or FOREST_GRID
    boosting_grid = boosting_grid or BOOSTING_GRID
    split = persisted_split(spark, root)
    fit_rows, valid = validation_split(split)
    prep = MD.fit_preparation(fit_rows)
    tune_dir = _model_dir(spark, root, "tuning", _version())
    rounds = sorted(boosting_grid["maxIter"])
    jobs = []
    for target in MD.CLASS_TARGETS:
        for g in _grid(forest_grid):
            jobs.append(("random_forest", target, g, _forest_params(g)))
        other = {k: v for k, v in boosting_grid.items() if k != "maxIter"}
        for g in _grid(other):
            jobs.append(("boosted_trees", target, g, dict(g, maxIter=rounds[-1])))

    def run(job):
        family, target, g, params = job
        weight, n = MD.weight_column(fit_rows, target, family)
        model = MD.build_pipeline(prep, MD.estimator(family, target, n, params)).fit(
            MD.in_full_tasks(MD.model_frame(fit_rows, target, weight), n))
        if family == "random_forest":
            return [(family, target, g, _validation_auc(MD.score(model, valid, target), target))]
        path = f"{tune_dir}/{target}-{'-'.join(str(v) for v in g.values())}"
        model.write().overwrite().save(path)
        aucs = _prefix_aucs(spark, model, path, valid, target, rounds)
        return [(family, target, dict(g, maxIter=k), aucs[k]) for k in rounds]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = [r for rs in pool.map(run, jobs) for r in rs]
    best = {}
    for family, target, g, auc in results:
        key = (family, target)
        score = -1.0 if auc is None else auc
        if key not in best or score > best[key][1]:
            best[key] = (g, score, auc)
    rows = [(f, t, json.dumps(g, sort_keys=True), auc) for (f, t), (g, _, auc) in sorted(best.items())]
    return spark.createDataFrame(rows, "family string, target string, params string, validation_auc double")
