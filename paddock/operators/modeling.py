"""Model preparation: chronological split, train-only fill and scaling, class weights, pipelines.

Fill values (exact train medians) and scaling (train mean and population
deviation) are fitted with one aggregation each; only those 3 x 26 numbers
reach the driver.  They are baked into a ``SQLTransformer`` at the head of
the model's ``Pipeline``, so a saved model carries its own preparation and
scoring needs nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.evaluation import running_totals
from paddock.operators.features import FEATURES
from paddock.operators.forest import DeepForestRegressor
from paddock.operators.quantiles import exact_medians

INPUTS = tuple([f for f in FEATURES if f != "overall_strength_index"] + ["starting_position"])
CLASS_TARGETS = ("is_winner", "is_top3")
REGRESSION_TARGET = "points"
TRAIN_SHARE = 0.8
SEED = 42
FOREST_LEAF_ROWS = 3  # two leaves of three rows: no node of fewer than five is ever split

CLASSIFIER_FAMILIES = ("logistic_regression", "random_forest", "boosted_trees")
REGRESSOR_FAMILIES = ("linear_regression", "random_forest")
CLASSIFIERS = tuple((f, t) for t in CLASS_TARGETS for f in CLASSIFIER_FAMILIES)
ALL_MODELS = CLASSIFIERS + tuple((f, REGRESSION_TARGET) for f in REGRESSOR_FAMILIES)
WINNER_MODEL = ("boosted_trees", "is_winner")

SPLIT_ORDER = ("race_date", "race_id", "driver_id")


def chronological_split(rows: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Number rows 1..n by (race_date, race_id, driver_id); the first floor(share * n) are 'train'.

    Numbering is two-level: running row counts over races (bucketed running
    totals, no global window), then ``row_number`` within each race.
    """
    per_race = rows.groupBy("race_date", "race_id").agg(F.count(F.lit(1)).alias("_n"))
    offsets = running_totals(per_race, ["race_date", "race_id"], ["_n"], descending=False) \
        .select("race_id", (F.col("cum__n") - F.col("_n")).alias("_before"))
    n = rows.agg(F.count(F.lit(1))).scalar()
    w = Window.partitionBy("race_id").orderBy("driver_id")
    numbered = rows.join(offsets, "race_id").withColumn(
        "row_number", (F.col("_before") + F.row_number().over(w)).cast("long"))
    cut = F.floor(n * F.lit(train_share))
    return numbered.drop("_before").withColumn("split", F.when(F.col("row_number") <= cut, "train").otherwise("test"))


@dataclass
class Preparation:
    """Fitted fill values and scaling of the model inputs."""
    fill: dict[str, float]
    mean: dict[str, float]
    std: dict[str, float]

    def filled(self, c: str) -> Column:
        return F.coalesce(F.col(c).cast("double"), F.lit(self.fill[c]))

    def scaled(self, c: str) -> Column:
        return (self.filled(c) - F.lit(self.mean[c])) / F.lit(self.std[c])

    def sql(self, inputs: Sequence[str] = INPUTS, prefix: str = "_s_") -> str:
        exprs = ", ".join(
            f"(coalesce(CAST({c} AS DOUBLE), CAST({self.fill[c]!r} AS DOUBLE)) - CAST({self.mean[c]!r} AS DOUBLE))"
            f" / CAST({self.std[c]!r} AS DOUBLE) AS {prefix}{c}" for c in inputs)
        return f"SELECT *, {exprs} FROM __THIS__"


def fit_preparation(train: DataFrame, inputs: Sequence[str] = INPUTS) -> Preparation:
    """Exact train medians (0 for an all-NULL input), then mean and population deviation of the filled values."""
    med = exact_medians(train, inputs)
    fill = {c: float(med[c]) if med[c] is not None else 0.0 for c in inputs}
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(fill[c])) for c in inputs]
    stats = train.agg(*[F.avg(x).alias(f"m_{c}") for x, c in zip(filled, inputs)],
                      *[F.stddev_pop(x).alias(f"s_{c}") for x, c in zip(filled, inputs)]).first().asDict()
    mean = {c: float(stats[f"m_{c}"] or 0.0) for c in inputs}
    std = {c: float(stats[f"s_{c}"]) if stats[f"s_{c}"] else 1.0 for c in inputs}
    return Preparation(fill, mean, std)


def long_form(df: DataFrame, keys: Sequence[str], cols: dict[str, Column], name: str = "feature",
              value: str = "value") -> DataFrame:
    """One row per (keys, column) with the column's value."""
    return df.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(n).alias(name), c.cast("double").alias(value)) for n, c in cols.items()])))


def class_weights(train: DataFrame, targets: Sequence[str] = CLASS_TARGETS) -> DataFrame:
    """Per (target, label): rows, balanced weight n / (2 * rows), and negatives / max(positives, 1)."""
    parts = []
    for t in targets:
        c = train.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col(t) == 0, 1)).alias("neg"),
                      F.count(F.when(F.col(t) == 1, 1)).alias("pos"))
        parts.append(c.select(F.inline(F.array(
            F.struct(F.lit(t).alias("target"), F.lit(0).alias("label"), F.col("neg").alias("rows"),
                     F.col("n"), F.col("neg"), F.col("pos")),
            F.struct(F.lit(t).alias("target"), F.lit(1).alias("label"), F.col("pos").alias("rows"),
                     F.col("n"), F.col("neg"), F.col("pos"))))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("target", "label", F.col("rows").cast("long").alias("rows"),
                      F.when(F.col("rows") > 0, F.col("n") / (2 * F.col("rows"))).alias("balanced_weight"),
                      (F.col("neg") / F.greatest(F.col("pos"), F.lit(1))).cast("double").alias("scale_pos_weight"))


def weight_column(train: DataFrame, target: str, family: str) -> tuple[Column, float]:
    """Row weight for a classifier: balanced weights, or the positive weight for boosting."""
    c = train.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col(target) == 1, 1)).alias("pos")).first()
    n, pos = c["n"], c["pos"]
    neg = n - pos
    if family == "boosted_trees":
        spw = neg / max(pos, 1)
        return F.when(F.col(target) == 1, F.lit(float(spw))).otherwise(F.lit(1.0)), float(n)
    w1 = n / (2 * pos) if pos else 1.0
    w0 = n / (2 * neg) if neg else 1.0
    return F.when(F.col(target) == 1, F.lit(float(w1))).otherwise(F.lit(float(w0))), float(n)


def estimator(family: str, target: str, n_train: float, params: dict | None = None):
    """The MLlib estimator of a (family, target) with the configured settings."""
    p = params or {}
    if target == REGRESSION_TARGET:
        if family == "linear_regression":
            return LinearRegression(featuresCol="features", labelCol="label", regParam=0.0, elasticNetParam=0.0,
                                    standardization=False)
        return DeepForestRegressor(trees=p.get("numTrees", 100), seed=SEED)
    if family == "logistic_regression":
        # L2 of strength 1 on a weighted sum of losses: regParam = 1 / total weight (= n when balanced)
        return LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                                  regParam=1.0 / max(n_train, 1.0), elasticNetParam=0.0, maxIter=1000,
                                  standardization=False)
    if family == "random_forest":
        return RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                                      numTrees=p.get("numTrees", 100), maxDepth=p.get("maxDepth", 10),
                                      minInstancesPerNode=p.get("minInstancesPerNode", FOREST_LEAF_ROWS), seed=SEED,
                                      cacheNodeIds=True, maxMemoryInMB=512)
    if family == "boosted_trees":
        return GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                             maxIter=p.get("maxIter", 100), maxDepth=p.get("maxDepth", 6),
                             minInstancesPerNode=p.get("minInstancesPerNode", 10), stepSize=p.get("stepSize", 0.1), subsamplingRate=p.get("subsamplingRate", 0.8),
                             lossType="logistic", seed=SEED)
    raise ValueError(f"unknown model family {family}")


def build_pipeline(prep: Preparation, est, inputs: Sequence[str] = INPUTS) -> Pipeline:
    return Pipeline(stages=[
        SQLTransformer(statement=prep.sql(inputs)),
        VectorAssembler(inputCols=[f"_s_{c}" for c in inputs], outputCol="features", handleInvalid="keep"),
        est,
    ])


ROWS_PER_TASK = 20_000
MOST_ROWS_PER_TASK = 500_000


def in_full_tasks(rows: DataFrame, n: float) -> DataFrame:
    """Rows (n of them) in no more partitions than they fill, nor than there are cores, unless a task would get too many rows.

    Trees are grown by a job per level, and each job pays for every task, which also adds a histogram of every node.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(1, min(-(-int(n) // ROWS_PER_TASK), cores), -(-int(n) // MOST_ROWS_PER_TASK)))


def model_frame(rows: DataFrame, target: str, weight: Column | None = None) -> DataFrame:
    """Rows with ``label`` (and ``weight``) for fitting; regression drops NULL labels."""
    out = rows.withColumn("label", F.col(target).cast("double"))
    if target == REGRESSION_TARGET:
        out = out.where(F.col("label").isNotNull())
    if weight is not None:
        out = out.withColumn("weight", weight)
    return out


def positive_probability(pred: DataFrame) -> Column:
    return vector_to_array(F.col("probability"))[1]


def margin(pred: DataFrame) -> Column:
    return vector_to_array(F.col("rawPrediction"))[1]


def score(model: PipelineModel, rows: DataFrame, target: str) -> DataFrame:
    """Apply a fitted pipeline: ``p`` (class 1 probability) for classifiers, ``yhat`` for the regressor."""
    out = model.transform(rows)
    if target == REGRESSION_TARGET:
        return out.withColumn("yhat", F.col("prediction").cast("double"))
    if "probability" in out.columns:
        return out.withColumn("p", positive_probability(out))
    return out.withColumn("p", F.lit(0.5))


def classifier_metrics(scored: DataFrame, target: str) -> dict:
    """Accuracy, precision, recall, F1 (0 on a zero denominator) with class 1 when p >= 0.5."""
    y = F.col(target).cast("int")
    yhat = F.when(F.col("p") >= 0.5, 1).otherwise(0)
    c = scored.agg(F.count(F.lit(1)).alias("n"),
                   F.count(F.when((y == 1) & (yhat == 1), 1)).alias("tp"),
                   F.count(F.when((y == 0) & (yhat == 1), 1)).alias("fp"),
                   F.count(F.when((y == 1) & (yhat == 0), 1)).alias("fn"),
                   F.count(F.when((y == 0) & (yhat == 0), 1)).alias("tn")).first()
    n, tp, fp, fn, tn = c["n"], c["tp"], c["fp"], c["fn"], c["tn"]
    prec = tp / (tp + fp) if tp + fp else 0.0
    rec = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
    return {"test_rows": n, "accuracy": (tp + tn) / n if n else 0.0, "precision": prec, "recall": rec, "f1": f1}


def regressor_metrics(scored: DataFrame) -> dict:
    a, p = F.col("label"), F.col("yhat")
    m = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(a - p)).alias("mae"),
                   F.sqrt(F.avg((a - p) ** 2)).alias("rmse"), F.avg((a - p) ** 2).alias("mse"),
                   F.var_pop(a).alias("variance")).first()
    r2 = 1 - m["mse"] / m["variance"] if m["variance"] else None
    return {"test_rows": m["n"], "mae": m["mae"], "rmse": m["rmse"], "r2": r2}
