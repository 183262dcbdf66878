"""Win probabilities that match how often such drivers really win.

Weighting winners up in training inflates a model's probabilities.  The latest
tenth of the train rows, which the model has not seen, tells how often entrants
of each score won.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import modeling as MD
from paddock.plans.backtest import TARGET, fit_winner_model
from paddock.plans.models import KEY, persisted_split
from paddock.session import fresh_dir

COLUMNS = [*KEY, "part", "is_winner", "win_probability"]


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel:
    """The rising steps closest to is_winner over win_probability; the fitted stage reads the classifier's own output column."""
    rows = scored.select(F.col("win_probability").alias("features"), F.col("is_winner").cast("double").alias("label"))
    model = IsotonicRegression(predictionCol="calibrated").fit(rows)
    return model.setFeaturesCol("probability").setFeatureIndex(1)


def calibrated(model: IsotonicRegressionModel, p: Column) -> Column:
    """The step of the largest fitted probability that is not above p, else the first; no values in between are made up."""
    bounds, steps = model.boundaries.toArray(), model.predictions.toArray()

    @F.arrow_udf("double")
    def look_up(p: pa.Array) -> pa.Array:
        return pa.array(steps[np.maximum(np.searchsorted(bounds, p.to_numpy(zero_copy_only=False), "right") - 1, 0)])

    return look_up(p)


def calibrate_win_probabilities(spark: SparkSession, root: str, params: dict | None = None, store: str | None = None) -> DataFrame:
    """Calibration and test rows with the winner model's probability and the calibrated one; saves both models as one pipeline in `store`."""
    store = store or fresh_dir(spark, "calibration")
    split = persisted_split(spark, root)
    cut = split.where("split = 'train'").count() * 9 // 10
    model, _ = fit_winner_model(split.where(F.col("row_number") <= cut), params)
    part = F.when(F.col("split") == "train", "calibration").otherwise("test")
    scored = MD.score(model, split.where(F.col("row_number") > cut), TARGET)
    scored.select(*KEY, part.alias("part"), F.col(TARGET).cast("int").alias("is_winner"), F.col("p").alias("win_probability")).write.parquet(f"{store}/scored")
    rows = spark.read.parquet(f"{store}/scored")
    known = rows.where("part = 'calibration'")
    if known.isEmpty():
        return rows.select(*COLUMNS, F.lit(None).cast("double").alias("calibrated"))
    steps = fit_calibration(known)
    PipelineModel([*model.stages, steps]).save(f"{store}/model")
    return rows.select(*COLUMNS, calibrated(steps, F.col("win_probability")).alias("calibrated"))
