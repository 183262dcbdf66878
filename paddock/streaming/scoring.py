"""Score a stream of entry requests against the stored feature table.

Each micro-batch's (race_id, driver_id) requests are de-duplicated, the
ones already answered are dropped (anti-join with the answers table), and
the rest are joined to the static feature rows and scored with the model.
Answers are appended; the checkpoint plus the anti-join make a restart or a
replayed batch answer nothing twice.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.numeric import confidence_tier
from paddock.operators import modeling as MD
from paddock.sources import sinks

KEY = ["race_id", "driver_id"]


def answer_batch(spark: SparkSession, requests: DataFrame, features: DataFrame, model: PipelineModel,
                 answers: str) -> None:
    req = requests.select(*KEY).where(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull()).distinct()
    if sinks.table_exists(spark, answers):
        req = req.join(spark.read.parquet(answers).select(*KEY), KEY, "left_anti")
    rows = features.join(req, KEY, "left_semi")
    scored = MD.score(model, rows, "is_winner")
    out = scored.select(*KEY, F.round(F.col("p"), 4).alias("win_probability"),
                        confidence_tier(F.col("p")).alias("confidence"))
    sinks.append_rows(out, answers)


def run_scoring_stream(spark: SparkSession, requests: DataFrame, features: DataFrame, model: PipelineModel,
                       answers: str, checkpoint: str) -> None:
    q = (requests.writeStream
         .foreachBatch(lambda df, _id: answer_batch(spark, df, features, model, answers))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
