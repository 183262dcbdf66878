"""A live timing board kept from a stream of laps.

Per session and driver, Spark's state store holds the set of lap numbers seen
and the best lap.  Both are the same in whatever order laps arrive and however
often, so late and repeated laps need no watermark, and a restart goes on from
the last committed state.  A race bounds what is kept for a driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.sources import sinks

DRIVER = ["session_key", "driver_number"]


def driver_bests(laps: DataFrame) -> DataFrame:
    """Per session and driver: different laps, best lap and its number (the smallest on a tie).  Works on streams and tables."""
    timed = F.when(F.col("lap_duration").isNotNull(), F.struct("lap_duration", "lap_number"))
    found = laps.groupBy(*DRIVER).agg(F.size(F.collect_set("lap_number")).cast("long").alias("laps"), F.min(timed).alias("best"))
    return found.select(*DRIVER, "laps", F.col("best.lap_duration").alias("best_lap"), F.col("best.lap_number").alias("best_lap_number"))


def board(bests: DataFrame) -> DataFrame:
    """Add each driver's gap to the best lap of the session, and the standing by best lap; both NULL without one."""
    session = Window.partitionBy("session_key")
    standing = F.rank().over(session.orderBy(F.col("best_lap").asc_nulls_last()))
    return bests.select("*", (F.col("best_lap") - F.min("best_lap").over(session)).alias("gap_to_best"),
                        F.when(F.col("best_lap").isNotNull(), standing).alias("standing"))


def store_bests(spark: SparkSession, changed: DataFrame, table: str) -> None:
    """Replace the stored rows of the drivers in a batch; a batch that is delivered again stores the same."""
    sinks.upsert(spark, changed, table, DRIVER, ["session_key"])


def run_board(spark: SparkSession, laps: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Take in all laps that the stream holds, going on from the checkpoint, and return the board."""
    query = (driver_bests(laps).writeStream.outputMode("update").foreachBatch(lambda batch, _: store_bests(spark, batch, table))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return board(spark.read.parquet(table))
