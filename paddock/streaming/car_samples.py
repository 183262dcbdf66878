"""Incremental, idempotent load of car samples with Structured Streaming.

The source table is read as a stream in file order.  Each micro-batch is
de-duplicated within itself and against the stored rows of the sessions it
touches (an anti-join on every column, NULL-safe, pruned to those session
partitions), then appended partitioned by session_key.  Nothing is dropped
for being late: a late row is simply compared with what is stored, so the
stored table always equals a clean batch load.  Progress is checkpointed;
a restarted query resumes after the last committed batch, and a replayed
batch finds its rows already stored and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources import sinks
from paddock.streaming.sources import read_stream


def store_new_rows(spark: SparkSession, batch: DataFrame, store: str, partition_col: str = "session_key") -> None:
    """Append the batch's rows that are not yet stored (exact repeats once)."""
    rows = batch.distinct()
    if sinks.table_exists(spark, store):
        touched = rows.select(partition_col).distinct()
        stored = spark.read.parquet(store).join(touched, partition_col, "left_semi").select(*rows.columns)
        rows = sinks.null_safe_anti(rows, stored)
    rows = rows.select(*batch.columns)
    sinks.append_rows(sinks.by_partition(rows, [partition_col]), store, [partition_col])


def run_stream(spark: SparkSession, source: str, store: str, checkpoint: str, files_per_trigger: int | None = None) -> None:
    """Consume everything available in ``source`` into ``store`` and stop (resumable)."""
    stream = read_stream(spark, source, files_per_trigger)
    q = (stream.writeStream.foreachBatch(lambda df, _id: store_new_rows(spark, df, store))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def stored_samples(spark: SparkSession, store: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(store).select(*[F.col(c) for c in columns])
