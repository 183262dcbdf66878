"""Sliding-window admission over a stream of request events.

The limiter's state between micro-batches is tiny (at most ``limit``
admitted times per key), so it lives in a state table.  Each batch is
labelled by the same sorted scan as the batch job, seeded with that state;
labels are appended and the state table is replaced.  Events are buffered
until the stream's watermark (latest event time minus the allowed delay)
passes them, so events arriving out of order within the delay are labelled
in time order; the final flush labels what is left when the stream ends.
"""

from __future__ import annotations

import os
from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.operators import admission as AD
from paddock.sources import sinks


def _label_with_state(spark: SparkSession, events: DataFrame, state: DataFrame | None, key_cols, order_cols,
                      limit: int, window_us: int) -> DataFrame:
    cols = [c for c in events.columns if c != "_t_us"]
    ev = events.withColumn("_seed", F.lit(False))
    if state is not None:
        seeds = state.select(*key_cols, F.explode("times").alias("_t_us")).withColumn("_seed", F.lit(True))
        ev = ev.unionByName(seeds, allowMissingColumns=True)
    ordered = (ev.repartition(*[F.col(c) for c in key_cols])
               .sortWithinPartitions(*key_cols, F.col("_t_us").asc_nulls_last(), F.desc("_seed"),
                                     *[F.col(c).asc_nulls_last() for c in order_cols]))
    schema = T.StructType([*[f for f in events.schema if f.name != "_t_us"], T.StructField("admitted", T.BooleanType()), T.StructField("_t_us", T.LongType())])

    def run(batches):
        lim = AD.Limiter(limit, window_us)
        last = None
        for pdf in batches:
            keep = np.zeros(len(pdf), dtype=bool)
            out = np.zeros(len(pdf), dtype=bool)
            keys = list(zip(*[pdf[c].tolist() for c in key_cols]))
            for i, (k, t, seed) in enumerate(zip(keys, pdf["_t_us"].to_numpy(), pdf["_seed"].to_numpy())):
                if k != last and last is not None:
                    lim.forget(last)
                last = k
                if seed:
                    lim.state.setdefault(k, deque()).append(int(t))
                    continue
                keep[i] = True
                if not pd.isna(t):
                    out[i] = lim.admit(k, int(t))
            res = pdf.loc[keep, cols + ["_t_us"]].assign(admitted=out[keep])
            yield res[cols + ["admitted", "_t_us"]]

    return AD.map_with_whole_ids(ordered.select(*cols, "_t_us", "_seed"), run, schema)


def process_batch(spark: SparkSession, batch: DataFrame, store: str, key_cols, order_cols, null_key_cols,
                  time_col: str, limit: int, window_us: int, delay_us: int, final: bool = False) -> None:
    """Buffer the batch, label the events the watermark has passed, keep the state and the rest."""
    bad = F.col(time_col).isNull()
    for c in null_key_cols:
        bad = bad | F.col(c).isNull()
    new = batch.distinct().withColumn("_t_us", F.when(~bad, AD.epoch_micros(batch, time_col)))
    buf_path, state_path, out_path = (os.path.join(store, n) for n in ("buffer", "state", "labels"))
    pending = new
    if sinks.table_exists(spark, buf_path):
        pending = spark.read.parquet(buf_path).unionByName(new).distinct()
    if sinks.table_exists(spark, out_path):
        # a replayed batch finds its events labelled already
        done = spark.read.parquet(out_path).drop("admitted")
        pending = sinks.null_safe_anti(pending, done, done.columns)
    max_t = pending.agg(F.max("_t_us")).first()[0]
    ready = pending if final or max_t is None else pending.where(
        F.col("_t_us").isNull() | (F.col("_t_us") <= max_t - delay_us))
    later = sinks.null_safe_anti(pending, ready)
    state = spark.read.parquet(state_path) if sinks.table_exists(spark, state_path) else None
    labelled, lab_path = sinks.stage(spark, _label_with_state(spark, ready, state, key_cols, order_cols, limit,
                                                              window_us), store)
    sinks.append_rows(labelled.drop("_t_us"), out_path)
    admitted = labelled.where("admitted").select(*key_cols, "_t_us")
    if state is not None:
        admitted = admitted.unionByName(state.select(*key_cols, F.explode("times").alias("_t_us")))
    new_state = (admitted.groupBy(*key_cols)
                 .agg(F.slice(F.sort_array(F.collect_list("_t_us"), asc=False), 1, limit).alias("times"))
                 .withColumn("times", F.sort_array("times")))
    staged_state, st_path = sinks.stage(spark, new_state, store)
    sinks.write_parquet(staged_state, state_path)
    staged_buf, b_path = sinks.stage(spark, later, store)
    sinks.write_parquet(staged_buf, buf_path)
    for p in (lab_path, st_path, b_path):
        sinks.remove_own(spark, p)
