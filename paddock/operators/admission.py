"""Sliding-window admission: label request events admitted or rejected per client key.

An event is admitted when its key has fewer than ``limit`` admitted events
later than its time minus the window; rejected events never use the
allowance.  The decision is sequential per key, but the state it needs is
bounded: at most ``limit`` admitted times.  So events are hash-partitioned by
key, sorted within partitions, and scanned by ``mapInPandas`` carrying only
that bounded state from batch to batch: a key with a huge number of events
streams through its task without ever being held in memory.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_LIMIT = 2
DEFAULT_WINDOW_SECONDS = 86_400


class Limiter:
    """Per-key admitted times within the window (at most ``limit`` of them)."""

    def __init__(self, limit: int, window_us: int):
        self.limit, self.window_us = limit, window_us
        self.state: dict[tuple, deque] = {}

    def admit(self, key: tuple, t_us: int) -> bool:
        q = self.state.setdefault(key, deque())
        while q and q[0] <= t_us - self.window_us:
            q.popleft()
        if len(q) < self.limit:
            q.append(t_us)
            return True
        return False

    def forget(self, key: tuple) -> None:
        self.state.pop(key, None)


def label_batches(batches, key_cols: Sequence[str], time_col: str, limit: int, window_us: int,
                  state: Limiter | None = None):
    """Label sorted pandas batches; NULL times or keys are rejected and never counted."""
    lim = state or Limiter(limit, window_us)
    last_key = None
    for pdf in batches:
        if pdf.empty:
            continue
        t = pdf["_t_us"].to_numpy()
        keys = list(zip(*[pdf[c].tolist() for c in key_cols]))
        out = np.zeros(len(pdf), dtype=bool)
        for i, (k, ti) in enumerate(zip(keys, t)):
            if k != last_key and last_key is not None:
                lim.forget(last_key)  # rows arrive sorted by key: a finished key's state is dropped
            last_key = k
            if pd.isna(ti):  # NULL time or NULL required key part: rejected, never counted
                continue
            out[i] = lim.admit(k, int(ti))
        yield pdf.drop(columns=["_t_us"]).assign(admitted=out)


def map_with_whole_ids(ordered: DataFrame, run, schema: T.StructType) -> DataFrame:
    """mapInPandas with 64-bit integers as strings: pandas would round them wherever a batch holds a NULL as well."""
    ids = {f.name for f in ordered.schema if f.dataType == T.LongType() and f.name != "_t_us"}
    as_text = T.StructType([T.StructField(f.name, T.StringType() if f.name in ids else f.dataType) for f in schema])
    found = ordered.select(*[F.col(c).cast("string") if c in ids else c for c in ordered.columns]).mapInPandas(run, as_text)
    return found.select(*[F.col(f.name).cast("long") if f.name in ids else f.name for f in schema])


def epoch_micros(df: DataFrame, col: str):
    """Microseconds since the epoch; a timestamp without time zone is read as UTC."""
    if dict(df.dtypes)[col] == "timestamp_ntz":
        return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{col}`)")
    return F.unix_micros(F.col(col))


def sliding_window_admission(events: DataFrame, key_cols: Sequence[str] = ("user_id", "event_type"),
                             time_col: str = "ts", order_cols: Sequence[str] = ("event_id", "value", "props"),
                             limit: int = DEFAULT_LIMIT, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                             null_key_cols: Sequence[str] = ("user_id",)) -> DataFrame:
    """Distinct event rows with an ``admitted`` flag.

    Rows with a NULL time or a NULL in ``null_key_cols`` are rejected.
    Events are processed per key in (time, *order_cols) order.
    """
    key_cols, order_cols = list(key_cols), list(order_cols)
    cols = events.columns
    t_us = epoch_micros(events, time_col)
    bad = F.col(time_col).isNull()
    for c in null_key_cols:
        bad = bad | F.col(c).isNull()
    d = events.distinct().withColumn("_t_us", F.when(~bad, t_us))
    parts = d.repartition(*[F.col(c) for c in key_cols])
    ordered = parts.sortWithinPartitions(*key_cols, F.col("_t_us").asc_nulls_last(),
                                         *[F.col(c).asc_nulls_last() for c in order_cols])
    schema = T.StructType([*events.schema, T.StructField("admitted", T.BooleanType())])
    window_us = int(window_seconds * 1_000_000)

    def run(batches):
        yield from label_batches(batches, key_cols, time_col, limit, window_us)

    return map_with_whole_ids(ordered.select(*cols, "_t_us"), run, schema)
