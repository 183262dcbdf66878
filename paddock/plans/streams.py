"""Streaming jobs: car-sample ingestion, request scoring and request admission.

Each job consumes what its source holds (``availableNow``), with its
checkpoint and output below the shared folder, and returns the stored
result.  Running a job again resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import admission as AD
from paddock.operators import modeling as MD
from paddock.plans import models as M
from paddock.session import store_tag, work_dir
from paddock.sources import sinks
from paddock.sources.tables import SPECS, table_path
from paddock.streaming import admission as SA
from paddock.streaming import car_samples as SC
from paddock.streaming import scoring as SS
from paddock.streaming import timing_board as TB
from paddock.streaming.sources import read_stream


def _dir(spark: SparkSession, root: str, *parts: str) -> str:
    return work_dir(spark, "streams", store_tag(spark, root), *parts)


def stream_ingest_car_samples(spark: SparkSession, root: str) -> DataFrame:
    """Stream car samples into a session-partitioned table, exact repeats once, late rows kept."""
    store = _dir(spark, root, "car_samples", "table")
    SC.run_stream(spark, table_path(root, "car_samples"), store, _dir(spark, root, "car_samples", "checkpoint"))
    return SC.stored_samples(spark, store, SPECS["car_samples"].names)


def live_timing_board(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's laps, best lap, gap and standing per live session, kept from the laps read as a stream."""
    laps = read_stream(spark, table_path(root, "live_laps"))
    found = TB.run_board(spark, laps, _dir(spark, root, "board", "bests"), _dir(spark, root, "board", "checkpoint"))
    return found.select("session_key", "driver_number", "laps", "best_lap", "best_lap_number", "gap_to_best", "standing")


LIVE_TIMING_BOARD_SQL = """
WITH b AS (SELECT session_key, driver_number, count(DISTINCT lap_number) AS laps, min(lap_duration) AS best_lap,
                  arg_min(lap_number, (lap_duration, lap_number)) FILTER (WHERE lap_duration IS NOT NULL) AS best_lap_number
           FROM live_laps GROUP BY ALL)
SELECT session_key, driver_number, laps, best_lap, best_lap_number, best_lap - min(best_lap) OVER (PARTITION BY session_key) AS gap_to_best,
       CASE WHEN best_lap IS NOT NULL THEN rank() OVER (PARTITION BY session_key ORDER BY best_lap NULLS LAST) END::INT AS standing FROM b"""


def stream_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Answer a stream of (race_id, driver_id) requests, read from qualifying, with the boosted winner model."""
    entry = M.latest_models(spark, root, needed=[MD.WINNER_MODEL])[MD.WINNER_MODEL]
    model = M._load(entry)
    features_path = _dir(spark, root, "scoring", "features")
    if not sinks.table_exists(spark, features_path):
        sinks.write_parquet(M.scoring_rows(spark, root), features_path)
    features = spark.read.parquet(features_path)
    answers = _dir(spark, root, "scoring", "answers", entry["version"])
    requests = read_stream(spark, table_path(root, "qualifying"))
    SS.run_scoring_stream(spark, requests, features, model, answers,
                          _dir(spark, root, "scoring", "checkpoint", entry["version"]))
    return spark.read.parquet(answers).select("race_id", "driver_id", "win_probability", "confidence")


def sliding_window_admission_stream(spark: SparkSession, root: str, limit: int = AD.DEFAULT_LIMIT,
                                    window_seconds: int = AD.DEFAULT_WINDOW_SECONDS,
                                    delay_seconds: int = 3600) -> DataFrame:
    """The admission labels of the events table, computed from the events read as a stream."""
    store = _dir(spark, root, "admission", f"{limit}-{window_seconds}")
    kw = dict(key_cols=["user_id", "event_type"], order_cols=["event_id", "value", "props"],
              null_key_cols=["user_id"], time_col="ts", limit=limit, window_us=window_seconds * 1_000_000,
              delay_us=delay_seconds * 1_000_000)
    events = read_stream(spark, table_path(root, "events"))
    q = (events.writeStream.foreachBatch(lambda df, _id: SA.process_batch(spark, df, store, **kw))
         .option("checkpointLocation", f"{store}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    empty = spark.read.parquet(table_path(root, "events")).limit(0)
    SA.process_batch(spark, empty, store, final=True, **kw)
    return spark.read.parquet(f"{store}/labels")
