"""Live-feed jobs: load sessions, laps and car samples; summarise telemetry per lap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import telemetry as TM
from paddock.operators.cleaning import dedup_keep_last
from paddock.session import store_tag, work_dir
from paddock.sources import sinks
from paddock.sources.tables import Tables


def load_live_tables(spark: SparkSession, root: str, store: str) -> dict[str, str]:
    """Store sessions, distinct laps and distinct samples partitioned by session_key.

    Rows of unknown sessions go to a quarantine table.  Each load overwrites
    exactly the partitions it writes, so a rerun leaves the same rows.
    """
    t = Tables(spark, root)
    sessions = t.sessions
    keys = sessions.select("session_key")
    paths = {}
    sinks.overwrite_partitions(spark, sinks.by_partition(sessions, ["session_key"]), f"{store}/sessions", ["session_key"])
    paths["sessions"] = f"{store}/sessions"
    for name in ("live_laps", "car_samples"):
        rows = sinks.by_partition(t[name], ["session_key"]).distinct()
        sinks.overwrite_partitions(spark, rows.join(keys, "session_key", "left_semi"), f"{store}/{name}",
                                   ["session_key"])
        sinks.write_parquet(rows.join(keys, "session_key", "left_anti"), f"{store}/{name}_quarantine")
        paths[name] = f"{store}/{name}"
    return paths


def ingest_live_session(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the live feed idempotently and count what each session holds."""
    store = store or work_dir(spark, "live", store_tag(spark, root))
    p = load_live_tables(spark, root, store)
    return TM.live_session_counts(spark.read.parquet(p["sessions"]), spark.read.parquet(p["live_laps"]),
                                  spark.read.parquet(p["car_samples"]))


INGEST_LIVE_SESSION_SQL = """
WITH l AS (SELECT DISTINCT * FROM live_laps WHERE session_key IN (SELECT session_key FROM sessions)),
c AS (SELECT DISTINCT * FROM car_samples WHERE session_key IN (SELECT session_key FROM sessions)),
d AS (SELECT session_key, driver_number FROM l UNION SELECT session_key, driver_number FROM c)
SELECT s.session_key,
       (SELECT count(*) FROM l WHERE l.session_key = s.session_key)::BIGINT AS laps_loaded,
       (SELECT count(*) FROM c WHERE c.session_key = s.session_key)::BIGINT AS samples_loaded,
       (SELECT count(DISTINCT driver_number) FROM d WHERE d.session_key = s.session_key)::BIGINT AS drivers
FROM sessions s"""


def telemetry_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return TM.telemetry_summary(t.live_laps, t.car_samples, t.sessions, t.weather)


TELEMETRY_KEY = ["race_id", "driver_id", "lap"]
TELEMETRY_COLUMNS = [*TELEMETRY_KEY, "sector1_time", "sector2_time", "sector3_time", "speed_trap", "drs_usage_pct", "throttle_avg", "brake_events",
                     "gear_changes", "tyre_compound", "tyre_age", "air_temp", "track_temp", "humidity", "wind_speed"]


def load_telemetry_summary(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store the lap summaries by race, driver and lap, with tyres added and gaps filled; returns the stored table.

    Laps whose session has no race, or whose car has no driver there, go to a
    quarantine table.  A load replaces the stored laps that it has and keeps others.
    """
    store = store or work_dir(spark, "telemetry", store_tag(spark, root))
    t = Tables(spark, root)
    laps = (telemetry_summary(spark, root).withColumnRenamed("lap_number", "lap").join(t.sessions.select("session_key", "race_id"), "session_key", "left")
            .join(TM.car_drivers(t.results, t.qualifying), ["race_id", "driver_number"], "left"))
    found, path = sinks.stage(spark, laps, store)
    known = F.col("race_id").isNotNull() & F.col("driver_id").isNotNull()
    sinks.write_parquet(found.where(~known), f"{store}/quarantine")
    once = dedup_keep_last(found.where(known), TELEMETRY_KEY, ["session_key", "driver_number"])
    tyred, tyred_path = sinks.stage(spark, TM.with_tyres(once, t.races, t.timing_laps), store)
    filled, filled_path = sinks.stage(spark, TM.fill_within_groups(tyred), store)
    sinks.upsert(spark, TM.fill_with_medians(filled).select(*TELEMETRY_COLUMNS, "year"), f"{store}/laps", TELEMETRY_KEY, ["year"])
    for own in (path, tyred_path, filled_path):
        sinks.remove_own(spark, own)
    return spark.read.parquet(f"{store}/laps").select(*TELEMETRY_COLUMNS)


TELEMETRY_SUMMARY_SQL = """
WITH laps AS (
  SELECT session_key, driver_number, lap_number, any_value(date_start) AS date_start,
         any_value(duration_sector_1) AS s1, any_value(duration_sector_2) AS s2, any_value(duration_sector_3) AS s3,
         any_value(st_speed) AS st
  FROM live_laps WHERE date_start IS NOT NULL GROUP BY ALL
),
smp AS (
  SELECT *, lag(brake) OVER w AS pb, lag(n_gear) OVER w AS pg
  FROM (SELECT DISTINCT * FROM car_samples)
  WINDOW w AS (PARTITION BY session_key, driver_number ORDER BY date, rpm, speed, n_gear, throttle, brake, drs)
),
asg AS (
  SELECT s.*, (SELECT max_by(l.lap_number, l.date_start) FROM laps l
               WHERE l.session_key = s.session_key AND l.driver_number = s.driver_number
                 AND l.date_start <= s.date) AS lap_number
  FROM smp s JOIN sessions se ON se.session_key = s.session_key WHERE s.date < se.date_end
),
st AS (
  SELECT session_key, driver_number, lap_number, count(*) AS n, avg(throttle) AS thr,
         100.0 * avg(CASE WHEN drs IN (10, 12, 14) THEN 1 ELSE 0 END) AS drs_pct,
         count(*) FILTER (WHERE brake = 100 AND coalesce(pb <> 100, true)) AS be,
         count(*) FILTER (WHERE coalesce(n_gear <> pg, false)) AS gc
  FROM asg WHERE lap_number IS NOT NULL GROUP BY ALL
),
wx AS (
  SELECT l.session_key, l.driver_number, l.lap_number,
         (SELECT max_by({'a': air_temp, 't': track_temp, 'h': humidity, 'w': wind_speed}, w.date) FROM weather w
          WHERE w.race_id = se.race_id AND w.date <= l.date_start) AS x
  FROM laps l JOIN sessions se ON se.session_key = l.session_key
)
SELECT l.session_key, l.driver_number, l.lap_number, coalesce(st.n, 0)::BIGINT AS samples, st.thr AS throttle_avg,
       st.drs_pct AS drs_usage_pct, coalesce(st.be, 0)::BIGINT AS brake_events, coalesce(st.gc, 0)::BIGINT AS gear_changes,
       l.s1 AS sector1_time, l.s2 AS sector2_time, l.s3 AS sector3_time, l.st AS speed_trap,
       wx.x.a AS air_temp, wx.x.t AS track_temp, wx.x.h AS humidity, wx.x.w AS wind_speed
FROM laps l LEFT JOIN st USING (session_key, driver_number, lap_number)
LEFT JOIN wx USING (session_key, driver_number, lap_number)"""


_FILLED = {c: group for group, cols in TM.TELEMETRY_FILLS.items() for c in cols}
LOAD_TELEMETRY_SUMMARY_SQL = f"""
WITH s AS ({TELEMETRY_SUMMARY_SQL}),
cars AS (SELECT race_id, number, arg_max(driver_id, (source, id)) AS driver_id
         FROM (SELECT race_id, number, driver_id, 1 AS source, result_id AS id FROM results
               UNION ALL SELECT race_id, number, driver_id, 0, qualify_id FROM qualifying) GROUP BY ALL),
k AS (SELECT s.*, s.lap_number AS lap, se.race_id, c.driver_id FROM s JOIN sessions se USING (session_key)
      JOIN cars c ON c.race_id = se.race_id AND c.number = s.driver_number
      QUALIFY row_number() OVER (PARTITION BY se.race_id, c.driver_id, s.lap_number ORDER BY s.session_key DESC, s.driver_number DESC) = 1),
g AS (SELECT race_id, driver_id, lap, driver_number, brake_events, gear_changes,
             {", ".join(f"coalesce({c}::DOUBLE, median({c}::DOUBLE) OVER (PARTITION BY {', '.join(group)})) AS {c}" for c, group in _FILLED.items())} FROM k),
f AS (SELECT race_id, driver_id, lap, driver_number, brake_events, gear_changes,
             {", ".join(f"coalesce({c}, (SELECT median({c}) FROM g)) AS {c}" for c in _FILLED)} FROM g)
SELECT f.race_id, f.driver_id, lap, sector1_time, sector2_time, sector3_time, speed_trap, drs_usage_pct, throttle_avg, brake_events, gear_changes,
       t.Compound AS tyre_compound, t.TyreLife AS tyre_age, air_temp, track_temp, humidity, wind_speed
FROM f JOIN races ra ON ra.race_id = f.race_id
LEFT JOIN (SELECT DISTINCT series_id, year, round, DriverNumber, LapNumber, Compound, TyreLife FROM timing_laps) t
  ON t.series_id = ra.series_id AND t.year = ra.year AND t.round = ra.round AND t.DriverNumber = f.driver_number AND t.LapNumber = f.lap"""
