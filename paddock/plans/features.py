"""Point-in-time feature jobs over a store of racing tables.

Each job builds only the windows its columns need (Catalyst prunes the rest).
The SQL constants state each feature as a self-join on strictly earlier
dates, a different formulation from the window plan, so tests can compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import features as FT
from paddock.operators import statistics as ST
from paddock.session import store_tag, work_dir
from paddock.sources import sinks
from paddock.operators.analytics import latest_results, wet_races
from paddock.operators.cleaning import dedup_keep_last
from paddock.sources.tables import Tables

KEY = ["race_id", "driver_id"]


def _entrants(t: Tables, wet: bool = False) -> DataFrame:
    e = FT.entrants(t.results, t.races, t.drivers)
    if wet:
        return (e.join(wet_races(t.weather), "race_id", "left")
                 .withColumn("wet", F.coalesce("wet", F.lit(False))))
    return e.withColumn("wet", F.lit(False))


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return FT.feature_table(t.results, t.races, t.drivers, t.qualifying, t.weather)


def results_history(spark: SparkSession, root: str, cutoff: str | None = None) -> DataFrame:
    """Star-joined result history, newest first; with ``cutoff``, of races strictly before that date."""
    t = Tables(spark, root)
    r = latest_results(t.results, ["constructor_id", "grid", "position_order", "points", "laps",
                                   "milliseconds", "status"])
    ra = t.races.select("race_id", "year", "round", F.col("date").alias("race_date"), "circuit_id")
    if cutoff:
        ra = ra.where(F.col("race_date") < F.lit(cutoff).cast("date"))
    return (r.join(ra, "race_id")
             .join(t.drivers.select("driver_id"), "driver_id", "left_semi")
             .join(t.constructors.select("constructor_id"), "constructor_id", "left_semi")
             .join(t.circuits.select("circuit_id"), "circuit_id", "left_semi")
             .select("race_id", "year", "round", "race_date", "circuit_id", "driver_id", "constructor_id",
                     "grid", "position_order", "points", "laps", "milliseconds", "status")
             .orderBy(F.desc("race_date"), F.desc("race_id"), "driver_id"))


def race_entries(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (race, driver, team) entrants with date, circuit and the optional qualifying row."""
    t = Tables(spark, root)
    ent = t.results.select("race_id", "driver_id", "constructor_id").distinct()
    ra = t.races.select("race_id", F.col("date").alias("race_date"), "circuit_id")
    q = dedup_keep_last(t.qualifying.select("qualify_id", "race_id", "driver_id", "position", "q3"),
                        KEY, ["qualify_id"])
    return (ent.join(ra, "race_id")
               .join(q.select(*KEY, F.col("position").alias("quali_position"), "q3"), KEY, "left")
               .select("race_id", "driver_id", "constructor_id", "race_date", "circuit_id",
                       "quali_position", "q3"))


def _driver_job(spark, root, cols, wet=False) -> DataFrame:
    t = Tables(spark, root)
    return FT.add_driver_features(_entrants(t, wet)).select(*KEY, *cols)


def driver_rolling(spark: SparkSession, root: str) -> DataFrame:
    return _driver_job(spark, root, ["rolling_avg_points_5r", "rolling_avg_finish_pos_5r"])


def points_trend(spark: SparkSession, root: str) -> DataFrame:
    return _driver_job(spark, root, ["rolling_points_trend"])


def recent_form(spark: SparkSession, root: str) -> DataFrame:
    return _driver_job(spark, root, ["recent_form_points", "recent_form_finish_pos", "recent_form_quali_pos"])


def pace_stats(spark: SparkSession, root: str) -> DataFrame:
    return _driver_job(spark, root, ["lap_consistency_std", "avg_lap_time_ms", "fastest_lap_time_ms"])


def dnf_rates(spark: SparkSession, root: str) -> DataFrame:
    return _driver_job(spark, root, ["dnf_probability", "mechanical_dnf_rate"])


def finish_streak(spark: SparkSession, root: str) -> DataFrame:
    return _driver_job(spark, root, ["consecutive_finishes"])


def driver_index(spark: SparkSession, root: str) -> DataFrame:
    return _driver_job(spark, root, ["driver_performance_index"])


def wet_race_history(spark: SparkSession, root: str) -> DataFrame:
    return _driver_job(spark, root, ["wet_race_experience", "wet_race_avg_points"], wet=True)


def _team_job(spark, root, cols) -> DataFrame:
    t = Tables(spark, root)
    return FT.add_team_features(_entrants(t)).select(*KEY, *cols)


def constructor_rolling(spark: SparkSession, root: str) -> DataFrame:
    return _team_job(spark, root, ["constructor_id", "constructor_avg_points_5r"])


def constructor_reliability(spark: SparkSession, root: str) -> DataFrame:
    return _team_job(spark, root, ["constructor_reliability_score"])


def constructor_index(spark: SparkSession, root: str) -> DataFrame:
    return _team_job(spark, root, ["constructor_performance_index"])


def track_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return FT.add_track_features(_entrants(t)).select(
        *KEY, "track_avg_points", "track_avg_finish_pos", "track_best_finish_pos", "track_experience_races")


def qualifying_features(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    e = _entrants(t).select(*KEY)
    q = FT.qualifying_features(FT.chosen_qualifying(t.qualifying))
    return e.join(q, KEY, "left").select(*KEY, "quali_position", "quali_gap_to_pole_ms",
                                         "grid_position_gain_potential")


def overall_index(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    e = FT.add_team_features(FT.add_track_features(FT.add_driver_features(_entrants(t))))
    return e.select(*KEY, FT.overall_index_expr(
        F.col("driver_performance_index"), F.col("constructor_performance_index"),
        F.col("track_avg_points"), F.col("track_experience_races")).alias("overall_strength_index"))


# ---------------------------------------------------------------------------
# SQL statements of the same features as self-joins on strictly earlier dates.

ENTRANTS_SQL = """
latest AS (
  SELECT * FROM results
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY result_id DESC) = 1
),
e AS (
  SELECT l.race_id, l.driver_id, l.constructor_id, l.grid, l.position, l.position_order, l.points,
         l.milliseconds, l.status, ra.date AS race_date, ra.circuit_id
  FROM latest l JOIN races ra ON ra.race_id = l.race_id
  WHERE l.driver_id IN (SELECT driver_id FROM drivers)
),
wet AS (SELECT race_id, coalesce(bool_or(rainfall), false) AS wet FROM weather GROUP BY race_id),
h AS (
  SELECT t.race_id, t.driver_id, x.race_id AS h_race, x.points, x.position_order, x.grid,
         x.milliseconds, x.status, coalesce(w.wet, false) AS wet,
         row_number() OVER (PARTITION BY t.race_id, t.driver_id ORDER BY x.race_date DESC, x.race_id DESC) AS k,
         count(*) OVER (PARTITION BY t.race_id, t.driver_id) AS n
  FROM e t JOIN e x ON x.driver_id = t.driver_id AND x.race_date < t.race_date
  LEFT JOIN wet w ON w.race_id = x.race_id
),
th AS (
  SELECT t.race_id, t.driver_id, x.race_id AS h_race, coalesce(x.points, 0) AS pts, x.status,
         row_number() OVER (PARTITION BY t.race_id, t.driver_id
                            ORDER BY x.race_date DESC, x.race_id DESC, x.driver_id DESC) AS k,
         count(*) OVER (PARTITION BY t.race_id, t.driver_id) AS n
  FROM e t JOIN e x ON x.constructor_id = t.constructor_id AND x.race_date < t.race_date
),
team_sums AS (
  SELECT race_id, driver_id, h_race, sum(pts) AS s FROM th WHERE k <= 5 GROUP BY race_id, driver_id, h_race
),
team AS (
  SELECT t.race_id, t.driver_id, t.constructor_id,
         CASE WHEN max(th.n) >= 2 THEN (SELECT avg(s) FROM team_sums ts WHERE ts.race_id = t.race_id AND ts.driver_id = t.driver_id) END AS m,
         (SELECT coalesce(stddev_samp(s), 0) FROM team_sums ts WHERE ts.race_id = t.race_id AND ts.driver_id = t.driver_id) AS sd,
         CASE WHEN max(th.n) >= 2 THEN avg(CASE WHEN th.status IN ('Engine', 'Transmission', 'Electrical', 'Hydraulics', 'Brakes', 'Suspension', 'Collision', 'Spun off', 'Accident') THEN 0 ELSE 1 END) END AS rel
  FROM e t LEFT JOIN th ON th.race_id = t.race_id AND th.driver_id = t.driver_id
  GROUP BY t.race_id, t.driver_id, t.constructor_id
),
drv AS (
  SELECT t.race_id, t.driver_id, max(h.n) AS n,
         avg(h.points) FILTER (WHERE h.k <= 5) AS p5, avg(h.position_order) FILTER (WHERE h.k <= 5) AS a5,
         coalesce(stddev_samp(h.position_order) FILTER (WHERE h.k <= 5), 0) AS s5
  FROM e t LEFT JOIN h ON h.race_id = t.race_id AND h.driver_id = t.driver_id
  GROUP BY t.race_id, t.driver_id
),
trk AS (
  SELECT t.race_id, t.driver_id, avg(x.points) AS tp, avg(x.position_order) AS tpos,
         min(x.position_order) AS tbest, count(x.race_id) AS tn
  FROM e t LEFT JOIN e x ON x.driver_id = t.driver_id AND x.circuit_id = t.circuit_id AND x.race_date < t.race_date
  GROUP BY t.race_id, t.driver_id
)"""

_DNF = "('Engine', 'Transmission', 'Electrical', 'Hydraulics', 'Brakes', 'Suspension', 'Collision', 'Spun off')"
_MECH = "('Engine', 'Transmission', 'Electrical', 'Hydraulics', 'Brakes', 'Suspension')"


def _per_driver_sql(select: str) -> str:
    return f"""WITH {ENTRANTS_SQL}
SELECT t.race_id, t.driver_id, {select}
FROM e t LEFT JOIN h ON h.race_id = t.race_id AND h.driver_id = t.driver_id
GROUP BY t.race_id, t.driver_id"""


_DRIVER_ROLLING_COLS = ("""
  CASE WHEN max(h.n) >= 2 THEN avg(h.points) FILTER (WHERE h.k <= 5) END::DOUBLE AS rolling_avg_points_5r,
  CASE WHEN max(h.n) >= 2 THEN avg(h.position_order) FILTER (WHERE h.k <= 5) END::DOUBLE AS rolling_avg_finish_pos_5r""")

_POINTS_TREND_COLS = ("""
  CASE WHEN max(h.n) >= 2 THEN
    CASE WHEN regr_count(h.points, h.k - 1) FILTER (WHERE h.k <= 5) >= 2
         THEN regr_slope(h.points, h.k - 1) FILTER (WHERE h.k <= 5) ELSE 0 END END::DOUBLE
    AS rolling_points_trend""")

_RECENT_FORM_COLS = ("""
  CASE WHEN max(h.n) >= 2 THEN avg(h.points) FILTER (WHERE h.k <= 3) END::DOUBLE AS recent_form_points,
  CASE WHEN max(h.n) >= 2 THEN avg(h.position_order) FILTER (WHERE h.k <= 3) END::DOUBLE AS recent_form_finish_pos,
  CASE WHEN max(h.n) >= 2 THEN avg(h.grid) FILTER (WHERE h.k <= 3) END::DOUBLE AS recent_form_quali_pos""")

_PACE_STATS_COLS = ("""
  CASE WHEN max(h.n) >= 2 THEN stddev_samp(h.milliseconds) FILTER (WHERE h.k <= 5) END::DOUBLE AS lap_consistency_std,
  CASE WHEN max(h.n) >= 2 THEN avg(h.milliseconds) FILTER (WHERE h.k <= 5) END::DOUBLE AS avg_lap_time_ms,
  CASE WHEN max(h.n) >= 2 THEN min(h.milliseconds) FILTER (WHERE h.k <= 5) END::BIGINT AS fastest_lap_time_ms""")

_DNF_RATES_COLS = (f"""
  CASE WHEN max(h.n) >= 2 THEN avg(CASE WHEN h.status IN {_DNF} THEN 1 ELSE 0 END) END::DOUBLE AS dnf_probability,
  CASE WHEN max(h.n) >= 2 THEN avg(CASE WHEN h.status IN {_MECH} THEN 1 ELSE 0 END) END::DOUBLE AS mechanical_dnf_rate""")

_FINISH_STREAK_COLS = (f"""
  (CASE WHEN max(h.n) >= 2 THEN coalesce(min(h.k) FILTER (WHERE h.status IN {_DNF}) - 1, max(h.n)) ELSE 0 END)::INTEGER
    AS consecutive_finishes""")

_WET_RACE_HISTORY_COLS = ("""
  (CASE WHEN max(h.n) >= 2 THEN count(*) FILTER (WHERE h.wet) ELSE 0 END)::INTEGER AS wet_race_experience,
  CASE WHEN max(h.n) >= 2 THEN avg(h.points) FILTER (WHERE h.wet) END::DOUBLE AS wet_race_avg_points""")

DRIVER_ROLLING_SQL = _per_driver_sql(_DRIVER_ROLLING_COLS)
POINTS_TREND_SQL = _per_driver_sql(_POINTS_TREND_COLS)
RECENT_FORM_SQL = _per_driver_sql(_RECENT_FORM_COLS)
PACE_STATS_SQL = _per_driver_sql(_PACE_STATS_COLS)
DNF_RATES_SQL = _per_driver_sql(_DNF_RATES_COLS)
FINISH_STREAK_SQL = _per_driver_sql(_FINISH_STREAK_COLS)
WET_RACE_HISTORY_SQL = _per_driver_sql(_WET_RACE_HISTORY_COLS)

_DRIVER_INDEX = ("CASE WHEN d.n >= 2 AND d.p5 IS NOT NULL AND d.a5 IS NOT NULL THEN "
                 "0.4 * least(100, 4 * d.p5) + 0.4 * greatest(0, 100 - 5 * d.a5) + 0.2 * greatest(0, 100 - 5 * d.s5) END")
_TEAM_INDEX = ("CASE WHEN c.m IS NOT NULL THEN 0.6 * least(100, 2 * c.m) + 0.4 * greatest(0, 100 - 3 * c.sd) END")

DRIVER_INDEX_SQL = f"""WITH {ENTRANTS_SQL}
SELECT d.race_id, d.driver_id, ({_DRIVER_INDEX})::DOUBLE AS driver_performance_index FROM drv d"""

CONSTRUCTOR_ROLLING_SQL = f"""WITH {ENTRANTS_SQL}
SELECT c.race_id, c.driver_id, c.constructor_id, c.m::DOUBLE AS constructor_avg_points_5r FROM team c"""

CONSTRUCTOR_RELIABILITY_SQL = f"""WITH {ENTRANTS_SQL}
SELECT c.race_id, c.driver_id, c.rel::DOUBLE AS constructor_reliability_score FROM team c"""

CONSTRUCTOR_INDEX_SQL = f"""WITH {ENTRANTS_SQL}
SELECT c.race_id, c.driver_id, ({_TEAM_INDEX})::DOUBLE AS constructor_performance_index FROM team c"""

TRACK_HISTORY_SQL = f"""WITH {ENTRANTS_SQL}
SELECT race_id, driver_id, tp::DOUBLE AS track_avg_points, tpos::DOUBLE AS track_avg_finish_pos,
       tbest::INTEGER AS track_best_finish_pos, tn::INTEGER AS track_experience_races FROM trk"""

_LAP_MS_SQL = """(CASE
  WHEN regexp_full_match(trim(q3), '(\\d+):(\\d+)\\.(\\d+)') THEN
    CAST(regexp_extract(trim(q3), '(\\d+):(\\d+)\\.(\\d+)', 1) AS BIGINT) * 60000
    + CAST(regexp_extract(trim(q3), '(\\d+):(\\d+)\\.(\\d+)', 2) AS BIGINT) * 1000
    + CAST(left(rpad(regexp_extract(trim(q3), '(\\d+):(\\d+)\\.(\\d+)', 3), 3, '0'), 3) AS BIGINT)
  WHEN regexp_full_match(trim(q3), '(\\d+)\\.(\\d+)') THEN
    CAST(regexp_extract(trim(q3), '(\\d+)\\.(\\d+)', 1) AS BIGINT) * 1000
    + CAST(left(rpad(regexp_extract(trim(q3), '(\\d+)\\.(\\d+)', 2), 3, '0'), 3) AS BIGINT)
  WHEN regexp_full_match(trim(q3), '(\\d+):(\\d+):(\\d{3})') THEN
    CAST(regexp_extract(trim(q3), '(\\d+):(\\d+):(\\d{3})', 1) AS BIGINT) * 60000
    + CAST(regexp_extract(trim(q3), '(\\d+):(\\d+):(\\d{3})', 2) AS BIGINT) * 1000
    + CAST(regexp_extract(trim(q3), '(\\d+):(\\d+):(\\d{3})', 3) AS BIGINT)
END)"""

QUALIFYING_FEATURES_SQL = f"""WITH {ENTRANTS_SQL},
q AS (
  SELECT race_id, driver_id, position,
         CASE WHEN {_LAP_MS_SQL} > 0 AND {_LAP_MS_SQL} <= 300000 THEN {_LAP_MS_SQL} END AS q3_ms
  FROM qualifying
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY qualify_id DESC) = 1
),
qp AS (SELECT *, min(q3_ms) OVER (PARTITION BY race_id) AS pole FROM q)
SELECT t.race_id, t.driver_id, qp.position::INTEGER AS quali_position,
       (qp.q3_ms - qp.pole)::BIGINT AS quali_gap_to_pole_ms,
       CASE WHEN qp.position IS NOT NULL THEN greatest(0, 0.5 * (20 - qp.position)) END::DOUBLE
         AS grid_position_gain_potential
FROM e t LEFT JOIN qp ON qp.race_id = t.race_id AND qp.driver_id = t.driver_id"""

OVERALL_INDEX_SQL = f"""WITH {ENTRANTS_SQL}
SELECT d.race_id, d.driver_id,
  CASE WHEN ({_DRIVER_INDEX}) IS NOT NULL AND ({_TEAM_INDEX}) IS NOT NULL THEN
    0.35 * ({_DRIVER_INDEX}) + 0.35 * ({_TEAM_INDEX})
    + 0.2 * (CASE WHEN k.tp IS NULL THEN 100 WHEN k.tp = 0 THEN 50 ELSE least(100, 4 * k.tp) END)
    + least(10, 0.5 * k.tn) END::DOUBLE AS overall_strength_index
FROM drv d JOIN team c ON c.race_id = d.race_id AND c.driver_id = d.driver_id
JOIN trk k ON k.race_id = d.race_id AND k.driver_id = d.driver_id"""

RESULTS_HISTORY_SQL = """
WITH latest AS (
  SELECT * FROM results
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY result_id DESC) = 1
)
SELECT l.race_id, ra.year, ra.round, ra.date AS race_date, ra.circuit_id, l.driver_id, l.constructor_id,
       l.grid, l.position_order, l.points, l.laps, l.milliseconds, l.status
FROM latest l JOIN races ra ON ra.race_id = l.race_id
JOIN drivers d ON d.driver_id = l.driver_id
JOIN constructors c ON c.constructor_id = l.constructor_id
JOIN circuits ci ON ci.circuit_id = ra.circuit_id
WHERE ra.date < DATE '2100-01-01'
ORDER BY ra.date DESC, l.race_id DESC, l.driver_id
"""

RACE_ENTRIES_SQL = """
WITH ent AS (SELECT DISTINCT race_id, driver_id, constructor_id FROM results),
q AS (SELECT * FROM qualifying
      QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY qualify_id DESC) = 1)
SELECT ent.race_id, ent.driver_id, ent.constructor_id, ra.date AS race_date, ra.circuit_id,
       q.position AS quali_position, q.q3
FROM ent JOIN races ra ON ra.race_id = ent.race_id
LEFT JOIN q ON q.race_id = ent.race_id AND q.driver_id = ent.driver_id
"""


# ---------------------------------------------------------------------------
# Jobs over the whole feature table.


# Stored precision of each feature: decimal places, or None for an integer.
STORE_PRECISION = {
    "rolling_avg_points_5r": (5, 2), "rolling_avg_finish_pos_5r": (5, 2), "rolling_points_trend": (5, 2),
    "recent_form_points": (5, 2), "recent_form_finish_pos": (5, 2), "recent_form_quali_pos": (5, 2),
    "constructor_avg_points_5r": (5, 2), "constructor_reliability_score": (5, 2),
    "track_avg_points": (5, 2), "track_avg_finish_pos": (5, 2), "track_best_finish_pos": None,
    "track_experience_races": None, "lap_consistency_std": (12, 3), "avg_lap_time_ms": None,
    "fastest_lap_time_ms": None, "dnf_probability": (5, 4), "consecutive_finishes": None,
    "mechanical_dnf_rate": (5, 4), "quali_position": None, "quali_gap_to_pole_ms": None,
    "grid_position_gain_potential": (5, 2), "wet_race_experience": None, "wet_race_avg_points": (5, 2),
    "driver_performance_index": (8, 4), "constructor_performance_index": (8, 4),
    "overall_strength_index": (8, 4),
}


def store_columns(df: DataFrame) -> DataFrame:
    """Round each feature half away from zero to its stored precision and cast it."""
    cols = {}
    for f, prec in STORE_PRECISION.items():
        if prec is None:
            cols[f] = F.round(F.col(f).cast("double"), 0).cast("int")
        else:
            p, s = prec
            cols[f] = F.round(F.col(f).cast("double"), s).cast(f"decimal({p},{s})")
    return df.withColumns(cols)


def write_feature_store(spark: SparkSession, features: DataFrame, path: str, run_ts=None) -> None:
    """Upsert the feature rows by (race_id, driver_id) into a year-partitioned store with audit times."""
    rows = store_columns(features).select("race_id", "driver_id", "constructor_id", "year", *FT.FEATURES)
    sinks.upsert(spark, rows, path, ["race_id", "driver_id"], ["year"],
                 audit=("constructor_id", *FT.FEATURES), run_ts=run_ts)


def feature_store_write(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Compute and store the feature table (idempotent upsert); return the stored rows."""
    t = Tables(spark, root)
    path = store or work_dir(spark, "feature_store", store_tag(spark, root))
    ff = FT.feature_frame(t.results, t.races, t.drivers, t.qualifying, t.weather)
    write_feature_store(spark, ff, path)
    return spark.read.parquet(path).select(
        "race_id", "driver_id", "constructor_id", "rolling_avg_points_5r", "driver_performance_index",
        "constructor_performance_index", "overall_strength_index", "dnf_probability", "consecutive_finishes")


def training_set(spark: SparkSession, root: str, years: list[int] | None = None) -> DataFrame:
    """Features of each entrant with year, round, date and the targets, oldest race first."""
    t = Tables(spark, root)
    return FT.training_rows(FT.feature_frame(t.results, t.races, t.drivers, t.qualifying, t.weather), years)


def feature_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    e = FT.entrants(t.results, t.races, t.drivers)
    per_race = e.groupBy("race_id").agg(F.count(F.lit(1)).alias("feature_rows"))
    return per_race.select("race_id", "feature_rows",
                           e.agg(F.countDistinct("race_date")).scalar().alias("distinct_dates"),
                           e.agg(F.min("race_date")).scalar().alias("first_date"),
                           e.agg(F.max("race_date")).scalar().alias("last_date"))


def feature_sample(spark: SparkSession, root: str, n: int = 5000) -> DataFrame:
    """The first n feature rows (by race_id, driver_id) that have an overall strength index."""
    ft = feature_table(spark, root)
    return (ft.where(F.col("overall_strength_index").isNotNull())
              .orderBy("race_id", "driver_id").limit(n)
              .select("race_id", "driver_id", "overall_strength_index", "driver_performance_index",
                      "constructor_performance_index"))


def feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    return ST.correlation_matrix(feature_table(spark, root), FT.FEATURES)


INDEX_FEATURES = ("driver_performance_index", "constructor_performance_index", "overall_strength_index")


def feature_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    return ST.histogram(feature_table(spark, root), INDEX_FEATURES, bins)


def leakage_audit(spark: SparkSession, root: str, rel_tol: float = 1e-9) -> DataFrame:
    """Recompute every feature from strictly earlier races (as-of form) and count disagreements."""
    t = Tables(spark, root)
    stored = FT.feature_frame(t.results, t.races, t.drivers, t.qualifying, t.weather)
    hist = (FT.entrants(t.results, t.races, t.drivers)
            .join(wet_races(t.weather), "race_id", "left").withColumn("wet", F.coalesce("wet", F.lit(False))))
    probes = hist.select("race_id", "driver_id", "constructor_id", "circuit_id", "race_date")
    again = FT.asof_history_features(hist, probes)
    q = FT.qualifying_features(FT.chosen_qualifying(t.qualifying))
    again = again.join(q, KEY, "left")
    # Both sides are written once before they are compared: each is computed a single time, and the
    # two window plans over the same input never meet in one query (where reusing one side's
    # exchange for the other gave wrong counts).
    audit_dir = work_dir(spark, "audit", store_tag(spark, root))
    sinks.write_parquet(stored.select(*KEY, *[F.col(f).cast("double").alias(f) for f in FT.FEATURES]),
                        f"{audit_dir}/stored")
    sinks.write_parquet(again.select(*KEY, *[F.col(f).cast("double").alias(f"_r_{f}") for f in FT.FEATURES]),
                        f"{audit_dir}/recomputed")
    j = spark.read.parquet(f"{audit_dir}/stored").join(spark.read.parquet(f"{audit_dir}/recomputed"), KEY, "full")
    aggs = []
    for f in FT.FEATURES:
        x, y = F.col(f), F.col(f"_r_{f}")
        differ = (x.isNull() != y.isNull()) | (F.abs(x - y) > rel_tol * F.greatest(F.abs(x), F.abs(y)))
        aggs.append(F.count(F.when(F.coalesce(differ, F.lit(False)), 1)).alias(f))
    counts = j.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col("_rows").alias("rows_compared"), F.col(f).alias("mismatches"))
        for f in FT.FEATURES])))


def upcoming_race_features(spark: SparkSession, root: str) -> DataFrame:
    """Features for entry lists (qualifying rows) of races that have no results yet."""
    t = Tables(spark, root)
    entries = (FT.chosen_qualifying(t.qualifying)
               .join(t.results.select("race_id"), "race_id", "left_anti")
               .join(t.races.select("race_id", F.col("date").alias("race_date"), "circuit_id"), "race_id")
               .select("race_id", "driver_id", "constructor_id", "circuit_id", "race_date"))
    hist = FT.entrants(t.results, t.races, t.drivers).withColumn("wet", F.lit(False))
    return FT.asof_history_features(hist, entries).select(
        "race_id", "driver_id", "rolling_avg_points_5r", "constructor_avg_points_5r",
        "track_experience_races", "overall_strength_index")


_QUALI_CTES = f"""
q AS (
  SELECT race_id, driver_id, position,
         CASE WHEN {_LAP_MS_SQL} > 0 AND {_LAP_MS_SQL} <= 300000 THEN {_LAP_MS_SQL} END AS q3_ms
  FROM qualifying
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY qualify_id DESC) = 1
),
qp AS (SELECT *, min(q3_ms) OVER (PARTITION BY race_id) AS pole FROM q)"""

FEATURE_TABLE_CTES = f"""{ENTRANTS_SQL},
dh AS (
  SELECT t.race_id, t.driver_id, {_DRIVER_ROLLING_COLS}, {_POINTS_TREND_COLS}, {_RECENT_FORM_COLS},
    {_PACE_STATS_COLS}, {_DNF_RATES_COLS}, {_FINISH_STREAK_COLS}, {_WET_RACE_HISTORY_COLS}
  FROM e t LEFT JOIN h ON h.race_id = t.race_id AND h.driver_id = t.driver_id
  GROUP BY t.race_id, t.driver_id
),{_QUALI_CTES},
ft AS (
  SELECT x.race_id, x.driver_id, x.constructor_id, ra.year, ra.round, x.race_date, x.grid, x.position, x.points,
    dh.rolling_avg_points_5r, dh.rolling_avg_finish_pos_5r, dh.rolling_points_trend,
    dh.recent_form_points, dh.recent_form_finish_pos, dh.recent_form_quali_pos,
    dh.lap_consistency_std, dh.avg_lap_time_ms, dh.fastest_lap_time_ms,
    dh.dnf_probability, dh.mechanical_dnf_rate, dh.consecutive_finishes,
    ({_DRIVER_INDEX})::DOUBLE AS driver_performance_index,
    dh.wet_race_experience, dh.wet_race_avg_points,
    c.m::DOUBLE AS constructor_avg_points_5r, c.rel::DOUBLE AS constructor_reliability_score,
    ({_TEAM_INDEX})::DOUBLE AS constructor_performance_index,
    k.tp::DOUBLE AS track_avg_points, k.tpos::DOUBLE AS track_avg_finish_pos,
    k.tbest::INTEGER AS track_best_finish_pos, k.tn::INTEGER AS track_experience_races,
    qp.position::INTEGER AS quali_position, (qp.q3_ms - qp.pole)::BIGINT AS quali_gap_to_pole_ms,
    CASE WHEN qp.position IS NOT NULL THEN greatest(0, 0.5 * (20 - qp.position)) END::DOUBLE
      AS grid_position_gain_potential,
    CASE WHEN ({_DRIVER_INDEX}) IS NOT NULL AND ({_TEAM_INDEX}) IS NOT NULL THEN
      0.35 * ({_DRIVER_INDEX}) + 0.35 * ({_TEAM_INDEX})
      + 0.2 * (CASE WHEN k.tp IS NULL THEN 100 WHEN k.tp = 0 THEN 50 ELSE least(100, 4 * k.tp) END)
      + least(10, 0.5 * k.tn) END::DOUBLE AS overall_strength_index
  FROM e x JOIN races ra ON ra.race_id = x.race_id
  JOIN dh ON dh.race_id = x.race_id AND dh.driver_id = x.driver_id
  JOIN drv d ON d.race_id = x.race_id AND d.driver_id = x.driver_id
  JOIN team c ON c.race_id = x.race_id AND c.driver_id = x.driver_id
  JOIN trk k ON k.race_id = x.race_id AND k.driver_id = x.driver_id
  LEFT JOIN qp ON qp.race_id = x.race_id AND qp.driver_id = x.driver_id
)"""

FEATURE_TABLE_SQL = f"""WITH {FEATURE_TABLE_CTES}
SELECT race_id, driver_id, constructor_id, {", ".join(FT.FEATURES)} FROM ft"""

TRAINING_SET_SQL = f"""WITH {FEATURE_TABLE_CTES}
SELECT race_id, driver_id, year, round, race_date, grid::INTEGER AS starting_position,
       CASE WHEN position = 1 THEN 1 ELSE 0 END::INTEGER AS is_winner,
       CASE WHEN position <= 3 THEN 1 ELSE 0 END::INTEGER AS is_top3, points::DOUBLE AS points,
       constructor_id, {", ".join(FT.FEATURES)}
FROM ft ORDER BY race_date, race_id, driver_id"""

FEATURE_SAMPLE_SQL = f"""WITH {FEATURE_TABLE_CTES}
SELECT race_id, driver_id, overall_strength_index, driver_performance_index, constructor_performance_index
FROM ft WHERE overall_strength_index IS NOT NULL ORDER BY race_id, driver_id LIMIT 5000"""

FEATURE_COVERAGE_SQL = f"""WITH {ENTRANTS_SQL}
SELECT race_id, count(*)::BIGINT AS feature_rows,
       (SELECT count(DISTINCT race_date) FROM e)::BIGINT AS distinct_dates,
       (SELECT min(race_date) FROM e) AS first_date, (SELECT max(race_date) FROM e) AS last_date
FROM e GROUP BY race_id"""

FEATURE_CORRELATION_SQL = f"""WITH {FEATURE_TABLE_CTES},
lf AS (UNPIVOT (SELECT race_id, driver_id, {", ".join(f"{f}::DOUBLE AS {f}" for f in FT.FEATURES)} FROM ft)
       ON COLUMNS(* EXCLUDE (race_id, driver_id)) INTO NAME feature VALUE v),
names AS (SELECT unnest([{", ".join(f"'{f}'" for f in FT.FEATURES)}]) AS feature),
pairs AS (SELECT a.feature AS feature_a, b.feature AS feature_b FROM names a, names b WHERE a.feature <> b.feature),
stats AS (
  SELECT a.feature AS feature_a, b.feature AS feature_b,
         regr_sxy(a.v, b.v) AS sxy, regr_sxx(a.v, b.v) AS sxx, regr_syy(a.v, b.v) AS syy
  FROM lf a JOIN lf b ON a.race_id = b.race_id AND a.driver_id = b.driver_id AND a.feature <> b.feature
  GROUP BY a.feature, b.feature
)
SELECT p.feature_a, p.feature_b,
       CASE WHEN s.sxx * s.syy > 0 THEN s.sxy / sqrt(s.sxx * s.syy) END::DOUBLE AS corr
FROM pairs p LEFT JOIN stats s ON s.feature_a = p.feature_a AND s.feature_b = p.feature_b"""

FEATURE_HISTOGRAM_SQL = f"""WITH {FEATURE_TABLE_CTES},
lf AS (UNPIVOT (SELECT driver_performance_index, constructor_performance_index, overall_strength_index FROM ft)
       ON COLUMNS(*) INTO NAME feature VALUE v),
st AS (SELECT feature, min(v) AS lo, max(v) AS hi FROM lf WHERE v IS NOT NULL GROUP BY feature),
bins AS (SELECT st.*, b.bin FROM st, (SELECT unnest(range(1, 51)) AS bin) b),
cnt AS (
  SELECT lf.feature,
         CASE WHEN st.hi > st.lo THEN least(50, floor((lf.v - st.lo) * 50 / (st.hi - st.lo))::INTEGER + 1) ELSE 1 END AS bin,
         count(*) AS n
  FROM lf JOIN st ON st.feature = lf.feature WHERE lf.v IS NOT NULL GROUP BY ALL
)
SELECT bins.feature, bins.bin::INTEGER AS bin,
       CASE WHEN hi > lo THEN lo + (bins.bin - 1) * (hi - lo) / 50 ELSE lo END AS low,
       CASE WHEN hi > lo THEN lo + bins.bin * (hi - lo) / 50 ELSE lo END AS high,
       coalesce(cnt.n, 0)::BIGINT AS count
FROM bins LEFT JOIN cnt ON cnt.feature = bins.feature AND cnt.bin = bins.bin"""
