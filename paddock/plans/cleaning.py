"""Cleaning jobs over the stored results and laps, with their quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.masking import mask_json
from paddock.operators import cleaning as C
from paddock.operators import quality as Q
from paddock.operators.analytics import latest_results
from paddock.session import store_tag, work_dir
from paddock.sources import sinks
from paddock.sources.tables import Tables

RESULT_COLUMNS = ["result_id", "race_id", "driver_id", "constructor_id", "grid", "position", "position_order",
                  "points", "laps", "milliseconds", "status"]


def standardize_lap_times(spark: SparkSession, root: str) -> DataFrame:
    laps = Tables(spark, root).lap_times
    return C.standardize_lap_times(laps).select("lap_time_id", "race_id", "driver_id", "lap", "time", "milliseconds")


def _lap_ms_sql(col: str) -> str:
    pats = ("'^(\\d+):(\\d+)\\.(\\d+)$'", "'^(\\d+)\\.(\\d+)$'", "'^(\\d+):(\\d+):(\\d{3})$'")
    s = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    p1, p2, p3 = pats
    v = (f"CASE WHEN regexp_matches({s}, {p1}) THEN "
         f"TRY_CAST(regexp_extract({s}, {p1}, 1) AS HUGEINT) * 60000 + TRY_CAST(regexp_extract({s}, {p1}, 2) AS HUGEINT) * 1000 "
         f"+ TRY_CAST(left(rpad(regexp_extract({s}, {p1}, 3), 3, '0'), 3) AS HUGEINT) "
         f"WHEN regexp_matches({s}, {p2}) THEN "
         f"TRY_CAST(regexp_extract({s}, {p2}, 1) AS HUGEINT) * 1000 + TRY_CAST(left(rpad(regexp_extract({s}, {p2}, 2), 3, '0'), 3) AS HUGEINT) "
         f"WHEN regexp_matches({s}, {p3}) THEN "
         f"TRY_CAST(regexp_extract({s}, {p3}, 1) AS HUGEINT) * 60000 + TRY_CAST(regexp_extract({s}, {p3}, 2) AS HUGEINT) * 1000 "
         f"+ TRY_CAST(regexp_extract({s}, {p3}, 3) AS HUGEINT) END")
    return f"(CASE WHEN ({v}) > 0 AND ({v}) <= 300000 THEN ({v})::BIGINT END)"


STANDARDIZE_LAP_TIMES_SQL = f"""
SELECT lap_time_id, race_id, driver_id, lap, time, coalesce(milliseconds, {_lap_ms_sql('time')}) AS milliseconds
FROM lap_times"""


def dedup_results_keep_last(spark: SparkSession, root: str) -> DataFrame:
    """One row per (race_id, driver_id): the largest result_id, unchanged."""
    return latest_results(Tables(spark, root).results, RESULT_COLUMNS).select(*RESULT_COLUMNS)


def dedup_results_report(spark: SparkSession, root: str) -> DataFrame:
    """Input rows, output rows and rows removed by the de-duplication."""
    r = Tables(spark, root).results
    return C.count_removed(r, latest_results(r, RESULT_COLUMNS))


DEDUP_RESULTS_KEEP_LAST_SQL = f"""
SELECT {", ".join(RESULT_COLUMNS)} FROM results
QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY result_id DESC) = 1"""


def impute_grid_median(spark: SparkSession, root: str) -> DataFrame:
    r = latest_results(Tables(spark, root).results, ["grid"])
    return C.impute_median(r, ["grid"]).select("result_id", "grid")


IMPUTE_GRID_MEDIAN_SQL = """
WITH l AS (SELECT * FROM results
           QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY result_id DESC) = 1)
SELECT result_id, coalesce(grid::DOUBLE, (SELECT median(grid::DOUBLE) FROM l)) AS grid FROM l"""


def impute_lap_group_median(spark: SparkSession, root: str) -> DataFrame:
    laps = Tables(spark, root).lap_times.select("lap_time_id", "race_id", "driver_id", "milliseconds")
    return C.impute_group_median(laps, "milliseconds", ["race_id", "driver_id"]).select("lap_time_id", "milliseconds")


IMPUTE_LAP_GROUP_MEDIAN_SQL = """
WITH g AS (SELECT lap_time_id, coalesce(milliseconds::DOUBLE,
             median(milliseconds::DOUBLE) OVER (PARTITION BY race_id, driver_id)) AS ms FROM lap_times)
SELECT lap_time_id, coalesce(ms, (SELECT median(ms) FROM g)) AS milliseconds FROM g"""


def forward_fill_lap_position(spark: SparkSession, root: str) -> DataFrame:
    laps = Tables(spark, root).lap_times.select("lap_time_id", "race_id", "driver_id", "lap", "position")
    return C.forward_fill(laps, "position", ["race_id", "driver_id"], ["lap", "lap_time_id"])


FORWARD_FILL_LAP_POSITION_SQL = """
SELECT lap_time_id, race_id, driver_id, lap,
       last_value(position IGNORE NULLS) OVER (PARTITION BY race_id, driver_id ORDER BY lap, lap_time_id
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS position
FROM lap_times"""


RESULTS_RACE_MEDIAN_COLUMNS = ("position", "position_order", "laps", "fastest_lap_speed")


def clean_results_frame(results: DataFrame) -> DataFrame:
    """De-duplicate, then fill by the results preset; present values never change."""
    cols = ["grid", "position", "position_order", "laps", "milliseconds", "fastest_lap_speed", "points", "status"]
    r = latest_results(results, cols)
    r = C.impute_median(r, ["grid"])
    for c in RESULTS_RACE_MEDIAN_COLUMNS:
        r = C.impute_group_median(r, c, ["race_id"])
    r = C.impute_group_median(r, "milliseconds", ["race_id", "driver_id"])
    r = r.withColumn("points", F.col("points").cast("double"))
    r = C.impute_constant(r, {"points": 0.0, "status": "Unknown"})
    return r.select("result_id", "race_id", "driver_id", "grid", "position", "position_order", "laps",
                    "milliseconds", "fastest_lap_speed", "points", "status")


def clean_results_job(spark: SparkSession, results: DataFrame, out: str) -> DataFrame:
    """Write the cleaned results and its reports below ``out``; return the cleaned rows."""
    cleaned = clean_results_frame(results)
    sinks.write_parquet(cleaned, f"{out}/results")
    stored = spark.read.parquet(f"{out}/results")
    report = (C.count_removed(results, stored)
              .select(F.col("duplicates_removed"), F.col("rows_final"), F.lit(0).cast("long").alias("rows_dropped")))
    sinks.write_parquet(report, f"{out}/report")
    sinks.write_parquet(Q.profile_table(results), f"{out}/profile")
    sinks.write_parquet(Q.range_checks({
        "results.negative_points": (stored, F.col("points") < 0),
        "results.grid_range": (stored, (F.col("grid") < 0) | (F.col("grid") > 30)),
        "results.position_order_range": (stored, (F.col("position_order") < 1) | (F.col("position_order") > 30)),
    }), f"{out}/range_checks")
    return stored


def clean_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return clean_results_job(spark, t.results, out or work_dir(spark, "clean", store_tag(spark, root), "results"))


CLEAN_RESULTS_SQL = """
WITH l AS (SELECT * FROM results
           QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY result_id DESC) = 1),
g1 AS (SELECT *,
         coalesce(position::DOUBLE, median(position::DOUBLE) OVER (PARTITION BY race_id)) AS pos1,
         coalesce(position_order::DOUBLE, median(position_order::DOUBLE) OVER (PARTITION BY race_id)) AS po1,
         coalesce(laps::DOUBLE, median(laps::DOUBLE) OVER (PARTITION BY race_id)) AS laps1,
         coalesce(fastest_lap_speed::DOUBLE, median(fastest_lap_speed::DOUBLE) OVER (PARTITION BY race_id)) AS fls1,
         coalesce(milliseconds::DOUBLE, median(milliseconds::DOUBLE) OVER (PARTITION BY race_id, driver_id)) AS ms1
       FROM l)
SELECT result_id, race_id, driver_id,
       coalesce(grid::DOUBLE, (SELECT median(grid::DOUBLE) FROM l)) AS grid,
       coalesce(pos1, (SELECT median(pos1) FROM g1)) AS position,
       coalesce(po1, (SELECT median(po1) FROM g1)) AS position_order,
       coalesce(laps1, (SELECT median(laps1) FROM g1)) AS laps,
       coalesce(ms1, (SELECT median(ms1) FROM g1)) AS milliseconds,
       coalesce(fls1, (SELECT median(fls1) FROM g1)) AS fastest_lap_speed,
       coalesce(points, 0)::DOUBLE AS points, coalesce(status, 'Unknown') AS status
FROM g1"""


def clean_lap_times_frame(laps: DataFrame) -> DataFrame:
    l = C.standardize_lap_times(laps.select("lap_time_id", "race_id", "driver_id", "lap", "position",
                                            "time", "milliseconds"))
    l = C.dedup_keep_last(l, ["race_id", "driver_id", "lap"], ["lap_time_id"])
    l = C.forward_fill(l, "position", ["race_id", "driver_id"], ["lap"])
    l = C.impute_group_median(l, "milliseconds", ["race_id", "driver_id"])
    return l.select("race_id", "driver_id", "lap", "position", "milliseconds")


def clean_lap_times(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse, de-duplicate and fill laps; write the table, its counts and range checks."""
    laps = Tables(spark, root).lap_times
    out = out or work_dir(spark, "clean", store_tag(spark, root), "lap_times")
    sinks.write_parquet(clean_lap_times_frame(laps), f"{out}/lap_times")
    stored = spark.read.parquet(f"{out}/lap_times")
    sinks.write_parquet(C.count_removed(laps, stored), f"{out}/report")
    sinks.write_parquet(Q.range_checks({
        "lap_times.nonpositive_ms": (stored, F.col("milliseconds") <= 0),
        "lap_times.lap_range": (stored, (F.col("lap") < 1) | (F.col("lap") > 100)),
    }), f"{out}/range_checks")
    return stored


CLEAN_LAP_TIMES_SQL = f"""
WITH p AS (SELECT *, coalesce(milliseconds, {_lap_ms_sql('time')}) AS ms0 FROM lap_times),
d AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, lap ORDER BY lap_time_id DESC) = 1),
f AS (SELECT race_id, driver_id, lap,
        last_value(position IGNORE NULLS) OVER (PARTITION BY race_id, driver_id ORDER BY lap
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS position,
        coalesce(ms0::DOUBLE, median(ms0::DOUBLE) OVER (PARTITION BY race_id, driver_id)) AS ms1
      FROM d)
SELECT race_id, driver_id, lap, position, coalesce(ms1, (SELECT median(ms1) FROM f)) AS milliseconds FROM f"""


def mask_sensitive(spark: SparkSession, root: str) -> DataFrame:
    feed = Tables(spark, root).race_feed
    return feed.select("series_id", "year", "page_offset", "fetched_at", mask_json(F.col("payload")).alias("payload"))


def approx_lap_medians(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median lap time per (race, driver), rank error within 1/accuracy of the count."""
    laps = Tables(spark, root).lap_times.where(F.col("milliseconds").isNotNull())
    return (laps.groupBy("race_id", "driver_id")
            .agg(F.count("milliseconds").alias("laps"),
                 F.percentile_approx("milliseconds", 0.5, accuracy).cast("bigint").alias("median_ms")))



def driver_lap_pace(spark: SparkSession, root: str) -> DataFrame:
    """Per driver and race, from laps de-duplicated (latest row per lap) with times completed from strings:
    timed laps, best, mean and sample spread of lap milliseconds."""
    laps = C.standardize_lap_times(Tables(spark, root).lap_times.select("lap_time_id", "race_id", "driver_id", "lap",
                                                                       "time", "milliseconds"))
    laps = C.dedup_keep_last(laps, ["race_id", "driver_id", "lap"], ["lap_time_id"])
    ms = F.col("milliseconds")
    return (laps.groupBy("race_id", "driver_id")
            .agg(F.count(ms).alias("timed_laps"), F.min(ms).alias("best_lap_ms"), F.avg(ms).alias("mean_lap_ms"),
                 F.stddev_samp(ms).alias("lap_std_ms")))


DRIVER_LAP_PACE_SQL = f"""
WITH p AS (SELECT *, coalesce(milliseconds, {_lap_ms_sql('time')}) AS ms FROM lap_times),
d AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, lap ORDER BY lap_time_id DESC) = 1)
SELECT race_id, driver_id, count(ms)::BIGINT AS timed_laps, min(ms)::BIGINT AS best_lap_ms, avg(ms) AS mean_lap_ms,
       stddev_samp(ms) AS lap_std_ms
FROM d GROUP BY race_id, driver_id"""


def qualifying_times(spark: SparkSession, root: str) -> DataFrame:
    """Latest qualifying row per race and driver with q1, q2, q3 in milliseconds and the best of them."""
    from paddock.functions.laptime import lap_time_ms
    q = C.dedup_keep_last(Tables(spark, root).qualifying.select("qualify_id", "race_id", "driver_id", "position",
                                                                "q1", "q2", "q3"),
                          ["race_id", "driver_id"], ["qualify_id"])
    cols = {c: lap_time_ms(F.col(c)) for c in ("q1", "q2", "q3")}
    return q.select("race_id", "driver_id", "position", *[v.alias(f"{k}_ms") for k, v in cols.items()],
                    F.least(*cols.values()).alias("best_ms"))


QUALIFYING_TIMES_SQL = f"""
WITH q AS (SELECT * FROM qualifying
           QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY qualify_id DESC) = 1),
t AS (SELECT race_id, driver_id, position, {_lap_ms_sql('q1')} AS q1_ms, {_lap_ms_sql('q2')} AS q2_ms,
             {_lap_ms_sql('q3')} AS q3_ms FROM q)
SELECT *, least(q1_ms, q2_ms, q3_ms) AS best_ms FROM t"""
