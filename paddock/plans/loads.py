"""Bulk loads of many requests at once: the lap-timing feed, the timing library, and the log of what they held.

One Spark job loads all requests of a table.  A request that fails, or a round
that lacks a part, never stops the others; the manifest says what became of
each.  Stored rows are replaced by key in the years that a load touches, so a
load can be run again at any time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.cleaning import dedup_keep_last, standardize_lap_times
from paddock.session import store_tag, work_dir
from paddock.sources import feed as FD
from paddock.sources import lap_feed as LF
from paddock.sources import sinks, timing
from paddock.sources.tables import Tables

ROUND = ["series_id", "year", "round"]


def _store(spark: SparkSession, root: str, name: str) -> str:
    return work_dir(spark, "loads", store_tag(spark, root), name)


def load_lap_feed(spark: SparkSession, root: str, store: str) -> None:
    """Load every complete request of the lap feed into the tables below `store`.

    `raw`: the pages as fetched.  `pages`: the latest of each, parsed once.
    `loaded`: the feed's laps.  `laps`: the stored laps with the feed's in place of
    those of the same race, driver and lap.  `broken_pages` and `unmatched` hold what
    could not be loaded.  `manifest`: per request its pages, records and status.
    """
    t = Tables(spark, root)
    sinks.write_parquet(t.lap_feed, f"{store}/raw", ["year"])
    sinks.write_parquet(LF.parse_requests(spark.read.parquet(f"{store}/raw")), f"{store}/pages", ["year"])
    pages = spark.read.parquet(f"{store}/pages")
    sinks.write_parquet(pages.where("not valid").select(*ROUND, "page_offset", "fetched_at", "payload"), f"{store}/broken_pages")

    entries = LF.lap_entries(pages, t.races, t.drivers)
    sinks.write_parquet(entries.where(~LF.is_placed()), f"{store}/unmatched")
    sinks.write_parquet(LF.last_entries(entries).select(*LF.LAP_COLUMNS, *ROUND), f"{store}/loaded", ["year"])
    loaded = spark.read.parquet(f"{store}/loaded")
    if not sinks.table_exists(spark, f"{store}/laps"):
        stored = standardize_lap_times(dedup_keep_last(t.lap_times, LF.LAP_KEY, ["lap_time_id"]))
        years = t.races.groupBy("race_id").agg(F.min("year").alias("year"))
        sinks.write_parquet(stored.join(years, "race_id", "left").select(*LF.LAP_COLUMNS, "year"), f"{store}/laps", ["year"])
    sinks.upsert(spark, loaded.select(*LF.LAP_COLUMNS, "year"), f"{store}/laps", LF.LAP_KEY, ["year"])

    counts = loaded.groupBy(*ROUND).agg(F.count("*").alias("found"))
    requests = pages.groupBy(*ROUND).agg(F.count("*").alias("pages"), F.min("complete").alias("complete")).join(counts, ROUND, "left")
    sinks.write_parquet(requests.select(
        *ROUND, "pages", F.coalesce("found", F.lit(0)).alias("record_count"),
        F.when(~F.col("complete"), "failed").when(F.col("found") > 0, "success").otherwise("empty").alias("status")), f"{store}/manifest")


def ingest_lap_feed(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The laps that the lap feed's complete requests hold, after merging them into the stored laps."""
    store = store or _store(spark, root, "lap_feed")
    load_lap_feed(spark, root, store)
    return spark.read.parquet(f"{store}/loaded").select(*LF.LAP_COLUMNS)


# What each part of the timing library must have to be loaded.
TIMING_PARTS = {
    "laps": ("timing_laps", timing.timing_laps, ("DriverNumber", "LapNumber", "LapTime")),
    "weather": ("timing_weather", timing.timing_weather, ("Time",)),
    "events": ("timing_events", timing.timing_events, ("EventName", "EventDate")),
}
TIMING_LAP_ORDER = (
    "driver_number", "lap_number", "driver_code", "team", "lap_time", "stint", "pit_out_time", "pit_in_time", "sector1_time", "sector2_time",
    "sector3_time", "speed_i1", "speed_i2", "speed_fl", "speed_st", "tyre_compound", "tyre_life", "fresh_tyre", "track_status", "deleted", "is_accurate")


def load_timing_parts(spark: SparkSession, frames: dict[str, DataFrame], store: str) -> DataFrame:
    """Store the laps, weather and events of every round that has them; returns the manifest.

    A round's rows replace its stored ones.  The manifest has a row per round and
    part: `success`, `missing` (the round has no such rows) or `failed` (required
    columns are absent, so no round of that part is loaded).
    """
    counted = []
    for part, (_, convert, required) in TIMING_PARTS.items():
        frame = frames[part]
        complete = set(required) <= set(frame.columns)
        if complete:
            sinks.upsert(spark, convert(frame), f"{store}/{part}", ROUND, ["year"])
        counted.append(frame.groupBy(*ROUND).agg(F.count("*").alias("rows")).withColumns({"part": F.lit(part), "complete": F.lit(complete)}))
    seen = counted[0].unionByName(counted[1]).unionByName(counted[2])
    parts = F.explode(F.array(*map(F.lit, TIMING_PARTS)))
    every = seen.select(*ROUND).distinct().withColumn("part", parts)
    manifest = every.join(seen, [*ROUND, "part"], "left").select(
        *ROUND, F.col("part").alias("entity"), F.when(F.col("complete"), F.col("rows")).otherwise(0).alias("record_count"),
        F.when(F.col("complete"), "success").when(~F.col("complete"), "failed").otherwise("missing").alias("status"))
    sinks.write_parquet(manifest, f"{store}/manifest")
    return spark.read.parquet(f"{store}/manifest")


def ingest_timing_season(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The timing library's laps of all rounds, typed and renamed, after storing them with weather and events."""
    store = store or _store(spark, root, "timing")
    t = Tables(spark, root)
    load_timing_parts(spark, {part: t[table] for part, (table, *_) in TIMING_PARTS.items()}, store)
    return spark.read.parquet(f"{store}/laps").select(*ROUND, *TIMING_LAP_ORDER)


TIMING_LAPS_SQL = """
SELECT series_id, year, round, DriverNumber AS driver_number, LapNumber AS lap_number, Driver AS driver_code, Team AS team,
       trunc(LapTime / 1000)::BIGINT AS lap_time, Stint AS stint, trunc(PitOutTime / 1000)::BIGINT AS pit_out_time,
       trunc(PitInTime / 1000)::BIGINT AS pit_in_time, trunc(Sector1Time / 1000)::BIGINT AS sector1_time,
       trunc(Sector2Time / 1000)::BIGINT AS sector2_time, trunc(Sector3Time / 1000)::BIGINT AS sector3_time,
       SpeedI1 AS speed_i1, SpeedI2 AS speed_i2, SpeedFL AS speed_fl, SpeedST AS speed_st, Compound AS tyre_compound,
       TyreLife AS tyre_life, FreshTyre AS fresh_tyre, TrackStatus AS track_status, Deleted AS deleted, IsAccurate AS is_accurate
FROM timing_laps"""

FIRST_ERRORS = 10


def _wrong(c: Column) -> Column:
    return c.isNotNull() & c.try_cast("double").isNull()


def _first_wrong(fields: dict[str, Column]) -> Column:
    return F.coalesce(*[F.when(bad, F.lit(name)) for name, bad in fields.items()])


def results_records(feed: DataFrame) -> DataFrame:
    """Every result of the results feed's latest pages, with the first `field` that is wrong; a broken page is one record."""
    pages = FD.parse_pages(feed).withColumn("round", F.lit(0))
    results = F.flatten(F.transform("doc.MRData.RaceTable.Races", lambda race: F.coalesce(race["Results"], F.array())))
    r = F.col("r")
    wrong = _first_wrong({"driverId": r["Driver"]["driverId"].isNull()} | {c: _wrong(r[c]) for c in ("grid", "points", "laps")})
    return _records(pages, results, "r", wrong)


def lap_records(feed: DataFrame) -> DataFrame:
    """Every timing of the lap feed's latest pages, likewise."""
    t = F.col("t")
    return _records(LF.parse_requests(feed), F.col("timings"), "t", _first_wrong({"driverId": t["driver_ref"].isNull(), "number": _wrong(t["number"])}))


def _records(pages: DataFrame, entries: Column, name: str, wrong: Column) -> DataFrame:
    kept = pages.where("valid").select(*ROUND, "page_offset", F.posexplode_outer(entries).alias("place", name))
    found = kept.select(*ROUND, "page_offset", (F.col("place") + 1).alias("entry"), F.when(F.col("place").isNotNull(), wrong).alias("field"))
    return found.unionByName(pages.where("not valid").select(*ROUND, "page_offset", F.lit(0).alias("entry"), F.lit("payload").alias("field")))


def request_log(records: DataFrame) -> DataFrame:
    """Per request: records processed and failed, success rate, status, and the first ten failures in page order."""
    first = Window.partitionBy(*ROUND, F.col("field").isNull()).orderBy("page_offset", "entry")
    ranked = records.withColumn("nth", F.row_number().over(first))
    failure = F.when(F.col("field").isNotNull() & (F.col("nth") <= FIRST_ERRORS), F.struct("page_offset", "entry", "field"))
    good, bad = F.count_if(F.col("field").isNull() & F.col("entry").isNotNull()), F.count_if(F.col("field").isNotNull())
    return (ranked.groupBy(*ROUND).agg(good.alias("records_processed"), bad.alias("records_failed"), F.array_sort(F.collect_list(failure)).alias("errors"))
            .withColumn("success_rate", F.coalesce(F.try_divide("records_processed", F.col("records_processed") + F.col("records_failed")), F.lit(0.0)))
            .withColumn("status", F.when(F.col("records_failed") > 0, "failed").otherwise("completed")))


def ingestion_run_log(spark: SparkSession, root: str, run_table: str | None = None) -> DataFrame:
    """Log what every request of both feeds held; each run appends its rows to the run table under an id of its own.

    Errors name the page, the place and the field, never the value, so no secret
    gets into the log.  The duration is that of reading the request's feed.
    """
    t = Tables(spark, root)
    table, run_id = run_table or _store(spark, root, "runs"), uuid.uuid4().hex
    for source, records in (("results", results_records(t.race_feed)), ("laps", lap_records(t.lap_feed))):
        began = time.monotonic()
        staged, path = sinks.stage(spark, request_log(records), table.rstrip("/") + "_staged")
        taken = time.monotonic() - began
        sinks.append_rows(staged.select(F.lit(source).alias("source"), *ROUND, "records_processed", "records_failed", "success_rate", "status", "errors",
                                        F.lit(taken).alias("duration_seconds"), F.lit(run_id).alias("run_id")), table)
        sinks.remove_own(spark, path)
    return spark.read.parquet(table).where(F.col("run_id") == run_id).drop("run_id")
