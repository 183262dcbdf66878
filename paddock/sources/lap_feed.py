"""The paged lap-timing feed: pages of one request per race, flattened into laps.

A request is one (series_id, year, round).  Only the latest fetch of each page
counts, and a request with a broken page fails as a whole, while the others go
on.  Each payload is parsed once, into the timings that its page holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.laptime import lap_time_ms
from paddock.operators.cleaning import dedup_keep_last
from paddock.sources.feed import PAYLOAD_SCHEMA, _absent_zero

REQUEST = ["series_id", "year", "round"]
LAP_KEY = ["race_id", "driver_id", "lap"]
LAP_COLUMNS = [*LAP_KEY, "position", "time", "milliseconds"]


def parse_requests(feed: DataFrame) -> DataFrame:
    """Latest pages with their `timings`, whether the page is `valid` JSON, and whether all pages of its request are (`complete`)."""
    latest = dedup_keep_last(feed, [*REQUEST, "page_offset"], ["fetched_at"])
    doc = F.from_json("payload", PAYLOAD_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    timing = lambda lap: lambda t: F.struct(
        lap["number"].alias("number"), t["driverId"].alias("driver_ref"), t["position"].alias("position"), t["time"].alias("time"))
    in_lap = lambda lap: F.transform(F.coalesce(lap["Timings"], F.array()), timing(lap))
    laps = F.flatten(F.transform("doc.MRData.RaceTable.Races", lambda race: F.coalesce(race["Laps"], F.array())))
    valid = F.coalesce(F.col("doc").isNotNull() & F.col("doc._corrupt_record").isNull(), F.lit(False))
    return (latest.withColumn("doc", doc).select(*REQUEST, "page_offset", "fetched_at", "payload", valid.alias("valid"), F.flatten(F.transform(laps, in_lap)).alias("timings"))
            .withColumn("complete", F.min("valid").over(Window.partitionBy(*REQUEST))))


def lap_entries(pages: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """One row per timing of the complete requests, with race_id and driver_id (the smallest that matches, NULL without one)."""
    race_ids = races.groupBy(*REQUEST).agg(F.min("race_id").alias("race_id"))
    driver_ids = drivers.groupBy("driver_ref").agg(F.min("driver_id").alias("driver_id"))
    entries = pages.where("complete").select(*REQUEST, "page_offset", F.posexplode("timings").alias("place", "t"))
    return (entries.select(*REQUEST, "page_offset", "place", "t.driver_ref", F.col("t.number").alias("number"),
                           _absent_zero(F.col("t.number"), "int").alias("lap"), _absent_zero(F.col("t.position"), "int").alias("position"),
                           "t.time", lap_time_ms(F.col("t.time")).alias("milliseconds"))
            .join(race_ids, REQUEST, "left").join(driver_ids, "driver_ref", "left"))


def is_placed():
    """Entries that have a race, a driver and a numeric lap."""
    return F.col("race_id").isNotNull() & F.col("driver_id").isNotNull() & F.col("lap").isNotNull()


def last_entries(entries: DataFrame) -> DataFrame:
    """One row per race, driver and lap: the last by page and place in the page."""
    return dedup_keep_last(entries.where(is_placed()), LAP_KEY, ["page_offset", "place"])
