import datetime as dt
import json
import os
import re
import tempfile

import duckdb
import pytest

from conftest import check_against_sql
from paddock.plans import loads
from paddock.sources import lap_feed as LF

FEED = "series_id long, year int, round int, page_offset int, fetched_at timestamp, payload string"


@pytest.fixture
def store():
    return os.path.join(tempfile.mkdtemp(prefix="paddock-loads-", dir=os.environ.get("TMPDIR", "/tmp")), "store")


def page(laps):
    return json.dumps({"MRData": {"RaceTable": {"Races": [{"season": "2024", "round": "1", "Laps": laps}]}}})


def lap(number, *timings):
    return {"number": number, "Timings": [dict(zip(("driverId", "position", "time"), t)) for t in timings]}


def made_up_feed(spark):
    """Three requests: a lap split over two pages with odd fields, one with a broken page, one whose broken page was fetched again."""
    day = lambda d: dt.datetime(2024, 5, d)
    rows = [(1, 2024, 1, 0, day(1), page([lap("1", ("ana", "1", "1:30.5"), ("ben", "x", "")), lap("2", ("ana", "1", "1:31.000"))])),
            (1, 2024, 1, 100, day(1), page([lap("2", ("ben", "2", "1:32.1234"), ("ana", "3", "1:33.000"), ("nobody", "4", "1:30.0")), lap("x", ("ana", "1", "1:30.0"))])),
            (1, 2024, 2, 0, day(1), page([lap("1", ("ana", "1", "1:30.5"))])), (1, 2024, 2, 100, day(1), '{"MRData": {"RaceTa'),
            (1, 2024, 3, 0, day(1), "{broken"), (1, 2024, 3, 0, day(2), page([{"Timings": [{"driverId": "ben"}]}]))]
    return spark.createDataFrame(rows, FEED)


def test_a_broken_page_fails_its_own_request_only(spark):
    races = spark.createDataFrame([(50 + r, 1, 2024, r) for r in (1, 2, 3)] + [(90, 1, 2024, 1)], "race_id long, series_id long, year int, round int")
    drivers = spark.createDataFrame([(7, "ana"), (8, "ben"), (9, "ben")], "driver_id long, driver_ref string")
    entries = LF.lap_entries(LF.parse_requests(made_up_feed(spark)), races, drivers)
    got = sorted(map(tuple, LF.last_entries(entries).select(*LF.LAP_COLUMNS).collect()))
    assert got == [(51, 7, 1, 1, "1:30.5", 90500), (51, 7, 2, 3, "1:33.000", 93000), (51, 8, 1, None, "", None),
                   (51, 8, 2, 2, "1:32.1234", 92123), (53, 8, 0, 0, None, None)]
    assert {(r.driver_ref, r.number) for r in entries.where(~LF.is_placed()).collect()} == {("nobody", "2"), ("ana", "x")}


def test_request_log_names_the_first_failures(spark):
    log = {r["round"]: r for r in loads.request_log(loads.lap_records(made_up_feed(spark))).collect()}
    assert [(log[k].records_processed, log[k].records_failed, log[k].status) for k in (1, 2, 3)] == [(6, 1, "failed"), (1, 1, "failed"), (1, 0, "completed")]
    assert [tuple(e) for e in log[1].errors] == [(100, 4, "number")] and [tuple(e) for e in log[2].errors] == [(100, 0, "payload")] and log[3].errors == []
    assert log[1].success_rate == pytest.approx(6 / 7)
    many = spark.createDataFrame([(1, 2024, 1, 0, dt.datetime(2024, 5, 1), page([lap("x", *[("ana",)] * 30)]))], FEED)
    row = loads.request_log(loads.lap_records(many)).first()
    assert row.records_failed == 30 and [e.entry for e in row.errors] == list(range(1, 11))


def laps_by_a_python_walk(root):
    """The laps that a plain loop over the feed's pages finds."""
    read = lambda sql: duckdb.sql(sql.replace("FROM ", f"FROM '{root}/").replace(".p", ".parquet'")).fetchall()
    races, drivers = {}, {}
    for race, *key in read("SELECT race_id, series_id, year, round FROM races.p ORDER BY race_id DESC"):
        races[tuple(key)] = race
    for driver, ref in read("SELECT driver_id, driver_ref FROM drivers.p ORDER BY driver_id DESC"):
        drivers[ref] = driver
    latest = {}
    for *key, offset, _, payload in sorted(read("SELECT series_id, year, round, page_offset, fetched_at, payload FROM lap_feed.p"), key=lambda r: r[:5]):
        latest[tuple(key), offset] = payload
    requests = {}
    for (key, _), payload in sorted(latest.items()):
        try:
            requests.setdefault(key, []).append(json.loads(payload)["MRData"]["RaceTable"]["Races"])
        except ValueError:
            requests.setdefault(key, []).append(None)
    whole = lambda v: 0 if v is None else int(v) if re.fullmatch(r"\d+", v) else None
    laps = {}
    for key, pages in requests.items():
        for entry in [] if None in pages else [(lp.get("number"), t) for races_ in pages for race in races_ for lp in race["Laps"] for t in lp["Timings"]]:
            found = (races.get(key), drivers.get(entry[1].get("driverId")), whole(entry[0]))
            if None not in found:
                laps[found] = (whole(entry[1].get("position")), entry[1].get("time"))
    return laps, {key for key, pages in requests.items() if None in pages}, set(requests)


def test_lap_feed_load_matches_a_python_walk(spark, medium, store):
    want, failed, requests = laps_by_a_python_walk(medium)
    rows = loads.ingest_lap_feed(spark, medium, store).collect()
    assert len(rows) == len(want) and {tuple(r[:3]): tuple(r[3:5]) for r in rows} == want
    manifest = {(r.series_id, r.year, r["round"]): r for r in spark.read.parquet(f"{store}/manifest").collect()}
    assert set(manifest) == requests and {k for k, r in manifest.items() if r.status == "failed"} == failed != set()
    assert sum(r.record_count for r in manifest.values()) == len(rows)

    laps = {tuple(r[:3]): tuple(r) for r in spark.read.parquet(f"{store}/laps").select(*LF.LAP_COLUMNS).collect()}
    assert all(laps[tuple(r[:3])] == tuple(r) for r in rows) and len(laps) > len(rows)
    assert sorted(loads.ingest_lap_feed(spark, medium, store).collect()) == sorted(rows)
    assert {tuple(r[:3]): tuple(r) for r in spark.read.parquet(f"{store}/laps").select(*LF.LAP_COLUMNS).collect()} == laps


def test_timing_laps_match_sql_on_every_run(spark, medium, store):
    key = ["series_id", "year", "round", "driver_number", "lap_number"]
    for _ in range(2):
        check_against_sql(loads.ingest_timing_season(spark, medium, store), medium, loads.TIMING_LAPS_SQL, key)
    manifest = spark.read.parquet(f"{store}/manifest")
    assert manifest.where("entity = 'events' and status = 'success'").count() == spark.read.parquet(f"{store}/events").count()
    assert manifest.where("status = 'missing'").count() > 0 and manifest.groupBy(*key[:3]).count().where("count <> 3").count() == 0


def test_rounds_load_what_they_have(spark, store):
    """A made-up season: round 2 has no weather, round 3 only weather, and the schedule lacks a required column."""
    laps = spark.createDataFrame([(1, 2024, 1, 7, 1, -1999), (1, 2024, 2, 7, 1, 81932019)], "series_id long, year int, round int, DriverNumber int, LapNumber int, LapTime long")
    weather = spark.createDataFrame([(1, 2024, 1, 5), (1, 2024, 3, 5)], "series_id long, year int, round int, Time long")
    events = spark.createDataFrame([(1, 2024, 1, "Alpha GP")], "series_id long, year int, round int, EventName string")
    status = {(r["round"], r.entity): (r.record_count, r.status) for r in loads.load_timing_parts(spark, {"laps": laps, "weather": weather, "events": events}, store).collect()}
    assert status == {(1, "laps"): (1, "success"), (1, "weather"): (1, "success"), (1, "events"): (0, "failed"), (2, "laps"): (1, "success"), (2, "weather"): (0, "missing"),
                      (2, "events"): (0, "missing"), (3, "laps"): (0, "missing"), (3, "weather"): (1, "success"), (3, "events"): (0, "missing")}
    assert sorted(r.lap_time for r in spark.read.parquet(f"{store}/laps").collect()) == [-1, 81932]
    loads.load_timing_parts(spark, {"laps": laps.where("round = 2"), "weather": weather, "events": events}, store)
    assert spark.read.parquet(f"{store}/laps").count() == 2


def test_run_log_appends_each_run(spark, small, store):
    first, second = (loads.ingestion_run_log(spark, small, store).collect() for _ in range(2))
    assert len(first) == len(second) > 0 and spark.read.parquet(store).count() == 2 * len(first)
    assert {r.source for r in first} == {"results", "laps"} and all(r.duration_seconds >= 0 for r in first)
    assert any(e.field == "payload" for r in first for e in r.errors)
