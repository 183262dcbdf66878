import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from paddock.sources import formats, live
from paddock.sources.tables import read_table


@pytest.mark.parametrize("name,flatten", [("live_laps", live.live_laps), ("car_samples", live.live_car_data),
                                          ("sessions", live.live_sessions)])
def test_live_payloads_round_trip(spark, small, name, flatten):
    table = read_table(spark, small, name)
    schema = {"live_laps": live.LAP, "car_samples": live.CAR_SAMPLE, "sessions": live.SESSION}[name]
    cols = schema.fieldNames()
    # one payload (a JSON array) per session, as the feed returns them
    fmt = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    payloads = table.groupBy("session_key").agg(F.to_json(F.collect_list(F.struct(*cols)), fmt).alias("payload"))
    back = flatten(payloads)
    assert back.exceptAll(table.select(*cols)).count() == 0
    assert table.select(*cols).exceptAll(back).count() == 0


def test_live_drivers_absent_fields_are_null(spark):
    df = spark.createDataFrame([('[{"session_key": 9, "driver_number": 4, "full_name": "A B"}]',)], "payload string")
    r = live.live_drivers(df).first()
    assert (r["session_key"], r["driver_number"], r["full_name"], r["team_name"]) == (9, 4, "A B", None)


def test_json_round_trip_and_sql(spark, small):
    d = tempfile.mkdtemp(prefix="paddock-json-", dir=os.environ.get("TMPDIR", "/tmp"))
    races = read_table(spark, small, "races")
    formats.write_json_lines(races, f"{d}/races")
    back = spark.read.schema(races.schema).json(f"{d}/races")
    assert back.exceptAll(races).count() == 0 and races.exceptAll(back).count() == 0
    with open(f"{d}/doc.json", "w") as f:
        json.dump({"season": "2025", "rounds": [1, 2]}, f, indent=2)
    doc = formats.read_json_documents(spark, f"{d}/doc.json", "season string, rounds array<int>").first()
    assert doc["season"] == "2025" and doc["rounds"] == [1, 2]
    n = formats.sql_query(spark, small, "SELECT count(*) AS n FROM races WHERE year = :y", {"y": 2020}).first()["n"]
    assert n == races.where("year = 2020").count()
