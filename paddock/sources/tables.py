"""Stored racing tables: declared entity specs and the Parquet scan.

Each entity spec names the columns and types of a stored table, its key and
the columns that are never NULL.  ``read_table`` is the only scan the jobs use,
so column pruning and filter pushdown reach Parquet for every query.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, S, D, B = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.BooleanType()
DATE, TS = T.DateType(), T.TimestampType()


@dataclass(frozen=True)
class EntitySpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = field(default=())

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]


SPECS: dict[str, EntitySpec] = {
    "circuits": EntitySpec("circuits", (
        ("circuit_id", L), ("circuit_ref", S), ("name", S), ("location", S), ("country", S),
        ("latitude", D), ("longitude", D), ("altitude", I)), ("circuit_id",),
        ("circuit_id", "circuit_ref", "name", "country")),
    "constructors": EntitySpec("constructors", (
        ("constructor_id", L), ("constructor_ref", S), ("name", S), ("nationality", S)),
        ("constructor_id",), ("constructor_id", "constructor_ref", "name")),
    "drivers": EntitySpec("drivers", (
        ("driver_id", L), ("driver_ref", S), ("number", I), ("code", S), ("forename", S),
        ("surname", S), ("dob", DATE), ("nationality", S)), ("driver_id",),
        ("driver_id", "driver_ref", "forename", "surname")),
    "races": EntitySpec("races", (
        ("race_id", L), ("series_id", L), ("year", I), ("round", I), ("circuit_id", L),
        ("name", S), ("date", DATE), ("time", S), ("quali_date", DATE), ("sprint_date", DATE)),
        ("race_id",), ("race_id", "series_id", "year", "round", "circuit_id", "name", "date")),
    "results": EntitySpec("results", (
        ("result_id", L), ("race_id", L), ("driver_id", L), ("constructor_id", L), ("number", I),
        ("grid", I), ("position", I), ("position_text", S), ("position_order", I), ("points", D),
        ("laps", I), ("time", S), ("milliseconds", L), ("fastest_lap", I), ("rank", I),
        ("fastest_lap_time", S), ("fastest_lap_speed", D), ("status", S)),
        ("race_id", "driver_id"), ("result_id", "race_id", "driver_id", "constructor_id")),
    "qualifying": EntitySpec("qualifying", (
        ("qualify_id", L), ("race_id", L), ("driver_id", L), ("constructor_id", L), ("number", I),
        ("position", I), ("q1", S), ("q2", S), ("q3", S)),
        ("race_id", "driver_id"), ("qualify_id", "race_id", "driver_id", "constructor_id")),
    "lap_times": EntitySpec("lap_times", (
        ("lap_time_id", L), ("race_id", L), ("driver_id", L), ("lap", I), ("position", I),
        ("time", S), ("milliseconds", L)),
        ("race_id", "driver_id", "lap"), ("lap_time_id", "race_id", "driver_id", "lap")),
    "weather": EntitySpec("weather", (
        ("race_id", L), ("date", TS), ("air_temp", D), ("humidity", D), ("pressure", D),
        ("rainfall", B), ("track_temp", D), ("wind_direction", I), ("wind_speed", D)),
        (), ("race_id", "date")),
    "sessions": EntitySpec("sessions", (
        ("session_key", L), ("session_name", S), ("session_type", S), ("year", I),
        ("country_code", S), ("circuit_short_name", S), ("date_start", TS), ("date_end", TS),
        ("gmt_offset", S), ("race_id", L)), ("session_key",),
        ("session_key", "session_name", "session_type", "year", "date_start")),
    "live_laps": EntitySpec("live_laps", (
        ("session_key", L), ("driver_number", I), ("lap_number", I), ("lap_duration", D),
        ("duration_sector_1", D), ("duration_sector_2", D), ("duration_sector_3", D),
        ("i1_speed", I), ("i2_speed", I), ("st_speed", I), ("date_start", TS),
        ("is_pit_out_lap", B)), ("session_key", "driver_number", "lap_number"),
        ("session_key", "driver_number", "lap_number")),
    "car_samples": EntitySpec("car_samples", (
        ("session_key", L), ("driver_number", I), ("date", TS), ("rpm", I), ("speed", I),
        ("n_gear", I), ("throttle", I), ("brake", I), ("drs", I)), (),
        ("session_key", "driver_number", "date")),
    "race_feed": EntitySpec("race_feed", (
        ("series_id", L), ("year", I), ("page_offset", I), ("fetched_at", TS), ("payload", S)),
        ("series_id", "year", "page_offset", "fetched_at"),
        ("series_id", "year", "page_offset", "fetched_at", "payload")),
}

RACING_TABLES = tuple(SPECS)


def table_path(root: str, name: str) -> str:
    """Location of a stored table below ``root`` (a file or a folder of files)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table.  A missing path is an error, as for any scan."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables of one store: ``Tables(spark, root).results``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
