"""Live-feed payloads: JSON arrays of sessions, entry lists, laps and car samples.

Each fetch lands as one string; ``inline(from_json(...))`` turns it into rows
with the declared fields (an absent field is NULL) inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, D, S, B, TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SESSION = _schema(("session_key", L), ("session_name", S), ("session_type", S), ("year", I), ("country_code", S),
                  ("circuit_short_name", S), ("date_start", TS), ("date_end", TS), ("gmt_offset", S))
ENTRY = _schema(("session_key", L), ("driver_number", I), ("broadcast_name", S), ("full_name", S),
                ("name_acronym", S), ("team_name", S), ("team_colour", S), ("country_code", S))
LAP = _schema(("session_key", L), ("driver_number", I), ("lap_number", I), ("lap_duration", D),
              ("duration_sector_1", D), ("duration_sector_2", D), ("duration_sector_3", D), ("i1_speed", I),
              ("i2_speed", I), ("st_speed", I), ("date_start", TS), ("is_pit_out_lap", B))
CAR_SAMPLE = _schema(("session_key", L), ("driver_number", I), ("date", TS), ("rpm", I), ("speed", I),
                     ("n_gear", I), ("throttle", I), ("brake", I), ("drs", I))


def flatten_array(payloads: DataFrame, schema: T.StructType, payload_col: str = "payload") -> DataFrame:
    """One row per element of the JSON array in ``payload_col``, projected to ``schema``."""
    return payloads.select(F.inline(F.from_json(F.col(payload_col), T.ArrayType(schema))))


def live_sessions(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    return flatten_array(payloads, SESSION, payload_col)


def live_drivers(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    return flatten_array(payloads, ENTRY, payload_col)


def live_laps(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    return flatten_array(payloads, LAP, payload_col)


def live_car_data(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    return flatten_array(payloads, CAR_SAMPLE, payload_col)
