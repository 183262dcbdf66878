import datetime
import math
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from paddock.session import build_session

TABLES = ("circuits", "constructors", "drivers", "races", "results", "qualifying", "lap_times",
          "weather", "sessions", "live_laps", "car_samples", "race_feed", "events", "timing_laps", "lap_feed")


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = build_session("local[4]", "paddock-tests", shuffle_partitions=4,
                      extra={"spark.driver.memory": "8g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def small() -> str:
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return data_root("sf0.01")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    return v


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, key: list[str], rel: float = 1e-9,
                 abs_tol: float = 1e-9) -> None:
    """Compare two frames on the same columns, sorted by key, floats with tolerance."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = got.sort_values(key, kind="mergesort").reset_index(drop=True)
    w = want.sort_values(key, kind="mergesort").reset_index(drop=True)
    for c in got.columns:
        for i, (a, b) in enumerate(zip(g[c].tolist(), w[c].tolist())):
            a, b = _norm(a), _norm(b)
            if a is None or b is None:
                assert a is None and b is None, (c, i, a, b, g.iloc[i].to_dict())
            elif isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (c, i, a, b)
            else:
                assert a == b, (c, i, a, b, g.iloc[i].to_dict())


def check_against_sql(spark_df, root: str, sql: str, key: list[str], **tol) -> None:
    got = spark_df.toPandas()
    want = duck(root, sql)
    want.columns = list(got.columns) if len(want.columns) == len(got.columns) else want.columns
    frames_equal(got, want, key, **tol)
