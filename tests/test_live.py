import os

import pytest

from conftest import check_against_sql
from paddock.plans import live

KEYS = {"ingest_live_session": ["session_key"], "telemetry_summary": ["session_key", "driver_number", "lap_number"]}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(KEYS))
def test_live_jobs_match_sql(spark, name, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    check_against_sql(getattr(live, name)(spark, root), root, getattr(live, name.upper() + "_SQL"), KEYS[name])


def test_live_load_is_idempotent(spark, small):
    import tempfile
    store = tempfile.mkdtemp(prefix="paddock-live-", dir=os.environ.get("TMPDIR", "/tmp"))
    a = sorted(map(tuple, live.ingest_live_session(spark, small, store).collect()))
    b = sorted(map(tuple, live.ingest_live_session(spark, small, store).collect()))
    assert a == b


def test_each_session_is_stored_in_one_file(spark, small, tmp_path):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        live.load_live_tables(spark, small, str(tmp_path))
    finally:
        spark.conf.set(coalesce, before)
    for table in ("sessions", "live_laps", "car_samples"):
        files = [len(list(d.glob("*.parquet"))) for d in (tmp_path / table).glob("session_key=*")]
        assert files and set(files) == {1}
