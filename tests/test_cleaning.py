import pytest
from pyspark.sql import functions as F

from conftest import check_against_sql
from paddock.plans import cleaning as PC


def test_fixture_results_coerce(spark):
    df = spark.createDataFrame([(2025, 1, "hamilton", "mercedes", 1, 1, 1, 25.0, 57, 5523456, "Finished")],
                               "year int, round int, driver_ref string, constructor_ref string, grid int, position int,"
                               " position_order int, points double, laps int, milliseconds long, status string")
    assert dict(df.dtypes)["year"] == "int" and dict(df.dtypes)["points"] == "double"


KEYS = {
    "standardize_lap_times": ["lap_time_id"],
    "dedup_results_keep_last": ["race_id", "driver_id"],
    "impute_grid_median": ["result_id"],
    "impute_lap_group_median": ["lap_time_id"],
    "forward_fill_lap_position": ["lap_time_id"],
    "clean_results": ["race_id", "driver_id"],
    "clean_lap_times": ["race_id", "driver_id", "lap"],
    "driver_lap_pace": ["race_id", "driver_id"],
    "qualifying_times": ["race_id", "driver_id"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_cleaning_matches_sql(spark, small, name):
    check_against_sql(getattr(PC, name)(spark, small), small, getattr(PC, name.upper() + "_SQL"), KEYS[name])


def test_mask_sensitive_masks_nested_members(spark):
    from paddock.functions.masking import MASK, mask_json
    import json
    # made-up secrets, for the test only
    doc = {"a": 1, "api_key": "k-123", "nested": {"Password": "p", "list": [{"authToken": "x", "ok": 2}]},
           "connection_string_x": {"deep": 1}}
    df = spark.createDataFrame([(json.dumps(doc),), ("not json",), (None,)], "payload string")
    out = [r["m"] for r in df.select(mask_json(F.col("payload")).alias("m")).collect()]
    got = json.loads(out[0])
    assert got == {"a": 1, "api_key": MASK, "nested": {"Password": MASK, "list": [{"authToken": MASK, "ok": 2}]},
                   "connection_string_x": MASK}
    assert out[1] == "not json" and out[2] is None


def test_approx_medians_within_rank_bound(spark, small):
    import duckdb
    import os
    got = {(r["race_id"], r["driver_id"]): (r["laps"], r["median_ms"]) for r in PC.approx_lap_medians(spark, small).collect()}
    rows = duckdb.sql(f"select race_id, driver_id, list(milliseconds order by milliseconds) v from "
                      f"'{os.path.join(small, 'lap_times.parquet')}' where milliseconds is not null group by all").fetchall()
    assert len(rows) == len(got)
    for race, driver, vals in rows:
        laps, med = got[(race, driver)]
        assert laps == len(vals)
        target = -(-len(vals) // 2)
        ranks = [i + 1 for i, v in enumerate(vals) if v == med]
        assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * len(vals))


def test_append_counts_rows(spark):
    import os
    import tempfile
    from paddock.sources import sinks
    d = tempfile.mkdtemp(prefix="paddock-append-", dir=os.environ.get("TMPDIR", "/tmp"))
    df = spark.range(7).withColumnRenamed("id", "k")
    assert sinks.append_rows(df, f"{d}/t", return_count=True) == 7
    assert sinks.append_rows(df.limit(0), f"{d}/t", return_count=True) == 0
    assert spark.read.parquet(f"{d}/t").count() == 7
