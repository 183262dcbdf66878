import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from paddock.sources import sinks


def _fresh():
    return tempfile.mkdtemp(prefix="paddock-test-", dir=os.environ.get("TMPDIR", "/tmp"))


def test_upsert_is_idempotent_and_rewrites_touched_partitions(spark):
    path = os.path.join(_fresh(), "t")
    old = spark.createDataFrame([(1, 2024, 10.0), (2, 2024, 20.0), (3, 2023, 30.0)], "k int, year int, v double")
    sinks.upsert(spark, old, path, ["k"], ["year"])
    new = spark.createDataFrame([(2, 2024, 21.0), (4, 2024, 40.0)], "k int, year int, v double")
    for _ in range(2):
        sinks.upsert(spark, new, path, ["k"], ["year"])
    got = {r["k"]: r["v"] for r in spark.read.parquet(path).collect()}
    assert got == {1: 10.0, 2: 21.0, 3: 30.0, 4: 40.0}


def test_audit_times(spark):
    path = os.path.join(_fresh(), "t")
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1)
    first = spark.createDataFrame([(1, 2024, 10.0), (2, 2024, 20.0)], "k int, year int, v double")
    sinks.upsert(spark, first, path, ["k"], ["year"], audit=("v",), run_ts=F.lit(t1))
    second = spark.createDataFrame([(1, 2024, 10.0), (2, 2024, 25.0), (3, 2024, 1.0)], "k int, year int, v double")
    sinks.upsert(spark, second, path, ["k"], ["year"], audit=("v",), run_ts=F.lit(t2))
    got = {r["k"]: (r["created_at"], r["updated_at"]) for r in spark.read.parquet(path).collect()}
    assert got == {1: (t1, t1), 2: (t1, t2), 3: (t2, t2)}


def test_replace_partitions_leaves_other_years(spark):
    path = os.path.join(_fresh(), "t")
    sinks.write_parquet(spark.createDataFrame([(1, 2023), (2, 2024), (3, 2024)], "k int, year int"), path, ["year"])
    sinks.replace_partitions(spark, spark.createDataFrame([(9, 2024)], "k int, year int"), path, ["year"])
    assert sorted(r["k"] for r in spark.read.parquet(path).collect()) == [1, 9]


def test_overwrite_does_not_depend_on_the_session(spark, tmp_path):
    from paddock.sources import sinks
    rows = lambda year: spark.createDataFrame([(1, year)], "a int, year int")
    path = str(tmp_path / "t")
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    try:
        for mode in ("static", "dynamic"):
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
            sinks.write_parquet(rows(2020), path, ["year"])
            sinks.overwrite_partitions(spark, rows(2021), path, ["year"])
            assert spark.read.parquet(path).count() == 2
            sinks.write_parquet(rows(2022), path, ["year"])
            assert [r.year for r in spark.read.parquet(path).collect()] == [2022]
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def _files_per_partition(table):
    return {d.name: len(list(d.glob("*.parquet"))) for d in table.glob("*=*")}


def test_upsert_writes_one_file_per_partition(spark, tmp_path):
    rows = spark.range(400).selectExpr("id AS k", "id % 20 AS part", "id * 2 AS v").repartition(8)
    for _ in range(2):
        sinks.upsert(spark, rows, str(tmp_path / "t"), ["k"], ["part"])
        assert _files_per_partition(tmp_path / "t") == {f"part={k}": 1 for k in range(20)}
        assert spark.read.parquet(str(tmp_path / "t")).count() == 400
