"""Parquet sinks: partitioned writes, appends, upserts and season replacement.

Parquet has no MERGE, so an upsert stages the merged rows of the touched
partitions in a fresh folder, then overwrites exactly those partitions
(dynamic partition overwrite).  Staging first means the target is never read
and overwritten by the same job, and a rerun of the same batch produces the
same partitions (idempotent).  One writer per table is assumed.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    return _exists(spark, path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a written Parquet table."""
    return _exists(spark, os.path.join(path, "_SUCCESS")) or (
        _exists(spark, path) and _has_parquet(spark, path))


def _has_parquet(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception:
        return False


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite",
                  compression: str = "zstd", only_touched: bool = False) -> None:
    """zstd Parquet, optionally partitioned.

    Overwriting replaces the whole table, or with `only_touched` the partitions
    that df has rows for, whatever the session's own overwrite mode is.
    """
    w = df.write.mode(mode).option("compression", compression)
    w = w.option("partitionOverwriteMode", "dynamic" if only_touched else "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """df dealt over the shuffle partitions by the partition each row is stored in.

    Written then, a stored partition gets one file, and not one from every task;
    with thousands of small partitions the files would take far longer than the rows.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_by)


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = (), return_count: bool = False) -> int | None:
    """Append rows; empty input writes nothing.  With ``return_count`` the rows are counted first.

    (``DataFrame.observe`` would count while writing, but on this Spark version an observed write
    leaves the session unable to serialise later MLlib tasks, so the count is a separate pass.)
    """
    n = df.count() if return_count else None
    write_parquet(df, path, partition_by, mode="append")
    return n


def overwrite_partitions(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    write_parquet(df, path, partition_by, mode="overwrite", only_touched=True)


def null_safe_anti(new: DataFrame, old: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``new`` with no row of ``old`` equal on ``cols`` (all columns by default), NULL equal to NULL."""
    cols = list(cols or new.columns)
    o = old.select(*[F.col(c).alias(f"_o_{c}") for c in cols])
    cond = None
    for c in cols:
        e = F.col(c).eqNullSafe(F.col(f"_o_{c}"))
        cond = e if cond is None else cond & e
    return new.join(o, cond, "left_anti")


def merge_by_key(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``new`` replace rows of ``old`` with the same key; other old rows stay."""
    return old.join(new.select(*key), list(key), "left_anti").unionByName(new, allowMissingColumns=True)


def stage(spark: SparkSession, df: DataFrame, staging_root: str, partition_by: Sequence[str] = ()) -> tuple[DataFrame, str]:
    """Materialise ``df`` in a fresh staging folder (cuts lineage; survives lost executors)."""
    path = os.path.join(staging_root, "_staging", uuid.uuid4().hex)
    write_parquet(df, path, partition_by)
    return spark.read.parquet(path), path


def upsert(spark: SparkSession, new: DataFrame, path: str, key: Sequence[str], partition_by: Sequence[str],
           audit: tuple[str, ...] = (), run_ts=None) -> None:
    """Upsert ``new`` into the table at ``path`` by ``key``, rewriting only touched partitions.

    The partition columns must follow from the key.  When ``audit`` names
    compared columns, ``created_at`` keeps the first load time and
    ``updated_at`` moves to ``run_ts`` only when a compared column changed.
    """
    run_ts = F.current_timestamp() if run_ts is None else run_ts
    if not table_exists(spark, path):
        out = new
        if audit:
            out = out.withColumns({"created_at": run_ts, "updated_at": run_ts})
        write_parquet(by_partition(out, partition_by), path, partition_by)
        return
    old = spark.read.parquet(path)
    touched = new.select(*partition_by).distinct()
    for col in partition_by:  # literal values prune the scan; there are as many as partitions
        values = [r[0] for r in touched.select(col).distinct().collect()]
        old = old.where(F.col(col).isin([v for v in values if v is not None]) | (F.col(col).isNull() if None in values else F.lit(False)))
    old_touched = old.join(touched, list(partition_by), "left_semi")
    if audit:
        new = stamp_audit(old_touched, new, key, audit, run_ts)
    merged = merge_by_key(old_touched, new, key).select(*old.columns)
    staged, staged_path = stage(spark, by_partition(merged, partition_by), os.path.dirname(path.rstrip("/")) or path, partition_by)
    overwrite_partitions(spark, staged, path, partition_by)
    remove_own(spark, staged_path)


def stamp_audit(old: DataFrame, new: DataFrame, key: Sequence[str], compared: Sequence[str], run_ts) -> DataFrame:
    """created_at / updated_at for a batch merged into ``old`` (NULL equals NULL when comparing)."""
    o = old.select(*key, *[F.col(c).alias(f"_old_{c}") for c in compared], "created_at", "updated_at")
    j = new.join(o, list(key), "left")
    existed = F.col("created_at").isNotNull()
    changed = F.lit(False)
    for c in compared:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    return (j.withColumn("created_at", F.when(existed, F.col("created_at")).otherwise(run_ts))
             .withColumn("updated_at", F.when(existed & ~changed, F.col("updated_at")).otherwise(run_ts))
             .drop(*[f"_old_{c}" for c in compared]))


def replace_partitions(spark: SparkSession, batch: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace whole partitions (e.g. seasons) with the batch, for every partition value it holds."""
    overwrite_partitions(spark, batch, path, partition_by)
