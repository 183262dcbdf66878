"""Session settings and the shared working folder.

Jobs that cut lineage or keep state (split tables, model registry, stream
checkpoints, staged upserts) write under the shared folder the cluster names
in ``spark.checkpoint.dir``.  The setting is read from the session; only a
local session with no setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "paddock",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must exist (a machine-local folder would not be
    seen by other executors).  A local session without it gets a new
    temporary folder, registered as its checkpoint dir.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root and sc.getCheckpointDir():
        # Spark adds a random folder per session, where later sessions would find nothing.
        root = os.path.dirname(sc.getCheckpointDir())
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.removeprefix("file:")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="paddock-ckpt-")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared root, for tables a job writes itself."""
    return os.path.join(checkpoint_root(spark), "paddock", *parts)


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder below the shared root (one per run)."""
    return work_dir(spark, *parts, uuid.uuid4().hex[:12])


FORMAT_VERSION = "1"


def store_tag(spark: SparkSession, root: str) -> str:
    """Short tag of a source store: its path, and the names, sizes and times of its files.

    Outputs derived from a store (split tables, registered models) live under
    this tag, so a changed store, or a new output format, never reuses them.
    Files are listed by Hadoop's file systems, so the store may be on any of them.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    lines = []
    if fs.exists(path):
        files = fs.listFiles(path, True)
        while files.hasNext():
            file = files.next()
            lines.append(f"{file.getPath().toString()}:{file.getLen()}:{file.getModificationTime()}")
    text = "\n".join([FORMAT_VERSION, fs.makeQualified(path).toString(), *sorted(lines)])
    return hashlib.sha1(text.encode()).hexdigest()[:12]
