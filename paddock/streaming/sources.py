"""Stream sources over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a one-file glob.  Any Hadoop file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hadoop_path)
    return path[:-1] + f"[{path[-1]}]" if status.isFile() else path


BATCH_BYTES = 256 << 20


def read_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table in file order, with the table's own schema.

    A batch takes in files of about BATCH_BYTES, as each one costs the same few
    seconds however small it is, or the given number of files.
    """
    schema = spark.read.parquet(path).schema
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(stream_path(spark, path))
