"""JSON documents and SQL over stored tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paddock.sources.tables import RACING_TABLES, read_table


def read_json_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Whole-file JSON documents (one or many files) with a declared schema; a missing path is an error."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON Lines, one object per row."""
    df.write.mode(mode).json(path)


def register_tables(spark: SparkSession, root: str, names: Iterable[str] = RACING_TABLES) -> None:
    """Expose the stored tables as temporary views under their own names."""
    for n in names:
        read_table(spark, root, n).createOrReplaceTempView(n)


def sql_query(spark: SparkSession, root: str, sql: str, params: dict | None = None,
              names: Iterable[str] = RACING_TABLES) -> DataFrame:
    """Run SQL with named ``:parameters`` over the stored tables."""
    register_tables(spark, root, names)
    return spark.sql(sql, args=params or {})
