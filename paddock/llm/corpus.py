"""What the corpus jobs share: row identity, lineage, and joins on keys that may be hot."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import checkpoint_root, fresh_dir

SALTS = 16


def documents(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(os.path.join(store, "documents.parquet"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write df to the shared checkpoint folder once; later reads survive the loss of any executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Write df as a table in the shared folder and read it back.

    For loops: a checkpoint passes on what Spark has inferred about its columns,
    and with each turn planning takes longer; a table starts afresh.
    """
    path = fresh_dir(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """With the document id, identifies a row: rows that agree on both get the same result anyway."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def salted_join(many: DataFrame, one: DataFrame, on: list[str], spread: Column, how: str = "inner") -> DataFrame:
    """Join of `many` with at most one row per key of `one`, where a key may hold a large share of `many`.

    `spread` (a hash of something that varies within a key) deals each key's
    rows over SALTS tasks; `one` is repeated for each.
    """
    left = many.withColumn("salt", F.pmod(spread, F.lit(SALTS)).cast("int"))
    right = one.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return left.join(right, [*on, "salt"], how).drop("salt")


def broadcast_if_small(df: DataFrame, row_bytes: int, limit: int = 8 << 20) -> DataFrame:
    """df with a broadcast hint if its rows fit the limit, else df as it is; df should be stored, as it is counted."""
    return F.broadcast(df) if df.count() * row_bytes <= limit else df


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once per row even where body uses it inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """A-Z to a-z and nothing else; texts of ASCII alone take the fast path."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
