"""Class balancing: new rows of the rarer label between neighbouring rows of it.

Neighbours come from several orderings of the rows.  Each ordering sorts them by
the sides of random hyperplanes they lie on, so that near rows tend to be near
in the order, and cuts the order into blocks of fixed size.  Distances are
computed within blocks only: no task ever holds more than one block, however
many rows are alike, and the work grows with the rows, not with their square.
Up to one block the neighbours are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.evaluation import running_totals

BLOCK_ROWS = 2048
ORDERINGS = 6
PLANES = 12
SEED = 42
STEPS = 1 << 52


def place_code(inputs: Column, ordering: int, width: int) -> Column:
    """Where a row sorts in one ordering: by the sides of hyperplanes it lies on, then along one more direction."""
    planes = np.random.default_rng([SEED, ordering]).normal(size=(PLANES + 1, width)).round(6).tolist()
    dot = lambda plane: F.aggregate(F.zip_with(inputs, F.array(*map(F.lit, plane)), lambda x, p: x * p), F.lit(0.0), lambda a, b: a + b)
    side = F.lit(0)
    for plane in planes[:-1]:
        side = side * 2 + (dot(plane) > 0).cast("int")
    return side + 0.5 + F.atan(dot(planes[-1])) / np.pi


def in_blocks(rows: DataFrame, key: Sequence[str], width: int, orderings: int, block_rows: int) -> DataFrame:
    """Rows once per ordering, with their `place` in it from 1 and the `block` of that place, the last one of up to twice the size.

    Ties follow the key, so a rerun deals alike.
    """
    parts, last = [], max(rows.count() // block_rows - 1, 0)
    for ordering in range(orderings):
        coded = rows.withColumns({"code": place_code(F.col("inputs"), ordering, width), "one": F.lit(1)})
        placed = running_totals(coded, ["code", *key], ["one"], descending=False)
        parts.append(placed.select(*key, "inputs", F.lit(ordering).alias("ordering"), F.col("cum_one").alias("place"),
                                   F.least(F.floor((F.col("cum_one") - 1) / block_rows), F.lit(last)).alias("block")))
    return reduce(DataFrame.unionByName, parts)


def nearest_in_block(block: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest other rows of each row, by exact distances."""
    x = np.vstack(block["inputs"].to_numpy())
    squares = (x ** 2).sum(1)
    apart = squares[:, None] + squares[None, :] - 2 * x @ x.T
    np.fill_diagonal(apart, np.inf)
    found = min(k, len(x) - 1)
    near = np.argpartition(apart, found - 1, axis=1)[:, :found] if found else np.zeros((len(x), 0), int)
    return pd.DataFrame({"base": np.repeat(np.arange(len(x)), found), "near": near.ravel(),
                         "distance": np.sqrt(((x.repeat(found, 0) - x[near.ravel()]) ** 2).sum(1))})


def nearest_rows(blocks: DataFrame, key: Sequence[str], k: int) -> DataFrame:
    """Per row of blocks (from `in_blocks`) its inputs, place in the first ordering, and up to k nearest rows: key, inputs and distance."""
    fields = ", ".join(f"{c} {dict(blocks.dtypes)[c]}" for c in key)

    def run(block: pd.DataFrame) -> pd.DataFrame:
        pairs = nearest_in_block(block, k)
        found = {c: block[c].to_numpy()[pairs["base"]] for c in key}
        other = {f"near_{c}": block[c].to_numpy()[pairs["near"]] for c in key}
        return pd.DataFrame(found | other | {"distance": pairs["distance"]})

    pairs = blocks.groupBy("ordering", "block").applyInPandas(run, f"{fields}, {', '.join('near_' + f for f in fields.split(', '))}, distance double")
    nearest = (pairs.groupBy(*key).agg(F.array_sort(F.collect_set(F.struct("distance", *[F.col(f"near_{c}").alias(c) for c in key]))).alias("near"))
               .select(*key, F.slice("near", 1, k).alias("near")))
    return blocks.where("ordering = 0").select(*key, "inputs", "place").join(nearest, list(key))


def oversample(rows: DataFrame, key: Sequence[str], label: str, k: int = 3, orderings: int = ORDERINGS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add rows of the rarer label (0 or 1) until both are equally frequent.

    Takes rows with a unique key, a label and `inputs` (an array of numbers).
    Returns each of them with `copy` 0, and new ones: the key of their base, `copy`
    counted from 1, the key of one of the base's k nearest rows of that label as
    `neighbour_...`, and inputs at a random place between the two.  What is
    random follows from the key, so a rerun adds the same rows.  With one label, or
    a single row of the rarer, nothing is added.
    """
    neighbours = [f"neighbour_{c}" for c in key]
    types = dict(rows.dtypes)
    given = rows.select(*key, F.lit(0).alias("copy"), label, *[F.lit(None).cast(types[c]).alias(n) for c, n in zip(key, neighbours)], "inputs")
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().where(F.col(label).isNotNull()).collect()}
    rare = min(counts, key=lambda v: (counts[v], -v), default=None)
    if len(counts) < 2 or counts[rare] < 2:
        return given
    missing = max(counts.values()) - counts[rare]
    width = rows.select(F.size("inputs")).first()[0]
    blocks = in_blocks(rows.where(F.col(label) == rare).select(*key, "inputs"), key, width, orderings if counts[rare] > block_rows else 1, block_rows)
    based = nearest_rows(blocks, key, min(k, counts[rare] - 1))
    copies = (F.lit(missing // counts[rare]) + (F.col("place") <= missing % counts[rare]).cast("int")).cast("int")
    new = (based.withColumn("copies", copies).where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
           .withColumn("other", F.get("near", F.pmod(F.xxhash64(*key, "copy"), F.size("near")).cast("int")))
           .withColumn("part", F.pmod(F.xxhash64("copy", *key), F.lit(STEPS)) / F.lit(STEPS)))
    theirs = rows.select(*[F.col(c).alias(n) for c, n in zip(key, neighbours)], F.col("inputs").alias("theirs"))
    new = new.withColumns({n: F.col("other")[c] for c, n in zip(key, neighbours)}).join(theirs, neighbours)
    between = F.zip_with("inputs", "theirs", lambda a, b: a + F.col("part") * (b - a))
    return given.unionByName(new.select(*key, "copy", F.lit(rare).cast(types[label]).alias(label), *neighbours, between.alias("inputs")))
