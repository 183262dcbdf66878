"""Column statistics over a table: pairwise correlation and equal-width histograms.

Both run as a single aggregation pass (partial aggregates per task, one tiny
final merge); only the per-column summary reaches the final stage.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


MOMENTS = ("n", "sx", "sy", "sxx", "syy", "sxy")
ENDS = ("x_low", "x_high", "y_low", "y_high")


def pair_moments(cols: Sequence[str]):
    """For the rows of a task, the sums and extremes of each pair of columns over the rows that have both."""
    first, second = np.triu_indices(len(cols), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(MOMENTS), len(cols), len(cols)))
        low, high = np.full((len(cols), len(cols)), np.inf), np.full((len(cols), len(cols)), -np.inf)
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)
            there = ~np.isnan(x)
            known, squares = np.where(there, x, 0), np.where(there, x * x, 0)
            mask = there.astype(float)
            sums += [mask.T @ mask, known.T @ mask, mask.T @ known, squares.T @ mask, mask.T @ squares, known.T @ known]
            for k in range(len(cols) if len(x) else 0):
                both = there & there[:, k:k + 1]
                low[:, k] = np.minimum(low[:, k], np.where(both, x, np.inf).min(0))
                high[:, k] = np.maximum(high[:, k], np.where(both, x, -np.inf).max(0))
        ends = [low[first, second], high[first, second], low[second, first], high[second, first]]
        yield pa.record_batch([pa.array(np.arange(len(first)), pa.int32()), *(pa.array(m[first, second]) for m in sums), *map(pa.array, ends)], ["pair", *MOMENTS, *ENDS])

    return run


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of distinct columns, NULLs dropped pairwise.

    Each task adds up small matrices of its rows and sends one row per pair, so
    the work per row is a product of matrices and next to nothing is shuffled.
    NULL with fewer than two common rows or a constant side.
    """
    cols = list(cols)
    pairs = list(combinations(cols, 2))
    schema = "pair int, " + ", ".join(f"{m} double" for m in (*MOMENTS, *ENDS))
    sums = df.select(*[F.col(c).cast("double") for c in cols]).mapInArrow(pair_moments(cols), schema).groupBy("pair").agg(
        *[F.sum(m).alias(m) for m in MOMENTS], *[(F.min if m.endswith("low") else F.max)(m).alias(m) for m in ENDS])
    n, sx, sy, sxx, syy, sxy = map(F.col, MOMENTS)
    varied = (n > 1) & (F.col("x_low") < F.col("x_high")) & (F.col("y_low") < F.col("y_high"))
    corr = F.when(varied, F.try_divide(n * sxy - sx * sy, F.sqrt((n * sxx - sx * sx) * (n * syy - sy * sy))))
    names = df.sparkSession.createDataFrame([(k, *pair) for k, ends in enumerate(pairs) for pair in (ends, ends[::-1])], "pair int, feature_a string, feature_b string")
    return names.join(sums.select("pair", corr.alias("corr")), "pair", "left").select("feature_a", "feature_b", "corr")


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 50, name_col: str = "feature") -> DataFrame:
    """Equal-width histograms from min to max of each column, last bin closed.

    One row per (column, bin) for bins 1..n, empty bins counted 0.  A
    constant column puts every value in bin 1 with low = high = the value.
    NULLs are not counted.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias("v")) for c in cols])))
    long = long.where(F.col("v").isNotNull())
    stats = long.groupBy(name_col).agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    span = F.col("hi") - F.col("lo")
    edges = stats.select(name_col, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    edges = edges.select(
        name_col, "bin",
        F.when(span > 0, F.col("lo") + (F.col("bin") - 1) * span / bins).otherwise(F.col("lo")).alias("low"),
        F.when(span > 0, F.col("lo") + F.col("bin") * span / bins).otherwise(F.col("lo")).alias("high"))
    b = F.when(span > 0, F.least(F.lit(bins), F.floor((F.col("v") - F.col("lo")) * bins / span).cast("int") + 1)
               ).otherwise(F.lit(1))
    counts = (long.join(stats, name_col).select(name_col, b.alias("bin"))
              .groupBy(name_col, "bin").agg(F.count(F.lit(1)).alias("count")))
    return (edges.join(counts, [name_col, "bin"], "left")
            .select(name_col, F.col("bin").cast("int").alias("bin"), "low", "high",
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def distribution_shift(df: DataFrame, cols: Sequence[str], first: str, places: int = 6, buckets: int = 64) -> DataFrame:
    """Compare each column between the rows where the flag `first` holds and the others.

    `ks` is the two-sample Kolmogorov-Smirnov distance: the largest difference
    between the shares of values up to any number, NULL if a side has no value.
    The running shares are taken within ranges of values, each starting from the
    totals of the lower ones, so no task holds a whole column.
    """
    long = df.select(F.col(first).alias("first"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.round(F.col(c).cast("double"), places).alias("value")) for c in cols])))
    sides = {"a": F.col("first"), "b": ~F.col("first")}
    totals = long.groupBy("feature").agg(
        *[F.count_if(side & F.col("value").isNotNull()).alias(f"values_{s}") for s, side in sides.items()], *[F.count_if(side).alias(f"rows_{s}") for s, side in sides.items()],
        F.percentile_approx("value", [k / buckets for k in range(1, buckets)], 10000).alias("edges"))
    counted = long.where("value is not null").groupBy("feature", "value").agg(*[F.count_if(side).alias(s) for s, side in sides.items()])
    placed = counted.join(F.broadcast(totals), "feature").withColumn("bucket", F.size(F.filter("edges", lambda e: e < F.col("value"))))
    lower = Window.partitionBy("feature").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("feature", "bucket").agg(*[F.sum(s).alias(s) for s in sides])
    before = sums.select("feature", "bucket", *[F.coalesce(F.sum(s).over(lower), F.lit(0)).alias(f"before_{s}") for s in sides])
    within = Window.partitionBy("feature", "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda s: (F.col(f"before_{s}") + F.sum(s).over(within)) / F.col(f"values_{s}")
    apart = placed.where("values_a > 0 and values_b > 0").join(F.broadcast(before), ["feature", "bucket"]).select("feature", F.abs(share("a") - share("b")).alias("apart"))
    nulls = lambda s: F.try_divide(F.col(f"rows_{s}") - F.col(f"values_{s}"), F.col(f"rows_{s}")).alias(f"null_share_{s}")
    return totals.join(apart.groupBy("feature").agg(F.max("apart").alias("ks")), "feature", "left").select("feature", "values_a", "values_b", nulls("a"), nulls("b"), "ks")
