import random

import pytest
from pyspark.sql import functions as F

from paddock.operators.quantiles import exact_medians


@pytest.mark.parametrize("rows", [0, 1, 2, 4001, 4000])
def test_medians_equal_median(spark, rows):
    """Columns with few and many values, ties on the middle, two halves, NULLs, NaN and infinities; few rows may be sorted."""
    rng = random.Random(rows)
    data = [(rng.gauss(0, 1e6), rng.randrange(3), k % 2, k < rows // 2, None if k % 3 else k * 0.1, None, rng.choice([float("nan"), float("inf"), -1.0, 2.5]),
             5 if k % 100 else k, (k * 7919) % 1000003) for k in range(rows)]
    df = spark.createDataFrame([(*r[:3], int(r[3]), *r[4:]) for r in data], "a double, b int, c int, d int, e double, f double, g double, h int, i long")
    want = df.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in df.columns]).first().asDict()
    got = exact_medians(df, df.columns, sorted_rows=20)
    assert {c: str(v) for c, v in got.items()} == {c: str(v) for c, v in want.items()}
