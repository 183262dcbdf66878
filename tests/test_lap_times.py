import pytest
from pyspark.sql import functions as F

from paddock.functions.laptime import lap_time_ms

CASES = [
    ("1:32.456", 92456), ("1:33.123", 93123), (None, None), ("92.789", 92789), ("92.456", 92456),
    ("invalid", None), ("1:32.4", 92400), ("1:32.4567", 92456), ("1:32:456", 92456), ("5:00.000", 300000),
    ("5:00.001", None), ("0.000", None), ("92", None), ("1:32:45.678", None), ("", None), ("  1:32.456\t", 92456),
    ("1:32:45", None), ("DNF", None), ("-1:32.456", None), ("99999999999999999999:00.000", None),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_lap_time_strings(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(lap_time_ms(F.col("t")).alias("ms")).first()["ms"] == expected
