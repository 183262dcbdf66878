import os
import random
import tempfile

import pytest

from conftest import check_against_sql, duck, frames_equal
from paddock.plans import streams
from paddock.streaming import timing_board as TB
from paddock.streaming.sources import read_stream

KEY = ["session_key", "driver_number"]
LAP = "session_key long, driver_number int, lap_number int, lap_duration double"


def test_board_of_a_store_matches_sql(spark, medium):
    check_against_sql(streams.live_timing_board(spark, medium), medium, streams.LIVE_TIMING_BOARD_SQL, KEY)


@pytest.mark.parametrize("files_per_trigger", [1, 3])
def test_order_repeats_batches_and_restarts_do_not_matter(spark, files_per_trigger):
    """Made-up laps with ties and missing times arrive shuffled, twice, in eight files and two runs."""
    rng = random.Random(files_per_trigger)
    laps = [(s, d, n, None if rng.random() < 0.3 or d == 9 else rng.randrange(80, 90) / 2) for s in (1, 2) for d in (1, 2, 3, 9) for n in range(1, 12)]
    arriving = laps + rng.sample(laps, 40)
    rng.shuffle(arriving)
    d = tempfile.mkdtemp(prefix="paddock-board-", dir=os.environ.get("TMPDIR", "/tmp"))
    for run in range(2):
        for part in range(run * 4, run * 4 + 4):
            spark.createDataFrame(arriving[part::8], LAP).coalesce(1).write.mode("append").parquet(f"{d}/live_laps.parquet")
        TB.run_board(spark, read_stream(spark, f"{d}/live_laps.parquet", files_per_trigger), f"{d}/bests", f"{d}/checkpoint")
    # a batch whose commit was lost is stored once more
    TB.store_bests(spark, spark.read.parquet(f"{d}/bests").where("driver_number < 3"), f"{d}/bests")
    got = TB.board(spark.read.parquet(f"{d}/bests"))
    once = TB.board(TB.driver_bests(spark.createDataFrame(laps, LAP)))
    frames_equal(got.select(*once.columns).toPandas(), once.toPandas(), KEY)
    spark.createDataFrame(laps, LAP).coalesce(1).write.parquet(f"{d}/once")
    file = next(f for f in os.listdir(f"{d}/once") if f.endswith(".parquet"))
    os.link(f"{d}/once/{file}", f"{d}/once/live_laps.parquet")
    frames_equal(once.toPandas(), duck(f"{d}/once", streams.LIVE_TIMING_BOARD_SQL)[once.columns], KEY)
