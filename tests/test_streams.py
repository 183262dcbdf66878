import os
import tempfile

from paddock.operators.admission import sliding_window_admission
from paddock.sources.tables import read_table
from paddock.streaming import admission as SA
from paddock.streaming import car_samples as SC
from paddock.streaming.sources import read_stream


def _fresh():
    return tempfile.mkdtemp(prefix="paddock-stream-", dir=os.environ.get("TMPDIR", "/tmp"))


def test_car_sample_stream_equals_batch_and_survives_restart(spark, small):
    d = _fresh()
    src = os.path.join(small, "car_samples.parquet")
    SC.run_stream(spark, src, f"{d}/store", f"{d}/ckpt")
    SC.run_stream(spark, src, f"{d}/store", f"{d}/ckpt")  # restart: nothing new, nothing twice
    # a replayed batch (same rows again, e.g. after a lost commit) adds nothing
    SC.store_new_rows(spark, spark.read.parquet(src).limit(500), f"{d}/store")
    stored = spark.read.parquet(f"{d}/store").select(*spark.read.parquet(src).columns)
    batch = spark.read.parquet(src).distinct()
    assert stored.count() == batch.count()
    assert stored.exceptAll(batch).count() == 0


def test_small_files_share_a_batch_and_sessions_get_one_file(spark, tmp_path):
    rows = spark.range(600).selectExpr("id % 15 AS session_key", "id AS rpm")
    rows.repartition(6).write.parquet(str(tmp_path / "car_samples.parquet"))
    SC.run_stream(spark, str(tmp_path / "car_samples.parquet"), str(tmp_path / "store"), str(tmp_path / "ckpt"))
    assert [p.name for p in (tmp_path / "ckpt" / "commits").glob("[0-9]*")] == ["0"]
    assert [len(list(d.glob("*.parquet"))) for d in (tmp_path / "store").glob("session_key=*")] == [1] * 15
    assert spark.read.parquet(str(tmp_path / "store")).count() == 600


def test_admission_stream_equals_batch(spark, small):
    d = _fresh()
    kw = dict(key_cols=["user_id", "event_type"], order_cols=["event_id", "value", "props"],
              null_key_cols=["user_id"], time_col="ts", limit=2, window_us=86400 * 10**6, delay_us=3600 * 10**6)
    events = read_stream(spark, os.path.join(small, "events.parquet"))
    q = (events.writeStream.foreachBatch(lambda df, _id: SA.process_batch(spark, df, d, **kw))
         .option("checkpointLocation", f"{d}/ckpt").trigger(availableNow=True).start())
    q.awaitTermination()
    table = read_table(spark, small, "events")
    SA.process_batch(spark, table.limit(0), d, final=True, **kw)
    streamed = spark.read.parquet(f"{d}/labels")
    batch = sliding_window_admission(table)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
