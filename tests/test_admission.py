import datetime as dt
import random
from collections import defaultdict

from paddock.operators.admission import sliding_window_admission

SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"


def _brute(rows, limit, window):
    rows = sorted(set(rows), key=lambda r: (r[1] is None, r[1] or dt.datetime.min, r[0], r[4], r[5] is None, r[5] or ""))
    admitted, out = defaultdict(list), {}
    for r in rows:
        if r[1] is None or r[2] is None:
            out[r] = False
            continue
        k = (r[2], r[3])
        recent = [t for t in admitted[k] if t > r[1] - dt.timedelta(seconds=window)]
        out[r] = len(recent) < limit
        if out[r]:
            admitted[k].append(r[1])
    return out


def _events(n=600, seed=5):
    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        ts = None if rng.random() < 0.03 else base + dt.timedelta(seconds=rng.randint(0, 5 * 86400))
        user = None if rng.random() < 0.03 else rng.randint(0, 6)
        et = rng.choice(["view", "click", None])
        rows.append((i, ts, user, et, float(rng.randint(0, 3)), None if rng.random() < 0.2 else f'{{"k": {i % 7}}}'))
    return rows + rows[:25]  # repeated rows count once


def test_matches_sequential_replay(spark):
    rows = _events()
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = {tuple(r[:6]): r["admitted"] for r in sliding_window_admission(df, limit=2, window_seconds=86400).collect()}
    want = _brute(rows, 2, 86400)
    assert len(got) == len(want)
    assert got == want


def test_rejected_events_do_not_use_the_allowance(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(i, t0 + dt.timedelta(hours=h), 1, "view", 0.0, None) for i, h in enumerate([0, 1, 2, 25, 26])]
    df = spark.createDataFrame(rows, SCHEMA)
    got = [r["admitted"] for r in sliding_window_admission(df, limit=2, window_seconds=86400).orderBy("event_id").collect()]
    # 0 and 1 admitted, 2 rejected; at hour 25 only hour 1 is within the day; at 26 that one has expired too
    assert got == [True, True, False, True, True]


def test_large_user_ids_stay_apart(spark):
    """Three users whose ids differ in the last digits only, beside an event without a user."""
    t0 = dt.datetime(2024, 1, 1)
    rows = [(2**61 + i, t0, 2**60 + i, "view", 0.0, None) for i in (1, 2, 3)] + [(2**61 + 9, t0, None, "view", 0.0, None)]
    got = sliding_window_admission(spark.createDataFrame(rows, SCHEMA).coalesce(1), limit=1).collect()
    assert {(r.event_id, r.user_id, r.admitted) for r in got} == {(r[0], r[2], r[2] is not None) for r in rows}
