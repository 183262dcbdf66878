from collections import Counter

import numpy as np
import pytest

from paddock.operators import oversampling as OS
from paddock.plans import models as M

SCHEMA = "race_id long, driver_id long, label int, inputs array<double>"


def clustered(n_rare, n_common, width=26, seed=1):
    """Made-up rows: the rarer label lies in clusters of unequal size, a tenth of it repeats one point."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(20, width)) * 3
    rare = centres[rng.zipf(1.5, n_rare) % 20] + rng.normal(size=(n_rare, width))
    rare[::10] = rare[0]
    inputs = np.vstack([rare, rng.normal(size=(n_common, width))])
    return [(k // 20, k % 20, int(k < n_rare), x.tolist()) for k, x in enumerate(inputs)]


def check(rows, out, k=3, share=0.9):
    """The laws of balanced rows; neighbours are compared with all distances."""
    given = {r[:2]: r for r in rows}
    counts = Counter(r[2] for r in rows)
    rare = min(counts, key=lambda v: (counts[v], -v))
    assert sorted((r.race_id, r.driver_id, r.label, r.inputs) for r in out if r.copy == 0) == sorted(rows)
    new = [r for r in out if r.copy]
    assert len(new) == abs(counts[0] - counts[1]) and all(r.label == rare for r in new)
    copies = Counter((r.race_id, r.driver_id) for r in new)
    assert max(copies.values()) - (min(copies.values()) if len(copies) == counts[rare] else 0) <= 1
    assert len({(r.race_id, r.driver_id, r.copy) for r in new}) == len(new) and all(r.copy <= copies[r.race_id, r.driver_id] for r in new)
    points = np.array([r[3] for r in rows if r[2] == rare])
    close = 0
    for r in new:
        base, other = (np.array(given[key][3]) for key in ((r.race_id, r.driver_id), (r.neighbour_race_id, r.neighbour_driver_id)))
        assert given[r.neighbour_race_id, r.neighbour_driver_id][2] == rare and (r.race_id, r.driver_id) != (r.neighbour_race_id, r.neighbour_driver_id)
        gap = other - base
        u = (np.array(r.inputs) - base) @ gap / (gap @ gap) if gap.any() else 0.0
        assert -1e-9 <= u <= 1 and np.allclose(base + u * gap, r.inputs)
        kth = np.partition(np.sqrt(((points - base) ** 2).sum(1)), k)[k]
        close += np.sqrt(gap @ gap) <= 1.25 * kth + 1e-9
    assert close >= share * len(new)


def test_neighbours_are_near_when_rows_fill_many_blocks(spark):
    rows = clustered(1500, 3500)
    df = spark.createDataFrame(rows, SCHEMA)
    out = OS.oversample(df, ["race_id", "driver_id"], "label", block_rows=256).collect()
    check(rows, out)
    again = OS.oversample(df.repartition(7), ["race_id", "driver_id"], "label", block_rows=256).collect()
    assert sorted(out) == sorted(again)


def test_neighbours_are_exact_within_one_block(spark):
    rows = clustered(90, 40)
    check(rows, OS.oversample(spark.createDataFrame(rows, SCHEMA), ["race_id", "driver_id"], "label").collect(), share=1.0)


@pytest.mark.parametrize("labels", [[], [1, 1, 1], [0, 0, 0, 1], [0, 1, 0, 1]])
def test_nothing_is_added(spark, labels):
    rows = [(1, k, v, [float(k)]) for k, v in enumerate(labels)]
    out = OS.oversample(spark.createDataFrame(rows, SCHEMA), ["race_id", "driver_id"], "label").collect()
    assert sorted((r.race_id, r.driver_id, r.label, r.inputs) for r in out) == rows and all(r.copy == 0 for r in out)


def test_training_rows_are_balanced(spark, medium):
    out = M.smote_oversample(spark, medium).collect()
    for target in ("is_winner", "is_top3"):
        own = [r for r in out if r.target == target]
        check([(r.race_id, r.driver_id, r.label, r.inputs) for r in own if r.copy == 0], own)
