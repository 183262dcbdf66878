"""Title chances and calibrated win probabilities."""

import itertools
import os
import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from paddock.operators import championship as CH
from paddock.plans import calibration, models, reports


def chances_by_enumeration(scores, races_left):
    """Every way in which the season can go on, all equally likely for each driver."""
    ends = [[sum(s) + sum(more) for more in itertools.product(s, repeat=races_left)] for s in scores]
    top, count = np.zeros(len(scores)), 0
    for totals in itertools.product(*ends):
        top += np.isclose(totals, max(totals))
        count += 1
    return top / count


@pytest.mark.parametrize("scores, races_left", [([[25, 18], [18, 25], [0, 10]], 2), ([[25.5, 0], [12, 12.25], [-3, 26]], 3), ([[0], [0]], 4), ([[25, 0], [25]], 0), ([[7]], 3)])
def test_title_chances_equal_an_enumeration(scores, races_left):
    assert CH.title_chances(scores, races_left) == pytest.approx(chances_by_enumeration(scores, races_left), abs=1e-12)


def test_title_odds_keep_their_laws(spark, medium):
    odds = reports.title_odds(spark, medium)
    table = reports.championship_progression(spark, medium)
    rows = table.join(odds.select("race_id", "driver_id", "races_left", "title_chance"), ["race_id", "driver_id"], "full").toPandas()
    assert len(rows) == table.count() and rows.notna().all().all() and rows.title_chance.between(0, 1).all()
    last = rows[rows.races_left == 0]
    assert len(last) and (last.title_chance == (last.standing == 1)).all()
    assert (rows.groupby("race_id").title_chance.sum() >= 1 - 1e-9).all()


def test_calibration_equals_pooling_neighbours(spark):
    """Made-up scores with ties, against pooling of adjacent groups until the means rise."""
    rng = np.random.default_rng(5)
    p = rng.integers(0, 40, 600) / 40
    won = (rng.random(600) < p ** 2).astype(int)
    model = calibration.fit_calibration(spark.createDataFrame([(float(a), int(b)) for a, b in zip(p, won)], "win_probability double, is_winner int"))
    blocks = []
    for value in np.unique(p):
        blocks.append([value, won[p == value].sum(), (p == value).sum()])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            _, wins, rows = blocks.pop()
            blocks[-1][1:] = blocks[-1][1] + wins, blocks[-1][2] + rows
    probes = [-1.0, 0.013, 0.5, 0.51, 0.987, 2.0]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in probes], "p double").select(calibration.calibrated(model, F.col("p"))).collect()]
    want = [next((b[1] / b[2] for b in reversed(blocks) if b[0] <= x), blocks[0][1] / blocks[0][2]) for x in probes]
    assert got == pytest.approx(want)


def test_calibrated_probabilities_sum_to_the_winners(spark, medium):
    store = os.path.join(tempfile.mkdtemp(prefix="paddock-calibration-", dir=os.environ.get("TMPDIR", "/tmp")), "store")
    rows = calibration.calibrate_win_probabilities(spark, medium, {"maxIter": 3, "maxDepth": 3}, store).toPandas()
    split = models.persisted_split(spark, medium)
    train = split.where("split = 'train'").count()
    known = rows[rows.part == "calibration"].sort_values("win_probability")
    assert len(known) == train - int(0.9 * train) and len(rows) - len(known) == split.where("split = 'test'").count()
    assert known.calibrated.sum() == pytest.approx(known.is_winner.sum()) and known.calibrated.is_monotonic_increasing
    assert "calibrated" in PipelineModel.load(f"{store}/model").transform(split).columns
