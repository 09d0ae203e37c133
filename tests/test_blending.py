"""Blend weights against a fine grid of all weights, on probabilities made up for the test."""

import itertools
import tempfile

import numpy as np

from cohortlens import jobs
from cohortlens.ml import blending
from cohortlens.schemas import CLASS_COLUMNS, MODEL_PREDICTIONS
from tests.conftest import data_dir


def test_weights_are_as_good_as_any_of_a_grid(spark):
    rng = np.random.default_rng(4)
    for case in range(4):
        q = rng.uniform(0.001, 1, (80, 3)) ** [1, 2, [1, 2, 9, 1][case]]
        if case == 3:
            q[:, 1] = q[:, 0]  # two equal runs
        rows = spark.createDataFrame([(r.tolist(),) for r in q], "q array<double>")
        weights, loss = blending.best_weights(rows, 3)
        assert weights.min() >= 0 and np.isclose(weights.sum(), 1) and np.isclose(loss, -np.log(q @ weights).mean())
        grid = [(a / 60, b / 60, 1 - (a + b) / 60) for a, b in itertools.product(range(61), repeat=2) if a + b <= 60]
        assert loss <= min(-np.log(q @ np.clip(w, 0, 1)).mean() for w in grid) + 1e-6


def test_blend_of_stored_runs(spark):
    out = tempfile.mkdtemp(prefix="blend-")
    rows = jobs.blend_weights(spark, data_dir("odd"), dest=out).collect()
    assert np.isclose(sum(r.weight for r in rows), 1) and len({r.best_loss for r in rows}) == 1
    assert all(r.best_loss <= min(r.equal_loss, r.run_loss) + 1e-6 for r in rows)
    blend = spark.read.parquet(f"{out}/blend.parquet").collect()
    assert blend and all(np.isclose(sum(r[c] for c in CLASS_COLUMNS), 1) for r in blend)
    none = blending.blend_weights(spark.createDataFrame([], MODEL_PREDICTIONS), *[spark.read.parquet(f"{data_dir('odd')}/gender_age_{x}.parquet")
                                                                                  for x in ("train", "test")], tempfile.mkdtemp(prefix="blend-"))
    assert none.collect() == []
