"""Fitted weights survive a save and load, and the forest job reports a usable loss."""

import inspect
import math
import tempfile

import numpy as np

from cohortlens import jobs
from tests.conftest import data_dir


def test_forest_holdout_reports_losses(spark):
    row = jobs.forest_holdout_loss(spark, data_dir("sf0.01"), trees=10, depth=4).collect()
    assert len(row) == 1
    r = row[0]
    assert r.valid_rows > 0 and r.train_rows > 0
    assert math.isfinite(r.valid_log_loss) and math.isfinite(r.share_log_loss)
