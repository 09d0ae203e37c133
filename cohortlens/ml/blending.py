"""Weights for blending model runs: those whose mix has the lowest log loss on labelled devices.

The loss is convex in the weights. Each step is one aggregate over the scored devices: loss, gradient and second
derivatives, from which the Spark driver finds the next weights, one per run. The loss is at most ``max(g) - 1``
above the lowest possible, where ``g`` holds the mean of each run's probability divided by the mix, so the search
knows when it is done.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.targets import class_index
from cohortlens.ml.metrics import EPS
from cohortlens.ml.predictions import write_submission
from cohortlens.schemas import CLASS_COLUMNS
from cohortlens.sources.writers import write_table

GAP = 5e-7
MAX_STEPS = 200


def run_probabilities(predictions: DataFrame) -> DataFrame:
    """``(run_name, device_id, p)``: mean of a run's distinct rows for a device, clipped and scaled to sum 1."""
    means = predictions.distinct().groupBy("run_name", "device_id").agg(*[F.avg(c).alias(c) for c in CLASS_COLUMNS])
    clipped = F.array(*[F.least(F.greatest(c, F.lit(EPS)), F.lit(1 - EPS)) for c in CLASS_COLUMNS])
    total = F.aggregate("_p", F.lit(0.0), lambda s, x: s + x)
    return means.withColumn("_p", clipped).withColumn("_s", total).select(
        "run_name", "device_id", F.transform("_p", lambda x: x / F.col("_s")).alias("p"))


def true_class_rows(runs: DataFrame, names: list[str], train: DataFrame) -> DataFrame:
    """``(device_id, q)``: each run's probability for the group of a device, for devices that all runs have."""
    labels = train.dropDuplicates(["device_id"]).select("device_id", class_index("group").alias("label")).dropna()
    own = runs.join(labels, "device_id").withColumn("_q", F.element_at("p", F.col("label") + 1))
    row = own.groupBy("device_id").agg(F.count("_q"), *[F.max(F.when(F.col("run_name") == n, F.col("_q"))).alias(f"q{i}")
                                         for i, n in enumerate(names)]).dropna()
    return row.select("device_id", F.array(*[f"q{i}" for i in range(len(names))]).cast("array<double>").alias("q"))


def _derivatives(rows: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss of the weights, means of each run's share of the mix, and means of the products of two shares."""
    n = len(weights)
    mix = sum((F.col("q")[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))
    share = rows.select(mix.alias("m"), *[(F.col("q")[i] / mix).alias(f"r{i}") for i in range(n)])
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    found = share.agg(F.avg(-F.log("m")), *[F.avg(f"r{i}") for i in range(n)],
                      *[F.avg(F.col(f"r{i}") * F.col(f"r{j}")) for i, j in pairs]).first()
    square = np.zeros((n, n))
    for (i, j), value in zip(pairs, found[n + 1:]):
        square[i, j] = square[j, i] = value
    return found[0], np.array(found[1:n + 1]), square


def _on_simplex(v: np.ndarray) -> np.ndarray:
    """The nearest point with entries of at least 0 and sum 1."""
    u = np.sort(v)[::-1]
    excess = (np.cumsum(u) - 1) / np.arange(1, len(v) + 1)
    return np.maximum(v - excess[np.flatnonzero(u > excess)[-1]], 0.0)


def _newton_target(w: np.ndarray, g: np.ndarray, square: np.ndarray) -> np.ndarray:
    """The lowest point of the loss's quadratic model among all valid weights, by projected steps."""
    rate = 1.0 / max(np.linalg.eigvalsh(square)[-1], 1e-12)
    at = ahead = w
    t = 1.0
    for _ in range(5000):
        new = _on_simplex(ahead - rate * (square @ (ahead - w) - g))
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, moved, at = new + (before - 1) / t * (new - at), np.abs(new - at).max(), new
        if moved < 1e-14:
            break
    return at


def best_weights(rows: DataFrame, n: int) -> tuple[np.ndarray, float]:
    """Weights of the lowest loss, within ``GAP``, and their loss. ``rows`` has an array ``q`` of ``n`` probabilities."""
    weights = np.full(n, 1.0 / n)
    loss, g, square = _derivatives(rows, weights)
    for _ in range(MAX_STEPS):
        if g.max() - 1 <= GAP:
            break
        target, step = _newton_target(weights, g, square), 1.0
        while True:
            # A short enough step lowers the loss; the last resort always does.
            new = weights + step * (target - weights) if step > 1e-3 else weights * g
            found = _derivatives(rows, new)
            if found[0] <= loss or step <= 1e-3:
                break
            step /= 4
        weights, (loss, g, square) = new, found
    return weights, loss


def blend_weights(predictions: DataFrame, train: DataFrame, test: DataFrame, out: str) -> DataFrame:
    """One row per run: its weight and its loss alone, and the losses of equal and of the best weights.

    Writes the weighted blend of all predicted test devices as table ``blend`` and as submission file. A device
    that some runs lack gets the others' weights, rescaled; equal ones where those are 0.
    Without scored devices the weights are equal and the losses null.
    """
    spark = predictions.sparkSession
    runs = write_table(run_probabilities(predictions), out, "run_probabilities")
    names = [r.run_name for r in runs.select("run_name").distinct().orderBy("run_name").collect()]
    n = len(names)
    rows = write_table(true_class_rows(runs, names, train), out, "scored_devices")
    count = rows.count()
    weights, best, equal, alone = np.full(n, 1.0 / max(n, 1)), None, None, [None] * n
    if count:
        equal, *alone = rows.agg(F.avg(-F.log(F.aggregate("q", F.lit(0.0), lambda s, x: s + x) / n)),
                                 *[F.avg(-F.log(F.col("q")[i])) for i in range(n)]).first()
        weights, best = best_weights(rows, n)
    table = spark.createDataFrame([(r, float(w), a, count, equal, best) for r, w, a in zip(names, weights, alone)],
                                  "run_name string, weight double, run_loss double, devices bigint, equal_loss double, best_loss double")
    table = write_table(table, out, "weights")
    wanted = runs.join(test.select("device_id").distinct(), "device_id").join(F.broadcast(table.select("run_name", "weight")), "run_name")
    total, size = F.sum("weight"), F.count(F.lit(1))
    blend = wanted.groupBy("device_id").agg(*[
        F.when(total > 0, F.sum(F.col("p")[i] * F.col("weight")) / total).otherwise(F.sum(F.col("p")[i]) / size).alias(c)
        for i, c in enumerate(CLASS_COLUMNS)])
    write_submission(write_table(blend, out, "blend"), f"{out}/submission")
    return table
