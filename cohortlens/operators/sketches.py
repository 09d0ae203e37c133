"""Approximate aggregates for the full log: distinct reach, heavy hitters and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.events import event_devices


def approx_app_reach(app_events: DataFrame, events: DataFrame, lg_k: int = 14) -> DataFrame:
    """``(app_id, est_devices)``: HyperLogLog estimate of distinct devices per app.

    A sketch is mergeable and fixed in size (2^lg_k registers), so the partial aggregate
    before the shuffle caps the hot app at one sketch per task. Small sets stay in the
    sketch's exact list mode. Apps whose events are all unknown or device-less estimate 0.
    """
    dev = event_devices(events).where(F.col("device_id").isNotNull())
    pairs = app_events.select("event_id", "app_id").join(dev, "event_id", "left")
    return pairs.groupBy("app_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("device_id", lg_k)).cast("bigint").alias("est_devices"))


def approx_top_apps(app_events: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` apps with the most app-event rows.

    The per-app counts are exact: counting is a partial aggregate, so the shuffle carries
    one row per app and task, far fewer than the rows themselves; the top-k is a bounded
    take-ordered step.
    """
    counts = app_events.groupBy("app_id").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.orderBy(F.desc("est_rows"), "app_id").limit(k)


QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_events_per_device_quantiles(events: DataFrame, quantiles: tuple[float, ...] = QUANTILES,
                                       accuracy: int = 10000) -> DataFrame:
    """Quantiles of distinct events per device, plus the exact maximum as q = 1.0.

    ``percentile_approx`` keeps a mergeable summary whose rank error is at most
    1/accuracy of the devices.
    """
    per_device = (events.where(F.col("device_id").isNotNull()).select("device_id", "event_id")
                  .distinct().groupBy("device_id").agg(F.count(F.lit(1)).alias("n")))
    qs = list(quantiles)
    agg = per_device.agg(F.percentile_approx("n", qs, accuracy).alias("est"), F.max("n").alias("top"))
    arr = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs] + [F.lit(1.0)]).alias("q"),
                       F.concat("est", F.array("top")).alias("est_events"))
    return agg.select(F.explode(arr).alias("r")).select(
        F.col("r.q").alias("q"), F.col("r.est_events").cast("bigint").alias("est_events"))
