"""Targets, population, seeded splits, stratified folds and ANOVA feature selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.targets import class_index, gender_flag, log_age, one_hot
from cohortlens.operators.indexing import sorted_index
from cohortlens.schemas import CLASSES

LOWEST_DOUBLE = -1.7976931348623157e308


def population(train: DataFrame, test: DataFrame) -> DataFrame:
    """Train rows then test rows, with ``is_train``; test rows have null targets."""
    t = train.select("device_id", F.lit(True).alias("is_train"), "gender", "age", "group")
    s = test.select("device_id", F.lit(False).alias("is_train"))
    return t.unionByName(s, allowMissingColumns=True)


def training_targets(train: DataFrame) -> DataFrame:
    """Class index, one-hot class vector, gender flag and log age per labelled device."""
    once = train.dropDuplicates(["device_id"])
    return once.select(
        "device_id", class_index("group").alias("class_index"),
        one_hot(class_index("group")).alias("one_hot"),
        gender_flag("gender").alias("gender_flag"), log_age("age").alias("log_age"))


def unit_hash(seed: int, key: str) -> F.Column:
    """A uniform number in [0, 1) from ``md5(seed:key)`` (first 8 hex digits).

    It depends only on the key and the seed, never on row order or partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(16 ** 8))


def holdout_split(train: DataFrame, validation_share: float = 0.1, seed: int = 10) -> DataFrame:
    """``(device_id, is_validation)``: an unstratified seeded draw of about the given share."""
    once = train.select("device_id").distinct()
    return once.select("device_id", (unit_hash(seed, "device_id") < F.lit(validation_share))
                       .alias("is_validation"))


def stratified_folds(train: DataFrame, k: int = 10, seed: int = 0, label: str = "group") -> DataFrame:
    """``(device_id, fold)`` with each class dealt round-robin over ``k`` folds.

    Devices are sorted by class, then by a seeded hash (ties broken by id), and dealt to
    folds in that one global order. A class is a contiguous run of the order, so its sizes
    in any two folds differ by at most one; carrying the deal on from one class to the next
    also keeps the fold totals balanced when classes are small. Ranks come from a
    range-partitioned global sort, so a large class is spread over many tasks.
    """
    once = train.select("device_id", label).dropDuplicates(["device_id"])
    keyed = once.withColumn("_h", unit_hash(seed, "device_id"))
    ranked = sorted_index(keyed, [label, "_h", "device_id"], "_g")
    return ranked.select("device_id", (F.col("_g") % F.lit(k)).cast("int").alias("fold"))


def class_sizes(labelled: DataFrame, label: str = "label") -> DataFrame:
    return labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))


def _in_order(key: str, value: Column) -> Column:
    """Sum of a few values in the order of ``key``, so equal inputs give equal bits in every run."""
    terms = F.array_sort(F.collect_list(F.struct(F.col(key).alias("k"), value.alias("v"))))
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term["v"])


def anova_scores(tokens: DataFrame, labelled: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """One-way ANOVA F of every vocabulary feature against the class of labelled devices.

    ``labelled``: ``(device_id, label)``, one row per device. A device lacking a feature has
    value 0. Per-class sums of x and x^2 are aggregated by ``(feature, label)``; the class
    sizes (at most a few dozen rows) are broadcast, and the two totals are read as scalars.
    """
    lab = labelled.select("device_id", "label")
    everything = Window.partitionBy()
    # One row per class: each carries the totals, so no separate totals row is joined.
    sizes = class_sizes(lab).select("label", "n_c", F.sum("n_c").over(everything).alias("n"),
                                    F.count(F.lit(1)).over(everything).alias("k"))
    per_class = (tokens.join(lab, "device_id")
                 .groupBy("feature", "label")
                 .agg(F.sum("value").alias("s_c"), F.sum(F.col("value") * F.col("value")).alias("q_c")))
    per_feature = (per_class.join(F.broadcast(sizes), "label")
                   .groupBy("feature")
                   .agg(_in_order("label", F.col("s_c") * F.col("s_c") / F.col("n_c")).alias("between"),
                        F.sum("s_c").alias("S"), F.sum("q_c").alias("Q")))
    totals = sizes.agg(F.first("n").alias("n"), F.first("k").alias("k")).first()
    scored = (vocabulary.select("feature").join(per_feature, "feature", "left")
              .withColumn("n", F.lit(totals["n"])).withColumn("k", F.lit(totals["k"]))
              .fillna(0.0, subset=["between", "S", "Q"]))
    ssb = F.col("between") - F.col("S") * F.col("S") / F.col("n")
    ssw = F.col("Q") - F.col("between")
    msb = ssb / (F.col("k") - 1)
    msw = ssw / (F.col("n") - F.col("k"))
    f = (F.when((ssb == 0) & (ssw == 0), F.lit(None).cast("double"))
         .when(ssw == 0, F.lit(float("inf")))
         .otherwise(msb / msw))
    return scored.select("feature", f.alias("f"))


def select_top_features(scores: DataFrame, percentile: float) -> DataFrame:
    """Keep the top ``percentile`` % of features by score, with a text-order tie-break.

    The threshold is the linearly interpolated value at position (V-1)(100-p)/100 of the
    ascending scores (null scores count as the lowest double). Features above it are kept;
    features equal to it are added in text order until floor(V*p/100) are kept. ``idx`` is the
    0-based text-order rank among the kept features.
    """
    filled = scores.select("feature", "f", F.coalesce("f", F.lit(LOWEST_DOUBLE)).alias("_v"))
    ranked = sorted_index(filled, ["_v", "feature"], "_r")
    n = ranked.agg(F.count(F.lit(1)).alias("V")).first()["V"]
    if n == 0:
        return scores.select("feature", "f", F.lit(0).alias("idx")).limit(0)
    pos = (n - 1) * (100.0 - percentile) / 100.0
    lo, hi = int(pos), min(int(pos) + 1, n - 1)
    frac = pos - lo
    ends = {r["_r"]: r["_v"] for r in ranked.where(F.col("_r").isin(lo, hi)).select("_r", "_v").collect()}
    a, b = ends[lo], ends[hi]
    thr = a if frac == 0 or a == b else a + (b - a) * frac
    keep = int(n * percentile // 100)
    above = ranked.where(F.col("_v") > F.lit(thr))
    n_above = above.count()
    # Ties are contiguous in (score, feature) order, so the first ones in text order are a
    # range of ranks starting at the first tie.
    first_tie = ranked.where(F.col("_v") == F.lit(thr)).agg(F.min("_r")).first()[0]
    need = max(keep - n_above, 0)
    ties = ranked.where((F.col("_v") == F.lit(thr)) & (F.col("_r") < F.lit((first_tie or 0) + need)))
    kept = above.unionByName(ties).select("feature", "f")
    return sorted_index(kept, ["feature"], "idx").select("feature", "f", "idx")


def class_prior(train: DataFrame) -> DataFrame:
    """Devices and share of every class (twelve rows), with the log loss of those shares."""
    once = train.select("device_id", "group").dropDuplicates(["device_id"])
    counts = once.groupBy("group").agg(F.count(F.lit(1)).alias("devices"))
    spark = train.sparkSession
    classes = spark.createDataFrame([(c, i) for i, c in enumerate(CLASSES)], "group string, _i int")
    j = classes.join(counts, "group", "left").fillna(0, subset=["devices"])
    total = F.sum("devices").over(Window.partitionBy(F.lit(1)))
    share = F.col("devices") / total
    j = j.withColumn("share", F.when(total > 0, share).otherwise(F.lit(0.0)))
    ent = F.sum(F.when(F.col("share") > 0, -F.col("share") * F.log("share")).otherwise(0.0)).over(
        Window.partitionBy(F.lit(1)))
    return j.withColumn("prior_log_loss", ent).orderBy("_i").select(
        "group", "devices", "share", "prior_log_loss")
