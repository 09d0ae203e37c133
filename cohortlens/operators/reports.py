"""Reach, coverage, quality and profile reports over the device, event and app tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.ids import pack_ids, packed_keys, unpack_ids
from cohortlens.operators.events import event_devices
from cohortlens.operators.labels import app_label_pairs, clean_categories, device_label_activity
from cohortlens.schemas import CLASS_COLUMNS


def app_reach(app_events: DataFrame, events: DataFrame) -> DataFrame:
    """Per app: distinct events, active events, distinct devices and active share."""
    app, device = packed_keys("app_id"), packed_keys("device_id")
    seen = pack_ids(app_events.select("event_id", "app_id", "is_active"), "app_id")
    per_event = seen.groupBy(*app, "event_id").agg(
        F.max(F.when(F.col("is_active") == 1, 1).otherwise(0)).alias("_act"))
    j = per_event.join(pack_ids(event_devices(events), "device_id"), "event_id", "left")
    per_device = j.groupBy(*app, *device).agg(F.count(F.lit(1)).alias("_n"), F.sum("_act").alias("_act"))
    totals = per_device.groupBy(*app).agg(
        F.sum("_n").alias("events"), F.sum("_act").alias("active_events"),
        F.count(F.coalesce(*[F.col(c).cast("string") for c in device])).alias("devices"))
    return unpack_ids(totals, "app_id").withColumn("active_share", F.col("active_events") / F.col("events"))


def label_reach(dev_labels: DataFrame, label_categories: DataFrame, train: DataFrame) -> DataFrame:
    """Per label of the device-label pairs: devices, train devices, male share, clean name."""
    lab = train.select("device_id", "gender").dropDuplicates(["device_id"])
    j = dev_labels.join(lab, "device_id", "left")
    agg = j.groupBy("label_id").agg(
        F.count(F.lit(1)).alias("devices"),
        F.count("gender").alias("train_devices"),
        F.count_if(F.col("gender") == "M").alias("_m"))
    names = clean_categories(label_categories).dropDuplicates(["label_id"])
    return agg.join(names, "label_id", "left").select(
        "label_id", "category", "devices", "train_devices",
        F.when(F.col("train_devices") > 0, F.col("_m") / F.col("train_devices")).alias("male_share"))


def brand_group_mix(train: DataFrame, first_phones: DataFrame) -> DataFrame:
    """Train devices per (brand, group) and the share of the brand's train devices."""
    lab = train.select("device_id", "group").dropDuplicates(["device_id"])
    j = lab.join(first_phones.select("device_id", "phone_brand"), "device_id", "left").withColumn(
        "phone_brand", F.coalesce("phone_brand", F.lit("nan")))
    cells = j.groupBy("phone_brand", "group").agg(F.count(F.lit(1)).alias("devices"))
    brands = cells.groupBy("phone_brand").agg(F.sum("devices").alias("_b"))
    return cells.join(brands, "phone_brand").select(
        "phone_brand", "group", "devices", (F.col("devices") / F.col("_b")).alias("share_in_brand"))


def device_coverage(devices: DataFrame, phones: DataFrame, located: DataFrame,
                    app_events: DataFrame) -> DataFrame:
    """Which sources cover each listed device: phone rows, events, located and app events.

    ``located``: distinct events with ``own_zone``.
    """
    phone_rows = phones.groupBy("device_id").agg(F.count(F.lit(1)).alias("phone_rows"))
    has_apps = located.select("event_id").join(app_events.select("event_id"), "event_id", "left_semi")
    ev = located.where(F.col("device_id").isNotNull()).join(
        has_apps.withColumn("_a", F.lit(1)), "event_id", "left")
    per_dev = ev.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("events"), F.count("own_zone").alias("located_events"),
        F.count("_a").alias("app_events"))
    j = devices.join(phone_rows, "device_id", "left").join(per_dev, "device_id", "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "device_id", "is_train", F.col("phone_rows").isNotNull().alias("has_phone"),
        F.coalesce("phone_rows", zero).alias("phone_rows"), F.coalesce("events", zero).alias("events"),
        F.coalesce("located_events", zero).alias("located_events"),
        F.coalesce("app_events", zero).alias("app_events"))


def _profile(name: str, df: DataFrame) -> DataFrame:
    """rows, repeated_rows and null_<column> of one table, as ``(table_name, check, count)``."""
    ids = [c for c in ("device_id", "app_id") if c in df.columns]
    packed = pack_ids(df, *ids)
    different = unpack_ids(packed.groupBy(*packed.columns).agg(F.count(F.lit(1)).alias("_n")), *ids)
    wide = different.agg(F.sum("_n").alias("rows"), (F.sum("_n") - F.count("_n")).alias("repeated_rows"),
                         *[F.sum(F.when(F.col(c).isNull(), F.col("_n"))).alias(f"null_{c}") for c in df.columns]).fillna(0)
    checks = ["rows", "repeated_rows"] + [f"null_{c}" for c in df.columns]
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("count"))
                                for c in checks]))
    return wide.select(stack.alias("_s")).select(F.lit(name).alias("table_name"), "_s.check", "_s.count")


def _check(name: str, check: str, count: DataFrame) -> DataFrame:
    return count.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit(name).alias("table_name"), F.lit(check).alias("check"), "count")


def data_quality_report(t: dict[str, DataFrame]) -> DataFrame:
    """Profile of repeats, nulls, orphans and unknown references in the raw tables."""
    ev, ae, al = t["device_events"], t["app_events"], t["app_labels"]
    lc, ph, tr, te = t["label_categories"], t["phone_brand_device_model"], t["gender_age_train"], t["gender_age_test"]
    parts = [_profile(n, t[n].select(*[c for c in t[n].columns if not c.startswith("_")]))
             for n in ["device_events", "app_events", "app_labels", "label_categories",
                       "phone_brand_device_model", "gender_age_train", "gender_age_test"]]
    listed = tr.select("device_id").unionByName(te.select("device_id"))
    parts += [
        _check("device_events", "devices_unlisted",
               ev.select("device_id").where(F.col("device_id").isNotNull()).distinct()
               .join(listed, "device_id", "left_anti")),
        _check("app_events", "orphan_events",
               ae.select("event_id").distinct().join(ev.select("event_id"), "event_id", "left_anti")),
        _check("app_events", "unlabelled_apps",
               ae.select("app_id").distinct().join(app_label_pairs(al), "app_id", "left_anti")),
        _check("app_labels", "unknown_labels",
               al.select("label_id").where(F.col("label_id").isNotNull()).distinct()
               .join(lc.select("label_id"), "label_id", "left_anti")),
        _check("phone_brand_device_model", "repeated_devices",
               ph.groupBy("device_id").count().where(F.col("count") > 1)),
        _check("gender_age_test", "no_phone",
               te.select("device_id").distinct().join(ph.select("device_id"), "device_id", "left_anti")),
    ]
    return reduce(DataFrame.unionByName, parts)


def validate_submissions(predictions: DataFrame, train: DataFrame, test: DataFrame,
                         tolerance: float = 1e-6) -> DataFrame:
    """Per run: rows, repeated devices, missing test devices, unknown devices, bad sums, ranges."""
    probs = [F.col(c) for c in CLASS_COLUMNS]
    total = reduce(lambda a, b: a + b, probs)
    bad_range = reduce(lambda a, b: a | b, [(p < 0) | (p > 1) for p in probs])
    rows = predictions.groupBy("run_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((total < 1 - tolerance) | (total > 1 + tolerance)).alias("bad_sum"),
        F.count_if(bad_range).alias("out_of_range"))
    per_dev = predictions.groupBy("run_name", "device_id").agg(F.count(F.lit(1)).alias("_n"))
    listed_test = test.select("device_id").distinct().withColumn("_test", F.lit(True))
    listed_train = train.select("device_id").distinct().withColumn("_train", F.lit(True))
    devs = per_dev.join(listed_test, "device_id", "left").join(listed_train, "device_id", "left")
    dev_stats = devs.groupBy("run_name").agg(
        F.count_if(F.col("_n") > 1).alias("repeated_devices"),
        F.count_if(F.col("_test").isNull() & F.col("_train").isNull()).alias("unknown_devices"),
        F.count_if(F.col("_test").isNotNull()).alias("_covered"))
    # One number: the size of the test list.
    n_test = listed_test.count()
    j = rows.join(dev_stats, "run_name").withColumn("_ntest", F.lit(n_test))
    out = j.select("run_name", "rows", "repeated_devices",
                   (F.col("_ntest") - F.col("_covered")).alias("missing_test"),
                   "unknown_devices", "bad_sum", "out_of_range")
    return out.withColumn("valid", (F.col("repeated_devices") == 0) & (F.col("missing_test") == 0)
                          & (F.col("bad_sum") == 0) & (F.col("out_of_range") == 0))


def device_profile(devices: DataFrame, first_phones: DataFrame, located: DataFrame, events: DataFrame,
                   app_events: DataFrame, app_labels: DataFrame) -> DataFrame:
    """One summary row per listed device: phone, home zone, events, apps and top label.

    ``located``: the distinct ``events`` with ``own_zone``.
    """
    first = F.min(F.when(F.col("own_zone").isNotNull(), F.struct("event_id", "own_zone")))
    ev_stats = located.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        first["own_zone"].alias("home_zone"), F.count(F.lit(1)).alias("events"))
    owners = pack_ids(event_devices(events).where(F.col("device_id").isNotNull()), "device_id")
    seen = pack_ids(app_events.where(F.col("app_id").isNotNull()).select("event_id", "app_id"), "app_id")
    device = packed_keys("device_id")
    pairs = seen.join(owners, "event_id").select(*device, *packed_keys("app_id")).distinct()
    apps = unpack_ids(pairs.groupBy(*device).agg(F.count(F.lit(1)).alias("apps")), "device_id")
    top = device_label_activity(events, app_events, app_labels).groupBy("device_id").agg(
        F.max(F.struct("events", (-F.col("label_id")).alias("_neg")))["_neg"].alias("_neg"))
    zero = F.lit(0).cast("bigint")
    j = (devices.select("device_id").join(first_phones, "device_id", "left")
         .join(ev_stats, "device_id", "left").join(apps, "device_id", "left").join(top, "device_id", "left"))
    return j.select("device_id", "phone_brand", "device_model", "home_zone",
                    F.coalesce("events", zero).alias("events"), F.coalesce("apps", zero).alias("apps"),
                    (-F.col("_neg")).cast("int").alias("top_label"))
