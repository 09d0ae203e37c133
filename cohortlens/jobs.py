"""Runnable jobs: each takes a session and the folder holding the input tables.

Every function reads the tables it needs with their declared schemas and returns a lazy
DataFrame. Jobs with a ``dest`` folder store their tables there (a rerun replaces them), or under the
session's shared work folder without one, and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.ml import blending, forest, metrics, net_models, net_tuning as net_cv, predictions, prepare, tree_models, tuning
from cohortlens.operators import (activity, audience, events as ev_ops, labels, localize, phones, reports, sketches, spatial,
                                  token_merge, tokens, wide)
from cohortlens.session import work_path
from cohortlens.sources import load
from cohortlens.sources.tables import Tables, table_path
from cohortlens.sources.writers import write_table
from cohortlens.streaming import streams


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


# ---- event and app-event jobs ------------------------------------------------------------

def active_app_events(spark: SparkSession, base: str) -> DataFrame:
    """App events where the app was in active use."""
    return ev_ops.active_app_events(_t(spark, base).app_events)


def complete_events(spark: SparkSession, base: str) -> DataFrame:
    """Distinct fully recorded events with at least one app seen."""
    t = _t(spark, base)
    return ev_ops.complete_events(t.events, t.app_events)


def device_event_history(spark: SparkSession, base: str, device_id: str | None = None) -> DataFrame:
    """Events of one device with their apps; by default the device with the lowest event_id."""
    t = _t(spark, base)
    if device_id is None:
        first = t.events.where(F.col("device_id").isNotNull()).orderBy("event_id").select("device_id").first()
        device_id = first.device_id if first else ""  # no device has an empty id
    return ev_ops.device_event_history(t.events, t.app_events, device_id)


def app_event_devices(spark: SparkSession, base: str) -> DataFrame:
    """Every app event with the device of its event (null when the event is unknown)."""
    t = _t(spark, base)
    return ev_ops.app_event_devices(t.app_events, t.events)


def orphan_app_events(spark: SparkSession, base: str) -> DataFrame:
    """App event ids missing from the event log."""
    t = _t(spark, base)
    return ev_ops.orphan_app_events(t.app_events, t.events)


def dedup_device_events(spark: SparkSession, base: str, dest: str | None = None) -> DataFrame:
    """The clean event log: distinct events inside the collection span. The others go to a quarantine."""
    dest = dest or work_path(spark, "events")
    clean, outside = ev_ops.split_by_span(_t(spark, base).events)
    write_table(outside, dest, "device_events_quarantine")
    return write_table(clean, dest, "device_events")


def hourly_event_volume(spark: SparkSession, base: str) -> DataFrame:
    """Distinct events and devices per calendar hour."""
    return ev_ops.hourly_event_volume(_t(spark, base).events)


# ---- labels ---------------------------------------------------------------------------------

def clean_label_categories(spark: SparkSession, base: str, dest: str | None = None) -> DataFrame:
    """Category names without commas and double quotes."""
    return write_table(labels.clean_categories(_t(spark, base).label_categories),
                       dest or work_path(spark, "labels"), "label_categories")


def label_app_events(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return labels.label_app_events(t.app_events, t.app_labels)


def event_label_presence(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return labels.event_label_presence(t.app_events, t.app_labels)


def device_label_activity(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return labels.device_label_activity(t.events, t.app_events, t.app_labels)


def app_label_sets(spark: SparkSession, base: str) -> DataFrame:
    return labels.app_label_sets(_t(spark, base).app_labels)


def event_app_sets(spark: SparkSession, base: str) -> DataFrame:
    return labels.event_app_sets(_t(spark, base).app_events)


def event_label_sets(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return labels.event_label_sets(t.app_events, t.app_labels)


# ---- phones ---------------------------------------------------------------------------------

def first_phone_per_device(spark: SparkSession, base: str) -> DataFrame:
    return phones.first_phone_per_device(_t(spark, base).phones)


def phone_dictionaries(spark: SparkSession, base: str) -> DataFrame:
    return phones.phone_dictionaries(phones.first_phone_per_device(_t(spark, base).phones))


def phone_cross_tokens(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    devices = activity.listed_devices(t.train, t.test)
    return phones.phone_cross_tokens(devices, phones.first_phone_per_device(t.phones))


# ---- activity -------------------------------------------------------------------------------

def device_activity(spark: SparkSession, base: str) -> DataFrame:
    """Event count, mean location and hour histogram of every train or test device."""
    t = _t(spark, base)
    return activity.device_activity(activity.listed_devices(t.train, t.test), t.events)


def hour_vector(spark: SparkSession, base: str) -> DataFrame:
    return activity.hour_vector(_t(spark, base).events)


# ---- tokens ---------------------------------------------------------------------------------

def device_apps(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return tokens.device_apps(t.events, t.app_events)


def device_labels(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return tokens.device_labels(tokens.device_apps(t.events, t.app_events), t.app_labels)


def token_features(spark: SparkSession, base: str, dest: str | None = None) -> DataFrame:
    """Brand, model, app and label tokens of train, test and event-only devices.

    The table is built and stored once; whatever is derived from it reads the stored rows.
    """
    t = _t(spark, base)
    devices = activity.listed_devices(t.train, t.test)
    rows = tokens.token_features(devices, phones.first_phone_per_device(t.phones), t.events,
                                 t.app_events, t.app_labels)
    return write_table(rows, dest or work_path(spark, "tokens"), "token_features")


def feature_shift(spark: SparkSession, base: str) -> DataFrame:
    """Token features that are more common among labelled than among test devices, or the reverse."""
    t = _t(spark, base)
    return tokens.feature_shift(token_features(spark, base), t.train, t.test)


def prune_features(spark: SparkSession, base: str, min_support: int = 1) -> DataFrame:
    """Token features without those that too few train or test devices have."""
    t = _t(spark, base)
    return tokens.prune_features(token_features(spark, base), t.train, t.test, min_support)


def feature_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    return tokens.feature_vocabulary(token_features(spark, base))


def device_local_hours(spark: SparkSession, base: str) -> DataFrame:
    return localize.device_local_hours(localize_events(spark, base))


def sparse_device_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Matrix entries of brand, model, app, label and local-hour tokens."""
    rows = tokens.stack_tokens(token_features(spark, base), device_local_hours(spark, base))
    vocab = tokens.sorted_index(rows.select("feature").distinct(), ["feature"], "idx")
    return tokens.token_cells(rows, vocab)


def population(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return prepare.population(t.train, t.test)


# ---- spatial and localization ---------------------------------------------------------------

def locate_timezone(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return spatial.locate_timezone(t.events, t.polygons)


def device_home_zone(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return localize.device_home_zone(t.events, t.polygons)


def localize_events(spark: SparkSession, base: str, dest: str | None = None) -> DataFrame:
    """Every distinct event with its time zone and local hour."""
    t = _t(spark, base)
    return write_table(localize.localize_events(t.events, t.polygons, t.offsets),
                       dest or work_path(spark, "localized"), "localized_events")


def localize_events_iana(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return localize.localize_events_iana(t.events, t.polygons)


# ---- reports --------------------------------------------------------------------------------

def app_reach(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return reports.app_reach(t.app_events, t.events)


def app_audience(spark: SparkSession, base: str) -> DataFrame:
    """Expected devices of each app by gender and age group."""
    t = _t(spark, base)
    return audience.app_audience(t.app_events, t.events, t.train, t.model_predictions)


def label_reach(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    dev_labels = tokens.device_labels(tokens.device_apps(t.events, t.app_events), t.app_labels)
    return reports.label_reach(dev_labels, t.label_categories, t.train)


def brand_group_mix(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return reports.brand_group_mix(t.train, phones.first_phone_per_device(t.phones))


def device_coverage(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    located = localize.located_events(t.events, t.polygons)
    return reports.device_coverage(activity.listed_devices(t.train, t.test), t.phone_brand_device_model,
                                   located, t.app_events)


def data_quality_report(spark: SparkSession, base: str, dest: str | None = None) -> DataFrame:
    t = _t(spark, base)
    names = ["device_events", "app_events", "app_labels", "label_categories",
             "phone_brand_device_model", "gender_age_train", "gender_age_test"]
    return write_table(reports.data_quality_report({n: getattr(t, n) for n in names}),
                       dest or work_path(spark, "quality"), "data_quality_report")


def validate_submissions(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return reports.validate_submissions(t.model_predictions, t.train, t.test)


def device_profile(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    located = localize.located_events(t.events, t.polygons)
    return reports.device_profile(activity.listed_devices(t.train, t.test),
                                  phones.first_phone_per_device(t.phones), located,
                                  t.events, t.app_events, t.app_labels)


# ---- learning preparation and metrics -------------------------------------------------------

def training_targets(spark: SparkSession, base: str) -> DataFrame:
    return prepare.training_targets(_t(spark, base).train)


def class_prior_loss(spark: SparkSession, base: str) -> DataFrame:
    return prepare.class_prior(_t(spark, base).train)


def prediction_log_loss(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return metrics.prediction_log_loss(t.model_predictions, t.train)


def blend_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Mean class probabilities per device over the stored model runs that predicted it."""
    return predictions.blend_predictions(_t(spark, base).model_predictions)


def blend_weights(spark: SparkSession, base: str, dest: str | None = None) -> DataFrame:
    """Weights of the stored model runs whose blend fits the labelled devices best; also writes that blend."""
    t = _t(spark, base)
    return blending.blend_weights(t.model_predictions, t.train, t.test, dest or work_path(spark, "blend-weights"))


def holdout_split(spark: SparkSession, base: str, validation_share: float = 0.1, seed: int = 10) -> DataFrame:
    return prepare.holdout_split(_t(spark, base).train, validation_share, seed)


def stratified_folds(spark: SparkSession, base: str, k: int = 10, seed: int = 1024) -> DataFrame:
    return prepare.stratified_folds(_t(spark, base).train, k, seed)


def _labelled(t: Tables) -> DataFrame:
    return (t.train.dropDuplicates(["device_id"])
            .select("device_id", prepare.class_index("group").alias("label")))


def anova_scores(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    toks = token_features(spark, base)
    vocab = toks.select("feature").distinct()
    return prepare.anova_scores(toks, _labelled(t), vocab)


def select_top_features(spark: SparkSession, base: str, percentile: float = 23) -> DataFrame:
    return prepare.select_top_features(anova_scores(spark, base), percentile)


# ---- dense features -------------------------------------------------------------------------

def wide_features(spark: SparkSession, base: str, dest: str | None = None) -> DataFrame:
    """Phone codes, activity, hour counts and label activity of every train or test device.

    Written with label counts as a map, and as flat ``train_features`` and ``test_features``.
    """
    t = _t(spark, base)
    rows = wide.wide_features(activity.listed_devices(t.train, t.test), t.train,
                              phones.first_phone_per_device(t.phones), t.events, t.app_events, t.app_labels)
    dest = dest or work_path(spark, "wide")
    rows = write_table(rows, dest, "wide_features")
    wide.write_wide_files(rows, f"{dest}/train_features.parquet", f"{dest}/test_features.parquet")
    return rows


# ---- approximate aggregates -----------------------------------------------------------------

def approx_app_reach(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return sketches.approx_app_reach(t.app_events, t.events)


def approx_top_apps(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    return sketches.approx_top_apps(_t(spark, base).app_events, k)


def approx_events_per_device_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_events_per_device_quantiles(_t(spark, base).events)


# ---- raw loads ------------------------------------------------------------------------------

def load_raw_tables(spark: SparkSession, base: str, dest: str | None = None) -> DataFrame:
    """Validate the seven raw tables; replace the typed store under ``dest`` only if all pass."""
    return load.load_tables(spark, base, dest or work_path(spark, "typed-store"), strict=False)


def load_with_quarantine(spark: SparkSession, base: str, dest: str | None = None) -> DataFrame:
    """Good rows to typed tables, bad values with their reason to the quarantine."""
    return load.load_with_quarantine(spark, base, dest or work_path(spark, "typed-store"))


# ---- streams --------------------------------------------------------------------------------
# Each job streams one stored log to its end, with a fresh output and checkpoint folder under
# the session's shared checkpoint folder, and returns the final table.

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = work_path(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def stream_device_activity(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream-device-activity")
    return streams.stream_device_activity(spark, table_path(base, "device_events"), out, ck)


def stream_hourly_volume(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream-hourly-volume")
    return streams.stream_hourly_volume(spark, table_path(base, "device_events"), out, ck)


def stream_device_apps_upsert(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream-device-apps")
    return streams.stream_device_apps(spark, table_path(base, "app_events"), _t(spark, base).events, out, ck)


def stream_app_events_ingest(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream-app-events")
    return streams.stream_app_events_ingest(spark, table_path(base, "app_events"), out, ck)


def stream_localize_events(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    out, ck = _stream_dirs(spark, "stream-localize")
    return streams.stream_localize_events(spark, table_path(base, "device_events"), t.polygons, t.offsets,
                                          out, ck)


# ---- incremental tokens ---------------------------------------------------------------------

def merge_new_event_tokens(spark: SparkSession, base: str, pieces: int = 4) -> DataFrame:
    """Token table built by merging the event log range by range into the phone tokens."""
    t = _t(spark, base)
    path = work_path(spark, "token-table")
    token_merge.start_table(path, activity.listed_devices(t.train, t.test),
                            phones.first_phone_per_device(t.phones))
    events, app_events, app_labels = t.events, t.app_events, t.app_labels
    ids = events.select("event_id").unionByName(app_events.select("event_id"))
    for lo, hi in token_merge.event_ranges(ids, pieces):
        token_merge.merge_batch(path, events, app_events, app_labels, lo, hi)
    return token_merge.read_tokens(spark, path)


# ---- model tuning ---------------------------------------------------------------------------

def linear_tuning(spark: SparkSession, base: str) -> DataFrame:
    """Mean 7-fold validation loss of the linear model for each L1 penalty of the grid.

    Also writes the per-fold, per-round loss table and the test predictions of the best
    penalty refitted on all labelled devices.
    """
    t = _t(spark, base)
    return tuning.run_linear_tuning(spark, token_features(spark, base), t.train, t.test,
                                    work_path(spark, "linear-tuning"))


def fold_loss_history(spark: SparkSession, base: str, penalty: float = 3.0) -> DataFrame:
    """Train and validation loss per fold and round of the 7-fold linear model."""
    t = _t(spark, base)
    toks = token_features(spark, base)
    vocab, n_features = tuning.vocabulary(toks)
    rows = tuning.labelled_rows(toks, vocab, t.train, 7, 0)
    hist = tuning.cross_validate(rows, n_features, [penalty], 7)
    return hist.select("fold", "round", "train_loss", "valid_loss", "best")


def net_tuning(spark: SparkSession, base: str) -> DataFrame:
    """Mean 7-fold validation class loss of the multi-task network for each dropout rate.

    Also writes the per-fold, per-epoch loss table; the best rate is the one to refit.
    """
    t = _t(spark, base)
    return net_cv.run_net_tuning(spark, token_features(spark, base), t.train, work_path(spark, "net-tuning"))


def net_submission(spark: SparkSession, base: str, dest: str | None = None, earlier: str | None = None) -> DataFrame:
    """Class probabilities of held-out and test devices by the multi-task network on all tokens.

    Also writes the submission file and the training state, from which a later run with ``earlier``
    (this run's ``dest``) goes on.
    """
    t = _t(spark, base)
    rows = tokens.stack_tokens(token_features(spark, base), device_local_hours(spark, base))
    dest = dest or work_path(spark, "net-submission")
    return net_models.run_net_submission(spark, write_table(rows, dest, "tokens"), t.train, t.test, dest, earlier)


def net_fold_submissions(spark: SparkSession, base: str, dest: str | None = None) -> DataFrame:
    """Class probabilities by ten networks on phone tokens, each trained without one fold.

    Also writes one submission file per fold.
    """
    t = _t(spark, base)
    phone = phone_cross_tokens(spark, base).select(
        "device_id", F.explode(F.array("brand_token", "model_token", "cross_token")).alias("feature"), F.lit(1.0).alias("value"))
    dest = dest or work_path(spark, "net-folds")
    return net_models.run_fold_submissions(spark, write_table(phone, dest, "tokens"), t.train, t.test, dest)


def forest_holdout_loss(spark: SparkSession, base: str, trees: int = forest.FULL_TREES,
                        depth: int = forest.FULL_DEPTH) -> DataFrame:
    """Holdout log loss of a random forest on the dense features, beside the class-share loss."""
    t = _t(spark, base)
    return forest.forest_holdout(wide_features(spark, base), t.train, work_path(spark, "forest-holdout"), trees, depth)


def forest_submission(spark: SparkSession, base: str, dest: str | None = None, trees: int = forest.FULL_TREES,
                      depth: int = forest.FULL_DEPTH) -> DataFrame:
    """Class probabilities of held-out and test devices by a random forest on the dense features.

    Also writes the forest, the validation log loss and the submission file.
    """
    t = _t(spark, base)
    return forest.run_forest_submission(wide_features(spark, base), t.train, t.test,
                                        dest or work_path(spark, "forest-submission"), trees, depth)


def trees_holdout_loss(spark: SparkSession, base: str, max_depth: int = 6, rounds: int = 1000) -> DataFrame:
    """Softmax boosted trees on token features: best validation loss on a seeded 10 % holdout."""
    return tree_models.run_trees_holdout(spark, token_features(spark, base), _t(spark, base).train,
                                         work_path(spark, "trees-holdout"), max_depth, rounds)


def trees_depth_sweep(spark: SparkSession, base: str, dest: str | None = None) -> DataFrame:
    """Mean 7-fold validation loss of boosted trees on token features for each depth of the grid.

    Also writes the loss of every depth, fold and round.
    """
    return tree_models.run_depth_sweep(spark, token_features(spark, base), _t(spark, base).train,
                                       dest or work_path(spark, "trees-sweep"))


def trees_submission(spark: SparkSession, base: str, dest: str | None = None) -> DataFrame:
    """Class probabilities of held-out and test devices by boosted trees on the dense features.

    Also writes the trees, the loss of every round and the submission file.
    """
    t = _t(spark, base)
    return tree_models.run_trees_submission(spark, wide_features(spark, base), t.train, t.test,
                                            dest or work_path(spark, "trees-submission"))
