"""Merged token tables do not depend on batch order, and re-merging changes nothing."""

import tempfile

from cohortlens import jobs
from cohortlens.operators import activity, phones, token_merge
from cohortlens.sources.tables import Tables
from tests.compare import assert_frames_close
from tests.conftest import data_dir


def test_reverse_order_and_remerge_equal_the_batch_job(spark):
    base = data_dir("odd")
    t = Tables(spark, base)
    path = tempfile.mkdtemp(prefix="tokens-")
    token_merge.start_table(path, activity.listed_devices(t.train, t.test), phones.first_phone_per_device(t.phones))
    ranges = token_merge.event_ranges(t.events.select("event_id"), 3)
    for lo, hi in list(reversed(ranges)) + ranges[:1]:
        token_merge.merge_batch(path, t.events, t.app_events, t.app_labels, lo, hi)
    assert_frames_close(token_merge.read_tokens(spark, path), jobs.token_features(spark, base))
    assert token_merge.merged_ranges(spark, path).count() == len(ranges)
