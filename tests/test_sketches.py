"""Approximate aggregates stay inside their error bounds against exact values."""

import bisect

import pytest

from cohortlens import jobs
from cohortlens.operators import sketches_sql
from tests.compare import duck
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_app_reach_within_bounds(spark, tables):
    base = data_dir(tables)
    exact = dict(duck(base).execute(sketches_sql.APP_REACH_EXACT).fetchall())
    est = {r.app_id: r.est_devices for r in jobs.approx_app_reach(spark, base).collect()}
    assert est.keys() == exact.keys()
    rel = [abs(est[a] - n) / n for a, n in exact.items() if n]
    assert sum(r <= 0.05 for r in rel) >= 0.95 * len(rel)
    assert max(rel, default=0) <= 0.15
    assert all(abs(est[a] - n) <= 1 for a, n in exact.items() if n < 100)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_top_apps_are_the_heavy_hitters(spark, tables):
    base = data_dir(tables)
    exact = dict(duck(base).execute(sketches_sql.APP_ROWS_EXACT).fetchall())
    total = sum(exact.values())
    k = 100
    got = {r.app_id: r.est_rows for r in jobs.approx_top_apps(spark, base, k).collect()}
    assert len(got) == min(k, len(exact))
    assert all(abs(got[a] - exact[a]) <= 0.001 * total for a in got)
    kth = sorted(exact.values(), reverse=True)[min(k, len(exact)) - 1]
    assert all(a in got for a, n in exact.items() if n > kth + 0.002 * total)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_events_per_device_quantiles(spark, tables):
    base = data_dir(tables)
    counts = sorted(n for _, n in duck(base).execute(sketches_sql.EVENTS_PER_DEVICE_EXACT).fetchall())
    n = len(counts)
    rows = {r.q: r.est_events for r in jobs.approx_events_per_device_quantiles(spark, base).collect()}
    assert sorted(rows) == [0.5, 0.9, 0.99, 0.999, 1.0]
    assert rows[1.0] == counts[-1]
    for q, v in rows.items():
        lo, hi = bisect.bisect_left(counts, v), bisect.bisect_right(counts, v)
        assert lo - 0.001 * n - 1 <= q * n <= hi + 0.001 * n + 1, (q, v)
