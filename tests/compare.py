"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["device_events", "app_events", "app_labels", "label_categories", "phone_brand_device_model",
          "gender_age_train", "gender_age_test", "timezone_offsets", "timezone_polygons", "model_predictions"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted(((_norm(k), _norm(x)) for k, x in v.items()), key=repr))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(v):
    """A sort key that is stable under tiny float differences."""
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v) or v == 0:
            return repr(v)
        return f"{v:.5e}"
    if isinstance(v, tuple):
        return tuple(_key(x) for x in v)
    return repr(v)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return sorted((_norm(tuple(r)) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str):
    return sorted((_norm(tuple(r)) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql: str, rel: float = 1e-9):
    names = [d[0] for d in con.execute(sql).description]
    assert df.columns == names, (df.columns, names)
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel)]
    assert not bad, bad[:5]


def assert_frames_close(got, want, rel: float = 1e-9):
    """Two Spark DataFrames hold the same rows, floats equal up to ``rel``."""
    assert got.columns == want.columns, (got.columns, want.columns)
    a, b = rows_of_spark(got), rows_of_spark(want)
    assert len(a) == len(b), (len(a), len(b))
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    assert not bad, bad[:5]
