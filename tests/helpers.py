"""Comparison helpers for Spark results against reference rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F


def _norm(v):
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str, bytes)):
        try:
            v = v.item()
        except (AttributeError, ValueError):
            pass
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _sort_key(t, key_idx):
    return tuple((t[i] is None, str(t[i])) for i in key_idx)


def assert_same_rows(spark_df, want_rows, columns, key, tol=1e-9):
    """Spark rows equal the reference rows, keyed by ``key``, floats within ``tol``."""
    got = [tuple(_norm(r[c]) for c in columns) for r in spark_df.select(*columns).collect()]
    want = [tuple(_norm(x) for x in r) for r in want_rows]
    key_idx = [columns.index(k) for k in key]
    got.sort(key=lambda t: _sort_key(t, key_idx))
    want.sort(key=lambda t: _sort_key(t, key_idx))
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), (g, w)


def answer_sizes(monkeypatch, make_column, batch):
    """In what parts the Python function behind a column answers for one Arrow batch."""
    functions = []
    with monkeypatch.context() as patch:
        patch.setattr(F, "pandas_udf", lambda kind: lambda f: functions.append(f) or (lambda column: column))
        make_column(F.col("x"))
    return [len(part) for part in functions[0](iter([batch]))]
