"""Feed parsing against a plain-Python reading of the same messages."""

from __future__ import annotations

import json

import numpy as np
import pyarrow.parquet as pq
import pytest
from scanflow.sources import messages as msg


def _reference(data_dir):
    rows = pq.read_table(f"{data_dir}/messages.parquet").to_pylist()
    first = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        first.setdefault((r["producer_id"], r["batch_no"]), r)
    valid, rejected = {}, set()
    for (pid, bno), r in first.items():
        try:
            m = json.loads(r["value"])
            assert isinstance(m, dict) and all(isinstance(v, dict) for v in m.values())
        except (ValueError, AssertionError):
            rejected.add((pid, bno, None, "malformed"))
            continue
        for key, rec in m.items():
            vals = list(rec.values())
            if len(vals) != 3073:
                rejected.add((pid, bno, key, "wrong_length"))
            elif not all(isinstance(v, int) and not isinstance(v, bool) and 0 <= v <= 255 for v in vals[:3072]):
                rejected.add((pid, bno, key, "pixel_out_of_range"))
            elif not (vals[-1] is None or (isinstance(vals[-1], int) and not isinstance(vals[-1], bool))):
                rejected.add((pid, bno, key, "bad_label"))
            else:
                hwc = np.array(vals[:3072]).reshape(3, 32, 32).transpose(1, 2, 0).reshape(-1)
                valid[(pid, bno, key)] = (vals[-1], hwc.tolist())
    return valid, rejected


def test_made_up_messages(spark):
    # Made-up messages for the test: separators vary, keys exceed ten, bad records and bad JSON.
    def rec(vals, label):
        return {f"feature-{i}": v for i, v in enumerate(vals)} | {"label": label}

    rng = np.random.default_rng(1)
    good = [rng.integers(0, 256, 3072).tolist() for _ in range(12)]
    m1 = json.dumps({str(i): rec(good[i], i % 3) for i in range(12)}, separators=(",", ":"))
    m2 = json.dumps({"0": rec(good[0][:3071], 1), "1": rec([300] + good[1][1:], 1), "2": rec(good[2], None),
                     "3": rec(good[3], "x")})
    rows = [(0, "p", 0, m1), (1, "p", 1, m2), (2, "p", 2, "{}"), (3, "p", 3, '{"0": {"feature-0": 1'),
            (4, "p", 0, "{}")]
    df = spark.createDataFrame(rows, "offset long, producer_id string, batch_no long, value string").selectExpr(
        "*", "timestamp'2026-01-01 00:00:00' as sent_at")
    valid = {(r.batch_no, r.record_key): (r.label, r.pixels) for r in msg.valid_records(df).collect()}
    assert len(valid) == 13
    assert valid[(1, "2")][0] is None
    hwc = np.array(good[11]).reshape(3, 32, 32).transpose(1, 2, 0).reshape(-1).tolist()
    assert valid[(0, "11")] == (2, hwc)
    bad = {(r.batch_no, r.record_key, r.reason) for r in msg.rejected(df).collect()}
    assert bad == {(1, "0", "wrong_length"), (1, "1", "pixel_out_of_range"), (1, "3", "bad_label"),
                   (3, None, "malformed")}


def test_malformed_messages_and_records(spark):
    # Made-up messages: each breaks one rule of the format.
    def record(pixel="0", label="1"):
        return "{" + ", ".join(f'"feature-{i}": {pixel if i == 5 else 0}' for i in range(3072)) + f', "label": {label}' + "}"

    cases = {
        '{"0": ' + record() + "}": None,
        '{"0": ' + record(label="null") + "}": None,
        '{"0": null}': "malformed",
        '{"0": 5}': "malformed",
        "[1]": "malformed",
        '{"0": ' + record() + "} {}": "malformed",
        '{"0": ' + record() + "} end": "malformed",
        ('{"0": ' + record() + "}").replace('"', "'"): "malformed",
        '{"0": ' + record(pixel='"7"') + "}": "pixel_out_of_range",
        '{"0": ' + record(pixel="1.5") + "}": "pixel_out_of_range",
        '{"0": ' + record(label='"3"') + "}": "bad_label",
    }
    rows = [(i, "p", i, None, value) for i, value in enumerate([*cases, "{}"])]
    table = spark.createDataFrame(rows, "offset long, producer_id string, batch_no long, sent_at timestamp, value string")
    got = {r.offset: r.reason for r in msg.checked_records(table).collect()}
    assert got == dict(enumerate(cases.values()))
