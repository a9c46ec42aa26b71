"""Corpus jobs: SQL references for listing and labelling, brute force for decoding."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from scanflow.functions import pixels as px
from scanflow.plans import corpus
from scanflow.sources import images, png
from tests.conftest import duck
from tests.helpers import answer_sizes, assert_same_rows

ROOT = corpus.DEFAULT_CORPUS_ROOT + "/"


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
@pytest.mark.parametrize(
    "job,sql,columns,key",
    [
        (corpus.list_image_folder, corpus.LIST_IMAGE_FOLDER_SQL,
         ["path", "split", "class_name", "status", "length"], ["path"]),
        (corpus.class_dictionary, corpus.CLASS_DICTIONARY_SQL, ["split", "class_name", "label"], ["split", "class_name"]),
        (corpus.train_test_label_drift, corpus.TRAIN_TEST_LABEL_DRIFT_SQL,
         ["class_name", "train_label", "test_label", "shifted"], ["class_name"]),
        (corpus.encode_labels, corpus.ENCODE_LABELS_SQL, ["path", "label", "label_float", "one_hot"], ["path"]),
    ],
    ids=["list_image_folder", "class_dictionary", "train_test_label_drift", "encode_labels"],
)
def test_matches_sql(spark, request, which, job, sql, columns, key):
    data_dir = request.getfixturevalue(which)
    want = duck(data_dir, ["image_files", "folder_entries"]).sql(sql).fetchall()
    assert_same_rows(job(spark, data_dir), want, columns, key)


def _brute_force_samples(data_dir):
    """Plain-Python reading of the corpus rules, for comparison."""
    entries = pq.read_table(f"{data_dir}/folder_entries.parquet").to_pylist()
    files = pq.read_table(f"{data_dir}/image_files.parquet").to_pylist()
    dirs = {}
    for e in entries:
        rel = e["path"][len(ROOT):].split("/")
        if e["is_dir"] and len(rel) == 2:
            dirs.setdefault(rel[0], []).append((e["name"], e["path"]))
    label_of = {}
    for split, names in dirs.items():
        for i, (name, path) in enumerate(sorted(names, key=lambda t: t[0].encode("utf-8"))):
            label_of[path] = (i, len(names))
    out = []
    for f in files:
        rel = f["path"][len(ROOT):].split("/")
        name = rel[-1].lower()
        if len(rel) < 3 or not (name.endswith("png") or name.endswith("jpg")):
            continue
        parent = f["path"].rsplit("/", 1)[0]
        lab = label_of.get(parent)
        try:
            img, stored = png.decode(f["content"])
        except png.DecodeError:
            img, stored = None, None
        reason = "not_a_class" if lab is None else ("undecodable" if img is None else None)
        out.append(dict(path=f["path"], split=rel[0], class_name=rel[-2], label=None if lab is None else lab[0],
                        img=img, stored=stored, reason=reason, length=f["length"]))
    return out


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_ingest_quarantine_and_profile(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expected = _brute_force_samples(data_dir)
    kept = [s for s in expected if s["reason"] is None]

    got = {r.path: r for r in corpus.ingest_image_folder(spark, data_dir).collect()}
    assert set(got) == {s["path"] for s in kept}
    for s in kept:
        r = got[s["path"]]
        want = px.resize_bilinear(s["img"], 32, 32).reshape(-1).tolist()
        assert r.pixels == want
        assert (r.label, r.split, r.class_name) == (s["label"], s["split"], s["class_name"])
        assert (r.src_height, r.src_width, r.src_channels) == (s["img"].shape[0], s["img"].shape[1], s["stored"])

    q = {(r.path, r.reason, r.length) for r in corpus.folder_quarantine_report(spark, data_dir).collect()}
    assert q == {(s["path"], s["reason"], s["length"]) for s in expected if s["reason"]}

    prof = {(r.split, r.src_height, r.src_width, r.src_channels): r.n_samples
            for r in corpus.image_shape_profile(spark, data_dir).collect()}
    assert prof == Counter((s["split"], s["img"].shape[0], s["img"].shape[1], s["stored"]) for s in kept)

    bal = {(r.split, r.class_name): r.n_samples for r in corpus.class_balance_report(spark, data_dir).collect()}
    counts = Counter((s["split"], s["class_name"]) for s in kept)
    assert all(bal[k] == v for k, v in counts.items())
    assert sum(bal.values()) == len(kept)


def test_positions_batches_and_lookup(spark, sf01):
    expected = sorted(
        (s for s in _brute_force_samples(sf01) if s["reason"] is None and s["split"] == "train"),
        key=lambda s: s["path"].encode("utf-8"),
    )
    batches = {r.path: r for r in corpus.batch_images(spark, sf01, batch_size=32).collect()}
    assert len(batches) == len(expected)
    for i, s in enumerate(expected):
        r = batches[s["path"]]
        assert (r.position, r.batch_id, r.slot) == (i, i // 32, i % 32)
    look = corpus.sample_lookup(spark, sf01, positions=[0, 5, 10**9]).collect()
    assert sorted((r.position, r.path) for r in look) == [(0, expected[0]["path"]), (5, expected[5]["path"])]
    default = corpus.sample_lookup(spark, sf01, step=50).collect()
    assert sorted(r.position for r in default) == list(range(0, len(expected), 50))


def test_positions_many_partitions(spark):
    from scanflow.operators.batching import ordered_positions

    df = spark.range(0, 5000).selectExpr("id", "cast(id % 3 as string) as g", "sha1(cast(id as string)) as k")
    got = ordered_positions(df, ["k"], ["g"], num_partitions=7).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.k, r.position))
    for rows in by_group.values():
        rows.sort()
        assert [p for _, p in rows] == list(range(len(rows)))


def test_decode_images_flags_bad_bytes(spark, sf01):
    rows = corpus.decode_images(spark, sf01).collect()
    bad = [r for r in rows if not r.ok]
    assert bad and all(r.height is None and r.pixels is None for r in bad)
    good = [r for r in rows if r.ok]
    assert all(len(r.pixels) == r.height * r.width * 3 for r in good)


def test_resize_known_answers():
    row = np.array([[[0], [100]]], dtype=np.uint8)
    assert px.resize_nearest(row, 1, 4)[0, :, 0].tolist() == [0, 0, 100, 100]
    assert px.resize_bilinear(row, 1, 4)[0, :, 0].tolist() == [0, 25, 75, 100]
    img = np.random.default_rng(1).integers(0, 256, (17, 23, 3), dtype=np.uint8)
    assert (px.resize_bilinear(img, 17, 23) == img).all()
    assert (px.resize_nearest(img, 17, 23) == img).all()


def test_grayscale_known_answers():
    rgb = np.array([[255, 0, 0], [0, 255, 0], [0, 0, 255], [10, 20, 30], [255, 255, 255]])
    assert px.gray(rgb).tolist() == [76, 150, 29, 18, 255]


def test_png_round_trip_and_variants():
    rng = np.random.default_rng(7)
    rgb = rng.integers(0, 256, (9, 13, 3), dtype=np.uint8)
    out, stored = png.decode(png.encode(rgb))
    assert stored == 3 and (out == rgb).all()
    gray = rng.integers(0, 256, (5, 6), dtype=np.uint8)
    out, stored = png.decode(png.encode(gray))
    assert stored == 1 and (out == gray[..., None]).all()
    rgba = rng.integers(0, 256, (4, 4, 4), dtype=np.uint8)
    out, stored = png.decode(png.encode(rgba))
    assert stored == 4 and (out == rgba[..., :3]).all()
    # Made-up corrupt inputs: a truncated file and a flipped byte.
    data = png.encode(rgb)
    for bad in (data[:40], data[:30] + bytes([data[30] ^ 0xFF]) + data[31:], b"", b"not an image"):
        with pytest.raises(png.DecodeError):
            png.decode(bad)


def test_gray_and_texture_tables_follow_the_images(spark, sf01):
    import numpy as np

    from scanflow.functions.pixels import gray
    from scanflow.plans import training

    kept = {r.path: r for r in corpus.sample_images(spark, sf01).collect()}
    grays = {r.path: r for r in corpus.load_gray_folder(spark, sf01).collect()}
    assert grays.keys() == kept.keys()
    for path, r in grays.items():
        assert len(r.gray) == 1024 and r.label == kept[path].label
        if (kept[path].src_height, kept[path].src_width) == (32, 32):
            assert r.gray == gray(np.array(kept[path].pixels).reshape(32, 32, 3)).ravel().tolist()
    textures = training.folder_lbp_features(spark, sf01).collect()
    assert {r.path for r in textures} == set(kept)
    assert all((len(r.lbp), len(r.glcm), len(r.gabor)) == (9, 24, 32) and abs(sum(r.lbp) - 1) < 1e-9 for r in textures)


def test_decoding_holds_few_images_at_a_time(spark, monkeypatch):
    files = pd.Series([png.encode(np.zeros((4, 4, 3)))] * 600)
    assert [len(part) for part in images._decode_native.func(iter([files]))] == [256, 256, 88]
    assert answer_sizes(monkeypatch, images.decode_resized, files) == [256, 256, 88]
    decoded = pd.DataFrame({"data": [bytes(48)] * 600, "height": 4, "width": 4, "nChannels": 3})
    assert answer_sizes(monkeypatch, images.resize_decoded, decoded) == [256, 256, 88]
