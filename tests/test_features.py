"""Feature kernels: known answers from the definitions, and Spark wiring."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pytest

from scanflow.operators import features as ft
from scanflow.operators import sift
from tests.helpers import answer_sizes


def flat(v, n=32):
    return np.full((1, n, n), v, dtype=np.int64)


def test_hog_flat_and_ramps():
    assert np.allclose(ft.hog(flat(100)), 0)
    c = np.arange(32)
    ramp_c = (8 * c)[None, None, :].repeat(32, axis=1)
    out = ft.hog(ramp_c)[0]
    assert np.allclose(out[np.arange(324) % 9 == 0], 0.5) and np.allclose(out[np.arange(324) % 9 != 0], 0)
    ramp_r = (8 * c)[None, :, None].repeat(32, axis=2)
    out = ft.hog(ramp_r)[0]
    assert np.allclose(out[np.arange(324) % 9 == 4], 0.5) and np.allclose(out[np.arange(324) % 9 != 4], 0)


def test_lbp_flat_zero_and_sums():
    h = ft.lbp_histogram(flat(0))[0]
    assert h.tolist() == [0, 0, 0, 0, 0, 0, 0, 0, 1]
    rng = np.random.default_rng(3)
    g = rng.integers(0, 256, (5, 32, 32))
    h9, h10 = ft.lbp_histogram(g), ft.lbp_histogram(g, ten_bins=True)
    assert np.allclose(h9.sum(axis=1), 1) and np.allclose(h10.sum(axis=1), 1)
    assert np.allclose(h9[:, :8], h10[:, :8]) and np.allclose(h9[:, 8], h10[:, 8] + h10[:, 9])


def _lbp_brute(img):
    """Float-free reference: exact rational neighbour values compared with the centre."""
    from fractions import Fraction as Fr

    h, w = img.shape
    off = [(Fr(0), Fr(1)), (Fr(-70711, 100000), Fr(70711, 100000)), (Fr(-1), Fr(0)),
           (Fr(-70711, 100000), Fr(-70711, 100000)), (Fr(0), Fr(-1)), (Fr(70711, 100000), Fr(-70711, 100000)),
           (Fr(1), Fr(0)), (Fr(70711, 100000), Fr(70711, 100000))]

    def px(r, c):
        return img[r, c] if 0 <= r < h and 0 <= c < w else 0

    codes = np.zeros((h, w), int)
    for r in range(h):
        for c in range(w):
            bits = []
            for dr, dc in off:
                y, x = r + dr, c + dc
                y0, x0 = int(np.floor(y)), int(np.floor(x))
                fy, fx = y - y0, x - x0
                v = (px(y0, x0) * (1 - fy) * (1 - fx) + px(y0, x0 + 1) * (1 - fy) * fx
                     + px(y0 + 1, x0) * fy * (1 - fx) + px(y0 + 1, x0 + 1) * fy * fx)
                bits.append(1 if v >= img[r, c] else 0)
            changes = sum(bits[i] != bits[(i + 1) % 8] for i in range(8))
            codes[r, c] = sum(bits) if changes <= 2 else 9
    return codes


def test_lbp_matches_exact_brute_force():
    rng = np.random.default_rng(11)
    img = rng.integers(0, 4, (9, 10))  # few levels: many exact ties
    assert (ft.lbp_codes(img[None])[0] == _lbp_brute(img)).all()


@pytest.mark.parametrize(
    "img,angles,want",
    [
        ("ramp", [0, 1, 3], [64, 8, 0.015385, 0.016129, 0.127000, 0.993769]),
        ("ramp", [2], [0, 0, 1, 0.031250, 0.176777, 1]),
        ("check", [0, 2], [65025, 255, 0.000015, 0.5, 0.707107, -1]),
        ("check", [1, 3], [0, 0, 1, 0.500001, 0.707107, 1]),
    ],
)
def test_glcm_known_answers(img, angles, want):
    r, c = np.meshgrid(np.arange(32), np.arange(32), indexing="ij")
    g = (8 * c) if img == "ramp" else 255 * ((r + c) % 2)
    out = ft.glcm(g[None])[0].reshape(6, 4)
    for a in angles:
        assert np.allclose(np.round(out[:, a], 6), want, atol=1.5e-6), (a, out[:, a])


def test_glcm_flat():
    out = ft.glcm(flat(100))[0].reshape(6, 4)
    assert np.allclose(out[0], 0) and np.allclose(out[1], 0) and np.allclose(out[2:], 1)


def test_glcm_matches_dense_matrix():
    rng = np.random.default_rng(5)
    g = rng.integers(0, 256, (2, 12, 14))
    out = ft.glcm(g).reshape(2, 6, 4)
    for n in range(2):
        for k, (dr, dc) in enumerate(ft.GLCM_OFFSETS):
            m = np.zeros((256, 256))
            for r in range(12):
                for c in range(14):
                    if 0 <= r + dr < 12 and 0 <= c + dc < 14:
                        m[g[n, r, c], g[n, r + dr, c + dc]] += 1
            p = (m + m.T) / (m + m.T).sum()
            i, j = np.indices(p.shape)
            mu = (i * p).sum()
            sd = np.sqrt((p * (i - mu) ** 2).sum())
            want = [(p * (i - j) ** 2).sum(), (p * abs(i - j)).sum(), (p / (1 + (i - j) ** 2)).sum(),
                    (p**2).sum(), np.sqrt((p**2).sum()), (p * (i - mu) * (j - mu)).sum() / sd**2]
            assert np.allclose(out[n, :, k], want)


def test_gabor_flat_and_kernel_sizes():
    bank = ft.gabor_bank()
    sizes = [k.shape[0] for k in bank]
    assert sizes == [7, 7, 19, 19, 7, 7, 15, 15, 7, 7, 19, 19, 7, 7, 15, 15]
    out = ft.gabor(flat(100).astype(float))[0]
    assert np.allclose(out[0::2], [100 * k.sum() for k in bank])
    assert np.allclose(out[1::2], 0, atol=1e-9)


def test_gabor_matches_direct_correlation():
    rng = np.random.default_rng(2)
    g = rng.integers(0, 256, (1, 32, 32)).astype(float)
    k = ft.gabor_kernel(np.pi / 4, 3.0, np.pi / 2)
    half = k.shape[0] // 2
    p = np.pad(g[0], half, mode="symmetric")
    direct = np.array([[(p[r:r + k.shape[0], c:c + k.shape[0]] * k).sum() for c in range(32)] for r in range(32)])
    assert np.allclose(ft.correlate_symmetric(g, k)[0], direct)


def test_extract_column_handles_nulls(spark):
    rng = np.random.default_rng(0)
    rows = [(1, rng.integers(0, 256, 3072).tolist()), (2, None)]
    df = spark.createDataFrame(rows, "id int, pixels array<int>")
    out = {r.id: r.f for r in df.select("id", ft.extract(df.pixels, "hog").alias("f")).collect()}
    g = ft.gray(np.array(rows[0][1]).reshape(1, 32, 32, 3))
    assert np.allclose(out[1], ft.hog(g)[0]) and out[2] is None


def test_features_come_in_small_parts(spark, monkeypatch):
    pixels = pd.Series([np.zeros(3072, np.int32)] * 600)
    assert answer_sizes(monkeypatch, ft.extract, pixels) == [256, 256, 88]


@pytest.mark.parametrize("describe", [sift._orientations, lambda *at: sift._descriptor(*at, 30.0)])
def test_keypoints_are_described_without_a_step_for_each_pixel(describe):
    rng = np.random.default_rng(5)
    mag, ang = rng.random((64, 64)), rng.random((64, 64)) * 360

    def python_steps(scale):
        steps = []
        sys.setprofile(lambda _, event, __: steps.append(event))
        try:
            describe(mag, ang, 32, 32, scale)
        finally:
            sys.setprofile(None)
        return len(steps)

    assert python_steps(4.0) < 2 * python_steps(1.0)
