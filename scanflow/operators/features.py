"""Hand-crafted image features, computed on the executors in Arrow batches.

Each extractor is a NumPy kernel over a stack of gray images ``(n, H, W)``, so
one call handles a whole Arrow batch; the Spark side is a pandas UDF from
``pixels array<int>`` (HWC RGB) to ``features array<double>``, applied with a
plain ``select`` that needs no shuffle.

Definitions (gray is fixed-point Rec. 601 luma):

* **hog** - central differences, unsigned 20-degree bins without interpolation,
  8x8-pixel cells divided by 64, 2x2-cell blocks at a stride of one cell, each
  block L2-normalised, clipped at 0.2 and normalised again (Dalal and Triggs,
  2005). 324 values for 32x32.
* **lbp** / **lbp10** - uniform local binary patterns with 8 neighbours at radius
  1, neighbour offsets rounded to five decimals and sampled bilinearly with
  zeros outside, in exact integer arithmetic (Ojala et al., 2002). ``lbp`` is a
  9-bin share histogram whose last bin holds codes 8 and 9; ``lbp10`` keeps all
  ten codes apart.
* **glcm** - symmetric, normalised 256-level co-occurrence at distance 1 for
  angles 0, 45, 90 and 135 degrees; contrast, dissimilarity, homogeneity, ASM,
  energy and correlation, property-major (Haralick et al., 1973). The matrix
  is never built densely: every property is a mean over pixel pairs, and ASM
  counts equal pairs.
* **gabor** - 16 real Gabor kernels (4 angles x 2 sigmas x 2 wavelengths), each
  correlated with the image with symmetric edge mirroring (``c b a | a b c``),
  giving the response mean and population variance. Correlation runs through
  FFTs of the padded batch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from scanflow.functions.parts import in_parts
from scanflow.functions.pixels import gray

# --------------------------------------------------------------------------
# HOG

HOG_ORIENTATIONS = 9
HOG_CELL = 8
HOG_BLOCK = 2
HOG_EPS2 = 1e-10
HOG_CLIP = 0.2


def hog_cells(g: np.ndarray) -> np.ndarray:
    """Cell histograms (n, cells_y, cells_x, 9) before block normalisation."""
    g = g.astype(np.float64)
    n, h, w = g.shape
    gy = np.zeros_like(g)
    gx = np.zeros_like(g)
    gy[:, 1:-1, :] = g[:, 2:, :] - g[:, :-2, :]
    gx[:, :, 1:-1] = g[:, :, 2:] - g[:, :, :-2]
    mag = np.hypot(gx, gy)
    ang = np.rad2deg(np.arctan2(gy, gx)) % 180.0
    bins = np.minimum((ang // (180.0 / HOG_ORIENTATIONS)).astype(np.int64), HOG_ORIENTATIONS - 1)
    cy, cx = h // HOG_CELL, w // HOG_CELL
    mag = mag[:, : cy * HOG_CELL, : cx * HOG_CELL]
    bins = bins[:, : cy * HOG_CELL, : cx * HOG_CELL]
    votes = np.zeros((n, cy * HOG_CELL, cx * HOG_CELL, HOG_ORIENTATIONS))
    np.put_along_axis(votes, bins[..., None], mag[..., None], axis=3)
    cells = votes.reshape(n, cy, HOG_CELL, cx, HOG_CELL, HOG_ORIENTATIONS).sum(axis=(2, 4))
    return cells / (HOG_CELL * HOG_CELL)


def hog(g: np.ndarray) -> np.ndarray:
    cells = hog_cells(g)
    n, cy, cx, _ = cells.shape
    by, bx = cy - HOG_BLOCK + 1, cx - HOG_BLOCK + 1
    blocks = np.empty((n, by, bx, HOG_BLOCK, HOG_BLOCK, HOG_ORIENTATIONS))
    for i in range(by):
        for j in range(bx):
            blocks[:, i, j] = cells[:, i : i + HOG_BLOCK, j : j + HOG_BLOCK]
    flat = blocks.reshape(n, by, bx, -1)
    v = flat / np.sqrt((flat**2).sum(axis=-1, keepdims=True) + HOG_EPS2)
    v = np.minimum(v, HOG_CLIP)
    v = v / np.sqrt((v**2).sum(axis=-1, keepdims=True) + HOG_EPS2)
    return v.reshape(n, -1)


# --------------------------------------------------------------------------
# LBP

LBP_POINTS = 8
LBP_SCALE = 100_000  # neighbour offsets are rounded to five decimals


def _lbp_offsets():
    """Integer (row, column) offsets of the 8 neighbours, scaled by LBP_SCALE."""
    out = []
    for p in range(LBP_POINTS):
        a = 2 * math.pi * p / LBP_POINTS
        out.append((int(round(-math.sin(a) * LBP_SCALE)), int(round(math.cos(a) * LBP_SCALE))))
    return out


def lbp_codes(g: np.ndarray) -> np.ndarray:
    """Uniform LBP code 0-9 of every pixel, (n, H, W) int."""
    g = g.astype(np.int64)
    n, h, w = g.shape
    padded = np.zeros((n, h + 2, w + 2), dtype=np.int64)
    padded[:, 1:-1, 1:-1] = g
    rr = np.arange(h)[:, None]
    cc = np.arange(w)[None, :]
    s = LBP_SCALE
    center = g * (s * s)
    bits = []
    for dr, dc in _lbp_offsets():
        r0, fr = divmod(dr, s)
        c0, fc = divmod(dc, s)
        # Indices into the zero-padded image (offset by one).
        ra, rb = rr + r0 + 1, rr + r0 + 2
        ca, cb = cc + c0 + 1, cc + c0 + 2
        ra, rb = np.clip(ra, 0, h + 1), np.clip(rb, 0, h + 1)
        ca, cb = np.clip(ca, 0, w + 1), np.clip(cb, 0, w + 1)
        val = (
            padded[:, ra, ca] * ((s - fr) * (s - fc))
            + padded[:, ra, cb] * ((s - fr) * fc)
            + padded[:, rb, ca] * (fr * (s - fc))
            + padded[:, rb, cb] * (fr * fc)
        )
        bits.append(val >= center)
    b = np.stack(bits, axis=-1).astype(np.int64)
    changes = (b != np.roll(b, -1, axis=-1)).sum(axis=-1)
    ones = b.sum(axis=-1)
    return np.where(changes <= 2, ones, LBP_POINTS + 1)


def lbp_histogram(g: np.ndarray, ten_bins: bool = False) -> np.ndarray:
    codes = lbp_codes(g).reshape(g.shape[0], -1)
    n_codes = LBP_POINTS + 2
    counts = np.stack([(codes == k).sum(axis=1) for k in range(n_codes)], axis=1).astype(np.float64)
    if not ten_bins:
        counts = np.concatenate([counts[:, : n_codes - 2], counts[:, n_codes - 2 :].sum(axis=1, keepdims=True)], axis=1)
    return counts / codes.shape[1]


# --------------------------------------------------------------------------
# GLCM

GLCM_OFFSETS = [(0, 1), (1, 1), (1, 0), (1, -1)]  # 0, 45, 90 and 135 degrees
GLCM_PROPS = ["contrast", "dissimilarity", "homogeneity", "ASM", "energy", "correlation"]


def _pairs(g: np.ndarray, dr: int, dc: int):
    n, h, w = g.shape
    r0, r1 = max(0, -dr), h - max(0, dr)
    c0, c1 = max(0, -dc), w - max(0, dc)
    a = g[:, r0:r1, c0:c1].reshape(n, -1)
    b = g[:, r0 + dr : r1 + dr, c0 + dc : c1 + dc].reshape(n, -1)
    return a.astype(np.int64), b.astype(np.int64)


def glcm(g: np.ndarray) -> np.ndarray:
    n = g.shape[0]
    out = np.zeros((len(GLCM_PROPS), len(GLCM_OFFSETS), n))
    for k, (dr, dc) in enumerate(GLCM_OFFSETS):
        a, b = _pairs(g, dr, dc)
        # The symmetric matrix weighs (i, j) and (j, i) alike.
        i = np.concatenate([a, b], axis=1).astype(np.float64)
        j = np.concatenate([b, a], axis=1).astype(np.float64)
        d = i - j
        out[0, k] = (d**2).mean(axis=1)
        out[1, k] = np.abs(d).mean(axis=1)
        out[2, k] = (1.0 / (1.0 + d**2)).mean(axis=1)
        # ASM: sum over distinct (i, j) of P^2, from the counts of equal pairs.
        m = i.shape[1]
        codes = (np.arange(n)[:, None] * 65536 + i.astype(np.int64) * 256 + j.astype(np.int64)).reshape(-1)
        _, inverse, counts = np.unique(codes, return_inverse=True, return_counts=True)
        owner = np.zeros(len(counts), dtype=np.int64)
        owner[inverse] = np.repeat(np.arange(n), m)
        asm = np.bincount(owner, weights=(counts.astype(np.float64) / m) ** 2, minlength=n)
        out[3, k] = asm
        out[4, k] = np.sqrt(asm)
        mu = i.mean(axis=1, keepdims=True)
        var = ((i - mu) ** 2).mean(axis=1)
        cov = ((i - mu) * (j - mu)).mean(axis=1)
        std = np.sqrt(var)
        flat = std < 1e-15
        out[5, k] = np.where(flat, 1.0, cov / np.where(flat, 1.0, var))
    return out.transpose(2, 0, 1).reshape(n, -1)


# --------------------------------------------------------------------------
# Gabor

GABOR_THETAS = [0.0, math.pi / 4, math.pi / 2, 3 * math.pi / 4]
GABOR_SIGMAS = [1.0, 3.0]
GABOR_LAMBDAS = [math.pi / 4, math.pi / 2]
GABOR_N_STDS = 3


def gabor_kernel(theta: float, sigma: float, wavelength: float) -> np.ndarray:
    """Real Gabor kernel; rows are y (row offset), columns are x (column offset)."""
    ct, st = math.cos(theta), math.sin(theta)
    half = int(math.ceil(max(abs(GABOR_N_STDS * sigma * ct), abs(GABOR_N_STDS * sigma * st), 1)))
    y, x = np.meshgrid(np.arange(-half, half + 1), np.arange(-half, half + 1), indexing="ij")
    rotx = x * ct + y * st
    env = np.exp(-(x**2 + y**2) / (2 * sigma**2)) / (2 * math.pi * sigma**2)
    return env * np.cos(2 * math.pi * rotx / wavelength)


def gabor_bank(
    thetas=GABOR_THETAS, sigmas=GABOR_SIGMAS, wavelengths=GABOR_LAMBDAS
) -> list[np.ndarray]:
    return [gabor_kernel(t, s, lam) for t in thetas for s in sigmas for lam in wavelengths]


def correlate_symmetric(g: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Correlate each image with ``kernel``, mirroring edges (``c b a | a b c``)."""
    n, h, w = g.shape
    k = kernel.shape[0]
    half = k // 2
    padded = np.pad(g.astype(np.float64), ((0, 0), (half, half), (half, half)), mode="symmetric")
    ph, pw = padded.shape[1:]
    size = (ph + k - 1, pw + k - 1)
    spec = np.fft.rfft2(padded, s=size) * np.fft.rfft2(kernel[::-1, ::-1], s=size)
    full = np.fft.irfft2(spec, s=size)
    return full[:, 2 * half : 2 * half + h, 2 * half : 2 * half + w]


def gabor(g: np.ndarray, kernels: list[np.ndarray] | None = None) -> np.ndarray:
    kernels = kernels if kernels is not None else gabor_bank()
    feats = []
    for kern in kernels:
        resp = correlate_symmetric(g, kern).reshape(g.shape[0], -1)
        feats.append(resp.mean(axis=1))
        feats.append(resp.var(axis=1))
    return np.stack(feats, axis=1)


# --------------------------------------------------------------------------
# registry and Spark wiring

EXTRACTORS = {
    "hog": hog,
    "lbp": lambda g: lbp_histogram(g, ten_bins=False),
    "lbp10": lambda g: lbp_histogram(g, ten_bins=True),
    "glcm": glcm,
    "gabor": gabor,
}


def feature_length(name: str, height: int = 32, width: int = 32) -> int:
    if name == "hog":
        cy, cx = height // HOG_CELL, width // HOG_CELL
        return (cy - 1) * (cx - 1) * HOG_BLOCK * HOG_BLOCK * HOG_ORIENTATIONS
    if name == "sift":
        from scanflow.operators.sift import MAX_FEATURES, DESCRIPTOR_SIZE

        return MAX_FEATURES * DESCRIPTOR_SIZE
    return {"lbp": 9, "lbp10": 10, "glcm": 24, "gabor": 32}[name]


def extractor_names() -> list[str]:
    return sorted([*EXTRACTORS, "sift"])


def _kernel(name: str):
    if name == "sift":
        from scanflow.operators.sift import packed_descriptors

        return packed_descriptors
    if name not in EXTRACTORS:
        raise ValueError(f"unknown extractor {name!r}; choose one of {extractor_names()}")
    return EXTRACTORS[name]


CHUNK = 512  # images per NumPy call, to bound memory inside a task


def extract_batch(name: str, pixels: pd.Series, height: int, width: int) -> pd.Series:
    """Apply one extractor to a batch of HWC RGB pixel arrays (null stays null)."""
    fn = _kernel(name)
    out = [None] * len(pixels)
    present = [i for i, p in enumerate(pixels) if p is not None]
    for start in range(0, len(present), CHUNK):
        idx = present[start : start + CHUNK]
        stack = np.stack([np.asarray(pixels.iloc[i], dtype=np.int64) for i in idx])
        g = gray(stack.reshape(len(idx), height, width, 3))
        feats = fn(g)
        for row, i in enumerate(idx):
            out[i] = feats[row]
    return pd.Series(out, dtype=object)


def extract(pixels: Column, name: str = "hog", height: int = 32, width: int = 32) -> Column:
    """``features array<double>`` of the named extractor for an HWC RGB pixel column."""
    _kernel(name)

    @F.pandas_udf(ArrayType(DoubleType()))
    def _features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return in_parts(lambda p: extract_batch(name, p, height, width), batches)

    return _features(pixels)
