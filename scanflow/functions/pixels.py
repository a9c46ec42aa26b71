"""Pixel layouts, grayscale and resizing.

Images travel as ``pixels array<int>`` in HWC order, index ``(r*W + c)*C + ch``,
with 8-bit values held in ``int`` because Spark has no unsigned byte. The batch
message format stores CHW, index ``ch*H*W + r*W + c``.

Two forms are offered: Column expressions (index permutations and fixed-point
luma with ``transform``), which stay inside the JVM for table-wide layout work,
and NumPy kernels used inside Arrow-batched UDFs where an image must be read as
a 2-D array anyway (decoding, resizing, feature extraction).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Rec. 601 luma in 15-bit fixed point: Y = (R*9798 + G*19235 + B*3735 + 16384) >> 15.
LUMA_R, LUMA_G, LUMA_B, LUMA_HALF, LUMA_SHIFT = 9798, 19235, 3735, 16384, 15


# --------------------------------------------------------------------------
# Column expressions


def chw_to_hwc(
    values: Column, height: int = 32, width: int = 32, channels: int = 3, cast: str | None = None
) -> Column:
    """Reorder a CHW array to HWC: out[(r*W + c)*C + ch] = in[ch*H*W + r*W + c].

    ``values`` should be a column or an O(1) accessor of one: the lambda indexes
    it once per element, so an expensive expression here would be re-evaluated
    for every element. Extra trailing values (such as a label) are ignored.
    """
    hw = height * width
    n = hw * channels

    def pick(i):
        v = F.element_at(values, (i % channels) * hw + F.floor(i / channels).cast("int") + 1)
        return v.cast(cast) if cast else v

    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), pick)


def hwc_to_chw(pixels: Column, height: int = 32, width: int = 32, channels: int = 3) -> Column:
    """Reorder an HWC array to CHW: out[ch*H*W + p] = in[p*C + ch]."""
    hw = height * width
    n = hw * channels
    return F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda i: F.element_at(pixels, (i % hw) * channels + F.floor(i / hw).cast("int") + 1),
    )


def gray_expr(pixels: Column, n_pixels: int = 1024) -> Column:
    """Fixed-point luma of an HWC RGB array, one value per pixel."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(n_pixels - 1)),
        lambda p: F.shiftright(
            F.element_at(pixels, p * 3 + 1) * LUMA_R
            + F.element_at(pixels, p * 3 + 2) * LUMA_G
            + F.element_at(pixels, p * 3 + 3) * LUMA_B
            + LUMA_HALF,
            LUMA_SHIFT,
        ),
    )


def one_hot_expr(label: Column, k: Column) -> Column:
    """``k`` floats, 1.0 at ``label`` and 0.0 elsewhere."""
    return F.transform(
        F.sequence(F.lit(0), k - 1),
        lambda i: F.when(i == label, F.lit(1.0)).otherwise(F.lit(0.0)).cast("float"),
    )


# --------------------------------------------------------------------------
# NumPy kernels


def gray(rgb: np.ndarray) -> np.ndarray:
    """Fixed-point luma of (..., 3) uint8/int RGB; returns int32 of shape (...)."""
    a = rgb.astype(np.int64)
    y = (a[..., 0] * LUMA_R + a[..., 1] * LUMA_G + a[..., 2] * LUMA_B + LUMA_HALF) >> LUMA_SHIFT
    return y.astype(np.int32)


def _bilinear_taps(n_in: int, n_out: int):
    """Integer taps for one axis: lower index, upper index, upper weight over 2*n_out.

    The source coordinate of output d is (d + 0.5) * n_in / n_out - 0.5, clamped
    to [0, n_in - 1]; with denominator 2*n_out it is ((2d + 1) * n_in - n_out).
    """
    den = 2 * n_out
    d = np.arange(n_out, dtype=np.int64)
    num = (2 * d + 1) * n_in - n_out
    num = np.clip(num, 0, (n_in - 1) * den)
    lo = num // den
    frac = num - lo * den
    hi = np.minimum(lo + 1, n_in - 1)
    return lo, hi, frac, den


def resize_bilinear(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Bilinear resize of (H, W, C) uint8 with exact weights, rounded half up."""
    h, w = img.shape[:2]
    if (h, w) == (out_h, out_w):
        return img.copy()
    ylo, yhi, fy, dy = _bilinear_taps(h, out_h)
    xlo, xhi, fx, dx = _bilinear_taps(w, out_w)
    a = img.astype(np.int64)
    wy0 = (dy - fy)[:, None, None]
    wy1 = fy[:, None, None]
    wx0 = (dx - fx)[None, :, None]
    wx1 = fx[None, :, None]
    acc = (
        a[ylo][:, xlo] * wy0 * wx0
        + a[ylo][:, xhi] * wy0 * wx1
        + a[yhi][:, xlo] * wy1 * wx0
        + a[yhi][:, xhi] * wy1 * wx1
    )
    den = dy * dx
    return ((2 * acc + den) // (2 * den)).astype(np.uint8)


def resize_nearest(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Nearest-neighbour resize: output (r, c) takes source (floor(r*H/out_h), floor(c*W/out_w))."""
    h, w = img.shape[:2]
    rows = (np.arange(out_h) * h) // out_h
    cols = (np.arange(out_w) * w) // out_w
    return img[rows][:, cols].copy()


RESIZERS = {"bilinear": resize_bilinear, "nearest": resize_nearest}
