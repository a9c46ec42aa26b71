"""Scale-invariant keypoints and descriptors (Lowe, 2004), per image, in NumPy.

The usual defaults: the input is doubled in size, 3 layers per octave, base
sigma 1.6, contrast threshold 0.04, edge ratio 10. A descriptor is a 4x4 grid
of 8-bin orientation histograms (128 values), normalised, clipped at 0.2,
normalised again and scaled to 0-255.

Keypoints are ranked by (x, y, scale, angle) so results do not depend on
detection order. :func:`packed_descriptors` keeps the first ``MAX_FEATURES``
descriptors of an image and pads with zeros to a fixed length, so images with
no keypoints still give a vector of the same size.
"""

from __future__ import annotations

import math

import numpy as np

N_LAYERS = 3
SIGMA = 1.6
CONTRAST_THRESHOLD = 0.04
EDGE_THRESHOLD = 10.0
INIT_SIGMA = 0.5
ORI_BINS = 36
ORI_PEAK_RATIO = 0.8
DESC_WIDTH = 4
DESC_BINS = 8
DESCRIPTOR_SIZE = DESC_WIDTH * DESC_WIDTH * DESC_BINS
MAX_FEATURES = 128


def _gauss_kernel(sigma: float) -> np.ndarray:
    r = max(1, int(math.ceil(3 * sigma)))
    x = np.arange(-r, r + 1)
    k = np.exp(-(x**2) / (2 * sigma**2))
    return k / k.sum()


def _blur(img: np.ndarray, sigma: float) -> np.ndarray:
    k = _gauss_kernel(sigma)
    r = len(k) // 2
    p = np.pad(img, ((r, r), (0, 0)), mode="reflect") if img.shape[0] > r else np.pad(img, ((r, r), (0, 0)), mode="edge")
    tmp = sum(k[i] * p[i : i + img.shape[0], :] for i in range(len(k)))
    p = np.pad(tmp, ((0, 0), (r, r)), mode="reflect") if img.shape[1] > r else np.pad(tmp, ((0, 0), (r, r)), mode="edge")
    return sum(k[i] * p[:, i : i + img.shape[1]] for i in range(len(k)))


def _upsample(img: np.ndarray) -> np.ndarray:
    h, w = img.shape
    ys = np.clip((np.arange(2 * h) + 0.5) / 2 - 0.5, 0, h - 1)
    xs = np.clip((np.arange(2 * w) + 0.5) / 2 - 0.5, 0, w - 1)
    y0, x0 = np.floor(ys).astype(int), np.floor(xs).astype(int)
    y1, x1 = np.minimum(y0 + 1, h - 1), np.minimum(x0 + 1, w - 1)
    fy, fx = (ys - y0)[:, None], (xs - x0)[None, :]
    return (img[y0][:, x0] * (1 - fy) * (1 - fx) + img[y0][:, x1] * (1 - fy) * fx
            + img[y1][:, x0] * fy * (1 - fx) + img[y1][:, x1] * fy * fx)


def _pyramid(gray: np.ndarray):
    base = _upsample(gray.astype(np.float64) / 255.0)
    base = _blur(base, math.sqrt(max(SIGMA**2 - (2 * INIT_SIGMA) ** 2, 0.01)))
    n_oct = max(1, int(round(math.log2(min(base.shape)) - 2)) + 1)
    k = 2 ** (1.0 / N_LAYERS)
    sigmas = [SIGMA]
    for i in range(1, N_LAYERS + 3):
        prev = SIGMA * k ** (i - 1)
        sigmas.append(math.sqrt((prev * k) ** 2 - prev**2))
    gauss, dogs = [], []
    img = base
    for o in range(n_oct):
        if min(img.shape) < 4:
            break
        levels = [img]
        for i in range(1, N_LAYERS + 3):
            levels.append(_blur(levels[-1], sigmas[i]))
        gauss.append(np.stack(levels))
        dogs.append(np.stack([levels[i + 1] - levels[i] for i in range(N_LAYERS + 2)]))
        img = levels[N_LAYERS][::2, ::2]
    return gauss, dogs


def _refine(dog: np.ndarray, s: int, r: int, c: int):
    """Quadratic fit of an extremum; returns (s, r, c, offset, value) or None."""
    for _ in range(5):
        d = dog
        g = 0.5 * np.array([d[s, r, c + 1] - d[s, r, c - 1], d[s, r + 1, c] - d[s, r - 1, c], d[s + 1, r, c] - d[s - 1, r, c]])
        v2 = 2 * d[s, r, c]
        dxx = d[s, r, c + 1] + d[s, r, c - 1] - v2
        dyy = d[s, r + 1, c] + d[s, r - 1, c] - v2
        dss = d[s + 1, r, c] + d[s - 1, r, c] - v2
        dxy = 0.25 * (d[s, r + 1, c + 1] - d[s, r + 1, c - 1] - d[s, r - 1, c + 1] + d[s, r - 1, c - 1])
        dxs = 0.25 * (d[s + 1, r, c + 1] - d[s + 1, r, c - 1] - d[s - 1, r, c + 1] + d[s - 1, r, c - 1])
        dys = 0.25 * (d[s + 1, r + 1, c] - d[s + 1, r - 1, c] - d[s - 1, r + 1, c] + d[s - 1, r - 1, c])
        hess = np.array([[dxx, dxy, dxs], [dxy, dyy, dys], [dxs, dys, dss]])
        try:
            off = -np.linalg.solve(hess, g)
        except np.linalg.LinAlgError:
            return None
        if np.all(np.abs(off) < 0.5):
            value = d[s, r, c] + 0.5 * g @ off
            if abs(value) * N_LAYERS < CONTRAST_THRESHOLD:
                return None
            tr, det = dxx + dyy, dxx * dyy - dxy * dxy
            if det <= 0 or tr * tr * EDGE_THRESHOLD >= (EDGE_THRESHOLD + 1) ** 2 * det:
                return None
            return s, r, c, off
        c += int(round(off[0]))
        r += int(round(off[1]))
        s += int(round(off[2]))
        if not (1 <= s <= N_LAYERS and 1 <= r < dog.shape[1] - 1 and 1 <= c < dog.shape[2] - 1):
            return None
    return None


def _gradients(img: np.ndarray):
    dx = np.zeros_like(img)
    dy = np.zeros_like(img)
    dx[:, 1:-1] = img[:, 2:] - img[:, :-2]
    dy[1:-1, :] = img[:-2, :] - img[2:, :]
    return np.hypot(dx, dy), np.rad2deg(np.arctan2(dy, dx)) % 360.0


def _around(shape: tuple[int, int], r: int, c: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column offsets from (r, c), up to ``radius``, of all pixels that don't lie on the border, row by row."""
    (top, bottom), (left, right) = [(max(-radius, 1 - at), min(radius, size - 2 - at)) for at, size in zip((r, c), shape)]
    i, j = np.mgrid[top:max(bottom + 1, top), left:max(right + 1, left)]
    return i.ravel(), j.ravel()


def _orientations(mag, ang, r, c, sigma_oct):
    radius = int(round(3 * 1.5 * sigma_oct))
    weight_sigma = 1.5 * sigma_oct
    i, j = _around(mag.shape, r, c, radius)
    wgt = np.exp(-(i * i + j * j) / (2 * weight_sigma**2))
    bins = np.rint(ang[r + i, c + j] * ORI_BINS / 360.0).astype(int) % ORI_BINS
    hist = np.bincount(bins, weights=wgt * mag[r + i, c + j], minlength=ORI_BINS)
    smooth = (np.roll(hist, 2) + np.roll(hist, -2)) / 16 + (np.roll(hist, 1) + np.roll(hist, -1)) * 4 / 16 + hist * 6 / 16
    peak = smooth.max(initial=0.0)
    out = []
    if peak <= 0:
        return out
    for b in range(ORI_BINS):
        left, right = smooth[b - 1], smooth[(b + 1) % ORI_BINS]
        if smooth[b] > left and smooth[b] > right and smooth[b] >= ORI_PEAK_RATIO * peak:
            shift = 0.5 * (left - right) / (left - 2 * smooth[b] + right)
            out.append(((b + shift) * 360.0 / ORI_BINS) % 360.0)
    return out


def _descriptor(mag, ang, r, c, sigma_oct, angle):
    cos_t, sin_t = math.cos(math.radians(angle)), math.sin(math.radians(angle))
    bin_width = 3 * sigma_oct
    radius = int(round(bin_width * math.sqrt(2) * (DESC_WIDTH + 1) * 0.5))
    i, j = _around(mag.shape, r, c, radius)
    down, right = j * sin_t + i * cos_t, j * cos_t - i * sin_t
    rr, cc = down / bin_width + DESC_WIDTH / 2 - 0.5, right / bin_width + DESC_WIDTH / 2 - 0.5
    on = (-1 < rr) & (rr < DESC_WIDTH) & (-1 < cc) & (cc < DESC_WIDTH)
    i, j, down, right, rr, cc = (v[on] for v in (i, j, down, right, rr, cc))
    wgt = np.exp(-(down**2 + right**2) / (2 * (0.5 * DESC_WIDTH * bin_width) ** 2))
    o = ((ang[r + i, c + j] - angle) % 360.0) * DESC_BINS / 360.0
    r0, c0, o0 = (np.floor(v).astype(int) for v in (rr, cc, o))
    dr, dc, do = rr - r0, cc - c0, o - o0
    v = mag[r + i, c + j] * wgt
    # Each pixel is shared out among the two nearest rows, columns and directions.
    side = DESC_WIDTH + 2
    cells, shares = [], []
    for a, wa in ((0, 1 - dr), (1, dr)):
        for b, wb in ((0, 1 - dc), (1, dc)):
            for q, wq in ((0, 1 - do), (1, do)):
                cells.append(((r0 + 1 + a) * side + c0 + 1 + b) * DESC_BINS + (o0 + q) % DESC_BINS)
                shares.append(v * wa * wb * wq)
    hist = np.bincount(np.stack(cells, axis=1).ravel(), weights=np.stack(shares, axis=1).ravel(), minlength=side * side * DESC_BINS)
    hist = hist.reshape(side, side, DESC_BINS)
    vec = hist[1:-1, 1:-1].reshape(-1)
    vec = vec / max(np.linalg.norm(vec), 1e-12)
    vec = np.minimum(vec, 0.2)
    vec = vec / max(np.linalg.norm(vec), 1e-12)
    return np.minimum(np.round(vec * 512), 255)


def keypoints(gray: np.ndarray) -> list[tuple[float, float, float, float, np.ndarray]]:
    """(x, y, scale, angle, descriptor) for every keypoint, in input pixel units, ranked."""
    gauss, dogs = _pyramid(gray)
    threshold = 0.5 * CONTRAST_THRESHOLD / N_LAYERS
    found = []
    for o, dog in enumerate(dogs):
        _, h, w = dog.shape
        if h < 3 or w < 3:
            continue
        for s in range(1, N_LAYERS + 1):
            cube = np.stack([dog[s + ds, 1 + dr : h - 1 + dr, 1 + dc : w - 1 + dc]
                             for ds in (-1, 0, 1) for dr in (-1, 0, 1) for dc in (-1, 0, 1)])
            centre = dog[s, 1:-1, 1:-1]
            is_max = (centre >= cube.max(axis=0)) & (centre > threshold)
            is_min = (centre <= cube.min(axis=0)) & (centre < -threshold)
            for r, c in zip(*np.nonzero(is_max | is_min)):
                fit = _refine(dog, s, int(r) + 1, int(c) + 1)
                if fit is None:
                    continue
                s2, r2, c2, off = fit
                sigma_oct = SIGMA * 2 ** ((s2 + off[2]) / N_LAYERS)
                mag, ang = _gradients(gauss[o][s2])
                # Scale back to input pixels: the pyramid starts at twice the input size.
                factor = 2.0**o / 2.0
                x, y, size = (c2 + off[0]) * factor, (r2 + off[1]) * factor, sigma_oct * 2 * factor
                for angle in _orientations(mag, ang, r2, c2, sigma_oct):
                    found.append((x, y, size, angle, _descriptor(mag, ang, r2, c2, sigma_oct, angle)))
    found.sort(key=lambda k: (k[0], k[1], k[2], k[3]))
    return found


def packed_descriptors(gray_stack: np.ndarray, max_features: int = MAX_FEATURES) -> np.ndarray:
    """First ``max_features`` descriptors of each image, zero-padded and flattened."""
    out = np.zeros((gray_stack.shape[0], max_features * DESCRIPTOR_SIZE))
    for i, g in enumerate(gray_stack):
        kps = keypoints(g)[:max_features]
        for j, kp in enumerate(kps):
            out[i, j * DESCRIPTOR_SIZE : (j + 1) * DESCRIPTOR_SIZE] = kp[4]
    return out
