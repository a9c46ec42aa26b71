"""PNG decoding to 8-bit RGB, as a per-image helper for Arrow-batched UDFs.

Spark's ``image`` source decodes files by path, but corpus bytes arrive as a
binary column of a table, so each task decodes its own rows with this helper.
It follows the PNG specification (ISO/IEC 15948): chunk CRCs are checked, IDAT
data is inflated with zlib and the five scanline filters are undone.

Supported: colour types 0 (gray), 2 (RGB), 3 (palette), 4 (gray + alpha) and 6
(RGBA); bit depths 1-16 as the standard allows; Adam7 interlacing. Output is
always three channels: gray is copied to R, G and B and alpha is dropped without
blending. Sixteen-bit samples keep their high byte. Anything else, including
truncated data, bad CRCs and non-PNG bytes, raises :class:`DecodeError`.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Adam7 passes: (row start, column start, row step, column step).
ADAM7 = [(0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 4, 8), (0, 2, 4, 4), (2, 0, 2, 4), (0, 1, 2, 2), (1, 0, 1, 2)]

# Samples per pixel for each colour type.
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
ALLOWED_DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}


class DecodeError(ValueError):
    """The bytes are not a PNG image this decoder can read."""


def is_png(data: bytes) -> bool:
    return data[:8] == SIGNATURE


def _chunks(data: bytes):
    pos = 8
    n = len(data)
    while pos + 12 <= n:
        (length,) = struct.unpack(">I", data[pos : pos + 4])
        ctype = data[pos + 4 : pos + 8]
        end = pos + 12 + length
        if end > n:
            raise DecodeError("truncated chunk")
        body = data[pos + 8 : pos + 8 + length]
        (crc,) = struct.unpack(">I", data[pos + 8 + length : end])
        if zlib.crc32(ctype + body) & 0xFFFFFFFF != crc:
            raise DecodeError(f"bad CRC in {ctype!r}")
        yield ctype, body
        if ctype == b"IEND":
            return
        pos = end
    raise DecodeError("missing IEND")


def _unfilter(raw: memoryview, height: int, rowbytes: int, bpp: int) -> np.ndarray:
    """Undo the scanline filters of one (sub)image; returns (height, rowbytes) uint8."""
    out = np.zeros((height, rowbytes), dtype=np.uint8)
    prev = np.zeros(rowbytes, dtype=np.int32)
    stride = rowbytes + 1
    for y in range(height):
        ftype = raw[y * stride]
        line = np.frombuffer(raw[y * stride + 1 : (y + 1) * stride], dtype=np.uint8).astype(np.int32)
        if ftype == 0:
            cur = line
        elif ftype == 1:
            # Sub: a running sum along each byte lane of the pixel.
            pad = (-rowbytes) % bpp
            lanes = np.concatenate([line, np.zeros(pad, np.int32)]).reshape(-1, bpp)
            cur = (np.cumsum(lanes, axis=0) & 0xFF).reshape(-1)[:rowbytes]
        elif ftype == 2:
            cur = (line + prev) & 0xFF
        elif ftype == 3:
            cur = line.copy()
            for i in range(rowbytes):
                left = cur[i - bpp] if i >= bpp else 0
                cur[i] = (cur[i] + ((left + prev[i]) >> 1)) & 0xFF
        elif ftype == 4:
            cur = line.copy()
            for i in range(rowbytes):
                a = int(cur[i - bpp]) if i >= bpp else 0
                b = int(prev[i])
                c = int(prev[i - bpp]) if i >= bpp else 0
                p = a + b - c
                pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
                pred = a if (pa <= pb and pa <= pc) else (b if pb <= pc else c)
                cur[i] = (cur[i] + pred) & 0xFF
        else:
            raise DecodeError(f"bad filter type {ftype}")
        out[y] = cur
        prev = cur
    return out


def _samples(rows: np.ndarray, width: int, channels: int, depth: int) -> np.ndarray:
    """Unpack filtered rows into (height, width, channels) sample values."""
    h = rows.shape[0]
    if depth == 8:
        return rows[:, : width * channels].reshape(h, width, channels)
    if depth == 16:
        return rows[:, : width * channels * 2].reshape(h, width, channels, 2)[..., 0]
    bits = np.unpackbits(rows, axis=1)
    per_row = width * channels * depth
    bits = bits[:, :per_row].reshape(h, width * channels, depth)
    weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint8)
    vals = (bits * weights).sum(axis=2).astype(np.uint8)
    return vals.reshape(h, width, channels)


def decode(data: bytes) -> tuple[np.ndarray, int]:
    """Decode PNG bytes to an (H, W, 3) uint8 RGB array and the stored channel count."""
    if not data or not is_png(data):
        raise DecodeError("not a PNG")
    header = None
    palette = None
    idat = []
    for ctype, body in _chunks(data):
        if ctype == b"IHDR":
            if len(body) != 13:
                raise DecodeError("bad IHDR")
            header = struct.unpack(">IIBBBBB", body)
        elif ctype == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif ctype == b"IDAT":
            idat.append(body)
    if header is None or not idat:
        raise DecodeError("missing IHDR or IDAT")
    width, height, depth, ctype_, comp, filt, interlace = header
    if ctype_ not in CHANNELS or depth not in ALLOWED_DEPTHS[ctype_]:
        raise DecodeError("unsupported colour type or bit depth")
    if comp != 0 or filt != 0 or interlace not in (0, 1):
        raise DecodeError("unsupported compression, filter or interlace method")
    if not (width and height):
        raise DecodeError("bad image size")
    if ctype_ == 3 and palette is None:
        raise DecodeError("palette image without PLTE")
    channels = CHANNELS[ctype_]
    bpp = max(1, channels * depth // 8)
    try:
        raw = memoryview(zlib.decompress(b"".join(idat)))
    except zlib.error as exc:
        raise DecodeError(f"bad image data: {exc}") from exc

    def rowbytes(w: int) -> int:
        return (w * channels * depth + 7) // 8

    if interlace == 0:
        need = height * (rowbytes(width) + 1)
        if len(raw) < need:
            raise DecodeError("truncated image data")
        samples = _samples(_unfilter(raw, height, rowbytes(width), bpp), width, channels, depth)
    else:
        if len(raw) < width * height * channels * depth // 8:
            raise DecodeError("truncated image data")
        samples = np.zeros((height, width, channels), dtype=np.uint8)
        pos = 0
        for r0, c0, dr, dc in ADAM7:
            ph = (height - r0 + dr - 1) // dr
            pw = (width - c0 + dc - 1) // dc
            if ph <= 0 or pw <= 0:
                continue
            size = ph * (rowbytes(pw) + 1)
            if pos + size > len(raw):
                raise DecodeError("truncated image data")
            part = _unfilter(raw[pos : pos + size], ph, rowbytes(pw), bpp)
            samples[r0::dr, c0::dc] = _samples(part, pw, channels, depth)
            pos += size

    if ctype_ == 3:
        idx = samples[..., 0]
        if idx.max(initial=0) >= len(palette):
            raise DecodeError("palette index out of range")
        rgb = palette[idx]
        stored = 3
    else:
        if depth < 8 and ctype_ == 0:
            # Scale low bit depths to the full 8-bit range.
            samples = (samples.astype(np.uint16) * 255 // ((1 << depth) - 1)).astype(np.uint8)
        stored = channels
        if channels in (1, 2):
            rgb = np.repeat(samples[..., :1], 3, axis=2)
        else:
            rgb = samples[..., :3]
    return np.ascontiguousarray(rgb, dtype=np.uint8), stored


def encode(rgb: np.ndarray) -> bytes:
    """Encode an (H, W, 3) or (H, W) uint8 array as a PNG without filtering.

    Used to write test corpora and to export images; no compression tuning.
    """
    arr = np.asarray(rgb, dtype=np.uint8)
    if arr.ndim == 2:
        ctype, ch = 0, 1
        arr = arr[..., None]
    elif arr.shape[2] == 3:
        ctype, ch = 2, 3
    elif arr.shape[2] == 4:
        ctype, ch = 6, 4
    else:
        raise ValueError("expected 1, 3 or 4 channels")
    h, w = arr.shape[:2]
    raw = b"".join(b"\x00" + arr[y].reshape(-1).tobytes() for y in range(h))

    def chunk(t: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + t + body + struct.pack(">I", zlib.crc32(t + body) & 0xFFFFFFFF)

    ihdr = struct.pack(">IIBBBBB", w, h, 8, ctype, 0, 0, 0)
    return SIGNATURE + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")
