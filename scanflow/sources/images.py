"""Decoding image bytes on the executors.

Each function returns a Column backed by an Arrow-batched pandas UDF: a task
receives a batch of ``content`` values, decodes each with the PNG helper and
returns plain columns, a few images at a time. Bytes are read from Parquet only where these columns are
used, so listing jobs never touch them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StructField,
    StructType,
)

from scanflow.functions import pixels as px
from scanflow.functions.parts import in_parts
from scanflow.sources import png

PROBE_TYPE = StructType(
    [
        StructField("ok", BooleanType(), False),
        StructField("height", IntegerType(), True),
        StructField("width", IntegerType(), True),
        StructField("channels", IntegerType(), True),
    ]
)

DECODED_TYPE = StructType(PROBE_TYPE.fields + [StructField("pixels", ArrayType(IntegerType()), True)])


def _decode_series(content: pd.Series, size: int | None, interpolation: str, with_pixels: bool, gray: bool = False) -> pd.DataFrame:
    resize = px.RESIZERS[interpolation] if size else None
    ok, hs, ws, cs, pix = [], [], [], [], []
    for data in content:
        try:
            rgb, stored = png.decode(bytes(data) if data is not None else b"")
        except png.DecodeError:
            ok.append(False)
            hs.append(None)
            ws.append(None)
            cs.append(None)
            pix.append(None)
            continue
        ok.append(True)
        hs.append(rgb.shape[0])
        ws.append(rgb.shape[1])
        cs.append(stored)
        if with_pixels:
            if gray:
                rgb = px.gray(rgb[None])[0][..., None]
            img = resize(rgb, size, size) if resize else rgb
            pix.append(img.reshape(-1).astype(np.int32))
    out = pd.DataFrame(
        {
            "ok": ok,
            "height": pd.array(hs, dtype="Int32"),
            "width": pd.array(ws, dtype="Int32"),
            "channels": pd.array(cs, dtype="Int32"),
        }
    )
    if with_pixels:
        out["pixels"] = pix
    return out


@F.pandas_udf(PROBE_TYPE)
def _probe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    return in_parts(lambda content: _decode_series(content, None, "bilinear", False), batches)


@F.pandas_udf(DECODED_TYPE)
def _decode_native(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    return in_parts(lambda content: _decode_series(content, None, "bilinear", True), batches)


def probe(content: Column) -> Column:
    """struct(ok, height, width, channels): a full decode that keeps only the shape."""
    return _probe(content)


def decode(content: Column) -> Column:
    """struct(ok, height, width, channels, pixels) at the stored size, RGB HWC."""
    return _decode_native(content)


def decode_resized(content: Column, size: int = 32, interpolation: str = "bilinear", gray: bool = False) -> Column:
    """Decode and resize to ``size`` x ``size`` in one pass, RGB or (made gray before resizing) one channel.

    ``height``, ``width`` and ``channels`` describe the stored image.
    """
    if interpolation not in px.RESIZERS:
        raise ValueError(f"interpolation must be one of {sorted(px.RESIZERS)}")
    if size <= 0:
        raise ValueError("size must be positive")

    @F.pandas_udf(DECODED_TYPE)
    def _decode_sized(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return in_parts(lambda content: _decode_series(content, size, interpolation, True, gray), batches)

    return _decode_sized(content)


def resize_decoded(image: Column, size: int = 32, interpolation: str = "bilinear") -> Column:
    """Pixels (RGB, HWC) of an image that Spark's image source decoded, resized to ``size`` x ``size``."""
    if interpolation not in px.RESIZERS:
        raise ValueError(f"interpolation must be one of {sorted(px.RESIZERS)}")
    if size <= 0:
        raise ValueError("size must be positive")

    def resized(images: pd.DataFrame) -> pd.Series:
        out = []
        for data, height, width, channels in zip(images["data"], images["height"], images["width"], images["nChannels"]):
            stored = np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)
            rgb = stored[:, :, [0, 0, 0]] if channels == 1 else stored[:, :, 2::-1]  # stored as gray or BGR(A)
            out.append(px.RESIZERS[interpolation](rgb, size, size).reshape(-1).astype(np.int32))
        return pd.Series(out, dtype=object)

    @F.pandas_udf(ArrayType(IntegerType()))
    def _resized(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        return in_parts(resized, batches)

    return _resized(image)
