"""Lossless RGBA image encoding of raster rows, one image per layer.

This is the one computation that runs in Python workers: each layer's rows
(bounded by the raster height, each bounded by the raster width) are
stacked and written as an 8-bit RGBA PNG with filter 0 on every row and
zlib level 6.
"""

from __future__ import annotations

import struct
import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


def _chunk(kind: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)


def encode_png(rgba: np.ndarray, level: int = 6) -> bytes:
    """PNG bytes of an (H, W, 4) uint8 array."""
    h, w, _ = rgba.shape
    raw = np.zeros((h, w * 4 + 1), dtype=np.uint8)
    raw[:, 1:] = rgba.reshape(h, w * 4)
    header = struct.pack(">IIBBBBB", w, h, 8, 6, 0, 0, 0)
    return PNG_SIGNATURE + _chunk(b"IHDR", header) + _chunk(b"IDAT", zlib.compress(raw.tobytes(), level)) + _chunk(b"IEND", b"")


def decode_png(data: bytes) -> np.ndarray:
    """(H, W, 4) uint8 array of a PNG written by ``encode_png``."""
    pos, idat, w, h = 8, b"", 0, 0
    while pos < len(data):
        (n,) = struct.unpack(">I", data[pos:pos + 4])
        kind, body = data[pos + 4:pos + 8], data[pos + 8:pos + 8 + n]
        if kind == b"IHDR":
            w, h = struct.unpack(">II", body[:8])
        elif kind == b"IDAT":
            idat += body
        pos += 12 + n
    raw = np.frombuffer(zlib.decompress(idat), dtype=np.uint8).reshape(h, w * 4 + 1)
    return raw[:, 1:].reshape(h, w, 4)


def _encode_layer(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("py")
    rows = np.stack([np.asarray(r, dtype=np.uint8) for r in pdf["rgba"]])
    h, w4 = rows.shape
    png = encode_png(rows.reshape(h, w4 // 4, 4))
    return pd.DataFrame({"layer": [pdf["layer"].iloc[0]], "png": [png]})


def encode_layers(rows: DataFrame) -> DataFrame:
    """``(layer, py, rgba)`` raster rows -> one ``(layer, png)`` row per layer."""
    return rows.groupBy("layer").applyInPandas(_encode_layer, "layer string, png binary")
