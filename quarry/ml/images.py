"""Image tables: decode, then resize to fixed-size eight-bit gray pixels.

Images arrive in Spark's image schema (``origin, height, width, nChannels,
mode, data`` with BGR(A) byte order), as ``spark.read.format("image")``
gives them, or as a table of PNG files.  Resizing runs per Arrow batch with
NumPy inside each task.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from quarry.sources.tables import read_table

GRAY_SCHEMA = "origin string, width int, height int, pixels binary"


def read_images(spark: SparkSession, path: str) -> DataFrame:
    """Decode image files under ``path``; an undecodable file has its origin, sizes of -1 and no data."""
    return spark.read.format("image").load(path).select("image.*")


def to_gray(data: bytes, height: int, width: int, channels: int, out_w: int, out_h: int) -> bytes:
    """One image's bytes (row-major, BGR order) to ``out_h`` x ``out_w`` gray bytes, nearest-neighbour."""
    a = np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels).astype(np.float64)
    if channels >= 3:
        gray = 0.114 * a[:, :, 0] + 0.587 * a[:, :, 1] + 0.299 * a[:, :, 2]
    else:
        gray = a[:, :, 0]
    rows = (np.arange(out_h) * height // out_h).clip(0, height - 1)
    cols = (np.arange(out_w) * width // out_w).clip(0, width - 1)
    return np.clip(np.rint(gray[np.ix_(rows, cols)]), 0, 255).astype(np.uint8).tobytes()


def _nearest_of_three(left: np.ndarray, up: np.ndarray, corner: np.ndarray) -> np.ndarray:
    """Whichever of the three neighbours is nearest to left + up - corner; the earlier one if two are."""
    to_left, to_up = np.abs(up - corner), np.abs(left - corner)
    to_corner = np.abs(left + up - 2 * corner)
    return np.where((to_left <= to_up) & (to_left <= to_corner), left, np.where(to_up <= to_corner, up, corner))


def undo_filters(kinds: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Pixels (height, width, bytes) of PNG rows from their differences to the pixels to the left and above.

    A pixel needs only its left, upper and upper left neighbours, so all pixels
    of one anti-diagonal are worked out together.
    """
    height, width, step = rows.shape
    out = np.zeros((height + 1, width + 1, step), np.int16)  # with a row and a column of zeros before the first
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x, kind = diagonal - y, kinds[y, None]
        left, up, corner = out[y + 1, x], out[y, x + 1], out[y, x]
        guess = np.select([kind == 1, kind == 2, kind == 3, kind == 4],
                          [left, up, (left + up) // 2, _nearest_of_three(left, up, corner)], 0)
        out[y + 1, x + 1] = (rows[y, x] + guess) % 256
    return out[1:, 1:].astype(np.uint8)


#: Bytes of a pixel by PNG colour type: gray, RGB, palette, gray with alpha, RGBA.
PIXEL_BYTES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def decode_png(data: bytes | None) -> np.ndarray | None:
    """Pixels (height, width, 1 or 3) of a PNG file with 8 bits a channel, or None if it isn't a whole one.

    Palette colours are looked up.  An alpha channel is dropped, not blended.
    """
    if not data or data[:8] != b"\x89PNG\r\n\x1a\n":
        return None
    at, packed, size, palette = 8, [], None, None
    while at + 8 <= len(data):
        length, kind = struct.unpack(">I4s", data[at:at + 8])
        body = data[at + 8:at + 8 + length]
        if kind == b"IHDR" and length == len(body) == 13:
            size = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE" and length % 3 == 0 and length == len(body):
            palette = np.frombuffer(body, np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            packed.append(body)
        at += length + 12
    if size is None or size[2] != 8 or size[3] not in PIXEL_BYTES or size[6]:
        return None
    width, height, colours, step = size[0], size[1], size[3], PIXEL_BYTES[size[3]]
    try:
        rows = np.frombuffer(zlib.decompress(b"".join(packed)), np.uint8).reshape(height, 1 + width * step)
    except (ValueError, zlib.error):
        return None
    pixels = undo_filters(rows[:, 0], rows[:, 1:].reshape(height, width, step))
    if colours == 3:
        return palette[pixels[:, :, 0]] if palette is not None and pixels.max(initial=0) < len(palette) else None
    return pixels[:, :, :step - (colours in (4, 6))]


def grayscale_files(images: DataFrame, width: int = 100, height: int = 100) -> DataFrame:
    """(image_id, path, width, height, pixels) for a table of PNG files; ``pixels`` is null for what is no image."""
    def resize(content: bytes | None) -> bytes | None:
        pixels = decode_png(content)
        if pixels is None:
            return None
        return to_gray(np.ascontiguousarray(pixels[:, :, ::-1]).tobytes(), *pixels.shape, width, height)  # in BGR order

    def batches(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            yield pdf.assign(width=width, height=height, pixels=list(map(resize, pdf.pop("content"))))

    return images.select("image_id", "path", "content").mapInPandas(
        batches, "image_id bigint, path string, width int, height int, pixels binary")


def grayscale_images_job(spark: SparkSession, tables: str) -> DataFrame:
    """All collected images as 100 by 100 gray pixels."""
    return grayscale_files(read_table(spark, tables, "images"))


def grayscale_images(images: DataFrame, width: int = 100, height: int = 100) -> DataFrame:
    """Each image resized to ``width`` x ``height`` eight-bit gray pixels."""
    def batches(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            pixels = [to_gray(d, h, w, c, width, height) for d, h, w, c in
                      zip(pdf["data"], pdf["height"], pdf["width"], pdf["nChannels"])]
            yield pd.DataFrame({"origin": pdf["origin"], "width": width, "height": height, "pixels": pixels})
    return images.select("origin", "height", "width", "nChannels", "data").mapInPandas(batches, GRAY_SCHEMA)
