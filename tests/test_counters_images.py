"""Counter rollups and image resizing on small inputs built here."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest

from quarry.ml.images import decode_png, grayscale_images, grayscale_images_job, to_gray
from quarry.plans.counters import COUNTER_ROLLUP_SQL, counter_rollup, counter_rollup_job
from tests.conftest import assert_same, data_dir, rows_of


def test_counter_rollup(spark):
    # Made-up store export for the test: two sets, hashes with and without the field, a time:count value.
    entries = spark.createDataFrame([
        ("s1", "set", "a", None), ("s1", "set", "b", None), ("s1", "set", "a", None), ("s2", "set", "x", None),
        ("h_2024_1", "hash", "f", "5"), ("h_2024_2", "hash", "f", "1700000000000:7"), ("h_2024_3", "hash", "g", "9"),
        ("h_2023_1", "hash", "f", "100"), ("str", "string", None, "1"),
    ], "key string, kind string, field string, value string")
    got = rows_of(counter_rollup(entries, ["h_2024", "h_2023", "none"], "f"))
    assert got == sorted([("set_members", "s1", 2), ("set_members", "s2", 1), ("field_sum", "h_2024", 12),
                          ("field_sum", "h_2023", 100), ("field_sum", "none", 0)])


def test_gray_resize_matches_numpy(spark):
    rng = np.random.default_rng(3)
    img = rng.integers(0, 256, size=(7, 5, 3), dtype=np.uint8)
    df = spark.createDataFrame([("img", 7, 5, 3, 16, bytearray(img.tobytes()))],
                               "origin string, height int, width int, nChannels int, mode int, data binary")
    out = grayscale_images(df, 10, 4).first()
    px = np.frombuffer(out["pixels"], dtype=np.uint8).reshape(4, 10)
    assert (out["width"], out["height"]) == (10, 4)
    gray = 0.114 * img[:, :, 0] + 0.587 * img[:, :, 1] + 0.299 * img[:, :, 2]
    assert px[0, 0] == np.clip(np.rint(gray[0, 0]), 0, 255)
    assert bytes(px.tobytes()) == to_gray(img.tobytes(), 7, 5, 3, 10, 4)
    assert px[3, 9] == np.uint8(np.rint(gray[(3 * 7) // 4, (9 * 5) // 10]))


def test_store_export_rollup(spark, tables, odd_tables):
    for folder in (tables, odd_tables):
        assert_same(counter_rollup_job(spark, folder), folder, COUNTER_ROLLUP_SQL)


def png(pixels: np.ndarray, colours: int, palette: np.ndarray | None = None) -> bytes:
    """A PNG file of the colour type that uses every row filter in turn."""
    height, width, channels = pixels.shape
    flat = pixels.reshape(height, -1).astype(int)
    left = np.hstack([np.zeros((height, channels), int), flat[:, :-channels]])
    up = np.vstack([np.zeros((1, flat.shape[1]), int), flat[:-1]])
    corner = np.vstack([np.zeros((1, flat.shape[1]), int), left[:-1]])
    near = np.stack([left, up, corner])
    guess = np.take_along_axis(near, np.abs(left + up - corner - near).argmin(axis=0)[None], axis=0)[0]
    rows = b"".join(bytes([i % 5]) + ((flat[i] - [0 * flat[i], left[i], up[i], (left[i] + up[i]) // 2, guess[i]][i % 5]) % 256)
                    .astype(np.uint8).tobytes() for i in range(height))
    chunk = lambda kind, body: struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    header = struct.pack(">IIBBBBB", width, height, 8, colours, 0, 0, 0)
    colour_table = b"" if palette is None else chunk(b"PLTE", palette.tobytes())
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + colour_table + chunk(b"IDAT", zlib.compress(rows)) + chunk(b"IEND", b"")


@pytest.mark.parametrize("colours, channels, shown", [(0, 1, 1), (2, 3, 3), (4, 2, 1), (6, 4, 3)])
@pytest.mark.parametrize("height, width", [(13, 9), (4, 30), (11, 1)])
def test_png_round_trip(colours, channels, shown, height, width):
    pixels = np.random.default_rng(channels).integers(0, 256, (height, width, channels), np.uint8)
    assert (decode_png(png(pixels, colours)) == pixels[:, :, :shown]).all()
    assert decode_png(png(pixels, colours)[:40]) is None


def test_png_palette_colours():
    choose = np.random.default_rng(7)
    palette, pixels = choose.integers(0, 256, (40, 3), np.uint8), choose.integers(0, 40, (12, 8, 1), np.uint8)
    assert (decode_png(png(pixels, 3, palette)) == palette[pixels[:, :, 0]]).all()
    assert decode_png(png(pixels, 3, palette[:5])) is None and decode_png(png(pixels, 3)) is None
    assert decode_png(b"<html>") is None and decode_png(None) is None


def test_every_collected_image_has_a_row(spark):
    images = spark.read.parquet(f"{data_dir('sf0.01')}/images.parquet").collect()
    rows = {r.image_id: r.pixels for r in grayscale_images_job(spark, data_dir("sf0.01")).collect()}
    assert len(rows) == len(images)
    assert all((rows[i.image_id] is None) == (decode_png(i.content) is None) for i in images)
    assert sum(p is not None and len(p) == 10_000 for p in rows.values()) >= 0.9 * len(rows)
