"""Pixel kernels and the PNG codec on small made-up images."""

from __future__ import annotations

import os
import struct
import zlib

import numpy as np
import pandas as pd
import pytest

from pairlab.functions import pixels, png
from pairlab.sources import tables


def test_resize_row():
    img = np.array([0, 70, 140, 210], dtype=np.uint8).reshape(1, 4, 1)
    assert pixels.resize(img, 1, 2).reshape(-1).tolist() == [50, 160]


def test_resize_identity_and_constant():
    rng = np.random.default_rng(0)
    img = rng.integers(0, 256, (5, 7, 3), dtype=np.uint8)
    assert np.array_equal(pixels.resize(img, 5, 7), img)
    flat = np.full((9, 13, 2), 77, dtype=np.uint8)
    assert (pixels.resize(flat, 32, 32) == 77).all()


def test_grayscale_examples():
    img = np.array([[[255, 0, 0], [10, 20, 30]]], dtype=np.uint8)
    assert pixels.to_grayscale(img).reshape(-1).tolist() == [76, 18]


def test_rgba_conversions():
    g = np.array([[[9]]], dtype=np.uint8)
    la = np.array([[[9, 4]]], dtype=np.uint8)
    rgb = np.array([[[1, 2, 3]]], dtype=np.uint8)
    assert pixels.to_rgba(g).reshape(-1).tolist() == [9, 9, 9, 255]
    assert pixels.to_rgba(la).reshape(-1).tolist() == [9, 9, 9, 4]
    assert pixels.to_rgba(rgb).reshape(-1).tolist() == [1, 2, 3, 255]


def test_channels_first_and_divisor():
    img = np.array([1, 2, 3, 4, 5, 6], dtype=np.uint8).reshape(1, 1, 2, 3)
    x = pixels.model_input(img, divisor=1.0)
    assert x.reshape(-1).tolist() == [1, 4, 2, 5, 3, 6]
    assert abs(float(pixels.model_input(np.full((1, 1, 1, 1), 255, np.uint8))[0, 0, 0, 0]) - 1.133333) < 1e-6


def _filtered_png(img: np.ndarray, ftype: int) -> bytes:
    """A PNG whose rows use filter ``ftype``, built with a plain per-byte filter for the test."""
    h, w, c = img.shape
    rows = img.reshape(h, w * c).astype(np.int64)
    raw = bytearray()
    for r in range(h):
        prev = rows[r - 1] if r else np.zeros(w * c, np.int64)
        cur = rows[r]
        out = []
        for i in range(w * c):
            a = cur[i - c] if i >= c else 0
            b = prev[i]
            cc = prev[i - c] if i >= c else 0
            if ftype == 1:
                pred = a
            elif ftype == 2:
                pred = b
            elif ftype == 3:
                pred = (a + b) // 2
            elif ftype == 4:
                p = a + b - cc
                pa, pb, pc = abs(p - a), abs(p - b), abs(p - cc)
                pred = a if pa <= pb and pa <= pc else (b if pb <= pc else cc)
            else:
                pred = 0
            out.append((int(cur[i]) - int(pred)) & 0xFF)
        raw.append(ftype)
        raw.extend(out)

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    ctype = {1: 0, 2: 4, 3: 2, 4: 6}[c]
    return (png.SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, ctype, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(bytes(raw))) + chunk(b"IEND", b""))


@pytest.mark.parametrize("channels", [1, 2, 3, 4])
@pytest.mark.parametrize("ftype", [0, 1, 2, 3, 4])
def test_decode_every_filter(channels, ftype):
    rng = np.random.default_rng(channels * 10 + ftype)
    img = rng.integers(0, 256, (6, 5, channels), dtype=np.uint8)
    h, w, c, mode, data = png.decode(_filtered_png(img, ftype))
    assert (h, w, c, mode) == (6, 5, channels, png.MODES[channels])
    assert data == img.tobytes()


@pytest.mark.parametrize("channels", [1, 2, 3, 4])
def test_encode_round_trip(channels):
    rng = np.random.default_rng(channels)
    img = rng.integers(0, 256, (3, 8, channels), dtype=np.uint8)
    assert png.decode(png.encode(3, 8, channels, img.tobytes()))[4] == img.tobytes()


def test_rejects_broken_files():
    # Deliberately damaged files, made up for the test: empty, cut short, bad signature,
    # plain text, and one flipped byte inside the header chunk.
    good = png.encode(4, 4, 3, bytes(range(48)))
    for bad in (b"", good[:-20], b"\x00" + good[1:], b"this is a text file", good[:30] + b"\x00" + good[31:]):
        with pytest.raises(png.PngError):
            png.decode(bad)


def test_matches_spark_image_source(spark, tmp_path):
    """Spark's own decoder reads the encoder's files back as the same pixels (in BGR order)."""
    rng = np.random.default_rng(5)
    img = rng.integers(0, 256, (7, 9, 3), dtype=np.uint8)
    with open(os.path.join(tmp_path, "x.png"), "wb") as fh:
        fh.write(png.encode(7, 9, 3, img.tobytes()))
    row = spark.read.format("image").load(str(tmp_path)).select("image.*").first()
    assert (row.height, row.width, row.nChannels) == (7, 9, 3)
    bgr = np.frombuffer(row.data, dtype=np.uint8).reshape(7, 9, 3)
    assert np.array_equal(bgr[..., ::-1], img)


def _resize_by_definition(img, m_h, m_w):
    n_h, n_w, c = img.shape

    def wt(x, o, n, m):
        return max(0, 2 * max(n, m) - abs((2 * x + 1) * m - (2 * o + 1) * n))

    out = np.zeros((m_h, m_w, c), dtype=np.int64)
    for oy in range(m_h):
        for ox in range(m_w):
            for ch in range(c):
                s = t = 0
                for y in range(n_h):
                    for x in range(n_w):
                        w = wt(y, oy, n_h, m_h) * wt(x, ox, n_w, m_w)
                        s += w * int(img[y, x, ch])
                        t += w
                out[oy, ox, ch] = (2 * s + t) // (2 * t)
    return out


@pytest.mark.parametrize("shape,target", [((7, 5, 2), (3, 4)), ((3, 4, 1), (8, 6)), ((9, 9, 4), (9, 2))])
def test_resize_matches_its_definition(shape, target):
    rng = np.random.default_rng(sum(shape))
    img = rng.integers(0, 256, shape, dtype=np.uint8)
    assert np.array_equal(pixels.resize(img, *target).astype(np.int64), _resize_by_definition(img, *target))


def test_images_reach_workers_in_small_batches(spark, sf001):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    try:
        for asked, used in (("10000", 512), ("0", 512), ("100", 100)):
            spark.conf.set(key, asked)
            images = tables.class_images(spark, sf001).select("image_id")
            assert int(spark.conf.get(key)) == used
            many = images.crossJoin(spark.range(20)).coalesce(1).select("image_id")
            sizes = many.mapInPandas(lambda batches: (pd.DataFrame({"n": [len(b)]}) for b in batches), "n long")
            assert sizes.agg({"n": "max"}).first()[0] <= used
    finally:
        spark.conf.set(key, before)
