"""Written image files read back exactly, checked with Spark's own image decoder."""

from __future__ import annotations

import os

import numpy as np

from pairlab.functions import png
from pairlab.operators.sinks import image_files_under, write_png_files
from pairlab.plans import raw_images
from pairlab.sources import tables


def test_files_of_a_uri_survive_repeated_tasks(spark, tmp_path):
    rows = [(f"a b/{k}%.png", 1, 2, 1, bytes([k, k])) for k in range(20)]
    images = spark.createDataFrame(rows, "target string, height int, width int, channels int, data binary").repartition(3)
    written = write_png_files(images.unionByName(images), f"file:{tmp_path}/out")  # every file by two tasks, as if one were repeated
    assert written.count() == 40
    assert sorted(p.name for p in (tmp_path / "out" / "a b").iterdir()) == sorted(f"{k}%.png" for k in range(20))
    assert all(png.decode((tmp_path / "out" / target).read_bytes())[-1] == data for target, *_, data in rows)


def test_standardized_files_are_32x32_rgba(spark, odd, tmp_path):
    out = str(tmp_path / "std")
    std = raw_images.standardize_raw_images(spark, odd, out_dir=out).collect()
    assert std and all((r.height, r.width, r.channels, len(r.data)) == (32, 32, 4, 4096) for r in std)
    assert all(r.target.startswith("std/") and r.target.endswith(".png") for r in std)
    decoded = {r.path for r in raw_images.decode_image_files(spark, odd).collect()}
    assert {r.path for r in std} <= decoded
    back = image_files_under(spark, os.path.join(out, "files")).collect()
    assert len(back) == len(std) and all(r.height == 32 and r.channels == 4 for r in back)


def test_decoder_agrees_with_spark_image_source(spark, sf001, tmp_path):
    """Every raw file that decodes gives the same pixels as Spark's JVM decoder of the same bytes."""
    from pairlab.operators.catalog import current_files

    cur = {r.path: r.content for r in current_files(tables.image_files(spark, sf001)).collect()}
    ours = {r.path: r for r in raw_images.decode_image_files(spark, sf001).collect()}
    folder = tmp_path / "raw"
    folder.mkdir()
    names = {}
    for i, path in enumerate(sorted(ours)):
        name = f"{i:05d}.png"
        names[name] = path
        (folder / name).write_bytes(cur[path])
    spark_rows = {os.path.basename(r.origin): r for r in image_files_under(spark, str(folder)).collect()}
    checked = 0
    for name, path in names.items():
        mine, theirs = ours[path], spark_rows[name]
        assert (theirs.height, theirs.width) == (mine.height, mine.width)
        img = np.frombuffer(mine.data, dtype=np.uint8).reshape(mine.height, mine.width, mine.channels)
        got = np.frombuffer(theirs.data, dtype=np.uint8).reshape(theirs.height, theirs.width, theirs.channels)
        if mine.channels in (1, 2):
            assert np.array_equal(got[..., 0], img[..., 0])      # Spark keeps the grey channel only
        else:
            order = [2, 1, 0, 3][: mine.channels]
            assert np.array_equal(got, img[..., order])
        checked += 1
    assert checked == len(ours) > 0
