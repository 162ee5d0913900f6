"""Folder sources: listing, decoding with Spark's image source, class folders, pair sets."""

from __future__ import annotations

import os

import numpy as np
import pytest

from pairlab.functions import png
from pairlab.sources import files


def _write(path, img):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    h, w, c = img.shape
    with open(path, "wb") as fh:
        fh.write(png.encode(h, w, c, img.tobytes()))


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    root = tmp_path_factory.mktemp("classes")
    rng = np.random.default_rng(3)
    imgs = {
        "88/a$88-x.png": rng.integers(0, 256, (4, 5, 3), dtype=np.uint8),
        "088/b$088 y.png": rng.integers(0, 256, (3, 3, 4), dtype=np.uint8),
        "7/c$7+z.png": rng.integers(0, 256, (2, 6, 1), dtype=np.uint8),
    }
    for rel, img in imgs.items():
        _write(os.path.join(root, rel), img)
    return str(root), imgs


def test_list_files(spark, folders):
    root, imgs = folders
    got = files.list_files(spark, [os.path.join(root, "88"), os.path.join(root, "088")]).collect()
    assert sorted((r.source, r.file_name) for r in got) == [("088", "b$088 y.png"), ("88", "a$88-x.png")]
    assert all(r.length > 0 for r in got)


def test_read_labeled_images(spark, folders):
    root, imgs = folders
    got = files.read_labeled_images(spark, root).collect()
    assert len(got) == 3 and len({r.image_id for r in got}) == 3
    for r in got:
        rel = r.path.split(root.rstrip("/") + "/", 1)[1]
        want = imgs[rel]
        assert r.class_key == rel.split("/")[0]
        assert (r.height, r.width, r.channels) == want.shape
        assert r.data == want.tobytes()


def test_undecodable_file_fails_unless_dropped(spark, tmp_path):
    _write(os.path.join(tmp_path, "1.png"), np.zeros((2, 2, 3), np.uint8))
    with open(os.path.join(tmp_path, "2.png"), "wb") as fh:
        fh.write(b"made-up text, not an image")
    with pytest.raises(Exception):
        files.read_images(spark, str(tmp_path)).collect()
    assert files.read_images(spark, str(tmp_path), on_error="drop").count() == 1


def test_read_pairs_prunes_split(spark, sf001, tmp_path):
    from pairlab.plans import pairs

    out = str(tmp_path / "ds")
    built = pairs.build_pair_datasets(spark, sf001, out_dir=out)
    test = files.read_pairs(spark, os.path.join(out, "pairs"), "test")
    assert test.count() == built.where("split = 'test'").count()
    assert "PartitionFilters: [isnotnull(split" in test._jdf.queryExecution().executedPlan().toString()
