"""Name rules on hand-made paths, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from pairlab.functions import names


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_class_key(spark):
    got = _apply(spark, ["3.png", "12.jpg", "7f.jpg", "9-over.png", "007-2.png", "a b$9.png", "x.png",
                         "sv3-120-x.png", "٣٤.png", "１２-x7.png"], names.class_key)
    assert got == ["3", "12", "7", "9", "007", "9", None, "3", None, "7"]


def test_flat_name(spark):
    got = _apply(spark, ["set-a/9-over.png", "set-cards/3.png", "img/3.png"], names.flat_name)
    assert got == ["a$9-over.png", "cards$3.png", "img$3.png"]


def test_png_name(spark):
    got = _apply(spark, ["12.jpg", "1.v2.jpg", "3", ".ds_store-x", "a.", "b.JPG"], names.png_name)
    assert got == ["12.png", "1.v2.png", "3.png", ".ds_store-x.png", "a.png", "b.png"]


def test_standardized_target(spark):
    got = _apply(spark, ["raw/cards/1.v2.jpg", "raw/gallery-a/7 x.jpeg"], names.standardized_target)
    assert got == ["std/cards/1.v2.png", "std/gallery-a/7 x.png"]


def test_class_target(spark):
    df = spark.createDataFrame([("raw/gallery-a/25-over.png",), ("raw/cards/12f_x1.jpg",)], "p string")
    key = names.class_key(names.file_name("p"))
    got = [r[0] for r in df.select(names.class_target("p", key)).collect()]
    assert got == ["by_class/25/a$25-over.png", "by_class/12/cards$12f_x1.jpg"]


def test_short_paths_have_no_folder(spark):
    assert _apply(spark, ["x.png", "raw/cards/3.png", ""], names.collection) == [None, "cards", None]
