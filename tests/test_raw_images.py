"""Class filing counts on made-up manifests: exact when small, within 5% when large."""

from __future__ import annotations

from pairlab.operators import raw_images as ri


def _manifest(spark, n_classes, per_class):
    rows = [(f"raw/gallery-a/{c}-{i}.png", str(c)) for c in range(n_classes) for i in range(per_class)]
    return spark.createDataFrame(rows, "path string, class_key string")


def test_distinct_classes_exact_when_small(spark):
    r = ri.approx_distinct_classes(_manifest(spark, 99, 3)).first()
    assert (r.collection, r.files, r.classes) == ("gallery-a", 297, 99)


def test_distinct_classes_close_when_large(spark):
    r = ri.approx_distinct_classes(_manifest(spark, 50000, 1)).first()
    assert r.files == 50000 and abs(r.classes - 50000) <= 0.05 * 50000


def test_top_classes_tie_order(spark):
    counts = spark.createDataFrame([("c", "b", 3), ("c", "a", 3), ("c", "z", 9), ("c", "088", 1), ("c", "88", 1)],
                                   "collection string, class_key string, images bigint")
    got = [(r.rank, r.class_key) for r in ri.top_classes_per_collection(counts, k=4).orderBy("rank").collect()]
    assert got == [(1, "z"), (2, "a"), (3, "b"), (4, "088")]
