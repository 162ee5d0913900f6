"""Pair sampling laws on made-up labelled items and on a large table of uneven classes."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairlab.operators.sampling import PairSampler, _unrank_pair, permuted
from pairlab.plans import pairs


def _items(spark, sizes):
    rows = []
    for k, (cls, m) in enumerate(sizes.items()):
        rows += [("train", cls, 1000 * k + i) for i in range(m)]
    return spark.createDataFrame(rows, "split string, class_key string, image_id bigint")


def test_counts_follow_class_sizes(spark):
    s = PairSampler(_items(spark, {"a": 3, "b": 2, "c": 1}), {"train": (3, 10)})
    ds = s.label_and_shuffle().collect()
    assert sum(r.label for r in ds) == 2
    assert sum(1 - r.label for r in ds) == 3
    assert sorted(r.pair_id for r in ds) == list(range(5))


def test_one_class_gives_no_negatives(spark):
    ds = PairSampler(_items(spark, {"only": 5}), {"train": (3, 10)}).label_and_shuffle().collect()
    assert [r.label for r in ds] == [1]


def test_unranking_covers_every_pair(spark):
    n = 9
    m = n * (n - 1) // 2
    df = spark.range(m).select(*_unrank_pair(F.col("id")))
    got = sorted(tuple(r) for r in df.collect())
    assert got == sorted((i, j) for i, j in itertools.combinations(range(n), 2))


@pytest.mark.parametrize("size", [1, 2, 3, 15, 16, 17, 1000, 5000])
def test_permutation_takes_every_place_once(size):
    for key in (0, -5, 2**62):
        order = permuted(np.arange(size), np.full(size, size), np.full(size, key))
        assert sorted(order.tolist()) == list(range(size))
    far = permuted(np.arange(1000), np.full(1000, 2**61 + 7), np.full(1000, 9))
    assert len(set(far.tolist())) == 1000 and far.max() > 2**60 and far.min() >= 0


def test_drawing_items_shuffles_no_item_table(spark, data_root):
    orders = spark.read.parquet(os.path.join(data_root, "sf0.01", "orders.parquet"))
    items = orders.select(F.lit("train").alias("split"), (F.col("o_custkey") % 50).cast("string").alias("class_key"), F.col("o_orderkey").alias("image_id"))
    picked = PairSampler(items, {"train": (50, 700)})._pick(spark.createDataFrame([("train", "7", "x")], "split string, cls string, draw string"))
    plan = picked._jdf.queryExecution().executedPlan().toString()
    # The scan meets the broadcast draws, and only what equals the smallest hash goes on to an exchange.
    assert plan.count("BroadcastHashJoin") == 1 and "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1
    assert picked.count() == 1


def test_laws_and_partition_independence(spark, data_root):
    """Many classes of uneven size, checked against the labels that the pairs must respect."""
    orders = spark.read.parquet(os.path.join(data_root, "sf0.01", "orders.parquet"))
    items = orders.select(F.lit("train").alias("split"), F.col("o_custkey").cast("string").alias("class_key"),
                          F.col("o_orderkey").alias("image_id"))
    cls = {r.image_id: r.class_key for r in items.collect()}
    a = PairSampler(items, {"train": (500, 700)}, seed=3).label_and_shuffle().collect()
    b = PairSampler(items.repartition(13), {"train": (500, 700)}, seed=3).label_and_shuffle().collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    pos = [r for r in a if r.label == 1]
    neg = [r for r in a if r.label == 0]
    assert len(neg) == 700
    assert all(cls[r.left_id] == cls[r.right_id] == r.left_class and r.left_id != r.right_id for r in pos)
    assert len({r.left_class for r in pos}) == len(pos)
    assert all(cls[r.left_id] == r.left_class != r.right_class == cls[r.right_id] for r in neg)
    assert len({tuple(sorted((r.left_class, r.right_class))) for r in neg}) == 700
    c = PairSampler(items, {"train": (500, 700)}, seed=4).label_and_shuffle().collect()
    assert sorted(map(tuple, a)) != sorted(map(tuple, c))


def test_class_pairs_are_uniform(spark):
    """Over 40 independent splits of 6 classes, each of the 15 class pairs is drawn about equally often."""
    rows = [(f"s{k}", c, 100 * k + i) for k in range(40) for i, c in enumerate("abcdef")]
    items = spark.createDataFrame(rows, "split string, class_key string, image_id bigint")
    counts = {}
    sampler = PairSampler(items, {f"s{k}": (0, 5) for k in range(40)}, seed=5)
    for r in sampler.sample_class_pairs().collect():
        counts[(r.left_class, r.right_class)] = counts.get((r.left_class, r.right_class), 0) + 1
    assert sum(counts.values()) == 200
    assert len(counts) == 15 and min(counts.values()) >= 4 and max(counts.values()) <= 26


def test_build_pair_datasets(spark, sf001):
    ds = pairs.build_pair_datasets(spark, sf001).collect()
    from pairlab.operators import class_folders as cf
    from pairlab.sources import tables

    lab = {r.image_id: (r.split, r.class_key) for r in cf.usable_images(tables.class_images(spark, sf001)).collect()}
    for split in ("train", "test"):
        rows = [r for r in ds if r.split == split]
        assert sorted(r.pair_id for r in rows) == list(range(len(rows)))
        for r in rows:
            assert lab[r.left_id] == (split, r.left_class) and lab[r.right_id] == (split, r.right_class)
            assert (r.label == 1) == (r.left_class == r.right_class)


def test_embedding_pair_distances(spark, data_root):
    df = pairs.embedding_pair_distances(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len(df) == 55
    assert sum(r.label for r in df) == 10
    for r in df[:5]:
        assert abs(sum(r.diff) - r.l1) < 1e-9


def test_draws_within_classes_are_uniform(spark):
    """Across 240 classes of 4 items, each of the 6 unordered pairs is drawn about equally often,
    and each item is picked about equally often for negatives."""
    items = _items(spark, {f"c{i:03d}": 4 for i in range(240)})
    s = PairSampler(items, {"train": (240, 2000)}, seed=11)
    pos = s.sample_positive_pairs().collect()
    assert len(pos) == 240
    counts = {}
    for r in pos:
        key = tuple(sorted((r.left_id % 1000, r.right_id % 1000)))
        counts[key] = counts.get(key, 0) + 1
    assert len(counts) == 6 and min(counts.values()) >= 20 and max(counts.values()) <= 62
    left_first = sum(1 for r in pos if r.left_id < r.right_id)
    assert 90 <= left_first <= 150
    neg = s.sample_negative_pairs().collect()
    assert len(neg) == 2000
    picks = {}
    for r in neg:
        for i in (r.left_id % 1000, r.right_id % 1000):
            picks[i] = picks.get(i, 0) + 1
    assert len(picks) == 4 and min(picks.values()) >= 900 and max(picks.values()) <= 1100
