"""Reproducible same-class and different-class pair sampling over any labelled table.

The input is a table of items ``(split, class, id)``.  Per split, with K classes:

* ``sample_classes``: ``min(num_pos, K)`` classes, every subset equally likely, in random order.
* ``sample_positive_pairs``: for each sampled class of size m >= 2, one unordered pair of
  distinct items drawn uniformly among its m(m-1)/2 pairs; smaller classes give nothing.
* ``sample_class_pairs``: ``min(num_neg, K(K-1)/2)`` distinct unordered class pairs, every
  subset equally likely, drawn without listing all pairs.
* ``sample_negative_pairs``: one uniform item of each class of each sampled class pair.
* ``label_and_shuffle``: positives labelled 1, negatives 0, shuffled into one numbered set.

Every random choice is a keyed hash of ``(seed, decision, keys)`` (see ``functions.hashing``),
so the rows depend only on the data and the seed, never on partitioning.  The item drawn from a
class is the one with the smallest hash.  Each task finds the smallest among its own items of the
drawn classes, so items are never shuffled, and a class may hold any share of them.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.hashing import DEFAULT_SEED, keyed_hash, uniform_below
from ..session import ship_package
from .indexing import dense_index
from .joins import broadcast_if_small

# Default pair counts requested per split: (positives, negatives).
DEFAULT_COUNTS = {"train": (500, 700), "test": (149, 223)}


def _per_split(values: Mapping[str, int], split: F.Column) -> F.Column:
    out = None
    for k, v in values.items():
        out = F.when(split == k, F.lit(int(v))) if out is None else out.when(split == k, F.lit(int(v)))
    return out


def _unrank_pair(r: F.Column) -> tuple[F.Column, F.Column]:
    """Map a rank in ``[0, n(n-1)/2)`` to the pair ``(i, j)``, ``0 <= i < j``, in colex order."""
    j0 = F.floor((F.lit(1.0) + F.sqrt(F.lit(1.0) + F.lit(8.0) * r.cast("double"))) / 2).cast("long")
    # The square root is inexact for very large ranks; one integer step either way fixes it.
    j = F.when(_triangle(j0) > r, j0 - 1).when(_triangle(j0 + 1) <= r, j0 + 1).otherwise(j0)
    i = r - _triangle(j)
    return i.cast("long"), j.cast("long")


def _triangle(j: F.Column) -> F.Column:
    """``j (j - 1) / 2`` in exact integer arithmetic."""
    return F.shiftright((j * (j - 1)).cast("long"), 1)


def permuted(places: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where a random order of ``0 .. size - 1``, fixed by its key, has each of ``places``.

    Four rounds of mixing reorder the numbers below the next power of four; numbers beyond the
    size are mixed again until they fall below it, so different places never meet.
    """
    half = np.array([max(1, -(-int(n - 1).bit_length() // 2)) for n in sizes], dtype=np.uint64)
    mask, keys, out = (np.uint64(1) << half) - np.uint64(1), keys.astype(np.int64).view(np.uint64), places.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        h, m, k = half[todo], mask[todo], keys[todo]
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            mixed = (right + k + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ (mixed ^ mixed >> np.uint64(32)) & m
        out[todo] = left << h | right
        todo = todo[out[todo] >= sizes[todo].astype(np.uint64)]
    return out.astype(np.int64)


@F.pandas_udf(T.LongType())
def _permuted(places: pd.Series, sizes: pd.Series, keys: pd.Series) -> pd.Series:
    return pd.Series(permuted(places.to_numpy(), sizes.to_numpy(), keys.to_numpy()))


class PairSampler:
    """Pair sampling over ``items(split, class, id)`` with per-split requested counts.

    ``counts`` maps split -> ``(num_pos, num_neg)``.  The class index is built once and reused by
    every draw.
    """

    def __init__(self, items: DataFrame, counts: Mapping[str, tuple[int, int]] = DEFAULT_COUNTS,
                 seed: int = DEFAULT_SEED, split_col: str = "split", class_col: str = "class_key",
                 id_col: str = "image_id"):
        self.seed = seed
        self.counts = dict(counts)
        self.num_pos = {k: v[0] for k, v in self.counts.items()}
        self.num_neg = {k: v[1] for k, v in self.counts.items()}
        self.items = (items.select(F.col(split_col).alias("split"), F.col(class_col).alias("cls"), F.col(id_col).alias("id"))
                      .where(F.col("split").isin(*self.counts) & F.col("cls").isNotNull() & F.col("id").isNotNull()))
        self._classes = None

    # ----------------------------------------------------------------- indexes
    def classes(self) -> DataFrame:
        """Distinct classes with ``idx`` (0-based within the split), size ``m`` and split size ``K``."""
        if self._classes is None:
            sizes = self.items.groupBy("split", "cls").agg(F.count(F.lit(1)).alias("m"))
            indexed = dense_index(sizes, ["split"], ["cls"], name="idx")
            k = indexed.groupBy("split").agg(F.count(F.lit(1)).alias("K"))
            self._classes = indexed.join(F.broadcast(k), "split")
        return self._classes

    # ----------------------------------------------------------------- draws
    def sample_classes(self) -> DataFrame:
        """``split, seq, cls, m``: the sampled classes, ``seq`` 1..n in random order."""
        c = self.items.groupBy("split", "cls").agg(F.count(F.lit(1)).alias("m"))
        h = keyed_hash(self.seed, "class", "split", "cls")
        w = Window.partitionBy("split").orderBy(h, F.col("cls"))
        top = max(self.num_pos.values()) if self.num_pos else 0
        ranked = c.withColumn("seq", F.row_number().over(w)).where(F.col("seq") <= top)
        return ranked.where(F.col("seq") <= _per_split(self.num_pos, F.col("split"))).select("split", "seq", "cls", "m")

    def sample_positive_pairs(self) -> DataFrame:
        """``split, cls, left_id, right_id``: one uniform pair of distinct items per sampled class."""
        drawn = self.sample_classes().where(F.col("m") >= 2).select("split", "cls", F.lit("positive").alias("draw"))
        one = self._pick(drawn).withColumnRenamed("id", "one")
        both = self._pick(one.withColumn("draw", F.lit("positive-other"))).withColumnRenamed("id", "other")
        flip = uniform_below(self.seed, "positive-order", F.lit(2), "split", "cls") == 1
        return both.select("split", "cls", F.when(flip, F.col("other")).otherwise(F.col("one")).alias("left_id"),
                           F.when(flip, F.col("one")).otherwise(F.col("other")).alias("right_id"))

    def sample_class_pairs(self) -> DataFrame:
        """``split, left_class, right_class``: distinct unordered class pairs, left < right.

        The first places of a random order of all pairs, which are numbered but never listed.
        """
        ship_package(self.items.sparkSession)
        idx = self.classes().select("split", "idx", "cls")
        splits = self.classes().select("split", _triangle(F.col("K")).alias("M")).distinct()
        n = F.least(_per_split(self.num_neg, F.col("split")).cast("long"), F.col("M"))
        places = splits.where(n > 0).select("split", "M", F.explode(F.sequence(F.lit(1).cast("long"), n)).alias("t"))
        i, j = _unrank_pair(F.col("r"))
        kept = places.withColumn("r", _permuted(F.col("t") - 1, "M", keyed_hash(self.seed, "class-pair", "split"))).select("split", i.alias("i"), j.alias("j"))
        named = (kept.join(idx.withColumnRenamed("idx", "i").withColumnRenamed("cls", "ci"), ["split", "i"])
                 .join(idx.withColumnRenamed("idx", "j").withColumnRenamed("cls", "cj"), ["split", "j"]))
        return named.select("split", F.least("ci", "cj").alias("left_class"), F.greatest("ci", "cj").alias("right_class"))

    def sample_negative_pairs(self, class_pairs: DataFrame | None = None) -> DataFrame:
        """``split, left_class, right_class, left_id, right_id``: one uniform item per side."""
        pairs = class_pairs if class_pairs is not None else self.sample_class_pairs()
        sides = F.array(*(F.struct(F.col(f"{side}_class").alias("cls"), F.lit(side).alias("draw")) for side in ("left", "right")))
        picked = self._pick(pairs.select("split", "left_class", "right_class", F.inline(sides)))
        return picked.groupBy("split", "left_class", "right_class").agg(
            *(F.max(F.when(F.col("draw") == side, F.col("id"))).alias(f"{side}_id") for side in ("left", "right")))

    def label_and_shuffle(self, positives: DataFrame | None = None, negatives: DataFrame | None = None) -> DataFrame:
        """One shuffled, numbered pair set per split: ``split, pair_id, left_id, right_id,
        left_class, right_class, label``.  Duplicates are kept."""
        pos = positives if positives is not None else self.sample_positive_pairs()
        neg = negatives if negatives is not None else self.sample_negative_pairs()
        rows = (pos.select("split", "left_id", "right_id", F.col("cls").alias("left_class"), F.col("cls").alias("right_class"),
                           F.lit(1).alias("label"))
                .unionByName(neg.select("split", "left_id", "right_id", "left_class", "right_class", F.lit(0).alias("label"))))
        h = keyed_hash(self.seed, "shuffle", "split", "label", "left_class", "right_class")
        numbered = dense_index(rows.withColumn("_h", h), ["split"], ["_h", "label", "left_class", "right_class"], name="pair_id")
        return numbered.select("split", F.col("pair_id").cast("long").alias("pair_id"), "left_id", "right_id", "left_class", "right_class", "label")

    # ----------------------------------------------------------------- helpers
    def _pick(self, draws: DataFrame) -> DataFrame:
        """``draws`` (``split``, ``cls``, ``draw`` and more) with ``id``, a uniform item of the class; never ``one``, if there is one."""
        keys = draws.columns
        h = keyed_hash(self.seed, "item", *keys, "id")
        candidates = self.items.join(broadcast_if_small(draws), ["split", "cls"])
        if "one" in keys:
            candidates = candidates.where("id != one")
        least = broadcast_if_small(candidates.groupBy(*keys).agg(F.min(h).alias("least")))
        return self.items.join(least, ["split", "cls"]).where(h == F.col("least")).groupBy(*keys).agg(F.min("id").alias("id"))
