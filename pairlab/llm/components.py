"""Comparing members of large groups in parts, and connected components of what is linked."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import shuffled, stored


def in_part_pairs(rows: DataFrame, group: str, parts: Column) -> DataFrame:
    """``rows`` once for each pair of parts that their part of the group belongs to.

    Adds ``part`` and ``pair``; a group with one part has the single pair 0.
    """
    rows = rows.withColumn("_parts", parts.cast("int")).withColumn("part", F.pmod(F.xxhash64("node"), F.col("_parts")).cast("int"))
    return (rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
            .withColumn("pair", F.least("part", "_other") * F.col("_parts") + F.greatest("part", "_other"))
            .drop("_parts", "_other").repartition(group, "pair").sortWithinPartitions(group, "pair"))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[pa.Table]:
    """Sorted batches joined into tables of about ``rows`` rows that never cut a group in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held)
            last = np.logical_and.reduce([table[k].to_numpy() == table[k][-1].as_py() for k in keys])
            cut = len(last) - int(last.sum())
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*edges, strict=True) if edges else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def local_forest(a, b) -> list[tuple[int, int]]:
    """Links from each node of some edges to the smallest node it can reach by them."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for x, y in zip(a, b, strict=True):
        x, y = root(x), root(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
    return [(x, root(x)) for x in list(parent) if root(x) != x]


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest member, for every node of ``edges`` (longs ``a``, ``b``).

    Each round first links every node's larger neighbours to its smallest neighbour, then its
    smaller ones too, which halves the depth of the trees.  It ends when nothing changes.
    """
    pairs = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.countDistinct("a")).first()
        if state == before or state[0] == state[2]:
            # Every node has one link; the trees are flat if no target has a link of its own.
            if state == before or pairs.join(shuffled(pairs.select(F.col("a").alias("b"))), "b", "left_semi").isEmpty():
                break
        before = state
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(shuffled(least), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(shuffled(least), "a")
        pairs = stored(small.select("a", F.col("m").alias("b")).union(small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct(), "edges")
    links = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return links.union(pairs.select("b", "b")).distinct()
