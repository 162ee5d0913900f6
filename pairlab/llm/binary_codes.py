"""Exact nearest neighbours of binary codes by multi-index hashing.

A 64-bit code is cut into four segments of 16 bits, each with its own index.  A query first
opens the buckets that equal its segments, then those one bit away, then two, and so on.  If
the first s + 1 segments have been searched up to radius r and the others up to r - 1, no code
within distance 4 * r + s can have been missed, so a query stops as soon as its k-th verified
distance is within that bound.  The index is built in blocks and the queries meet every block.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import read_table, stored

SEGMENTS, SEGMENT_BITS = 4, 16
NEIGHBOURS = 10
#: Codes in one block of the index, queries that meet it in one task, and queries searched at once.
BLOCK_CODES, TASK_QUERIES, TOGETHER = 32_768, 131_072, 128


def sign_code(vector: str) -> Column:
    """One bit for each entry of a vector of up to 64: set if it is above zero.  Null stays null."""
    return F.aggregate(vector, F.lit(0).cast("long"), lambda code, x: F.shiftleft(code, 1).bitwiseOR((F.coalesce(x, F.lit(0)) > 0).cast("long")))


@lru_cache(None)
def masks(radius: int) -> np.ndarray:
    """Every way to change ``radius`` bits of a segment."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)], dtype=np.int64)


class SegmentIndex:
    """Codes sorted by each of their segments."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray):
        self.codes, self.ids, self.order, self.first = codes, ids, [], []
        for s in range(SEGMENTS):
            values = self.segment(codes, s)
            self.order.append(np.argsort(values, kind="stable"))
            self.first.append(np.searchsorted(values[self.order[s]], np.arange((1 << SEGMENT_BITS) + 1)))

    @staticmethod
    def segment(codes: np.ndarray, s: int) -> np.ndarray:
        return (codes >> np.uint64(s * SEGMENT_BITS) & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.int64)

    def opened(self, queries: np.ndarray, s: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and code, by position, whose segments differ in exactly ``radius`` bits."""
        buckets = self.segment(queries, s)[:, None] ^ masks(radius)
        start, size = self.first[s][buckets], self.first[s][buckets + 1] - self.first[s][buckets]
        query = np.repeat(np.arange(len(queries)), size.sum(axis=1))
        start, size = start.ravel(), size.ravel()
        place = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
        return query, self.order[s][place]

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k nearest entries of each query, ties by id: query position, id and distance."""
        active = np.arange(len(queries))
        best = [np.zeros(0, dtype=np.int64)] * 3
        done = []
        for radius in range(SEGMENT_BITS + 1):
            for s in range(SEGMENTS):
                query, row = self.opened(queries[active], s, radius)
                query = active[query]
                # A code found before has an earlier segment this near, or a later one nearer.
                away = queries[query] ^ self.codes[row]
                new = np.ones(len(row), dtype=bool)
                for other in range(SEGMENTS):
                    if other != s:
                        new &= np.bitwise_count(self.segment(away, other)) > (radius if other < s else radius - 1)
                query, row, away = query[new], row[new], np.bitwise_count(away[new]).astype(np.int64)
                found = [np.concatenate(x) for x in zip(best, (query, away, self.ids[row]), strict=True)]
                order = np.lexsort(found[::-1])
                found = [x[order] for x in found]
                rank = np.arange(len(order)) - np.searchsorted(found[0], found[0])
                best = [x[rank < k] for x in found]
                proven = best[0][(rank[rank < k] == k - 1) & (best[1] <= SEGMENTS * radius + s)]
                if len(proven):
                    out = np.isin(best[0], proven)
                    done.append([x[out] for x in best])
                    best = [x[~out] for x in best]
                    active = np.setdiff1d(active, proven)
                if not len(active):
                    break
            if not len(active):
                break
        query, distance, ids = (np.concatenate(x) for x in zip(*done, best, strict=True))
        return query, ids, distance


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows of ``codes`` nearest to each row of ``queries``, by Hamming distance.

    Both have ``id`` and ``code`` (64 bits as a long).  A row is not its own neighbour, and ties
    go to the smaller id.  Returns ``id``, ``rank`` (from 1), ``neighbour`` and ``distance``;
    fewer than ``k`` rows if there are no more.  Rows without an id or a code are left out, and
    repeated rows count once.  However many rows share a code, the k + 1 smallest ids among them
    are all a search can need.
    """
    known = codes.select("id", "code").dropna().distinct()
    by_code = Window.partitionBy("code").orderBy("id")
    entries = stored(known.withColumn("_n", F.row_number().over(by_code)).where(F.col("_n") <= k + 1).drop("_n"), "codes")
    asked = stored(queries.select("id", "code").dropna().distinct(), "queries")
    distinct = asked.select("code").distinct()
    blocks = -(-max(1, entries.count()) // BLOCK_CODES)
    tasks = -(-max(1, distinct.count()) // TASK_QUERIES)

    def copies(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search(entries: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(entries) or not len(queries):
            return pa.table({"code": pa.array([], pa.int64()), "distance": pa.array([], pa.int64()), "neighbour": pa.array([], pa.int64())})
        index = SegmentIndex(entries["code"].to_numpy().view(np.uint64), entries["id"].to_numpy())
        asked = queries["code"].to_numpy()
        found = []
        for at in range(0, len(asked), TOGETHER):
            some = asked[at:at + TOGETHER]
            query, ids, distance = index.nearest(some.view(np.uint64), k + 1)
            found.append((some[query], distance, ids))
        return pa.table(dict(zip(("code", "distance", "neighbour"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    indexed = entries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("task", copies(tasks))
    probing = distinct.withColumn("task", F.pmod(F.xxhash64("code"), F.lit(tasks)).cast("int")).withColumn("block", copies(blocks))
    found = (indexed.groupBy("block", "task").cogroup(probing.groupBy("block", "task"))
             .applyInArrow(search, "code long, distance long, neighbour long"))
    nearest = Window.partitionBy("code").orderBy("distance", "neighbour")
    top = (found.withColumn("_n", F.row_number().over(nearest)).where(F.col("_n") <= k + 1)
           .groupBy("code").agg(F.sort_array(F.collect_list(F.struct("distance", "neighbour"))).alias("top")))
    others = F.slice(F.filter("top", lambda x: x["neighbour"] != F.col("id")), 1, k)
    return (asked.join(top, "code").select("id", F.posexplode(others).alias("rank", "found"))
            .select("id", (F.col("rank") + 1).alias("rank"), "found.neighbour", "found.distance"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings, by sign codes, of each whose id is divisible by 20."""
    codes = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), sign_code("embedding").alias("code"))
    return nearest_codes(codes, codes.where(F.col("id") % 20 == 0)).withColumnRenamed("id", "vec_id")
