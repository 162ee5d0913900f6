"""Near-duplicate documents by the Jaccard similarity of their five-word shingles.

Texts with the same set of shingles are one node.  Every node gets a MinHash signature of one
byte per hash, cut into bands of five; nodes that agree in a whole band are candidates.  Their
signatures are compared a few bytes at a time, and a pair is dropped as soon as the probability
that it reaches the threshold, given the matches so far, is below a tolerance.  What is left
groups the nodes loosely; inside each loose group the shingles themselves are compared, so every
link that is reported is exact.

Large buckets and groups are cut into parts, and each pair of parts is compared on its own.
Pairs never become rows: a task returns each node's number of links and one path to the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components, edge_batch, in_part_pairs, local_forest, whole_groups
from .storage import read_table, shuffled, stored, tidy

WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 26, 5
HASHES = BANDS * ROWS
SEED = 99
#: A pair is dropped when it reaches the threshold with less than this probability.
TOLERANCE = 1e-6
#: Nodes of a bucket, and nodes and shingles of a loose group, that are compared in one piece.
BUCKET_NODES, GROUP_NODES, GROUP_SHINGLES = 4000, 2000, 4_000_000
KEEP_WORDS = 1_000_000


class Shingler:
    """The set of hashed shingles of a text."""

    def __init__(self) -> None:
        self.hashes: dict[str, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        if not words:
            return np.zeros(0, dtype=np.uint64)
        if len(self.hashes) > KEEP_WORDS:
            self.hashes.clear()
        hashes = self.hashes
        for w in set(words).difference(hashes):
            hashes[w] = xxhash.xxh3_64_intdigest(w.encode("utf-8", "surrogatepass"))
        h = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
        size = min(WORDS, len(words))
        mixed = h[:len(h) - size + 1].copy()
        for k in range(1, size):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + h[k:len(h) - size + 1 + k]
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        return np.unique(mixed ^ mixed >> np.uint64(32))


@lru_cache(1)
def multipliers() -> np.ndarray:
    return np.random.default_rng(SEED).integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> bytes:
    """One byte of the smallest hash of the set, for each hash function."""
    least = np.full(HASHES, 2**64 - 1, dtype=np.uint64)
    for k in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[k:k + 4096, None] * multipliers()).min(axis=0))
    return (least >> np.uint64(24)).astype(np.uint8).tobytes()


@lru_cache(None)
def least_matches(compared: int) -> int:
    """Fewest matches among ``compared`` hashes that leave a pair in the running.

    With every similarity equally likely beforehand, the probability that a pair with m matches
    of n is above t equals that of at most m hits in n + 1 draws at t.
    """
    t = THRESHOLD + (1 - THRESHOLD) / 256  # one byte also matches by chance
    below = 0.0
    for m in range(compared + 1):
        below += comb(compared + 1, m) * t**m * (1 - t)**(compared + 1 - m)
        if below >= TOLERANCE:
            return m
    return compared


def surviving(a: np.ndarray, b: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    """Positions of the pairs that are still likely after all their hashes."""
    left, matches = np.arange(len(a)), np.zeros(len(a), dtype=np.int64)
    for k in range(0, HASHES, BANDS):
        part = signatures[:, k:k + BANDS]
        matches = matches + (part[a[left]] == part[b[left]]).sum(axis=1)
        likely = matches >= least_matches(k + BANDS)
        left, matches = left[likely], matches[likely]
    return left


def told_apart(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``doc``, a hash of both that tells rows with the same id apart."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("doc_id", "text").alias("doc"))


def sign_texts(rows: DataFrame) -> DataFrame:
    """``doc_id``, ``doc``, ``node`` (a hash of the shingle set, null without words), ``size`` and ``signature``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            nodes, sizes, signatures = [], [], []
            for text in batch.column(1).to_pylist():
                shingles = shingler(text)
                nodes.append(node_of(shingles) if len(shingles) else None)
                sizes.append(len(shingles))
                signatures.append(signature(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary())],
                                             names=["doc_id", "doc", "node", "size", "signature"])

    return rows.mapInArrow(tidy(sign), "doc_id long, doc long, node long, size long, signature binary")


def node_of(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63


def likely_links(nodes: DataFrame) -> DataFrame:
    """Edges that join every pair of nodes whose signatures stay likely (``a``, ``b``)."""
    band = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.substring("signature", i * ROWS + 1, F.lit(ROWS)))).alias("band", "bytes")
    buckets = nodes.select("node", band).select("node", "band", F.xxhash64("band", "bytes").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = buckets.join(shuffled(shared), "bucket").join(shuffled(nodes.select("node", "signature")), "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket", "pair"], 20_000):
            node, bucket, pair, part, band = (table[c].to_numpy() for c in ("node", "bucket", "pair", "part", "band"))
            signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), dtype=np.uint8).reshape(-1, HASHES)
            first = np.flatnonzero(np.concatenate(([True], (bucket[1:] != bucket[:-1]) | (pair[1:] != pair[:-1]))))
            size = np.diff(np.append(first, len(node)))
            end = np.repeat(first + size, size)
            mixed = np.repeat(np.maximum.reduceat(part, first) != np.minimum.reduceat(part, first), size)
            a, kept = np.arange(len(node)), []
            for lag in range(1, int(size.max())):
                a = a[a + lag < end[a]]
                b = a + lag
                # Pairs inside one part are compared where that part meets itself.
                some = np.flatnonzero(~mixed[a] | (part[a] != part[b]))
                left = some[surviving(a[some], b[some], signatures)]
                kept.append(np.stack([a[left], b[left]]))
            if kept:
                a, b = np.concatenate(kept, axis=1)
                yield edge_batch(local_forest(node[a].tolist(), node[b].tolist()))

    parts = F.ceil(F.col("n") / BUCKET_NODES)
    return in_part_pairs(rows, "bucket", parts).mapInArrow(tidy(compare), "a long, b long")


def linked(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets, by position, whose Jaccard similarity reaches the threshold."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) <= 8:
        plain = [set(s.tolist()) for s in sets]
        found = [(i, j) for i in range(len(sets)) for j in range(i) if similar(len(plain[i] & plain[j]), sizes[i], sizes[j])]
        return tuple(np.array(found, dtype=np.int64).reshape(-1, 2).T)
    everything = np.concatenate(sets)
    _, place, times = np.unique(everything, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = times[place] > 1
    owner, place = owner[shared], np.unique(place[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    for k in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
        here = slice(*np.searchsorted(place, [k, k + 4096]))
        held = np.zeros((len(sets), 4096), dtype=np.float32)
        held[owner[here], place[here] - k] = 1
        common += held @ held.T
    return np.nonzero(np.tril(similar(common.astype(np.int64), sizes[:, None], sizes[None, :]), -1))


def similar(common, a, b):
    """Whether two sets of ``a`` and ``b`` members with ``common`` in both reach 0.8, in whole numbers."""
    return 10 * common >= round(10 * THRESHOLD) * (a + b - common)


def verified_links(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Exact links inside loose groups.

    ``groups`` has ``node``, ``component``, ``doc`` (a document with that node), ``copies`` and
    ``size``.  Returns rows ``a``, ``b`` with ``links`` documents that ``a`` gained, and ``b`` a node
    it is linked to, directly or through others.
    """
    totals = groups.groupBy("component").agg(F.count(F.lit(1)).alias("_nodes"), F.sum("size").alias("_shingles"))
    parts = F.ceil(F.greatest(F.col("_nodes") / GROUP_NODES, F.col("_shingles") / GROUP_SHINGLES))
    rows = rows.select("doc", "text").join(shuffled(groups), "doc").drop("doc").join(shuffled(totals), "component")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for table in whole_groups(batches, ["component", "pair"], 1):
            component, pair, node, copies, part = (table[c].to_numpy() for c in ("component", "pair", "node", "copies", "part"))
            first = np.flatnonzero(np.concatenate(([True], (component[1:] != component[:-1]) | (pair[1:] != pair[:-1])))).tolist()
            edges, gained = [], {}
            for start, end in zip(first, [*first[1:], len(node)], strict=True):
                sets, at, seen = [], [], set()
                for k in range(start, end):
                    shingles = shingler(table["text"][k].as_py())
                    # A row may occur several times; it counts once.
                    if len(shingles) and node_of(shingles) == node[k] and node[k] not in seen:
                        seen.add(int(node[k]))
                        sets.append(shingles)
                        at.append(k)
                if len(at) < 2:
                    continue
                at = np.array(at)
                i, j = (at[x] for x in linked(sets))
                if part[at].min() != part[at].max():
                    apart = part[i] != part[j]
                    i, j = i[apart], j[apart]
                for x, y in ((i, j), (j, i)):
                    total = np.bincount(x - start, weights=copies[y], minlength=1).astype(np.int64)
                    for k in np.flatnonzero(total).tolist():
                        gained[int(node[start + k])] = gained.get(int(node[start + k]), 0) + int(total[k])
                edges += local_forest(node[i].tolist(), node[j].tolist())
            root = dict(local_forest(*zip(*edges, strict=True))) if edges else {}
            rows = [(n, root.get(n, n), c) for n, c in gained.items()]
            a, b, links = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (a, b, links)], names=["a", "b", "links"])

    return in_part_pairs(rows, "component", parts).mapInArrow(tidy(verify), "a long, b long, links long")


def duplicate_classes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every row of ``docs`` with its node, and for each node ``n_links`` and ``first``, the first row of its class.

    Rows without an id come after those with one.
    """
    rows = told_apart(docs)
    signed = stored(sign_texts(rows), "signatures")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "doc")).alias("first")
    nodes = stored(signed.where("node is not null").groupBy("node").agg(
        first, F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"), F.first("signature").alias("signature")), "nodes")
    loose = connected_components(likely_links(nodes))
    links = stored(verified_links(rows, loose.join(shuffled(nodes.select("node", "first.doc", "copies", "size")), "node")), "links")
    classes = connected_components(links.select("a", "b")).join(shuffled(nodes.select("node", "first")), "node")
    least = classes.groupBy("component").agg(F.min("first").alias("least"))
    known = (links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
             .join(shuffled(classes.select("node", "component")), "node").join(shuffled(least), "component").select("node", "links", "least"))
    found = nodes.select("node", "first", "copies").join(shuffled(known), "node", "left").select(
        "node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("least", "first").alias("first"))
    return signed.select("doc_id", "doc", "node"), stored(found, "classes")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Class and number of links of every row of ``docs`` (``doc_id``, ``text``; others are ignored).

    Returns ``doc_id``, ``class_id`` (the smallest ``doc_id`` among all texts that links connect)
    and ``n_links`` (other documents whose shingles are at least 0.8 similar, copies included).
    A text of fewer than five words is one shingle; one without words, or null, has no links and
    is a class by itself.  Repeated rows are copies of each other.
    """
    signed, classes = duplicate_classes(docs)
    return signed.join(shuffled(classes), "node", "left").select(
        "doc_id", F.coalesce("first.doc_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate class, the first by id.

    Of rows equal in id and text one stays, also of those without words.
    """
    signed, classes = duplicate_classes(docs)
    kept = (signed.join(shuffled(classes), "node", "left").where(F.col("doc") == F.coalesce("first.doc", "doc"))
            .groupBy(F.col("doc").alias("_doc")).agg(F.count(F.lit(1)).alias("_rows")))
    rows = docs.withColumn("_doc", F.xxhash64("doc_id", "text")).join(shuffled(kept), "_doc")
    return rows.where("_rows = 1").union(rows.where("_rows > 1").dropDuplicates(["_doc"])).select(docs.columns)
