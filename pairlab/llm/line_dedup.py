"""Find lines that repeat an earlier line, exactly or with at most two characters edited.

Lines of 40 characters or more may differ by two edits, those of 20 or more by one; two edits
in a shorter line would change what it says.  The shorter line of a pair decides.

If two lines are within two edits and one is cut into three segments, at least one segment
occurs unchanged in the other, moved by no more than the edits before it.  So every line is
indexed by its length and segments, and looks up the few substrings of its own that could equal
a segment of a line as long as itself or up to two characters shorter.  Lines that meet this
way and have much the same letters form loose groups, where a banded bit-parallel edit distance
decides for every pair.  Texts stay where they are until a line has a possible partner.
With one edit allowed, two segments and one character take the place of three and two.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components, edge_batch, in_part_pairs, local_forest, whole_groups
from .storage import KEPT, read_table, shuffled, stored, tidy

EDITS = 2
#: Edits allowed, and the lengths (from, below) of the shorter line that they hold for.
ALLOWED = ((1, 20, 40), (EDITS, 40, 2**31))
LEAST_CHARS = ALLOWED[0][1]
#: Characters hashed together, lines of a bucket and of a loose group compared in one piece.
HASHED_TOGETHER, BUCKET_LINES, GROUP_LINES = 2_000_000, 4000, 1000
BASE = 0x9E3779B97F4A7C15
LETTERS = 16
KEEP_LINES = 1_000_000


@lru_cache(1)
def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2 ** 64."""
    out = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        p = np.full(HASHED_TOGETHER, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return tuple(out)


KEPT.append(powers.cache_clear)


def edit_distance(a: str, b: str, most: int = EDITS) -> int:
    """Edits that turn ``a`` into ``b``, or ``most`` + 1 if there are more.

    Bits stand for the differences between neighbouring cells of one column, in a band around
    the diagonal; the distance is followed down the band's lower edge, then along the last row.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > most:
        return most + 1
    start = 0
    while start < len(b) and a[start] == b[start]:
        start += 1
    end = 0
    while end < len(b) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start:len(a) - end], b[start:len(b) - end]
    if not b:
        return len(a)
    places: dict[str, int] = {}
    for k, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << k
    width = 2 * most + 2
    full, edge = (1 << width) - 1, 1 << width - 1
    up, down, distance = full << width - most - 1 & full, 0, min(most, len(a))
    for k, c in enumerate(b):
        first = k + most + 1 - width
        equal = places.get(c, 0)
        equal = (equal >> first if first >= 0 else equal << -first) & full
        same = ((equal & up) + up ^ up | equal | down) & full
        right, left = down | full & ~(same | up), same & up
        if k + most < len(a):
            distance += not same & edge
        else:
            row = edge >> k + most + 1 - len(a)
            distance += bool(right & row) - bool(left & row)
        up, down = left | full & ~(same >> 1 | right), same >> 1 & right
        if distance > 2 * most + 1:
            return most + 1
    return min(distance, most + 1)


def allowed_edits(a: str, b: str) -> int:
    chars = min(len(a), len(b))
    return next((edits for edits, least, below in ALLOWED if least <= chars < below), 0)


def line_node(line: str) -> int:
    return xxhash.xxh3_64_intdigest(line.encode("utf-8", "surrogatepass")) - 2**63


def letter_counts(lines: list[str]) -> np.ndarray:
    """How often each of 16 classes of characters occurs, modulo 256; an edit changes two at most."""
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    owner = np.repeat(np.arange(len(lines)), [len(x) for x in lines])
    return np.bincount(owner * LETTERS + codes % LETTERS, minlength=len(lines) * LETTERS).astype(np.uint8).reshape(-1, LETTERS)


def may_match(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether pairs of letter counts are near enough for two edits."""
    away = a - b
    return np.minimum(away, -away).sum(axis=1) <= 2 * EDITS


def segment_keys(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes under which lines are indexed and looked up, with the position of the line."""
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    sizes = np.array([len(x) for x in lines])
    begin = np.cumsum(sizes) - sizes
    if len(codes) > HASHED_TOGETHER:  # a single line longer than that
        power, inverse = (np.multiply.accumulate(np.concatenate((p[:1], np.full(len(codes) - 1, p[1])))) for p in powers())
    else:
        power, inverse = powers()
    total = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum((codes + np.uint64(1)) * power[:len(codes)], dtype=np.uint64)))
    keys, owners = [], []
    for edits, least, below in ALLOWED:
        for shorter, i in product(range(edits + 1), repeat=2):
            length = sizes - shorter
            place = i * length // (edits + 1)
            size = (i + 1) * length // (edits + 1) - place
            for move in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                start = place + move
                fits = np.flatnonzero((length >= least) & (length < below) & (start >= 0) & (start + size <= sizes))
                at = begin[fits] + start[fits]
                part = (total[at + size[fits]] - total[at]) * inverse[at]
                part = (part ^ part >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9) + (length[fits] * 8 + i).astype(np.uint64)
                keys.append((part ^ part >> np.uint64(29)) * np.uint64(0x94D049BB133111EB))
                owners.append(fits)
    return np.concatenate(keys).view(np.int64), np.concatenate(owners)


def list_lines(docs: DataFrame) -> DataFrame:
    """Every line with a word: ``doc_id``, ``doc`` (the row), ``line``, ``node`` and ``letters``."""

    def listed(rows: list[tuple], lines: list[str]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64())
        columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays([*columns, pa.array([x.tobytes() for x in letter_counts(lines)], pa.binary())],
                                          names=["doc_id", "doc", "line", "node", "letters"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lines, chars = [], [], 0
            for doc_id, doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for k, line in enumerate((text or "").split("\n")):
                    if line.strip():
                        rows.append((doc_id, doc, k, line_node(line)))
                        lines.append(line)
                        chars += len(line)
                if chars >= HASHED_TOGETHER:
                    yield listed(rows, lines)
                    rows, lines, chars = [], [], 0
            if lines:
                yield listed(rows, lines)

    return docs.mapInArrow(tidy(read), "doc_id long, doc long, line int, node long, letters binary")


def shared_keys(docs: DataFrame) -> DataFrame:
    """Keys that two or more different lines have: ``key`` and ``node``."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()

        def keyed(lines: list[str], nodes: list[int]) -> pa.RecordBatch:
            keys, owner = segment_keys(lines)
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.array(nodes, dtype=np.int64)[owner])], names=["key", "node"])

        for batch in batches:
            lines, nodes, chars = [], [], 0
            for text in batch.column(2).to_pylist():
                for line in (text or "").split("\n"):
                    if len(line) >= LEAST_CHARS and line.strip() and (node := line_node(line)) not in seen:
                        if chars + len(line) > HASHED_TOGETHER and lines:
                            yield keyed(lines, nodes)
                            lines, nodes, chars = [], [], 0
                        seen.add(node)
                        lines.append(line)
                        nodes.append(node)
                        chars += len(line)
            if lines:
                yield keyed(lines, nodes)
            if len(seen) > KEEP_LINES:
                seen.clear()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["key"], 100_000):
            key, node = table["key"].to_numpy(), table["node"].to_numpy()
            order = np.lexsort((node, key))
            key, node = key[order], node[order]
            new = np.concatenate(([True], (key[1:] != key[:-1]) | (node[1:] != node[:-1])))
            key, node = key[new], node[new]
            same = np.concatenate(([False], key[1:] == key[:-1], [False]))
            met = same[1:] | same[:-1]
            yield pa.RecordBatch.from_arrays([pa.array(key[met]), pa.array(node[met])], names=["key", "node"])

    return docs.mapInArrow(tidy(emit, keeps=True), "key long, node long").repartition("key").sortWithinPartitions("key").mapInArrow(tidy(meet), "key long, node long")


def likely_partners(shared: DataFrame, letters: DataFrame) -> DataFrame:
    """Edges that join all lines that share a key and have much the same letters."""
    sizes = shared.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    rows = shared.join(shuffled(sizes), "key").join(shuffled(letters), "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["key", "pair"], 20_000):
            key, pair, part, node = (table[c].to_numpy() for c in ("key", "pair", "part", "node"))
            counts = np.frombuffer(b"".join(table["letters"].to_pylist()), dtype=np.uint8).reshape(-1, LETTERS)
            first = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (pair[1:] != pair[:-1]))))
            size = np.diff(np.append(first, len(node)))
            end = np.repeat(first + size, size)
            mixed = np.repeat(np.maximum.reduceat(part, first) != np.minimum.reduceat(part, first), size)
            a, found = np.arange(len(node)), [np.zeros((2, 0), dtype=np.int64)]
            for lag in range(1, int(size.max())):
                a = a[a + lag < end[a]]
                some = a[~mixed[a] | (part[a] != part[a + lag])]
                some = some[may_match(counts[some], counts[some + lag])]
                found.append(np.stack([node[some], node[some + lag]]))
            yield edge_batch(local_forest(*np.concatenate(found, axis=1).tolist()))

    return in_part_pairs(rows, "key", F.ceil(F.col("n") / BUCKET_LINES)).mapInArrow(tidy(compare), "a long, b long")


def verified_partners(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Lines near each other.  ``groups``: ``node``, ``component`` and the first ``doc_id``, ``doc``, ``line`` of each.

    Rows hold a ``node``, an ``earlier`` line near it or null, and a number of ``links``.  Over
    all rows of a node the numbers add up to the lines near it, its earliest one is among
    ``earlier``, and lines joined by any chain of links are joined by these.  So a family of
    near lines gives a few rows for each of them, not one for every pair.
    """
    wanted = groups.groupBy("doc").agg(F.collect_list(F.struct("line", "node", "component", "doc_id")).alias("wanted"))  # at most its lines
    lines = (docs.join(shuffled(wanted), "doc").withColumn("_lines", F.split("text", "\n")).select("doc", "_lines", F.explode("wanted").alias("w"))
             .select("w.node", "w.component", "w.doc_id", "doc", "w.line", F.get("_lines", F.col("w.line")).alias("text")))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["component", "pair"], 1):
            component, pair, part, node = (table[c].to_numpy() for c in ("component", "pair", "part", "node"))
            text = table["text"].to_pylist()
            places = [(doc_id is not None, doc_id, doc, line) for doc_id, doc, line in
                      zip(*(table[c].to_pylist() for c in ("doc_id", "doc", "line")), strict=True)]
            counts = letter_counts(text)
            first = np.flatnonzero(np.concatenate(([True], (component[1:] != component[:-1]) | (pair[1:] != pair[:-1])))).tolist()
            found: list[tuple[int, int | None, int]] = []
            for start, end in zip(first, [*first[1:], len(node)], strict=True):
                order = np.array(sorted(range(start, end), key=places.__getitem__))
                letters, parts = counts[order], part[order]
                mixed = parts.min() != parts.max()
                group, links, earliest = list(range(len(order))), [0] * len(order), [None] * len(order)

                def root(k: int, group: list[int] = group) -> int:
                    while group[k] != k:
                        group[k] = k = group[group[k]]
                    return k

                for a in range(len(order) - 1):
                    x = text[order[a]]
                    near = np.flatnonzero(may_match(letters[a], letters[a + 1:]) & (not mixed or parts[a + 1:] != parts[a])) + a + 1
                    for b in near.tolist():
                        y = text[order[b]]
                        most = allowed_edits(x, y)
                        if edit_distance(x, y, most) > most:
                            continue
                        links[a] += 1
                        links[b] += 1
                        if earliest[b] is None:
                            earliest[b] = int(node[order[a]])
                        elif root(a) != root(b):
                            found.append((int(node[order[b]]), int(node[order[a]]), 0))
                        group[root(b)] = root(a)
                found += [(int(node[order[k]]), earliest[k], n) for k, n in enumerate(links) if n]
            columns = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["node", "earlier", "links"])

    return (in_part_pairs(lines.join(shuffled(sizes), "component"), "component", F.ceil(F.col("n") / GROUP_LINES))
            .mapInArrow(tidy(verify), "node long, earlier long, links long"))


def near_lines(partners: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each line with others near it: ``node``, ``n_links`` (how many) and ``goes``.

    A line stays if no earlier line is near it, and goes if the earliest near it stays for that
    reason.  A line that only others lead to stays too.
    """
    before = nodes.select(F.col("node").alias("earlier"), F.col("first").alias("_place"))
    earliest = F.min(F.when(F.col("earlier").isNotNull(), F.struct("_place", "earlier")))
    lines = partners.join(shuffled(before), "earlier", "left").groupBy("node").agg(F.sum("links").alias("n_links"), earliest.alias("_e"))
    lines = stored(lines.select("node", "n_links", F.col("_e.earlier").alias("earlier")), "near-lines")
    first = lines.where("earlier IS NULL").select(F.col("node").alias("earlier"), F.lit(True).alias("_stays"))
    return lines.join(shuffled(first), "earlier", "left").select("node", "n_links", F.col("_stays").isNotNull().alias("goes"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines of ``docs`` (``doc_id``, ``text``; others are ignored) that repeat an earlier one.

    Returns ``doc_id``, ``doc`` (a hash that tells rows with the same id apart), ``line`` (from 0),
    ``of_doc_id``, ``of_line`` (the first line of its class, by document id and place);
    ``exact``, whether the two are equal; ``n_links``, how many different lines are near this one;
    and ``goes``, whether it is equal or near to a line that stays.  A class may hold lines that
    only a chain of others joins; those stay.  Lines without a word are ignored, so a null or empty
    text has none.  Rows equal in id and text count as one document.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("doc"), F.col("text").cast("string"))
    lines = stored(list_lines(rows), "lines")
    place = F.struct("doc_id", "doc", "line")
    nodes = stored(lines.groupBy("node").agg(F.min(place).alias("first"), F.first("letters").alias("letters")), "line-nodes")
    loose = connected_components(likely_partners(stored(shared_keys(rows), "shared-keys"), nodes.select("node", "letters")))
    groups = loose.join(shuffled(nodes), "node").select("node", "component", "first.doc_id", "first.doc", "first.line")
    partners = stored(verified_partners(rows.select("doc", "text"), groups), "line-partners")
    classes = connected_components(partners.where("earlier IS NOT NULL").select(F.col("node").alias("a"), F.col("earlier").alias("b")))
    starts = classes.join(shuffled(nodes.select("node", "first")), "node").groupBy("component").agg(F.min("first").alias("start"))
    near = classes.join(shuffled(starts), "component").join(shuffled(near_lines(partners, nodes)), "node").select("node", "start", "n_links", "goes")
    known = nodes.join(shuffled(near), "node", "left").select("node", "first", F.coalesce("start", "first").alias("start"),
                                                    F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("goes", F.lit(False)).alias("_goes"))
    found = lines.join(shuffled(known), "node").where(~place.eqNullSafe(F.col("start")))
    return found.select("doc_id", "doc", "line", F.col("start.doc_id").alias("of_doc_id"), F.col("start.line").alias("of_line"),
                        F.col("first").eqNullSafe(F.col("start")).alias("exact"), "n_links",
                        (F.col("_goes") | ~place.eqNullSafe(F.col("first"))).alias("goes"))


def document_line_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated lines of all documents."""
    return repeated_lines(read_table(spark, tables_dir, "documents")).drop("doc")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines equal or near to one that stays; ``n_chars`` follows if it exists.

    A document of which no line is left goes; one that had no words to begin with stays.
    """
    gone = repeated_lines(docs).where("goes").groupBy("doc").agg(F.collect_set("line").alias("_gone"))  # at most the document's lines
    joined = docs.withColumn("_doc", F.xxhash64("doc_id", "text")).join(shuffled(gone.withColumnRenamed("doc", "_doc")), "_doc", "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_gone", i)), "\n")
    left = joined.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept))
    left = left.where(F.col("_gone").isNull() | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast("long"))
    return left.select(docs.columns)
