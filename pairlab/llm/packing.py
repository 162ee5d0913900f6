"""Pack tokenised documents into as few fixed-length training sequences as possible.

Pieces of equal length are interchangeable, so the packing is planned on the number of
pieces of each length, a table no longer than a sequence whatever the corpus size.  The plan
first applies the dominance reduction of Martello and Toth: it takes the longest piece, and
where one small set of companions provably dominates every other set that fits beside it,
that sequence is fixed for good.  What is left is packed best-fit, longest pieces first.
Spark then numbers the pieces of each length and looks every one up in the plan.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import give_back_memory, read_table, stored, tidy
from .tokens import vocabulary_path, worker_encoder

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0

#: Pieces of one length are numbered in groups of about this many.
NUMBERED_TOGETHER = 100_000


class _Lengths:
    """Number of unplaced pieces of each length, with the searches the reduction needs."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts

    def beside(self, j: int) -> np.ndarray:
        """Counts without one piece of length ``j``."""
        rest = self.counts.copy()
        rest[j] -= 1
        return rest

    @staticmethod
    def lightest(rest: np.ndarray, n: int, above: int = 0) -> int | None:
        """Total of the ``n`` shortest pieces longer than ``above``, or None if there are fewer."""
        total = 0
        for length in np.flatnonzero(rest[above + 1:])[:n] + above + 1:
            take = min(n, int(rest[length]))
            total, n = total + take * int(length), n - take
            if not n:
                return total
        return None

    @staticmethod
    def longest(rest: np.ndarray, room: int) -> int:
        """Length of the longest piece that fits ``room``; 0 if none does."""
        fits = np.flatnonzero(rest[:room + 1]) if room > 0 else []
        return int(fits[-1]) if len(fits) else 0


def best_pair(rest: np.ndarray, room: int) -> int:
    """Largest total of two pieces that fit ``room`` together; 0 if no two do."""
    there = np.flatnonzero(rest[:room])
    best = 0
    if len(there):
        upto = np.zeros(room + 1, dtype=np.int64)
        upto[there] = there
        upto = np.maximum.accumulate(upto)
        partner = upto[room - there]
        alone = (partner == there) & (rest[there] < 2)
        partner[alone] = upto[there[alone] - 1]
        sums = (there + partner)[partner > 0]
        best = int(sums.max()) if len(sums) else 0
    return best


def dominant_set(counts: np.ndarray, j: int, capacity: int) -> list[int] | None:
    """Lengths that some best packing puts in one sequence with a piece of length ``j``.

    One set dominates another if its pieces can each take the place of one or more pieces of
    the other.  None means that no set of at most two companions provably dominates.
    """
    lengths = _Lengths(counts)
    rest, room = lengths.beside(j), capacity - j
    first = lengths.longest(rest, room)
    if not first:
        return [j]
    two, three = lengths.lightest(rest, 2), lengths.lightest(rest, 3)
    if first == room or two is None or two > room:
        return [j, first]
    if three is None or three > room:
        if first >= best_pair(rest, room):
            return [j, first]
        rest[first] -= 1
        second = lengths.longest(rest, room - first)
        rest[first] += 1
        heavier = lengths.lightest(rest, 2, above=second)
        if second and (heavier is None or heavier > room):
            return [j, first, second]
    return None


class Plan:
    """Groups of equally filled sequences; each group lists which pieces it takes."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.taken: dict[int, int] = defaultdict(int)
        self.full: list[tuple[int, list]] = []
        self.open: dict[int, list[tuple[int, list]]] = defaultdict(list)
        self.rooms: list[int] = []

    def take(self, length: int, sequences: int, each: int) -> tuple[int, int, int]:
        first = self.taken[length]
        self.taken[length] += sequences * each
        return length, first, each

    def fix(self, lengths: list[int], sequences: int) -> None:
        self.full.append((sequences, [self.take(n, sequences, lengths.count(n)) for n in dict.fromkeys(lengths)]))

    def _open(self, room: int, group: tuple[int, list]) -> None:
        if not self.open[room]:
            bisect.insort(self.rooms, room)
        self.open[room].append(group)

    def best_fit(self, length: int, pieces: int) -> None:
        """Place pieces one after another, each where it leaves the least room."""
        while pieces:
            at = bisect.bisect_left(self.rooms, length)
            if at < len(self.rooms):
                room = self.rooms[at]
                size, placed = self.open[room].pop()
                if not self.open[room]:
                    self.rooms.pop(at)
            else:
                room, placed = self.capacity, []
                size = -(-pieces // (room // length))
            each = room // length
            used = min(size, pieces // each)
            parts = [(used, each), (1, pieces - used * each)] if used < size and pieces > used * each else [(used, each)]
            done = 0
            for n, k in parts:
                if n:
                    here = [(a, first + done * b, b) for a, first, b in placed]
                    self._open(room - k * length, (n, [*here, self.take(length, n, k)]))
                    pieces -= n * k
                    done += n
            if done < size:
                self._open(room, (size - done, [(a, first + done * b, b) for a, first, b in placed]))

    def table(self) -> dict[str, np.ndarray]:
        """One row for each run of pieces: which they are and where they go, by length and number."""
        rows, sequence = [], 0
        for size, placed in [*self.full, *(g for groups in self.open.values() for g in groups)]:
            offset = 0
            for length, first, each in placed:
                rows.append((length, first, each, sequence, offset))
                offset += length * each
            sequence += size
        rows.sort()
        names = ("length", "first", "each", "sequence", "offset")
        return dict(zip(names, np.array(rows, dtype=np.int64).reshape(-1, 5).T, strict=True))


def plan_sequences(pieces_by_length: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> Plan:
    """Plan sequences of ``capacity`` tokens for the given number of pieces of each length."""
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in pieces_by_length.items():
        counts[length] = n
    plan = Plan(capacity)
    for j in range(capacity, 0, -1):
        while counts[j] and (best := dominant_set(counts, j, capacity)):
            # Taking pieces away keeps the set dominant as long as its own lengths last.
            times = min(int(counts[n]) // best.count(n) for n in best)
            plan.fix(best, times)
            for n in best:
                counts[n] -= times
    for length in np.flatnonzero(counts)[::-1].tolist():
        plan.best_fit(length, int(counts[length]))
    return plan


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's ids with the separator after them, cut every ``capacity`` ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not worker_encoder.cache_info().currsize:  # the worker's first such task: earlier stages' memory goes
            give_back_memory(kept=True)
        encoder, end = worker_encoder(vocabulary), np.array([SEPARATOR_ID], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            ids_of = encoder.encode(batch.column(1).to_pylist())
            for doc_id, ids in zip(batch.column(0).to_pylist(), ids_of, strict=True):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at:at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(piece) // 4, zlib.crc32(piece)))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(tidy(cut, keeps=True), PIECES)


def number_within_length(pieces: DataFrame) -> DataFrame:
    """Add ``number``: 0, 1, 2 ... among the pieces of the same length.

    A length that very many pieces share is numbered in hashed groups, shifted by the sizes of
    the groups before them, so that no task gets all of it.
    """
    groups = max(128, pieces.count() // NUMBERED_TOGETHER)
    keyed = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    inside = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32")
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = keyed.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    shifts = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    return (keyed.withColumn("_row", F.row_number().over(inside)).join(shifts, ["length", "_group"])
            .select(*pieces.columns, (F.col("_row") - 1 + F.col("_shift")).cast("long").alias("number")))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every document of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns one row per piece: ``doc_id``, ``piece`` (0, 1 ...), ``start`` (the document's ids
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in that sequence.  A
    null or empty text is one piece that holds only the separator.  Repeated rows are packed
    as often as they occur, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = stored(cut_pieces(docs, vocabulary, capacity), "pieces")
    # One row per length: at most ``capacity`` rows reach the driver.
    by_length = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    plan = spark.sparkContext.broadcast(plan_sequences(by_length, capacity).table())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = plan.value
        widest = int(max(p["first"].max(), 0)) + 1 if len(p["first"]) else 1
        starts = p["length"] * widest + p["first"]
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            row = np.searchsorted(starts, length * widest + np.minimum(number, widest - 1), side="right") - 1
            sequence, place_in = np.divmod(number - p["first"][row], p["each"][row])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(p["sequence"][row] + sequence), pa.array(p["offset"][row] + place_in * length)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return number_within_length(pieces).mapInArrow(tidy(place), PIECES + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), vocabulary_path())
