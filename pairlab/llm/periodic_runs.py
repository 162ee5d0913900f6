"""Find stretches of words that repeat periodically, and collapse them to one period.

A run is a stretch of words that stays the same when moved by its period, is at least two
periods and twelve words long, and can't be extended.  Moved by its period it overlaps itself
in at least six words, and in at least as many words as the period has.  So seeds of six words
find all runs with periods below twelve, seeds of twelve words those below 24, and so on.

Two places of a seed lie on a diagonal, the distance between them.  On each diagonal only the
first pair of a stretch is extended: if the words before two places are equal too, the stretch
has been covered from an earlier pair.  Such covered pairs are passed over in blocks, so a text
of one repeated word takes no more work for each word than prose.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SEED_WORDS = 6
LEAST_WORDS = 2 * SEED_WORDS
#: Characters of text whose words are searched together; a longer text is searched alone.
SEARCHED_TOGETHER = 4_000_000
PRIME = 2**31 - 1
BASES = (1_284_865_837, 742_938_285)
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


@lru_cache(2)
def powers(base: int, doublings: int) -> np.ndarray:
    """The first 2 ** ``doublings`` powers of ``base`` modulo the prime."""
    out = np.ones(1, dtype=np.uint64)
    for _ in range(doublings):
        out = np.concatenate((out, out * np.uint64(pow(base, len(out), PRIME)) % PRIME))
    return out


class Fingerprints:
    """Numbers that are equal for equal stretches of a row of words (62 bits, two moduli)."""

    def __init__(self, words: np.ndarray):
        self.parts = []
        for base in BASES:
            power = powers(base, len(words).bit_length())
            terms = (words.astype(np.uint64) + np.uint64(1)) * power[:len(words)] % PRIME
            self.parts.append((np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(terms))), power))
        self.words = len(words)

    def of(self, start: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        first, second = ((total[start + length] - total[start]) % PRIME * power[self.words - start] % PRIME for total, power in self.parts)
        return first << np.uint64(31) | second

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on, where ``a`` < ``b``."""
        low, high = np.zeros_like(a), self.words - b
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.of(a, middle) == self.of(b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def first_pairs(at: np.ndarray, seed: np.ndarray, before: np.ndarray, least: int, below: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of equal seeds from ``least`` to under ``below`` words apart, where different words come before.

    Rows are sorted by ``seed``, then by place ``at``.  Yields places and distances.
    """
    order = seed * (int(at.max()) + below + 1) + at
    near, far = np.searchsorted(order, order + least), np.searchsorted(order, order + below)
    starts = np.flatnonzero(np.concatenate(([True], (seed[1:] != seed[:-1]) | (before[1:] != before[:-1]))))
    block_end = np.repeat(np.append(starts[1:], len(at)), np.diff(np.append(starts, len(at))))
    rows = np.flatnonzero(near < far)
    while len(rows):
        begin, end = near[rows], np.minimum(block_end[near[rows]], far[rows])
        size = np.where(before[begin] != before[rows], end - begin, 0)
        a = np.repeat(rows, size)
        b = np.arange(len(a)) + np.repeat(begin - np.cumsum(size) + size, size)
        yield at[a], at[b] - at[a]
        near[rows] = end
        rows = rows[end < far[rows]]


def find_runs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs, by start, then period.

    ``words`` holds the numbers of the words of some texts, each text between two numbers that
    occur nowhere else; ``text`` is the number of the text of each place.
    """
    prints, size = Fingerprints(words), SEED_WORDS
    at, found = np.arange(1, len(words) - size), [np.zeros((3, 0), dtype=np.int64)]
    while len(at):
        seed = prints.of(at, size) + text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        order = np.argsort(seed, kind="stable")
        at, seed = at[order], seed[order]
        new = np.concatenate(([True], seed[1:] != seed[:-1], [True]))
        again = ~(new[1:] & new[:-1])
        at, seed = at[again], np.cumsum(new[:-1])[again]
        if not len(at):
            break
        for start, period in first_pairs(at, seed, words[at - 1], 1 if size == SEED_WORDS else size, 2 * size):
            length = prints.shared(start, start + period) + period
            long = length >= np.maximum(2 * period, LEAST_WORDS)
            found.append(np.stack((start[long], length[long], period[long])))
        # Only what repeats at this size can repeat at twice the size.
        at, size = np.sort(at), 2 * size
        at = at[at + size < len(words)]
    start, length, period = np.concatenate(found, axis=1)
    # A run is also found at multiples of its period, with the same start and length.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    smallest = np.concatenate(([True], (start[1:] != start[:-1]) | (length[1:] != length[:-1])))[:len(start)]
    start, length, period = start[smallest], length[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def search_texts(texts: list[str | None]) -> tuple[list[int], pa.Array, list[str]]:
    """Number of words, runs and collapsed text of each text."""
    split = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]  # bytes split at ASCII white space only
    sizes = [len(words) for words in split]
    number: dict[bytes, int] = {}
    numbers = np.fromiter((number.setdefault(w, len(number)) for words in split for w in words), dtype=np.int64, count=sum(sizes))
    first = np.cumsum([0, *sizes]) + np.arange(len(sizes) + 1)  # places of the marks around the texts
    words = np.zeros(int(first[-1]) + 1, dtype=np.int64)
    inside = np.ones(len(words), dtype=bool)
    inside[first] = False
    words[first], words[inside] = len(number) + np.arange(len(first)), numbers
    text = np.cumsum(~inside) - 1
    start, length, period = find_runs(words, text)

    steps = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(steps, start + period, 1)
    np.add.at(steps, start + length, -1)
    kept, owner = np.cumsum(steps) == 0, text[start]
    collapsed = [b" ".join(compress(w, kept[f + 1:f + 1 + len(w)].tolist()) if changed else w).decode("utf-8", "surrogatepass")
                 for w, f, changed in zip(split, first.tolist(), np.bincount(owner, minlength=len(split)).tolist(), strict=False)]
    runs = pa.StructArray.from_arrays([pa.array(c) for c in (start - first[owner] - 1, length, period)], fields=list(RUN))
    bounds = np.searchsorted(owner, np.arange(len(split) + 1))
    return sizes, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs), collapsed


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``n_words``, ``runs`` (``start`` in words from 0, ``length`` and smallest
    ``period``, by start, then period) and ``collapsed``, the words joined by single spaces
    without those that a run repeats after its first period.  Words end at ASCII white space.
    A null or empty text has no words and an empty ``collapsed``; repeated rows stay.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, start, chars = batch.column(0), batch.column(1).to_pylist(), 0, 0
            for end, text in enumerate(texts, 1):
                chars += len(text or "")
                if chars >= SEARCHED_TOGETHER or end == len(texts):
                    sizes, runs, collapsed = search_texts(texts[start:end])
                    yield pa.RecordBatch.from_arrays([ids.slice(start, end - start), pa.array(sizes, pa.int64()), runs, pa.array(collapsed, pa.string())],
                                                     names=["doc_id", "n_words", "runs", "collapsed"])
                    start, chars = end, 0

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(search, schema)
