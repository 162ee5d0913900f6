"""Find licence names and notices in texts, also notices that were edited or cut.

All names and notices form one suffix automaton.  A text is read through it word by word: after
each word the automaton knows the longest stretch ending there that occurs in any notice.  Long
stretches that follow one another both in the text and in a notice are chained, and a chain that
covers most of a notice is a span of that licence.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .licence_texts import NAMES, NOTICES
from .storage import read_table

#: Words that a stretch needs, words that may lie between two stretches, and the share of a notice to be covered.
STRETCH_WORDS, GAP_WORDS, LEAST_SHARE = 5, 20, 0.5
#: ASCII letters in lower case, digits and all of other scripts as they are, anything else as a space.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
#: Texts handed on together.
TEXTS_TOGETHER = 2000

FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("names", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))),
    ("spans", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())]))),
    ("score", pa.float64()),
])


def split_words(text: str | None) -> list[bytes]:
    """Lower-case words of ASCII letters, digits and any other characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


@dataclass
class Chain:
    """Stretches in the order of a notice: words of it covered, its first and last place in the text, and the end in the notice."""

    covered: int
    start: int
    end: int
    at: int


class LicenceAutomaton:
    """The words of all names and notices, as a suffix automaton that tells where each stretch ends."""

    def __init__(self, names: Mapping[str, str] = NAMES, notices: Sequence[tuple[str, str]] = NOTICES):
        self.templates = [(label, split_words(text)) for text, label in names.items()]
        self.n_names = len(self.templates)
        self.templates += [(label, split_words(text)) for label, text in notices]
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in self.templates:
            state = 0
            for word in words:
                state = self._append(state, word)
        #: For each state, the templates and places where its words end, and the names that end with it.
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.next]
        self.names: list[list[int]] = [[] for _ in self.next]
        for t, (_, words) in enumerate(self.templates):
            state = 0
            for place, word in enumerate(words, 1):
                state = self.next[state][word]
                self.ends[state].append((t, place))
            if t < self.n_names:
                self.names[state].append(t)
        by_length = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(by_length):
            self.ends[self.link[state]] += self.ends[state]
        for state in by_length:
            self.names[state] += self.names[self.link[state]]

    def _state(self, following: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _exact(self, before: int, word: bytes) -> int:
        """The state after ``before`` and ``word``, split off if it also stands for longer stretches."""
        state = self.next[before][word]
        if self.length[state] == self.length[before] + 1:
            return state
        part = self._state(dict(self.next[state]), self.link[state], self.length[before] + 1)
        self.link[state] = part
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = part
            before = self.link[before]
        return part

    def _append(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._exact(last, word)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._exact(last, word)
        return new

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
        """Names as (template, start), and long stretches as (end, words, state), in the order of their ends."""
        named, stretches, state, size = [], [], 0, 0
        following, link, length, names = self.next, self.link, self.length, self.names
        for k, word in enumerate(words):
            step = following[state].get(word)
            if step is None:
                if not state:
                    continue
                if size >= STRETCH_WORDS:
                    stretches.append((k, size, state))
                while step is None and state:
                    state = link[state]
                    size = length[state]
                    step = following[state].get(word)
                if step is None:
                    continue
            state = step
            size += 1
            for t in names[state]:
                if (n := len(self.templates[t][1])) <= size:
                    named.append((t, k + 1 - n))
        if size >= STRETCH_WORDS:
            stretches.append((len(words), size, state))
        return named, stretches

    def chains(self, stretches: list[tuple[int, int, int]]) -> dict[int, list[Chain]]:
        """For each template, the best chain that ends with each stretch."""
        found: dict[int, list[Chain]] = {}
        for end, size, state in stretches:
            added = []
            for t, at in self.ends[state]:
                best = Chain(size, end - size, end, at)
                for chain in reversed(found.get(t, ())):
                    if chain.end < end - size - GAP_WORDS:
                        break
                    covered = chain.covered + min(size, at - chain.at)
                    if chain.at < at and covered > best.covered:
                        best = Chain(covered, chain.start, end, at)
                added.append((t, best))
            for t, chain in added:
                found.setdefault(t, []).append(chain)
        return found

    def find(self, text: str | None) -> dict:
        """Number of words, names, spans and score of a text."""
        words = split_words(text)
        named, stretches = self.scan(words)
        spans, score = [], 1.0 if named else 0.0
        for t, chains in self.chains(stretches).items():
            label, template = self.templates[t]
            score = max(score, max(c.covered for c in chains) / len(template))
            if t < self.n_names:
                continue
            taken: list[tuple[int, int]] = []
            for c in sorted(chains, key=lambda c: (-c.covered, c.end - c.start, c.start)):
                if c.covered < LEAST_SHARE * len(template):
                    break
                place = bisect_left(taken, (c.start, c.end))
                if (not place or taken[place - 1][1] <= c.start) and (place == len(taken) or c.end <= taken[place][0]):
                    taken.insert(place, (c.start, c.end))
                    spans.append({"label": label, "start": c.start, "end": c.end, "share": c.covered / len(template)})
        return {"n_words": len(words), "names": [{"label": self.templates[t][0], "start": start} for t, start in named],
                "spans": sorted(spans, key=lambda s: (s["start"], s["label"])), "score": score}


def licence_mentions(docs: DataFrame) -> DataFrame:
    """Licences in every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``n_words``, ``names`` (``label`` and first word of each licence name),
    ``spans`` (``label``, first word, word after the last and covered ``share`` of each notice)
    and ``score``, the largest share of a name or notice that the text covers in order.  Places
    are in words from 0.  A null or empty text has none, and score 0; repeated rows stay.
    """
    automaton = LicenceAutomaton()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_TOGETHER):
                part = batch.slice(start, TEXTS_TOGETHER)
                found = pa.array([automaton.find(text.as_py()) for text in part.column(1)], FOUND)
                yield pa.RecordBatch.from_arrays([part.column(0), *found.flatten()], names=["doc_id", *(f.name for f in FOUND)])

    schema = ("doc_id long, n_words long, names array<struct<label: string, start: long>>, "
              "spans array<struct<label: string, start: long, end: long, share: double>>, score double")
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(read, schema)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of all documents, and where licence names occur."""
    def labels(*columns: str):
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.col(c) for c in columns)))), ",")

    return licence_mentions(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"), F.array_min("names.start").alias("first_word"),
        F.array_max("names.start").alias("last_word"), labels("names.label").alias("base_labels"),
        labels("names.label", "spans.label").alias("labels"), "score")
