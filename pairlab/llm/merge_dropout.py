"""Encode and decode text with a SentencePiece BPE model, leaving out merges at random but repeatably.

Encoding starts from single characters and an agenda of neighbouring pairs that form a piece,
best piece first.  When a pair's turn comes, a hash of the seed, the document's id, the word's
place in it, the piece and its place in the word decides whether the merge is skipped.  A text so
gets other pieces than usual, but pieces that spell exactly the same text.  With a rate of 0 the
ids equal those of the library.

No piece continues across the start of a word or of a line, so words are encoded one by one.  The
ids of a word without skipped merges are remembered, with the merges that lead to them; where none
of these is skipped, they hold.  All other occurrences are encoded on their own.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import read_table

MODEL = "piece_bpe_32k.model"
RATE = 0.1
SEED = 17

#: Words and ids (or merges) kept in memory before they are forgotten, and the characters encoded together.
KEEP_WORDS, KEEP_IDS, BATCH_CHARS = 500_000, 10_000_000, 2_000_000

#: The longest word encoded together with others, and their number.
SHORT, TOGETHER = 64, 5_000

SPACE = "▁"
WORD = re.compile(r" *[^ \n]+| +|\n+")

#: Low bits of an agenda number, which hold a place in a word; and the number of no pair.
PLACE_BITS = 32
PLACES = (1 << PLACE_BITS) - 1
NO_PAIR = (1 << 63) - 1


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def mixed(number, key):
    """64-bit hash of an integer, or of an array of unsigned 64-bit integers."""
    x = (number ^ key) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF
    return (x ^ x >> 32) * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF


def keyed_hash(number, key):
    """The upper, better half of ``mixed``."""
    return mixed(number, key) >> 32


class DropoutEncoder:
    """Texts to piece ids and back.

    Pieces are known by their rank, the best score first.  A pair's number on the agenda is the
    rank of the piece it forms, then its place in the word, so the least number is next.
    """

    def __init__(self, path: str, rate: float = RATE, seed: int = SEED):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids, scores, self.bytes = {}, {}, {}
        self.spelled: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.spelled.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.spelled.append(b"")
            else:
                ids[piece], scores[piece] = i, model.get_score(i)
                self.spelled.append(piece.replace(SPACE, " ").encode())
        self.ids = ids
        self.ranks = {piece: rank for rank, piece in enumerate(sorted(scores, key=scores.get, reverse=True))}
        self.none = len(self.ranks)
        self.rank_ids = np.array([ids[piece] for piece in self.ranks], dtype="<i4")
        self.char_ranks = np.full(0x110000, self.none)
        for piece, rank in self.ranks.items():
            if len(piece) == 1:
                self.char_ranks[ord(piece)] = rank
        # Short words whose characters all have pieces; the sign for a space stands for spaces only.
        letters = re.escape("".join(c for c in self.ranks if len(c) == 1 and c != SPACE))
        self.plain = re.compile(f"[ {letters}]{{1,{SHORT}}}").fullmatch
        pairs = {self.ranks[piece[:k]] * (self.none + 1) + self.ranks[piece[k:]]: rank for piece, rank in self.ranks.items()
                 for k in range(1, len(piece)) if piece[:k] in self.ranks and piece[k:] in self.ranks}
        self.pairs = np.array(sorted(pairs))
        self.pair_ranks = np.array([pairs[pair] for pair in self.pairs.tolist()])
        self.limit, self.seed = int(rate * 2**32), seed
        self.forget()

    def forget(self) -> None:
        """Start without known words: their numbers, and where the ids and merges of each lie."""
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.starts, self.sizes, self.merge_starts, self.merge_sizes = (np.zeros(0, dtype=np.int64) for _ in range(4))
        self.known, self.merges = np.zeros(0, dtype="<i4"), np.zeros(0, dtype=np.uint64)

    def segment(self, word: str, key: int | None, start: int, merges: list[int]) -> list[str]:
        """Pieces of a part of a word, of any length, whose spaces are written as the model writes them.

        ``start`` is the part's place in the word.  Without a key no merge is skipped.  The merges
        made are added to ``merges``.
        """
        parts: list[str | None] = list(word)
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        agenda: list[tuple[int, int, str]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right < len(parts) and (rank := self.ranks.get(piece := parts[left] + parts[right])) is not None:
                heapq.heappush(agenda, (rank << PLACE_BITS | left, right, piece))

        for k in range(1, len(parts)):
            propose(k - 1, k)
        while agenda:
            number, right, piece = heapq.heappop(agenda)
            left = number & PLACES
            if parts[left] is None or parts[right] is None or parts[left] + parts[right] != piece:
                continue
            if key is not None and keyed_hash(number + start, key) < self.limit:
                continue
            merges.append(number + start)
            parts[left], parts[right] = piece, None
            after[left] = after[right]
            if after[right] < len(parts):
                before[after[right]] = left
            propose(before[left], left)
            propose(left, after[left])
        return [p for p in parts if p is not None]

    def word_ids(self, word: str, key: int | None = None) -> tuple[list[int], list[int]]:
        """Ids and merges of one word."""
        # A space sign in the text itself is spelled in bytes, or it would come back as a space.
        ids, merges, start = [], [], 0
        for k, part in enumerate(word.split(SPACE)):
            if k:
                ids += [self.bytes[b] for b in SPACE.encode()]
            for piece in self.segment(part.replace(" ", SPACE), key, start, merges):
                ids += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode("utf-8", "surrogatepass")]
            start += len(part) + 1
        return ids, merges

    def agenda_numbers(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Agenda numbers of pairs of pieces; ``NO_PAIR`` where they form none."""
        pair = left * (self.none + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at] << PLACE_BITS | place, NO_PAIR)

    def short_word_ids(self, words: list[str], keys: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """As ``word_ids`` for many ``plain`` words at once.

        Returns how many ids each has, all ids, and, without keys, the word and number of each merge.
        Each round takes the next pair from the agenda of every word.
        """
        # An empty place ends each word and pairs with nothing.
        chars = np.frombuffer("\0".join([*words, ""]).replace(" ", SPACE).encode("utf-32-le"), dtype="<u4")
        sizes = np.array([len(w) + 1 for w in words])
        starts = np.cumsum(sizes) - sizes
        pieces = np.where(chars == 0, self.none, self.char_ranks[chars])
        here = np.arange(len(chars))
        place = here - np.repeat(starts, sizes)
        before, after = here - 1, here + 1
        due = self.agenda_numbers(pieces, np.roll(pieces, -1), place)
        owners, merges = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        while True:
            number = np.minimum.reduceat(due, starts)
            on = np.flatnonzero(number != NO_PAIR)
            if not len(on):
                break
            number = number[on]
            left = starts[on] + (number & PLACES)
            due[left] = NO_PAIR
            if keys is None:
                owners.append(on)
                merges.append(number)
            else:
                merged = keyed_hash(number.astype(np.uint64), keys[on]) >= self.limit
                left, number = left[merged], number[merged]
            right, previous = after[left], before[left]
            following = after[right]
            pieces[left], pieces[right], due[right] = number >> PLACE_BITS, self.none, NO_PAIR
            after[left], before[following] = following, left
            due[left] = self.agenda_numbers(pieces[left], pieces[following], place[left])
            due[previous] = self.agenda_numbers(pieces[previous], pieces[left], place[previous])
        left_over = pieces != self.none
        return np.add.reduceat(left_over, starts, dtype=np.int64), self.rank_ids[pieces[left_over]], np.concatenate(owners), np.concatenate(merges)

    def encode_each(self, words: list[str], keys: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """Where the ids of each word start, how many they are, all ids, and the word and number of each merge."""
        plain = np.array([self.plain(word) is not None for word in words], dtype=bool)
        order = np.argsort([len(word) for word in words], kind="stable")
        short, other = order[plain[order]], np.flatnonzero(~plain)
        sizes, ids, owners, merges = [], [], [], []
        for k in range(0, len(short), TOGETHER):
            some = short[k:k + TOGETHER]
            found = self.short_word_ids([words[i] for i in some.tolist()], None if keys is None else keys[some])
            for held, part in zip((sizes, ids, owners, merges), (*found[:2], some[found[2]], found[3]), strict=True):
                held.append(part)
        for i in other.tolist():
            spelled, made = self.word_ids(words[i], None if keys is None else int(keys[i]))
            sizes.append([len(spelled)])
            ids.append(np.array(spelled, dtype="<i4"))
            owners.append(np.full(len(made), i))
            merges.append(np.array(made, dtype=np.int64))
        at, found = np.concatenate([short, other]), np.concatenate(sizes)
        starts, sizes = np.zeros((2, len(words)), dtype=np.int64)
        starts[at], sizes[at] = np.cumsum(found) - found, found
        return starts, sizes, np.concatenate(ids), np.concatenate(owners), np.concatenate(merges)

    def learn(self, words: list[str]) -> None:
        """Encode words not known yet, in the order of their numbers, without skipping a merge."""
        starts, sizes, ids, owners, merges = self.encode_each(words)
        made = np.bincount(owners, minlength=len(words))
        self.starts = np.concatenate([self.starts, len(self.known) + starts])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.merge_starts = np.concatenate([self.merge_starts, len(self.merges) + np.cumsum(made) - made])
        self.merge_sizes = np.concatenate([self.merge_sizes, made])
        self.known = np.concatenate([self.known, ids])
        self.merges = np.concatenate([self.merges, merges[np.argsort(owners, kind="stable")].astype(np.uint64)])

    def with_skips(self, at: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Positions of the occurrences, given by word number and key, in which a merge is skipped."""
        sizes = self.merge_sizes[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        merges = self.merges[np.repeat(self.merge_starts[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        skipped = np.concatenate([[0], np.cumsum(keyed_hash(merges, np.repeat(keys, sizes)) < self.limit)])
        return np.flatnonzero(skipped[ends[1:]] > skipped[ends[:-1]])

    def encode_all(self, texts: list[str | None], keys: list[int | None]) -> Iterator[np.ndarray]:
        """Piece ids of each text; its key stands for the document and varies the merges left out."""
        some, word_keys, chars = [], [], 0
        for text, key in zip(texts, keys, strict=True):
            some.append(WORD.findall(" " + text) if text else [])
            word_keys.append(mixed(np.arange(len(some[-1]), dtype=np.uint64), xxhash.xxh64_intdigest(str(key), self.seed)))
            chars += len(text or "")
            if chars >= BATCH_CHARS:
                yield from self._encode_words(some, word_keys)
                some, word_keys, chars = [], [], 0
        if some:
            yield from self._encode_words(some, word_keys)

    def _encode_words(self, texts: list[list[str]], keys: list[np.ndarray]) -> Iterator[np.ndarray]:
        if len(self.numbers) > KEEP_WORDS or max(len(self.known), len(self.merges)) > KEEP_IDS:
            self.forget()
        words, keys = list(chain.from_iterable(texts)), np.concatenate(keys)
        at = np.fromiter(map(self.numbers.__getitem__, words), dtype=np.int64, count=len(words))
        if len(self.numbers) > len(self.starts):
            self.learn(list(islice(self.numbers, len(self.starts), None)))
        starts, sizes, known = self.starts[at], self.sizes[at], self.known
        if self.limit and len(own := self.with_skips(at, keys)):
            own_starts, sizes[own], ids, *_ = self.encode_each([words[i] for i in own.tolist()], keys[own])
            starts[own] = len(known) + own_starts
            known = np.concatenate([known, ids])
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = known[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        yield from np.split(ids, ends[np.cumsum([len(words) for words in texts])[:-1]])

    def encode(self, text: str | None, key: int = 0) -> np.ndarray:
        """Piece ids of one text."""
        return next(self.encode_all([text], [key]))

    def decode(self, ids: np.ndarray) -> str:
        """The text that the pieces spell."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")[1:]


@lru_cache(1)
def worker_encoder(path: str, rate: float, seed: int) -> DropoutEncoder:
    """One encoder for all tasks of a worker, so that later tasks find the words it knows."""
    return DropoutEncoder(path, rate, seed)


ENCODED = "doc_id long, ids array<int>, n_ids long, ids_crc32 long, lossless boolean"


def encode_documents(docs: DataFrame, model: str, rate: float = RATE, seed: int = SEED) -> DataFrame:
    """Piece ids of every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``ids``, ``n_ids``, ``ids_crc32`` (of little-endian 32-bit ids) and
    ``lossless``, whether decoding gave the text back.  A null or empty text has no ids.  Rows
    with equal ids and texts get equal pieces.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(model, rate, seed)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            ids = list(encoder.encode_all(texts, batch.column(0).to_pylist()))
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
            columns = [batch.column(0), pa.ListArray.from_arrays(offsets, np.concatenate([*ids, np.zeros(0, "<i4")])),
                       pa.array(np.diff(offsets).astype(np.int64)), pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64()),
                       pa.array([encoder.decode(x) == (t or "") for x, t in zip(ids, texts, strict=True)], pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "n_ids", "ids_crc32", "lossless"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, ENCODED)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of all documents, with one merge in ten left out."""
    return encode_documents(read_table(spark, tables_dir, "documents"), model_path())
