"""Fast encoding of whole texts with the word-level BPE vocabulary ``word_bpe_49k.json``.

That tokenizer drops white space and never merges across it, so the ids of a text are the
ids of its space-separated parts in order.  Each worker keeps the ids of the parts it has
seen as ready-made bytes; only new parts reach the tokenizer, in batches.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

from .storage import KEPT

VOCABULARY = "word_bpe_49k.json"

#: A run of Latin letters with at most one full stop or comma: one word, then one mark.  Lower
#: case is the same for these letters whether taken alone or inside a text.
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")

#: Characters encoded together, parts kept in memory at most, and the longest part kept.
BATCH_CHARS, KEEP_PARTS, KEEP_CHARS = 1_000_000, 500_000, 64


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class TextEncoder:
    """Texts to ids, each text as the bytes of little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str, keep_parts: int = KEEP_PARTS):
        self.keep_parts = keep_parts
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocab = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocab.values()) + 1, dtype=bool)
        self.ends_word[[i for piece, i in vocab.items() if piece.endswith("</w>")]] = True
        self.parts: dict[str, bytes] = {}

    def _encoded(self, texts: list[str]) -> Iterator[np.ndarray]:
        for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(e.ids, dtype="<u4")

    def _learn(self, new: Iterable[str]) -> None:
        parts, plain, marked, other = self.parts, set(), [], []
        for part in new:
            if m := PLAIN_WORD.fullmatch(part):
                word = m[1].lower()
                marked.append((part, word, m[2]))
                if word not in parts:
                    plain.add(word)
            else:
                other.append(part)
        marks = {"": b""} | {m: ids.tobytes() for m, ids in zip(".,", self._encoded([".", ","]), strict=True)}
        words = list(plain)
        for k in range(0, len(words), 500):
            some = words[k:k + 500]
            ids = next(self._encoded([" ".join(some)]))
            ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
            raw, at = ids.tobytes(), 0
            for word, end in zip(some, ends.tolist(), strict=True):
                parts[word] = raw[at:end]
                at = end
        for part, word, mark in marked:
            parts[part] = parts[word] + marks[mark]
        for k in range(0, len(other), 500):
            some = other[k:k + 500]
            for part, ids in zip(some, self._encoded(some), strict=True):
                parts[part] = ids.tobytes()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text, without special tokens; a null text has none."""
        some, chars = [], 0
        for text in texts:
            some.append((text or "").replace("\n", " ").split(" "))
            chars += len(text or "")
            if chars >= BATCH_CHARS:
                yield from self._encode_parts(some)
                some, chars = [], 0
        yield from self._encode_parts(some)

    def _encode_parts(self, texts: list[list[str]]) -> Iterator[bytes]:
        parts, used = self.parts, set().union(*texts)
        if len(parts) > self.keep_parts:  # words of these texts are the likeliest to come again
            self.parts = parts = {part: parts[part] for part in used if part in parts}
        new = used.difference(parts)
        self._learn(new)
        for text in texts:
            yield b"".join(map(parts.__getitem__, text))
        for part in new:
            if len(part) > KEEP_CHARS:
                del parts[part]


@lru_cache(1)
def worker_encoder(path: str, keep_parts: int = KEEP_PARTS) -> TextEncoder:
    """One encoder for all tasks of a worker, so that later tasks find the parts it knows."""
    return TextEncoder(path, keep_parts)


KEPT.append(worker_encoder.cache_clear)
