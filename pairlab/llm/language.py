"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1.  Three letters in a row are bound into
one vector: each letter's vector is rotated by its place and the three are multiplied.  The
sum of these over a text is its profile, and the sum over all texts of a language is that
language's prototype.  A text gets the language whose prototype has the greatest cosine with
its profile, after the mean of the prototypes, which they all share, is taken from both.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import give_back_memory, read_table, tidy

DIMENSIONS = 1024
SEED = 20240607
UNKNOWN = "und"

#: Letters share this many vectors, by code point; 0 stands for anything that is no letter.
SYMBOLS = 252
#: Characters and texts whose trigrams are counted together, and trigrams that have their vectors at the same time.
COUNTED_TOGETHER, TEXTS_TOGETHER, BOUND_TOGETHER = 250_000, 1000, 4096
#: A text is like its nearest language from this share of the score on that all but one in a
#: thousand recognised texts of the language reach.  Most clean texts score over 0.8, junk under 0.1.
LEAST_SHARE, LOW_QUANTILE = 0.5, 0.001


@lru_cache(1)
def symbols_by_code_point() -> np.ndarray:
    table = np.zeros(0x110000, dtype=np.uint8)
    for code in range(0x110000):
        if (letter := chr(code)).isalpha():
            table[code] = ord(letter.lower()[0]) % (SYMBOLS - 1) + 1
    return table


@lru_cache(1)
def letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors of all symbols as first, second and third letter."""
    last = np.random.default_rng(SEED).choice(np.array([-1, 1], dtype=np.int8), (SYMBOLS, DIMENSIONS))
    return np.roll(last, 2, axis=1), np.roll(last, 1, axis=1), last


def trigrams(text: str) -> np.ndarray:
    """Numbers of the letter trigrams of a text, where any run of other characters is one gap."""
    letters = symbols_by_code_point()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")]
    letters = np.concatenate(([0], letters, [0])).astype(np.int64)
    letters = letters[(letters > 0) | np.concatenate(([True], letters[:-1] > 0))]
    return (letters[:-2] * SYMBOLS + letters[1:-1]) * SYMBOLS + letters[2:]


def bundle(grams: list[np.ndarray], owner: list[int], owners: int) -> np.ndarray:
    """For each owner, the sum of the vectors of its trigrams."""
    which = np.repeat(owner, [len(g) for g in grams])
    distinct, place = np.unique(np.concatenate(grams), return_inverse=True)
    counts = np.bincount(which * len(distinct) + place, minlength=owners * len(distinct))
    counts, total = counts.reshape(owners, -1).astype(np.float32), np.zeros((owners, DIMENSIONS), dtype=np.float32)
    first, second, third = letter_vectors()
    for k in range(0, len(distinct), BOUND_TOGETHER):
        some = distinct[k:k + BOUND_TOGETHER]
        bound = first[some // SYMBOLS**2] * second[some // SYMBOLS % SYMBOLS] * third[some % SYMBOLS]
        total += counts[:, k:k + BOUND_TOGETHER] @ bound.astype(np.float32)
    return total


def in_portions(texts: list[str]) -> Iterator[slice]:
    """Slices of ``texts`` with about ``COUNTED_TOGETHER`` characters each, or as many texts as are counted together."""
    start = chars = 0
    for k, text in enumerate(texts):
        chars += len(text)
        if chars >= COUNTED_TOGETHER or k + 1 - start == TEXTS_TOGETHER:
            yield slice(start, k + 1)
            start, chars = k + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


@dataclass
class Profiles:
    """Languages with their prototypes, one row each."""

    languages: list[str]
    prototypes: np.ndarray

    def __post_init__(self) -> None:
        length = np.linalg.norm(self.prototypes, axis=1, keepdims=True)
        unit = self.prototypes / np.maximum(length, 1e-12)
        self.shared = unit.mean(axis=0) if len(unit) > 1 else np.zeros(DIMENSIONS)
        own = unit - self.shared
        self.own = (own / np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-12)).astype(np.float32)

    def nearest(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and score of each text."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if not self.languages:
            return names, scores
        for part in in_portions(texts):
            grams = [trigrams(t) for t in texts[part]]
            profile = bundle(grams, list(range(len(grams))), len(grams))
            profile /= np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-12)
            profile -= self.shared
            profile /= np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-12)
            cosines = profile @ self.own.T
            best = cosines.argmax(axis=1)
            for k, (g, b) in enumerate(zip(grams, best.tolist(), strict=True), part.start):
                if g.any():
                    names[k], scores[k] = self.languages[b], min(1.0, max(0.0, float(cosines[k - part.start, b])))
        return names, scores


def learn_profiles(docs: DataFrame) -> Profiles:
    """Prototypes from every row of ``docs`` with a ``text`` and a ``lang``.

    Each task adds up its own texts; the driver gets one vector per language.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for part in in_portions(texts):
                names = sorted(set(langs[part]))
                number = {name: k for k, name in enumerate(names)}
                added = bundle([trigrams(t) for t in texts[part]], [number[x] for x in langs[part]], len(names))
                for name, vector in zip(names, added, strict=True):
                    sums[name] = sums.get(name, 0) + vector.astype(np.float64)
        for name, vector in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()), pa.array(vector)],
                                             names=["lang", "dimension", "value"])

    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sums = (labelled.select(F.col("lang").cast("string"), F.col("text").cast("string"))
            .mapInArrow(tidy(add_up), "lang string, dimension int, value double")
            .groupBy("lang", "dimension").agg(F.sum("value").alias("value")).collect())
    languages = sorted({r.lang for r in sums})
    prototypes = np.zeros((len(languages), DIMENSIONS))
    for r in sums:
        prototypes[languages.index(r.lang), r.dimension] = r.value
    return Profiles(languages, prototypes)


def language_of(text: str | Column, profiles: Profiles) -> Column:
    """A struct of ``lang_pred`` and ``score`` for a text column.

    ``lang_pred`` is ``und`` with score 0 if the text is null, has no letter, or nothing was
    learned.  Texts of any length are read whole.
    """

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        give_back_memory(kept=True)
        for texts in batches:
            names, scores = profiles.nearest([t or "" for t in texts])
            yield pd.DataFrame({"lang_pred": names, "score": scores})
        give_back_memory()

    return identify(F.col(text) if isinstance(text, str) else text)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by a checksum of the id, that profiles never learn from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", is_held_out().alias("held_out"))
    profiles = learn_profiles(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language_of("text", profiles).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def least_scores(docs: DataFrame, profiles: Profiles) -> dict[str, float]:
    """The score below which a text is like no language, for each language.

    ``docs`` are labelled texts that the profiles did not learn from.  A language of which none
    is recognised takes the smallest score of the others.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    found = labelled.select(F.col("lang").cast("string").alias("lang"), language_of("text", profiles).alias("found"))
    lows = (found.where("found.lang_pred = lang and found.score > 0").groupBy("lang")
            .agg(F.percentile_approx("found.score", LOW_QUANTILE, 10_000).alias("low")).collect())
    least = {r.lang: LEAST_SHARE * r.low for r in lows}
    return {name: least.get(name, min(least.values(), default=0.0)) for name in profiles.languages}


def keep_known_languages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text has no letters or is like no language at all."""
    profiles = learn_profiles(docs.where(~is_held_out()))
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    least = F.create_map(*(F.lit(x) for pair in least_scores(docs.where(is_held_out()), profiles).items() for x in pair))
    found = language_of("text", profiles)
    return docs.where((found["score"] > 0) & (found["score"] >= least[found["lang_pred"]]))
