"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

Every word is marked at its end and written in all its rotations.  If the character at one
place of a word is left out, the rotation that starts after that place is a prefix, and the
rotations that begin with it and have at most one character more belong to the words near by:
with another character there, or with none.  So rotations are sorted by that prefix, and each
group, never larger than the alphabet and one, tells every member how many others it has and
which of them is the most frequent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Shorter words have too many neighbours by chance, rarer ones are too uncertain.
LEAST_CHARS, LEAST_COUNT = 5, 3
#: A variant belongs to a word that is at least this many times as frequent.
TIMES_AS_FREQUENT = 2
END = "$"
#: Different words that a task counts before it hands them on.
COUNTED_TOGETHER = 500_000
#: Latin-1 letters as they are, A to Z in lower case, anything else as a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, how often it occurs, for all runs of Latin letters in ``text``."""

    def counted(words: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in words], pa.string()), pa.array(words.values(), pa.int64())],
                                          names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                words.update((text.as_py() or "").encode("latin-1", "replace").translate(LETTERS).split())
                if len(words) > COUNTED_TOGETHER:
                    yield counted(words)
                    words.clear()
        yield counted(words)

    return docs.selectExpr("cast(text as string) text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (``word``, ``n``) with words near it: ``n_near``, ``form`` (the most frequent, first by code point) and ``form_n``."""

    def rotation(place, left_out):
        return F.struct(F.concat(F.substr("word", place + 1), F.lit(END), F.substr("word", F.lit(1), place - left_out)).alias("prefix"),
                        (F.substr("word", place, F.lit(1)) if left_out else F.lit(None).cast("string")).alias("letter"))

    rotations = F.concat(F.transform(F.sequence(F.lit(0), F.length("word")), lambda i: rotation(i, 0)),
                         F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: rotation(i, 1)))
    group = Window.partitionBy("prefix")
    ordered = group.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # A character inserted beside an equal one fits at several places; only the first of them counts.
    counts = F.col("letter") != F.substring("prefix", -1, 1)
    this, whole = F.struct("n", "word"), F.col("letter").isNull()
    met = (words.select("word", "n", F.inline(rotations))
           .withColumn("replaced", F.count("letter").over(group))
           .withColumn("inserted", F.count_if(counts).over(group))
           .withColumn("members", F.count(F.lit(1)).over(group))
           .where("members > 1")
           .withColumn("first", F.first(this).over(ordered)).withColumn("second", F.nth_value(this, 2).over(ordered)))
    near = F.when(whole, F.col("inserted")).otherwise(F.col("replaced") - 1 + F.when(counts, F.col("members") - F.col("replaced")).otherwise(0))
    other = F.when(F.col("first.word") == F.col("word"), F.col("second")).otherwise(F.col("first"))
    best = met.select("word", near.alias("near"), other.alias("other")).groupBy("word").agg(
        F.sum("near").alias("n_near"), F.min(F.struct((-F.col("other.n")).alias("less"), F.col("other.word").alias("form"))).alias("best"))
    return best.select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its forms lead to.  ``forms``: ``word``, ``form``, without cycles.

    Each round follows twice as many forms as the one before.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-forms")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Words of ``docs`` (``text``; other columns are ignored) with the more usual word that each may be a variant of.

    Words are runs of Latin letters, A to Z taken as lower case, of five characters or more that
    occur at least three times.  Returns ``word``, ``form`` (the most frequent word one character
    away, if at least twice as frequent), ``root`` (where forms lead in the end, or the word
    itself), ``n``, ``n_near`` (words one character away) and ``form_n``.  Null and empty texts
    have no words; repeated rows count each time.
    """
    words = stored(count_words(docs).where((F.col("n") >= LEAST_COUNT) & (F.length("word") >= LEAST_CHARS)), "words")
    usual = F.col("form_n") >= TIMES_AS_FREQUENT * F.col("n")
    joined = stored(words.join(near_words(words), "word", "left").select(
        "word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("form_n")).alias("form_n")), "near-words")
    roots = follow_forms(joined.where("form is not null"))
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
