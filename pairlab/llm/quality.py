"""Quality rules for documents: plain limits, then robust outliers within language and source.

The limits reject texts that are very short or mostly repeat themselves.  Of the others, each
language and source has its own idea of a normal document: the minimum-covariance-determinant
estimate, the mean and covariance of the three quarters of its documents that lie closest
together.  Documents too far from it, by Mahalanobis distance, are rejected.  All of this runs
as DataFrame expressions and aggregates.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import read_table, stored

SPACE = "[\\x20\\x09-\\x0D]+"
SPACE_CHARACTERS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

#: The statistics that make up a document's vector, and the spread below which their differences
#: mean nothing: length alone is no fault, and most documents have no symbols or repeats at all.
FEATURES: dict[str, tuple[Callable[[], Column], float]] = {
    "log_words": (lambda: F.log1p("n_words"), 1.5),
    "word_length": (lambda: F.col("word_chars") / F.col("n_words"), 0.3),
    "symbol_share": (lambda: F.col("n_symbols") / F.col("word_chars"), 0.02),
    "repeated_share": (lambda: F.col("n_repeat_words") / F.col("n_words"), 0.1),
}
#: Share of a group its estimate rests on, refinements of that choice, smallest group with an
#: estimate of its own, and the squared distance that a normal vector exceeds once in a thousand times.
CORE = 0.75
STEPS = 3
LEAST_GROUP = 200
FARTHEST = 18.5
#: The core of a normal group understates its covariance by this factor, for four features.
CORE_FACTOR = 1.486

#: A sort key holds a word's place in its low bits and a hash of its window above them.
PLACE_BITS = 26
PLACE = (1 << PLACE_BITS) - 1


def window_keys(words: str) -> Column:
    """A sorted key for each window of three words, so that equal windows are neighbours."""
    windows = F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    hashed = F.transform(windows, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))
                         .bitwiseAND(F.lit(~PLACE)).bitwiseOR(i.cast("long")))
    return F.sort_array(hashed)


def repeated_places(keys: str, words: str) -> Column:
    """Places of the windows that occur more than once; the words themselves decide, not the hashes."""

    def same(a: Column, b: Column) -> Column:
        at, other = (x.bitwiseAND(F.lit(PLACE)).cast("int") for x in (a, b))
        equal = F.shiftright(a, PLACE_BITS) == F.shiftright(b, PLACE_BITS)
        for k in range(3):
            equal &= F.get(words, at + k) == F.get(words, other + k)
        return F.coalesce(equal, F.lit(False))

    twice = F.filter(keys, lambda k, i: same(k, F.get(keys, i - 1)) | same(k, F.get(keys, i + 1)))
    return F.transform(twice, lambda k: k.bitwiseAND(F.lit(PLACE)))


def text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``docs`` and the statistics of ``text``; a null text has no words."""
    split = (docs.select(*keep, F.coalesce(F.col("text"), F.lit("")).alias("_text"))
             .withColumn("_words", F.filter(F.split("_text", SPACE), lambda w: w != ""))
             .withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: F.trim(x, F.lit(SPACE_CHARACTERS)) != "")))
    found = split.withColumn("_keys", window_keys("_words")).withColumn("_twice", repeated_places("_keys", "_words"))
    covered = F.concat("_twice", F.transform("_twice", lambda i: i + 1), F.transform("_twice", lambda i: i + 2))
    return found.select(
        *keep, F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(covered)).cast("long").alias("n_repeat_words"))


def pooled(docs: DataFrame) -> DataFrame:
    """Add ``_group`` and ``_pools``.

    ``_group`` is the narrowest of language and source, language, and the whole table that has
    enough documents; the table is taken whatever its size.  ``_pools`` lists all groups with an
    estimate that the document belongs to, also those that only judge others.
    """
    source = docs.groupBy("_lang", "_source").agg(F.count(F.lit(1)).alias("_n"))
    lang = source.groupBy("_lang").agg(F.sum("_n").alias("_m"), F.min("_n").alias("_least"))
    table = lang.agg(F.min("_m").alias("_least_m"))
    own, wide, whole = (F.to_json(F.array(*x)) for x in (("_lang", "_source"), ("_lang",), ()))
    large, large_lang = F.col("_n") >= LEAST_GROUP, F.col("_m") >= LEAST_GROUP
    pools = F.array_compact(F.array(F.when(large, own), F.when(large_lang & (F.col("_least") < LEAST_GROUP), wide),
                                    F.when(F.col("_least_m") < LEAST_GROUP, whole)))
    groups = source.join(lang, "_lang").crossJoin(F.broadcast(table)).select(
        "_lang", "_source", F.when(large, own).when(large_lang, wide).otherwise(whole).alias("_group"), pools.alias("_pools"))
    return docs.join(groups, ["_lang", "_source"])


def estimate(core: DataFrame) -> DataFrame:
    """Mean, covariance and what turns a difference into a distance, for each group and start.

    The covariance is factored as L * L' column by column; ``w_i_j`` are the entries of the
    inverse of L, and ``spread`` is the logarithm of the determinant.
    """
    names, p = list(FEATURES), len(FEATURES)
    moments = [F.avg(x).alias(f"m_{i}") for i, x in enumerate(names)]
    moments += [F.covar_pop(names[i], names[j]).alias(f"s_{i}_{j}") for i in range(p) for j in range(i + 1)]
    out = core.groupBy("_group", "_start").agg(*moments)
    for i, (_, floor) in enumerate(FEATURES.values()):
        out = out.withColumn(f"s_{i}_{i}", F.col(f"s_{i}_{i}") + floor**2)
    dot = lambda pairs: reduce(add, (F.col(a) * F.col(b) for a, b in pairs), F.lit(0.0))
    for j in range(p):
        out = out.withColumn(f"l_{j}_{j}", F.sqrt(F.col(f"s_{j}_{j}") - dot((f"l_{j}_{k}",) * 2 for k in range(j))))
        for i in range(j + 1, p):
            rest = F.col(f"s_{i}_{j}") - dot((f"l_{i}_{k}", f"l_{j}_{k}") for k in range(j))
            out = out.withColumn(f"l_{i}_{j}", rest / F.col(f"l_{j}_{j}"))
    for j in range(p):
        out = out.withColumn(f"w_{j}_{j}", 1 / F.col(f"l_{j}_{j}"))
        for i in range(j + 1, p):
            out = out.withColumn(f"w_{i}_{j}", -dot((f"l_{i}_{k}", f"w_{k}_{j}") for k in range(j, i)) / F.col(f"l_{i}_{i}"))
    spread = reduce(add, (F.log(f"l_{j}_{j}") for j in range(p)))
    return out.select("_group", "_start", spread.alias("spread"), *(f"m_{i}" for i in range(p)),
                      *(f"w_{i}_{j}" for i in range(p) for j in range(i + 1)))


def square_distance() -> Column:
    """Squared Mahalanobis distance of a row from the estimate joined to it."""
    parts = [reduce(add, (F.col(f"w_{i}_{j}") * (F.col(x) - F.col(f"m_{j}")) for j, x in enumerate(list(FEATURES)[:i + 1])))
             for i in range(len(FEATURES))]
    return reduce(add, (x * x for x in parts))


def closest(rows: DataFrame) -> DataFrame:
    """The share ``CORE`` of each group and start with the smallest ``_d``."""
    limits = rows.groupBy("_group", "_start").agg(F.percentile_approx("_d", CORE, 1000).alias("_limit"))
    return rows.join(limits, ["_group", "_start"]).where("_d <= _limit")


def robust_estimates(docs: DataFrame) -> DataFrame:
    """For each group, the tightest estimate found from two starts.

    The starts take the documents nearest to the medians, by the sum and by the largest of
    their differences.  Each step then keeps the documents nearest to the estimate before it,
    which never makes the determinant larger.
    """
    names = list(FEATURES)
    quarters = docs.groupBy("_group").agg(*(F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(f"q_{x}") for x in names))
    off = [F.abs(F.col(x) - F.col(f"q_{x}")[1]) / ((F.col(f"q_{x}")[2] - F.col(f"q_{x}")[0]) / 1.349 + floor)
           for x, (_, floor) in FEATURES.items()]
    starts = F.array(F.struct(F.lit(0).alias("s"), reduce(add, (x * x for x in off)).alias("d")),
                     F.struct(F.lit(1).alias("s"), F.greatest(*off).alias("d")))
    rows = docs.join(quarters, "_group").select("_group", *names, F.explode(starts).alias("x"))
    found = stored(estimate(closest(rows.select("_group", *names, F.col("x.s").alias("_start"), F.col("x.d").alias("_d")))), "quality-estimates")
    for _ in range(STEPS):
        rows = docs.select("_group", *names).join(found, "_group").select("_group", "_start", *names, square_distance().alias("_d"))
        found = stored(estimate(closest(rows)), "quality-estimates")
    tightest = F.min_by(F.struct(*found.columns[1:]), F.struct("spread", "_start"))
    return found.groupBy("_group").agg(tightest.alias("e")).select("_group", "e.*")


def judge_documents(docs: DataFrame) -> DataFrame:
    """Judge every row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``; others are ignored).

    Returns ``doc_id``, the statistics of the text, ``base_failed`` (a plain limit is broken),
    ``kept`` and ``distance``, the squared distance from the group's estimate, null if
    ``base_failed``.  A null text has no words and fails.  Rows without a language or source
    form groups of their own; groups under 200 documents are judged by the estimate of all
    documents of their language, or of the whole table if even those are fewer.
    """
    known = docs.select("doc_id", "text", F.coalesce(F.col("lang"), F.lit("")).alias("_lang"), F.coalesce(F.col("source"), F.lit("")).alias("_source"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    measured = stored(text_statistics(known, ["doc_id", "_lang", "_source"]).withColumn("base_failed", failed), "quality-statistics")
    statistics = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    passed = stored(pooled(measured.where(~F.col("base_failed")).withColumns({x: make() for x, (make, _) in FEATURES.items()})), "quality-vectors")
    members = passed.select(*FEATURES, F.explode("_pools").alias("_group"))
    judged = passed.join(robust_estimates(members), "_group").select(*statistics, (square_distance() / CORE_FACTOR).alias("distance"))
    rejected = measured.where("base_failed").select(*statistics, F.lit(None).cast("double").alias("distance"))
    return judged.unionByName(rejected).select(*statistics, F.coalesce(F.col("distance") <= FARTHEST, F.lit(False)).alias("kept"), "distance")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts for all documents."""
    return judge_documents(read_table(spark, tables_dir, "documents"))
