"""Quality rules: statistics against plain Python, outliers against a robust estimate in NumPy."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from pairlab.llm.quality import CORE, CORE_FACTOR, FEATURES, STEPS, judge_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def statistics(text: str | None) -> tuple[int, ...]:
    """The five statistics as they are defined, counted plainly."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def made_up(draw: random.Random, words: int, junk: bool = False) -> str:
    end = "$$$" if junk else ""
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(3, 8))) + end for _ in range(words))


def test_odd_texts(spark):
    texts = [None, "", " \n\t", "a b c a b c", "a a a a", "x\ny\nx\n\n \nx", "é ü #1 <b>", "a b c d a b c", "one\x0btwo\x0cthree\rfour", "a b " * 30_000]
    docs = spark.createDataFrame([(k, t, None, None, "x") for k, t in enumerate(texts)], SCHEMA)
    got = judge_documents(docs).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got] == [statistics(t) for t in texts]
    assert all(r.base_failed and not r.kept for r in got)
    assert judge_documents(docs.limit(0)).collect() == []


def test_junk_is_an_outlier_and_clean_texts_stay(spark):
    draw = random.Random(4)
    rows = [(k, made_up(draw, draw.randint(60, 200), junk=k % 10 == 0), "xx", f"s{k % 3 // 2}", None) for k in range(1200)]
    rows += [(5000, made_up(draw, 100, junk=True), "rare", None, None), (5001, made_up(draw, 4000), "xx", "s0", None)]
    rows += [rows[1]] * 3
    got = judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if r.kept} == {k for k, *_ in rows if k % 10}


def test_small_groups_are_judged_by_wider_ones(spark):
    draw = random.Random(6)
    rows = [(k, made_up(draw, draw.randint(60, 200)), "xx", "large", None) for k in range(300)]
    rows += [(1000 + k, made_up(draw, 100, junk=k % 3 == 0), "xx", "small", None) for k in range(30)]
    rows += [(2000 + k, made_up(draw, 100, junk=k % 10 == 0), "yy", "small", None) for k in range(30)]
    wanted = {k for k, *_ in rows if k < 1000 or k % 1000 % (3 if k < 2000 else 10)}
    assert {r.doc_id for r in judge_documents(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()} == wanted
    few = [r for r in rows if r[0] >= 2000]
    assert {r.doc_id for r in judge_documents(spark.createDataFrame(few, SCHEMA)).where("kept").collect()} == {k for k in wanted if k >= 2000}


def test_distances_match_a_plain_estimate(spark):
    draw = random.Random(5)
    rows = [(k, made_up(draw, draw.randint(60, 300)), "xx", "s", None) for k in range(400)]
    got = judge_documents(spark.createDataFrame(rows, SCHEMA))
    table = np.array(got.select("distance", *(make().alias(x) for x, (make, _) in FEATURES.items())).collect())
    x, floors = table[:, 1:], np.array([f for _, f in FEATURES.values()])
    low, mid, high = np.quantile(x, [0.25, 0.5, 0.75], axis=0, method="inverted_cdf")
    off, found = abs(x - mid) / ((high - low) / 1.349 + floors), []
    for d in ((off**2).sum(axis=1), off.max(axis=1)):
        for _ in range(STEPS + 1):
            core = x[d <= np.quantile(d, CORE, method="inverted_cdf")]
            cov = np.cov(core.T, bias=True) + np.diag(floors**2)
            d = np.einsum("ij,jk,ik->i", x - core.mean(axis=0), np.linalg.inv(cov), x - core.mean(axis=0))
        found.append((np.linalg.det(cov), d / CORE_FACTOR))
    assert np.allclose(table[:, 0], min(found, key=lambda f: f[0])[1], rtol=1e-6, atol=1e-9)


def test_no_python_runs_on_the_way(spark):
    docs = spark.range(3).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), F.lit("x").alias("lang"), F.lit("s").alias("source"))
    assert "Python" not in judge_documents(docs)._jdf.queryExecution().toString()
