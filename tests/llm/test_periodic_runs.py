"""Periodic runs against a comparison of every word with all later ones."""

from __future__ import annotations

import random

from pairlab.llm.periodic_runs import periodic_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    periods: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(12, 2 * period):
                periods.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in periods.items()), key=lambda r: (r[0], r[2]))


def drawn_text(draw: random.Random) -> list[str]:
    words = draw.choices("abcdef"[:draw.choice([1, 2, 2, 3, 5])], k=draw.choice([0, 5, 12, 40, 120]))
    if len(words) > 3 and draw.random() < 0.6:
        start = draw.randrange(len(words))
        period = draw.randint(1, max(1, (len(words) - start) // 2))
        words = [words[k if k < start else start + (k - start) % period] for k in range(len(words))]
    if draw.random() < 0.3:  # one period against itself, out of step: a run for every odd period
        words = (["a", "b"] * draw.randint(3, 20) + ["a"]) * 2 + words
    return words


def test_same_as_comparing_all_words(spark):
    draw = random.Random(11)
    texts = [drawn_text(draw) for _ in range(800)]
    docs = spark.createDataFrame([("x", k, draw.choice([" ", "\n", " \t"]).join(t)) for k, t in enumerate(texts)], "runs string, doc_id int, text string")
    found = periodic_runs(docs).collect()
    assert sum(len(r.runs) > 1 for r in found) > 50
    for r in found:
        words, runs = texts[r.doc_id], plain_runs(texts[r.doc_id])
        assert ([tuple(x) for x in r.runs], r.n_words) == (runs, len(words))
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_odd_rows_and_long_texts(spark):
    same, out_of_step = "word " * 300_000, ("a b " * 50_000 + "a ") * 2
    rows = [(1, None), (1, None), (None, ""), (2, "one word"), (3, same), (4, out_of_step), (5, "é " * 12), (6, "é " * 11)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.n_words, len(r.runs), len(r.collapsed)) for r in periodic_runs(docs).collect()}
    assert found == {(1, 0, 0, 0), (None, 0, 0, 0), (2, 1, 0, 8), (3, 300_000, 1, 4), (4, 200_002, 50_000, 3), (5, 12, 1, 1), (6, 11, 0, 21)}
    assert periodic_runs(docs).count() == len(rows)
    assert periodic_runs(docs.limit(0)).collect() == []
