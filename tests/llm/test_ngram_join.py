"""Near duplicates against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from pairlab.llm import ngram_join
from pairlab.llm.components import connected_components
from pairlab.llm.ngram_join import HASHES, keep_one_of_each, least_matches, near_duplicates, signature


def plain(rows: list[tuple]) -> dict[tuple, tuple[int, int]]:
    """Class and links of each row by comparing every pair."""
    sets = []
    for _, text in rows:
        w = (text or "").split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    near = [[j for j, b in enumerate(sets) if i != j and a and 5 * len(a & b) >= 4 * len(a | b)] for i, a in enumerate(sets)]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min([group[i], *(group[j] for j in near[i])]) for i in range(len(rows))]
    ids = [min(rows[j][0] for j in range(len(rows)) if group[j] == group[i]) for i in range(len(rows))]
    return sorted((rows[i][0], ids[i], len(near[i])) for i in range(len(rows)))


def made_up(draw: random.Random, n: int) -> list[tuple[int, str | None]]:
    words = ["".join(draw.choices("abcdefghij", k=4)) for _ in range(500)]
    passage = draw.choices(words, k=40)
    texts = [None, "", "one", "one", "two words", " two  words\n"]
    for _ in range(n):
        text = draw.choices(words, k=draw.choice([20, 60, 150])) + passage * draw.choice([0, 1])
        for _ in range(draw.choice([1, 1, 1, 2, 5, 25])):
            copy = list(text)
            for _ in range(draw.choice([0, 1, 2, 4])):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    draw.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("size", [7, 4000])
def test_same_as_comparing_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(ngram_join, "BUCKET_NODES", size)
    monkeypatch.setattr(ngram_join, "GROUP_NODES", size)
    rows = made_up(random.Random(8), 60)
    docs = spark.createDataFrame([(k, t, 0, "x") for k, t in rows], "doc_id long, text string, size int, class_id string")
    want = plain(rows)
    assert sorted(map(tuple, near_duplicates(docs).collect())) == want
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {c for _, c, _ in want}


def test_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "other words"), (2, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates(docs).collect())) == [(1, 1, 0), (1, 1, 2), (2, 1, 2), (2, 1, 2)]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_one_row_of_each_class_stays(spark):
    a, b, c = "a b c d e f", "other words here", "no id at all"
    rows = [(1, a, "x"), (1, a, "y"), (2, a, "x"), (2, b, "x"), (3, b, "x"), (None, a, "x"), (None, c, "x"), (None, c, "x"), (4, None, "x"), (4, None, "x"), (5, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = [(r.doc_id, r.text) for r in keep_one_of_each(docs).collect()]
    assert sorted(got, key=repr) == sorted([(1, a), (2, b), (None, c), (4, None), (5, None)], key=repr)


def test_pruning_keeps_similar_pairs():
    draw = np.random.default_rng(2)
    lost = 0
    for _ in range(300):
        common, own = draw.integers(0, 2**63, 160, dtype=np.uint64), draw.integers(0, 2**63, 40, dtype=np.uint64)
        a, b = (np.frombuffer(signature(np.concatenate([common, x])), np.uint8) for x in (own[:20], own[20:]))
        lost += any((a[:k] == b[:k]).sum() < least_matches(k) for k in range(26, HASHES + 1, 26))
    assert lost == 0
    assert least_matches(130) > 70


def test_components(spark):
    draw = random.Random(3)
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(draw.randrange(200, 260),) * 2 for _ in range(3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}


def test_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(map(tuple, near_duplicates(docs).collect())) == plain(rows)


def test_tables_of_the_corpus_are_not_gathered_in_the_driver(spark):
    docs = spark.createDataFrame([(k, f"one two three four five six {k % 3}") for k in range(9)], "doc_id long, text string")
    for found in (near_duplicates(docs), keep_one_of_each(docs)):
        assert "BroadcastHashJoin" not in found._jdf.queryExecution().toString()
