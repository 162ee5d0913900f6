"""Repeated lines against a comparison of all pairs by the plain edit distance table."""

from __future__ import annotations

import random

import pytest

from pairlab.llm import line_dedup
from pairlab.llm.line_dedup import drop_repeated_lines, edit_distance, repeated_lines


def plain_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def edited(draw: random.Random, text: str, edits: int) -> str:
    chars = list(text)
    for _ in range(edits):
        k = draw.randrange(len(chars))
        match draw.randrange(3):
            case 0:
                chars[k] = draw.choice("abcxyz")
            case 1:
                del chars[k]
            case 2:
                chars.insert(k, draw.choice("abcxyz"))
    return "".join(chars)


@pytest.mark.parametrize("most", [1, 2, 3, 5])
def test_edit_distance(most):
    draw = random.Random(most)
    for _ in range(3000):
        a = "".join(draw.choices("abc", k=draw.randrange(1, 30)))
        b = edited(draw, a, min(len(a) - 1, draw.randrange(0, 7))) if draw.random() < 0.8 else "".join(draw.choices("abc", k=draw.randrange(0, 30)))
        assert edit_distance(a, b, most) == min(plain_distance(a, b), most + 1)


@pytest.mark.parametrize("size", [5, 4000])
def test_same_as_comparing_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(line_dedup, "BUCKET_LINES", size)
    monkeypatch.setattr(line_dedup, "GROUP_LINES", size)
    draw = random.Random(9)
    pool = ["".join(draw.choices("abcdefgh ", k=draw.choice([21, 30, 39, 41, 44, 60, 300]))) for _ in range(18)] + ["short line", "short lime", "", " \t"]
    texts = [None, ""] + ["\n".join(edited(draw, x, draw.choice([0, 0, 1, 2, 3])) if len(x) > 20 else x for x in draw.choices(pool, k=draw.randrange(1, 8)))
                          for _ in range(60)]
    docs = spark.createDataFrame([(k, t, "x", 0) for k, t in enumerate(texts)], "doc_id long, text string, node string, line int")
    lines = [(k, n, x) for k, t in enumerate(texts) for n, x in enumerate((t or "").split("\n")) if x.strip()]
    texts_near = {(a, b) for a in {x for *_, x in lines} for b in {x for *_, x in lines} if a != b and abs(len(a) - len(b)) <= 2
                  and min(len(a), len(b)) >= 20 and plain_distance(a, b) <= (2 if min(len(a), len(b)) >= 40 else 1)}
    near = [[j for j, b in enumerate(lines) if a[2] == b[2] or (a[2], b[2]) in texts_near] for a in lines]
    group, before = list(range(len(lines))), None
    while group != before:
        before, group = group, [min(group[j] for j in near[i]) for i in range(len(lines))]
    start = [min(j for j, b in enumerate(lines) if b[2] == a[2]) for a in lines]  # where the same text first stands
    earliest = [min(start[j] for j in near[i]) for i in range(len(lines))]
    goes = [start[i] != i or e != i and earliest[e] == e for i, e in enumerate(earliest)]
    links = [len({lines[j][2] for j in near[i]}) - 1 for i in range(len(lines))]
    want = sorted((*lines[i][:2], *lines[g][:2], lines[i][2] == lines[g][2], links[i], goes[i]) for i, g in enumerate(group) if g != i)
    assert all(any(not goes[j] for j in near[i]) for i in range(len(lines)) if goes[i] and start[i] == i)
    assert not all(goes[i] for i, g in enumerate(group) if g != i)
    assert len({w[2:4] for w in want}) > 8 and not all(w[4] for w in want)
    assert sorted(map(tuple, repeated_lines(docs).drop("doc").collect())) == want
    cleaned = drop_repeated_lines(docs)
    assert cleaned.columns == docs.columns
    gone = {w[:2] for w in want if w[-1]}
    left = {k: t if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if (k, n) not in gone) for k, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in cleaned.collect()} == {k: t for k, t in left.items() if not (texts[k] or "").strip() or t.strip()}


def test_repeated_rows_long_texts_and_empty_table(spark):
    long = "word " * 500_000
    docs = spark.createDataFrame([(1, "one line\nother"), (1, "one line\nother"), (4, "other"), (2, long), (3, long + "!")], "doc_id long, text string")
    assert sorted(map(tuple, repeated_lines(docs).drop("doc").collect())) == [(3, 0, 2, 0, False, 1, True), (4, 0, 1, 1, True, 0, True)]
    assert repeated_lines(docs.limit(0)).collect() == []
