"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from pairlab.llm.spelling import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(texts: list[str | None]) -> set[tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: x if x and words[x] >= 2 * words[w] else None for w, x in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_same_as_comparing_all_words(spark):
    draw = random.Random(12)
    words = ["".join(draw.choices("aaabÉ", k=draw.choice([4, 5, 6]))) for _ in range(150)]
    texts = [None, "", "12 × 3 ÷ 4"] + [draw.choice([" ", ", ", "\n", "𝒳"]).join(draw.choices(words, weights=[1.05**k for k in range(150)], k=60)) for _ in range(60)]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    want = expected(texts)
    assert sum(w[4] > 1 for w in want) > 20 and any(w[2] != w[1] for w in want if w[1])
    found = list(map(tuple, spelling_variants(docs).collect()))
    assert set(found) == want and len(found) == len(want)


def test_long_chains_of_forms_and_empty_table(spark):
    words = ["aaaaaa", "baaaaa", "bbaaaa", "bbbaaa", "bbbbaa", "bbbbba", "bbbbbb"]
    docs = spark.createDataFrame([(f"{w} " * (3 * 2**k),) for k, w in enumerate(words)], "text string")
    assert {tuple(r)[:3] for r in spelling_variants(docs).collect()} == {(w, f, "bbbbbb") for w, f in zip(words, [*words[1:], None], strict=True)}
    assert spelling_variants(docs.limit(0)).collect() == []
