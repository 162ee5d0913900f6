"""Multi-index hashing against a comparison with every code."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pairlab.llm import binary_codes
from pairlab.llm.binary_codes import nearest_codes, sign_code


def brute_force(rows: set, queries: set, k: int) -> set:
    out = set()
    for q, code in queries:
        near = sorted(((code ^ c) & (2**64 - 1)).bit_count() * 2**32 + i for i, c in rows if i != q)[:k]
        out |= {(q, n + 1, x % 2**32, x >> 32) for n, x in enumerate(near)}
    return out


@pytest.mark.parametrize("block", [64, 32_768])
def test_same_as_comparing_with_every_code(spark, monkeypatch, block):
    monkeypatch.setattr(binary_codes, "BLOCK_CODES", block)
    monkeypatch.setattr(binary_codes, "TASK_QUERIES", 20)
    draw = random.Random(6)
    centres = [draw.getrandbits(64) for _ in range(6)]
    codes = [c ^ sum(1 << b for b in draw.sample(range(64), draw.choice([0, 0, 1, 3, 9, 25]))) for c in centres for _ in range(60)]
    rows = [(i, c - (c >> 63 << 64), "x") for i, c in enumerate([*codes, *[centres[0]] * 50])]
    df = spark.createDataFrame([*rows, *rows[:5], (None, 5, "x"), (900, None, "x")], "id long, code long, rank string")
    got = nearest_codes(df, df.where("id % 7 = 0"), k=4)
    assert got.columns == ["id", "rank", "neighbour", "distance"]
    known = {(i, c) for i, c, _ in rows}
    assert {tuple(r) for r in got.collect()} == brute_force(known, {r for r in known if r[0] % 7 == 0}, 4)


def test_few_or_no_rows(spark):
    df = spark.createDataFrame([(1, 0), (2, -1)], "id long, code long")
    assert [tuple(r) for r in nearest_codes(df, df).orderBy("id").collect()] == [(1, 1, 2, 64), (2, 1, 1, 64)]
    assert nearest_codes(df.limit(0), df).collect() == []
    assert nearest_codes(df, df.limit(0)).collect() == []


def test_sign_code(spark):
    df = spark.createDataFrame([([0.5, -1.0, 0.0, 2.0],), (None,), ([1.0] * 64,)], "v array<float>")
    assert [r[0] for r in df.select(sign_code("v").alias("c")).collect()] == [0b1001, None, -1]
    assert df.select(F.bit_count(sign_code("v"))).first()[0] == 2
