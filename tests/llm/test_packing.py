"""Packing: every piece placed once, sequences gapless and within size, the reduction optimal."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pairlab.llm.packing import dominant_set, pack_documents, plan_sequences
from pairlab.llm.tokens import vocabulary_path


def fewest(lengths: list[int], capacity: int) -> int:
    """Fewest sequences for a few pieces, by trying every arrangement."""
    best = len(lengths)

    def place(k: int, rooms: tuple[int, ...]) -> None:
        nonlocal best
        if len(rooms) >= best and k < len(lengths):
            return
        if k == len(lengths):
            best = min(best, len(rooms))
            return
        for i, room in enumerate(rooms):
            if room >= lengths[k] and room not in rooms[:i]:
                place(k + 1, (*rooms[:i], room - lengths[k], *rooms[i + 1:]))
        place(k + 1, (*rooms, capacity - lengths[k]))

    place(0, ())
    return best


def test_fixed_sets_keep_the_optimum():
    draw, fixed = random.Random(1), 0
    for _ in range(400):
        capacity = draw.choice([10, 17, 30])
        lengths = sorted((draw.randint(1, capacity) for _ in range(draw.randint(1, 8))), reverse=True)
        counts = np.bincount(lengths, minlength=capacity + 1)
        chosen = dominant_set(counts, lengths[0], capacity)
        if chosen:
            fixed += 1
            rest = list((Counter(lengths) - Counter(chosen)).elements())
            assert sum(chosen) <= capacity
            assert 1 + fewest(sorted(rest, reverse=True), capacity) == fewest(lengths, capacity)
    assert fixed > 200


def test_plan_fills_sequences_almost_completely():
    draw = random.Random(2)
    lengths = Counter(min(2048, int(draw.lognormvariate(6, 1.2)) + 1) for _ in range(30_000))
    plan = plan_sequences(dict(lengths), 2048)
    t = plan.table()
    placed = Counter()
    for size, groups in [*plan.full, *(g for gs in plan.open.values() for g in gs)]:
        assert sum(a * b for a, _, b in groups) <= 2048
        for length, _, each in groups:
            placed[length] += size * each
    assert placed == lengths
    least = -(-sum(a * b for a, b in lengths.items()) // 2048)
    assert t["sequence"].max() + 1 <= 1.001 * least + 2


def test_documents_are_packed_whole(spark):
    texts = {1: "a b c", 2: None, 3: "", 4: "Word, " * 3000, 5: "a b c", 6: "x" * 5000, 7: "Ünï ©ode\n\tdon't <|endoftext|>"}
    rows = [(k, t, "clash", 0) for k, t in texts.items()] + [(1, "a b c", "clash", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string, number int")
    got = pack_documents(docs, vocabulary_path()).collect()
    tokenizer = Tokenizer.from_file(vocabulary_path())
    want = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for k in range(0, len(ids), 2048):
            piece = np.array(ids[k:k + 2048], dtype="<u4").tobytes()
            want[doc_id, k // 2048, k, len(piece) // 4, zlib.crc32(piece)] += 1
    assert Counter(tuple(r[:5]) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048


@pytest.mark.parametrize("text", ["İstanbul ΑΣ Σ", "é a b", "\x1cx\x1dy", "a\r\nb\x0bc", "日本語 テキスト", "it's we'LL", "²½ x²"])
def test_encoder_matches_the_tokenizer(text):
    from pairlab.llm.tokens import TextEncoder

    got = next(TextEncoder(vocabulary_path()).encode([text]))
    assert np.frombuffer(got, "<u4").tolist() == Tokenizer.from_file(vocabulary_path()).encode(text, add_special_tokens=False).ids


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, vocabulary_path()).collect() == []
