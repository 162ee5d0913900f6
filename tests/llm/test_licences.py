"""Licence names and notices against plain searches, and edited notices."""

from __future__ import annotations

import random

from pairlab.llm.licence_texts import NAMES, NOTICES
from pairlab.llm.licences import STRETCH_WORDS, LicenceAutomaton, licence_mentions, split_words


def test_stretches_same_as_searching_all_notices():
    draw = random.Random(13)
    for _ in range(150):
        names = {" ".join(draw.choices("abc", k=draw.randint(1, 4))): str(k) for k in range(3)}
        automaton = LicenceAutomaton(names, [(str(k), " ".join(draw.choices("abc", k=draw.randint(5, 30)))) for k in range(3)])
        templates = [words for _, words in automaton.templates]
        words = [w.encode() for w in draw.choices("abcd", weights=[9, 9, 9, 1], k=60)]

        def places(stretch: list[bytes], templates: list[list[bytes]] = templates) -> list[tuple[int, int]]:
            return [(t, k + len(stretch)) for t, x in enumerate(templates) for k in range(len(x)) if x[k:k + len(stretch)] == stretch]

        named, stretches = automaton.scan(words)
        assert sorted(named) == [(t, k) for t in range(len(names)) for k in range(60) if words[k:k + len(templates[t])] == templates[t]]
        longest = [max(n for n in range(end + 1) if not n or places(words[end - n:end])) for end in range(61)]
        want = [(end, longest[end]) for end in range(61) if longest[end] >= STRETCH_WORDS and (end == 60 or longest[end + 1] <= longest[end])]
        assert [s[:2] for s in stretches] == want
        assert all(sorted(automaton.ends[state]) == places(words[end - n:end]) for end, n, state in stretches)


def test_names_and_edited_notices(spark):
    notices = dict(NOTICES)
    changed = split_words(notices["mit"])
    changed[60:63] = [b"with", b"a", b"few", b"other", b"words"]
    texts = [None, "", "Released under the (MIT) license. cc-by, CC  BY", b" ".join(changed).decode(), " ".join(notices["isc"].split()[:20]),
             "before " + notices["zlib"] + " between " + notices["zlib"], "under the terms of the sale, to any person"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id int, text string, names int")
    found = {r.doc_id: r for r in licence_mentions(docs).collect()}
    assert [tuple(x) for x in found[2].names] == [("mit", 3), ("cc-by", 5), ("cc-by", 7)] and found[2].score == 1.0
    n = len(split_words(notices["mit"]))
    assert [(s.label, s.start, s.end) for s in found[3].spans] == [("mit", 0, n + 2)] and 0.9 < found[3].score < 1
    assert not found[4].spans and 0 < found[4].score < 0.5
    size = len(split_words(notices["zlib"]))
    assert [(s.label, s.start, s.end) for s in found[5].spans] == [("zlib", 1, size + 1), ("zlib", size + 2, 2 * size + 2)]
    assert all((found[k].n_words, found[k].names, found[k].spans, found[k].score) == (0, [], [], 0.0) for k in (0, 1))
    assert not found[6].spans and not found[6].names


def test_long_text_repeated_rows_and_empty_table(spark):
    text = f"{next(iter(NAMES))} and " * 50_000 + dict(NOTICES)["bsd"] * 200
    docs = spark.createDataFrame([(1, text), (1, text), (None, "plain")], "doc_id long, text string")
    found = licence_mentions(docs).collect()
    assert sorted((len(r.names), len(r.spans)) for r in found) == [(0, 0), (50_000, 200), (50_000, 200)]
    assert licence_mentions(docs.limit(0)).collect() == []
