"""Merge dropout: the library's ids without it, varied and lossless pieces with it."""

from __future__ import annotations

import os

import numpy as np
import pytest
import xxhash
from sentencepiece import SentencePieceProcessor

from pairlab.llm import merge_dropout
from pairlab.llm.merge_dropout import DropoutEncoder, encode_documents, keyed_hash, mixed, model_path

TEXTS = ["Hello world", "  two  spaces ", "a\n\n b\t", "été straße ñandú 日本語 🙂", " ", "x" * 3000, "▁ sign ▁", "\x00\x1f", "don't 12,345.67!"]


@pytest.mark.parametrize("text", [t for t in TEXTS if "▁" not in t and "\x00" not in t])
def test_no_dropout_equals_the_library(text):
    assert DropoutEncoder(model_path(), rate=0).encode(text).tolist() == SentencePieceProcessor(model_file=model_path()).encode(text)


def test_documents_without_dropout_equal_the_library(spark, sf001):
    library, encoder = SentencePieceProcessor(model_file=model_path()), DropoutEncoder(model_path(), rate=0)
    for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("doc_id % 10 = 0").collect():
        assert encoder.encode(r.text).tolist() == library.encode(r.text or "")


@pytest.mark.parametrize("rate", [0, 0.1, 0.5, 1])
def test_every_text_comes_back(rate):
    encoder = DropoutEncoder(model_path(), rate=rate)
    assert all(encoder.decode(encoder.encode(t, key)) == t for t in TEXTS for key in range(5))


def test_dropout_varies_by_document_and_repeats_by_seed():
    text = "international organisation of standard measurements " * 20
    one, same, other = (DropoutEncoder(model_path(), 0.1, seed) for seed in (1, 1, 2))
    assert one.encode(text, 5).tolist() == same.encode(text, 5).tolist()
    assert one.encode(text, 5).tolist() != one.encode(text, 6).tolist()
    assert one.encode(text, 5).tolist() != other.encode(text, 5).tolist()
    assert len(DropoutEncoder(model_path(), 0).encode(text)) < len(one.encode(text)) < len(DropoutEncoder(model_path(), 1).encode(text))


def test_words_encoded_together_equal_words_encoded_alone():
    encoder = DropoutEncoder(model_path(), rate=0.3)
    words = [w for t in TEXTS for w in (" international", " organisation", "  two", " a", " ", *t.split(" ")) if encoder.plain(w)]
    keys = mixed(np.arange(len(words), dtype=np.uint64), 5)
    for some, each in ((keys, keys.tolist()), (None, [None] * len(words))):
        sizes, ids, *_ = encoder.short_word_ids(words, some)
        alone = [encoder.word_ids(word, key)[0] for word, key in zip(words, each, strict=True)]
        assert sizes.tolist() == [len(a) for a in alone] and ids.tolist() == sum(alone, [])


def test_every_occurrence_has_its_own_draws():
    encoder, word, times = DropoutEncoder(model_path(), rate=0.1), " international", 4000
    merges = encoder.word_ids(word)[1]
    ids = encoder.encode((word * times)[1:], 3).tolist()
    keys = mixed(np.arange(times, dtype=np.uint64), xxhash.xxh64_intdigest("3", encoder.seed)).tolist()
    alone = [encoder.word_ids(word, key)[0] for key in keys]
    assert ids == sum(alone, [])
    assert len(set(map(tuple, alone))) > 30
    skipped = np.array([keyed_hash(np.array(merges, dtype=np.uint64), key) < encoder.limit for key in keys])
    assert (abs(skipped.mean(axis=0) - 0.1) < 0.03).all()
    assert abs(1 - skipped.any(axis=1).mean() - 0.9**len(merges)) < 0.04


def test_forgetting_words_changes_nothing(monkeypatch):
    texts, keys = [*TEXTS, None] * 3, list(range(3 * len(TEXTS) + 3))
    expected = [ids.tolist() for ids in DropoutEncoder(model_path()).encode_all(texts, keys)]
    monkeypatch.setattr(merge_dropout, "KEEP_WORDS", 3)
    monkeypatch.setattr(merge_dropout, "BATCH_CHARS", 10)
    assert [ids.tolist() for ids in DropoutEncoder(model_path()).encode_all(texts, keys)] == expected


def test_tables(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, "no id", "x"), (3, "word " * 50_000, "x"), (3, "again", "x"), (3, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = encode_documents(docs, model_path()).collect()
    assert len(got) == 6 and all(r.lossless and r.n_ids == len(r.ids) for r in got)
    assert [r.n_ids for r in got if r.doc_id in (1, 2)] == [0, 0]
    assert encode_documents(docs.limit(0), model_path()).collect() == []
