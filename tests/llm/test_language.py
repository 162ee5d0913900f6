"""Language profiles: held-out accuracy, defined results for odd rows, and binding by definition."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from pairlab.llm.language import (SYMBOLS, bundle, document_languages, keep_known_languages, language_of, learn_profiles,
                                  letter_vectors, symbols_by_code_point, trigrams)

WORDS = {"xx": ["tora", "mikan", "suru", "hako", "neko"], "yy": ["brecht", "stolz", "grund", "pfad", "zwerg"]}


def made_up_text(lang: str, words: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang]) for _ in range(words))


def test_bundle_follows_the_definition():
    text = "Ab, cba ñ"
    symbol = [0, *(int(symbols_by_code_point()[ord(c)]) for c in "Ab"), 0, *(int(symbols_by_code_point()[ord(c)]) for c in "cba"),
              0, int(symbols_by_code_point()[ord("ñ")]), 0]
    letters = letter_vectors()[2].astype(int)
    want = sum(np.roll(letters[a], 2) * np.roll(letters[b], 1) * letters[c]
               for a, b, c in zip(symbol, symbol[1:], symbol[2:], strict=False))
    assert trigrams(text).max() < SYMBOLS**3
    assert (bundle([trigrams(text)], [0], 1)[0] == want).all()


def test_odd_rows_have_defined_results(spark):
    rows = [(k, made_up_text(lang, 30, k), lang, "x") for k in range(20) for lang in WORDS]
    rows += [(90, None, "xx", "x"), (91, "", "yy", "x"), (92, "12 + 3 = 15", "yy", "x"), (93, made_up_text("yy", 60_000, 1), None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    profiles = learn_profiles(docs)
    got = {r.doc_id: r for r in docs.where("doc_id >= 90").select("doc_id", language_of("text", profiles).alias("f")).select("doc_id", "f.*").collect()}
    assert [got[k].lang_pred for k in range(90, 94)] == ["und", "und", "und", "yy"]
    assert got[90].score == 0 and 0.5 < got[93].score <= 1
    kept = keep_known_languages(spark, docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(20), 93}


def test_texts_like_no_language_go(spark):
    """Letter junk and a language without labels, both made up."""
    draw = random.Random(2)
    rows = [(k * 10 + n, made_up_text(lang, 30, k), lang) for k in range(40) for n, lang in enumerate(WORDS)]
    rows += [(900 + k, "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=2000)), draw.choice([None, "xx"]) if k % 4 else None) for k in range(8)]
    rows += [(950, "живот вода хлеб солнце " * 40, None), (951, made_up_text("xx", 8, 77), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in keep_known_languages(spark, docs).collect()} == {r[0] for r in rows if r[0] < 900} | {951}


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    profiles = learn_profiles(docs)
    assert docs.select(language_of("text", profiles).alias("f")).first().f.lang_pred == "und"
    assert keep_known_languages(spark, docs).count() == 1
    assert learn_profiles(docs.limit(0)).languages == []


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    got = document_languages(spark, sf001)
    assert got.count() == docs.count()
    judged = got.join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null and lang_pred != 'und'")
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95
