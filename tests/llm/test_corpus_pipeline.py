"""The stages hand documents on, and what they decide holds in the end.  The credential is made up."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    draw = random.Random(11)

    def text(words: int) -> str:
        return " ".join("".join(draw.choices("aeioubcdlmnrst", k=draw.randint(2, 8))) for _ in range(words))

    long = text(200).split()
    changed = [*long[:100], "changed", *long[101:]]
    rows = [(k, text(60), "xx", "s", 0) for k in range(20)]
    rows += [(30, " ".join(long), "xx", "s", 0), (31, " ".join(changed), None, "s", 0), (32, rows[3][1], "xx", None, 0),
             (33, None, "xx", "s", 0), (34, "1234 5678", "xx", "s", 0), (35, "mine " + text(30) + " password=abcdef123456", "xx", "s", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns, counts = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns, name
        docs.write.parquet(out := os.path.join(tmp_path, name))
        docs = spark.read.parquet(out)
        counts.append(docs.count())
    assert counts == [24, 23, 22, 22]
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == {*range(20), 30, 35} and "password" not in kept[35]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(kept)
