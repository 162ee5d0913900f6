"""Token files: exact round trips of blocks, files and whole tables."""

from __future__ import annotations

import io
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pairlab.llm.token_files import (BLOCK, TokenFileWriter, decode_blocks, encode_blocks, read_token_file,
                                     read_token_files, write_token_files)
from pairlab.llm.tokens import vocabulary_path


@pytest.mark.parametrize("top", [1, 2, 300, 49_408, 2**32])
def test_blocks_round_trip(top):
    draw = np.random.default_rng(top)
    ids = draw.integers(0, top, 5 * BLOCK, dtype=np.uint64).astype("<u4")
    ids[::97] = top - 1
    ids[BLOCK:2 * BLOCK] = 7 % top
    ids[2 * BLOCK:3 * BLOCK] %= 5
    words, index = encode_blocks(ids)
    assert (decode_blocks(words, index) == ids).all()
    assert (decode_blocks(words[index["start"][3]:], index[3:]) == ids[3 * BLOCK:]).all()


def test_rare_large_ids_do_not_widen_a_block():
    ids = np.arange(BLOCK, dtype="<u4") % 16
    ids[:20] = 40_000
    words, index = encode_blocks(ids)
    assert index["width"][0] == 4 and index["exceptions"][0] == 20 and len(words) == 64 + 20


def test_file_round_trip():
    draw = np.random.default_rng(3)
    docs = [(k if k else None, draw.integers(0, 49_408, n).astype("<u4").tobytes())
            for k, n in enumerate([1, 5, 1023, 1, 0, 2_500_000, 3, 1024])]
    out = io.BytesIO()
    writer = TokenFileWriter(out)
    for doc_id, ids in docs:
        writer.add(doc_id, ids)
    writer.close()
    assert list(read_token_file(pa.BufferReader(out.getvalue()))) == docs


def test_tables_are_read_back_in_order(spark, tmp_path):
    texts = {5: "b a", 1: None, 3: "", 2: "Some longer text, with marks. " * 300, 9: "\n \t", -4: "<|endoftext|> x"}
    rows = [(k, t, 1) for k, t in texts.items()] + [(5, "b a", 1), (None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int")
    got = read_token_files(write_token_files(docs, vocabulary_path(), f"file://{tmp_path}/out")).collect()
    tokenizer, start, want = Tokenizer.from_file(vocabulary_path()), 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(write_token_files(docs, vocabulary_path(), str(tmp_path / "out"))).collect() == []
