"""Batch tables under a plain path and a URI, with repeated and interrupted batches."""

from __future__ import annotations

import os

import pytest

from pairlab.streaming.tables import batch_path, completed_batches, read_batches, write_once


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_every_batch_counts_once(spark, tmp_path, scheme):
    root = f"{scheme}{tmp_path}/table"
    assert read_batches(spark, root, "id long").count() == 0
    assert write_once(spark.range(2), batch_path(root, 0))
    assert not write_once(spark.range(2), batch_path(root, 0))
    assert write_once(spark.range(2, 3), batch_path(root, 1))
    assert sorted(r.id for r in read_batches(spark, root, "id long").collect()) == [0, 1, 2]


def test_an_interrupted_batch_is_written_again(spark, tmp_path):
    root = str(tmp_path / "table")
    write_once(spark.range(5), batch_path(root, 0))
    os.remove(os.path.join(completed_batches(spark, root)[0], "_SUCCESS"))
    assert read_batches(spark, root, "id long").count() == 0
    assert write_once(spark.range(5), batch_path(root, 0))
    assert read_batches(spark, root, "id long").count() == 5
