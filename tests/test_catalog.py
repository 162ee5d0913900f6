"""Current-version rules on made-up listing rows, including a tie that only content decides."""

from __future__ import annotations

import datetime as dt

from pairlab.operators.catalog import current_files, current_listing, duplicate_file_content, list_raw_files
from pairlab.sources.tables import IMAGE_FILES


def _files(spark, rows):
    return spark.createDataFrame(rows, IMAGE_FILES)


def test_tie_on_times_goes_to_greater_content(spark):
    # Made-up listing rows: one path listed with two different contents at the same times.
    t = dt.datetime(2026, 3, 1)
    rows = [("raw/a/1.png", t, t, 3, b"abc"), ("raw/a/1.png", t, t, 4, b"abd!"), ("raw/a/1.png", t, t, 4, b"abd!"),
            ("raw/a/2.png", t, t, 1, b"x")]
    got = sorted(map(tuple, current_listing(_files(spark, rows), True).select("path", "length", "versions").collect()))
    assert got == [("raw/a/1.png", 4, 2), ("raw/a/2.png", 1, 1)]


def test_later_landing_wins_and_copies_group(spark):
    t1, t2 = dt.datetime(2026, 3, 1), dt.datetime(2026, 4, 1)
    rows = [("raw/cards/1.png", t1, t1, 2, b"aa"), ("raw/cards/1.png", t1, t2, 3, b"bbb"),
            ("raw/cards/2 (copy).png", t1, t1, 3, b"bbb"), ("raw/gallery-a/e.png", t1, t1, 0, b"")]
    listed = {r.path: r for r in list_raw_files(_files(spark, rows)).collect()}
    assert listed["raw/cards/1.png"].length == 3 and listed["raw/cards/1.png"].versions == 2
    assert listed["raw/cards/1.png"].split == "test" and listed["raw/gallery-a/e.png"].split == "train"
    dup = duplicate_file_content(_files(spark, rows)).collect()
    assert [(r.first_path, r.n_paths, r.paths) for r in dup] == [("raw/cards/1.png", 2, ["raw/cards/1.png", "raw/cards/2 (copy).png"])]


def test_merge_batches_day_by_day_matches_one_pass_report(spark, odd, tmp_path):
    """Replaying a few landing days through the catalog merge gives the windowed report's counts,
    and merging a day twice changes nothing."""
    import os

    from pyspark.sql import functions as F

    from pairlab.operators.catalog import merge_batch, merge_daily_file_batches
    from pairlab.sources import tables

    files = tables.image_files(spark, odd).withColumn("day", F.to_date("landed_at"))
    report = {r.day: (r.inserted, r.updated, r.unchanged) for r in merge_daily_file_batches(files.drop("day"))[0].collect()}
    days = sorted(report)[:6]
    catalog = None
    for i, day in enumerate(days):
        merged, counts = merge_batch(catalog, files.where(F.col("day") == day).drop("day"))
        path = os.path.join(tmp_path, f"v{i}")
        merged.write.parquet(path)
        catalog = spark.read.parquet(path)
        c = counts.first()
        assert (c.inserted, c.updated, c.unchanged) == report[day]
        again, _ = merge_batch(catalog, files.where(F.col("day") == day).drop("day"))
        assert sorted(map(tuple, again.collect())) == sorted(map(tuple, catalog.collect()))


def test_bytes_of_paths_listed_once_are_not_shuffled(spark, tmp_path):
    t = dt.datetime(2026, 3, 1)
    rows = [(f"raw/a/{k % 7}.png", t, t, k, bytes([k])) for k in range(9)]
    _files(spark, rows).write.parquet(str(tmp_path / "files"))
    current = current_files(spark.read.schema(IMAGE_FILES).parquet(str(tmp_path / "files")))
    assert sorted((r.path, bytes(r.content)) for r in current.collect()) == [
        (f"raw/a/{k}.png", bytes([k + 7 if k < 2 else k])) for k in range(7)]
    single = current._jdf.queryExecution().optimizedPlan().children().head()
    assert "LeftAnti" in single.toString() and "strategy=broadcast" in single.toString()
