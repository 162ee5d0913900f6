"""Streams end equal to the batch jobs, and a restart neither repeats nor skips input."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from pairlab.plans import raw_images
from pairlab.sources import tables
from pairlab.streaming import jobs
from pairlab.streaming.tracker import track_paths


def _land(spark, df, time_col, folder):
    """Write the rows as one folder per day, file times in day order (test input)."""
    df.withColumn("d", F.to_date(time_col)).repartition("d").write.partitionBy("d").parquet(folder)
    for entry in sorted(os.listdir(folder)):
        if entry.startswith("d="):
            stamp = dt.datetime.strptime(entry[2:], "%Y-%m-%d").replace(tzinfo=dt.timezone.utc).timestamp()
            for name in os.listdir(os.path.join(folder, entry)):
                os.utime(os.path.join(folder, entry, name), (stamp, stamp))
    return folder


def test_class_filing_equals_batch_and_survives_restart(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-test-")
    files = tables.image_files(spark, odd)
    full = _land(spark, files, "landed_at", os.path.join(work, "all"))
    # First run sees only the early days; the rest land before the restart.
    landing = os.path.join(work, "landing")
    days = sorted(d for d in os.listdir(full) if d.startswith("d="))
    os.makedirs(landing)
    for d in days[: len(days) // 2]:
        shutil.copytree(os.path.join(full, d), os.path.join(landing, d), copy_function=shutil.copy2)
    out = os.path.join(work, "out")
    first = jobs.stream_group_by_class(spark, landing, out, max_files=3).count()
    for d in days[len(days) // 2:]:
        shutil.copytree(os.path.join(full, d), os.path.join(landing, d), copy_function=shutil.copy2)
    stream = jobs.stream_group_by_class(spark, landing, out, max_files=3)
    batch = raw_images.file_raw_images_by_class(spark, odd).select("path", "class_key", "target")
    got = sorted(map(tuple, stream.collect()))
    assert first <= len(got)
    assert got == sorted(map(tuple, batch.collect()))
    assert len({g[0] for g in got}) == len(got)
    preview = jobs.stream_preview(spark, out, groups=2).collect()
    assert preview and all(len(r.targets) >= 1 for r in preview)
    per_batch = {}
    for r in preview:
        per_batch[r.batch] = per_batch.get(r.batch, 0) + 1
    assert max(per_batch.values()) <= 2


def test_images_of_one_large_file_are_opened_by_many_tasks(spark, odd, tmp_path, capsys):
    tables.image_files(spark, odd).coalesce(1).write.parquet(str(tmp_path / "landing"))
    track_paths(jobs.read_landing(spark, str(tmp_path / "landing"), tables.IMAGE_FILES)).explain()
    plan = capsys.readouterr().out
    # The only Python step comes after rows are spread by path, which also serves the state.
    assert "FlatMapGroupsInPandasWithState" in plan and "EvalPython" not in plan
    assert plan.count("Exchange hashpartitioning(path") == 1


def test_paths_are_tracked_without_pixels(spark, odd, tmp_path):
    tables.image_files(spark, odd).write.parquet(str(tmp_path / "landing"))
    changes = track_paths(jobs.read_landing(spark, str(tmp_path / "landing"), tables.IMAGE_FILES), with_pixels=False)
    changes.writeStream.format("memory").queryName("tracked").trigger(availableNow=True).start().awaitTermination()
    found = spark.table("tracked").where("status = 'ok'")
    assert found.where("height > 0").count() == found.count() > 0 == found.where("data is not null").count()


def test_counts_feed_and_volume(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-test-")
    files = tables.image_files(spark, odd)
    landing = _land(spark, files, "landed_at", os.path.join(work, "landing"))
    fed = jobs.stream_raw_files(spark, landing, os.path.join(work, "feed"), max_files=5)
    assert fed.count() == files.count()
    counts = {r.class_key: r.images for r in jobs.stream_class_counts(spark, landing, os.path.join(work, "counts")).collect()}
    batch = raw_images.class_counts_by_collection(spark, odd).groupBy("class_key").agg(F.sum("images").alias("n"))
    assert counts == {r.class_key: r.n for r in batch.collect()}
    vol = {r.day: r for r in jobs.stream_landing_volume(spark, landing, os.path.join(work, "vol"), max_files=5).collect()}
    exp = files.groupBy(F.to_date("landed_at").alias("day")).agg(F.count("*").alias("f"), F.sum("length").alias("b"),
                                                                  F.count_distinct("path").alias("p")).collect()
    assert {r.day: (r.f, r.b, r.p) for r in exp} == {d: (r.files, r.bytes, r.paths) for d, r in vol.items()}
    closed = {r.day: r.closed for r in jobs.landing_days_closed(spark, os.path.join(work, "vol")).collect()}
    last = max(closed)
    assert closed[last] is False and all(v for d, v in closed.items() if d < last)


def test_embedding_stream_matches_batch_embedding(spark, odd):
    """Streamed embeddings equal the batch path: standardise, then embed with the same checkpoint."""
    import numpy as np

    from pairlab.operators import checkpoints as ck
    from pairlab.operators import scoring as sc

    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = _land(spark, tables.image_files(spark, odd), "landed_at", os.path.join(work, "landing"))
    params = tables.model_params(spark, odd)
    got = {r.path: r for r in jobs.stream_embed_landed_images(spark, landing, params, "m-reg-0419",
                                                                os.path.join(work, "emb"), max_files=7).collect()}
    std = raw_images.standardize_raw_images(spark, odd, out_dir=os.path.join(work, "std"))
    manifest = {r.path: r.class_key for r in raw_images.file_raw_images_by_class(spark, odd).collect()}
    models = [m for m in ck.collect_models(params) if m[0] == "m-reg-0419"]
    want = {r.image_id: r.embedding for r in sc.embed_with(
        std.select(F.col("path").alias("image_id"), "data"), models).collect()}
    assert set(got) == set(manifest)
    for path, row in got.items():
        assert row.class_key == manifest[path]
        if path in want:
            assert np.allclose(row.embedding, want[path], atol=1e-12)


def test_feed_restart_neither_repeats_nor_skips(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-test-")
    full = _land(spark, tables.image_files(spark, odd), "landed_at", os.path.join(work, "all"))
    days = sorted(d for d in os.listdir(full) if d.startswith("d="))
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    out = os.path.join(work, "feed")
    for part in (days[:len(days) // 3], days[len(days) // 3:]):
        for d in part:
            shutil.copytree(os.path.join(full, d), os.path.join(landing, d), copy_function=shutil.copy2)
        fed = jobs.stream_raw_files(spark, landing, out, max_files=4)
    want = tables.image_files(spark, odd).select("path", "landed_at", "modification_time", "length")
    assert sorted(map(tuple, fed.collect())) == sorted(map(tuple, want.collect()))
