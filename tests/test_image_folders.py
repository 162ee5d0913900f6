"""Folders of real image files: PNG and JPEG in, class folders out, on a path given as a URI."""

from __future__ import annotations

import numpy as np

from pairlab.functions import png
from pairlab.plans import image_folders
from pairlab.session import small_files_together
from pairlab.streaming import jobs


def _jpeg(spark, path, colour: int) -> None:
    """A made-up picture of one colour, encoded by the JVM."""
    jvm = spark._jvm
    picture = jvm.java.awt.image.BufferedImage(40, 20, 1)
    for x in range(40):
        for y in range(20):
            picture.setRGB(x, y, colour)
    jvm.javax.imageio.ImageIO.write(picture, "jpg", jvm.java.io.File(str(path)))


def test_png_and_jpeg_files_whatever_their_names(spark, tmp_path):
    raw = tmp_path / "raw"
    for name in ("gallery-a", "cards", "other"):
        (raw / name).mkdir(parents=True)
    grey = png.encode(2, 2, 1, bytes([7] * 4))
    (raw / "gallery-a" / "12-a b%20$é.jpg").write_bytes(grey)  # a PNG all the same
    (raw / "gallery-a" / "088_x.png").write_bytes(grey)
    (raw / "gallery-a" / "088_x.jpeg").write_bytes(grey)       # both would become 088_x.png
    _jpeg(spark, raw / "cards" / "7-red.png", 0xFF0000)
    (raw / "cards" / "none.png").write_bytes(grey)
    (raw / "cards" / "5-text.png").write_bytes(b"made-up text")
    (raw / "cards" / "6-empty.png").write_bytes(b"")
    (raw / "cards" / ".9-hidden.png").write_bytes(grey)
    (raw / "other" / "1.png").write_bytes(grey)
    out = f"file:{tmp_path}/out"
    found = {r.path: r for r in image_folders.ingest_image_folders(spark, str(raw), out, max_files=2).collect()}
    assert {p: (r.split, r.class_key, r.target) for p, r in found.items()} == {
        "gallery-a/12-a b%20$é.jpg": ("train", "12", "train_img/12/a$12-a b%20$é.png"),
        "cards/7-red.png": ("test", "7", "test_img/7/red.png")}
    assert bytes(found["gallery-a/12-a b%20$é.jpg"].data) == bytes([7, 7, 7, 255] * 1024)
    red = np.frombuffer(found["cards/7-red.png"].data, dtype=np.uint8).reshape(-1, 4)
    assert red[:, 0].min() > 240 and red[:, 1:3].max() < 15 and red[:, 3].min() == 255
    assert all((tmp_path / "out" / "class_folders" / r.target).is_file() for r in found.values())
    rejects = {r.path: r.reason for r in spark.read.parquet(f"{out}/rejects").collect()}
    assert rejects == {"gallery-a/088_x.png": "target_collision", "gallery-a/088_x.jpeg": "target_collision", "cards/5-text.png": "undecodable",
                       "cards/6-empty.png": "empty", "cards/.9-hidden.png": "hidden"}

    # Files that arrive after a stop are filed too, and nothing is filed twice.
    (tmp_path / "out" / "standardized" / "cards" / "8-late.png").write_bytes(png.encode(32, 32, 4, bytes(4096)))
    later = jobs.stream_class_folders(spark, f"{out}/standardized", f"{out}/class_folders").collect()
    assert sorted(r.path for r in later) == ["cards/7-red.png", "cards/8-late.png", "gallery-a/12-a b%20$é.png"]
    log = spark.read.option("recursiveFileLookup", "true").parquet(f"{out}/class_folders/filed")
    assert {(r.path, r.reason) for r in log.where("reason is not null").collect()} == {("cards/none.png", "no_class"), ("other/1.png", "unknown_collection")}
    assert log.count() == 5


def test_tasks_take_many_small_files(spark, tmp_path):
    for k in range(200):
        (tmp_path / f"{k}.png").write_bytes(png.encode(1, 1, 1, bytes([k])))
    small_files_together(spark)
    spark.sparkContext.setJobGroup("many-small-files", "")
    files = spark.read.format("binaryFile").load([str(p) for p in tmp_path.glob("*.png")])
    assert files.select("content").distinct().count() == 200
    status, cores = spark.sparkContext.statusTracker(), spark.sparkContext.defaultParallelism
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup("many-small-files") for s in status.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages if s) <= 4 * cores
