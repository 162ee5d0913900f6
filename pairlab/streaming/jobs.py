"""Streaming jobs: feed, file by class, count classes, landing volume, history, embeddings.

Every job takes the landing folder to read, an output folder it owns, and the bound on
files per micro-batch.  Checkpoints live under ``<out>/_checkpoint``; a job restarted with
the same output folder resumes where it stopped.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import names, network, pixels
from ..operators import history as hist
from ..operators.checkpoints import collect_models
from ..operators.raw_images import decode_content, reject_reason
from ..operators.sinks import write_png_files
from ..session import few_images_together, join_path, ship_package, small_files_together
from ..sources.tables import IMAGE_FILES, RUN_METRICS
from .tables import batch_path, completed_batches, list_folder, merge_batch_into, read_batches, read_merged, write_once
from .tracker import track_paths

DEFAULT_MAX_FILES = 32


def read_landing(spark: SparkSession, landing_dir: str, schema: T.StructType,
                 max_files: int = DEFAULT_MAX_FILES) -> DataFrame:
    """A stream over the Parquet files landing anywhere under ``landing_dir``, oldest first."""
    ship_package(spark)
    few_images_together(spark)
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .option("recursiveFileLookup", "true").parquet(landing_dir))


def _run(writer, out_dir: str) -> None:
    q = writer.option("checkpointLocation", os.path.join(out_dir, "_checkpoint")).trigger(availableNow=True).start()
    q.awaitTermination()


# --------------------------------------------------------------------------- feed
def stream_raw_files(spark: SparkSession, landing_dir: str, out_dir: str, max_files: int = DEFAULT_MAX_FILES) -> DataFrame:
    """Feed every landed row once into a Parquet sink (exactly once through the sink log)."""
    s = read_landing(spark, landing_dir, IMAGE_FILES, max_files).select("path", "landed_at", "modification_time", "length")
    sink = os.path.join(out_dir, "rows")
    _run(s.writeStream.format("parquet").option("path", sink), out_dir)
    return spark.read.parquet(sink)


# --------------------------------------------------------------------------- class filing
CHANGE_ROWS = ("path string, la bigint, mt bigint, digest string, status string, class_key string, "
               "target string, old_class string")


def current_manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    """The class manifest as of the last completed batch: current usable version of each path."""
    ch = read_batches(spark, os.path.join(out_dir, "changes"), CHANGE_ROWS + ", batch long")
    cur = ch.groupBy("path").agg(F.max(F.struct("la", "mt", "digest", "class_key", "target")).alias("v"))
    return cur.where(F.col("v.class_key").isNotNull()).select("path", F.col("v.class_key").alias("class_key"),
                                                             F.col("v.target").alias("target"))


def stream_group_by_class(spark: SparkSession, landing_dir: str, out_dir: str, max_files: int = DEFAULT_MAX_FILES,
                          on_error: str = "drop", show: int = 0) -> DataFrame:
    """Key landed files by class and file a lossless PNG copy under ``<out>/files/by_class/<key>/``.

    With ``show``, each micro-batch prints that many of its classes with their files as it ends.
    Per batch: new current versions that are usable are written to their targets, every
    change is appended to ``<out>/changes`` and unusable landings to ``<out>/rejects``.
    """
    changes_root = os.path.join(out_dir, "changes")
    rejects_root = os.path.join(out_dir, "rejects")
    files_root = os.path.join(out_dir, "files")

    def per_batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            usable = df.where(F.col("class_key").isNotNull())
            written = write_png_files(usable.select("path", "target", "height", "width", "channels", "data"), files_root)
            # One job writes the files and records them; unusable changes are recorded too.
            rec = written.select("path", "target").join(df.drop("target", "height", "width", "channels", "data", "length"),
                                                        "path", "right")
            write_once(rec.select("path", "la", "mt", "digest", "status", "class_key", "target", "old_class",
                                  F.lit(batch_id).cast("long").alias("batch")), batch_path(changes_root, batch_id))
            reason = reject_reason()
            write_once(df.select("path", reason.alias("reason"), "length").where(F.col("reason").isNotNull()),
                       batch_path(rejects_root, batch_id))
            if show:
                usable.groupBy("class_key").agg(F.sort_array(F.collect_list("target")).alias("targets")).orderBy("class_key").show(show, truncate=80)
        finally:
            df.unpersist()

    changes = track_paths(read_landing(spark, landing_dir, IMAGE_FILES, max_files), on_error)
    _run(changes.writeStream.foreachBatch(per_batch), out_dir)
    return current_manifest(spark, out_dir)


def stream_preview(spark: SparkSession, out_dir: str, groups: int | None = 10, feed: DataFrame | None = None) -> DataFrame:
    """The files that each micro-batch of ``stream_group_by_class`` put under each class.

    Returns ``batch``, ``class_key`` and ``targets`` for the first ``groups`` classes of a batch, or
    for all.  If ``feed`` tells which chunk of the feed each ``path`` came in, its other columns
    stand in place of ``batch``.
    """
    filed = read_batches(spark, join_path(out_dir, "changes"), CHANGE_ROWS + ", batch long").where("class_key is not null")
    chunk = ["batch"]
    if feed is not None:
        filed, chunk = filed.join(feed, "path"), [c for c in feed.columns if c != "path"]
    found = filed.groupBy(*chunk, "class_key").agg(F.sort_array(F.collect_list("target")).alias("targets"))
    if groups is None:
        return found
    place = Window.partitionBy(*chunk).orderBy("class_key")
    return found.withColumn("n", F.row_number().over(place)).where(F.col("n") <= groups).drop("n")


# --------------------------------------------------------------------------- image folders
IMAGE_FILE = "path string, modificationTime timestamp, length long, content binary"
FILED_ROWS = "path string, split string, class_key string, target string, reason string"


def stream_class_folders(spark: SparkSession, folder: str, out_dir: str, max_files: int = DEFAULT_MAX_FILES) -> DataFrame:
    """File PNG files as they appear in ``<folder>/<collection>/`` under ``<out>/<split>_img/<class>/``.

    Returns ``path`` (from the collection on), ``split``, ``class_key``, ``target`` and ``data``, the pixels
    read back from the target.  Files without a class, in unknown collections or that don't decode
    are listed in ``<out>/filed`` with a ``reason``; of files that share a target none is returned.
    """
    ship_package(spark)
    few_images_together(spark)
    small_files_together(spark)
    log = join_path(out_dir, "filed")

    def per_batch(df: DataFrame, batch_id: int) -> None:
        rel = names.path_end("path", 2)
        rows = df.select(rel.alias("path"), names.raw_split(names.folder_from_end("path", 2)).alias("split"),
                         names.class_key(names.file_name("path")).alias("class_key"), names.flat_name(rel).alias("flat"), "content")
        rows = decode_content(rows, "drop").withColumn(
            "reason", F.when(F.col("status") != "ok", F.col("status")).when(F.col("class_key").isNull(), "no_class")
            .when(F.col("split").isNull(), "unknown_collection"))
        rows = rows.withColumn("target", F.when(F.col("reason").isNull(), F.concat(
            F.col("split"), F.lit("_img/"), F.col("class_key"), F.lit("/"), F.col("flat")))).persist()
        try:
            filed = write_png_files(rows.where("reason is null").select("path", "split", "class_key", "target", "reason",
                                                                        "height", "width", "channels", "data"), out_dir)
            columns = ["path", "split", "class_key", "target", "reason"]
            write_once(filed.select(columns).unionByName(rows.where("reason is not null").select(columns)), batch_path(log, batch_id))
        finally:
            rows.unpersist()

    files = (spark.readStream.format("binaryFile").schema(IMAGE_FILE).option("recursiveFileLookup", "true")
             .option("maxFilesPerTrigger", max_files).load(folder))
    _run(files.writeStream.foreachBatch(per_batch), out_dir)
    filed = read_batches(spark, log, FILED_ROWS).where("reason is null").distinct()
    single = filed.groupBy("target").count().where("count = 1").select("target")
    roots = [join_path(out_dir, name) for name in list_folder(spark, out_dir) if name.endswith("_img")]
    if not roots:
        return filed.drop("reason").withColumn("data", F.lit(None).cast("binary"))
    written = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(roots)
    pictures = decode_content(written.select(names.path_end("path", 3).alias("target"), "content"), "fail").select("target", "data")
    return filed.join(single, "target").join(pictures, "target").select("path", "split", "class_key", "target", "data")


# --------------------------------------------------------------------------- class counts
def stream_class_counts(spark: SparkSession, landing_dir: str, out_dir: str, max_files: int = DEFAULT_MAX_FILES) -> DataFrame:
    """Running usable-image count per class, one snapshot table per micro-batch.

    Each change row adds one to its new class and takes one from its old class; the deltas
    of a batch are added to the previous snapshot, so a batch touches only its own changes.
    """
    root = os.path.join(out_dir, "counts")

    def per_batch(df: DataFrame, batch_id: int) -> None:
        # One pass over the batch: reading it twice would run the stateful stage twice.
        both = F.array(F.struct(F.col("class_key"), F.lit(1).alias("d")), F.struct(F.col("old_class").alias("class_key"), F.lit(-1).alias("d")))
        deltas = df.select(F.explode(both).alias("x")).select("x.class_key", "x.d").where("class_key is not null")
        prev = _latest_counts(spark, root, before=batch_id)
        rows = deltas.groupBy("class_key").agg(F.sum("d").alias("images"))
        if prev is not None:
            rows = prev.unionByName(rows).groupBy("class_key").agg(F.sum("images").alias("images"))
        write_once(rows.select("class_key", F.col("images").cast("long").alias("images")), batch_path(root, batch_id))

    changes = track_paths(read_landing(spark, landing_dir, IMAGE_FILES, max_files), "drop", with_pixels=False)
    _run(changes.select("path", "class_key", "old_class").writeStream.foreachBatch(per_batch), out_dir)
    last = _latest_counts(spark, root)
    if last is None:
        return spark.createDataFrame([], "class_key string, images bigint")
    return last.where(F.col("images") > 0)


def _latest_counts(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    done = {batch: path for batch, path in completed_batches(spark, root).items() if before is None or batch < before}
    return spark.read.schema("class_key string, images bigint").parquet(done[max(done)]) if done else None


# --------------------------------------------------------------------------- landing volume
def stream_landing_volume(spark: SparkSession, landing_dir: str, out_dir: str, max_files: int = DEFAULT_MAX_FILES) -> DataFrame:
    """Files, bytes and distinct paths per landing day, updated after every micro-batch.

    Each batch appends per ``(day, path)`` partial counts (sorted by day, so row-group
    statistics skip other days) and recomputes only the days it touched.  The latest
    landing day seen is recorded per batch; ``landing_days_closed`` marks every earlier day
    as closed.
    """
    partials = os.path.join(out_dir, "partials")
    days_root = os.path.join(out_dir, "days")
    marks = os.path.join(out_dir, "latest_day")
    schema = "path string, files bigint, bytes bigint, day date"

    def per_batch(df: DataFrame, batch_id: int) -> None:
        part = df.groupBy(F.to_date("landed_at").alias("day"), "path").agg(
            F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
        write_once(part.select("path", "files", "bytes", "day").sortWithinPartitions("day"), batch_path(partials, batch_id))
        touched = [r["day"] for r in part.select("day").distinct().collect()]
        if not touched:
            return
        # A day closes once a later day has landed: remember the latest day seen so far.
        seen = read_batches(spark, marks, "latest date, batch bigint").where(F.col("batch") < batch_id)
        latest = max([max(touched)] + [r["latest"] for r in seen.select("latest").collect()])
        write_once(spark.createDataFrame([(latest, batch_id)], "latest date, batch bigint"), batch_path(marks, batch_id))
        allp = read_batches(spark, partials, schema).where(F.col("day").isin(touched))
        totals = allp.groupBy("day").agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes"),
                                         F.count_distinct("path").alias("paths"))
        write_once(totals.withColumn("batch", F.lit(batch_id).cast("long")), batch_path(days_root, batch_id))

    s = read_landing(spark, landing_dir, IMAGE_FILES, max_files).select("path", "landed_at", "length")
    _run(s.writeStream.foreachBatch(per_batch), out_dir)
    days = read_batches(spark, days_root, "day date, files bigint, bytes bigint, paths bigint, batch bigint")
    latest = days.groupBy("day").agg(F.max(F.struct("batch", "files", "bytes", "paths")).alias("v"))
    return latest.select("day", F.col("v.files").cast("long").alias("files"), F.col("v.bytes").cast("long").alias("bytes"),
                         F.col("v.paths").cast("long").alias("paths"))


def landing_days_closed(spark: SparkSession, out_dir: str) -> DataFrame:
    """``day, closed``: a day is closed once files of a later day have landed."""
    marks = read_batches(spark, os.path.join(out_dir, "latest_day"), "latest date, batch bigint")
    latest = marks.agg(F.max("latest")).first()[0]
    days = read_batches(spark, os.path.join(out_dir, "days"), "day date, files bigint, bytes bigint, paths bigint, batch bigint")
    closed = (F.col("day") < F.lit(latest)) if latest is not None else F.lit(False)
    return days.select("day").distinct().select("day", closed.alias("closed"))


# --------------------------------------------------------------------------- training history
HISTORY_ROWS = "run_id string, split string, step bigint, metric string, epoch int, value double, logged_at timestamp_ntz"


def stream_training_history(spark: SparkSession, landing_dir: str, out_dir: str,
                            max_files: int = DEFAULT_MAX_FILES) -> DataFrame:
    """Upsert logged metrics into the history table as they are written.

    Every batch is merged into the table ``<out>/history``, of which it rewrites only the parts that
    it touches.  Late rows never replace newer ones, and a batch that is run again changes nothing.
    """
    history = join_path(out_dir, "history")

    def per_batch(df: DataFrame, batch_id: int) -> None:
        merge_batch_into(df.select(*hist.COLUMNS), history, batch_id, hist.KEY, hist.merge_history)

    _run(read_landing(spark, landing_dir, RUN_METRICS, max_files).writeStream.foreachBatch(per_batch), out_dir)
    return read_merged(spark, history, HISTORY_ROWS)


# --------------------------------------------------------------------------- embeddings
EMB_ROWS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("la", T.LongType()),
    T.StructField("mt", T.LongType()),
    T.StructField("digest", T.StringType()),
    T.StructField("class_key", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.DoubleType())),
])


def stream_embed_landed_images(spark: SparkSession, landing_dir: str, params: DataFrame, model_id: str, out_dir: str,
                               max_files: int = DEFAULT_MAX_FILES) -> DataFrame:
    """Standardise each usable landed image and embed it with checkpoint ``model_id``.

    The checkpoint is shipped to the tasks once as a broadcast.  Each batch appends the new
    current version of its paths (an embedding, or a tombstone when the path stopped being
    usable) to ``<out>/embeddings``; the table is the latest version per path.
    """
    models = [m for m in collect_models(params.where(F.col("model_id") == model_id))]
    if not models:
        raise ValueError(f"checkpoint {model_id!r} is missing or incomplete")
    bc = spark.sparkContext.broadcast(models[0])
    root = os.path.join(out_dir, "embeddings")

    def embed(batches):
        _, preset, layers = bc.value
        for pdf in batches:
            embs = [None] * len(pdf)
            keep = [i for i, (key, data) in enumerate(zip(pdf["class_key"], pdf["data"])) if key is not None and data is not None]
            if keep:
                imgs = [pixels.to_rgba(pixels.resize(pixels.as_hwc(pdf["data"].iloc[i], int(pdf["height"].iloc[i]),
                                                                   int(pdf["width"].iloc[i]), int(pdf["channels"].iloc[i])),
                                                     pixels.STD_SIZE, pixels.STD_SIZE)) for i in keep]
                e = network.embed(layers, pixels.model_input(np.stack(imgs)).astype(np.float64), preset)
                for j, i in enumerate(keep):
                    embs[i] = e[j]
            yield pd.DataFrame({"path": pdf["path"], "la": pdf["la"], "mt": pdf["mt"], "digest": pdf["digest"],
                                "class_key": pdf["class_key"], "embedding": embs})

    rejects_root = os.path.join(out_dir, "rejects")

    def per_batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            write_once(df.drop("status", "target", "length").mapInPandas(embed, EMB_ROWS), batch_path(root, batch_id))
            reason = reject_reason()
            write_once(df.select("path", reason.alias("reason"), "length").where(F.col("reason").isNotNull()),
                       batch_path(rejects_root, batch_id))
        finally:
            df.unpersist()

    changes = track_paths(read_landing(spark, landing_dir, IMAGE_FILES, max_files), "drop")
    _run(changes.select("path", "la", "mt", "digest", "class_key", "height", "width", "channels", "data",
                        "status", "target", "length").writeStream.foreachBatch(per_batch), out_dir)
    emb = read_batches(spark, root, "path string, la bigint, mt bigint, digest string, class_key string, "
                                    "embedding array<double>")
    cur = emb.groupBy("path").agg(F.max(F.struct("la", "mt", "digest", "class_key", "embedding")).alias("v"))
    return cur.where(F.col("v.embedding").isNotNull()).select(
        "path", F.col("v.class_key").alias("class_key"), F.col("v.embedding").alias("embedding"))


