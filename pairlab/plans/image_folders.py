"""From folders of image files to class folders: standardise, stream, and file by class."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import names
from ..operators import raw_images as ri
from ..operators.sinks import write_png_files
from ..session import few_images_together, fresh_dir, join_path, ship_package, small_files_together
from ..sources.files import read_images
from ..sources.stores import file_store, write_file
from ..streaming.jobs import stream_class_folders

JPEG_START = b"\xff\xd8\xff"


def folder_files(spark: SparkSession, root: str) -> DataFrame:
    """``path`` (``<collection>/<name>``), ``length`` and ``content`` of the files in ``<root>/<collection>/``."""
    ship_package(spark)
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return found.select(names.path_end("path", 2).alias("path"), "length", "content")


def skipped_files(spark: SparkSession, root: str) -> DataFrame:
    """``path`` and ``reason`` of files that Spark's file sources skip: hidden and empty ones."""
    store, folder = file_store(root)
    files = (f for f in store.get_file_info(pafs.FileSelector(folder, recursive=True)) if f.type == pafs.FileType.File)
    found = [("/".join(f.path.split("/")[-2:]), "hidden" if f.base_name[0] in "._" else "empty")
             for f in files if f.base_name[0] in "._" or not f.size]
    return spark.createDataFrame(found, "path string, reason string")


def is_jpeg() -> F.Column:
    return F.startswith("content", F.lit(JPEG_START))


def decode_jpegs(files: DataFrame, out: str) -> DataFrame:
    """Pixels of the JPEG files among ``files`` (``path``, ``content``), whatever their names.

    Spark's ``image`` source, which decodes JPEG, reads files only; so they are written to ``out``
    under names of their own first.
    """

    def write(batches):
        store, folder = file_store(join_path(out, "files"))
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"].to_pylist(), strict=True):
                write_file(store, f"{folder}/{name}", content)
            yield pa.RecordBatch.from_arrays([batch["path"], batch["name"]], names=["path", "name"])

    spark = files.sparkSession
    jpegs = files.where(is_jpeg()).select("path", F.concat(F.sha2("path", 256), F.lit(".jpg")).alias("name"), "content")
    jpegs.mapInArrow(write, "path string, name string").write.parquet(join_path(out, "names"))
    named = spark.read.schema("path string, name string").parquet(join_path(out, "names"))
    if named.isEmpty():
        return spark.createDataFrame([], "path string, height int, width int, channels int, mode string, data binary")
    pictures = read_images(spark, join_path(out, "files"), on_error="drop").withColumn("name", names.file_name("path")).drop("path")
    return named.join(pictures, "name").select("path", "height", "width", "channels", F.lit("jpeg").alias("mode"), "data")


def standardize_folders(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Save every image of ``<root>/<collection>/`` as a 32x32 RGBA PNG ``<out>/standardized/<collection>/<name>.png``.

    PNG and JPEG files are decoded, whatever their extension.  Returns ``path`` and ``target``,
    both from the collection on.  ``<out>/rejects`` lists the other files with a ``reason``:
    ``hidden``, ``empty``, ``undecodable``, or ``target_collision`` if two files would get one name.
    """
    few_images_together(spark)
    small_files_together(spark)
    # Opening many small files is slow, so they are read once; the bytes of JPEG files are kept for their own decoder.
    files = folder_files(spark, root).withColumn("jpeg", F.when(is_jpeg(), F.col("content")))
    ri.decode_content(files, "drop").write.parquet(join_path(out, "decoded"))
    decoded = spark.read.parquet(join_path(out, "decoded"))
    jpegs = decode_jpegs(decoded.select("path", F.col("jpeg").alias("content")), join_path(out, "jpeg"))
    good = decoded.where("status = 'ok'").select(jpegs.columns).unionByName(jpegs)
    target = F.concat_ws("/", names.folder_from_end("path", 2), names.png_name(names.file_name("path")))
    good = ri.with_collisions(good.withColumn("target", target))
    (decoded.where("status != 'ok'").join(jpegs, "path", "left_anti").select("path", F.col("status").alias("reason"))
     .unionByName(good.where("n_same_target > 1").select("path", F.lit("target_collision").alias("reason")))
     .unionByName(skipped_files(spark, root)).write.parquet(join_path(out, "rejects")))
    single = good.where("n_same_target = 1")
    standard = ri.standardize(single).join(single.select("path", "target"), "path")
    write_png_files(standard, join_path(out, "standardized")).select("path", "target").write.parquet(join_path(out, "names"))
    return spark.read.parquet(join_path(out, "names"))


def ingest_image_folders(spark: SparkSession, root: str, out_dir: str | None = None, max_files: int = 10_000) -> DataFrame:
    """Standardise the collections under ``root``, stream the result, and file each picture under its split and class.

    Returns ``path`` (from the collection on), ``split``, ``class_key``, ``target`` and ``data``, the
    pixels read back from ``<out>/class_folders/<target>``.  Pictures that share a target are left out.
    Running it again with the same ``out_dir`` is not needed after a stop: call
    ``stream_class_folders`` with the standardised folder, which goes on where it stopped.
    """
    out = out_dir or fresh_dir(spark, "ingest-image-folders")
    standard = standardize_folders(spark, root, out)
    filed = stream_class_folders(spark, join_path(out, "standardized"), join_path(out, "class_folders"), max_files)
    return (filed.withColumnRenamed("path", "from").join(standard.select("path", F.col("target").alias("from")), "from")
            .select("path", "split", "class_key", "target", "data"))
