"""Jobs that decode raw image files: decode, reject, profile, convert, standardise, file."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import raw_images as ri
from ..operators.sinks import write_png_files
from ..session import fresh_dir
from ..sources import tables


def decoded_files(spark: SparkSession, tables_dir: str, out_dir: str, on_error: str = "drop",
                  with_pixels: bool = True) -> DataFrame:
    """Decode the current version of every raw path once and keep the result as a table.

    Jobs that read the decoded rows twice (good rows and rejects) use this table instead of
    decoding twice.  With ``with_pixels=False`` the table holds only status, dimensions and
    mode, a few dozen bytes per file.
    """
    dec = ri.decoded_current_files(tables.image_files(spark, tables_dir), on_error, with_pixels)
    path = os.path.join(out_dir, "decoded")
    dec.write.parquet(path)
    return spark.read.parquet(path)


def decode_image_files(spark: SparkSession, tables_dir: str, on_error: str = "drop") -> DataFrame:
    """Pixels of every current raw file holding a valid PNG; the rest go to ``rejects``.

    With ``on_error="fail"`` the first file that does not decode fails the job instead.
    """
    out = fresh_dir(spark, "decode-image-files")
    dec = decoded_files(spark, tables_dir, out, on_error)
    dec.where(F.col("status") != "ok").select("path", F.col("status").alias("reason"), "length").write.parquet(
        os.path.join(out, "rejects"))
    return dec.where(F.col("status") == "ok").select("path", *ri.IMAGE_COLUMNS[:-1], "data")


def _ok(spark: SparkSession, tables_dir: str, with_pixels: bool = True) -> DataFrame:
    """Decodable current files, decoded in the same pass as the job that uses them."""
    dec = ri.decoded_current_files(tables.image_files(spark, tables_dir), "drop", with_pixels)
    return dec.where(F.col("status") == "ok")


def reject_bad_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current files the class jobs cannot use, with the first reason; written with their content."""
    out = fresh_dir(spark, "reject-bad-files")
    dec = decoded_files(spark, tables_dir, out, with_pixels=False)
    bad = ri.reject_reasons(dec).where(F.col("reason").isNotNull()).select("path", "reason", "length")
    from ..operators.catalog import current_files

    # Only the few rejected paths are re-read with their bytes (the semi join runs first).
    files = tables.image_files(spark, tables_dir).join(bad.select("path"), "path", "left_semi")
    quarantined = bad.join(current_files(files).select("path", "content"), "path")
    quarantined.write.parquet(os.path.join(out, "rejects"))
    return spark.read.parquet(os.path.join(out, "rejects")).select("path", "reason", "length")


def raw_image_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ri.raw_image_profile(_ok(spark, tables_dir, with_pixels=False))


def convert_to_rgba(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ri.convert_to_rgba(_ok(spark, tables_dir))


def convert_to_grayscale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ri.convert_to_grayscale(_ok(spark, tables_dir))


def resize_images(spark: SparkSession, tables_dir: str, height: int = 32, width: int = 32) -> DataFrame:
    return ri.resize_images(_ok(spark, tables_dir), height, width)


def standardize_raw_images(spark: SparkSession, tables_dir: str, on_error: str = "drop",
                           out_dir: str | None = None) -> DataFrame:
    """Resize every decodable current file to 32x32 RGBA and write it as PNG at its target.

    Files land under ``<out>/files/<target>``; the standardised table is ``<out>/images`` and
    rejects (``empty``, ``undecodable``, ``target_collision``) are ``<out>/rejects``.
    """
    out = out_dir or fresh_dir(spark, "standardize-raw-images")
    dec = decoded_files(spark, tables_dir, out, on_error)
    ok = ri.standardized_targets(dec.where(F.col("status") == "ok"))
    rejects = (dec.where(F.col("status") != "ok").select("path", F.col("status").alias("reason"))
               .unionByName(ok.where(F.col("n_same_target") > 1).select("path", F.lit("target_collision").alias("reason"))))
    rejects.write.parquet(os.path.join(out, "rejects"))
    std = ri.standardize(ok.where(F.col("n_same_target") == 1)).join(ok.select("path", "target"), "path")
    std = std.select("path", "target", "height", "width", "channels", "data")
    write_png_files(std, os.path.join(out, "files")).drop("bytes").write.parquet(os.path.join(out, "images"))
    return spark.read.parquet(os.path.join(out, "images"))


def class_manifest(spark: SparkSession, tables_dir: str, with_pixels: bool = False) -> DataFrame:
    """Usable current files with class key and class-folder target, decoded in this pass."""
    dec = ri.decoded_current_files(tables.image_files(spark, tables_dir), "drop", with_pixels)
    return ri.class_manifest(dec)


def file_raw_images_by_class(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """File every usable current image under its class: a table partitioned by ``class_key``.

    The filed table keeps the decoded pixels losslessly at ``<out>/by_class``; it is read back
    with an explicit schema so keys such as ``088`` stay text.  Small classes share tasks, and
    adaptive execution splits a large one over several.
    """
    out = out_dir or fresh_dir(spark, "file-raw-images-by-class")
    man = class_manifest(spark, tables_dir, with_pixels=True)
    filed = os.path.join(out, "by_class")
    (man.select("path", "target", "height", "width", "channels", "mode", "data", "class_key")
     .hint("rebalance", "class_key").write.partitionBy("class_key").parquet(filed))
    schema = "path string, target string, height int, width int, channels int, mode string, data binary, class_key string"
    back = spark.read.schema(schema).parquet(filed)
    return ri.with_class_counts(back.select("path", "class_key", "target")).select(
        "path", "class_key", "target", F.col("n_in_class").cast("long").alias("n_in_class"))


def class_counts_by_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ri.class_counts_by_collection(class_manifest(spark, tables_dir))


def top_classes_per_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ri.top_classes_per_collection(class_counts_by_collection(spark, tables_dir))


def approx_distinct_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ri.approx_distinct_classes(class_manifest(spark, tables_dir))


def target_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ri.target_name_collisions(_ok(spark, tables_dir, with_pixels=False))
