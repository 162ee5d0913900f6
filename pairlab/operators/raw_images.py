"""Operators that open raw image bytes: decode, reject, convert, resize, standardise, file.

Decoding happens once per current path inside Spark tasks (pandas UDFs over Arrow batches);
everything around it (current versions, keys, collisions, counts) is built-in SQL.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import names, pixels, png
from ..session import ship_package
from .catalog import current_files

DECODED = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("mode", T.StringType()),
    T.StructField("data", T.BinaryType()),
])

IMAGE_COLUMNS = ["height", "width", "channels", "mode", "data"]


class UndecodableImage(ValueError):
    """Raised in a task when a file does not decode and the job was not asked to drop it."""


def decode_one(content, strict: bool):
    """Status, height, width, channels, mode and pixels of one image file; ``strict`` raises if it has none."""
    if content is None or len(content) == 0:
        status = "empty"
    else:
        try:
            h, w, c, mode, data = png.decode(content)
            return "ok", h, w, c, mode, data
        except png.PngError as e:
            status = "undecodable"
            if strict:
                raise UndecodableImage(str(e)) from e
    if strict:
        raise UndecodableImage(status)
    return status, None, None, None, None, None


@F.pandas_udf(DECODED)
def _decode(content: pd.Series, strict: pd.Series, keep_pixels: pd.Series) -> pd.DataFrame:
    s = bool(strict.iloc[0]) if len(strict) else False
    keep = bool(keep_pixels.iloc[0]) if len(keep_pixels) else True
    rows = [decode_one(c, s) for c in content]
    if not keep:
        rows = [r[:-1] + (None,) for r in rows]
    return pd.DataFrame(rows, columns=[f.name for f in DECODED.fields])


def decode_content(df: DataFrame, on_error: str = "fail", content_col: str = "content",
                   with_pixels: bool = True) -> DataFrame:
    """Add ``status`` and the decoded image columns; drop ``content``.

    ``on_error="fail"`` makes the task (so the job) fail on the first file that does not
    decode; ``"drop"`` keeps such rows with ``status`` ``empty`` or ``undecodable`` and null
    pixels, so the caller can route them to a rejects output.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    ship_package(df.sparkSession)
    d = _decode(F.col(content_col), F.lit(on_error == "fail"), F.lit(with_pixels)).alias("_d")
    keep = [c for c in df.columns if c != content_col]
    return df.select(*keep, d).select(*keep, "_d.*")


def decoded_current_files(files: DataFrame, on_error: str = "fail", with_pixels: bool = True) -> DataFrame:
    """Current version of every raw path, decoded: ``path, length, status, height, ...``."""
    cur = current_files(files).select("path", "length", "content")
    return decode_content(cur, on_error, with_pixels=with_pixels)


def reject_reason() -> F.Column:
    """First reason a file is unusable for the class jobs (``empty``, ``no_class``,
    ``undecodable``), null if it is usable.  Needs ``path``, ``length`` and ``status``."""
    has_key = names.class_key(names.file_name("path")).isNotNull()
    return (F.when(F.col("length") == 0, "empty").when(~has_key, "no_class")
            .when(F.col("status") != "ok", "undecodable"))


def reject_reasons(decoded: DataFrame) -> DataFrame:
    """Add ``reason``: the first reason a current file is unusable, null if none."""
    return decoded.withColumn("reason", reject_reason())


def raw_image_profile(decoded_ok: DataFrame) -> DataFrame:
    out = decoded_ok.groupBy(names.collection("path").alias("collection"), "mode").agg(
        F.count(F.lit(1)).alias("images"), F.min("width").alias("min_width"), F.max("width").alias("max_width"),
        F.min("height").alias("min_height"), F.max("height").alias("max_height"),
        F.sum(F.col("height").cast("long") * F.col("width")).alias("pixels"))
    return out.select("collection", "mode", F.col("images").cast("long").alias("images"), "min_width", "max_width",
                      "min_height", "max_height", F.col("pixels").cast("long").alias("pixels"))


IMAGE_OUT = T.StructType([
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])


def _per_image(fn):
    """Wrap an HWC -> HWC NumPy kernel as a pandas UDF over the image columns."""

    @F.pandas_udf(IMAGE_OUT)
    def run(h: pd.Series, w: pd.Series, c: pd.Series, data: pd.Series, p1: pd.Series, p2: pd.Series) -> pd.DataFrame:
        out = []
        for hh, ww, cc, dd, a, b in zip(h, w, c, data, p1, p2):
            img = fn(pixels.as_hwc(dd, int(hh), int(ww), int(cc)), int(a), int(b))
            out.append((img.shape[0], img.shape[1], img.shape[2], img.tobytes()))
        return pd.DataFrame(out, columns=["height", "width", "channels", "data"])

    return run


_rgba = _per_image(lambda img, a, b: pixels.to_rgba(img))
_gray = _per_image(lambda img, a, b: pixels.to_grayscale(img))
_resize = _per_image(lambda img, h, w: pixels.resize(img, h, w))
_standardize = _per_image(lambda img, h, w: pixels.to_rgba(pixels.resize(img, h, w)))


def _apply(decoded: DataFrame, udf, p1: int = 0, p2: int = 0, keep_mode: bool = False) -> DataFrame:
    ship_package(decoded.sparkSession)
    img = udf("height", "width", "channels", "data", F.lit(p1), F.lit(p2)).alias("_i")
    cols = ["path", "_i.height", "_i.width", "_i.channels"]
    if keep_mode:
        cols.append("mode")
    return decoded.select("path", "mode", img).select(*cols, "_i.data")


def convert_to_rgba(decoded_ok: DataFrame) -> DataFrame:
    return _apply(decoded_ok, _rgba)


def convert_to_grayscale(decoded_ok: DataFrame) -> DataFrame:
    return _apply(decoded_ok, _gray)


def resize_images(decoded_ok: DataFrame, height: int = 32, width: int = 32) -> DataFrame:
    return _apply(decoded_ok, _resize, height, width, keep_mode=True)


def standardize(decoded_ok: DataFrame, size: int = pixels.STD_SIZE) -> DataFrame:
    """Resize to ``size`` x ``size`` with the triangle filter, then convert to RGBA."""
    return _apply(decoded_ok, _standardize, size, size)


def with_collisions(df: DataFrame, target_col: str = "target") -> DataFrame:
    """Add ``n_same_target``: how many rows share this row's target."""
    return df.withColumn("n_same_target", F.count(F.lit(1)).over(Window.partitionBy(target_col)))


def class_manifest(decoded: DataFrame) -> DataFrame:
    """Current paths with an ASCII-digit class key and PNG content that decodes.

    ``path, class_key, target`` where ``target = by_class/<class_key>/<flat name>``.
    """
    key = names.class_key(names.file_name("path"))
    return (decoded.where(F.col("status") == "ok").withColumn("class_key", key)
            .where(F.col("class_key").isNotNull())
            .withColumn("target", names.class_target("path", "class_key")))


def with_class_counts(manifest: DataFrame) -> DataFrame:
    """Add ``n_in_class``; counts are a partial aggregate joined back (AQE broadcasts them when small)."""
    counts = manifest.groupBy("class_key").agg(F.count(F.lit(1)).alias("n_in_class"))
    return manifest.join(counts, "class_key")


def class_counts_by_collection(manifest: DataFrame) -> DataFrame:
    out = manifest.groupBy(names.collection("path").alias("collection"), "class_key").agg(
        F.count(F.lit(1)).alias("images"), F.sort_array(F.collect_list("path")).alias("paths"))
    return out.select("collection", "class_key", F.col("images").cast("long").alias("images"), "paths")


def top_classes_per_collection(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest classes per collection; the rank filter runs as a partial top-k per task."""
    w = Window.partitionBy("collection").orderBy(F.col("images").desc(), F.col("class_key").asc())
    return (counts.select("collection", "class_key", "images").withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k).select("collection", F.col("rank").cast("int").alias("rank"), "class_key", "images"))


def approx_distinct_classes(manifest: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct class keys per collection with a mergeable HLL sketch.

    Small counts come out exact because the sketch keeps a plain coupon list until it fills.
    """
    out = manifest.groupBy(names.collection("path").alias("collection")).agg(
        F.count(F.lit(1)).alias("files"), F.hll_sketch_agg("class_key", lg_k).alias("sk"))
    return out.select("collection", F.col("files").cast("long").alias("files"),
                      F.hll_sketch_estimate("sk").cast("long").alias("classes"))


def target_name_collisions(decoded: DataFrame) -> DataFrame:
    """Targets that two or more distinct current paths would write, for both filing kinds."""
    ok = decoded.where(F.col("status") == "ok").select("path")
    std = ok.select(F.lit("standardized").alias("kind"), names.standardized_target("path").alias("target"), "path")
    key = names.class_key(names.file_name("path"))
    byc = (ok.withColumn("k", key).where(F.col("k").isNotNull())
           .select(F.lit("by_class").alias("kind"), names.class_target("path", "k").alias("target"), "path"))
    allt = std.unionByName(byc)
    out = allt.groupBy("kind", "target").agg(F.count(F.lit(1)).alias("n_paths"), F.sort_array(F.collect_list("path")).alias("paths"))
    return out.where(F.col("n_paths") >= 2).select("kind", "target", F.col("n_paths").cast("long").alias("n_paths"), "paths")


def standardized_targets(decoded: DataFrame) -> DataFrame:
    """Decoded rows with their standardised target and whether another path shares it."""
    return with_collisions(decoded.withColumn("target", names.standardized_target("path")))
