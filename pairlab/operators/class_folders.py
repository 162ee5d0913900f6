"""Operators over the class-folder image table ``<split folder>/<class>/<file>``.

The class of an image is its folder name kept as text (``088`` is not ``88``) and the
split is named by the first folder.  *Usable* images are the standardised ones the model
reads: 32x32 with 4 channels and 4,096 bytes of data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import names, pixels
from ..session import ship_package


def usable(df: DataFrame) -> F.Column:
    """True for standardised images: 32x32x4 with 4,096 bytes of data."""
    return ((F.col("height") == pixels.STD_SIZE) & (F.col("width") == pixels.STD_SIZE)
            & (F.col("channels") == pixels.STD_CHANNELS) & F.col("data").isNotNull()
            & (F.octet_length("data") == pixels.STD_BYTES))


def labelled(images: DataFrame) -> DataFrame:
    """Add ``split``, ``class_key`` and ``file_name`` taken from the path's folders."""
    return (images.withColumn("split", names.folder_split("path"))
            .withColumn("class_key", names.folder("path", 2))
            .withColumn("file_name", names.file_name("path")))


def usable_images(images: DataFrame) -> DataFrame:
    """Labelled usable images: ``image_id, split, class_key, data``."""
    ship_package(images.sparkSession)
    return labelled(images).where(usable(images)).select("image_id", "split", "class_key", "data")


def load_class_folders(images: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labelled image table of readable rows, and the rejects (rows without pixels)."""
    lab = labelled(images)
    valid = usable(images).alias("valid")
    good = lab.where(F.col("data").isNotNull()).select(
        "image_id", "split", "class_key", "file_name", "height", "width", "channels", F.coalesce(valid, F.lit(False)).alias("valid"))
    rejects = lab.where(F.col("data").isNull()).select("image_id", "path", F.lit("unreadable").alias("reason"))
    return good, rejects


def dataset_shape_check(images: DataFrame) -> DataFrame:
    """Per split: image count, unreadable count, shape ranges, and whether all share one shape."""
    lab = labelled(images)
    readable = F.col("data").isNotNull()
    shape = F.when(readable, F.struct("height", "width", "channels"))
    out = lab.groupBy("split").agg(
        F.count(F.lit(1)).alias("images"),
        F.count_if(~readable).alias("unreadable"),
        *[F.min(F.when(readable, F.col(c))).alias(f"min_{c}") for c in ("height", "width", "channels")],
        *[F.max(F.when(readable, F.col(c))).alias(f"max_{c}") for c in ("height", "width", "channels")],
        F.count_distinct(shape).alias("shapes"))
    return out.select(
        "split", F.col("images").cast("long").alias("images"), F.col("unreadable").cast("long").alias("unreadable"),
        "min_height", "max_height", "min_width", "max_width", "min_channels", "max_channels",
        ((F.col("shapes") == 1) & (F.col("unreadable") == 0)).alias("uniform"))


def class_sizes(images: DataFrame) -> DataFrame:
    """Usable images per ``(split, class_key)``: the class sizes sampling draws from."""
    return usable_images(images).groupBy("split", "class_key").agg(F.count(F.lit(1)).alias("images"))


def class_size_histogram(images: DataFrame) -> DataFrame:
    sizes = class_sizes(images)
    return (sizes.groupBy("split", F.col("images").alias("size")).agg(F.count(F.lit(1)).alias("classes"))
            .select("split", F.col("size").cast("long").alias("size"), F.col("classes").cast("long").alias("classes"),
                    (F.col("classes") * F.col("size")).cast("long").alias("images")))


def pairable_classes(images: DataFrame) -> DataFrame:
    """Classes with two or more usable images: the only ones that give a same-class pair."""
    return (class_sizes(images).where(F.col("images") >= 2)
            .select("split", "class_key", F.col("images").cast("long").alias("images")))


def approx_class_size_quantiles(images: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate class-size quantiles per split; ``accuracy`` bounds the rank error to 1/accuracy."""
    sizes = class_sizes(images)
    agg = sizes.groupBy("split").agg(
        F.percentile_approx("images", list(qs), accuracy).alias("sizes"), F.count(F.lit(1)).alias("classes"))
    q = F.explode(F.arrays_zip(F.array(*[F.lit(float(x)) for x in qs]).alias("q"), F.col("sizes").alias("size")))
    return agg.select("split", "classes", q.alias("z")).select(
        "split", F.col("z.q").alias("q"), F.col("z.size").cast("long").alias("size"),
        F.col("classes").cast("long").alias("classes"))


def train_test_class_overlap(images: DataFrame) -> DataFrame:
    """Classes with readable images in both splits, with their counts."""
    lab = labelled(images).where(F.col("data").isNotNull())
    counts = lab.groupBy("class_key").agg(
        F.count_if(F.col("split") == "train").alias("train_images"),
        F.count_if(F.col("split") == "test").alias("test_images"))
    return counts.where((F.col("train_images") > 0) & (F.col("test_images") > 0)).select(
        "class_key", F.col("train_images").cast("long").alias("train_images"),
        F.col("test_images").cast("long").alias("test_images"))


def split_classes(images: DataFrame) -> DataFrame:
    """Distinct ``(split, class_key)`` of usable images."""
    return usable_images(images).select("split", "class_key").distinct()


def all_class_pairs(classes: DataFrame, blocks: int | None = None) -> DataFrame:
    """Every unordered pair of different classes per split, ``left_class < right_class``.

    The output is quadratic by definition, so the work is spread as a blocked theta join:
    classes are hashed into ``b`` blocks and each block pair ``(i, j)``, ``i <= j``, is one
    join key, so no single task emits all pairs of a large split.
    """
    if blocks is None:
        k = classes.count()
        blocks = max(1, min(64, int(np.ceil(k / 4000.0))))
    c = classes.withColumn("_b", F.pmod(F.xxhash64("class_key"), F.lit(blocks)).cast("int"))
    others = F.sequence(F.lit(0), F.lit(blocks - 1))
    left = c.select("split", F.col("class_key").alias("left_class"), F.col("_b").alias("_bl"),
                    F.explode(others).alias("_br")).where(F.col("_bl") <= F.col("_br"))
    right = c.select("split", F.col("class_key").alias("right_class"), F.col("_b").alias("_br"),
                     F.explode(others).alias("_bl")).where(F.col("_bl") <= F.col("_br"))
    return (left.join(right, ["split", "_bl", "_br"])
            .where(F.col("left_class") < F.col("right_class"))
            .select("split", "left_class", "right_class"))


def mislabeled_image_copies(images: DataFrame) -> DataFrame:
    """Identical pictures filed under two or more classes (grouped by a SHA-256 of the pixels)."""
    lab = labelled(images).where(F.col("data").isNotNull())
    keyed = lab.select("image_id", "class_key", "height", "width", "channels",
                       F.sha2("data", 256).alias("digest"), F.octet_length("data").alias("n"))
    groups = keyed.groupBy("height", "width", "channels", "n", "digest").agg(
        F.sort_array(F.collect_set("class_key")).alias("classes"),
        F.sort_array(F.collect_list("image_id")).alias("image_ids"))
    return groups.where(F.size("classes") >= 2).select(
        F.element_at("image_ids", 1).alias("first_id"), "classes", "image_ids")


@F.pandas_udf(T.ArrayType(T.LongType()))
def _channel_moments(data: pd.Series) -> pd.Series:
    """Per image: the sum and the sum of squares of each of the 4 channels (8 integers)."""
    arr = pixels.stack_std(list(data)).reshape(len(data), -1, pixels.STD_CHANNELS).astype(np.int64)
    s = arr.sum(axis=1)
    ss = (arr * arr).sum(axis=1)
    return pd.Series(list(np.concatenate([s, ss], axis=1)))


def channel_normalization_stats(images: DataFrame, eps: float = 1e-3) -> DataFrame:
    """Per channel over all usable pixels: count, mean, population variance and 1/sqrt(var + eps).

    Each image is reduced to 8 integers in its task; the global sums are then a partial
    aggregate, so only a handful of numbers per partition cross the network.
    """
    px = pixels.STD_SIZE * pixels.STD_SIZE
    moments = usable_images(images).select(_channel_moments("data").alias("m"))
    sums = moments.agg(F.count(F.lit(1)).alias("images"),
                       *[F.sum(F.col("m")[i]).alias(f"m{i}") for i in range(2 * pixels.STD_CHANNELS)])
    rows = []
    for c in range(pixels.STD_CHANNELS):
        n = F.col("images") * px
        mean = F.col(f"m{c}") / n
        var = F.col(f"m{c + pixels.STD_CHANNELS}") / n - mean * mean
        rows.append(F.struct(F.lit(c).alias("channel"), n.cast("long").alias("n"), mean.alias("mean"),
                             var.alias("var"), (1.0 / F.sqrt(var + F.lit(eps))).alias("inv_std")))
    return sums.where(F.col("images") > 0).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _normalize(data: pd.Series, mean: pd.Series, inv_std: pd.Series) -> pd.Series:
    arr = pixels.stack_std(list(data)).reshape(len(data), -1, pixels.STD_CHANNELS).astype(np.float64)
    mu = np.stack(mean.to_numpy())[:, None, :]
    sc = np.stack(inv_std.to_numpy())[:, None, :]
    z = ((arr - mu) * sc).reshape(len(data), -1)
    return pd.Series(list(z))


def normalize_image_channels(images: DataFrame, eps: float = 1e-3) -> DataFrame:
    """Batch normalisation applied to the table: each value minus its channel mean, times inv_std.

    The statistics are a global aggregate of 8 numbers; they are computed first and passed
    to the per-image kernel as literals.
    """
    stats = sorted(channel_normalization_stats(images, eps).collect(), key=lambda r: r["channel"])
    u = usable_images(images)
    if not stats:
        return u.select("image_id", F.lit(None).cast(T.ArrayType(T.DoubleType())).alias("z"))
    mean = F.array(*[F.lit(float(r["mean"])) for r in stats])
    inv_std = F.array(*[F.lit(float(r["inv_std"])) for r in stats])
    return u.select("image_id", _normalize("data", mean, inv_std).alias("z"))


@F.pandas_udf(T.StructType([T.StructField("x", T.ArrayType(T.FloatType())), T.StructField("checksum", T.DoubleType())]))
def _model_input(data: pd.Series) -> pd.DataFrame:
    x = pixels.model_input(pixels.stack_std(list(data))).reshape(len(data), -1)
    w = np.arange(1, x.shape[1] + 1, dtype=np.float64)
    checksum = (x.astype(np.float64) * w).sum(axis=1)
    return pd.DataFrame({"x": list(x), "checksum": checksum})


def model_input_tensors(images: DataFrame) -> DataFrame:
    """Channels-first model input divided by 225, with a position-weighted checksum."""
    return usable_images(images).select("image_id", _model_input("data").alias("t")).select("image_id", "t.x", "t.checksum")
