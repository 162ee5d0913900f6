"""Folders of image files on a shared filesystem, read with Spark's built-in file sources.

``binaryFile`` lists files without reading their bytes unless ``content`` is selected, and
the ``image`` source decodes PNG, JPEG, BMP and GIF in the JVM.  The image source returns
pixels as B, G, R(, A) and percent-encodes ``origin``; both are undone here so the result
matches the rest of the package (row-major R, G, B(, A) and plain paths).  It keeps one
channel for grey and grey+alpha images.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import names
from ..session import ship_package


def _plain_path(c: F.Column) -> F.Column:
    """Percent-decoded path; a literal ``+`` survives because it is escaped first."""
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def list_files(spark: SparkSession, dirs: list[str] | str) -> DataFrame:
    """``path, source, file_name, length`` of the files directly in each folder (no bytes read)."""
    df = spark.read.format("binaryFile").load(dirs if isinstance(dirs, list) else [dirs])
    return df.select("path", names.folder_from_end("path", 2).alias("source"), names.file_name("path").alias("file_name"),
                     "length")


@F.pandas_udf(T.BinaryType())
def _bgr_to_rgb(data: pd.Series, channels: pd.Series) -> pd.Series:
    out = []
    for d, c in zip(data, channels):
        if d is None or c < 3:
            out.append(d)
            continue
        a = np.frombuffer(d, dtype=np.uint8).reshape(-1, int(c)).copy()
        a[:, [0, 2]] = a[:, [2, 0]]
        out.append(a.tobytes())
    return pd.Series(out)


def read_images(spark: SparkSession, dirs: list[str] | str, on_error: str = "fail") -> DataFrame:
    """Decoded images ``path, height, width, channels, data`` (R, G, B order) from folders.

    Files Spark cannot decode fail the job unless ``on_error="drop"``, which skips them.
    """
    ship_package(spark)
    reader = spark.read.format("image").option("dropInvalid", on_error == "drop")
    img = reader.load(dirs if isinstance(dirs, list) else [dirs]).select("image.*")
    out = img.select(_plain_path(F.col("origin")).alias("path"), "height", "width", F.col("nChannels").alias("channels"),
                     _bgr_to_rgb("data", "nChannels").alias("data"))
    if on_error == "fail":
        checked = F.when(F.col("height") >= 0, F.col("height")).otherwise(
            F.raise_error(F.concat(F.lit("undecodable image: "), F.col("path"))))
        out = out.withColumn("height", checked)
    return out


def read_labeled_images(spark: SparkSession, root: str, on_error: str = "fail") -> DataFrame:
    """Images of ``root/<class>/<file>``: ``image_id, path, class_key, height, width, channels, data``.

    ``class_key`` is the folder name as text and ``image_id`` a 64-bit hash of
    ``<class>/<file>``, so ids stay the same wherever the collection is mounted.
    """
    df = read_images(spark, f"{root.rstrip('/')}/*", on_error)
    rel = F.concat_ws("/", names.folder_from_end("path", 2), names.folder_from_end("path", 1))
    return df.select(F.xxhash64(rel).alias("image_id"), "path", names.folder_from_end("path", 2).alias("class_key"),
                     "height", "width", "channels", "data")


PAIR_SET_SCHEMA = ("pair_id bigint, left_id bigint, right_id bigint, left_class string, right_class string, "
                   "label int, split string")


def read_pairs(spark: SparkSession, path: str, split: str | None = None, schema: str = PAIR_SET_SCHEMA) -> DataFrame:
    """Pair sets written partitioned by split; the split filter prunes partitions."""
    df = spark.read.schema(schema).parquet(path)
    return df if split is None else df.where(F.col("split") == split)
