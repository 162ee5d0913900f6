"""Sinks that write image files from tasks, safely under retries, to any store.

Each attempt writes a file under a name of its own and then moves it to its destination, so
repeated and speculative tasks don't meet, and readers never see a half-written image.  The
destination depends only on the row, so reruns are idempotent.  The root is a folder, given as
a path or URI, that every executor can reach.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import png
from ..session import ship_package
from ..sources.stores import file_store, write_file


def write_png_files(df: DataFrame, root: str, target_col: str = "target") -> DataFrame:
    """Write each row's pixels as a PNG at ``root/<target>``; rows pass through with ``bytes``.

    Lazy like any transformation: the files are written when the result is computed.
    """
    ship_package(df.sparkSession)
    schema = T.StructType([*df.schema.fields, T.StructField("bytes", T.LongType())])
    cols = df.columns

    def write(batches):
        store, folder = file_store(root)
        for pdf in batches:
            sizes = []
            for target, h, w, c, data in zip(pdf[target_col], pdf["height"], pdf["width"], pdf["channels"], pdf["data"]):
                payload = png.encode(int(h), int(w), int(c), data)
                write_file(store, f"{folder}/{target}", payload)
                sizes.append(len(payload))
            out = pdf[cols].copy()
            out["bytes"] = pd.Series(sizes, dtype="int64")
            yield out

    return df.mapInPandas(write, schema)


def image_files_under(spark, root: str) -> DataFrame:
    """Spark's own ``image`` source over a written folder (recursive), for read-back checks."""
    return (spark.read.format("image").option("recursiveFileLookup", "true").load(root)
            .select(F.col("image.origin").alias("origin"), "image.height", "image.width",
                    F.col("image.nChannels").alias("channels"), "image.data"))
