"""Current version of every landed path, tracked in streaming state.

A raw path can land several times (repeats, overwrites, late copies).  The tracker keeps,
per path, the greatest version seen so far ``(landed_at, modification_time, content)`` in
the state store, and emits a change row only when a landing beats it.  The change row says
what the path is now (usable with a class key, or not) and what it was before, so sinks can
replace files, adjust class counts or upsert embeddings without rescanning earlier output.
Across batches content is compared by its SHA-256 digest; within a batch by its bytes.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ..functions import names
from ..operators.raw_images import decode_one
from ..session import ship_package

STATE = T.StructType([
    T.StructField("la", T.LongType()),
    T.StructField("mt", T.LongType()),
    T.StructField("digest", T.StringType()),
    T.StructField("class_key", T.StringType()),
])

CHANGES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("la", T.LongType()),
    T.StructField("mt", T.LongType()),
    T.StructField("digest", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("class_key", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("old_class", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])

OUT_COLS = [f.name for f in CHANGES.fields]


def _tracker(strict: bool, with_pixels: bool):
    """The state function of one path: opens its newest image and compares it with the stored version."""

    def track(key, batches, state):
        rows = sorted((r for pdf in batches for r in pdf.itertuples(index=False)), key=lambda r: (r.la, r.mt, r.content), reverse=True)
        best = rows[0]
        opened = [decode_one(r.content, strict) for r in (rows if strict else rows[:1])]
        status, height, width, channels, _, data = opened[0]
        old_class = None
        if state.exists:
            la, mt, digest, old_class = state.get
            if (best.la, best.mt, best.digest) <= (la, mt, digest):
                return
        new_class = best.class_key if status == "ok" and not pd.isna(best.class_key) else None
        state.update((int(best.la), int(best.mt), best.digest, new_class))
        yield pd.DataFrame([(best.path, best.la, best.mt, best.digest, best.length, status, new_class, best.target, old_class,
                             height, width, channels, data if with_pixels else None)], columns=OUT_COLS)

    return track


def _micros(c: str) -> F.Column:
    """Microseconds of a zone-less timestamp (the session runs in UTC)."""
    return F.unix_micros(F.col(c).cast("timestamp"))


def track_paths(landed: DataFrame, on_error: str = "drop", with_pixels: bool = True) -> DataFrame:
    """Change rows of the per-path current version from a stream of raw listing rows.

    Files are shuffled as they landed and opened where the state of their path is kept, so a batch
    that came in one large file is decoded by all cores.  ``on_error`` is that of ``decode_content``.
    Without ``with_pixels``, ``data`` is null.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    ship_package(landed.sparkSession)
    spread = landed.select("path", "landed_at", "modification_time", "length", "content").repartition("path")
    prepared = spread.select(
        "path", _micros("landed_at").alias("la"), _micros("modification_time").alias("mt"),
        F.sha2("content", 256).alias("digest"), "length", "content",
        names.class_key(names.file_name("path")).alias("class_key"))
    prepared = prepared.withColumn("target", names.class_target("path", "class_key"))
    return prepared.groupBy("path").applyInPandasWithState(
        _tracker(on_error == "fail", with_pixels), CHANGES, STATE, "append", GroupStateTimeout.NoTimeout)
