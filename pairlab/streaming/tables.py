"""Idempotent per-batch writes and the folded views built on top of them.

Folders are listed through Hadoop's file API, so a table may live in any store Spark can use.
Each attempt at a batch writes to a folder of its own and counts only once it is complete, so
what an interrupted attempt left behind is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import join_path


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return sorted(f.getPath().getName() for f in store.listStatus(folder)) if store.exists(folder) else []


def complete_attempt(spark: SparkSession, path: str) -> str | None:
    """The folder of the first complete attempt at the batch in ``path``."""
    attempts = (join_path(path, name) for name in list_folder(spark, path) if name.startswith("attempt-"))
    return next((a for a in attempts if "_SUCCESS" in list_folder(spark, a)), None)


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` to ``path`` unless a complete copy is already there (a re-run batch).

    Returns whether it wrote.  Batch contents are deterministic, so skipping a complete
    copy is the same as writing it again.
    """
    if complete_attempt(df.sparkSession, path):
        return False
    df.write.parquet(join_path(path, f"attempt-{uuid.uuid4().hex}"), partitionBy=partition_by)
    return True


def batch_path(root: str, batch_id: int) -> str:
    return join_path(root, f"batch={batch_id:09d}")


def completed_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """Number and folder of every batch under ``root`` with a complete copy."""
    found = {int(name.split("=")[1]): complete_attempt(spark, join_path(root, name))
             for name in list_folder(spark, root) if name.startswith("batch=")}
    return {batch: path for batch, path in found.items() if path}


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Union of every complete batch folder under ``root`` (empty with ``schema`` if none)."""
    paths = completed_batches(spark, root).values()
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def current_parts(spark: SparkSession, root: str, before: int | None = None) -> dict[int, str]:
    """Number and newest folder of every part of the merged table under ``root``, as of batch ``before``."""
    found: dict[int, str] = {}
    for name in reversed(list_folder(spark, root)):
        if name.startswith("batch=") and (before is None or int(name.split("=")[1]) < before):
            if path := complete_attempt(spark, join_path(root, name)):
                for part in list_folder(spark, path):
                    if part.startswith("part="):
                        found.setdefault(int(part.split("=")[1]), join_path(path, part))
    return found


def read_merged(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The merged table under ``root`` after its last complete batch."""
    paths = current_parts(spark, root).values()
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_batch_into(rows: DataFrame, root: str, batch_id: int, keys: list[str], merge: Callable[[DataFrame | None, DataFrame], DataFrame],
                     parts: int = 32) -> None:
    """Merge a batch into the table under ``root``, which is split into ``parts`` by a hash of ``keys``.

    ``merge`` takes stored rows (or None) and new ones.  Only the parts that the batch touches are
    written anew, so a batch costs no more than them.  A batch that is run again changes nothing.
    """
    spark = rows.sparkSession
    part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")
    earlier = current_parts(spark, root, before=batch_id)
    touched = [earlier[r.part] for r in rows.select(part.alias("part")).distinct().collect() if r.part in earlier]
    stored = spark.read.schema(rows.schema).parquet(*touched) if touched else None
    write_once(merge(stored, rows).withColumn("part", part), batch_path(root, batch_id), partition_by=["part"])
