"""Tables and files that a job keeps in the shared folder between its steps."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_dir, join_path, ship_package
from ..sources.stores import file_store

__all__ = ["KEPT", "file_store", "give_back_memory", "read_table", "shuffled", "stored", "tidy"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``tables_dir``; any store Spark can read will do."""
    ship_package(spark)
    return spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    The rows then survive the loss of any executor and are not computed again by later steps.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` for a join that shuffles both sides.

    Spark gathers a table that it broadcasts in its driver.  Tables that grow with the corpus stay
    just small enough for that for long, and a job with many joins then holds many of them there.
    """
    return df.hint("merge")


#: What makes a worker forget the tables and vocabularies that it keeps from one task to the next.
KEPT: list[Callable[[], None]] = []


def give_back_memory(kept: bool = False) -> None:
    """Hand memory that Arrow and the C library keep for later back to the system (glibc only).

    With ``kept``, what the worker keeps for its next task goes first.
    """
    for forget in KEPT if kept else ():
        forget()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def tidy(work: Callable[[Iterator], Iterator], keeps: bool = False) -> Callable[[Iterator], Iterator]:
    """``work`` for ``mapInArrow``, after which the worker gives memory back.

    Workers serve one stage after another, and an executor may have several for each core.  So
    work that doesn't use what earlier stages kept in the worker (``keeps``) first frees it.
    """

    def run(batches: Iterator) -> Iterator:
        if not keeps:
            give_back_memory(kept=True)
        yield from work(batches)
        give_back_memory()

    return run
