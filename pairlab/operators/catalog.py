"""The raw file listing as a versioned catalog: current versions, listings, keys, copies.

A raw listing can hold several rows per path: repeated listings of the same file and
later overwrites.  A *version* is ``(landed_at, modification_time, content)`` and the
current version of a path is its greatest one; exact repeats count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import names
from ..session import shared_root
from .indexing import dense_index
from .joins import broadcast_if_small

VERSION_FIELDS = ("landed_at", "modification_time", "content")


def version_key() -> F.Column:
    """Orderable version of a listing row; ``max`` of it picks the current version."""
    return F.struct(*VERSION_FIELDS, "length")


def current_files(files: DataFrame) -> DataFrame:
    """One row per path from its greatest ``(landed_at, modification_time, content)``, content included.

    For jobs that open the current file; listings use :func:`current_listing` instead.  A scan
    of the paths alone finds those with several rows.  Only their bytes are shuffled; the bytes of
    a path with one row, the usual case, stay in the task that reads them.
    """
    columns = ["path", "modification_time", "landed_at", "length", "content"]
    repeated = broadcast_if_small(files.groupBy("path").count().where("count > 1").select("path"))
    newest = files.join(repeated, "path", "left_semi").groupBy("path").agg(F.max(version_key()).alias("v"))
    return (files.join(repeated, "path", "left_anti").select(columns)
            .unionByName(newest.select("path", *(F.col(f"v.{c}").alias(c) for c in columns[1:]))))


def current_listing(files: DataFrame, with_versions: bool = False) -> DataFrame:
    """Current version of each path without moving file content through a shuffle.

    One scan reduces every row to fixed-width keys and a SHA-256 digest; that small table is
    checkpointed, and all ordering, counting and version work runs on it.  Only paths whose
    newest ``(landed_at, modification_time)`` is held by two different contents (rare, but
    possible) need the bytes themselves, and only then is content read a second time,
    for those paths alone.  Returns ``path, modification_time, landed_at, length, digest``
    (and ``versions``).
    """
    shared_root(files.sparkSession)
    keyed = files.select("path", "landed_at", "modification_time", "length",
                         F.sha2("content", 256).alias("digest")).checkpoint(eager=True)
    top = keyed.groupBy("path").agg(F.max(F.struct("landed_at", "modification_time")).alias("t"))
    at_top = keyed.join(top, "path").where(
        (F.col("landed_at") == F.col("t.landed_at")) & (F.col("modification_time") == F.col("t.modification_time")))
    per = at_top.groupBy("path").agg(
        F.count_distinct("digest").alias("n_top"), F.max("landed_at").alias("landed_at"),
        F.max("modification_time").alias("modification_time"), F.max("length").alias("length"),
        F.max("digest").alias("digest"))
    out = per.where(F.col("n_top") == 1).select("path", "modification_time", "landed_at", "length", "digest")
    tied = per.where(F.col("n_top") > 1).select("path", F.col("landed_at").alias("tl"), F.col("modification_time").alias("tm"))
    if not tied.isEmpty():
        resolved = (files.join(tied, "path")
                    .where((F.col("landed_at") == F.col("tl")) & (F.col("modification_time") == F.col("tm")))
                    .groupBy("path").agg(F.max(F.struct("content", "length", "landed_at", "modification_time")).alias("v"))
                    .select("path", F.col("v.modification_time").alias("modification_time"),
                            F.col("v.landed_at").alias("landed_at"), F.col("v.length").alias("length"),
                            F.sha2(F.col("v.content"), 256).alias("digest")))
        out = out.unionByName(resolved)
    if with_versions:
        versions = keyed.select("path", "landed_at", "modification_time", "digest").distinct().groupBy("path").agg(
            F.count(F.lit(1)).alias("versions"))
        out = out.join(versions, "path")
    return out


def list_raw_files(files: DataFrame) -> DataFrame:
    """Current files with collection, name, split, size, times and version count."""
    cur = current_listing(files, with_versions=True)
    coll = names.collection("path")
    return cur.select(
        "path", coll.alias("collection"), names.file_name("path").alias("file_name"),
        names.raw_split(coll).alias("split"), "length", "modification_time", "landed_at",
        F.col("versions").cast("long").alias("versions"))


def assign_collection_split(files: DataFrame) -> DataFrame:
    """Each distinct path's collection and the split the collection feeds."""
    coll = names.collection("path")
    return files.select("path").distinct().select("path", coll.alias("collection"), names.raw_split(coll).alias("split"))


def file_name_keys(files: DataFrame) -> DataFrame:
    """Class key, flat class-folder name and standardised PNG name of every distinct path."""
    paths = files.select("path").distinct()
    fname = names.file_name("path")
    return paths.select(
        "path", fname.alias("file_name"), names.class_key(fname).alias("class_key"),
        names.flat_name(names.relative_path("path")).alias("flat_name"), names.png_name(fname).alias("png_name"))


def file_catalog_as_of(files: DataFrame, as_of: str) -> DataFrame:
    """The folder as it stood at ``as_of``: the current version of each path landed by then."""
    landed = files.where(F.col("landed_at") <= F.lit(as_of).cast("timestamp_ntz"))
    return current_listing(landed).select("path", "landed_at", "modification_time", "length")


# Chunking rule of the micro-batch feeder: N paths into chunks of N div (n_bucket + 1) + 1.
DEFAULT_N_BUCKET = 16
FEED_GROUPS = {"train": names.TRAIN_COLLECTIONS, "test": names.TEST_COLLECTIONS}


def bucket_file_list(files: DataFrame, n_bucket: int = DEFAULT_N_BUCKET) -> DataFrame:
    """Cut each feed group's sorted path list into contiguous chunks for micro-batches."""
    coll = names.collection("path")
    grp = None
    for g, colls in FEED_GROUPS.items():
        grp = F.when(coll.isin(*colls), F.lit(g)) if grp is None else grp.when(coll.isin(*colls), F.lit(g))
    paths = files.select("path").distinct().withColumn("grp", grp).where(F.col("grp").isNotNull())
    indexed = dense_index(paths, ["grp"], ["path"], name="position")
    sizes = indexed.groupBy("grp").agg(F.count(F.lit(1)).alias("n"))
    return (indexed.join(F.broadcast(sizes), "grp")
            .withColumn("chunk", F.expr(f"n div {n_bucket + 1} + 1"))
            .select("grp", "path", F.col("position").cast("long").alias("position"),
                    F.expr("position div chunk").cast("int").alias("bucket")))


def duplicate_file_content(files: DataFrame) -> DataFrame:
    """Groups of current, non-empty paths holding byte-identical content.

    Contents are grouped by SHA-256 digest and length, so no file content is shuffled.
    """
    keyed = current_listing(files).where(F.col("length") > 0).select("path", "length", "digest")
    groups = keyed.groupBy("digest", "length").agg(
        F.count(F.lit(1)).alias("n_paths"), F.sort_array(F.collect_list("path")).alias("paths"))
    return groups.where("n_paths >= 2").select(
        F.element_at("paths", 1).alias("first_path"), F.col("n_paths").cast("long").alias("n_paths"),
        F.col("length").cast("long").alias("length"), "paths")


def file_class_key_conflicts(files: DataFrame) -> DataFrame:
    """Class keys that name the same number once leading zeros are dropped (``7``, ``007``)."""
    keyed = files.select("path").distinct().select("path", names.class_key(names.file_name("path")).alias("key"))
    keyed = keyed.where(F.col("key").isNotNull()).withColumn("number", F.regexp_replace("key", "^0+(?=.)", ""))
    out = keyed.groupBy("number").agg(
        F.sort_array(F.collect_set("key")).alias("keys"), F.count_distinct("path").alias("files"))
    return out.where(F.size("keys") >= 2).select("number", "keys", F.col("files").cast("long").alias("files"))


def merge_daily_file_batches(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the listing one landing day at a time to a catalog keyed by path.

    Returns ``(report, catalog)``; the catalog lists path, times, length and content digest.
    Per day, each path's greatest version of the day is
    compared with the greatest version stored by earlier days: a new path is an insert, a
    greater version an update, an equal or older one leaves the catalog unchanged.  The
    whole replay is one windowed pass over ``(path, day)``, so it costs the same for one
    day or a thousand; ``catalog`` is the state after the last day.
    """
    # Versions of different days differ in landed_at, so comparing (landed_at,
    # modification_time) decides every insert, update and no-op; content never has to move.
    daily = (files.withColumn("day", F.to_date("landed_at"))
             .groupBy("path", "day").agg(F.max(F.struct("landed_at", "modification_time")).alias("v")))
    before = Window.partitionBy("path").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    stored = F.max("v").over(before)
    marked = daily.withColumn("stored", stored).withColumn(
        "kind", F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("v") > F.col("stored"), "updated").otherwise("unchanged"))
    report = (marked.groupBy("day").agg(
        F.count_if(F.col("kind") == "inserted").alias("inserted"),
        F.count_if(F.col("kind") == "updated").alias("updated"),
        F.count_if(F.col("kind") == "unchanged").alias("unchanged"))
        .select("day", *(F.col(c).cast("long").alias(c) for c in ("inserted", "updated", "unchanged"))))
    catalog = current_listing(files)
    return report, catalog


CATALOG_COLUMNS = ["path", "landed_at", "modification_time", "length", "digest"]


def merge_batch(catalog: DataFrame | None, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert one batch of listing rows into a catalog keyed by path.

    ``catalog`` holds ``path, landed_at, modification_time, length, digest`` (or is None when
    empty); ``batch`` holds raw listing rows.  Each path's greatest version in the batch is
    compared with the stored one and the greater is kept, so merging the same batch twice
    leaves the catalog as it was.  Returns ``(new_catalog, counts)`` where ``counts`` has one
    row ``inserted, updated, unchanged``.
    """
    incoming = current_listing(batch).select(*CATALOG_COLUMNS)
    spark = batch.sparkSession
    if catalog is None:
        catalog = spark.createDataFrame([], "path string, landed_at timestamp_ntz, modification_time timestamp_ntz, "
                                            "length bigint, digest string")
    old = catalog.select(*[F.col(c).alias(f"o_{c}") for c in CATALOG_COLUMNS])
    j = incoming.join(old, incoming["path"] == old["o_path"], "full_outer")
    newer = F.struct("landed_at", "modification_time", "digest") > F.struct("o_landed_at", "o_modification_time", "o_digest")
    take_new = F.col("path").isNotNull() & (F.col("o_path").isNull() | newer)
    merged = j.select(*[F.when(take_new, F.col(c)).otherwise(F.col(f"o_{c}")).alias(c) for c in CATALOG_COLUMNS])
    kind = (F.when(F.col("o_path").isNull(), "inserted").when(newer, "updated").otherwise("unchanged"))
    counts = j.where(F.col("path").isNotNull()).agg(
        F.count_if(kind == "inserted").cast("long").alias("inserted"),
        F.count_if(kind == "updated").cast("long").alias("updated"),
        F.count_if(kind == "unchanged").cast("long").alias("unchanged"))
    return merged, counts
