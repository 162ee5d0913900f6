"""Session helpers: a tuned local session, the shared folder of a job, and Hadoop file access."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "pairlab") -> SparkSession:
    """A local session with the settings the jobs are written for.

    On a cluster build the session with the cluster's own settings instead; the jobs only
    rely on adaptive execution being on and on ``spark.checkpoint.dir`` naming a shared folder.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Raw images can be hundreds of kilobytes; keep Arrow batches to a few hundred rows.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "512")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    return builder.getOrCreate()


#: Rows that workers get at once when they handle pixels.
IMAGES_TOGETHER = 512


def few_images_together(spark: SparkSession) -> None:
    """Hand images to Python workers in small batches, also in sessions that ``local_session`` didn't make.

    Spark's own 10,000 rows of pixels take gigabytes once they are decoded or turned into numbers.
    A session that asks for smaller batches keeps them.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= IMAGES_TOGETHER:
        spark.conf.set(key, str(IMAGES_TOGETHER))


def small_files_together(spark: SparkSession) -> None:
    """Let a task look up and read many image files, unless the session has settings of its own.

    By default Spark starts a task for each of up to 10,000 paths that it looks up, and one for every 32
    small files that it reads.  With thousands of images, starting tasks takes longer than their work.
    """
    for key, value in (("spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism),
                       ("spark.sql.files.openCostInBytes", 512 * 1024)):
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, str(value))


def join_path(root: str, *parts: str) -> str:
    """Join folder names onto a path or URI; both kinds use ``/``."""
    return "/".join([root.rstrip("/"), *(p.strip("/") for p in parts)])


def shared_root(spark: SparkSession) -> str:
    """The folder every executor can reach, taken from ``spark.checkpoint.dir``.

    A local session may leave it unset: a fresh local folder is then made and set, so later
    calls in the same session agree.  On a cluster an unset folder is an error, because
    executors cannot see one another's local disks.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        master = sc.master or ""
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="pairlab-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(join_path(root, "rdd-checkpoints"))
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name`` under the shared root.

    Each run writes to its own folder, so nothing written by earlier runs is ever replaced.
    """
    return join_path(shared_root(spark), "pairlab", f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``pairlab`` importable by the session's Python workers, once per application.

    Tasks unpickle functions defined in this package, so the workers need it on their path
    even when the driver runs from another directory.  Spark copies the archive from the
    driver to every executor itself.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg)
    archive = os.path.join(tempfile.mkdtemp(prefix="pairlab-package-"), "pairlab.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
