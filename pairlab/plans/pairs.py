"""Jobs that draw the labelled pair sets from the class folders and from embeddings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import DEFAULT_SEED
from ..operators import class_folders as cf
from ..operators.sampling import DEFAULT_COUNTS, PairSampler
from ..session import fresh_dir
from ..sources import tables


def class_folder_sampler(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> PairSampler:
    items = cf.usable_images(tables.class_images(spark, tables_dir))
    return PairSampler(items, DEFAULT_COUNTS, seed)


def sample_classes(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    s = class_folder_sampler(spark, tables_dir, seed).sample_classes()
    return s.select("split", F.col("seq").cast("int").alias("seq"), F.col("cls").alias("class_key"),
                    F.col("m").cast("long").alias("images"))


def sample_positive_pairs(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    s = class_folder_sampler(spark, tables_dir, seed).sample_positive_pairs()
    return s.select("split", F.col("cls").alias("class_key"), "left_id", "right_id")


def sample_class_pairs(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return class_folder_sampler(spark, tables_dir, seed).sample_class_pairs()


def sample_negative_pairs(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return class_folder_sampler(spark, tables_dir, seed).sample_negative_pairs()


def label_and_shuffle_pairs(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return class_folder_sampler(spark, tables_dir, seed).label_and_shuffle()


def build_pair_datasets(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED,
                        out_dir: str | None = None) -> DataFrame:
    """The shuffled, labelled train and test pair sets, written partitioned by split.

    Images that are unreadable or not 32x32x4 are written to ``<out>/rejects``; the pair
    sets go to ``<out>/pairs/split=<split>`` and are returned as read back.
    """
    out = out_dir or fresh_dir(spark, "pair-datasets")
    images = tables.class_images(spark, tables_dir)
    lab = cf.labelled(images)
    lab.where(~F.coalesce(cf.usable(images), F.lit(False))).select(
        "image_id", "path", F.when(F.col("data").isNull(), "unreadable").otherwise("bad_shape").alias("reason")
    ).write.parquet(os.path.join(out, "rejects"))
    pairs = PairSampler(cf.usable_images(images), DEFAULT_COUNTS, seed).label_and_shuffle()
    pairs.write.partitionBy("split").parquet(os.path.join(out, "pairs"))
    schema = ("pair_id bigint, left_id bigint, right_id bigint, left_class string, right_class string, "
              "label int, split string")
    back = spark.read.schema(schema).parquet(os.path.join(out, "pairs"))
    return back.select("split", "pair_id", "left_id", "right_id", "left_class", "right_class", "label")


def embedding_pair_distances(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED,
                             num_pos: int = 500, num_neg: int = 700) -> DataFrame:
    """Same-label and different-label pairs of stored embeddings with their absolute distances.

    All embeddings form one split; the class is the label.  ``diff`` is the element-wise
    absolute difference and ``l1`` its sum, both built-in array expressions.
    """
    emb = tables.embeddings(spark, tables_dir)
    items = emb.select(F.lit("all").alias("split"), F.col("label").cast("string").alias("class_key"),
                       F.col("vec_id").alias("image_id"))
    pairs = PairSampler(items, {"all": (num_pos, num_neg)}, seed).label_and_shuffle()
    vec = emb.select("vec_id", F.transform("embedding", lambda v: v.cast("double")).alias("e"))
    joined = (pairs.join(vec.withColumnRenamed("vec_id", "left_id").withColumnRenamed("e", "le"), "left_id")
              .join(vec.withColumnRenamed("vec_id", "right_id").withColumnRenamed("e", "re"), "right_id"))
    diff = F.zip_with("le", "re", lambda a, b: F.abs(a - b))
    return joined.select("pair_id", "left_id", "right_id", "label", diff.alias("diff")).withColumn(
        "l1", F.aggregate("diff", F.lit(0.0).cast("double"), lambda acc, x: acc + x))
