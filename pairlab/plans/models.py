"""Jobs over saved checkpoints: inventory, averaging, embeddings, pair scores and metrics."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import network

from ..operators import checkpoints as ck
from ..operators import class_folders as cf
from ..operators import scoring as sc
from ..session import fresh_dir
from ..sources import tables

CHECKPOINT_LAYER_NORMS_SQL = """
SELECT model_id, layer, len(vals)::BIGINT AS n,
       sqrt(list_sum(list_transform(vals, lambda x: x::DOUBLE * x::DOUBLE))) AS l2,
       list_max(list_transform(vals, lambda x: abs(x::DOUBLE))) AS max_abs,
       list_sum(list_transform(vals, lambda x: x::DOUBLE)) / len(vals) AS mean
FROM model_params
"""


def _spec_values() -> str:
    """The preset layer table as DuckDB ``VALUES`` rows, generated from the network spec."""
    rows = [f"('{preset}', '{name}', {list(shape)})" for preset, layers in network.PRESET_LAYERS.items()
            for name, shape in layers.items()]
    return ", ".join(rows)


def _expected_case() -> str:
    parts = [f"WHEN '{preset}' THEN {sum(int(np.prod(s)) for k, s in layers.items() if k not in network.RUNNING_STATS)}"
             for preset, layers in network.PRESET_LAYERS.items()]
    return "CASE preset " + " ".join(parts) + " END"


CHECKPOINT_INVENTORY_SQL = f"""
WITH spec(preset, layer, need_shape) AS (VALUES {_spec_values()}),
p AS (SELECT DISTINCT ON (model_id, layer) * FROM model_params),
j AS (SELECT p.*, s.need_shape FROM p LEFT JOIN spec s USING (preset, layer)),
a AS (SELECT model_id, max(preset) AS preset, max(epoch) AS epoch, count(*) AS layers, sum(len(vals)) AS params,
             sum(CASE WHEN layer IN {tuple(network.RUNNING_STATS)} THEN 0 ELSE len(vals) END) AS trainable,
             count(*) FILTER (WHERE need_shape IS NOT NULL AND shape = need_shape
                              AND len(vals) = list_reduce(shape, lambda x, y: x * y)) AS good,
             list(layer) AS have
      FROM j GROUP BY model_id),
n AS (SELECT preset, list(layer) AS need, count(*) AS n_need FROM spec GROUP BY preset)
SELECT model_id, preset, epoch, layers::BIGINT AS layers, params::BIGINT AS params, trainable::BIGINT AS trainable,
       ({_expected_case()})::BIGINT AS expected,
       coalesce(layers = n_need AND good = n_need, false) AS complete,
       coalesce(list_sort(list_filter(need, lambda x: NOT list_contains(have, x))), []::VARCHAR[]) AS missing
FROM a LEFT JOIN n USING (preset)
"""

AVERAGE_CHECKPOINTS_SQL = f"""
WITH inv AS ({CHECKPOINT_INVENTORY_SQL}),
p AS (SELECT DISTINCT ON (model_id, layer) m.* FROM model_params m JOIN inv USING (model_id)
      WHERE inv.complete AND m.preset = 'regularized'),
e AS (SELECT model_id, layer, shape, unnest(range(len(vals))) AS pos, unnest(vals) AS v FROM p),
g AS (SELECT layer, pos, avg(v::DOUBLE) AS v, count(DISTINCT model_id) AS models FROM e GROUP BY layer, pos)
SELECT g.layer, any_value(s.shape) AS shape, list(g.v ORDER BY g.pos) AS vals, max(g.models)::BIGINT AS models
FROM g JOIN (SELECT layer, any_value(shape) AS shape FROM p GROUP BY layer) s USING (layer)
GROUP BY g.layer
"""


def checkpoint_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ck.checkpoint_inventory(tables.model_params(spark, tables_dir))


def checkpoint_layer_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ck.checkpoint_layer_norms(tables.model_params(spark, tables_dir))


def average_checkpoints(spark: SparkSession, tables_dir: str, preset: str = "regularized") -> DataFrame:
    return ck.average_checkpoints(tables.model_params(spark, tables_dir), preset)


def image_embeddings(spark: SparkSession, tables_dir: str, models: list | None = None) -> DataFrame:
    """Embeddings of every usable class-folder image under every complete checkpoint."""
    if models is None:
        models = ck.collect_models(tables.model_params(spark, tables_dir))
    return sc.embed_with(cf.usable_images(tables.class_images(spark, tables_dir)), models)


def embed_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return image_embeddings(spark, tables_dir)


def scored_pairs(spark: SparkSession, tables_dir: str, which: str = "true") -> DataFrame:
    """Scores of the stored pairs for which ``which`` holds; only images of these pairs are embedded."""
    pairs = tables.pair_sets(spark, tables_dir).select("pair_id", "draw", "split", "left_id", "right_id", "label").where(which)
    models = ck.collect_models(tables.model_params(spark, tables_dir))
    heads = sc.head_table_from(spark, models)
    # Both pair sides read the same embeddings: write them once so each image is embedded once.
    path = os.path.join(fresh_dir(spark, "pair-scores"), "embeddings")
    used = pairs.select(F.explode(F.array("left_id", "right_id")).alias("image_id")).distinct()
    images = cf.usable_images(tables.class_images(spark, tables_dir)).join(used, "image_id", "left_semi")
    sc.embed_with(images, models).write.parquet(path)
    return sc.score_pairs(pairs, spark.read.parquet(path), heads)


def score_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_pairs(spark, tables_dir).select("model_id", "pair_id", "draw", "split", "scores", "prediction", "label")


def pair_cross_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.pair_cross_entropy(scored_pairs(spark, tables_dir))


def pair_top1_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.pair_top1_accuracy(scored_pairs(spark, tables_dir))


def pair_confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.pair_confusion_counts(scored_pairs(spark, tables_dir))


def pair_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.pair_roc_auc(scored_pairs(spark, tables_dir))


def validate_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-pair accuracy of every complete checkpoint per draw."""
    test = scored_pairs(spark, tables_dir, "split = 'test'")
    return sc.pair_top1_accuracy(test, keys=("model_id", "draw")).select("model_id", "draw", "pairs", "correct", "accuracy")


def per_class_positive_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each class's same-class pairs are recognised, per checkpoint and split."""
    scored = scored_pairs(spark, tables_dir, "label = 1")
    lab = cf.labelled(tables.class_images(spark, tables_dir)).select("image_id", "class_key")
    j = (scored.join(lab.withColumnRenamed("image_id", "left_id").withColumnRenamed("class_key", "lc"), "left_id")
         .join(lab.withColumnRenamed("image_id", "right_id").withColumnRenamed("class_key", "rc"), "right_id")
         .where(F.col("lc") == F.col("rc")))
    g = j.groupBy("model_id", "split", F.col("lc").alias("class_key")).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("prediction") == 1).alias("recognised"))
    return g.select("model_id", "split", "class_key", F.col("pairs").cast("long").alias("pairs"),
                    F.col("recognised").cast("long").alias("recognised"), (F.col("recognised") / F.col("pairs")).alias("rate"))


def _labelled_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    lab = cf.usable_images(tables.class_images(spark, tables_dir)).select("image_id", "split", "class_key")
    return image_embeddings(spark, tables_dir).join(lab, "image_id")


def class_embedding_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.class_embedding_centroids(_labelled_embeddings(spark, tables_dir))


def nearest_train_images(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For every test image, its ``k`` closest train images by L1 embedding distance, per checkpoint."""
    emb = _labelled_embeddings(spark, tables_dir)
    out = fresh_dir(spark, "nearest-train-images")
    emb.write.parquet(os.path.join(out, "embeddings"))
    emb = spark.read.parquet(os.path.join(out, "embeddings"))
    q = emb.where(F.col("split") == "test").select(F.col("model_id").alias("g"), F.col("image_id").alias("id"),
                                                    F.col("embedding").alias("vec"))
    c = emb.where(F.col("split") == "train").select(F.col("model_id").alias("g"), F.col("image_id").alias("id"),
                                                     F.col("embedding").alias("vec"))
    nn = sc.blocked_knn(q, c, k, "array")
    cls = emb.select("model_id", "image_id", "class_key").distinct()
    return (nn.withColumnRenamed("g", "model_id")
            .join(cls.withColumnRenamed("class_key", "qc"), ["model_id", "image_id"])
            .join(cls.withColumnRenamed("image_id", "neighbor_id").withColumnRenamed("class_key", "nc"), ["model_id", "neighbor_id"])
            .select("model_id", "image_id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "distance",
                    (F.col("qc") == F.col("nc")).alias("same_class")))


def nearest_class_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-shot view of each checkpoint: how often a test image's class is among its nearest train images.

    ``model_id, test_images, recall_at_1, recall_at_5`` from the exact five nearest train
    images by embedding distance; pair accuracy alone does not show this.
    """
    nn = nearest_train_images(spark, tables_dir, k=5)
    per = nn.groupBy("model_id", "image_id").agg(
        F.max(F.when(F.col("rank") == 1, F.col("same_class"))).alias("hit1"), F.max("same_class").alias("hit5"))
    out = per.groupBy("model_id").agg(F.count(F.lit(1)).alias("test_images"),
                                      F.avg(F.col("hit1").cast("double")).alias("recall_at_1"),
                                      F.avg(F.col("hit5").cast("double")).alias("recall_at_5"))
    return out.select("model_id", F.col("test_images").cast("long").alias("test_images"), "recall_at_1", "recall_at_5")


def _side(emb: DataFrame, split: str) -> DataFrame:
    return emb.where(F.col("split") == split).select(
        F.col("model_id").alias("g"), F.col("image_id").alias("id"), F.col("embedding").alias("vec"))


def approx_nearest_train_images(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Like ``nearest_train_images`` but through an inverted-file index, for large collections."""
    emb = _labelled_embeddings(spark, tables_dir)
    out = fresh_dir(spark, "approx-nearest-train-images")
    emb.write.parquet(os.path.join(out, "embeddings"))
    emb = spark.read.parquet(os.path.join(out, "embeddings"))
    nn = sc.ivf_knn(_side(emb, "test"), _side(emb, "train"), k)
    cls = emb.select("model_id", "image_id", "class_key").distinct()
    return (nn.withColumnRenamed("g", "model_id")
            .join(cls.withColumnRenamed("class_key", "qc"), ["model_id", "image_id"])
            .join(cls.withColumnRenamed("image_id", "neighbor_id").withColumnRenamed("class_key", "nc"), ["model_id", "neighbor_id"])
            .select("model_id", "image_id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "distance",
                    (F.col("qc") == F.col("nc")).alias("same_class")))


def pixel_nearest_neighbor_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest train image by raw-pixel L1 distance for every test image, and whether classes agree."""
    u = cf.usable_images(tables.class_images(spark, tables_dir))
    q = u.where(F.col("split") == "test").select(F.lit("px").alias("g"), F.col("image_id").alias("id"), F.col("data").alias("vec"))
    c = u.where(F.col("split") == "train").select(F.lit("px").alias("g"), F.col("image_id").alias("id"), F.col("data").alias("vec"))
    nn = sc.blocked_knn(q, c, 1, "bytes")
    cls = u.select("image_id", "class_key")
    return (nn.join(cls.withColumnRenamed("class_key", "qc"), "image_id")
            .join(cls.withColumnRenamed("image_id", "neighbor_id").withColumnRenamed("class_key", "nc"), "neighbor_id")
            .select("image_id", F.col("neighbor_id").alias("nearest_id"), F.col("distance").cast("long").alias("distance"),
                    (F.col("qc") == F.col("nc")).alias("hit")))
