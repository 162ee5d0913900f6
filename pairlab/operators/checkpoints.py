"""Checkpoint tables: one row per ``(model_id, layer)`` with ``shape`` and flattened ``vals``."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import network

# Most parameter values a job will ship to its tasks in one broadcast; more models are
# processed in several groups.
MAX_BROADCAST_VALUES = 20_000_000
# Most parameter values a job will bring to the driver at all (about 1.6 GB as doubles).
MAX_DRIVER_VALUES = 200_000_000


def layer_spec(spark: SparkSession) -> DataFrame:
    """The layers a complete checkpoint of each preset holds: ``preset, layer, shape``."""
    rows = [(preset, name, list(shape)) for preset, layers in network.PRESET_LAYERS.items()
            for name, shape in layers.items()]
    return spark.createDataFrame(rows, "preset string, layer string, need_shape array<int>")


def dedupe(params: DataFrame) -> DataFrame:
    """One row per ``(model_id, layer)``: repeated rows of a layer are copies."""
    return params.dropDuplicates(["model_id", "layer"])


def checkpoint_inventory(params: DataFrame) -> DataFrame:
    """Completeness and parameter counts of every checkpoint against its preset."""
    spark = params.sparkSession
    p = dedupe(params)
    spec = layer_spec(spark)
    n = F.size("vals").cast("long")
    stats = p.join(spec, ["preset", "layer"], "left").groupBy("model_id").agg(
        F.max("preset").alias("preset"), F.max("epoch").alias("epoch"),
        F.count(F.lit(1)).alias("layers"), F.sum(n).alias("params"),
        F.sum(F.when(~F.col("layer").isin(*network.RUNNING_STATS), n).otherwise(0)).alias("trainable"),
        F.count_if(F.col("need_shape").isNotNull() & (F.col("shape") == F.col("need_shape"))
                   & (n == F.aggregate("shape", F.lit(1).cast("long"), lambda a, x: a * x))).alias("good"),
        F.collect_set("layer").alias("have"))
    needed = spec.groupBy("preset").agg(F.collect_set("layer").alias("need"), F.count(F.lit(1)).alias("n_need"))
    expected = F.create_map(*[x for preset in network.PRESET_LAYERS for x in (
        F.lit(preset), F.lit(sum(int(np.prod(s)) for k, s in network.PRESET_LAYERS[preset].items()
                                 if k not in network.RUNNING_STATS)))])
    out = stats.join(F.broadcast(needed), "preset", "left")
    complete = (F.col("layers") == F.col("n_need")) & (F.col("good") == F.col("n_need"))
    return out.select(
        "model_id", "preset", "epoch", F.col("layers").cast("long").alias("layers"),
        F.col("params").cast("long").alias("params"), F.col("trainable").cast("long").alias("trainable"),
        expected[F.col("preset")].cast("long").alias("expected"),
        F.coalesce(complete, F.lit(False)).alias("complete"),
        F.array_sort(F.array_except(F.coalesce("need", F.array().cast("array<string>")), "have")).alias("missing"))


def complete_params(params: DataFrame) -> DataFrame:
    """Rows of complete checkpoints only."""
    inv = checkpoint_inventory(params).where("complete").select("model_id")
    return dedupe(params).join(inv, "model_id", "left_semi")


def checkpoint_layer_norms(params: DataFrame) -> DataFrame:
    """Per checkpoint layer: value count, L2 norm, largest magnitude and mean."""
    v = F.transform("vals", lambda x: x.cast("double"))
    total = F.aggregate(v, F.lit(0.0), lambda a, x: a + x)
    sq = F.aggregate(v, F.lit(0.0), lambda a, x: a + x * x)
    return params.select(
        "model_id", "layer", F.size("vals").cast("long").alias("n"), F.sqrt(sq).alias("l2"),
        F.array_max(F.transform(v, lambda x: F.abs(x))).alias("max_abs"), (total / F.size("vals")).alias("mean"))


def average_checkpoints(params: DataFrame, preset: str = "regularized") -> DataFrame:
    """Element-wise mean of every layer over the complete checkpoints of ``preset``.

    Values are exploded to ``(layer, position)`` and averaged by a partial aggregate, so no
    task holds more than its share of checkpoints.
    """
    p = complete_params(params).where(F.col("preset") == preset)
    ex = p.select("model_id", "layer", "shape", F.posexplode("vals").alias("pos", "v"))
    means = ex.groupBy("layer", "pos").agg(F.avg(F.col("v").cast("double")).alias("v"),
                                           F.count_distinct("model_id").alias("models"))
    out = means.groupBy("layer").agg(F.array_sort(F.collect_list(F.struct("pos", "v"))).alias("pv"),
                                     F.max("models").alias("models"))
    shapes = p.groupBy("layer").agg(F.first("shape").alias("shape"))
    return out.join(shapes, "layer").select("layer", "shape", F.col("pv.v").alias("vals"),
                                            F.col("models").cast("long").alias("models"))


def collect_models(params: DataFrame) -> list[tuple[str, str, dict]]:
    """``(model_id, preset, {layer: array})`` of every complete checkpoint, for broadcasting.

    Checkpoints are model parameters (about 5,300 values each), not data; the total is
    checked against ``MAX_BROADCAST_VALUES`` by the callers that ship them.
    """
    complete = complete_params(params)
    total = complete.agg(F.sum(F.size("vals"))).first()[0] or 0
    if total > MAX_DRIVER_VALUES:
        raise ValueError(f"{total} checkpoint values exceed {MAX_DRIVER_VALUES}; select fewer checkpoints first")
    rows = complete.select("model_id", "preset", "layer", "shape", "vals").collect()
    models: dict[str, tuple[str, dict]] = {}
    for r in rows:
        pre, layers = models.setdefault(r["model_id"], (r["preset"], {}))
        layers[r["layer"]] = np.asarray(r["vals"], dtype=np.float64).reshape(r["shape"])
    return [(mid, pre, layers) for mid, (pre, layers) in sorted(models.items())]


def model_groups(models: list, limit: int = MAX_BROADCAST_VALUES) -> list[list]:
    """Split models into groups whose parameters fit one broadcast."""
    groups, cur, size = [], [], 0
    for m in models:
        n = sum(a.size for a in m[2].values())
        if cur and size + n > limit:
            groups.append(cur)
            cur, size = [], 0
        cur.append(m)
        size += n
    if cur:
        groups.append(cur)
    return groups


def params_rows(layers: dict, preset: str) -> list[tuple[str, list[int], list[float]]]:
    """``(layer, shape, vals)`` rows of a parameter dict, in the preset's layer order."""
    return [(name, list(shape), [float(x) for x in np.asarray(layers[name], dtype=np.float64).reshape(-1)])
            for name, shape in network.PRESET_LAYERS[preset].items()]


LAYER_ROWS = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("vals", T.ArrayType(T.FloatType())),
])
