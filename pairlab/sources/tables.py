"""Typed readers for the image, pair, checkpoint and metric tables.

Every table is read with an explicit schema, so a folder of Parquet files written by
another tool, or a partition value such as ``088``, is never re-typed by inference.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import few_images_together, ship_package

IMAGE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

CLASS_IMAGES = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])

PAIR_SETS = T.StructType([
    T.StructField("pair_id", T.LongType()),
    T.StructField("draw", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("left_id", T.LongType()),
    T.StructField("right_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("drawn_at", T.TimestampNTZType()),
])

MODEL_PARAMS = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("preset", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("layer", T.StringType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("vals", T.ArrayType(T.FloatType())),
])

RUN_METRICS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("step", T.LongType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

SCHEMAS = {
    "image_files": IMAGE_FILES,
    "class_images": CLASS_IMAGES,
    "pair_sets": PAIR_SETS,
    "model_params": MODEL_PARAMS,
    "run_metrics": RUN_METRICS,
    "embeddings": EMBEDDINGS,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<name>.parquet``, a file or a folder)."""
    ship_package(spark)
    if name in ("image_files", "class_images"):
        few_images_together(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "image_files")


def class_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "class_images")


def pair_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pair_sets")


def model_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_params")


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_metrics")


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "embeddings")
