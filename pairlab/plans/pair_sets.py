"""Jobs over the stored pair dumps."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import pair_sets as ps
from ..session import fresh_dir
from ..sources import tables
from .class_folders import LABELLED_SQL

PAIR_SET_VALIDATION_SQL = f"""
WITH img AS ({LABELLED_SQL})
SELECT p.pair_id, p.draw, p.split, l.class_key AS left_class, r.class_key AS right_class,
       CASE WHEN p.right_id IS NULL THEN 'null_id'
            WHEN l.image_id IS NULL OR r.image_id IS NULL THEN 'missing_image'
            WHEN l.data IS NULL OR r.data IS NULL THEN 'unreadable'
            WHEN NOT l.usable OR NOT r.usable THEN 'bad_shape'
            WHEN p.left_id = p.right_id THEN 'self_pair'
            WHEN (p.label = 1) <> (l.class_key = r.class_key) THEN 'label_mismatch'
            ELSE 'ok' END AS status
FROM pair_sets p LEFT JOIN img l ON p.left_id = l.image_id LEFT JOIN img r ON p.right_id = r.image_id
"""

PAIR_SET_SUMMARY_SQL = f"""
WITH img AS ({LABELLED_SQL}),
v AS ({PAIR_SET_VALIDATION_SQL}),
ids AS (SELECT DISTINCT draw, split, id FROM (
          SELECT draw, split, left_id AS id FROM pair_sets UNION ALL SELECT draw, split, right_id FROM pair_sets)
        WHERE id IS NOT NULL),
cover AS (SELECT ids.draw, ids.split, count(*) AS images, count(DISTINCT img.class_key) AS classes
          FROM ids LEFT JOIN img ON ids.id = img.image_id GROUP BY ids.draw, ids.split),
rep AS (SELECT draw, split, count(*) FILTER (WHERE k > 1) AS repeated FROM (
          SELECT draw, split, row_number() OVER (PARTITION BY draw, split, least(left_id, right_id),
                                                 greatest(left_id, right_id) ORDER BY pair_id) AS k
          FROM pair_sets) GROUP BY draw, split),
base AS (SELECT p.draw, p.split, count(*) AS pairs, count(*) FILTER (WHERE label = 1) AS positives,
                count(*) FILTER (WHERE label = 0) AS negatives, count(*) FILTER (WHERE v.status = 'ok') AS ok_pairs
         FROM pair_sets p JOIN v USING (pair_id) GROUP BY p.draw, p.split)
SELECT base.draw, base.split, pairs::BIGINT AS pairs, positives::BIGINT AS positives, negatives::BIGINT AS negatives,
       ok_pairs::BIGINT AS ok_pairs, coalesce(images, 0)::BIGINT AS images, coalesce(classes, 0)::BIGINT AS classes,
       coalesce(repeated, 0)::BIGINT AS repeated
FROM base LEFT JOIN cover USING (draw, split) LEFT JOIN rep USING (draw, split)
"""

IMAGE_USE_IN_PAIRS_SQL = """
WITH u AS (SELECT draw, left_id AS image_id, label FROM pair_sets
           UNION ALL SELECT draw, right_id, label FROM pair_sets WHERE right_id IS NOT NULL)
SELECT draw, image_id, count(*)::BIGINT AS uses, count(*) FILTER (WHERE label = 1)::BIGINT AS in_positive,
       count(*) FILTER (WHERE label = 0)::BIGINT AS in_negative
FROM u GROUP BY draw, image_id
"""

ASSIGN_MINIBATCHES_SQL = """
SELECT pair_id, draw, split, ((row_number() OVER w - 1) // 32)::BIGINT AS batch, ((row_number() OVER w - 1) % 32)::INTEGER AS slot
FROM pair_sets WINDOW w AS (PARTITION BY draw, split ORDER BY pair_id)
"""


def pair_set_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status of every stored pair; pairs that are not ``ok`` are written to a quarantine table."""
    out = out_dir or fresh_dir(spark, "pair-set-validation")
    v = ps.pair_set_validation(tables.pair_sets(spark, tables_dir), tables.class_images(spark, tables_dir))
    v.write.parquet(os.path.join(out, "checked"))
    back = spark.read.parquet(os.path.join(out, "checked"))
    back.where(F.col("status") != "ok").write.parquet(os.path.join(out, "quarantine"))
    return back.select("pair_id", "draw", "split", "left_class", "right_class", "status")


def pair_set_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ps.pair_set_summary(tables.pair_sets(spark, tables_dir), tables.class_images(spark, tables_dir))


def image_use_in_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ps.image_use_in_pairs(tables.pair_sets(spark, tables_dir))


def assign_minibatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ps.assign_minibatches(tables.pair_sets(spark, tables_dir))


def attach_pair_pixels(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Model input pairs; pairs with a missing, null or unusable image go to ``<out>/rejects``."""
    good, rejects = ps.attach_pair_pixels(tables.pair_sets(spark, tables_dir), tables.class_images(spark, tables_dir))
    rejects.write.parquet(os.path.join(out_dir or fresh_dir(spark, "attach-pair-pixels"), "rejects"))
    return good
