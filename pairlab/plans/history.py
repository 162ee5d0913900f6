"""Jobs over logged training and validation metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import history as hist
from ..session import fresh_dir, join_path
from ..sources import tables
from ..streaming.tables import list_folder

HISTORY_SQL = """
  SELECT run_id, split, step, metric, epoch, value, logged_at FROM run_metrics
  QUALIFY row_number() OVER (PARTITION BY run_id, split, step, metric
                             ORDER BY logged_at DESC, (value IS NOT NULL) DESC, value DESC NULLS LAST, epoch DESC) = 1
"""

RECORD_TRAINING_HISTORY_SQL = HISTORY_SQL

BEST_VALIDATION_EPOCH_SQL = f"""
SELECT run_id, arg_max(epoch, (value, -epoch)) AS best_epoch, max(value) AS best_accuracy, max(epoch) AS last_epoch
FROM ({HISTORY_SQL}) WHERE split = 'validation' AND metric = 'Top1Accuracy' AND value IS NOT NULL AND NOT isnan(value)
GROUP BY run_id
"""

SMOOTHED_TRAINING_LOSS_SQL = f"""
SELECT run_id, step, epoch, value,
       avg(value) OVER (PARTITION BY run_id ORDER BY step ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS smoothed
FROM ({HISTORY_SQL}) WHERE split = 'train' AND metric = 'Loss'
"""

RUN_SUMMARY_SQL = f"""
WITH h AS ({HISTORY_SQL}),
s AS (SELECT run_id, max(epoch)::INTEGER AS epochs,
             arg_max(value, step) FILTER (WHERE split = 'train' AND metric = 'Loss') AS final_loss,
             arg_max(value, step) FILTER (WHERE split = 'validation' AND metric = 'Top1Accuracy') AS final_accuracy
      FROM h GROUP BY run_id),
d AS (SELECT run_id, bool_or(n >= 2) AS resumed FROM (
        SELECT run_id, split, step, metric, count(*) AS n FROM (SELECT DISTINCT * FROM run_metrics)
        GROUP BY run_id, split, step, metric) GROUP BY run_id),
v AS (SELECT run_id, coalesce(bool_or(split = 'train' AND metric = 'Loss' AND isnan(value)), false) AS diverged
      FROM run_metrics GROUP BY run_id)
SELECT s.run_id, epochs, final_loss, final_accuracy, coalesce(resumed, false) AS resumed, coalesce(diverged, false) AS diverged
FROM s LEFT JOIN d USING (run_id) LEFT JOIN v USING (run_id)
"""

EPOCH_LOSS_MEANS_SQL = f"""
SELECT run_id, epoch,
       count(value) FILTER (WHERE split = 'train' AND metric = 'Loss')::BIGINT AS points,
       avg(value) FILTER (WHERE split = 'train' AND metric = 'Loss') AS train_loss,
       arg_max(value, step) FILTER (WHERE split = 'validation' AND metric = 'Top1Accuracy') AS val_accuracy
FROM ({HISTORY_SQL})
WHERE (split = 'train' AND metric = 'Loss') OR (split = 'validation' AND metric = 'Top1Accuracy')
GROUP BY run_id, epoch
"""


def record_training_history(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """Fold the metric logs into the history table at ``history_dir`` (a new snapshot).

    If ``history_dir`` already holds a history, the logs are merged into its latest snapshot;
    merging the same logs again yields the same table.
    """
    root = history_dir or fresh_dir(spark, "training-history")
    existing = latest_snapshot(spark, root)
    merged = hist.merge_history(existing, tables.run_metrics(spark, tables_dir))
    path = join_path(root, f"v{max(_versions(spark, root), default=0) + 1:06d}")
    merged.write.parquet(path)
    return spark.read.parquet(path)


def _versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(d[1:]) for d in list_folder(spark, root)
                  if d.startswith("v") and d[1:].isdigit() and "_SUCCESS" in list_folder(spark, join_path(root, d)))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    v = _versions(spark, root)
    return spark.read.parquet(join_path(root, f"v{v[-1]:06d}")) if v else None


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.fold_history(tables.run_metrics(spark, tables_dir))


def best_validation_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.best_validation_epoch(_history(spark, tables_dir))


def smoothed_training_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.smoothed_training_loss(_history(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.run_summary(_history(spark, tables_dir), tables.run_metrics(spark, tables_dir))


def epoch_loss_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.epoch_loss_means(_history(spark, tables_dir))
