"""Jobs over the raw file listing: catalog views, name keys and feed chunks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import catalog
from ..session import fresh_dir
from ..sources import tables

# Moment at which ``file_catalog_as_of`` shows the folder.
DEFAULT_AS_OF = "2026-05-01 00:00:00"

# DuckDB form of the current version of each path, shared by the DuckDB queries below.
CURRENT_FILES_SQL = """
  SELECT * FROM image_files
  QUALIFY row_number() OVER (PARTITION BY path
                             ORDER BY landed_at DESC, modification_time DESC, content DESC) = 1
"""

LIST_RAW_FILES_SQL = f"""
WITH cur AS ({CURRENT_FILES_SQL}),
ver AS (SELECT path, count(DISTINCT (landed_at, modification_time, content)) AS versions
        FROM image_files GROUP BY path)
SELECT cur.path, split_part(cur.path, '/', 2) AS collection,
       regexp_extract(cur.path, '[^/]*$') AS file_name,
       CASE WHEN split_part(cur.path, '/', 2) IN ('gallery-a', 'gallery-b') THEN 'train'
            WHEN split_part(cur.path, '/', 2) = 'cards' THEN 'test' END AS split,
       cur.length, cur.modification_time, cur.landed_at, ver.versions::BIGINT AS versions
FROM cur JOIN ver USING (path)
"""

ASSIGN_COLLECTION_SPLIT_SQL = """
SELECT DISTINCT path, split_part(path, '/', 2) AS collection,
       CASE WHEN split_part(path, '/', 2) IN ('gallery-a', 'gallery-b') THEN 'train'
            WHEN split_part(path, '/', 2) = 'cards' THEN 'test' END AS split
FROM image_files
"""

FILE_NAME_KEYS_SQL = r"""
WITH p AS (SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS file_name,
                  CASE WHEN starts_with(path, 'raw/') THEN substr(path, 5) ELSE path END AS rel
           FROM image_files)
SELECT path, file_name,
       nullif(regexp_extract(file_name, '[0-9]+'), '') AS class_key,
       replace(CASE WHEN strpos(rel, '-') > 0 THEN substr(rel, strpos(rel, '-') + 1) ELSE rel END, '/', '$')
         AS flat_name,
       CASE WHEN regexp_matches(file_name, '^(.+)\.[^.]*$', 's')
            THEN regexp_replace(file_name, '^(.+)\.[^.]*$', '\1.png', 's')
            ELSE file_name || '.png' END AS png_name
FROM p
"""

FILE_CATALOG_AS_OF_SQL = f"""
SELECT path, landed_at, modification_time, length FROM (
  SELECT * FROM image_files WHERE landed_at <= TIMESTAMP '{DEFAULT_AS_OF}'
  QUALIFY row_number() OVER (PARTITION BY path
                             ORDER BY landed_at DESC, modification_time DESC, content DESC) = 1)
"""

BUCKET_FILE_LIST_SQL = """
WITH p AS (SELECT DISTINCT path,
                  CASE WHEN split_part(path, '/', 2) IN ('gallery-a', 'gallery-b') THEN 'train'
                       WHEN split_part(path, '/', 2) = 'cards' THEN 'test' END AS grp
           FROM image_files),
r AS (SELECT grp, path, row_number() OVER (PARTITION BY grp ORDER BY path) - 1 AS position,
             count(*) OVER (PARTITION BY grp) AS n
      FROM p WHERE grp IS NOT NULL)
SELECT grp, path, position::BIGINT AS position, (position // (n // 17 + 1))::INTEGER AS bucket FROM r
"""

DUPLICATE_FILE_CONTENT_SQL = f"""
WITH cur AS ({CURRENT_FILES_SQL})
SELECT list_sort(list(path))[1] AS first_path, count(*)::BIGINT AS n_paths, any_value(length)::BIGINT AS length,
       list_sort(list(path)) AS paths
FROM cur WHERE length > 0
GROUP BY content HAVING count(*) >= 2
"""

FILE_CLASS_KEY_CONFLICTS_SQL = """
WITH k AS (SELECT DISTINCT path, nullif(regexp_extract(regexp_extract(path, '[^/]*$'), '[0-9]+'), '') AS key
           FROM image_files),
n AS (SELECT path, key, CASE WHEN ltrim(key, '0') = '' THEN '0' ELSE ltrim(key, '0') END AS number
      FROM k WHERE key IS NOT NULL)
SELECT number, list_sort(list(DISTINCT key)) AS keys, count(DISTINCT path)::BIGINT AS files
FROM n GROUP BY number HAVING count(DISTINCT key) >= 2
"""

MERGE_DAILY_FILE_BATCHES_SQL = """
WITH d AS (SELECT path, landed_at::DATE AS day, max((landed_at, modification_time, content)) AS v
           FROM image_files GROUP BY path, landed_at::DATE),
s AS (SELECT *, max(v) OVER (PARTITION BY path ORDER BY day
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored FROM d)
SELECT day, count(*) FILTER (WHERE stored IS NULL)::BIGINT AS inserted,
       count(*) FILTER (WHERE stored IS NOT NULL AND v > stored)::BIGINT AS updated,
       count(*) FILTER (WHERE stored IS NOT NULL AND v <= stored)::BIGINT AS unchanged
FROM s GROUP BY day
"""


def list_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.list_raw_files(tables.image_files(spark, tables_dir))


def assign_collection_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.assign_collection_split(tables.image_files(spark, tables_dir))


def file_name_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.file_name_keys(tables.image_files(spark, tables_dir))


def file_catalog_as_of(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return catalog.file_catalog_as_of(tables.image_files(spark, tables_dir), as_of)


def bucket_file_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.bucket_file_list(tables.image_files(spark, tables_dir))


def duplicate_file_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.duplicate_file_content(tables.image_files(spark, tables_dir))


def file_class_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.file_class_key_conflicts(tables.image_files(spark, tables_dir))


def merge_daily_file_batches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-day upsert report; the merged catalog is written as a Parquet table beside it.

    The report replays all days in one windowed pass.  To merge batches as they arrive,
    use ``operators.catalog.merge_batch`` per batch; it gives the same counts.
    """
    report, cat = catalog.merge_daily_file_batches(tables.image_files(spark, tables_dir))
    out = out_dir or fresh_dir(spark, "file-catalog")
    cat.write.parquet(os.path.join(out, "catalog"))
    return report
