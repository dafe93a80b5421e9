"""JSON files on a Hadoop-compatible path as landing objects.

Each file is read whole (``wholetext``), so a multi-line document is never split;
``recursiveFileLookup`` takes every file below the path, of any extension, while
Spark's listing skips names beginning with ``_`` or ``.`` and ``k=v`` folders add
no column.  The result has the columns the record parser expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.session import ship_package


def json_files(spark: SparkSession, path: str, *, multiline: bool = True, recursive: bool = True,
               job_name: str = "files") -> DataFrame:
    """(job_name, multiline, object_id, object_key, size_bytes, body) per file under ``path``."""
    ship_package(spark)
    reader = spark.read.format("text").option("wholetext", "true")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    files = reader.load(path)
    key = F.col("_metadata.file_path")
    return files.select(
        F.lit(job_name).alias("job_name"), F.lit(multiline).alias("multiline"),
        F.xxhash64(key).alias("object_id"), key.alias("object_key"),
        F.col("_metadata.file_size").alias("size_bytes"), F.col("value").alias("body"))
