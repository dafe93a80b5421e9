"""File-level facts of written tables: sizes and Parquet footer codecs."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F


def file_sizes(spark: SparkSession, root: str) -> DataFrame:
    """(path, length) of every data file under ``root``; file contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option(
        "pathGlobFilter", "*.parquet").load(root)
    return files.select("path", "length")


def _footer_reader(batches):
    import pyarrow.parquet as pq
    from pyarrow import fs

    for batch in batches:
        paths = batch.column("path").to_pylist()
        codecs = []
        for path in paths:
            filesystem, inner = fs.FileSystem.from_uri(path)
            with filesystem.open_input_file(inner) as handle:
                meta = pq.ParquetFile(handle).metadata
            found = sorted({meta.row_group(g).column(c).compression
                            for g in range(meta.num_row_groups) for c in range(meta.num_columns)})
            codecs.append(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(codecs, pa.list_(pa.string()))],
            names=["path", "codecs"])


def footer_codecs(spark: SparkSession, root: str) -> DataFrame:
    """(path, codecs) with the compression each file's column chunks declare.

    Only footers are read, inside tasks, so the check scales with the file count.
    """
    return file_sizes(spark, root).select("path").mapInArrow(
        _footer_reader, "path string, codecs array<string>")


def partition_value(path_col: str, name: str) -> F.Column:
    """Unescaped value of the ``name=value`` folder in a file path."""
    raw = F.regexp_extract(F.col(path_col), f"/{name}=([^/]*)/", 1)
    # Spark escapes partition values as %XX and leaves '+' alone.
    return F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))
