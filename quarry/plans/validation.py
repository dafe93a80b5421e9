"""Checks of tables that are already registered, by name: nothing is converted, moved or written."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.operators.multisets import row_counts, without_counterpart
from quarry.sinks.tables import location_of, stored_types


def fits_declaration(spark: SparkSession, name: str) -> bool:
    """Whether the files of a table hold just its declared columns, in their declared types."""
    declared = spark.catalog.listColumns(name)
    stored, conflict = stored_types(spark, location_of(spark, name), [c.name for c in declared if c.isPartition])
    return not conflict and stored == {c.name.lower(): c.dataType.lower() for c in declared}


def stored_rows(spark: SparkSession, name: str) -> DataFrame:
    """``id`` and ``name`` as the files hold them, whatever types the table declares."""
    files = spark.read.parquet(location_of(spark, name))
    return files.select(*[F.col(c).cast("string").alias(c) for c in ("id", "name")])


def validate_tables(spark: SparkSession, tables: dict[str, tuple[str, str]]) -> DataFrame:
    """Compare each job's primary and mirror table, given by name, with each other and their declarations.

    ``only_primary`` and ``only_mirror`` count the rows that the other table lacks."""
    pairs, fits = [], []
    for job, (primary, mirror) in tables.items():
        fits.append((job, all([fits_declaration(spark, name) for name in (primary, mirror)])))
        pairs.append(row_counts(stored_rows(spark, primary), stored_rows(spark, mirror), ["id", "name"]).select(
            F.lit(job).alias("job_name"), "n_left", "n_right"))
    counts = reduce(DataFrame.unionByName, pairs).groupBy("job_name").agg(
        F.sum("n_left").alias("primary_rows"), F.sum("n_right").alias("mirror_rows"),
        without_counterpart("n_left", "n_right").alias("only_primary"),
        without_counterpart("n_right", "n_left").alias("only_mirror"))
    return spark.createDataFrame(fits, "job_name string, schema_ok boolean").join(counts, "job_name", "left").fillna(0).select(
        "job_name", "primary_rows", "mirror_rows", "only_primary", "only_mirror",
        (F.col("primary_rows") == F.col("mirror_rows")).alias("counts_ok"), "schema_ok")
