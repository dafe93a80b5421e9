"""Conversion of every top-level field into wide tables of strings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.plans.records import current_records
from quarry.plans.tables import load_jobs
from quarry.session import located, new_run_folder
from quarry.sinks.tables import quote, write_parquet
from quarry.sources.landing import LandingZone

VALUES = "job_name string, object_key string, position bigint, field string, value string"


def origin_name(fields: list[str]) -> str:
    """A column name for the record's origin that no field has."""
    name = "_origin"
    while name in fields:
        name = f"_{name}"
    return name


def widened(records: DataFrame, fields: list[str]) -> DataFrame:
    """A string column per field and one for the record's origin, from ``values`` by field name."""
    origin = F.struct("object_key", "position").alias(origin_name(fields))
    return records.select(origin, *[F.col("values")[F.lit(f)].alias(f) for f in fields])


def narrowed(table: DataFrame, fields: list[str]) -> DataFrame:
    """One row per record and non-null value of a wide table."""
    origin = origin_name(fields)
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(quote(f)).alias("value")) for f in fields])
    return table.select(f"{origin}.object_key", f"{origin}.position", F.inline(F.filter(pairs, lambda p: p.value.isNotNull())))


def all_fields_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Write each job's records with all their fields, a string column each, and read the values back.

    The columns are the fields found in all of a job's records, so the last one counts too."""
    lz, run = LandingZone(spark, folder), new_run_folder(spark, "wide")
    values = F.map_from_entries(F.transform("members", lambda m: F.struct(m.field, m.text)))
    records = current_records(lz, fields=None).select("object_key", "position", values.alias("values"), "job_name")
    records.write.partitionBy("job_name").parquet(f"{run}/records")
    records = spark.read.schema(records.schema).parquet(f"{run}/records")
    found = records.select("job_name", F.explode(F.map_keys("values")).alias("field")).distinct().groupBy("job_name").agg(
        F.sort_array(F.collect_list("field")).alias("fields"))
    columns, parts = {r.job_name: r.fields for r in found.collect()}, [spark.createDataFrame([], VALUES)]
    for job in load_jobs(lz):
        target, fields = located(job.target_path, f"{run}/data"), columns.get(job.job_name, [])
        table = widened(records.where(F.col("job_name") == job.job_name), fields)
        write_parquet(table, target, codec=job.compression)
        if fields:
            parts.append(narrowed(spark.read.schema(table.schema).parquet(target), fields).select(
                F.lit(job.job_name).alias("job_name"), "*"))
    return reduce(DataFrame.unionByName, parts)
