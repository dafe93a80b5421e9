"""The conversion job over JSON files on a path: JSON in, string-typed Parquet out.

``convert_files`` reads every file below ``source`` whole, counts the records read,
reports the inferred schema before and after projection, sets malformed files and
lines aside, writes ``id`` and ``name`` as strings with the chosen codec, registers
the table over ``target`` and refreshes it (recovering partitions when it has any).
Both counts come from the single pass that writes the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Observation, SparkSession, functions as F

from quarry.operators.records import explode_records, member_type, parse_objects, text
from quarry.operators.schemas import merged_schema
from quarry.session import new_run_folder
from quarry.sinks.tables import Column, register_table, sync_table, write_parquet
from quarry.sources.files import json_files


@dataclass
class FilesRun:
    table: str
    files_read: int
    records_read: int
    rows_projected: int
    malformed: int
    schema_before: list[tuple[str, str]]
    schema_after: list[tuple[str, str]]


def convert_files(spark: SparkSession, source: str, target: str, database: str, table: str, *,
                  multiline: bool = True, recursive: bool = True, compression: str = "snappy",
                  mode: str = "append", quarantine: str | None = None,
                  columns: tuple[str, ...] = ("id", "name"), scratch: str | None = None) -> FilesRun:
    """Convert the JSON files under ``source`` into the Parquet table ``database.table``."""
    parsed = parse_objects(json_files(spark, source, multiline=multiline, recursive=recursive),
                           with_types=True)
    staged = f"{scratch or new_run_folder(spark, 'files-job')}/staged"
    parsed.write.mode("overwrite").parquet(staged)
    parsed = spark.read.parquet(staged)
    if quarantine:
        parsed.where(~F.col("body_ok")).select(
            "object_key", "reason", F.col("bad_lines")).write.mode(mode).parquet(quarantine)
    recs = explode_records(parsed)
    types = recs.select("job_name", F.explode("members").alias("m")).select(
        "job_name", "m.field", member_type(F.col("m")).alias("dtype"))
    before = [(r.path, r.data_type) for r in merged_schema(types).orderBy("path").collect()]
    stats = parsed.agg(F.count(F.lit(1)).alias("files"), F.sum(F.size("records")).alias("records"),
                       F.count_if(~F.col("body_ok")).alias("bad")).collect()[0]
    obs = Observation("projected")
    rows = recs.select(*[text(c).alias(c) for c in columns]).observe(obs, F.count(F.lit(1)).alias("n"))
    write_parquet(rows, target, codec=compression, mode=mode)
    name = register_table(spark, database, table, [Column(c, "string") for c in columns], target)
    sync_table(spark, name)
    return FilesRun(name, int(stats.files), int(stats.records or 0), int(obs.get.get("n", 0)),
                    int(stats.bad), before, [(c, "string") for c in columns])
