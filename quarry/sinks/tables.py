"""Parquet writes and catalog tables: register, refresh, recover partitions, inspect."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quarry.session import RUN_FOLDERS

CODECS = {"snappy": "snappy", "gzip": "gzip", "none": "none", "uncompressed": "none"}
FOOTER_NAMES = {"snappy": "SNAPPY", "gzip": "GZIP", "none": "UNCOMPRESSED"}


def quote(identifier: str) -> str:
    """Back-quoted SQL identifier, safe for any name."""
    return "`" + identifier.replace("`", "``") + "`"


def table_name(database: str, table: str) -> str:
    return f"{quote(database)}.{quote(table)}"


def sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Column:
    name: str
    data_type: str
    is_partition: bool = False


def write_parquet(df: DataFrame, path: str, *, codec: str = "snappy", mode: str = "append",
                  partition_by: tuple[str, ...] = (), dynamic_overwrite: bool = False) -> None:
    """Write Parquet with an explicit save mode and codec (snappy, gzip or none)."""
    writer = df.write.mode(mode).option("compression", CODECS[codec.lower()])
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def plain_path(path: str) -> str:
    """Path without its local scheme and closing slashes, for comparing locations."""
    return re.sub("^file:/+", "/", path).rstrip("/")


def location_of(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return plain_path(rows[0].data_type) if rows else ""


def register_table(spark: SparkSession, database: str, table: str, columns: list[Column],
                   location: str, *, provider: str = "parquet", database_location: str | None = None) -> str:
    """Create the database if missing and (re)register an external table at ``location``.

    Columns are declared in the given order; partition columns go to PARTITIONED BY.
    An existing registration is replaced only if it is an external table at the same
    location or in a scratch folder of an earlier run; any other keeps its place.
    """
    db_sql = f"CREATE DATABASE IF NOT EXISTS {quote(database)}"
    if database_location:
        db_sql += f" LOCATION {sql_string(database_location)}"
    spark.sql(db_sql)
    name = table_name(database, table)
    if spark.catalog.tableExists(table_name(database, table)):
        kind = spark.catalog.getTable(name).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{database}.{table} exists as a {kind} table; not replacing it")
        current = location_of(spark, name)
        if current != plain_path(location) and f"/{RUN_FOLDERS}/" not in current:
            raise ValueError(f"{database}.{table} is registered at {current}; not moving it to {location}")
        spark.sql(f"DROP TABLE {name}")
    cols = ", ".join(f"{quote(c.name)} {c.data_type}" for c in columns)
    parts = [quote(c.name) for c in columns if c.is_partition]
    ddl = f"CREATE TABLE {name} ({cols}) USING {provider}"
    if parts:
        ddl += f" PARTITIONED BY ({', '.join(parts)})"
    ddl += f" LOCATION {sql_string(location)}"
    try:
        spark.sql(ddl)
    except Exception as err:
        # A declared format this session has no source for (such as iceberg without
        # its runtime) falls back to plain Parquet at the same location.
        if provider == "parquet" or "DATA_SOURCE_NOT_FOUND" not in str(err):
            raise
        spark.sql(ddl.replace(f"USING {provider}", "USING parquet", 1))
    return name


def swap_rows(spark: SparkSession, name: str, rows: DataFrame, *, codec: str = "snappy") -> None:
    """Replace an external table's rows: write them beside the old files, then point the table there.

    Readers see either the old rows or the new ones; the old files stay."""
    location = f"{location_of(spark, name)}-{uuid.uuid4().hex[:8]}"
    write_parquet(rows, location, codec=codec, mode="errorifexists")
    spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string(location)}")
    sync_table(spark, name)


def is_partitioned(spark: SparkSession, name: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(name))


def sync_table(spark: SparkSession, name: str) -> None:
    """Make new files and partitions visible: recover partitions (partitioned tables
    only), then refresh cached file lists.  Errors propagate to fail the run."""
    if is_partitioned(spark, name):
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def stored_types(spark: SparkSession, location: str, declared_partitions: list[str]):
    """Column types found in the files under ``location``.

    Returns (types by lower-cased name, conflict flag).  Partition folders show as
    'string'.  Files whose schemas cannot be merged give the conflict flag.
    """
    try:
        schema = spark.read.option("mergeSchema", "true").parquet(location).schema
    except AnalysisException as err:
        if "CANNOT_MERGE" in str(err) or "merge" in str(err).lower():
            return {}, True
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return {}, False
        raise
    except Exception as err:
        if "CANNOT_MERGE" in str(err) or "Failed to merge" in str(err):
            return {}, True
        raise
    types = {}
    lowered_parts = {p.lower() for p in declared_partitions}
    for field in schema.fields:
        name = field.name.lower()
        types[name] = "string" if name in lowered_parts else field.dataType.simpleString()
    return types, False
