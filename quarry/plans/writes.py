"""Writing converted rows: appends, codecs, day partitions, backfills and compaction.

Each query parses the landing objects once, stages the rows under a fresh run
folder, and issues one Spark write per codec or per pass (jobs share a write and
are told apart by a ``job_name`` partition), never one per row group or day.
"""

from __future__ import annotations

import math
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.operators.records import ID_NAME, text
from quarry.plans.records import PARSE_KEYS
from quarry.plans.runs import ingest_assignment
from quarry.plans.tables import load_declared, load_jobs
from quarry.session import located, new_run_folder
from quarry.sinks.files import file_sizes, footer_codecs, partition_value
from quarry.sinks.tables import (
    CODECS, Column, quote, register_table, sql_string, sync_table, write_parquet,
)
from quarry.sources.landing import LandingZone

CODEC_ORDER = ["snappy", "gzip", "none"]
TARGET_FILE_BYTES = 128 * 1024 * 1024


def _staged_rows(lz: LandingZone, run_root: str) -> DataFrame:
    """Current records as (job_name, object_key, position, id, name, ingest_date), staged once."""
    recs = lz.records(lz.current_read.select(*PARSE_KEYS, "listed_at"), fields=ID_NAME)
    rows = recs.select("job_name", "object_key", "position", text("id").alias("id"),
                       text("name").alias("name"),
                       F.date_format("listed_at", "yyyy-MM-dd").alias("ingest_date"))
    path = f"{run_root}/staged/rows"
    rows.write.mode("overwrite").partitionBy("job_name").parquet(path)
    return lz.spark.read.schema(
        "object_key string, position bigint, id string, name string, ingest_date string, job_name string"
    ).parquet(path)


def _read_by_job(spark: SparkSession, root: str, extra: str = "") -> DataFrame:
    schema = "id string, name string" + extra + ", job_name string"
    return spark.read.schema(schema).parquet(root)


def parquet_write(spark: SparkSession, folder: str) -> DataFrame:
    """Append each job's projected rows twice with its codec and read them back."""
    lz = LandingZone(spark, folder)
    run = new_run_folder(spark, "append")
    rows = _staged_rows(lz, run).select("job_name", "id", "name")
    jobs = load_jobs(lz)
    root = f"{run}/tables"
    for _ in range(2):
        for codec in sorted({j.compression for j in jobs}):
            names = [j.job_name for j in jobs if j.compression == codec]
            part = rows.where(F.col("job_name").isin(names))
            write_parquet(part, root, codec=codec, mode="append", partition_by=("job_name",))
    return _read_by_job(spark, root).select("job_name", "id", "name")


def _codec_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    lz = LandingZone(spark, folder)
    run = new_run_folder(spark, "codecs")
    rows = _staged_rows(lz, run).select("job_name", "id", "name")
    out = f"{run}/by_codec"
    for codec in CODEC_ORDER:
        write_parquet(rows, f"{out}/codec={codec}", codec=codec, mode="append",
                      partition_by=("job_name",))
    return rows, out


def parquet_codecs(spark: SparkSession, folder: str) -> DataFrame:
    """Each job written with each codec: rows read back, footer codec, same multiset."""
    rows, run = _codec_tables(spark, folder)
    back = spark.read.schema("id string, name string, job_name string, codec string").option(
        "basePath", run).parquet(*[f"{run}/codec={c}" for c in CODEC_ORDER])
    n_back = back.groupBy("codec", "job_name").agg(F.count(F.lit(1)).alias("n_rows"))

    expected = rows.groupBy("job_name", "id", "name").agg(F.count(F.lit(1)).alias("n_in")).withColumn(
        "codec", F.explode(F.array(*[F.lit(c) for c in CODEC_ORDER])))
    got = back.groupBy("codec", "job_name", "id", "name").agg(F.count(F.lit(1)).alias("n_out"))
    e, g = expected.alias("e"), got.alias("g")
    cond = ((F.col("e.codec") == F.col("g.codec")) & (F.col("e.job_name") == F.col("g.job_name"))
            & F.col("e.id").eqNullSafe(F.col("g.id")) & F.col("e.name").eqNullSafe(F.col("g.name")))
    cmp = e.join(g, cond, "full_outer").select(
        F.coalesce("e.codec", "g.codec").alias("codec"), F.coalesce("e.job_name", "g.job_name").alias("job_name"),
        F.coalesce(F.col("e.n_in"), F.lit(0)).eqNullSafe(F.coalesce(F.col("g.n_out"), F.lit(0))).alias("same"))
    same = cmp.groupBy("codec", "job_name").agg(F.bool_and("same").alias("same_rows"))

    footers = footer_codecs(spark, run).select(
        partition_value("path", "codec").alias("codec"), partition_value("path", "job_name").alias("job_name"),
        F.explode("codecs").alias("c"))
    footer = footers.groupBy("codec", "job_name").agg(F.sort_array(F.collect_set("c")).alias("cs")).select(
        "codec", "job_name", F.when(F.size("cs") == 1, F.col("cs")[0]).otherwise(
            F.array_join("cs", ",")).alias("footer_codec"))
    out = n_back.join(footer, ["codec", "job_name"], "left").join(same, ["codec", "job_name"], "left")
    return out.select("codec", "job_name", "n_rows", "footer_codec",
                      F.coalesce("same_rows", F.lit(False)).alias("same_rows"))


def codec_size_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and files written per job and codec, with the ratio to uncompressed."""
    _, run = _codec_tables(spark, folder)
    sizes = file_sizes(spark, run).select(
        partition_value("path", "codec").alias("codec"), partition_value("path", "job_name").alias("job_name"),
        "length")
    per = sizes.groupBy("job_name", "codec").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("n_bytes"))
    base = per.where(F.col("codec") == "none").select("job_name", F.col("n_bytes").alias("none_bytes"))
    return per.join(base, "job_name", "left").select(
        "job_name", "codec", "n_files", "n_bytes",
        F.round(F.col("n_bytes") / F.col("none_bytes"), 4).alias("ratio_to_none"))


def partitioned_parquet_write(spark: SparkSession, folder: str) -> DataFrame:
    """Every job's rows written partitioned by ingest day; rows per partition read back."""
    lz = LandingZone(spark, folder)
    run = new_run_folder(spark, "daily")
    rows = _staged_rows(lz, run)
    root = f"{run}/daily"
    write_parquet(rows.select("id", "name", "job_name", "ingest_date"), root, mode="append",
                  partition_by=("job_name", "ingest_date"))
    back = _read_by_job(spark, root, ", ingest_date string")
    return back.groupBy("job_name", "ingest_date").agg(F.count(F.lit(1)).alias("n_rows"))


def backfill_partition_overwrite(spark: SparkSession, folder: str, first_day: str = "2026-06-01",
                                 last_day: str = "2026-06-30") -> DataFrame:
    """Rewrite only the ingest-day partitions in [first_day, last_day], twice.

    Dynamic partition overwrite replaces exactly the partitions present in the
    backfill rows; files of every other day are untouched.
    """
    lz = LandingZone(spark, folder)
    run = new_run_folder(spark, "backfill")
    rows = _staged_rows(lz, run).select("id", "name", "job_name", "ingest_date")
    root = f"{run}/daily"
    write_parquet(rows, root, mode="append", partition_by=("job_name", "ingest_date"))
    in_range = rows.where(F.col("ingest_date").between(first_day, last_day))
    for _ in range(2):
        write_parquet(in_range, root, mode="overwrite", partition_by=("job_name", "ingest_date"),
                      dynamic_overwrite=True)
        spark.catalog.refreshByPath(root)
    back = _read_by_job(spark, root, ", ingest_date string")
    return back.groupBy("job_name", "ingest_date").agg(F.count(F.lit(1)).alias("n_rows"))


def partition_recover(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table declaring a day partition, recover its partitions, count per partition."""
    lz = LandingZone(spark, folder)
    run = new_run_folder(spark, "recover")
    jobs = {(j.database, j.target_table): j for j in load_jobs(lz)}
    declared = load_declared(lz)
    rows = _staged_rows(lz, run)
    parts = []
    for key, decl in sorted(declared.items()):
        if key not in jobs or "ingest_date" not in [p.lower() for p in decl.partitions]:
            continue
        job = jobs[key]
        location = f"{run}/data/{decl.database}/{decl.table_name}"
        name = register_table(spark, decl.database, decl.table_name, decl.columns, location,
                              database_location=f"{run}/warehouse/{decl.database}.db")
        spark.table(name).count()
        data_cols = [c.name for c in decl.columns if not c.is_partition]
        job_rows = rows.where(F.col("job_name") == job.job_name).select(*data_cols, "ingest_date")
        write_parquet(job_rows, location, codec=job.compression, mode="append",
                      partition_by=tuple(decl.partitions))
        sync_table(spark, name)
        parts.append(spark.table(name).groupBy("ingest_date").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(decl.database).alias("database"), F.lit(decl.table_name).alias("table_name"),
            F.col("ingest_date").cast("string").alias("ingest_date"), "n_rows"))
    if not parts:
        return spark.createDataFrame([], "database string, table_name string, ingest_date string, n_rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def small_file_compaction(spark: SparkSession, folder: str,
                          target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact each job's run-by-run ingest table into files near ``target_file_bytes``.

    The table is first built as the incremental ingest leaves it (one small append
    per successful run).  The compacted copy goes to a new folder and the catalog
    table is pointed at it with one ``ALTER TABLE ... SET LOCATION``, so readers
    see either the old files or the new ones.
    """
    lz = LandingZone(spark, folder)
    run = new_run_folder(spark, "compact")
    taken = ingest_assignment(lz).where(F.col("run_id").isNotNull())
    recs = lz.records(taken.select(*PARSE_KEYS, "run_id"), fields=ID_NAME)
    staged_path = f"{run}/staged/ingest"
    recs.select(text("id").alias("id"), text("name").alias("name"),
                F.col("run_id").alias("ingest_run"), "job_name").write.mode("overwrite").partitionBy(
        "job_name").parquet(staged_path)
    staged = spark.read.schema("id string, name string, ingest_run bigint, job_name string").parquet(
        staged_path)
    runs_per_job = {r.job_name: r.n for r in lz.succeeded_runs.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    columns = [Column("id", "string"), Column("name", "string"), Column("ingest_run", "bigint")]
    jobs = load_jobs(lz)
    for database in sorted({j.database for j in jobs}):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)} "
                  f"LOCATION {sql_string(f'{run}/warehouse/{database}.db')}")

    def compact(job) -> DataFrame:
        location = located(job.target_path, f"{run}/data")
        rows = staged.where(F.col("job_name") == job.job_name).select("id", "name", "ingest_run")
        # One file per successful run: the layout an append per run leaves behind.
        rows.repartition(max(1, runs_per_job.get(job.job_name, 1)), "ingest_run").write.mode(
            "append").option("compression", CODECS[job.compression]).parquet(location)
        name = register_table(spark, job.database, job.target_table, columns, location)
        sync_table(spark, name)
        n_bytes = file_sizes(spark, location).agg(F.sum("length")).collect()[0][0] or 0
        n_files = max(1, math.ceil(n_bytes / target_file_bytes))
        compacted = f"{location.rstrip('/')}-compacted-{uuid.uuid4().hex[:8]}"
        spark.table(name).repartition(n_files).write.mode("errorifexists").option(
            "compression", CODECS[job.compression]).parquet(compacted)
        spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string(compacted)}")
        sync_table(spark, name)
        return spark.table(name).select(F.lit(job.job_name).alias("job_name"), "id", "name")

    # Jobs' tables are independent; their compactions run concurrently.
    with ThreadPoolExecutor(max_workers=max(1, min(len(jobs), 8))) as pool:
        outputs = list(pool.map(compact, jobs))
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    return out
