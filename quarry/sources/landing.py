"""The landing zone: versioned bucket listings, job configurations and run logs.

``landing_objects`` is the only table that grows with data volume; job configs,
run logs and catalog declarations are config-sized.  Everything here is lazy: the
version index never reads ``body``, so metadata plans prune it at the Parquet
scan, and bodies are fetched by ``object_id`` only for the versions a plan needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.session import ship_package, small

VERSION_COLUMNS = [
    "object_id", "bucket", "object_key", "is_delete_marker", "modified_at",
    "listed_at", "size_bytes", "etag", "content_type",
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class LandingZone:
    """Tables of one landing-zone snapshot, read from a folder of Parquet tables."""

    def __init__(self, spark: SparkSession, folder: str | None, *, objects: DataFrame | None = None,
                 job_configs: DataFrame | None = None):
        self.spark = spark
        self.folder = folder
        ship_package(spark)
        self.objects = objects if objects is not None else _table(spark, folder, "landing_objects")
        self.job_configs = job_configs if job_configs is not None else _table(spark, folder, "job_configs")
        if folder is not None:
            self.job_runs = _table(spark, folder, "job_runs")
            self.catalog_columns = _table(spark, folder, "catalog_columns")

    # -- listing -------------------------------------------------------------

    @cached_property
    def versions(self) -> DataFrame:
        """One row per object version, without bodies.

        Listing copies are equal in every column, so a plain ``distinct`` collapses
        them with a hash aggregate (no per-group buffers to sort)."""
        return self.objects.select(*VERSION_COLUMNS).distinct()

    @cached_property
    def jobs(self) -> DataFrame:
        """Job configs with the source bucket and prefix split out; broadcast-sized."""
        jobs = self.job_configs.select(
            "*",
            F.regexp_extract("source_path", r"^[a-zA-Z0-9+.-]+://([^/]+)/?", 1).alias("src_bucket"),
            F.regexp_extract("source_path", r"^[a-zA-Z0-9+.-]+://[^/]+/?(.*)$", 1).alias("src_prefix"),
        )
        return small(jobs)

    def _matched(self, versions: DataFrame, hidden: bool) -> DataFrame:
        jobs = self.jobs.select("job_name", "multiline", "src_bucket", "src_prefix")
        joined = versions.join(
            jobs,
            (versions.bucket == jobs.src_bucket) & versions.object_key.startswith(jobs.src_prefix),
        )
        rest = F.expr("substr(object_key, length(src_prefix) + 1)")
        is_hidden = rest.rlike(r"(^|/)[_.]")
        return joined.where(is_hidden if hidden else ~is_hidden).drop("src_bucket", "src_prefix")

    @cached_property
    def job_versions(self) -> DataFrame:
        """Every version under a job's prefix, delete markers included, hidden keys excluded."""
        return self._matched(self.versions, hidden=False)

    @cached_property
    def read_versions(self) -> DataFrame:
        """Read objects: versions a job reads (no delete markers, no hidden keys)."""
        return self.job_versions.where(~F.col("is_delete_marker"))

    @cached_property
    def current_ids(self) -> DataFrame:
        """Current version of every (bucket, object_key): greatest listed_at, then object_id.

        A max over a struct is map-side combinable, so a key rewritten millions of
        times costs one partial row per task rather than one hot partition.
        """
        cur = self.versions.groupBy("bucket", "object_key").agg(
            F.max(F.struct("listed_at", "object_id", "is_delete_marker")).alias("c"),
            F.count(F.lit(1)).alias("n_versions"),
            F.sum(F.col("is_delete_marker").cast("long")).alias("n_deletes"),
        )
        return cur.select(
            "bucket", "object_key",
            F.col("c.object_id").alias("current_object_id"),
            F.col("c.listed_at").alias("current_listed_at"),
            F.col("c.is_delete_marker").alias("is_deleted"),
            "n_versions", "n_deletes",
        )

    @cached_property
    def current_read(self) -> DataFrame:
        """The current version of each read object of each job."""
        cur = self.current_ids.select(
            "bucket", "object_key", F.col("current_object_id").alias("object_id"))
        return self.read_versions.join(cur, ["bucket", "object_key", "object_id"], "left_semi")

    @cached_property
    def first_read(self) -> DataFrame:
        """The first version (least listed_at, then object_id) of each job's read keys."""
        first = self.read_versions.groupBy("job_name", "object_key").agg(
            F.min(F.struct("listed_at", "object_id")).alias("f"))
        first = first.select("job_name", "object_key", F.col("f.object_id").alias("object_id"))
        return self.read_versions.join(first, ["job_name", "object_key", "object_id"], "left_semi")

    # -- bodies --------------------------------------------------------------

    @cached_property
    def objects_keyed(self) -> DataFrame:
        """The listing with ``_copy``, a 64-bit hash of the row's file and row index
        that tells apart the listing's repeated copies of one version."""
        return self.objects.select(
            "*", F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias("_copy"))

    @cached_property
    def canonical_copy(self) -> DataFrame:
        """(object_id, _copy): the one listing copy whose body stands for the version."""
        return self.objects_keyed.groupBy("object_id").agg(F.min("_copy").alias("_copy"))

    def _wanted(self, versions: DataFrame) -> DataFrame:
        return versions.join(self.canonical_copy, "object_id")

    def with_bodies(self, versions: DataFrame) -> DataFrame:
        """Attach ``body`` to a few selected versions (one listing copy each)."""
        bodies = self.objects_keyed.select("object_id", "_copy", "body")
        return bodies.join(self._wanted(versions), ["object_id", "_copy"]).drop("_copy")

    @cached_property
    def readable(self) -> DataFrame:
        """Every version a job reads, with its body, straight from the scan (no shuffle)."""
        return self._matched(self.objects_keyed, hidden=False).where(~F.col("is_delete_marker")).select(
            "job_name", "multiline", "object_id", "_copy", "body")

    def _spread(self, df: DataFrame) -> DataFrame:
        """Parse work spread over the cluster when the listing has fewer files than cores."""
        cores = self.spark.sparkContext.defaultParallelism
        if len(self.objects.inputFiles()) < cores:
            return df.repartition(cores * 2, "object_id")
        return df

    # -- runs ----------------------------------------------------------------

    @cached_property
    def succeeded_runs(self) -> DataFrame:
        return self.job_runs.where(F.col("state") == "SUCCEEDED").select(
            "job_name", "run_id", "started_at")

    # -- records -------------------------------------------------------------

    def parsed(self, versions: DataFrame, *, few: bool = False, **options) -> DataFrame:
        """Parse the bodies of selected job versions (needs job_name, multiline, object_id).

        Bodies are parsed where they are scanned and only the parse output, not the
        bodies, is joined to the selection.  ``few=True`` fetches the bodies of a
        small selection (such as a top-k) first and parses only those.
        ``options`` go to :func:`quarry.operators.records.parse_objects`.
        """
        from quarry.operators.records import parse_objects
        if few:
            return parse_objects(self._spread(self.with_bodies(versions)), **options)
        # Only the jobs the selection names are parsed (a job-sized broadcast).
        jobs = F.broadcast(versions.select("job_name").distinct())
        scanned = self.readable.join(jobs, "job_name", "left_semi")
        every = parse_objects(self._spread(scanned), **options).drop("multiline")
        return every.join(self._wanted(versions), ["job_name", "object_id", "_copy"]).drop("_copy")

    def records(self, versions: DataFrame, **options) -> DataFrame:
        """One row per well-formed record of the selected job versions."""
        from quarry.operators.records import explode_records
        return explode_records(self.parsed(versions, **options))
