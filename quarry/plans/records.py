"""Record-level reports over the current content of each job's source prefix.

Every function takes ``(spark, folder)`` where ``folder`` holds the landing-zone
tables, and returns a lazy DataFrame.  Bodies are parsed once per plan by the
Arrow-batched tokenizer; all grouping and ranking is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.functions.text import CONTROL, OUTER_SPACE, beyond_double_precision, not_nfc
from quarry.operators.records import ID_NAME, kind, member, member_type, text
from quarry.operators.schemas import merged_schema
from quarry.sources.landing import LandingZone

PARSE_KEYS = ["job_name", "multiline", "object_id", "object_key"]


def current_records(lz: LandingZone, **options) -> DataFrame:
    """Well-formed records of the current version of each job's read objects
    (members id and name unless ``fields`` says otherwise)."""
    options.setdefault("fields", ID_NAME)
    return lz.records(lz.current_read.select(*PARSE_KEYS, "listed_at"), **options)


def current_parsed(lz: LandingZone) -> DataFrame:
    """Body-level parse of current read objects: verdicts, record and bad-line lists."""
    return lz.parsed(lz.current_read.select(*PARSE_KEYS, "size_bytes", "content_type"), fields=())


def _all_jobs(lz: LandingZone, per_job: DataFrame, zero_columns: list[str]) -> DataFrame:
    """Right-join per-job counts onto every configured job, filling zeros."""
    jobs = lz.jobs.select("job_name")
    out = jobs.join(per_job, "job_name", "left")
    return out.fillna(0, subset=zero_columns)


def json_scan_multiline(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-line jobs: one row per record of each current object."""
    lz = LandingZone(spark, folder)
    cur = lz.current_read.where("multiline").select(*PARSE_KEYS)
    return lz.records(cur, fields=ID_NAME).select(
        "job_name", "object_key", "position", "n_fields",
        text("id").alias("id"), text("name").alias("name"))


def json_scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines jobs: one row per well-formed line of each current object."""
    lz = LandingZone(spark, folder)
    cur = lz.current_read.where(~F.col("multiline")).select(*PARSE_KEYS)
    return lz.records(cur, fields=ID_NAME).select(
        "job_name", "object_key", F.col("position").alias("line_number"), "n_fields",
        text("id").alias("id"), text("name").alias("name"))


def json_scan_recursive(spark: SparkSession, folder: str) -> DataFrame:
    """The objects a recursive read of each job's prefix takes (current versions)."""
    lz = LandingZone(spark, folder)
    return lz.current_read.select("job_name", "object_key", "object_id", "size_bytes")


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Only id then name of every record, nulls and repeats kept."""
    lz = LandingZone(spark, folder)
    return current_records(lz).select("job_name", text("id").alias("id"), text("name").alias("name"))


def resolve_types_cast(spark: SparkSession, folder: str) -> DataFrame:
    """id and name forced to their string forms, with the kinds they had."""
    lz = LandingZone(spark, folder)
    return current_records(lz).select(
        "job_name", "object_key", "position",
        text("id").alias("id"), text("name").alias("name"),
        kind("id").alias("id_kind"), kind("name").alias("name_kind"))


def source_record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per job: objects read, well-formed records, malformed bodies and lines."""
    lz = LandingZone(spark, folder)
    per_job = current_parsed(lz).groupBy("job_name").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.sum(F.size("records")).cast("long").alias("n_records"),
        F.sum((F.col("multiline") & ~F.col("body_ok")).cast("long")).alias("n_bad_bodies"),
        F.sum(F.size("bad_lines")).cast("long").alias("n_bad_lines"),
    )
    return _all_jobs(lz, per_job, ["n_objects", "n_records", "n_bad_bodies", "n_bad_lines"])


def projected_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per job: projected rows with null ids, null names and empty names counted."""
    lz = LandingZone(spark, folder)
    rows = current_records(lz).select("job_name", text("id").alias("id"), text("name").alias("name"))
    per_job = rows.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("id").isNull()).alias("n_null_id"),
        F.count_if(F.col("name").isNull()).alias("n_null_name"),
        F.count_if(F.col("name") == "").alias("n_empty_name"),
    )
    return _all_jobs(lz, per_job, ["n_rows", "n_null_id", "n_null_name", "n_empty_name"])


def _members(lz: LandingZone, **options) -> DataFrame:
    recs = current_records(lz, **options)
    return recs.select("job_name", "object_key", "position", F.explode("members").alias("m"))


def field_type_census(spark: SparkSession, folder: str) -> DataFrame:
    """Per job, top-level field and JSON kind: how many records carry it."""
    lz = LandingZone(spark, folder)
    return _members(lz, fields=None).groupBy("job_name", F.col("m.field").alias("field"),
                                             F.col("m.kind").alias("kind")).agg(
        F.count(F.lit(1)).alias("n_records"))


def mixed_type_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level fields whose non-null values take two or more JSON kinds."""
    lz = LandingZone(spark, folder)
    census = _members(lz, fields=None).groupBy("job_name", F.col("m.field").alias("field"),
                                  F.col("m.kind").alias("kind")).agg(F.count(F.lit(1)).alias("n"))
    non_null = F.col("kind") != "null"
    out = census.groupBy("job_name", "field").agg(
        F.sort_array(F.collect_list(F.when(non_null, F.col("kind")))).alias("kinds"),
        F.sum(F.when(non_null, F.col("n")).otherwise(0)).alias("n_records"),
        F.sum(F.when(~non_null, F.col("n")).otherwise(0)).alias("n_null"),
    )
    return out.where(F.size("kinds") >= 2)


def key_case_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of the id and name keys, resolved ignoring case."""
    lz = LandingZone(spark, folder)
    m = _members(lz).where(F.col("m.field").isin("id", "name"))
    return m.groupBy("job_name", F.col("m.field").alias("field"),
                     F.col("m.key").alias("spelling")).agg(F.count(F.lit(1)).alias("n_records"))


def null_id_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose id is JSON null or absent."""
    lz = LandingZone(spark, folder)
    recs = current_records(lz)
    return recs.where(text("id").isNull()).select(
        "job_name", "object_key", "position",
        member("id").isNull().alias("id_absent"), text("name").alias("name"))


def id_collision_after_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Ids whose string form is shared by values of different JSON kinds."""
    lz = LandingZone(spark, folder)
    recs = current_records(lz).select("job_name", text("id").alias("id"), kind("id").alias("k"))
    out = recs.where(F.col("id").isNotNull()).groupBy("job_name", "id").agg(
        F.sort_array(F.collect_set("k")).alias("kinds"), F.count(F.lit(1)).alias("n_records"))
    return out.where(F.size("kinds") >= 2)


def large_integer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Integer ids beyond 2^53, with every digit as written."""
    lz = LandingZone(spark, folder)
    recs = current_records(lz).select("job_name", text("id").alias("id"), kind("id").alias("k"))
    big = recs.where((F.col("k") == "integer") & beyond_double_precision(F.col("id")))
    return big.groupBy("job_name", "id").agg(F.count(F.lit(1)).alias("n_records"))


def name_text_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """String names with outer white space, control characters, non-NFC form or great length."""
    lz = LandingZone(spark, folder)
    recs = current_records(lz).where(kind("name") == "string").select(
        "job_name", "object_key", "position", text("name").alias("name"))
    flags = recs.select(
        "job_name", "object_key", "position",
        F.col("name").rlike(OUTER_SPACE).alias("outer_space"),
        F.col("name").rlike(CONTROL).alias("control"),
        not_nfc(F.col("name")).alias("not_nfc"),
        F.length("name").alias("n_chars"),
    ).withColumn("long", F.col("n_chars") > 1000)
    return flags.where("outer_space OR control OR not_nfc OR long")


def nested_fields_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Account records as typed columns, nested profile fields lifted to the top."""
    lz = LandingZone(spark, folder)
    accounts = lz.current_read.join(
        lz.jobs.where(F.col("src_prefix").endswith("raw/accounts/")).select("job_name"), "job_name",
        "left_semi")
    recs = lz.records(accounts.select(*PARSE_KEYS),
                      fields=("id", "name", "balance", "profile", "tags", "updated_at"))
    profile = F.when(kind("profile") == "object", F.try_parse_json(text("profile")))
    nation = F.variant_get(profile, "$.nation", "variant")
    segment = F.variant_get(profile, "$.segment", "variant")
    stamp = F.regexp_extract(text("updated_at"), r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})Z$", 0)
    parts = [F.regexp_extract(text("updated_at"), r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})Z$", i)
             for i in range(1, 7)]
    updated = F.when(
        (kind("updated_at") == "string") & (stamp != ""),
        F.try_make_timestamp_ntz(*[p.cast("int") for p in parts]),
    )
    return recs.select(
        "job_name", "object_key", "position",
        text("id").alias("id"), text("name").alias("name"),
        F.when(kind("balance").isin("integer", "number"), text("balance").cast("double")).alias("balance"),
        F.when(F.schema_of_variant(nation) == "BIGINT", F.variant_get(nation, "$", "bigint")).alias("nation"),
        F.when(F.schema_of_variant(segment) != "VOID", F.variant_get(segment, "$", "string")).alias("segment"),
        F.when(kind("tags") == "array", F.json_array_length(text("tags"))).alias("n_tags"),
        updated.alias("updated_at"),
    )


def per_object_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per read object: records, malformed lines and whether the body parsed cleanly."""
    lz = LandingZone(spark, folder)
    return current_parsed(lz).select(
        "job_name", "object_key", "object_id", "size_bytes",
        F.size("records").cast("long").alias("n_records"),
        F.size("bad_lines").cast("long").alias("n_bad_lines"),
        "body_ok")


def malformed_object_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read objects that do not parse fully under their job's layout, with the reason."""
    lz = LandingZone(spark, folder)
    return current_parsed(lz).where(~F.col("body_ok")).select(
        "job_name", "object_key", "object_id", "reason",
        F.when(~F.col("multiline"), F.size("bad_lines").cast("long")).alias("n_bad_lines"))


def malformed_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every malformed line of lines jobs, the rest of each file kept."""
    lz = LandingZone(spark, folder)
    cur = lz.current_read.where(~F.col("multiline")).select(*PARSE_KEYS)
    bad = lz.parsed(cur, fields=()).select("job_name", "object_key", F.explode("bad_lines").alias("b"))
    return bad.select("job_name", "object_key", "b.line_number", "b.line")


def layout_mismatch_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Objects written in the other JSON layout than their job expects."""
    lz = LandingZone(spark, folder)
    return current_parsed(lz).where(F.col("detected").isNotNull()).select(
        "job_name", "object_key", "object_id", "content_type",
        F.when(F.col("multiline"), "multiline").otherwise("lines").alias("expected"),
        "detected")


def largest_objects_topk(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Each job's k largest current objects with their record counts.

    The rank filter lets Spark cut each job's candidates to k per task before the
    shuffle, and only the k winners per job have their bodies fetched and parsed.
    """
    lz = LandingZone(spark, folder)
    w = Window.partitionBy("job_name").orderBy(F.col("size_bytes").desc(), F.col("object_key"))
    top = lz.current_read.select(*PARSE_KEYS, "size_bytes").withColumn(
        "rank", F.row_number().over(w)).where(F.col("rank") <= k)
    parsed = lz.parsed(top, few=True, fields=())
    return parsed.select(
        "job_name", F.col("rank").cast("int").alias("rank"), "object_key", "size_bytes",
        F.size("records").cast("long").alias("n_records"))


def heavy_hitter_ids(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Each job's k ids holding the most records, with their share of the job's records."""
    lz = LandingZone(spark, folder)
    ids = current_records(lz).select("job_name", text("id").alias("id")).where(F.col("id").isNotNull())
    counts = ids.groupBy("job_name", "id").agg(F.count(F.lit(1)).alias("n_records"))
    totals = counts.groupBy("job_name").agg(F.sum("n_records").alias("total"))
    w = Window.partitionBy("job_name").orderBy(F.col("n_records").desc(), F.col("id"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(totals, "job_name").select(
        "job_name", F.col("rank").cast("int").alias("rank"), "id", "n_records",
        (F.col("n_records") / F.col("total")).alias("share"))


def exact_duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """(id, name) pairs repeated within a job; null equals null, comparison exact."""
    lz = LandingZone(spark, folder)
    rows = current_records(lz).select(
        "job_name", "object_key", text("id").alias("id"), text("name").alias("name"))
    out = rows.groupBy("job_name", "id", "name").agg(
        F.count(F.lit(1)).alias("n_copies"), F.count_distinct("object_key").alias("n_objects"))
    return out.where(F.col("n_copies") > 1)


def schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Merged schema of all records per job, one row per leaf path."""
    lz = LandingZone(spark, folder)
    return merged_schema(_members_typed(lz).select("job_name", "m.field", member_type(F.col("m")).alias("dtype")))


def _members_typed(lz: LandingZone) -> DataFrame:
    recs = current_records(lz, with_types=True, fields=None)
    return recs.select("job_name", F.explode("members").alias("m"))


# Reference SQL (DuckDB dialect, tables registered as views under their names).

JSON_SCAN_RECURSIVE_SQL = """
WITH j AS (
  SELECT job_name,
         split_part(substr(source_path, strpos(source_path, '://') + 3), '/', 1) AS src_bucket,
         substr(substr(source_path, strpos(source_path, '://') + 3),
                strpos(substr(source_path, strpos(source_path, '://') + 3), '/') + 1) AS src_prefix
  FROM job_configs),
v AS (SELECT DISTINCT object_id, bucket, object_key, is_delete_marker, listed_at, size_bytes FROM landing_objects),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket, object_key ORDER BY listed_at DESC, object_id DESC) AS rn
    FROM v) WHERE rn = 1 AND NOT is_delete_marker)
SELECT j.job_name, cur.object_key, cur.object_id, cur.size_bytes
FROM cur JOIN j ON cur.bucket = j.src_bucket AND starts_with(cur.object_key, j.src_prefix)
WHERE NOT regexp_matches(substr(cur.object_key, length(j.src_prefix) + 1), '(^|/)[_.]')
"""
