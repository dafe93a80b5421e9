"""Records that can still be read in objects the conversion set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.operators.records import ID_NAME, explode_records, text
from quarry.plans.records import PARSE_KEYS
from quarry.session import new_run_folder
from quarry.sinks.commits import REPLACED, CommittedTables
from quarry.sources.landing import LandingZone

KEY = ["job_name", "object_key"]
KEYS = "job_name string, object_key string"
SCHEMAS = {"rows": f"{KEYS}, position bigint, id string, name string", "quarantine": f"{KEYS}, reason string", REPLACED: KEYS}


def recover_quarantined(lz: LandingZone, root: str) -> CommittedTables:
    """Tables ``rows`` and ``quarantine`` under ``root``: as converted in batch 1, with what was recovered in batch 2.

    An object's recovered rows replace all that the conversion has for it, and it leaves the
    quarantine; objects that gave nothing stay there."""
    tables = CommittedTables(lz.spark, root, SCHEMAS, "step string", KEY)
    current = lz.current_read.select(*PARSE_KEYS)
    as_rows = lambda parsed: explode_records(parsed).select(*KEY, "position", text("id").alias("id"), text("name").alias("name"))
    path = f"{root}/parsed"
    # Both readings come from one parse: a body is malformed or its records are final.
    parsed = lz.parsed(current, fields=ID_NAME, recover=True)
    parsed.write.parquet(path)
    parsed = lz.spark.read.schema(parsed.schema).parquet(path)
    bad = parsed.where("NOT body_ok")
    lines = lz.parsed(current.where("NOT multiline").join(bad.select("object_id"), "object_id", "left_semi"), fields=ID_NAME)

    def step(name: str, rows: DataFrame, quarantine: DataFrame, replaced: DataFrame) -> None:
        for table, content in (("rows", rows), ("quarantine", quarantine), (REPLACED, replaced)):
            tables.write(table, content)
        tables.commit(lz.spark.createDataFrame([(name,)], "step string"))

    nothing = lz.spark.createDataFrame([], KEYS)
    step("converted", as_rows(parsed.where("body_ok")).unionByName(as_rows(lines)), bad.select(*KEY, "reason"), nothing)
    found = bad.where(F.size("records") > 0)
    step("recovered", as_rows(found), bad.limit(0).select(*KEY, "reason"), found.select(*KEY))
    return tables


def quarantine_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """The records recovered from malformed objects, as they now stand in their jobs' tables."""
    tables = recover_quarantined(LandingZone(spark, folder), new_run_folder(spark, "recovery"))
    return tables.log("rows").where("batch = 2").drop("batch")
