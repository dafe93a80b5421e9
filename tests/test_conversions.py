"""Conversions to declared types, of all fields, and of what malformed objects still hold."""

import collections
import json
import re
from fractions import Fraction

import pytest

import brute
from locations import data_dir
from quarry.plans import records, wide
from quarry.plans.recovery import recover_quarantined
from quarry.session import new_run_folder
from quarry.sources.landing import LandingZone
from test_pipeline_roundtrip import landing  # noqa: F401


def form(fields, name):
    return brute.string_form(fields[name][1]) if name in fields else None


def whole(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text):
        return None
    digits, _, exponent = text.lower().partition("e")
    if not Fraction(digits):
        return 0
    if abs(int(exponent or 0)) > 5000:
        return None
    value = Fraction(digits) * Fraction(10) ** int(exponent or 0)
    return int(value) if value.denominator == 1 and -2**63 <= value < 2**63 else None


# Field names made up to be awkward as column names.
NAMES = ["id", "name", "a b", "a.b", "`", "x,;{}()=\t\n", "É", "_origin", "object_key", "", "名", '"', "%2F", "a:b/c\\"]


def test_awkward_field_names_are_columns(spark, landing):  # noqa: F811
    rows = [(f"k{i % 3}", i, {n: None if (i + j) % 5 == 0 else f"{n}{i}" for j, n in enumerate(NAMES[:i + 1])}) for i in range(len(NAMES))]
    df = spark.createDataFrame(rows, "object_key string, position bigint, values map<string,string>")
    path = new_run_folder(spark, "wide-test")
    table = wide.widened(df, NAMES)
    table.write.parquet(path)
    got = wide.narrowed(spark.read.schema(table.schema).parquet(path), NAMES).collect()
    assert sorted(tuple(r) for r in got) == sorted((k, p, n, v) for k, p, values in rows for n, v in values.items() if v is not None)
    got = wide.all_fields_conversion(spark, landing).where("field IN ('id', 'name')")
    want = records.resolve_types_cast(spark, landing)
    assert got.where("field = 'id'").count() == want.where("id IS NOT NULL").count()


def test_every_field_of_every_record(spark):
    folder = data_dir("sf0.001")
    want = collections.Counter((job, key, pos, name) for job, key, pos, f, _ in brute.records(folder)
                               for name, (_, v) in f.items() if v is not None)
    got = wide.all_fields_conversion(spark, folder).collect()
    assert collections.Counter((r.job_name, r.object_key, r.position, r.field) for r in got) == want


def test_recovered_rows_replace_converted_ones(spark):
    lz = LandingZone(spark, data_dir("odd"))
    tables = recover_quarantined(lz, new_run_folder(spark, "recovery-test"))
    converted = records.current_records(lz).count()
    found, late = tables.log("rows").where("batch = 2"), tables.log("rows").where("batch = 1").join(
        tables.log("replaced"), ["job_name", "object_key"], "left_semi")
    assert found.count() > 0 and tables.rows("rows").count() == converted + found.count() - late.count()
    bad = {(r.job_name, r.object_key) for r in records.malformed_object_quarantine(spark, data_dir("odd")).collect()}
    got = {(r.job_name, r.object_key) for r in found.collect()}
    assert {(r.job_name, r.object_key) for r in tables.rows("quarantine").collect()} == bad - got and got <= bad
    assert json.loads(found.toJSON().first())
