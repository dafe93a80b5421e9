"""End to end on a tiny landing zone built here: odd values survive conversion."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import brute
from quarry.plans import records

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)

# Names made up for the test: tabs, newlines, outer spaces, NFD accents, emoji, CJK,
# quotes and backslashes, an empty string, and a long value.
NAMES = ["plain", "tab\there", "line\nbreak", "  outer  ", "Café", "\U0001F30A wave", "東京",
         'quote " and \\ slash', "", "x" * 3000]


def _write(folder, name, rows, schema):
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, f"{name}.parquet"))


def _landing(folder):
    docs = [{"id": i, "name": n} for i, n in enumerate(NAMES)]
    docs += [{"ID": 9007199254740993, "Name": None}, {"id": "007", "name": 3.50}, {"id": 1e3},
             {"id": "K7", "name": {"f": "x", "g": "__G__"}}, {"id": None, "name": True}]
    multi = "﻿" + json.dumps(docs, ensure_ascii=False, indent=2)
    multi = multi.replace('"name": 3.5', '"name": 3.50').replace('"id": 1000.0', '"id": 1e3').replace(
        '"__G__"', '[1, 2.50]')
    dup = '{"id": 1, "ID": 2}'
    lines_body = '{"id": 1, "name": "a"}\r\n\n  \n{"id": 2, "name": "b"}\n[1, 2]\n{"id": 3\n{"id": 4, "name": null}\n'
    objects = [
        (1, "raw/accounts/a.json", multi, T0),
        (2, "raw/accounts/dup.json", dup, T0),
        (3, "raw/accounts/lines.json", '{"id": 5}\n{"id": 6}\n', T0),
        (4, "raw/accounts/_tmp/skip.json", '{"id": 99}', T0),
        (5, "raw/tickets/t.jsonl", lines_body, T0),
        (5, "raw/tickets/t.jsonl", lines_body, T0),  # the listing repeats a row
        (6, "raw/tickets/old.jsonl", '{"id": 0}', T0 - dt.timedelta(days=1)),
        (7, "raw/tickets/old.jsonl", None, T0),       # deleted at its current version
    ]
    schema = pa.schema([("object_id", pa.int64()), ("bucket", pa.string()), ("object_key", pa.string()),
                        ("is_delete_marker", pa.bool_()), ("modified_at", pa.timestamp("us")),
                        ("listed_at", pa.timestamp("us")), ("size_bytes", pa.int64()), ("etag", pa.string()),
                        ("content_type", pa.string()), ("body", pa.string())])
    rows = [{"object_id": oid, "bucket": "lz-test", "object_key": key, "is_delete_marker": body is None,
             "modified_at": t, "listed_at": t, "size_bytes": None if body is None else len(body.encode()),
             "etag": None if body is None else f"e{oid}", "content_type": None, "body": body}
            for oid, key, body, t in objects]
    _write(folder, "landing_objects", rows, schema)
    jobs = []
    for name, prefix, multiline, codec in (("acc", "raw/accounts/", True, "snappy"),
                                           ("tix", "raw/tickets/", False, "gzip")):
        jobs.append({"job_name": name, "env": "prod", "source_path": f"s3://lz-test/{prefix}",
                     "multiline": multiline, "recurse": True, "target_path": f"s3://out/{name}/",
                     "database": "rt_db", "target_table": f"{name}_t", "mirror_table": f"{name}_m",
                     "mirror_path": f"s3://mirror/{name}/", "compression": codec, "bookmark": True,
                     "worker_type": "G.1X", "workers": 2, "timeout_minutes": 60, "max_retries": 1,
                     "schedule": "cron(0 2 * * ? *)", "script": "job.py", "active_from": T0})
    _write(folder, "job_configs", jobs, None)
    run = {"run_id": 1, "job_name": "acc", "attempt": 0, "trigger": "schedule", "started_at": T0,
           "ended_at": T0, "state": "SUCCEEDED", "error": None}
    _write(folder, "job_runs", [run], pa.schema([
        ("run_id", pa.int64()), ("job_name", pa.string()), ("attempt", pa.int32()), ("trigger", pa.string()),
        ("started_at", pa.timestamp("us")), ("ended_at", pa.timestamp("us")), ("state", pa.string()),
        ("error", pa.string())]))
    cols = []
    for j in jobs:
        for table, fmt, loc in ((j["target_table"], "parquet", j["target_path"]),
                                (j["mirror_table"], "iceberg", j["mirror_path"])):
            for i, c in enumerate(["id", "name"], 1):
                cols.append({"database": "rt_db", "table_name": table, "table_format": fmt,
                             "format_version": 2 if fmt == "iceberg" else None, "location": loc,
                             "compression": None, "ordinal": i, "column_name": c, "data_type": "string",
                             "is_partition": False})
    _write(folder, "catalog_columns", cols, pa.schema([
        ("database", pa.string()), ("table_name", pa.string()), ("table_format", pa.string()),
        ("format_version", pa.int32()), ("location", pa.string()), ("compression", pa.string()),
        ("ordinal", pa.int32()), ("column_name", pa.string()), ("data_type", pa.string()),
        ("is_partition", pa.bool_())]))


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    _landing(folder)
    return folder


def expected_rows(folder):
    out = []
    for job, key, pos, f, _ in brute.records(folder):
        def form(name):
            return brute.string_form(f[name][1]) if name in f else None
        out.append((job, form("id"), form("name")))
    return sorted(out, key=repr)


def test_exact_forms_and_rules(spark, landing):
    rows = {(r.object_key, r.position): r for r in records.resolve_types_cast(spark, landing).collect()}
    ids = {r.id for r in rows.values()}
    assert {"9007199254740993", "007", "1e3", "K7"} <= ids
    names = {r.name for r in rows.values()}
    assert "3.50" in names and '{"f":"x","g":[1,2.50]}' in names and "true" in names
    assert "" in names and "x" * 3000 in names and "Café" in names
    assert not any(k == "raw/accounts/dup.json" for k, _ in rows)
    assert not any(k.startswith("raw/accounts/_tmp/") for k, _ in rows)
    assert not any(k == "raw/tickets/old.jsonl" for k, _ in rows)
    tix = sorted(p for k, p in rows if k == "raw/tickets/t.jsonl")
    assert tix == [1, 4, 7]
    bad = {r.object_key: r.reason for r in records.malformed_object_quarantine(spark, landing).collect()}
    assert bad == {"raw/accounts/dup.json": "duplicate_field", "raw/accounts/lines.json": "not_json",
                   "raw/tickets/t.jsonl": "bad_lines"}
