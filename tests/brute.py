"""Brute-force reading of the landing zone in plain pandas and json, for comparison.

Independent of the library: versions, current and first versions, prefix rules and
the two JSON layouts are recomputed row by row.
"""

from __future__ import annotations

import json
import os

import pandas as pd
import pyarrow.parquet as pq

WS = " \t\n\r"


class Raw(str):
    """A number kept as the text it was written with."""

    def __new__(cls, text, kind):
        obj = str.__new__(cls, text)
        obj.kind = kind
        return obj


class Obj(list):
    pass


def _reject(name):
    raise ValueError(name)


def loads(text):
    return json.loads(text, object_pairs_hook=Obj, parse_int=lambda t: Raw(t, "integer"),
                      parse_float=lambda t: Raw(t, "number"), parse_constant=_reject)


def kind(v):
    if v is None:
        return "null"
    if v is True or v is False:
        return "boolean"
    if isinstance(v, Raw):
        return v.kind
    if isinstance(v, str):
        return "string"
    if isinstance(v, Obj):
        return "object"
    return "array"


def dump(v):
    """Compact JSON of a parsed value with numbers as written."""
    if v is None:
        return "null"
    if v is True:
        return "true"
    if v is False:
        return "false"
    if isinstance(v, Raw):
        return str(v)
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if isinstance(v, Obj):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + dump(x) for k, x in v) + "}"
    return "[" + ",".join(dump(x) for x in v) + "]"


def string_form(v):
    if v is None:
        return None
    if v is True:
        return "true"
    if v is False:
        return "false"
    if isinstance(v, Raw):
        return str(v)
    if isinstance(v, str):
        return v
    return dump(v)


def fields(record: Obj) -> dict:
    return {k.lower(): (k, v) for k, v in record}


def has_dup(record: Obj) -> bool:
    names = [k.lower() for k, _ in record]
    return len(names) != len(set(names))


def read_multiline(body: str):
    """(ok, reason, [(position, record)])."""
    s = body[1:] if body.startswith("﻿") else body
    if not s.strip(WS + "﻿"):
        return False, "empty", []
    try:
        v = loads(s)
    except (ValueError, RecursionError):
        return False, "not_json", []
    if isinstance(v, Obj):
        recs = [v]
    elif isinstance(v, list) and not isinstance(v, Raw):
        if not all(isinstance(e, Obj) for e in v):
            return False, "bad_element", []
        recs = list(v)
    else:
        return False, "scalar", []
    if any(has_dup(r) for r in recs):
        return False, "duplicate_field", []
    return True, None, list(enumerate(recs))


def read_lines(body: str):
    """(records [(line_number, record)], bad [(line_number, line)])."""
    recs, bad = [], []
    for n, line in enumerate(body.split("\n"), 1):
        if n == 1 and line.startswith("﻿"):
            line = line[1:]
        if line.endswith("\r"):
            line = line[:-1]
        if not line.strip(WS):
            continue
        try:
            v = loads(line)
        except (ValueError, RecursionError):
            bad.append((n, line))
            continue
        if not isinstance(v, Obj) or has_dup(v):
            bad.append((n, line))
            continue
        recs.append((n, v))
    return recs, bad


def tables(folder: str):
    def read(name):
        return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pandas()
    return read("landing_objects"), read("job_configs"), read("job_runs")


def job_prefixes(jobs: pd.DataFrame):
    out = []
    for j in jobs.itertuples():
        rest = j.source_path.split("://", 1)[1]
        bucket, _, prefix = rest.partition("/")
        out.append((j.job_name, bool(j.multiline), bucket, prefix))
    return out


def hidden(key: str, prefix: str) -> bool:
    return any(seg.startswith(("_", ".")) for seg in key[len(prefix):].split("/"))


def read_objects(folder: str, which: str = "current"):
    """[(job_name, multiline, version row)] of current, first or all read versions."""
    objects, jobs, _ = tables(folder)
    versions = objects.drop_duplicates("object_id")
    current = {}
    for v in versions.itertuples():
        k = (v.bucket, v.object_key)
        if k not in current or (v.listed_at, v.object_id) > (current[k].listed_at, current[k].object_id):
            current[k] = v
    out = []
    for job, multiline, bucket, prefix in job_prefixes(jobs):
        mine = [v for v in versions.itertuples()
                if v.bucket == bucket and v.object_key.startswith(prefix) and not hidden(v.object_key, prefix)
                and not v.is_delete_marker]
        if which == "current":
            mine = [v for v in mine if current[(v.bucket, v.object_key)].object_id == v.object_id]
        elif which == "first":
            first = {}
            for v in mine:
                if v.object_key not in first or (v.listed_at, v.object_id) < (
                        first[v.object_key].listed_at, first[v.object_key].object_id):
                    first[v.object_key] = v
            mine = list(first.values())
        out.extend((job, multiline, v) for v in mine)
    return out


def records(folder: str, which: str = "current"):
    """[(job_name, object_key, position, fields dict, version row)] of well-formed records."""
    out = []
    for job, multiline, v in read_objects(folder, which):
        body = v.body or ""
        if multiline:
            ok, _, recs = read_multiline(body)
        else:
            recs, _ = read_lines(body)
        out.extend((job, v.object_key, pos, fields(r), v) for pos, r in recs)
    return out
