"""Record-level queries against the brute-force reader, on the small and odd tables."""

import pytest

import brute
from locations import data_dir
from quarry.plans import records

SCALES = ["sf0.001", "odd"]


def norm(text, k=None):
    """Object and array texts compared by content (string escapes are left open)."""
    if text is not None and k in ("object", "array"):
        return brute.dump(brute.loads(text))
    return text


def form(fields, name):
    k, v = fields.get(name, (None, None))
    if name not in fields:
        return None, None
    return norm(brute.string_form(v), brute.kind(v)), brute.kind(v)


def collect(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("scale", SCALES)
def test_scan_and_cast(spark, scale):
    folder = data_dir(scale)
    expected = []
    for job, key, pos, f, _ in brute.records(folder):
        (i, ik), (n, nk) = form(f, "id"), form(f, "name")
        expected.append((job, key, pos, i, n, ik, nk))
    df = records.resolve_types_cast(spark, folder)
    got = [(r.job_name, r.object_key, r.position, norm(r.id, r.id_kind), norm(r.name, r.name_kind),
            r.id_kind, r.name_kind) for r in df.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_counts_and_quarantine(spark, scale):
    folder = data_dir(scale)
    per_job = {}
    bad_bodies = set()
    bad_lines = set()
    for job, multiline, v in brute.read_objects(folder):
        c = per_job.setdefault(job, [0, 0, 0, 0])
        c[0] += 1
        if multiline:
            ok, reason, recs = brute.read_multiline(v.body or "")
            c[1] += len(recs)
            if not ok:
                c[2] += 1
                bad_bodies.add((job, v.object_key, reason))
        else:
            recs, bad = brute.read_lines(v.body or "")
            c[1] += len(recs)
            c[3] += len(bad)
            bad_lines.update((job, v.object_key, n, line) for n, line in bad)
    got = {r.job_name: [r.n_objects, r.n_records, r.n_bad_bodies, r.n_bad_lines]
           for r in records.source_record_count(spark, folder).collect()}
    for job, counts in got.items():
        assert counts == per_job.get(job, [0, 0, 0, 0]), job
    q = records.malformed_object_quarantine(spark, folder).where("n_bad_lines IS NULL")
    assert {(r.job_name, r.object_key, r.reason) for r in q.collect()} == bad_bodies
    lines = records.malformed_line_quarantine(spark, folder)
    assert {(r.job_name, r.object_key, r.line_number, r.line) for r in lines.collect()} == bad_lines
