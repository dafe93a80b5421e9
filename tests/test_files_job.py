"""The conversion job over JSON files in folders, as the files land."""

import os

from quarry.plans.files_job import convert_files


def _put(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_folder_of_files_to_table(spark, tmp_path):
    src = str(tmp_path / "in")
    _put(src, "a.json", '{\n  "id": 1,\n  "name": "one"\n}\n')
    _put(src, "x/y/b.json", '[{"id": "2", "name": "two"}, {"ID": 3.50, "Name": {"f": "x"}}]')
    _put(src, "dt=1/c.json", '{"id": 9007199254740993, "name": ""}')
    _put(src, "e.txt", '{"id": 4}')
    _put(src, "_h.json", '{"id": 98}')
    _put(src, ".h.json", '{"id": 99}')
    _put(src, "lines.json", '{"id": 5}\n{"id": 6}\n')
    run = convert_files(spark, src, str(tmp_path / "out"), "files_db", "people", compression="gzip",
                        quarantine=str(tmp_path / "bad"))
    rows = sorted((r.id, r.name) for r in spark.table(run.table).collect())
    assert rows == sorted([("1", "one"), ("2", "two"), ("3.50", '{"f":"x"}'),
                           ("9007199254740993", ""), ("4", None)])
    assert spark.table(run.table).columns == ["id", "name"]
    assert (run.files_read, run.records_read, run.rows_projected, run.malformed) == (5, 5, 5, 1)
    assert ("id", "string") in run.schema_before and ("name", "string") in run.schema_before
    bad = spark.read.parquet(str(tmp_path / "bad")).collect()
    assert [(os.path.basename(r.object_key), r.reason) for r in bad] == [("lines.json", "not_json")]
