"""Registering tables never moves one that somebody else keeps."""

import pytest

from quarry.session import new_run_folder
from quarry.sinks.tables import Column, location_of, plain_path, register_table


def test_existing_table_keeps_its_location(spark, tmp_path):
    columns, kept = [Column("id", "string")], str(tmp_path / "kept")
    at = {"database_location": str(tmp_path / "db")}
    name = register_table(spark, "registration", "records", columns, kept, **at)
    with pytest.raises(ValueError, match="not moving"):
        register_table(spark, "registration", "records", columns, new_run_folder(spark, "other"), **at)
    assert location_of(spark, name) == plain_path(kept)
    register_table(spark, "registration", "records", columns, kept, **at)
    first, second = new_run_folder(spark, "a"), new_run_folder(spark, "b")
    for place in (first, second):
        name = register_table(spark, "registration", "scratch", columns, place, **at)
    assert location_of(spark, name) == plain_path(second)
