"""Write paths: codecs in footers, appends, day partitions, backfill and compaction."""

from pyspark.sql import functions as F

from locations import data_dir
from quarry.plans import records, writes

FOLDER = "sf0.001"


def multiset(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_codecs_declare_their_compression(spark):
    out = writes.parquet_codecs(spark, data_dir(FOLDER)).collect()
    want = {"snappy": "SNAPPY", "gzip": "GZIP", "none": "UNCOMPRESSED"}
    assert out and all(r.footer_codec == want[r.codec] and r.same_rows for r in out)


def test_append_twice_keeps_every_row_twice(spark):
    folder = data_dir(FOLDER)
    once = multiset(records.project_columns(spark, folder), ["job_name", "id", "name"])
    back = multiset(writes.parquet_write(spark, folder), ["job_name", "id", "name"])
    assert back == sorted(once + once, key=repr)


def test_backfill_leaves_partitions_as_written(spark):
    folder = data_dir(FOLDER)
    daily = multiset(writes.partitioned_parquet_write(spark, folder), ["job_name", "ingest_date", "n_rows"])
    backfilled = multiset(writes.backfill_partition_overwrite(spark, folder), ["job_name", "ingest_date", "n_rows"])
    assert daily == backfilled


def test_recovered_partitions_count_rows_by_day(spark):
    folder = data_dir(FOLDER)
    out = writes.partition_recover(spark, folder)
    daily = writes.partitioned_parquet_write(spark, folder)
    joined = out.join(daily, out.ingest_date == daily.ingest_date).where(
        F.col("job_name") == "devices-json-to-parquet-prod")
    assert out.count() > 0
    assert joined.where(out.n_rows != daily.n_rows).count() == 0
