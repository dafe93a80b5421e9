"""Running array code over the text column of a DataFrame, and staging results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, types as T

from quarry.llm.tokens import slices
from quarry.session import new_run_folder, ship_package


def map_texts(df: DataFrame, text: str, work: Callable[[pa.Array], list], fields: str) -> DataFrame:
    """``df`` with its column ``text`` replaced by what ``work`` makes of it.

    ``work`` gets the texts of a few megabytes at a time (one text at least) and
    returns one array per field of the DDL string ``fields``, a value per text.
    """
    ship_package(df.sparkSession)
    keep = [c for c in df.columns if c != text]
    schema = T.StructType([df.schema[c] for c in keep] + list(T.StructType.fromDDL(fields)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(schema)
        for batch in batches:
            texts = batch.column(len(keep))
            for a, b in slices(texts):
                made = work(texts.slice(a, b - a))
                columns = [batch.column(i).slice(a, b - a) for i in range(len(keep))]
                columns += [x if isinstance(x, pa.Array) else pa.array(x, f.type)
                            for x, f in zip(made, list(target)[len(keep):], strict=True)]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, target, strict=True)],
                                                 schema=target)

    return df.select(*keep, text).mapInArrow(run, schema)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps read files that outlive any executor instead of repeating the work.
    """
    return _written(df, new_run_folder(df.sparkSession, name))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Workspace:
    """Staged tables that are only needed until a result is written; leaving removes them."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.folder, self.tables = spark, new_run_folder(spark, name), 0

    def staged(self, df: DataFrame) -> DataFrame:
        self.tables += 1
        return _written(df, f"{self.folder}/{self.tables}")

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
