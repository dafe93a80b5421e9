"""Removal of lines that repeat across documents.

Line keys (trimmed, ASCII letters in lower case) are hashed and range-partitioned by
hash and document, so that even a line found in a third of all documents is spread
over many tasks.  Each sorted partition is streamed once: of every hash the largest
document comes first and keeps its lines, the others lose them.  Only the hashes at a
partition's two edges may go on next door; their counts are joined afterwards.  The
result is a compressed bitmap of kept lines per document that loses any, not text.

Null and empty texts have one empty line.  Repeated rows count as one document and
lose the same lines; null document ids count as one document below all others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.frames import staged
from quarry.session import ship_package

LEAST_LENGTH = 40
LEAST_DOCS = 5
_WHITE = " \t\n\x0b\x0c\r"
_NO_DOC = -2 ** 63
_FOUND = "h1 bigint, h2 bigint, doc bigint, text_hash bigint, position int, n_docs bigint"


def line_hashes(docs: DataFrame) -> DataFrame:
    """A row per line that is long enough: two hashes of its key, document, position."""
    line = F.btrim(F.col("line"), F.lit(_WHITE))
    key = F.translate(line, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
            .select(F.coalesce("doc_id", F.lit(_NO_DOC)).alias("doc"), "text_hash",
                    F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
            .where(F.length("line") >= LEAST_LENGTH).where(F.length(line) >= LEAST_LENGTH)
            .select(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"), "doc", "text_hash", "position"))


class _Run:
    """Lines of one hash as they stream by, largest document first."""

    def __init__(self, h1: int, h2: int, edge: bool) -> None:
        self.h1, self.h2, self.edge = h1, h2, edge
        self.n_docs, self.top, self.last = 0, None, None
        self.held: list[np.ndarray] = []

    def add(self, lines: np.ndarray) -> np.ndarray:
        """Take in further lines (document, text hash, position); return those decided."""
        if self.top is None:
            self.top = int(lines[0, 0])
        new = np.diff(lines[0], prepend=self.last if self.n_docs else lines[0, 0]) != 0
        new[0] |= not self.n_docs
        self.n_docs += int(new.sum())
        self.last = lines[0, -1]
        self.held.append(lines)
        if not self.edge and self.n_docs < LEAST_DOCS:
            return lines[:, :0]
        out = np.concatenate(self.held, 1)
        # The largest document here may not be the largest next door: its lines stay open.
        top = (out[0] == self.top) & (not self.edge)
        self.held = [out[:, top]]
        return out[:, ~top]

    def rest(self) -> np.ndarray:
        return np.concatenate([np.zeros((3, 0), np.int64), *self.held], 1)


def _batch(lines: np.ndarray, run: _Run | None = None, n_docs: int | None = None) -> pa.RecordBatch:
    n = lines.shape[1]
    same = lambda x: pa.array([x] * n, pa.int64())
    return pa.RecordBatch.from_pydict({
        "h1": same(run and run.h1), "h2": same(run and run.h2), "doc": pa.array(lines[0]),
        "text_hash": pa.array(lines[1]), "position": pa.array(lines[2].astype(np.int32)), "n_docs": same(n_docs)})


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines to drop in one partition sorted by hash and falling document.

    Decided lines have null hashes.  Lines of the first and the last hash that are
    still open carry their hash; a summary (``n_docs``) of each of these follows.
    """
    run: _Run | None = None
    for batch in batches:
        x = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(5)])
        if not x.shape[1]:
            continue
        new = np.ones(x.shape[1], bool)
        new[1:] = (x[:2, 1:] != x[:2, :-1]).any(0)
        if run is None:
            run = _Run(int(x[0, 0]), int(x[1, 0]), edge=True)
        new[0] = (run.h1, run.h2) != (x[0, 0], x[1, 0])
        starts = np.flatnonzero(new)
        begin = int(starts[0]) if len(starts) else x.shape[1]
        if begin:
            yield _batch(run.add(x[2:, :begin]), run if run.edge else None)
        if not len(starts):
            continue
        if run.edge:
            yield _batch(np.array([[run.top], [0], [0]]), run, run.n_docs)
        end = int(starts[-1])
        whole = x[2:, begin:end]  # hashes that begin and end in this batch
        if whole.shape[1]:
            of = np.cumsum(new[begin:end]) - 1
            first = starts[:-1] - begin
            docs = np.bincount(of, np.diff(whole[0], prepend=0) != 0)
            docs += ~(np.diff(whole[0], prepend=0) != 0)[first]
            docs = docs.astype(int)
            yield _batch(whole[:, (docs[of] >= LEAST_DOCS) & (whole[0] != whole[0, first][of])])
        run = _Run(int(x[0, end]), int(x[1, end]), edge=False)
        yield _batch(run.add(x[2:, end:]))
    if run is not None:
        yield _batch(run.rest(), run)
        yield _batch(np.array([[run.top], [0], [0]]), run, run.n_docs)


def dropped_lines(docs: DataFrame) -> DataFrame:
    """Bitmaps of kept lines for the documents that lose any.

    Returns ``doc`` (document id, null as the smallest number), ``text_hash``,
    ``n_dropped`` and ``kept`` (compressed bits, first line first; further lines stay).
    """
    ship_package(docs.sparkSession)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (line_hashes(docs).repartitionByRange(parts, "h1", "h2", "doc")
              .sortWithinPartitions("h1", "h2", F.desc("doc"), "text_hash", "position"))
    found = staged(ranged.mapInArrow(_stream, _FOUND), "lines")
    # At most two rows a partition.
    edges = (found.where("n_docs is not null").groupBy("h1", "h2")
             .agg(F.sum("n_docs").alias("n"), F.max("doc").alias("top")).where(F.col("n") >= LEAST_DOCS))
    open_lines = (found.where("h1 is not null and n_docs is null").join(F.broadcast(edges), ["h1", "h2"])
                  .where("doc != top"))
    columns = ["doc", "text_hash", "position"]
    dropped = found.where("h1 is null").select(columns).unionByName(open_lines.select(columns))
    return (dropped.groupBy("doc", "text_hash").agg(F.collect_set("position").alias("lines"))
            .select("doc", "text_hash", F.size("lines").alias("n_dropped"), F.pandas_udf(_bitmap, "binary")("lines").alias("kept")))


def _bitmap(lines: pd.Series) -> pd.Series:
    def packed(dropped: np.ndarray) -> bytes:
        bits = np.ones((dropped.max() // 8 + 1) * 8, bool)
        bits[dropped] = False
        return zlib.compress(np.packbits(bits).tobytes(), 1)

    return lines.map(packed)


def _kept_text(text: pd.Series, kept: pd.Series) -> pd.Series:
    def cut(text: str | None, kept: bytes | None) -> str | None:
        if text is None or kept is None:
            return None
        bits = np.unpackbits(np.frombuffer(zlib.decompress(kept), np.uint8))
        return "\n".join(x for i, x in enumerate(text.split("\n")) if i >= len(bits) or bits[i])

    return pd.Series([cut(*x) for x in zip(text, kept, strict=True)], dtype=object)


def with_kept_text(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``), ``new_text`` and ``n_dropped``; text is untouched where no line goes."""
    bitmaps = dropped_lines(docs)
    packed = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(_NO_DOC)).alias("doc"),
                         F.xxhash64("text").alias("text_hash"))
    joined = packed.join(bitmaps, ["doc", "text_hash"], "left")
    text = F.col("row.text")
    # Only the texts that change travel to Python.
    changed = F.pandas_udf(_kept_text, "string")(F.when(F.col("kept").isNotNull(), text), F.col("kept"))
    return joined.select("row", F.coalesce(changed, text).alias("new_text"),
                         F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))


def line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of lines, lines dropped, and a digest of the text that stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    text = F.coalesce("row.text", F.lit(""))
    return with_kept_text(docs).select(
        "row.doc_id", (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        "n_dropped", F.sha2(F.coalesce("new_text", F.lit("")), 256).alias("kept_sha256"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without their repeated lines, all columns kept and ``n_chars`` updated."""
    text = F.col("new_text")
    changed = {"text": text, "n_chars": F.when(F.col("n_dropped") > 0, F.length(text)).otherwise(F.col("row.n_chars"))
               } if "n_chars" in docs.columns else {"text": text}
    return with_kept_text(docs).select(*(
        changed[c].cast(docs.schema[c].dataType).alias(c) if c in changed else F.col("row")[c].alias(c)
        for c in docs.columns))
