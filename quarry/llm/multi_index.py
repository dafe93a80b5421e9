"""Nearest neighbours by inner product with an inverted multi-index.

The two halves of every vector are quantised separately, so a pair of centroids names
one of many fine cells.  A query takes the pairs in falling order of their summed inner
product, with a heap, until the cells hold a given share of all vectors, and ranks
those by the exact inner product in double precision.  Vectors lie in shards dealt by
hash, so a cell with very many copies is spread; each block of queries visits each shard.

Embeddings without structure need a large share: for 64 random dimensions a half of
the vectors gives about 0.95 of the true neighbours.  Lower it for clustered data.

Null, zero and non-finite vectors, and those not as long as most, take no part.
Repeated candidates count each; repeated queries are answered once.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window as W, functions as F

from quarry.llm.frames import staged
from quarry.llm.vectors import matrix, usable
from quarry.session import ship_package

CENTROIDS = 64
SAMPLE = 10_000
SHARE = 0.5
QUERIES, VECTORS = 512, 8192  # in a block, in a shard


def quantiser(points: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Centroids of a sample by k-means, started from evenly spaced points."""
    centres = points[np.linspace(0, len(points) - 1, min(CENTROIDS, len(points))).astype(int)].copy()
    for _ in range(rounds):
        of = nearest_centres(points, centres)
        n = np.bincount(of, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, of, points)
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - 0.5 * (centres ** 2).sum(1)).argmax(1)


def visited_cells(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: int) -> np.ndarray:
    """Cells in falling order of ``first[i] + second[j]`` until they hold ``wanted`` vectors."""
    rows, columns = np.argsort(-first), np.argsort(-second)
    a, b = first[rows].tolist(), second[columns].tolist()
    sizes = counts[np.ix_(rows, columns)].tolist()
    # A pair enters the heap after its neighbour in the same row, a row after the one above.
    heap, out, held = [(-(a[0] + b[0]), 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        if sizes[i][j]:
            out.append((i, j))
            held += sizes[i][j]
        if j + 1 < len(b):
            heapq.heappush(heap, (-(a[i] + b[j + 1]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-(a[i + 1] + b[0]), i + 1, 0))
    at = np.array(out, int).reshape(-1, 2)
    return rows[at[:, 0]] * len(second) + columns[at[:, 1]]


def _mapped(work: Callable[[np.ndarray], pa.Array], name: str) -> Callable:
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, work(matrix(batch.column("vector")))],
                                                 [*batch.schema.names, name])

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = SHARE) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score`` of the ``k`` best found for each query.

    Both frames have ``vec_id`` and ``embedding``; a query's own id is no candidate.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    named = lambda df: usable(df.where("vec_id is not null")).select("vec_id", F.col("embedding").alias("vector"))
    base, asked = named(vectors), named(queries).distinct()
    width = base.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    base, asked = (x.where(F.size("vector") == width.width) for x in (base, asked))
    half = width.width // 2
    sample = np.array([r.vector for r in base.select("vector", F.xxhash64("vec_id").alias("h"))
                      .orderBy("h").limit(SAMPLE).collect()], float)
    books = quantiser(sample[:, :half]), quantiser(sample[:, half:])
    cells = len(books[0]) * len(books[1])

    def cell(v: np.ndarray) -> pa.Array:
        return pa.array((nearest_centres(v[:, :half], books[0]) * len(books[1])
                         + nearest_centres(v[:, half:], books[1])).astype(np.int32))

    index = staged(base.mapInArrow(_mapped(cell, "cell"), "vec_id bigint, vector array<float>, cell int"), "index")
    counts = np.zeros(cells, int)
    for r in index.groupBy("cell").count().collect():  # at most CENTROIDS squared rows
        counts[r.cell] = r["count"]
    wanted = max(int(np.ceil(counts.sum() * share)), 50 * k)

    def visits(v: np.ndarray) -> pa.Array:
        out = []
        for x, y in zip(v[:, :half] @ books[0].T, v[:, half:] @ books[1].T, strict=True):
            bits = np.zeros(cells, bool)
            bits[visited_cells(x, y, counts.reshape(len(x), len(y)), wanted)] = True
            out.append(np.packbits(bits).tobytes())
        return pa.array(out, pa.binary())

    asked = staged(asked.mapInArrow(_mapped(visits, "visits"), "vec_id bigint, vector array<float>, visits binary"), "queries")
    blocks, shards = (max(1, -(-n // size)) for n, size in ((asked.count(), QUERIES), (int(counts.sum()), VECTORS)))
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = asked.withColumn("block", own(blocks)).select("*", spread(shards).alias("shard"))
    right = index.withColumn("shard", own(shards)).select("*", spread(blocks).alias("block"))

    def search(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("query", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not (len(ours) and len(theirs)):
            return schema.empty_table()
        theirs = theirs.sort_by("vec_id")
        ids, queries_ = theirs["vec_id"].to_numpy(), ours["vec_id"].to_numpy()
        at = theirs["cell"].to_numpy()
        score = matrix(ours["vector"]) @ matrix(theirs["vector"]).T
        seen = np.stack([np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=cells)[at] for x in ours["visits"]])
        score[(seen == 0) | (queries_[:, None] == ids)] = -np.inf
        best = np.argsort(-score, axis=1, kind="stable")[:, :k]
        rows = np.repeat(np.arange(len(ours)), best.shape[1])
        found = score[rows, best.ravel()]
        good = found > -np.inf
        return pa.table([queries_[rows][good], _query_key(ours)[rows][good], ids[best.ravel()][good], found[good]], schema=schema)

    found = (left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard"))
             .applyInArrow(search, "query_id bigint, query bigint, vec_id bigint, score double"))
    order = W.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _query_key(rows: pa.Table) -> np.ndarray:
    """Tells queries apart that share an id but not a vector."""
    v = np.ascontiguousarray(matrix(rows["vector"])).view(np.int64)
    return (v * np.arange(1, 2 * v.shape[1], 2)).sum(1)


def neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of every twentieth embedding among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
