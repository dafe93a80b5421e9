"""Hard negatives for anchors by a vertical scan with bounds (BOND).

Vectors are kept by dimension.  For one anchor, dimensions are read in the order of its
largest components, and every vector's score so far is bounded by the least and greatest
that the unread dimensions can still add.  Vectors whose bounds rule them out leave the
candidates, so that late dimensions are read for few of them.  All anchors meet all
vectors in blocks of bounded size; only the best of each block go on.

Components count as whole numbers, so scores and ties do not depend on the order of sums.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from quarry.llm.frames import Workspace, staged
from quarry.session import ship_package

# Most vectors and anchors of one block; they bound a task's memory, not the result.
VECTORS, ANCHORS = 65_536, 16_384
# Dimensions read between two looks at the bounds.
STEP = 8


class Columns:
    """A block of vectors by dimension, with the range of each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels = ids, labels
        self.values = np.ascontiguousarray(vectors.T)
        self.low, self.high = (self.values.min(axis=1), self.values.max(axis=1)) if len(ids) else (None, None)

    def scan(self, anchor: np.ndarray, rows: np.ndarray,
             possible: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that ``possible`` keeps to the end, and their exact scores.

        ``possible`` gets the least and greatest score that each candidate can still reach.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        rest = [np.append(np.cumsum(e[::-1])[::-1], 0.0) for e in (ends.min(axis=0), ends.max(axis=0))]
        scores = np.zeros(len(rows))
        for at in range(0, len(order), STEP):
            read = order[at:at + STEP]
            scores += anchor[read] @ self.values[read[:, None], rows]
            after = at + len(read)
            keep = possible(scores + rest[0][after], scores + rest[1][after])
            if not keep.all():
                rows, scores = rows[keep], scores[keep]
            if not len(rows):
                break
        return rows, scores


def best(count: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Candidates that can be among the ``count`` with the greatest scores, ties included."""
    def possible(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return high >= np.partition(low, -count)[-count] if len(low) > count else np.ones(len(low), bool)
    return possible


def best_below(tops: np.ndarray, count: int, share: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Candidates that can be among the best ``count`` from ``share`` percent of a top to that top, for any of ``tops``."""
    def possible(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        keep = np.zeros(len(low), bool)
        for top in tops:
            near = (100 * high >= share * top) & (low <= top)
            sure = low[(100 * low >= share * top) & (high <= top)]
            if len(sure) >= count:
                near &= high >= np.partition(sure, -count)[-count]
            keep |= near
        return keep
    return possible


def first(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` greatest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:count]


def matrix(column: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """Vectors as whole numbers; shorter ones end in zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    made = np.zeros((len(lists), width))
    made[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * made)


def _blocks(vectors: DataFrame, anchors: DataFrame, search: Callable, width: int, scale: int, fields: str) -> DataFrame:
    """What ``search(columns, anchor row, anchor vector)`` finds in every block for every anchor."""
    spark = vectors.sparkSession
    ship_package(spark)
    parts = max(-(-vectors.count() // VECTORS), spark.sparkContext.defaultParallelism)
    groups = max(1, -(-anchors.count() // ANCHORS))
    place = lambda n, salt: F.pmod(F.xxhash64(F.lit(salt), "vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.withColumn("part", place(parts, 1)).withColumn("group", every(groups))
    right = anchors.withColumn("group", place(groups, 2)).withColumn("part", every(parts))
    names = [f.split()[0] for f in fields.split(", ")]
    types = [pa.int64()] * len(names)

    def run(_key, vectors: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if len(vectors) and len(anchors):
            ids, labels = (vectors[c].to_numpy() for c in ("vec_id", "label"))
            columns = Columns(ids, labels, matrix(vectors["embedding"], width, scale))
            rows = anchors.drop_columns(["embedding", "part", "group"]).to_pylist()
            for row, anchor in zip(rows, matrix(anchors["embedding"], width, scale)):
                found += search(columns, row, anchor)
        return pa.table([pa.array([f[i] for f in found], t) for i, t in enumerate(types)], names=names)

    return left.groupBy("part", "group").cogroup(right.groupBy("part", "group")).applyInArrow(run, fields)


def hard_negatives(vectors: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 5, share: int = 80,
                   scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives the other labels' vectors that score just below the positive.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are ignored.  A
    component x counts as ``floor(scale * x)``, a score is the inner product with the anchor,
    and of equal scores the smaller ``vec_id`` comes first.  Positives are the first
    ``positives`` other vectors of the anchor's label; their negatives are the first
    ``negatives`` vectors of other labels that score from ``share`` percent of the positive's
    score up to that score.  Where there are fewer, all are returned.

    Vectors whose id, label, vector or any component is null, or any not finite, take no
    part; shorter vectors count as ending in zeros.  A repeated row is a candidate each time,
    but an anchor once, and never its own positive.  Scores are exact up to 2^53.  An empty
    table gives an empty one.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    result = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"
    with Workspace(vectors.sparkSession, "negatives") as work:
        rows = work.staged(vectors.where(F.forall("embedding", finite) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
                           .select("vec_id", F.col("label").cast("long").alias("label"), "embedding",
                                   F.coalesce(is_anchor, F.lit(False)).alias("anchor")))
        width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
        anchors = rows.where("anchor").dropDuplicates(["vec_id"]).drop("anchor")
        rows = rows.drop("anchor")

        def same_label(block: Columns, row: dict, anchor: np.ndarray) -> list[tuple]:
            others = np.flatnonzero((block.labels == row["label"]) & (block.ids != row["vec_id"]))
            at, scores = block.scan(anchor, others, best(positives))
            return [(row["vec_id"], block.ids[at[i]], scores[i]) for i in first(block.ids[at], scores, positives)]

        def other_label(block: Columns, row: dict, anchor: np.ndarray) -> list[tuple]:
            tops = np.array([p["score"] for p in row["positives"]], float)
            at, scores = block.scan(anchor, np.flatnonzero(block.labels != row["label"]), best_below(tops, negatives, share))
            made = []
            for p in row["positives"]:
                fits = np.flatnonzero((100 * scores >= share * p["score"]) & (scores <= p["score"]))
                made += [(row["vec_id"], p["id"], block.ids[at[i]], p["score"], scores[i])
                         for i in fits[first(block.ids[at[fits]], scores[fits], negatives)]]
            return made

        near = _blocks(rows, anchors, same_label, width, scale, "anchor_id bigint, id bigint, score bigint")
        rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.col("score").desc(), "id"))
        chosen = near.withColumn("rank", rank).where(F.col("rank") <= positives).groupBy("anchor_id").agg(
            F.collect_list(F.struct("id", "score")).alias("positives"))
        anchors = work.staged(anchors.join(chosen, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"))
        found = _blocks(rows, anchors, other_label, width, scale, result)
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("negative_score").desc(), "negative_id")
        return staged(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
            "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), "hard-negatives")
