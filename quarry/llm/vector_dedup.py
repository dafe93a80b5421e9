"""Near-duplicate embeddings by a pivot-permutation index.

Every vector is described by its nearest reference points (pivots).  An inverted list
per label and pivot holds the vectors that name it; vectors that share a pivot are
candidates, and their cosine in double precision decides.  No two pivots lie close
together: a dense group would otherwise supply many, and its members name different
ones.  Long lists are cut into blocks that are compared two by two in tasks of bounded
size.  A pair found in several lists counts in the one of its first shared pivot, so
a large group that shares an earlier pivot is not compared with itself again.

Vectors without a label or an id, and null, zero or non-finite ones, link with
nothing.  Identical vectors of a label enter the index once, with their number.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.components import components
from quarry.llm.frames import staged
from quarry.llm.vectors import matrix, usable
from quarry.session import ship_package

SIMILAR = 0.98
NAMED = 8            # pivots that describe a vector
PIVOTS = (64, 2048)  # least and most vectors sampled for reference points
PER_PIVOT = 250      # vectors per sampled one
APART = 0.8          # cosine that two reference points stay below
BLOCK = (1000, 8000)  # vectors in a block of short and of very long lists
PAIRS = 1 << 20      # pairs compared at a time


def pivots(vectors: DataFrame, n: int) -> np.ndarray:
    """Reference points of length one: a bounded sample, fixed by a hash, without those close to another.

    Points that stand for the most sampled vectors come first.
    """
    count = int(np.clip(n // PER_PIVOT, *PIVOTS))
    rows = vectors.select("vector", F.xxhash64("vector").alias("h")).orderBy("h").limit(count).collect()
    points = np.array([r.vector for r in rows], float)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    chosen, sizes = [], []
    while len(points):
        near = points @ points[0] >= APART
        near[0] = True
        chosen.append(points[0])
        sizes.append(near.sum())
        points = points[~near]
    return np.array(chosen)[np.argsort(-np.array(sizes), kind="stable")]


def _nearest(points: np.ndarray) -> Callable:
    def describe(batches):
        for batch in batches:
            v = matrix(batch.column("vector"))
            if len(v):
                order = np.argsort(-(v @ points.T), axis=1, kind="stable")[:, :NAMED]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(order.astype(np.int32)))],
                                                 [*batch.schema.names, "pivots"])

    return describe


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest place connected to each of ``n`` places."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def _compare(key: tuple, rows: pa.Table) -> pa.Table:
    """Links between the two blocks of one list part: partners counted, and a forest of the links."""
    pivot, low, high = (x.as_py() for x in key[1:])
    rows = rows.sort_by("id")
    v = matrix(rows["vector"])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    named = matrix(rows["pivots"]).astype(int)
    block, copies = rows["block"].to_numpy(), rows["copies"].to_numpy()
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    earlier = np.where(named < pivot, named, -1)
    partners, joined = np.zeros(len(v)), []
    step = max(1, PAIRS // max(1, len(right)))
    for at in range(0, len(left), step):
        a, b = np.nonzero(v[left[at:at + step]] @ v[right].T >= SIMILAR)
        a, b = left[at:at + step][a], right[b]
        if low == high:
            a, b = a[a < b], b[a < b]
        if pivot:
            ours, theirs = earlier[a], earlier[b]
            counted = np.zeros(len(a), bool)
            for k in range(ours.shape[1]):
                counted |= ((ours[:, k:k + 1] == theirs) & (theirs >= 0)).any(1)
            a, b = a[~counted], b[~counted]
        partners += np.bincount(a, copies[b], len(v)) + np.bincount(b, copies[a], len(v))
        root = _roots(len(v), a, b)
        on = np.flatnonzero(root != np.arange(len(v)))
        joined.append((on, root[on]))
    root = _roots(len(v), *(np.concatenate([np.zeros(0, int), *x]) for x in zip(*joined))) if joined else np.arange(len(v))
    on = np.flatnonzero(partners)
    return pa.table({"h1": rows["h1"].take(on), "h2": rows["h2"].take(on), "id": rows["id"].take(on),
                     "partners": partners[on].astype(np.int64), "root": rows["id"].take(root[on])})


def _dealt(lists: DataFrame) -> DataFrame:
    """Every vector of every list once per pair of blocks (``low``, ``high``) that it takes part in.

    Many vectors of a list that share an earlier pivot get blocks of their own, which
    meet only the other blocks.
    """
    size = F.greatest(F.lit(BLOCK[0]), F.least(F.lit(BLOCK[1]), F.col("n") / 32))
    owners = (lists.groupBy("label", "pivot", "first").agg(F.count("*").alias("n"))
              .withColumn("owner", F.when((F.col("first") < F.col("pivot")) & (F.col("n") > BLOCK[0]), F.col("first"))
                          .otherwise(-1))
              .groupBy("label", "pivot", "owner").agg(F.sum("n").alias("n"))
              .select("label", "pivot", F.array_repeat("owner", F.ceil(F.col("n") / size).cast("int")).alias("owners"))
              .groupBy("label", "pivot").agg(F.flatten(F.sort_array(F.collect_list("owners"))).alias("owners")))
    owner = F.when(F.array_contains("owners", F.col("first")), F.col("first")).otherwise(-1)
    own = F.size(F.filter("owners", lambda x: x == F.col("owner")))
    begin = F.array_position("owners", F.col("owner")) - 1
    places = F.sequence(F.lit(0), F.size("owners") - 1)
    others = F.filter(places, lambda i: (F.col("owner") == -1) | (F.get("owners", i) != F.col("owner")))
    return (lists.join(F.broadcast(owners) if owners.count() <= 200_000 else owners, ["label", "pivot"])
            .withColumn("owner", owner)
            .withColumn("block", (begin + F.pmod(F.xxhash64("h1"), own)).cast("int"))
            .select("*", F.explode(others).alias("other")).drop("owners", "owner", "first")
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))


def linked_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Needs ``vec_id``, ``embedding`` and ``label``.
    """
    ship_package(vectors.sparkSession)
    keyed = vectors.select("vec_id", "label", F.col("embedding").alias("vector"),
                           F.xxhash64("embedding", "label").alias("h1"),
                           F.xxhash64(F.lit(1), "embedding", "label").alias("h2"))
    valid = usable(keyed.where("label is not null and vec_id is not null"), "vector")
    classes = staged(valid.groupBy("h1", "h2").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("vector").alias("vector")).withColumn("width", F.size("vector")), "vectors")
    found = None
    for width in [r.width for r in classes.select("width").distinct().collect()]:
        same = classes.where(F.col("width") == width).drop("width")
        points = pivots(same, same.count())
        described = staged(same.mapInArrow(_nearest(points), same.select("*", F.array(F.lit(0)).alias("pivots")).schema),
                           "described")
        dealt = _dealt(described.select("*", F.array_min("pivots").alias("first"), F.explode("pivots").alias("pivot")))
        links = (dealt.groupBy("label", "pivot", "low", "high")
                 .applyInArrow(_compare, "h1 bigint, h2 bigint, id bigint, partners bigint, root bigint"))
        found = links if found is None else found.unionByName(links)
    if found is None:
        found = classes.select("h1", "h2", "id", F.col("copies").alias("partners"), F.col("id").alias("root"))
    found = staged(found, "links")
    partners = found.groupBy("h1", "h2").agg(F.sum("partners").alias("partners"))
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = (classes.select("h1", "h2", "id", "copies").join(partners, ["h1", "h2"], "left")
             .join(groups, F.col("id") == F.col("node"), "left")
             .select("h1", "h2", (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("links"),
                     F.coalesce("component", "id").alias("smallest")))
    part = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    return (keyed.select("vec_id", F.when(part, F.col("h1")).alias("h1"), "h2").join(known, ["h1", "h2"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("smallest", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def vector_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding."""
    return linked_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
