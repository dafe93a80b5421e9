"""Mixing sources to target weights by pivotal dependent rounding.

Each source's share of the mix fixes a copy rate for its documents, at most two.
The whole part of the rate is taken as copies; the fractional part is a probability
that dependent rounding turns into zero or one more copy.  Pairs of documents trade
probability, weighted by their sizes, until one of the two is decided, so the words
taken from a source never drift from its target.  Rounding runs in groups of
documents spread over the cluster; what stays undecided in a group (one document at
most) goes up a tree of further groups.  Chance comes from hashes, so reruns agree.

Null texts have no words and are never taken more than the whole part says; null
sources form a source of their own; repeated rows count as documents each.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window as W, functions as F

from quarry.llm.frames import staged
from quarry.llm.tokens import mix
from quarry.session import ship_package

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2
# Documents rounded together; a group's leftover is rounded again one level up.
GROUP = 1000


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source_no``, ``source``, ``source_size`` and ``target`` of each source.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, null last,
    weigh 5, 2, 1, repeating, and share 150% of all words; none gets more than twice
    its own words, and what that leaves over is shared again by weight.  The table has
    a row per source, so its windows run over sources, not documents.
    """
    ordered = W.orderBy(F.col("source").asc_nulls_last())
    full = W.orderBy("ratio", "source_no")
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    so_far = full.rowsBetween(W.unboundedPreceding, W.currentRow)
    t = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
         .withColumn("source_no", F.row_number().over(ordered))
         .withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("source_no") - 1) % len(WEIGHTS) + 1))
         .withColumn("cap", F.lit(float(MOST_COPIES)) * F.col("source_size"))
         .withColumn("ratio", F.col("cap") / F.col("weight"))
         .withColumn("total", SHARE * F.sum("source_size").over(everything))
         # Words shared out if every source took ``ratio`` words a unit of weight.
         .withColumn("shared", F.sum("cap").over(so_far)
                     + F.col("ratio") * (F.sum("weight").over(everything) - F.sum("weight").over(so_far)))
         .withColumn("capped", F.col("shared") <= F.col("total")))
    open_weight = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything)
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("capped"), F.col("cap"))).over(everything), F.lit(0.0))
    return t.select("source_no", "source", "source_size", "n_docs",
                    F.when(F.col("capped"), F.col("cap")).otherwise(F.col("weight") * left / open_weight).alias("target"))


def round_pairs(chance: np.ndarray, weight: np.ndarray, luck: np.ndarray) -> np.ndarray:
    """Trade probability between documents until at most one stays fractional.

    Keeps ``sum(chance * weight)`` and every document's expected value.
    """
    out = chance.copy()
    held = -1
    for i in np.flatnonzero((chance > 0) & (chance < 1)).tolist():
        if held < 0:
            held = i
            continue
        p, q, ratio = out[held], out[i], weight[i] / weight[held]
        up = min(1 - p, q * ratio)      # held gains, i pays
        down = min(p, (1 - q) * ratio)  # held pays, i gains
        if luck[i] * (up + down) < down:
            full = up == 1 - p
            out[held], out[i] = (1.0, q - up / ratio) if full else (p + up, 0.0)
        else:
            full = down == p
            out[held], out[i] = (0.0, q + down / ratio) if full else (p - down, 1.0)
        if full:
            held = i
        if not 1e-9 < out[held] < 1 - 1e-9:
            out[held] = round(out[held])
            held = -1
    return out


def _rounding(depth: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    """Rounds the documents of one group, longest first, so that what is left over is short."""
    def rounded(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("weight", "descending"), ("tie", "ascending")])
        tie, chance, weight = (rows[c].to_numpy() for c in ("tie", "chance", "weight"))
        chance = round_pairs(chance, weight, mix(tie.astype(np.uint64) + np.uint64(depth + 1)) / 2.0 ** 64)
        if last:
            luck = mix(tie.astype(np.uint64) ^ np.uint64(0x5851F42D4C957F2D)) / 2.0 ** 64
            chance = np.where((chance > 0) & (chance < 1), luck < chance, chance)
        at = rows.column_names.index
        rows = rows.set_column(at("copies"), "copies", pa.array(rows["copies"].to_numpy() + (chance == 1)))
        return rows.set_column(at("chance"), "chance", pa.array(np.where(chance == 1, 0.0, chance)))

    return rounded


def dependent_copies(items: DataFrame) -> DataFrame:
    """``items`` plus ``copies``.

    Needs ``source_no``, ``n_docs`` (documents of the source), ``rate`` (expected
    copies), ``weight`` (words of one copy) and ``tie`` (a hash of the document).
    """
    ship_package(items.sparkSession)
    columns = items.columns
    level = items.withColumns({
        "copies": F.floor("rate").cast("long"),
        "chance": F.when(F.col("weight") > 0, F.col("rate") - F.floor("rate")).otherwise(F.lit(0.0)),
        "bucket": F.pmod("tie", F.ceil(F.col("n_docs") / GROUP))})
    buckets = -(-(items.agg(F.max("n_docs")).first()[0] or 0) // GROUP)
    done, depth = [], 0
    while True:
        last = buckets <= 1

        level = staged(level.groupBy("source_no", "bucket").applyInArrow(_rounding(depth, last), level.schema), "mix")
        fractional = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(level.where(~fractional).select(*columns, "copies"))
        if last:
            break
        level = level.where(fractional).withColumn("bucket", F.floor(F.col("bucket") / GROUP))
        buckets, depth = -(-buckets // GROUP), depth + 1
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def _planned(sizes: DataFrame) -> DataFrame:
    """``sizes`` (``source``, ``size``, ``tie`` and more) with its source's figures and copies."""
    targets = source_targets(sizes).withColumnRenamed("source", "of_source")
    items = sizes.join(targets, sizes["source"].eqNullSafe(F.col("of_source"))).drop("of_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    return dependent_copies(items.withColumns({"rate": F.least(rate, F.lit(float(MOST_COPIES))),
                                               "weight": F.col("size").cast("double")}))


def _size(text: str = "text") -> F.Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = staged(docs.select("doc_id", "source", _size().alias("size"),
                               F.xxhash64("doc_id", "source").alias("tie")), "sizes")
    return _planned(sizes).select("doc_id", "size", "source_size", "target",
                                  (F.col("copies") * F.col("size")).alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with all their columns.

    Rows that repeat exactly share one decision.
    """
    keys = (F.xxhash64(*docs.columns), F.xxhash64(F.lit(1), *docs.columns))
    packed = docs.select(F.struct("*").alias("row"), keys[0].alias("tie"), keys[1].alias("tie2"))
    sizes = staged(docs.select("source", _size().alias("size"), keys[0].alias("tie"), keys[1].alias("tie2"))
                   .groupBy("source", "tie", "tie2").agg(F.sum("size").alias("size")), "sizes")
    # Hashing the narrow side spares sorting, and spilling, the texts.
    taken = _planned(sizes).where("copies > 0").select("tie", "tie2", "copies").hint("shuffle_hash")
    return (packed.join(taken, ["tie", "tie2"])
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*"))
