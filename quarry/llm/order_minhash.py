"""Near-duplicate documents by order MinHash.

The words of a text form shingles of five, each labelled with how often it occurred
before.  For each of many hash functions the two shingles with the smallest hashes
are taken in text order; two texts agree on such a sample about as often as the
square of their similarity, and only if they hold the shingles in the same order.
Several samples together make a band key.  Texts that share a key are candidates:
each is aligned with leaders of its key, round by round, until all texts of the key
are connected or have been leaders themselves.  No round forms all pairs of a key.
Two bounds that never exclude similar texts spare most alignments in large groups: how
many shingles of a text any other open text holds too, and how many bits differ between
parity bitmaps of two texts.

Similarity is the length of the best banded alignment of the two shingle sequences
over the shingles of both, so it equals Jaccard similarity where the order agrees.
Linked documents form classes, named by their smallest id.

A text without words is like no other.  Identical texts are compared once.  Rows that
share an id count as one document; rows without an id stay alone (null class).
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.llm.components import components
from quarry.llm.frames import Workspace, map_texts
from quarry.llm.tokens import Tokens, mix
from quarry.session import small

WORDS = 5
SIMILAR = 0.8
BANDS, PER_BAND = 20, 3
PARITY_WORDS = 16  # 64-bit words of a text's parity bitmap
SMALL_IDS = 1_000_000  # so many ids are sent to all tasks instead of shuffling texts to them
_ROUNDING = 1e-3  # bounds are on whole numbers of shingles
_PLACE = np.uint64((1 << 24) - 1)
_LAST = np.uint64(2 ** 64 - 1)


def shingles(t: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Occurrence-labelled shingle hashes of all texts, and the bounds of each text's.

    A text of one to four words has one shingle of all its words.
    """
    words = t.words()
    size = np.diff(t.first)
    n = np.where(size > 0, np.maximum(size - WORDS + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(n)])
    doc = np.repeat(np.arange(len(n)), n)
    at = np.arange(bounds[-1]) - bounds[doc] + t.first[doc]
    end = t.first[doc + 1] if len(doc) else at
    hashed = np.zeros(len(at), np.uint64)
    for k in range(WORDS):
        inside = at + k < end
        hashed = mix(hashed + np.where(inside, words[np.minimum(at + k, len(words) - 1)], np.uint64(k))) if len(at) else hashed
    own = mix(hashed ^ (doc.astype(np.uint64) << np.uint64(32)))
    order = np.argsort(own, kind="stable")
    ranked = own[order]
    new = np.ones(len(order), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    since = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    seen = np.zeros(len(order), np.uint64)
    seen[order] = since
    return mix(hashed + seen * np.uint64(0x9E3779B97F4A7C15)), bounds


def band_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """(texts with shingles, BANDS) keys; ``bounds`` must hold no empty text."""
    starts = bounds[:-1]
    place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(starts, np.diff(bounds)).astype(np.uint64)
    place = np.minimum(place, _PLACE)
    keys = np.zeros((len(starts), BANDS), np.uint64)
    seeds = mix(np.arange(1, BANDS * PER_BAND + 1, dtype=np.uint64)) | np.uint64(1)
    for i, seed in enumerate(seeds):
        value = ((hashes ^ (seed >> np.uint64(7))) * seed) & ~_PLACE | place
        first = np.minimum.reduceat(value, starts)
        a = starts + (first & _PLACE).astype(np.int64)
        value[a] = _LAST
        second = np.minimum.reduceat(value, starts)
        b = np.where(second == _LAST, a, starts + (second & _PLACE).astype(np.int64))
        a, b = np.minimum(a, b), np.maximum(a, b)
        band = i // PER_BAND
        keys[:, band] = mix(keys[:, band] + hashes[a] * np.uint64(3) + mix(hashes[b]) + np.uint64(band))
    return keys


def sketches(docs: DataFrame) -> DataFrame:
    """Shingle count, band keys and shingle sequence (32-bit hashes, 16 more bits apart) of each text."""
    def sketch(texts: pa.Array) -> list:
        t = Tokens(texts, marks=False)
        hashes, bounds = shingles(t)
        n = np.diff(bounds)
        keys = np.zeros((len(n), BANDS), np.uint64)
        if len(hashes):
            keys[n > 0] = band_keys(hashes, np.append(bounds[:-1][n > 0], bounds[-1]))
        short, more = (hashes >> np.uint64(32)).astype("<u4"), hashes.astype("<u2")
        parts = [[x[a:b].tobytes() for a, b in zip(bounds, bounds[1:])] for x in (short, more)]
        return [n, list(keys.astype(np.int64)), *parts]

    return map_texts(docs, "text", sketch, "n int, keys array<bigint>, shingles binary, more binary")


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Best alignment of two shingle sequences, within the band that SIMILAR leaves.

    Labelled shingles are unique in a text, so the alignment is the longest rising
    run of matched places.  Texts as similar as SIMILAR leave at most ``band``
    shingles unmatched, so no aligned place is shifted further.
    """
    band = (len(a) + len(b)) * (1 - SIMILAR) / (1 + SIMILAR)
    _, i, j = np.intersect1d(a, b, return_indices=True)
    near = np.abs(i - j) <= band
    j = j[near][np.argsort(i[near])]
    if (np.diff(j) > 0).all():
        length = len(j)
    else:
        tails: list[int] = []
        for x in j.tolist():
            k = bisect_left(tails, x)
            tails[k:k + 1] = [x]
        length = len(tails)
    return length / max(len(a) + len(b) - length, 1)


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (batch.column(i).to_pylist() for i in (2, 3))
        good = [similarity(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")) >= SIMILAR
                for x, y in zip(left, right, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["id", "leader"]).filter(pa.array(good, pa.bool_()))


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per shingle of ``id``, ``shingles``, ``more``."""
    for batch in batches:
        for i, short, more in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
            hashes = np.frombuffer(short, "<u4").astype(np.int64) << 16 | np.frombuffer(more, "<u2")
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), i)), pa.array(hashes)], ["id", "shingle"])


def shared_shingles(texts: DataFrame) -> DataFrame:
    """``id`` and ``shared``: how many shingles of each text some other of ``texts`` holds too."""
    single = (texts.select("id", "shingles", "more").mapInArrow(_listed, "id bigint, shingle bigint")
              .groupBy("shingle").agg(F.count("*").alias("texts"), F.min("id").alias("id")).where("texts = 1"))
    own = single.groupBy("id").agg(F.count("*").alias("own"))
    # An id with several texts has no bound, as its counts cannot be told apart.
    sizes = texts.groupBy("id").agg(F.max("n").alias("n"), F.count("*").alias("texts"))
    return sizes.join(own, "id", "left").select(
        "id", F.when(F.col("texts") == 1, F.col("n") - F.coalesce("own", F.lit(0))).otherwise(F.col("n")).alias("shared"))


def _parities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id``, ``n`` and bitmap of each text: a bit tells if an odd number of shingles fall on it.

    Every shingle that only one of two texts holds changes one bit, so their bitmaps
    differ in no more bits than the texts do in shingles.
    """
    for batch in batches:
        bits = [np.packbits(np.bincount(np.frombuffer(x, "<u4") % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS)
                            .astype(np.uint8) & 1).view(np.int64) for x in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bits, pa.list_(pa.int64()))],
                                         ["id", "n", "parity"])


def _can_be_similar() -> Column:
    """Whether the bounds of a text and a leader leave room for a similarity of SIMILAR."""
    both = F.col("n") + F.col("leader_n")
    apart = sum((F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("leader_parity")[i])) for i in range(PARITY_WORDS)),
                F.lit(0))
    return ((F.least("shared", "leader_shared") >= SIMILAR / (1 + SIMILAR) * both - _ROUNDING)
            & F.coalesce(apart <= (1 - SIMILAR) / (1 + SIMILAR) * both + _ROUNDING, F.lit(True)))


def _relabelled(labels: DataFrame, found: DataFrame) -> DataFrame:
    """``labels`` (``id``, ``label``) lowered to the least label among linked documents."""
    both = found.unionByName(found.select(F.col("leader").alias("id"), F.col("id").alias("leader")))
    near = both.join(labels.withColumnRenamed("id", "leader"), "leader").select("id", "label")
    return labels.unionByName(near).groupBy("id").agg(F.min("label").alias("label"))


def _open(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``members`` with their labels, of keys whose members are not all connected."""
    known = members.join(labels, "id")
    keys = (known.groupBy("band", "key").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a < b")
            .select("band", "key"))
    return known.join(keys, ["band", "key"])


def links(texts: DataFrame, sequences: DataFrame, work: Workspace) -> DataFrame:
    """Links ``id``, ``leader`` that connect similar ``texts`` (``id``, ``n``, ``keys``).

    ``sequences`` (``id``, ``n``, ``shingles``, ``more``) may hold further rows.

    Labels follow the links found so far: equal labels mean a known connection, which
    needs no further alignment.
    """
    members = texts.select("id", F.posexplode("keys").alias("band", "key"), "n", F.col("n").cast("bigint").alias("shared"),
                           F.lit(None).cast("array<bigint>").alias("parity"))
    crowded = members.groupBy("band", "key").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b")
    known = work.staged(members.join(crowded.select("band", "key"), ["band", "key"]).withColumn("label", F.col("id")))
    labels = known.select("id", "label").distinct()
    rounds, leaders = [], 1
    while known.limit(1).count():
        sequences = work.staged(sequences.join(small(known.select("id").distinct(), SMALL_IDS), "id", "left_semi"))
        if len(rounds) == 1:
            # Most copies are connected by now.  Similar texts share most shingles of both, so others are done.
            bounds = (sequences.select("id", "n", "shingles").mapInArrow(_parities, "id bigint, n int, parity array<bigint>")
                      .join(shared_shingles(sequences), "id").where(F.col("shared") >= SIMILAR * F.col("n") - _ROUNDING))
            known = work.staged(_open(known.select("id", "band", "key").join(bounds, "id"), labels))
        # More leaders each round, so even keys without any similar texts end soon.  Texts with
        # few shingles of their own lead, as they are similar to most others.
        slot = F.pmod(F.xxhash64("band", "id"), F.lit(leaders))
        first = F.struct((-F.col("shared") / F.col("n")).alias("own"), F.xxhash64("id", "band").alias("order"))
        named = ("id", "n", "shared", "parity", "label")
        chosen = (known.groupBy("band", "key", slot.alias("slot")).agg(F.min_by(F.struct(*named), first).alias("x"))
                  .select("band", "key", *(F.col(f"x.{c}").alias(f"leader_{c}") for c in named)))
        pairs = (known.join(chosen, ["band", "key"]).where((F.col("label") != F.col("leader_label")) & _can_be_similar())
                 .select(F.greatest("id", "leader_id").alias("id"), F.least("id", "leader_id").alias("leader")).distinct())
        both = (pairs.join(sequences.select("id", F.col("shingles").alias("left")), "id")
                .join(sequences.select(F.col("id").alias("leader"), F.col("shingles").alias("right")), "leader"))
        good = work.staged(both.select("id", "leader", "left", "right").mapInArrow(_aligned, "id bigint, leader bigint"))
        rounds.append(good)
        if not good.isEmpty():
            labels = work.staged(_relabelled(_relabelled(labels, good), good))
        # Keys that are connected by now are done, and former leaders have met all others of their key.
        met = chosen.select("band", "key", F.col("leader_id").alias("id"))
        known = work.staged(_open(known.drop("label"), labels).join(met, ["band", "key", "id"], "left_anti"))
        leaders *= 4
    found = texts.select("id", F.col("id").alias("leader")).where("false")
    for good in rounds:
        found = found.unionByName(good)
    return found


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` (smallest id of its near duplicates) and ``kept`` (is that one)."""
    hashes = F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2")
    with Workspace(docs.sparkSession, "near-duplicates") as work:
        rows = work.staged(sketches(docs.select("doc_id", *hashes, "text")))
        same = rows.where("n > 0").groupBy("h1", "h2").agg(F.min("doc_id").alias("id"))
        named = rows.select("doc_id", "h1", "h2").join(same, ["h1", "h2"], "left")
        texts = (rows.join(same.withColumnRenamed("id", "doc_id"), ["h1", "h2", "doc_id"], "left_semi")
                 .select(F.col("doc_id").alias("id"), "n", "keys"))
        sequences = rows.select(F.col("doc_id").alias("id"), "n", "shingles", "more")
        equal = named.where("doc_id != id").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
        classes = components(links(texts, sequences, work).select(F.col("id").alias("a"), F.col("leader").alias("b")).unionByName(equal))
    return (docs.select("doc_id").join(classes, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", F.coalesce("component", "doc_id").alias("class_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True))))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each class of near duplicates, with all columns; rows without an id stay.

    Only ids are compared, so texts stay where they are unless very many documents go."""
    gone = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    kept = docs.join(small(gone, SMALL_IDS), "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    repeated = small(repeated, SMALL_IDS)
    return kept.join(repeated, "doc_id", "left_anti").unionByName(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns)
