"""Packing tokenised documents into fixed-length training sequences.

Best-fit needs only how many pieces there are of each length, so it runs over that
histogram (as many rows as the sequence length) and plans runs of equal slots.  Every
piece then takes the slot of its rank within its length.  Work on the planning side
does not grow with the corpus.

Null and empty texts give one piece with the end token alone; repeated rows are
packed each.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window as W, functions as F

from quarry.llm.frames import map_texts, staged

CAPACITY = 1024
END_TOKEN = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
# Ranks are counted in this many shares of each length, so that no length is one task.
SHARES = 256
PIECE = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"

# White space as the tokenizer sees it: Python's, without the four separators 1C-1F.
_CHUNK = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
_MOST_WORDS = 1_000_000


class WordCache(dict):
    """Token ids (little-endian 32-bit) of words with the white space before them.

    The tokenizer never joins a word to the white space after it, so a text's ids are
    the ids of its words in a row.  The cache is emptied when it is full.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: str) -> bytes:
        import numpy as np

        if len(self) >= _MOST_WORDS:
            self.clear()
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = made = np.array(ids, "<u4").tobytes()
        return made

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _CHUNK.findall(text)))


@lru_cache(1)
def _word_cache(path: str) -> WordCache:
    """One cache per worker process, kept between batches and tasks."""
    return WordCache(path)


def pieces(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` with ``text`` replaced by a row per piece: number, start, length, checksum.

    ``tokenizer`` is the vocabulary file, by default the one in ``TOKENIZER_DIR``, at
    the same path on every machine.  Only documents above the capacity are cut, so
    that all pieces but the first are full.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

    def cut(texts: pa.Array) -> list:
        cache = _word_cache(path)
        out = []
        for text in texts.to_pylist():
            ids = memoryview(cache.encode(text or "") + END_TOKEN.to_bytes(4, "little"))
            size = len(ids) // 4
            edges = [0, *range((size - 1) % CAPACITY + 1, size + 1, CAPACITY)]
            out.append([{"piece": k, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a:4 * b])}
                        for k, (a, b) in enumerate(zip(edges, edges[1:]))])
        return [out]

    cut_up = map_texts(docs, "text", cut, f"cut {PIECE}")
    keep = [c for c in docs.columns if c != "text"]
    return cut_up.select(*keep, F.explode("cut").alias("cut")).select(*keep, "cut.*")


def plan_slots(histogram: Iterable[tuple[int, int]], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Best-fit over counts, longest first: (length, first rank, count, first sequence, offset).

    Ranks ``first .. first + count`` of a length take one slot each, at the same
    offset, in as many consecutive sequences.  Runs of equal sequences are placed at
    once, so the steps depend on the lengths that occur, not on the counts.
    """
    free: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room left: runs of sequences
    plan, sequences = [], 0
    for length, count in sorted(histogram, reverse=True):
        rank, room = 0, length
        while rank < count:
            while room < capacity and not free[room]:
                room += 1
            if room >= capacity:
                runs = -(-(count - rank) // (capacity // length))
                free[capacity].append((sequences, runs))
                sequences, room = sequences + runs, capacity
            first, n = free[room].pop()
            taken = min(n, count - rank)
            if taken < n:
                free[room].append((first + taken, n - taken))
            plan.append((length, rank, taken, first, capacity - room))
            left = room - length
            free[left].append((first, taken))
            rank += taken
            room = max(length, min(room, left)) if left >= length else room
    return plan


def pack(cut: DataFrame) -> DataFrame:
    """``cut`` (a row per piece, with ``length``) plus ``sequence_id`` and ``offset``."""
    spark = cut.sparkSession
    share = F.pmod(F.xxhash64(*cut.columns), F.lit(SHARES)).cast("int")
    dealt = cut.withColumn("share", share)
    counts = dealt.groupBy("length", "share").agg(F.count("*").alias("n"))
    # At most CAPACITY x SHARES rows, whatever the input.
    before = counts.select("length", "share", (F.sum("n").over(
        W.partitionBy("length").orderBy("share")) - F.col("n")).alias("before"))
    histogram = [tuple(r) for r in counts.groupBy("length").agg(F.sum("n")).collect()]
    plan = spark.createDataFrame(plan_slots(histogram),
                                 "length bigint, first_rank bigint, n bigint, first_sequence bigint, offset bigint")
    own = F.row_number().over(W.partitionBy("length", "share").orderBy(*cut.columns)) - 1
    ranked = (dealt.withColumn("own", own).join(F.broadcast(before), ["length", "share"])
              .withColumn("rank", F.col("own") + F.col("before")))
    slot = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("n"))
    plan = plan.withColumnRenamed("length", "plan_length")
    return (ranked.join(F.broadcast(plan), (F.col("length") == F.col("plan_length")) & slot)
            .select(*cut.columns, (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
                    "offset"))


def packed_sequences(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Every piece of the documents with its place in a sequence."""
    return pack(staged(pieces(docs.select("doc_id", "text"), tokenizer), "pieces"))


def corpus_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed_sequences(spark.read.parquet(f"{folder}/documents.parquet"))
