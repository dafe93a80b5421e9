"""Toxicity scoring by tagging toxic spans.

Only whole documents carry labels, so token labels are derived first: a word or word
stem counts as toxic when the contexts it occurs in (previous and next word) lie in
toxic documents far more often than chance allows.  Counting contexts instead of
occurrences keeps copied passages from passing for evidence.  A linear-chain CRF
learns from those token labels, and the forward-backward marginals of every token
of a text give its toxic spans and, through a calibrated logistic, its score.

Null and empty texts have no spans and get the score of a text without toxic words.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.crf import BITS, ChainCRF, fit, hashed
from quarry.llm.frames import map_texts
from quarry.llm.tokens import Tokens, mix
from quarry.session import ship_package

# Bytes of the word beginnings that stand for stems.
STEMS = (5, 7)
# Chance that any word at all is taken for toxic by accident.
FALSE_WORD = 0.01
SPANS = "array<struct<start:bigint,end:bigint,probability:double>>"


@dataclass
class ToxicityModel:
    chain: ChainCRF
    logistic: np.ndarray

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.logistic[0] + evidence @ self.logistic[1:])))


def _begins(t: Tokens) -> np.ndarray:
    begins = np.zeros(len(t), bool)
    begins[t.first[:-1][np.diff(t.first) > 0]] = True
    return begins


def _words(t: Tokens) -> list[np.ndarray]:
    """Hashes of each token without ASCII punctuation around it, and of its stems."""
    letter = np.zeros(256, bool)
    letter[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
    start, end = t.start.copy(), t.end.copy()
    for edge, step, look in ((start, 1, 0), (end, -1, -1)):
        todo = np.arange(len(t))
        while len(todo):
            todo = todo[(start[todo] < end[todo])]
            todo = todo[~letter[t.data[edge[todo] + look]]]
            edge[todo] += step
    return [t.hashes(start, end), *(t.hashes(start, np.minimum(end, start + n)) for n in STEMS)]


def _features(t: Tokens, units: list[np.ndarray]) -> np.ndarray:
    """Hashed features of each token: the word, its neighbours and its stems."""
    words = units[0]
    edge = np.uint64(7)
    before, after = np.full(len(t), edge), np.full(len(t), edge)
    if len(t) > 1:
        same = t.doc[1:] == t.doc[:-1]
        before[1:] = np.where(same, words[:-1], edge)
        after[:-1] = np.where(same, words[1:], edge)
    columns = [words, before, after, *units[1:]]
    return hashed(columns)


def _toxic_units(words: np.ndarray, contexts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Words or stems whose distinct contexts lie in toxic documents beyond chance (Chernoff bound)."""
    pairs = np.unique(np.stack([words, contexts, toxic.astype(np.uint64)], 1), axis=0)
    vocabulary, of = np.unique(pairs[:, 0], return_inverse=True)
    total = np.bincount(of).astype(float)
    bad = np.bincount(of, pairs[:, 2].astype(float))
    share = min(max(bad.sum() / max(total.sum(), 1), 1e-6), 1 - 1e-6)
    p = np.clip(bad / total, 1e-9, 1 - 1e-9)
    surprise = total * (p * np.log(p / share) + (1 - p) * np.log((1 - p) / (1 - share)))
    return vocabulary[(p > 0.5) & (surprise > np.log(len(vocabulary) / FALSE_WORD))]


def _evidence(t: Tokens, toxic: np.ndarray) -> np.ndarray:
    """Per document: largest token marginal, and log of one plus the toxic tokens.

    Squared marginals keep the many small ones of a long clean text from adding up.
    """
    n = len(t.first) - 1
    most = np.zeros(n)
    np.maximum.at(most, t.doc, toxic)
    return np.stack([most, np.log1p(np.bincount(t.doc, toxic ** 2, n))], 1)


def train(docs: DataFrame, labels: DataFrame, *, sample: int = 2500, longest: int = 6000) -> ToxicityModel:
    """Fit on ``docs`` (``doc_id``, ``text``) by ``labels`` (``doc_id``, ``toxic``).

    Takes part: at most ``sample`` labelled ids, fixed by a hash, and of these the
    texts of at most ``longest`` characters.  This bounds only the training.
    """
    marked = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = (docs.select("doc_id", "text").where(F.length("text") <= longest).join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic")))
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [x for b in batches for x in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(_fitted(dict(sorted(pairs))))])], ["model"])

    # The sample is bounded, so one task holds it; the driver only receives the weights.
    made = rows.select("text", "toxic").coalesce(1).mapInArrow(run, "model binary").collect()
    return pickle.loads(made[0].model) if made else _fitted({})


def _fitted(label: dict[str, int]) -> ToxicityModel:
    """Model of texts and their labels."""
    t = Tokens(pa.array(list(label), pa.string()), marks=False)
    y = np.array(list(label.values()), float)
    if not len(t):
        return ToxicityModel(fit(np.zeros((0, 5), int), np.zeros(0, int), np.zeros(0, bool), 2), np.array([-3.0, 0, 0]))
    units = _words(t)
    features, begins = _features(t, units), _begins(t)
    context = mix(features[:, 1].astype(np.uint64) << np.uint64(BITS) | features[:, 2].astype(np.uint64))
    in_toxic = y[t.doc] > 0
    toxic = np.zeros(len(t), bool)
    for unit in units:
        toxic |= np.isin(unit, _toxic_units(unit, context, in_toxic))
    chain = fit(features, (toxic & in_toxic).astype(np.int64), begins, 2, epochs=12)
    x = _evidence(t, chain.marginals(chain.scores(features), begins)[0][:, 1])
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(3)
    for _ in range(30):  # Newton steps of a ridge-regularised logistic regression
        p = 1 / (1 + np.exp(-x @ w))
        ridge = np.diag([1e-6, 0.1, 0.1])
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
    return ToxicityModel(chain, w)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``text`` replaced by ``score`` and ``spans`` (toxic stretches, code points)."""
    def tag(texts: pa.Array) -> list:
        t = Tokens(texts, marks=False)
        if not len(t):
            return [model.score(np.zeros((len(texts), 2))), [[] for _ in range(len(texts))]]
        toxic = model.chain.marginals(model.chain.scores(_features(t, _words(t))), _begins(t))[0][:, 1]
        spans: list[list[dict]] = [[] for _ in range(len(texts))]
        on = np.flatnonzero(toxic >= 0.5)
        if len(on):
            heads = np.flatnonzero((np.diff(on, prepend=-2) > 1) | (np.diff(t.doc[on], prepend=-1) != 0))
            tails = on[np.append(heads[1:], len(on)) - 1]
            of = t.doc[on[heads]]
            peak = np.maximum.reduceat(toxic[on], heads)
            for d, a, b, p in zip(of.tolist(), t.code_points(t.start[on[heads]], of).tolist(),
                                  t.code_points(t.end[tails], of).tolist(), peak.tolist(), strict=True):
                spans[d].append({"start": a, "end": b, "probability": p})
        return [model.score(_evidence(t, toxic)), spans]

    return map_texts(docs, "text", tag, f"score double, spans {SPANS}")


def held_out(doc_id: F.Column) -> F.Column:
    """One document in five, by a checksum of its id, is kept from training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def train_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the labelled documents outside the held-out fifth."""
    return train(docs, labels.where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the spans behind it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = train_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents scored below 0.5, with all their columns; null texts stay."""
    model = train_on_labels(docs, labels)
    packed = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    return score_toxicity(packed, model).where("score < 0.5").select("row.*")
