"""Secret scanning: fixed patterns plus a sequence tagger for what they miss.

Patterns find assigned passwords and tokens, access keys and long hexadecimal
strings.  A linear-chain conditional random field (CRF) then tags the tokens of
every text as the begin of, inside or outside a secret, from their shape, the
neighbouring words and how code-like the file is.  It is trained on pattern matches
in a bounded sample of the same corpus and decoded by Viterbi.  So that it also finds
values whose key no pattern knows, random values are assigned to ordinary words in
copies of passages of the sample.  Assigned values in the texts that may be secrets but
match no pattern teach it nothing.

Null and empty texts have no spans.  Repeated rows give repeated results.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.crf import ChainCRF, fit, hashed
from quarry.llm.frames import map_texts
from quarry.llm.tokens import MARKS, Tokens

# Kind, pattern, group whose length counts, least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)
_LONG_HEX = re.compile(r"[0-9a-f]{24}")
TAGGED = "tagged"
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
# Log-odds of a tagged span against no secret there, from which it counts.
CONFIDENT = 2.0
# Digits, capitals and small letters, each counted in 21 bits of its own.
_COUNTS = np.zeros(256, np.int64)
_COUNTS[48:58], _COUNTS[65:91], _COUNTS[97:123] = 1, 1 << 21, 1 << 42
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = [_LETTERS + "0123456789", _LETTERS.upper() + "0123456789", _LETTERS + _LETTERS.upper() + "0123456789",
             _LETTERS + _LETTERS.upper() + "0123456789_-+/"]
ASSIGNED = ("{} = {}", "{}={}", "{}: {}", '{} = "{}"', '{}: "{}"', "{}='{}'")
SPAN = "array<struct<kind:string,start:bigint,end:bigint>>"


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind number, end, start of the secret value) of each match, in order."""
    found = []
    for number, (_, pattern, group, least) in enumerate(PATTERNS):
        if number == 2 and not _LONG_HEX.search(text):
            continue
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), number, m.end(), m.start(group)))
    return sorted(found)


def _counts(t: Tokens) -> np.ndarray:
    """Digits, capitals and small letters of each token, packed like ``_COUNTS``."""
    total = np.zeros(len(t.data) + 1, np.int64)
    np.cumsum(_COUNTS[t.data], out=total[1:])
    return total[t.end] - total[t.start]


def _features(t: Tokens) -> np.ndarray:
    """Hashed features of each token: shape, neighbours, and both with the file's style."""
    size = t.end - t.start
    counts = _counts(t)
    length = np.minimum(np.log2(np.maximum(size, 1)) * 2, 15).astype(np.int64)
    mark = MARKS[t.data[t.start]] * (size == 1)
    shape = length * 256 + mark
    for shift in (0, 21, 42):  # none, few, many or only digits, capitals and small letters
        n = (counts >> shift) & 0x1FFFFF
        shape = shape * 4 + (n > 0) + (4 * n >= size) * (n > 0) + (n == size)
    n_tokens = np.maximum(np.diff(t.first), 1)
    marks = np.bincount(t.doc, mark > 0, len(n_tokens)) / n_tokens
    style = np.minimum(marks * 10, 5).astype(np.int64)[t.doc]
    words = t.words()
    edge = np.uint64(7)

    def near(x: np.ndarray, by: int) -> np.ndarray:
        out = np.full(len(x), edge, np.uint64)
        if by < 0:
            out[-by:] = x[:by]
            same = t.doc[-by:] == t.doc[:by]
            out[-by:][~same] = edge
        else:
            out[:-by] = x[by:]
            out[:-by][t.doc[by:] != t.doc[:-by]] = edge
        return out

    shape = shape.astype(np.uint64)
    columns = [shape, near(words, -1), near(words, -2), near(words, -3), near(words, 1),
               near(shape, -1) * np.uint64(31) + shape, style.astype(np.uint64) * np.uint64(1 << 30) + shape]
    return hashed(columns)


def _begins(t: Tokens) -> np.ndarray:
    begins = np.zeros(len(t), bool)
    begins[t.first[:-1][np.diff(t.first) > 0]] = True
    return begins


def _may_be_secret(t: Tokens) -> np.ndarray:
    """Tokens with letters and of some length that are assigned to something, in quotes or not."""
    long = (_counts(t) >> 21 > 0) & (t.end - t.start >= 6)
    mark = MARKS[t.data[t.start]]
    before = np.concatenate([[0, 0], mark])
    one, two = before[1:-1], before[:-2]
    assigned = np.isin(one, (ord("="), ord(":"))) | np.isin(one, (ord("'"), ord('"'))) & np.isin(two, (ord("="), ord(":")))
    return long & assigned


def _confidence(tagger: ChainCRF, scores: np.ndarray, state: np.ndarray, begins: np.ndarray, opens: np.ndarray,
                closes: np.ndarray) -> np.ndarray:
    """Log-odds of each tagged span (first and last token) against the same tokens outside of one."""
    moves = tagger.moves - tagger.moves[OUTSIDE, OUTSIDE]
    gain = scores[np.arange(len(state)), state] - scores[:, OUTSIDE].astype(float)
    gain[1:] += np.where(begins[1:], 0, moves[state[:-1], state[1:]])
    total = np.concatenate([[0], np.cumsum(gain)])
    after = np.minimum(closes + 1, len(state) - 1)
    leaves = (after > closes) & ~begins[after]
    return total[closes + 1] - total[opens] + np.where(leaves, moves[state[closes], state[after]], 0)


def _passage_with_secret(text: str, r: np.random.Generator, around: int) -> tuple[str, tuple[int, int], int]:
    """A passage of ``text`` where one word is assigned a word and the next a random value.

    Returns the value's place and where the first assignment begins, too.
    """
    words = text.split() or ["x"]
    at = int(r.integers(len(words)))
    before, after = words[max(0, at - around):at], words[at:at + around]
    key, other, plain = (words[i] for i in r.integers(len(words), size=3))
    value = "".join(r.choice(list(ALPHABETS[r.integers(len(ALPHABETS))]), int(r.integers(8, 49))))
    harmless, secret = (ASSIGNED[i] for i in r.integers(len(ASSIGNED), size=2))
    lead = "".join(word + " " for word in before)
    start = lead + " ".join([harmless.format(other, plain), *after[:around // 2], secret[:secret.rindex("{")].format(key)])
    end = " ".join([secret[secret.rindex("}") + 1:], *after[around // 2:]])
    return start + value + end, (len(start), len(start) + len(value)), len(lead)


def train_tagger(docs: DataFrame, *, sample: int = 2500, longest: int = 6000, around: int = 40) -> ChainCRF:
    """Fit the tagger on pattern matches, and on random values put into passages, of ``sample`` documents.

    The sample is fixed by a hash of the ids; texts above ``longest`` characters are
    left out.  It learns from the tokens up to ``around`` places from a match, or from
    the middle of a text without one.  All this bounds only the training, not the scan.
    """
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = (docs.select("doc_id", "text").where(F.length("text") <= longest).join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("t")).collect())
    r = np.random.default_rng(0)
    known = [(x, [(value, end) for _, _, end, value in pattern_spans(x)]) for x in sorted({row.t for row in rows})]
    made = [_passage_with_secret(x, r, around // 2) for x, _ in known]
    t = Tokens(pa.array([x[0] for x in known + made], pa.string()), marks=True)
    state, used = np.zeros(len(t), np.int64), np.zeros(len(t), bool)
    if not len(t):
        return fit(np.zeros((0, 7), int), state, used, 3)
    at, unsure = t.code_points(t.start, t.doc), _may_be_secret(t)
    for d, (_, _, begin) in enumerate(made, len(known)):
        a = t.first[d] + np.searchsorted(at[t.first[d]:t.first[d + 1]], begin)
        unsure[a:a + 5] = False
    for d, (_, spans) in enumerate(known + [(x, [place]) for x, place, _ in made]):
        low, high = t.first[d], t.first[d + 1]
        for value, end in spans:
            a, b = low + np.searchsorted(at[low:high], (value, end))
            state[a:b] = INSIDE
            state[a:a + 1] = BEGIN
            used[max(low, a - around):min(high, b + around)] = True
        if not spans:
            used[max(low, (low + high) // 2 - around):min(high, (low + high) // 2 + around)] = True
    kept = np.flatnonzero(used & ((state != OUTSIDE) | ~unsure))
    return fit(_features(t)[kept], state[kept], _begins(t)[kept] | (np.diff(kept, prepend=-2) > 1), 3)


def find_secrets(docs: DataFrame, tagger: ChainCRF) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points) of each document.

    Pattern spans always stay; a tagged span is added where it touches none of them.
    """
    def scan(texts: pa.Array) -> list:
        t = Tokens(texts, marks=True)
        found = [pattern_spans(x or "") for x in texts.to_pylist()]
        scores, begins = (tagger.scores(_features(t)), _begins(t)) if len(t) else (np.zeros((0, 3)), np.zeros(0, bool))
        state = tagger.best(scores, begins)
        on = np.flatnonzero(state != OUTSIDE)
        opens = on[(state[on] == BEGIN) | (np.diff(on, prepend=-2) > 1) | (np.diff(t.doc[on], prepend=-1) != 0)]
        closes = on[np.append(np.searchsorted(on, opens)[1:], len(on)) - 1] if len(on) else on
        starts, ends = t.start[opens], t.end[closes]
        sure = _confidence(tagger, scores, state, begins, opens, closes) >= CONFIDENT if len(on) else np.zeros(0, bool)
        docs_of = t.doc[opens][sure]
        starts, ends = (t.code_points(x[sure], docs_of) for x in (starts, ends))
        for d, a, b in zip(docs_of.tolist(), starts.tolist(), ends.tolist(), strict=True):
            if all(b <= s[0] or a >= s[2] for s in found[d] if s[1] < len(PATTERNS)):
                found[d].append((a, len(PATTERNS), b, a))
        names = [p[0] for p in PATTERNS] + [TAGGED]
        return [[[{"kind": names[k], "start": a, "end": b} for a, k, b, _ in sorted(x)] for x in found]]

    return map_texts(docs.select("doc_id", "text"), "text", scan, f"spans {SPAN}")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of pattern spans, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_secrets(docs, train_tagger(docs))
    listed = lambda x: F.array_join(F.transform(
        x, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != TAGGED)), 256).alias("base_sha256"),
        listed("spans").alias("spans"))
