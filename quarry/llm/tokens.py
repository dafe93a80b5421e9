"""Columnar token arrays over batches of texts.

One Arrow column of texts becomes a handful of numpy arrays (token bounds, 64-bit
token hashes, document of each token), so that feature extraction, sketching and
tagging run as array operations with no Python object per token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once inside a task; a longer single text forms a slice of its own.
SLICE_BYTES = 400_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))

SPACE, WORD, MARK = 0, 1, 2
_CLASS = np.full(256, WORD, np.uint8)
_CLASS[:128] = [WORD if chr(i).isalnum() or chr(i) in "_+/-" else MARK for i in range(128)]
_CLASS[[9, 10, 11, 12, 13, 32]] = SPACE
# The byte itself for punctuation, else 0.
MARKS = np.where(_CLASS == MARK, np.arange(256), 0)
_SPACED = np.where(_CLASS == SPACE, SPACE, WORD).astype(np.uint8)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Finalizer that spreads every input bit over a 64-bit hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        up, down = np.full(size, _BASE), np.full(size, _INVERSE)
        up[0] = down[0] = 1
        _powers = (np.cumprod(up), np.cumprod(down))
    return _powers


class Tokens:
    """Tokens of a list of texts.

    ``start``/``end`` are byte offsets into ``data`` (all texts in UTF-8, end to
    end), ``doc`` the index of each token's text and ``first[d]:first[d + 1]`` the
    tokens of text ``d``.  With ``marks`` every punctuation character is a token of
    its own; without, tokens are the runs between white space.
    """

    def __init__(self, texts: pa.Array, *, marks: bool) -> None:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        body = texts.buffers()[2]
        raw = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
        self.data = raw[bounds[0]:bounds[-1]]
        self.bounds = bounds - bounds[0]
        kind = (_CLASS if marks else _SPACED)[self.data]
        begins = np.zeros(len(kind) + 1, bool)
        if len(kind):
            begins[0] = True
            np.not_equal(kind[1:], kind[:-1], out=begins[1:-1])
            begins[:-1] |= kind == MARK
            begins[self.bounds[self.bounds < len(kind)]] = True
        cuts = np.flatnonzero(begins[:-1])
        ends = np.append(cuts[1:], len(kind)) if len(cuts) else cuts
        real = kind[cuts] != SPACE
        self.start, self.end = cuts[real], ends[real]
        self.first = np.searchsorted(self.start, self.bounds)
        self.doc = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges, ASCII letters taken in lower case."""
        up, down = _power_tables(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((_LOWER[self.data].astype(np.uint64) + np.uint64(1)) * up[:len(self.data)], out=self._sums[1:])
        return mix((self._sums[end] - self._sums[start]) * down[start])

    def words(self) -> np.ndarray:
        return self.hashes(self.start, self.end)

    def code_points(self, offsets: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Byte offsets as code-point offsets within their own texts."""
        seen = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=seen[1:])
        return seen[offsets] - seen[self.bounds[docs]]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows holding at most ``limit`` bytes, one row at least."""
    sizes = np.zeros(len(texts), np.int64)
    if len(texts):
        lengths = pc.binary_length(texts.cast(pa.large_binary())).fill_null(0)
        sizes = lengths.to_numpy(zero_copy_only=False)
    total, begin = 0, 0
    for i, size in enumerate(sizes):
        if i > begin and total + size > limit:
            yield begin, i
            total, begin = 0, i
        total += int(size)
    if begin < len(texts):
        yield begin, len(texts)
