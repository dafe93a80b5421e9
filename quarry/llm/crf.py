"""Linear-chain conditional random field over hashed token features.

Sequences are laid end to end; ``begins`` marks the first token of each.  Forward,
backward and Viterbi passes first reduce equal chunks of the whole stream to small
transfer matrices, link the chunks, then fill in all chunks side by side, so a pass
takes about ``sqrt(n)`` array steps instead of ``n`` and is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITS = 18
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def hashed(columns: list[np.ndarray]) -> np.ndarray:
    """Feature numbers (tokens, columns) of 64-bit feature values, each column apart."""
    out = np.empty((len(columns[0]), len(columns)), np.int32)
    for k, column in enumerate(columns):
        out[:, k] = ((column + np.uint64(k)) * _SPREAD) >> np.uint64(64 - BITS)
    return out


def _folded(x: np.ndarray, length: int, fill: float) -> np.ndarray:
    """``x`` cut into chunks of ``length`` tokens, step first: (length, chunks, ...)."""
    chunks = -(-len(x) // length)
    pad = np.full((chunks * length - len(x), *x.shape[1:]), fill, x.dtype)
    x = np.concatenate([x, pad]).reshape(chunks, length, *x.shape[1:])
    return np.ascontiguousarray(np.swapaxes(x, 0, 1))


def _unfolded(x: np.ndarray, n: int) -> np.ndarray:
    return np.swapaxes(x, 0, 1).reshape(-1, *x.shape[2:])[:n]


@dataclass
class ChainCRF:
    """``weights[f, s]`` scores feature ``f`` under state ``s``; ``moves[i, j]`` a step i to j."""

    weights: np.ndarray
    moves: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        total = self.weights[features[:, 0]].copy()
        for k in range(1, features.shape[1]):
            total += self.weights[features[:, k]]
        return total

    def marginals(self, scores: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """State probabilities of every token, and expected counts of each transition."""
        n, states = scores.shape
        if not n:
            return np.zeros((0, states)), np.zeros((states, states))
        length = max(1, int(n ** 0.5))
        step = np.exp(self.moves)
        local = _folded(np.exp(scores - scores.max(1, keepdims=True)).astype(np.float64), length, 1.0)
        fresh = _folded(begins, length, True)[..., None]
        chunks = local.shape[1]
        product = np.broadcast_to(np.eye(states), (chunks, states, states))
        for e, new in zip(local, fresh, strict=True):
            product = np.where(new[:, None], product.sum(2, keepdims=True), product @ step) * e[:, None]
            product = product / product.sum((1, 2), keepdims=True)
        before, after = np.empty((chunks, states)), np.empty((chunks, states))
        a = b = np.full(states, 1 / states)
        for c in range(chunks):
            before[c] = a
            a = a @ product[c]
            a = a / a.sum()
        for c in range(chunks - 1, -1, -1):
            after[c] = b
            b = product[c] @ b
            b = b / b.sum()
        ahead, behind = np.empty_like(local), np.empty_like(local)
        x = before
        for k in range(length):
            x = np.where(fresh[k], x.sum(1, keepdims=True), x @ step) * local[k]
            x = x / x.sum(1, keepdims=True)
            ahead[k] = x
        x = after
        for k in range(length - 1, -1, -1):
            behind[k] = x
            x = x * local[k]
            x = np.where(fresh[k], x.sum(1, keepdims=True), x @ step.T)
            x = x / x.sum(1, keepdims=True)
        alpha, beta = _unfolded(ahead, n), _unfolded(behind, n)
        nodes = alpha * beta
        nodes /= nodes.sum(1, keepdims=True)
        inner = np.flatnonzero(~begins)
        right = _unfolded(local, n)[inner] * beta[inner]
        left = alpha[inner - 1]
        norm = ((left @ step) * right).sum(1)
        return nodes, step * ((left / norm[:, None]).T @ right)

    def best(self, scores: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Most likely state sequence (Viterbi).

        Where state 0 leads by more than two transitions could make up, every best
        path passes through it; only the stretches between such tokens are decoded.
        """
        path = np.zeros(len(scores), np.int64)
        if len(scores):
            swing = 2 * (max(self.moves.max(), 0) - min(self.moves.min(), 0))
            unsure = scores[:, 0] - scores[:, 1:].max(1) <= swing
            near = unsure.copy()
            near[1:] |= unsure[:-1]
            near[:-1] |= unsure[1:]
            at = np.flatnonzero(near)
            path[at] = self._decoded(scores[at], begins[at] | (np.diff(at, prepend=-2) > 1))
        return path

    def _decoded(self, scores: np.ndarray, begins: np.ndarray) -> np.ndarray:
        n, states = scores.shape
        if not n:
            return np.zeros(0, np.int64)
        length = max(1, int(n ** 0.5))
        local = _folded(scores.astype(np.float64), length, 0.0)
        fresh = _folded(begins, length, True)
        chunks = local.shape[1]

        def moved(x: np.ndarray, new: np.ndarray) -> np.ndarray:
            """Candidate scores (..., from, to) of a step out of ``x``."""
            stay = np.where(new.reshape(-1, *[1] * x.ndim), 0.0, self.moves)
            return x[..., None] + stay

        product = np.where(np.eye(states, dtype=bool), 0.0, -1e9) + np.zeros((chunks, 1, 1))
        for e, new in zip(local, fresh, strict=True):
            product = moved(product, new).max(2) + e[:, None]
        entry = np.empty((chunks, states))
        a = np.zeros(states)
        for c in range(chunks):
            entry[c] = a
            a = (a[:, None] + product[c]).max(0)
            a = a - a.max()
        back = np.empty((length, chunks, states), np.int8)
        x = entry
        for k in range(length):
            options = moved(x, fresh[k])
            back[k] = options.argmax(1)
            x = options.max(1) + local[k]
        rows = np.arange(chunks)[:, None]
        source = np.broadcast_to(np.arange(states), (chunks, states))
        for k in range(length - 1, -1, -1):
            source = back[k][rows, source]
        last = np.empty(chunks, np.int64)
        state = int(a.argmax())
        for c in range(chunks - 1, -1, -1):
            last[c] = state
            state = int(source[c, state])
        path = np.empty((length, chunks), np.int64)
        for k in range(length - 1, -1, -1):
            path[k] = last
            last = back[k][rows[:, 0], last]
        return _unfolded(path, n)


def fit(features: np.ndarray, states: np.ndarray, begins: np.ndarray, n_states: int, *,
        epochs: int = 30, rate: float = 0.5, penalty: float = 1e-3) -> ChainCRF:
    """Maximum-likelihood CRF by full-batch AdaGrad; deterministic for given arrays."""
    model = ChainCRF(np.zeros((1 << BITS, n_states)), np.zeros((n_states, n_states)))
    if not len(states):
        return model
    used, compact = np.unique(features, return_inverse=True)
    compact = compact.reshape(features.shape)
    weights = np.zeros((len(used), n_states))
    truth = np.eye(n_states)[states]
    inner = np.flatnonzero(~begins)
    steps = np.zeros((n_states, n_states))
    np.add.at(steps, (states[inner - 1], states[inner]), 1)
    sums, move_sums = np.full_like(weights, 1e-8), np.full_like(steps, 1e-8)
    small = ChainCRF(weights, model.moves)
    for _ in range(epochs):
        nodes, expected = small.marginals(small.scores(compact), begins)
        error = truth - nodes
        gradient = -penalty * weights
        for s in range(n_states):
            for k in range(compact.shape[1]):
                gradient[:, s] += np.bincount(compact[:, k], error[:, s], len(used))
        sums += gradient ** 2
        weights += rate * gradient / np.sqrt(sums)
        change = steps - expected - penalty * small.moves
        move_sums += change ** 2
        small.moves = small.moves + rate * change / np.sqrt(move_sums)
    model.weights[used] = weights
    return ChainCRF(model.weights.astype(np.float32), small.moves)
