"""Hard negatives against all scores computed at once."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives
from quarry.llm.hard_negatives import Columns, best, best_below

VECTORS = "vec_id bigint, label int, embedding array<float>, rank int, part string"


def brute(rows):
    rows = [(i, l, v) for i, l, v, *_ in rows if None not in (i, l, v) and all(x is not None and np.isfinite(x) for x in v)]
    width = max((len(v) for _, _, v in rows), default=0)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    whole = np.array([np.floor(256 * np.float32([*v, *[0] * (width - len(v))]).astype(float)) for _, _, v in rows])
    found = []
    for i in sorted(set(ids[ids % 10 == 0])):
        at = np.flatnonzero(ids == i)[0]
        scores = (whole @ whole[at]).astype(int)
        order = np.lexsort((ids, -scores))
        same = [j for j in order if labels[j] == labels[at] and ids[j] != i][:5]
        for p in same:
            fits = [j for j in order if labels[j] != labels[at] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            found += [(i, ids[p], k + 1, ids[j], scores[p], scores[j]) for k, j in enumerate(fits[:5])]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    r = np.random.default_rng(3)
    common = r.normal(size=20)
    made = [(i, int(r.integers(3)), (common + r.normal(size=20) * (0.1 if i % 3 else 2)).tolist(), 1, "x") for i in range(300)]
    made += [(1000 + i, i % 2, common.tolist(), None, None) for i in range(40)]  # ties
    made += [(401, 1, None, 1, "x"), (410, None, common.tolist(), 1, "x"), (420, 1, [None] * 20, 1, "x"),
             (430, 1, [float("nan")] * 20, 1, "x"), (440, 1, [0.0] * 20, 1, "x"), (450, 1, [1.0, -2.0], 1, "x"), (460, 2, [], 1, "x")]
    return made


@pytest.mark.parametrize("block", [65_536, 50])
def test_equals_all_scores(spark, rows, block, monkeypatch):
    monkeypatch.setattr(hard_negatives, "VECTORS", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", block)
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == brute(rows)


def test_empty_and_single(spark):
    for some in ([], [(10, 1, [1.0], 1, "x")]):
        assert hard_negatives.hard_negatives(spark.createDataFrame(some, VECTORS), F.col("vec_id") % 10 == 0).count() == 0


def test_bounds_rule_candidates_out_before_the_last_dimensions():
    r = np.random.default_rng(5)
    vectors = np.floor(r.normal(size=(4000, 64)) * 256)
    vectors[:20, :8] += 3000
    anchor = np.append(np.full(8, 900.0), np.ones(56))
    block = Columns(np.arange(4000), np.zeros(4000), vectors)
    for rule in (best(5), best_below(np.sort(vectors @ anchor)[-1:], 5, 80)):
        seen = []
        rows, scores = block.scan(anchor, np.arange(4000), lambda low, high: seen.append(len(low)) or rule(low, high))
        assert seen[0] == 4000 and seen[1] <= 20
        assert set(np.argsort(-(vectors @ anchor))[:5]) <= set(rows) and np.array_equal(scores, vectors[rows] @ anchor)
