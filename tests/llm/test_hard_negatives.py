"""Hard negatives against a comparison of all rows. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from linesmith.llm import hard_negatives
from linesmith.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id int, score string"


def expected(rows, anchors) -> set:
    usable = {}
    for i, v, label, *_ in rows:
        if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = label, [math.floor(256 * float(np.float32(x))) for x in v]
    out = set()
    for a in anchors & set(usable):
        label, vector = usable[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in usable.items())
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != a][:5]:
            fit = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out |= {(a, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(fit, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 16))
    vectors = centres[draw.integers(0, 6, 900)] + draw.normal(size=(900, 16)) * 0.7
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[300:500] = vectors[300]  # copies tie in score
    rows = [(i, v, int(draw.integers(0, 4)), 1, "s") for i, v in enumerate(vectors.tolist())]
    odd = [None, [], [0.0] * 16, [None] + [0.1] * 15, [math.nan] * 16, [math.inf] * 16, [0.5] * 3, [900.0] * 16, [-0.3] * 16]
    return rows + [(900 + i, v, i % 2, None, None) for i, v in enumerate(odd)] + [(950, rows[0][1], None, 1, "")]


def test_equals_a_comparison_of_all_rows(spark, rows, monkeypatch):
    for name, size in (("CANDIDATES_A_BLOCK", 200), ("ANCHORS_A_BLOCK", 40), ("STEP", 64), ("TOGETHER", 7)):
        monkeypatch.setattr(hard_negatives, name, size)
    df = spark.createDataFrame([*rows, rows[10], rows[20]], SCHEMA).repartition(5)
    found = mine_hard_negatives(df, df.where("vec_id % 10 = 0"))
    got = [(r["anchor_id"], r["positive_id"], r["rank"], r["negative_id"], r["positive_score"], r["negative_score"])
           for r in found.collect()]
    wanted = expected(rows, {r[0] for r in rows if r[0] % 10 == 0})
    assert len(got) == len(set(got)) and set(got) == wanted and len(wanted) > 500


def test_the_bound_ends_walks_early():
    draw = np.random.default_rng(1)
    members = np.round(256 * (np.array([1.0, 0, 0, 0]) + draw.normal(size=(20, 4)) * 0.01)).astype(np.int64)
    candidates = np.round(draw.normal(size=(5000, 4)) * 100).astype(np.int64)
    centre = np.array([1.0, 0, 0, 0])
    bounds = hard_negatives.upper_bounds(members, centre, candidates)
    scores = members @ candidates.T / np.linalg.norm(members, axis=1)[:, None]
    assert np.all(scores <= bounds + 1e-6)
    assert (bounds > np.sort(scores)[:, -5].min()).sum() < 500


def test_no_anchors_and_no_rows(spark, rows):
    df = spark.createDataFrame(rows[:50], SCHEMA)
    assert mine_hard_negatives(df, df.limit(0)).count() == 0
    assert mine_hard_negatives(df.limit(0), df.limit(0)).count() == 0
