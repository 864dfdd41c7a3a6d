"""Hard negatives against scoring every pair with Python's integers."""

import math

import numpy as np
import pytest

from fillscope.llm import hard_negatives as mining


@pytest.mark.parametrize("shape", [(1, 1, 1), (5, 7, 3), (33, 64, 70), (64, 64, 64), (130, 37, 65)])
def test_strassen_is_exact(shape):
    draw = np.random.default_rng(2)
    a, b = draw.integers(-(1 << 21), 1 << 21, shape[:2]), draw.integers(-(1 << 21), 1 << 21, shape[1:])
    assert (mining.strassen(a, b, leaf=4) == a @ b).all()


def test_heaps_merge_like_sorting():
    draw, heaps, every = np.random.default_rng(4), mining.Heaps(6, 5), {i: set() for i in range(6)}
    for _ in range(30):
        row, score, id_ = draw.integers(0, 6, 40), draw.integers(-5, 5, 40), draw.integers(-20, 20, 40)
        heaps.add(row, score, id_)
        heaps.add(row, score, id_)
        for r, s, i in zip(row.tolist(), score.tolist(), id_.tolist(), strict=True):
            every[r].add((-s, i))
    for r, found in every.items():
        assert list(zip((-heaps.scores[r]).tolist(), heaps.ids[r].tolist(), strict=True)) == sorted(found)[:5]


def expected(rows, anchors, scale=256):
    able = {
        (i, label, tuple(math.floor(scale * x) for x in v)) for i, v, label in rows
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    found = set()
    for i, label, v in (r for r in able if r[0] in anchors):
        scored = [(-sum(map(int.__mul__, v, w)), j, other) for j, other, w in able]
        for p, j, _ in sorted(s for s in scored if s[2] == label and s[1] != i)[:5]:
            window = sorted(s for s in scored if s[2] != label and -80 * p <= -100 * s[0] <= -100 * p)[:5]
            found |= {(i, j, rank, k, -p, -n) for rank, (n, k, _) in enumerate(window, 1)}
    return found


@pytest.mark.parametrize("cell", [64, 8192])
def test_every_anchor_gets_its_hardest_negatives(spark, monkeypatch, cell):
    monkeypatch.setattr(mining, "ANCHORS", cell // 8)
    monkeypatch.setattr(mining, "CANDIDATES", cell)
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(9, 6))
    vectors = (centres[draw.integers(0, 9, 300)] + draw.normal(size=(300, 6)) * 0.3).astype(np.float32)
    vectors[50:90] = vectors[50]  # ties
    rows = [(i, v.tolist(), int(draw.integers(0, 3))) for i, v in enumerate(vectors)]
    rows += [rows[10], rows[60], (500, None, 1), (501, [None] * 6, 1), (502, [float("nan")] * 6, 1), (503, [float("inf")] * 6, 2)]
    rows += [(504, [0.0] * 6, 1), (505, rows[0][1], None), (None, rows[0][1], 1), (506, [], 2), (507, rows[3][1][:4], 0)]
    rows += [(508, rows[0][1], 7)]  # no other row of its label
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    df = df.selectExpr("*", "1 AS id", "2 AS place", "3 AS score", "'own' AS vector").repartition(3)
    found = mining.hard_negatives(df, df["vec_id"] % 12 == 0).collect()
    want = expected(rows, {i for i, _, _ in rows if i is not None and i % 12 == 0})
    assert len(want) > 200 and len(found) == len(want) and {tuple(r) for r in found} == want
    assert mining.hard_negatives(df.limit(0), df["vec_id"] % 12 == 0).count() == 0
