"""SimHash and embedding links against comparing every pair."""

import numpy as np
import pytest

import corpus_pipeline
from fillscope.llm import embedding_dedup, simhash
from fillscope.llm.common import components
from fillscope.llm.graph import local_components


def brute(ids, close):
    order = np.argsort(ids)
    a, b = np.nonzero(close[np.ix_(order, order)])
    return dict(zip(ids[order].tolist(), ids[order][local_components(len(ids), a, b)].tolist(), strict=True))


def test_components_of_long_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_cell_comparison_finds_every_group():
    draw = np.random.default_rng(1)
    centres = draw.integers(0, 1 << 63, 40, np.uint64)
    bits = np.unique(np.concatenate([centres ^ (np.uint64(1) << draw.integers(0, 64, 40, np.uint64)) for _ in range(9)]))
    close = np.bitwise_count(bits[:, None] ^ bits) <= 2
    a, b = simhash.pairs_within(bits, 2)
    found = local_components(len(bits), a, b)
    assert (found == local_components(len(bits), *np.nonzero(close))).all()


def test_simhash_groups(spark, docs_of, prose):
    base = [prose(300, i) for i in range(12)]
    rows = [(i, t, "en", "a") for i, t in enumerate(base)]
    rows += [(100 + 20 * i + j, t.replace(" ", "\n", j).upper(), "en", "a") for i, t in enumerate(base) for j in range(3)]
    rows += [(500 + i, t + " one more", "en", "a") for i, t in enumerate(base)]
    rows += [(900, None, None, None), (901, "", "en", "a"), (902, "two words", "en", "a"), (903, " \n", "en", None),
             (904, prose(40_000, 77), "en", "a"), (0, base[0], "en", "a")]
    found = simhash.near_duplicates(docs_of(rows)).collect()
    assert len(found) == len(rows)
    prints = {r.doc_id: r.fingerprint for r in found}
    assert prints[900] == prints[901] == prints[903] == 0
    ids = np.array(sorted(prints))
    bits = np.array([prints[i] for i in ids.tolist()], np.int64).view(np.uint64)
    expected = brute(ids, np.bitwise_count(bits[:, None] ^ bits) <= 2)
    assert {r.doc_id: r.component_id for r in found} == expected
    assert simhash.near_duplicates(docs_of([])).count() == 0


def test_null_and_repeated_ids_lose_no_text(spark, docs_of, prose):
    a, b, c, d, e = (prose(300, i) for i in range(5))
    rows = [(None, a), (None, b), (7, c), (7, d), (3, c), (8, e), (8, e), (None, e), (9, None), (9, "")]
    docs = docs_of([(i, text, "en", "a") for i, text in rows])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted((r.text or "", r.doc_id) for r in kept.collect())
    assert found == sorted([(a, None), (b, None), (c, 3), (d, 7), (e, 8), ("", 9)])


@pytest.mark.parametrize("block_rows, kind", [(4, "float"), (16, "double"), (1024, "float")])
def test_embedding_links(spark, block_rows, kind):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(30, 12))
    vectors = np.repeat(centres, 8, axis=0) + draw.normal(size=(240, 12)) * 0.22
    vectors[5], vectors[6] = vectors[4], -vectors[4]
    rows = [(i, v.astype(np.float32).tolist(), i % 2 if i > 40 else 0) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 12, [None, *[1.0] * 11], [float("nan")] * 12, [float("inf")] * 12]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, [1.0], 5), (2002, [], 5)]
    df = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>, label int")
    got = embedding_dedup.linked_embeddings(df.selectExpr("*", "1 AS n", "2 AS key"), block_rows=block_rows).collect()
    exact = np.array([r[1] for r in rows[:240]], np.float32).astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:240]])
    close = (exact @ exact.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(close, False)
    groups = brute(np.arange(240), close)
    assert close.sum() > 100 and len(got) == len(rows)
    for r in got:
        alone = r.vec_id >= 1000
        assert r.n_links == (0 if alone else close[r.vec_id].sum())
        assert r.component_id == (r.vec_id if alone else groups[r.vec_id])
    assert embedding_dedup.linked_embeddings(df.limit(0)).count() == 0
