"""Vector operators against brute force, with odd rows."""

import numpy as np
from pyspark.sql import functions as F

from weekcast.llm import vector_dedup, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 16)).astype(np.float32)
    x[100:160] = x[:60] + rng.normal(size=(60, 16)).astype(np.float32) * 0.15
    x[160:170] = x[5]
    rows = [(i, [float(v) for v in row], i % 2) for i, row in enumerate(x)]
    odd = [(300, None, 0), (301, [], 0), (302, [0.0] * 16, 0), (303, [float("nan")] * 16, 1), (304, [None] * 16, 1), (305, rows[5][1], None)]
    return rows, rows + odd


def test_top_k_equals_brute_force(spark):
    good, rows = vectors()
    good = good + [r for r in rows if r[0] in (302, 305)]
    x, ids = np.floor(64 * np.array([r[1] for r in good])).astype(int), np.array([r[0] for r in good])
    got = {}
    for r in vector_search.top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=20).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(got) == {i for i in ids.tolist() if i % 20 == 0}
    for q, found in got.items():
        score = x @ x[ids.tolist().index(q)]
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:20]
        assert sorted(found) == [(k + 1, ids[i], score[i]) for k, i in enumerate(order)]


def test_near_vectors_equal_brute_force(spark):
    good, rows = vectors()
    x = np.array([r[1] for r in good])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    link = (x @ x.T >= 0.93) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2) & ~np.eye(300, dtype=bool)
    root = np.arange(300)
    for _ in range(300):
        root = np.minimum(root, np.where(link, root, 999).min(axis=1))
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vector_dedup.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: got[i] for i in range(300)} == {i: (link[i].sum(), root[i], root[i] == i) for i in range(300)}
    assert all(got[i] == (0, i, True) for i in range(300, 306))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vector_dedup.near_vectors(none).count() == vector_search.top_k(none, F.col("vec_id") % 20 == 0).count() == 0


def test_top_k_of_flat_repeated_and_short_vectors(spark):
    rng = np.random.default_rng(5)
    flat = rng.normal(size=(300, 2)) @ rng.normal(size=(2, 6))
    flat[100:200] = flat[7]
    rows = [(i, x.tolist(), 1) for i, x in enumerate(flat)] + [(1000 + i, [0.0, 0.5 * i], None) for i in range(0, 40)]
    found = {}
    for r in vector_search.top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=5).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = {i: np.floor(64 * np.array(x)).astype(int) for i, x, _ in rows}
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ x), i) for i, x in whole.items() if i != q and len(x) == len(whole[q]))[:5]
        assert sorted(found[q]) == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]


def test_few_candidates_are_scored():
    rng = np.random.default_rng(6)
    x = np.floor(64 * rng.normal(size=(2000, 16))).astype(np.int64)
    pivots = x[:14].astype(float)
    far, ids = np.linalg.norm(x[:, None] - pivots, axis=2), np.arange(len(x))
    found = vector_search.best_of_block(x[:50], far[:50], ids[:50], x, far, ids, pivots, 20)
    assert np.mean([scored for _, _, scored in found]) < len(x) / 4
