"""Vectors in clusters are found with few comparisons."""

import numpy as np

from rosterkit.llm import vector_search as V


def test_clustered_vectors_need_few_comparisons(spark, monkeypatch):
    monkeypatch.setattr(V, "SHELF_QUERIES", 20)  # so that shelves are compared in several tasks
    dice = np.random.default_rng(4)
    points = (dice.normal(size=(40, 16))[dice.integers(40, size=4000)] + 0.15 * dice.normal(size=(4000, 16))).astype(np.float32)
    books = V.fit_codebook(points[:, :8], V.CENTROIDS), V.fit_codebook(points[:, 8:], V.CENTROIDS)
    assert V.share_to_visit(books, points, 10) < 0.2

    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, vector array<float>")
    found = {(r.query_id, r.vec_id) for r in V.search(vectors, vectors.where("vec_id % 40 = 0"), k=10).collect()}
    exact = points.astype(float) @ points.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    best = {(i, int(j)) for i in range(0, 4000, 40) for j in np.argsort(-exact[i])[:10]}
    assert len(found) == len(best) and len(found & best) >= 0.9 * len(best)


def test_only_visited_cells_are_compared():
    dice = np.random.default_rng(5)
    points, queries = dice.normal(size=(300, 6)), dice.normal(size=(20, 6))
    books = V.fit_codebook(points[:, :3], 5), V.fit_codebook(points[:, 3:], 5)
    cells = np.sort(V.assign(points[:, :3], books[0]) * 5 + V.assign(points[:, 3:], books[1]))
    sums = (queries[:, :3] @ books[0].T)[:, cells // 5] + (queries[:, 3:] @ books[1].T)[:, cells % 5]
    least = np.median(sums, axis=1)
    products = V._products(queries, least, points, cells, books)
    assert ((products > -np.inf) == (sums >= least[:, None] - 1e-9)).all()
    assert np.allclose(products[products > -np.inf], (queries @ points.T)[products > -np.inf])
