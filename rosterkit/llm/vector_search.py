"""Nearest neighbours by inner product with an inverted multi-index.

Both halves of a vector are quantised by a small codebook of their own; a cell
of the index is a pair of centroids. A query visits cells from the best sum of
its two half-products down, found with a heap, until they hold enough vectors,
and all vectors of these cells are then compared exactly. How many are enough is
measured on a sample, so vectors in clusters need few comparisons.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.session import materialize

#: Vectors that the codebooks are fitted on, at most about so many.
SAMPLE = 20_000
CENTROIDS = 64
#: The share of true neighbours that the visited cells hold in the sample.
RECALL = 0.95
#: Vectors of the sample that are searched for in it to measure this.
TRIALS = 400
#: Queries that one task compares with a shelf, at most about so many.
SHELF_QUERIES = 100_000
#: Cells next to each other share a shelf of about so many vectors; a larger cell has several.
SHELF_ROWS = 4096


def fit_codebook(points: np.ndarray, size: int, seed: int = 0, steps: int = 12) -> np.ndarray:
    """Centroids of a small sample by Lloyd's algorithm."""
    distinct = np.unique(points, axis=0)
    centroids = np.random.default_rng(seed).permutation(distinct)[:size]
    for _ in range(steps):
        nearest = assign(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centroids))[:, None]
        centroids = np.where(counts, sums / np.maximum(counts, 1), centroids)
    return centroids


def assign(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The nearest centroid of each point."""
    return np.argmin((centroids**2).sum(axis=1) - 2 * points @ centroids.T, axis=1)


def cells_in_order(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of centroids from the largest sum of scores down."""
    rows, columns = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    heap, seen = [(-(first[rows[0]] + second[columns[0]]), 0, 0)], {(0, 0)}
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(rows[i]), int(columns[j])
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(rows) and b < len(columns) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (-(first[rows[a]] + second[columns[b]]), a, b))


def share_to_visit(books: tuple[np.ndarray, np.ndarray], sample: np.ndarray, k: int, recall: float = RECALL) -> float:
    """The smallest share of all vectors whose comparison finds enough true neighbours.

    Some vectors of the sample are compared with all of it; for each neighbour, the
    cells up to its own hold the share that a visit must reach. In the whole table
    neighbours are nearer than in the sample, so this share is on the safe side."""
    half, points = books[0].shape[1], np.unique(sample.astype(np.float64), axis=0)
    first, second = assign(points[:, :half], books[0]), assign(points[:, half:], books[1])
    needed = []
    for own in range(0, len(points), -(-len(points) // TRIALS)):
        scores = points @ points[own]
        scores[own] = -np.inf
        best = np.argsort(-scores, kind="stable")[: min(k, len(points) - 1)]
        sums = (books[0] @ points[own, :half])[first] + (books[1] @ points[own, half:])[second]
        needed.append(1 - np.searchsorted(np.sort(sums), sums[best]) / len(points))
    needed = np.concatenate(needed)
    return float(np.quantile(needed, recall)) if len(needed) else 1.0


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def _assign_cells(books: tuple[np.ndarray, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                points, half = _matrix(batch.column(1)), books[0].shape[1]
                cell = assign(points[:, :half], books[0]) * len(books[1]) + assign(points[:, half:], books[1])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int64())], [*batch.schema.names, "cell"])

    return run


def shelve(held: dict[int, int], rows: int = SHELF_ROWS) -> dict[int, tuple[int, int]]:
    """The first shelf and the number of shelves of each cell."""
    shelves, shelf, used = {}, 0, 0
    for cell in sorted(held):
        if used and used + held[cell] > rows:
            shelf, used = shelf + 1, 0
        count = -(-held[cell] // rows)
        shelves[cell] = shelf, count
        shelf, used = (shelf + count, 0) if count > 1 else (shelf, used + held[cell])
    return shelves


def _visit(books: tuple[np.ndarray, np.ndarray], held: dict[int, int], visited: float):
    shelves, enough = shelve(held), visited * sum(held.values())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            points, half = _matrix(batch.column(1)), books[0].shape[1]
            owner, visits, least = [], [], []
            for row, (first, second) in enumerate(zip(points[:, :half] @ books[0].T, points[:, half:] @ books[1].T)):
                found, own, reached = 0, set(), np.inf
                for a, b in cells_in_order(first, second):
                    cell = a * len(books[1]) + b
                    if cell in held:
                        own.update(range(shelves[cell][0], sum(shelves[cell])))
                        found, reached = found + held[cell], first[a] + second[b]
                        if found >= enough:
                            break
                owner += [row] * len(own)
                visits += own
                least += [reached] * len(own)
            taken = (c.take(pa.array(owner, pa.int64())) for c in batch.columns)
            yield pa.RecordBatch.from_arrays([*taken, pa.array(visits, pa.int64()), pa.array(least, pa.float64())], ["query_id", "query", "shelf", "least"])

    return run


def _products(queries: np.ndarray, least: np.ndarray, points: np.ndarray, cells: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Inner products of each query with the points of the cells that it visits,
    those whose half-products sum up to ``least`` or more. ``cells`` is sorted."""
    half = books[0].shape[1]
    first, second = queries[:, :half] @ books[0].T, queries[:, half:] @ books[1].T
    slack = 1e-9 * (1 + np.abs(least))  # sums may be rounded differently here
    products = np.full((len(queries), len(points)), -np.inf)
    edges = np.flatnonzero(np.diff(cells, prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:]):
        here = np.flatnonzero(first[:, cells[a] // len(books[1])] + second[:, cells[a] % len(books[1])] >= least - slack)
        products[here, a:b] = queries[here] @ points[a:b].T
    return products


def nearest(rough: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best points of each query, ties to the smaller id.

    The products in ``rough`` pick candidates; their rounding depends on a row's
    place, so scores are summed again in one fixed order before they are compared."""
    rough[query_ids[:, None] == ids] = -np.inf
    least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    slack = 1e-12 * (1 + np.abs(queries).max(axis=1) * np.abs(points).max() * points.shape[1])
    row, column = np.nonzero((rough >= (least - slack)[:, None]) & (rough > -np.inf))
    exact = (points[column] * queries[row]).sum(axis=1)
    order = np.lexsort((ids[column], -exact, row))
    row, column, exact = row[order], column[order], exact[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return pd.DataFrame({"query_id": query_ids[row[best]], "vec_id": ids[column[best]], "score": exact[best]})


def _compare(k: int, books: tuple[np.ndarray, np.ndarray]):
    def run(queries: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or points.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        points = points.sort_values("cell")
        stacked, cells, ids = np.stack(points["vector"]).astype(np.float64), points["cell"].to_numpy(), points["vec_id"].to_numpy()
        parts = []
        for start in range(0, len(queries), 500):
            some = queries.iloc[start : start + 500]
            asked = np.stack(some["query"]).astype(np.float64)
            rough = _products(asked, some["least"].to_numpy(), stacked, cells, books)
            parts.append(nearest(rough, asked, some["query_id"].to_numpy(), stacked, ids, k))
        return pd.concat(parts)

    return run


def usable(vector) -> F.Column:
    """Neither NULL nor zero, and all components finite numbers."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good & F.exists(vector, lambda x: x != 0), F.lit(False))


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL, centroids: int = CENTROIDS) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both tables have ``vec_id`` (unique) and ``vector`` (numbers); a query's own
    id is never among its results. Vectors that are NULL, zero, hold a NULL or
    non-finite component, or are not as long as most, take no part. Returns
    ``query_id, rank, vec_id, score``, ties to the smaller id.

    Of equal vectors only the ``k + 1`` smallest ids can ever be a result, so
    only these are kept in the index, however often a vector is repeated.
    ``recall`` is the share of true neighbours to find, as measured on a sample.
    """
    good = vectors.select("vec_id", F.col("vector").cast("array<float>").alias("vector")).where(usable(F.col("vector")))
    sizes = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size, count = sizes["n"], sizes["count"]
    good = good.where(F.size("vector") == size)
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").cast("array<float>").alias("query"))
    asked = asked.where(usable(F.col("query")) & (F.size("query") == size))

    copies = Window.partitionBy("vector").orderBy("vec_id")
    indexed = good.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("vec_id", "vector")
    share = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(max(1, count // SAMPLE)))
    sample = np.array([row["vector"] for row in good.where(share == 0).select("vector").collect()])
    if not len(sample):
        sample = np.array([row["vector"] for row in good.limit(1).collect()])
    half = max(1, size // 2)
    books = fit_codebook(sample[:, :half], centroids), fit_codebook(sample[:, half:], centroids)

    celled = materialize(indexed.mapInArrow(_assign_cells(books), "vec_id long, vector array<float>, cell long"))
    held = {row["cell"]: row["count"] for row in celled.groupBy("cell").count().collect()}  # a row for each pair of centroids
    visited = share_to_visit(books, sample, k, recall)
    visits = materialize(asked.mapInArrow(_visit(books, held, visited), "query_id long, query array<float>, shelf long, least double"))
    # A shelf that many queries visit is compared in several tasks, each with some of them.
    slices = visits.groupBy("shelf").agg(F.ceil(F.count("*") / SHELF_QUERIES).alias("slices"))
    shelves = vectors.sparkSession.createDataFrame([(c, *x) for c, x in shelve(held).items()], "cell long, first long, shelves long")
    shelved = celled.join(shelves, "cell").select(
        "vec_id", "vector", "cell", (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("shelves"))).alias("shelf")
    )
    dealt = visits.join(slices, "shelf").withColumn("slice", F.pmod(F.xxhash64("query_id"), F.col("slices"))).drop("slices")
    copied = shelved.join(slices, "shelf").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).drop("slices")
    groups = dealt.groupBy("shelf", "slice").cogroup(copied.groupBy("shelf", "slice"))
    scored = groups.applyInPandas(_compare(k, books), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
