"""Neighbour graphs against brute force, and what the search over them writes."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np

from webtally.llm import neighbours, vector_graph
from webtally.sources.workspace import work_root


def _true(matrix, k):
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    return np.argsort(-scores, axis=1)[:, :k]


def _recall(found, true):
    return np.mean([len(set(a) & set(b)) / len(b) for a, b in zip(found, true, strict=True)])


def test_graph_and_search_find_the_true_neighbours():
    matrix = np.random.default_rng(1).normal(size=(3000, 16)).astype(np.float32)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    lists, true = vector_graph.build_graph(matrix), _true(matrix, 10)
    assert _recall(lists, true) > 0.9
    found, scores = vector_graph.search_graph(matrix, lists, matrix[:300], 64)
    assert _recall(found[:, 1:11], true[:300]) > 0.95
    assert (found[:, 0] == np.arange(300)).all() and (np.diff(scores, axis=1) <= 0).all()
    assert all(len(set(row)) == 64 for row in found.tolist())


def test_graphs_of_very_few_vectors():
    for n in (1, 2, 5, 40):
        matrix = np.random.default_rng(n).normal(size=(n, 4)).astype(np.float32)
        found, _ = vector_graph.search_graph(matrix, vector_graph.build_graph(matrix), matrix, 192)
        assert [sorted(row) for row in found.tolist()] == [list(range(n))] * n


def test_search_over_shards_writes_little(spark):
    """The files written stay near the size of the vectors, however many of them a search looks at."""
    matrix = np.random.default_rng(2).normal(size=(4000, 32))
    rows = spark.createDataFrame(list(enumerate(matrix.tolist())), "vec_id long, embedding array<double>")
    root = Path(urlparse(work_root(spark)).path)

    def written():
        return sum(file.stat().st_size for file in root.glob("webtally/neighbours/**/*.parquet") if file.is_file())

    before = written()
    found = neighbours.nearest_neighbours(rows, rows.where("vec_id % 20 = 0").selectExpr("vec_id AS id"), k=10).collect()
    assert written() - before < 3 * matrix.nbytes
    near = {q: [r.vec_id for r in found if r.query_id == q] for q in range(0, 4000, 20)}
    assert _recall(near.values(), _true(matrix, 10)[::20]) >= 0.9
