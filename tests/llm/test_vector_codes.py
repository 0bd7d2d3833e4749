"""Vector codes against plain k-means that compares every part with every entry."""

from __future__ import annotations

import numpy as np
import pytest

from workforce.llm import vector_codes as vc

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, vector string"


def plain_kmeans(vectors, parts, entries, rounds, scale):
    whole = np.floor(np.array(vectors, np.float32).astype(float) * scale).astype(np.int64)
    codes, errors, books = [], 0, []
    for part in np.split(whole, parts, axis=1):
        book = part[:entries].copy()
        for last in [False] * rounds + [True]:
            distance = ((part[:, None] - book[None]) ** 2).sum(2)
            nearest = distance.argmin(1)
            if not last:
                for entry in np.unique(nearest):
                    own = part[nearest == entry]
                    book[entry] = own.sum(0) // len(own)
        codes.append(nearest)
        errors = errors + distance.min(1)
        books.append(book)
    return np.stack(codes, 1), errors, np.stack(books)


@pytest.mark.parametrize("kind", ["spread", "clustered", "repeated", "grid"])
def test_codes_equal_plain_kmeans(spark, kind):
    random = np.random.default_rng(5)
    n = 1500
    vectors = {"spread": random.normal(size=(n, 8)),
               "clustered": random.normal(size=(12, 8))[random.integers(0, 12, n)] + random.normal(size=(n, 8)) * 0.02,
               "repeated": random.normal(size=(9, 8))[random.integers(0, 9, n)],
               "grid": random.integers(-2, 3, (n, 8)) / 4}[kind]  # many equal distances
    rows = [(i, [float(x) for x in v], i % 3, "c", "v") for i, v in enumerate(vectors)]
    found, books = vc.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=4, entries=32, rounds=3)
    codes, errors, expected_books = plain_kmeans(vectors, 4, 32, 3, 1024)
    assert (books == expected_books).all()
    assert {r.vec_id: (bytes(r.code), r.error) for r in found.collect()} == {
        i: (codes[i].astype(np.uint8).tobytes(), int(errors[i])) for i in range(n)}


def test_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(1, [0.5, 1.0, 1.5, -0.1], None, None, "kept"), (2, None, 1, None, None), (3, [0.0, None, 0.0, 0.0], 1, None, None),
            (4, [0.0, inf, 0.0, 0.0], 1, None, None), (5, [0.0, nan, 0.0, 0.0], 1, None, None), (6, [], 1, None, None),
            (None, [0.5, 1.0, 1.5, 0.1], 2, None, None), (7, [0.0, -inf, 0.0, 0.0], 1, None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    found, books = vc.compress_vectors(table, rounds=1)
    assert found.columns == ["vec_id", "label", "vector", "code", "error"]
    assert {(r.vec_id, r.vector, bytes(r.code)) for r in found.collect()} == {(1, "kept", b"\0" * 4), (None, None, b"\0" * 4)}
    assert books.tolist() == [[[512]], [[1024]], [[1536]], [[-1]]]  # the mean of -103 and 102, rounded down
    for empty in (table.limit(0), table.filter("vec_id = 2")):
        found, books = vc.compress_vectors(empty)
        assert found.count() == 0 and books.shape[1] == 0
    with pytest.raises(ValueError):
        vc.compress_vectors(table.filter("vec_id = 1"), parts=3)


def test_balls_hold_all_their_parts():
    points = np.random.default_rng(1).integers(-50, 50, (700, 3))
    tree = vc.MetricTree(points)
    assert (tree.points == points[tree.order]).all() and sorted(tree.order) == list(range(700))
    todo = [tree.top]
    while todo:
        ball = todo.pop()
        own = tree.points[ball.start:ball.end]
        assert (ball.total == own.sum(0)).all()
        assert np.sqrt(((own - ball.centre) ** 2).sum(1)).max() <= ball.radius + 1e-9
        if ball.inner:
            assert (ball.inner[0].start, ball.inner[0].end, ball.inner[1].end) == (ball.start, ball.inner[1].start, ball.end)
            todo += ball.inner
