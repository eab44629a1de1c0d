import random

import pytest

from skyledger.llm.top_products import top_products

SCHEMA = "vec_id long, vector array<double>, rank string, score string"


def brute_force(rows, queries, k):
    usable = {i: v for i, v, *_ in rows if v is not None and all(x is not None and abs(x) < 1e300 for x in v)}
    out = []
    for q in queries:
        if q in usable:
            ranked = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
            out += [(q, n, i, -int(s)) for n, (s, i) in enumerate(ranked[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [1, 40])
def test_equals_brute_force(spark, monkeypatch, spread):
    """Lengths alike or far apart, many equal vectors, and small buckets."""
    monkeypatch.setattr("skyledger.llm.top_products.BUCKET", 16)
    rng = random.Random(spread)
    rows = [(i, [float(rng.randint(-9, 9) * rng.randint(1, spread)) for _ in range(4)], "", "") for i in range(300)]
    rows += [(1000 + i, rows[3][1], "", "") for i in range(60)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = top_products(vectors, vectors.where("vec_id % 10 = 0"), 5).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, [i for i, *_ in rows if i % 10 == 0], 5)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0], "", ""), (1, None, "", ""), (2, [float("nan"), 1.0], "", ""), (3, [None, 1.0], "", ""),
            (4, [0.0, 0.0], "", ""), (5, [float("inf"), 0.0], "", ""), (6, [-1.0, 0.0], "", "")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = top_products(vectors, vectors, 5).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 4, 0), (0, 2, 6, -1), (4, 1, 0, 0), (4, 2, 6, 0), (6, 1, 4, 0), (6, 2, 0, -1)]
    nothing = vectors.where("false")
    assert top_products(nothing, nothing, 5).collect() == []


def test_repeated_queries_are_answered_once(spark, monkeypatch):
    """Queries are also scored in several groups."""
    monkeypatch.setattr("skyledger.llm.top_products.QUERIES_SCORED", 3)
    rows = [(i, [float(i % 7), float(i % 5)], "", "") for i in range(40)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    queries = vectors.union(vectors.where("vec_id < 5")).where("vec_id % 2 = 0")
    assert sorted(map(tuple, top_products(vectors, queries, 5).collect())) == brute_force(rows, range(0, 40, 2), 5)
