"""Nearest vectors against all true distances: recall on the given vectors, whole results on small odd ones."""

import numpy as np

from pedalcast.llm import permutation_index, queries


def exact(rows, asked, k=10):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    for q, v in asked:
        d = np.sqrt(((vectors - np.array(v, float)) ** 2).sum(1))
        yield from ((q, r + 1, ids[i], d[i]) for r, i in enumerate([i for i in np.lexsort((ids, d)) if ids[i] != q][:k]))


def test_recall(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/../sf0.1/embeddings.parquet").collect()]
    want = {(q, i) for q, _, i, _ in exact(rows, [r for r in rows if r[0] % 100 == 0])}
    got = queries.nearest_vectors(spark, f"{sf001}/../sf0.1").collect()
    assert len(got) == len(want) and len(want & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(want)


def test_odd_vectors_and_ties(spark):
    good = [(i, [float(i % 3), 1.0]) for i in range(30)]
    odd = [(100, None), (101, [0.0, 0.0]), (102, [None, 1.0]), (103, [float("nan"), 1.0]), (104, [float("inf"), 1.0]),
           (None, [1.0, 1.0]), (3, [0.0, 1.0])]
    df = spark.createDataFrame(good + odd, "vec_id long, embedding array<float>").selectExpr("*", "'x' AS id", "1 AS block")
    got = permutation_index.nearest(df, df.where("vec_id % 10 = 0 OR vec_id > 99"), k=12)
    want = sorted(exact(good, [r for r in good if r[0] % 10 == 0], 12))
    assert sorted(map(tuple, got.collect())) == want
    assert permutation_index.nearest(df.limit(0), df.limit(0)).count() == 0
    assert permutation_index.nearest(df.where("vec_id < 3"), df.where("vec_id = 1")).count() == 2


def test_vectors_of_several_lengths(spark):
    """Rows made up for the test: each length has neighbours of its own, whichever row comes first."""
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=3 if i % 4 else 2).tolist()) for i in range(400)] + [(1000, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, permutation_index.nearest(df, df.where("vec_id % 50 = 0 OR vec_id % 50 = 7")).collect()))
    want = []
    for width in (2, 3):
        same = [r for r in rows if len(r[1]) == width]
        want += exact(same, [r for r in same if r[0] % 50 in (0, 7)])
    assert got == sorted(want)
