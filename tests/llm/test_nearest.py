"""Top-k search against all inner products."""

import numpy as np
from pyspark.sql import functions as F

from shelfsync.llm.nearest import top_k


def plain(vectors, asks, k):
    out = []
    for own, (q, a) in enumerate(vectors):
        if asks(q):
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for other, (i, b) in enumerate(vectors) if other != own and len(a) == len(b))
            out += [(q, n, i, -s) for n, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def test_matches_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(-900, 900, (6, 70))
    vectors = [(i, (centres[i % 6] + rng.integers(-200, 200, 70)).tolist()) for i in range(700)]
    vectors += [(1000 + i, vectors[3][1]) for i in range(40)]  # ties
    vectors += [(2000, [5, 6]), (2001, [7, 8]), (2002, [0] * 70)]
    vectors += [*vectors[:5], (7, vectors[4][1]), (100, vectors[9][1])]  # equal rows, and other vectors with the same id
    odd = [(3000, None), (3001, [None] * 70), (None, vectors[0][1]), (3002, [])]
    table = spark.createDataFrame([(i, v, 1) for i, v in vectors + odd], "id bigint, vector array<bigint>, rank int")
    want = plain(vectors, lambda i: i % 100 == 0 or i == 1003, 10)
    asks = (F.col("id") % 100 == 0) | (F.col("id") == 1003)
    assert sorted(map(tuple, top_k(table, asks, 10).collect())) == want
    assert top_k(table.limit(0), asks).count() == 0
    assert top_k(table, F.lit(False)).count() == 0
