"""Exact top-k search by inner product, with branch and bound over columns.

Vectors lie in columns: a block of candidates holds one row per dimension.  For each query the inner
products are summed up a few dimensions at a time.  What the remaining dimensions can still add is
bounded by the lengths of the remaining parts, and candidates that can't reach the k-th best any more
are dropped before the next dimensions are read.

Candidates and queries are dealt out to blocks of bounded size, and each pair of blocks is one task.  The
first block of candidates gives each query a score that its k best must reach, which lets all other
blocks drop most candidates after a few dimensions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.session import work_root

#: Rows of one block of candidates and one block of queries.
CANDIDATES, QUERIES = 16_384, 4_096
#: Dimensions that are summed up between two looks at the bounds.
STEP = 16


def _columns(vectors: pa.ChunkedArray, size: int) -> np.ndarray:
    return np.ascontiguousarray(vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size).T)


def _rest(columns: np.ndarray) -> np.ndarray:
    """For each step and vector, the length of the part from that step on."""
    squares = np.add.reduceat(columns**2, np.arange(0, len(columns), STEP), axis=0)
    return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1]) * (1 + 1e-9)


def best_of_block(ids: np.ndarray, others: np.ndarray, columns: np.ndarray, rest: np.ndarray, query: np.ndarray, query_rest: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Places and inner products of the query's k best among ``others`` that reach ``least``, ties to the smaller id."""
    left = others
    score = np.zeros(len(left))
    for step, at in enumerate(range(0, len(columns), STEP)):
        part = columns[at : at + STEP]
        score += query[at : at + STEP] @ (part if len(left) == part.shape[1] else part[:, left])
        slack = rest[step + 1, left] * query_rest[step + 1] if at + STEP < len(columns) else 0
        reach = least
        if len(left) > k:
            reach = max(reach, np.partition(score - slack, len(left) - k)[len(left) - k])
        stay = score + slack >= reach
        left, score = left[stay], score[stay]
    order = np.lexsort((left, ids[left], -score))[:k]
    return left[order], score[order]


_FOUND = "query bigint, query_id bigint, row bigint, id bigint, score bigint"


def _search(k: int):
    def run(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(candidates) and len(queries):
            size = candidates["size"][0].as_py()
            candidates = candidates.sort_by("row")
            ids, places, columns = candidates["id"].to_numpy(), candidates["row"].to_numpy(), _columns(candidates["vector"], size)
            rows, least = _columns(queries["vector"], size), queries["least"].to_numpy()
            rest, query_rest = _rest(columns), _rest(rows)
            for i, (own, own_id) in enumerate(zip(queries["row"].to_numpy(), queries["id"].to_numpy())):
                near, score = best_of_block(ids, np.flatnonzero(places != own), columns, rest, rows[:, i], query_rest[:, i], k, least[i])
                found.append((np.full(len(near), own), np.full(len(near), own_id), places[near], ids[near], score.astype(np.int64)))
        if not found:
            found = [(np.zeros(0, np.int64),) * 5]
        return pa.table([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names=["query", "query_id", "row", "id", "score"])

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``is_query`` picks, itself left out.

    ``vectors`` has ``id`` (bigint) and ``vector`` (an array of whole numbers, as bigint).  Rows with
    a null id, vector or component take no part, and only vectors of the same length are compared.
    Rows that share an id, or are equal, are rows of their own, as queries and as candidates.  Returns
    ``query_id``, ``rank`` from 1, ``id`` and ``score``; ties go to the smaller id.  A query with fewer
    candidates gets all of them.  Exact while inner products stay below 2**53.
    """
    spark = vectors.sparkSession
    work_root(spark)
    whole = vectors.where("id is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
    rows = whole.select("id", "vector", F.size("vector").alias("size"), F.coalesce(is_query, F.lit(False)).alias("asks"), F.monotonically_increasing_id().alias("row")).checkpoint()
    counts = rows.agg(F.count("*"), F.count_if("asks")).first()
    # More blocks than their size asks for if there would be less than one for each partition.
    n_left = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-counts[0] // CANDIDATES))
    n_right = max(1, -(-counts[1] // QUERIES))
    block = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda first, n: F.explode(F.sequence(F.lit(first), F.lit(n - 1)))
    left = rows.select("row", "id", "vector", "size", block(n_left).alias("a"), every(0, n_right).alias("b"))
    right = rows.where("asks").select("row", "id", "vector", "size", block(n_right).alias("b"))

    def search(candidates: DataFrame, queries: DataFrame) -> DataFrame:
        queries = queries.toDF(*queries.columns)  # columns of their own, as both sides come from the same rows
        return candidates.groupBy("a", "b", "size").cogroup(queries.groupBy("a", "b", "size")).applyInArrow(_search(k), _FOUND)

    found = search(left.where("a = 0"), right.withColumns({"a": F.lit(0), "least": F.lit(float("-inf"))})).checkpoint()
    if n_left > 1:
        least = found.groupBy(F.col("query").alias("row")).agg(F.when(F.count("*") == k, F.min("score").cast("double")).alias("least"))
        known = right.join(least, "row", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
        found = found.unionByName(search(left.where("a > 0"), known.withColumn("a", every(1, n_left))))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id", "row"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
