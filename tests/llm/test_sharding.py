"""Cuts against every way to cut a list, and shards of documents with large groups."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from shelfsync.llm.sharding import group_shards, shard_documents, smallest_capacity


def plain_capacity(sizes, shards):
    cuts = (c for n in range(shards) for c in combinations(range(1, len(sizes)), n))
    return min(max(sum(sizes[a:b]) for a, b in zip((0, *c), (*c, len(sizes)))) for c in cuts)


def test_smallest_capacity(spark):
    rng = random.Random(7)
    lists = [[rng.choice([1, 2, 5, rng.randint(1, 400)]) for _ in range(rng.randint(1, 9))] for _ in range(60)]
    table = spark.createDataFrame([(x,) for x in lists], "sizes array<bigint>")
    for shards in (1, 3, 4):
        got = [r[0] for r in table.select(smallest_capacity(F.col("sizes"), shards)).collect()]
        assert got == [plain_capacity(x, shards) for x in lists]


def test_groups_stay_within_capacity(spark):
    rng = random.Random(8)
    for n in (1, 3, 9):
        sizes = [rng.randint(1, 100) for _ in range(n)]
        rows = spark.createDataFrame(list(enumerate(sizes)), "group int, size bigint")
        loads = group_shards(rows, 4).join(rows, "group").groupBy("shard").agg(F.sum("size").alias("load")).collect()
        assert {r["shard"] for r in loads} <= set(range(4))
        # Large groups come first, so the order that was cut is known up to ties.
        assert max(r["load"] for r in loads) <= max(max(sizes), 2 * -(-sum(sizes) // 4))


def test_documents(spark):
    text = F.when(F.col("id") % 3 == 0, "copy").when(F.col("id") % 501 == 1, F.repeat(F.lit("long"), 100)).when(F.col("id") % 97 != 2, F.concat(F.lit("t"), "id"))
    docs = spark.range(9000).select(F.when(F.col("id") % 100 > 0, F.col("id")).alias("doc_id"), text.alias("text"), F.lit(1).alias("shard"))
    size, group = F.coalesce(F.octet_length("text"), F.lit(0)) + 1, F.xxhash64(F.coalesce("text", F.lit("")))
    rows = shard_documents(docs, 4, size, group).select("row.doc_id", "row.text", "shard", "slot").collect()
    assert len(rows) == 9000
    for shard in range(4):
        own = [r for r in rows if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
    homes = {}
    for r in rows:
        homes.setdefault(r["text"], set()).add(r["shard"])
    assert all(len(x) == 1 for x in homes.values())
    loads = [sum(len(r["text"] or "") + 1 for r in rows if r["shard"] == s) for s in range(4)]
    assert max(loads) < 1.2 * sum(loads) / 4
    assert shard_documents(docs.limit(0), 4, size, group).count() == 0
    assert shard_documents(docs.where("doc_id = 1"), 4, size, group).count() == 1
