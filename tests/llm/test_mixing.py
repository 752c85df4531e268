"""Shares of sources against targets set by hand, and copies against their bounds."""

import pytest
from pyspark.sql import functions as F

from shelfsync.llm.mixing import mix_sources, repeat_rows, source_targets


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = {}, sum(sizes.values()), set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in open_}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= over
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1000, "b": 1, "c": 20, None: 300}, {"a": 5}, {"Z": 10, "a": 900, "é": 40, "b": 0, "c": 70, None: 2},
])
def test_targets(spark, sizes):
    table = spark.createDataFrame([(k, v) for k, v in sizes.items()], "source string, size bigint")
    got = {r["source"]: r["target"] for r in source_targets(table).collect()}
    assert got == pytest.approx(plain_targets(sizes))


def test_copies(spark):
    # A source with two thirds of all rows, many of them alike, very long rows, and ones without source, size or id.
    docs = spark.range(6000).select(
        F.when(F.col("id") % 50 != 0, F.col("id")).alias("doc_id"),
        F.when(F.col("id") % 3 < 2, "hot").when(F.col("id") % 7 < 4, "b").when(F.col("id") % 7 < 6, "c").alias("source"),
        F.when(F.col("id") % 2 == 0, 40).when(F.col("id") % 1000 == 1, 3000).otherwise(F.col("id") % 90).alias("target"))
    mixed = mix_sources(docs, F.col("target"))
    rows = mixed.select("row.*", "size", "source_size", F.col("target").alias("goal"), "copies").collect()
    assert len(rows) == 6000
    assert all(0 <= r["copies"] <= 3 for r in rows)
    for source in ("hot", "b", "c", None):
        own = [r for r in rows if r["source"] == source]
        taken = sum(r["copies"] * r["size"] for r in own)
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert taken == pytest.approx(own[0]["goal"], abs=4 * max(r["size"] for r in own))
    again = mix_sources(docs.repartition(7), F.col("target"))
    counts = lambda m: sorted(map(tuple, m.where("row.doc_id is not null").select("row.doc_id", "copies").collect()))
    assert counts(again) == counts(mixed)
    assert repeat_rows(mixed).columns == docs.columns
    assert repeat_rows(mixed).count() == sum(r["copies"] for r in rows)


def test_no_words_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", 0), (2, None, 0)], "doc_id bigint, source string, n int")
    assert [r["copies"] for r in mix_sources(docs, F.col("n")).collect()] == [0, 0]
    assert mix_sources(docs.limit(0), F.col("n")).count() == 0
