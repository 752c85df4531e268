"""The corpus pipeline on a small invented corpus: each stage's decisions, odd rows, an empty table."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

ITEM = " ".join(f"question{i}" for i in range(15))


def prose(seed, n=60):
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i * seed) % 9973}" for i in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with clean prose, "badone" for insults, copies, a benchmark passage and odd rows."""
    rows = [(i, prose(i) + (" badone badone" if i % 4 == 0 else ""), "ab"[i % 2]) for i in range(1, 401)]
    rows += [(1001, prose(1), "a"), (1002, prose(1), "a"), (1003, f"{prose(999, 20)} {ITEM}", "b")]
    rows += [(1004, None, "a"), (1005, "", None), (None, prose(777), None), (None, prose(777), None), (1006, prose(5000, 30_000), "b"), (1003, f"{prose(999, 20)} {ITEM}", "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    # Names that the stages use for columns of their own.
    docs = docs.withColumns({name: F.lit(1) for name in ("shard", "slot", "size", "row", "copies", "score", "fingerprint", "n_hit", "id", "_row", "place", "doc")})
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1, 301)], "doc_id bigint, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", ITEM), ("q2", None), (None, "")], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: Counter(r["doc_id"] for r in df.select("doc_id").collect())
    clean = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert clean.columns == docs.columns
    assert ids(docs) - ids(clean) == Counter(range(4, 401, 4))
    single = corpus_pipeline.drop_near_duplicates(spark, clean, folder)
    assert single.columns == docs.columns
    # Texts without words are copies of each other; so are equal texts without an id.
    assert ids(clean) - ids(single) == Counter([1001, 1002, 1003, 1005, None])
    fresh = corpus_pipeline.drop_contaminated(spark, single, folder)
    assert fresh.columns == docs.columns
    assert ids(single) - ids(fresh) == Counter([1003])


def test_rows_are_dropped_one_by_one_where_ids_are_missing_or_shared(spark, folder):
    leak = f"{prose(999, 20)} {ITEM}"
    rows = [(None, prose(1)), (None, prose(1)), (7, prose(1)), (7, prose(2)), (None, leak), (7, leak), (None, prose(3))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = lambda df: Counter(map(tuple, df.collect()))
    assert kept(corpus_pipeline.drop_near_duplicates(spark, docs, folder)) == Counter([(7, prose(1)), (7, prose(2)), (7, leak), (None, prose(3))])
    assert kept(corpus_pipeline.drop_contaminated(spark, docs, folder)) == Counter(r for r in rows if r[1] != leak)


def test_whole_run(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    assert sorted(out.columns) == sorted(spark.read.parquet(f"{folder}/documents.parquet").columns)
    rows = out.select("doc_id", "shard", "slot").collect()
    assert not {r["doc_id"] for r in rows} & {4, 1001, 1003}
    for shard in {r["shard"] for r in rows}:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert [stage(spark, docs, folder).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5
