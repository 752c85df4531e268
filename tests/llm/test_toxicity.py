"""Toxicity scores on invented texts: accuracy on texts that were not learnt from, and odd rows."""

import random

from shelfsync.llm.toxicity import Settings, learn_weights, toxicity_scorer


def invented(n, seed):
    """Texts of random words; toxic ones hold words that stand for insults in this test."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        toxic = int(rng.random() < 0.2)
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randint(5, 200))]
        for _ in range(toxic * rng.randint(2, 6)):
            words.insert(rng.randrange(len(words)), rng.choice(["badone", "Badtwo,", "BADTHREE"]))
        out.append((i, " ".join(words), toxic))
    return out


def test_finds_toxic_texts_it_has_not_seen(spark):
    rows = invented(1500, 1)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score int").repartition(3)
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i < 1000] + [(5, None), (None, 1), (10**9, 1)], "doc_id bigint, toxic int")
    weights = learn_weights(docs, labels, Settings(shard_rows=400))
    got = {r["doc_id"]: r["score"] for r in docs.withColumn("score", toxicity_scorer(weights)("text")).collect()}
    new = [(got[i] >= 0.5, t == 1) for i, _, t in rows if i >= 1000]
    assert sum(a == b for a, b in new) / len(new) > 0.98
    assert weights.count() < 500


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "badone"), (3, "x" * 100_000), (3, "x" * 100_000)], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert [r["score"] for r in docs.withColumn("score", toxicity_scorer(learn_weights(docs, labels))("text")).collect()] == [0.0] * 5
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "doc_id bigint, toxic int")
    scores = docs.withColumn("score", toxicity_scorer(learn_weights(docs, labels))("text")).collect()
    assert len(scores) == 5
    assert all(0 <= r["score"] <= 1 for r in scores)
    assert docs.limit(0).select(toxicity_scorer(learn_weights(docs, labels))("text")).count() == 0
