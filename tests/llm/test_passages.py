"""Removal of repeated passages against a plain Python version on invented texts."""

import random

import pytest

from shelfsync.llm.passages import drop_repeated_passages, level_lengths


def brute_force(rows, size):
    first, out = {}, []
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    for i, words in texts:
        for s in range(len(words) - size + 1):
            key = tuple(words[s : s + size])
            first[key] = min(first.get(key, (i, s)), (i, s))
    for i, words in texts:
        gone = set()
        for s in range(len(words) - size + 1):
            if first[tuple(words[s : s + size])] < (i, s):
                gone.update(range(s, s + size))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((i, len(words), len(gone), kept.decode()))
    return sorted(out)


def invented_rows(seed, n=60):
    rng = random.Random(seed)
    words = ["a", "b", "é", "日本", "the", "x" * 600] + [f"w{k}" for k in range(30)]
    passages = [[rng.choice(words) for _ in range(rng.randint(3, 30))] for _ in range(6)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "a " * 50), (4, "a b " * 40), (5, "a"), (6, " x y")]
    for i in range(7, n):
        parts = []
        for _ in range(rng.randint(1, 6)):
            parts += rng.choice(passages) if rng.random() < 0.6 else [rng.choice(words) for _ in range(rng.randint(1, 25))]
        rows.append((i * 10, rng.choice([" ", "\n", "  "]).join(parts)))
    return rows + [(n * 10, rows[-1][1]), (n * 10, rows[-1][1])]


@pytest.mark.parametrize(("size", "levels", "seed"), [(8, 2, 1), (8, 3, 2), (5, 3, 3), (20, 2, 4)])
def test_matches_plain_version(spark, size, levels, seed):
    rows = invented_rows(seed)
    random.Random(seed).shuffle(rows)
    docs = spark.createDataFrame([(*r, "other") for r in rows], "doc_id bigint, text string, n_words string").repartition(3)
    got = drop_repeated_passages(docs, size, levels)
    assert got.columns == ["doc_id", "n_words", "n_removed", "kept_text"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, size)


def test_no_repeats_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "one two three four")], "doc_id bigint, text string")
    assert drop_repeated_passages(docs, 2).first()["kept_text"] == "one two three four"
    assert drop_repeated_passages(docs.limit(0), 2).count() == 0


def test_null_id_is_earliest(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (None, "a b c d")], "doc_id bigint, text string")
    got = {r["doc_id"]: r["n_removed"] for r in drop_repeated_passages(docs, 4).collect()}
    assert got == {1: 4, None: 0}


def test_texts_that_share_an_id_are_told_apart(spark):
    rows = [(0, "a b c d")] + [(i, t) for i in (None, 7) for t in (f"a b c d x{i}", f"p{i} q{i} r{i} s{i} t{i}", f"u{i} a b c d")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = sorted(r["kept_text"] for r in drop_repeated_passages(docs, 4).collect())
    # One text without an id is the earliest and keeps the passage; texts without it lose nothing.
    assert kept in (sorted(["", "a b c d xNone", "pNone qNone rNone sNone tNone", "uNone", "x7", "p7 q7 r7 s7 t7", "u7"]),
                    sorted(["", "xNone", "pNone qNone rNone sNone tNone", "uNone a b c d", "x7", "p7 q7 r7 s7 t7", "u7"]))


def test_levels_double_up_to_the_window():
    assert level_lengths(20, 3) == [5, 10, 20]
    assert level_lengths(5, 9) == [1, 2, 3, 5]
