"""Benchmark passages in documents against a plain search of every window."""

import random
import re

from shelfsync.llm.contamination import benchmark_overlap


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, size):
    out = []
    for i, text in docs:
        words, hit, names = words_of(text), set(), set()
        for name, item in items:
            item = words_of(item)
            for s in range(max(1, len(item) - size + 1) if item else 0):
                window = item[s : s + size]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names.add("" if name is None else str(name))
        out.append((i, len(words), len(hit), sorted(names)))
    return sorted(out, key=str)


def test_matches_plain_search(spark):
    rng = random.Random(3)
    vocabulary = ["the", "of", "and", "Éa", "日本", "x1"] + [f"w{i}" for i in range(25)]
    make = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(make(rng.choice([1, 2, 3, 4, 7, 12, 20])))) for i in range(25)]
    items += [(90, None), (91, ""), (92, "--"), (None, "only here once more"), (93, items[6][1]), (93, items[6][1]), (94, "the the the the the the the the the")]
    docs = [(0, None), (1, ""), (2, "!?"), (3, "the " * 40)]
    for i in range(4, 60):
        parts = make(rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(parts))
            parts[at:at] = (rng.choice(items)[1] or "").upper().split()
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(parts)))
    docs += docs[-1:]
    table = spark.createDataFrame([(*d, 5) for d in docs], "doc_id bigint, text string, n_words int").repartition(3)
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    for size in (5, 13):
        got = [(r[0], r[1], r[2], r[3]) for r in benchmark_overlap(table, bench, size).collect()]
        assert sorted(got, key=str) == plain(docs, items, size)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id bigint, text string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert tuple(benchmark_overlap(docs, items).first()) == (1, 3, 0, [])
    assert benchmark_overlap(docs.limit(0), docs.toDF("item_id", "text")).count() == 0
