"""Near-duplicate groups against all pairs of fingerprints, and components against union-find."""

import random

import pytest
from xxhash import xxh64_intdigest

from shelfsync.operators.components import connected_components
from shelfsync.llm.simhash import fingerprint, near_duplicate_groups


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_fingerprints_and_groups_match_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["É", "日本", "x" * 3000]
    texts = [None, "", "One", "one two", "ONE two", "\tone  two three"]
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.randint(1, 400))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 3)):
            near = list(base)
            near[rng.randrange(len(near))] = "changed"
            texts.append("\n".join(near))
    rows = [(i * 3, t) for i, t in enumerate(texts)] + [(900, texts[7]), (900, texts[7])]
    rng.shuffle(rows)
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert all(fingerprint(t, 3) % 2**64 == prints[i] for i, t in rows)
    pairs = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = groups(pairs, prints)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, fingerprint int").repartition(3)
    got = near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    assert {(r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in got} == {(i, prints[i], expected[i]) for i in prints}
    assert any(prints[a] != prints[b] for a, b in pairs)


def test_empty_table_and_odd_distance(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_duplicate_groups(docs).count() == 0
    with pytest.raises(ValueError, match="even"):
        near_duplicate_groups(docs, max_distance=3)


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    chain = list(range(-20, 30))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(100, 100 + i) for i in range(40)] + [(500, 500), (600, 601), (601, 600)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    expected = groups(links, {n for x in links for n in x})
    assert got == {n: r for n, r in expected.items() if n != r}
