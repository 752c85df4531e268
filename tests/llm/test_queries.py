"""What the production queries return, against plain Python on small tables. All texts and credentials are made up."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from xxhash import xxh64_intdigest

from shelfsync.llm import queries

SPACE = r"[^\x20\x09-\x0D]+"


def invented_documents():
    rng = random.Random(11)
    words = ["The", "Ünit", "日本", "a-b", "x1"] + [f"w{i}" for i in range(400)]
    passages = [" ".join(rng.choices(words, k=rng.randint(15, 60))) for _ in range(8)]
    texts = [None, "", " \n", "one", "One two", "password = 'abc123def456' AKIA" + "Q7" * 9, "0f" * 10 + "Z"]
    for _ in range(120):
        texts.append(" ".join(rng.choice(passages) if rng.random() < 0.3 else " ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(rng.randint(1, 6))))
    texts += [texts[20], texts[20], texts[30] + " end", texts[40].upper()]
    return [(i * 3, t, "en", rng.choice(["web", "web", "books", "é", None]), len(t or "")) for i, t in enumerate(texts)]


DOCS = invented_documents()
ITEMS = [(1, DOCS[30][1][:200]), (2, "ONE"), (10, "one two"), (3, None), (4, "..."), (5, "w1 W2"), (6, DOCS[50][1])]


def invented_vectors():
    rng = random.Random(12)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(16)], 0) for i in range(250)]
    rows[7], rows[100], rows[9] = (7, None, 0), (100, [float("nan")] * 16, 0), (9, [None] + [0.5] * 15, 0)
    return rows + [(8, rows[200][1], 0), (300, rows[200][1], 0)]


VECTORS = invented_vectors()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "documents": (DOCS, "doc_id bigint, text string, lang string, source string, n_chars bigint"),
        "benchmark": (ITEMS, "item_id bigint, text string"),
        "embeddings": (VECTORS, "vec_id bigint, embedding array<float>, label int"),
        "labels": ([(d[0], 1, int("w7 " in (d[1] or ""))) for d in DOCS], "doc_id bigint, quality int, toxic int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


def check(found, schema, want):
    assert [(f.name, f.dataType.simpleString()) for f in found.schema] == [tuple(x.split(":")) for x in schema.split()]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_repeated_passages(spark, folder):
    texts = {d[0]: re.findall(SPACE, d[1] or "") for d in DOCS}
    seen, want = set(), []
    for doc, words in sorted(texts.items()):
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        want.append((doc, len(words), len(gone), digest(" ".join(w for i, w in enumerate(words) if i not in gone))))
    assert sum(w[2] for w in want)
    check(queries.repeated_passages(spark, folder), "doc_id:bigint n_words:bigint n_removed:bigint kept_sha256:string", want)


def test_benchmark_contamination(spark, folder):
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for item, text in ITEMS:
        words = split(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i : i + 13])].add(item)
    want = []
    for doc, text, *_ in DOCS:
        words, hit, items = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        want.append((doc, len(words), len(hit), len(items), digest(",".join(sorted(map(str, items)))), bool(hit) and 20 * len(hit) >= len(words)))
    assert {w[-1] for w in want} == {True, False}
    check(queries.benchmark_contamination(spark, folder), "doc_id:bigint n_words:bigint n_hit:bigint n_items:bigint items_sha256:string contaminated:boolean", want)


def test_source_mix(spark, folder):
    found = queries.source_mix(spark, folder).collect()
    size = {d[0]: len(re.findall(SPACE, d[1] or "")) for d in DOCS}
    assert {r["doc_id"]: r["size"] for r in found} == size and len(found) == len(size)
    total, taken, target = Counter(), Counter(), {}
    for r in found:
        source = next(d[3] for d in DOCS if d[0] == r["doc_id"])
        total[source] += r["size"]
        taken[source] += r["taken"]
        target[source] = r["target"], r["source_size"]
        assert r["taken"] <= 3 * r["size"]
    weights = {"books": 1, "web": 2, "é": 3, None: 1}
    want, free, rest = {}, dict(weights), float(sum(total.values()))
    while over := [s for s in free if rest * free[s] / sum(free.values()) > 3 * total[s]]:
        for s in over:
            want[s] = 3.0 * total[s]
            free.pop(s)
        rest = sum(total.values()) - sum(want.values())
    want |= {s: rest * w / sum(free.values()) for s, w in free.items()}
    for s in weights:
        assert target[s] == (pytest.approx(want[s]), total[s])
        assert abs(taken[s] - want[s]) <= 2 * max(size.values())
    assert sorted(map(tuple, found)) == sorted(map(tuple, queries.source_mix(spark, folder).collect()))


def test_nearest_vectors(spark, folder):
    import numpy as np

    rows = [(i, np.floor(np.array(v, dtype=np.float32).astype(float) * 1024)) for i, v, _ in VECTORS if v and None not in v and v[0] == v[0]]
    want = []
    for at, (query, vector) in enumerate(rows):
        if query % 100 == 0:
            scores = sorted((-int(vector @ other), i) for n, (i, other) in enumerate(rows) if n != at)
            want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:10], 1)]
    check(queries.nearest_vectors(spark, folder), "query_id:bigint rank:int vec_id:bigint score:bigint", want)


def test_near_duplicates(spark, folder):
    def fingerprint(text):
        words = re.findall(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {d[0]: fingerprint(d[1]) for d in DOCS}
    group = {d: d for d in prints}
    for _ in prints:  # names spread over links until nothing changes
        new = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2) for a in prints}
        if new == group:
            break
        group = new
    assert len(set(group.values())) < len(group)
    check(queries.near_duplicates(spark, folder), "doc_id:bigint fingerprint:string component_id:bigint", [(d, f"{prints[d]:016x}", group[d]) for d in prints])


def test_secrets(spark, folder):
    found = queries.secrets(spark, folder)
    assert found.columns == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    rows = {r["doc_id"]: r for r in found.collect()}
    assert len(rows) == len(DOCS)
    known = {15: ["assign:0:24", "access:26:48"], 18: ["hex:0:20"]}
    for doc, row in rows.items():
        base = known.get(doc, [])
        assert row["base_sha256"] == digest(",".join(base))
        assert [row[f"n_{k}"] for k in ("assign", "access", "hex")] == [sum(b.startswith(k) for b in base) for k in ("assign", "access", "hex")]
        assert set(base) <= set(row["spans"].split(","))


def test_shards(spark, folder):
    rows = queries.shards(spark, folder).collect()
    text = {d[0]: (d[1] or "").encode() for d in DOCS}
    assert {r["doc_id"]: (r["size"], r["text_crc32"], r["law"]) for r in rows} == {d: (len(t) + 1, zlib.crc32(t), "bytes") for d, t in text.items()}
    slots, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        homes[text[r["doc_id"]]].add(r["shard"])
        assert 0 <= r["shard"] < 16 and r["grown_shard"] is None
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_token_counts(spark, folder, tmp_path):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = [(d[0], len((d[1] or "").encode()), n := len(model.encode(d[1] or "")), n > 4096) for d in DOCS]
    spark.conf.set("spark.shelfsync.tokenCache", str(tmp_path / "counts"))
    try:
        for _ in range(2):  # the second time from stored counts
            check(queries.token_counts(spark, folder), "doc_id:bigint n_bytes:bigint n_tokens:bigint over_limit:boolean", want)
            assert spark.read.parquet(str(tmp_path / "counts")).count() == len({d[1] or "" for d in DOCS})
    finally:
        spark.conf.unset("spark.shelfsync.tokenCache")


def test_toxicity(spark, folder):
    rows = queries.toxicity(spark, folder)
    assert [f.dataType.simpleString() for f in rows.schema] == ["bigint", "boolean", "double", "int"]
    for r in rows.collect():
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5)
