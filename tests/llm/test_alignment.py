"""Token alignment against a plain version that walks over the bytes of each text."""

from __future__ import annotations

import hashlib
import os
import sys
from collections import Counter
from pathlib import Path

import pytest

from shelfsync.llm.alignment import Aligner, align_tokens, byte_level, pieces

TEXTS = [
    "The unbelievable   story of naïve  cafés.", "The unbelievable   story of naïve  cafés.", "story story story", " leads with a space",
    "\n\ttabs\tand\nlines \n", "数字 123456 and 😀😀 emoji", "<|endoftext|> and <s> are plain", "a▁b has the mark of a space", "x", " ", "", None,
    "it's they'll we'd", "word " * 30_000,
]


@pytest.fixture(scope="module")
def files():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return str(folder / "byte_bpe_50k.json"), str(folder / "piece_bpe_32k.model")


def expected(rows, files):
    (encode_a, bytes_a), (encode_b, bytes_b) = byte_level(Path(files[0]).read_bytes()), pieces(Path(files[1]).read_bytes())
    found, count = [], Counter()
    for i, text in rows:
        a, b = (encode_a([" " + text])[0].tolist(), encode_b([text])[0]) if text else ([], [])
        if not text or any(b"".join(t[i] for i in ids) != b" " + text.encode() for t, ids in ((bytes_a, a), (bytes_b, b))):
            found.append((i, 0, 0, [], ""))
            continue
        owner = [[k for k, i in enumerate(ids) for _ in t[i]] for t, ids in ((bytes_a, a), (bytes_b, b))]
        ends = [at for at in range(len(owner[0])) if all(at + 1 == len(o) or o[at] != o[at + 1] for o in owner)]
        groups, x, y = [], 0, 0
        for at in ends:
            groups.append((a[x : owner[0][at] + 1], b[y : owner[1][at] + 1]))
            x, y = owner[0][at] + 1, owner[1][at] + 1
        links = [(p[-1], q[-1]) for p, q in groups]
        count.update(links)
        shown = ";".join(f"{','.join(map(str, p))}|{','.join(map(str, q))}" for p, q in groups)
        found.append((i, len(a), len(b), links, hashlib.sha256(shown.encode()).hexdigest()))
    most = {}
    for (_, right), n in count.items():
        most[right] = max(n, most.get(right, 0))
    return Counter((i, a, b, len(l), len(l), sum(count[x] == most[x[1]] for x in l), sum(count[x] for x in l), d) for i, a, b, l, d in found)


def test_alignment_equals_plain_version(spark, files):
    rows = [(i // 2 if i else None, t) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id bigint, text string, links string")
    got = Counter(map(tuple, align_tokens(docs, *files).collect()))
    assert got == expected(rows, files)
    assert align_tokens(docs.limit(0), *files).count() == 0


def test_fast_encoder_equals_the_tokenizer_file(files):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(files[0])
    plain.encode_special_tokens = True
    texts = [t for t in TEXTS if t] + [chr(c) + "x " + chr(c + 7) * 3 for c in range(1, 0xD000, 97)]
    assert [ids.tolist() for ids in byte_level(Path(files[0]).read_bytes())[0](texts)] == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]


def test_new_words_cost_no_python_calls(files):
    """Aligning many different words takes as many calls as aligning a few, so rare words aren't dear."""
    (encode_a, bytes_a), (encode_b, bytes_b) = byte_level(Path(files[0]).read_bytes()), pieces(Path(files[1]).read_bytes())
    aligner, calls = Aligner(bytes_a, bytes_b), []
    for n in (10, 5000):
        text = " ".join(f"w{i * 7919}x" for i in range(n))
        a, b, seen = encode_a([" " + text])[0], encode_b([text])[0], []
        sys.setprofile(lambda frame, event, arg: seen.append(event) if event == "call" else None)
        try:
            found = aligner.align(b" " + text.encode(), a, b)
        finally:
            sys.setprofile(None)
        assert found is not None
        calls.append(len(seen))
    assert calls[0] == calls[1]
