"""Secrets against single patterns and entropy counted anew for each window. All credentials are made up for the tests."""

import hashlib
import random
from collections import Counter
from math import log2

from shelfsync.llm.secrets import find_secrets, random_stretch, scan_secrets


def test_known_shapes():
    text = 'é API_KEY = "abcdefghijkl" password:short AKIA' + "Z9" * 7 + " x" + "0f" * 8 + "g"
    found = find_secrets(text)
    assert [(k, text[a:b]) for k, a, b in found] == [("assign", 'API_KEY = "abcdefghijkl'), ("access", "AKIA" + "Z9" * 7), ("hex", "0f" * 8)]
    assert find_secrets("toKen=abcdefghijklmnop") == []  # the Kelvin sign is no letter k
    assert [k for k, *_ in find_secrets("token=" + "0123456789abcdef" * 2)] == ["assign", "hex"]


def test_entropy_matches_plain_count():
    rng = random.Random(2)
    entropy = lambda s: -sum(n / len(s) * log2(n / len(s)) for n in Counter(s).values())
    for _ in range(300):
        text = "".join(rng.choice("abcdefghijklmnop"[: rng.randint(1, 16)]) for _ in range(rng.randint(0, 60)))
        hits = [i for i in range(len(text) - 11) if entropy(text[i : i + 12]) >= 2.5 - 1e-9]
        assert random_stretch(text, 12, 2.5) == ((hits[0], hits[-1] + 12) if hits else None)


def test_random_strings_and_allowed_ones():
    rng = random.Random(4)
    key = "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(40))
    assert [k for k, *_ in find_secrets(f"use {key} here")] == ["random_text"]
    upper = hashlib.sha256(b"x").hexdigest().upper()
    assert [k for k, *_ in find_secrets(upper)] == ["random_hex"]
    for text in ("some_very_long_function_name_of_words", "1234567890-2345678901-3456789012", "123E4567-E89B-12D3-A456-426614174000", "xxxxxxxxxxxxxxxxxxxxxxxxxxxx1"):
        assert find_secrets(text) == []


def test_random_keys_of_any_alphabet_and_no_paths():
    rng, upper, digits = random.Random(6), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    for characters in (digits + "ABCDEF", upper + "234567", upper.lower() + digits, upper + upper.lower() + digits):
        for length, share in ((20, 0.06), (24, 0.03), (32, 0.01)):
            keys = ["".join(rng.choices(characters, k=length)) for _ in range(1000)]
            assert sum(not find_secrets(key) for key in keys) <= share * len(keys)
    for text in ("lib/python3/dist-packages/numpy", "/global/markets-fix-jumpy-world", "usr/lib/x86_64-linux-gnu/perl-base/unicore",
                 "https://example.org/2024/03/15/ten-new-ideas-for-2025", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "a-" * 300_000 + "1"):
        assert find_secrets(text) == []


def test_random_string_beside_a_known_shape():
    rng = random.Random(5)
    key = "".join(rng.sample("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", 40))
    text = f"AKIA{'Q7' * 8}/{key}"
    assert [k for k, *_ in find_secrets(text)] == ["access", "random_text"]
    assert key in text[find_secrets(text)[1][1] : find_secrets(text)[1][2]]
    assert [k for k, *_ in find_secrets(f"my_token={key}")] == ["assign"]
    # Parts beside a known shape are searched by themselves, or together if each is shorter than a window.
    for size, parts in ((20, 2), (15, 1)):
        around = key[:size] + "G" + "0f" * 8 + "H" + key[-size:]
        assert sorted(k for k, *_ in find_secrets(around)) == ["hex"] + ["random_text"] * parts


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (None, "secret: 0123456789ab"), (3, "word " * 50_000 + "token=abcdefabcdef"), (3, "x")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, spans int")
    got = {(r["doc_id"], len(r["spans"])) for r in scan_secrets(table).collect()}
    assert got == {(1, 0), (2, 0), (None, 1), (3, 1), (3, 0)}
    assert scan_secrets(table.limit(0)).count() == 0
