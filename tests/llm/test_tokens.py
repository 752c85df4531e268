"""Token counts against the tokenizer itself, first without and then with stored counts."""

import json

import pytest
from tokenizers import Tokenizer

from shelfsync.llm.tokens import count_tokens

#: A small word tokenizer with one special token.
MODEL = {
    "version": "1.0", "truncation": {"direction": "Right", "max_length": 2, "strategy": "LongestFirst", "stride": 0}, "padding": None,
    "added_tokens": [{"id": 0, "content": "<s>", "single_word": False, "lstrip": False, "rstrip": False, "normalized": False, "special": True}],
    "normalizer": None, "pre_tokenizer": {"type": "Whitespace"}, "post_processor": None, "decoder": None,
    "model": {"type": "WordLevel", "vocab": {"<s>": 0, "?": 1, "a": 2, "b": 3}, "unk_token": "?"},
}


@pytest.fixture
def tokenizer(tmp_path):
    path = tmp_path / "words.json"
    path.write_text(json.dumps(MODEL))
    return str(path)


def test_counts_and_cache(spark, tokenizer, scratch):
    texts = [(1, None), (2, ""), (3, "a b"), (4, "a b"), (4, "a <s> b, é"), (None, "a " * 300_000)]
    docs = spark.createDataFrame([(*t, 9) for t in texts], "doc_id bigint, text string, n_tokens int")
    plain = Tokenizer.from_file(tokenizer)
    plain.no_truncation()
    want = sorted(((i, len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for i, t in texts), key=str)
    cache = scratch + "/cache"
    first = count_tokens(docs.where("doc_id < 4"), tokenizer, cache)
    assert first.count() == 3
    stored = spark.read.parquet(cache).count()
    assert stored == 2
    assert sorted(map(tuple, count_tokens(docs, tokenizer, cache).collect()), key=str) == want
    assert spark.read.parquet(cache).count() == stored + 2
    assert count_tokens(docs, tokenizer, cache).count() == len(texts)
    assert spark.read.parquet(cache).count() == stored + 2  # nothing is encoded again
    assert count_tokens(docs.limit(0), tokenizer, scratch + "/other").count() == 0
