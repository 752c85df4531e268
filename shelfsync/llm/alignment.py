"""How the tokens of two tokenizers line up over a corpus.

Both tokenizers encode a whole text; array operations then align all its tokens at once, so that rare
words cost no more than frequent ones.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.session import new_run_dir

#: How byte-level tokenizers split a text before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that are encoded at a time; a longer text is encoded alone.
CHARACTERS = 1 << 18


def _byte_values() -> dict[str, int]:
    """The byte for which each character of a byte-level vocabulary stands.

    Printable Latin-1 characters stand for themselves, those from U+0100 on for all other bytes in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def byte_level(content: bytes) -> tuple[Callable[[list[str]], list[np.ndarray]], list[bytes]]:
    """Encoder and token bytes of a byte-level BPE tokenizer (.json); special tokens are plain text.

    Where ids follow the order of merges, as is usual, tiktoken gives the same ids several times faster.
    """
    model = json.loads(content)
    splitter = model["pre_tokenizer"]
    if splitter["type"] != "ByteLevel" or model["normalizer"]:
        raise ValueError("not a byte-level tokenizer, or one that changes texts")
    special = {t["content"] for t in model["added_tokens"]}
    value = _byte_values()
    vocab = {bytes(value[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}
    tokens = [b""] * (max([*vocab.values(), *(t["id"] for t in model["added_tokens"])]) + 1)
    for token, i in vocab.items():
        tokens[i] = token
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
    merged = [model["model"]["vocab"]["".join(pair)] for pair in pairs]
    usual = splitter.get("use_regex", True) and not splitter["add_prefix_space"]
    if usual and merged == sorted(merged) and len(vocab) == len(merged) + 256:
        import tiktoken

        fast = tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=vocab, special_tokens={})
        return lambda texts: [fast.encode_to_numpy(t, disallowed_special=()).astype(np.int32) for t in texts], tokens
    from tokenizers import Tokenizer

    slow = Tokenizer.from_buffer(content)
    slow.encode_special_tokens = True
    slow.no_truncation()
    slow.no_padding()
    return lambda texts: [np.array(e.ids, np.int32) for e in slow.encode_batch(texts, add_special_tokens=False)], tokens


def pieces(content: bytes) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes]]:
    """Encoder and token bytes of a sentencepiece model."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    names = ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))
    tokens = [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in names]
    return lambda texts: model.encode(texts, num_threads=1), tokens


class Aligner:
    """Aligns the tokens of a text, given the bytes of all tokens of both sides."""

    def __init__(self, left: list[bytes], right: list[bytes]):
        self.right = right
        self.sizes = [np.array([len(t) for t in side]) for side in (left, right)]
        #: Each id as written inside its side of a group and at the end of it: left inside, left end, right inside, right end.
        self.names = np.array([b"%d%c" % (i, mark) for side, marks in ((left, b",|"), (right, b",;")) for mark in marks for i in range(len(side))])

    def align(self, text: bytes, a: np.ndarray, b: list[int]) -> tuple[bytes, np.ndarray] | None:
        """The groups of a text that the ids in ``a`` spell, and their links, or None if ``b`` doesn't spell it."""
        if b"".join(map(self.right.__getitem__, b)) != text:
            return None
        b = np.array(b, np.int32)
        end_a, end_b = (np.cumsum(size[ids]) for size, ids in zip(self.sizes, (a, b)))
        ends = np.zeros(len(text) + 1, np.int8)
        ends[end_a] = 1
        ends[end_b] += 1
        last_a, last_b = ends[end_a] == 2, ends[end_b] == 2
        i, j = np.flatnonzero(last_a), np.flatnonzero(last_b)
        n_a, n_b = map(len, self.sizes)
        is_left = np.repeat(np.tile([True, False], len(i)), np.diff([i, j], prepend=-1).T.ravel())
        names = np.empty(len(is_left), np.int32)
        names[is_left] = a + last_a * np.int32(n_a)
        names[~is_left] = b + last_b * np.int32(n_b) + np.int32(2 * n_a)
        return self.names[names].tobytes().translate(None, b"\0")[:-1], a[i] * np.int64(n_b) + b[j]


@lru_cache(maxsize=1)
def _loaded(left: bytes, right: bytes) -> tuple[Callable, Callable, Aligner]:
    """Both encoders and what aligns their tokens, once per worker."""
    (encode_a, tokens_a), (encode_b, tokens_b) = byte_level(left), pieces(right)
    return encode_a, encode_b, Aligner(tokens_a, tokens_b)


_ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links array<bigint>, times array<bigint>"
_NONE = (0, 0, 0, "", [], [])


def _align(left, right):
    def rows(texts: list[str]) -> Iterator[tuple]:
        encode_a, encode_b, aligner = _loaded(left.value, right.value)
        for text, a, b in zip(texts, encode_a([" " + t for t in texts]), encode_b(texts)):
            found = aligner.align(b" " + text.encode(), a, b) if text else None
            if found is None:
                yield _NONE
                continue
            groups, every = found
            links, times = np.unique(every, return_counts=True)
            yield len(a), len(b), len(every), hashlib.sha256(groups).hexdigest(), links, times

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, size, texts = 0, 0, []
            for i, text in enumerate(batch.column("text")):
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= CHARACTERS or i + 1 == len(batch):
                    columns = list(zip(*rows(texts)))
                    yield pa.record_batch([batch.column("id").slice(start, len(texts)), *map(pa.array, columns[:4]),
                                           *(pa.array(c, pa.list_(pa.int64())) for c in columns[4:])],
                                          names=["id", "n_a", "n_b", "n_groups", "groups_sha256", "links", "times"])
                    start, size, texts = i + 1, 0, []

    return run


def _score(counts):
    """For each text, the links that are the best of their right token, and the counts of all links."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, totals, best = counts.value
        for batch in batches:
            links, times = batch.column("links"), batch.column("times").flatten().to_numpy()
            at = np.searchsorted(known, links.flatten().to_numpy())
            ends = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
            sums = [np.concatenate([[0], np.cumsum(times * x[at])])[ends] for x in (best, totals)]
            yield pa.record_batch([*(batch.column(c) for c in ("id", "n_a", "n_b", "n_groups", "groups_sha256")), *(pa.array(np.diff(s)) for s in sums)],
                                  names=["id", "n_a", "n_b", "n_groups", "groups_sha256", "n_best", "count_sum"])

    return run


def align_tokens(docs: DataFrame, left: str, right: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of ``left`` (byte-level BPE, .json) and ``right`` (sentencepiece, .model) line up.

    Both files lie on the driver.  ``left`` encodes a space and the text, ``right`` the text, to which
    it adds the space itself.  Bytes at which tokens of both end cut a text into groups, and the two
    last tokens of a group are linked.  Per document: ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``,
    ``n_best`` links that no other left token beats for their right token in the whole corpus,
    ``count_sum`` of how often each link occurs in the corpus, and ``groups_sha256`` of the groups.

    Texts that are null or empty, or that a tokenizer changes, have zeros and an empty digest.  Every
    input row gives a row and counts in the corpus, whether its id is null, shared or its text repeated.
    Other columns are ignored, an empty table gives an empty one.

    Only tokens of which one ends with the other can be linked, so the table of counts has fewer rows
    than both vocabularies have bytes, whatever the corpus; it is sent to all tasks.
    """
    spark = docs.sparkSession
    files = [spark.sparkContext.broadcast(Path(p).read_bytes()) for p in (left, right)]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    path = new_run_dir(spark, "aligned")
    texts.mapInArrow(_align(*files), f"id {id_type}, {_ALIGNED}").write.parquet(path)
    aligned = spark.read.parquet(path)

    pairs = aligned.select(F.explode(F.arrays_zip("links", "times")).alias("x")).groupBy("x.links").agg(F.sum("x.times").alias("n")).toArrow()
    order = np.argsort(pairs["links"].to_numpy())
    known, totals = pairs["links"].to_numpy()[order], pairs["n"].to_numpy()[order]
    of = known % len(pieces(files[1].value)[1])
    most = np.zeros(of.max(initial=0) + 1, np.int64)
    np.maximum.at(most, of, totals)
    counts = spark.sparkContext.broadcast((known, totals, (totals == most[of]).astype(np.int64)))
    out = aligned.mapInArrow(_score(counts), f"id {id_type}, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, n_best bigint, count_sum bigint")
    return out.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
