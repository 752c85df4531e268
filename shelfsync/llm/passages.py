"""Removal of word passages that already occur earlier in the corpus.

A passage of ``min_words`` words is found by doubling.  Windows of half that length (or a quarter,
and so on) are counted over the whole corpus first, and only where one repeats is the window of
twice its length looked at, until ``min_words`` is reached or no candidate survives.  Longer repeats
need no further level: every window of ``min_words`` inside them is itself repeated.

* Short windows are not all counted.  Of the short windows inside one long window, the one with the
  smallest hash stands for it.  That choice depends on the words alone, so two equal long windows are
  stood for by equal short ones, and no repeat is lost.
* Repeated short windows go to the tasks as a bitmap of fixed size.  A false hit costs a comparison
  at the next level and changes no result.
* At the last level each batch settles its own repeats and sends on only the first place of each
  window, so a passage that half of all documents share reaches the shuffle once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.llm.filters import FILTER_BITS, in_bitmap, key_bitmap
from shelfsync.llm.words import Words, mixed, sliding, window_fits, window_hashes, words_of

_SECOND_BASE = 0xA24BAED4963EE407 | 1
_NO_ID = np.iinfo(np.int64).min


def level_lengths(min_words: int, levels: int) -> list[int]:
    """Window lengths from the shortest to ``min_words``, each at most twice the one before."""
    out = [min_words]
    while len(out) < levels and out[0] > 1:
        out.insert(0, -(-out[0] // 2))
    return out


def _stand_ins(hashes: np.ndarray, length: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all short windows, and for each long window the smallest of those inside it."""
    short = window_hashes(hashes, length)
    return short, sliding(np.minimum, short, min_words - length + 1)


def _candidates(words: Words, hashes: np.ndarray, min_words: int, passed: list) -> np.ndarray:
    """Which words start a long window whose short windows repeat at every length so far."""
    if len(hashes) < min_words:
        return np.zeros(0, dtype=bool)
    ok = window_fits(words.first, min_words)[: len(hashes) - min_words + 1]
    for length, bitmap in passed:
        ok &= in_bitmap(bitmap.value, _stand_ins(hashes, length, min_words)[1])
    return ok


def _short_windows(length: int, min_words: int, passed: list):
    """Emit the hash of every short window that stands for a candidate."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(0)):
                hashes = words.hashes()
                ok = _candidates(words, hashes, min_words, passed)
                if not ok.any():
                    continue
                short, least = _stand_ins(hashes, length, min_words)
                gap = np.zeros(min_words - length, dtype=np.uint64)
                around = sliding(np.maximum, np.concatenate([gap, np.where(ok, least, 0), gap]), len(gap) + 1)
                yield pa.record_batch([pa.array(short[around == short].view(np.int64))], names=["key"])

    return run


def _settle(docs: np.ndarray, starts: np.ndarray, keys: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows are the first of their kind in the batch, and which have an equal one earlier.

    The rows are in order of their place.  Windows at the same place, in copies of one text, are not
    earlier than each other; one stands for all.
    """
    order = np.argsort(keys, kind="stable")
    k, c = keys[order], checks[order]
    new = np.ones(len(k), dtype=bool)
    new[1:] = (k[1:] != k[:-1]) | (c[1:] != c[:-1])
    head = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.empty(len(k), dtype=bool)
    later[order] = (docs[order] != docs[head]) | (starts[order] != starts[head])
    first = np.zeros(len(k), dtype=bool)
    first[order[new]] = True
    return first, later


def _long_windows(min_words: int, passed: list):
    """Emit candidates of the last level: first places by hash, and spans already known to repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, digests = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            order = np.lexsort((digests, ids))
            ids, digests, found = ids[order], digests[order], []
            # Rows with the same id and text are one document.
            docs = np.cumsum(np.append(True, (ids[1:] != ids[:-1]) | (digests[1:] != digests[:-1])))
            for words in words_of(batch.column(2).take(pa.array(order))):
                hashes = words.hashes()
                at = np.flatnonzero(_candidates(words, hashes, min_words, passed))
                if len(at):
                    row = words.row_of_word()[at]
                    check = window_hashes(hashes, min_words, _SECOND_BASE)[at] >> np.uint64(32)
                    found.append((row + words.rows.start, at - words.first[row], window_hashes(hashes, min_words)[at], check.astype(np.uint32)))
            if not found:
                continue
            row, start, key, check = map(np.concatenate, zip(*found, strict=True))
            first, later = _settle(docs[row], start, key, check)
            # Neighbouring later windows of one text become one span.
            r, s = row[later], start[later]
            opens = np.ones(len(r), dtype=bool)
            opens[1:] = (r[1:] != r[:-1]) | (s[1:] != s[:-1] + 1)
            begin = np.flatnonzero(opens)
            end = np.append(begin[1:], len(r)) - 1 if len(r) else begin
            spread = (ids[r[begin]] ^ digests[r[begin]]).view(np.uint64) + s[begin].astype(np.uint64)
            yield pa.record_batch(
                [
                    pa.array(np.concatenate([key[first], mixed(spread)]).view(np.int64)),
                    pa.array(np.concatenate([check[first], np.zeros(len(begin), np.uint32)]).view(np.int32)),
                    pa.array(np.concatenate([ids[row[first]], ids[r[begin]]])),
                    pa.array(np.concatenate([digests[row[first]], digests[r[begin]]])),
                    pa.array(np.concatenate([start[first], s[begin]]).astype(np.int32)),
                    pa.array(np.concatenate([np.zeros(first.sum(), np.int32), (s[end] - s[begin] + 1).astype(np.int32)])),
                ],
                names=["key", "check", "doc", "digest", "start", "known"],
            )

    return run


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc`` and ``digest``, which name a text together and are never null, and ``text``."""
    doc = F.coalesce(F.col(id_col).cast("bigint"), F.lit(_NO_ID))
    return docs.select(doc.alias("doc"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))


def repeated_spans(docs: DataFrame, min_words: int = 20, levels: int = 2, id_col: str = "doc_id",
                   text_col: str = "text", filter_bits: int = FILTER_BITS) -> DataFrame | None:
    """Windows of ``min_words`` words that also start earlier, as one row per document.

    Returns ``doc``, ``digest`` and ``spans``: the id, a hash of the text, and an array of
    ``start * 2**32 + windows``, the first word and the number of neighbouring windows.  None if
    nothing repeats.  Earlier means a smaller id; among texts with the same id, a smaller digest; and
    an earlier start in the same text.  A null id comes before all others.
    """
    spark = docs.sparkSession
    texts = _texts(docs, id_col, text_col)
    passed: list = []
    for length in level_lengths(min_words, levels)[:-1]:
        keys = texts.select("text").mapInArrow(_short_windows(length, min_words, passed), "key bigint")
        bitmap = key_bitmap(keys.groupBy("key").count().where("count > 1"), "key", filter_bits)
        if bitmap is None:
            return None
        passed.append((length, spark.sparkContext.broadcast(bitmap)))
    places = texts.mapInArrow(_long_windows(min_words, passed), "key bigint, check int, doc bigint, digest bigint, start int, known int")
    rank = F.rank().over(Window.partitionBy("key", "check").orderBy("doc", "digest", "start"))
    repeats = places.withColumn("rank", rank).where("known > 0 or rank > 1")
    span = F.shiftleft(F.col("start").cast("bigint"), 32) + F.greatest("known", F.lit(1))
    return repeats.groupBy("doc", "digest").agg(F.collect_set(span).alias("spans"))


def _keep_words(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(2)
            for at in range(0, len(batch), 256):  # texts as Python words: a few at a time
                kept, total, removed = [], [], []
                for i, text in enumerate(batch.column(1).slice(at, 256).to_pylist(), at):
                    words = (text or "").encode().split()
                    n = len(words)
                    if spans[i].is_valid:
                        span = spans[i].values.to_numpy(zero_copy_only=False)
                        start = span >> 32
                        edge = np.zeros(n + 1, dtype=np.int64)
                        np.add.at(edge, np.minimum(start, n), 1)
                        np.add.at(edge, np.minimum(start + (span & 0xFFFFFFFF) + min_words - 1, n), -1)
                        words = list(compress(words, (np.cumsum(edge[:n]) == 0).tolist()))
                    kept.append(b" ".join(words).decode())
                    total.append(n)
                    removed.append(n - len(words))
                yield pa.record_batch([batch.column(0).slice(at, 256), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], names=["id", "n_words", "n_removed", "kept_text"])

    return run


def drop_repeated_passages(docs: DataFrame, min_words: int = 20, levels: int = 2, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Each document without the words of passages that already occur earlier.

    Words are runs of bytes other than ASCII white space.  A word goes if any window of
    ``min_words`` consecutive words around it also starts earlier (see :func:`repeated_spans`);
    windows are those of the input, not of what is left.

    Returns the id column, ``n_words``, ``n_removed`` and ``kept_text`` (kept words joined by one
    space).  A null text has no words; a text shorter than a window stays; rows that repeat both id
    and text get equal results, as neither is earlier.  Different texts that share an id, or have
    none, are documents of their own.
    """
    texts = _texts(docs, id_col, text_col).withColumn("id", F.nullif("doc", F.lit(_NO_ID)))
    spans = repeated_spans(docs, min_words, levels, id_col, text_col)
    if spans is None:
        both = texts.select("id", "text", F.lit(None).cast("array<bigint>").alias("spans"))
    else:
        both = texts.join(spans, ["doc", "digest"], "left").select("id", "text", "spans")
    out = both.mapInArrow(_keep_words(min_words), "id bigint, n_words bigint, n_removed bigint, kept_text string")
    return out.withColumnRenamed("id", id_col)
