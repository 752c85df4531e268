"""Passages of benchmark items inside documents, by a prefix-filtered set join.

An item counts as its windows of consecutive words.  A window is the set of its shingles, and a
document can hold it only where it holds every one of them, so one shingle per window is enough to
find candidates: the one that fewest documents' places have.  Candidates must have room for the whole
window around that shingle, and their words are then compared one by one.

Both passes over the documents look shingles up in a bitmap of fixed size, so nothing that grows with
the benchmark is broadcast; the exact comparison is an ordinary join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.llm.filters import in_bitmap, key_bitmap
from shelfsync.llm.toxicity import NOT_IN_WORD
from shelfsync.llm.words import Words, window_fits, window_hashes, words_of
from shelfsync.session import work_root

#: 2**25 bits: 4 MB in each task.
_BITS = 25


def _text(words: Words, start: int, stop: int) -> bytes:
    return b" ".join(words.data[words.starts[i] : words.ends[i]].tobytes() for i in range(start, stop))


def _windows(size: int, shingle: int):
    """Emit each window of each item with the hashes of its shingles in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1), NOT_IN_WORD, lower=True):
                hashes, out = words.hashes(), []
                for row, (start, stop) in enumerate(zip(words.first[:-1], words.first[1:], strict=True), words.rows.start):
                    for at in range(start, max(stop - size, start) + 1 if stop > start else start):
                        n = min(size, stop - at)
                        keys = window_hashes(hashes[at : at + n], min(shingle, n)).view(np.int64)
                        out.append((batch.column(0)[row].as_py(), _text(words, at, at + n).decode(), n, keys.tolist()))
                if out:
                    yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out, strict=True), (pa.string(), pa.string(), pa.int32(), pa.list_(pa.int64())), strict=True)], names=["item", "window", "size", "keys"])

    return run


def _found(words: Words, hashes: np.ndarray, shingle: int, bitmap: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of shingles that the bitmap has; shorter ones stand for items of fewer words."""
    for n in range(1, shingle + 1):
        keys = window_hashes(hashes, n)
        if len(keys):
            at = np.flatnonzero(in_bitmap(bitmap, keys) & window_fits(words.first, n)[: len(keys)])
            yield at, keys[at].view(np.int64)


def _seen(shingle: int, bitmap):
    """Emit every occurrence of the benchmark's shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(0), NOT_IN_WORD, lower=True):
                for _, keys in _found(words, words.hashes(), shingle, bitmap.value):
                    yield pa.record_batch([pa.array(keys)], names=["key"])

    return run


_PLACES = pa.list_(pa.struct([("key", pa.int64()), ("at", pa.int32()), ("lead", pa.int32()), ("around", pa.string())]))


def _places(size: int, shingle: int, bitmap):
    """Emit each document's number of words, and the words around each shingle to be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1), NOT_IN_WORD, lower=True):
                places: list[list[dict]] = [[] for _ in range(len(words.first) - 1)]
                if bitmap is not None:
                    rows = words.row_of_word()
                    for found, keys in _found(words, words.hashes(), shingle, bitmap.value):
                        for at, key in zip(found.tolist(), keys.tolist(), strict=True):
                            first, last = words.first[rows[at]], words.first[rows[at] + 1]
                            start = max(first, at - size + 1)
                            places[rows[at]].append({"key": key, "at": at - first, "lead": at - start, "around": _text(words, start, min(last, at + size)).decode()})
                yield pa.record_batch([batch.column(0)[words.rows], pa.array(np.diff(words.first)), pa.array(places, _PLACES)], names=["id", "n_words", "places"])

    return run


def benchmark_overlap(docs: DataFrame, items: DataFrame, window_words: int = 13, shingle_words: int = 3, id_col: str = "doc_id",
                      text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """How much of each document lies inside passages of benchmark items.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased.  A window is
    ``window_words`` consecutive words of an item; an item of fewer words is one window.

    Returns the id column, ``n_words``, ``n_hit`` (words inside any occurrence of a window) and
    ``items`` (ids, as sorted strings, of items with such a window).  Null and empty texts have no
    words, and items without words match nothing; an item without an id is named by the empty string.
    Every input row gives a row, repeated ones included.
    """
    work_root(docs.sparkSession)
    sc = docs.sparkSession.sparkContext
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    named = items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")), item_text_col)
    windows = named.mapInArrow(_windows(window_words, shingle_words), "item string, window string, size int, keys array<bigint>").checkpoint()
    shingles = windows.dropDuplicates(["window"]).select("window", "size", F.posexplode("keys").alias("offset", "key"))

    bitmap, rarest = key_bitmap(shingles, "key", _BITS), None
    if bitmap is not None:
        counts = texts.select("text").mapInArrow(_seen(shingle_words, sc.broadcast(bitmap)), "key bigint").groupBy("key").count()
        # A window with a shingle that no document has can't occur.
        order = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "key", "offset")
        rarest = shingles.join(counts, "key", "left").groupBy("window", "size").agg(F.min(order).alias("least")).where("least.count > 0")
        rarest = rarest.select("window", "size", "least.key", "least.offset").checkpoint()
        bitmap = key_bitmap(rarest, "key", _BITS)

    kind = docs.schema[id_col].dataType.simpleString()
    places = texts.mapInArrow(_places(window_words, shingle_words, None if bitmap is None else sc.broadcast(bitmap)),
                              f"id {kind}, n_words bigint, places array<struct<key:bigint,at:int,lead:int,around:string>>")
    places = places.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    if rarest is None:
        rarest = shingles.select("window", "size", "key", "offset")
    near = places.select("row", F.inline("places")).join(rarest, "key").where("lead >= offset")
    words = F.slice(F.split("around", " "), F.col("lead") - F.col("offset") + 1, F.col("size"))
    hits = near.where(F.array_join(words, " ") == F.col("window")).select("row", "window", F.struct((F.col("at") - F.col("offset")).alias("start"), "size").alias("span"))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end")),
        lambda s, x: F.struct((s["hit"] + F.greatest(x["start"] + x["size"] - F.greatest(x["start"], s["end"]), F.lit(0))).alias("hit"), F.greatest(s["end"], x["start"] + x["size"]).alias("end")),
        lambda s: s["hit"].cast("bigint"))
    spans = hits.groupBy("row").agg(F.collect_set("span").alias("spans")).select("row", covered.alias("n_hit"))
    found = hits.select("row", "window").distinct().join(windows.select("window", "item").distinct(), "window")
    found = found.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    out = places.drop("places").join(spans, "row", "left").join(found, "row", "left")
    none = F.array().cast("array<string>")
    return out.select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"))
