"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

Weights are learned with FTRL-proximal: every coordinate has its own learning rate, and the L1 term
keeps the weight of a feature at exactly zero until the labels speak clearly for or against it.  What
is left is a short list of weights that every scoring task can hold.

Learning is spread over shards of at most ``shard_rows`` labelled rows.  Each shard learns on its own
and the weights are averaged, so all labels count and no task's work grows with their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.llm.words import Words, mixed, words_of

#: Bytes between words: ASCII except digits and letters (letters are lower-cased first).
NOT_IN_WORD = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
FEATURE_BITS = 22
BIAS = 1 << FEATURE_BITS  # the feature that every text has

_PAIR, _SKIP = np.uint64(0x9FB21C651E98DF25), np.uint64(0xE7037ED1A0B428DB)


@dataclass(frozen=True)
class Settings:
    """FTRL-proximal parameters, with the names of the published algorithm, and the bounds of learning.

    ``max_labels`` bounds the labelled rows that are learnt from; they are drawn by a hash of the id.
    """

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.1
    epochs: int = 4
    shard_rows: int = 10_000
    max_labels: int = 40_000


def features_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of every text of a slice, and the text of each: words, pairs, skip pairs."""
    hashes, row = words.hashes(), words.row_of_word()
    found, rows = [hashes], [row]
    for gap, salt in ((1, _PAIR), (2, _SKIP)):
        same = row[gap:] == row[:-gap]
        found.append(mixed(hashes[:-gap] * salt + hashes[gap:])[same])
        rows.append(row[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(rows)


def _weight(z: np.ndarray, n: np.ndarray, free: np.ndarray, s: Settings) -> np.ndarray:
    """Weights from FTRL's sums; ``free`` features are not held at zero."""
    pull = np.sign(z) * s.l1 - z
    return np.where((np.abs(z) <= s.l1) & ~free, 0.0, pull / ((s.beta + np.sqrt(n)) / s.alpha + s.l2))


def learn(samples: list[np.ndarray], labels: list[int], settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Features whose weight is not zero, and their weights.

    A sample holds the distinct features of one text; BIAS is added to each.
    """
    z, n = np.zeros(BIAS + 1), np.zeros(BIAS + 1)
    for _ in range(settings.epochs):
        for at, label in zip(samples, labels, strict=True):
            at = np.append(at, BIAS)
            zi, ni = z[at], n[at]
            w = _weight(zi, ni, at == BIAS, settings)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / settings.alpha * w
            n[at] = ni + g * g
    seen = np.flatnonzero(n)
    w = _weight(z[seen], n[seen], seen == BIAS, settings)
    return seen[w != 0], w[w != 0]


def _learn_shard(settings: Settings):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples, labels = [], []
        for batch in batches:
            for words in words_of(batch.column(0), NOT_IN_WORD, lower=True):
                features, row = features_of(words)
                order = np.argsort(row, kind="stable")
                ends = np.searchsorted(row[order], np.arange(1, len(words.first) - 1))
                samples += [np.unique(x).astype(np.int32) for x in np.split(features[order], ends)]
            labels += batch.column(1).to_pylist()
        if samples:
            feature, weight = learn(samples, labels, settings)
            yield pa.record_batch([pa.array(feature.astype(np.int32)), pa.array(weight)], names=["feature", "weight"])

    return run


def learn_weights(docs: DataFrame, labels: DataFrame, settings: Settings = Settings(), id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """``feature`` and ``weight`` learnt from the texts whose ids have a label of 0 or 1.

    Labels that are null or belong to no text are not used.  No row if there is no label.
    """
    label = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    label = label.orderBy(F.xxhash64("id"), "id", "label").limit(settings.max_labels)
    known = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).join(F.broadcast(label), "id")
    shards = -(-max(1, label.count()) // settings.shard_rows)
    dealt = known.repartition(shards).sortWithinPartitions(F.xxhash64("id"), "id")
    learnt = dealt.select("text", "label").mapInArrow(_learn_shard(settings), "feature int, weight double")
    return learnt.groupBy("feature").agg((F.sum("weight") / shards).alias("weight"))


def toxicity_scorer(weights: DataFrame) -> Callable[[Column | str], Column]:
    """A function that gives a text column's ``score``: how likely each whole text is toxic, from 0 to 1.

    A feature counts once however often a text has it.  Null and empty texts get the score of a text
    without features; without any weights every score is 0.
    """
    rows = weights.toPandas()  # at most 2**FEATURE_BITS, and few of them as L1 leaves most at zero
    model = (rows["feature"].to_numpy(np.int64), rows["weight"].to_numpy(np.float64))
    if not len(rows):
        model = (np.array([BIAS]), np.array([-np.inf]))
    sent = weights.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        feature, weight = sent.value
        dense = np.zeros(BIAS + 1, dtype=np.float32)
        dense[feature] = weight
        for texts in batches:
            total = np.full(len(texts), dense[BIAS], dtype=np.float64)
            for words in words_of(texts, NOT_IN_WORD, lower=True):
                features, row = features_of(words)
                hit = np.flatnonzero(dense[features])
                once = np.unique((row[hit] << (FEATURE_BITS + 1)) | features[hit])
                row, features = once >> (FEATURE_BITS + 1), once & ((2 << FEATURE_BITS) - 1)
                total[words.rows] += np.bincount(row, dense[features], minlength=len(words.first) - 1)
            with np.errstate(over="ignore"):  # exp gives infinity, and the score is 0
                yield pa.array(1 / (1 + np.exp(-total)))

    return score
