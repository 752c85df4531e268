"""Near-duplicate groups by SimHash fingerprints a few bits apart.

Fingerprints within distance d meet halfway: each emits every variant of itself within d/2 bits, and
two fingerprints share a variant exactly if they are at most d apart.  Only distinct fingerprints take
part, so a text with a million copies emits its variants once, and one variant is shared by at most
as many fingerprints as lie within d/2 bits of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfsync.operators.components import connected_components
from shelfsync.session import work_root

_hash = partial(xxh64_intdigest, seed=42)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64 bits, each set if it is set in over half of the text's shingle hashes; 0 without words.

    A-Z are lower-cased; words are separated by ASCII white space; a text of fewer words than a
    shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(_hash, shingles), dtype=np.uint64)
    if not len(hashes):
        hashes = np.array([_hash(b" ".join(words))], dtype=np.uint64)
    count = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at : at + 4096].astype("<u8").view(np.uint8).reshape(-1, 8)
        count += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * count > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_py(), shingle_words) for x in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], names=["id", "fingerprint"])

    return run


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """``a`` and ``b``: links that connect all fingerprints at most ``max_distance`` bits apart.

    ``prints`` has distinct values of ``fingerprint``.  Those that share a variant are linked in a
    row, which connects them as all their pairs would.
    """
    if max_distance % 2 or max_distance < 0:
        raise ValueError("max_distance must be even, as variants meet halfway")
    flips = [sum(1 << i for i in bits) for n in range(max_distance // 2 + 1) for bits in combinations(range(64), n)]
    flips = F.array(*(F.lit(x - (x >> 63 << 64)).cast("bigint") for x in flips))
    variants = prints.select("fingerprint", F.explode(flips).alias("flip")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"))
    previous = F.lag("fingerprint").over(Window.partitionBy("variant").orderBy("fingerprint"))
    pairs = variants.select(previous.alias("a"), F.col("fingerprint").alias("b")).where("a is not null").distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """The id column, ``fingerprint`` (bigint) and ``component_id`` for each document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits; a component
    is what links reach, named by its smallest id.  Null and empty texts have fingerprint 0 and are
    linked like any other; a null id never names a component unless there is no other.
    """
    work_root(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Read twice below, so that texts are hashed once.
    marked = texts.mapInArrow(_fingerprints(shingle_words), f"id {kind}, fingerprint bigint").checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = connected_components(fingerprint_links(prints, max_distance)).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
