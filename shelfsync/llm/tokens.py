"""Token counts with a cache of texts that were counted before.

The cache is a table of text digests, tokenizer digests and counts.  Only texts that it lacks are
encoded, each distinct one once, and their counts are appended to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.session import new_run_dir

_CACHE = "tokenizer string, digest binary, n_tokens bigint"
#: Characters that are encoded at a time; a longer text is encoded alone.
_CHARACTERS = 1 << 18


@lru_cache(maxsize=2)
def _encoder(name: str, content: bytes):
    """A function from texts to numbers of tokens, without special tokens.  Loaded once per worker."""
    if name.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]
    from tokenizers import Tokenizer

    model = Tokenizer.from_buffer(content)
    model.no_truncation()
    model.no_padding()
    return lambda texts: [len(x) for x in model.encode_batch(texts, add_special_tokens=False)]


def _count(name: str, digest: str, content):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(name, content.value)
        for batch in batches:
            counts, texts, size = [], [], 0
            for text in batch.column(1):
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= _CHARACTERS:
                    counts += encode(texts)
                    texts, size = [], 0
            counts += encode(texts) if texts else []
            yield pa.record_batch([pa.array([digest] * len(batch)), batch.column(0), pa.array(counts, pa.int64())], names=["tokenizer", "digest", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, ``n_bytes`` (UTF-8) and ``n_tokens`` of each document.

    ``tokenizer`` is the path of a tokenizers (.json) or sentencepiece (.model) file on the driver;
    ``cache`` is a shared folder of counts, made if there is none.  A file with other
    content is another tokenizer to the cache.  A null text counts as the empty one, and no other
    normalisation is done, as it could change the tokens.  Every input row gives a row.  If two runs
    add the same text at a time, the cache holds it twice and is read as if it held it once.
    """
    spark = docs.sparkSession
    path = Path(tokenizer)
    content = spark.sparkContext.broadcast(path.read_bytes())
    version = hashlib.sha256(content.value).hexdigest()
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))

    def stored() -> DataFrame:
        return spark.read.schema(_CACHE).parquet(cache).where(F.col("tokenizer") == version).select("digest", "n_tokens")

    misses = texts
    try:
        unknown = texts.select("digest").distinct().join(stored(), "digest", "left_anti")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        # Digests alone tell what is new.  They are written first, so that their size is known: if they
        # are few, they go to the texts, and texts that were counted before are not shuffled.
        missing = new_run_dir(spark, "new-texts")
        unknown.write.parquet(missing)
        misses = texts.join(spark.read.schema("digest binary").parquet(missing), "digest", "left_semi")
    misses = misses.select("digest", "text").dropDuplicates(["digest"])
    misses.mapInArrow(_count(path.name, version, content), _CACHE).write.mode("append").parquet(cache)
    counts = stored().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    sized = texts.select("id", "digest", F.octet_length("text").cast("bigint").alias("n_bytes"))
    return sized.join(counts, "digest").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
