"""The operators with production settings, each over the whole tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.llm.alignment import align_tokens
from shelfsync.llm.contamination import benchmark_overlap
from shelfsync.llm.mixing import mix_sources
from shelfsync.llm.nearest import top_k
from shelfsync.llm.pages import main_text
from shelfsync.llm.passages import drop_repeated_passages
from shelfsync.llm.secrets import KNOWN, scan_secrets
from shelfsync.llm.sharding import shard_documents
from shelfsync.llm.simhash import near_duplicate_groups
from shelfsync.llm.tokens import count_tokens
from shelfsync.llm.toxicity import learn_weights, toxicity_scorer
from shelfsync.session import new_run_dir, work_root
from shelfsync.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def is_contaminated() -> Column:
    """Whether benchmark passages make up at least a twentieth of a document's words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def is_held_out() -> Column:
    """Whether a document's label is kept from learning; documents without an id always are."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words removed as later copies of a 20-word passage, digest of the rest."""
    out = drop_repeated_passages(_table(spark, folder, "documents"), min_words=20)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words inside 13-word benchmark passages, the items, and whether they are 5 % or more."""
    out = benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return out.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash fingerprint in hexadecimal and the group of near copies it is in."""
    out = near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, max_distance=2)
    return out.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity score; a fifth of all ids is held out from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    score = toxicity_scorer(learn_weights(docs, labels.where(~is_held_out())))
    scores = docs.select("doc_id", score("text").alias("score"))
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def word_count() -> Column:
    """Words between ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def byte_size() -> Column:
    """Bytes of the text and one more, so that empty documents count too."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many words a mix of the sources, weighted 1, 2, 3 in turn, takes of it."""
    work_root(spark)
    # Sizes are used several times; texts are read once.
    sizes = _table(spark, folder, "documents").select("doc_id", "source", word_count().alias("size")).checkpoint()
    mixed = mix_sources(sizes, F.col("size"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by inner product of components in 1/1024."""
    component = lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(x.cast("double") * 1024))
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.transform("embedding", component).alias("vector"))
    found = top_k(vectors, F.col("id") % 100 == 0, k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: numbers of known secrets by kind, a digest of their places, and all places found."""
    out = scan_secrets(_table(spark, folder, "documents"))
    known = [kind for kind, *_ in KNOWN]
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    base = shown(F.filter("spans", lambda s: s["kind"].isin(known)))
    return out.select("doc_id", *(count(k).alias(f"n_{k}") for k in known), F.sha2(base, 256).alias("base_sha256"), shown(F.col("spans")).alias("spans"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its place in 16 shards of nearly equal bytes, in which equal texts stay together."""
    work_root(spark)
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select("doc_id", byte_size().alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group")).checkpoint()
    out = shard_documents(docs, 16, F.col("size"), F.col("group"))
    return out.select("row.doc_id", "row.size", "row.text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None, cache: str | None = None) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether there are more than 4,096.

    The tokenizer defaults to ``piece_bpe_32k.model`` in TOKENIZER_DIR, the cache to the shared folder that
    the session names in ``spark.shelfsync.tokenCache``, or else to an empty one.
    """
    cache = cache or spark.conf.get("spark.shelfsync.tokenCache", None) or new_run_dir(spark, "token-counts")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    out = count_tokens(_table(spark, folder, "documents"), tokenizer, cache)
    return out.withColumn("over_limit", F.col("n_tokens") > 4096)


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: how the tokens of a byte-level and a sentencepiece tokenizer line up.

    ``tokenizers`` is the folder of their files, by default TOKENIZER_DIR.
    """
    files = (os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokens(_table(spark, folder, "documents"), *files)


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its main text and how many characters that has."""
    return main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
