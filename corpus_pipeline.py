"""A training corpus from raw documents: filter, de-duplicate, decontaminate, mix and shard.

Each stage takes what the one before it kept, with the columns of ``documents``, and its result is
written before the next one starts, so a lost executor costs a part of one stage.  Stages that drop
single documents number the rows first, so ids may be missing or shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.llm.contamination import benchmark_overlap
from shelfsync.llm.mixing import mix_sources, repeat_rows
from shelfsync.llm.queries import byte_size, is_contaminated, is_held_out, word_count
from shelfsync.llm.sharding import shard_documents
from shelfsync.llm.simhash import near_duplicate_groups
from shelfsync.llm.toxicity import learn_weights, toxicity_scorer
from shelfsync.session import new_run_dir
from shelfsync.sources.tables import table_path

SHARDS = 16


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half; held-out labels stay unseen here too."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where(~is_held_out())
    score = toxicity_scorer(learn_weights(docs, labels))
    return docs.where(score("text") < 0.5)


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each document as ``doc``, with its id and text, and a number of its own in ``place``.

    They are written, so that the number stays the same in every read.
    """
    path = new_run_dir(spark, "numbered")
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("place")).write.parquet(path)
    return spark.read.parquet(path).select("place", "doc", "doc.doc_id", "doc.text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id, or any if none has an id."""
    rows = numbered(spark, docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place")
    groups = near_duplicate_groups(rows.select(order.alias("order"), "text"), shingle_words=3, max_distance=2, id_col="order")
    copies = groups.where("order.place <> component_id.place").select("order.place")
    return rows.join(copies, "place", "left_anti").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with less than a twentieth of their words in benchmark passages."""
    rows = numbered(spark, docs)
    overlap = benchmark_overlap(rows, spark.read.parquet(table_path(sf_dir, "benchmark")), id_col="place")
    return rows.join(overlap.where(is_contaminated()).select("place"), "place", "left_anti").select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return repeat_rows(mix_sources(docs, word_count()))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their ``shard`` and ``slot``, which replace columns of these names."""
    placed = shard_documents(docs, SHARDS, byte_size(), F.xxhash64(F.coalesce("text", F.lit(""))))
    own = [F.col("row")[name].alias(name) for name in docs.columns if name.lower() not in ("shard", "slot")]
    return placed.select(*own, "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is a table in the shared folder."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
