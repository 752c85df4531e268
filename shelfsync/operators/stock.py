"""Current stock collection: last write wins per warehouse, article and batch.

Candidates from the stored collection, the submission log and freshly parsed
requests are ranked by one struct: (snapshot_ts, source, order fields).  A
null snapshot_ts ranks lowest; at equal times a request item beats a log row,
which beats a stored row; between log rows the higher seq wins, between
request items the later receive time, then the higher position.

``max(struct)`` needs no row_number window over the whole log.  Spark runs it as
a sort-based aggregate, because a struct buffer is not fixed-width; the sorts
spill to disk, so a hot key never has to fit in memory.  Rows are shuffled by
their key first, as few of those that a task reads share one: so only a
partition is sorted at a time, not all that a task reads.  Rows without an
article, which may share a key by the million, are combined before the shuffle.
Most of a row are its ids, so those that are UUIDs are shuffled as 16 bytes.
Because ``max`` is idempotent, associative
and commutative, applying the same items twice or in other micro-batches
gives the same collection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.schemas import STOCK_KEY

SOURCE_STORED = 0
SOURCE_LOG = 1
SOURCE_REQUEST = 2

RANK_COLUMNS = ["_src", "_o1", "_o2", "_o3"]

_UUID = r"\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"
_IDS = ["article_id", "warehouse_id"]
_SHORT_IDS = [f"_{c}" for c in _IDS]


def bucket_of(keys: list[str], buckets: int) -> Column:
    """The bucket that holds rows with these keys."""
    return F.pmod(F.hash(*keys), F.lit(buckets))


def _shorten(rows: DataFrame) -> DataFrame:
    """Move ids that are UUIDs into columns of 16 bytes; all others stay as they are."""
    is_uuid = {c: F.col(c).rlike(_UUID) for c in _IDS}
    short = {f"_{c}": F.when(is_uuid[c], F.unhex(F.replace(F.col(c), F.lit("-"), F.lit("")))) for c in _IDS}
    return rows.withColumns(short | {c: F.when(is_uuid[c], F.lit(None)).otherwise(F.col(c)) for c in _IDS})


def _restore(rows: DataFrame) -> DataFrame:
    """Undo :func:`_shorten`."""
    text = {c: F.regexp_replace(F.lower(F.hex(f"_{c}")), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-") for c in _IDS}
    return rows.withColumns({c: F.coalesce(F.col(c), text[c]) for c in _IDS}).drop(*_SHORT_IDS)


def _grouped(rows: DataFrame, keys: list[str], bucket_keys: list[str], buckets: int | None, value: Column) -> DataFrame:
    """``value`` for each of ``keys``, after one shuffle; with ``buckets``, each of them lies in one partition."""
    by = [*_SHORT_IDS, *keys]
    if buckets:
        rows = _shorten(rows.withColumn("bucket", bucket_of(bucket_keys, buckets))).repartitionById(buckets, "bucket")
        by.append("bucket")
    else:
        rows = _shorten(rows).repartition(*by)
    return _restore(rows.groupBy(*by).agg(value))


def ranked_stored(stock: DataFrame) -> DataFrame:
    """Stored stock rows as upsert candidates.

    A collection written by :func:`upsert` with ``keep_rank=True`` keeps its
    rank columns, so that later upserts order against the original writes.
    """
    if "_src" in stock.columns:
        return stock.select(*STOCK_KEY, "qty", "snapshot_ts", *RANK_COLUMNS)
    return stock.select(
        *STOCK_KEY,
        "qty",
        "snapshot_ts",
        F.lit(SOURCE_STORED).alias("_src"),
        F.lit(None).cast("bigint").alias("_o1"),
        F.lit(None).cast("bigint").alias("_o2"),
        F.lit(None).cast("string").alias("_o3"),
    )


def ranked_log(submissions: DataFrame) -> DataFrame:
    """Submission log rows as candidates, ordered by seq."""
    return submissions.select(
        *STOCK_KEY,
        "qty",
        "snapshot_ts",
        F.lit(SOURCE_LOG).alias("_src"),
        F.col("seq").alias("_o1"),
        F.lit(None).cast("bigint").alias("_o2"),
        F.lit(None).cast("string").alias("_o3"),
    )


def ranked_requests(items: DataFrame) -> DataFrame:
    """Stamped request items as candidates, ordered by receive time, then position.

    The request id only breaks ties between different requests received in
    the same microsecond, so that the outcome never depends on batching.
    """
    return items.select(
        *STOCK_KEY,
        "qty",
        "snapshot_ts",
        F.lit(SOURCE_REQUEST).alias("_src"),
        F.unix_micros("snapshot_ts").alias("_o1"),
        F.col("seq").alias("_o2"),
        F.col("request_id").alias("_o3"),
    )


def upsert(*candidates: DataFrame, keep_rank: bool = False, buckets: int | None = None) -> DataFrame:
    """Keep the winning candidate per stock key; null key parts equal each other.

    With ``buckets``, each row also names its ``bucket``, and a bucket's rows lie in one partition.
    """
    rows = candidates[0]
    for more in candidates[1:]:
        rows = rows.unionByName(more)
    write = ["snapshot_ts", *RANK_COLUMNS, "qty"]
    winner = F.max(F.struct(*write)).alias("_w")
    unnamed = rows.where(F.col("article_id").isNull()).groupBy(*STOCK_KEY).agg(winner).select(*STOCK_KEY, "_w.*")
    rows = rows.where(F.col("article_id").isNotNull()).select(*STOCK_KEY, *write).unionByName(unnamed)
    best = _grouped(rows, STOCK_KEY, STOCK_KEY, buckets, winner)
    extra = [F.col(f"_w.{c}").alias(c) for c in RANK_COLUMNS] if keep_rank else []
    extra += ["bucket"] if buckets else []
    return best.select(*STOCK_KEY, F.col("_w.qty").alias("qty"), F.col("_w.snapshot_ts").alias("snapshot_ts"), *extra)


def last_listed(stock: DataFrame, buckets: int | None = None) -> DataFrame:
    """When each warehouse last listed each article; ``buckets`` as for :func:`upsert`, but of the article."""
    rows = stock.where(F.col("article_id").isNotNull()).select("article_id", "warehouse_id", "snapshot_ts")
    return _grouped(rows, ["article_id", "warehouse_id"], ["article_id"], buckets, F.max("snapshot_ts").alias("snapshot_ts"))


def stock_upsert(stock: DataFrame, submissions: DataFrame) -> DataFrame:
    """Merge the submission log into the stock collection."""
    return upsert(ranked_stored(stock), ranked_log(submissions))


def stock_ingest(stock: DataFrame, submissions: DataFrame, items: DataFrame) -> DataFrame:
    """Merge the log and freshly stamped request items into the collection."""
    return upsert(ranked_stored(stock), ranked_log(submissions), ranked_requests(items))
