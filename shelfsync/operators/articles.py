"""Article dimension: incremental scan, type-1 merge and late articles.

The delta is every article written strictly after the ``Article`` checkpoint.
The mark is one scalar, read once and put into the plan as a literal so that
the filter reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.functions import (
    article_changed,
    barcodes_json,
    measure_default,
    newer_than,
    piece_volume_decimal,
)
from shelfsync.operators.keys import assign_ids, max_id
from shelfsync.schemas import ARTICLE_MARK

DIM_COLUMNS = ["id", "xid", "name", "code", "barcodes", "package_rel", "piece_volume", "device_cts"]
INSERT, UPDATE, UNCHANGED = "insert", "update", "unchanged"


def article_mark(checkpoints: DataFrame) -> dt.datetime | None:
    """last_ts of the checkpoint named 'Article' (any group), or None."""
    row = (
        checkpoints.where(F.col("name") == ARTICLE_MARK)
        .agg(F.max("last_ts").alias("m"))
        .first()
    )
    return row["m"] if row else None


def incremental_scan(article: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Articles with ts strictly after ``mark``; all of them when there is no mark."""
    if mark is None:
        return article
    return article.where(F.col("ts") > F.lit(mark))


def article_delta(article: DataFrame, checkpoints: DataFrame) -> DataFrame:
    return incremental_scan(article, article_mark(checkpoints))


def high_water_mark(delta: DataFrame) -> DataFrame:
    """One row: the greatest ts in the delta, null when there is none."""
    return delta.agg(F.max("ts").alias("last_ts"))


def dimension_values(delta: DataFrame) -> DataFrame:
    """The values a delta article writes to the dimension, keyed by xid."""
    return delta.select(
        F.col("id").alias("xid"),
        "name",
        "code",
        barcodes_json("barcodes").alias("barcodes"),
        measure_default("package_rel").alias("package_rel"),
        measure_default("piece_volume").alias("piece_volume"),
        F.col("cts").alias("device_cts"),
    )


def _compared(prefix: str) -> list:
    return [
        F.col(f"{prefix}name"),
        F.col(f"{prefix}code"),
        F.col(f"{prefix}barcodes"),
        F.col(f"{prefix}package_rel"),
        piece_volume_decimal(F.col(f"{prefix}piece_volume")),
    ]


def changed_flags(article: DataFrame, dim_article: DataFrame) -> DataFrame:
    """Per article present in the dimension: do the compared columns differ?"""
    new = dimension_values(article).select(
        "xid", *[F.col(c).alias(f"n_{c}") for c in ("name", "code", "barcodes", "package_rel", "piece_volume")]
    )
    joined = new.join(dim_article.select("xid", "name", "code", "barcodes", "package_rel", "piece_volume"), "xid")
    return joined.select("xid", article_changed(_compared("n_"), _compared("")).alias("changed"))


def dimension_merge(dim_article: DataFrame, delta: DataFrame) -> DataFrame:
    """Type-1 merge on xid: insert new, update changed, keep the rest.

    One full outer join of the dimension with the delta.  Matched rows keep
    their surrogate id; unmatched delta rows get new ids above the largest
    one.  Nothing is deleted.  The result carries ``action``.
    """
    new = dimension_values(delta)
    new = new.select("xid", *[F.col(c).alias(f"n_{c}") for c in new.columns if c != "xid"])
    old = dim_article.select(*DIM_COLUMNS).withColumn("_in_dim", F.lit(True))
    joined = old.join(new.withColumn("_in_delta", F.lit(True)), "xid", "full_outer")
    changed = article_changed(_compared("n_"), _compared(""))
    action = (
        F.when(F.col("_in_dim").isNull(), F.lit(INSERT))
        .when(F.col("_in_delta").isNotNull() & changed, F.lit(UPDATE))
        .otherwise(F.lit(UNCHANGED))
    )
    joined = joined.withColumn("action", action)
    take_new = F.col("action") != F.lit(UNCHANGED)
    values = [
        F.when(take_new, F.col(f"n_{c}")).otherwise(F.col(c)).alias(c)
        for c in ("name", "code", "barcodes", "package_rel", "piece_volume", "device_cts")
    ]
    merged = joined.select("id", "xid", *values, "action")
    inserts = assign_ids(merged.where(F.col("action") == INSERT).drop("id"), "xid", max_id(dim_article))
    kept = merged.where(F.col("action") != INSERT)
    return kept.unionByName(inserts.select(*DIM_COLUMNS, "action"))


def late_rows(article: DataFrame, stock: DataFrame) -> DataFrame:
    """Stock rows stamped before their article was created (or not stamped).

    An inner equi-join on the article id with the lateness test as a residual
    condition; stale, unstamped and null-quantity rows count.
    """
    created = article.where(F.col("cts").isNotNull()).select(F.col("id").alias("_aid"), "cts")
    joined = stock.join(created, stock["article_id"] == created["_aid"])
    return joined.where(newer_than("cts", "snapshot_ts")).select(
        "warehouse_id", "article_id", "stock_batch", "snapshot_ts", "cts"
    )


def late_flags(article: DataFrame, stock: DataFrame) -> DataFrame:
    """Every stock row with a known article, flagged when the article is newer."""
    created = article.select(F.col("id").alias("_aid"), "cts")
    joined = stock.join(created, stock["article_id"] == created["_aid"])
    return joined.select(
        "warehouse_id", "article_id", "stock_batch", newer_than("cts", "snapshot_ts").alias("late")
    )


def late_summary(late: DataFrame) -> DataFrame:
    """Count of late rows and their newest stamp, per warehouse."""
    return late.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("late_count"), F.max("snapshot_ts").alias("snapshot_ts")
    )


def stale_checkpoints(summary: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Warehouses whose newest late row is after their checkpoint.

    Warehouses without a checkpoint drop out (inner join on the name).
    """
    cp = checkpoints.select(F.col("name").alias("_cp_name"), "last_ts")
    joined = summary.join(cp, summary["warehouse_id"] == cp["_cp_name"])
    return joined.where(newer_than("snapshot_ts", "last_ts")).select(
        "warehouse_id", "late_count", "snapshot_ts", "last_ts"
    )


def orphan_dimension_articles(dim_article: DataFrame, article: DataFrame) -> DataFrame:
    """Dimension rows whose source article no longer exists."""
    ids = article.select(F.col("id").alias("xid"))
    return dim_article.join(ids, "xid", "left_anti").select("id", "xid", "name")


def rejected_article_arrivals(rejects: DataFrame, article: DataFrame) -> DataFrame:
    """Rows an export rejected for an unknown article, paired with that article if it has arrived.

    The source articles are first reduced to one row per id (first creation,
    last write, number of versions) so that repeated ids never multiply a
    reject; the reduction and the join both key on the article id, so the
    aggregate's partitioning is reused by the join.  ``arrived`` says the
    source now holds the article, so the next article sync brings it into the
    dimension; ``created_after_snapshot`` says the stock was counted before the
    article existed at the source.
    """
    unknown = rejects.where(F.col("reason") == F.lit("unknown_article")).select(
        "warehouse_id", "snapshot_ts", "article_id"
    )
    versions = article.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("_aid")).agg(
        F.min("cts").alias("article_cts"),
        F.max("ts").alias("article_ts"),
        F.count(F.lit(1)).alias("article_versions"),
    )
    joined = unknown.join(versions, unknown["article_id"] == versions["_aid"], "left")
    return joined.select(
        "warehouse_id",
        "snapshot_ts",
        "article_id",
        "article_cts",
        "article_ts",
        F.coalesce(F.col("article_versions"), F.lit(0)).alias("article_versions"),
        F.col("_aid").isNotNull().alias("arrived"),
        newer_than("article_cts", "snapshot_ts").alias("created_after_snapshot"),
    )
