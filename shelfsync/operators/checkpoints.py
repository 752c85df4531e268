"""Checkpoint table: one high-water mark per warehouse and one for articles.

Checkpoints are matched by name alone, whatever their group; 'Article' is a
reserved name.  Each operator returns the whole next table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.operators import articles
from shelfsync.operators.snapshots import latest_snapshot, snapshot_slice
from shelfsync.schemas import ARTICLE_MARK

STOCK_GROUP = "Stock"
ARTICLE_GROUP = "Article"
CP_COLUMNS = ["name", "group_name", "last_ts"]


def _replace(checkpoints: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert rows by name: drop any row of the same name, then add the new one."""
    names = new_rows.select("name")
    return checkpoints.select(*CP_COLUMNS).join(names, "name", "left_anti").unionByName(new_rows.select(*CP_COLUMNS))


def stock_advance(checkpoints: DataFrame, exported: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Move each exported warehouse's checkpoint to the snapshot it exported.

    With ``run_ts`` every exported warehouse gets that time instead.
    """
    last = F.lit(run_ts).cast("timestamp") if run_ts is not None else F.col("snapshot_ts")
    rows = exported.select(
        F.col("warehouse_id").alias("name"), F.lit(STOCK_GROUP).alias("group_name"), last.alias("last_ts")
    )
    return _replace(checkpoints, rows)


def article_advance(checkpoints: DataFrame, delta: DataFrame) -> DataFrame:
    """Move the Article mark to the delta's high-water mark; nothing for an empty delta."""
    mark = articles.high_water_mark(delta).where(F.col("last_ts").isNotNull())
    rows = mark.select(F.lit(ARTICLE_MARK).alias("name"), F.lit(ARTICLE_GROUP).alias("group_name"), "last_ts")
    return _replace(checkpoints, rows)


def invalidate(checkpoints: DataFrame, names: DataFrame) -> DataFrame:
    """Remove checkpoints whose name is in ``names`` (a one-column DataFrame)."""
    keys = names.select(F.col(names.columns[0]).alias("name")).where(F.col("name").isNotNull())
    return checkpoints.join(keys.distinct(), "name", "left_anti").select(*CP_COLUMNS)


def invalidate_names(checkpoints: DataFrame, names: list[str]) -> DataFrame:
    """:func:`invalidate` for a short list of names given as values."""
    if not names:
        return checkpoints.select(*CP_COLUMNS)
    return checkpoints.where(~F.col("name").isin(list(set(names)))).select(*CP_COLUMNS)


def reload_literal(article: DataFrame, stock: DataFrame, checkpoints: DataFrame, delta: DataFrame) -> DataFrame:
    """Reset checkpoints of warehouses whose newest late row is after the mark.

    This is the rule as the source system states it.  It runs only after a
    non-empty article delta.
    """
    if delta.isEmpty():
        return checkpoints.select(*CP_COLUMNS)
    summary = articles.late_summary(articles.late_rows(article, stock))
    stale = articles.stale_checkpoints(summary, checkpoints)
    return invalidate(checkpoints, stale.select("warehouse_id"))


def inserted_articles(delta: DataFrame, dim_article: DataFrame) -> DataFrame:
    """Delta articles that the dimension does not know yet."""
    known = dim_article.select(F.col("xid").alias("id"))
    return delta.select("id").join(known, "id", "left_anti")


def reload_repair(
    stock: DataFrame, checkpoints: DataFrame, inserted: DataFrame, latest: DataFrame | None = None
) -> DataFrame:
    """Reset checkpoints of warehouses whose newest snapshot holds a newly inserted article.

    Those snapshots were exported before the article existed in the target,
    so its stock was dropped; resetting makes the warehouse pending again.
    ``latest``, when given, is the newest snapshot per warehouse already computed.
    """
    latest_rows = snapshot_slice(stock, latest if latest is not None else latest_snapshot(stock))
    ids = inserted.select(F.col("id").alias("article_id"))
    hit = latest_rows.join(ids, "article_id", "left_semi").select("warehouse_id").distinct()
    return invalidate(checkpoints, hit)
