"""One whole sync run, as lazy plans over all warehouses.

Order: article sync, late-article reload, pending snapshots, fact export and
checkpoint advance.  Articles are always synced before jobs are listed, so a
snapshot exported in this run already sees the articles that arrived with it.

:func:`inventory_sync` only builds plans; :func:`run_inventory_sync` in
:mod:`shelfsync.plans.run` writes them, data first and checkpoints last.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.operators import articles as ar
from shelfsync.operators import checkpoints as ck
from shelfsync.operators import facts as fx
from shelfsync.operators import snapshots as sn
from shelfsync.plans.export import ExportResult, export

# Every (step, action) pair that run counts report, 0 when nothing happened.
COUNT_ROWS = [
    ("articles", "read"),
    ("articles", "insert"),
    ("articles", "update"),
    ("articles", "unchanged"),
    ("checkpoints", "reset"),
    ("jobs", "pending"),
    ("jobs", "rejected"),
    ("jobs", "exported"),
    ("staged", "kept"),
    ("staged", "dropped"),
    ("facts", "insert"),
    ("facts", "update"),
    ("facts", "zero"),
]


@dataclass
class ArticleSyncResult:
    delta: DataFrame
    dim_article: DataFrame     # next dimension, with action
    checkpoints: DataFrame     # with the Article mark advanced

    @property
    def inserted(self) -> DataFrame:
        return self.dim_article.where(F.col("action") == ar.INSERT).select(F.col("xid").alias("id"))


def article_sync(
    article: DataFrame,
    dim_article: DataFrame,
    checkpoints: DataFrame,
    initial_ts: dt.datetime | None = None,
) -> ArticleSyncResult:
    """Incremental article load and the next Article mark.

    Without an Article checkpoint every article is loaded, unless
    ``initial_ts`` gives a cut-off for that first run.
    """
    mark = ar.article_mark(checkpoints)
    if mark is None:
        mark = initial_ts
    delta = ar.incremental_scan(article, mark)
    merged = ar.dimension_merge(dim_article, delta)
    return ArticleSyncResult(delta, merged, ck.article_advance(checkpoints, delta))


@dataclass
class SyncResult:
    articles: ArticleSyncResult
    checkpoints_reset: DataFrame   # checkpoints after the late-article reload
    export: ExportResult
    checkpoints: DataFrame         # the next checkpoints, stock marks advanced

    @property
    def report(self) -> DataFrame:
        """Next fact table by external ids, with the action of each row."""
        return fx.by_external_ids(self.export.facts, self.articles.dim_article, self.export.dim_warehouse)


def inventory_sync(
    article: DataFrame,
    stock: DataFrame,
    checkpoints: DataFrame,
    warehouse: DataFrame,
    dim_article: DataFrame,
    dim_warehouse: DataFrame,
    warehouse_stock: DataFrame,
    run_ts: dt.datetime | None = None,
    initial_ts: dt.datetime | None = None,
    zone: str = "UTC",
) -> SyncResult:
    arts = article_sync(article, dim_article, checkpoints, initial_ts)
    reset = ck.reload_repair(stock, arts.checkpoints, arts.inserted)
    jobs = sn.pending_snapshots(stock, reset)
    ex = export(
        stock, reset, warehouse, dim_warehouse, arts.dim_article.drop("action"), warehouse_stock, jobs, zone=zone
    )
    next_cp = ck.stock_advance(reset, ex.exported, run_ts)
    return SyncResult(arts, reset, ex, next_cp)


def _count(df: DataFrame, step: str, action: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(step).alias("step"), F.lit(action).alias("action"), "row_count"
    )


def _count_by(df: DataFrame, step: str) -> DataFrame:
    return df.groupBy("action").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(step).alias("step"), "action", "row_count"
    )


def run_counts(spark: SparkSession, result: SyncResult) -> DataFrame:
    """Row counts of a sync per (step, action); every listed pair appears."""
    arts, ex = result.articles, result.export
    delta_ids = arts.delta.select(F.col("id").alias("xid"))
    removed = arts.checkpoints.join(result.checkpoints_reset.select("name"), "name", "left_anti")
    parts = [
        _count(arts.delta, "articles", "read"),
        _count_by(arts.dim_article.join(delta_ids, "xid", "left_semi"), "articles"),
        _count(removed, "checkpoints", "reset"),
        _count(ex.jobs, "jobs", "pending"),
        _count(ex.rejected, "jobs", "rejected"),
        _count(ex.exported, "jobs", "exported"),
        _count(ex.resolved, "staged", "kept"),
        _count(ex.dropped, "staged", "dropped"),
        _count_by(ex.facts_touched.where(F.col("action") != fx.UNCHANGED), "facts"),
    ]
    counted = parts[0]
    for p in parts[1:]:
        counted = counted.unionByName(p)
    skeleton = spark.createDataFrame(COUNT_ROWS, "step string, action string")
    return skeleton.join(counted, ["step", "action"], "left").select(
        "step", "action", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )
