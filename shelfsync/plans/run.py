"""Running a sync: compute every next table, write it once, and publish all of them together.

A run reads its inputs from one or more folders (the first that holds a table
wins) and writes the tables it changes into ``out_root``.  When ``out_root``
is also where the current tables live, the run updates them in place;
otherwise it leaves the inputs untouched and ``out_root`` receives complete
next tables.

Every intermediate that several steps read (the jobs, the staged totals) is
written to the run's work folder under the shared one and read back, and so
are next tables from their final place.  That makes each step see one fixed
result and cuts the lineage.  Data is written first and checkpoints last, and
nothing counts before the run publishes, so a run that fails at any point
leaves all tables as they were.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.operators import articles as ar
from shelfsync.operators import checkpoints as ck
from shelfsync.operators import entities as en
from shelfsync.operators import facts as fx
from shelfsync.operators import snapshots as sn
from shelfsync.operators import warehouses as wh
from shelfsync.plans.export import UNKNOWN_WAREHOUSE, export
from shelfsync.plans.sync import ArticleSyncResult, SyncResult, article_sync, run_counts
from shelfsync.sources.store import FACTS, Draft
from shelfsync.sources.tables import has_table, load, read_table


@dataclass
class SyncRun:
    draft: Draft
    report: DataFrame        # next facts by external ids, with action
    dim_article: DataFrame   # next article dimension, with action
    rejects: DataFrame
    counts: DataFrame
    checkpoints: DataFrame


def _keeper(out: Draft):
    """Writes what an export materialises: the warehouse dimension as a table, the rest as intermediates."""
    return lambda name, df: (out.write if name == "dim_warehouse" else out.stage)(name, df)


def run_article_intake(spark: SparkSession, out_root: str, *read_roots: str) -> DataFrame:
    """Write the next article collection from uploaded articles; returns it with each row's action."""
    with Draft(spark, out_root, "article-intake") as out:
        t = load(spark, out_root, *read_roots)
        article = out.write("article", en.article_intake(t.article, t.article_submissions))
        out.publish()
    return article


def run_article_sync(
    spark: SparkSession,
    out_root: str,
    *read_roots: str,
    initial_ts: dt.datetime | None = None,
) -> DataFrame:
    """Write the next article dimension and the advanced Article checkpoint.

    Returns the next dimension with each row's action.  Without new articles
    neither table is written, unless ``out_root`` lacks it.
    """
    with Draft(spark, out_root, "article-sync") as out:
        t = load(spark, out_root, *read_roots)
        arts = article_sync(t.article, t.dim_article, t.checkpoints, initial_ts)
        moved = not arts.delta.isEmpty()
        written = {name: (out.write if moved or not has_table(spark, out_root, name) else out.stage)(name, df)
                   for name, df in (("dim_article", arts.dim_article), ("checkpoints", arts.checkpoints))}
        if out.made:
            out.publish()
    return written["dim_article"]


def run_inventory_sync(
    spark: SparkSession,
    out_root: str,
    *read_roots: str,
    run_ts: dt.datetime | None = None,
    initial_ts: dt.datetime | None = None,
    zone: str = "UTC",
) -> SyncRun:
    """One whole sync of every warehouse, published to ``out_root``.

    Steps: article sync; late-article reload (repair rule) for the articles
    it inserted; pending snapshots on the resulting checkpoints; fact export
    with the new article dimension; stock checkpoints advanced to the exported
    snapshot times (or ``run_ts``).  Writes, in order: article and warehouse
    dimensions, facts, rejects, run counts and, last, checkpoints.
    """
    with Draft(spark, out_root, "inventory-sync") as out:
        t = load(spark, out_root, *read_roots)
        arts = article_sync(t.article, t.dim_article, t.checkpoints, initial_ts)
        dim_article = out.write("dim_article", arts.dim_article)
        inserted = dim_article.where(F.col("action") == ar.INSERT).select(F.col("xid").alias("id"))
        # One aggregate over the whole stock collection serves both the reload and the job list.
        latest = out.stage("latest", sn.latest_snapshot(t.stock))
        listing = out.listing(inserted)
        reset = out.stage("checkpoints_reset", ck.reload_repair(t.stock if listing is None else listing, arts.checkpoints, inserted, latest))
        jobs = out.stage("jobs", sn.pending_snapshots(t.stock, reset, latest))

        ex = export(
            t.stock, reset, t.warehouse, t.dim_warehouse, dim_article.drop("action"), t.warehouse_stock, jobs,
            zone=zone, materialize=_keeper(out),
        )
        ex = replace(ex, facts_touched=out.write_facts(ex.facts_touched, ex.facts_rest))
        advanced = ck.stock_advance(reset, ex.exported, run_ts)
        result = SyncResult(ArticleSyncResult(arts.delta, dim_article, arts.checkpoints), reset, ex, advanced)
        rejects = out.write("rejects", ex.rejects)
        counts = out.write("run_counts", run_counts(spark, result))
        checkpoints = out.write("checkpoints", advanced)
        out.publish()
    return SyncRun(out, fx.by_external_ids(ex.facts, dim_article, ex.dim_warehouse), dim_article, rejects, counts, checkpoints)


def run_stock_export(
    spark: SparkSession, out_root: str, *read_roots: str, run_ts: dt.datetime | None = None, zone: str = "UTC"
) -> tuple[DataFrame, DataFrame]:
    """Export every pending snapshot with the article dimension as it is.

    Writes the warehouse dimension, the facts, ``rejects`` and, last, the checkpoints.  Returns the
    next facts by external ids with each row's action, and the next checkpoints.
    """
    with Draft(spark, out_root, "stock-export") as out:
        t = load(spark, out_root, *read_roots)
        ex = export(t.stock, t.checkpoints, t.warehouse, t.dim_warehouse, t.dim_article, t.warehouse_stock,
                    zone=zone, materialize=_keeper(out))
        ex = replace(ex, facts_touched=out.write_facts(ex.facts_touched, ex.facts_rest))
        out.write("rejects", ex.rejects)
        checkpoints = out.write("checkpoints", ck.stock_advance(t.checkpoints, ex.exported, run_ts))
        out.publish()
    return fx.by_external_ids(ex.facts, t.dim_article, ex.dim_warehouse), checkpoints


def publish_daily_stock(spark: SparkSession, out_root: str, *read_roots: str, zone: str = "UTC") -> DataFrame:
    """Merge and zero the facts of every pending snapshot and publish them.

    The dimensions are used as they are: no warehouse is inserted, and
    pending warehouses the target lacks are skipped.  Only dates with an
    insert, update or zero are rewritten when the fact table lives under
    ``out_root``; returns the published table read back.
    """
    with Draft(spark, out_root, "daily-stock-publish") as out:
        t = load(spark, out_root, *read_roots)
        ex = export(
            t.stock, t.checkpoints, t.warehouse, t.dim_warehouse, t.dim_article, t.warehouse_stock,
            insert_warehouses=False, zone=zone, materialize=out.stage,
        )
        out.write_facts(ex.facts_touched, ex.facts_rest)
        out.publish()
    return read_table(spark, out_root, FACTS)


def run_warehouse_insert(spark: SparkSession, out_root: str, *read_roots: str) -> tuple[DataFrame, DataFrame]:
    """Add pending warehouses that the dimension lacks, and report those unknown to the source as ``rejects``.

    Returns the next dimension with each row's action, and the rejects.
    """
    with Draft(spark, out_root, "warehouse-insert") as out:
        t = load(spark, out_root, *read_roots)
        jobs = out.stage("jobs", sn.pending_snapshots(t.stock, t.checkpoints))
        dimension, missing = wh.dimension_insert(t.dim_warehouse, jobs, t.warehouse)
        missing = missing.select("warehouse_id", "snapshot_ts", F.lit(None).cast("string").alias("article_id"), F.lit(UNKNOWN_WAREHOUSE).alias("reason"))
        written = out.write("dim_warehouse", dimension), out.write("rejects", missing)
        out.publish()
    return written
