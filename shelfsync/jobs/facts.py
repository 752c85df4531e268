"""Jobs over the daily stock fact table: keys, merge, zeroing, export, audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.functions import integer_volume, snapshot_date
from shelfsync.operators import articles as ar
from shelfsync.operators import entities as en
from shelfsync.operators import facts as fx
from shelfsync.operators import flows as fl
from shelfsync.operators import snapshots as sn
from shelfsync.operators.history import snapshot_items
from shelfsync.plans.export import review, stage
from shelfsync.plans.run import run_stock_export
from shelfsync.session import checkpointer, new_run_dir
from shelfsync.sources.tables import load


def _pending_staged(t, zone: str = "UTC"):
    jobs = sn.pending_snapshots(t.stock, t.checkpoints)
    return jobs, stage(t.stock, jobs, zone)


def resolve_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Staged pending volumes in surrogate ids; unknown articles and warehouses drop out."""
    t = load(spark, root)
    _, staged = _pending_staged(t)
    return fx.resolve_keys(staged, t.dim_article, t.dim_warehouse)


def _slices(t, jobs: DataFrame) -> DataFrame:
    dated = jobs.withColumn("stock_date", snapshot_date("snapshot_ts"))
    return fx.slice_keys(dated, t.dim_warehouse)


def vanished_stock(spark: SparkSession, root: str) -> DataFrame:
    """Non-zero facts of each pending (date, warehouse) whose article left the snapshot."""
    t = load(spark, root)
    jobs, staged = _pending_staged(t)
    incoming = fx.resolve_keys(staged, t.dim_article, t.dim_warehouse)
    slices = _slices(t, jobs)
    touched, _ = fx.split_by_dates(t.warehouse_stock, slices)
    return fx.vanished(touched, slices, incoming, t.dim_article)


def daily_stock_merge(spark: SparkSession, root: str) -> DataFrame:
    """Next fact table after upserting the resolved pending volumes, with actions."""
    t = load(spark, root)
    jobs, staged = _pending_staged(t)
    incoming = fx.resolve_keys(staged, t.dim_article, t.dim_warehouse)
    touched, rest = fx.merge_and_zero(t.warehouse_stock, incoming, _slices(t, jobs), t.dim_article, zero=False)
    return fx.whole_table(touched, rest)


def zero_vanished_stock(spark: SparkSession, root: str) -> DataFrame:
    """Next fact table with the vanished facts of each pending snapshot set to 0."""
    t = load(spark, root)
    jobs, staged = _pending_staged(t)
    incoming = fx.resolve_keys(staged, t.dim_article, t.dim_warehouse)
    touched, rest = fx.merge_and_zero(t.warehouse_stock, incoming, _slices(t, jobs), t.dim_article, merge=False)
    return fx.whole_table(touched, rest)


def _rejects(t) -> DataFrame:
    return review(t.stock, t.checkpoints, t.warehouse, t.dim_warehouse, t.dim_article, materialize=checkpointer(t.spark)).rejects


def warehouse_stock_export(spark: SparkSession, root: str) -> DataFrame:
    """Export every pending snapshot into a fresh folder; the next fact table by external ids."""
    return run_stock_export(spark, new_run_dir(spark, "stock-export-tables"), root)[0]


def export_rejects(spark: SparkSession, root: str) -> DataFrame:
    """What an export leaves out: rejected warehouses and unresolvable rows."""
    return _rejects(load(spark, root))


def late_article_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Stock rows an export rejected for an unknown article, with the article once it has arrived."""
    t = load(spark, root)
    return ar.rejected_article_arrivals(_rejects(t), t.article)


def stock_checkpoint_advance(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Checkpoints written after an export: each exported warehouse marked at its snapshot."""
    return run_stock_export(spark, new_run_dir(spark, "stock-export-tables"), root, run_ts=run_ts)[1]


def daily_warehouse_totals(spark: SparkSession, root: str) -> DataFrame:
    """Volume and article counts per warehouse and day of the fact table."""
    t = load(spark, root)
    return fx.daily_totals(t.warehouse_stock, t.dim_warehouse)


def daily_stock_movement(spark: SparkSession, root: str) -> DataFrame:
    """Per warehouse and article, each fact date's volume against the previous recorded date."""
    return fx.daily_movement(load(spark, root).warehouse_stock)


def fact_stock_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Audit: facts of each warehouse's newest snapshot date that disagree with its stock."""
    t = load(spark, root)
    latest_rows = sn.snapshot_slice(t.stock, sn.latest_snapshot(t.stock))
    totals = sn.stock_by_article(latest_rows)
    wh = t.dim_warehouse.select(F.col("xid").alias("warehouse_id"), F.col("id").alias("warehouse"))
    art = t.dim_article.select(F.col("xid").alias("article_id"), F.col("id").alias("article"))
    expected = totals.join(wh, "warehouse_id").join(art, "article_id").select(
        "warehouse_id",
        "article_id",
        snapshot_date("snapshot_ts").alias("stock_date"),
        "warehouse",
        "article",
        integer_volume("qty").alias("expected"),
    )
    facts = t.warehouse_stock.select(
        "stock_date", "warehouse", "article", F.col("volume").alias("fact_volume"), F.lit(True).alias("has_fact")
    )
    joined = expected.join(facts, ["stock_date", "warehouse", "article"], "left")
    has_fact = F.coalesce(F.col("has_fact"), F.lit(False))
    return joined.where(~has_fact | ~F.col("expected").eqNullSafe(F.col("fact_volume"))).select(
        "warehouse_id", "article_id", "stock_date", "expected", "fact_volume", has_fact.alias("has_fact")
    )


def _article_totals(submissions: DataFrame) -> DataFrame:
    """Quantity per article of every logged snapshot, computed once for all that read it."""
    totals = snapshot_items(submissions, "warehouse_id", "snapshot_ts").groupBy("warehouse_id", "snapshot_ts", "article_id").agg(
        F.coalesce(F.sum("qty"), F.lit(0.0)).alias("qty")
    )
    return checkpointer(submissions.sparkSession)("totals", totals)


def warehouse_stock_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Facts rebuilt by replaying every logged snapshot in time order."""
    t = load(spark, root)
    return fx.replay_snapshots(_article_totals(t.stock_submissions), t.warehouse_stock, t.dim_article, t.dim_warehouse)


def scheduled_sync_replay(spark: SparkSession, root: str, run_times: list[dt.datetime] | None = None) -> DataFrame:
    """Facts that syncs at the given times would have left, by default one at every midnight (UTC)."""
    t = load(spark, root)
    log = sn.stamped(t.stock_submissions)
    if run_times is None:
        day = F.date_trunc("day", "snapshot_ts")
        # Midnights that follow no snapshot export nothing.
        runs = log.select(F.when(day == F.col("snapshot_ts"), day).otherwise(day + F.expr("INTERVAL 1 DAY")).alias("run_ts")).distinct()
    else:
        runs = spark.createDataFrame([(r,) for r in run_times], "run_ts timestamp")
    exported = fx.exported_snapshots(log, runs)
    kept = log.join(exported, ["warehouse_id", "snapshot_ts"], "left_semi")
    return fx.replay_snapshots(_article_totals(kept), t.warehouse_stock, t.dim_article, t.dim_warehouse)


def article_stock_balance(spark: SparkSession, root: str) -> DataFrame:
    """Every article's total stock on any day, also where warehouses sent nothing that day."""
    return fl.article_balance(load(spark, root).warehouse_stock)


def duplicate_article_merge(spark: SparkSession, root: str) -> DataFrame:
    """Facts in which articles that share barcodes count as one."""
    t = load(spark, root)
    return fx.merge_articles(t.warehouse_stock, en.duplicate_articles(t.article, t.article_submissions), t.dim_article)
