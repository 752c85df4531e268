"""Jobs over the stock collection, the submission log and the checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsync.functions import snapshot_date
from shelfsync.operators import articles as ar
from shelfsync.operators import flows as fl
from shelfsync.operators import history as hs
from shelfsync.operators import snapshots as sn
from shelfsync.sources.tables import entity_scan, load


def scan_entity(spark: SparkSession, root: str, entity: str = "stock") -> DataFrame:
    """Read one source collection under its declared schema."""
    return entity_scan(spark, root, entity)


def stamped_stock(spark: SparkSession, root: str) -> DataFrame:
    """Stock rows that carry a snapshot time."""
    return sn.stamped(load(spark, root).stock)


def latest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Newest snapshot time per warehouse."""
    return sn.latest_snapshot(load(spark, root).stock)


def checkpoint_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each warehouse's newest snapshot beside its checkpoint, if any."""
    t = load(spark, root)
    return sn.checkpoint_outer_join(sn.latest_snapshot(t.stock), t.checkpoints)


def pending_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Warehouses with a snapshot newer than their checkpoint: the jobs of a sync."""
    t = load(spark, root)
    return sn.pending_snapshots(t.stock, t.checkpoints)


def pending_slice(spark: SparkSession, root: str) -> DataFrame:
    """Stock rows of exactly the pending snapshot of each pending warehouse."""
    t = load(spark, root)
    return sn.snapshot_slice(t.stock, sn.pending_snapshots(t.stock, t.checkpoints))


def pending_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-article quantity and batch count of every pending snapshot."""
    t = load(spark, root)
    return sn.pending_totals(t.stock, t.checkpoints)


def staged_volumes(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    """Pending totals staged for export: warehouse, article, date and INT volume."""
    t = load(spark, root)
    staged = sn.stock_projection(sn.pending_totals(t.stock, t.checkpoints), zone)
    return staged.select("warehouse_id", "article_id", "stock_date", "volume")


def integer_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Pending totals converted to INT volumes after summing."""
    return staged_volumes(spark, root).select("warehouse_id", "article_id", "volume")


def snapshot_dates(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    """Calendar date of each stamped stock row's snapshot in ``zone``."""
    return sn.stamped(load(spark, root).stock).select(
        "warehouse_id", "article_id", "stock_batch", snapshot_date("snapshot_ts", zone).alias("stock_date")
    )


def stale_batches(spark: SparkSession, root: str) -> DataFrame:
    """Audit: stock rows left behind by a later snapshot of their warehouse."""
    return sn.stale_batches(load(spark, root).stock)


def snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """Summary of every snapshot in the submission log."""
    return sn.snapshot_history(load(spark, root).stock_submissions)


def snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Time since the previous snapshot of the same warehouse, for every logged snapshot."""
    return sn.snapshot_gaps(load(spark, root).stock_submissions)


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each logged snapshot added, removed and changed; a sudden loss hints at an incomplete upload."""
    return hs.snapshot_changes(load(spark, root).stock_submissions)


def stockout_periods(spark: SparkSession, root: str) -> DataFrame:
    """When each warehouse had run out of an article it stocked before, and when stock returned."""
    return hs.stockout_periods(load(spark, root).stock_submissions)


def batch_trace(spark: SparkSession, root: str) -> DataFrame:
    """For a recall: where each article batch is or was, from when to when, and how much is left."""
    return hs.batch_trace(load(spark, root).stock_submissions)


def stock_cover(spark: SparkSession, root: str) -> DataFrame:
    """How many days each warehouse's stock of an article lasts at its past rate of use, to reorder in time."""
    return fl.stock_cover(load(spark, root).stock_submissions)


def batch_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Goods that left one warehouse and reached another, batch by batch, and those that never arrived."""
    return fl.batch_transfers(load(spark, root).stock_submissions)


def warehouse_space_history(spark: SparkSession, root: str) -> DataFrame:
    """Space that each warehouse's stock took at every snapshot."""
    t = load(spark, root)
    return fl.space_history(t.stock_submissions, t.article_history)


def superseded_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Audit: logged snapshots that a newer one hides from every sync."""
    t = load(spark, root)
    return sn.superseded_snapshots(t.stock_submissions, t.checkpoints)


def checkpoint_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far each warehouse's checkpoint trails its newest snapshot."""
    t = load(spark, root)
    return sn.checkpoint_lag(t.stock, t.checkpoints)


def newer_than_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every stock row of a known article, flagged when the article is newer."""
    t = load(spark, root)
    return ar.late_flags(t.article, t.stock)

