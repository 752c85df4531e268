"""Snapshots: which warehouse snapshot is pending, and its per-article totals.

A snapshot is the set of stock rows sharing one (warehouse_id, snapshot_ts).
Each upload request is a warehouse's full stock at that time, so only the
newest snapshot of each warehouse counts; a warehouse is pending when that
snapshot is newer than its checkpoint.

Plans: the newest time per warehouse is a partial-then-final hash aggregate,
so a hot warehouse is combined map-side.  The slice of stock rows is a
left-semi join on (warehouse_id, snapshot_ts) against one row per warehouse;
adaptive execution broadcasts that side once its runtime size is small, and
splits a hot warehouse's partition otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.functions import integer_volume, newer_than, snapshot_date


def stamped(stock: DataFrame) -> DataFrame:
    """Stock rows that carry a snapshot time; everything else is kept as is."""
    return stock.where(F.col("snapshot_ts").isNotNull())


def latest_snapshot(stock: DataFrame) -> DataFrame:
    """Newest snapshot time per warehouse; unstamped rows are ignored."""
    return stamped(stock).groupBy("warehouse_id").agg(F.max("snapshot_ts").alias("snapshot_ts"))


def _checkpoint_marks(checkpoints: DataFrame) -> DataFrame:
    return checkpoints.select(
        F.col("name").alias("_cp_name"),
        F.col("group_name").alias("_cp_group"),
        F.col("last_ts").alias("_cp_last_ts"),
    )


def checkpoint_outer_join(latest: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Each warehouse's newest snapshot with its checkpoint, if it has one.

    The checkpoint is matched on its name alone, whatever its group.
    """
    cp = _checkpoint_marks(checkpoints)
    joined = latest.join(cp, latest["warehouse_id"] == cp["_cp_name"], "left")
    return joined.select(
        "warehouse_id",
        "snapshot_ts",
        F.col("_cp_name").isNotNull().alias("has_checkpoint"),
        F.col("_cp_group").alias("group_name"),
        F.col("_cp_last_ts").alias("last_ts"),
    )


def pending_snapshots(stock: DataFrame, checkpoints: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Warehouses whose newest snapshot is after their checkpoint, or that have none.

    Returns the jobs of a sync: (warehouse_id, snapshot_ts).  ``latest``, when
    given, is :func:`latest_snapshot` of ``stock`` already computed.
    """
    paired = checkpoint_outer_join(latest if latest is not None else latest_snapshot(stock), checkpoints)
    return paired.where(newer_than("snapshot_ts", "last_ts")).select("warehouse_id", "snapshot_ts")


def snapshot_slice(stock: DataFrame, jobs: DataFrame) -> DataFrame:
    """Stock rows of exactly each job's snapshot; older and stale rows drop out."""
    keys = jobs.select("warehouse_id", "snapshot_ts")
    rows = stamped(stock).join(keys, ["warehouse_id", "snapshot_ts"], "left_semi")
    return rows.select(*stock.columns)


def stock_by_article(rows: DataFrame) -> DataFrame:
    """Quantity summed over batches and the batch count, per snapshot and article.

    A null article_id is a group of its own; an all-null sum is 0.0 and the
    count includes rows with a null quantity.
    """
    return rows.groupBy("warehouse_id", "snapshot_ts", "article_id").agg(
        F.coalesce(F.sum("qty"), F.lit(0.0)).alias("qty"),
        F.count(F.lit(1)).alias("batch_count"),
    )


def stock_projection(totals: DataFrame, zone: str = "UTC") -> DataFrame:
    """Stage per-article totals for export: warehouse, article, date, INT volume.

    The volume is converted after summing, truncated toward zero, and null
    when it does not fit an INT; the date is the snapshot's, in ``zone``.
    """
    return totals.select(
        "warehouse_id",
        "article_id",
        snapshot_date("snapshot_ts", zone).alias("stock_date"),
        integer_volume("qty").alias("volume"),
        "snapshot_ts",
    )


def pending_totals(stock: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Flagship: per-article totals of every pending warehouse snapshot."""
    return stock_by_article(snapshot_slice(stock, pending_snapshots(stock, checkpoints)))


def stale_batches(stock: DataFrame) -> DataFrame:
    """Stamped stock rows older than their warehouse's newest snapshot.

    Their batch was missing from a later snapshot, so they kept an older
    stamp; exports never read them.
    """
    latest = latest_snapshot(stock).withColumnRenamed("snapshot_ts", "latest_ts")
    return (
        stamped(stock)
        .join(latest, "warehouse_id")
        .where(F.col("snapshot_ts") < F.col("latest_ts"))
        .select("warehouse_id", "article_id", "stock_batch", "snapshot_ts", "latest_ts")
    )


def _distinct_log_rows(submissions: DataFrame, *columns: str) -> DataFrame:
    """The submission log with redelivered rows (same seq) counted once, in the columns needed.

    A redelivered row is a whole-row copy, so ``distinct`` over the columns
    keeps one; grouping on the columns themselves runs as a hash aggregate.
    """
    return submissions.select("seq", "warehouse_id", "snapshot_ts", *columns).distinct()


def snapshot_history(submissions: DataFrame) -> DataFrame:
    """Every snapshot in the submission log: items, articles, quantity, gaps.

    A snapshot is one upload, so its rows are brought together once and all counts are made there.  Rows
    without a time are one group for each warehouse, of any size; they are combined in steps.
    """
    def summary(log: DataFrame) -> DataFrame:
        return _distinct_log_rows(log, "article_id", "qty").groupBy("warehouse_id", "snapshot_ts").agg(
            F.count(F.lit(1)).alias("item_count"),
            F.countDistinct("article_id").alias("article_count"),
            F.coalesce(F.sum("qty"), F.lit(0.0)).alias("total_qty"),
            F.count(F.when(F.col("qty").isNull(), F.lit(1))).alias("null_qty_count"),
        )

    uploads = stamped(submissions).repartition("warehouse_id", "snapshot_ts")
    return summary(uploads).unionByName(summary(submissions.where("snapshot_ts is null")))


def snapshot_gaps(submissions: DataFrame) -> DataFrame:
    """Each logged snapshot with the previous snapshot of its warehouse and the gap between them.

    Monitoring: a warehouse whose gaps grow has stopped sending on time.  The
    log is first reduced to one row per snapshot (a partial aggregate before
    the shuffle), so the per-warehouse window only orders snapshot times.
    """
    snaps = stamped(submissions).groupBy("warehouse_id", "snapshot_ts").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("warehouse_id").orderBy("snapshot_ts")
    previous = F.lag("snapshot_ts").over(w)
    gap = (F.unix_micros(F.col("snapshot_ts")) - F.unix_micros(F.col("previous_ts"))) / F.lit(1_000_000.0)
    return snaps.select("warehouse_id", "snapshot_ts", previous.alias("previous_ts")).withColumn(
        "gap_seconds", gap
    )


def superseded_snapshots(submissions: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Snapshots after the checkpoint that a newer snapshot hides from every sync."""
    rows = stamped(_distinct_log_rows(submissions))
    snaps = rows.groupBy("warehouse_id", "snapshot_ts").agg(F.count(F.lit(1)).alias("row_count"))
    newest = snaps.groupBy("warehouse_id").agg(F.max("snapshot_ts").alias("_newest"))
    cp = _checkpoint_marks(checkpoints)
    return (
        snaps.join(newest, "warehouse_id")
        .where(F.col("snapshot_ts") < F.col("_newest"))
        .join(cp, F.col("warehouse_id") == cp["_cp_name"], "left")
        .where(newer_than("snapshot_ts", "_cp_last_ts"))
        .select("warehouse_id", "snapshot_ts", "row_count")
    )


def checkpoint_lag(stock: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """How far each warehouse's checkpoint trails its newest snapshot."""
    paired = checkpoint_outer_join(latest_snapshot(stock), checkpoints)
    lag = F.floor(
        (F.unix_micros("snapshot_ts") - F.unix_micros("last_ts")) / F.lit(1_000_000)
    ).cast("bigint")
    status = (
        F.when(~F.col("has_checkpoint"), F.lit("none"))
        .when(F.col("last_ts").isNull(), F.lit("unset"))
        .when(F.col("last_ts") < F.col("snapshot_ts"), F.lit("behind"))
        .when(F.col("last_ts") == F.col("snapshot_ts"), F.lit("current"))
        .otherwise(F.lit("ahead"))
    )
    return paired.select(
        "warehouse_id",
        F.col("snapshot_ts").alias("latest_ts"),
        "last_ts",
        lag.alias("lag_seconds"),
        status.alias("status"),
    )
