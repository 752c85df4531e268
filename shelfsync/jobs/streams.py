"""Streaming jobs run to completion over the given tables.

Each job starts its streaming query with ``availableNow``, so it handles
everything that is in the source and stops, with its sink and checkpoint in
a fresh folder under the shared work folder; it then returns the sink's
contents.  Started again on the same checkpoint, a query continues where it
stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync import schemas
from shelfsync.operators import facts as fx
from shelfsync.session import new_run_dir
from shelfsync.sources.tables import load, read_table
from shelfsync.streaming import changes as ch
from shelfsync.streaming import feeds
from shelfsync.streaming import requests as rs
from shelfsync.streaming.sync import start_continuous_sync


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    run = new_run_dir(spark, job)
    return f"{run}/out", f"{run}/checkpoint"


def change_feed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Events of the stock, article and checkpoint collections, each once."""
    out, cp = _folders(spark, "change-feed")
    ch.start_change_feed(spark, root, out, cp).awaitTermination()
    return spark.read.schema(schemas.CHANGES).parquet(out)


def sync_trigger_union(spark: SparkSession, root: str) -> DataFrame:
    """Events that start a sync: stock and article changes, checkpoint deletions."""
    out, cp = _folders(spark, "sync-triggers")
    ch.start_sync_triggers(spark, root, out, cp).awaitTermination()
    return spark.read.parquet(out).select(*feeds.TRIGGER_COLUMNS)


def debounced_change_bursts(spark: SparkSession, root: str, gap: str = ch.DEFAULT_GAP) -> DataFrame:
    """Bursts of sync triggers per watcher that have fired."""
    out, cp = _folders(spark, "bursts")
    ch.start_bursts(spark, root, out, cp, gap=gap).awaitTermination()
    return ch.read_bursts(spark, out, gap)


def stock_request_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stamped items of every valid request, ingested as a stream."""
    out, cp = _folders(spark, "request-stream")
    rs.start_request_ingest(spark, root, out, cp).awaitTermination()
    return read_table(spark, out, "request_items")


def stock_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stock collection after upserting the request stream into the stored state."""
    out, cp = _folders(spark, "stock-stream")
    rs.start_stock_upsert(spark, root, out, cp).awaitTermination()
    return read_table(spark, out, "stock")


def continuous_stock_sync(spark: SparkSession, root: str) -> DataFrame:
    """Catch up, then sync after the pending changes and requests; the final facts."""
    run = new_run_dir(spark, "continuous-sync")
    tables = f"{run}/tables"
    start_continuous_sync(spark, root, tables, f"{run}/checkpoint", available_now=True).awaitTermination()
    t = load(spark, tables, root)
    return fx.by_external_ids(t.warehouse_stock.withColumn("action", F.lit(fx.UNCHANGED)), t.dim_article,
                              t.dim_warehouse).drop("action")
