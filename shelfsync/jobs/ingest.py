"""Jobs that turn raw upload requests into stock items, log rows and the stock collection.

Jobs that write do so in a fresh folder of their own; the given folder is never changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsync.plans.intake import run_intake, run_stock_upsert
from shelfsync.session import new_run_dir
from shelfsync.sources import requests as rq
from shelfsync.sources.tables import load, read_table


def request_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Upload requests whose body cannot be read as stock items, with the reason."""
    return rq.request_rejects(load(spark, root).stock_requests)


def payload_items(spark: SparkSession, root: str) -> DataFrame:
    """Items of every valid request body with their position, before stamping."""
    return rq.payload_items(load(spark, root).stock_requests).select(
        "request_id", "seq", "warehouse_id", "article_id", "stock_batch", "qty", "client_ts"
    )


def stamped_payload(spark: SparkSession, root: str) -> DataFrame:
    """Each item's client timestamp beside the server stamp that replaces it."""
    items = rq.stamp(rq.payload_items(load(spark, root).stock_requests))
    return items.select("request_id", "seq", "client_ts", "snapshot_ts")


def request_items(spark: SparkSession, root: str) -> DataFrame:
    """Log the stamped items of every valid request, set rejects aside, and return the items."""
    return run_intake(spark, new_run_dir(spark, "request-tables"), root, upsert=False).items


def submission_log(spark: SparkSession, root: str) -> DataFrame:
    """The submission log after the items of upload requests were added to it."""
    out = new_run_dir(spark, "request-tables")
    run_intake(spark, out, root, upsert=False)
    return read_table(spark, out, "stock_submissions")


def stock_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Write the stock collection with the submission log merged in, last write per key."""
    return run_stock_upsert(spark, new_run_dir(spark, "stock-tables"), root)


def stock_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The whole intake: rejects, log and the next stock collection, which is returned."""
    return run_intake(spark, new_run_dir(spark, "stock-tables"), root).stock
