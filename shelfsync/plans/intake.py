"""Taking in upload requests: rejects, the submission log and the stock collection.

Bodies are parsed once, into a staged table from which both items and rejects are read.  All results are
published together, so a run that fails leaves all tables as they were.

An item in the log names its request, so a request that was logged before adds nothing.  The log only
gets new files.  One that was provided in another folder than the one written to stays there, and the new
files continue it; only a log that jobs keep in that folder is copied, as they may replace its files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync import schemas
from shelfsync.operators import stock as st
from shelfsync.operators.keys import assign_ids, max_id
from shelfsync.sources import requests as rq
from shelfsync.sources.store import Draft
from shelfsync.sources.tables import Tables, has_table, load, table_path

SUBMISSIONS = "stock_submissions"


@dataclass
class Intake:
    items: DataFrame          # stamped items of all valid requests
    rejects: DataFrame
    stock: DataFrame | None   # the next stock collection


def stage_parsed(out: Draft, parsed: DataFrame) -> DataFrame:
    """Parsed requests, written once; ``_row`` tells them apart."""
    return out.stage("parsed", parsed.withColumn("_row", F.monotonically_increasing_id()))


def log_rows(out: Draft, log: DataFrame, parsed: DataFrame) -> DataFrame:
    """Items of requests that the log lacks, as its next rows.

    ``seq`` continues after the largest stored value, by receive time and then position.  Requests are
    put in order, not their items, which are many more.
    """
    valid = parsed.where(F.col("reason").isNull()).select("_row", "request_id", "received_at", F.size("_items").alias("_size"))
    # A request's items carry its receive time, so older parts of the log can't hold them.
    oldest = valid.agg(F.unix_micros(F.min("received_at"))).first()[0]
    recent = F.col("snapshot_ts").isNull() | (F.col("snapshot_ts") >= F.timestamp_micros(F.lit(oldest).cast("bigint")))
    logged = log.where(recent & F.col("request_id").isNotNull())
    new = valid.join(logged.select("request_id").distinct(), "request_id", "left_anti")
    ordered = new.withColumn("_order", F.struct("received_at", "request_id", "_row"))
    first = out.stage("first_seq", assign_ids(ordered, "_order", max_id(log, "seq"), "_first", "_size").select("_row", "_first"))
    items = rq.accepted(parsed.join(first, "_row"), "_first")
    return items.withColumn("seq", F.col("_first") + F.col("seq")).select(*schemas.LOGGED_ITEMS.fieldNames())


def add_to_log(out: Draft, t: Tables, parsed: DataFrame) -> None:
    """Add the items of parsed requests that the submission log lacks to it."""
    at = t.root_of(SUBMISSIONS)
    if not has_table(t.spark, t.roots[at], SUBMISSIONS, t.records[at]):
        out.append(SUBMISSIONS, log_rows(out, t.spark.createDataFrame([], schemas.LOGGED_ITEMS), parsed))
        return
    log = t.read(SUBMISSIONS, schemas.LOGGED_ITEMS)
    new = log_rows(out, log, parsed)
    if t.roots[at].rstrip("/") == out.root:
        out.append(SUBMISSIONS, new)
    elif SUBMISSIONS not in t.records[at]["tables"]:
        out.append(SUBMISSIONS, new, after=table_path(t.roots[at], SUBMISSIONS))
    else:
        out.write(SUBMISSIONS, log.unionByName(new))


def run_intake(spark: SparkSession, out_root: str, *read_roots: str, upsert: bool = True) -> Intake:
    """Write ``request_rejects``, the submission log and, with ``upsert``, the stock collection."""
    with Draft(spark, out_root, "intake") as out:
        t = load(spark, out_root, *read_roots)
        parsed = stage_parsed(out, rq.parse_requests(t.stock_requests))
        rejects = out.write("request_rejects", rq.rejected(parsed))
        items = rq.accepted(parsed)
        add_to_log(out, t, parsed)
        stock = None
        if upsert:
            stock = out.write_stock(t.ranked_stock(), st.ranked_log(t.stock_submissions), st.ranked_requests(items))
        out.publish()
    return Intake(items, rejects, stock)


def run_stock_upsert(spark: SparkSession, out_root: str, *read_roots: str) -> DataFrame:
    """Write the stock collection with the submission log merged in, and return it."""
    with Draft(spark, out_root, "stock-upsert") as out:
        t = load(spark, out_root, *read_roots)
        stock = out.write_stock(t.ranked_stock(), st.ranked_log(t.stock_submissions))
        out.publish()
    return stock
