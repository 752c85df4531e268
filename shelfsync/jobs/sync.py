"""Jobs that run a whole sync step and write its tables.

Each job reads the given folder, writes the next tables into a fresh folder
of its own under the shared work folder (``spark.checkpoint.dir``), and
returns what it wrote, read back.  The given folder is never changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.plans.intake import run_intake
from shelfsync.plans.run import publish_daily_stock, run_article_intake, run_article_sync, run_inventory_sync
from shelfsync.session import new_run_dir
from shelfsync.sources.store import adopt_facts
from shelfsync.sources.tables import read_table


def inventory_sync(spark: SparkSession, root: str) -> DataFrame:
    """One whole sync; the next fact table by external ids with each row's action."""
    return run_inventory_sync(spark, new_run_dir(spark, "inventory-sync-tables"), root).report


def sync_run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per step and action of one whole sync."""
    return run_inventory_sync(spark, new_run_dir(spark, "inventory-sync-tables"), root).counts


def sync_run_history(spark: SparkSession, root: str, runs: int = 2) -> DataFrame:
    """Run counts of successive syncs, each on the tables the one before wrote.

    Monitoring for a scheduled sync: after the first run only warehouses that
    stay rejected are pending again, and nothing else changes.
    """
    out = new_run_dir(spark, "sync-history-tables")
    history = None
    for run in range(1, runs + 1):
        counts = run_inventory_sync(spark, out, root).counts.select(F.lit(run).alias("run"), "*")
        history = counts if history is None else history.unionByName(counts)
    return history


def article_sync(spark: SparkSession, root: str) -> DataFrame:
    """Incremental article load: the next article dimension with each row's action."""
    return run_article_sync(spark, new_run_dir(spark, "article-sync-tables"), root)


def article_intake(spark: SparkSession, root: str) -> DataFrame:
    """Apply uploaded articles; the next article collection with each row's action."""
    return run_article_intake(spark, new_run_dir(spark, "article-intake-tables"), root)


def daily_stock_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the reconciled facts, rewriting only the dates that changed.

    The given fact table is first laid out as a date-partitioned table in the
    job's folder; the publish then rewrites only the changed dates of it.
    """
    out = new_run_dir(spark, "daily-stock-tables")
    adopt_facts(spark, read_table(spark, root, "warehouse_stock"), out)
    return publish_daily_stock(spark, out, root)


def request_to_fact_sync(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the raw requests into stock, then run one whole sync on it."""
    out = new_run_dir(spark, "request-sync-tables")
    run_intake(spark, out, root)
    return run_inventory_sync(spark, out, root).report
