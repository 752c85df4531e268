"""Fact export: reconcile the daily fact table with every pending snapshot.

For all pending warehouses at once:

1. slice each warehouse's newest snapshot and total it per article;
2. insert pending warehouses the target lacks (from the source);
3. reject whole warehouses that are unknown everywhere or have a volume
   outside the INT range; their facts and checkpoints stay as they are;
4. resolve the rest to surrogate ids, dropping rows of null or unknown
   articles (reported as rejects);
5. merge volumes into the touched dates and zero vanished articles of each
   exported (date, warehouse).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.functions import snapshot_date
from shelfsync.operators import facts as fx
from shelfsync.operators import snapshots as sn
from shelfsync.operators import warehouses as wh

UNKNOWN_WAREHOUSE = "unknown_warehouse"
VOLUME_OUT_OF_RANGE = "volume_out_of_range"
NULL_ARTICLE = "null_article"
UNKNOWN_ARTICLE = "unknown_article"

REJECT_COLUMNS = ["warehouse_id", "snapshot_ts", "article_id", "reason"]


@dataclass
class Review:
    """What an export takes of the pending snapshots, and what it leaves out."""

    jobs: DataFrame            # pending (warehouse_id, snapshot_ts)
    staged: DataFrame          # per-article totals of every pending snapshot
    rejected: DataFrame        # whole rejected warehouses, with reason
    exported: DataFrame        # accepted jobs with stock_date
    accepted: DataFrame        # staged rows of accepted jobs
    dropped: DataFrame         # those of them whose article is null or unknown

    @property
    def rejects(self) -> DataFrame:
        """Rejected warehouses and dropped rows in one report."""
        whole = self.rejected.select(
            "warehouse_id", "snapshot_ts", F.lit(None).cast("string").alias("article_id"), "reason"
        )
        return whole.unionByName(self.dropped.select(*REJECT_COLUMNS))


@dataclass
class ExportResult(Review):
    dim_warehouse: DataFrame   # next warehouse dimension, with action
    resolved: DataFrame        # incoming facts in surrogate ids
    facts_touched: DataFrame   # reconciled facts of touched dates, with action
    facts_rest: DataFrame      # facts of other dates, unchanged

    @property
    def facts(self) -> DataFrame:
        return fx.whole_table(self.facts_touched, self.facts_rest)


def stage(stock: DataFrame, jobs: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per-article totals of each job's snapshot, with date and INT volume."""
    return sn.stock_projection(sn.stock_by_article(sn.snapshot_slice(stock, jobs)), zone)


def review(
    stock: DataFrame,
    checkpoints: DataFrame,
    warehouse: DataFrame,
    dim_warehouse: DataFrame,
    dim_article: DataFrame,
    jobs: DataFrame | None = None,
    insert_warehouses: bool = True,
    zone: str = "UTC",
    materialize: Callable[[str, DataFrame], DataFrame] | None = None,
) -> Review:
    """Stage every job (all pending snapshots by default) and tell what can't be exported.

    Neither facts nor new warehouse ids are needed for that.  ``materialize(name, df)``, when given,
    writes an intermediate result and returns it read back.
    """
    keep = materialize or (lambda _name, df: df)
    if jobs is None:
        jobs = keep("jobs", sn.pending_snapshots(stock, checkpoints))
    staged = keep("staged", stage(stock, jobs, zone))

    missing = jobs.join(dim_warehouse.select(F.col("xid").alias("warehouse_id")), "warehouse_id", "left_anti")
    if insert_warehouses:
        missing = missing.join(warehouse.select(F.col("id").alias("warehouse_id")), "warehouse_id", "left_anti")
    unknown = missing.select("warehouse_id", "snapshot_ts", F.lit(UNKNOWN_WAREHOUSE).alias("reason"))

    bad_ids = staged.where(F.col("volume").isNull()).select("warehouse_id").distinct()
    bad = (
        jobs.join(bad_ids, "warehouse_id", "left_semi")
        .join(unknown.select("warehouse_id"), "warehouse_id", "left_anti")
        .select("warehouse_id", "snapshot_ts", F.lit(VOLUME_OUT_OF_RANGE).alias("reason"))
    )
    rejected = unknown.unionByName(bad)
    exported = jobs.join(rejected.select("warehouse_id"), "warehouse_id", "left_anti").withColumn(
        "stock_date", snapshot_date("snapshot_ts", zone)
    )
    accepted = staged.join(exported.select("warehouse_id"), "warehouse_id", "left_semi")
    known = dim_article.select(F.col("xid").alias("article_id"))
    dropped = accepted.join(known, "article_id", "left_anti").select(
        "warehouse_id",
        "snapshot_ts",
        "article_id",
        F.when(F.col("article_id").isNull(), F.lit(NULL_ARTICLE)).otherwise(F.lit(UNKNOWN_ARTICLE)).alias("reason"),
    )
    return Review(jobs, staged, rejected, exported, accepted, dropped)


def export(
    stock: DataFrame,
    checkpoints: DataFrame,
    warehouse: DataFrame,
    dim_warehouse: DataFrame,
    dim_article: DataFrame,
    warehouse_stock: DataFrame,
    jobs: DataFrame | None = None,
    insert_warehouses: bool = True,
    zone: str = "UTC",
    materialize: Callable[[str, DataFrame], DataFrame] | None = None,
) -> ExportResult:
    """Plan the export of every job (all pending snapshots by default).

    ``materialize`` is that of :func:`review`; it also gets the next warehouse dimension, which
    several later steps read.
    """
    seen = review(stock, checkpoints, warehouse, dim_warehouse, dim_article, jobs, insert_warehouses, zone, materialize)
    # A rejected warehouse changes nothing, so it is not added to the dimension either.
    if insert_warehouses:
        next_dim, _ = wh.dimension_insert(dim_warehouse, seen.exported.drop("stock_date"), warehouse)
    else:
        next_dim = dim_warehouse.select("id", "xid", "name", "code", F.lit(wh.UNCHANGED).alias("action"))
    if materialize:
        next_dim = materialize("dim_warehouse", next_dim)
    articles = dim_article.select("id", "xid")
    resolved = fx.resolve_keys(seen.accepted, articles, next_dim)
    touched, rest = fx.merge_and_zero(warehouse_stock, resolved, fx.slice_keys(seen.exported, next_dim), articles)
    return ExportResult(**vars(seen), dim_warehouse=next_dim, resolved=resolved, facts_touched=touched, facts_rest=rest)
