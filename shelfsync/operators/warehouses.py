"""Warehouse dimension: key lookup, missing warehouses and inserts.

The sync only ever inserts warehouses: a pending warehouse the target lacks
is copied from the source with its name and code; existing rows are never
updated, even when the source renamed them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.operators.keys import assign_ids, max_id

INSERT, UNCHANGED = "insert", "unchanged"
UNKNOWN_WAREHOUSE = "unknown_warehouse"


def key_lookup(stock: DataFrame, dim_warehouse: DataFrame) -> DataFrame:
    """Surrogate id of every warehouse in stock, null when the target lacks it."""
    ids = stock.select("warehouse_id").distinct()
    dim = dim_warehouse.select(F.col("xid").alias("warehouse_id"), F.col("id").alias("warehouse"))
    return ids.join(dim, "warehouse_id", "left")


def missing_warehouses(jobs: DataFrame, dim_warehouse: DataFrame) -> DataFrame:
    """Pending warehouses that the target dimension lacks."""
    known = dim_warehouse.select(F.col("xid").alias("warehouse_id"))
    return jobs.join(known, "warehouse_id", "left_anti")


def dimension_insert(dim_warehouse: DataFrame, jobs: DataFrame, warehouse: DataFrame):
    """Insert pending warehouses missing from the target, copied from the source.

    Returns ``(next dim_warehouse with action, rejected jobs)``; a pending
    warehouse missing from both tables cannot be inserted and is rejected.
    """
    missing = missing_warehouses(jobs, dim_warehouse)
    source = warehouse.select(F.col("id").alias("warehouse_id"), "name", "code", F.lit(True).alias("_in_source"))
    found = missing.join(source, "warehouse_id", "left")
    new_rows = found.where(F.col("_in_source").isNotNull()).select(
        F.col("warehouse_id").alias("xid"), "name", "code"
    )
    inserted = assign_ids(new_rows, "xid", max_id(dim_warehouse)).withColumn("action", F.lit(INSERT))
    existing = dim_warehouse.select("id", "xid", "name", "code").withColumn("action", F.lit(UNCHANGED))
    next_dim = existing.unionByName(inserted.select("id", "xid", "name", "code", "action"))
    rejected = found.where(F.col("_in_source").isNull()).select("warehouse_id", "snapshot_ts")
    return next_dim, rejected


def name_drift(dim_warehouse: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Target warehouses whose name or code differs from their source row."""
    src = warehouse.select(
        F.col("id").alias("xid"), F.col("name").alias("source_name"), F.col("code").alias("source_code")
    )
    joined = dim_warehouse.select(
        "xid", F.col("name").alias("dim_name"), F.col("code").alias("dim_code")
    ).join(src, "xid")
    same = F.col("dim_name").eqNullSafe(F.col("source_name")) & F.col("dim_code").eqNullSafe(F.col("source_code"))
    return joined.where(~same).select("xid", "dim_name", "dim_code", "source_name", "source_code")
