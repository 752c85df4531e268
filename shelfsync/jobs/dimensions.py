"""Jobs over articles, warehouses, their target dimensions and checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.functions import (
    barcodes_json,
    device_timestamp,
    device_timestamp_text,
    measure_default,
    piece_volume_decimal,
)
from shelfsync.operators import articles as ar
from shelfsync.operators import checkpoints as ck
from shelfsync.operators import entities as en
from shelfsync.operators import snapshots as sn
from shelfsync.operators import warehouses as wh
from shelfsync.plans.run import run_warehouse_insert
from shelfsync.session import new_run_dir
from shelfsync.sources.tables import load, read_table

ENTITY_TABLES = ("article", "warehouse")


def article_delta(spark: SparkSession, root: str) -> DataFrame:
    """Articles written strictly after the Article checkpoint (all without one)."""
    t = load(spark, root)
    return ar.article_delta(t.article, t.checkpoints)


def article_high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Greatest write time in the article delta."""
    return ar.high_water_mark(article_delta(spark, root))


def article_checkpoint_advance(spark: SparkSession, root: str) -> DataFrame:
    """Checkpoints with the Article mark moved to the delta's high-water mark."""
    t = load(spark, root)
    return ck.article_advance(t.checkpoints, ar.article_delta(t.article, t.checkpoints))


def article_dimension_merge(spark: SparkSession, root: str) -> DataFrame:
    """Next article dimension after merging the delta, with each row's action."""
    t = load(spark, root)
    return ar.dimension_merge(t.dim_article, ar.article_delta(t.article, t.checkpoints))


def article_changed(spark: SparkSession, root: str) -> DataFrame:
    """Per article known to the dimension: do the compared columns differ?"""
    t = load(spark, root)
    return ar.changed_flags(t.article, t.dim_article)


def article_barcodes_json(spark: SparkSession, root: str) -> DataFrame:
    """Barcodes of each article as the JSON text the dimension stores."""
    return load(spark, root).article.select("id", barcodes_json("barcodes").alias("barcodes"))


def article_measure_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Package size and piece volume with a missing value taken as zero."""
    return load(spark, root).article.select(
        "id",
        measure_default("package_rel").alias("package_rel"),
        measure_default("piece_volume").alias("piece_volume"),
    )


def article_piece_volume_decimal(spark: SparkSession, root: str) -> DataFrame:
    """Piece volume with three decimals, as articles are compared."""
    return load(spark, root).article.select(
        "id", piece_volume_decimal(measure_default("piece_volume")).alias("piece_volume")
    )


def article_device_timestamp(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    """Creation time as the dimension's device timestamp, as time and text."""
    session_zone = spark.conf.get("spark.sql.session.timeZone", "UTC")
    return load(spark, root).article.select(
        "id",
        device_timestamp("cts", zone).alias("device_cts"),
        device_timestamp_text("cts", zone, session_zone).alias("device_cts_text"),
    )


def late_article_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stock rows stamped before their article was created."""
    t = load(spark, root)
    return ar.late_rows(t.article, t.stock)


def late_stock_summary(spark: SparkSession, root: str) -> DataFrame:
    """Late stock rows counted per warehouse, with their newest stamp."""
    t = load(spark, root)
    return ar.late_summary(ar.late_rows(t.article, t.stock))


def stale_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    """Warehouses whose newest late stock row is after their checkpoint."""
    t = load(spark, root)
    return ar.stale_checkpoints(ar.late_summary(ar.late_rows(t.article, t.stock)), t.checkpoints)


def late_article_reload_literal(spark: SparkSession, root: str) -> DataFrame:
    """Checkpoints after resetting warehouses with late stock, by the source rule."""
    t = load(spark, root)
    delta = ar.article_delta(t.article, t.checkpoints)
    return ck.reload_literal(t.article, t.stock, t.checkpoints, delta)


def late_article_reload_repair(spark: SparkSession, root: str) -> DataFrame:
    """Checkpoints after resetting warehouses whose newest snapshot holds a new article."""
    t = load(spark, root)
    delta = ar.article_delta(t.article, t.checkpoints)
    return ck.reload_repair(t.stock, t.checkpoints, ck.inserted_articles(delta, t.dim_article))


def checkpoint_invalidate(spark: SparkSession, root: str, names: list[str] | DataFrame) -> DataFrame:
    """Checkpoints without the rows named in ``names`` (a list or a one-column DataFrame)."""
    cp = load(spark, root).checkpoints
    if isinstance(names, DataFrame):
        return ck.invalidate(cp, names)
    return ck.invalidate_names(cp, names)


def orphan_dimension_articles(spark: SparkSession, root: str) -> DataFrame:
    """Audit: dimension articles whose source article is gone."""
    t = load(spark, root)
    return ar.orphan_dimension_articles(t.dim_article, t.article)


def barcode_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every (barcode, article) pair of the source articles."""
    return en.barcode_lookup(load(spark, root).article)


def duplicate_articles(spark: SparkSession, root: str) -> DataFrame:
    """Articles that are probably one product, as they share barcodes: groups to be merged."""
    t = load(spark, root)
    return en.duplicate_articles(t.article, t.article_submissions)


def _entity(spark: SparkSession, root: str, table: str) -> DataFrame:
    if table not in ENTITY_TABLES:
        raise ValueError(f"unknown table {table!r}; expected one of {ENTITY_TABLES}")
    return read_table(spark, root, table)


def entity_filter(spark: SparkSession, root: str, table: str = "warehouse", equals: dict | None = None) -> DataFrame:
    """Rows of ``table`` whose named columns equal the given values."""
    return en.filter_equals(_entity(spark, root, table), equals).select("id", "name", "code")


def entity_delete(spark: SparkSession, root: str, table: str, ids: list[str] | DataFrame) -> DataFrame:
    """Next state of ``table`` without the rows whose id is in ``ids``."""
    rows = _entity(spark, root, table)
    kept = en.delete_ids(rows, ids) if isinstance(ids, DataFrame) else en.delete_id_list(rows, ids)
    return kept.select("id", "name", "code")


def entity_upsert(spark: SparkSession, root: str, table: str, incoming: DataFrame, now) -> DataFrame:
    """Next state of ``table`` with ``incoming`` upserted by id, with each row's action."""
    return en.upsert(_entity(spark, root, table), incoming, now)


def warehouse_key_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Target surrogate id of every warehouse in stock (null if the target lacks it)."""
    t = load(spark, root)
    return wh.key_lookup(t.stock, t.dim_warehouse)


def missing_warehouses(spark: SparkSession, root: str) -> DataFrame:
    """Pending warehouses that the target warehouse dimension lacks."""
    t = load(spark, root)
    return wh.missing_warehouses(sn.pending_snapshots(t.stock, t.checkpoints), t.dim_warehouse)


def warehouse_dimension_insert(spark: SparkSession, root: str) -> DataFrame:
    """Write the warehouse dimension with the pending warehouses it lacked, and rejects; returns the dimension."""
    return run_warehouse_insert(spark, new_run_dir(spark, "warehouse-insert-tables"), root)[0]


def warehouse_name_drift(spark: SparkSession, root: str) -> DataFrame:
    """Audit: target warehouses whose name or code differs from the source."""
    t = load(spark, root)
    return wh.name_drift(t.dim_warehouse, t.warehouse)


def source_deletes(spark: SparkSession, root: str, collection: str = "Article") -> DataFrame:
    """Ids of documents of ``collection`` deleted in the change feed."""
    changes = load(spark, root).changes
    return (
        changes.where((F.col("collection") == collection) & (F.col("operation_type") == "delete"))
        .select(F.col("document_id").alias("id"))
        .distinct()
    )
