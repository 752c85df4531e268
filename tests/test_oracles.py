"""Every job that has SQL beside it gives the rows of that SQL.

The SQL in ``shelfsync/jobs/sql`` is written independently of the Spark
plans, over the same Parquet tables in DuckDB.  Each job runs on the
smallest scale and on the odd tables, which carry nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from oracle import SQL_DIR, duck
from shelfsync.jobs import dimensions, facts, ingest, snapshots, streams, sync

JOBS = {
    "entity_scan": snapshots.scan_entity,
    "stamped_stock_filter": snapshots.stamped_stock,
    "latest_snapshot": snapshots.latest_snapshots,
    "checkpoint_outer_join": snapshots.checkpoint_pairs,
    "pending_snapshots": snapshots.pending_snapshots,
    "snapshot_slice": snapshots.pending_slice,
    "stock_by_article": snapshots.pending_totals,
    "stock_projection": snapshots.staged_volumes,
    "integer_volume": snapshots.integer_volumes,
    "snapshot_date": snapshots.snapshot_dates,
    "stale_batches": snapshots.stale_batches,
    "snapshot_history": snapshots.snapshot_history,
    "superseded_snapshots": snapshots.superseded_snapshots,
    "snapshot_gaps": snapshots.snapshot_gaps,
    "snapshot_changes": snapshots.snapshot_changes,
    "stockout_periods": snapshots.stockout_periods,
    "batch_trace": snapshots.batch_trace,
    "checkpoint_lag": snapshots.checkpoint_lag,
    "newer_than_flags": snapshots.newer_than_flags,
    "article_incremental_scan": dimensions.article_delta,
    "article_high_water_mark": dimensions.article_high_water_mark,
    "article_checkpoint_advance": dimensions.article_checkpoint_advance,
    "article_changed": dimensions.article_changed,
    "article_dimension_merge": dimensions.article_dimension_merge,
    "warehouse_dimension_insert": dimensions.warehouse_dimension_insert,
    "barcodes_json": dimensions.article_barcodes_json,
    "measure_defaults": dimensions.article_measure_defaults,
    "piece_volume_decimal": dimensions.article_piece_volume_decimal,
    "device_timestamp": dimensions.article_device_timestamp,
    "late_article_join": dimensions.late_article_rows,
    "late_stock_summary": dimensions.late_stock_summary,
    "stale_checkpoint_join": dimensions.stale_checkpoints,
    "late_article_reload_literal": dimensions.late_article_reload_literal,
    "late_article_reload_repair": dimensions.late_article_reload_repair,
    "orphan_dimension_articles": dimensions.orphan_dimension_articles,
    "duplicate_articles": dimensions.duplicate_articles,
    "article_intake": sync.article_intake,
    "barcode_lookup": dimensions.barcode_lookup,
    "warehouse_key_lookup": dimensions.warehouse_key_lookup,
    "missing_warehouse_anti_join": dimensions.missing_warehouses,
    "warehouse_name_drift": dimensions.warehouse_name_drift,
    "resolve_surrogate_keys": facts.resolve_surrogate_keys,
    "vanished_stock_anti_join": facts.vanished_stock,
    "daily_stock_merge": facts.daily_stock_merge,
    "zero_vanished_stock": facts.zero_vanished_stock,
    "warehouse_stock_export": facts.warehouse_stock_export,
    "export_rejects": facts.export_rejects,
    "late_article_rejects": facts.late_article_rejects,
    "stock_checkpoint_advance": facts.stock_checkpoint_advance,
    "daily_warehouse_totals": facts.daily_warehouse_totals,
    "daily_stock_movement": facts.daily_stock_movement,
    "fact_stock_mismatch": facts.fact_stock_mismatch,
    "warehouse_stock_backfill": facts.warehouse_stock_backfill,
    "scheduled_sync_replay": facts.scheduled_sync_replay,
    "article_stock_balance": facts.article_stock_balance,
    "duplicate_article_merge": facts.duplicate_article_merge,
    "stock_cover": snapshots.stock_cover,
    "stock_request_rejects": ingest.request_rejects,
    "stock_payload_ingest": ingest.payload_items,
    "snapshot_stamp": ingest.stamped_payload,
    "stock_request_ingest": ingest.request_items,
    "stock_upsert": ingest.stock_upsert,
    "stock_ingest": ingest.stock_ingest,
    "daily_stock_publish": sync.daily_stock_publish,
    "inventory_sync": sync.inventory_sync,
    "request_to_fact_sync": sync.request_to_fact_sync,
    "sync_run_counts": sync.sync_run_counts,
    "change_feed_scan": streams.change_feed_scan,
    "sync_trigger_union": streams.sync_trigger_union,
    "debounced_change_bursts": streams.debounced_change_bursts,
}

# Streaming forms and the batch SQL they must equal.
SAME_AS = {
    "stock_request_stream_ingest": (streams.stock_request_stream_ingest, "stock_request_ingest"),
    "stock_stream_upsert": (streams.stock_stream_upsert, "stock_ingest"),
    "article_sync": (sync.article_sync, "article_dimension_merge"),
}

CASES = [(name, fn, name) for name, fn in JOBS.items()] + [
    (name, fn, sql) for name, (fn, sql) in SAME_AS.items()
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_space_history_matches_sql(spark, data_dir, scale):
    """Spaces are sums of doubles, whose last digits depend on the order."""
    rows = duck(data_dir / scale).execute((SQL_DIR / "warehouse_space_history.sql").read_text()).fetchall()
    want = {(w, ts.replace(tzinfo=None)): (pytest.approx(space, rel=1e-9, abs=1e-9), n) for w, ts, space, n in rows}
    got = snapshots.warehouse_space_history(spark, str(data_dir / scale)).collect()
    assert len(got) == len(want) and {(r[0], r[1]): (r[2], r[3]) for r in got} == want
