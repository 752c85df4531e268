"""Column expressions shared by the operators."""

from shelfsync.functions.columns import (
    article_changed,
    barcodes_json,
    device_timestamp,
    device_timestamp_text,
    integer_volume,
    measure_default,
    newer_than,
    piece_volume_decimal,
    snapshot_date,
)

__all__ = [
    "article_changed",
    "barcodes_json",
    "device_timestamp",
    "device_timestamp_text",
    "integer_volume",
    "measure_default",
    "newer_than",
    "piece_volume_decimal",
    "snapshot_date",
]
