SELECT * FROM stock WHERE snapshot_ts IS NOT NULL
