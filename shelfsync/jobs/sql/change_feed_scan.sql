SELECT DISTINCT event_id, watcher, collection, operation_type, document_id, event_ts, arrived_at
FROM changes
WHERE collection IN ('Stock', 'Article', 'Processing')
