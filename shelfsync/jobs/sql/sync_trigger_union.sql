SELECT DISTINCT event_id, watcher, collection, operation_type, event_ts
FROM changes
WHERE collection IN ('Stock', 'Article')
   OR (collection = 'Processing' AND operation_type = 'delete')
