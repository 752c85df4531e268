WITH triggers AS (
    SELECT DISTINCT event_id, watcher, event_ts FROM changes
    WHERE collection IN ('Stock', 'Article')
       OR (collection = 'Processing' AND operation_type = 'delete')
), starts AS (
    SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL
                     OR event_ts >= lag(event_ts) OVER w + INTERVAL 5 SECOND THEN 1 ELSE 0 END AS is_start
    FROM triggers
    WINDOW w AS (PARTITION BY watcher ORDER BY event_ts, event_id)
), numbered AS (
    SELECT *, sum(is_start) OVER (PARTITION BY watcher ORDER BY event_ts, event_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
    FROM starts
)
SELECT watcher, min(event_ts) AS first_ts, max(event_ts) + INTERVAL 5 SECOND AS fire_ts,
       CAST(count(*) AS BIGINT) AS change_count
FROM numbered
GROUP BY watcher, burst
