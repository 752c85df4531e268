WITH mark AS (
    SELECT (SELECT max(last_ts) FROM checkpoints WHERE name = 'Article') AS m
), delta AS (
    SELECT a.* FROM article a, mark
    WHERE (mark.m IS NULL) OR (a.ts IS NOT NULL AND a.ts > mark.m)
) SELECT max(ts) AS last_ts FROM delta
