WITH mark AS (
    SELECT (SELECT max(last_ts) FROM checkpoints WHERE name = 'Article') AS m
), delta AS (
    SELECT a.* FROM article a, mark
    WHERE (mark.m IS NULL) OR (a.ts IS NOT NULL AND a.ts > mark.m)
), hw AS (SELECT max(ts) AS m FROM delta)
SELECT name, group_name, last_ts FROM checkpoints
WHERE name <> 'Article' OR (SELECT m FROM hw) IS NULL
UNION ALL
SELECT 'Article', 'Article', m FROM hw WHERE m IS NOT NULL
