WITH $stored
SELECT track, type, count(*) AS cnt FROM stored GROUP BY ALL ORDER BY track, type NULLS FIRST
