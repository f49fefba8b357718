WITH $stored
SELECT track, count(*) AS checked_rows, count(*) FILTER (id IS NULL) AS missing_ids,
    count(id) - count(DISTINCT id) AS repeated_ids, min(id) AS first_id, max(id) AS last_id
FROM stored
GROUP BY track
