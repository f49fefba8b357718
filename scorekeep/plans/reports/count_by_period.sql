WITH $stored
SELECT track, suite_id, test_set_from, count(*) AS cnt, count(*) = 4 AS has_four
FROM stored
GROUP BY ALL
