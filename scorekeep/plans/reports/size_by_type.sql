WITH $stored
SELECT track, type, avg(test_set_size) AS avg_test_set_size,
    min(test_set_size) AS min_test_set_size, max(test_set_size) AS max_test_set_size
FROM stored
GROUP BY ALL
ORDER BY track, type NULLS FIRST
