WITH $stored
SELECT track, test_set_from::DATE AS eval_date, count(*) AS archived_rows
FROM stored
WHERE test_set_from < TIMESTAMP '2025-12-17'
GROUP BY ALL
