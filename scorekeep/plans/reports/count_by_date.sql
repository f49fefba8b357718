WITH $stored
SELECT track, test_set_from::DATE AS eval_date, count(*) AS eval_count
FROM stored
GROUP BY track, eval_date
QUALIFY row_number() OVER (PARTITION BY track ORDER BY eval_date NULLS FIRST) <= 10
