WITH $counted,
sorted AS (
    SELECT suite_id, model_name, count(*) AS n, list(score::DOUBLE ORDER BY score) AS ascending
    FROM counted
    GROUP BY ALL
)
SELECT suite_id, model_name, n AS scores,
    ascending[(n * 5 + 99) // 100] AS p05, ascending[(n * 25 + 99) // 100] AS p25,
    ascending[(n * 50 + 99) // 100] AS p50, ascending[(n * 75 + 99) // 100] AS p75,
    ascending[(n * 95 + 99) // 100] AS p95
FROM sorted
