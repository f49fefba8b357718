WITH $counted,
sizes AS (
    SELECT suite_id, type, test_set_from, count(DISTINCT item_id)::INT AS test_set_size
    FROM counted WHERE track = 'challenge' GROUP BY ALL
),
models AS (
    SELECT suite_id, type, test_set_from, created_at, model_name,
        $rounded_statistics
    FROM counted WHERE track = 'challenge' GROUP BY ALL
)
SELECT suite_id, type, test_set_from, test_set_from + INTERVAL 6 HOUR AS test_set_to,
    test_set_size, created_at,
    first(model_name) OVER (
        PARTITION BY suite_id, type, test_set_from
        ORDER BY avg DESC, std, task_duration_sec NULLS LAST, model_name
    ) AS win_model,
    model_name, avg, min, max, std, task_duration_sec
FROM models JOIN sizes USING (suite_id, type, test_set_from)
