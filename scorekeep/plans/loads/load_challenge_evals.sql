WITH $reported
SELECT suite_id, type, eval_model, test_set_from,
    test_set_from + INTERVAL 6 HOUR AS test_set_to,
    max(test_set_size) OVER slot AS test_set_size,
    test_set_from + INTERVAL 390 MINUTE AS created_at,
    first(model_name) OVER (slot ORDER BY avg DESC, std, task_duration_sec, pos) AS win_model,
    (row_number() OVER (slot ORDER BY pos))::INT AS entry_no,
    model_name, avg, min, max, std, task_duration_sec
FROM reported
WHERE track = 'challenge'
WINDOW slot AS (PARTITION BY suite_id, type, test_set_from)
