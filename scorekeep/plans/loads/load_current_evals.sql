WITH $reported
SELECT suite_id, type, eval_model, test_set_from,
    test_set_from + INTERVAL 1 HOUR AS test_set_to,
    test_set_size,
    test_set_from + INTERVAL 90 MINUTE AS created_at,
    model_name AS win_model, model_name, avg, min, max, std, task_duration_sec
FROM reported
WHERE track = 'current'
QUALIFY pos = min(pos) OVER (PARTITION BY suite_id, type, test_set_from)
