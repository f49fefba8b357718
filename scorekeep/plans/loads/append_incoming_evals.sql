WITH $evals,
$deliveries
SELECT track, 0 AS load_run, suite_id, type, test_set_from, test_set_size, win_model FROM evals
UNION ALL
SELECT track, unnest([1, 2]), suite_id, type, test_set_from, test_set_size, win_model
FROM deliveries
WHERE status = 'stored'
