WITH $evals
SELECT track, id, suite_id, type, eval_model, test_set_from, test_set_to, test_set_size,
    result::VARCHAR AS eval_json, created_at
FROM evals
QUALIFY row_number() OVER (PARTITION BY track ORDER BY id) <= 3
